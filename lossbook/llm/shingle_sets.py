"""Exact Jaccard comparison of document shingle sets, in tasks of bounded size."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from lossbook.llm.arrays import (
    distinct_per_list,
    to_list_array,
    hash_ngrams,
    split_words,
    make_text_udf,
)
from lossbook.operators.joins import lookup_join
from lossbook.operators.skew import salt_hot_keys
from lossbook.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity reaches ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    # Approximate number of shingles per side (build and probe) in one comparison task.
    tile_shingles: int = 2**17

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each full text, and their offsets."""
        words = split_words(texts)
        ngrams = hash_ngrams(words.hashes(), words.offsets, self.shingle_words)
        hashes, _, offsets = distinct_per_list(*ngrams)
        return hashes, offsets


def verify_candidate_pairs(
    build_docs: DataFrame,
    probe_docs: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Compare the full shingle sets of probe and build documents that share a blocking key.

    Both inputs have ``place`` (the blocking key), ``doc_id`` and ``n_shingles``. The returned edges
    from ``a`` (probe) to ``b`` (build) connect all matching pairs, possibly transitively: each task
    emits fewer edges than it has documents. Large blocks are split into tiles, each with a subset
    of both sides.
    """
    candidates = materialize(
        build_docs.withColumn("is_host", lit(True)).unionByName(
            probe_docs.withColumn("is_host", lit(False))
        )
    )
    is_build = F.col("is_host")
    split_exprs = (
        ceil(F.sum(when(side, F.col("n_shingles"))) / config.tile_shingles).alias(name)
        for name, side in (("host_parts", is_build), ("visitor_parts", ~is_build))
    )
    split_counts = candidates.groupBy("place").agg(*split_exprs).dropna()
    n_splits = when(is_build, F.col("host_parts")).otherwise(F.col("visitor_parts"))
    n_other_splits = F.col("host_parts") + F.col("visitor_parts") - n_splits
    salt = pmod(xxhash64("doc_id"), n_splits)
    tile_assignments = (
        lookup_join(candidates, split_counts, ["place"], "doc_id", "inner")
        .withColumn("other", explode(sequence(lit(0), n_other_splits - 1)))
        .withColumn(
            "tile", when(is_build, array(salt, "other")).otherwise(array("other", salt))
        )
        .select("place", "tile", "doc_id", "is_host")
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, config)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    tiles = tile_assignments.join(texts, "doc_id").groupBy("place", "tile")
    return tiles.applyInArrow(verify_tile, f"a {id_type}, b {id_type}")


def find_edges_between_clusters(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges connecting all matching ``members``, without sketches or false negatives.

    Each member belongs to one candidate cluster, identified by the ``circle`` struct, whose
    ``linked`` field marks clusters known to be connected. Prefix filtering (Xiao, Wang, Lin and Yu,
    WWW 2008) prunes documents that cannot match any other and selects the cluster pairs to compare.
    """
    prefix_index = materialize(
        _build_prefix_index(members.join(texts, "doc_id"), config)
    )
    stats = materialize(
        prefix_index.groupBy("shingle", "circle").agg(
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("reach"),
            count("*").alias("holders"),
        )
    )
    # The smaller document in a matching pair has a size bound (`reach`) of at least its own size.
    left = stats.filter("reach >= smallest").alias("one")
    right = stats.alias("other")
    cluster_pairs = (
        left.join(right, "shingle")
        .filter("one.smallest <= other.reach and other.smallest <= one.reach")
        .filter(
            "one.circle != other.circle or (one.holders > 1 and not one.circle.linked)"
        )
        .select(
            least("one.circle", "other.circle").alias("circle"),
            greatest("one.circle", "other.circle").alias("place"),
        )
        .distinct()
    )
    candidates = materialize(
        prefix_index.select("circle", "doc_id", "n_shingles").distinct()
    )
    build_docs = candidates.withColumnRenamed("circle", "place")
    salted, cluster_pairs, join_keys = salt_hot_keys(
        candidates, cluster_pairs, ["circle"], "doc_id"
    )
    probe_docs = salted.join(cluster_pairs, join_keys).select(build_docs.columns)
    return verify_candidate_pairs(build_docs, probe_docs, texts, config)


def _build_prefix_index(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each shingle that could be the rarest one a document shares with a match.

    The overlap is then limited to that shingle and more frequent ones. Their count gives ``reach``,
    an upper bound on the size of the matching document.
    """
    shingle_udf = make_text_udf(
        lambda texts: _to_hash_lists(*config.sets(texts)), "array<bigint>"
    )
    docs = materialize(
        docs.select("doc_id", "circle", shingle_udf("text").alias("shingles"))
    )
    postings = docs.selectExpr(
        "doc_id", "size(shingles) AS n_shingles", "explode(shingles) AS shingle"
    )
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("n_shingles").alias("smallest"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    numerator, denominator = config.threshold.as_integer_ratio()
    return (
        lookup_join(postings, shared_shingles, ["shingle"], "doc_id", "inner")
        .withColumn("sharable", row_number().over(frequency_window).cast("long"))
        .withColumn(
            "reach",
            expr(f"sharable * {numerator + denominator} div {numerator} - n_shingles"),
        )
        .filter(
            f"reach >= smallest and reach * {denominator} >= n_shingles * {numerator}L"
        )
        .join(docs.select("doc_id", "circle"), "doc_id")
        .select("shingle", "circle", "doc_id", "n_shingles", "reach")
    )


def _to_hash_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return to_list_array(hashes.view(np.int64), offsets)


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Link each probe document to one matching build document in each other connected component."""
    tile = tile.sort_by([("is_host", "descending"), ("doc_id", "ascending")])
    n_build = int(tile["is_host"].to_numpy().sum())
    hashes, offsets = config.sets(tile["text"].combine_chunks())
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.intp)
    build_codes = codes[: offsets[n_build]]
    sizes = np.diff(offsets)
    numerator, denominator = config.threshold.as_integer_ratio()
    components = np.unique(tile["doc_id"].to_numpy(), return_inverse=True)[1]
    in_probe = np.zeros(len(codes), np.int32)
    probe_rows, build_rows = [], []
    for probe in range(n_build, len(tile)):
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = 1
        overlap = np.add.reduceat(
            in_probe[build_codes], offsets[:n_build], dtype=np.int64
        )
        in_probe[probe_codes] = 0
        is_match = (
            overlap * denominator
            >= (sizes[:n_build] + sizes[probe] - overlap) * numerator
        )
        matches = np.flatnonzero(is_match & (components[:n_build] != components[probe]))
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            probe_rows += [probe] * len(first_indices)
            build_rows += matches[first_indices].tolist()
    edges = {"a": probe_rows, "b": build_rows}
    return pa.table(
        {col: tile["doc_id"].take(np.array(rows, int)) for col, rows in edges.items()}
    )
