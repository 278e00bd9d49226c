"""Near-duplicate detection using SetSketch and locality-sensitive hashing (LSH).

1. Deduplicate documents with identical shingle sets.
2. Hash bands of sketch registers so that similar sets share a bucket.
3. Pair each set with its *hub*, the most central set in any of its buckets. Estimate the pair's
   similarity from the registers and, unless the estimate rules out a match, verify it exactly.
   This resolves a group of near-duplicates with one comparison per member.
4. Run exact comparisons for sets that still share a bucket with a set they are not linked to.
5. Compute connected components from the resulting edges.

Buckets are never capped in size or expanded into all pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    substring,
    xxhash64,
)

from lossbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_struct_array,
    make_text_udf,
)
from lossbook.llm.columns import unique_column_name
from lossbook.llm.joins import materialize_and_join
from lossbook.llm.setsketch import estimate_similarity, compute_sketches
from lossbook.llm.shingle_sets import (
    SimilarityConfig,
    verify_candidate_pairs,
    find_edges_between_clusters,
)
from lossbook.operators.components import connected_components
from lossbook.operators.joins import lookup_join
from lossbook.sources.scratch import materialize

_SKETCH_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class LSHConfig:
    """LSH parameters. By default, 1 in 200,000 pairs with similarity 0.75 shares no bucket."""

    bands: int = 32
    registers_per_band: int = 4
    # Prune a pair before verification if the log-likelihood ratio against a match exceeds this.
    max_evidence_against: float = 14.0

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.registers_per_band


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    lsh: LSHConfig = LSHConfig(),
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (min id in group) and ``kept``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size forms one shingle. A null, empty or blank text has no shingles and forms its own
    group. Texts are compared without truncation, and the similarity threshold is inclusive.

    Rows with a null id are excluded. Rows that share an id are treated as one document, using the
    text with the largest hash. Other columns are ignored, and ``docs`` may be empty.
    """
    groups = _assign_groups(docs, similarity, lsh)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    lsh: LSHConfig = LSHConfig(),
) -> DataFrame:
    """Keep one row per near-duplicate group (the smallest id), plus all rows with a null id."""
    duplicates = materialize(
        _assign_groups(docs, similarity, lsh).filter("not kept or n_rows > 1")
    )
    unique_docs = materialize_and_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    version_col = unique_column_name(docs, "version")
    repeated_ids = duplicates.filter("kept").select(
        "doc_id", col("version").alias(version_col)
    )
    if repeated_ids.isEmpty():
        return unique_docs
    versioned = docs.withColumn(version_col, xxhash64("text"))
    selected = materialize_and_join(
        versioned, repeated_ids, ["doc_id", version_col], "left_semi"
    )
    return unique_docs.union(selected.drop(version_col).dropDuplicates(["doc_id"]))


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, lsh: LSHConfig
) -> DataFrame:
    docs = docs.filter(col("doc_id").isNotNull())
    docs = docs.select("doc_id", "text", xxhash64("text").alias("version"))
    sketches = materialize(_build_sketches(docs, similarity, lsh))
    representative = F.min(
        struct("doc_id", "version", "n_shingles", "registers")
    ).alias("first")
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(representative, count("*").alias("copies"))
        .select("digest", "copies", "first.*")
    )
    components = materialize(
        connected_components(
            _find_duplicate_edges(docs, distinct_sets, similarity, lsh)
        )
    )
    canonical_ids = distinct_sets.filter("copies > 1").select(
        "digest", col("doc_id").alias("node")
    )
    doc_nodes = lookup_join(
        sketches.drop("registers"), canonical_ids, ["digest"], "doc_id"
    )
    doc_nodes = materialize(
        doc_nodes.withColumn("node", coalesce("node", "doc_id")).drop("digest")
    )
    return (
        lookup_join(doc_nodes, components, ["node"], "doc_id")
        .withColumn("component_id", coalesce("component", "node"))
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _build_sketches(
    docs: DataFrame, similarity: SimilarityConfig, lsh: LSHConfig
) -> DataFrame:
    """Return the size, 128-bit digest and sketch registers of the shingle set for each id."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        hashes, offsets = similarity.sets(texts)
        digests = map(
            xxhash.xxh3_128_digest, to_binary_array(hashes, offsets).to_pylist()
        )
        registers = compute_sketches(hashes, offsets, lsh.registers)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            registers=to_binary_array(
                registers.ravel(), np.arange(len(offsets)) * lsh.registers
            ),
        )

    return_schema = "n_shingles bigint, digest binary, registers binary"
    sketch = make_text_udf(sketch_texts, return_schema, _SKETCH_SLICE_BYTES)(
        "text"
    ).alias("sketch")
    return (
        docs.select("doc_id", struct("version", sketch).alias("row"))
        .groupBy("doc_id")
        .agg(F.max("row").alias("row"), count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "row.version", "row.sketch.*")
    )


def _find_duplicate_edges(
    docs: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilarityConfig,
    lsh: LSHConfig,
) -> DataFrame:
    """Return verified edges that connect similar shingle sets."""
    members = materialize(_with_hubs(_find_shared_buckets(distinct_sets, lsh)))
    hubs = members.select("doc_id", "hub").distinct()
    candidates = materialize(
        hubs.join(distinct_sets.drop("digest", "copies"), "doc_id")
    )
    join_keys = ["doc_id", "version"]
    texts = materialize_and_join(
        docs, candidates.select(join_keys), join_keys, "left_semi"
    )
    texts = materialize(texts.dropDuplicates(join_keys).select("doc_id", "text"))

    hub_edges = materialize(_find_hub_edges(candidates, texts, similarity, lsh))
    is_linked = col("b").isNotNull() | (col("doc_id") == col("hub.doc_id"))
    clusters = materialize(
        members.join(
            hub_edges.withColumnRenamed("a", "doc_id"), "doc_id", "left"
        ).select(
            "bucket", "doc_id", struct("hub", is_linked.alias("linked")).alias("circle")
        )
    )
    return hub_edges.unionByName(
        find_edges_between_clusters(
            _find_unresolved_members(clusters), texts, similarity
        )
    )


def _find_shared_buckets(distinct_sets: DataFrame, lsh: LSHConfig) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``bucket_size`` for LSH buckets with more than one set."""
    band_bytes = 2 * lsh.registers_per_band
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(lsh.bands)
    ]
    members = distinct_sets.select(
        "doc_id", explode(array(*band_hashes)).alias("bucket")
    )
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("bucket_size"))
    shared_buckets = materialize(bucket_sizes.filter("bucket_size > 1"))
    return lookup_join(members, shared_buckets, ["bucket"], "doc_id", "inner")


def _with_hubs(members: DataFrame) -> DataFrame:
    """Add each set's hub, measuring a set's centrality as the total size of its buckets."""
    doc_window = Window.partitionBy("doc_id")
    rank_key = struct(
        F.sum("bucket_size").over(doc_window).alias("centrality"), "doc_id"
    )
    ranked = materialize(members.select("bucket", "doc_id", rank_key.alias("standing")))
    bucket_hubs = materialize(
        ranked.groupBy("bucket").agg(F.max("standing").alias("centre"))
    )
    return lookup_join(ranked, bucket_hubs, ["bucket"], "doc_id").select(
        "bucket", "doc_id", F.max("centre").over(doc_window).alias("hub")
    )


def _find_hub_edges(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    lsh: LSHConfig,
) -> DataFrame:
    hub_sketches = candidates.select(
        col("doc_id").alias("place"),
        col("n_shingles").alias("hub_shingles"),
        col("registers").alias("hub_registers"),
    )
    pairs = candidates.withColumn("place", col("hub.doc_id")).filter("doc_id != place")
    filtered_pairs = (
        lookup_join(pairs, hub_sketches, ["place"], "doc_id", "inner")
        .filter(
            _dissimilarity_log_likelihood_ratio(similarity, lsh)
            <= lsh.max_evidence_against
        )
        .select("place", "doc_id", "n_shingles")
    )
    hubs = candidates.select(col("doc_id").alias("place"), "doc_id", "n_shingles")
    return verify_candidate_pairs(hubs, filtered_pairs, texts, similarity)


def _dissimilarity_log_likelihood_ratio(
    similarity: SimilarityConfig, lsh: LSHConfig
) -> Column:
    def estimate(
        sketch: pa.Array, hub_sketch: pa.Array, size: pa.Array, hub_size: pa.Array
    ) -> pa.Array:
        shape = -1, lsh.registers
        sketch, hub_sketch = (
            flatten_bytes(arr)[0].view(np.uint16).reshape(shape)
            for arr in (sketch, hub_sketch)
        )
        _, log_likelihood_ratio = estimate_similarity(
            sketch,
            hub_sketch,
            size.to_numpy(),
            hub_size.to_numpy(),
            float(similarity.threshold),
        )
        return pa.array(log_likelihood_ratio)

    input_cols = "registers", "hub_registers", "n_shingles", "hub_shingles"
    return arrow_udf(estimate, "double")(*input_cols)


def _find_unresolved_members(clusters: DataFrame) -> DataFrame:
    """Return the members of buckets that may contain a pair not yet linked or compared."""
    is_hub = col("doc_id") == col("circle.hub.doc_id")
    has_single_hub = F.min("circle.hub.doc_id") == F.max("circle.hub.doc_id")
    is_resolved = has_single_hub & (
        bool_and("circle.linked") | (count_if(~is_hub) == 1)
    )
    unresolved = (
        clusters.groupBy("bucket")
        .agg(is_resolved.alias("settled"))
        .filter("not settled")
    )
    members = lookup_join(
        clusters, materialize(unresolved), ["bucket"], "doc_id", "left_semi"
    )
    return members.select("doc_id", "circle").distinct()
