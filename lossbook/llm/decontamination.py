"""Detect benchmark contamination in documents using only Spark SQL.

1. Index each item by its rarest shingles (anchors), choosing enough that the remaining shingles
   cannot reach the similarity threshold. Every matching passage therefore contains an anchor.
2. Look up the shingle at each word position of each document in the anchor index.
3. Score every passage around the matched anchors by its exact weighted shingle overlap.

The result equals a brute-force comparison of every passage with every item, regardless of where a
copy appears or where it was edited.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from lossbook.llm.columns import let, null_to_empty, shingles
from lossbook.llm.joins import materialize_and_join
from lossbook.operators.joins import lookup_join
from lossbook.sources.scratch import materialize

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_CHARS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3005}-\x{30FF}\x{31F0}-\x{31FF}\x{FF66}-\x{FF9F}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and join settings for contamination detection."""

    shingle_words: int = 5
    min_similarity: float = 0.75
    # A larger anchor index falls back to a shuffle join.
    max_broadcast_rows: int = 4_000_000


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each matching (``doc_id``, ``item_id``) pair with its ``similarity``.

    Words are lowercased sequences of letters and digits, or single characters in scripts written
    without spaces. An item shorter than a shingle is a single shingle, so it must match in full.

    A passage is the item's length plus a margin of one eighth on each side. Similarity is the
    fraction of the item's shingle weight found in the best passage, and ``min_similarity`` is
    inclusive. Shingles are weighted by inverse item frequency, so a shared question template does
    not cause a match. ``start_word`` is the 0-based position of the best passage's first shared
    shingle. Ties go to the earliest passage.

    Null texts, null ids and items without words never match. Texts are searched in full regardless
    of length. Rows with the same id are grouped together, other columns are ignored, and either
    DataFrame may be empty.
    """
    weights_df = _build_weighted_shingles(benchmark_df, config.shingle_words)
    docs_df = docs_df.select("doc_id", "text")
    regions_df = _build_candidate_regions(
        docs_df, _find_anchor_matches(docs_df, weights_df, config)
    )
    region_shingles = shingles(col("words"), col("shingle_words"))
    shingles_df = regions_df.select(
        "region",
        "doc_id",
        "item",
        "first",
        posexplode(region_shingles).alias("offset", "shingle"),
    ).withColumn("position", col("first") + col("offset"))
    return (
        _score_passages(
            lookup_join(shingles_df, weights_df, ["item", "shingle"], "region", "inner")
        )
        .filter(col("similarity") >= config.min_similarity)
        .groupBy("doc_id", "item_id")
        .agg(
            F.min(struct((-col("similarity")).alias("negated"), "start_word")).alias(
                "best"
            )
        )
        .select(
            "doc_id",
            "item_id",
            F.abs("best.negated").alias("similarity"),
            "best.start_word",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` matches a benchmark item. Rows with a null ``doc_id`` are kept."""
    contaminated_df = (
        find_contamination(docs_df, benchmark_df, config).select("doc_id").distinct()
    )
    return materialize_and_join(docs_df, contaminated_df, ["doc_id"], "left_anti")


def _tokenize(text_col: str) -> Column:
    word_pattern = f"[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_CHARS}]]+|[{_WORD_CHARS}]"
    return regexp_extract_all(lower(null_to_empty(text_col)), lit(word_pattern), 0)


def _build_weighted_shingles(benchmark_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct item's shingles with their ``weight`` and the item total (``whole``)."""
    n_words = size("words")
    items_df = materialize(
        benchmark_df.select("item_id", _tokenize("text").alias("words"))
        .filter(col("item_id").isNotNull() & (n_words > 0))
        .distinct()
    )
    shingles_df = items_df.select(
        "item_id",
        xxhash64("item_id", "words").alias("item"),
        # The margins allow for inserted words.
        (n_words + 2 * floor(n_words / 8)).cast("int").alias("passage_words"),
        least(n_words, lit(shingle_words)).alias("shingle_words"),
        "words",
    ).withColumn("shingle", explode(shingles(col("words"), col("shingle_words"))))
    shingles_df = materialize(
        shingles_df.groupBy(shingles_df.drop("words").columns).count()
    )
    # Integer weights keep the sums exact, avoiding rounding errors at the similarity threshold.
    idf = F.round(1000 * log1p(items_df.count() / count("*"))).cast("long")
    return materialize(
        lookup_join(
            shingles_df,
            shingles_df.groupBy("shingle").agg(idf.alias("rarity")),
            ["shingle"],
            "item",
        )
        .withColumn("weight", col("count") * col("rarity"))
        .withColumn("whole", F.sum("weight").over(Window.partitionBy("item")))
    )


def _find_anchor_matches(
    docs_df: DataFrame, weights_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each document ``position`` whose shingle hash matches an item's anchor."""
    index_df = materialize(_select_anchors(weights_df, config.min_similarity))
    lengths = sorted(index_df.agg(collect_set("shingle_words")).first()[0]) or [1]
    if index_df.count() <= config.max_broadcast_rows:
        index_df = broadcast(index_df)
    # Unlike ``shingles``, zipped slices support codegen and build no strings.
    names = [f"word{n}" for n in range(lengths[-1])]
    shifted = (
        F.slice("words", n + 1, size("words")).alias(name)
        for n, name in enumerate(names)
    )
    keys = (
        xxhash64(*(col("run")[name] for name in names[:length])) for length in lengths
    )
    return (
        docs_df.select("doc_id", _tokenize("text").alias("words"))
        .select("doc_id", posexplode(arrays_zip(*shifted)).alias("position", "run"))
        .select("doc_id", "position", explode(array(*keys)).alias("key"))
        .join(index_df, "key")
    )


def _select_anchors(weights_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return each item's anchor shingles, hashed into the join key ``key``.

    The most frequent shingles are excluded while their combined weight is too low for a match.
    """
    # Break frequency ties by length, since shorter shingles are likely more common in documents.
    frequency_window = Window.partitionBy("item").orderBy(
        "rarity", F.length("shingle"), "shingle"
    )
    return (
        weights_df.withColumn(
            "share", F.sum("weight").over(frequency_window) / col("whole")
        )
        .filter(col("share") >= min_similarity)
        .withColumn("key", xxhash64(split("shingle", " ")))
        .select("key", "item", "shingle_words", "passage_words")
    )


def _build_candidate_regions(docs_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Extract regions that cover all passages around each group of nearby anchor matches.

    Each region holds the ``words`` starting at position ``first``. It is shorter than three
    passages, no matter how often a document repeats an anchor.
    """
    passage_len = col("passage_words")
    spans_df = (
        anchors_df.groupBy(
            "doc_id", "item", "shingle_words", floor(col("position") / passage_len)
        )
        .agg(
            greatest(F.min(col("position") - passage_len + 1), lit(0)).alias("first"),
            F.max(col("position") + passage_len).alias("end"),
        )
        .groupBy("doc_id")
        .agg(
            collect_list(struct("item", "shingle_words", "first", "end")).alias("spots")
        )
    )

    def slice_region(words: Column, span: Column) -> Column:
        region_words = F.slice(words, span["first"] + 1, span["end"] - span["first"])
        return span.dropFields("end").withField("words", region_words)

    regions = let(
        _tokenize("text"),
        lambda words: transform("spots", lambda span: slice_region(words, span)),
    )
    return materialize(
        materialize_and_join(docs_df, spans_df, ["doc_id"], "inner")
        .select("doc_id", inline(regions))
        .withColumn("region", monotonically_increasing_id())
    )


def _score_passages(matches_df: DataFrame) -> DataFrame:
    """Compute the ``similarity`` of the passage starting at each matched shingle in a region.

    No other passage can score higher, since advancing it to its first matched shingle loses no
    weight. A sweep over start positions adds a shingle's weight once it fits in the passage and its
    previous occurrence has dropped out, so duplicates count once. The weight is subtracted once the
    start passes the shingle.
    """
    position = col("position")
    weight = col("weight")
    prev_position = lag(position).over(
        Window.partitionBy("region", "shingle").orderBy(position)
    )
    earliest_start = position + col("shingle_words") - col("passage_words")

    def make_event(start: Column, is_exit: bool, delta: Column) -> Column:
        fields = {"start_word": start, "leaves": lit(is_exit), "change": delta}
        return struct(*(value.alias(name) for name, value in fields.items()))

    events = array(
        make_event(col("enters"), False, weight), make_event(position, True, -weight)
    )
    sweep_window = Window.partitionBy("region").orderBy("start_word", "leaves")
    running_weight = F.sum("change").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.repartition("region")
        .withColumn("enters", greatest(earliest_start, prev_position + 1))
        .select("region", "doc_id", "item_id", "whole", inline(events))
        .withColumn("similarity", running_weight / col("whole"))
        .filter("leaves")
    )
