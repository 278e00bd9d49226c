"""SimHash fingerprints of word windows and their multi-index Hamming keys, in Spark SQL."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lossbook.llm.columns import let, window_starts

STRIDES_PER_WINDOW = 3

# A window's 64 one-byte counters are packed into eight longs. This selects each byte's lowest bit.
_BYTE_LSB_MASK = 0x0101010101010101
_LANES = range(8)
# Words up to this length are so common that they would give many windows the same fingerprint.
_SHORT_WORD_BYTES = 3


def min_span_words(stride: int) -> int:
    """Return the minimum span, in words, that contains a full window at any offset in a text."""
    return stride * (STRIDES_PER_WINDOW + 1)


def feature_hashes(words: Column) -> Column:
    """Hash every word except the last, combining short words with the following word."""

    def hash_word(word: Column, next_word: Column) -> Column:
        return xxhash64(word, when(octet_length(word) <= _SHORT_WORD_BYTES, next_word))

    def hash_words(tokens: Column) -> Column:
        count = greatest(F.size(tokens) - 1, lit(0))
        return zip_with(F.slice(tokens, 1, count), F.slice(tokens, 2, count), hash_word)

    return let(words, hash_words)


def compute_window_fingerprints(
    df: DataFrame, hashes: Column, strides: Sequence[int], *keep_cols: str
) -> DataFrame:
    """Compute the SimHash (strict bitwise majority) of each sliding window of ``hashes``.

    Windows start at every multiple of each stride, and strides must not exceed 42. Returns
    ``keep_cols``, ``stride``, the zero-based ``position`` and ``fingerprint``.

    Higher-order array functions are interpreted, so they count each stride-length segment only
    once. Summing a window's segments and taking the majority run in generated code.
    """
    segments = col("stretches")
    parts = [f"part{n}" for n in range(STRIDES_PER_WINDOW)]
    n_windows = greatest(F.size(segments) - (STRIDES_PER_WINDOW - 1), lit(0))
    slices = (
        F.slice(segments, n + 1, n_windows).alias(name) for n, name in enumerate(parts)
    )
    # With this bias, a counter reaches 64 (setting bit 6) exactly when it holds a strict majority.
    bias = (63 - shiftright(col("stride") * STRIDES_PER_WINDOW, 1)) * _BYTE_LSB_MASK
    lanes = (
        sum((col(f"window.{part}.c{k}") for part in parts), col("bias")) for k in _LANES
    )
    bits = (shiftright(lane, 6).bitwiseAND(_BYTE_LSB_MASK) for lane in lanes)
    majority = reduce(lambda acc, x: acc.bitwiseOR(x), map(shiftleft, bits, _LANES))
    return (
        df.select(
            *keep_cols,
            inline(let(hashes, lambda arr: _segment_bit_counts(arr, strides))),
        )
        .withColumn("bias", bias)
        .select("*", posexplode(arrays_zip(*slices)).alias("number", "window"))
        .withColumns(
            {"position": col("number") * col("stride"), "fingerprint": majority}
        )
        .select(*keep_cols, "stride", "position", "fingerprint")
    )


def block_keys(fingerprint: Column, n_blocks: int, max_flips: int = 0) -> Column:
    """Return a key for each fingerprint block and each variant with up to ``max_flips`` bit flips.

    Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // n_blocks``
    bits in some block. With that many flips on one side and none on the other, they must share a
    key (Norouzi, Punjani and Fleet, CVPR 2012). Requires at least two blocks.
    """

    def build_keys(block_idx: int, low: int, high: int) -> list[Column]:
        block = shiftrightunsigned(fingerprint, low).bitwiseAND(2 ** (high - low) - 1)
        flips = (
            bits
            for n in range(max_flips + 1)
            for bits in combinations(range(high - low), n)
        )
        masks = [(block_idx << 32) + sum(1 << bit for bit in bits) for bits in flips]
        return [block.bitwiseXOR(mask) for mask in masks]

    bounds = pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    return array(
        *(key for i, span in enumerate(bounds) for key in build_keys(i, *span))
    )


def _segment_bit_counts(hashes: Column, strides: Sequence[int]) -> Column:
    """For each stride, count the set bits at each position in every stride-length segment."""

    def extract_lane_bits(value: Column, lane: int) -> Column:
        return shiftright(value, lane).bitwiseAND(_BYTE_LSB_MASK)

    def roll_up(base_counts: Column, stride: int) -> Column:
        merged = _group_sums(
            base_counts, stride // base_stride, lambda x, lane: x[f"c{lane}"]
        )
        segments = merged if stride > base_stride else base_counts
        return struct(lit(stride).alias("stride"), segments.alias("stretches"))

    base_stride = math.gcd(*strides)
    return let(
        _group_sums(hashes, base_stride, extract_lane_bits),
        lambda base_counts: array(
            *(roll_up(base_counts, stride) for stride in strides)
        ),
    )


def _group_sums(
    values: Column, size: int, count_fn: Callable[[Column, int], Column]
) -> Column:
    """Sum the per-lane counts over each group of ``size`` consecutive values."""

    def build_lane_struct(lane_fn: Callable[[int], Column]) -> Column:
        return struct(*(lane_fn(k).alias(f"c{k}") for k in _LANES))

    def accumulate(acc: Column, value: Column) -> Column:
        return build_lane_struct(lambda k: acc[f"c{k}"] + count_fn(value, k))

    zeros = build_lane_struct(lambda _: lit(0).cast("long"))
    return transform(
        window_starts(values, size, size),
        lambda start: aggregate(F.slice(values, start, size), zeros, accumulate),
    )
