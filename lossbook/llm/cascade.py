"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level stores the listed keys. Each later level stores the false positives of the previous
level, until none remain. Construction and lookups use only Spark SQL.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lossbook.functions.literals import collection_literal
from lossbook.llm.columns import let
from lossbook.sources.scratch import materialize

# Caps each level's false positive rate at about 1 in 2**4. A higher rate would make the cascade
# slightly smaller but add levels, and each level costs a Spark job.
_MIN_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level: its ``seed``, number of hash functions and bit array as 64-bit words."""

    seed: int
    hashes: int
    words: list[int]

    def accepts(self, key: Column) -> Column:
        """Return true for every inserted key, with occasional false positives."""
        bits = _bit_positions(key, self.seed, self.hashes, len(self.words))
        return let(
            collection_literal(self.words, "array<bigint>"),
            lambda words: reduce(
                and_, (getbit(words[_word_index(pos)], pos % 64) == 1 for pos in bits)
            ),
        )


@dataclass(frozen=True)
class FilterCascade:
    """An ordered sequence of Bloom filters. Even-indexed levels store listed keys."""

    levels: tuple[BloomFilter, ...]

    @property
    def size_bytes(self) -> int:
        """The total size of the bit arrays, in bytes."""
        return 8 * sum(len(level.words) for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is listed: exact within the universe, and false for null."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = 2**25
) -> FilterCascade:
    """Build a cascade that encodes which keys of ``universe`` are in ``listed``.

    Both DataFrames need a string column ``key``, and either may be empty. Null and duplicate keys
    are ignored. The cascade takes a few bytes per listed key that occurs in the universe. It is
    embedded in query plans as a literal, so exceeding ``max_bytes`` raises ``ValueError`` before
    the bits are collected.
    """
    tagged_df = listed.select("key", lit(True).alias("listed")).unionByName(
        universe.select("key", lit(False).alias("listed"))
    )
    remaining_df = (
        tagged_df.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(bool_or("listed").alias("listed"), bool_or(~col("listed")).alias("occurs"))
        .filter("occurs")
        .drop("occurs")
    )
    cascade = FilterCascade(())
    while True:
        remaining_df = materialize(remaining_df)
        is_member = col("listed") == (len(cascade.levels) % 2 == 0)
        n_members, n_others = remaining_df.agg(
            count_if(is_member), count_if(~is_member)
        ).first()
        if not n_members:
            return cascade
        n_hashes = max(_MIN_HASHES, math.ceil(math.log2(max(n_others, 1) / n_members)))
        n_words = math.ceil(n_members * n_hashes / math.log(2) / 64)
        if cascade.size_bytes + 8 * n_words > max_bytes:
            raise ValueError(
                f"The listed keys need a cascade of more than {max_bytes} bytes."
            )
        level = _build_bloom_filter(
            remaining_df.filter(is_member), len(cascade.levels), n_hashes, n_words
        )
        cascade = FilterCascade((*cascade.levels, level))
        remaining_df = remaining_df.filter(is_member | level.accepts(col("key")))


def _build_bloom_filter(
    keys_df: DataFrame, seed: int, n_hashes: int, n_words: int
) -> BloomFilter:
    positions = explode(array(*_bit_positions(col("key"), seed, n_hashes, n_words)))
    words_df = (
        keys_df.select(positions.alias("position"))
        .groupBy(_word_index(col("position")))
        .agg(expr("bit_or(shiftleft(1L, int(position % 64)))"))
    )
    words = dict(words_df.collect())
    return BloomFilter(seed, n_hashes, [words.get(i, 0) for i in range(n_words)])


def _bit_positions(key: Column, seed: int, n_hashes: int, n_words: int) -> list[Column]:
    return [
        pmod(xxhash64(lit(seed), lit(n), key), 64 * n_words) for n in range(n_hashes)
    ]


def _word_index(position: Column) -> Column:
    return shiftright(position, 6).cast("int")
