"""Utilities for processing text batches as flat numpy arrays inside Arrow tasks.

Variable-length lists are stored as a values array and an ``offsets`` array: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 2**21
BATCH_BYTES = 2**23
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``distinct``, and ``offsets`` delimit the texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        return hash_strings(self.distinct, prefix_bytes)[self.codes]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    Both the JVM and the Python worker hold a batch and its result off-heap. At Spark's default of
    64 MB, that adds up to hundreds of megabytes per running task.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on whole texts, about ``slice_bytes`` at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply, return_type)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of ``texts``, of about ``slice_bytes`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    yield from (texts[span] for span in split_ranges_by_size(sizes, slice_bytes))
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    # The system pool is the C heap, which also holds numpy's freed arrays.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_ranges_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return one or more consecutive index ranges whose ``sizes`` sum to about ``target_size``."""
    splits = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(sizes)])
    ]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting ``flatten_bytes``. Offsets count elements of ``data``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each value's position within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = parts.values
    offsets = parts.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = sizes_to_offsets(is_word)[offsets]
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = values + _ODD_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array, prefix_bytes: int | None = None) -> np.ndarray:
    """Hash each string to 64 bits by summing the hashes of its (position, byte) pairs."""
    data, offsets = flatten_bytes(strings)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        mix64((list_positions(offsets) * 256 + data).view(np.uint64)), out=sums[1:]
    )
    starts, ends = offsets[:-1], offsets[1:]
    if prefix_bytes:
        ends = np.minimum(ends, starts + prefix_bytes)
    return mix64(sums[ends] - sums[starts] + np.uint64(prefix_bytes or 0))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram in each list, and the offsets of those hashes.

    A non-empty list shorter than ``ngram_size`` produces a single n-gram.
    """
    sizes = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], ngram_size), 0)
    ngram_hashes = padded.copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes[:-shift] += padded[shift:]
    counts = np.maximum(sizes - ngram_size + 1, sizes > 0)
    ngram_offsets = sizes_to_offsets(counts)
    starts = offsets[:-1] + ngram_size * np.arange(len(sizes))
    return (
        ngram_hashes[np.repeat(starts, counts) + list_positions(ngram_offsets)],
        ngram_offsets,
    )


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct values in ascending order, their counts and their offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    run_starts = np.flatnonzero(is_first)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
