"""Compression-based language identification.

A text compresses best with a dictionary of its own language. Each language gets a Zstandard
raw-content dictionary of its top words by document frequency. The predicted language is the one
with the smallest compressed size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from lossbook.llm.arrays import to_struct_array, make_text_udf
from lossbook.llm.columns import with_struct_fields
from lossbook.llm.training import sample_labelled_docs

UNDETERMINED = "und"

# Texts are compressed in frames of this size. In a longer frame, the start of the text would act
# as the dictionary and the remainder would no longer affect the prediction.
_FRAME_BYTES = 4096
# Zstandard stores a frame uncompressed when the savings are small, which would make short texts
# tie across languages. Zero padding always saves enough to force compression.
_PADDING = bytes(40)
_LEVEL = 5
_SLICE_BYTES = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries, ordered from most to least common language."""

    dictionaries: dict[str, bytes]

    def compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return the compressed size in bytes of each text (rows) per dictionary (columns)."""
        text_indices, frames = [], []
        for text_idx, text in enumerate(
            texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ):
            for start in range(0, len(text), _FRAME_BYTES):
                text_indices.append(text_idx)
                frames.append(text[start : start + _FRAME_BYTES] + _PADDING)
        sizes = np.zeros((len(texts), len(self.dictionaries)))
        for lang_idx, dict_bytes in enumerate(self.dictionaries.values()):
            compress = _build_compressor(dict_bytes).compress
            np.add.at(
                sizes[:, lang_idx],
                text_indices,
                [len(compress(frame)) for frame in frames],
            )
        return sizes

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and its relative margin over the runner-up."""
        sizes = self.compressed_sizes(texts)
        has_text = sizes.any(axis=1)
        best_idx = np.full(len(texts), -1)
        margin = has_text.astype(float)
        if has_text.any():
            best_idx[has_text] = sizes[has_text].argmin(axis=1)
        if len(self.dictionaries) > 1:
            sorted_sizes = np.sort(sizes[has_text])
            margin[has_text] = 1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]
        labels = np.array([*self.dictionaries, UNDETERMINED], object)
        return to_struct_array(
            lang_pred=pa.array(labels[best_idx], pa.string()), margin=margin
        )


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_documents_per_language: int = 2_000,
    max_dictionary_words: int = 8_000,
) -> LanguageModel:
    """Build a dictionary for each value of ``label_col`` from a bounded sample of its documents.

    Rows with no id, no label or no letters are ignored. If no rows remain, the model is empty.
    """
    sample = sample_labelled_docs(docs, docs, label_col, max_documents_per_language)
    words = array_distinct(split(trim(_normalize_text("text")), " "))
    doc_freqs = (
        sample.select(
            col(label_col).alias("language"), explode(words).alias("word"), "weight"
        )
        .groupBy("language", "word")
        .agg(count("*").alias("documents"), F.max("weight").alias("weight"))
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("documents"), "word")
    )
    # Put the most frequent words last, where back-references to them are cheapest to encode.
    top_words = sort_array(collect_list(struct("rank", "word")), asc=False)["word"]
    languages = (
        doc_freqs.filter(octet_length("word") <= _FRAME_BYTES)
        .withColumn("rank", rank)
        .filter(col("rank") <= max_dictionary_words)
        .groupBy("language")
        .agg(
            (-F.sum("documents") * F.max("weight")).alias("rarity"),
            top_words.alias("words"),
        )
        .select("rarity", "language", array_join("words", " "))
    )
    rows_by_frequency = sorted(languages.collect())
    return LanguageModel(
        {lang: f" {text} ".encode() for _, lang, text in rows_by_frequency}
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = 0.03,
    text_col: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``margin`` from 0 to 1, and ``language``.

    ``language`` is the prediction, or ``und`` if the margin is below ``min_margin``, as happens for
    mixed or very short texts. Ties resolve to the more common language, with margin 0. Both
    language columns are ``und`` if the text is null or has no letters, or if the model is empty.
    Each row is classified independently on its full text. Existing output columns are overwritten.
    """
    classify = make_text_udf(
        model.classify, "lang_pred string, margin double", _SLICE_BYTES
    )
    language = when(col("margin") >= min_margin, col("lang_pred")).otherwise(
        UNDETERMINED
    )
    return with_struct_fields(docs, classify(_normalize_text(text_col))).withColumn(
        "language", language
    )


def _normalize_text(text_col: str) -> Column:
    """Return lowercased alphabetic words, each surrounded by spaces, or null if there are none."""
    padded = concat(lit(" "), lower(text_col), lit(" "))
    return when(
        col(text_col).rlike(r"\p{L}"), regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")
    )


def _build_compressor(dict_bytes: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_FRAME_BYTES,
        dict_size=2**16,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
