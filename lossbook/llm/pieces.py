"""SentencePiece encoding (unigram Viterbi) and decoding as shuffle-free Spark transformations."""

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from lossbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    list_positions,
    split_ranges_by_size,
    to_struct_array,
    make_text_udf,
)
from lossbook.llm.columns import with_struct_fields
from lossbook.llm.trie import DoubleArrayTrie, build_trie

SPACE_MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Subtracted from the rarest piece's log score to get the score of a fallback byte.
_FALLBACK_PENALTY = 10.0
# Each distinct word in a slice of texts is segmented once, in chunks of this many bytes.
_LATTICE_BYTES = 2**16
_DECODE_BATCH_IDS = 2**20


@dataclass(frozen=True)
class PieceModel:
    """A subword vocabulary with each piece's surface bytes and log score, indexed by piece id."""

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie
    # True for each byte pair that is never adjacent within a piece. Splitting a text at such pairs
    # does not change its best segmentation, and for most vocabularies yields single words.
    never_joined: np.ndarray

    def __len__(self) -> int:
        return len(self.scores)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text's best segmentation, after prepending a space."""
        data, offsets = flatten_bytes(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + sizes_to_offsets(has_text)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[1:-1] = self.never_joined[_byte_pairs(data)]
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_binary_array(data, split_points).dictionary_encode()
        chunks = split_ranges_by_size(
            pc.binary_length(words.dictionary).to_numpy(), _LATTICE_BYTES
        )
        segmentations = [self._viterbi(words.dictionary[chunk]) for chunk in chunks]
        ids = pa.concat_arrays(segmentations).take(words.indices)
        id_offsets = ids.offsets.take(np.searchsorted(split_points, offsets))
        return pa.ListArray.from_arrays(id_offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, removing the leading space added by encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self)), flat_ids, len(self)
        )
        surfaces = pa.concat_arrays([self.surfaces, pa.array(["�".encode()])])
        data, piece_offsets = flatten_bytes(surfaces.take(lookup_ids))
        offsets = piece_offsets[sizes_to_offsets(_list_sizes(ids))]
        texts = [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in to_binary_array(data, offsets).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _viterbi(self, words: pa.Array) -> pa.ListArray:
        """Segment all words at once, one byte position at a time. Ties go to the longer piece."""
        data, offsets = flatten_bytes(words)
        lengths = pc.binary_length(self.surfaces).to_numpy()
        pos_in_word = list_positions(offsets)
        ends, ids = self._lattice(data, offsets)
        last_byte_pos = pos_in_word.astype(
            np.min_scalar_type(pos_in_word.max(initial=0))
        )[ends - 1]
        order = np.argsort(last_byte_pos, kind="stable")
        ends, ids = ends[order], ids[order]
        starts = ends - lengths[ids]
        # Index 0 holds the empty path, the shared start state for the first piece of every word.
        starts[pos_in_word[starts] == 0] = 0
        best_scores = np.full(len(data) + 1, -np.inf)
        best_scores[0] = 0.0
        path_scores = self.scores[ids]
        step_offsets = sizes_to_offsets(np.bincount(last_byte_pos)).tolist()
        for step in map(slice, step_offsets, step_offsets[1:]):
            path_scores[step] += best_scores[starts[step]]
            np.maximum.at(best_scores, ends[step], path_scores[step])

        best_edges = np.flatnonzero(path_scores == best_scores[ends])
        backpointers = np.zeros(len(data) + 1, np.intp)
        np.maximum.at(backpointers, ends[best_edges], best_edges)
        on_path = np.zeros(len(data) + 1, bool)
        positions = offsets[1:]
        while len(positions := positions[positions > 0]):
            on_path[positions] = True
            positions = starts[backpointers[positions]]
        path = np.flatnonzero(on_path)
        id_offsets = np.searchsorted(path, offsets, side="right").astype(np.int32)
        return pa.ListArray.from_arrays(
            id_offsets, ids[backpointers[path]].astype(np.int32)
        )

    def _lattice(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and id of each fallback byte and matching piece, shortest first."""
        positions = np.arange(len(data))
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        fallback = positions + 1, self.byte_ids[data]
        ends, ids = zip(
            fallback, *self.trie.matches(data, positions, word_ends), strict=True
        )
        return np.concatenate(ends), np.concatenate(ids)


def build_piece_model(pieces: Sequence[tuple[str, float | None]]) -> PieceModel:
    """Build a model from (piece, log score) pairs, ordered by piece id.

    The 256 pieces ``<0x00>`` to ``<0xFF>`` are required as the byte fallback for unmatched text.
    Other pieces without a score are control symbols, never emitted and decoded as empty strings.
    """
    surfaces, byte_ids, surface_to_id = [], {}, {}
    for piece_id, (piece, score) in enumerate(pieces):
        if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif score is None:
            surfaces.append(b"")
        else:
            surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
            surface_to_id[surfaces[-1]] = piece_id
    if len(byte_ids) < 256:
        raise ValueError("The vocabulary needs the 256 byte pieces <0x00> to <0xFF>.")
    text_scores = [pieces[piece_id][1] for piece_id in surface_to_id.values()]
    scores = np.full(len(pieces), min(text_scores, default=0.0) - _FALLBACK_PENALTY)
    scores[list(surface_to_id.values())] = text_scores
    never_joined = np.ones(2**16, bool)
    for surface in surface_to_id:
        never_joined[_byte_pairs(np.frombuffer(surface, np.uint8))] = False
    return PieceModel(
        surfaces=pa.array(surfaces, pa.binary()),
        scores=scores,
        byte_ids=np.array([byte_ids[byte] for byte in range(256)]),
        trie=build_trie(surface_to_id),
        never_joined=never_joined,
    )


def default_model_path() -> str:
    """Return the path of the default model file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@cache
def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model file, or the default model if no path is given.

    Unigram scores are log probabilities and are used unchanged. A BPE model stores integer merge
    ranks instead, so its pieces are assigned log probabilities by Zipf's law, based on their order
    in the file.
    """
    sp = SentencePieceProcessor(model_file=path or default_model_path())
    special_checks = sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte
    ids = range(sp.get_piece_size())
    scores = {
        i: sp.get_score(i) for i in ids if not any(check(i) for check in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = dict(
            zip(scores, np.log(zipf_weights / zipf_weights.sum()).tolist(), strict=True)
        )
    return build_piece_model(
        [(sp.id_to_piece(piece_id), scores.get(piece_id)) for piece_id in ids]
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add or replace ``ids_col`` with the piece ids of the text's highest-scoring segmentation.

    Text is not normalized, so decoding restores it exactly, including a literal ``▁``. Null stays
    null, and empty text gives an empty list. Ties go to the segmentation with the longer last
    piece. Each row is encoded independently, regardless of its length or any duplicates.
    """
    return docs.withColumn(ids_col, make_text_udf(model.encode, "array<int>")(text_col))


def decode_pieces(
    docs: DataFrame,
    model: PieceModel,
    ids_col: str = "token_ids",
    text_col: str = "decoded_text",
) -> DataFrame:
    """Add or replace ``text_col`` with the concatenated pieces, converting markers to spaces.

    Null stays null, and an empty list gives an empty string. Null ids, unknown ids and invalid
    UTF-8 bytes become U+FFFD.
    """

    def decode(batch: pa.Array) -> pa.Array:
        chunks = split_ranges_by_size(_list_sizes(batch), _DECODE_BATCH_IDS)
        return pa.concat_arrays([model.decode(batch[chunk]) for chunk in chunks])

    return docs.withColumn(text_col, arrow_udf(decode, "string")(ids_col))


def encode_and_verify(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` (0 for null) and ``round_trip``.

    ``round_trip`` is true if decoding the ids restores the text. Encoding and decoding share one
    UDF, because two UDFs would keep twice as many Python workers in each executor's memory.
    """

    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        round_trip_ok = pc.equal(model.decode(ids), texts).fill_null(True)
        token_counts = _list_sizes(ids).astype(np.int64)
        return to_struct_array(
            token_ids=ids, n_tokens=token_counts, round_trip=round_trip_ok
        )

    return_schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return with_struct_fields(
        docs, make_text_udf(encode_and_check, return_schema)(text_col)
    )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _list_sizes(ids: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(ids).fill_null(0).to_numpy()
