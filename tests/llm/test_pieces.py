"""Tests for trie lookup and Viterbi search against brute force, and for lossless round trips."""

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lossbook.llm.pieces import (
    encode_and_verify,
    decode_pieces,
    default_model_path,
    load_piece_model,
    build_piece_model,
)
from lossbook.llm.trie import build_trie
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import make_df, collect_sorted

BYTE_PIECES = [(f"<0x{byte:02X}>", None) for byte in range(256)]
fast_settings = settings(max_examples=150, deadline=None, database=None)


def encode_texts(model, *texts):
    return model.encode(pa.array(texts, pa.string())).to_pylist()


@fast_settings
@given(st.lists(st.binary(min_size=1, max_size=3), unique=True), st.binary(max_size=9))
def test_trie_matches_equal_brute_force(keys, noise):
    text = noise + b"".join(keys[:5])
    starts = np.arange(len(text))
    trie = build_trie({key: key_id for key_id, key in enumerate(keys)})
    steps = trie.matches(
        np.frombuffer(text, np.uint8), starts, np.full(len(text), len(text))
    )
    matches = [
        match for ends, values in steps for match in zip(ends, values, strict=True)
    ]
    expected = [
        (start + len(key), key_id)
        for start in starts
        for key_id, key in enumerate(keys)
        if text.startswith(key, start)
    ]
    assert sorted(matches) == sorted(expected)


@fast_settings
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.floats(-9, -0.1), min_size=1
    ),
    st.lists(st.text("abé ü", min_size=1, max_size=14), min_size=1, max_size=4),
)
def test_viterbi_finds_highest_scoring_segmentation(scores, texts):
    model = build_piece_model([*BYTE_PIECES, *scores.items()])
    byte_score = model.scores[0]

    @cache
    def best_score(suffix):
        if not suffix:
            return 0.0
        candidates = [piece for piece in scores if suffix.startswith(piece)]
        fallback_score = byte_score * len(
            suffix[0].replace("▁", " ").encode()
        ) + best_score(suffix[1:])
        return max(
            [
                fallback_score,
                *(
                    scores[piece] + best_score(suffix[len(piece) :])
                    for piece in candidates
                ),
            ]
        )

    for text, ids in zip(texts, encode_texts(model, *texts), strict=True):
        assert math.isclose(
            model.scores[ids].sum(), best_score(f" {text}".replace(" ", "▁"))
        )
    assert model.decode(model.encode(pa.array(texts))).to_pylist() == texts


def test_prefers_total_score_to_longest_match_and_breaks_ties_by_longer_last_piece():
    pieces = [
        ("▁ab", -1.0),
        ("c", -9.0),
        ("▁a", -2.0),
        ("bc", -2.0),
        ("d", -2.0),
        ("bd", -1.0),
    ]
    assert encode_texts(build_piece_model([*pieces, *BYTE_PIECES]), "abc", "abd") == [
        [2, 3],
        [2, 5],
    ]


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="byte pieces"):
        build_piece_model([("a", -1.0)])


@fast_settings
@given(st.lists(st.none() | st.text() | st.text(" ▁\n<s>a")))
def test_arbitrary_text_round_trips(texts):
    model = load_piece_model()
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_sentencepiece_library_decodes_token_ids():
    processor = SentencePieceProcessor(model_file=default_model_path())
    texts = ["Hello world", "  two  spaces\n\tand 𓀀 in bytes ", "<s> is only text"]
    ids = encode_texts(load_piece_model(), *texts)
    assert processor.decode(ids) == texts
    assert [processor.id_to_piece(token_id) for token_id in ids[0]] == [
        "▁Hello",
        "▁world",
    ]


def test_encoding_handles_edge_cases_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, text, "old", "mine") for text in EDGE_CASE_TEXTS * 2]
    docs = make_df(spark, rows, f"{DOCS_SCHEMA}, token_ids string, decoded_text string")
    result = encode_and_verify(docs, load_piece_model()).collect()
    assert [(row.round_trip, row.decoded_text) for row in result] == [
        (True, "mine")
    ] * len(rows)
    assert {row.text: row.token_ids for row in result if not row.n_tokens} == {
        None: None,
        "": [],
    }


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_character(spark):
    model = build_piece_model([*BYTE_PIECES, ("<s>", None), ("▁ok", -1.0)])
    sequences = [[256, 257, 257], [257, 999, -1, None], [0xC3], None]
    encoded_docs = make_df(
        spark, list(enumerate(sequences)), "doc_id int, token_ids array<int>"
    )
    texts = [
        text
        for _, text in collect_sorted(
            decode_pieces(encoded_docs, model), "doc_id", "decoded_text"
        )
    ]
    assert texts == ["ok ok", "ok���", "�", None]
