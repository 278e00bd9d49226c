"""Tests for attention model training and scoring, with numerical and token-by-token references."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lossbook.llm.arrays import to_binary_array, sizes_to_offsets
from lossbook.llm.attention import Architecture, ForwardPass, build_windows
from lossbook.llm.lm_scoring import (
    AttentionModel,
    TrainingConfig,
    _WordEncoder,
    fit_attention_model,
    score_texts,
    with_packed_pieces,
)
from lossbook.llm.piece_classes import fit_piece_classes
from lossbook.llm.pieces import load_piece_model
from lossbook.llm.queries import language_model_scores
from lossbook.llm.word_baseline import unigram_scores
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, prose
from tests.support import make_df, collect_sorted

ARCHITECTURE = Architecture(width=4, hidden=6, classes=3, window=7, overlap=3)
VOCAB_SIZE = 9
BOUNDARY_TOKEN_ID = VOCAB_SIZE - 1


def make_float64_weights():
    return {
        name: weight.astype(float)
        for name, weight in ARCHITECTURE.initial_weights(VOCAB_SIZE).items()
    }


@pytest.mark.parametrize("has_huge_scores", [False, True])
def test_gradients_equal_finite_differences(has_huge_scores):
    rng = np.random.default_rng(1)
    weights = make_float64_weights()
    if has_huge_scores:
        weights["query"] *= 1_000
        weights["output"] += 100
    token_ids = rng.integers(VOCAB_SIZE, size=(5, ARCHITECTURE.window))
    classes = rng.integers(ARCHITECTURE.classes, size=(5, ARCHITECTURE.stride))
    loss_mask = rng.random(classes.shape) < 0.8
    gradients = ForwardPass(weights, token_ids, ARCHITECTURE.overlap).gradients(
        classes, loss_mask
    )

    def compute_loss(name, delta):
        forward_pass = ForwardPass(
            weights | {name: weights[name] + delta}, token_ids, ARCHITECTURE.overlap
        )
        return -(forward_pass.log_probabilities(classes) * loss_mask).sum()

    for name, gradient in gradients.items():
        delta = 1e-6 * rng.normal(size=weights[name].shape)
        predicted = (gradient * (delta[token_ids] if name == "pieces" else delta)).sum()
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx(predicted, rel=1e-4)


def test_window_targets_cover_each_token_and_eos_exactly_once():
    sequences = [list(range(100, 100 + size)) for size in (0, 1, 3, 4, 5, 0, 23)]
    offsets = sizes_to_offsets(np.array([len(sequence) for sequence in sequences]))
    windows = build_windows(
        np.array(sum(sequences, [])), offsets, BOUNDARY_TOKEN_ID, ARCHITECTURE
    )
    targets = windows.pieces[:, ARCHITECTURE.overlap + 1 :]
    for i, sequence in enumerate(sequences):
        window_mask = windows.texts == i
        assert targets[window_mask][windows.counted[window_mask]].tolist() == [
            *sequence,
            BOUNDARY_TOKEN_ID,
        ]


def test_batched_scores_match_token_by_token_reference():
    weights = make_float64_weights()
    classes = np.arange(VOCAB_SIZE) % 3
    model = AttentionModel(
        ARCHITECTURE, weights, classes, np.full(VOCAB_SIZE, np.log(1 / 3))
    )

    def compute_probability(context, token_id):
        embeddings = weights["pieces"][context] + weights["places"][: len(context)]
        attention = np.exp(embeddings @ (embeddings[-1] @ weights["query"]))
        attended = attention @ embeddings / attention.sum()
        hidden = np.maximum(
            embeddings[-1] @ weights["own"] + attended @ weights["attended"], 0
        )
        exp_logits = np.exp(hidden @ weights["output"])
        return exp_logits[classes[token_id]] / exp_logits.sum() / 3

    def score_sequence(sequence):
        padded = [*[BOUNDARY_TOKEN_ID] * (ARCHITECTURE.overlap + 1), *sequence]
        return sum(
            np.log10(
                compute_probability(
                    padded[i - i % ARCHITECTURE.stride : i + ARCHITECTURE.overlap + 1],
                    token_id,
                )
            )
            for i, token_id in enumerate([*sequence, BOUNDARY_TOKEN_ID])
        )

    rng = random.Random(2)
    sequences = [
        rng.choices(range(BOUNDARY_TOKEN_ID), k=size) for size in (0, 2, 4, 1_500, 9)
    ]
    offsets = sizes_to_offsets(np.array([len(sequence) for sequence in sequences]))
    result = model.score(
        to_binary_array(np.array(sum(sequences, []), np.uint16), offsets)
    )
    assert result.field("log10_probability").to_pylist() == pytest.approx(
        list(map(score_sequence, sequences))
    )


def test_pieces_with_same_predecessor_share_a_class(spark):
    # Each sequence is piece 0, then 1 or 2, then 3, then 4 or 5. Pieces 6 and 7 never occur.
    sequences = [[0, 1, 3, 4]] * 40 + [[0, 2, 3, 5]] * 10
    rows = [(np.array(sequence, np.uint16).tobytes(),) for sequence in sequences] + [
        (b"",),
        (None,),
    ]
    classes, in_class_log_probs = fit_piece_classes(
        make_df(spark, rows, "packed_pieces binary"), VOCAB_SIZE, 5
    )
    assert classes[1] == classes[2] and classes[4] == classes[5]
    assert len(set(classes[[0, 1, 3, 4, BOUNDARY_TOKEN_ID]])) == 5
    assert np.exp(in_class_log_probs[1] - in_class_log_probs[2]) == pytest.approx(
        40.1 / 10.1
    )
    assert np.bincount(classes, np.exp(in_class_log_probs)) == pytest.approx(np.ones(5))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, large_archive):
    held_out = language_model_scores(spark, large_archive).filter("held_out")
    score, base_score = held_out.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


def test_training_learns_dependencies_that_require_attention(spark):
    # The synthetic texts repeat a word after "and", so the previous token alone cannot predict it.
    rng = random.Random(3)
    vocabulary = "cat dog red blue one two".split()

    def make_text(repeat_word):
        first_words = rng.choices(vocabulary, k=40)
        return " ".join(
            f"{word} and {word if repeat_word else rng.choice(vocabulary)} so"
            for word in first_words
        )

    tokenizer = load_piece_model()
    train_docs = make_df(
        spark, [(n, make_text(True)) for n in range(2_000)], DOCS_SCHEMA
    )
    model = fit_attention_model(
        with_packed_pieces(train_docs, tokenizer),
        tokenizer,
        Architecture(width=16, hidden=32, window=8, overlap=4),
        TrainingConfig(batch_windows=32),
    )
    test_docs = make_df(spark, [(n, make_text(n < 20)) for n in range(40)], DOCS_SCHEMA)
    result = collect_by_id(score_texts(with_packed_pieces(test_docs, tokenizer), model))
    scores = [result[n]["log10_probability"] for n in range(40)]
    assert min(scores[:20]) > max(scores[20:]) + 10

    edge_case_docs = make_df(
        spark,
        [(None, text, "old") for text in EDGE_CASE_TEXTS * 2],
        f"{DOCS_SCHEMA}, n_pieces string",
    )
    scored = score_texts(with_packed_pieces(edge_case_docs, tokenizer), model).collect()
    assert len(scored) == edge_case_docs.count() and all(
        row.log10_probability < 0 for row in scored
    )
    assert {row.n_pieces for row in scored if not row.text} == {1}


def test_unigram_scores_match_for_broadcast_and_join_lookups(spark):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS[:6] * 2, *(prose(rng, 50) for _ in range(30))]
    docs = make_df(
        spark,
        [(None, text, n) for n, text in enumerate(texts)],
        f"{DOCS_SCHEMA}, row int",
    )
    train_docs = docs.filter("row % 3 > 0")
    broadcast_scores, join_scores = (
        collect_sorted(
            unigram_scores(docs, train_docs, max_common_words=limit).drop("doc_id")
        )
        for limit in (10**6, 30)
    )
    assert len(join_scores) == len(texts)
    assert np.allclose(broadcast_scores, join_scores, rtol=1e-12)


def test_forward_pass_does_not_copy_logits():
    architecture = Architecture(classes=2_000)
    weights = architecture.initial_weights(VOCAB_SIZE)
    token_ids = np.zeros((50, architecture.window), int)
    tracemalloc.start()
    try:
        forward_pass = ForwardPass(weights, token_ids, architecture.overlap)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.2 * forward_pass.odds.nbytes


def test_log_probabilities_stay_finite_for_very_low_logits():
    weights = ARCHITECTURE.initial_weights(VOCAB_SIZE)
    weights["output"][:, 0] = -1e4
    forward_pass = ForwardPass(
        weights, np.arange(ARCHITECTURE.window)[None], ARCHITECTURE.overlap
    )
    assert np.isfinite(
        forward_pass.log_probabilities(np.zeros((1, ARCHITECTURE.stride), int))
    ).all()


@pytest.mark.parametrize(("room", "remembered"), [(1, 2), (1_000, 4)])
def test_cached_word_encoding_matches_uncached_encoding(monkeypatch, room, remembered):
    monkeypatch.setattr("lossbook.llm.lm_scoring._REMEMBERED_WORD_BYTES", room)
    tokenizer = load_piece_model()
    encoder = _WordEncoder(tokenizer)
    for words in (
        ["hail", "dented"],
        ["café", "dented", "roofs"],
        [],
        ["roofs", "hail"],
    ):
        words = pa.array(words, pa.string())
        assert encoder.encode(words).to_pylist() == tokenizer.encode(words).to_pylist()
    assert len(encoder.words) == remembered
