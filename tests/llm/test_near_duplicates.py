"""Tests for SetSketch, and for near-duplicate grouping against brute force on synthetic text."""

import random
from itertools import combinations

import numpy as np
import pytest

from lossbook.llm.arrays import sizes_to_offsets
from lossbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lossbook.llm.setsketch import (
    BASE,
    RATE,
    estimate_similarity,
    merge,
    compute_sketches,
)
from lossbook.llm.shingle_sets import SimilarityConfig, verify_candidate_pairs
from tests.llm.corpus import DOCS_SCHEMA, words
from tests.support import make_df, collect_sorted


def build_sketches(*sets, size=128):
    elements = np.array([element for values in sets for element in values], np.uint64)
    return compute_sketches(
        elements, sizes_to_offsets(np.array([len(values) for values in sets])), size
    )


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.choice([0, 1, 1])] = words(rng, rng.choice([0, 1, 1]))
    return edited


def brute_force_groups(texts):
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in texts
    ]
    groups = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if groups[a] != groups[b] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(n, len(shingles[n]), group, n == group) for n, group in enumerate(groups)]


def test_merged_sketches_equal_sketch_of_union():
    first, second, union, empty = build_sketches(
        range(3), range(2, 5_000), range(5_000), []
    )
    assert (merge(first, second) == union).all()
    assert not empty.any()


@pytest.mark.parametrize("count", [1, 30, 20_000])
def test_registers_estimate_set_cardinality(count):
    (registers,) = build_sketches(range(count), size=1_024)
    assert 1 / (RATE * (BASE ** -registers.astype(float)).mean()) == pytest.approx(
        count, rel=0.12
    )


@pytest.mark.parametrize(
    ("own", "other", "shared"), [(70, 70, 60), (90, 30, 30), (80, 70, 50)]
)
def test_jaccard_estimate_is_accurate_with_no_false_negatives(own, other, shared):
    starts = range(0, 400_000, 1_000)
    first = build_sketches(*(range(start, start + own) for start in starts))
    second = build_sketches(
        *(range(start + own - shared, start + own - shared + other) for start in starts)
    )
    sizes = np.full(len(starts), own), np.full(len(starts), other)
    estimates, evidence = estimate_similarity(first, second, *sizes, threshold=0.75)
    true_jaccard = shared / (own + other - shared)
    assert abs(estimates.mean() - true_jaccard) < 0.015 and estimates.std() < 0.055
    assert evidence.max() < 8 if true_jaccard == 0.75 else np.median(evidence) > 14


@pytest.mark.parametrize("tile_shingles", [2**17, 900])
def test_groups_match_brute_force(spark, tile_shingles):
    rng = random.Random(tile_shingles)
    base_text = words(rng, 150)
    passage = words(rng, 60)
    long_text = words(rng, 400)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 9)) for _ in range(200)]
    texts += [[*passage, *words(rng, rng.randint(6, 40))] for _ in range(100)]
    texts += [long_text[start : start + 100] for start in range(0, 300, 12)]
    texts += [
        apply_random_edits(rng, text, rng.randint(0, 5))
        for text in rng.choices(texts, k=120)
    ]
    rng.shuffle(texts)
    docs = make_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)], DOCS_SCHEMA
    )
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(tile_shingles=tile_shingles)
    )
    assert collect_sorted(groups) == brute_force_groups(texts)


def test_verification_returns_spanning_tree_instead_of_all_pairs(spark):
    base_text = " ".join(words(random.Random(1), 100))
    docs = make_df(spark, [(n, f"{base_text} end{n}") for n in range(300)], DOCS_SCHEMA)
    members = docs.selectExpr("0 AS place", "doc_id", "97 AS n_shingles")
    assert (
        verify_candidate_pairs(members, members, docs, SimilarityConfig()).count()
        == 299
    )


def test_deduplication_handles_ties_duplicate_rows_null_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (1, "a b c d e f g h"),
        (1, "a b c d e f g h"),
        (2, "A B  c d e\nf g"),
        (3, "a b c d e f g x y"),
        (4, "É"),
        (5, "é"),
        (6, None),
        (7, ""),
        (None, "É"),
    ]
    docs = make_df(
        spark,
        [("mine", *row, 0) for row in rows],
        f"version string, {DOCS_SCHEMA}, kept int",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated) == [
        ("mine", *row, 0) for row in (rows[0], *rows[3:])
    ]
