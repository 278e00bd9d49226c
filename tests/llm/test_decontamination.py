"""Tests for SimHash and decontamination, using brute-force references and synthetic benchmarks."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import arrays_overlap, col

from lossbook.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from lossbook.llm.simhash import (
    STRIDES_PER_WINDOW,
    block_keys,
    min_span_words,
    compute_window_fingerprints,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, words
from tests.support import make_df, collect_sorted

ITEMS_SCHEMA = "item_id bigint, text string"
STRIDES = (1, 2, 3, 6, 9, 12, 18, 27, 42)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def embed_passage(rng, passage, before=20):
    return " ".join([*words(rng, before), *passage, *words(rng, rng.randrange(3))])


def brute_force_overlaps(docs, items):
    def build_shingles(tokens):
        return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]

    frequencies = Counter(
        shingle for item in items for shingle in set(build_shingles(item))
    )
    idf = {
        shingle: round(1000 * math.log1p(len(items) / count))
        for shingle, count in frequencies.items()
    }
    for doc_id, text in docs:
        doc_shingles = build_shingles(text.split())
        for item_id, item in enumerate(items):
            item_shingles = build_shingles(item)
            if set(item_shingles).isdisjoint(doc_shingles):
                continue
            window_size = len(item_shingles) + 2 * (len(item) // 8)
            windows = (
                set(doc_shingles[i : i + window_size]) for i in range(len(doc_shingles))
            )
            max_overlap = max(
                sum(idf[shingle] for shingle in item_shingles if shingle in window)
                for window in windows
            )
            if (similarity := max_overlap / sum(map(idf.get, item_shingles))) >= 0.75:
                yield doc_id, item_id, similarity


def make_edited_copies(rng, item):
    # Synthetic edits: substituted, deleted, inserted, reordered and repeated words.
    pos = rng.randrange(len(item))
    half = len(item) // 2
    quarter = len(item) // 4
    changed_positions = rng.sample(range(len(item)), 2)
    return [
        [*item[:pos], "changed", *item[pos + 1 :]],
        ["changed" if n in changed_positions else word for n, word in enumerate(item)],
        [*item[:pos], *item[pos + 1 :]],
        [*item[:pos], *words(rng, rng.randint(1, quarter + 2)), *item[pos:]],
        [*item[half:], *item[:half]],
        [*item[:pos], *item[max(pos - quarter, 0) :]],
        item[:half] * 5,
    ]


@pytest.mark.parametrize("strides", [STRIDES, (6, 9)])
def test_fingerprint_is_bitwise_majority_of_window_hashes(spark, strides):
    rng = random.Random(1)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(200)] + [-1] * 200
    df = make_df(spark, [(hashes,), ([],)], "hashes array<bigint>")

    def bitwise_majority(window):
        return to_signed_int64(
            sum(
                1 << n
                for n in range(64)
                if 2 * sum(h >> n & 1 for h in window) > len(window)
            )
        )

    expected = [
        (
            stride,
            start,
            bitwise_majority(hashes[start : start + STRIDES_PER_WINDOW * stride]),
        )
        for stride in strides
        for start in range(0, 401 - STRIDES_PER_WINDOW * stride, stride)
    ]
    assert (
        collect_sorted(compute_window_fingerprints(df, col("hashes"), strides))
        == expected
    )


@pytest.mark.parametrize(("radius", "blocks"), [(7, 4), (3, 4), (5, 3)])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius, blocks):
    rng = random.Random(2)
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(3_000)
    )
    pairs = [
        (to_signed_int64(bits := rng.getrandbits(64)), to_signed_int64(bits ^ mask))
        for mask in masks
    ]
    shares_key = arrays_overlap(
        block_keys(col("a"), blocks), block_keys(col("b"), blocks, radius // blocks)
    )
    assert collect_sorted(
        make_df(spark, [*pairs, (0, -1)], "a bigint, b bigint").filter(~shares_key)
    ) == [(0, -1)]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(max_broadcast_rows=0)])
def test_finds_copies_of_every_length_at_every_offset(spark, matching):
    rng = random.Random(3)
    lengths = sorted(
        {
            max(min_span_words(stride) + delta, 5)
            for stride in STRIDES
            for delta in (-1, 0)
        }
    )
    items = {length: words(rng, length, "south") for length in lengths}
    copies = [
        (length, offset) for length in lengths for offset in range(min(length, 43))
    ]
    docs = [
        (n, embed_passage(rng, items[length], offset).upper().replace(" ", "!! "))
        for n, (length, offset) in enumerate(copies)
    ]
    docs += [(-n, " ".join(words(rng, 300, "south"))) for n in range(1, 30)]
    benchmark = make_df(
        spark, [(n, " ".join(item)) for n, item in items.items()], ITEMS_SCHEMA
    )
    matches = find_contamination(make_df(spark, docs, DOCS_SCHEMA), benchmark, matching)
    expected = [(n, length, 1.0) for n, (length, _) in enumerate(copies)]
    assert collect_sorted(matches, "doc_id", "item_id", "similarity") == expected


def test_edited_and_truncated_copies_match_at_or_above_threshold(spark):
    rng = random.Random(4)
    item = [f"word{i}" for i in range(44)]
    passages = [
        [*item[:22], "changed", *item[23:]],
        [*item[:10], "added", *item[10:]],
        item[:34],
        item[:33],
        item[::-1],
    ]
    docs = [(n, embed_passage(rng, passage)) for n, passage in enumerate(passages)]
    matches = find_contamination(
        make_df(spark, docs, DOCS_SCHEMA),
        make_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA),
    )
    assert collect_sorted(matches, "doc_id", "similarity") == [
        (0, 35 / 40),
        (1, 36 / 40),
        (2, 30 / 40),
    ]


def test_edited_copy_matches_equal_brute_force_at_every_offset(spark):
    rng = random.Random(7)
    template = words(rng, 8, "south")
    items = [
        template + words(rng, length - 8, "south")
        for length in (15, 24, 30, 36, 48, 59)
    ]
    texts = [
        embed_passage(rng, copy, offset)
        for item in items
        for offset in range(75)
        for copy in make_edited_copies(rng, item)
    ]
    docs = list(enumerate(texts))
    benchmark = make_df(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    matches = find_contamination(make_df(spark, docs, DOCS_SCHEMA), benchmark)
    expected = list(brute_force_overlaps(docs, items))
    assert len(docs) / 2 < len(expected) < len(docs)
    assert collect_sorted(matches, "doc_id", "item_id", "similarity") == expected


def test_reports_first_best_match_and_does_not_combine_distant_fragments(spark):
    item = [f"word{i}" for i in range(40)]
    gap = ["gap"] * 30
    texts = [
        (1, [*item[:35], *gap, *item, *gap, *item]),
        (2, [*item[:22], *gap, *item[18:]]),
        (3, item[:22]),
        (3, [*gap[:18], *item[18:]]),
    ]
    docs = make_df(spark, [(n, " ".join(text)) for n, text in texts], DOCS_SCHEMA)
    matches = find_contamination(
        docs, make_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    )
    assert collect_sorted(matches) == [(1, 1, 1.0, 65)]


def test_short_and_unsegmented_items_match_only_in_full(spark):
    # Both the questions and the documents that quote them are synthetic.
    items = [
        "Zorblat",
        "Who built Quenmoor?",
        "Name the red moon",
        "蓝猫住在哪座山上",
        "แมวสีฟ้า",
    ]
    items += ["how many moons has old Quenmoor", "?!", None]
    texts = [
        "zorblat",
        "Quiz: WHO built... Quenmoor? How many moons has old Quenmoor?",
        "Now name the red moon",
        "请问蓝猫住在哪座山上呢",
        "ฉันเห็นแมวสีฟ้าเมื่อวาน",
        "Zorblats?! Who built old Quenmoor? 蓝猫住在海里 Name the red",
    ]
    docs = list(enumerate(texts))
    benchmark = list(enumerate(items))
    matches = find_contamination(
        make_df(spark, docs, DOCS_SCHEMA), make_df(spark, benchmark, ITEMS_SCHEMA)
    )
    expected_starts = [(0, 0, 0), (1, 1, 1), (1, 5, 4), (2, 2, 1), (3, 3, 2), (4, 4, 7)]
    assert collect_sorted(matches) == [
        (doc_id, item_id, 1.0, start) for doc_id, item_id, start in expected_starts
    ]


def test_shared_template_alone_does_not_match(spark):
    rng = random.Random(5)
    template = [f"ask{i}" for i in range(36)]
    items = [[*template, *(f"own{n}x{k}" for k in range(8))] for n in range(40)]
    docs = [(1, embed_passage(rng, template)), (2, embed_passage(rng, items[7]))]
    benchmark = make_df(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    matches = find_contamination(make_df(spark, docs, DOCS_SCHEMA), benchmark)
    assert collect_sorted(matches, "doc_id", "item_id") == [(2, 7)]


def test_drop_contaminated_scans_full_text_and_preserves_clean_rows_and_columns(spark):
    rng = random.Random(6)
    item = words(rng, 20, "south")
    clean_rows = [
        (n, text, "mine", 1) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, "x", "", 2)]
    long_row = (99, embed_passage(rng, item, before=40_000), "mine", 1)
    docs = make_df(
        spark,
        [*clean_rows, long_row, long_row],
        f"{DOCS_SCHEMA}, item_id string, spots int",
    )
    decontaminated = drop_contaminated(
        docs, make_df(spark, [(1, " ".join(item))] * 2, ITEMS_SCHEMA)
    )
    assert sorted(map(repr, collect_sorted(decontaminated))) == sorted(
        map(repr, clean_rows)
    )
