"""Tests for line filtering rules on synthetic text."""

from lossbook.llm.line_rules import RULES, LineRules, clean_lines, with_text_counts
from tests.llm.corpus import DOCS_SCHEMA, collect_by_id
from tests.support import make_df, get_physical_plan, collect_sorted

SENTENCE = "The road was wet that night."
LINE_CASES = {
    SENTENCE: None,
    '  She asked, "Really?"\r': None,
    "雨が降った。": None,
    "Three things were found:": None,
    "It rained all day and all night. The river": None,
    "Pick red | green | blue, whichever of the three suits the rest of the room best.": None,
    f"{SENTENCE * 8} The privacy policy was never read.": None,
    "All Rights Reserved.": "boilerplate",
    "© 2024 Some Firm | Imprint | Jobs": "boilerplate",
    "News | Sport | Weather today | Jobs.": "navigation",
    "Home > Cars > Used": "navigation",
    "Read more...": "navigation",
    "a heading without an end": "punctuation",
    "Version 2.5 of the form": "punctuation",
    "Yes. and then a long tail of words that never ends": "punctuation",
    "BUY!! NOW!! AND WIN!!": "punctuation",
}


def test_removed_lines_are_counted_under_first_failing_rule(spark):
    result = collect_by_id(
        clean_lines(make_df(spark, list(zip(LINE_CASES)), "text string"))
    )
    for line, rule in LINE_CASES.items():
        assert [name for name in RULES if result[line][f"n_{name}_lines"]] == [
            rule
        ] * bool(rule)
        assert result[line]["clean_text"] == ("" if rule else line)


def test_documents_are_rejected_only_above_max_lost_share(spark):
    texts = ["Kept.\n\nlost1", "Kept.\nlost12", None, "", " \n ", "Fine.\n" * 50_000]
    docs = make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)
    assert collect_sorted(clean_lines(docs), "doc_id", "clean_text", "kept") == [
        (0, "Kept.\n", True),
        (1, "Kept.", False),
        (2, "", False),
        (3, "", False),
        (4, " \n ", False),
        (5, texts[5], True),
    ]
    lenient_rules = LineRules(
        max_lost_share=0.6, boilerplate_phrases=(), navigation_labels=()
    )
    assert collect_sorted(
        clean_lines(docs, lenient_rules).filter("kept"), "doc_id"
    ) == [(0,), (1,), (5,)]


def test_text_counts_match_hand_computed_values(spark):
    docs = make_df(spark, [(1, "a b c\nx\na b c\n\n\n#é😀 a b")], DOCS_SCHEMA)
    assert collect_sorted(with_text_counts(docs).drop("doc_id", "text")) == [
        (10, 12, 1, 1, 6)
    ]


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(spark):
    rows = [(None, SENTENCE, "old", "old", "mine")] * 2
    docs = make_df(
        spark, rows, f"{DOCS_SCHEMA}, KEPT string, n_words string, _record string"
    )
    result = clean_lines(with_text_counts(docs))
    assert (
        collect_sorted(result, "kept", "n_words", "_record") == [(True, 6, "mine")] * 2
    )


def test_plan_has_no_shuffle(spark, small_archive):
    docs = spark.read.parquet(f"{small_archive}/documents.parquet")
    assert "Exchange" not in get_physical_plan(clean_lines(with_text_counts(docs)))
