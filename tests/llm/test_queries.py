"""Test every query on typical, edge-case and empty corpora, against reference SQL where available."""

import math
import random
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from lossbook.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_columns,
    collect_by_id,
    prose,
    write_corpus,
)
from tests.support import get_physical_plan

# Query -> (source table, SQL definition). Each query returns one row per source row.
QUERIES = {
    queries.near_duplicates: ("documents", "near_duplicates"),
    queries.language_model_scores: ("documents", "unigram_scores"),
    queries.benchmark_contamination: ("documents", None),
    queries.line_quality: ("documents", "text_counts"),
    queries.piece_round_trip: ("documents", None),
    queries.quality_scores: ("documents", None),
    queries.url_verdicts: ("pages", "url_verdicts"),
    queries.languages: ("documents", None),
    queries.main_texts: ("pages", None),
    queries.toxicity_scores: ("documents", None),
}
NULLABLE_COLUMNS = {"token_ids", "rule", "url"}
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://a.net",
    "http://a.net?x=/",
    "http://internet/x",
    "HTTPS://Www.Example.NET/en/1?next=http://example.com/de/",
    "http://badexample.net/en/",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://example.com:80/de/",
    "http://É.casino.org/fr/#top",
    "http://É.casino.org/de/\n",
    "http://" + "a." * 5_000 + "example.com/de/",
]


@pytest.fixture(scope="module")
def corpora(medium_archive, tmp_path_factory):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *(prose(rng, 70) for _ in range(20)),
    ]
    edge_case_corpus = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (n - 3, text, ["north", None][n % 5 == 0]) for n, text in enumerate(texts)
        ],
        labels=[(n, *rng.choices([0, 1, None], k=2)) for n in range(-3, 60)],
        benchmark=[
            (1, texts[-1]),
            (1, texts[-1]),
            (None, texts[-2]),
            *enumerate(EDGE_CASE_TEXTS, 2),
        ],
        pages=[
            (n, url, rng.choice(EDGE_CASE_TEXTS))
            for n, url in enumerate(EDGE_CASE_URLS * 2)
        ],
    )
    empty_corpus = write_corpus(tmp_path_factory.mktemp("empty"))
    return {"ordinary": medium_archive, "odd": edge_case_corpus, "empty": empty_corpus}


@pytest.fixture(scope="module")
def results(spark, corpora):
    """Run all queries concurrently, with automatic broadcast joins disabled for the edge-case corpus."""
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(query, kind):
        return collect_by_id(
            query(no_broadcast_spark if kind == "odd" else spark, corpora[kind])
        )

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        (query, kind): pool.submit(run_query, query, kind)
        for query in QUERIES
        for kind in corpora
    }
    yield lambda query, kind="ordinary": futures[query, kind].result()
    pool.shutdown(cancel_futures=True)


def read_corpus_table(corpus_dir, table_name):
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def fraction_true(outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes)


@pytest.mark.parametrize("kind", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_valid_result_per_input_row(results, corpora, query, kind):
    table_name, sql_name = QUERIES[query]
    rows_by_id = results(query, kind)
    assert len(rows_by_id) == len(read_corpus_table(corpora[kind], table_name))
    for row in rows_by_id.values():
        assert {
            name for name, value in row.items() if value is None
        } <= NULLABLE_COLUMNS
        assert all(
            math.isfinite(value) for value in row.values() if isinstance(value, float)
        )
    if sql_name:
        assert_matches_sql_columns(rows_by_id, sql_name, corpora[kind])


def test_quality_classifier_accuracy_on_held_out_documents(results, medium_archive):
    rows_by_id = results(queries.quality_scores)
    held_out = [
        row
        for row in read_corpus_table(medium_archive, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    assert (
        fraction_true(
            rows_by_id[row["doc_id"]]["predicted"] == row["quality"] for row in held_out
        )
        >= 0.98
    )


def test_line_rules_agree_with_quality_labels(results, medium_archive):
    rows_by_id = results(queries.line_quality)
    labels = read_corpus_table(medium_archive, "labels")
    eligible_labels = [
        row for row in labels if not rows_by_id[row["doc_id"]]["base_failed"]
    ]
    assert (
        fraction_true(
            rows_by_id[row["doc_id"]]["kept"] == row["quality"]
            for row in eligible_labels
        )
        >= 0.98
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())


def test_language_classifier_accuracy_on_held_out_documents(results, medium_archive):
    rows_by_id = results(queries.languages)
    docs = read_corpus_table(medium_archive, "documents")
    held_out = [row for row in docs if rows_by_id[row["doc_id"]]["held_out"]]
    assert (
        fraction_true(
            rows_by_id[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows_by_id.values())


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    results, medium_archive
):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = {
        row["item_id"]: normalize(row["text"])
        for row in read_corpus_table(medium_archive, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_corpus_table(medium_archive, "documents")
    }
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    rows_by_id = results(queries.benchmark_contamination)
    assert {doc_id: row["item_ids"] for doc_id, row in rows_by_id.items()} == expected
    assert any(expected.values())


@pytest.mark.parametrize("kind", ["ordinary", "odd"])
def test_tokenization_round_trips_all_texts(results, kind):
    assert all(
        row["round_trip"] for row in results(queries.piece_round_trip, kind).values()
    )


@pytest.mark.parametrize(
    "query",
    [queries.line_quality, queries.benchmark_contamination, queries.url_verdicts],
)
def test_sql_only_operators_avoid_python_udfs_and_cross_joins(
    spark, corpora, monkeypatch, query
):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget
    write_spy = property(
        lambda df: plans.append(get_physical_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(df_class, "write", write_spy)
    plans.append(get_physical_plan(query(spark, corpora["odd"])))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))
