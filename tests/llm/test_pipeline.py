"""End-to-end pipeline tests on a synthetic corpus with one injected defect type per filter stage."""

import random
from itertools import batched

import pytest

import corpus_pipeline
from lossbook.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose, insert_words, write_corpus
from tests.support import make_df, collect_sorted

CLEAN_DOC_COUNT = 200
DEFECT_TYPES = ("quality", "toxicity", "near_duplicates", "decontamination")


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write the corpus and return its directory and the document IDs each stage should remove."""
    rng = random.Random(1)
    items = [prose(rng, 27) for _ in range(5)]
    texts = [prose(rng, rng.randint(100, 200)) for _ in range(CLEAN_DOC_COUNT)]
    texts += [junk(rng, rng.randint(100, 200)) for _ in range(60)]
    texts += [
        insert_words(rng, prose(rng, 140), ["idiot", "scum"] * 2) for _ in range(60)
    ]
    texts += [insert_words(rng, texts[n % 3], ["also"] * (n % 2)) for n in range(60)]
    texts += [f"{prose(rng, 63)} {items[n % 5]} {prose(rng, 45)}" for n in range(60)]
    defect_ids = dict(
        zip(
            DEFECT_TYPES,
            map(set, batched(range(CLEAN_DOC_COUNT, len(texts)), 60)),
            strict=True,
        )
    )
    low_quality_ids = defect_ids["quality"]
    toxic_ids = defect_ids["toxicity"]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(n, text, "north") for n, text in enumerate(texts)],
        labels=[
            (n, int(n not in low_quality_ids), int(n in toxic_ids))
            for n in range(len(texts))
            if n % 4
        ],
        benchmark=list(enumerate(items)),
    )
    return corpus_dir, defect_ids


def test_each_stage_removes_its_defect_type_and_handles_edge_cases(spark, corpus):
    corpus_dir, defect_ids = corpus
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = {doc_id for (doc_id,) in collect_sorted(docs, "doc_id")}
    edge_case_texts = [
        prose(random.Random(2), size) for size in (150, 160, 20_000)
    ] + EDGE_CASE_TEXTS
    edge_case_rows = [
        (-n or None, text, None) for n, text in enumerate(edge_case_texts)
    ] * 2
    docs = docs.union(
        make_df(spark, edge_case_rows, "doc_id bigint, text string, lang string")
    )
    docs = docs.selectExpr(
        "*", "1 AS quality", "2 AS toxic_score", "3 AS kept", "0 AS weight"
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        expected_ids -= defect_ids[name]
        assert docs.columns == columns
        assert collect_sorted(docs.filter("doc_id >= 0"), "doc_id") == sorted(
            zip(expected_ids)
        )


def test_pipeline_tokenizes_exactly_the_clean_documents(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus[0]).filter("n_tokens = size(token_ids)")
    assert collect_sorted(tokens, "doc_id", "round_trip") == [
        (n, True) for n in range(CLEAN_DOC_COUNT)
    ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
