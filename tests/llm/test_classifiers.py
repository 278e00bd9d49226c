"""The quality, toxicity and language models on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from lossbook.llm import chain, queries
from lossbook.llm.additive import Boosting, fit_additive_model
from lossbook.llm.chain import SparseRows, fit_chain, predict_chain
from lossbook.llm.language import LanguageModel, fit_language_model, identify_language
from lossbook.llm.quality import drop_low_quality, fit_quality_model, score_quality
from lossbook.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from lossbook.llm.training import sample_labelled_docs
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    VOCABULARIES,
    collect_by_id,
    junk,
    prose,
    insert_words,
    write_corpus,
)
from tests.support import make_df, collect_sorted

ABUSIVE_WORDS = {
    "insult": ["idiot", "Moron,", "LOSER"],
    "threat": ["kill", "stab"],
    "unlisted": ["grumwalé", "grumwalix", "grumwalot"],
}


def to_sparse(dense):
    rows, columns = np.nonzero(dense)
    return SparseRows(rows, columns, dense[rows, columns].astype(float), dense.shape)


def make_edge_case_df(spark, clashing):
    rows = [(None, text, "old") for text in EDGE_CASE_TEXTS * 2]
    return make_df(spark, rows, f"{DOCS_SCHEMA}, {clashing} string")


def test_samples_are_bounded_per_class_and_weighted_back(spark):
    docs = spark.range(3_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(4_000).selectExpr(
        "id AS doc_id", "if(id < 1000, NULL, id < 1020) AS y"
    )
    sample = sample_labelled_docs(
        docs.union(docs), labels.union(labels), "y", max_per_class=50
    )
    sizes = sample.groupBy("y").agg(count_distinct("text"), F.round(F.sum("weight")))
    assert collect_sorted(sizes) == [(False, 50, 1_980), (True, 20, 20)]


def test_only_pair_tables_can_learn_an_interaction():
    rows = np.random.default_rng(1).normal(size=(4_000, 4))
    labels = ((rows[:, 1] > 0) != (rows[:, 3] > 0)).astype(float)

    def fitted(pairs):
        model = fit_additive_model(
            rows[:3000], labels[:3000], np.ones(3000), Boosting(pairs=pairs)
        )
        return (
            model,
            ((model.probabilities(rows[3000:]) >= 0.5) == labels[3000:]).mean(),
        )

    model, accuracy = fitted(pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert fitted(pairs=0)[1] < 0.6 and accuracy > 0.95


def test_a_feature_table_follows_a_bent_curve():
    rows = np.column_stack([np.linspace(-2, 2, 2_000), np.zeros(2_000)])
    model = fit_additive_model(
        rows, (abs(rows[:, 0]) < 1).astype(float), np.ones(2_000)
    )
    assert model.probabilities(
        np.array([[-9, 0], [0, 0], [9, 5]])
    ).round().tolist() == [0, 1, 0]


def test_quality_is_learned_and_odd_rows_are_scored(spark):
    chance = random.Random(1)
    texts = [
        (junk if n % 4 == 0 else prose)(chance, chance.randint(30, 300))
        for n in range(400)
    ]
    docs = make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)
    labels = make_df(
        spark, [(n, int(n % 4 > 0)) for n in range(200)], "doc_id bigint, quality int"
    )
    model = fit_quality_model(docs, labels)
    assert collect_sorted(drop_low_quality(docs, model), "doc_id") == [
        (n,) for n in range(400) if n % 4
    ]

    scored = collect_sorted(
        score_quality(make_edge_case_df(spark, "quality_score"), model).drop("doc_id")
    )
    assert len(scored) == 2 * len(set(scored)) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for _, score in scored)
    assert dict(scored)[None] == dict(scored)[""]


def test_held_out_labels_change_no_score(spark, tmp_path):
    chance = random.Random(2)
    names = list(VOCABULARIES)
    texts = [
        prose(chance, 60, names[n % 3]) if n % 5 else junk(chance, 60)
        for n in range(90)
    ]

    def scores(query, folder, changed=()):
        documents = [
            (n, t, "other" if n in changed else names[n % 3])
            for n, t in enumerate(texts)
        ]
        labels = [(n, int((n % 5 > 0) != (n in changed)), 0) for n in range(90)]
        corpus = write_corpus(tmp_path / folder, documents=documents, labels=labels)
        return collect_by_id(query(spark, corpus))

    for query in (queries.quality_scores, queries.languages):
        before = scores(query, "plain")
        held_out = {number for number, row in before.items() if row["held_out"]}
        assert held_out and scores(query, query.__name__, held_out) == before


def test_a_later_link_learns_from_probabilities_of_models_that_never_saw_the_row(
    monkeypatch,
):
    # Ten groups of copies, each with a feature of its own, which only memorizing can exploit.
    groups = np.repeat(np.arange(10), 30)
    features = to_sparse(np.eye(10)[groups])
    labels = np.column_stack([groups < 3] * 2)
    given, inputs = [], chain._inputs
    monkeypatch.setattr(
        chain, "_inputs", lambda *parts: given.append(parts[2]) or inputs(*parts)
    )
    links = fit_chain(features, labels, np.ones(300), groups)
    assert given[-1][groups < 3].max() < 0.5
    assert predict_chain(links, features)[groups < 3, 0].min() > 0.9


def test_a_later_link_can_rest_on_an_earlier_label_alone():
    first = np.arange(600) % 4 == 0
    features = to_sparse(first[:, None])
    links = fit_chain(
        features, np.column_stack([first, ~first]), np.ones(600), np.arange(600)
    )
    assert len(links[1].columns) == 0
    assert ((predict_chain(links, features)[:, 1] > 0.5) == ~first).all()


def test_toxicity_and_its_categories_are_learned(spark):
    chance = random.Random(3)
    kinds = [[*ABUSIVE_WORDS, *[None] * 7][n % 10] for n in range(900)]
    texts = [
        insert_words(
            chance,
            prose(chance, 120),
            chance.choices(ABUSIVE_WORDS[kind], k=4) if kind else [],
        )
        for kind in kinds
    ]
    docs = make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)
    known = [
        (n, int(bool(kind)), kind == "threat" or None)
        for n, kind in enumerate(kinds[:600])
    ]
    labels = make_df(
        spark, [*known, (None, 1, None)], "doc_id bigint, toxic int, threat boolean"
    )
    model = fit_toxicity_model(
        docs, labels, ["threat", "insult"], {"insult": ["idiot", "moron"]}
    )
    found = collect_by_id(score_toxicity(docs.filter("doc_id >= 600"), model))
    for number, row in found.items():
        assert row["is_toxic"] == bool(kinds[number])
        for category in ("threat", "insult"):
            assert (row[f"{category}_score"] > 0.5) == (kinds[number] == category)

    odd = make_edge_case_df(spark, "toxic_score")
    assert (
        collect_sorted(score_toxicity(odd, model), "is_toxic")
        == [(False,)] * odd.count()
    )
    assert collect_sorted(drop_toxic(odd, model)) == collect_sorted(odd)
    late = make_df(
        spark, [(1, prose(chance, 20_000) + " idiot moron loser" * 60)], DOCS_SCHEMA
    )
    assert drop_toxic(late, model).isEmpty()


@pytest.fixture(scope="module")
def language_model(spark):
    chance = random.Random(4)
    names = [*VOCABULARIES, "south", None] * 40
    rows = [
        (n, prose(chance, 150, name or "east"), name) for n, name in enumerate(names)
    ]
    return fit_language_model(make_df(spark, rows, f"{DOCS_SCHEMA}, lang string"))


def test_languages_are_told_apart_on_whole_texts(spark, language_model):
    chance = random.Random(5)
    rows = [
        (name, prose(chance, size, name))
        for name in VOCABULARIES
        for size in (8, 80, 8_000)
    ]
    rows.append(
        ("east", f"{prose(chance, 2_000, 'north')} {prose(chance, 9_000, 'east')}")
    )
    found = identify_language(
        make_df(spark, rows, "truth string, text string"), language_model
    )
    assert all(row.truth == row.lang_pred == row.language for row in found.collect())
    assert next(iter(language_model.dictionaries)) == "south"


def test_narrow_margins_are_rejected_and_ties_go_to_the_commoner_language(
    spark, language_model
):
    twins = LanguageModel(
        dict.fromkeys(["common", "rare"], language_model.dictionaries["north"])
    )
    found = identify_language(
        make_df(spark, [(1, prose(random.Random(6), 80))], DOCS_SCHEMA), twins
    )
    assert collect_sorted(found, "lang_pred", "margin", "language") == [
        ("common", 0.0, "und")
    ]


def test_only_texts_without_letters_get_no_language(spark, language_model):
    found = identify_language(
        make_edge_case_df(spark, "margin"), language_model
    ).collect()
    assert len(found) == 2 * len(EDGE_CASE_TEXTS)
    for row in found:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
