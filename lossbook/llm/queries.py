"""Queries that run the text operators on a corpus directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    sort_array,
    struct,
)

from lossbook.llm.arrays import limit_arrow_batch_size
from lossbook.llm.decontamination import find_contamination
from lossbook.llm.language import fit_language_model, identify_language
from lossbook.llm.line_rules import RULES, clean_lines, with_text_counts
from lossbook.llm.lm_scoring import fit_attention_model, score_texts, with_packed_pieces
from lossbook.llm.near_duplicates import find_near_duplicate_groups
from lossbook.llm.pieces import encode_and_verify, load_piece_model
from lossbook.llm.quality import fit_quality_model, score_quality
from lossbook.llm.style_tree import extract_main_text
from lossbook.llm.toxicity import fit_toxicity_model, score_toxicity
from lossbook.llm.training import in_fold
from lossbook.llm.urls import build_keyword_blocklist, apply_url_rules
from lossbook.llm.word_baseline import unigram_scores
from lossbook.sources.scratch import materialize

# URL filtering rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table after configuring the session with ``limit_arrow_batch_size``."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def line_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts, its text with failing lines removed, and a ``kept`` flag.

    Documents with fewer than 50 words, or over half their words in repeated n-grams, always fail.
    """
    docs = clean_lines(with_text_counts(read_table(spark, corpus_dir, "documents")))
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    return docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        *(f"n_{rule}_lines" for rule in RULES),
        "lost_share",
        "clean_text",
    )


def piece_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text."""
    docs = encode_and_verify(
        read_table(spark, corpus_dir, "documents"), load_piece_model()
    )
    return docs.select("doc_id", "token_ids", "n_tokens", "round_trip")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their maximum similarity."""
    docs = read_table(spark, corpus_dir, "documents")
    matches = (
        find_contamination(docs, read_table(spark, corpus_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(collect_list("item_id").alias("ids"), F.max("similarity").alias("best"))
    )
    return docs.join(matches, "doc_id", "left").select(
        "doc_id",
        col("ids").isNotNull().alias("contaminated"),
        coalesce(sort_array("ids"), array()).alias("item_ids"),
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    score = col("quality_score")
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a domain blocklist."""
    pages = read_table(spark, corpus_dir, "pages")
    entries = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(0, 1, 1, 1).select(
        inline(entries).alias("verdict", "host", "path")
    )
    verdicts = apply_url_rules(pages, rules, build_keyword_blocklist(pages))
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocklisted")


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups and flag the one to keep in each group."""
    return find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the corpus from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(2, 4)
    return identify_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("margin").alias("score"),
        col("language").alias("accepted_lang"),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word-unigram and attention models.

    A tenth of the documents is held out when training both models.
    """
    docs = read_table(spark, corpus_dir, "documents")
    docs = docs.select("doc_id", in_fold(0, 10).alias("held_out"), "text")
    tokenizer = load_piece_model()
    encoded = materialize(with_packed_pieces(docs, tokenizer).drop("text"))
    scores = score_texts(
        encoded, fit_attention_model(encoded.filter("not held_out"), tokenizer)
    )
    return unigram_scores(docs, docs.filter("not held_out")).join(
        scores.select("doc_id", col("log10_probability").alias("score"), "n_pieces"),
        "doc_id",
    )


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's article text, removing the site template and other boilerplate."""
    return extract_main_text(read_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity flag with its overall and per-category probabilities."""
    docs = read_table(spark, corpus_dir, "documents")
    model = fit_toxicity_model(docs, read_table(spark, corpus_dir, "labels"))
    score_cols = (f"{label}_score" for label in reversed(model.labels))
    return score_toxicity(docs, model).select("doc_id", "is_toxic", *score_cols)
