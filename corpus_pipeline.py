"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the corpus directory, which contains the training
``labels`` and the ``benchmark`` to exclude. Handling of null, empty, long and duplicate rows
follows the underlying operators, and the filter stages preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from lossbook.llm.arrays import limit_arrow_batch_size
from lossbook.llm.decontamination import drop_contaminated
from lossbook.llm.near_duplicates import drop_near_duplicates
from lossbook.llm.pieces import encode_and_verify, load_piece_model
from lossbook.llm.quality import drop_low_quality, fit_quality_model
from lossbook.llm.queries import read_table
from lossbook.llm.toxicity import drop_toxic, fit_toxicity_model
from lossbook.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and drop low-quality documents."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity classifier chain and drop toxic documents."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, a token count and a round-trip decoding check to each document."""
    limit_arrow_batch_size(spark)
    return encode_and_verify(docs, load_piece_model())


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
