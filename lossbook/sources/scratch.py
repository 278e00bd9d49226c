"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path that is accessible to all executors."""
    return f"{_shared_root(spark).rstrip('/')}/lossbook/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in shared scratch storage and return a scan of the result.

    The copy survives executor loss, truncates the lineage, and has a known size.
    """
    folder = new_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lossbook-"))
    return sc.getCheckpointDir()
