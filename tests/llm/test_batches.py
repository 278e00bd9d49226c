"""Tests for the size limit on Arrow batches passed to Python UDFs."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, lpad

from lossbook.llm.arrays import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)


def test_batches_exceed_byte_limit_by_at_most_one_row(spark):
    session = spark.newSession()
    text_bytes = BATCH_BYTES // 16
    limit_arrow_batch_size(session)
    batch_size_udf = arrow_udf(
        lambda texts: pa.repeat(len(texts), len(texts)), "bigint"
    )
    text = lpad(col("id").cast("string"), text_bytes, "x")
    sizes = [
        size
        for (size,) in session.range(0, 40, 1, 1).select(batch_size_udf(text)).collect()
    ]
    assert len(sizes) == 40 and max(sizes) <= 17


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1m"
