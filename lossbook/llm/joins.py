"""Join a corpus to results computed from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lossbook.operators.joins import lookup_join
from lossbook.operators.skew import input_bytes
from lossbook.sources.scratch import materialize

# Well above Spark's default broadcast threshold, because the alternative is to shuffle the corpus.
MAX_BROADCAST_BYTES = 2**25


def materialize_and_join(
    corpus_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: str | None = None,
) -> DataFrame:
    """Materialize ``lookup_df``, which must have one row per join key, and join the corpus to it.

    It is broadcast if its materialized size is within ``MAX_BROADCAST_BYTES`` and the session
    allows broadcasts. Otherwise both sides are shuffled, with hot keys salted by ``salt_by``.
    """
    lookup_df = materialize(lookup_df)
    can_broadcast = (
        corpus_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    if can_broadcast and input_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        joined_df = corpus_df.join(broadcast(lookup_df), list(on), how)
    else:
        joined_df = lookup_join(corpus_df, lookup_df, on, salt_by, how)
    added_cols = [name for name in joined_df.columns if name not in corpus_df.columns]
    return joined_df.select(corpus_df["*"], *added_cols)
