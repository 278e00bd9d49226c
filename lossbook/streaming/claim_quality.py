"""Incremental data quality metrics for the claim stream, by arrival date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from lossbook.feeds import CLAIMS
from lossbook.functions.dates import utc_date
from lossbook.functions.money import total
from lossbook.operators.joins import anti_join
from lossbook.plans.bronze import stream_bronze
from lossbook.sources.table import Dataset
from lossbook.sources.warehouse import Warehouse
from lossbook.streaming.batches import accumulate_totals, drain_stream

DAILY_CLAIM_QUALITY = Dataset(
    "monitors",
    "daily_claim_quality",
    "Claim rows read, dropped and kept, and the defects of those kept, per day of arrival.",
    key=("arrival_date",),
)
_DEFECTS = Dataset(
    "operations",
    "claim_defects",
    "Each kept claim, and what was wrong with it.",
    key=("claim_id",),
)


def update_daily_claim_quality(warehouse: Warehouse) -> None:
    """Update ``DAILY_CLAIM_QUALITY`` with metrics for new bronze claims."""
    arrival_date = utc_date("arrived_at").alias("arrival_date")
    amount = CLAIMS.field("claim_amount_clean").converted()
    defects = {
        "amounts_defaulted": amount.isNull(),
        "amounts_negative": amount < 0,
        "dates_missing": CLAIMS.field("claim_date_clean").converted().isNull(),
    }
    duplicate_count = total("rows_read") - total("rows_keyless") - total("rows_kept")
    agg_exprs = [
        *(
            total(name).alias(name)
            for name in ("rows_read", "rows_keyless", "rows_kept")
        ),
        duplicate_count.alias("rows_repeated"),
        *(total(name).alias(name) for name in defects),
    ]
    defects_table = warehouse.table(_DEFECTS)

    def process_batch(raw: DataFrame, batch_id: int) -> None:
        new_claims = anti_join(
            CLAIMS.first_deliveries(raw),
            defects_table.read_before(batch_id),
            "claim_id",
        )
        accepted = defects_table.append(
            new_claims.withColumns(defects).select("claim_id", arrival_date, *defects),
            batch_id,
        )
        accepted_counts = accepted.groupBy("arrival_date").agg(
            count("*").alias("rows_kept"),
            *(count_if(name).alias(name) for name in defects)
        )
        input_counts = raw.groupBy(arrival_date).agg(
            count("*").alias("rows_read"),
            count_if(~CLAIMS.has_ids()).alias("rows_keyless"),
        )
        counts = input_counts.unionByName(accepted_counts, allowMissingColumns=True)
        accumulate_totals(
            warehouse.table(DAILY_CLAIM_QUALITY), counts, batch_id, *agg_exprs
        )

    drain_stream(
        stream_bronze(warehouse, CLAIMS),
        warehouse.checkpoint(DAILY_CLAIM_QUALITY),
        process_batch,
    )
