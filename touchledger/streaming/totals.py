"""Running totals of traffic and spend.

Each micro-batch is pre-aggregated by key and then added to the stored totals.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from touchledger.functions.metrics import (
    is_conversion,
    is_purchase,
    is_signup,
    money_sum,
)
from touchledger.functions.times import period_start
from touchledger.jobs.merging import add_to_totals
from touchledger.operators import deliveries
from touchledger.runtime import checkpoint, run_concurrently
from touchledger.schemas import DAILY_CHANNEL_KEY
from touchledger.sources.stored_table import PartitionSpec
from touchledger.sources.warehouse import NamespaceSnapshot
from touchledger.streaming.batches import StreamJob

TOTALS, REJECTED = "totals", "rejected"

_HOURLY_KEY = ("hour_start", "utm_source", "utm_medium")


def _prepare_hourly_events(events: DataFrame) -> DataFrame:
    valid = events.where(col("event_ts").isNotNull())
    hourly = valid.withColumn(
        "hour_start", period_start(col("event_ts"), timedelta(hours=1))
    )
    return hourly.select(*_HOURLY_KEY, "event_type", "revenue")


def _process_traffic_batch(tables: NamespaceSnapshot, events: DataFrame) -> None:
    increments = events.groupBy(*_HOURLY_KEY).agg(
        count("*").alias("events"),
        count_if(is_signup()).alias("signups"),
        count_if(is_purchase()).alias("purchases"),
        money_sum(when(is_conversion(), col("revenue"))).alias("revenue"),
    )
    add_to_totals(
        tables, TOTALS, increments, _HOURLY_KEY, PartitionSpec("hour_start", "month")
    )


def _process_spend_batch(tables: NamespaceSnapshot, files: DataFrame) -> None:
    records = checkpoint(deliveries.spend_records(files))
    accepted, rejected = deliveries.validate_spend(records, needs_date=True)
    # Each file belongs to exactly one micro-batch, so distinct file counts are additive.
    increments = accepted.groupBy(*DAILY_CHANNEL_KEY).agg(
        count("*").alias("spend_rows"),
        count_distinct("file_name").alias("files"),
        money_sum("cost").alias("cost"),
    )
    run_concurrently(
        tables.spark,
        lambda: add_to_totals(
            tables, TOTALS, increments, DAILY_CHANNEL_KEY, PartitionSpec("date", "day")
        ),
        lambda: tables.append(
            REJECTED, rejected, PartitionSpec("received_at", "month")
        ),
    )


HOURLY_TRAFFIC = StreamJob(
    "live_traffic", TOTALS, _process_traffic_batch, _prepare_hourly_events
)
SPEND_TOTALS = StreamJob("live_spend", TOTALS, _process_spend_batch)
