"""Batch updates of derived tables: incremental refreshes from corrections and date backfills."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchledger.functions.times import timestamp_literal
from touchledger.jobs import compaction, corrections, incremental, load, mart, refresh
from touchledger.operators import roi
from touchledger.operators.joins import union_by_name
from touchledger.sources.dataset import Dataset
from touchledger.sources.stored_table import PartitionSpec
from touchledger.sources.warehouse import RAW_EVENTS, RAW_SPEND, Warehouse


def refresh_mart(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[date] | None = (date(2021, 5, 5), date(2021, 5, 12)),
) -> DataFrame:
    """Merge incoming events and spend into the raw tables and incrementally refresh the mart.

    Runs one refresh for the data received before each cutoff and a final one for the rest, or a
    single refresh if ``cutoffs`` is None. Missing raw tables are seeded from the dataset's events
    and spend. Returns a snapshot of v_roi after each refresh_run, with credit counted once per day
    and channel.
    """
    dataset = Dataset(spark, folder)
    warehouse = warehouse or Warehouse.scratch(spark)
    load.copy_if_absent(
        warehouse, RAW_EVENTS, dataset.web_events, PartitionSpec("event_ts")
    )
    load.copy_if_absent(
        warehouse, RAW_SPEND, dataset.ad_spend, PartitionSpec("date", "month")
    )
    refresh.sync_mart(warehouse)
    cutoff_flags = [
        (col("received_at") >= timestamp_literal(day)).cast("int")
        for day in cutoffs or ()
    ]
    feed_df = dataset.event_feed()
    spend_df = dataset.spend_records()
    snapshots = []
    for run_number in range(1, len(cutoff_flags) + 2):
        is_in_batch = sum(cutoff_flags, lit(1)) == run_number
        refresh.refresh(
            warehouse, feed_df.where(is_in_batch), spend_df.where(is_in_batch)
        )
        daily_roi_df = roi.collapse_roi_to_cells(
            mart.read_published(warehouse, mart.ROI_VIEW)
        )
        snapshots.append(daily_roi_df.select(lit(run_number).alias("refresh_run"), "*"))
    return union_by_name(*snapshots)


def compact_tables(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compact appended corrections and micro-batches into their tables to speed up reads.

    Logical contents are unchanged. Returns each rewritten table's physical row count before and
    after. If no warehouse is given, the event feed is upserted into a scratch copy of the events,
    which is then compacted.
    """
    if warehouse is None:
        dataset = Dataset(spark, folder)
        warehouse = Warehouse.scratch(spark)
        load.copy_if_absent(
            warehouse, RAW_EVENTS, dataset.web_events, PartitionSpec("event_ts")
        )
        corrections.upsert_events(warehouse, dataset.event_feed())
    return compaction.compact(warehouse)


def incremental_sessions(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the sessions table from the event feed, recomputing only the affected users.

    If the table is missing, it is first built from the dataset's events. Returns the updated table,
    which matches a full rebuild from those events and every feed applied so far.
    """
    _, after_df = _apply_feed(incremental.SESSIONS, Dataset(spark, folder), warehouse)
    return after_df


def incremental_attribution(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update stored position-based attribution from the event feed and report the changes.

    Only affected users are recomputed. Returns the credit per day and channel before and after the
    update, to explain changes in previously reported figures.
    """
    before_df, after_df = _apply_feed(
        incremental.CREDIT, Dataset(spark, folder), warehouse
    )
    return incremental.compare_credit_versions(before_df, after_df)


def backfill_channel_roi(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    first_day: date = date(2021, 3, 1),
    last_day: date = date(2021, 3, 31),
) -> DataFrame:
    """Backfill a date range in the daily ROI table, leaving all other dates unchanged.

    Touchpoints before the range still receive credit. Returns the stored rows for the range.
    """
    dataset = Dataset(spark, folder)
    warehouse = warehouse or Warehouse.scratch(spark)
    return incremental.backfill_roi(
        warehouse, dataset.web_events(), dataset.ad_spend(), first_day, last_day
    )


def _apply_feed(
    table: incremental.UserTable, data: Dataset, warehouse: Warehouse | None
) -> tuple[DataFrame, DataFrame]:
    """Apply the feed and return the table before and after, building it from events if missing."""
    warehouse = warehouse or Warehouse.scratch(data.spark)
    return table.apply_feed(warehouse, data.web_events(), data.event_feed())
