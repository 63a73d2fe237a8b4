"""Data loading: raw export ingestion, full loads and corrections.

Set ``multiline`` for CSV input whose quoted values may contain line breaks. ``date_formats`` such
as MM/dd/yyyy are accepted in addition to the default format; see
``functions.text.parse_timestamp_with_formats``. When the dataset folder is a warehouse, the loads
read the files written there by the ingest jobs.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchledger.analytics import bookings
from touchledger.analytics.audits import aggregate_events_and_spend
from touchledger.jobs import corrections, ingest, load
from touchledger.operators.canonical import TIMELINE_START, TIMELINE_STEP
from touchledger.runtime import run_concurrently
from touchledger.sources.dataset import Dataset
from touchledger.sources.stored_table import PartitionSpec
from touchledger.sources.warehouse import RAW_EVENTS, RAW_SPEND, Warehouse

log = logging.getLogger(__name__)


def ingest_campaign_export(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    multiline: bool = False,
    start: datetime = TIMELINE_START,
    step_minutes: int = TIMELINE_STEP // timedelta(minutes=1),
) -> DataFrame:
    """Convert the campaign export to canonical web events, written as CSV to canonical_events.

    Each contact with a customer ID becomes a purchase, signup or page view, and its free-text
    channel and campaign names are mapped to UTM values. The export has no timestamps, so they are
    generated from ``start`` at ``step_minutes`` intervals, ordered by customer and line number.
    Returns the written events.
    """
    export_df = Dataset(spark, folder, multiline).campaign_export()
    warehouse = warehouse or Warehouse.scratch(spark)
    step = timedelta(minutes=step_minutes)
    return ingest.ingest_campaigns(warehouse, export_df, start, step).rows


def ingest_spend_export(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    multiline: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert the spend export to canonical ad spend, written as CSV to canonical_spend.

    Names use the same mapping as events, so spend and attribution share join keys. Bookings without
    a parseable date are dropped, and costs that are not plain numbers default to 0. Returns the
    written rows.
    """
    export_df = Dataset(spark, folder, multiline).spend_export()
    return ingest.ingest_spend(
        warehouse or Warehouse.scratch(spark), export_df, date_formats
    ).rows


def spread_booking_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily spend per channel, prorating each booking's cost over its duration.

    Cost is split evenly in whole cents with the remainder on the first day, so totals stay exact.
    Also returns booked_cost, which assigns the full cost to the first day, as the ingest does.
    """
    return bookings.prorate_booking_cost(Dataset(spark, folder).spend_export())


def load_web_events(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    multiline: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Fully refresh the raw event table from the event feed, with one row per event.

    Deduplicates by event ID, keeping the last line. Lines that are superseded, lack an ID or have
    unparseable revenue go to the rejected_events table with a reason. Returns the refreshed table.
    """
    feed_df = Dataset(spark, folder, multiline).event_feed()
    return load.load_events(
        warehouse or Warehouse.scratch(spark), feed_df, date_formats
    )


def load_ad_spend(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Fully refresh the raw spend table from the spend files, parsing each with its own header.

    Files with missing columns and records with an unparseable cost go to the rejected_spend table.
    Spend has no primary key, so records are not deduplicated. Returns the refreshed table.
    """
    spend_df = Dataset(spark, folder).spend_records()
    return load.load_spend(
        warehouse or Warehouse.scratch(spark), spend_df, date_formats
    )


def load_raw_tables(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    period: str | None = None,
    multiline: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Create and refresh both raw tables, and count the rows read, loaded and rejected.

    ``period`` (day, week or month) partitions newly created tables. Returns one row per table.
    """
    dataset = Dataset(spark, folder, multiline)
    warehouse = warehouse or Warehouse.scratch(spark)
    feed_df = dataset.event_feed()
    spend_df = dataset.spend_records()
    return load.load_raw_tables(warehouse, feed_df, spend_df, period, date_formats)


def staged_ingest_load(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    start: datetime = datetime(2021, 2, 1),
    step_minutes: int = 5,
    date_formats: Sequence[str] = ("MM/dd/yyyy",),
) -> DataFrame:
    """Simulate a config change: ingest with defaults, re-ingest with new options, then load.

    The load is a separate step that reads only the two fixed staging folders, which the second
    ingest fully overwrites. Returns the raw tables' events and spend aggregated by day and channel.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest_events = partial(ingest_campaign_export, spark, folder, warehouse)
    ingest_spend = partial(ingest_spend_export, spark, folder, warehouse)
    run_concurrently(spark, ingest_events, ingest_spend)
    run_concurrently(
        spark,
        partial(ingest_events, start=start, step_minutes=step_minutes),
        partial(ingest_spend, date_formats=date_formats),
    )
    for counts in load_raw_tables(spark, warehouse.root.location, warehouse).collect():
        log.info("%s: %d rows read, %d stored, %d rejected", *counts)
    return aggregate_events_and_spend(
        warehouse.raw.read(RAW_EVENTS), warehouse.raw.read(RAW_SPEND)
    )


def upsert_web_events(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the event feed into the raw event table without a full reload.

    If the table is missing, it is seeded from the dataset's events. Returns the merged table with
    each event's outcome: inserted, updated or unchanged.
    """
    dataset = Dataset(spark, folder)
    warehouse = warehouse or Warehouse.scratch(spark)
    load.copy_if_absent(
        warehouse, RAW_EVENTS, dataset.web_events, PartitionSpec("event_ts")
    )
    return corrections.upsert_events(warehouse, dataset.event_feed())


def restate_ad_spend(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restate the raw spend table using the latest spend file for each day and channel.

    Ad platforms revise daily costs retroactively, so a file overwrites existing values instead of
    adding to them. If the table is missing, it is seeded from the dataset's spend. Returns the
    table with the source file name of each restated row.
    """
    dataset = Dataset(spark, folder)
    warehouse = warehouse or Warehouse.scratch(spark)
    load.copy_if_absent(
        warehouse, RAW_SPEND, dataset.ad_spend, PartitionSpec("date", "month")
    )
    return corrections.restate_spend(warehouse, dataset.spend_records())
