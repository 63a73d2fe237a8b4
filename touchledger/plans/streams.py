"""Streaming jobs that update tables as Parquet files arrive in the dataset's folders.

Each job processes the files that arrived since its last run on the warehouse and returns its table.
If ``every`` is set to a trigger interval such as "1 minute", it keeps running instead. Late rows
are never dropped, and results are independent of micro-batch boundaries and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from touchledger.sources.dataset import Dataset
from touchledger.sources.warehouse import Warehouse
from touchledger.streaming import events, journeys, totals


def stream_event_load(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the event feed into a keyed table, deduplicating resends and applying corrections.

    Returns the latest version of each event, with its delivery count and first delivery time.
    """
    feed_stream = Dataset(spark, folder).stream("event_feed")
    events_df = events.EVENT_LOAD.run(
        warehouse or Warehouse.scratch(spark), feed_stream, every
    )
    return events_df.drop("line_no")


def stream_sessions(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize the event stream; late events may extend, merge or split sessions.

    Returns one row per session, including open sessions, keyed by the ID of its first event.
    """
    event_stream = Dataset(spark, folder).stream("web_events")
    return journeys.LIVE_SESSIONS.run(
        warehouse or Warehouse.scratch(spark), event_stream, every
    )


def stream_conversion_credit(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each conversion's first and last touch, updating them when late events arrive."""
    event_stream = Dataset(spark, folder).stream("web_events")
    credit_df = journeys.LIVE_CONVERSIONS.run(
        warehouse or Warehouse.scratch(spark), event_stream, every
    )
    return credit_df.drop("user_id", "event_ts")


def stream_channel_roi(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain position-based ROI per day and channel from the event stream and static spend."""
    dataset = Dataset(spark, folder)
    warehouse = warehouse or Warehouse.scratch(spark)
    return journeys.live_roi(dataset.ad_spend()).run(
        warehouse, dataset.stream("web_events"), every
    )


def stream_hourly_traffic(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly totals of events, signups, purchases and revenue per source and medium."""
    event_stream = Dataset(spark, folder).stream("web_events")
    return totals.HOURLY_TRAFFIC.run(
        warehouse or Warehouse.scratch(spark), event_stream, every
    )


def stream_spend_totals(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily spend per channel, counting each incoming spend file exactly once.

    Files with missing columns and records without a parseable date or cost are quarantined.
    """
    file_stream = Dataset(spark, folder).stream("spend_files")
    return totals.SPEND_TOTALS.run(
        warehouse or Warehouse.scratch(spark), file_stream, every
    )
