"""Streaming upserts into the events table from a feed that contains duplicates and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchledger.jobs.merging import read_by_keys
from touchledger.operators import deliveries
from touchledger.operators.joins import union_by_name
from touchledger.runtime import checkpoint, run_concurrently
from touchledger.sources.stored_table import PartitionSpec
from touchledger.sources.warehouse import NamespaceSnapshot
from touchledger.streaming.batches import StreamJob

EVENTS, REJECTED = "events", "rejected"


def _process_event_batch(tables: NamespaceSnapshot, lines: DataFrame) -> None:
    accepted, rejected = deliveries.validate_events(lines)
    events = accepted.withColumns(
        {"deliveries": lit(1), "first_received_at": col("received_at")}
    )
    run_concurrently(
        tables.spark,
        lambda: _upsert_events(tables, _deduplicate_events(events)),
        lambda: tables.append(
            REJECTED, rejected, PartitionSpec("received_at", "month")
        ),
    )


def _upsert_events(tables: NamespaceSnapshot, updates: DataFrame) -> None:
    if EVENTS not in tables:
        tables.write(EVENTS, updates, PartitionSpec("event_ts"))
        return
    updates = checkpoint(updates)
    existing = checkpoint(read_by_keys(tables, EVENTS, updates.select("event_id")))
    tables.revise(
        EVENTS,
        existing.select("event_id"),
        _deduplicate_events(union_by_name(updates, existing)),
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the latest version of each event, with aggregated delivery metadata.

    ``line_no`` is retained so that a late-arriving older version cannot overwrite a newer one.
    """
    return deliveries.latest_versions(
        events,
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("line_no").alias("line_no"),
    )


EVENT_LOAD = StreamJob("live_events", EVENTS, _process_event_batch)
