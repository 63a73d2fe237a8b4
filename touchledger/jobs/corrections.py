"""Merge redelivered events and restated spend into stored tables without a full reload.

Lineage tables track the latest line or file applied per key, so late or duplicate deliveries
never overwrite newer data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from touchledger.jobs import journal
from touchledger.jobs.load import QUARANTINE_TABLES, get_lineage_table_name
from touchledger.jobs.merging import among, read_by_keys
from touchledger.operators import deliveries
from touchledger.operators.joins import (
    as_lookup,
    null_safe_join,
    lookup_hint,
    union_by_name,
)
from touchledger.runtime import checkpoint, run_concurrently
from touchledger.schemas import DAILY_CHANNEL_KEY, EVENT_FIELDS, SPEND_FIELDS
from touchledger.sources.stored_table import BATCH
from touchledger.sources.warehouse import (
    RAW_EVENTS,
    RAW_SPEND,
    NamespaceSnapshot,
    Warehouse,
)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class EventChanges:
    """The events inserted or updated by a merge.

    The ``replaces`` column of ``rows`` holds the previous ``user_id``, and is null for inserts.
    """

    rows: DataFrame
    is_empty: bool

    def users(self) -> DataFrame:
        """Return the affected user IDs, including both the old and new user of a reassigned event."""
        updates_df = self.rows.where(col("replaces").isNotNull())
        return (
            self.rows.select("user_id")
            .union(updates_df.select("replaces.user_id"))
            .distinct()
        )


def merge_events(
    snapshot: NamespaceSnapshot, table: str, accepted_df: DataFrame
) -> EventChanges:
    """Upsert validated lines into an event table, using only the target table's columns."""
    columns = snapshot[table].struct_type().names
    incoming_df = _get_latest_lines(
        snapshot, get_lineage_table_name(table), accepted_df, columns
    )
    existing_df = read_by_keys(snapshot, table, incoming_df.select("event_id"))
    row_struct = struct(*columns)
    stored_row = col("stored")
    changed_df = checkpoint(
        incoming_df.join(
            existing_df.select("event_id", row_struct.alias("stored")),
            "event_id",
            "left",
        )
        .where(~row_struct.eqNullSafe(stored_row))
        .select(
            *columns,
            when(stored_row.isNotNull(), struct("stored.user_id")).alias("replaces")
        )
    )
    changes = EventChanges(changed_df, changed_df.isEmpty())
    if not changes.is_empty:
        # Inserts supersede no rows, so readers only need to filter on the updated IDs.
        updated_ids_df = changed_df.where(col("replaces").isNotNull()).select(
            "event_id"
        )
        snapshot.revise(table, updated_ids_df, changed_df.select(*columns))
    return changes


def upsert_events(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Upsert incoming lines into the event table and return it with each row's ``outcome``."""
    with warehouse.raw.change() as raw:
        changes = merge_event_lines(raw, lines_df)
    # All changed rows are in the latest batch, so the other rows need no join for their outcome.
    is_changed = (
        lit(False) if changes.is_empty else col(BATCH) == raw[RAW_EVENTS].batches[-1]
    )
    is_update = col("replaces").isNotNull()
    updates_df = as_lookup(changes.rows.where(is_update).select("event_id", "replaces"))
    changed_df = raw.read(RAW_EVENTS, is_changed).join(updates_df, "event_id", "left")
    return union_by_name(
        raw.read(RAW_EVENTS, ~is_changed).withColumn("outcome", lit(UNCHANGED)),
        changed_df.withColumn("outcome", when(is_update, UPDATED).otherwise(INSERTED)),
    ).select(*EVENT_FIELDS, "outcome")


def restate_spend(warehouse: Warehouse, records_df: DataFrame) -> DataFrame:
    """Apply spend restatements and return the table, with ``file_name`` set on restated rows."""
    with warehouse.raw.change() as raw:
        merge_spend_records(raw, records_df)
    lineage_df = raw.read(get_lineage_table_name(RAW_SPEND)).select(
        *DAILY_CHANNEL_KEY, "file_name"
    )
    return null_safe_join(
        raw.read(RAW_SPEND), lookup_hint(lineage_df), DAILY_CHANNEL_KEY, "left"
    )


def merge_event_lines(raw: NamespaceSnapshot, lines_df: DataFrame) -> EventChanges:
    """Merge valid event lines into the open raw snapshot and quarantine the invalid ones."""
    accepted_df, rejected_df = deliveries.validate_events(lines_df)
    changes, _ = run_concurrently(
        raw.spark,
        lambda: merge_events(raw, RAW_EVENTS, accepted_df),
        lambda: _append_new_rejects(raw, QUARANTINE_TABLES[RAW_EVENTS], rejected_df),
    )
    if not changes.is_empty:
        journal.record_changes(raw, journal.USERS, changes.users())
    return changes


def merge_spend_records(raw: NamespaceSnapshot, records_df: DataFrame) -> None:
    """Replace spend in the open raw snapshot with the latest file's rows per daily channel key."""
    accepted_df, rejected_df = deliveries.validate_spend(
        checkpoint(records_df), needs_date=True
    )
    incoming_df = accepted_df.select(*DAILY_CHANNEL_KEY, "received_at", "file_name")
    lineage_table = get_lineage_table_name(RAW_SPEND)
    raw.create(lineage_table, incoming_df.schema)
    # Ties go to the applied version: it is the same file, so its rows are already stored.
    version = struct(
        "received_at", "file_name", col("applied").isNotNull().alias("applied")
    )
    versions_df = union_by_name(
        incoming_df, raw.read(lineage_table).withColumn("applied", lit(True))
    )
    latest_df = (
        versions_df.groupBy(*DAILY_CHANNEL_KEY)
        .agg(F.max(version).alias("claim"))
        .select(*DAILY_CHANNEL_KEY, "claim.*")
    )
    pending_df, _ = run_concurrently(
        raw.spark,
        lambda: as_lookup(latest_df.where(~col("applied")).drop("applied")),
        lambda: _append_new_rejects(raw, QUARANTINE_TABLES[RAW_SPEND], rejected_df),
    )
    if not pending_df.isEmpty():
        keys_df = pending_df.select(*DAILY_CHANNEL_KEY)
        run_concurrently(
            raw.spark,
            lambda: raw.revise(
                RAW_SPEND, keys_df, among(accepted_df, pending_df).select(*SPEND_FIELDS)
            ),
            lambda: raw.revise(lineage_table, keys_df, pending_df),
            lambda: journal.record_changes(
                raw, journal.SPEND_DAYS, pending_df.select("date")
            ),
        )


def _get_latest_lines(
    snapshot: NamespaceSnapshot,
    lineage_table: str,
    accepted_df: DataFrame,
    columns: list,
) -> DataFrame:
    """Return each event's latest line, unless a prior merge saw a newer one, and update lineage."""
    rank, max_seen_rank = col("rank"), col("seen")
    max_rank = F.max(deliveries.line_rank(accepted_df)).alias("rank")
    latest_df = deliveries.latest_versions(accepted_df, max_rank, fields=columns)
    snapshot.create(lineage_table, latest_df.select("event_id", "rank").schema)
    seen_ranks_df = (
        snapshot.read(lineage_table).groupBy("event_id").agg(F.max(rank).alias("seen"))
    )
    is_current = max_seen_rank.isNull() | (rank >= max_seen_rank)
    current_df = checkpoint(
        latest_df.join(seen_ranks_df, "event_id", "left").where(is_current)
    )
    _append_if_not_empty(
        snapshot,
        lineage_table,
        current_df.where(~rank.eqNullSafe(max_seen_rank)).select("event_id", "rank"),
    )
    return current_df


def _append_new_rejects(
    raw: NamespaceSnapshot, table: str, rejected_df: DataFrame
) -> None:
    """Append rejected lines, deduplicated against those quarantined since the last full load."""
    raw.create(table, rejected_df.schema)
    _append_if_not_empty(raw, table, checkpoint(rejected_df.subtract(raw.read(table))))


def _append_if_not_empty(
    snapshot: NamespaceSnapshot, table: str, df: DataFrame
) -> None:
    if not df.isEmpty():
        snapshot.append(table, df)
