"""Incrementally update sessions, conversion credit and ROI from out-of-order events.

An event can only affect rows from shortly before its timestamp onward. Each micro-batch therefore
finds the earliest affected time (``since``) for each of its users and recomputes only those users
from that time on. Only changed rows are written.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct

from touchledger.functions.metrics import is_conversion, is_trackable, revenue
from touchledger.functions.times import interval_literal, is_in_dates, timestamp_literal
from touchledger.jobs.merging import upsert_changed_rows, read_by_keys
from touchledger.operators import journeys, roi, sessions
from touchledger.operators.credit import sum_credit_by
from touchledger.operators.histories import Histories
from touchledger.operators.joins import as_lookup, union_by_name
from touchledger.runtime import checkpoint, run_concurrently
from touchledger.schemas import DAILY_CHANNEL_KEY, CHANNEL_KEY, JOURNEY_FIELDS
from touchledger.sources.stored_table import PartitionSpec
from touchledger.sources.warehouse import NamespaceSnapshot
from touchledger.streaming.batches import StreamJob

EVENTS = "events"
SESSIONS = "sessions"
CONVERSIONS = "conversions"
USER_CREDIT, ROI = "user_credit", "channel_roi"

_SESSION_COLUMNS = (
    "entry_event_id",
    "user_id",
    "session_start",
    "session_end",
    *sessions.ENTRY_COLUMNS,
    "events",
)


@dataclass(frozen=True)
class _Change:
    """The ``users`` affected by a micro-batch, each with their earliest change in ``since``.

    No row dated before ``first_day`` is affected.
    """

    users: DataFrame
    first_day: date

    @classmethod
    def of(cls, users: DataFrame, start_ts: Column) -> "_Change":
        """Build a change for users whose rows are affected from ``start_ts`` onward."""
        users = as_lookup(users.withColumnRenamed("user_id", "changed_user"))
        start_date = greatest(start_ts, timestamp_literal(date.min)).cast("date")
        return cls(users, users.agg(F.min(start_date)).first()[0] or date.max)

    def rows_of(
        self, tables: NamespaceSnapshot, table: str, condition: Column
    ) -> DataFrame:
        """Read the affected users' rows that match ``condition``, which may reference ``since``."""
        recent_rows = tables.read(table, tables[table].layout.between(self.first_day))
        is_same_user = col("user_id") == col("changed_user")
        return recent_rows.join(self.users, is_same_user & condition, "semi")


def _filter_trackable_events(events: DataFrame) -> DataFrame:
    return events.where(is_trackable()).select(*JOURNEY_FIELDS)


def _build_sessions(events: DataFrame) -> DataFrame:
    return sessions.session_details(sessions.sessionize(events).rows()).select(
        *_SESSION_COLUMNS
    )


def _process_session_batch(
    tables: NamespaceSnapshot, batch: DataFrame
) -> _Change | None:
    """Append a micro-batch of events and update the sessions.

    Return the resulting change, or None for the initial load, which affects all rows.
    """
    if SESSIONS not in tables:
        run_concurrently(
            tables.spark,
            lambda: tables.append(EVENTS, batch, PartitionSpec("event_ts")),
            lambda: tables.write(
                SESSIONS, _build_sessions(batch), PartitionSpec("session_end")
            ),
        )
        return None
    tables.append(EVENTS, batch)
    # Sessions that ended more than one timeout before a user's earliest new event are unaffected.
    cutoff = col("since") - interval_literal(sessions.SESSION_TIMEOUT)
    change = _Change.of(
        batch.groupBy("user_id").agg(F.min("event_ts").alias("since")), cutoff
    )
    affected_sessions = checkpoint(
        change.rows_of(tables, SESSIONS, col("session_end") >= cutoff)
    )
    entry_events = affected_sessions.withColumnsRenamed(
        {"session_start": "event_ts", "entry_event_id": "event_id"}
    )
    # Re-sessionize from each user's earliest new event or affected session, whichever comes first.
    sort_key = struct("event_ts", "event_id")
    replay_starts = (
        union_by_name(entry_events, batch)
        .groupBy("user_id")
        .agg(F.min(sort_key).alias("since"))
    )
    replay = _Change.of(replay_starts, col("since.event_ts"))
    updates = _build_sessions(
        checkpoint(replay.rows_of(tables, EVENTS, sort_key >= col("since")))
    )
    upsert_changed_rows(
        tables, SESSIONS, ["entry_event_id"], affected_sessions, updates
    )
    return change


def _is_on_or_after_change_date(column: str) -> Column:
    return col(column).cast("date") >= col("since").cast("date")


def _get_changed_journeys(
    tables: NamespaceSnapshot, change: _Change | None
) -> Histories:
    """Return conversions on or after each user's change date, with all of that user's sessions."""
    touches = tables.read(SESSIONS)
    if change is None:
        events = tables.read(EVENTS).where(is_conversion())
    else:
        recent_events = change.rows_of(
            tables, EVENTS, _is_on_or_after_change_date("event_ts")
        )
        events = checkpoint(recent_events.where(is_conversion()))
        converted_users = as_lookup(events.select("user_id").distinct())
        touches = checkpoint(touches.join(converted_users, "user_id", "semi"))
    renames = {"event_id": "conversion_id", "event_type": "conversion_type"}
    return journeys.from_tables(
        touches, events.withColumnsRenamed(renames), col("entry_event_id")
    )


def _upsert_revised_rows(
    tables: NamespaceSnapshot,
    table: str,
    keys: Sequence[str],
    date_col: str,
    change: _Change | None,
    updates: DataFrame,
) -> DataFrame | None:
    """Upsert the rows computed from ``_get_changed_journeys`` and return the changed keys.

    On the initial load, write the full table and return None.
    """
    if change is None:
        tables.write(table, updates, PartitionSpec(date_col))
        return None
    existing = change.rows_of(tables, table, _is_on_or_after_change_date(date_col))
    return upsert_changed_rows(tables, table, keys, existing, updates)


def _process_conversion_batch(tables: NamespaceSnapshot, batch: DataFrame) -> None:
    change = _process_session_batch(tables, batch)
    touch_cols = [
        col(f"{position}_touch.{utm_col}").alias(utm_col.replace("utm", position))
        for position in ("first", "last")
        for utm_col in CHANNEL_KEY
    ]
    updates = journeys.conversion_steps(_get_changed_journeys(tables, change)).select(
        col("event_id").alias("conversion_id"),
        col("touches").alias("total_touches"),
        *touch_cols,
        revenue().alias("credit_revenue"),
        "user_id",
        "event_ts",
    )
    _upsert_revised_rows(
        tables, CONVERSIONS, ["conversion_id"], "event_ts", change, updates
    )


def _process_roi_batch(
    spend: DataFrame, tables: NamespaceSnapshot, batch: DataFrame
) -> None:
    """Update per-user credit and recompute ROI for the affected date and channel keys.

    Each key is re-aggregated from per-user credit, so a key with no remaining credit is deleted.
    """
    change = _process_session_batch(tables, batch)
    updates = roi.user_credit(_get_changed_journeys(tables, change))
    changed_keys = _upsert_revised_rows(
        tables, USER_CREDIT, ["user_id", *DAILY_CHANNEL_KEY], "date", change, updates
    )
    if changed_keys is None:
        credit = sum_credit_by(
            tables.read(USER_CREDIT), roi.CREDIT_COLUMNS, *DAILY_CHANNEL_KEY
        )
        tables.write(ROI, roi.with_cost(credit, spend), PartitionSpec("date", "day"))
        return
    roi_keys = as_lookup(changed_keys.select(*DAILY_CHANNEL_KEY).distinct())
    if not roi_keys.isEmpty():
        costs = spend.where(is_in_dates(col("date"), roi_keys.select("date")))
        credit = sum_credit_by(
            read_by_keys(tables, USER_CREDIT, roi_keys),
            roi.CREDIT_COLUMNS,
            *DAILY_CHANNEL_KEY,
        )
        tables.revise(ROI, roi_keys, roi.with_cost(credit, costs))


LIVE_SESSIONS = StreamJob(
    "live_sessions", SESSIONS, _process_session_batch, _filter_trackable_events
)
LIVE_CONVERSIONS = StreamJob(
    "live_conversions", CONVERSIONS, _process_conversion_batch, _filter_trackable_events
)


def live_roi(spend: DataFrame) -> StreamJob:
    """Build a streaming job that updates daily position-based ROI against a static spend table."""
    return StreamJob(
        "live_roi", ROI, partial(_process_roi_batch, spend), _filter_trackable_events
    )
