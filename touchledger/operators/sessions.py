"""Sessionize each user's events, splitting on an inactivity timeout or a campaign change.

Events are ordered by timestamp (nulls last), then by id. All events with a null user id are
treated as a single user.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    struct,
    substring_index,
    when,
)

from touchledger.functions.metrics import is_conversion, is_trackable
from touchledger.functions.times import interval_literal
from touchledger.operators.histories import Histories, Latest, Next, Prior, Total
from touchledger.operators.thinning import ThinnedEvents, thin_events, skip_thinning
from touchledger.runtime import checkpoint
from touchledger.schemas import CHANNEL_KEY, JOURNEY_FIELDS

SESSION_TIMEOUT = timedelta(minutes=30)

ENTRY_COLUMNS = ("entry_source", "entry_medium", "entry_campaign")


def session_boundary_fields() -> Column:
    """Return a struct of the event fields that determine session boundaries."""
    return struct("event_ts", "utm_campaign")


def is_session_boundary(earlier: Column, later: Column, timeout: Column) -> Column:
    """Return whether two consecutive ``session_boundary_fields`` structs are in different sessions.

    A gap equal to the timeout does not split a session, and campaigns are compared with null-safe
    equality. An event with a null timestamp always ends its session.
    """
    timed_out = later["event_ts"] - earlier["event_ts"] > timeout
    same_campaign = later["utm_campaign"].eqNullSafe(earlier["utm_campaign"])
    return earlier["event_ts"].isNull() | ~same_campaign | timed_out.eqNullSafe(True)


def session_id(session_num: Column) -> Column:
    """Build the id ``<user_id>_<session_num>``, using an empty string for a null user id."""
    return concat(coalesce("user_id", lit("")), lit("_"), session_num.cast("string"))


def session_number(session_id_col: Column) -> Column:
    """Extract the session number from a ``session_id``."""
    return substring_index(session_id_col, "_", -1).cast("long")


def sessionize(events: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> Histories:
    """Return session start, session end and conversion events with their running session state.

    The last event of a session carries its complete state, so no further aggregation is needed.
    """
    is_start = col("is_session_start")
    is_conversion_event = is_conversion().eqNullSafe(True)
    return (
        _with_neighbours(thin_events(events.select(*JOURNEY_FIELDS), timeout), timeout)
        .where(is_start | is_conversion_event | col("is_session_end"))
        .scan(
            session_num=Total(is_start.cast("long")),
            entry=Latest(when(is_start, struct("event_ts", *CHANNEL_KEY))),
            # Few callers need these three, so keep them as separate columns that Spark can prune.
            entry_event_id=Latest(when(is_start, col("event_id"))),
            entry_seq=Latest(when(is_start, col("user_seq"))),
            converted=Latest(when(is_start | is_conversion_event, is_conversion_event)),
        )
        .with_columns(session_id=session_id(col("session_num")))
    )


def event_sessions(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Return each event with its per-user sequence number, previous event fields and session."""
    projected = events.select("event_id", "user_id", "event_ts", "utm_campaign")
    flagged = _with_neighbours(skip_thinning(projected), timeout).drop(
        "after", "is_session_end"
    )
    numbered = flagged.scan(session_num=Total(col("is_session_start").cast("long")))
    return numbered.rows().select(
        "event_id",
        "user_id",
        "event_ts",
        "user_seq",
        col("before.event_ts").alias("prev_ts"),
        col("before.utm_campaign").alias("prev_campaign"),
        "is_session_start",
        "session_num",
        session_id(col("session_num")).alias("session_id"),
    )


def sessions(sessionized: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Build the sessions table: one row per session, with the UTM values of its first event."""
    entry = col("entry")
    # Only a session's last event can have a null timestamp; fall back to the previous event's.
    end_ts = coalesce(
        "event_ts", when(~col("is_session_start"), col("before.event_ts"))
    )
    return sessionized.where("is_session_end").select(
        "session_id",
        "user_id",
        entry["event_ts"].alias("session_start"),
        end_ts.alias("session_end"),
        *[entry[utm].alias(name) for utm, name in zip(CHANNEL_KEY, ENTRY_COLUMNS)],
        *extra_columns,
    )


def session_details(sessionized: DataFrame) -> DataFrame:
    """Return ``sessions`` with each session's entry event id, event count and conversion flag."""
    event_count = col("user_seq") + col("events") - col("entry_seq")
    return sessions(
        sessionized, "entry_event_id", event_count.alias("events"), "converted"
    )


def conversions(sessionized: DataFrame) -> DataFrame:
    """Build the conversions table: one row per signup or purchase, with its session id.

    The id comes from the event itself, not a range join, so tied timestamps can't duplicate rows.
    """
    return sessionized.where(is_conversion()).select(
        col("event_id").alias("conversion_id"),
        "user_id",
        when(is_trackable(), col("session_id")).alias("session_id"),
        "event_ts",
        col("event_type").alias("conversion_type"),
        "revenue",
    )


def sessions_and_conversions(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the sessions and conversions tables from one checkpointed pass over the events."""
    session_columns = (
        "session_id",
        "entry",
        "before",
        "is_session_start",
        "is_session_end",
    )
    event_columns = ("event_id", "user_id", "event_ts", "event_type", "revenue")
    required_rows = (
        sessionize(events).rows().where(col("is_session_end") | is_conversion())
    )
    sessionized = checkpoint(required_rows.select(*session_columns, *event_columns))
    return sessions(sessionized), conversions(sessionized)


def _with_neighbours(events: ThinnedEvents, timeout: timedelta) -> Histories:
    """Add ``before`` (lag), ``after`` (lead), the prior event count and session boundary flags."""
    df = events.rows.withColumn("untimed", col("event_ts").isNull())
    before = col("before")
    current = session_boundary_fields()
    after = col("after")
    max_gap = interval_literal(timeout)
    return (
        Histories.of(df, ("untimed", "event_ts", "event_id"), events.heavy)
        .scan(before=Prior(current), after=Next(current), user_seq=Total(col("events")))
        .with_columns(
            user_seq=col("user_seq") - col("events"),
            is_session_start=is_session_boundary(before, current, max_gap),
            is_session_end=after.isNull()
            | is_session_boundary(current, after, max_gap),
        )
    )
