"""Journeys: each user's touches and conversions on a single timeline.

A touch is a session start. A conversion's touches are all of the user's touches at or before it.
Joining the two produces O(conversions * sessions) rows. On a single timeline, a conversion's
touches are simply the preceding ones, and most metrics reduce to cumulative sums.

Every step of a journey has these columns:

``step``
    ``TOUCH``, ``CONVERSION`` or ``HORIZON`` (the start of a conversion's lookback window).
``touch``
    For touches, a struct of the session's labels, by default its channel.
``event_id``, ``event_type``, ``revenue``
    For conversions, the values from the source event.
``touches``, ``converted``
    Cumulative touch and conversion counts, including the current step.
``conversions``
    The user's total number of conversions.
``first_touch``, ``last_touch``
    The user's first touch, and the latest touch before the current step.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, make_dt_interval, struct, when

from touchledger.functions.metrics import is_conversion, is_purchase, is_trackable
from touchledger.functions.times import interval_literal
from touchledger.operators.histories import (
    First,
    Histories,
    Overall,
    Previous,
    Prior,
    Total,
)
from touchledger.operators.sessions import (
    ENTRY_COLUMNS,
    SESSION_TIMEOUT,
    is_session_boundary,
    session_boundary_fields,
)
from touchledger.operators.thinning import thin_events
from touchledger.schemas import CHANNEL_KEY

# Steps with equal timestamps sort in this order, making both lookback window bounds inclusive.
HORIZON, TOUCH, CONVERSION = -1, 0, 1

_ORDER = ("event_ts", "step", "event_id")


def is_touch_step() -> Column:
    """Return whether the step is a touch."""
    return col("step") == TOUCH


def is_conversion_step() -> Column:
    """Return whether the step is a conversion."""
    return col("step") == CONVERSION


def from_events(
    events_df: DataFrame,
    labels: Sequence[str] = CHANNEL_KEY,
    timeout: timedelta = SESSION_TIMEOUT,
    converts: Column | None = None,
    lookback: timedelta | None = None,
) -> Histories:
    """Build journeys from web events, excluding events without a user or timestamp.

    ``labels`` names the columns of a session's first event that describe the touch. ``converts``
    filters which signups and purchases are attributed. ``lookback`` adds a ``HORIZON`` step at the
    start of each conversion's lookback window, for ``touchpoints.build_lookback_tiles``.
    """
    steps = _with_previous_event(
        _candidate_steps(events_df, labels, timeout, converts, lookback)
    )
    return _number_steps(_keep_session_starts(steps, interval_literal(timeout)), labels)


def from_events_per_timeout(
    events_df: DataFrame, timeout_minutes: Sequence[int], labels: Sequence[str]
) -> Histories:
    """Build one journey per user and session timeout, keyed by ``timeout_minutes``."""
    timeouts = sorted(set(timeout_minutes))
    min_timeout = timedelta(minutes=min(timeout_minutes))
    candidates = _candidate_steps(events_df, labels, min_timeout).with_room_for(
        len(timeouts)
    )
    steps = _keep_session_starts(
        _with_previous_event(candidates), interval_literal(min_timeout)
    )
    exploded = steps.with_columns(timeout_minutes=explode(lit(timeouts)))
    sessionized = _keep_session_starts(
        exploded, make_dt_interval(mins=col("timeout_minutes"))
    )
    return _number_steps(sessionized.split_by("timeout_minutes"), labels)


def from_tables(
    sessions_df: DataFrame, conversions_df: DataFrame, tie_break: Column
) -> Histories:
    """Build journeys from session and conversion tables, labelled by channel.

    ``tie_break`` orders a user's sessions that have the same start time.
    """
    touch_steps_df = sessions_df.select(
        "user_id",
        col("session_start").alias("event_ts"),
        lit(TOUCH).alias("step"),
        tie_break.alias("tie_break"),
        *[
            col(entry_col).alias(utm_col)
            for entry_col, utm_col in zip(ENTRY_COLUMNS, CHANNEL_KEY)
        ],
    )
    conversion_steps_df = conversions_df.select(
        "user_id",
        "event_ts",
        lit(CONVERSION).alias("step"),
        col("conversion_id").alias("event_id"),
        col("conversion_type").alias("event_type"),
        "revenue",
    )
    steps_df = touch_steps_df.unionByName(
        conversion_steps_df, allowMissingColumns=True
    ).where(is_trackable())
    return _number_steps(
        Histories.of(steps_df, ("event_ts", "step", "tie_break", "event_id")),
        CHANNEL_KEY,
    )


def with_session_start(events_df: DataFrame) -> DataFrame:
    """Add a ``session_start`` label column for journeys that need touch timestamps."""
    return events_df.withColumn("session_start", col("event_ts"))


def conversion_steps(journeys: Histories) -> DataFrame:
    """Return one row per conversion, with its first touch, last touch and touch count."""
    return journeys.rows().where(is_conversion_step())


def through_last_conversion(journeys: Histories) -> Histories:
    """Drop touches with no subsequent conversion, since they receive no credit."""
    return journeys.where(
        is_conversion_step() | (col("converted") < col("conversions"))
    )


def until_first_purchase(events_df: DataFrame, labels: Sequence[str]) -> Histories:
    """Return each user's sessions through their first purchase, or all sessions for non-buyers.

    These journeys are used to train models because they include non-converting paths.
    Rows contain the session's ``touch`` and a ``buyer`` flag for the user.
    """
    columns = dict.fromkeys(
        ["user_id", "event_ts", "event_id", "utm_campaign", *labels]
    )
    thinned_df, heavy_users = thin_events(
        events_df.where(is_trackable()), SESSION_TIMEOUT
    )
    projected_df = thinned_df.select(*columns, when(is_purchase(), 1).alias("bought"))
    purchase_flag = col("bought")
    is_session_start = is_session_boundary(
        col("before"), session_boundary_fields(), interval_literal(SESSION_TIMEOUT)
    )
    return (
        Histories.of(projected_df, ("event_ts", "event_id"), heavy_users)
        .scan(
            before=Prior(session_boundary_fields()),
            done=Previous(purchase_flag),
            buyer=Overall(purchase_flag),
        )
        .where(is_session_start & col("done").isNull())
        .with_columns(touch=struct(*labels), buyer=col("buyer").isNotNull())
        .drop("before", "done", "bought", "utm_campaign", *labels)
    )


def _candidate_steps(
    events_df: DataFrame,
    labels: Sequence[str],
    timeout: timedelta,
    converts: Column | None = None,
    lookback: timedelta | None = None,
) -> Histories:
    """Emit a candidate touch per event, plus conversion and optional horizon steps per conversion."""
    converts = is_conversion() if converts is None else is_conversion() & converts
    conversion_step_types = (
        [TOUCH, CONVERSION] if lookback is None else [HORIZON, TOUCH, CONVERSION]
    )
    step_ts = col("event_ts")
    if lookback is not None:
        step_ts = when(
            col("step") == HORIZON, step_ts - interval_literal(lookback)
        ).otherwise(step_ts)
    step_types = when(converts, lit(conversion_step_types)).otherwise(lit([TOUCH]))
    thinned_df, heavy_users = thin_events(events_df.where(is_trackable()), timeout)
    steps_df = thinned_df.withColumn("step", explode(step_types)).select(
        "user_id",
        step_ts.alias("event_ts"),
        "step",
        "event_id",
        when(is_conversion_step(), col("event_type")).alias("event_type"),
        when(is_conversion_step(), col("revenue")).alias("revenue"),
        *dict.fromkeys(["utm_campaign", *labels]),
    )
    return Histories.of(steps_df, _ORDER, heavy_users)


def _with_previous_event(steps: Histories) -> Histories:
    return steps.scan(before=Previous(when(is_touch_step(), session_boundary_fields())))


def _keep_session_starts(steps: Histories, timeout: Column) -> Histories:
    is_session_start = is_session_boundary(
        col("before"), session_boundary_fields(), timeout
    )
    return steps.where(~is_touch_step() | is_session_start)


def _number_steps(steps: Histories, labels: Sequence[str]) -> Histories:
    touch = col("touch")
    conversion_flag = is_conversion_step().cast("long")
    return (
        steps.with_columns(touch=when(is_touch_step(), struct(*labels)))
        .drop("before", "utm_campaign", *labels)
        .scan(
            touches=Total(is_touch_step().cast("long")),
            converted=Total(conversion_flag),
            conversions=Overall(conversion_flag),
            first_touch=First(touch),
            last_touch=Previous(touch),
        )
    )
