"""Pre-aggregate heavy users' events before the shuffle.

Most events from a bot or shared terminal only extend a session. Events are grouped into time
buckets no longer than the session timeout. If all of a user's events in a bucket share a campaign,
no session can start after the first one. Such a bucket can be reduced to the events at its first
timestamp, its conversions, and one summary row with its last timestamp and event count. The
resulting sessions, touches and conversions are identical to those computed from all events.

Reducible buckets are found by a map-side aggregation over four columns. A user who often switches
campaigns has few of them, remains heavy, and is sliced by ``histories.Histories`` instead.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when

from touchledger.functions.metrics import is_conversion
from touchledger.functions.times import period_start
from touchledger.operators.joins import lookup_hint, union_by_name
from touchledger.operators.skew import HeavyUsers
from touchledger.runtime import checkpoint, run_concurrently

_MAX_BUCKET_DURATION = timedelta(minutes=15)
_BUCKET_KEYS = ("user_id", "spell")
_SUMMARY_COLUMNS = ("utm_campaign", "first_ts", "event_ts")
# Minimum fraction of heavy users' events that thinning must remove to justify its overhead.
_THINNING_SHARE_THRESHOLD = 0.1


class ThinnedEvents(NamedTuple):
    """Thinned event ``rows`` and the users who are still ``heavy`` after thinning.

    The ``events`` column sums to the original event count.
    """

    rows: DataFrame
    heavy: HeavyUsers


def skip_thinning(events: DataFrame) -> ThinnedEvents:
    """Keep one row per event and detect heavy users."""
    return ThinnedEvents(events.withColumn("events", lit(1)), HeavyUsers.among(events))


def thin_events(events: DataFrame, timeout: timedelta) -> ThinnedEvents:
    """Pre-aggregate heavy users' single-campaign time buckets for the given session ``timeout``."""
    df, heavy_users = skip_thinning(events)
    if not heavy_users or timeout <= timedelta(0):
        return ThinnedEvents(df, heavy_users)
    bucket_start = period_start(col("event_ts"), min(timeout, _MAX_BUCKET_DURATION))
    bucketed = df.where(heavy_users.owns_row()).withColumn("spell", bucket_start)
    summaries = checkpoint(_summarise_buckets(bucketed))
    reducible = summaries.where(col("rows_left") < col("events"))
    first_timestamps, user_counts = run_concurrently(
        events.sparkSession,
        lambda: lookup_hint(reducible.select(*_BUCKET_KEYS, "first_ts")),
        lambda: summaries.groupBy("user_id").sum("events", "rows_left").collect(),
    )
    if (
        sum(before - after for _, before, after in user_counts)
        < heavy_users.rows * _THINNING_SHARE_THRESHOLD
    ):
        return ThinnedEvents(df, heavy_users)
    light_events = df.where(~heavy_users.owns_row())
    thinned = union_by_name(
        light_events, _get_retained_events(bucketed, first_timestamps), reducible
    ).select(*df.columns)
    return ThinnedEvents(
        thinned,
        heavy_users.resized({user_id: after for user_id, _, after in user_counts}),
    )


def _summarise_buckets(events: DataFrame) -> DataFrame:
    """Return each bucket's ``events`` count and an upper bound on ``rows_left`` after thinning."""
    # Weights halve every second, so sum / max is an upper bound on events at the first timestamp.
    decay_weight = F.pow(0.5, (col("event_ts") - col("spell")).cast("long"))
    campaign_stats = events.groupBy(*_BUCKET_KEYS, "utm_campaign").agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("event_ts"),
        count("*").alias("events"),
        (F.sum(decay_weight) / F.max(decay_weight) + count_if(is_conversion())).alias(
            "irreplaceable"
        ),
    )
    thinned_count = when(count("*") == 1, F.sum("irreplaceable") + 1)
    return campaign_stats.groupBy(*_BUCKET_KEYS).agg(
        *[F.min(name).alias(name) for name in _SUMMARY_COLUMNS],
        F.sum("events").alias("events"),
        least(thinned_count, F.sum("events")).alias("rows_left"),
    )


def _get_retained_events(events: DataFrame, first_timestamps: DataFrame) -> DataFrame:
    """Return the events that a summary row cannot replace.

    Those in a reducible bucket get an ``events`` count of 0, as the summary already counts them.
    """
    reducible = first_timestamps.toDF("calm_user", "calm_spell", "first_ts")
    same_user = col("user_id").eqNullSafe(col("calm_user"))
    has_no_summary = col("first_ts").isNull()
    return (
        events.join(reducible, same_user & (col("spell") == col("calm_spell")), "left")
        .where(has_no_summary | (col("event_ts") == col("first_ts")) | is_conversion())
        .withColumn("events", has_no_summary.cast("long"))
    )
