"""Audience sizes and distributions, estimated with mergeable sketches to avoid shuffling all users."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_date,
    when,
    xxhash64,
)

from touchledger.functions.metrics import is_trackable, safe_divide
from touchledger.functions.times import seconds_between, week_start
from touchledger.operators import journeys
from touchledger.operators.numbering import with_row_index
from touchledger.runtime import checkpoint, get_shuffle_partitions

HEAVY_USER_MIN_SHARE = 0.001
LAG_PERCENTILES = (50, 90, 99)

# Relative standard error: 0.8% for reach, and at most 0.55% of the union size for overlap.
_REACH_PRECISION = 14
_OVERLAP_PRECISION = 15
# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def estimate_campaign_reach(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users per campaign, weekly and all-time (null week)."""
    weekly_sketches = (
        events.where(is_trackable() & col("utm_campaign").isNotNull())
        .groupBy("utm_campaign", week_start(col("event_ts")).alias("week"))
        .agg(count("*").alias("events"), _user_sketch())
    )
    return (
        weekly_sketches.withColumn("week_start", explode(array("week", lit(None))))
        .groupBy("utm_campaign", "week_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def estimate_rolling_reach(events: DataFrame) -> DataFrame:
    """Estimate distinct users per source over rolling 7-day and 28-day windows ending on each date."""
    daily_sketches = (
        events.where(is_trackable())
        .groupBy("utm_source", col("event_ts").cast("date").alias("date"))
        .agg(count("*").alias("events"), _user_sketch())
    )
    source_window = Window.partitionBy("utm_source").orderBy(unix_date("date"))

    def estimate_users(days: int) -> Column:
        merged_sketch = hll_union_agg("sketch").over(
            source_window.rangeBetween(1 - days, 0)
        )
        return hll_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    return daily_sketches.select(
        "utm_source", "date", "events", estimate_users(7), estimate_users(28)
    )


def estimate_source_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience sizes and their overlap for each pair of sources.

    Each source is aggregated to one theta sketch, so pairing cost is independent of event and user counts.
    """
    sketch = theta_sketch_agg(xxhash64("user_id"), _OVERLAP_PRECISION).alias("sketch")
    valid_events = events.dropna(subset=["user_id", "utm_source"])
    sketches = valid_events.groupBy(col("utm_source").alias("source")).agg(sketch)
    audiences = with_row_index(
        sketches.withColumn("users", theta_sketch_estimate("sketch")),
        ["source"],
        "rank",
    )
    audiences_a, audiences_b = (
        audiences.toDF(*[f"{name}_{side}" for name in audiences.columns])
        for side in "ab"
    )
    preceding_ranks = when(col("rank_b") > 0, sequence(lit(0), col("rank_b") - 1))
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        audiences_b.withColumn("rank_a", explode(preceding_ranks))
        .join(audiences_a, "rank_a")
        .withColumn("users_both", least(overlap, "users_a", "users_b"))
        .select("source_a", "source_b", "users_a", "users_b", "users_both")
    )


def estimate_conversion_lag(events: DataFrame) -> DataFrame:
    """Estimate percentiles of seconds from first event to conversion, by first-touch source and type."""
    touch_columns = ("utm_source", "session_start")
    steps = journeys.from_events(journeys.with_session_start(events), touch_columns)
    lag_seconds = seconds_between(
        col("first_touch.session_start"), col("event_ts")
    ).cast("double")
    percentiles = percentile_approx(
        lag_seconds, [pct / 100 for pct in LAG_PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        journeys.conversion_steps(steps)
        .groupBy(
            col("first_touch.utm_source").alias("utm_source"),
            col("event_type").alias("conversion_type"),
        )
        .agg(
            count("*").alias("conversions"),
            *[
                percentiles[index].alias(f"p{pct}_seconds")
                for index, pct in enumerate(LAG_PERCENTILES)
            ],
        )
    )


def find_heavy_users(
    events: DataFrame, min_share: float = HEAVY_USER_MIN_SHARE
) -> DataFrame:
    """Find users who account for at least ``min_share`` of the events with a non-null user ID.

    A frequent-items pass returns at most 2 / ``min_share`` candidates, with no false negatives.
    Exact counts are then computed for those candidates only.
    """
    user_id = col("user_id")
    users = events.select(user_id).where(user_id.isNotNull())
    coalesced_users = users.coalesce(get_shuffle_partitions(events.sparkSession))
    frequent_items = coalesced_users.freqItems(["user_id"], min_share / 2)
    candidates = broadcast(
        frequent_items.select(explode(frequent_items[0]).alias("suspect"))
    )
    joined_df = users.join(candidates, user_id == col("suspect"), "left")
    counts = checkpoint(joined_df.groupBy("suspect").agg(count("*").alias("events")))
    total = counts.agg(F.sum("events")).first()[0] or 0
    is_heavy = col("suspect").isNotNull() & (
        safe_divide("events", lit(total)) >= min_share
    )
    return counts.where(is_heavy).select(
        col("suspect").alias("user_id"),
        "events",
        lit(total).cast("long").alias("total_events"),
    )


def _user_sketch() -> Column:
    # Hash IDs first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("user_id"), _REACH_PRECISION).alias("sketch")
