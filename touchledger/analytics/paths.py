"""Conversion path analysis: source sequences, path length and time to conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    extract,
    floor,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from touchledger.functions.metrics import money_sum
from touchledger.operators import journeys
from touchledger.operators.histories import Histories, Total
from touchledger.operators.joins import lookup_hint
from touchledger.operators.journeys import is_conversion_step, is_touch_step
from touchledger.runtime import checkpoint

TOP_PATHS = 100
NO_SOURCE = "(none)"
SEPARATOR = " > "

_DIGEST_COLUMNS = ("digest_high", "digest_low")
_HOPS_PER_CHUNK = 4096


def count_by_path_length_and_lag(events: DataFrame) -> DataFrame:
    """Aggregate conversions and revenue by touch count and whole days since the first touch."""
    steps = journeys.from_events(journeys.with_session_start(events), ["session_start"])
    lag = col("event_ts") - col("first_touch.session_start")
    return (
        journeys.conversion_steps(steps)
        .groupBy(
            col("event_type").alias("conversion_type"),
            col("touches").alias("total_touches"),
            extract(lit("day"), lag).cast("long").alias("lag_days"),
        )
        .agg(count("*").alias("conversions"), money_sum("revenue").alias("revenue"))
    )


def find_top_paths(events: DataFrame, top_n: int = TOP_PATHS) -> DataFrame:
    """Return the most common source sequences before a conversion; ties break lexicographically.

    Building every conversion's path string would take quadratic space for a very active user. Paths
    are grouped by a 128-bit digest of their hops, and strings are built only for the most frequent.
    """
    hops = _build_hops(events).map(checkpoint)
    path_counts = checkpoint(
        hops.where(is_conversion_step())
        .rows()
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            count("*").alias("conversions"),
            money_sum("revenue").alias("revenue"),
            F.min("hop").alias("length"),
            F.min("user_id").alias("user_id"),
        )
    )
    top_counts = path_counts.orderBy(desc("conversions")).limit(top_n)
    min_conversions = top_counts.agg(F.min("conversions")).first()[0]
    # A user's paths are prefixes of one another, so length order matches lexicographic order.
    user_window = Window.partitionBy("user_id").orderBy(desc("conversions"), "length")
    candidates = checkpoint(
        path_counts.where(col("conversions") >= min_conversions)
        .withColumn("place", row_number().over(user_window))
        .where(col("place") <= top_n)
    )
    sort_keys = (desc("conversions"), "path")
    top_paths = (
        _add_path_strings(candidates, hops.where(is_touch_step()).rows())
        .orderBy(*sort_keys)
        .limit(top_n)
    )
    rank = row_number().over(Window.orderBy(*sort_keys))
    return top_paths.select(rank.alias("path_rank"), "path", "conversions", "revenue")


def _build_hops(events: DataFrame) -> Histories:
    """Return conversions and source changes, each with its ``hop`` number and path digest."""
    events_with_source = events.withColumn(
        "source", coalesce("utm_source", lit(NO_SOURCE))
    )
    steps = journeys.through_last_conversion(
        journeys.from_events(events_with_source, ["source"])
    )
    # Paths are compared as strings, so a source containing the separator counts as multiple hops.
    parts = posexplode_outer(split("touch.source", SEPARATOR)).alias("part", "source")
    hashes = [
        xxhash64(lit(name), "hop", "source").cast("decimal(28,0)")
        for name in _DIGEST_COLUMNS
    ]
    digest = {
        name: Total(when(is_touch_step(), value))
        for name, value in zip(_DIGEST_COLUMNS, hashes)
    }
    return (
        steps.where(~col("touch").eqNullSafe(col("last_touch")))
        .map(
            lambda df: df.select("*", parts).drop("touch", "first_touch", "last_touch")
        )
        .ordered_by(*steps.order, "part")
        .scan(hop=Total(is_touch_step().cast("long")))
        .scan(**digest)
        .map(
            lambda df: df.select(
                "user_id", "step", "hop", "source", "revenue", *_DIGEST_COLUMNS
            )
        )
    )


def _add_path_strings(paths: DataFrame, hops: DataFrame) -> DataFrame:
    """Add the ``path`` column from a representative user's hops, building long paths in chunks."""

    def concat_ordered(order_col: str, value_col: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(order_col, value_col)))[value_col], SEPARATOR
        )

    return (
        hops.select("user_id", "hop", "source")
        .join(lookup_hint(paths), "user_id")
        .where(col("hop") <= col("length"))
        .groupBy(*paths.columns, floor(col("hop") / _HOPS_PER_CHUNK).alias("piece"))
        .agg(concat_ordered("hop", "source").alias("text"))
        .groupBy(*paths.columns)
        .agg(concat_ordered("piece", "text").alias("path"))
    )
