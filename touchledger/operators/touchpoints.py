"""Build touchpoints: one row per (conversion, touch) pair.

The output requires every pair, and a single heavy user can have billions. Each user's pairs form a
matrix with one row per touch and one column per conversion. The matrix is partitioned into square
tiles, each journey step is replicated to the tiles it overlaps, and each tile generates its own
pairs. This balances pairs across tasks and materialises them only where they are written or summed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from touchledger.operators.histories import Histories, Total
from touchledger.operators.journeys import HORIZON, is_conversion_step, is_touch_step
from touchledger.operators.sessions import session_id
from touchledger.runtime import TILE_SIZE, get_shuffle_partitions
from touchledger.schemas import CHANNEL_KEY

TOUCHPOINT_COLUMNS = (
    "conversion_id",
    "user_id",
    "session_id",
    "conversion_ts",
    *CHANNEL_KEY,
    "touch_order",
    "total_touches",
)

_STEPS_PER_TASK = 250_000


class InclusiveRange(NamedTuple):
    """A numeric range with inclusive bounds."""

    first: Column
    last: Column


class TilePlacement(NamedTuple):
    """A journey step's payload (``values``) and the matrix rows and columns it spans."""

    values: Column
    rows: InclusiveRange
    columns: InclusiveRange


def build_touch_tiles(journeys: Histories) -> DataFrame:
    """Group conversions and all their touches into tiles, which are far more compact than pairs."""
    return _build_touch_tiles(journeys, skipped=lit(0), last_served=col("conversions"))


def build_touch_pairs(tiles: DataFrame) -> DataFrame:
    """Explode the output of ``build_touch_tiles`` into (conversion, touch) pairs.

    The result has ``TOUCHPOINT_COLUMNS``, ``conversion_type`` and ``revenue``.
    """
    return _select_touchpoint_columns(explode_tile_pairs(tiles))


def touchpoints(tiles: DataFrame) -> DataFrame:
    """Build the touchpoints table from ``build_touch_tiles``, ordered by conversion and touch.

    The sort runs on one row per conversion and tile, before the pairs are exploded.
    """
    conversion_tiles = _explode_conversions(
        tiles.withColumn("touches", sort_array("touches"))
    )
    pairs = _explode_touches(
        conversion_tiles.orderBy("conversion.event_id", "tile_row")
    )
    return _select_touchpoint_columns(pairs).select(*TOUCHPOINT_COLUMNS)


def build_lookback_tiles(journeys: Histories) -> DataFrame:
    """Build tiles like ``build_touch_tiles``, limited to the journeys' lookback window.

    A conversion skips touches before the start of its window (its horizon), and a touch is paired
    only with conversions whose window has already started.
    """
    is_horizon = col("step") == HORIZON
    event_window = Window.partitionBy("user_id", "event_id")
    steps = journeys.scan(horizons=Total(is_horizon.cast("long"))).with_columns(
        skipped=F.max(when(is_horizon, col("touches"))).over(event_window)
    )
    return _build_touch_tiles(
        steps, skipped=col("skipped"), last_served=col("horizons")
    )


def conversion_column_span() -> InclusiveRange:
    """Return the single matrix column a conversion spans: its per-user sequence number."""
    return InclusiveRange(col("converted"), col("converted"))


def group_into_tiles(
    steps: Histories, touch: TilePlacement, conversion: TilePlacement
) -> DataFrame:
    """Group ``steps`` into one row per tile, with arrays of its ``touches`` and ``conversions``."""
    spark = steps.light.sparkSession
    tile_size = TILE_SIZE.of(spark)
    # Set the partition count explicitly, or Spark would coalesce by input size, not pair count.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, int(steps.size / _STEPS_PER_TASK)
    )
    num_partitions = min(target_partitions, get_shuffle_partitions(spark))

    def get_tile_indices(span: InclusiveRange) -> Column:
        indices = sequence(floor(span.first / tile_size), floor(span.last / tile_size))
        return when(span.first <= span.last, indices)

    def explode_tile_indices(
        touch_span: InclusiveRange, conversion_span: InclusiveRange
    ) -> Column:
        indices = when(is_touch_step(), get_tile_indices(touch_span)).when(
            is_conversion_step(), get_tile_indices(conversion_span)
        )
        return explode(indices)

    first, last = touch.columns
    touch_struct = struct(
        touch.values.alias("touch"), first.alias("first"), last.alias("last")
    )
    conversion_num = conversion.columns.first.alias("number")
    conversion_struct = struct(conversion.values.alias("conversion"), conversion_num)
    tile_key = ("user_id", "tile_row", "tile_column")
    return (
        steps.rows()
        .withColumn(
            "tile_column", explode_tile_indices(touch.columns, conversion.columns)
        )
        .withColumn("tile_row", explode_tile_indices(touch.rows, conversion.rows))
        .select(
            *tile_key,
            when(is_touch_step(), touch_struct).alias("touches"),
            when(is_conversion_step(), conversion_struct).alias("conversions"),
        )
        .repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .agg(*[collect_list(side).alias(side) for side in ("touches", "conversions")])
    )


def explode_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Explode tiles into one row of ``user_id``, ``conversion`` and ``touch`` per matching pair."""
    return _explode_touches(_explode_conversions(tiles))


def _explode_conversions(tiles: DataFrame) -> DataFrame:
    return tiles.select("user_id", "tile_row", "touches", inline("conversions"))


def _explode_touches(conversions: DataFrame) -> DataFrame:
    return (
        conversions.select("user_id", "conversion", "number", inline("touches"))
        .where(col("number").between(col("first"), col("last")))
        .select("user_id", "conversion", "touch")
    )


def _build_touch_tiles(
    steps: Histories, skipped: Column, last_served: Column
) -> DataFrame:
    touch_count = col("touches")
    touch = TilePlacement(
        struct(touch_count.alias("session_num"), "touch.*"),
        rows=InclusiveRange(touch_count, touch_count),
        columns=InclusiveRange(col("converted") + 1, last_served),
    )
    event_columns = ("event_id", "event_ts", "event_type", "revenue")
    conversion = TilePlacement(
        struct(*event_columns, touch_count, skipped.alias("skipped")),
        rows=InclusiveRange(skipped + 1, touch_count),
        columns=conversion_column_span(),
    )
    return group_into_tiles(steps, touch, conversion)


def _select_touchpoint_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select("user_id", "conversion.*", "touch.*").select(
        col("event_id").alias("conversion_id"),
        "user_id",
        session_id(col("session_num")).alias("session_id"),
        col("event_ts").alias("conversion_ts"),
        *CHANNEL_KEY,
        (col("session_num") - col("skipped")).alias("touch_order"),
        (col("touches") - col("skipped")).alias("total_touches"),
        col("event_type").alias("conversion_type"),
        "revenue",
    )
