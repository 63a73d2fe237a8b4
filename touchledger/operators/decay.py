"""Time-decay attribution: a touch's score halves with every half-life before the conversion.

All scores for a conversion decay by the same factor over time, so its weights depend only on the
touch timestamps: a touch at time t, measured in half-lives, can be scored as 2^t. A channel's
weight is then its cumulative score divided by the user's cumulative score, which avoids joining
conversions to individual touches.

2^t overflows after about a thousand half-lives, so scores are summed within epochs of 256
half-lives (the ``era`` column) and carried forward in log space. Contributions from more than one
epoch back are far below double precision.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from touchledger.functions.metrics import revenue
from touchledger.functions.times import timestamp_literal, seconds_between
from touchledger.operators import journeys
from touchledger.operators.histories import (
    Histories,
    Latest,
    WindowMeasure,
    Next,
    Overall,
    Previous,
    Total,
)
from touchledger.operators.journeys import is_touch_step
from touchledger.operators.touchpoints import (
    TilePlacement,
    InclusiveRange,
    group_into_tiles,
    conversion_column_span,
    explode_tile_pairs,
)

HALF_LIFE = timedelta(days=7)

_HALF_LIVES_PER_EPOCH = 256
_REFERENCE_DATE = date(2020, 1, 1)


def time_decay(events_df: DataFrame, half_life: timedelta = HALF_LIFE) -> DataFrame:
    """Return the touch count, time-decay weight and revenue credit per conversion and channel."""
    steps = _with_decay_scores(
        journeys.through_last_conversion(journeys.from_events(events_df)), half_life
    )
    # The grid has roughly one row per channel. A touch spans it until the channel's next touch.
    grid_row = pmod(xxhash64("touch"), col("channels"))
    touch_placement = TilePlacement(
        struct(col("touch").alias("channel"), "visits", "channel_score"),
        rows=InclusiveRange(grid_row, grid_row),
        columns=InclusiveRange(
            col("converted") + 1, coalesce("handed_over", "conversions")
        ),
    )
    conversion_placement = TilePlacement(
        struct("event_id", revenue().alias("revenue"), "score"),
        rows=InclusiveRange(lit(0), col("channels") - 1),
        columns=conversion_column_span(),
    )
    weight = F.pow(2.0, col("touch.channel_score") - col("conversion.score"))
    return explode_tile_pairs(
        group_into_tiles(steps, touch_placement, conversion_placement)
    ).select(
        col("conversion.event_id").alias("conversion_id"),
        "touch.channel.*",
        col("touch.visits").alias("touches"),
        weight.alias("weight"),
        (weight * col("conversion.revenue")).alias("credit_revenue"),
    )


def _with_decay_scores(steps: Histories, half_life: timedelta) -> Histories:
    """Add the cumulative overall ``score`` and ``channel_score``, both in log space."""
    elapsed_seconds = seconds_between(
        timestamp_literal(_REFERENCE_DATE), col("event_ts")
    ).cast("double")
    half_lives = elapsed_seconds / half_life.total_seconds()
    with_epoch = steps.with_columns(
        time=half_lives, era=floor(half_lives / _HALF_LIVES_PER_EPOCH)
    ).ordered_by("era", *steps.order)
    channel_scores = _with_log_score(
        with_epoch.drop("first_touch", "last_touch"),
        "channel_score",
        within=["touch"],
        visits=Total(lit(1)),
        handed_over=Next(col("converted")),
    )
    is_new_channel = is_touch_step() & (col("visits") == 1)
    overall_scores = _with_log_score(
        channel_scores, "so_far", channels=Overall(is_new_channel.cast("long"))
    )
    return overall_scores.scan(score=Latest(when(is_touch_step(), col("so_far"))))


def _with_log_score(
    steps: Histories,
    output_col: str,
    within: Sequence[str] = (),
    **extra_measures: WindowMeasure
) -> Histories:
    """Add log2 of the cumulative score to each touch, computing ``extra_measures`` in the same scan."""
    epoch_start = col("era") * _HALF_LIVES_PER_EPOCH
    score = when(is_touch_step(), F.pow(2.0, col("time") - epoch_start))
    epoch_log_score = epoch_start + log2("in_era")
    return (
        steps.scan([*within, "era"], in_era=Total(score), goes_on=Next(lit(True)))
        .scan(
            within,
            era_before=Previous(when(col("goes_on").isNull(), epoch_log_score)),
            **extra_measures
        )
        .with_columns(**{output_col: _log_add_exp2(epoch_log_score, col("era_before"))})
        .drop("in_era", "goes_on", "era_before")
    )


def _log_add_exp2(x: Column, y: Column) -> Column:
    """Return log2(2^x + 2^y), or ``x`` if ``y`` is null."""
    log_sum = greatest(x, y) + log2(1 + F.pow(2.0, -F.abs(x - y)))
    return coalesce(log_sum, x)
