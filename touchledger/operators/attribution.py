"""Compute per-conversion credit rows for the attribution tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from touchledger.functions.channels import DIRECT
from touchledger.functions.metrics import revenue
from touchledger.operators import journeys
from touchledger.operators.histories import Histories, Latest
from touchledger.operators.models import (
    FIRST_TOUCH,
    LAST_TOUCH,
    POSITION_BASED,
    AttributionModel,
)
from touchledger.operators.touchpoints import (
    build_lookback_tiles,
    build_touch_pairs,
    build_touch_tiles,
)
from touchledger.schemas import CHANNEL_KEY

LOOKBACK = timedelta(days=30)

# Maps each single-touch model to the journey column holding its credited touch.
_CREDITED_TOUCH = {FIRST_TOUCH.name: "first_touch", LAST_TOUCH.name: "last_touch"}


def credit_table(steps: Histories, model: AttributionModel) -> DataFrame:
    """Build a model's credit rows, including each conversion's ``conversion_ts``.

    Single-touch models produce one row per conversion. The conversion row already holds the
    credited touch, so no touch-conversion pairs are needed.
    """
    if model.name not in _CREDITED_TOUCH:
        return credit_rows(
            build_touch_pairs(build_touch_tiles(steps)), model, "conversion_ts"
        )
    conversions = journeys.conversion_steps(steps).select(
        col("event_id").alias("conversion_id"),
        col("event_ts").alias("conversion_ts"),
        f"{_CREDITED_TOUCH[model.name]}.*",
        "revenue",
    )
    return conversions.select(
        "conversion_id", "conversion_ts", *_credit_columns(model, lit(1.0))
    )


def credit_rows(
    touch_pairs: DataFrame, model: AttributionModel, *extra_cols: str
) -> DataFrame:
    """Compute a model's credit per touchpoint. Each row must include its conversion's ``revenue``.

    ``extra_cols`` lists additional columns of ``touch_pairs`` to pass through.
    """
    weight = model.weight(col("touch_order"), col("total_touches"))
    credit_df = touch_pairs.select(
        "conversion_id", "touch_order", *extra_cols, *_credit_columns(model, weight)
    )
    return credit_df.where(col("weight") > 0)


def credit_within_lookback(
    events: DataFrame,
    lookback: timedelta = LOOKBACK,
    model: AttributionModel = POSITION_BASED,
) -> DataFrame:
    """Distribute each conversion's credit across touches that began in its ``lookback`` window."""
    touch_pairs = build_touch_pairs(
        build_lookback_tiles(journeys.from_events(events, lookback=lookback))
    )
    return credit_rows(touch_pairs, model, "total_touches").drop(
        "model", "credit_conversions"
    )


def last_non_direct(events: DataFrame) -> DataFrame:
    """Attribute each conversion to its latest touch with a known, non-direct source.

    Falls back to the last touch if there is none.
    """
    steps = journeys.from_events(
        journeys.with_session_start(events), (*CHANNEL_KEY, "session_start")
    )
    non_direct_touch = when(
        col("touch.utm_source") != DIRECT, struct("touch", "touches")
    )
    latest_non_direct = col("found")
    return (
        journeys.conversion_steps(steps.scan(found=Latest(non_direct_touch)))
        .withColumn("chosen", coalesce(latest_non_direct["touch"], "last_touch"))
        .select(
            col("event_id").alias("conversion_id"),
            "chosen.*",
            latest_non_direct.isNull().alias("fell_back"),
            coalesce(col("touches") - latest_non_direct["touches"], lit(0)).alias(
                "touches_skipped"
            ),
            revenue().alias("credit_revenue"),
        )
    )


def _credit_columns(model: AttributionModel, weight: Column) -> list[Column | str]:
    return [
        lit(model.name).alias("model"),
        *CHANNEL_KEY,
        weight.alias("weight"),
        weight.alias("credit_conversions"),
        (weight * revenue()).alias("credit_revenue"),
    ]
