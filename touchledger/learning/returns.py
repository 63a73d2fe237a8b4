"""Confidence intervals for return on ad spend (ROAS), and budget optimisation."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    when,
)

from touchledger.functions.metrics import credit_sum, money_sum
from touchledger.operators import journeys
from touchledger.operators.credit import Share, sum_credit_by, touch_credit
from touchledger.operators.histories import Histories
from touchledger.operators.models import POSITION_BASED
from touchledger.runtime import checkpoint
from touchledger.schemas import CHANNEL_KEY

CONFIDENCE = 0.95
RESAMPLES = 2000

# Bounds on a channel's reallocated budget, as multiples of its current cost.
LEAST_BUDGET, MOST_BUDGET = 0.5, 2.0

_BAND_WIDTH = 0.02
_ROUNDING_NOISE = 1e-9
_BUDGET_TOLERANCE = 1e-12


def bootstrap_roas_intervals(
    events: DataFrame,
    spend: DataFrame,
    confidence: float = CONFIDENCE,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Return each paid source's ROAS with a confidence interval from a Poisson bootstrap of users.

    Weighting n similar users by Poisson(1) each is equivalent to weighting one by Poisson(n). Users
    are therefore bucketed into 2%-wide revenue bands and only the bands are resampled: at most a
    few thousand per source, regardless of the number of users.
    """
    user_revenue = _attribute_revenue(events, ["utm_source"]).map(
        lambda df: sum_credit_by(df, ["revenue"], "user_id", "utm_source")
    )
    revenue = col("revenue")
    bands = (
        user_revenue.rows()
        .where(revenue != 0)
        .groupBy(
            "utm_source", signum(revenue), F.round(log(F.abs(revenue)) / _BAND_WIDTH)
        )
        .agg(
            count("*").alias("users"),
            # Decimal sums are order-independent, which keeps reruns deterministic.
            F.sum(revenue.cast("decimal(38,14)")).cast("double").alias("revenue"),
        )
        .select("utm_source", "users", "revenue")
    )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def resample(pdf: pd.DataFrame) -> pd.DataFrame:
        users, revenues = (
            pdf.sort_values(["revenue", "users"])[["users", "revenue"]].to_numpy().T
        )
        draws = np.random.default_rng(0).poisson(users, (resamples, len(users)))
        low, high = np.quantile(
            draws @ (revenues / users), quantiles, method="inverted_cdf"
        )
        group_key = pdf[["utm_source"]].head(1)
        return group_key.assign(roas=revenues.sum(), roas_low=low, roas_high=high)

    metrics = ("roas", "roas_low", "roas_high")
    schema = "utm_source string, roas double, roas_low double, roas_high double"
    estimates = bands.groupBy("utm_source").applyInPandas(resample, schema)
    roas_columns = [
        (coalesce(name, lit(0.0)) / col("cost")).alias(name) for name in metrics
    ]
    paid_sources = _aggregate_paid_spend(spend, "utm_source").join(
        estimates, "utm_source", "left"
    )
    return paid_sources.select("utm_source", "cost", *roas_columns)


def reallocate_budget(
    events: DataFrame,
    spend: DataFrame,
    min_factor: float = LEAST_BUDGET,
    max_factor: float = MOST_BUDGET,
) -> DataFrame:
    """Reallocate the same total cost to maximise revenue, assuming it scales with sqrt(spend).

    At the optimum, all channels not at a bound have the same marginal return, so each channel's
    budget factor is a common scale times its squared ROAS. That scale is the only unknown.
    """
    if not 0 < min_factor <= 1 <= max_factor:
        raise ValueError("the bounds must leave room for the present budget")
    channel_revenue = sum_credit_by(
        _attribute_revenue(events, CHANNEL_KEY).rows(), ["revenue"], *CHANNEL_KEY
    )
    positive_revenue = channel_revenue.where(col("revenue") > _ROUNDING_NOISE)
    channels = checkpoint(
        _aggregate_paid_spend(spend, *CHANNEL_KEY).join(
            positive_revenue, list(CHANNEL_KEY)
        )
    )
    factor = _budget_factor(
        _solve_budget_scale(channels, min_factor, max_factor), min_factor, max_factor
    )
    return channels.withColumns(
        {"new_cost": factor * col("cost"), "new_revenue": sqrt(factor) * col("revenue")}
    )


def _squared_roas() -> Column:
    return (col("revenue") / col("cost")) ** 2


def _budget_factor(scale: float, min_factor: float, max_factor: float) -> Column:
    return least(greatest(scale * _squared_roas(), lit(min_factor)), lit(max_factor))


def _solve_budget_scale(
    channels: DataFrame, min_factor: float, max_factor: float
) -> float:
    """Find the scale that preserves the total budget, using Newton's method with bracketing.

    The total is piecewise linear in the scale, so a step from the correct segment is exact.
    """
    cost = col("cost").cast("double")
    squared_roas = _squared_roas()
    budget, worst, best = channels.agg(
        F.sum(cost), F.min(squared_roas), F.max(squared_roas)
    ).first()
    if budget is None:
        return 1.0
    low, high = min_factor / best, max_factor / worst
    scale = math.sqrt(low * high)
    while high > low * (1 + _BUDGET_TOLERANCE):
        factor = _budget_factor(scale, min_factor, max_factor)
        channel_slope = when(
            (factor > min_factor) & (factor < max_factor), cost * squared_roas
        )
        total, slope = channels.agg(
            F.sum(cost * factor), credit_sum(channel_slope)
        ).first()
        if math.isclose(total, budget, rel_tol=_BUDGET_TOLERANCE):
            break
        low, high = (scale, high) if total < budget else (low, scale)
        next_scale = scale + (budget - total) / slope if slope else low
        scale = next_scale if low < next_scale < high else math.sqrt(low * high)
    return scale


def _attribute_revenue(events: DataFrame, labels: Sequence[str]) -> Histories:
    steps = journeys.through_last_conversion(journeys.from_events(events, labels))
    return touch_credit(steps, {"revenue": Share.of_revenue(POSITION_BASED)})


def _aggregate_paid_spend(spend: DataFrame, *keys: str) -> DataFrame:
    costs = (
        spend.dropna(subset=keys).groupBy(*keys).agg(money_sum("cost").alias("cost"))
    )
    return costs.where(col("cost") > 0)
