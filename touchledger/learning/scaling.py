"""Bringing numeric features to a common scale. Each function measures its rows in one job."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, avg, col, lit, stddev_pop, when

# MLlib wants a number of steps or features. This one leaves it to convergence and to the data.
NO_LIMIT = 2**31 - 1

_OUTLIER_STDDEVS = 4
_CONSTANT_TOLERANCE = 1e-13


def compute_z_scores(rows: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Per column, its distance from the mean in population deviations; 0 if it is constant."""
    return {
        name: (
            (col(name) - mean) / deviation
            if has_variance(mean, deviation)
            else lit(0.0)
        )
        for name, (mean, deviation) in zip(
            names, _compute_mean_and_stddev(rows, map(col, names))
        )
    }


def clip_outliers(rows: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Per column, its values held within bounds that no single wild value can move far."""
    held = {}
    for name, (mean, deviation) in zip(
        names, _compute_mean_and_stddev(rows, map(asinh, names))
    ):
        reach = _OUTLIER_STDDEVS * deviation
        low = math.sinh(mean - reach)
        high = math.sinh(mean + reach)
        value = col(name)
        held[name] = when(value < low, low).when(value > high, high).otherwise(value)
    return held


def has_variance(mean: float, deviation: float) -> bool:
    """Whether a deviation is more than the rounding noise of a constant."""
    return deviation > abs(mean) * _CONSTANT_TOLERANCE


def _compute_mean_and_stddev(
    rows: DataFrame, values: Iterable[Column]
) -> list[tuple[float, float]]:
    measured = rows.agg(
        *[array(avg(value), stddev_pop(value)) for value in values]
    ).first()
    return [(mean or 0.0, deviation or 0.0) for mean, deviation in measured]
