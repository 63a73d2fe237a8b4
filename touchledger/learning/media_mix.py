"""Media mix model that estimates the return on each source's spend from daily aggregates.

It needs no user IDs, so it also covers purchases that cannot be linked to a journey.
"""

from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_element_at,
    weekday,
    when,
)
from pyspark.sql.types import StructType

from touchledger.functions.metrics import is_purchase, money_sum, safe_divide
from touchledger.learning.scaling import has_variance
from touchledger.operators.joins import union_by_name
from touchledger.runtime import checkpoint, create_empty_df, create_small_df

RIDGE_PENALTY = 0.1
ADSTOCK_DECAY = 0.5

_RESULT_SCHEMA = "utm_source string, cost decimal(28,2), coefficient double, contribution double, roas double"


def fit_media_mix(
    events: DataFrame, spend: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit the model and return each source's cost, coefficient, revenue contribution and ROAS.

    A ridge regression on standardised features models daily purchase revenue from the weekday
    and each source's adstocked spend, half of which carries over to the next day.
    """
    label = money_sum(when(is_purchase(), col("revenue"))).cast("double").alias("label")
    daily_revenue = checkpoint(
        events.groupBy(col("event_ts").cast("date").alias("date")).agg(label)
    )
    first_day, last_day = daily_revenue.agg(F.min("date"), F.max("date")).first()
    if first_day is None:
        return create_empty_df(events.sparkSession, StructType.fromDDL(_RESULT_SCHEMA))
    feature = concat(lit("spend on "), "utm_source").alias("feature")
    costs = checkpoint(
        spend.where(
            col("date").between(first_day, last_day) & col("utm_source").isNotNull()
        )
        .groupBy(feature, "utm_source", "date")
        .agg(money_sum("cost").alias("cost"))
    )
    features = checkpoint(_build_features(costs, first_day, last_day))
    return (
        costs.groupBy("feature", "utm_source")
        .agg(money_sum("cost").alias("cost"))
        .join(_fit_coefficients(features, daily_revenue, penalty), "feature")
        .select("utm_source", "cost", "coefficient", "contribution")
        .withColumn("roas", safe_divide("contribution", "cost"))
    )


def _build_features(costs: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Build adstock and weekday features, with one ``value`` per ``feature`` and ``date``."""
    calendar = sequence(lit(first_day), lit(last_day))
    all_dates = explode(calendar).alias("date")
    zero_fill = (
        costs.select("feature")
        .distinct()
        .select("*", all_dates, lit(0.0).alias("value"))
    )
    weekday_dummies = (
        costs.sparkSession.range(7)
        .select("id", all_dates)
        .select(
            concat(lit("weekday "), "id").alias("feature"),
            "date",
            (weekday("date") == col("id")).cast("double").alias("value"),
        )
    )
    values = union_by_name(_apply_adstock(costs, last_day), zero_fill, weekday_dummies)
    return values.groupBy("feature", "date").agg(F.sum("value").alias("value"))


def _apply_adstock(costs: DataFrame, last_day: date) -> DataFrame:
    """Compute each source's daily adstock, starting from its first spend date.

    Adstock is the day's cost plus half the previous day's value. The recurrence runs only over
    days with spend, as the value simply decays between them.
    """

    def accumulate(acc: Column, current: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        carryover = previous["value"] * F.pow(
            ADSTOCK_DECAY, datediff(current["date"], previous["date"])
        )
        value = current["value"] + coalesce(carryover, lit(0.0))
        return array_append(acc, current.withField("value", value))

    daily_spend = collect_list(
        struct("date", col("cost").cast("double").alias("value"))
    )
    empty_array = array().cast("array<struct<date: date, value: double>>")
    next_spend_date = get("days", col("pos") + 1)["date"]
    gap_days = datediff(coalesce(next_spend_date - 1, lit(last_day)), "col.date")
    return (
        costs.groupBy("feature")
        .agg(aggregate(sort_array(daily_spend), empty_array, accumulate).alias("days"))
        .select("*", posexplode("days"))
        .withColumn("lag", explode(sequence(lit(0), gap_days)))
        .select(
            "feature",
            date_add("col.date", "lag").alias("date"),
            (col("col.value") * F.pow(ADSTOCK_DECAY, "lag")).alias("value"),
        )
    )


def _fit_coefficients(
    features: DataFrame, daily_revenue: DataFrame, penalty: float
) -> DataFrame:
    """Return each feature's coefficient (0 for constant features) and total contribution."""
    value = col("value")
    moments = features.groupBy("feature").agg(
        avg(value).alias("mean"),
        stddev_pop(value).alias("spread"),
        F.sum(value).alias("total"),
    )
    feature_stats = sorted(moments.collect())
    non_constant = [row for row in feature_stats if has_variance(row.mean, row.spread)]
    weights = (
        _solve_ridge(
            _build_training_data(features, daily_revenue, non_constant),
            len(non_constant),
            penalty,
        )
        if non_constant
        else []
    )
    coefficients = {
        row.feature: weight / row.spread for row, weight in zip(non_constant, weights)
    }
    return create_small_df(
        features.sparkSession,
        "feature string, coefficient double, contribution double",
        feature=[row.feature for row in feature_stats],
        coefficient=[coefficients.get(row.feature, 0.0) for row in feature_stats],
        contribution=[
            coefficients.get(row.feature, 0.0) * row.total for row in feature_stats
        ],
    )


def _build_training_data(
    features: DataFrame, daily_revenue: DataFrame, feature_stats: list[Row]
) -> DataFrame:
    """Build one row per day with the label and the standardised features, sorted by name."""
    stats_df = create_small_df(
        features.sparkSession,
        "feature string, mean double, spread double",
        **{
            name: [row[name] for row in feature_stats]
            for name in ("feature", "mean", "spread")
        },
    )
    z_score = ((col("value") - col("mean")) / col("spread")).alias("score")
    z_scores = sort_array(collect_list(struct("feature", z_score)))["score"]
    daily_features = (
        features.join(stats_df, "feature").groupBy("date").agg(z_scores.alias("scores"))
    )
    return checkpoint(
        daily_features.join(daily_revenue, "date", "left").fillna(0.0, ["label"])
    )


def _solve_ridge(train_df: DataFrame, num_features: int, penalty: float) -> list[float]:
    """Solve the ridge normal equations, which reduce to correlations for standardised features."""
    mean, stddev = train_df.agg(avg("label"), stddev_pop("label")).first()
    if not has_variance(mean, stddev):
        return [0.0] * num_features
    vector = array_to_vector(array_append("scores", (col("label") - mean) / stddev))
    corr_matrix = (
        Correlation.corr(train_df.select(vector.alias("all")), "all")
        .first()[0]
        .toArray()
    )
    system = corr_matrix[:-1, :-1] + penalty * np.eye(num_features)
    return (np.linalg.lstsq(system, corr_matrix[:-1, -1])[0] * stddev).tolist()
