"""Forecast each known user's revenue for the coming weeks, backtested on the most recent ones.

A Poisson regression is trained on user features as of one horizon before the test period, with
subsequent purchase counts as labels. It then scores users as of the start of the test period.
Purchases are valued at the global average order value, as most users have too few purchases for
a per-user average.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    least,
    lit,
    log1p,
    struct,
    when,
)

from touchledger.functions.metrics import (
    count_sum,
    credit_sum,
    is_purchase,
    is_trackable,
    money_sum,
    safe_divide,
)
from touchledger.learning.evaluation import area_under_roc
from touchledger.learning.scaling import NO_LIMIT
from touchledger.runtime import checkpoint

TEST_DAYS = 28

_FEATURE_COLUMNS = (
    "idle_days",
    "known_days",
    "active_days",
    "recent_days",
    "past_purchases",
)
# Regularisation carries about the weight of one user, so its effect shrinks as the data grows.
_PRIOR_USERS = 1.0


@dataclass(frozen=True)
class ForecastMetrics:
    """Forecast metrics for the test period. Undefined metrics are None."""

    buyers: int
    area_under_roc: float | None
    predicted_over_actual: float | None


def backtest(events: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Return past, actual and predicted revenue for each user seen before the test period."""
    daily_activity = checkpoint(
        events.where(is_trackable())
        .groupBy("user_id", col("event_ts").cast("date").alias("date"))
        .agg(
            F.min(struct("event_ts", "event_id", "utm_source")).alias("first"),
            count_if(is_purchase()).alias("purchases"),
            F.sum(when(is_purchase(), col("revenue"))).alias("revenue"),
        )
    )
    first_day, last_day = daily_activity.agg(F.min("date"), F.max("date")).first()
    test_start = (last_day or date.max) - timedelta(days=test_days - 1)
    # If the history is shorter than two horizons, split it in half and scale up the predictions.
    horizon = max(min(test_days, (test_start - (first_day or test_start)).days // 2), 1)
    history = daily_activity.where(col("date") < test_start)
    train_df = checkpoint(
        _build_user_features(history, test_start - timedelta(days=horizon), horizon)
    )
    avg_order_value = (
        history.agg(safe_divide(F.sum("revenue"), F.sum("purchases"))).first()[0] or 0.0
    )
    revenue_scale = max(avg_order_value, 0.0) * test_days / horizon
    return checkpoint(
        _predict_purchases(
            _build_user_features(daily_activity, test_start, horizon), train_df
        ).select(
            "user_id",
            "utm_source",
            "past_revenue",
            "actual_revenue",
            (col("label") > 0).alias("purchased"),
            (col("prediction") * revenue_scale).alias("predicted_revenue"),
        )
    )


def quality(predictions: DataFrame) -> ForecastMetrics:
    """Evaluate ``backtest`` output by ROC AUC and the ratio of predicted to actual revenue."""
    predicted = col("predicted_revenue")
    num_buyers, mean_predicted, revenue_ratio = predictions.agg(
        count_if("purchased"),
        avg(predicted),
        safe_divide(F.sum(predicted), F.sum("actual_revenue")),
    ).first()
    score = predicted / (predicted + (mean_predicted or 1.0))
    return ForecastMetrics(
        num_buyers, area_under_roc(predictions, score, col("purchased")), revenue_ratio
    )


def aggregate_by_source(predictions: DataFrame) -> DataFrame:
    """Aggregate user counts and past, predicted and actual revenue by acquisition source."""
    return predictions.groupBy("utm_source").agg(
        count("*").alias("users"),
        money_sum("past_revenue").alias("past_revenue"),
        credit_sum("predicted_revenue").alias("predicted_revenue"),
        money_sum("actual_revenue").alias("actual_revenue"),
    )


def _build_user_features(
    daily_activity: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Build features for users seen before ``cutoff``, labelled with purchases on or after it."""
    days_ago = datediff(lit(cutoff), "date")
    before_cutoff = days_ago > 0
    since_cutoff = days_ago <= 0
    return (
        daily_activity.groupBy("user_id")
        .agg(
            F.min("first")["utm_source"].alias("utm_source"),
            F.min(when(before_cutoff, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            count_if(before_cutoff).alias("active_days"),
            count_if(days_ago.between(1, horizon)).alias("recent_days"),
            count_sum(when(before_cutoff, col("purchases"))).alias("past_purchases"),
            count_sum(when(since_cutoff, col("purchases"))).alias("label"),
            money_sum(when(before_cutoff, col("revenue"))).alias("past_revenue"),
            money_sum(when(since_cutoff, col("revenue"))).alias("actual_revenue"),
        )
        .where(col("active_days") > 0)
    )


def _predict_purchases(users: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column, capped at the highest purchase count in the training data."""
    num_distinct, mean_label, min_label, max_label = train_df.agg(
        count_distinct(*_FEATURE_COLUMNS), avg("label"), F.min("label"), F.max("label")
    ).first()
    if num_distinct < 2 or min_label == max_label:
        return users.withColumn("prediction", lit(mean_label or 0.0))
    features = array_to_vector(array(*map(log1p, _FEATURE_COLUMNS)))
    estimator = GeneralizedLinearRegression(
        family="poisson",
        regParam=_PRIOR_USERS / num_distinct,
        maxIter=NO_LIMIT,
        tol=1e-4,
    )
    model = estimator.fit(train_df.withColumn("features", features))
    predictions = model.transform(users.withColumn("features", features))
    return predictions.withColumn(
        "prediction", least("prediction", lit(float(max_label)))
    )
