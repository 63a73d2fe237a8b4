"""Forecast daily conversions per source, backtested on the most recent days."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from touchledger.functions.metrics import count_sum, credit_sum, is_conversion
from touchledger.operators.joins import union_by_name
from touchledger.runtime import checkpoint

TEST_DAYS = 14

# Exponential decay over the full history: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.7
# Approximate relative week-over-week change in a source's true level.
_WEEKLY_DRIFT = 0.1
# Conversion count at which a source's weekday seasonality starts to outweigh the global one.
_SEASONALITY_PRIOR = 1000


def backtest(events: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Return the actual count, a seasonal baseline and the forecast per source and test day.

    The forecast is a weekly level times weekday seasonality, fitted only on data before the test
    period. For sources with few conversions, the level shrinks towards a recency-weighted mean of
    all earlier weeks, and the seasonality towards that of all sources. The baseline repeats the
    last week.
    """
    event_date = col("event_ts").cast("date").alias("date")
    conversions = events.where(is_conversion()).dropna(
        subset=["event_ts", "utm_source"]
    )
    daily_counts = checkpoint(conversions.groupBy("utm_source", event_date).count())
    first_day, last_day = daily_counts.agg(F.min("date"), F.max("date")).first()
    start = (last_day or date.max) - timedelta(days=test_days - 1)
    history_days = (start - (first_day or start)).days
    weekday_forecasts = _forecast_by_weekday(
        daily_counts.where(col("date") < start), start, history_days
    )
    weeks_ahead = explode(sequence(lit(0), lit((test_days - 1) // 7))).alias("week")
    offset = col("week") * 7 + col("weekday")
    return (
        weekday_forecasts.select("*", weeks_ahead)
        .where(offset < test_days)
        .withColumn("date", date_add(lit(start), offset))
        .join(daily_counts, ["utm_source", "date"], "left")
        .withColumn("actual", coalesce("count", lit(0)))
        .select("utm_source", "date", "actual", "baseline", "forecast")
    )


def _forecast_by_weekday(
    history: DataFrame, start: date, history_days: int
) -> DataFrame:
    """Compute the baseline and forecast per source and ``weekday``, where ``start`` is weekday 0."""
    days_ago = datediff(lit(start), "date")
    count = col("count")
    weekday = col("weekday")
    all_weekdays = explode(sequence(lit(0), lit(6))).alias("weekday")
    num_occurrences = greatest(floor((weekday + history_days) / 7), lit(1))
    weight = F.pow(_WEEKLY_DECAY, floor((days_ago - 1) / 7))
    total_weight = (1 - F.pow(_WEEKLY_DECAY, num_occurrences)) / (1 - _WEEKLY_DECAY)
    weekday_stats = checkpoint(
        union_by_name(
            history.withColumn("weekday", pmod(-days_ago, 7)),
            history.select("utm_source").distinct().select("*", all_weekdays),
        )
        .groupBy("utm_source", weekday)
        .agg(
            count_sum(when(days_ago <= 7, count)).alias("baseline"),
            (credit_sum(weight * count) / total_weight).alias("usual"),
        )
    )
    source_window = Window.partitionBy("utm_source")
    last_week = F.sum("baseline").over(source_window)
    weekly_mean = F.sum("usual").over(source_window)
    # Weight the last week by the ratio of true drift to sampling noise in the counts.
    signal_to_noise = _WEEKLY_DRIFT**2 * weekly_mean
    level = (signal_to_noise * last_week + weekly_mean) / (signal_to_noise + 1)
    effective_weeks = (1 + _WEEKLY_DECAY) / (1 - _WEEKLY_DECAY)
    prior = _SEASONALITY_PRIOR / effective_weeks
    seasonality = (col("usual") + prior * _global_weekday_share(weekday_stats)) / (
        weekly_mean + prior
    )
    return weekday_stats.withColumn("forecast", level * seasonality)


def _global_weekday_share(weekday_stats: DataFrame) -> Column:
    """Return the share of conversions across all sources that falls on the row's weekday."""
    weekday_means = dict(weekday_stats.groupBy("weekday").sum("usual").collect())
    total = sum(weekday_means.values())
    return get(
        lit([weekday_means[day] / total if total else 1 / 7 for day in range(7)]),
        "weekday",
    )
