"""Acquisition reports by channel: funnel, CAC, cohort payback and session quality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    first,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from touchledger.functions.metrics import (
    credit_sum,
    is_conversion,
    is_purchase,
    is_signup,
    is_trackable,
    money_sum,
    safe_divide,
)
from touchledger.functions.times import month_start, seconds_between, week_start
from touchledger.operators import journeys, sessions
from touchledger.operators.histories import Overall
from touchledger.operators.joins import union_by_name
from touchledger.operators.journeys import is_conversion_step, is_touch_step
from touchledger.operators.models import POSITION_BASED, AttributionModel
from touchledger.schemas import CHANNEL_KEY, MONEY_TOTAL


def compute_channel_funnel(events: DataFrame) -> DataFrame:
    """Compute the visit-signup-purchase funnel, grouped by the channel of each user's first event."""
    event_ts = col("event_ts")
    users = (
        events.where(is_trackable())
        .groupBy("user_id")
        .agg(
            _first_event_values(*CHANNEL_KEY).alias("channel"),
            F.min(when(is_signup(), event_ts)).alias("first_signup"),
            F.max(when(is_purchase(), event_ts)).alias("last_purchase"),
        )
    )
    purchased_after_signup = col("last_purchase") >= col("first_signup")
    return (
        users.select("*", "channel.*")
        .groupBy(*CHANNEL_KEY)
        .agg(
            count("*").alias("users"),
            count("first_signup").alias("signed_up"),
            count("last_purchase").alias("purchased"),
            count_if(purchased_after_signup).alias("purchased_after_signup"),
        )
        .withColumn("signup_rate", safe_divide("signed_up", "users"))
        .withColumn("close_rate", safe_divide("purchased_after_signup", "signed_up"))
    )


def compute_acquisition_cost(
    events: DataFrame, spend: DataFrame, model: AttributionModel = POSITION_BASED
) -> DataFrame:
    """Compute customer acquisition cost (spend per attributed first purchase) by month and source."""

    def first_purchase_value(value: Column) -> Overall:
        return Overall(when(is_conversion_step() & (col("converted") == 1), value))

    touches = (
        journeys.from_events(events, ["utm_source"], converts=is_purchase())
        .where((col("conversions") > 0) & (col("converted") <= 1))
        .scan(
            length=first_purchase_value(col("touches")),
            day=first_purchase_value(unix_date(col("event_ts").cast("date"))),
        )
        .where(is_touch_step() & (col("converted") == 0))
    )
    credit = touches.rows().select(
        date_from_unix_date(col("day").cast("int")).alias("date"),
        "touch.utm_source",
        model.weight(col("touches"), col("length")).alias("weight"),
    )
    return (
        union_by_name(credit, spend.dropna(subset=["date", "utm_source"]))
        .groupBy(month_start(col("date")).alias("month_start"), "utm_source")
        .agg(
            credit_sum("weight").alias("new_customers"), money_sum("cost").alias("cost")
        )
        .withColumn("cac", safe_divide("cost", "new_customers"))
    )


def compute_cohort_payback(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute weekly payback: cumulative cohort revenue / source spend in the acquisition week.

    Both windows run on weekly aggregates, so each window partition has at most one row per week.
    """
    user_weeks = (
        events.where(is_trackable())
        .groupBy("user_id", week_start(col("event_ts")).alias("week"))
        .agg(
            _first_event_values("utm_source").alias("entry"),
            F.sum(when(is_conversion(), col("revenue"))).alias("revenue"),
        )
    )
    cohort_key = ["cohort_week", "utm_source"]
    user_window = Window.partitionBy("user_id").orderBy("week")
    cohort_window = Window.partitionBy(*cohort_key).orderBy("weeks_since")
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    activity = (
        user_weeks.withColumn("cohort_week", first("week").over(user_window))
        .withColumn("utm_source", first("entry.utm_source").over(user_window))
        .groupBy(*cohort_key, weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"), money_sum("revenue").alias("revenue"))
    )
    cohort_spend = spend.withColumn("cohort_week", week_start(col("date")))
    return (
        activity.join(
            cohort_spend.groupBy(*cohort_key).agg(F.sum("cost").alias("cost")),
            cohort_key,
            "left",
        )
        .select(
            *cohort_key,
            "weeks_since",
            first("active_users").over(cohort_window).alias("cohort_users"),
            "active_users",
            "revenue",
            F.sum("revenue")
            .over(cohort_window)
            .cast(MONEY_TOTAL)
            .alias("cumulative_revenue"),
            coalesce("cost", lit(0)).cast(MONEY_TOTAL).alias("cost"),
        )
        .withColumn("payback", safe_divide("cumulative_revenue", "cost"))
    )


def session_quality(events: DataFrame) -> DataFrame:
    """Compute session bounce rate, duration and conversion rate by start date, source and medium."""
    sessionized = sessions.sessionize(events.where(is_trackable()))
    duration_seconds = seconds_between(col("session_start"), col("session_end"))
    metrics = {
        "sessions": lit(1),
        "events": col("events"),
        "bounces": (col("events") == 1).cast("int"),
        "seconds": duration_seconds.cast("double"),
        "converted": col("converted").cast("int"),
    }

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return (
            sessions.session_details(df)
            .groupBy(
                "user_id",
                col("session_start").cast("date").alias("date"),
                col("entry_source").alias("utm_source"),
                col("entry_medium").alias("utm_medium"),
            )
            .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
        )

    def average_per_session(metric_name: str) -> Column:
        return F.sum(metric_name) / F.sum("sessions")

    return (
        sessionized.map(aggregate_by_user)
        .rows()
        .groupBy("date", "utm_source", "utm_medium")
        .agg(
            F.sum("sessions").alias("sessions"),
            count("*").alias("users"),
            F.sum("events").alias("events"),
            average_per_session("bounces").alias("bounce_rate"),
            average_per_session("seconds").alias("mean_seconds"),
            average_per_session("converted").alias("conversion_rate"),
        )
    )


def _first_event_values(*columns: str) -> Column:
    return min_by(struct(*columns), struct("event_ts", "event_id"))
