"""Attribution credit reports, including comparisons across models and their settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from touchledger.functions.channels import landing_page, referrer_host
from touchledger.functions.metrics import (
    count_sum,
    credit_sum,
    is_trackable,
    money_sum,
    safe_divide,
    revenue,
)
from touchledger.operators import journeys
from touchledger.operators.credit import (
    Share,
    credit_shares,
    daily_credit,
    sum_credit_by,
    touch_credit,
)
from touchledger.operators.histories import Histories, Overall, Remaining, Total
from touchledger.operators.journeys import is_conversion_step, is_touch_step
from touchledger.operators.models import (
    EVERY_TOUCH,
    LINEAR,
    MART_MODELS,
    POSITION_BASED,
    AttributionModel,
)
from touchledger.schemas import DAILY_CHANNEL_KEY, CHANNEL_KEY

TIMEOUT_MINUTES = (5, 15, 30, 60, 120)
HYPERACTIVE_EVENT_THRESHOLD = 1000
SHAPLEY_PLAYER_COLUMNS = ("utm_source", "utm_medium")


def pivot_credit_by_model(
    events: DataFrame, models: Sequence[AttributionModel] = MART_MODELS
) -> DataFrame:
    """Return credited conversions and revenue per campaign, with two columns per model."""
    shares = {}
    for model in models:
        shares |= credit_shares(model, f"{model.name}_")
    steps = journeys.through_last_conversion(
        journeys.from_events(events, ["utm_campaign"])
    )
    return sum_credit_by(touch_credit(steps, shares).rows(), shares, "utm_campaign")


def compute_daily_linear_credit(events: DataFrame) -> DataFrame:
    """Return touch counts and linear attribution credit per date and channel."""
    shares = {"touch_count": Share.of_conversion(EVERY_TOUCH), **credit_shares(LINEAR)}
    totals = sum_credit_by(
        daily_credit(journeys.from_events(events), shares).rows(),
        shares,
        *DAILY_CHANNEL_KEY,
    )
    touches = col("touch_count").cast("long").alias("touches")
    return totals.select(
        *DAILY_CHANNEL_KEY, touches, "credit_conversions", "credit_revenue"
    )


def landing_page_credit(
    events: DataFrame, model: AttributionModel = POSITION_BASED
) -> DataFrame:
    """Return session counts and credit per landing page and referrer host."""
    labels = {
        "landing_page": landing_page(col("page_url")),
        "referrer_host": referrer_host(col("referrer")),
    }
    steps = journeys.from_events(events.withColumns(labels), list(labels))
    return _aggregate_sessions_and_credit(steps, model, *labels)


def compute_timeout_sensitivity(
    events: DataFrame, timeout_minutes: Sequence[int] = TIMEOUT_MINUTES
) -> DataFrame:
    """Return session counts and position-based credit per source for each session timeout."""
    steps = journeys.from_events_per_timeout(events, timeout_minutes, ["utm_source"])
    return _aggregate_sessions_and_credit(
        steps, POSITION_BASED, "timeout_minutes", "utm_source"
    )


def find_hyperactive_users(
    events: DataFrame, threshold: int = HYPERACTIVE_EVENT_THRESHOLD
) -> DataFrame:
    """Return users with over ``threshold`` trackable events: likely bots or shared devices."""
    counts = (
        events.where(is_trackable()).groupBy("user_id").agg(count("*").alias("events"))
    )
    return counts.where(col("events") > threshold)


def compute_credit_excluding_users(
    events: DataFrame, excluded_users: DataFrame
) -> DataFrame:
    """Return position-based credit per channel, both with and without ``excluded_users``."""
    shares = {
        "conversions_all": Share.of_conversion(POSITION_BASED),
        "revenue_all": Share.of_revenue(POSITION_BASED),
    }
    credit = touch_credit(
        journeys.through_last_conversion(journeys.from_events(events)), shares
    )
    per_user = credit.map(
        lambda df: sum_credit_by(df, shares, "user_id", *CHANNEL_KEY)
    ).rows()
    exclusion_flags = excluded_users.select("user_id", lit(True).alias("excluded"))
    flagged = per_user.join(exclusion_flags, "user_id", "left")
    filtered_columns = {
        name.replace("_all", "_kept"): when(col("excluded").isNull(), col(name))
        for name in shares
    }
    return sum_credit_by(
        flagged.withColumns(filtered_columns),
        [*shares, *filtered_columns],
        *CHANNEL_KEY,
    )


def assisted_conversions(events: DataFrame) -> DataFrame:
    """Count first-touch, last-touch and assisted conversions per channel.

    Once any touch follows a channel's first touch, the channel assists all of that user's later
    conversions, so its assists can all be counted at the earliest such touch.
    """
    step_revenue = when(is_conversion_step(), revenue()).otherwise(0)
    steps = journeys.through_last_conversion(journeys.from_events(events)).scan(
        earned=Total(step_revenue), earnings=Overall(step_revenue)
    )
    is_first = col("last_touch").isNull()
    remaining_conversions = when(
        is_touch_step() & ~is_first, col("conversions") - col("converted")
    )

    def aggregate_by_user_and_channel(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "user_id", coalesce("last_touch", "touch").alias("channel")
        ).agg(
            F.max(when(is_first, col("conversions"))).alias("opened"),
            count_if(is_conversion_step()).alias("closed"),
            F.max(remaining_conversions).alias("assisted"),
            max_by(col("earnings") - col("earned"), remaining_conversions).alias(
                "worth"
            ),
        )

    counts = [count_sum(name).alias(name) for name in ("opened", "closed", "assisted")]
    return (
        steps.map(aggregate_by_user_and_channel)
        .rows()
        .select("*", "channel.*")
        .groupBy(*CHANNEL_KEY)
        .agg(*counts, money_sum("worth").alias("assisted_revenue"))
        .withColumn("assist_ratio", safe_divide("assisted", "closed"))
    )


def compute_shapley_credit(
    events: DataFrame, player_columns: Sequence[str] = SHAPLEY_PLAYER_COLUMNS
) -> DataFrame:
    """Compute Shapley values, valuing a coalition by the conversions only its members touched.

    This reduces to splitting each conversion equally among its distinct players, so coalitions need
    not be enumerated: a player's first touch is credited with its share of all later conversions.
    """
    steps = journeys.through_last_conversion(
        journeys.from_events(events, player_columns)
    )
    player_share = when(is_conversion_step(), 1 / col("players"))
    first_touches = (
        steps.scan(["touch"], visit=Total(lit(1)))
        .where(is_conversion_step() | (col("visit") == 1))
        .scan(players=Total(is_touch_step().cast("long")))
        .scan(
            credit_conversions=Remaining(player_share),
            credit_revenue=Remaining(player_share * revenue()),
        )
        .where(is_touch_step())
    )
    return (
        first_touches.rows()
        .select("*", "touch.*")
        .groupBy(*player_columns)
        .agg(
            F.sum(col("conversions") - col("converted")).alias("conversions_touched"),
            *[
                credit_sum(name).alias(name)
                for name in ("credit_conversions", "credit_revenue")
            ],
        )
    )


def _aggregate_sessions_and_credit(
    steps: Histories, model: AttributionModel, *keys: str
) -> DataFrame:
    shares = credit_shares(model)
    sums = [credit_sum(name).alias(name) for name in shares]
    credit = touch_credit(steps, shares).rows()
    return credit.groupBy(*keys).agg(count_sum("sessions").alias("sessions"), *sums)
