"""Spend export analysis: cost proration over booking durations, and platform-reported metrics."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    lower,
    regexp_extract,
    sequence,
    trim,
    when,
)

from touchledger.functions.metrics import count_sum, credit_sum, money_sum, safe_divide
from touchledger.functions.text import read_number
from touchledger.functions.times import week_start
from touchledger.operators import journeys
from touchledger.operators.canonical import canonical_spend
from touchledger.operators.credit import Share, touch_credit
from touchledger.operators.joins import union_by_name
from touchledger.operators.models import POSITION_BASED
from touchledger.schemas import DAILY_CHANNEL_KEY, CHANNEL_KEY, MONEY, MONEY_TOTAL

_DURATION_PATTERN = r"^([0-9]{1,4}) days?\z"


def prorate_booking_cost(spend_export: DataFrame) -> DataFrame:
    """Return active bookings, prorated cost and the cost of new bookings per date and channel.

    Each booking becomes two deltas to its channel's daily rate: one on its start date and one the
    day after it ends. Only their running sum is exploded by day, regardless of booking duration.
    """
    parsed_days = regexp_extract(
        lower(trim("duration")), _DURATION_PATTERN, 1
    ).try_cast("int")
    daily_cents = call_function("div", col("cost") * 100, col("days"))
    rate, zero = col("rate"), lit(0).cast(MONEY)
    deltas = (
        canonical_spend(spend_export, kept=["duration"])
        .withColumn("days", greatest(parsed_days, lit(1)))
        .withColumn("rate", (daily_cents * lit(Decimal("0.01"))).cast(MONEY))
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "date", _value_at_start(col("date")).otherwise(date_add("date", "days"))
        )
        .groupBy(*DAILY_CHANNEL_KEY)
        .agg(
            F.sum("sign").alias("bookings"),
            money_sum(col("sign") * rate).alias("rate"),
            money_sum(_value_at_start(col("cost") - rate * col("days"))).alias("rest"),
            money_sum(_value_at_start(col("cost"))).alias("booked"),
        )
    )
    channel_window = Window.partitionBy(*CHANNEL_KEY).orderBy("date")
    running_totals = {
        name: F.sum(name).over(channel_window) for name in ("bookings", "rate")
    }
    day_offsets = sequence(lit(0), datediff("next_change", "date") - 1)

    def on_first_day(name: str) -> Column:
        return when(col("offset") == 0, col(name)).otherwise(zero)

    return (
        deltas.withColumns(
            running_totals | {"next_change": lead("date").over(channel_window)}
        )
        .where(col("bookings") > 0)
        .withColumn("offset", explode(day_offsets))
        .select(
            date_add("date", "offset").alias("date"),
            *CHANNEL_KEY,
            "bookings",
            (rate + on_first_day("rest")).cast(MONEY_TOTAL).alias("cost"),
            on_first_day("booked").alias("booked_cost"),
        )
    )


def compare_reported_to_attributed(
    spend_export: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare reported clicks and conversions to tracked sessions and credit by week and source."""
    clicks = read_number(col("click_count"))
    reported = canonical_spend(
        spend_export, kept=["click_count", "conversion_rate"]
    ).select(
        week_start(col("date")).alias("week_start"),
        "utm_source",
        clicks.alias("clicks"),
        (clicks * read_number(col("conversion_rate"))).alias("claimed"),
    )
    events_with_week = events.withColumn("week_start", week_start(col("event_ts")))
    steps = journeys.from_events(events_with_week, ["week_start", "utm_source"])
    attributed = touch_credit(
        steps, {"credit": Share.of_conversion(POSITION_BASED)}
    ).rows()
    return (
        union_by_name(reported, attributed)
        .groupBy("week_start", "utm_source")
        .agg(
            credit_sum("clicks").alias("reported_clicks"),
            credit_sum("claimed").alias("reported_conversions"),
            count_sum("sessions").alias("sessions"),
            credit_sum("credit").alias("attributed_conversions"),
        )
        .withColumn("sessions_per_click", safe_divide("sessions", "reported_clicks"))
        .withColumn(
            "claim_ratio", safe_divide("reported_conversions", "attributed_conversions")
        )
    )


def _value_at_start(value: Column) -> Column:
    return when(col("sign") == 1, value)
