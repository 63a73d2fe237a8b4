"""Credit and spend reconciliation, and audits for rows the ROI table drops or duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from touchledger.functions.metrics import (
    count_sum,
    credit_sum,
    is_conversion,
    is_trackable,
    money_sum,
)
from touchledger.operators import sessions
from touchledger.operators.joins import union_by_name
from touchledger.operators.models import MART_MODELS
from touchledger.schemas import DAILY_CHANNEL_KEY

WEIGHT_TOLERANCE = 1e-7

_CREDIT_COLUMNS = ("credit_conversions", "credit_revenue")


def aggregate_events_and_spend(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Aggregate events and spend per date and channel in either input; null keys match."""
    is_event = col("event_id").isNotNull()
    first_event = F.min(when(is_event, struct("event_ts", "event_id")))
    return (
        union_by_name(events.withColumn("date", col("event_ts").cast("date")), spend)
        .groupBy(*DAILY_CHANNEL_KEY)
        .agg(
            count_if(is_event).alias("events"),
            count_if(is_conversion()).alias("conversions"),
            first_event["event_id"].alias("first_event_id"),
            count_if(~is_event).alias("spend_rows"),
            money_sum("cost").alias("cost"),
        )
    )


def find_unmatched_spend(credit: DataFrame, spend: DataFrame) -> DataFrame:
    """Return spend with no matching credit row for its date and channel, with the reason."""
    daily_spend = spend.groupBy(*DAILY_CHANNEL_KEY).agg(
        count("*").alias("spend_rows"), money_sum("cost").alias("cost")
    )
    reason = when(greatest(*map(isnull, DAILY_CHANNEL_KEY)), "null_key").otherwise(
        "no_credit"
    )
    unmatched = daily_spend.join(credit, list(DAILY_CHANNEL_KEY), "anti")
    return unmatched.select(
        *DAILY_CHANNEL_KEY, reason.alias("reason"), "spend_rows", "cost"
    )


def find_spend_fanout(spend: DataFrame) -> DataFrame:
    """Return join keys with multiple spend rows. Rows of equal cost are likely duplicates."""
    per_amount = (
        spend.dropna(subset=DAILY_CHANNEL_KEY)
        .groupBy(*DAILY_CHANNEL_KEY, col("cost").alias("amount"))
        .agg(count("*").alias("bookings"), F.sum("cost").alias("booked"))
    )
    per_key = per_amount.groupBy(*DAILY_CHANNEL_KEY).agg(
        F.sum("bookings").alias("spend_rows"),
        F.sum(col("bookings") - 1).alias("exact_repeats"),
        money_sum("booked").alias("cost"),
        money_sum("amount").alias("cost_without_repeats"),
    )
    return per_key.where(col("spend_rows") > 1)


def find_ambiguous_conversions(events: DataFrame) -> DataFrame:
    """Return conversions that a time-range join would match to more than one session.

    A session covers a conversion's timestamp if and only if it has an event at that timestamp, so
    only events with tied timestamps need to be checked.
    """
    event_ts = col("event_ts")
    session_num = col("session_num")
    is_tied = (col("before.event_ts") == event_ts) | (col("after.event_ts") == event_ts)
    tied_events = (
        sessions.sessionize(events.where(is_trackable()))
        .where(is_tied)
        .attach(
            ["event_ts"],
            first_session_num=F.min(session_num),
            last_session_num=F.max(session_num),
        )
    )
    session_count = col("last_session_num") - col("first_session_num") + 1
    return (
        tied_events.where(is_conversion() & (session_count > 1))
        .rows()
        .select(
            col("event_id").alias("conversion_id"),
            "user_id",
            "event_ts",
            session_count.alias("matching_sessions"),
            "first_session_num",
            "last_session_num",
        )
    )


def sum_credit_per_conversion(
    events: DataFrame, credit_tables: Sequence[DataFrame]
) -> DataFrame:
    """Sum the weights and credit in the model tables per conversion and model.

    A trackable conversion with no credit rows gets null sums, and credit for a conversion that is
    missing from the events gets a null ``date``.
    """
    expected = events.where(is_conversion() & is_trackable()).select(
        col("event_id").alias("conversion_id"),
        explode(lit([model.name for model in MART_MODELS])).alias("model"),
        col("event_ts").cast("date").alias("date"),
    )
    sums = [F.sum(name).alias(name) for name in ("weight", *_CREDIT_COLUMNS)]
    grouped = union_by_name(expected, *credit_tables).groupBy("conversion_id", "model")
    return grouped.agg(F.max("date").alias("date"), *sums)


def find_unbalanced_credit(credit: DataFrame) -> DataFrame:
    """Return the rows of ``sum_credit_per_conversion`` whose weights don't sum to 1."""
    return credit.where(F.abs(coalesce("weight", lit(0.0)) - 1) > WEIGHT_TOLERANCE)


def reconcile_credit(events: DataFrame, credit: DataFrame) -> DataFrame:
    """Compare total, untrackable and credited conversions and revenue per day and model."""
    is_untrackable = ~is_trackable()
    daily_totals = (
        events.where(is_conversion())
        .groupBy(col("event_ts").cast("date").alias("date"))
        .agg(
            count("*").alias("conversions"),
            F.sum("revenue").alias("revenue"),
            count_if(is_untrackable).alias("uncredited_conversions"),
            F.sum(when(is_untrackable, col("revenue"))).alias("uncredited_revenue"),
        )
        .withColumn("model", explode(lit([model.name for model in MART_MODELS])))
    )
    return (
        union_by_name(daily_totals, credit)
        .groupBy("date", "model")
        .agg(
            count_sum("conversions").alias("conversions"),
            money_sum("revenue").alias("revenue"),
            count_sum("uncredited_conversions").alias("uncredited_conversions"),
            money_sum("uncredited_revenue").alias("uncredited_revenue"),
            *[credit_sum(name).alias(name) for name in _CREDIT_COLUMNS],
        )
    )
