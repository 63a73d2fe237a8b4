"""Join attributed credit with ad spend at the daily channel grain (conversion date and channel).

Credit rows with a null key column are kept but never match spend. Spend with no matching credit
is excluded; ``analytics.audits.find_unmatched_spend`` lists it.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from touchledger.functions.metrics import credit_sum, money_sum, roi_ratios
from touchledger.functions.times import interval_literal, timestamp_literal
from touchledger.operators import journeys
from touchledger.operators.credit import daily_credit, roi_shares, sum_credit_by
from touchledger.operators.histories import Histories
from touchledger.operators.joins import as_lookup, union_by_name
from touchledger.operators.models import POSITION_BASED, AttributionModel
from touchledger.schemas import DAILY_CHANNEL_KEY, CHANNEL_KEY, MONEY, MONEY_TOTAL

CREDIT_COLUMNS = ("conversions", "customers", "revenue")
ROI_COLUMNS = (*DAILY_CHANNEL_KEY, *CREDIT_COLUMNS, "cost", "cpa", "cac", "roas")
STORED_RATIO_DIGITS = 4


def cell_credit_from_events(
    events: DataFrame,
    model: AttributionModel = POSITION_BASED,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute credit per date and channel from events, optionally within a date range.

    Touches before the range still receive credit.
    """
    conversion_filter = (
        None if first_day is None else col("event_ts") >= timestamp_literal(first_day)
    )
    if last_day is not None:
        events = events.where(
            col("event_ts")
            < timestamp_literal(last_day) + interval_literal(timedelta(days=1))
        )
    return cell_credit_from_journeys(
        journeys.from_events(events, converts=conversion_filter), model
    )


def cell_credit_from_journeys(
    steps: Histories, model: AttributionModel = POSITION_BASED
) -> DataFrame:
    """Compute credit per date and channel from journeys."""
    credit = daily_credit(steps, roi_shares(model)).where(_has_credit())
    return sum_credit_by(credit.rows(), CREDIT_COLUMNS, *DAILY_CHANNEL_KEY)


def user_credit(
    steps: Histories, model: AttributionModel = POSITION_BASED
) -> DataFrame:
    """Compute credit per user, date and channel, the grain at which stored credit is updated."""
    credit = daily_credit(steps, roi_shares(model)).where(_has_credit())
    return credit.map(
        lambda df: sum_credit_by(df, CREDIT_COLUMNS, "user_id", *DAILY_CHANNEL_KEY)
    ).rows()


def with_cost(credit: DataFrame, spend: DataFrame) -> DataFrame:
    """Add total cost, CPA, CAC and ROAS per date and channel, without duplicating credit rows."""
    costs = spend.groupBy(*DAILY_CHANNEL_KEY).agg(money_sum("cost").alias("cost"))
    return (
        credit.join(costs, list(DAILY_CHANNEL_KEY), "left")
        .select(
            *credit.columns, coalesce("cost", lit(0)).cast(MONEY_TOTAL).alias("cost")
        )
        .withColumns(roi_ratios())
    )


def join_spend_rows(credit: DataFrame, spend: DataFrame) -> DataFrame:
    """Build the mart's ROI table, repeating credit for each matching spend row.

    The left join is written as an inner join plus an anti join, because Spark can split a skewed
    key on the spend side across tasks only in an inner join.
    """
    credit = as_lookup(credit)
    matched = spend.join(credit, list(DAILY_CHANNEL_KEY))
    unmatched = credit.join(
        spend.select(*DAILY_CHANNEL_KEY).distinct(), list(DAILY_CHANNEL_KEY), "anti"
    )
    return (
        union_by_name(matched, unmatched)
        .withColumn("cost", coalesce("cost", lit(0)).cast(MONEY))
        .withColumns(roi_ratios(STORED_RATIO_DIGITS))
        .select(*ROI_COLUMNS)
    )


def collapse_roi_to_cells(roi: DataFrame) -> DataFrame:
    """Aggregate the ROI table by date and channel into deduplicated credit, row count and cost."""
    credit_aggs = [F.max(name).alias(name) for name in CREDIT_COLUMNS]
    row_count = count("*").alias("roi_rows")
    total_cost = money_sum("cost").alias("cost")
    return roi.groupBy(*DAILY_CHANNEL_KEY).agg(*credit_aggs, row_count, total_cost)


def roi_sums() -> list[Column]:
    """Return sum expressions for credit and cost. Ratios are derived from these, never averaged."""
    return [
        *[credit_sum(name).alias(name) for name in CREDIT_COLUMNS],
        money_sum("cost").alias("cost"),
    ]


def in_date_range(first_day: date | None, last_day: date | None) -> Column:
    """Return whether ``date`` is in the inclusive range; None leaves that side unbounded."""
    return col("date").between(first_day or date.min, last_day or date.max)


def _has_credit() -> Column:
    """Return a filter that excludes touches given zero credit by a single-touch model."""
    return col("conversions") > 0
