"""Metrics for the ROI dashboard.

Most functions take ``daily_roi``, the output of ``roi_cells``. It counts credit and cost
once each, so they work on any subset of its rows. Ratios are computed after summing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, grouping_id, inline, lit, struct

from touchledger.functions.metrics import roi_ratios
from touchledger.operators import journeys, roi
from touchledger.operators.credit import (
    daily_credit,
    roi_shares,
    sum_credit_by,
    touch_credit,
)
from touchledger.operators.joins import union_by_name
from touchledger.operators.models import MART_MODELS, POSITION_BASED, AttributionModel
from touchledger.schemas import DAILY_CHANNEL_KEY, CHANNEL_KEY


@dataclass(frozen=True)
class DashboardFilter:
    """Date range, source, medium and campaign filters. An unset filter matches all rows."""

    first_day: date | None = None
    last_day: date | None = None
    sources: Sequence[str] | None = None
    media: Sequence[str] | None = None
    campaigns: Sequence[str] | None = None

    def admits(self) -> Column:
        condition = lit(True)
        if self.first_day or self.last_day:
            condition = roi.in_date_range(self.first_day, self.last_day)
        for name, values in zip(
            CHANNEL_KEY, (self.sources, self.media, self.campaigns)
        ):
            if values is not None:
                condition &= col(name).isin(list(values))
        return condition


NO_FILTER = DashboardFilter()


def roi_cells(
    events: DataFrame,
    spend: DataFrame,
    filters: DashboardFilter = NO_FILTER,
    model: AttributionModel = POSITION_BASED,
) -> DataFrame:
    """Return credit, cost and ratios per date and channel. Filters never change a row's values."""
    credit = roi.cell_credit_from_events(
        events, model, filters.first_day, filters.last_day
    )
    return roi.with_cost(credit.where(filters.admits()), spend.where(filters.admits()))


def aggregate_totals(daily_roi: DataFrame, *keys: str) -> DataFrame:
    """Sum ROI metrics by ``keys`` and add ratios. Without ``keys``, return one grand total row."""
    return daily_roi.groupBy(*keys).agg(*roi.roi_sums()).withColumns(roi_ratios())


def compute_cpa_by_campaign(daily_roi: DataFrame) -> DataFrame:
    """Return the cost per credited conversion for each campaign."""
    return aggregate_totals(daily_roi, "utm_campaign").select(
        "utm_campaign", "conversions", "cost", "cpa"
    )


def compute_daily_roas(daily_roi: DataFrame) -> DataFrame:
    """Compute return on ad spend for each day that has credit."""
    return aggregate_totals(daily_roi, "date").select("date", "revenue", "cost", "roas")


def compute_spend_efficiency(daily_roi: DataFrame) -> DataFrame:
    """Return cost and credited revenue per campaign, with conversions for use as a weight."""
    return aggregate_totals(daily_roi, "utm_campaign").select(
        "utm_campaign", "cost", "revenue", "conversions"
    )


def build_roi_cube(daily_roi: DataFrame) -> DataFrame:
    """Aggregate ROI metrics for every combination of filter dimensions.

    ``rolled_up`` is the grouping ID, which distinguishes a rolled-up dimension from a null value.
    Its bits are 8 for date, 4 for source, 2 for medium and 1 for campaign.
    """
    rolled_up = grouping_id().cast("int").alias("rolled_up")
    cube = daily_roi.cube(*DAILY_CHANNEL_KEY).agg(rolled_up, *roi.roi_sums())
    return cube.withColumns(roi_ratios()).select("rolled_up", *roi.ROI_COLUMNS)


def roi_by_model(
    events: DataFrame,
    spend: DataFrame,
    models: Sequence[AttributionModel] = MART_MODELS,
) -> DataFrame:
    """Compute ROI per model, date and channel in a single pass over the journeys."""
    shares = {}
    for model in models:
        shares |= roi_shares(model, f"{model.name}_")
    credit = daily_credit(journeys.from_events(events), shares)
    wide_credit = sum_credit_by(credit.rows(), shares, *DAILY_CHANNEL_KEY)

    def build_model_struct(model: AttributionModel) -> Column:
        credit_columns = [
            col(f"{model.name}_{name}").alias(name) for name in roi.CREDIT_COLUMNS
        ]
        return struct(
            lit(model.name).alias("model"), *DAILY_CHANNEL_KEY, *credit_columns
        )

    unpivoted = wide_credit.select(inline(array(*map(build_model_struct, models))))
    return roi.with_cost(unpivoted.where(col("conversions") > 0), spend)


def compute_roi_by_touch_date(
    events: DataFrame, spend: DataFrame, model: AttributionModel = POSITION_BASED
) -> DataFrame:
    """Compute ROI with credit assigned to the touch date, aligning it with the spend that drove it.

    Spend with no attributed credit is included.
    """
    events_with_date = events.withColumn("date", col("event_ts").cast("date"))
    steps = journeys.through_last_conversion(
        journeys.from_events(events_with_date, labels=DAILY_CHANNEL_KEY)
    )
    credit = touch_credit(steps, roi_shares(model))
    return aggregate_totals(
        union_by_name(credit.rows(), spend.dropna(subset=DAILY_CHANNEL_KEY)),
        *DAILY_CHANNEL_KEY,
    )
