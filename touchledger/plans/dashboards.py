"""ROI dashboard reports comparing position-based credit with spend, overall and by dimension.

Credit and cost are first aggregated by conversion date and channel to avoid double counting.
Spend with no matching credit is excluded unless a plan states otherwise.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchledger.analytics import credit_reports, dashboard
from touchledger.operators import roi
from touchledger.operators.models import POSITION_BASED, get_model
from touchledger.sources.dataset import Dataset


def channel_roi(
    spark: SparkSession, folder: str, model: str = POSITION_BASED.name
) -> DataFrame:
    """Compute the mart's ROI table directly from events, without building or writing the mart.

    As in the mart, there is one row per date, channel and spend row, so credit is repeated. The
    model is first_touch, last_touch, position_based or linear.
    """
    dataset = Dataset(spark, folder)
    credit = roi.cell_credit_from_events(dataset.web_events(), get_model(model))
    return roi.join_spend_rows(credit, dataset.ad_spend())


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall KPIs in one row: credit, cost, CPA, CAC and ROAS.

    cpa is cost per conversion, cac is cost per purchase, and roas is revenue divided by cost.
    """
    return dashboard.aggregate_totals(_cells(spark, folder))


def cpa_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Compute CPA per campaign as total cost divided by total attributed conversions."""
    return dashboard.compute_cpa_by_campaign(_cells(spark, folder))


def roas_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute attributed revenue, cost and return on ad spend for each date with conversions."""
    return dashboard.compute_daily_roas(_cells(spark, folder))


def spend_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cost, attributed revenue and conversions per campaign, for a scatter plot."""
    return dashboard.compute_spend_efficiency(_cells(spark, folder))


def attribution_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compare first-touch, last-touch and position-based credit for each campaign.

    All three models allocate the same total, so each row shows which model favours that campaign.
    """
    return credit_reports.pivot_credit_by_model(Dataset(spark, folder).web_events())


def sliced_roi(
    spark: SparkSession,
    folder: str,
    first_day: date | None = date(2021, 2, 1),
    last_day: date | None = date(2021, 3, 31),
    sources: Sequence[str] | None = ("google", "meta"),
    media: Sequence[str] | None = ("cpc",),
    campaigns: Sequence[str] | None = ("awareness", "brand_search", "retargeting"),
) -> DataFrame:
    """Compute ROI per date and channel with the four dashboard filters; None disables a filter.

    Filters select rows without changing their metrics: excluded touches keep their share of credit.
    """
    return _cells(
        spark,
        folder,
        dashboard.DashboardFilter(first_day, last_day, sources, media, campaigns),
    )


def roi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute ROI totals for every combination of the dashboard's four filter dimensions.

    rolled_up is a bitmask of the omitted dimensions: date (8), source (4), medium (2), campaign (1).
    """
    return dashboard.build_roi_cube(_cells(spark, folder))


def roi_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROI per date and channel under each of the three attribution models."""
    dataset = Dataset(spark, folder)
    return dashboard.roi_by_model(dataset.web_events(), dataset.ad_spend())


def roi_by_touch_date(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROI by touch date, aligning credit with the spend that generated it.

    Includes all spend with a non-null date and channel, even if it has no attributed credit.
    """
    dataset = Dataset(spark, folder)
    return dashboard.compute_roi_by_touch_date(dataset.web_events(), dataset.ad_spend())


def _cells(
    spark: SparkSession,
    folder: str,
    slicer: dashboard.DashboardFilter = dashboard.NO_FILTER,
) -> DataFrame:
    dataset = Dataset(spark, folder)
    return dashboard.roi_cells(dataset.web_events(), dataset.ad_spend(), slicer)
