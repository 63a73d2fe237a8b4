"""User journey analytics: sessions, paths, funnels, cohorts and audience sizes."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.analytics import acquisition, audiences, paths
from touchledger.operators import sessions
from touchledger.sources.dataset import Dataset


def event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with its position in the user's history and its session.

    Each row includes the previous event's timestamp and campaign to explain session boundaries.
    """
    return sessions.event_sessions(Dataset(spark, folder).web_events())


def session_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily bounce rate, session length and conversion rate per source and medium.

    Sessions are grouped by start date. A bounce is a session with a single event.
    """
    return acquisition.session_quality(Dataset(spark, folder).web_events())


def top_conversion_paths(
    spark: SparkSession, folder: str, top: int = paths.TOP_PATHS
) -> DataFrame:
    """Rank the most common sequences of sources that lead to a conversion.

    Consecutive duplicate sources are collapsed. Paths are never truncated.
    """
    return paths.find_top_paths(Dataset(spark, folder).web_events(), top)


def path_length_and_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Count conversions by path length and time lag, to help choose a lookback window.

    Returns one row per conversion type, touchpoint count and whole days since the first touch.
    """
    return paths.count_by_path_length_and_lag(Dataset(spark, folder).web_events())


def channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the visit-signup-purchase funnel, grouping users by first-touch channel."""
    return acquisition.compute_channel_funnel(Dataset(spark, folder).web_events())


def new_customer_cac(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer acquisition cost (CAC) per source.

    Only each user's first purchase is attributed, so repeat buyers don't deflate a source's CAC.
    """
    dataset = Dataset(spark, folder)
    return acquisition.compute_acquisition_cost(
        dataset.web_events(), dataset.ad_spend()
    )


def cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each weekly acquisition cohort's payback of that week's spend on its source.

    Returns one row per cohort and subsequent week with activity. A payback of 1 is break-even.
    """
    dataset = Dataset(spark, folder)
    return acquisition.compute_cohort_payback(dataset.web_events(), dataset.ad_spend())


def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users reached by each campaign, to within 5%.

    Returns one row per campaign and week, plus an all-time row per campaign with a null week.
    """
    return audiences.estimate_campaign_reach(Dataset(spark, folder).web_events())


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trailing 7-day and 28-day distinct users per source and day, to within 5%."""
    return audiences.estimate_rolling_reach(Dataset(spark, folder).web_events())


def approx_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the audience overlap between each pair of sources.

    The error is within 3% of their combined audience. A large overlap means paying twice for the
    same users.
    """
    return audiences.estimate_source_overlap(Dataset(spark, folder).web_events())


def approx_conversion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the time from first touch to conversion.

    Returns one row per first-touch source and conversion type, with p50, p90 and p99.
    """
    return audiences.estimate_conversion_lag(Dataset(spark, folder).web_events())


def approx_heavy_users(
    spark: SparkSession, folder: str, share: float = audiences.HEAVY_USER_MIN_SHARE
) -> DataFrame:
    """Find users with a disproportionate share of all events, likely bots or shared IDs."""
    return audiences.find_heavy_users(Dataset(spark, folder).web_events(), share)
