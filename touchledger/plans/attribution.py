"""Additional attribution models and sensitivity analyses of the attribution rules."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from touchledger.analytics import credit_reports
from touchledger.operators import attribution, decay
from touchledger.sources.dataset import Dataset
from touchledger.sources.warehouse import Warehouse

EXCLUDED_USERS = "excluded_users"

log = logging.getLogger(__name__)


def attribution_lookback(
    spark: SparkSession, folder: str, days: int = attribution.LOOKBACK.days
) -> DataFrame:
    """Compute position-based credit using only the touches within a lookback window.

    This stops a months-old visit from receiving first-touch credit indefinitely. Returns one row
    per conversion and touch that started at most the given number of days before it.
    """
    return attribution.credit_within_lookback(
        Dataset(spark, folder).web_events(), timedelta(days=days)
    )


def attribution_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Compute linear credit, splitting each conversion equally across its touches.

    Returns one row per conversion date and channel, with its touches, conversions and revenue.
    """
    return credit_reports.compute_daily_linear_credit(
        Dataset(spark, folder).web_events()
    )


def attribution_time_decay(
    spark: SparkSession, folder: str, half_life_days: float = decay.HALF_LIFE.days
) -> DataFrame:
    """Compute time-decay credit, halving a touch's weight for each elapsed half-life.

    Returns one row per conversion and channel among its touches.
    """
    return decay.time_decay(
        Dataset(spark, folder).web_events(), timedelta(days=half_life_days)
    )


def attribution_last_non_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each conversion to its latest touch from a known, non-direct source.

    Direct return visits are assumed to result from an earlier touch. A conversion with no
    qualifying touch falls back to its last touch and is flagged.
    """
    return attribution.last_non_direct(Dataset(spark, folder).web_events())


def shapley_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Shapley value credit per source and medium, ignoring touch order and frequency.

    Repeated touches of the same user earn a source no additional credit.
    """
    return credit_reports.compute_shapley_credit(Dataset(spark, folder).web_events())


def attribution_without_bots(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    event_limit: int = credit_reports.HYPERACTIVE_EVENT_THRESHOLD,
) -> DataFrame:
    """Compare each channel's position-based credit with and without hyperactive users.

    Users with more timestamped events than the limit are likely bots or shared terminals. They are
    written with their event counts to the excluded_users table in the warehouse's findings.
    """
    events = Dataset(spark, folder).web_events()
    findings = (warehouse or Warehouse.scratch(spark)).findings
    hyperactive_users = credit_reports.find_hyperactive_users(events, event_limit)
    excluded_users = findings.replace(EXCLUDED_USERS, hyperactive_users)
    log.info(
        "the excluded users are listed in %s of %s", EXCLUDED_USERS, findings.location
    )
    return credit_reports.compute_credit_excluding_users(events, excluded_users)


def session_timeout_sensitivity(
    spark: SparkSession,
    folder: str,
    minutes: Sequence[int] = credit_reports.TIMEOUT_MINUTES,
) -> DataFrame:
    """Compare sessions and position-based credit per source across session timeouts.

    Returns one row per timeout and source. Credit that varies widely reflects the choice of
    timeout rather than user behaviour.
    """
    return credit_reports.compute_timeout_sensitivity(
        Dataset(spark, folder).web_events(), minutes
    )


def landing_page_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sessions and their position-based credit by landing page and referring site."""
    return credit_reports.landing_page_credit(Dataset(spark, folder).web_events())


def assisted_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Count first-touch, assisted and last-touch conversions per channel.

    A high ratio of assists to last touches indicates a channel that last-touch credit undervalues.
    """
    return credit_reports.assisted_conversions(Dataset(spark, folder).web_events())
