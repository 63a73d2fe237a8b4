"""Data quality checks: input validation and reconciliation of credit and spend."""

import logging
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from touchledger.analytics import anomalies, audits, bookings, date_repair, input_checks
from touchledger.jobs.mart import CREDIT_TABLES
from touchledger.operators import journeys
from touchledger.operators.attribution import credit_table
from touchledger.operators.roi import cell_credit_from_events
from touchledger.runtime import checkpoint
from touchledger.sources.dataset import Dataset
from touchledger.sources.warehouse import Warehouse

UNBALANCED_CONVERSIONS = "unbalanced_conversions"

log = logging.getLogger(__name__)


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """List the required columns missing from each spend file; a load would reject such a file.

    Logs a warning per missing column and continues through all files.
    """
    return input_checks.find_missing_spend_columns(Dataset(spark, folder).spend_files())


def validate_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether a strict, all-or-nothing load of each event file would succeed.

    Missing or duplicate ids and unparseable revenue would fail the load; unparseable timestamps
    are only counted.
    """
    return input_checks.event_file_verdicts(Dataset(spark, folder).event_feed())


def event_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing and duplicate ids in the feed that would violate the event table's primary key.

    A duplicate id with one distinct version is a redelivery; multiple versions mean a correction.
    """
    return input_checks.find_event_key_violations(Dataset(spark, folder).event_feed())


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise late-arriving rows per delivery date, to help choose a backfill window.

    Returns one row per delivery date and delay in days, with that date's cumulative share of rows.
    """
    return input_checks.summarise_late_arrivals(Dataset(spark, folder).event_feed())


def ingest_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that ingestion keeps and drops from each raw export, with drop reasons."""
    return input_checks.summarise_dropped_rows(**_read_exports(spark, folder))


def export_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, missing-value markers and distinct values for each raw export column."""
    return input_checks.profile_nulls(**_read_exports(spark, folder))


def campaign_name_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw campaign name to its normalised name, showing which variants are merged."""
    return input_checks.build_campaign_name_map(**_read_exports(spark, folder))


def channel_name_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw channel name to its source and medium, showing which have no alias entry."""
    return input_checks.build_channel_name_map(**_read_exports(spark, folder))


def spend_currency_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Parse costs formatted as currency strings, which default ingestion treats as 0.

    Returns each export row with an unparseable cost; the value is null if currency parsing fails.
    """
    return input_checks.find_currency_repairs(Dataset(spark, folder).spend_export())


def date_format_repair(
    spark: SparkSession,
    folder: str,
    date_formats: Sequence[str] = date_repair.COMMON_FORMATS,
) -> DataFrame:
    """Parse non-standard dates and timestamps, which ingestion drops and loads convert to null.

    Returns one row per such value in the spend export, event feed and spend files, with its parsed
    timestamp if any format matches. Pass the same formats to those jobs to retain these values.
    """
    dataset = Dataset(spark, folder)
    return date_repair.repair_dates(
        dataset.spend_export(),
        dataset.event_feed(),
        dataset.spend_files(),
        date_formats,
    )


def reported_vs_attributed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the spend export's reported metrics with tracked metrics by week and source.

    Clicks are compared with sessions, and conversions with position-based credit in the week of
    the touch. A claim_ratio well above 1 indicates a platform that over-reports.
    """
    dataset = Dataset(spark, folder)
    return bookings.compare_reported_to_attributed(
        dataset.spend_export(), dataset.web_events()
    )


def conversion_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find conversions that fall within multiple sessions because of tied timestamps.

    The mart is not affected, but a time range join to sessions would duplicate them.
    """
    return audits.find_ambiguous_conversions(Dataset(spark, folder).web_events())


def unmatched_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Find spend excluded from the ROI report because it matches no attributed conversion.

    Returns one row per date and channel, with the reason: a null in the join key, or no credit.
    """
    dataset = Dataset(spark, folder)
    return audits.find_unmatched_spend(
        cell_credit_from_events(dataset.web_events()), dataset.ad_spend()
    )


def spend_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates and channels with multiple spend rows, which duplicate credit in the ROI table.

    Rows with equal cost are likely duplicates, so the deduplicated cost is also reported.
    """
    return audits.find_spend_fanout(Dataset(spark, folder).ad_spend())


def credit_reconciliation(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile each model's attributed conversions and revenue with the actual totals.

    Returns one row per date and model, aggregated from the model's credit table in the mart, or
    recomputed if that table is missing. Conversions whose weights don't sum to 1 are written to the
    unbalanced_conversions table in the warehouse's findings, and a warning is logged.
    """
    events = Dataset(spark, folder).web_events()
    warehouse = warehouse or Warehouse.scratch(spark)
    mart = warehouse.mart.open()
    findings = warehouse.findings
    get_journeys = cache(lambda: journeys.from_events(events).map(checkpoint))
    credit_tables = [
        mart.read(table) if table in mart else credit_table(get_journeys(), model)
        for table, model in CREDIT_TABLES.items()
    ]
    credit = checkpoint(audits.sum_credit_per_conversion(events, credit_tables))
    if unbalanced_count := findings.replace(
        UNBALANCED_CONVERSIONS, audits.find_unbalanced_credit(credit)
    ).count():
        log.warning(
            "%d rows in %s of %s",
            unbalanced_count,
            UNBALANCED_CONVERSIONS,
            findings.location,
        )
    return audits.reconcile_credit(events, credit)


def double_fired_events(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate events recorded under different ids, and the revenue they overstate.

    Returns one row per date and event type with duplicates. The primary key can't detect them.
    """
    return anomalies.count_duplicate_events(Dataset(spark, folder).web_events())


def utm_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find UTM values that differ from a more common one only in case or surrounding whitespace.

    All string comparisons are exact, so each stored variant fragments a channel's credit or spend.
    """
    dataset = Dataset(spark, folder)
    return anomalies.find_spelling_variants(dataset.web_events(), dataset.ad_spend())


def spend_spikes(
    spark: SparkSession, folder: str, factor: float = anomalies.SPIKE_FACTOR
) -> DataFrame:
    """Detect dates on which a channel's spend is several times its trailing four-week median.

    Spikes indicate budget overruns or recording errors, and they distort that day's ROI.
    """
    return anomalies.detect_spend_spikes(Dataset(spark, folder).ad_spend(), factor)


def _read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    dataset = Dataset(spark, folder)
    return {
        "campaign_export": dataset.campaign_export(),
        "spend_export": dataset.spend_export(),
    }
