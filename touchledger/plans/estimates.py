"""Statistical models: data-driven attribution, uncertainty, budgets, scoring and forecasts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from touchledger.learning import (
    customer_value,
    exposure,
    forecast,
    incrementality,
    markov,
    media_mix,
    propensity,
    returns,
    segments,
)
from touchledger.sources.dataset import Dataset

log = logging.getLogger(__name__)


def markov_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute credit by removal effect: the drop in purchase probability without each source.

    Unlike rule-based models, this also learns from users who never purchased.
    """
    return markov.compute_removal_effects(Dataset(spark, folder).web_events())


def campaign_purchase_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a journey through each channel eventually ends in a purchase.

    This captures the value of campaigns that rarely convert directly but assist those that do.
    """
    return markov.compute_purchase_probabilities(Dataset(spark, folder).web_events())


def regression_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the purchase odds ratio for exposure to each source, controlling for the others."""
    return exposure.estimate_source_odds_ratios(Dataset(spark, folder).web_events())


def frequent_campaign_sets(
    spark: SparkSession, folder: str, percent: float = exposure.MIN_SUPPORT_PERCENT
) -> DataFrame:
    """Find frequent sets of campaigns that buyers are exposed to before their first purchase.

    Returns one row per itemset of any size. The minimum support is ``percent`` percent of buyers,
    and at least three buyers.
    """
    return exposure.find_frequent_campaign_sets(
        Dataset(spark, folder).web_events(), percent
    )


def roas_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each source's ROAS with a 95% confidence interval by bootstrapping users.

    A wide interval indicates that the return on ad spend depends on a few buyers.
    """
    dataset = Dataset(spark, folder)
    return returns.bootstrap_roas_intervals(dataset.web_events(), dataset.ad_spend())


def budget_reallocation(
    spark: SparkSession,
    folder: str,
    least: float = returns.LEAST_BUDGET,
    most: float = returns.MOST_BUDGET,
) -> DataFrame:
    """Reallocate the same total spend across channels to maximize attributed revenue.

    Assumes revenue grows with the square root of spend. Each channel's budget is bounded between
    ``least`` and ``most`` times its current cost.
    """
    dataset = Dataset(spark, folder)
    return returns.reallocate_budget(
        dataset.web_events(), dataset.ad_spend(), least, most
    )


def media_mix_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the revenue driven by each source's spend using only daily aggregates.

    The model needs no user IDs, so it serves as a cross-check on journey-based attribution.
    """
    dataset = Dataset(spark, folder)
    return media_mix.fit_media_mix(dataset.web_events(), dataset.ad_spend())


def conversion_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the purchase probability of each contact in the campaign export.

    Every fifth line is held out from training, and the holdout metrics are logged.
    """
    scored_df = propensity.score_contacts(Dataset(spark, folder).campaign_export())
    log.info("on the held-out lines: %s", propensity.evaluate_holdout(scored_df))
    return scored_df


def customer_segments(
    spark: SparkSession, folder: str, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster the export's customers by age, income, visits, purchases and loyalty.

    Returns one row per customer with a complete profile, with the distance to the segment centroid.
    """
    return segments.segment_customers(Dataset(spark, folder).campaign_export(), count)


def conversion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a two-week forecast of daily conversions per source on the latest two weeks.

    Returns the forecast, the actual count and a naive baseline that repeats the previous week.
    """
    return forecast.backtest(Dataset(spark, folder).web_events())


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a four-week purchase revenue forecast per known user on the latest four weeks.

    Returns one row per user, with their acquisition source. Logs the forecast metrics and the
    historical, predicted and actual revenue of each source.
    """
    predictions_df = customer_value.backtest(Dataset(spark, folder).web_events())
    log.info("on the test days: %s", customer_value.quality(predictions_df))
    for source_totals in customer_value.aggregate_by_source(
        predictions_df
    ).toLocalIterator():
        log.info(
            "%s: %d users, revenue %s before, %.2f predicted, %s actual", *source_totals
        )
    return predictions_df


def channel_incrementality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the incremental purchases of each paid source against a matched control group.

    Returns one row per source: its users' purchases from their first visit through it onward, the
    purchases expected from matched unpaid users, and the difference with a 95% confidence interval.
    """
    dataset = Dataset(spark, folder)
    return incrementality.estimate_incremental_purchases(
        dataset.web_events(), dataset.campaign_export()
    )
