"""Test predictive models using holdout metrics, brute-force references or synthetic ground truth."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pytest import approx

from tests.support.results import (
    query_duckdb,
    assert_same_rows,
    approx_rows,
    run_reference_sql,
    rows_of,
)
from tests.support.tables import make_event, create_df
from touchledger.learning import (
    customer_value,
    forecast,
    incrementality,
    propensity,
    segments,
)
from touchledger.plans import estimates
from touchledger.sources.dataset import Dataset


def test_propensity_meets_holdout_auc_and_calibration_thresholds(spark, large_shop):
    scored = estimates.conversion_propensity(spark, large_shop)
    holdout = scored.where("held_out").toPandas()
    positives, negatives = (
        holdout.score[holdout.purchased == label].to_numpy() for label in (1, 0)
    )
    metrics = propensity.evaluate_holdout(scored)
    assert metrics.area_under_roc == approx(
        (positives[:, None] > negatives).mean(), abs=1e-3
    )
    assert metrics.area_under_roc >= 0.69
    assert metrics.mean_score == approx(metrics.purchase_rate, abs=0.04)


def test_propensity_scores_every_row_without_holdout_label_leakage(spark, awkward_shop):
    export = Dataset(spark, awkward_shop).campaign_export()
    altered_label = when(col("line_no") % 5 == 0, "yes").otherwise(
        col("conversion_flag")
    )
    scores, altered_scores = (
        propensity.score_contacts(df).drop("purchased").toArrow()
        for df in (export, export.withColumn("conversion_flag", altered_label))
    )
    assert scores.num_rows == export.count()
    assert all(0 <= score <= 1 for score in scores["score"].to_pylist())
    assert_same_rows(scores, altered_scores)


def _best_k_means_cost(points, num_restarts=30):
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(50):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_segments_are_compact_converged_and_independent_of_partitioning(spark, shop):
    export = Dataset(spark, shop).campaign_export()
    assignments = segments.segment_customers(export)
    customers = assignments.join(
        segments.get_latest_profiles(export), ["customer_id", "line_no"]
    ).toPandas()
    profiles = customers[list(segments.PROFILE_COLUMNS)]
    points = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert customers.distance.to_numpy() == approx(
        distances[customers.index, customers.segment]
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert (customers.distance**2).sum() <= 1.2 * _best_k_means_cost(points.to_numpy())
    assert_same_rows(segments.segment_customers(export.repartition(7)), assignments)


@pytest.mark.parametrize("ages, used", [([30] * 9, 1), ([30] * 50 + [31, 32, 90], 4)])
def test_segments_use_latest_valid_record_and_handle_few_distinct_profiles(
    spark, ages, used
):
    base_profile = dict.fromkeys(segments.PROFILE_COLUMNS, "0.1")
    lines = [
        base_profile
        | {"line_no": 3 * index + offset, "customer_id": str(index), "age": raw_age}
        for index, age in enumerate(ages)
        for offset, raw_age in enumerate(["1", str(age), "unknown"])
    ]
    assignments = segments.segment_customers(
        create_df(spark, "campaign_export", lines)
    ).toPandas()
    assert sorted(assignments.line_no) == list(range(1, 3 * len(ages), 3))
    assert assignments.segment.nunique() == used
    assert assignments.distance.max() == approx(0, abs=1e-9)


def test_media_mix_matches_closed_form_ridge_regression(spark, shop):
    query = """SELECT event_ts::DATE AS date, sum(revenue) FILTER (event_type = 'purchase') AS sold
        FROM web_events WHERE event_ts IS NOT NULL GROUP BY ALL"""
    revenue = query_duckdb(shop, query).to_pandas().set_index("date").sold.astype(float)
    days = pd.date_range(revenue.index.min(), revenue.index.max())
    target = revenue.reindex(days.date).fillna(0).to_numpy()
    spend = run_reference_sql(shop, "spend").to_pandas().astype({"cost": float})
    daily_spend = (
        spend[spend.date.isin(days.date)].groupby(["date", "utm_source"]).cost.sum()
    )
    costs = daily_spend.unstack().reindex(days.date).fillna(0)
    lags = np.subtract.outer(range(len(days)), range(len(days)))
    features = np.hstack(
        [np.tril(0.5**lags) @ costs.to_numpy(), np.eye(7)[days.weekday]]
    )
    stddevs = np.where(features.std(axis=0) > 0, features.std(axis=0), np.inf)
    z_scores = (features - features.mean(axis=0)) / stddevs
    ridge_matrix = z_scores.T @ z_scores + 0.1 * len(days) * np.eye(len(stddevs))
    coefficients = np.linalg.solve(ridge_matrix, z_scores.T @ target) / stddevs
    expected = zip(costs.columns, coefficients, coefficients * features.sum(axis=0))
    model = estimates.media_mix_model(spark, shop)
    rows = rows_of(model, "utm_source", "coefficient", "contribution")
    assert rows == approx_rows(expected, rel=1e-7)


def test_forecast_beats_seasonal_naive_baseline(spark, large_shop):
    daily = estimates.conversion_forecast(spark, large_shop).toPandas()
    assert daily.actual.sum() >= 1000
    assert (daily.forecast - daily.actual).abs().sum() <= (
        daily.baseline - daily.actual
    ).abs().sum()


def test_forecast_counts_match_reference_without_test_period_leakage(spark, shop):
    query = """SELECT utm_source, event_ts::DATE, count(*) FROM web_events
        WHERE event_type IN ('signup', 'purchase') AND (utm_source || event_ts) IS NOT NULL
        GROUP BY ALL"""
    counts = {
        (source, day): count
        for source, day, count in rows_of(query_duckdb(shop, query))
    }
    start = max(day for _, day in counts) - timedelta(days=13)

    def get_count(source, offset):
        return counts.get((source, start + timedelta(days=offset)), 0)

    expected = [
        (
            source,
            start + timedelta(days=n),
            get_count(source, n),
            get_count(source, n % 7 - 7),
        )
        for source in sorted({source for source, day in counts if day < start})
        for n in range(14)
    ]
    events = Dataset(spark, shop).web_events()
    result = forecast.backtest(events)
    assert rows_of(result.drop("forecast")) == expected
    assert all(0 <= value < 1e6 for (value,) in rows_of(result, "forecast"))
    altered_events = events.union(events.where(col("event_ts").cast("date") >= start))
    assert_same_rows(
        forecast.backtest(altered_events).drop("actual"), result.drop("actual")
    )


def test_forecast_trains_on_full_history(spark):
    def compute_total_forecast(extra_first_day_signups):
        days = [0] * extra_first_day_signups + list(range(120))
        timestamps = [datetime(2021, 1, 1) + timedelta(days=day) for day in days]
        signups = [
            make_event(str(n), "u", ts, "signup") for n, ts in enumerate(timestamps)
        ]
        return (
            forecast.backtest(create_df(spark, "web_events", signups))
            .agg(F.sum("forecast"))
            .first()
        )

    assert compute_total_forecast(0)[0] == approx(14)
    assert compute_total_forecast(500)[0] > 14.5


def test_customer_value_ranks_buyers_and_approximates_total_revenue(spark, large_shop):
    predictions = estimates.customer_value_forecast(spark, large_shop)
    query = """
        WITH e AS (FROM web_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
          aged AS (
            SELECT *, event_ts::DATE <= max(event_ts::DATE) OVER () - 28 AS past,
              if(event_type = 'purchase', coalesce(revenue, 0), NULL) AS paid
            FROM e
          )
        SELECT user_id, first(utm_source ORDER BY event_ts, event_id) AS utm_source,
          coalesce(sum(paid) FILTER (past), 0) AS past_revenue,
          coalesce(sum(paid) FILTER (NOT past), 0) AS actual_revenue,
          count(paid) FILTER (NOT past) > 0 AS purchased, max(event_ts) FILTER (past) AS seen
        FROM aged GROUP BY user_id HAVING bool_or(past)"""
    expected = query_duckdb(large_shop, query)
    assert_same_rows(predictions.drop("predicted_revenue"), expected.drop("seen"))
    last_seen = expected["seen"].to_numpy()
    purchased = expected["purchased"].to_numpy()
    recency_auc = (last_seen[purchased][:, None] > last_seen[~purchased]).mean()
    metrics = customer_value.quality(predictions)
    assert metrics.area_under_roc >= recency_auc - 0.02
    assert metrics.predicted_over_actual == approx(1, abs=0.3)


def test_customer_value_has_no_test_period_leakage(spark, shop):
    events = Dataset(spark, shop).web_events()
    last_day = (
        events.where("user_id IS NOT NULL")
        .agg(F.max("event_ts").cast("date"))
        .first()[0]
    )
    is_test = col("event_ts").cast("date") > last_day - timedelta(days=28)
    altered_type = when(is_test, "purchase").otherwise(col("event_type"))
    baseline, altered = (
        rows_of(customer_value.backtest(df), "user_id", "predicted_revenue")
        for df in (events, events.withColumn("event_type", altered_type))
    )
    assert all(0 <= value < 1e18 for _, value in baseline)
    assert altered == approx_rows(baseline, rel=1e-9)


@pytest.mark.parametrize("delay", [0, 9, 50])
def test_incrementality_separates_causal_effect_from_confounding(spark, delay):
    """High intent drives past purchases, early browsing, conversion and exposure to the "idle" source.

    A fifth of the users arrive on the last day, so their delayed purchases are right-censored.
    """
    rng = Random(1)
    events = []
    profiles = []
    true_effect = 0
    end = datetime(2021, 3, 1, 23)
    for user in map(str, range(8000)):
        arrival = datetime(2021, 3, 1) if rng.random() < 0.2 else datetime(2021, 1, 4)
        high_intent = rng.random() < 0.5
        profile = dict.fromkeys(segments.PROFILE_COLUMNS, "30") | {
            "previous_purchases": str(int(high_intent))
        }
        profiles.append(profile | {"line_no": int(user), "customer_id": user})
        (source,) = rng.choices(["idle", "real", None], [4 if high_intent else 1, 3, 3])
        visits = ["direct/direct/-"] * 2 * high_intent + [
            f"{source}/cpc/x" if source else "-/organic/-"
        ]
        for hour, channel in enumerate(visits):
            events.append(
                make_event(
                    f"{user}-{hour}", user, arrival + timedelta(hours=hour), via=channel
                )
            )
        purchase_ts = arrival + timedelta(days=delay, hours=5)
        is_incremental = source == "real" and rng.random() < 0.2
        if purchase_ts <= end:
            true_effect += is_incremental
            for number in range(
                is_incremental + (rng.random() < (0.5 if high_intent else 0.05))
            ):
                events.append(
                    make_event(
                        f"{user}+{number}", user, purchase_ts, "purchase", "shop/own/x"
                    )
                )
    effects = incrementality.estimate_incremental_purchases(
        create_df(spark, "web_events", events),
        create_df(spark, "campaign_export", profiles),
    )
    confounded, causal, _ = rows_of(
        effects, "utm_source", "incremental_low", "incremental_high"
    )
    assert confounded[1] < 0 < confounded[2]
    assert true_effect / 2 < causal[1] < true_effect < causal[2]
