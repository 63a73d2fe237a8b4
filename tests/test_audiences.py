"""Test that sketch-based estimates match exact counts within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support.results import query_duckdb, rows_of
from touchledger.analytics import audiences
from touchledger.plans import journeys


def _approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def _get_daily_visitors(dataset_dir, column):
    """Map (column value, day) to user IDs, one per event with a non-null user and timestamp."""
    query = f"""SELECT {column}, event_ts::DATE, list(user_id) FROM web_events
        WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL"""
    return {
        (value, day): users
        for value, day, users in rows_of(query_duckdb(dataset_dir, query))
    }


def test_campaign_reach(spark, shop):
    visitors = defaultdict(list)
    for (campaign, day), users in _get_daily_visitors(shop, "utm_campaign").items():
        for week in (
            (day - timedelta(days=day.weekday()), None) if campaign is not None else ()
        ):
            visitors[campaign, week] += users
    rows = rows_of(journeys.approx_campaign_reach(spark, shop))
    expected = {
        key: (len(users), _approx_count(len(set(users))))
        for key, users in visitors.items()
    }
    assert {row[:2]: row[2:] for row in rows} == expected


def test_rolling_reach(spark, shop):
    visitors = _get_daily_visitors(shop, "utm_source")

    def get_reach(source, day, window_days):
        window_visitors = [
            visitors.get((source, day - timedelta(days=offset)), [])
            for offset in range(window_days)
        ]
        return _approx_count(len(set().union(*window_visitors)))

    rows = rows_of(journeys.approx_rolling_reach(spark, shop))
    expected = {
        key: (len(users), get_reach(*key, 7), get_reach(*key, 28))
        for key, users in visitors.items()
    }
    assert {row[:2]: row[2:] for row in rows} == expected


def test_source_overlap(spark, shop):
    query = """SELECT utm_source, list(DISTINCT user_id) FROM web_events
        WHERE user_id IS NOT NULL AND utm_source IS NOT NULL GROUP BY ALL"""
    source_users = [
        (source, set(users)) for source, users in rows_of(query_duckdb(shop, query))
    ]

    def get_sizes(a, b):
        overlap_size = pytest.approx(len(a & b), abs=max(0.03 * len(a | b), 2))
        return _approx_count(len(a)), _approx_count(len(b)), overlap_size

    expected = [
        (source_a, source_b, *get_sizes(a, b))
        for (source_a, a), (source_b, b) in combinations(source_users, 2)
    ]
    assert rows_of(journeys.approx_source_overlap(spark, shop)) == expected


def test_error_bounds_hold_for_audiences_too_large_for_exact_mode(spark):
    visits_df = spark.range(600_000).select(
        (col("id") % 450_000).cast("string").alias("user_id"),
        when(col("id") < 300_000, "a").otherwise("b").alias("utm_source"),
        lit("2021-01-01").cast("timestamp_ntz").alias("event_ts"),
    )
    overlap_size = pytest.approx(150_000, abs=0.03 * 450_000)
    overlap_df = audiences.estimate_source_overlap(visits_df)
    assert rows_of(overlap_df) == [
        ("a", "b", _approx_count(300_000), _approx_count(300_000), overlap_size)
    ]
    assert (
        rows_of(audiences.estimate_rolling_reach(visits_df), "users_7d")
        == [(_approx_count(300_000),)] * 2
    )


def test_conversion_lag(spark, shop):
    query = """
        SELECT source, event_type, list(lag ORDER BY lag)
        FROM (
          SELECT event_type, first_value(utm_source) OVER history AS source,
            (epoch_us(event_ts) - epoch_us(first_value(event_ts) OVER history)) / 1e6 AS lag
          FROM web_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
          WINDOW history AS (PARTITION BY user_id ORDER BY event_ts, event_id)
        )
        WHERE event_type IN ('signup', 'purchase') GROUP BY ALL"""
    rows = rows_of(journeys.approx_conversion_lag(spark, shop))
    for row, (*key, lags) in zip(rows, rows_of(query_duckdb(shop, query)), strict=True):
        assert row[:3] == (*key, len(lags))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.01) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.01) * len(lags)) + 1, len(lags))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


@pytest.mark.parametrize("share", [0.001, 0.005])
def test_heavy_users(spark, shop, share):
    query = "SELECT user_id FROM web_events WHERE user_id IS NOT NULL"
    counts = Counter(query_duckdb(shop, query)["user_id"].to_pylist())
    total = counts.total()
    expected = [
        (user, count, total) for user, count in counts.items() if count >= share * total
    ]
    assert rows_of(journeys.approx_heavy_users(spark, shop, share)) == sorted(expected)
