"""Test that skewed users are split across tasks and plans avoid unnecessary reads and shuffles."""

import re
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat, spark_partition_id, struct

from tests.support.results import assert_same_rows, run_reference_sql, rows_of
from tests.support.tables import SPEND_HEADER, make_event, create_df, make_spend_file
from touchledger.analytics.paths import find_top_paths
from touchledger.operators import histories, journeys, sessions
from touchledger.operators.deliveries import spend_records
from touchledger.operators.histories import Histories
from touchledger.operators.joins import as_lookup
from touchledger.operators.numbering import with_row_index
from touchledger.operators.skew import HeavyUsers
from touchledger.operators.thinning import thin_events
from touchledger.operators.touchpoints import build_touch_pairs, build_touch_tiles
from touchledger.plans import dashboards
from touchledger.runtime import (
    BROADCAST_BYTES,
    HEAVY_USER_ROWS,
    TILE_SIZE,
    create_small_df,
)
from touchledger.sources.dataset import Dataset

NOON = datetime(2021, 1, 1, 12)


@pytest.fixture
def cramped(spark):
    """Return a Spark session with the heavy-user threshold lowered to 200 rows."""
    session = spark.newSession()
    session.conf.set(HEAVY_USER_ROWS.key, 200)
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_only_users_above_row_threshold_are_heavy(spark, cramped, awkward_shop):
    assert not HeavyUsers.among(Dataset(spark, awkward_shop).web_events())
    heavy_users = HeavyUsers.among(Dataset(cramped, awkward_shop).web_events())
    assert set(heavy_users.sizes) == {"bot", "terminal"}


def test_thinning_preserves_event_total_and_leaves_only_the_bot_heavy(
    cramped, awkward_shop
):
    events = Dataset(cramped, awkward_shop).web_events()
    thinned, heavy_users = thin_events(events, sessions.SESSION_TIMEOUT)
    assert thinned.count() < thinned.agg(F.sum("events")).first()[0] == events.count()
    assert set(heavy_users.sizes) == {"bot"}


@pytest.mark.parametrize("within", [(), ("colour",)])
def test_sliced_measures_match_unsliced_window_functions(cramped, within):
    rng, num_rows = Random(1), 900
    df = create_small_df(
        cramped,
        "user_id string, place long, colour string, value long",
        user_id=rng.choices(
            [None, None, None, "bot", "bot", "bot", "a", "b"], k=num_rows
        ),
        place=rng.sample(range(num_rows), num_rows),
        colour=rng.choices(["red", "blue", None], k=num_rows),
        value=[
            rng.randrange(100) if rng.random() < 0.1 else None for _ in range(num_rows)
        ],
    )
    measure_names = ("Total", "Remaining", "Overall", "Latest", "Previous", "First")
    measures = {name: getattr(histories, name)(col("value")) for name in measure_names}
    measures |= {
        name: getattr(histories, name)(struct("value")) for name in ("Next", "Prior")
    }
    sliced = Histories.of(df, ["place"])
    unsliced = Histories.of(df, ["place"], HeavyUsers({}, 1))
    assert sliced.heavy.count() > num_rows / 2
    scanned = [history.scan(within, **measures) for history in (sliced, unsliced)]
    assert_same_rows(
        *[history.attach(within, top=F.max("value")).rows() for history in scanned]
    )


@pytest.mark.parametrize("user", ["terminal", None])
def test_thinning_compacts_long_sessions_and_preserves_session_details(cramped, user):
    def make_event_at(second):
        event_type = "purchase" if second == 1000 else "page_view"
        channel = "google/cpc/" + ("early" if second < 1800 else "late")
        return make_event(
            f"e{second}", user, NOON + timedelta(seconds=second), event_type, channel
        )

    events = create_df(cramped, "web_events", map(make_event_at, range(3600)))
    thinned, heavy_users = thin_events(events, sessions.SESSION_TIMEOUT)
    assert thinned.count() < 20 and not heavy_users
    details = sessions.session_details(sessions.sessionize(events).rows())
    assert rows_of(details, "entry_event_id", "session_end", "events", "converted") == [
        ("e0", NOON + timedelta(seconds=1799), 1800, True),
        ("e1800", NOON + timedelta(seconds=3599), 1800, False),
    ]


def test_thinning_does_not_shuffle_events_of_non_heavy_users(
    cramped, awkward_shop, plan_of
):
    cramped.conf.set(BROADCAST_BYTES.key, -1)
    thinned, _ = thin_events(
        Dataset(cramped, awkward_shop).web_events(), sessions.SESSION_TIMEOUT
    )
    non_heavy_plan = plan_of(thinned).partition("Scan parquet")[0]
    assert "Union" in non_heavy_plan and "Exchange" not in non_heavy_plan


def test_events_with_identical_timestamps_are_split_into_slices(cramped):
    events = create_df(
        cramped, "web_events", [make_event(f"e{n}", "bot", NOON) for n in range(1000)]
    )
    thinned, heavy_users = thin_events(events, sessions.SESSION_TIMEOUT)
    slice_counts = (
        Histories.of(thinned, ["event_ts", "event_id"], heavy_users)
        .heavy.groupBy("_slice")
        .count()
    )
    assert max(rows_of(slice_counts, "count")) < (200,)


def test_single_user_touch_pairs_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(TILE_SIZE.key, 10)
    purchases = [
        make_event(f"e{n}", "bot", NOON + timedelta(hours=n), "purchase")
        for n in range(200)
    ]
    pairs = build_touch_pairs(
        build_touch_tiles(
            journeys.from_events(create_df(session, "web_events", purchases))
        )
    )
    partition_sizes = [
        size for _, size in rows_of(pairs.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 200 * 201 / 2
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_multi_timeout_partition_size_stays_bounded_as_user_count_grows(cramped):
    cramped.conf.set("spark.touchledger.repeatedRows", 1000)
    for num_users in (2000, 8000):
        events = create_df(
            cramped,
            "web_events",
            [make_event(f"e{n}", f"u{n}", NOON) for n in range(num_users)],
        )
        steps = journeys.from_events_per_timeout(
            events, [5, 15, 30, 60, 120], ["utm_source"]
        ).rows()
        partition_sizes = [
            size for _, size in rows_of(steps.groupBy(spark_partition_id()).count())
        ]
        assert sum(partition_sizes) == 5 * num_users and max(partition_sizes) < 1500


def test_single_large_file_is_parsed_in_parallel(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    file = make_spend_file("large", SPEND_HEADER + "2021-01-01,a,b,c,1\n" * 1000)
    records = spend_records(create_df(session, "spend_files", [file]))
    assert max(rows_of(records.groupBy(spark_partition_id()).count(), "count")) < (200,)


@pytest.mark.parametrize("top", [7, 1000])
def test_top_paths_match_reference_for_small_and_large_limits(spark, awkward_shop, top):
    expected = run_reference_sql(awkward_shop, "top_conversion_paths").sort_by(
        "path_rank"
    )[:top]
    paths = find_top_paths(Dataset(spark, awkward_shop).web_events(), top)
    assert_same_rows(paths.where("path_rank <= 100"), expected)


def test_row_index_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    indexed = with_row_index(session.range(500).repartition(5), ["id"], "place")
    assert indexed.select(spark_partition_id()).distinct().count() > 1
    assert rows_of(indexed) == [(number, number) for number in range(500)]


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(
    spark, plan_of, limit, join
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, limit)
    lookup_df = session.range(10).withColumn(
        "text", repeat(col("id").cast("string"), 5000)
    )
    assert join in plan_of(session.range(100).join(as_lookup(lookup_df), "id"))


def test_report_shuffles_events_once_prunes_columns_and_pushes_down_filters(
    spark, small_shop, plan_of
):
    plan = plan_of(dashboards.sliced_roi(spark, small_shop))
    assert len(re.findall(r"hashpartitioning\(user_id", plan)) == 1
    assert "page_url" not in plan
    assert re.search(r"PushedFilters: .*LessThan\(event_ts", plan)
    assert re.search(r"PushedFilters: .*In\(utm_source", plan)


def test_sliced_sessions_are_correct_after_task_retries(cramped, awkward_shop):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    events = Dataset(cramped, awkward_shop).web_events()
    sessionized = sessions.sessionize(
        events.mapInArrow(fail_first_attempt, events.schema)
    )
    assert_same_rows(
        sessions.sessions(sessionized.rows()),
        run_reference_sql(awkward_shop, "sessions"),
    )
