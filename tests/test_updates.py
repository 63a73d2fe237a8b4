"""Tests for incremental updates, backfills and audit tables."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from tests.support.results import assert_same_rows, run_reference_sql, rows_of
from tests.support.tables import (
    append_file,
    make_event,
    make_feed_line,
    create_df,
    write_dataset,
)
from touchledger.analytics import audits
from touchledger.jobs import incremental
from touchledger.plans import attribution, loading, updates
from touchledger.runtime import run_concurrently, create_small_df


def _get_table_folders(warehouse, table):
    return warehouse.namespace(incremental.DERIVED_NAMESPACE).open().folders(table)


def test_reapplying_feed_does_not_rewrite_sessions(spark, warehouse, awkward_shop):
    updates.incremental_sessions(spark, awkward_shop, warehouse)
    folders = _get_table_folders(warehouse, incremental.SESSIONS.name)
    rerun_result = updates.incremental_sessions(spark, awkward_shop, warehouse)
    assert_same_rows(
        rerun_result, run_reference_sql(awkward_shop, "incremental_sessions")
    )
    assert _get_table_folders(warehouse, incremental.SESSIONS.name) == folders


def test_incremental_attribution_is_idempotent(spark, warehouse, awkward_shop):
    updates.incremental_attribution(spark, awkward_shop, warehouse)
    rerun_result = (
        updates.incremental_attribution(spark, awkward_shop, warehouse)
        .toArrow()
        .to_pydict()
    )
    assert rerun_result["conversions_before"] == pytest.approx(
        rerun_result["conversions_after"]
    )
    assert rerun_result["revenue_before"] == pytest.approx(
        rerun_result["revenue_after"]
    )


def test_successive_feeds_match_full_rebuild(spark, warehouse, tmp_path):
    """The second feed replays the first and reverts its update; the third includes a stale record."""
    first = make_event(
        "a", "u", "2021-01-01 10:00", "purchase", "meta/cpc/opener", "10"
    )
    second = make_event("b", "u", "2021-01-09 10:00", "purchase", revenue="10")
    third = make_event("c", "u", "2021-01-20 10:00", "purchase", revenue="5")
    feeds = [
        [make_feed_line(1, second), make_feed_line(2, first, revenue="99")],
        [make_feed_line(4, third), make_feed_line(5, first)],
        [make_feed_line(6, second, user_id="v"), make_feed_line(3, first, revenue="7")],
    ]
    jobs = (
        updates.incremental_sessions,
        updates.incremental_attribution,
        loading.upsert_web_events,
    )
    cumulative_dir = write_dataset(tmp_path / "all", web_events=[first])
    for index, lines in enumerate(feeds):
        append_file(cumulative_dir, "event_feed", lines)
        single_feed_dir = write_dataset(
            tmp_path / str(index), web_events=[first], event_feed=lines
        )
        data_dir = cumulative_dir if index == 1 else single_feed_dir
        runs = [partial(job, spark, data_dir, warehouse) for job in jobs]
        (sessions, credit), merged = run_concurrently(
            spark, lambda: (runs[0](), runs[1]()), runs[2]
        )
        assert_same_rows(
            sessions, run_reference_sql(cumulative_dir, "incremental_sessions")
        )
        columns = "date", "utm_source", "conversions_after", "revenue_after"
        expected = rows_of(
            run_reference_sql(cumulative_dir, "incremental_attribution"), *columns
        )
        assert rows_of(credit.where("conversions_after > 0"), *columns) == expected
        assert_same_rows(
            merged.drop("outcome"),
            run_reference_sql(cumulative_dir, "merged_events").drop("outcome"),
        )


def test_recomputes_only_users_changed_by_feed(spark, warehouse):
    events = [
        make_event(user, user, "2021-01-01 10:00")
        for user in ("from", "to", "resent", "other")
    ]
    lines = [make_feed_line(1, events[0], user_id="to"), make_feed_line(2, events[2])]
    derive_inputs = []

    def derive_spy(df):
        derive_inputs.append(rows_of(df, "event_id"))
        return incremental.SESSIONS.derive(df)

    table = replace(incremental.SESSIONS, derive=derive_spy)
    _, updated_df = table.apply_feed(
        warehouse,
        create_df(spark, "web_events", events),
        create_df(spark, "event_feed", lines),
    )
    assert derive_inputs[-1] == [("from",), ("to",)]
    assert rows_of(updated_df, "session_id") == [("other_1",), ("resent_1",), ("to_1",)]


def test_backfill_overwrites_only_requested_date_range(spark, warehouse, tmp_path):
    days = [date(2021, 3, day) for day in (1, 2, 3)]
    purchases = [
        make_event(str(day), str(day), f"{day} 23:59:59.5", "purchase", revenue="1")
        for day in days
    ]
    original_dir = write_dataset(tmp_path / "original", web_events=purchases)
    updates.backfill_channel_roi(spark, original_dir, warehouse, days[0], days[2])
    unchanged_folder, _ = _get_table_folders(warehouse, incremental.DAILY_ROI)

    corrected_dir = write_dataset(
        tmp_path / "corrected", web_events=[{**purchases[2], "revenue": 5}]
    )
    for _ in range(2):
        backfilled_df = updates.backfill_channel_roi(
            spark, corrected_dir, warehouse, days[1], days[2]
        )
        assert rows_of(backfilled_df, "date", "revenue") == [(days[2], 5)]
    stored_df = warehouse.namespace(incremental.DERIVED_NAMESPACE).read(
        incremental.DAILY_ROI
    )
    assert rows_of(stored_df, "date", "revenue") == [(days[0], 1), (days[2], 5)]
    assert unchanged_folder in _get_table_folders(warehouse, incremental.DAILY_ROI)
    with pytest.raises(ValueError, match="is empty"):
        updates.backfill_channel_roi(spark, corrected_dir, warehouse, days[2], days[0])


def test_bot_filter_records_bots_and_excludes_only_their_credit(
    spark, warehouse, tmp_path
):
    events = [
        make_event(f"b{n}", "bot", f"2021-01-0{n} 10:00", "signup") for n in (1, 2, 3)
    ]
    events += [
        make_event(f"u{n}", "u", f"2021-01-0{n} 10:00", "signup") for n in (1, 2)
    ]
    data_dir = write_dataset(
        tmp_path / "data", web_events=[*events, make_event("untimed", "u", None)]
    )
    credit = attribution.attribution_without_bots(
        spark, data_dir, warehouse, event_limit=2
    )
    assert rows_of(credit, "conversions_all", "conversions_kept") == [
        pytest.approx((5, 2))
    ]
    assert rows_of(warehouse.findings.read(attribution.EXCLUDED_USERS)) == [("bot", 3)]


def test_detects_weights_that_do_not_sum_to_one(spark):
    credit = create_small_df(spark, "weight double", weight=[1 + 1e-12, 0.8, None])
    assert rows_of(audits.find_unbalanced_credit(credit)) == [(None,), (0.8,)]
