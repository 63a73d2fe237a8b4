"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import awkward
from tests.support.results import assert_same_rows, run_reference_sql, rows_of
from tests.support.tables import append_file, make_event, write_dataset
from touchledger.plans import streams
from touchledger.runtime import HEAVY_USER_ROWS, STREAM_BATCH_BYTES
from touchledger.sources.dataset import Dataset
from touchledger.sources.warehouse import NamespaceSnapshot, Warehouse
from touchledger.streaming import totals

# Maps each stream to its source table and the reference query for its expected result.
STREAMS = {
    "stream_event_load": ("event_feed", "delivered_events"),
    "stream_sessions": ("web_events", "live_sessions"),
    "stream_conversion_credit": ("web_events", "conversion_ends"),
    "stream_channel_roi": ("web_events", "roi_cells"),
    "stream_hourly_traffic": ("web_events", "hourly_traffic"),
    "stream_spend_totals": ("spend_files", "spend_totals"),
}


def _split_into_batches(table, rows):
    """Split rows into three batches, delaying every tenth row. Web events are sorted by time first."""
    if table == "web_events":
        rows = sorted(rows, key=lambda row: row["event_ts"] or datetime.min)
    on_time_rows = [row for index, row in enumerate(rows) if index % 10]
    midpoint = len(on_time_rows) // 2
    return on_time_rows[:midpoint], on_time_rows[midpoint:], rows[::10]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_after_each_batch(spark, warehouse, tmp_path, name):
    table, reference_query = STREAMS[name]
    rows = awkward.generate_tables()
    data_dir = write_dataset(tmp_path / "data", ad_spend=rows["ad_spend"])
    for batch in _split_into_batches(table, rows[table]):
        append_file(data_dir, table, batch)
        result_df = getattr(streams, name)(spark, data_dir, warehouse)
        assert_same_rows(result_df, run_reference_sql(data_dir, reference_query))


def test_late_events_merge_and_split_sessions(spark, warehouse, tmp_path):
    initial_events = [
        make_event("a", "u", "2021-01-03 23:30"),
        make_event("c", "u", "2021-01-04 00:30"),
    ]
    data_dir = write_dataset(tmp_path / "data")

    def ingest_and_get_sessions(*events):
        append_file(data_dir, "web_events", events)
        sessions = streams.stream_sessions(spark, data_dir, warehouse)
        return rows_of(sessions, "entry_event_id", "events")

    assert ingest_and_get_sessions(*initial_events) == [("a", 1), ("c", 1)]
    assert ingest_and_get_sessions(make_event("b", "u", "2021-01-04 00:00")) == [
        ("a", 3)
    ]
    assert ingest_and_get_sessions(make_event("untimed", "u", None)) == [("a", 3)]
    other_campaign_event = make_event(
        "x", "u", "2021-01-03 23:45", via="meta/cpc/other"
    )
    assert ingest_and_get_sessions(other_campaign_event) == [
        ("a", 1),
        ("b", 2),
        ("x", 1),
    ]


def test_roi_row_is_deleted_when_it_loses_all_credit(spark, warehouse, tmp_path):
    purchase = make_event("b", "u", "2021-01-04 00:10", "purchase", "google/cpc/brand")
    data_dir = write_dataset(tmp_path / "data", web_events=[purchase])
    streams.stream_channel_roi(spark, data_dir, warehouse)
    append_file(
        data_dir,
        "web_events",
        [make_event("a", "u", "2021-01-03 23:50", via="meta/cpc/brand")],
    )
    roi = streams.stream_channel_roi(spark, data_dir, warehouse)
    assert rows_of(roi, "utm_source", "conversions") == [("meta", 1)]


@pytest.mark.parametrize("stored_before_stop", [False, True])
@pytest.mark.parametrize("name", STREAMS)
def test_batch_is_applied_exactly_once_after_restart(
    spark, warehouse, awkward_shop, monkeypatch, name, stored_before_stop
):
    original_commit = NamespaceSnapshot.commit
    plan = getattr(streams, name)

    def failing_commit(snapshot):
        if stored_before_stop:
            original_commit(snapshot)
        raise ConnectionError("a stop made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(NamespaceSnapshot, "commit", failing_commit)
        plan(spark, awkward_shop, warehouse)
    assert_same_rows(
        plan(spark, awkward_shop, warehouse),
        run_reference_sql(awkward_shop, STREAMS[name][1]),
    )
    if STREAMS[name][0] != "web_events":
        (namespace,) = warehouse.namespaces()
        rejected = rows_of(namespace.read("rejected"), "file_name", "line_no")
        assert rejected and len(rejected) == len(set(rejected))


def test_sparse_late_events_cause_minimal_write_amplification(
    spark, warehouse, tmp_path
):
    weeks = [datetime(2021, 1, 4) + timedelta(weeks=week) for week in range(5)]
    users = [(f"{day:%j}-{index}", day) for day in weeks for index in range(40)]
    purchases = [
        make_event(user, user, day, "purchase", f"meta/cpc/{user}")
        for user, day in users
    ]
    data_dir = write_dataset(tmp_path / "data", web_events=purchases)
    streams.stream_channel_roi(spark, data_dir, warehouse)
    late_events = [
        make_event(f"late{user}", user, day - timedelta(hours=1))
        for user, day in users[::40]
    ]
    append_file(data_dir, "web_events", late_events)
    roi = streams.stream_channel_roi(spark, data_dir, warehouse)
    assert_same_rows(roi, run_reference_sql(data_dir, "roi_cells"))
    snapshot = warehouse.namespace("live_roi").open()
    versions = {
        table: snapshot[table].versions(spark, warehouse.root) for table in snapshot
    }
    rows_written = {
        table: df.where("batch > 0").count() for table, df in versions.items()
    }
    assert rows_written == {
        "events": 5,
        "sessions": 5,
        "user_credit": 10,
        "channel_roi": 10,
    }


def test_stream_handles_heavy_user(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(HEAVY_USER_ROWS.key, 100)
    data_dir = write_dataset(tmp_path / "data")
    warehouse = Warehouse.scratch(session)
    rows = awkward.generate_tables()["web_events"]
    for batch in (rows[::2], rows[1::2]):
        append_file(data_dir, "web_events", batch)
        result_df = streams.stream_conversion_credit(session, data_dir, warehouse)
    assert_same_rows(result_df, run_reference_sql(data_dir, "conversion_ends"))


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    data_dir = write_dataset(tmp_path / "data")
    job = totals.HOURLY_TRAFFIC
    query = job.start(
        warehouse, Dataset(spark, data_dir).stream("web_events"), "100 milliseconds"
    )
    try:
        for count in (1, 2):
            append_file(
                data_dir,
                "web_events",
                [make_event(f"e{count}", None, "2021-01-01 10:00")],
            )
            query.processAllAvailable()
            assert rows_of(
                warehouse.namespace(job.name).read(job.result), "events"
            ) == [(count,)]
    finally:
        query.stop()


def test_backlog_is_batched_and_old_files_are_not_skipped(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(STREAM_BATCH_BYTES.key, 1)
    data_dir = write_dataset(tmp_path / "data")
    warehouse = Warehouse.scratch(session)
    append_file(data_dir, "web_events", [make_event("new", None, "2021-01-01 10:00")])
    streams.stream_hourly_traffic(session, data_dir, warehouse)
    assert warehouse.namespace(totals.HOURLY_TRAFFIC.name).open().notes["batch_id"] == 1
    old_file = append_file(
        data_dir, "web_events", [make_event("old", None, "2021-01-01 10:00")]
    )
    os.utime(old_file, (1, 1))
    assert rows_of(
        streams.stream_hourly_traffic(session, data_dir, warehouse), "events"
    ) == [(2,)]
