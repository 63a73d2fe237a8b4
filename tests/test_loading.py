"""Ingest from CSV files, full loads and corrections. The faulty lines are made up for the tests."""

import logging
from datetime import datetime
from hashlib import md5
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import month, raise_error

from tests.support.results import assert_same_rows, run_reference_sql, rows_of
from tests.support.tables import (
    SPEND_HEADER,
    make_event,
    make_feed_line,
    create_df,
    make_spend_file,
    write_dataset,
)
from touchledger.jobs import corrections, ingest, load
from touchledger.operators import deliveries
from touchledger.operators.deliveries import spend_records
from touchledger.plans import checks, loading
from touchledger.schemas import EVENT_FIELDS
from touchledger.sources.csv_files import read_csv_records
from touchledger.sources.dataset import Dataset
from touchledger.sources.warehouse import CANONICAL_SPEND, RAW_EVENTS, RAW_SPEND

PAGE_VIEW_EVENT = make_event("a", "u", "2021-01-01 10:00")


def test_campaign_csv_columns_are_mapped_by_header(spark, warehouse, tmp_path, caplog):
    (tmp_path / "campaign_export.csv").write_text(
        "Conversion,CustomerID,CampaignType,CampaignChannel,EmailOpens\n"
        '0,9,"Spring, ""Sale""", Facebook ,2\n'
        "YES,10,,radio,0\n"
        "1,NA,x,x,0\n"
    )
    with caplog.at_level(logging.INFO, "touchledger"):
        result = ingest.ingest_campaigns(
            warehouse, Dataset(spark, str(tmp_path)).campaign_export()
        )
    columns = ("user_id", "event_ts", "event_type", "utm_source", "utm_campaign")
    assert rows_of(result.rows, *columns) == [
        ("10", datetime(2021, 1, 1, 0, 0), "purchase", "radio", "unknown_campaign"),
        ("9", datetime(2021, 1, 1, 0, 7), "signup", "meta", "spring_sale"),
    ]
    digest = md5(b"9|2021-01-01 00:07:00|spring_sale").hexdigest()
    assert (digest,) in rows_of(result.rows, "event_id")
    assert "lacks the columns email_clicks, advertising_platform" in caplog.text
    assert "kept 2 of 3 rows" in caplog.text
    (output_file,) = Path(result.folder.removeprefix("file:")).glob("*.csv")
    assert output_file.read_text().splitlines()[0] == ",".join(EVENT_FIELDS)


def test_spend_ingest_defaults_cost_to_zero_and_overwrites_previous_output(
    spark, warehouse, tmp_path
):
    for day in ("2021-01-01", "2021-01-02"):
        (tmp_path / "spend_export.csv").write_text(
            f"Date,Channel_Used\n{day},Email\nsoon,Email\n"
        )
        loading.ingest_spend_export(spark, str(tmp_path), warehouse)
    output_folder = warehouse.root.path(CANONICAL_SPEND)
    assert rows_of(
        spark.read.csv(output_folder, header=True, recursiveFileLookup=True)
    ) == [("2021-01-02", "newsletter", "email", "unknown_campaign", "0.00")]


def test_loads_accept_extra_date_formats_only_when_configured(
    spark, warehouse, tmp_path
):
    folder = write_dataset(
        tmp_path / "data",
        event_feed=[make_feed_line(1, PAGE_VIEW_EVENT, event_ts="31.01.2021 10:30")],
        spend_files=[make_spend_file("us", SPEND_HEADER + "01/31/2021,a,b,c,1\n")],
    )
    extra_formats = ["dd.MM.yyyy HH:mm", "MM/dd/yyyy"]
    for date_formats, expected_ts in (
        ([], None),
        (extra_formats, datetime(2021, 1, 31, 10, 30)),
    ):
        loading.load_raw_tables(spark, folder, warehouse, date_formats=date_formats)
        assert rows_of(warehouse.raw.read(RAW_EVENTS), "event_ts") == [(expected_ts,)]
        assert rows_of(warehouse.raw.read(RAW_SPEND), "date") == [
            (expected_ts and expected_ts.date(),)
        ]
    with pytest.raises(ValueError, match="must hold yyyy, MM and dd"):
        loading.load_ad_spend(spark, folder, warehouse, date_formats=["MM/dd"])


def test_load_counts_report_dropped_rows(spark, warehouse, tmp_path, monkeypatch):
    folder = write_dataset(
        tmp_path / "data", event_feed=[make_feed_line(1, PAGE_VIEW_EVENT)]
    )
    original = deliveries.latest_versions
    monkeypatch.setattr(
        deliveries, "latest_versions", lambda lines: original(lines).limit(0)
    )
    assert (RAW_EVENTS, 1, 0, 1) in rows_of(
        loading.load_raw_tables(spark, folder, warehouse)
    )


def test_newer_csv_feed_supersedes_older_feed_with_higher_line_numbers(
    spark, warehouse, tmp_path
):
    load.create_raw_tables(warehouse)
    for day, amounts in (("02", [1, 2]), ("03", [3]), ("01", [4, 5, 6])):
        feed_folder = tmp_path / day / "event_feed.csv"
        feed_folder.mkdir(parents=True)
        lines = [
            ",".join(EVENT_FIELDS),
            *[f"a,u,,,,,,,,{amount}" for amount in amounts],
        ]
        (feed_folder / f"events_2021-05-{day}.csv").write_text("\n".join(lines))
        merged = loading.upsert_web_events(spark, str(feed_folder.parent), warehouse)
    assert rows_of(merged, "revenue") == [(3,)]


def test_quoted_values_may_span_lines(spark, warehouse, tmp_path):
    (tmp_path / "spend_export.csv").write_text(
        'Campaign_Type,Date\n"Two\nLines",2021-01-01\n'
    )
    spend = loading.ingest_spend_export(spark, str(tmp_path), warehouse, multiline=True)
    assert rows_of(spend, "utm_campaign") == [("two_lines",)]


def test_missing_export_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="campaign_export"):
        loading.ingest_campaign_export(spark, str(tmp_path))
    (tmp_path / "spend_export.csv").mkdir()
    with pytest.raises(FileNotFoundError, match="no input files"):
        loading.ingest_spend_export(spark, str(tmp_path))


def test_csv_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    for name, numbers in {"a.csv": range(1, 50), "b.csv": range(50, 900)}.items():
        (tmp_path / name).write_text(
            "number\n" + "".join(f"{number}\n" for number in numbers)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    lines = read_csv_records(session, str(tmp_path), ["number"])
    assert rows_of(lines, "line_no", "number") == [(n, str(n)) for n in range(1, 900)]


def test_unnamed_index_column_is_ignored_but_mismatched_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",x,y\n0,1,2\n")
    assert rows_of(read_csv_records(spark, str(tmp_path), ["y", "z"]), "y") == [("2",)]
    (tmp_path / "b.csv").write_text(",y,x\n0,2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_records(spark, str(tmp_path), ["y"])


def test_loading_raw_tables_from_csv_folders_is_idempotent(spark, warehouse, tmp_path):
    header = ",".join(reversed(EVENT_FIELDS))
    (tmp_path / "event_feed.csv").write_text(
        f"{header}\n1.005,,,,,,,never,u,a\n,,,,,,,,u,\n"
    )
    (tmp_path / "spend_files.csv").mkdir()
    (tmp_path / "spend_files.csv/good.csv").write_text(
        SPEND_HEADER + "2021-01-01,a,b,c,1\n" * 2
    )
    (tmp_path / "spend_files.csv/short.csv").write_text("date\n2021-01-01\n")
    for _ in range(2):
        counts = loading.load_raw_tables(
            spark, str(tmp_path), warehouse, period="month"
        )
        assert rows_of(counts) == [(RAW_SPEND, 3, 2, 1), (RAW_EVENTS, 2, 1, 1)]
    assert spark.catalog.databaseExists(warehouse.mart.database)
    stored = spark.table(f"{warehouse.raw.database}.{RAW_EVENTS}")
    assert rows_of(stored.selectExpr("event_id", "event_ts", "revenue * 100")) == [
        ("a", None, 101)
    ]


def test_every_event_line_is_loaded_or_quarantined_with_a_reason(spark, warehouse):
    lines = [
        make_feed_line(1, PAGE_VIEW_EVENT, revenue="1"),
        make_feed_line(2, PAGE_VIEW_EVENT, revenue="2"),
        make_feed_line(3, PAGE_VIEW_EVENT, revenue="$3"),
        make_feed_line(4, PAGE_VIEW_EVENT, event_id="NULL"),
    ]
    loaded = load.load_events(warehouse, create_df(spark, "event_feed", lines))
    assert rows_of(loaded, "event_id", "revenue") == [("a", 2)]
    assert rows_of(
        warehouse.raw.read(load.QUARANTINE_TABLES[RAW_EVENTS]), "line_no", "reason"
    ) == [
        (1, "superseded"),
        (3, "unreadable_revenue"),
        (4, "missing_event_id"),
    ]


def test_failed_load_preserves_existing_events(spark, warehouse):
    lines = create_df(spark, "event_feed", [make_feed_line(1, PAGE_VIEW_EVENT)])
    load.load_events(warehouse, lines)
    with pytest.raises(ValueError, match="lack the columns revenue"):
        load.load_events(warehouse, lines.drop("revenue"))
    with pytest.raises(SparkRuntimeException):
        failing_column = raise_error("a failure made up for the test").cast("string")
        load.load_events(warehouse, lines.withColumn("page_url", failing_column))
    assert rows_of(warehouse.raw.read(RAW_EVENTS), "event_id") == [("a",)]


def test_invalid_spend_files_and_records_are_quarantined(spark, warehouse):
    files = [
        make_spend_file("empty", ""),
        make_spend_file("short", "date\n2021-01-01\n"),
        make_spend_file("mixed", SPEND_HEADER + "soon,a,b,c,1\n2021-01-01,a,b,c,$1\n"),
    ]
    loaded = load.load_spend(
        warehouse, spend_records(create_df(spark, "spend_files", files))
    )
    assert rows_of(loaded, "date", "cost") == [(None, 1)]
    rejected = warehouse.raw.read(load.QUARANTINE_TABLES[RAW_SPEND])
    assert rows_of(rejected, "file_name", "line_no", "reason") == [
        ("empty", None, "missing_columns"),
        ("mixed", 3, "unreadable_cost"),
        ("short", 2, "missing_columns"),
    ]


def test_spend_files_with_missing_columns_log_a_warning(spark, awkward_shop, caplog):
    checks.required_columns_check(spark, awkward_shop)
    assert "the column date is missing in 3 spend files" in caplog.text


def test_empty_file_in_folder_reports_all_columns_missing(spark, tmp_path):
    (tmp_path / "spend_files.csv").mkdir()
    (tmp_path / "spend_files.csv/März 100%.csv").write_text(SPEND_HEADER)
    (tmp_path / "spend_files.csv/empty.csv").touch()
    missing = checks.required_columns_check(spark, str(tmp_path))
    assert rows_of(missing, "file_name") == [("empty.csv",)] * 5


def test_repeated_upsert_does_not_rewrite_events(spark, warehouse, awkward_shop):
    loading.upsert_web_events(spark, awkward_shop, warehouse)
    folders = warehouse.raw.open().folders(RAW_EVENTS)
    rerun = loading.upsert_web_events(spark, awkward_shop, warehouse)
    assert warehouse.raw.open().folders(RAW_EVENTS) == folders
    assert set(rows_of(rerun, "outcome")) == {("unchanged",)}
    assert_same_rows(
        rerun.drop("outcome"),
        run_reference_sql(awkward_shop, "merged_events").drop("outcome"),
    )
    assert warehouse.raw.read(load.QUARANTINE_TABLES[RAW_EVENTS]).count() > 0


def test_upsert_across_partitions_writes_only_the_corrected_event(spark, warehouse):
    load.create_raw_tables(warehouse, "month")
    lines = [
        make_feed_line(1, PAGE_VIEW_EVENT),
        make_feed_line(2, make_event("b", "u", "2021-02-01 10:00")),
    ]
    load.load_events(warehouse, create_df(spark, "event_feed", lines))
    corrected_line = make_feed_line(3, PAGE_VIEW_EVENT, event_ts="2021-03-01 10:00:00")
    corrections.upsert_events(
        warehouse, create_df(spark, "event_feed", [corrected_line])
    )
    raw = warehouse.raw.open()
    months = raw.read(RAW_EVENTS).select("event_id", month("event_ts"))
    assert rows_of(months) == [("a", 3), ("b", 2)]
    versions = raw[RAW_EVENTS].versions(spark, warehouse.root)
    assert rows_of(versions, "batch", "event_id") == [(0, "a"), (0, "b"), (1, "a")]


def test_quarantined_rows_accumulate_across_feeds_without_duplicates(spark, warehouse):
    load.create_raw_tables(warehouse)
    for line_no in (1, 2, 2):
        lines = create_df(
            spark, "event_feed", [make_feed_line(line_no, PAGE_VIEW_EVENT, event_id="")]
        )
        corrections.upsert_events(warehouse, lines)
    assert rows_of(
        warehouse.raw.read(load.QUARANTINE_TABLES[RAW_EVENTS]), "line_no"
    ) == [(1,), (2,)]


def test_late_or_replayed_spend_file_does_not_overwrite_newer_data(spark, warehouse):
    load.create_raw_tables(warehouse, "month")
    newer = make_spend_file(
        "newer", SPEND_HEADER + "2021-01-01,a,,c,2\n" * 2, "2021-05-03"
    )
    older = make_spend_file(
        "older", SPEND_HEADER + "2021-01-01,a,,c,1\n2021-01-02,a,,c,1\n"
    )
    for file in (newer, older, newer):
        records = spend_records(create_df(spark, "spend_files", [file]))
        restated = corrections.restate_spend(warehouse, records)
    assert rows_of(restated, "cost", "file_name") == [
        (1, "older"),
        (2, "newer"),
        (2, "newer"),
    ]
