"""Tests for the command-line interface."""

import pytest

from tests.support.results import rows_of
from tests.support.tables import make_event, write_dataset
from touchledger.cli import get_all_plans, main
from touchledger.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folder(tmp_path):
    events = [
        make_event("a", "u", "2021-01-01 10:00", via='meta/cpc/the "quiet" sale'),
        make_event("b", "u", "2021-01-02 10:00", "purchase", "google/cpc/brand", "10"),
    ]
    return write_dataset(tmp_path / "data", web_events=events)


def test_help_lists_and_describes_every_plan(capsys):
    for name, plan in get_all_plans().items():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert plan.__doc__.splitlines()[0] in capsys.readouterr().out
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert get_all_plans().keys() <= set(capsys.readouterr().out.split())


def test_passes_options_to_plan_and_writes_result(folder, tmp_path):
    filters = "--first-day 2021-01-02 --last-day None --sources meta,radio --campaigns None".split()
    output_dir = tmp_path / "slice"
    assert (
        main(
            [
                "sliced_roi",
                folder,
                *filters,
                "--output",
                str(output_dir),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    (csv_file,) = output_dir.glob("*.csv")
    _, row = csv_file.read_text().splitlines()
    assert row.startswith('2021-01-02,meta,cpc,"the ""quiet"" sale",0.5,0.5,5.0,')


def test_job_writes_table_and_prints_result(spark, folder, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        main(
            [
                "build_sessions",
                folder,
                "--warehouse",
                warehouse_dir,
                "--database-prefix=cli_",
            ]
        )
        == 0
    )
    assert "u_2" in capsys.readouterr().out
    sessions_df = Warehouse(spark, warehouse_dir).mart.read("sessions")
    assert rows_of(sessions_df) == rows_of(spark.table("cli_mart.sessions"))


def test_ingest_load_and_build_run_as_separate_commands(spark, tmp_path):
    (tmp_path / "campaign_export.csv").write_text(
        "CustomerID,Conversion\n1,no\n2,yes\n"
    )
    (tmp_path / "spend_export.csv").write_text("Date,Acquisition_Cost\n02/02/2022,7\n")
    exports_dir = str(tmp_path)
    warehouse_dir = str(tmp_path / "warehouse")
    warehouse_args = ["--warehouse", warehouse_dir, "--database-prefix=staged_"]
    assert main(["load_raw_tables", warehouse_dir, *warehouse_args]) == 1
    for command in (
        [
            "ingest_campaign_export",
            exports_dir,
            "--start=2022-02-01T23:00",
            "--step-minutes=60",
        ],
        ["ingest_spend_export", exports_dir, "--date-formats=MM/dd/yyyy"],
        ["load_raw_tables", warehouse_dir],
        ["build_mart", warehouse_dir],
    ):
        assert main([*command, *warehouse_args]) == 0
    roi_df = spark.sql(
        "SELECT string(date), customers, cost FROM staged_mart.channel_roi"
    )
    assert rows_of(roi_df) == [("2022-02-02", 1, 7)]


def test_missing_input_fails_with_clear_error_message(tmp_path, caplog):
    assert main(["kpi_overview", str(tmp_path)]) == 1
    assert "holds neither web_events.parquet" in caplog.text


def test_fails_fast_if_output_directory_exists(folder, caplog):
    assert main(["kpi_overview", "nowhere", "--output", folder]) == 1
    assert "exists already" in caplog.text
