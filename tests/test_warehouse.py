"""Tests for atomic multi-table commits and catalog registration."""

import re
from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.results import assert_same_rows, rows_of, count_shuffled_rows
from touchledger.jobs.compaction import compact
from touchledger.runtime import get_checkpoint_dir, create_small_df
from touchledger.sources.csv_files import publish_csv, read_csv_records
from touchledger.sources.stored_table import PartitionSpec
from touchledger.sources.warehouse import Warehouse

JANUARY = date(2021, 1, 5)
FEBRUARY = date(2021, 2, 5)
MONTHLY_LAYOUT = PartitionSpec("day", "month")


@pytest.fixture
def days(spark):
    return lambda *values: create_small_df(spark, "day date", day=list(values))


def test_failed_transaction_leaves_all_tables_unchanged(warehouse, days):
    warehouse.raw.replace("first", days(JANUARY))
    with pytest.raises(ZeroDivisionError), warehouse.raw.change() as snapshot:
        snapshot.write("first", days(FEBRUARY))
        snapshot.write("second", days(FEBRUARY))
        raise ZeroDivisionError
    assert list(warehouse.raw.open()) == ["first"]
    assert rows_of(warehouse.raw.read("first")) == [(JANUARY,)]


def test_readers_have_snapshot_isolation(warehouse, days):
    original_df = warehouse.raw.replace("days", days(JANUARY))
    warehouse.raw.replace("days", days(FEBRUARY))
    assert rows_of(original_df) == [(JANUARY,)]


def test_uncommitted_batch_is_not_visible(spark, warehouse, days):
    warehouse.raw.replace("days", days(JANUARY))
    warehouse.raw.open().revise("days", days(JANUARY), days(None))
    with warehouse.raw.change() as snapshot:
        snapshot.append("days", days(FEBRUARY))
    for stored_df in (
        snapshot.read("days"),
        spark.table(f"{warehouse.raw.database}.days"),
    ):
        assert rows_of(stored_df) == [(JANUARY,), (FEBRUARY,)]


def test_interrupted_manifest_swap_preserves_tables(warehouse, days):
    warehouse.raw.replace("first", days(JANUARY))
    warehouse.root.rename("raw/_tables.json", "raw/_tables.json.next")
    warehouse.raw.replace("second", days(FEBRUARY))
    assert list(warehouse.raw.open()) == ["first", "second"]


def test_rejects_schema_mismatch(spark, warehouse, days):
    warehouse.raw.replace("days", days(JANUARY))
    with pytest.raises(ValueError, match="day:date"):
        warehouse.raw.replace("days", spark.range(1))


@pytest.mark.parametrize(
    "layout", [PartitionSpec(), MONTHLY_LAYOUT, PartitionSpec("day", "day")]
)
def test_revisions_are_append_only_until_compaction(spark, warehouse, days, layout):
    with warehouse.raw.change() as snapshot:
        snapshot.write("days", days(JANUARY, FEBRUARY, FEBRUARY, None), layout)
        original_folders = snapshot.folders("days")
        snapshot.revise("days", days(FEBRUARY, None), days())
        snapshot.revise("days", days(FEBRUARY), days(FEBRUARY))
    assert set(original_folders) < set(snapshot.folders("days"))
    for expected_report in ([("raw.days", 5, 2)], []):
        for stored_df in (
            warehouse.raw.read("days"),
            spark.table(f"{warehouse.raw.database}.days"),
        ):
            assert rows_of(stored_df) == [(JANUARY,), (FEBRUARY,)]
        assert rows_of(compact(warehouse)) == expected_report
    assert len(warehouse.raw.open().folders("days")) == 1


def test_compaction_shuffles_only_rows_from_later_batches(warehouse, days, monkeypatch):
    def save_spy(writer, *args, **kwargs):
        shuffled_counts.append(count_shuffled_rows(writer._df, "day"))
        original_save(writer, *args, **kwargs)

    with warehouse.raw.change() as snapshot:
        snapshot.write("days", days(*[JANUARY] * 500, FEBRUARY), MONTHLY_LAYOUT)
        snapshot.revise("days", days(FEBRUARY), days(FEBRUARY, None))
        snapshot.append("days", days(FEBRUARY))
    shuffled_counts = []
    original_save = DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    assert rows_of(compact(warehouse)) == [("raw.days", 504, 503)]
    assert shuffled_counts == [3]
    assert len(warehouse.raw.read("days").inputFiles()) == 3


def test_date_filter_prunes_partitions(spark, warehouse, days, capsys):
    with warehouse.raw.change() as snapshot:
        snapshot.write("daily", days(JANUARY, FEBRUARY), PartitionSpec("day", "day"))
        snapshot.write("monthly", days(JANUARY, FEBRUARY), MONTHLY_LAYOUT)
    for february_df in (
        snapshot.read("daily").where("day >= '2021-02-02'"),
        spark.table(f"{warehouse.raw.database}.daily").where("day >= '2021-02-02'"),
        snapshot.read("monthly", MONTHLY_LAYOUT.between(date(2021, 2, 2))),
    ):
        february_df.explain("formatted")
        assert re.search(
            r"PartitionFilters: .*period#\d+ >= 2021-02-0", capsys.readouterr().out
        )
        assert rows_of(february_df) == [(FEBRUARY,)]


@pytest.mark.parametrize("layout", [PartitionSpec(), MONTHLY_LAYOUT])
def test_catalog_reflects_latest_table_version(spark, tmp_path, days, layout):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's a shop"), f"follow_{layout.column}_"
    )
    for values in ([], [JANUARY, FEBRUARY], [FEBRUARY]):
        with warehouse.raw.change() as snapshot:
            snapshot.write("days", days(*values), layout)
        assert rows_of(spark.table(f"{warehouse.raw.database}.days")) == [
            (day,) for day in values
        ]


def test_registers_existing_tables_in_new_catalog(spark, warehouse, days):
    warehouse.raw.replace("days", days(JANUARY))
    Warehouse(spark, warehouse.root.location, "registered_").register()
    assert rows_of(spark.table("registered_raw.days")) == [(JANUARY,)]


def test_csv_round_trip_preserves_special_characters(spark, warehouse):
    # Synthetic values: every string of one to three characters from a set of CSV edge cases.
    special_chars = [",", '"', "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "a"]
    values = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(special_chars, repeat=size)
    ]
    ids = [str(index) for index in range(len(values))]
    df = create_small_df(
        spark, "id string, x string, y string", id=ids, x=values, y=values
    )
    assert_same_rows(publish_csv(warehouse.root, "files", df), df)
    loaded_df = read_csv_records(
        spark, warehouse.root.path("files"), df.columns, multiline=True
    )
    assert_same_rows(loaded_df.select(df.columns), df)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
