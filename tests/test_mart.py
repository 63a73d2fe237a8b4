"""Test mart builds, including failed and resumed builds, and view publishing."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.results import assert_same_rows, rows_of
from tests.support.tables import append_file, make_event, write_dataset
from touchledger.jobs import mart
from touchledger.plans import checks, dashboards, marts
from touchledger.runtime import TILE_SIZE
from touchledger.sources.warehouse import Warehouse

JOURNEY = [
    make_event("a", "u", "2021-01-01 10:00", via="meta/cpc/opener"),
    make_event("b", "u", "2021-01-02 10:00", "purchase", "google/cpc/closer", "10"),
]


@pytest.fixture
def folder(tmp_path):
    return write_dataset(tmp_path / "data", web_events=JOURNEY)


def _get_table_folders(warehouse):
    tables = warehouse.mart.open()
    return {table: tables.folders(table) for table in tables}


def test_views_reflect_rebuild_and_failed_rebuild_changes_nothing(
    spark, warehouse, folder
):
    assert marts.publish_views(spark, folder, warehouse).count() == 4
    append_file(
        folder, "web_events", [make_event("c", "v", "2021-01-03 10:00", "signup")]
    )
    marts.build_mart(spark, folder, warehouse, resume=True)
    assert mart.read_published(warehouse, mart.ATTRIBUTION_VIEW).count() == 7

    folders_before = _get_table_folders(warehouse)
    append_file(folder, "web_events", [JOURNEY[1]])
    with pytest.raises(ValueError, match="'b' is missing or not unique"):
        marts.build_mart(spark, folder, warehouse)
    assert _get_table_folders(warehouse) == folders_before
    assert mart.read_published(warehouse, mart.ROI_VIEW).count() == 3


def test_attribution_view_is_read_without_a_shuffle(spark, warehouse, folder, capsys):
    marts.publish_views(spark, folder, warehouse).explain()
    plan = capsys.readouterr().out
    assert "Union" in plan and "Exchange" not in plan


def test_reconciliation_reports_unbalanced_conversions(spark, warehouse, folder):
    marts.build_mart(spark, folder, warehouse)
    with warehouse.mart.change() as tables:
        for table, predicate in (
            (mart.POSITION, "touch_order = 1"),
            (mart.LAST, "false"),
        ):
            tables.write(table, tables.read(table, hidden=True).where(predicate))
    totals = checks.credit_reconciliation(spark, folder, warehouse)
    assert dict(rows_of(totals, "model", "credit_revenue")) == {
        "first_touch": 10,
        "last_touch": 0,
        "position_based": 5,
    }
    unbalanced = warehouse.findings.read(checks.UNBALANCED_CONVERSIONS)
    assert rows_of(unbalanced, "conversion_id", "weight") == [("b", None), ("b", 0.5)]


def test_count_verification_requires_all_outputs_but_not_catalog_entries(
    spark, warehouse, folder
):
    roi = marts.build_mart(spark, folder, warehouse, roi_from=mart.FIRST)
    assert rows_of(roi, "utm_campaign", "revenue") == [("opener", 10)]
    with pytest.raises(LookupError, match="lacks v_attribution, v_roi"):
        marts.verify_mart_counts(spark, folder, warehouse)
    marts.publish_views(spark, folder, warehouse)
    unregistered_warehouse = Warehouse(spark, warehouse.root.location, "reopened_")
    counts = dict(
        rows_of(marts.verify_mart_counts(spark, folder, unregistered_warehouse))
    )
    assert counts.keys() == set(mart.OUTPUTS) and counts[mart.ATTRIBUTION_VIEW] == 4


def test_touchpoints_are_sorted_across_files(spark, tmp_path, awkward_shop):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(TILE_SIZE.key, 7)
    marts.build_touchpoints(
        session, awkward_shop, Warehouse(session, str(tmp_path), "ordered_")
    )
    files = sorted(Path(tmp_path).rglob("part-*.parquet"))
    stored = pa.concat_tables(map(pq.read_table, files)).to_pydict()
    keys = list(zip(stored["conversion_id"], stored["touch_order"]))
    assert len(files) > 1 and keys == sorted(keys)


def test_pipeline_is_idempotent_and_its_warehouse_serves_reports(
    spark, warehouse, awkward_shop
):
    first_run = marts.exports_to_roi(spark, awkward_shop, warehouse).toArrow()
    second_run = marts.exports_to_roi(spark, awkward_shop, warehouse)
    assert_same_rows(second_run, first_run, rounded=("cpa", "cac", "roas"))
    overview = dashboards.kpi_overview(spark, warehouse.root.location).first()
    assert overview.conversions == pytest.approx(
        warehouse.mart.read(mart.CONVERSIONS).count()
    )
