"""Build the data mart, in full or one table at a time, and publish its views."""

from pyspark.sql import DataFrame, SparkSession

from touchledger.jobs import mart
from touchledger.jobs.project import run_project
from touchledger.operators import journeys, sessions, touchpoints
from touchledger.operators.models import (
    FIRST_TOUCH,
    LAST_TOUCH,
    AttributionModel,
    position_based,
)
from touchledger.sources.dataset import Dataset
from touchledger.sources.warehouse import Warehouse


def build_mart(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    roi_from: str = mart.POSITION,
    resume: bool = False,
) -> DataFrame:
    """Build and write all seven mart tables, and return the channel ROI table.

    The tables are sessions, conversions, touchpoints, three attribution tables, and ROI, which is
    derived from the attribution table named by ``roi_from``. All seven are replaced atomically.
    With ``resume``, tables that an interrupted build completed from the same input are reused.

    The ROI table's grain is day, channel and spend row, so attribution credit is duplicated on days
    with multiple spend rows. For totals, use the dashboard plans, which avoid double counting.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    mart.MartBuild(warehouse, Dataset(spark, folder), roi_from).run(resume)
    return warehouse.mart.read(mart.ROI)


def publish_views(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the two BI views and return the attribution view.

    v_attribution unions the three attribution tables, with the conversion date; v_roi exposes the
    ROI table. Both stay current across mart rebuilds. An incomplete mart is built first.
    """
    return mart.read_published(
        _ensure_published_mart(spark, folder, warehouse), mart.ATTRIBUTION_VIEW
    )


def verify_mart_counts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the rows of the seven mart tables and both views as a post-build check.

    Fails if any of them is missing. If no warehouse is given, builds and counts a scratch mart.
    """
    return mart.count_output_rows(
        warehouse or _ensure_published_mart(spark, folder, None)
    )


def exports_to_roi(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Run the pipeline end to end from the two raw exports and return the published ROI view.

    Ingests both exports, loads the raw tables from the resulting CSV files, builds the mart,
    publishes its views and logs the size of every table.
    """
    dataset = Dataset(spark, folder, multiline)
    warehouse = warehouse or Warehouse.scratch(spark)
    run_project(warehouse, dataset.campaign_export(), dataset.spend_export())
    return mart.read_published(warehouse, mart.ROI_VIEW)


def resume_mart_build(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    stop_after: str = mart.TOUCHPOINTS,
) -> DataFrame:
    """Simulate a restart: stop a build after the given table and resume it in a second run.

    The second run uses only the state persisted by the first. Returns each table's row count and
    the run that wrote it. To recover from a real interruption, use ``build_mart`` with ``resume``.
    """
    dataset = Dataset(spark, folder)
    warehouse = warehouse or Warehouse.scratch(spark)
    mart.MartBuild(warehouse, dataset).run(resume=True, through=stop_after)
    mart.MartBuild(warehouse, dataset).run(resume=True)
    return mart.build_report(warehouse)


def build_sessions(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each user's sessions, split on over 30 minutes of inactivity or a campaign change.

    Returns one row per session, with its start and end time and the channel of its first event.
    """
    sessionized = sessions.sessionize(Dataset(spark, folder).web_events())
    return _store(mart.SESSIONS, sessions.sessions(sessionized.rows()), warehouse)


def build_conversions(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every signup and purchase with the session in which it occurred.

    Conversions with a null user or timestamp are retained, but have no session or attribution.
    """
    sessionized = sessions.sessionize(Dataset(spark, folder).web_events())
    return _store(mart.CONVERSIONS, sessions.conversions(sessionized.rows()), warehouse)


def build_touchpoints(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the ordered touchpoints of each conversion.

    Touchpoints are all of the user's sessions that started at or before the conversion, including
    the converting session.
    """
    tiles = touchpoints.build_touch_tiles(
        journeys.from_events(Dataset(spark, folder).web_events())
    )
    return _store(mart.TOUCHPOINTS, touchpoints.touchpoints(tiles), warehouse)


def attribution_first_touch(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write first-touch attribution, giving each conversion's earliest touchpoint full credit."""
    return _store(
        mart.FIRST,
        _compute_dated_credit(Dataset(spark, folder), FIRST_TOUCH),
        warehouse,
    )


def attribution_last_touch(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write last-touch attribution, giving each conversion's latest touchpoint full credit."""
    return _store(
        mart.LAST, _compute_dated_credit(Dataset(spark, folder), LAST_TOUCH), warehouse
    )


def attribution_position(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    first: float = 0.4,
    middle: float = 0.2,
    last: float = 0.4,
) -> DataFrame:
    """Write position-based attribution, by default weighted 40% first, 20% middle and 40% last.

    Returns one row per conversion and touchpoint. If there are only two touchpoints they split the
    full credit, and a single touchpoint receives all of it.
    """
    model = position_based(first, middle, last)
    return _store(
        mart.POSITION, _compute_dated_credit(Dataset(spark, folder), model), warehouse
    )


def _ensure_published_mart(
    spark: SparkSession, folder: str, warehouse: Warehouse | None
) -> Warehouse:
    """Build the mart if it is incomplete, publish both views and return the warehouse."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not set(mart.TABLES) <= set(warehouse.mart.open()):
        mart.MartBuild(warehouse, Dataset(spark, folder)).run(resume=True)
    mart.publish_views(warehouse)
    return warehouse


def _compute_dated_credit(data: Dataset, model: AttributionModel) -> DataFrame:
    return mart.dated_credit(journeys.from_events(data.web_events()), model)


def _store(table: str, rows: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    with (
        warehouse or Warehouse.scratch(rows.sparkSession)
    ).mart.change() as transaction:
        transaction.write(table, rows)
        # The tables may now derive from different events, so prevent an incremental refresh.
        transaction.notes["revision"] = None
    return transaction.read(table)
