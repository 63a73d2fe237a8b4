"""Build the data mart: seven tables derived from raw events and spend, and two reporting views.

Tables are built in a staging namespace, where each is committed as soon as it is complete. Once
the build finishes, all seven are promoted to the mart atomically.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, create_map, lit

from touchledger import __version__
from touchledger.jobs import journal
from touchledger.operators import journeys, roi, sessions, touchpoints
from touchledger.operators.attribution import credit_table
from touchledger.operators.credit import sum_credit_by
from touchledger.operators.histories import Histories
from touchledger.operators.joins import union_by_name
from touchledger.operators.models import (
    FIRST_TOUCH,
    LAST_TOUCH,
    POSITION_BASED,
    AttributionModel,
)
from touchledger.runtime import checkpoint, run_concurrently
from touchledger.schemas import DAILY_CHANNEL_KEY, CHANNEL_KEY
from touchledger.sources.dataset import Dataset
from touchledger.sources.files import Folder
from touchledger.sources.stored_table import PartitionSpec
from touchledger.sources.warehouse import NamespaceSnapshot, Warehouse

SESSIONS = "sessions"
CONVERSIONS = "conversions"
TOUCHPOINTS = "touchpoints"
ROI = "channel_roi"
FIRST = "attribution_first_touch"
LAST = "attribution_last_touch"
POSITION = "attribution_position"
CREDIT_TABLES = {FIRST: FIRST_TOUCH, LAST: LAST_TOUCH, POSITION: POSITION_BASED}
TABLES = (SESSIONS, CONVERSIONS, TOUCHPOINTS, *CREDIT_TABLES, ROI)
ATTRIBUTION_VIEW = "v_attribution"
ROI_VIEW = "v_roi"
OUTPUTS = (*TABLES, ATTRIBUTION_VIEW, ROI_VIEW)

STAGING_NAMESPACE = "staging"
# Per-user contributions to the ROI table, only needed for incremental refreshes.
USER_CREDIT = "_user_credit"

_DATE_COLUMN = "_date"

# Builders are called only for pending tables, since planning a DataFrame can trigger Spark jobs.
TableBuilder = Callable[[], DataFrame]

log = logging.getLogger(__name__)


class MartBuild:
    """A single mart build. ``roi_from`` names the credit table used to compute ROI.

    With ``by_user``, intermediate per-user credit is persisted for incremental refreshes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        data: Dataset,
        roi_from: str = POSITION,
        by_user: bool = False,
    ):
        if roi_from not in CREDIT_TABLES:
            raise ValueError(f"roi_from must be one of {', '.join(CREDIT_TABLES)}")
        self._warehouse = warehouse
        self._roi_from = roi_from
        self._by_user = by_user
        is_warehouse_source = (
            Folder(data.spark, data.folder).location == warehouse.root.location
        )
        self._revision = (
            journal.get_revision(warehouse.raw.open()) if is_warehouse_source else None
        )
        self._inputs = [data.version(), roi_from, __version__]
        self._events = data.web_events()
        self._spend = data.ad_spend()
        self._staged = warehouse.namespace(STAGING_NAMESPACE).open()

    def run(self, resume: bool = False, through: str = ROI) -> None:
        """Build the tables in order up to ``through`` and promote them to the mart once all exist.

        With ``resume``, tables completed by earlier runs are reused if the inputs are unchanged.
        """
        if through not in TABLES:
            raise ValueError(f"{through} is none of {', '.join(TABLES)}")
        self._begin(resume)
        requested = TABLES[: TABLES.index(through) + 1]
        # Tables in a stage depend only on earlier stages, so they are written concurrently.
        stages = {
            (SESSIONS, CONVERSIONS): self._from_events,
            (TOUCHPOINTS, *CREDIT_TABLES, ROI): self._from_sessions_and_conversions,
        }
        for tables, get_builders in stages.items():
            if pending := [
                table
                for table in tables
                if table in requested and table not in self._staged
            ]:
                builders = get_builders()
                write_tasks = [
                    partial(self._store, table, builders[table]) for table in pending
                ]
                run_concurrently(self._warehouse.spark, *write_tasks)
        if all(table in self._staged for table in TABLES):
            with self._warehouse.mart.change() as mart:
                mart.forget(USER_CREDIT)
                for table in (*TABLES, USER_CREDIT):
                    if table in self._staged:
                        mart.adopt(table, self._staged)
                mart.notes = {"revision": self._revision, "roi_from": self._roi_from}

    def _begin(self, resume: bool) -> None:
        if not resume or self._staged.notes.get("inputs") != self._inputs:
            for table in self._staged:
                self._staged.forget(table)
            self._staged.notes = {"inputs": self._inputs, "run": 0}
        self._staged.notes["run"] += 1

    def _store(self, table: str, builder: TableBuilder) -> None:
        self._staged.notes[table] = self._staged.notes["run"]
        self._staged.write(table, builder())
        self._staged.commit()
        log.info("built %s", table)

    def _from_events(self) -> dict[str, TableBuilder]:
        sessions_df, conversions_df = sessions.sessions_and_conversions(self._events)
        return {SESSIONS: lambda: sessions_df, CONVERSIONS: lambda: conversions_df}

    def _from_sessions_and_conversions(self) -> dict[str, TableBuilder]:
        sessions_df = self._staged.read(SESSIONS)
        conversions_df = self._staged.read(CONVERSIONS)
        steps, _ = run_concurrently(
            self._warehouse.spark,
            lambda: materialise_journey_steps(sessions_df, conversions_df),
            lambda: require_unique_conversions(conversions_df),
        )
        roi_builders = {
            ROI: lambda: roi.join_spend_rows(self._cells(steps), self._spend)
        }
        return get_journey_table_builders(steps) | roi_builders

    def _cells(self, steps: Histories) -> DataFrame:
        if not self._by_user:
            return roi.cell_credit_from_journeys(steps, CREDIT_TABLES[self._roi_from])
        write_user_credit(self._staged, steps, self._roi_from)
        return sum_credit_by(
            self._staged.read(USER_CREDIT), roi.CREDIT_COLUMNS, *DAILY_CHANNEL_KEY
        )


def write_user_credit(
    snapshot: NamespaceSnapshot, steps: Histories, roi_from: str
) -> None:
    """Write per-user contributions to the ROI table using the attribution model of ``roi_from``."""
    credit_df = roi.user_credit(steps, CREDIT_TABLES[roi_from])
    snapshot.write(USER_CREDIT, credit_df, PartitionSpec("date", "month"))


def materialise_journey_steps(
    sessions_df: DataFrame, conversions_df: DataFrame
) -> Histories:
    """Build journeys from sessions and conversions and checkpoint them for downstream tables.

    Sessions with no subsequent conversion are dropped, since no downstream table uses them.
    """
    session_order = sessions.session_number(col("session_id"))
    steps = journeys.from_tables(sessions_df, conversions_df, session_order)
    return journeys.through_last_conversion(steps).map(checkpoint)


def get_journey_table_builders(steps: Histories) -> dict[str, TableBuilder]:
    """Return builders for the touchpoint and credit tables.

    Session-conversion pairs are only expanded for the tables that output them.
    """
    return {
        TOUCHPOINTS: lambda: touchpoints.touchpoints(
            touchpoints.build_touch_tiles(steps)
        ),
        **{
            table: partial(dated_credit, steps, model)
            for table, model in CREDIT_TABLES.items()
        },
    }


def dated_credit(steps: Histories, model: AttributionModel) -> DataFrame:
    """Build a credit table with the conversion date denormalised to avoid a join in the view."""
    conversion_date = col("conversion_ts").cast("date")
    return (
        credit_table(steps, model)
        .withColumn(_DATE_COLUMN, conversion_date)
        .drop("conversion_ts")
    )


def require_unique_conversions(conversions_df: DataFrame) -> None:
    """Raise if any ``conversion_id`` is null or duplicated, which would overcount credit."""
    counts_df = conversions_df.groupBy("conversion_id").count()
    invalid_row = counts_df.where(
        col("conversion_id").isNull() | (col("count") > 1)
    ).first()
    if invalid_row is not None:
        raise ValueError(
            f"conversion_id {invalid_row.conversion_id!r} is missing or not unique"
        )


def build_report(warehouse: Warehouse) -> DataFrame:
    """Return the run number and row count for each table of a completed build."""
    staging = warehouse.namespace(STAGING_NAMESPACE).open()
    run_by_table = create_map(
        *[lit(value) for name in TABLES for value in (name, staging.notes[name])]
    )
    counts_df = count_rows({table: staging.read(table) for table in TABLES})
    return counts_df.select(
        "table_name", run_by_table[col("table_name")].alias("built_in_run"), "row_count"
    )


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the reporting views, which stay up to date across mart rebuilds."""
    with warehouse.mart.change() as mart:
        define_views(mart)


def define_views(mart: NamespaceSnapshot) -> None:
    """Create or replace the reporting views within an open transaction."""
    mart.require(*TABLES)
    credit_columns = ", ".join(
        [*CHANNEL_KEY, "weight", "credit_conversions", "credit_revenue"]
    )
    columns = f"conversion_id, model, {_DATE_COLUMN} AS date, {credit_columns}"
    model_queries = [f"SELECT {columns} FROM {{{table}}}" for table in CREDIT_TABLES]
    mart.define_view(ATTRIBUTION_VIEW, " UNION ALL ".join(model_queries))
    mart.define_view(ROI_VIEW, f"SELECT {', '.join(roi.ROI_COLUMNS)} FROM {{{ROI}}}")


def read_published(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a mart table or view through the Spark catalog, as a SQL user would."""
    return warehouse.spark.table(f"{warehouse.mart.database}.{name}")


def count_output_rows(warehouse: Warehouse) -> DataFrame:
    """Return row counts for the seven tables and two views, raising if any is missing."""
    mart = warehouse.mart.open()
    mart.require(*OUTPUTS)
    mart.register()
    return count_rows({name: read_published(warehouse, name) for name in OUTPUTS})


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each DataFrame."""
    row_count = count("*").alias("row_count")
    count_dfs = [
        df.agg(lit(name).alias("table_name"), row_count) for name, df in tables.items()
    ]
    return union_by_name(*count_dfs)
