"""Incrementally update tables derived from events.

Sessions and credit are independent across users, so a feed of late and corrected events only
requires recomputing the affected users. Each table has a companion table with a projection of
its source events, and both are updated in the same commit. Feeds can therefore be applied in
succession, whether or not they have been merged into the raw table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from touchledger.jobs.corrections import merge_events
from touchledger.jobs.merging import among, upsert_changed_rows
from touchledger.operators import deliveries, journeys, roi, sessions
from touchledger.operators.credit import sum_credit_by
from touchledger.operators.joins import as_lookup, union_by_name
from touchledger.runtime import checkpoint, run_concurrently
from touchledger.schemas import DAILY_CHANNEL_KEY, JOURNEY_FIELDS
from touchledger.sources.stored_table import PartitionSpec
from touchledger.sources.warehouse import Warehouse

DERIVED_NAMESPACE = "derived"
DAILY_ROI = "daily_roi"


@dataclass(frozen=True)
class UserTable:
    """A derived table in which each user's rows depend only on that user's events."""

    name: str
    keys: tuple[str, ...]
    layout: PartitionSpec
    derive: Callable[[DataFrame], DataFrame]

    def apply_feed(
        self, warehouse: Warehouse, events_df: DataFrame, lines_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Apply the events in ``lines_df`` and return the table before and after the update.

        ``events_df`` is only used to bootstrap the table if it does not exist.
        """
        namespace = warehouse.namespace(DERIVED_NAMESPACE)
        events_table = f"_events_of_{self.name}"
        if self.name not in namespace.open():
            with namespace.change() as snapshot:
                run_concurrently(
                    warehouse.spark,
                    lambda: snapshot.write(
                        events_table, events_df.select(*JOURNEY_FIELDS)
                    ),
                    lambda: snapshot.write(
                        self.name, self.derive(events_df), self.layout
                    ),
                )
        with namespace.change() as snapshot:
            before_df = snapshot.read(self.name)
            changes = merge_events(
                snapshot, events_table, deliveries.validate_events(lines_df).accepted
            )
            if not changes.is_empty:
                users_df = as_lookup(changes.users())
                recomputed_df = self.derive(
                    checkpoint(among(snapshot.read(events_table), users_df))
                )
                upsert_changed_rows(
                    snapshot,
                    self.name,
                    self.keys,
                    among(before_df, users_df),
                    recomputed_df,
                )
        return before_df, snapshot.read(self.name)


SESSIONS = UserTable(
    "sessions",
    ("user_id", "session_id"),
    PartitionSpec("session_start"),
    lambda events_df: sessions.sessions(sessions.sessionize(events_df).rows()),
)
CREDIT = UserTable(
    "user_credit",
    ("user_id", "date"),
    PartitionSpec("date"),
    lambda events_df: roi.user_credit(journeys.from_events(events_df)),
)


def compare_credit_versions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare credit totals per daily channel key between two versions of the ``CREDIT`` table."""
    metrics = ("conversions", "revenue")
    versions = {"before": before_df, "after": after_df}
    renamed_dfs = [
        df.withColumnsRenamed({metric: f"{metric}_{version}" for metric in metrics})
        for version, df in versions.items()
    ]
    columns = [f"{metric}_{version}" for metric in metrics for version in versions]
    return sum_credit_by(union_by_name(*renamed_dfs), columns, *DAILY_CHANNEL_KEY)


def backfill_roi(
    warehouse: Warehouse,
    events_df: DataFrame,
    spend_df: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Backfill an inclusive date range in the daily ROI table and return its stored rows."""
    if last_day < first_day:
        raise ValueError(f"the range {first_day} to {last_day} is empty")
    date_spine = explode(sequence(lit(first_day), lit(last_day))).alias("date")
    credit_df = roi.cell_credit_from_events(
        events_df, first_day=first_day, last_day=last_day
    )
    roi_df = roi.with_cost(
        credit_df, spend_df.where(roi.in_date_range(first_day, last_day))
    )
    with warehouse.namespace(DERIVED_NAMESPACE).change() as snapshot:
        snapshot.create(DAILY_ROI, roi_df.schema, PartitionSpec("date", "day"))
        snapshot.revise(
            DAILY_ROI,
            warehouse.spark.range(1, numPartitions=1).select(date_spine),
            roi_df,
        )
    return snapshot.read(DAILY_ROI).where(roi.in_date_range(first_day, last_day))
