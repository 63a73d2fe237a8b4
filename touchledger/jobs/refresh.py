"""Incrementally refresh the raw tables and the mart, recomputing only the affected data.

A refresh first commits the incoming batches to the raw tables, whose journal records the changed
users and dates. It then recomputes those and commits the mart atomically. If it fails between the
two commits, the previous mart stays intact and the next refresh reads the pending changes from
the journal.
"""

from functools import partial

from pyspark.sql import DataFrame

from touchledger.jobs import corrections, journal, mart
from touchledger.jobs.merging import among, upsert_changed_rows, read_by_keys
from touchledger.operators import roi, sessions
from touchledger.operators.credit import sum_credit_by
from touchledger.operators.histories import Histories
from touchledger.operators.joins import as_lookup, union_by_name
from touchledger.runtime import checkpoint, run_concurrently
from touchledger.schemas import DAILY_CHANNEL_KEY, JOURNEY_FIELDS
from touchledger.sources.dataset import Dataset
from touchledger.sources.warehouse import (
    RAW_EVENTS,
    RAW_SPEND,
    NamespaceSnapshot,
    Warehouse,
)


def refresh(
    warehouse: Warehouse, event_lines: DataFrame, spend_records: DataFrame
) -> None:
    """Merge event lines and spend records into the raw tables, then sync the mart.

    The refresh is idempotent and independent of how the input is ordered or batched.
    """
    with warehouse.raw.change() as raw:
        run_concurrently(
            warehouse.spark,
            lambda: corrections.merge_event_lines(raw, event_lines),
            lambda: corrections.merge_spend_records(raw, spend_records),
        )
    sync_mart(warehouse)


def sync_mart(warehouse: Warehouse) -> None:
    """Update the mart and its views to match a full build from the raw tables.

    A full rebuild runs only if the mart is missing, has a different source, or predates a reload.
    """
    raw = warehouse.raw.open()
    metadata = warehouse.mart.open().notes
    if not journal.has_history_since(raw, metadata.get("revision")):
        dataset = Dataset(warehouse.spark, warehouse.root.location)
        roi_from = metadata.get("roi_from", mart.POSITION)
        mart.MartBuild(warehouse, dataset, roi_from, by_user=True).run(resume=True)
    with warehouse.mart.change() as tables:
        if tables.notes["revision"] < journal.get_revision(raw):
            _apply_incremental_changes(raw, tables, tables.notes["revision"])
            tables.notes["revision"] = journal.get_revision(raw)
        mart.define_views(tables)


def _apply_incremental_changes(
    raw: NamespaceSnapshot, tables: NamespaceSnapshot, since_revision: int
) -> None:
    users, _ = run_concurrently(
        raw.spark,
        lambda: as_lookup(journal.get_changed_keys(raw, journal.USERS, since_revision)),
        lambda: _ensure_user_credit(tables),
    )
    events = checkpoint(among(raw.read(RAW_EVENTS).select(*JOURNEY_FIELDS), users))
    user_sessions, conversions = sessions.sessions_and_conversions(events)
    steps = mart.materialise_journey_steps(user_sessions, conversions)
    old_conversion_ids = among(tables.read(mart.CONVERSIONS), users).select(
        "conversion_id"
    )
    builders = {
        mart.SESSIONS: lambda: user_sessions,
        mart.CONVERSIONS: lambda: conversions,
    }
    builders |= mart.get_journey_table_builders(steps)

    def update_table(table: str) -> None:
        tables.revise(
            table,
            old_conversion_ids if table in mart.CREDIT_TABLES else users,
            builders[table](),
        )

    restated_dates = journal.get_changed_keys(raw, journal.SPEND_DAYS, since_revision)
    run_concurrently(
        raw.spark,
        lambda: _recompute_roi(
            tables, users, steps, raw.read(RAW_SPEND), restated_dates
        ),
        *[partial(update_table, table) for table in builders],
    )


def _ensure_user_credit(tables: NamespaceSnapshot) -> None:
    if mart.USER_CREDIT not in tables:
        steps = mart.materialise_journey_steps(
            tables.read(mart.SESSIONS), tables.read(mart.CONVERSIONS)
        )
        mart.write_user_credit(tables, steps, tables.notes["roi_from"])


def _compute_user_credit(tables: NamespaceSnapshot, steps: Histories) -> DataFrame:
    return roi.user_credit(steps, mart.CREDIT_TABLES[tables.notes["roi_from"]])


def _recompute_roi(
    tables: NamespaceSnapshot,
    users: DataFrame,
    steps: Histories,
    spend: DataFrame,
    restated_dates: DataFrame,
) -> None:
    """Recompute ROI for dates with changed user credit or restated spend."""
    old_credit = among(tables.read(mart.USER_CREDIT), users)
    new_credit = _compute_user_credit(tables, steps)
    changed_rows = upsert_changed_rows(
        tables, mart.USER_CREDIT, ["user_id", "date"], old_credit, new_credit
    )
    dates = as_lookup(
        union_by_name(changed_rows.select("date"), restated_dates).distinct()
    )
    daily_credit = sum_credit_by(
        read_by_keys(tables, mart.USER_CREDIT, dates),
        roi.CREDIT_COLUMNS,
        *DAILY_CHANNEL_KEY,
    )
    tables.revise(
        mart.ROI, dates, roi.join_spend_rows(daily_credit, among(spend, dates))
    )
