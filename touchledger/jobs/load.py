"""Fully refresh the typed raw tables from canonical files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from touchledger.jobs import journal
from touchledger.operators import deliveries
from touchledger.operators.joins import union_by_name
from touchledger.runtime import checkpoint, run_concurrently
from touchledger.schemas import AD_SPEND, SPEND_FIELDS, WEB_EVENTS
from touchledger.sources.stored_table import UNPARTITIONED, PartitionSpec
from touchledger.sources.warehouse import (
    RAW_EVENTS,
    RAW_SPEND,
    NamespaceSnapshot,
    Warehouse,
)

QUARANTINE_TABLES = {RAW_EVENTS: "rejected_events", RAW_SPEND: "rejected_spend"}


def get_lineage_table_name(table: str) -> str:
    """Return the name of the table tracking which line or file last corrected each row."""
    return f"_{table.lstrip('_')}_origins"


def create_raw_tables(warehouse: Warehouse, period: str | None = None) -> None:
    """Create the raw and mart databases and both raw tables if they do not exist.

    Set ``period`` (day, week or month) to partition the tables, enabling partition pruning for
    corrections and date-range reads.
    """
    with warehouse.raw.change() as raw:
        raw.create(
            RAW_EVENTS,
            WEB_EVENTS,
            PartitionSpec("event_ts", period) if period else UNPARTITIONED,
        )
        raw.create(
            RAW_SPEND,
            AD_SPEND,
            PartitionSpec("date", period) if period else UNPARTITIONED,
        )
    warehouse.mart.open().register()


def copy_if_absent(
    warehouse: Warehouse,
    table: str,
    read_source: Callable[[], DataFrame],
    partition_spec: PartitionSpec,
) -> None:
    """Seed a raw table from already typed rows if the table does not exist."""
    if table not in warehouse.raw.open():
        with warehouse.raw.change() as raw:
            raw.append(table, read_source(), partition_spec)
            journal.record_reload(raw)


def load_events(
    warehouse: Warehouse, lines_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the event table with the latest valid line per event and return it.

    All other lines are quarantined, so the loaded and rejected counts sum to the input count.
    """
    accepted_df, rejected_df = deliveries.validate_events(lines_df, date_formats)
    rejected_df = union_by_name(
        rejected_df, deliveries.superseded_lines(lines_df, accepted_df)
    )
    with warehouse.raw.change() as raw:
        raw.create(RAW_EVENTS, WEB_EVENTS)
        _overwrite_raw_table(
            raw, RAW_EVENTS, deliveries.latest_versions(accepted_df), rejected_df
        )
    return raw.read(RAW_EVENTS)


def load_spend(
    warehouse: Warehouse, records_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the spend table with valid records, quarantine the rest, and return the table."""
    return _load_stored_spend(warehouse, checkpoint(records_df), date_formats)


def load_raw_tables(
    warehouse: Warehouse,
    event_lines_df: DataFrame,
    spend_records_df: DataFrame,
    period: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Create any missing databases and raw tables, then load events followed by spend.

    Returns the read, loaded and rejected row counts for each raw table.
    """
    create_raw_tables(warehouse, period)
    events_df, spend_records_df = run_concurrently(
        warehouse.spark,
        lambda: load_events(warehouse, event_lines_df, date_formats),
        lambda: checkpoint(spend_records_df),
    )
    spend_df = _load_stored_spend(warehouse, spend_records_df, date_formats)
    return union_by_name(
        _compute_load_counts(RAW_EVENTS, event_lines_df, events_df),
        _compute_load_counts(RAW_SPEND, spend_records_df, spend_df),
    )


def _load_stored_spend(
    warehouse: Warehouse, records_df: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    accepted_df, rejected_df = deliveries.validate_spend(
        records_df, date_formats=date_formats
    )
    with warehouse.raw.change() as raw:
        raw.create(RAW_SPEND, AD_SPEND)
        _overwrite_raw_table(
            raw, RAW_SPEND, accepted_df.select(*SPEND_FIELDS), rejected_df
        )
    return raw.read(RAW_SPEND)


def _overwrite_raw_table(
    raw: NamespaceSnapshot, table: str, accepted_df: DataFrame, rejected_df: DataFrame
) -> None:
    run_concurrently(
        raw.spark,
        lambda: raw.write(table, accepted_df),
        lambda: raw.write(QUARANTINE_TABLES[table], rejected_df),
    )
    raw.forget(get_lineage_table_name(table))
    journal.record_reload(raw)


def _compute_load_counts(
    table: str, input_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    rows_read = count("line_no")
    rows_loaded = count("stored")
    return union_by_name(
        input_df.select("line_no"), loaded_df.select(lit(True).alias("stored"))
    ).agg(
        lit(table).alias("table_name"),
        rows_read.alias("rows_read"),
        rows_loaded.alias("rows_loaded"),
        (rows_read - rows_loaded).alias("rows_rejected"),
    )
