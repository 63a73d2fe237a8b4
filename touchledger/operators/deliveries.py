"""Parse and validate raw event lines and spend files into typed rows and rejects with a reason."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    least,
    lit,
    max_by,
    posexplode_outer,
    split,
    struct,
    transform,
    when,
)

from touchledger.functions.text import (
    split_csv_fields,
    field,
    is_unparseable,
    read_date,
    read_money,
    read_number,
    read_timestamp,
    unquoted,
)
from touchledger.schemas import CHANNEL_KEY, EVENT_FIELDS, SPEND_FIELDS

LINEAGE_COLUMNS = ("file_name", "received_at", "line_no")

MISSING_ID = "missing_event_id"
UNREADABLE_REVENUE = "unreadable_revenue"
SUPERSEDED = "superseded"
MISSING_COLUMNS = "missing_columns"
UNREADABLE_COST = "unreadable_cost"
UNREADABLE_DATE = "unreadable_date"

_LINE_END = r"\r?\n"


class ValidationResult(NamedTuple):
    """Typed ``accepted`` rows, and raw ``rejected`` rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def require_columns(
    rows: DataFrame, required_cols: Sequence[str], dataset_name: str
) -> None:
    """Raise ``ValueError`` if ``rows`` is missing a required column (case-sensitive)."""
    missing = [name for name in required_cols if name not in rows.columns]
    if missing:
        raise ValueError(f"{dataset_name} lack the columns {', '.join(missing)}")


def validate_events(
    lines: DataFrame, date_formats: Sequence[str] = ()
) -> ValidationResult:
    """Reject lines with a missing ID or unparseable revenue. Unparseable timestamps become null."""
    require_columns(lines, EVENT_FIELDS, "the event lines")
    typed_cols = {name: field(name) for name in EVENT_FIELDS}
    typed_cols["event_ts"] = read_timestamp(col("event_ts"), date_formats)
    typed_cols["revenue"] = read_money(col("revenue"))
    reason = when(typed_cols["event_id"].isNull(), MISSING_ID).when(
        is_unparseable("revenue", read_number), UNREADABLE_REVENUE
    )
    return _split_by_validity(lines, typed_cols, reason)


def latest_versions(
    accepted: DataFrame, *aggregates: Column, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Deduplicate events, keeping ``fields`` from the highest ``line_no`` plus any ``aggregates``."""
    values = struct(*[name for name in fields if name != "event_id"])
    latest_version = max_by(values, "line_no").alias("version")
    events_df = accepted.groupBy("event_id").agg(latest_version, *aggregates)
    return events_df.select("event_id", "version.*", *events_df.columns[2:])


def line_rank(lines: DataFrame) -> Column:
    """Return the sort key that orders an event's versions across feeds.

    Versions sort by ``line_no``. If numbering restarts in each feed and the lines have a ``series``
    column, they sort by ``series`` first.
    """
    series = col("series") if "series" in lines.columns else lit("")
    return struct(series.alias("series"), "line_no")


def superseded_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the raw lines that were accepted but are superseded by a later version."""
    latest_df = accepted.groupBy("event_id").agg(F.max("line_no").alias("line_no"))
    superseded_df = accepted.select("line_no").join(latest_df, "line_no", "anti")
    return lines.join(superseded_df, "line_no", "semi").select(
        *LINEAGE_COLUMNS, *EVENT_FIELDS, lit(SUPERSEDED).alias("reason")
    )


def with_header_positions(files_df: DataFrame) -> DataFrame:
    """Add ``at``: the first 1-based header position of each spend column, or 0 if it is missing."""
    first_line = split("content", _LINE_END, 2)[0]
    header_df = files_df.withColumn(
        "header", transform(split_csv_fields(first_line), unquoted)
    )
    positions = [
        array_position("header", name).cast("int").alias(name) for name in SPEND_FIELDS
    ]
    return header_df.withColumn("at", struct(*positions)).drop("header")


def spend_records(files_df: DataFrame) -> DataFrame:
    """Parse each file's non-empty data lines into the spend columns using its header.

    ``record_no`` is 1-based, and ``refused`` flags records from files with a missing column. If
    such a file has no records, it yields one placeholder row with a null ``line_no``.
    """
    positions = {name: col("at")[name] for name in SPEND_FIELDS}
    numbered_lines = transform(
        split("content", _LINE_END),
        lambda text, index: struct(
            (index + 1).cast("long").alias("line_no"), text.alias("line")
        ),
    )
    records = F.filter(
        numbered_lines, lambda entry: (entry["line_no"] > 1) & (entry["line"] != "")
    )
    has_missing_columns = least(*positions.values()) == 0
    raw_fields = {
        name: get("fields", position - 1) for name, position in positions.items()
    }
    return (
        with_header_positions(files_df)
        .select("file_name", "received_at", "at", posexplode_outer(records))
        .select(
            "file_name",
            "received_at",
            "at",
            (col("pos") + 1).alias("record_no"),
            "col.*",
        )
        # Parsing a line costs far more than shuffling it, and one file may dominate a delivery.
        .repartition("file_name", "line_no")
        .withColumns(
            {"refused": has_missing_columns, "fields": split_csv_fields(col("line"))}
        )
        .where(col("line_no").isNotNull() | col("refused"))
        .withColumns(raw_fields)
        .withColumns({name: unquoted(col(name)) for name in raw_fields})
        .select(*LINEAGE_COLUMNS, *raw_fields, "record_no", "refused")
    )


def validate_spend(
    records_df: DataFrame, needs_date: bool = False, date_formats: Sequence[str] = ()
) -> ValidationResult:
    """Reject records from files with missing columns and records with an unparseable cost.

    An unparseable date becomes null. If ``needs_date`` is set, the record is rejected instead.
    """
    require_columns(records_df, SPEND_FIELDS, "the spend records")
    typed_cols = {
        "date": read_date(col("date"), date_formats),
        **{name: field(name) for name in CHANNEL_KEY},
        "cost": read_money(col("cost")),
    }
    has_missing_columns = (
        col("refused") if "refused" in records_df.columns else lit(False)
    )
    reason = when(has_missing_columns, MISSING_COLUMNS).when(
        is_unparseable("cost", read_number), UNREADABLE_COST
    )
    if needs_date:
        reason = reason.when(typed_cols["date"].isNull(), UNREADABLE_DATE)
    return _split_by_validity(records_df, typed_cols, reason)


def _split_by_validity(
    rows: DataFrame, typed_cols: dict[str, Column], reason: Column
) -> ValidationResult:
    validated_df = rows.withColumn("reason", reason)
    is_valid = col("reason").isNull()
    return ValidationResult(
        validated_df.where(is_valid).withColumns(typed_cols).drop("reason"),
        validated_df.where(~is_valid).select(*LINEAGE_COLUMNS, *typed_cols, "reason"),
    )
