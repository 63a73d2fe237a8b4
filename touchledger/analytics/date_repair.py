"""Fallback parsing for dates and timestamps in non-standard formats."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim

from touchledger.functions.text import (
    is_unparseable,
    read_date,
    parse_timestamp_with_formats,
    read_timestamp,
)
from touchledger.operators.deliveries import spend_records
from touchledger.operators.joins import union_by_name

# ISO, Japanese, US and German date formats, each with an optional time component.
COMMON_FORMATS = tuple(
    date_format + time_format
    for date_format in ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy")
    for time_format in ("", " HH:mm", " HH:mm:ss", "THH:mm", "THH:mm:ss")
)


def repair_dates(
    spend_export: DataFrame,
    event_feed: DataFrame,
    spend_files: DataFrame,
    formats: Sequence[str] = COMMON_FORMATS,
) -> DataFrame:
    """Find unparseable dates and timestamps in the three inputs and reparse them with ``formats``.

    Surrounding spaces are trimmed. Each value is parsed independently, never inferred from others.
    """
    accepted_records = spend_records(spend_files).where(~col("refused"))
    unparseable = union_by_name(
        _find_unparseable_values(spend_export, "spend_export", "spend_date", read_date),
        _find_unparseable_values(event_feed, "event_feed", "event_ts", read_timestamp),
        _find_unparseable_values(
            accepted_records.withColumn("line_no", col("record_no")),
            "spend_files",
            "date",
            read_date,
        ),
    )
    repaired_ts = parse_timestamp_with_formats(trim("raw_text"), formats).alias(
        "repaired_ts"
    )
    return unparseable.select(
        "table_name", "file_name", "line_no", "raw_text", repaired_ts
    )


def _find_unparseable_values(
    df: DataFrame, table_name: str, column_name: str, parse: Callable[[Column], Column]
) -> DataFrame:
    unparseable = df.where(is_unparseable(column_name, parse))
    return unparseable.withColumns(
        {"table_name": lit(table_name), "raw_text": col(column_name)}
    )
