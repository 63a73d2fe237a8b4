"""Helpers for building input rows and turning them into DataFrames and dataset directories."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchledger.schemas import CHANNEL_KEY, EVENT_LINES, SPEND_FILES, WEB_EVENTS
from touchledger.sources.csv_files import CAMPAIGN_HEADERS, SPEND_HEADERS
from touchledger.sources.dataset import STORED_SPEND

SPEND_HEADER = "date,utm_source,utm_medium,utm_campaign,cost\n"


def _export_schema(headers):
    return pa.schema(
        [("line_no", pa.int64()), *[(name, pa.string()) for name in headers.values()]]
    )


SCHEMAS = {
    "web_events": to_arrow_schema(WEB_EVENTS),
    "ad_spend": to_arrow_schema(STORED_SPEND),
    "event_feed": to_arrow_schema(EVENT_LINES),
    "spend_files": to_arrow_schema(SPEND_FILES),
    "campaign_export": _export_schema(CAMPAIGN_HEADERS),
    "spend_export": _export_schema(SPEND_HEADERS),
}


def parse_channel(text):
    """Parse ``source/medium/campaign`` into UTM fields, treating a dash as null."""
    return {
        name: None if part == "-" else part
        for name, part in zip(CHANNEL_KEY, text.split("/"))
    }


def make_event(
    event_id,
    user_id,
    event_ts,
    event_type="page_view",
    via="google/cpc/brand",
    revenue=None,
):
    return {
        "event_id": event_id,
        "user_id": user_id,
        "event_ts": (
            datetime.fromisoformat(event_ts) if isinstance(event_ts, str) else event_ts
        ),
        "event_type": event_type,
        **parse_channel(via),
        "revenue": None if revenue is None else Decimal(revenue),
    }


def make_spend(spend_date, via, cost):
    return {
        "spend_date": spend_date and date.fromisoformat(spend_date),
        **parse_channel(via),
        "cost": None if cost is None else Decimal(cost),
    }


def make_feed_line(line_no, event, received_ts="2021-05-02", **text):
    """Build an event feed row from an event; ``text`` overrides individual fields."""
    return {
        **{
            name: None if value is None else str(value) for name, value in event.items()
        },
        "line_no": line_no,
        "file_name": f"events_{received_ts}.csv",
        "received_at": datetime.fromisoformat(received_ts),
        **text,
    }


def make_spend_file(file_name, content, received_ts="2021-05-02"):
    return {
        "file_name": file_name,
        "received_at": datetime.fromisoformat(received_ts),
        "content": content,
    }


def create_df(spark, table, rows):
    """Create a DataFrame from rows, using the schema of one of the six input tables."""
    schema = ", ".join(
        f"{field.name} {_to_spark_type(field.type)}" for field in SCHEMAS[table]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), schema
    )


def _to_spark_type(arrow_type):
    type_mapping = {
        "int64": "long",
        "timestamp[us]": "timestamp_ntz",
        "date32[day]": "date",
    }
    return type_mapping.get(
        str(arrow_type), str(arrow_type).replace("decimal128", "decimal")
    )


def append_file(dataset_dir, table, rows):
    """Append rows to a dataset table as a new Parquet file and return its path."""
    table_dir = Path(dataset_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), table_dir / "_draft"
    )
    return (table_dir / "_draft").rename(table_dir / file_name)


def write_dataset(dataset_dir, **tables):
    """Write all input tables to a dataset directory, leaving unspecified tables empty."""
    for table in SCHEMAS:
        append_file(dataset_dir, table, tables.get(table, []))
    return str(dataset_dir)
