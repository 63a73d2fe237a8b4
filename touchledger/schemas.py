"""Schemas of the data that the library reads and writes."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Marketing spend is keyed by channel; a "cell" is one (date, channel) combination.
CHANNEL_KEY = ("utm_source", "utm_medium", "utm_campaign")
DAILY_CHANNEL_KEY = ("date", *CHANNEL_KEY)


def string_fields(*names: str) -> list[StructField]:
    """Return a nullable string field for each name."""
    return [StructField(name, StringType()) for name in names]


WEB_EVENTS = StructType(
    [
        *string_fields("event_id", "user_id"),
        StructField("event_ts", TimestampNTZType()),
        *string_fields("event_type", *CHANNEL_KEY, "referrer", "page_url"),
        StructField("revenue", MONEY),
    ]
)
EVENT_FIELDS = tuple(WEB_EVENTS.fieldNames())
# Event fields required for sessionization and attribution.
JOURNEY_FIELDS = (
    "event_id",
    "user_id",
    "event_ts",
    "event_type",
    *CHANNEL_KEY,
    "revenue",
)

AD_SPEND = StructType(
    [
        StructField("date", DateType()),
        *string_fields(*CHANNEL_KEY),
        StructField("cost", MONEY),
    ]
)
SPEND_FIELDS = tuple(AD_SPEND.fieldNames())

# Raw event file records with unparsed string values. A higher line_no is a later version.
EVENT_LINES = StructType(
    [
        StructField("line_no", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
        *string_fields(*EVENT_FIELDS),
    ]
)

# Raw spend files: one row per file, with its full CSV content.
SPEND_FILES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)
