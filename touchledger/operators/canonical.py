"""Transform the raw campaign and spend exports into canonical web events and ad spend."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    md5,
    when,
)

from touchledger.functions import channels
from touchledger.functions.metrics import PAGE_VIEW, PURCHASE, SIGNUP
from touchledger.functions.text import (
    field,
    read_date,
    read_flag,
    read_money,
    read_number,
)
from touchledger.functions.times import interval_literal, timestamp_literal
from touchledger.operators.numbering import with_row_index
from touchledger.runtime import repartition_small_scan
from touchledger.schemas import EVENT_FIELDS, MONEY, SPEND_FIELDS

# The campaign export has no timestamps, so contacts are assigned synthetic ones.
TIMELINE_START = datetime(2021, 1, 1)
TIMELINE_STEP = timedelta(minutes=7)

# Input columns used to ingest each export.
CAMPAIGN_INPUTS = (
    "customer_id",
    "campaign_channel",
    "campaign_type",
    "email_opens",
    "email_clicks",
    "advertising_platform",
    "conversion_flag",
)
SPEND_INPUTS = ("campaign_type", "channel_used", "acquisition_cost", "spend_date")


def contact_channel() -> Column:
    """Return a campaign export row's normalised channel name, falling back to the ad platform."""
    return channels.normalise_channel_name(
        field("campaign_channel"), field("advertising_platform")
    )


def spend_channel() -> Column:
    """Return a spend export row's normalised channel name."""
    return channels.normalise_channel_name(field("channel_used"))


def contact_event_type() -> Column:
    """Classify a contact: purchase if converted, signup on email open or click, else page view."""
    email_engagement = greatest(
        read_number(col("email_opens")), read_number(col("email_clicks"))
    )
    has_converted = read_flag(col("conversion_flag"))
    return (
        when(has_converted, PURCHASE)
        .when(email_engagement > 0, SIGNUP)
        .otherwise(PAGE_VIEW)
    )


def canonical_events(
    export: DataFrame, start: datetime = TIMELINE_START, step: timedelta = TIMELINE_STEP
) -> DataFrame:
    """Build one event per contact with a customer ID, ``step`` apart in customer and line order."""
    contacts = export.where(field("customer_id").isNotNull()).select(
        "line_no", *CAMPAIGN_INPUTS
    )
    null_string = lit(None).cast("string")
    event_key = concat_ws(
        "|", "user_id", col("event_ts").cast("string"), "utm_campaign"
    )
    return (
        with_row_index(contacts, ["customer_id", "line_no"], "position")
        .transform(_with_utm_values, contact_channel())
        .withColumns(
            {
                "user_id": col("customer_id"),
                "event_ts": timestamp_literal(start)
                + interval_literal(step) * col("position"),
                "event_type": contact_event_type(),
                "referrer": null_string,
                "page_url": null_string,
                "revenue": null_string.cast(MONEY),
            }
        )
        .withColumn("event_id", md5(event_key))
        .select(*EVENT_FIELDS)
    )


def canonical_spend(
    export: DataFrame, date_formats: Sequence[str] = (), kept: Sequence[str] = ()
) -> DataFrame:
    """Build one spend row per record with a parseable date. Unparseable costs default to 0.

    ``date_formats`` are accepted in addition to the default format. ``kept`` lists additional
    columns to pass through.
    """
    cost = coalesce(read_money(col("acquisition_cost")), lit(0).cast(MONEY))
    return (
        repartition_small_scan(export, "line_no")
        .withColumns({"date": read_date(col("spend_date"), date_formats), "cost": cost})
        .where(col("date").isNotNull())
        .transform(_with_utm_values, spend_channel())
        .select(*SPEND_FIELDS, *kept)
    )


def count_dropped_contacts(export: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows ``canonical_events`` retains and drops, by reason."""
    customer_id = field("customer_id")
    return _drop_counts(export, "campaign_export", text=customer_id, value=customer_id)


def count_dropped_spend(
    export: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return a one-row summary of the rows ``canonical_spend`` retains and drops, by reason."""
    parsed_date = read_date(col("spend_date"), date_formats)
    return _drop_counts(
        export, "spend_export", text=field("spend_date"), value=parsed_date
    )


def _with_utm_values(lines: DataFrame, channel_name: Column) -> DataFrame:
    channel = col("channel")
    campaign_type = col("campaign_type")
    cleaned_df = lines.withColumns(
        {"channel": channel_name, "campaign_type": field("campaign_type")}
    )
    return cleaned_df.withColumns(
        {
            "utm_source": channels.utm_source(channel),
            "utm_medium": channels.utm_medium(channel, campaign_type),
            "utm_campaign": channels.utm_campaign(campaign_type),
        }
    )


def _drop_counts(
    export: DataFrame, export_name: str, text: Column, value: Column
) -> DataFrame:
    total_count = count("*")
    non_null_count = count(text)
    valid_count = count(value)
    return export.agg(
        lit(export_name).alias("export_name"),
        total_count.alias("rows_before"),
        (total_count - non_null_count).alias("dropped_missing"),
        (non_null_count - valid_count).alias("dropped_unreadable"),
        valid_count.alias("rows_after"),
    )
