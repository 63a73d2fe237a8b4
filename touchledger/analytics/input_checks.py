"""Pre-load data quality checks for incoming files and raw exports."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    when,
)

from touchledger.functions import channels
from touchledger.functions.metrics import count_sum, is_conversion
from touchledger.functions.text import (
    field,
    is_missing_marker,
    is_unparseable,
    read_currency,
    read_number,
    read_timestamp,
)
from touchledger.operators import canonical
from touchledger.operators.deliveries import with_header_positions
from touchledger.operators.joins import as_lookup, union_by_name
from touchledger.runtime import checkpoint, create_small_df
from touchledger.schemas import EVENT_FIELDS, SPEND_FIELDS

log = logging.getLogger(__name__)


def find_missing_spend_columns(spend_files: DataFrame) -> DataFrame:
    """Return one row per spend file and missing header column, logging a warning per column."""
    missing_names = array(*[when(col("at")[name] == 0, name) for name in SPEND_FIELDS])
    missing_column = explode(missing_names).alias("missing_column")
    missing = checkpoint(
        with_header_positions(spend_files).select("file_name", missing_column).dropna()
    )
    summary = missing.groupBy("missing_column").agg(F.count("*"), F.min("file_name"))
    for column, count, example_file in sorted(summary.collect()):
        log.warning(
            "the column %s is missing in %d spend files, such as %s",
            column,
            count,
            example_file,
        )
    return missing


def event_file_verdicts(lines: DataFrame) -> DataFrame:
    """Count validation errors per event file and flag whether an atomic load would succeed."""
    counts = {
        "lines": F.count("*"),
        "bad_times": count_if(is_unparseable("event_ts", read_timestamp)),
        "bad_revenue": count_if(is_unparseable("revenue", read_number)),
    }
    per_id = lines.groupBy("file_name", field("event_id").alias("id")).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    has_id = col("id").isNotNull()
    line_count = col("lines")
    per_file = per_id.groupBy("file_name").agg(
        F.sum(line_count).alias("lines"),
        count_sum(when(~has_id, line_count)).alias("missing_ids"),
        count_sum(when(has_id, line_count - 1)).alias("repeated_ids"),
        F.sum("bad_times").alias("bad_times"),
        F.sum("bad_revenue").alias("bad_revenue"),
    )
    blocking_errors = greatest("missing_ids", "repeated_ids", "bad_revenue")
    return per_file.withColumn("loadable", blocking_errors == 0)


def find_event_key_violations(lines: DataFrame) -> DataFrame:
    """Return duplicate event IDs and a row for missing IDs. One version means exact duplicates."""
    versions = lines.groupBy(*[field(name).alias(name) for name in EVENT_FIELDS]).agg(
        F.count("*").alias("lines"),
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
    )
    is_missing = col("event_id").isNull()
    per_id = versions.groupBy("event_id").agg(
        when(is_missing, "missing").otherwise("repeated").alias("violation"),
        F.sum("lines").alias("lines"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_line_no"),
        F.max("last").alias("last_line_no"),
    )
    return per_id.where(is_missing | (col("lines") > 1))


def summarise_late_arrivals(lines: DataFrame) -> DataFrame:
    """Count lines with a valid timestamp by arrival date and delay in calendar days."""
    received_on = col("received_at").cast("date")
    days_late = datediff(received_on, read_timestamp(col("event_ts")).cast("date"))
    delays = lines.groupBy(
        received_on.alias("received_on"), days_late.alias("days_late")
    ).agg(F.count("*").alias("lines"), count_if(is_conversion()).alias("conversions"))
    window = Window.partitionBy("received_on")
    cumulative_share = F.sum("lines").over(window.orderBy("days_late")) / F.sum(
        "lines"
    ).over(window)
    return delays.dropna(subset=["days_late"]).withColumn(
        "share_no_later", cumulative_share
    )


def summarise_dropped_rows(
    campaign_export: DataFrame, spend_export: DataFrame
) -> DataFrame:
    """Count the rows of each export that ingestion keeps or drops, by drop reason."""
    contact_counts = canonical.count_dropped_contacts(campaign_export)
    return union_by_name(contact_counts, canonical.count_dropped_spend(spend_export))


def profile_nulls(**exports: DataFrame) -> DataFrame:
    """Count nulls, missing-value markers and populated values per export and string column."""
    unpivoted = union_by_name(
        *[_unpivot_export(name, export) for name, export in exports.items()]
    )
    keys = ("export_name", "column_name")
    value = col("value")
    line_count = col("lines")
    return (
        unpivoted.groupBy(*keys, value)
        .agg(F.sum(line_count).alias("lines"))
        .groupBy(*keys)
        .agg(
            F.sum(line_count).alias("lines"),
            count_sum(when(value.isNull(), line_count)).alias("null_values"),
            count_sum(when(is_missing_marker(value), line_count)).alias(
                "marker_values"
            ),
            count_sum(when(~is_missing_marker(value), line_count)).alias(
                "filled_values"
            ),
            F.count(field("value")).alias("distinct_values"),
        )
    )


def build_campaign_name_map(
    campaign_export: DataFrame, spend_export: DataFrame
) -> DataFrame:
    """Map raw campaign names to normalised names, with the number of variants of each."""
    raw_name = field("campaign_type").alias("raw_name")
    variants = _count_lines_per_export(
        campaign_export.select(raw_name), spend_export.select(raw_name)
    )
    normalised = channels.utm_campaign(col("raw_name"))
    name_map = checkpoint(variants.withColumn("utm_campaign", normalised))
    variant_counts = name_map.groupBy("utm_campaign").agg(
        F.count("*").alias("spellings")
    )
    return name_map.join(as_lookup(variant_counts), "utm_campaign").select(
        "raw_name", "utm_campaign", "campaign_lines", "spend_lines", "spellings"
    )


def build_channel_name_map(
    campaign_export: DataFrame, spend_export: DataFrame
) -> DataFrame:
    """Map each channel name to its source and medium, and flag whether it is a known alias."""
    campaign_type = field("campaign_type").alias("campaign_type")
    line_counts = _count_lines_per_export(
        campaign_export.select(
            canonical.contact_channel().alias("channel"), campaign_type
        ),
        spend_export.select(canonical.spend_channel().alias("channel"), campaign_type),
    )
    channel = col("channel")
    medium = channels.utm_medium(channel, col("campaign_type"))
    return line_counts.groupBy(channel, medium.alias("utm_medium")).agg(
        channels.utm_source(channel).alias("utm_source"),
        channels.is_known_channel(channel).alias("known"),
        F.sum("campaign_lines").alias("campaign_lines"),
        F.sum("spend_lines").alias("spend_lines"),
    )


def find_currency_repairs(spend_export: DataFrame) -> DataFrame:
    """Find unparseable costs, which ingestion defaults to 0, and try parsing them as currency."""
    raw_cost = col("acquisition_cost")
    return spend_export.where(is_unparseable("acquisition_cost", read_number)).select(
        "line_no", raw_cost.alias("raw_cost"), read_currency(raw_cost).alias("cost")
    )


def _unpivot_export(export_name: str, export: DataFrame) -> DataFrame:
    """Unpivot to one row per value, plus a zero-count row per column to cover empty exports."""
    columns = [column for column in export.columns if column != "line_no"]
    unpivoted = export.unpivot([], columns, "column_name", "value").withColumn(
        "lines", lit(1)
    )
    placeholders = create_small_df(
        export.sparkSession, "column_name string", column_name=columns
    )
    combined = union_by_name(unpivoted, placeholders.withColumn("lines", lit(0)))
    return combined.withColumn("export_name", lit(export_name))


def _count_lines_per_export(contacts: DataFrame, spend: DataFrame) -> DataFrame:
    """Count occurrences of each distinct row in each of two DataFrames with the same columns."""
    is_contact = col("contact").isNotNull()
    return (
        union_by_name(contacts.withColumn("contact", lit(True)), spend)
        .groupBy(*spend.columns)
        .agg(
            count_if(is_contact).alias("campaign_lines"),
            count_if(~is_contact).alias("spend_lines"),
        )
    )
