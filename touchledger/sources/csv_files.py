"""Read and write the warehouse's CSV files. All input values are read as raw strings."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from touchledger.operators.numbering import with_file_row_index
from touchledger.runtime import create_small_df, generate_unique_name
from touchledger.schemas import string_fields
from touchledger.sources.files import Folder

# Comma-delimited with a header row; quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TYPED_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Mappings from the headers of the two raw exports to internal column names.
CAMPAIGN_HEADERS = {
    "CustomerID": "customer_id",
    "Age": "age",
    "Gender": "gender",
    "Income": "income",
    "CampaignChannel": "campaign_channel",
    "CampaignType": "campaign_type",
    "AdSpend": "ad_spend_amount",
    "ClickThroughRate": "click_through_rate",
    "ConversionRate": "conversion_rate",
    "WebsiteVisits": "website_visits",
    "PagesPerVisit": "pages_per_visit",
    "TimeOnSite": "time_on_site",
    "SocialShares": "social_shares",
    "EmailOpens": "email_opens",
    "EmailClicks": "email_clicks",
    "PreviousPurchases": "previous_purchases",
    "LoyaltyPoints": "loyalty_points",
    "AdvertisingPlatform": "advertising_platform",
    "AdvertisingTool": "advertising_tool",
    "Conversion": "conversion_flag",
}
SPEND_HEADERS = {
    "Campaign_ID": "campaign_id",
    "Company": "company",
    "Campaign_Type": "campaign_type",
    "Target_Audience": "target_audience",
    "Duration": "duration",
    "Channel_Used": "channel_used",
    "Conversion_Rate": "conversion_rate",
    "Acquisition_Cost": "acquisition_cost",
    "ROI": "roi",
    "Location": "target_location",
    "Language": "target_language",
    "Clicks": "click_count",
    "Impressions": "impressions",
    "Engagement_Score": "engagement_score",
    "Customer_Segment": "customer_segment",
    "Date": "spend_date",
}


def read_export(
    spark: SparkSession, path: str, headers: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read a raw export with ``line_no``, keeping and renaming the columns found in ``headers``."""
    raw_df = read_csv_records(spark, path, list(headers), multiline).drop(
        "file_name", "received_at"
    )
    return raw_df.withColumnsRenamed(dict(headers))


def read_csv_records(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read the ``columns`` present in CSV files, adding file metadata and a global ``line_no``.

    The read fails if headers differ between files. ``multiline`` allows line breaks in quoted
    values, but prevents Spark from splitting large files.
    """
    options = {**CSV_OPTIONS, "multiLine": multiline, "enforceSchema": False}
    with _translate_missing_input_error(path):
        header = spark.read.options(**options).csv(path).columns
    raw_df = (
        spark.read.schema(StructType(string_fields(*header)))
        .options(**options)
        .csv(path)
    )
    selected_df = raw_df.select([name for name in columns if name in header])
    indexed_df = with_file_row_index(_with_file_metadata(selected_df), "line_no")
    return indexed_df.withColumn("line_no", col("line_no") + 1)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read small files with differing headers as one row each, matching ``schemas.SPEND_FILES``."""
    with _translate_missing_input_error(path):
        files_df = spark.read.text(path, wholetext=True)
    # Spark lists empty files but reads no rows from them, so join on the listing to include them.
    file_names = list({uri.rpartition("/")[2] for uri in files_df.inputFiles()})
    return (
        create_small_df(spark, "file_name string", file_name=file_names)
        .join(_with_file_metadata(files_df), "file_name", "full")
        .select("file_name", "received_at", coalesce("value", lit("")).alias("content"))
    )


def publish_csv(root: Folder, name: str, df: DataFrame) -> DataFrame:
    """Replace the folder ``name`` with ``df`` as CSV and return the data read back from it.

    Files are fully written to a staging folder before it is renamed into place. Previous files are
    moved to ``archive``.
    """
    staging_dir = f"archive/{generate_unique_name(name)}"
    df.write.options(**_TYPED_OPTIONS).csv(root.path(staging_dir))
    if root.exists(name):
        root.rename(name, f"archive/{generate_unique_name(name)}")
    root.rename(staging_dir, name)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_TYPED_OPTIONS)
        .csv(root.path(name))
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    received_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return df.withColumns(
        {"file_name": col("_metadata.file_name"), "received_at": received_at}
    )


@contextmanager
def _translate_missing_input_error(path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"no input files at {path}") from error
        raise
