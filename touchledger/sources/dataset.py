"""Read the six input tables from a dataset directory.

Each table is stored as ``<name>.parquet`` (a file or directory). The four text tables may use
``<name>.csv`` instead, also a file or directory. A warehouse can be used as a dataset too: its raw
tables provide ``web_events`` and ``ad_spend``, and the canonical files written by the ingest jobs
provide the event feed and spend records.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from touchledger.operators import deliveries
from touchledger.runtime import STREAM_BATCH_BYTES
from touchledger.schemas import (
    AD_SPEND,
    EVENT_FIELDS,
    EVENT_LINES,
    SPEND_FILES,
    WEB_EVENTS,
)
from touchledger.sources import csv_files
from touchledger.sources.files import Folder, fingerprint_files
from touchledger.sources.warehouse import (
    CANONICAL_EVENTS,
    CANONICAL_SPEND,
    RAW_EVENTS,
    RAW_SPEND,
    NamespaceSnapshot,
    Warehouse,
)

STORED_SPEND = StructType([StructField("spend_date", DateType()), *AD_SPEND.fields[1:]])

_MAX_FILE_AGE = "36500d"
_RAW_TABLES = {"web_events": RAW_EVENTS, "ad_spend": RAW_SPEND}
_STREAM_SCHEMAS = {
    "web_events": WEB_EVENTS,
    "event_feed": EVENT_LINES,
    "spend_files": SPEND_FILES,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for one shop's marketing tables.

    ``multiline`` allows quoted CSV values to span lines, but makes the files non-splittable.
    """

    spark: SparkSession
    folder: str
    multiline: bool = False

    def web_events(self) -> DataFrame:
        """Read the typed events table, keyed by ``event_id``."""
        return self._typed_table("web_events", WEB_EVENTS)

    def ad_spend(self) -> DataFrame:
        """Read the typed spend table (no primary key), renaming ``spend_date`` to ``date``."""
        return self._typed_table("ad_spend", STORED_SPEND).withColumnRenamed(
            "spend_date", "date"
        )

    def version(self) -> str:
        """Return a fingerprint that changes whenever the files of either typed table change."""
        paths = [path for table in _RAW_TABLES for path in self._typed_paths(table)]
        return fingerprint_files(self.spark, paths)

    def event_feed(self) -> DataFrame:
        """Read the lines of the delivered event files as strings."""

        def read_csv(spark: SparkSession, path: str) -> DataFrame:
            # Lines are numbered on read, so the later file name takes precedence across feeds.
            lines = csv_files.read_csv_records(
                spark, path, EVENT_FIELDS, self.multiline
            )
            return lines.withColumn("series", lines["file_name"])

        if self._has_only_ingested("event_feed", CANONICAL_EVENTS):
            return self._ingested(CANONICAL_EVENTS, WEB_EVENTS)
        return self._text_table("event_feed", read_csv)

    def spend_records(self) -> DataFrame:
        """Read the records of the delivered spend files as strings."""
        if self._has_only_ingested("spend_files", CANONICAL_SPEND):
            return self._ingested(CANONICAL_SPEND, AD_SPEND)
        return deliveries.spend_records(self.spend_files())

    def spend_files(self) -> DataFrame:
        """Read the delivered spend files, one row per file with its full content."""
        return self._text_table("spend_files", csv_files.read_whole_files)

    def campaign_export(self) -> DataFrame:
        """Read the raw export of customer contacts as strings."""
        return self._export("campaign_export", csv_files.CAMPAIGN_HEADERS)

    def spend_export(self) -> DataFrame:
        """Read the raw export of campaign bookings as strings."""
        return self._export("spend_export", csv_files.SPEND_HEADERS)

    def stream(self, table: str) -> DataFrame:
        """Read ``web_events``, ``event_feed`` or ``spend_files`` as a Parquet file stream."""
        if not self._has(f"{table}.parquet"):
            raise FileNotFoundError(f"{self.folder} holds no {table}.parquet")
        reader = self.spark.readStream.schema(_STREAM_SCHEMAS[table])
        reader = reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES.of(self.spark))
        # By default Spark ignores a file that is over a week older than the newest it has seen.
        reader = reader.option("maxFileAge", _MAX_FILE_AGE)
        # A file stream treats a plain path as a directory; a glob also matches a single file.
        return reader.parquet(self._parquet(f"{{{table}}}"))

    def _parquet(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def _has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(name)

    def _has_only_ingested(self, table: str, canonical_dir: str) -> bool:
        has_source_files = self._has(f"{table}.parquet") or self._has(f"{table}.csv")
        return not has_source_files and self._has(canonical_dir)

    def _ingested(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/{name}"
        return csv_files.read_csv_records(
            self.spark, path, schema.names, multiline=True
        )

    def _typed_table(self, table: str, schema: StructType) -> DataFrame:
        if self._has(f"{table}.parquet"):
            return self.spark.read.schema(schema).parquet(self._parquet(table))
        return self._raw_tables(table).read(_RAW_TABLES[table])

    def _typed_paths(self, table: str) -> list[str]:
        if self._has(f"{table}.parquet"):
            return [self._parquet(table)]
        return self._raw_tables(table).folders(_RAW_TABLES[table])

    def _raw_tables(self, table: str) -> NamespaceSnapshot:
        raw = Warehouse(self.spark, self.folder).raw.open()
        if _RAW_TABLES[table] not in raw:
            raise FileNotFoundError(
                f"{self.folder} holds neither {table}.parquet nor a raw table"
            )
        return raw

    def _export(self, table: str, headers: Mapping[str, str]) -> DataFrame:
        read_csv = partial(
            csv_files.read_export, headers=headers, multiline=self.multiline
        )
        return self._text_table(table, read_csv)

    def _text_table(
        self, table: str, read_csv: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        if self._has(f"{table}.parquet"):
            return self.spark.read.parquet(self._parquet(table))
        if self._has(f"{table}.csv"):
            return read_csv(self.spark, f"{self.folder.rstrip('/')}/{table}.csv")
        raise FileNotFoundError(
            f"{self.folder} holds neither {table}.parquet nor {table}.csv"
        )
