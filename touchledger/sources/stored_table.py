"""Merge-on-read Parquet tables, partitioned by ``batch`` and ``period``.

Storage is append-only. An upsert writes the updated rows as a new batch, along with delete keys
for the rows they replace, so its cost is proportional to the size of the change. Reads anti join
against the delete keys until ``jobs.compaction`` rewrites the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, trunc
from pyspark.sql.types import DateType, StructType

from touchledger.functions.times import is_in_dates, timestamp_literal
from touchledger.operators.joins import is_broadcastable, split_by_bloom_filter
from touchledger.runtime import run_concurrently, create_empty_df
from touchledger.sources.files import Folder

BATCH, PERIOD = "batch", "period"

_ROWS, _REPLACED = "rows", "replaced"


@dataclass(frozen=True)
class PartitionSpec:
    """Optional time partitioning by the ``day``, ``week`` or ``month`` of a column."""

    column: str | None = None
    unit: str = "week"

    def __post_init__(self) -> None:
        if self.unit not in ("day", "week", "month"):
            raise ValueError(f"a period is a day, a week or a month, not a {self.unit}")

    def period_of(self, time: Column) -> Column:
        """Truncate a date or timestamp to the start date of its period."""
        return (
            time.cast("date")
            if self.unit == "day"
            else trunc(time.cast("date"), self.unit)
        )

    def between(self, start_date: date, end_date: date = date.max) -> Column:
        """Return a partition filter for the periods that overlap an inclusive date range."""
        if self.column is None:
            return lit(True)
        start, end = (
            self.period_of(timestamp_literal(day)) for day in (start_date, end_date)
        )
        return F.col(PERIOD).between(start, end)

    def holding(self, df: DataFrame) -> Column:
        """Return a partition filter for the periods present in ``df``."""
        if self.column is None:
            return lit(True)
        return is_in_dates(F.col(PERIOD), df.select(self.period_of(F.col(self.column))))


UNPARTITIONED = PartitionSpec()


@dataclass(frozen=True)
class StoredTable:
    """Table metadata, including its location under the warehouse root and its completed batches.

    Columns whose names begin with an underscore are hidden: stored, but returned only on request.
    """

    folder: str
    schema: dict
    layout: PartitionSpec
    batches: list[int] = field(default_factory=list)
    # IDs of the batches that replace earlier rows, and the key columns used to match those rows.
    revisions: list[int] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)

    def struct_type(self, hidden: bool = False) -> StructType:
        """Deserialize the JSON schema, optionally including hidden columns."""
        columns = StructType.fromJson(self.schema)
        return StructType(
            [column for column in columns if hidden or column.name[0] != "_"]
        )

    def paths(self, root: Folder) -> list[str]:
        """Return the directories of all completed batches."""
        return self._paths(root, _ROWS, self.batches) + self._paths(
            root, _REPLACED, self.revisions
        )

    def versions(self, spark: SparkSession, root: Folder) -> DataFrame:
        """Read all row versions, including replaced ones, with their partition columns."""
        schema = self.struct_type(hidden=True).add(PERIOD, "date")
        return self._scan(spark, root, _ROWS, self.batches, schema)

    def read(
        self, spark: SparkSession, root: Folder, predicate: Column, hidden: bool
    ) -> DataFrame:
        """Read the current rows from the partitions that match ``predicate``."""
        df = self.versions(spark, root).where(predicate)
        if self.revisions:
            key_schema = StructType([self.struct_type()[key] for key in self.keys])
            df = self._without(
                df, self._scan(spark, root, _REPLACED, self.revisions, key_schema)
            )
        return df.selectExpr(*self._columns(hidden))

    def query(self, root: Folder, hidden: bool = False) -> str:
        """Return the SQL equivalent of ``read``, for use in a catalog view."""

        def scan(subdir: str, batch_ids: list[int]) -> str:
            path = root.path(f"{self.folder}/{subdir}").replace("`", "``")
            return f"(SELECT * FROM parquet.`{path}` WHERE {BATCH} IN ({str(batch_ids)[1:-1]}))"

        if not self.batches:
            types = {
                column.name: column.dataType for column in self.struct_type(hidden)
            }
            nulls = [
                f"CAST(NULL AS {dtype.simpleString()}) {col}"
                for col, dtype in types.items()
            ]
            return f"SELECT {', '.join(nulls)} WHERE false"
        sql = f"SELECT {', '.join(self._columns(hidden))} FROM {scan(_ROWS, self.batches)} stored"
        if not self.revisions:
            return sql
        return f"{sql} ANTI JOIN {scan(_REPLACED, self.revisions)} later ON {self._is_replaced()}"

    def with_batch(
        self,
        root: Folder,
        df: DataFrame,
        delete_keys: DataFrame | None = None,
        gather: bool = True,
    ) -> StoredTable:
        """Write ``df`` as a new batch that replaces all earlier rows matching ``delete_keys``.

        ``gather`` rebalances by period before writing. The shuffle is unnecessary if the rows are
        already roughly ordered by time.
        """
        expected = self.struct_type(True).simpleString()
        actual = df.schema.simpleString()
        if actual != expected:
            raise ValueError(f"{self.folder} holds {expected}, not {actual}")
        if delete_keys is not None and self.keys not in ([], delete_keys.columns):
            raise ValueError(
                f"{self.folder} is revised by {self.keys}, not {delete_keys.columns}"
            )
        # A failed job may have left an uncommitted batch, so skip IDs that already exist on disk.
        used_ids = [
            int(name.split("=")[1])
            for name in root.matching(f"{self.folder}/*/{BATCH}=*")
        ]
        batch_id = max(used_ids, default=-1) + 1
        if delete_keys is None:
            return self._with_rows(root, df, batch_id, gather)
        updated, _ = run_concurrently(
            df.sparkSession,
            lambda: self._with_rows(root, df, batch_id, gather),
            lambda: delete_keys.write.parquet(
                *self._paths(root, _REPLACED, [batch_id])
            ),
        )
        return replace(
            updated, revisions=[*self.revisions, batch_id], keys=delete_keys.columns
        )

    def _with_rows(
        self, root: Folder, df: DataFrame, batch_id: int, gather: bool
    ) -> StoredTable:
        batch_dir = f"{self.folder}/{_ROWS}/{BATCH}={batch_id}"
        partition_col = None
        if self.layout.column:
            df = df.withColumn(PERIOD, self.layout.period_of(F.col(self.layout.column)))
            df = df.hint("rebalance", PERIOD) if gather else df
            partition_col = PERIOD
        df.write.save(root.path(batch_dir), format="parquet", partitionBy=partition_col)
        if partition_col and not root.matching(f"{batch_dir}/{PERIOD}=*"):
            return self
        return replace(self, batches=[*self.batches, batch_id])

    def _without(self, df: DataFrame, delete_keys: DataFrame) -> DataFrame:
        """Filter out rows replaced by a later batch, with minimal shuffling of unaffected rows."""
        deletes = delete_keys.alias("later")
        condition = expr(self._is_replaced())
        if is_broadcastable(delete_keys):
            return df.alias("stored").join(broadcast(deletes), condition, "anti")
        candidates, unmatched = split_by_bloom_filter(
            df, delete_keys.select(*self.keys)
        )
        return unmatched.union(
            candidates.alias("stored").join(deletes.hint("merge"), condition, "anti")
        )

    def _paths(self, root: Folder, subdir: str, batch_ids: list[int]) -> list[str]:
        return [
            root.path(f"{self.folder}/{subdir}/{BATCH}={batch_id}")
            for batch_id in batch_ids
        ]

    def _scan(
        self,
        spark: SparkSession,
        root: Folder,
        subdir: str,
        batch_ids: list[int],
        schema: StructType,
    ) -> DataFrame:
        schema = schema.add(BATCH, "integer")
        if not batch_ids:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option(
            "basePath", root.path(f"{self.folder}/{subdir}")
        )
        return reader.parquet(*self._paths(root, subdir, batch_ids))

    def _columns(self, hidden: bool) -> list[str]:
        """Return the select expressions for the table's columns.

        A date column partitioned by day is read from ``period`` to enable partition pruning.
        """
        day_col = self.layout.column if self.layout.unit == "day" else None
        return [
            (
                f"{PERIOD} AS {day_col}"
                if (c.name, c.dataType) == (day_col, DateType())
                else c.name
            )
            for c in self.struct_type(hidden)
        ]

    def _is_replaced(self) -> str:
        key_conditions = [f"stored.{key} <=> later.{key}" for key in self.keys]
        return " AND ".join([*key_conditions, f"stored.{BATCH} < later.{BATCH}"])
