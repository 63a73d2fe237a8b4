"""Table storage built on plain Spark writes and atomic manifest commits.

Overwriting a directory in place leaves a partial table if the job fails. Instead, every write goes
to a new directory, and a job commits by replacing the manifest that lists its namespace's table
directories. Until then, readers see the previous snapshot. Each namespace supports only one writer
at a time.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from touchledger.runtime import get_checkpoint_dir, generate_unique_name
from touchledger.sources import catalog
from touchledger.sources.files import Folder
from touchledger.sources.stored_table import UNPARTITIONED, PartitionSpec, StoredTable

RAW_EVENTS = "raw_web_events"
RAW_SPEND = "ad_spend"
# Fixed CSV staging directories, written by the ingest jobs and read by the load jobs.
CANONICAL_EVENTS = "canonical_events"
CANONICAL_SPEND = "canonical_spend"

_MANIFEST_FILE = "_tables.json"


class NamespaceSnapshot:
    """A point-in-time snapshot of a namespace, plus any changes made through this object."""

    def __init__(self, namespace: Namespace):
        self.spark = namespace.spark
        self._namespace = namespace
        self._root = namespace.root
        self._pointer = f"{namespace.name}/{_MANIFEST_FILE}"
        self._committing = threading.Lock()
        manifest = json.loads(self._root.read_text(self._pointer) or "{}")
        self.notes: dict = manifest.get("notes", {})
        self._views: dict[str, str] = manifest.get("views", {})
        self._tables = {
            name: StoredTable(**table | {"layout": PartitionSpec(**table["layout"])})
            for name, table in manifest.get("tables", {}).items()
        }
        self._committed = self._tables | self._views

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def __getitem__(self, table: str) -> StoredTable:
        if table not in self:
            raise LookupError(
                f"there is no table {table} in {self._namespace.location}"
            )
        return self._tables[table]

    def require(self, *names: str) -> None:
        """Raise ``LookupError`` if any of the named tables or views is missing."""
        if missing := [
            name for name in names if name not in self and name not in self._views
        ]:
            raise LookupError(f"{self._namespace.location} lacks {', '.join(missing)}")

    def folders(self, table: str) -> list[str]:
        """Return the directories that contain the table's files."""
        return self[table].paths(self._root)

    def read(
        self, table: str, predicate: Column | None = None, hidden: bool = False
    ) -> DataFrame:
        """Read a table with an optional partition filter. Later writes don't affect the result."""
        predicate = lit(True) if predicate is None else predicate
        return self[table].read(self.spark, self._root, predicate, hidden)

    def create(
        self, table: str, schema: StructType, spec: PartitionSpec = UNPARTITIONED
    ) -> None:
        """Create an empty table if it does not already exist."""
        self._tables.setdefault(table, self._empty(table, schema.jsonValue(), spec))

    def write(
        self,
        table: str,
        df: DataFrame,
        spec: PartitionSpec = UNPARTITIONED,
        gather: bool = True,
    ) -> None:
        """Overwrite a table. The partition ``spec`` applies only if the table is new.

        ``gather`` rebalances by period before writing. The shuffle is unnecessary if the rows are
        already clustered by period.
        """
        schema = df.schema.jsonValue()
        if table in self:
            schema = self[table].schema
            spec = self[table].layout
        empty_table = self._empty(table, schema, spec)
        self._tables[table] = empty_table.with_batch(self._root, df, gather=gather)

    def append(
        self, table: str, df: DataFrame, spec: PartitionSpec = UNPARTITIONED
    ) -> None:
        """Append rows without rebalancing, creating the table if needed."""
        self.create(table, df.schema, spec)
        self._tables[table] = self[table].with_batch(self._root, df, gather=False)

    def revise(self, table: str, delete_keys: DataFrame, updates: DataFrame) -> None:
        """Replace the rows matching ``delete_keys`` with ``updates``, using null-safe equality."""
        self._tables[table] = self[table].with_batch(self._root, updates, delete_keys)

    def adopt(self, table: str, source: NamespaceSnapshot) -> None:
        """Add a table from another namespace by reference, without copying its files."""
        self._tables[table] = source[table]

    def forget(self, table: str) -> None:
        """Remove a table from the manifest without deleting its files."""
        self._tables.pop(table, None)

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view.

        A ``{table}`` placeholder in ``query`` expands to that table, including its hidden columns.
        """
        self._views[name] = query

    def commit(self) -> None:
        """Commit all changes atomically, then update the catalog."""
        with self._committing:
            tables = {name: asdict(table) for name, table in dict(self._tables).items()}
            manifest = {
                "notes": dict(self.notes),
                "tables": tables,
                "views": self._views,
            }
            self._root.replace_text(self._pointer, json.dumps(manifest))
            current = self._tables | self._views
            self.register(
                [name for name in current if current[name] == self._committed.get(name)]
            )
            self._committed = current

    def register(self, unchanged: Collection[str] = ()) -> None:
        """Register the tables and views in the catalog, if the namespace has a database."""
        if not (database := self._namespace.database):
            return
        catalog.create_database(self.spark, database, self._namespace.location)
        synced = {
            name
            for name in unchanged
            if self.spark.catalog.tableExists(f"{database}.{name}")
        }
        to_register = [
            name for name in self if name not in synced and not name.startswith("_")
        ]
        for name in to_register:
            catalog.register_table(
                self.spark, f"{database}.{name}", self[name], self._root
            )
        subqueries = {
            name: f"({self[name].query(self._root, hidden=True)})" for name in self
        }
        for view, query in self._views.items():
            if to_register or view not in synced:
                catalog.define_view(
                    self.spark, f"{database}.{view}", query.format(**subqueries)
                )

    def _empty(self, table: str, schema: dict, spec: PartitionSpec) -> StoredTable:
        return StoredTable(
            f"{self._namespace.name}/{table}/{generate_unique_name('run')}",
            schema,
            spec,
        )


@dataclass(frozen=True)
class Namespace:
    """A group of tables that are committed together.

    If ``database`` is set, the tables can be queried by name in SQL, except for internal tables,
    whose names begin with an underscore.
    """

    spark: SparkSession
    root: Folder
    name: str
    database: str | None

    @property
    def location(self) -> str:
        """The path of the namespace's directory."""
        return self.root.path(self.name)

    def open(self) -> NamespaceSnapshot:
        """Load the latest committed snapshot."""
        return NamespaceSnapshot(self)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.open().read(table)

    @contextmanager
    def change(self) -> Iterator[NamespaceSnapshot]:
        """Open a transaction that commits atomically if the block exits without an error."""
        tables = self.open()
        yield tables
        tables.commit()

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, commit, and read it back."""
        with self.change() as tables:
            tables.write(table, df)
        return tables.read(table)


class Warehouse:
    """All namespaces under one root directory. ``raw`` and ``mart`` are also catalog databases."""

    def __init__(self, spark: SparkSession, location: str, database_prefix: str = ""):
        self.spark, self._prefix = spark, database_prefix
        self.root = Folder(spark, location)
        self.raw, self.mart, self.findings = map(
            self.namespace, ("raw", "mart", "findings")
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with its own databases in the shared checkpoint directory."""
        name = generate_unique_name("scratch")
        return cls(spark, f"{get_checkpoint_dir(spark)}/touchledger/{name}", f"{name}_")

    def register(self) -> None:
        """Register the raw and mart tables and views in a catalog that doesn't have them yet."""
        for namespace in (self.raw, self.mart):
            namespace.open().register()

    def namespace(self, name: str) -> Namespace:
        """Return the named namespace, which need not exist yet."""
        database = f"{self._prefix}{name}" if name in ("raw", "mart") else None
        return Namespace(self.spark, self.root, name, database)

    def namespaces(self) -> list[Namespace]:
        """List the existing namespaces."""
        names = self.root.matching("*")
        return [
            self.namespace(name)
            for name in names
            if self.root.exists(f"{name}/{_MANIFEST_FILE}")
        ]
