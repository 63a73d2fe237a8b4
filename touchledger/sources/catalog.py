"""Register stored tables in the Spark catalog so that SQL users and dashboards can query them.

Each entry is repointed to new files in a single statement, so queries see either old or new data.
"""

from pyspark.sql import SparkSession

from touchledger.sources.files import Folder
from touchledger.sources.stored_table import StoredTable


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
    )


def register_table(
    spark: SparkSession, name: str, table: StoredTable, root: Folder
) -> None:
    """Register ``table`` as an external table if it is one plain Parquet folder, else as a view."""
    paths = table.paths(root)
    needs_view = bool(table.layout.column or table.revisions or len(paths) > 1)
    if spark.catalog.tableExists(name):
        # Drop only catalog metadata. Never drop a managed table, as that would delete its files.
        if spark.catalog.getTable(name).tableType == (
            "EXTERNAL" if needs_view else "VIEW"
        ):
            spark.sql(f"DROP {'TABLE' if needs_view else 'VIEW'} {name}")
    if needs_view:
        define_view(spark, name, table.query(root))
        return
    if not paths:
        root.make(f"{table.folder}/empty")
        paths = [root.path(f"{table.folder}/empty")]
    schema_ddl = table.struct_type().toDDL()
    location_clause = f"LOCATION {_quote_sql_string(paths[0])}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet {location_clause}"
    )
    spark.sql(f"ALTER TABLE {name} SET {location_clause}")


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
