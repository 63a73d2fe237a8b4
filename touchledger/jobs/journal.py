"""Change log for the raw tables, used to refresh the mart from any earlier revision.

Each change increments the raw tables' revision and is logged in the same commit as the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from touchledger.runtime import create_empty_df
from touchledger.sources.warehouse import NamespaceSnapshot

# Journal tables and their schemas: users with corrected events and dates with restated spend.
USERS = "_changed_users"
SPEND_DAYS = "_changed_spend_days"
_JOURNAL_SCHEMAS = {USERS: "user_id string", SPEND_DAYS: "date date"}


def get_revision(raw: NamespaceSnapshot) -> int:
    """Return the current revision number of the raw tables."""
    return raw.notes.get("revision", 0)


def record_reload(raw: NamespaceSnapshot) -> None:
    """Record a full reload, after which earlier builds cannot be refreshed incrementally."""
    raw.notes["revision"] = raw.notes["reloaded_in"] = get_revision(raw) + 1
    for journal_table in _JOURNAL_SCHEMAS:
        raw.forget(journal_table)


def record_changes(
    raw: NamespaceSnapshot, journal_table: str, keys_df: DataFrame
) -> None:
    """Append changed keys to the ``USERS`` or ``SPEND_DAYS`` journal under a new revision."""
    raw.notes["revision"] = get_revision(raw) + 1
    raw.append(
        journal_table, keys_df.distinct().withColumn("revision", lit(get_revision(raw)))
    )


def has_history_since(raw: NamespaceSnapshot, since_revision: int | None) -> bool:
    """Return whether the journal covers every change after ``since_revision``."""
    return since_revision is not None and raw.notes.get(
        "reloaded_in", 0
    ) <= since_revision <= get_revision(raw)


def get_changed_keys(
    raw: NamespaceSnapshot, journal_table: str, since_revision: int
) -> DataFrame:
    """Return the distinct ``USERS`` or ``SPEND_DAYS`` keys changed after ``since_revision``."""
    if journal_table not in raw:
        return create_empty_df(
            raw.spark, StructType.fromDDL(_JOURNAL_SCHEMAS[journal_table])
        )
    return (
        raw.read(journal_table)
        .where(col("revision") > since_revision)
        .drop("revision")
        .distinct()
    )
