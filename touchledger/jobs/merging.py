"""Key lookups and upserts for stored tables, writing only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from touchledger.functions.metrics import row_hash
from touchledger.operators.joins import (
    is_broadcastable,
    null_safe_join,
    split_by_bloom_filter,
    union_by_name,
)
from touchledger.runtime import checkpoint
from touchledger.sources.stored_table import PartitionSpec
from touchledger.sources.warehouse import NamespaceSnapshot


def among(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys_df``."""
    return null_safe_join(df, keys_df, keys_df.columns, "semi")


def read_by_keys(
    snapshot: NamespaceSnapshot, table: str, keys_df: DataFrame
) -> DataFrame:
    """Read the rows matching ``keys_df`` without shuffling the full table.

    ``keys_df`` must be cheap to evaluate. If it is small enough to broadcast, full rows are read
    only from partitions that contain a matching key.
    """
    partition_spec = snapshot[table].layout
    has_partition_column = partition_spec.column in keys_df.columns
    if is_broadcastable(keys_df):
        partition_values_df = (
            keys_df
            if has_partition_column
            else among(snapshot.read(table), broadcast(keys_df))
        )
        return among(
            snapshot.read(table, partition_spec.holding(partition_values_df)),
            broadcast(keys_df),
        )
    candidates_df, _ = split_by_bloom_filter(
        snapshot.read(
            table, partition_spec.holding(keys_df) if has_partition_column else None
        ),
        keys_df,
    )
    return among(candidates_df, keys_df.hint("merge"))


def upsert_changed_rows(
    snapshot: NamespaceSnapshot,
    table: str,
    key_columns: Sequence[str],
    existing_df: DataFrame,
    new_df: DataFrame,
) -> DataFrame:
    """Replace the stored rows in ``existing_df`` with ``new_df`` and return the changed keys.

    Changes are detected by row hash. Keys whose rows are unchanged are not rewritten.
    """
    new_df, content_hash = checkpoint(new_df), row_hash(new_df.columns)
    changed_keys_df = checkpoint(
        union_by_name(
            new_df.withColumn("balance", content_hash),
            existing_df.withColumn("balance", -content_hash),
        )
        .groupBy(*key_columns)
        .agg(F.sum("balance").alias("balance"))
        .where(col("balance") != 0)
        .select(*key_columns)
    )
    if not changed_keys_df.isEmpty():
        snapshot.revise(table, changed_keys_df, among(new_df, changed_keys_df))
    return changed_keys_df


def add_to_totals(
    snapshot: NamespaceSnapshot,
    table: str,
    increments_df: DataFrame,
    key_columns: Sequence[str],
    partition_spec: PartitionSpec,
) -> None:
    """Add ``increments_df``, which must have one row per key, to a table of running totals."""
    if table not in snapshot:
        snapshot.write(table, increments_df, partition_spec)
        return
    increments_df = checkpoint(increments_df)
    existing_df = read_by_keys(snapshot, table, increments_df.select(*key_columns))
    metric_fields = [
        field for field in increments_df.schema if field.name not in key_columns
    ]
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in metric_fields
    ]
    totals_df = (
        union_by_name(existing_df, increments_df).groupBy(*key_columns).agg(*sum_exprs)
    )
    snapshot.revise(table, increments_df.select(*key_columns), totals_df)
