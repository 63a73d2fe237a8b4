"""Compact the batches appended to tables by corrections and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchledger.runtime import create_small_df
from touchledger.sources.stored_table import BATCH, PERIOD
from touchledger.sources.warehouse import NamespaceSnapshot, Warehouse


def compact(warehouse: Warehouse) -> DataFrame:
    """Rewrite every table with revisions or multiple batches, preserving its logical contents.

    Returns the physical row counts before and after compaction, excluding internal tables.
    """
    table_names = []
    counts_before = []
    counts_after = []
    for namespace in warehouse.namespaces():
        with namespace.change() as snapshot:
            for name in snapshot:
                original_table = snapshot[name]
                if len(original_table.batches) < 2 and not original_table.revisions:
                    continue
                snapshot.write(name, _partition_by_period(snapshot, name), gather=False)
                if not name.startswith("_"):
                    table_names.append(f"{namespace.name}.{name}")
                    counts_before.append(
                        original_table.versions(warehouse.spark, warehouse.root).count()
                    )
                    counts_after.append(snapshot.read(name).count())
    schema = "table_name string, rows_before long, rows_after long"
    return create_small_df(
        warehouse.spark,
        schema,
        table_name=table_names,
        rows_before=counts_before,
        rows_after=counts_after,
    )


def _partition_by_period(snapshot: NamespaceSnapshot, name: str) -> DataFrame:
    """Return a table partitioned by period, shuffling only the rows added after its first batch."""
    partition_spec = snapshot[name].layout
    is_first_batch = col(BATCH) == min(snapshot[name].batches, default=0)
    if partition_spec.column is None:
        return snapshot.read(name, hidden=True)
    base_df, appended_df = (
        snapshot.read(name, predicate, hidden=True)
        for predicate in (is_first_batch, ~is_first_batch)
    )
    with_period_df = appended_df.withColumn(
        PERIOD, partition_spec.period_of(col(partition_spec.column))
    )
    return base_df.union(with_period_df.hint("rebalance", PERIOD).drop(PERIOD))
