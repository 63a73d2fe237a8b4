"""Assign consecutive row indexes without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from touchledger.runtime import checkpoint, create_small_df


def with_row_index(
    df: DataFrame, sort_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Add a 0-based row index in ascending order of ``sort_cols``."""
    return _index_runs(df.orderBy(*sort_cols), spark_partition_id(), index_col)


def with_file_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a 0-based row index ordered by source file path, then by position within the file."""
    return _index_runs(
        df, struct("_metadata.file_path", "_metadata.file_block_start"), index_col
    )


def _index_runs(df: DataFrame, run_key: Column, index_col: str) -> DataFrame:
    """Index rows in ``run_key`` order. Each run must be contiguous and sorted within one partition.

    ``monotonically_increasing_id`` is consecutive within a partition, so each run needs only one
    offset. Only one small row per run (a partition or file split) is collected and broadcast.
    """
    checkpointed_df = checkpoint(
        df.withColumns({"_run": run_key, index_col: monotonically_increasing_id()})
    )
    run_label = col("_run").cast("string")
    run_stats_df = checkpointed_df.groupBy("_run").agg(
        run_label, count("*"), F.min(index_col)
    )
    run_stats = sorted(run_stats_df.collect())
    start_indexes = accumulate(
        (row_count for _, _, row_count, _ in run_stats), initial=0
    )
    offsets_df = create_small_df(
        df.sparkSession,
        "_label string, _shift long",
        _label=[label for _, label, _, _ in run_stats],
        _shift=[
            start - first_id for start, (*_, first_id) in zip(start_indexes, run_stats)
        ],
    )
    return (
        checkpointed_df.join(broadcast(offsets_df), run_label == col("_label"))
        .withColumn(index_col, col(index_col) + col("_shift"))
        .drop("_run", "_label", "_shift")
    )
