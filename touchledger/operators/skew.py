"""Detect skew from heavy users with too many rows for one task: bots, shared terminals, null ids.

Classifying a user as heavy only affects how their rows are partitioned, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, grouping

from touchledger.runtime import HEAVY_USER_ROWS, get_shuffle_partitions

_SAMPLES_PER_HEAVY_USER = 200
_SLICES_PER_TASK = 8
_MIN_CORES = 8
# A task may exceed the configured size by up to this factor, provided it isn't a straggler.
_LONGEST_TASK = 20


@dataclass(frozen=True)
class HeavyUsers:
    """Estimated row counts (``sizes``) of users above the per-task threshold ``task_rows``.

    ``all_rows`` is the estimated row count across all users, or 0 if all rows fit in one task.
    """

    sizes: Mapping[str | None, float]
    task_rows: float
    all_rows: float = 0

    @classmethod
    def among(cls, df: DataFrame) -> HeavyUsers:
        """Detect users above the configured row threshold who would cause straggler tasks.

        Each exceeds the average shuffle partition size, so there are fewer of them than partitions.
        """
        spark = df.sparkSession
        min_rows = HEAVY_USER_ROWS.of(spark)
        total_rows, sizes = _estimate_sizes(df, min_rows)
        rows_per_core = total_rows / max(
            spark.sparkContext.defaultParallelism, _MIN_CORES
        )
        rows_per_partition = total_rows / get_shuffle_partitions(spark)
        task_rows = max(
            min_rows, rows_per_partition, min(rows_per_core, min_rows * _LONGEST_TASK)
        )
        return cls({}, task_rows, total_rows).resized(sizes)

    def resized(self, sizes: Mapping[str | None, float]) -> HeavyUsers:
        """Return a copy that applies the same threshold to new per-user row counts."""
        heavy_sizes = {
            user_id: size for user_id, size in sizes.items() if size > self.task_rows
        }
        return replace(self, sizes=heavy_sizes)

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def owns_row(self) -> Column:
        """Return whether the row belongs to a heavy user; never null."""
        user_id = col("user_id")
        is_heavy_id = user_id.isin([key for key in self.sizes if key is not None])
        return (
            user_id.isNull() | is_heavy_id
            if None in self.sizes
            else user_id.isNotNull() & is_heavy_id
        )

    @property
    def rows(self) -> float:
        """Estimated total row count of the heavy users."""
        return sum(self.sizes.values())

    @property
    def slices(self) -> int:
        """Number of slices needed for hash partitioning to distribute heavy users' rows evenly."""
        return math.ceil(self.rows / self.task_rows * _SLICES_PER_TASK)


def _estimate_sizes(
    df: DataFrame, min_rows: float
) -> tuple[float, dict[str | None, float]]:
    """Estimate the total row count and the row counts of the largest users above ``min_rows``.

    Runs one small job to sample the key column, as Spark does before a sort.
    """
    fraction = min(1.0, _SAMPLES_PER_HEAVY_USER / min_rows)
    estimates = (
        df.select("user_id")
        .sample(fraction, seed=0)
        .rollup("user_id")
        .agg(
            (count("*") / fraction).alias("size"), grouping("user_id").alias("is_total")
        )
        .where(col("size") > min_rows)
        .orderBy(desc("is_total"), desc("size"))
        .take(get_shuffle_partitions(df.sparkSession) + 1)
    )
    total_rows = estimates[0].size if estimates else 0
    return total_rows, {row.user_id: row.size for row in estimates[1:]}
