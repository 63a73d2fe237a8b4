"""Skew-aware window functions over each user's history.

A standard window sends all of a user's rows to one task. Bots, shared terminals and the null user
can account for a third of a table, so ``Histories`` keeps two DataFrames:

* ``light`` holds the non-skewed users and uses standard windows. Its rows are shuffled once,
  regardless of how many operations are chained.
* ``heavy`` holds the few skewed users, range-partitioned into consecutive slices. Each operation
  evaluates its windows per slice, then merges in the contributions of the other slices using one
  summary row per slice. The ordering is total, so even rows with equal timestamps can be split.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    first,
    lag,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from touchledger.operators.joins import as_lookup, null_safe_join
from touchledger.operators.skew import HeavyUsers
from touchledger.runtime import REPEATED_ROWS, checkpoint

_SLICE = "_slice"


@dataclass(frozen=True)
class ScanWindow:
    """The partition columns and ascending sort columns of a window."""

    group: Sequence[str]
    order: Sequence[str]

    def forwards(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def so_far(self, frame_end: int = 0) -> WindowSpec:
        return self.forwards().rowsBetween(Window.unboundedPreceding, frame_end)

    def from_end(self, frame_end: int = 0) -> WindowSpec:
        """Return a descending window, since an unbounded-following frame takes quadratic time."""
        descending = Window.partitionBy(*self.group).orderBy(*map(desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, frame_end)

    def whole(self) -> WindowSpec:
        return self.forwards().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function over ``value`` that can be computed per slice and then merged."""

    value: Column

    @abstractmethod
    def local(self, rows: ScanWindow) -> Column:
        """Return the window expression evaluated within one window partition."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate that summarizes a slice for the other slices."""

    @abstractmethod
    def carried(self, summary: Column, slices: ScanWindow) -> Column:
        """Return the value carried into a slice from the slice summaries."""

    def merged(self, local: Column, carried: Column) -> Column:
        """Combine the local and carried values into the result for the full history."""
        return coalesce(local, carried)


class Total(WindowMeasure):
    """The cumulative sum over the current row and all preceding rows."""

    def local(self, rows):
        return F.sum(self.value).over(rows.so_far())

    def summary(self, sort_key):
        return F.sum(self.value)

    def carried(self, summary, slices):
        return F.sum(summary).over(slices.so_far(-1))

    def merged(self, local, carried):
        return coalesce(local + carried, local, carried)


class Remaining(Total):
    """The reverse cumulative sum over the current row and all following rows."""

    def local(self, rows):
        return F.sum(self.value).over(rows.from_end())

    def carried(self, summary, slices):
        return F.sum(summary).over(slices.from_end(-1))


class Overall(Total):
    """The sum over the full history."""

    def local(self, rows):
        return F.sum(self.value).over(rows.whole())

    def carried(self, summary, slices):
        return F.sum(summary).over(slices.whole())

    def merged(self, local, carried):
        return carried


class Latest(WindowMeasure):
    """The last non-null value up to and including the current row."""

    def local(self, rows):
        return last(self.value, ignorenulls=True).over(rows.so_far())

    def summary(self, sort_key):
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carried(self, summary, slices):
        return last(summary, ignorenulls=True).over(slices.so_far(-1))


class Previous(Latest):
    """The last non-null value before the current row."""

    def local(self, rows):
        return last(self.value, ignorenulls=True).over(rows.so_far(-1))


class Prior(Latest):
    """The previous row's value (``lag``): a faster ``Previous`` for non-nullable values."""

    def local(self, rows):
        return lag(self.value).over(rows.forwards())


class First(WindowMeasure):
    """The first non-null value up to and including the current row."""

    def local(self, rows):
        return first(self.value, ignorenulls=True).over(rows.so_far())

    def summary(self, sort_key):
        return min_by(self.value, when(self.value.isNotNull(), sort_key))

    def carried(self, summary, slices):
        return first(summary, ignorenulls=True).over(slices.so_far(-1))

    def merged(self, local, carried):
        return coalesce(carried, local)


class Next(WindowMeasure):
    """The next row's value (``lead``), or null on the last row. Wrap nullable values in a struct."""

    def local(self, rows):
        return lead(self.value).over(rows.forwards())

    def summary(self, sort_key):
        return min_by(self.value, sort_key)

    def carried(self, summary, slices):
        return lead(summary).over(slices.forwards())


@dataclass(frozen=True)
class Histories:
    """Approximately ``size`` rows, partitioned by ``keys`` and sorted by ``order`` for windowing."""

    light: DataFrame
    heavy: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]
    size: float

    @classmethod
    def of(
        cls, rows: DataFrame, order: Sequence[str] = (), heavy: HeavyUsers | None = None
    ) -> Histories:
        """Build a history per ``user_id``, including null. ``order`` must be unique within a user.

        If ``heavy`` is not provided, a small Spark job detects the skewed users.
        """
        heavy = HeavyUsers.among(rows) if heavy is None else heavy
        if not heavy:
            return cls(rows, None, ("user_id",), tuple(order), heavy.all_rows)
        light_df = rows.where(~heavy.owns_row())
        heavy_df = rows.where(heavy.owns_row())
        if order:
            heavy_df = heavy_df.repartitionByRange(heavy.slices, "user_id", *order)
            heavy_df = heavy_df.withColumn(_SLICE, spark_partition_id())
        return cls(light_df, heavy_df, ("user_id",), tuple(order), heavy.all_rows)

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        if self.heavy is None:
            return self.light
        return self.light.unionByName(self.heavy.drop(_SLICE))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Histories:
        """Apply a transformation, which must not combine rows across keys.

        ``scan`` may be called afterwards only if the transformation preserves unknown columns.
        """
        heavy_df = None if self.heavy is None else transform(self.heavy)
        return replace(self, light=transform(self.light), heavy=heavy_df)

    def where(self, condition: Column) -> Histories:
        return self.map(lambda rows: rows.where(condition))

    def with_columns(self, **columns: Column) -> Histories:
        return self.map(lambda rows: rows.withColumns(columns))

    def drop(self, *names: str) -> Histories:
        return self.map(lambda rows: rows.drop(*names))

    def with_room_for(self, copies: int) -> Histories:
        """Repartition the non-skewed users so each task can replicate its rows ``copies`` times.

        Spark sizes tasks by their input and cannot anticipate the fan-out. When called before the
        first ``scan``, this replaces that scan's shuffle.
        """
        spark = self.light.sparkSession
        required_partitions = math.ceil(self.size * copies / REPEATED_ROWS.of(spark))
        num_partitions = max(required_partitions, spark.sparkContext.defaultParallelism)
        return replace(self, light=self.light.repartition(num_partitions, *self.keys))

    def split_by(self, name: str) -> Histories:
        """Add a low-cardinality column to the keys, giving each user one history per value."""
        return replace(self, keys=(*self.keys, name))

    def ordered_by(self, *order: str) -> Histories:
        """Replace the sort columns. The new columns must preserve the existing row order."""
        return replace(self, order=order)

    def scan(self, within: Sequence[str] = (), **measures: WindowMeasure) -> Histories:
        """Add one column per measure, partitioning by the keys and ``within``."""
        window = ScanWindow(
            (*self.keys, *within), [name for name in self.order if name not in within]
        )
        light_df = self.light.withColumns(
            {name: m.local(window) for name, m in measures.items()}
        )
        if self.heavy is None:
            return replace(self, light=light_df)
        # Without ``within``, broadcasting is safe: there are at most (slices + heavy keys) summaries.
        prepare_lookup = as_lookup if within else broadcast
        return replace(
            self,
            light=light_df,
            heavy=_scan_slices(self.heavy, window, measures, prepare_lookup),
        )

    def attach(self, within: Sequence[str] = (), **aggregates: Column) -> Histories:
        """Add group-level aggregates to every row, grouping by the keys and ``within``."""
        group_cols = (*self.keys, *within)
        window = Window.partitionBy(*group_cols)
        light_df = self.light.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        if self.heavy is None:
            return replace(self, light=light_df)
        heavy_df = checkpoint(self.heavy)
        aggregated_df = heavy_df.groupBy(*group_cols).agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        heavy_df = null_safe_join(
            heavy_df, as_lookup(aggregated_df), group_cols, "left"
        )
        return replace(self, light=light_df, heavy=heavy_df)


def _scan_slices(
    heavy: DataFrame,
    run: ScanWindow,
    measures: dict[str, WindowMeasure],
    prepare_lookup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    # Checkpoint because the rows are read twice and both reads must see the same slice boundaries.
    heavy = checkpoint(heavy)
    local_window = ScanWindow((*run.group, _SLICE), run.order)
    summary_window = ScanWindow(run.group, [_SLICE])
    sort_key = struct(*run.order)
    summary_cols = []
    carried_cols = {}
    local_cols = {}
    merged_cols = {}
    for name, measure in measures.items():
        summary_cols.append(measure.summary(sort_key).alias(name))
        carried_cols[f"_carried_{name}"] = measure.carried(col(name), summary_window)
        local_cols[name] = measure.local(local_window)
        merged_cols[name] = measure.merged(col(name), col(f"_carried_{name}"))
    carried_df = (
        heavy.groupBy(*local_window.group)
        .agg(*summary_cols)
        .withColumns(carried_cols)
        .drop(*measures)
    )
    joined_df = null_safe_join(
        heavy.withColumns(local_cols),
        prepare_lookup(carried_df),
        local_window.group,
        "left",
    )
    return joined_df.withColumns(merged_cols).drop(*carried_cols)
