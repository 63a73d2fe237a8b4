"""Mix sources to target weights by allocating fixed-size blocks with the Sainte-Lague method.

Each source's documents are ordered by a seeded hash and treated as a circular sequence of
equal-size blocks. Each block of the mix is allocated to the source with the highest quotient
target / (2 * allocated blocks + 1). Any contiguous range of blocks then approximates the target
proportions, which gives each shard its integer quotas. A source fills its quotas starting from a
seeded block, wrapping around if needed.

Only per-source totals are gathered in a single task. Offsets within a source are computed in
parallel across hash buckets (the ``cell`` column).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from touchledger.llm.columns import (
    unnest_columns,
    text_or_empty,
    word_count,
    nest_columns,
)
from touchledger.operators.joins import as_lookup
from touchledger.runtime import checkpoint, get_shuffle_partitions

_CELLS_PER_PARTITION = 4
# Shrink the block size until the smallest target spans this many, limiting rounding error to 0.5%.
_MIN_BLOCKS = 100


@dataclass(frozen=True)
class MixConfig:
    """Sampling budget and sharding settings for a mix."""

    # Output size as a fraction of the total input size.
    budget: float = 1.0
    # Maximum copies of a document. A small source's shortfall is redistributed to the others.
    max_repeats: int = 3
    shards: int = 64
    max_block_size: int = 2048
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_repeats, self.shards, self.max_block_size) < 1
        ):
            raise ValueError(
                "budget must not be negative, and the counts must be positive"
            )


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``."""

    _rows: DataFrame
    _quotas: DataFrame

    def plan(self) -> DataFrame:
        """Return all input rows with ``size``, ``source_size``, ``target``, ``taken``, ``shards``.

        ``taken`` is the amount of the document covered by the selected blocks, including repeats.
        ``shards`` lists the shard of each full copy. The two documents at the boundaries of a
        source's selection are partially covered, and get a copy if their midpoint is in range.
        """
        return unnest_columns(
            self._rows, "size", "source_size", "target", "taken", "shards"
        )

    def documents(self, with_shard: bool = False) -> DataFrame:
        """Return the mixed corpus, one row per full copy, optionally with its ``shard``."""
        copies = self._rows.withColumn("shard", explode("shards"))
        return unnest_columns(copies, "shard") if with_shard else unnest_columns(copies)

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` of ``block_size`` per ``source`` and ``shard``."""
        prev_total = lag("seats", default=0).over(
            Window.partitionBy("origin").orderBy("shard")
        )
        blocks = (col("seats") - prev_total).alias("blocks")
        return self._quotas.select("shard", "origin.source", blocks, "block_size")


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = lit([float(value) for value in cycle])[rank % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> MixResult:
    """Sample each ``source`` in proportion to its ``weight``, deterministically for a given seed.

    Document size is the word count, unless ``size`` provides precomputed word or token counts. Null
    is treated as a separate source. Sources without a positive weight and null or empty texts are
    never sampled. Duplicate rows count separately and are adjacent in the sampling order.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    # Bucket by the leading hash bits so the sort order does not depend on the number of cells.
    cell_bits = (
        _CELLS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    hashed_docs = (
        nest_columns(docs, doc_id=col("doc_id"), origin=_source_join_key(), size=size)
        .withColumn("draw", xxhash64(lit(config.seed), "doc_id", "size"))
        .withColumn("cell", shiftright("draw", 64 - cell_bits))
    )
    cells = checkpoint(
        hashed_docs.groupBy("origin", "cell").agg(F.sum("size").alias("cell_size"))
    )
    targets = checkpoint(_compute_source_targets(cells, weights, config))
    quotas = checkpoint(_apportion_blocks(targets, config))
    selections = as_lookup(_compute_selection_ranges(targets, quotas, config))
    return MixResult(
        _select_documents(
            _with_source_offset(hashed_docs, cells).join(selections, "origin"), config
        ),
        quotas,
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _compute_source_targets(
    cells: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap.

    Uses water-filling: sources saturate in order of cap / weight. The remaining budget per unit of
    remaining weight (``level``) increases up to the first unsaturated source and then decreases.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * config.max_repeats
    saturation_order = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "origin"
    )
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_sources = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(
        all_sources
    ) * config.budget - _sum_over("cap", preceding)
    remaining_weight = F.sum("weight").over(all_sources) - _sum_over(
        "weight", preceding
    )
    level = coalesce(F.max("level").over(all_sources), lit(0.0))
    source_weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    return (
        cells.groupBy("origin")
        .agg(F.sum("cell_size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumns({"weight": weight, "cap": cap})
        .withColumn("level", try_divide(remaining_budget, remaining_weight))
        .select(
            "origin", "source_size", least("cap", col("weight") * level).alias("target")
        )
    )


def _apportion_blocks(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``seats``, each source's cumulative block count up to and including each ``shard``.

    Rounded shares miss the cumulative total (``house``) by at most half a block per source, so
    allocating a total reduced by that margin gives a lower bound (``safe``). Only about two
    quotients per source then need ranking, regardless of the number of blocks.
    """
    all_sources = Window.partitionBy()
    by_shard = Window.partitionBy("shard")
    total = F.sum(col("target").cast("decimal(38,6)")).over(all_sources).cast("double")
    block_size_limit = floor(F.min("target").over(all_sources) / _MIN_BLOCKS)
    block_size = greatest(least(block_size_limit, lit(config.max_block_size)), lit(1))
    quotient = col("target") / (2 * col("seat") + 1)

    def rounded_share(n_blocks: Column) -> Column:
        return greatest(floor(col("share") * n_blocks + 0.5), lit(0))

    return (
        targets.where(col("target") > 0)
        .withColumns(
            {
                "share": try_divide("target", total),
                "doubt": count("*").over(all_sources) / 2 + 1,
                "block_size": block_size,
                "blocks": F.round(total / block_size).cast("long"),
            }
        )
        .withColumn("shard", explode(sequence(lit(0), lit(config.shards - 1))))
        .repartition("shard")
        .withColumn(
            "house", _div(col("blocks") * (col("shard") + 1), lit(config.shards))
        )
        .withColumn("safe", rounded_share(col("house") - col("doubt")))
        .withColumn("most", rounded_share(col("house") + col("doubt")))
        .withColumn("open", col("house") - F.sum("safe").over(by_shard))
        .withColumn("seat", explode(sequence("safe", "most")))
        .withColumn(
            "rank", row_number().over(by_shard.orderBy(quotient.desc(), "origin"))
        )
        .groupBy("shard", "origin", "block_size")
        .agg((F.min("safe") + count_if(col("rank") <= col("open"))).alias("seats"))
    )


def _compute_selection_ranges(
    targets: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the ``start`` offset, ``length`` and shard boundaries of each source's selection."""
    shard_end = col("seats") * col("block_size")
    allocations = quotas.groupBy("origin", "block_size").agg(
        sort_array(collect_list(shard_end)).alias("shard_ends"),
        F.max(shard_end).alias("reach"),
    )
    n_blocks = ceil(col("source_size") / col("block_size"))
    first_block = pmod(xxhash64(lit(config.seed), "origin"), n_blocks)
    cap = col("source_size") * config.max_repeats
    return targets.join(allocations, "origin", "left").select(
        *targets.columns,
        "shard_ends",
        coalesce(first_block * col("block_size"), lit(0)).alias("start"),
        least(coalesce("reach", lit(0)), cap).alias("length"),
    )


def _with_source_offset(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``offset``, the cumulative size of the preceding documents in the same source."""
    preceding = Window.unboundedPreceding, -1
    preceding_cells = (
        Window.partitionBy("origin").orderBy("cell").rowsBetween(*preceding)
    )
    by_cell = Window.partitionBy("origin", "cell").orderBy("draw", "doc_id", "size")
    cell_offsets = cells.select(
        "origin", "cell", _sum_over("cell_size", preceding_cells).alias("offset")
    )
    offset = col("offset") + _sum_over("size", by_cell.rowsBetween(*preceding))
    return docs.join(cell_offsets.hint("shuffle_hash"), ["origin", "cell"]).withColumn(
        "offset", offset
    )


def _select_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    size, offset, source_size, start = map(
        col, ("size", "offset", "source_size", "start")
    )
    epoch_size = greatest(source_size, lit(1))

    def cumulative_taken(position: Column) -> Column:
        partial_size = least(greatest(position % epoch_size - offset, lit(0)), size)
        return _div(position, epoch_size) * size + partial_size

    first_midpoint = pmod(offset + _div(size, lit(2)) - start, epoch_size)
    midpoints = transform(
        sequence(lit(0), lit(config.max_repeats - 1)),
        lambda epoch: first_midpoint + epoch * epoch_size,
    )
    shards = transform(
        F.filter(midpoints, lambda midpoint: (midpoint < col("length")) & (size > 0)),
        lambda midpoint: F.size(F.filter("shard_ends", lambda end: end <= midpoint)),
    )
    taken = cumulative_taken(start + col("length")) - cumulative_taken(start)
    return docs.withColumns({"taken": taken, "shards": shards})


def _sum_over(column: str, window) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
