"""Assign documents evenly to shards, with little reassignment when shards are added or removed.

Uses Maglev consistent hashing (Eisenbud et al., 2016). The lookup table depends only on the shards,
never on the data, so its size is fixed and assigning a row takes one lookup and no shuffle.
"""

import hashlib
import heapq
import math
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from touchledger.llm.columns import unnest_columns, text_or_empty, nest_columns

# Caps the broadcast size while allowing 100 slots per shard for 10,000 shards.
MAX_SLOTS = 1 << 20


class ShardTable:
    """A Maglev lookup table mapping a prime number of slots to named shards.

    Each shard has a preference order over all slots, derived from its name. Shards claim their most
    preferred free slot in round-robin order, so their slot counts differ by at most one. If weights
    are given, each shard claims slots in proportion to its weight. Keep ``num_slots`` constant
    across runs, and well above the number of shards.
    """

    def __init__(
        self, shards: Iterable[str] | Mapping[str, float], num_slots: int = 65_537
    ):
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        )
        if not weights or min(weights.values()) <= 0:
            raise ValueError("there must be shards, and their weights must be positive")
        if not (len(weights) <= num_slots <= MAX_SLOTS and _is_prime(num_slots)):
            raise ValueError(
                f"slots must be a prime from {len(weights)} to {MAX_SLOTS}"
            )
        self.names = sorted(weights)
        self.owners: list[int] = [-1] * num_slots
        preferences = [_slot_permutation(name, num_slots) for name in self.names]
        turn_heap = sorted(
            (1 / weights[name], shard, 1) for shard, name in enumerate(self.names)
        )
        for _ in range(num_slots):
            _, shard, turn = turn_heap[0]
            self.owners[
                next(slot for slot in preferences[shard] if self.owners[slot] < 0)
            ] = shard
            heapq.heapreplace(
                turn_heap, ((turn + 1) / weights[self.names[shard]], shard, turn + 1)
            )

    @classmethod
    def numbered(cls, num_shards: int, num_slots: int = 65_537) -> "ShardTable":
        """Create a table of equally weighted shards, named sequentially from ``shard-00000``."""
        return cls([f"shard-{i:05d}" for i in range(num_shards)], num_slots)


def assign_shards(
    docs: DataFrame, table: ShardTable, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, determined only by ``key_col`` cast to a string.

    Rows with the same key, including duplicates, go to the same shard. Rows with a null key are
    hashed by their text instead, to avoid skew.
    """
    shard_key = coalesce(col(key_col).cast("string"), text_or_empty())
    nested_df = nest_columns(
        docs, slot=pmod(xxhash64(shard_key), lit(len(table.owners))).cast("int")
    )
    # A string literal takes a single JVM call; an array literal would take one call per slot.
    owners = from_json(lit(str(table.owners)), "array<int>")
    lookup_df = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(posexplode(owners).alias("slot", "owner"))
        .select("slot", lit(table.names)[col("owner")].alias("shard"))
    )
    return unnest_columns(nested_df.join(broadcast(lookup_df), "slot"), "slot", "shard")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory partitioned by shard, and return a file manifest.

    The rebalance hint splits large shards across multiple tasks and files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return (
        sharded_df.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .groupBy("shard", "_metadata.file_path", "_metadata.file_size")
        .count()
        .toDF("shard", "file", "n_bytes", "n_docs")
    )


def _slot_permutation(name: str, num_slots: int) -> Iterator[int]:
    """Return the shard's slot preference order. ``num_slots`` is prime, so any step visits all."""
    name_hash = int.from_bytes(hashlib.sha256(name.encode()).digest(), "big")
    quotient, offset = divmod(name_hash, num_slots)
    step = quotient % (num_slots - 1) + 1
    return ((offset + i * step) % num_slots for i in range(num_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
