"""Helpers for joins on potentially skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    concat_ws,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from touchledger.runtime import BROADCAST_BYTES, checkpoint

_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
# Number of hash bits needed to index a bit in a 64-bit word.
_BIT_INDEX_BITS = 6


def as_lookup(rows: DataFrame) -> DataFrame:
    """Prepare the lookup side of a join whose other side is large or skewed.

    The rows are checkpointed, then broadcast only if their estimated size is small. Otherwise the
    join shuffles. The checkpoint leaves no aggregation between the shuffle and the join, so
    adaptive query execution (AQE) can split the skewed partitions.
    """
    return lookup_hint(checkpoint(rows))


def lookup_hint(stored: DataFrame) -> DataFrame:
    """Like ``as_lookup``, for a DataFrame that is already materialized and cheap to read twice."""
    return broadcast(stored) if is_broadcastable(stored) else stored.hint("merge")


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits within the broadcast threshold."""
    return _size_in_bytes(stored) <= BROADCAST_BYTES.of(stored.sparkSession)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of the materialized ``keys_df``.

    When the keys are too large to broadcast, only the possible matches need to be shuffled for an
    exact join. A Bloom filter is broadcast instead, as a table of 64-bit words. Its size is capped
    at the broadcast threshold, beyond which more keys only raise the false positive rate. Matching
    is null-safe.
    """
    max_words = BROADCAST_BYTES.of(keys_df.sparkSession) // (2 * _BYTES_PER_FIELD)
    num_words = max(1, min(keys_df.count() // _KEYS_PER_WORD, max_words))
    key_hash = xxhash64(
        *[col(name).cast(rows.schema[name].dataType) for name in keys_df.columns]
    )
    word_index = (
        shiftrightunsigned(key_hash, _BITS_PER_KEY * _BIT_INDEX_BITS) % num_words
    )
    bit_positions = [
        shiftright(key_hash, n * _BIT_INDEX_BITS).bitwiseAND(63)
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_marks"))
    )
    might_match = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_marks")) == 0
    )
    return rows.join(bloom_df, might_match, "semi"), rows.join(
        bloom_df, might_match, "anti"
    )


def _size_in_bytes(rows: DataFrame) -> int:
    variable_width_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    text = concat_ws("", *[col(name).cast("string") for name in variable_width_cols])
    row_bytes = octet_length(text) + _BYTES_PER_FIELD * len(rows.columns)
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()]
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
