"""Helpers for processing Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from touchledger.llm.columns import text_or_empty

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BATCH_BYTES = 4 * SLICE_BYTES
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextBatchFunction = Callable[[list[str]], Sequence]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 2 MiB, unless the session already configures a size.

    By default a batch of documents takes up to 64 MiB. The JVM (off-heap) and the Python worker
    each hold several buffers of that size, and retain them after the task finishes.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def apply_text_udf(
    make_batch_fn: Callable[[], TextBatchFunction], return_type: pa.DataType
) -> Column:
    """Compute one value per document with an Arrow UDF, creating its function once per task."""

    def read_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch):
                yield pa.array(batch_fn(batch[row_slice].to_pylist()), return_type)

    return arrow_udf(read_texts, from_arrow_type(return_type))(valid_utf8_text())


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of up to ``max_bytes`` of text; an oversized text gets its own slice."""
    return slice_by_cost(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices over all items, each costing up to ``limit`` or holding one item."""
    cum_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            int(np.searchsorted(cum_costs, cum_costs[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` values starting at ``starts[i]``, for all i."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1] * step, lengths) + np.arange(
        0, offsets[-1] * step, step
    )
