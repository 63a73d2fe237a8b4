"""Pack documents into fixed-length rows of token ids, splitting only those longer than a row.

Implements best-fit packing (Ding et al., 2024). Each task tokenizes its documents and packs one
bounded pool at a time into a matrix, which avoids both a shuffle and key skew.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchledger.llm.batches import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    slice_texts_by_bytes,
    valid_utf8_text,
)
from touchledger.llm.tokenizing import Vocabulary

_PACKED_SCHEMA = """matrix_id long, row int, n_tokens int, cu_seqlens array<int>, doc_ids array<long>,
    doc_offsets array<long>, id_bytes int, input_ids binary, position_ids binary"""
_TOKENIZE_BATCH_BYTES = 4 << 20


class _TokenPool(NamedTuple):
    """Tokenized documents buffered for packing; ``skipped`` holds their starting token offsets."""

    doc_ids: pa.Array
    skipped: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray


def pack_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    pool_tokens: int = 4 << 20,
) -> DataFrame:
    """Return one row per training sequence of ``length`` ids, keyed by ``matrix_id`` and ``row``.

    The vocabulary's end id is appended to every document. Documents longer than a row are split
    into full rows plus a remainder; no tokens are dropped and no other documents are split. For
    each row, ``cu_seqlens`` holds the segment boundaries, ``doc_ids`` each segment's document and
    ``doc_offsets`` its starting token offset in that document. ``input_ids`` is padded with the end
    id after ``n_tokens``, and ``position_ids`` resets to 0 for each segment. Both are encoded as
    little-endian unsigned integers of ``id_bytes`` bytes. Which documents share a matrix depends on
    the input partitioning.

    A null or empty text produces only the end id. Duplicate rows are all packed, and equal-length
    segments are packed in input order. Columns other than id and text are dropped.
    """
    if length < 1 or pool_tokens < 1:
        raise ValueError("length and pool_tokens must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        partial(_pack_partition, vocabulary, length, pool_tokens), _PACKED_SCHEMA
    )


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Write packed rows to a new Parquet directory and return counts per matrix and file."""
    packed.write.option("parquet.enable.dictionary", "false").parquet(path)
    return (
        packed.sparkSession.read.parquet(path)
        .groupBy("matrix_id", col("_metadata.file_path").alias("file"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.size("doc_ids")).alias("n_segments"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )


def as_matrix(table: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode packed token or position ids into a (rows, length) array for a training loader."""
    if not table.num_rows:
        return np.empty((0, 0), np.uint16)
    raw_bytes = b"".join(table[column].to_pylist())
    return np.frombuffer(raw_bytes, f"<u{table['id_bytes'][0]}").reshape(
        table.num_rows, -1
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[int]:
    """Return a bin id per item, placing items longest first into the fullest bin that fits."""
    open_bins = _FreeSpaceTree(capacity)
    bin_ids, n_bins = [0] * len(lengths), 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free_space, bin_ids[item] = open_bins.take_tightest(lengths[item]) or (
            capacity,
            n_bins,
        )
        n_bins = max(n_bins, bin_ids[item] + 1)
        open_bins.put(free_space - lengths[item], bin_ids[item])
    return bin_ids


class _FreeSpaceTree:
    """Segment tree indexing bins by free space; each node stores the maximum in its subtree.

    A lookup is O(log capacity) regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def put(self, free_space: int, bin_id: int) -> None:
        if free_space:
            self._bins.setdefault(free_space, []).append(bin_id)
            self._offer(free_space, free_space)

    def take_tightest(self, required_space: int) -> tuple[int, int] | None:
        if self._most[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < required_space)
        free_space = node - self._leaves
        if len(self._bins[free_space]) == 1:
            self._offer(free_space, 0)
        return free_space, self._bins[free_space].pop()

    def _offer(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def _pack_partition(
    vocabulary: Vocabulary,
    length: int,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = vocabulary.encoder()
    id_type = np.dtype("<u2" if max(encoder.size, length) <= 1 << 16 else "<u4")
    matrix_ids, pending = count(TaskContext.get().partitionId() << 32), []
    for pool in _tokenize_batches(batches, encoder, id_type, pool_tokens):
        if sum(len(buffered.tokens) for buffered in pending) >= pool_tokens:
            matrix = _pack_matrix(
                _concat_pools(pending), next(matrix_ids), length, encoder.end_id
            )
            # The last row is rarely full, so carry its segments over to the next pool.
            pending = [_unpack_row(*matrix[-1:].to_pylist(), id_type)]
            yield from _slice_matrix(matrix[:-1])
            del matrix
        pending.append(pool)
    if pending:
        yield from _slice_matrix(
            _pack_matrix(
                _concat_pools(pending), next(matrix_ids), length, encoder.end_id
            )
        )


def _slice_matrix(matrix: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    step = max(1, SLICE_BYTES * len(matrix) // max(matrix.nbytes, 1))
    return (matrix[start : start + step] for start in range(0, len(matrix), step))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder, id_type: np.dtype, pool_tokens: int
) -> Iterator[_TokenPool]:
    for batch in batches:
        for rows in slice_texts_by_bytes(
            batch["text"], min(_TOKENIZE_BATCH_BYTES, pool_tokens)
        ):
            ids, offsets = encoder.encode(batch["text"][rows])
            terminated_ids = np.insert(ids.astype(id_type), offsets[1:], encoder.end_id)
            lengths = np.diff(offsets) + 1
            yield _TokenPool(
                batch["doc_id"][rows], np.zeros_like(lengths), lengths, terminated_ids
            )


def _concat_pools(pools: list[_TokenPool]) -> _TokenPool:
    doc_ids, *arrays = zip(*pools)
    return _TokenPool(pa.concat_arrays(doc_ids), *map(np.concatenate, arrays))


def _unpack_row(row: dict, id_type: np.dtype) -> _TokenPool:
    doc_ids = pa.array(row["doc_ids"], pa.int64())
    doc_offsets = np.array(row["doc_offsets"])
    tokens = np.frombuffer(row["input_ids"], id_type, row["n_tokens"])
    return _TokenPool(doc_ids, doc_offsets, np.diff(row["cu_seqlens"]), tokens)


def _pack_matrix(
    pool: _TokenPool, matrix_id: int, length: int, pad_id: int
) -> pa.RecordBatch:
    segment_counts = -(-pool.lengths // length)
    doc_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    doc_offsets = concat_ranges(np.zeros_like(segment_counts), segment_counts, length)
    sizes = np.minimum(pool.lengths[doc_idx] - doc_offsets, length)
    rows = np.array(best_fit_decreasing(sizes.tolist(), length))

    order = np.lexsort((-sizes, rows))
    doc_idx = doc_idx[order]
    doc_offsets = doc_offsets[order]
    sizes = sizes[order]
    rows = rows[order]
    row_offsets = lengths_to_offsets(np.bincount(rows))
    segment_offsets = lengths_to_offsets(sizes)
    ends = (segment_offsets[1:] - segment_offsets[row_offsets[rows]]).astype(np.int32)
    pool_offsets = lengths_to_offsets(pool.lengths)[doc_idx] + doc_offsets

    n_rows = len(row_offsets) - 1
    ids = np.full((n_rows, length), pad_id, pool.tokens.dtype)
    positions = np.zeros_like(ids)
    position_range = np.arange(length, dtype=ids.dtype)
    for row, end, size, pool_offset in np.column_stack(
        [rows, ends, sizes, pool_offsets]
    ).tolist():
        ids[row, end - size : end] = pool.tokens[pool_offset : pool_offset + size]
        positions[row, end - size : end] = position_range[:size]

    cu_seqlens = np.insert(ends, row_offsets[:-1], 0)
    return pa.record_batch(
        {
            "matrix_id": np.full(n_rows, matrix_id, np.int64),
            "row": np.arange(n_rows, dtype=np.int32),
            "n_tokens": ends[row_offsets[1:] - 1],
            "cu_seqlens": pa.ListArray.from_arrays(
                lengths_to_offsets(np.diff(row_offsets) + 1), cu_seqlens
            ),
            "doc_ids": pa.ListArray.from_arrays(
                row_offsets, pool.doc_ids.take(doc_idx)
            ),
            "doc_offsets": pa.ListArray.from_arrays(
                row_offsets, pool.skipped[doc_idx] + doc_offsets
            ),
            "id_bytes": np.full(n_rows, ids.itemsize, np.int32),
            "input_ids": _to_binary_rows(ids),
            "position_ids": _to_binary_rows(positions),
        }
    )


def _to_binary_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array with one value per matrix row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * matrix[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix)]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )
