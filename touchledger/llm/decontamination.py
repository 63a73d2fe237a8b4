"""Detection of benchmark items in training documents, to prevent test-set contamination.

A passage that reaches the threshold can miss only a bounded part of an item, so it must contain one
of the item's rarest word shingles. Those are indexed, and every item-sized passage around a hit is
scored by exact weighted Jaccard similarity. The benchmark is sent to the executors, so the
documents are not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from touchledger.llm.batches import (
    TextBatchFunction,
    limit_arrow_batch_size,
    apply_text_udf,
    valid_utf8_text,
)
from touchledger.llm.columns import digest, unnest_columns, text_or_empty, nest_columns
from touchledger.llm.words import WordHasher, hash_shingles, shingles_by_text
from touchledger.operators.joins import as_lookup, union_by_name
from touchledger.runtime import checkpoint

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
    }.items()
)
_SLOT_BITS = 22
# Cumulative sums use fixed-point weights in this unit, so that identical passages tie exactly.
_WEIGHT_UNIT = 2.0**-32


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and index size for the leak search."""

    shingle_words: int = 5
    threshold: float = 0.8
    # Approximate bytes of benchmark text per index. A larger benchmark takes several passes,
    # with the same result.
    index_bytes: int = 4 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add ``leaks``, the matched benchmark items (``item_id``, ``text``), and ``contaminated``.

    Case and punctuation are ignored. Every item-length passage that reaches the threshold is found,
    even if truncated by the start or end of the text. A leak records the item, the best similarity
    and the word offset of the earliest such passage. Shingles shared by many benchmark items, such
    as a common instruction, are weighted lower than those unique to one item.

    Rows are evaluated independently, so duplicates get the same result. Null and empty texts are
    clean. Items that are null or shorter than a shingle match nothing; duplicate items count once.
    """
    limit_arrow_batch_size(docs.sparkSession)
    items = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text().alias("text")
    ).distinct()
    num_items, total_bytes = items.agg(
        count("*"), F.sum(octet_length("text") + 8)
    ).first()
    num_passes = math.ceil((total_bytes or 1) / config.index_bytes)
    weights = _ShingleWeights(
        num_items, *_count_shared_shingles(items, config.shingle_words)
    )

    def search_shard(shard_id: int) -> Column:
        shard = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == shard_id
        )
        make_finder = partial(_LeakFinder, shard.toArrow().to_pydict(), weights, config)
        return apply_text_udf(make_finder, pa.list_(_LEAK_TYPE))

    df = nest_columns(docs, digest=digest(text_or_empty()), leaks=search_shard(0))
    if num_passes > 1:
        extra_leaks = _find_leaks_by_digest(
            docs, map(search_shard, range(1, num_passes))
        )
        df = df.join(as_lookup(extra_leaks), "digest", "left")
        df = df.withColumn("leaks", concat("leaks", coalesce("further", array())))
    result_columns = {"contaminated": F.size("leaks") > 0, "leaks": sort_array("leaks")}
    return unnest_columns(df.withColumns(result_columns), *result_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving the input columns."""
    flagged = find_leaks(nest_columns(docs, text=col("text")), benchmark, config)
    return unnest_columns(flagged.where(~col("contaminated")))


def _find_leaks_by_digest(docs: DataFrame, passes: Iterator[Column]) -> DataFrame:
    """Collect later passes' leaks in ``further``, checkpointing only leaks and never the corpus."""
    text_digest = digest(text_or_empty()).alias("digest")
    leak_dfs = [
        checkpoint(docs.select(text_digest, explode(leaks).alias("leak")))
        for leaks in passes
    ]
    return (
        union_by_name(*leak_dfs)
        .groupBy("digest")
        .agg(collect_set("leak").alias("further"))
    )


def _count_shared_shingles(
    items: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles that occur in multiple items, and the item count of each."""

    def make_batch_fn() -> TextBatchFunction:
        get_shingles = partial(_item_shingles, WordHasher(keep_punctuation=False), size)
        return lambda texts: [
            np.unique(hashes).view(np.int64) for hashes in get_shingles(texts)
        ]

    shingles = items.select(
        explode(apply_text_udf(make_batch_fn, pa.list_(pa.int64()))).alias("shingle")
    )
    shared = shingles.groupBy("shingle").count().where(col("count") > 1).toArrow()
    values = shared["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], shared["count"].to_numpy()[order]


@dataclass(frozen=True)
class _ShingleWeights:
    """IDF weights of shingles across the items. Only shared shingles are stored, sorted."""

    items: int
    shared: np.ndarray
    shared_by: np.ndarray

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        indices, is_shared = _search_sorted(self.shared, shingles)
        item_counts = np.ones(len(shingles))
        item_counts[is_shared] = self.shared_by[indices[is_shared]]
        return np.log1p(self.items / item_counts)


class _LeakFinder:
    """An inverted index over one benchmark shard, called on texts to find their leaks."""

    def __init__(
        self, items: dict[str, list], weights: _ShingleWeights, config: LeakSearchConfig
    ):
        self._search = config
        self._weigh = weights
        self._ids = items["item_id"]
        self._reader = WordHasher(keep_punctuation=False)
        self._items = _item_shingles(self._reader, config.shingle_words, items["text"])
        self._items_with = defaultdict(list)
        for item, item_shingles in enumerate(self._items):
            for probe in self._probes_of(item_shingles).tolist():
                self._items_with[probe].append(item)
        self._probes = np.array(sorted(self._items_with), np.uint64)
        self._occupied = np.zeros(1 << _SLOT_BITS, bool)
        self._occupied[_slots(self._probes)] = True

    def __call__(self, texts: list[str]) -> list[list[tuple]]:
        words = self._reader.read_folded(texts)
        shingles, offsets = shingles_by_text(words, self._search.shingle_words)
        leaks = [{} for _ in texts]
        for doc, item, starts in self._candidates(shingles, offsets):
            doc_shingles = shingles[offsets[doc] : offsets[doc + 1]]
            best = leaks[doc].get(item)
            similarity, start = self._best_passage(
                doc_shingles, self._items[item], starts
            )
            if similarity >= self._search.threshold and (
                not best or similarity > best[1]
            ):
                leaks[doc][item] = (self._ids[item], similarity, start)
        return [list(doc_leaks.values()) for doc_leaks in leaks]

    def _probes_of(self, item_shingles: np.ndarray) -> np.ndarray:
        """Return enough of an item's rarest shingles that the rest cannot reach the threshold."""
        distinct, counts = np.unique(item_shingles, return_counts=True)
        weights = self._weigh(distinct)
        order = np.argsort(weights, kind="stable")
        cum_weights = np.cumsum((weights * counts)[order])
        return distinct[order][
            cum_weights >= (self._search.threshold - 1e-9) * cum_weights[-1:]
        ]

    def _candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (document index, item index, start range) for passages with a probe of the item."""
        hits = np.flatnonzero(self._occupied.take(_slots(shingles)))
        hits = hits[_search_sorted(self._probes, shingles[hits])[1]]
        positions_by_probe = defaultdict(list)
        probes_by_item = defaultdict(list)
        for position, probe in zip(hits.tolist(), shingles[hits].tolist()):
            positions_by_probe[probe].append(position)
        for probe in positions_by_probe:
            for item in self._items_with[probe]:
                probes_by_item[item].append(probe)
        for item, probes in probes_by_item.items():
            positions = np.sort(
                np.concatenate([positions_by_probe[probe] for probe in probes])
            )
            docs = np.searchsorted(offsets, positions, "right") - 1
            width = len(self._items[item])
            breaks = (
                np.flatnonzero((np.diff(docs) > 0) | (np.diff(positions) > width)) + 1
            )
            for doc, run in zip(
                docs[[0, *breaks]], np.split(positions - offsets[docs], breaks)
            ):
                yield doc, item, range(run[0] - width + 1, run[-1] + 1)

    def _best_passage(
        self, doc_shingles: np.ndarray, item_shingles: np.ndarray, starts: range
    ) -> tuple[float, int]:
        """Return the best similarity among the passages at ``starts`` and its earliest position."""
        width = len(item_shingles)
        offset = max(starts[0], 0)
        shingles = doc_shingles[offset : starts[-1] + width]
        weights = self._weigh(shingles)
        item_weights = self._weigh(item_shingles)
        int_weights = np.rint(weights / _WEIGHT_UNIT).astype(np.int64)
        # Passages are indexed from the first start. A shingle is in passages ``first`` to ``last``,
        # and matches from ``match_from`` on, where it no longer exceeds its count in the item.
        last = np.arange(len(shingles)) + offset - starts[0]
        first = np.maximum(last - width + 1, 0)
        match_from = np.maximum(
            first, _last_surplus_positions(shingles, item_shingles, last) + 1
        )

        def sum_weights(from_passage: np.ndarray) -> np.ndarray:
            deltas = np.zeros(len(starts) + width, np.int64)
            np.add.at(deltas, from_passage, int_weights)
            deltas[last + 1] -= int_weights
            return np.cumsum(deltas[: len(starts)])

        overlap = sum_weights(match_from)
        item_total = np.rint(item_weights / _WEIGHT_UNIT).sum()
        best = int(np.argmax(overlap / (sum_weights(first) - overlap + item_total)))
        in_best = (first <= best) & (best <= last)
        matched = weights[in_best & (match_from <= best)]
        extra = weights[in_best & (match_from > best)]
        similarity = math.fsum(matched) / math.fsum([*item_weights, *extra])
        return round(similarity, 12), max(starts[best], 0)


def _item_shingles(reader: WordHasher, size: int, texts: list[str]) -> list[np.ndarray]:
    words = reader.read_folded(texts)
    return [
        hash_shingles(words.hashes[start:end], size)
        for start, end in pairwise(words.bounds)
    ]


def _last_surplus_positions(
    shingles: np.ndarray, item_shingles: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return, per shingle, the last position from which it exceeds its count in the item, or -1."""
    order = np.argsort(shingles, kind="stable")
    item_shingles = np.sort(item_shingles)
    values = shingles[order]
    max_counts = np.searchsorted(item_shingles, values, "right") - np.searchsorted(
        item_shingles, values
    )
    lag_indices = np.arange(len(values)) - max_counts
    is_surplus = lag_indices >= np.searchsorted(values, values)
    last_positions = np.full(len(values), -1)
    last_positions[order[is_surplus]] = positions[order[lag_indices[is_surplus]]]
    return last_positions


def _search_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in ``sorted_values`` and whether it is present."""
    indices = np.searchsorted(sorted_values, values)
    return indices, np.searchsorted(sorted_values, values, "right") > indices


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
