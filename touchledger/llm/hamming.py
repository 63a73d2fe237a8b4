"""Sliding-window SimHash fingerprints and exact Hamming-radius search."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from touchledger.llm.batches import concat_ranges, slice_by_cost

_BITS = 64
# Multiplicative hashing constant: odd, and mixes every key bit into the product's high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COMPARISON_BATCH_SIZE = 1 << 20


class WindowHasher:
    """Computes the SimHash of any window of weighted features in O(1) using prefix sums."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_width: int):
        self._counter = np.min_scalar_type(max_width * int(weights.max(initial=1)))
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS)
        votes = (bits * weights.astype(self._counter)[:, None]).view(np.uint64)
        # Several counters are packed into each uint64. Carries between them cancel when two
        # prefix sums are subtracted, because no counter overflows within a single window.
        self._votes = np.zeros((len(votes) + 1, votes.shape[1]), np.uint64)
        np.cumsum(votes, axis=0, out=self._votes[1:])
        self._weights = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return each window's SimHash, setting the bits that have a strict weighted majority."""
        ends = starts + width
        votes = self._votes.take(ends, axis=0) - self._votes.take(starts, axis=0)
        half_weight = ((self._weights[ends] - self._weights[starts]) >> 1).astype(
            self._counter
        )
        return np.packbits(votes.view(self._counter) > half_weight[:, None]).view(
            np.uint64
        )


class HammingIndex:
    """Finds all indexed fingerprints within ``radius`` bits of a query, with no false negatives.

    Fingerprints are split into ``radius + key_blocks`` blocks. A match differs in at most
    ``radius`` blocks, so at least ``key_blocks`` are identical. One lookup table is built per
    combination of key blocks. More key blocks mean more tables but fewer false candidates in each.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, key_blocks: int = 2):
        if radius < 0 or key_blocks < 1 or radius + key_blocks > _BITS:
            raise ValueError(
                f"cannot cut {_BITS} bits into {radius} + {key_blocks} blocks"
            )
        self._fingerprints = fingerprints
        self._radius = radius
        self._slot_bits = min(max(len(fingerprints).bit_length() + 4, 15), 20)
        blocks = np.array_split(np.arange(_BITS), radius + key_blocks)
        masks = [sum(1 << int(bit) for bit in block) for block in blocks]
        self._tables = [
            self._table(np.uint64(sum(key))) for key in combinations(masks, key_blocks)
        ]

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        pairs = np.concatenate([np.empty(0, np.int64), *self._close_pairs(queries)])
        return np.divmod(np.unique(pairs), max(len(self._fingerprints), 1))

    def _close_pairs(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        for mask, occupied, keys, entries in self._tables:
            query_keys = queries & mask
            hits = np.flatnonzero(occupied.take(self._slots(query_keys)))
            starts = np.searchsorted(keys, query_keys[hits])
            counts = np.searchsorted(keys, query_keys[hits], "right") - starts
            for batch in slice_by_cost(counts, _COMPARISON_BATCH_SIZE):
                query = np.repeat(hits[batch], counts[batch])
                entry = entries[concat_ranges(starts[batch], counts[batch])]
                is_match = (
                    np.bitwise_count(queries[query] ^ self._fingerprints[entry])
                    <= self._radius
                )
                yield query[is_match] * len(self._fingerprints) + entry[is_match]

    def _table(self, mask: np.uint64):
        keys = self._fingerprints & mask
        entries = np.argsort(keys).astype(np.int32)
        occupied = np.zeros(1 << self._slot_bits, bool)
        occupied[self._slots(keys)] = True
        return mask, occupied, keys[entries], entries

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _HASH_MULTIPLIER >> np.uint64(_BITS - self._slot_bits)).view(
            np.int64
        )
