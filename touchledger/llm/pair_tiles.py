"""Per-partition steps of the Jaccard join: compute signatures, then prune and verify candidates."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchledger.llm import minhash
from touchledger.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    concat_ranges,
    slice_by_cost,
    slice_texts_by_bytes,
)
from touchledger.llm.calibration import binomial_cdf
from touchledger.llm.components import local_connected_components
from touchledger.llm.words import (
    WordHasher,
    distinct_by_text,
    bounds_to_text_indices,
    shingles_by_text,
)

SIGNATURE_SCHEMA = (
    "doc_id long, digest binary, shingles long, signature binary, buckets array<long>"
)
CANDIDATE_PAIRS_SCHEMA = (
    "low_cell long, high_cell long, left array<long>, right array<long>"
)
VERIFIED_SCHEMA = (
    "node long, root long, links long, partners array<long>, similarities array<double>"
)

_PAIR_BATCH_SIZE = 1 << 16

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and error tolerance for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    # A pair is pruned once its posterior probability of reaching the threshold falls below this.
    # It also bounds the probability that a pair at the threshold shares no LSH band.
    tolerance: float = 1e-6
    band_rows: int = 5
    # Number of MinHash values compared between posterior checks.
    step: int = 32

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.band_rows * minhash.bands_needed(
            self.threshold, self.band_rows, self.tolerance
        )

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum matches among ``n_compared`` MinHash values needed to keep a pair.

        Under a uniform prior, m matches give a Beta(m + 1, n_compared - m + 1) posterior. Its mass
        above the threshold is the probability of at most m successes in ``n_compared + 1`` trials.
        """
        return int(
            np.searchsorted(
                binomial_cdf(n_compared + 1, self.threshold), self.tolerance
            )
        )


def sign(rule: SimilarityConfig, batches: Batches) -> Batches:
    """Replace each ``text`` with its MinHash signature and LSH band buckets."""
    hasher = WordHasher(keep_punctuation=True)
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["text"]):
            docs = batch[rows]
            words = hasher.read_folded(docs["text"].to_pylist())
            shingles, offsets = shingles_by_text(words, rule.shingle_words)
            signatures = minhash.compute_signatures(shingles, offsets, rule.hashes)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "digest": docs["digest"],
                    "shingles": np.diff(offsets),
                    "signature": [row.tobytes() for row in signatures],
                    "buckets": list(minhash.band_keys(signatures, rule.band_rows)),
                }
            )


def prune(rule: SimilarityConfig, batches: Batches) -> Batches:
    """Yield each tile's candidate pairs that may reach the threshold, grouped by cell pair.

    A tile pairs its first ``low_count`` members with the remaining ones, or is self-joined if none
    remain. Pairs within the same clique are already known to match and are skipped.
    """
    stops = [*range(rule.step, rule.hashes, rule.step), rule.hashes]
    match_thresholds = [(stop, rule.least_matches(stop)) for stop in stops]
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for rows in slice_by_cost(sizes, _PAIR_BATCH_SIZE // 4):
            members = batch["members"][rows].flatten()
            signature_bytes = b"".join(members.field("signature").to_pylist())
            signatures = np.frombuffer(signature_bytes, np.uint16).reshape(
                len(members), -1
            )
            buckets = minhash.band_keys(signatures, rule.band_rows)
            bands = np.repeat(batch["band"][rows].to_numpy(), sizes[rows])
            cliques = members.field("clique").to_numpy()
            for left, right in _generate_pairs(
                sizes[rows], batch["low_count"][rows].to_numpy()
            ):
                # Deduplicate across bands by keeping a pair only in its first matching band.
                mask = (buckets[left] == buckets[right]).argmax(axis=1) == bands[left]
                mask &= cliques[left] != cliques[right]
                left, right = prune_pairs(
                    signatures, left[mask], right[mask], match_thresholds
                )
                if len(left):
                    yield _group_pairs_by_cells(members, left, right)


def prune_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, match_thresholds: list
):
    """Compare signatures incrementally, dropping pairs with too few matches at each step."""
    matches, start = np.zeros(len(left), np.int64), 0
    for stop, min_matches in match_thresholds:
        chunk = signatures[:, start:stop]
        matches += np.count_nonzero(chunk[left] == chunk[right], axis=1)
        mask = matches >= min_matches
        left = left[mask]
        right = right[mask]
        matches = matches[mask]
        start = stop
    return left, right


def verify(rule: SimilarityConfig, batches: Batches) -> Batches:
    """Keep pairs whose exact similarity meets the threshold, yielding one row per matched text.

    ``links`` counts the neighbouring documents. ``root`` identifies the local connected component,
    so a dense cluster is emitted as a star graph instead of a quadratic number of edges.
    """
    hasher = WordHasher(keep_punctuation=True)
    for batch in batches:
        for rows in slice_by_cost(batch["size"].to_numpy(), SLICE_BYTES):
            members = batch["members"][rows].flatten()
            nodes, first_idx = np.unique(
                members.field("node").to_numpy(), return_index=True
            )
            members = members.take(first_idx)
            left, right = (
                np.searchsorted(nodes, batch[side][rows].flatten().to_numpy())
                for side in ("left", "right")
            )
            order = np.argsort(left, kind="stable")
            left, right = left[order], right[order]
            words = hasher.read_folded(members.field("text").to_pylist())
            similarity = _jaccard(
                *shingles_by_text(words, rule.shingle_words), left, right
            )
            is_match = similarity >= rule.threshold
            copies = members.field("copies").to_numpy()
            yield _group_links_by_node(
                nodes, copies, left[is_match], right[is_match], similarity[is_match]
            )


def _generate_pairs(
    sizes: np.ndarray, low_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    offsets = lengths_to_offsets(sizes)
    member_idx = np.arange(offsets[-1])
    end = np.repeat(offsets[1:], sizes)
    split = np.repeat(offsets[:-1] + low_counts, sizes)
    right_starts = np.where(
        split == end, member_idx + 1, np.where(member_idx < split, split, end)
    )
    pair_counts = end - right_starts
    for chunk in slice_by_cost(pair_counts, _PAIR_BATCH_SIZE):
        yield np.repeat(member_idx[chunk], pair_counts[chunk]), concat_ranges(
            right_starts[chunk], pair_counts[chunk]
        )


def _group_pairs_by_cells(
    members: pa.StructArray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    nodes = members.field("node").to_numpy()
    cells = members.field("cell").to_numpy()
    low = np.minimum(cells[left], cells[right])
    high = np.maximum(cells[left], cells[right])
    order = np.lexsort((high, low))
    low, high = low[order], high[order]
    starts = np.flatnonzero(
        np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
    )
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "low_cell": low[starts],
            "high_cell": high[starts],
            "left": pa.ListArray.from_arrays(offsets, nodes[left[order]]),
            "right": pa.ListArray.from_arrays(offsets, nodes[right[order]]),
        }
    )


def _jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Compute each pair's shingle-set Jaccard similarity. Pairs must be sorted by ``left``."""
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    shingle_sets, offsets = distinct_by_text(
        shingle_ids, bounds_to_text_indices(offsets), len(offsets) - 1
    )
    sizes = np.diff(offsets)
    in_left_set = np.zeros(len(unique_shingles), bool)
    intersection = np.empty(len(left), np.int64)
    for text_idx, start, count in zip(
        *np.unique(left, return_index=True, return_counts=True)
    ):
        left_set = shingle_sets[offsets[text_idx] : offsets[text_idx + 1]]
        candidates = right[start : start + count]
        in_left_set[left_set] = True
        hits = in_left_set.take(
            shingle_sets.take(concat_ranges(offsets[candidates], sizes[candidates]))
        )
        intersection[start : start + count] = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1]
        )
        in_left_set[left_set] = False
    return intersection / (sizes[left] + sizes[right] - intersection)


def _group_links_by_node(nodes, copies, left, right, similarity) -> pa.RecordBatch:
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    offsets = np.searchsorted(left, np.arange(len(nodes) + 1))
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[local_connected_components(len(nodes), left, right)],
            "links": link_counts,
            "partners": pa.ListArray.from_arrays(offsets, nodes[right]),
            "similarities": pa.ListArray.from_arrays(offsets, similarity),
        }
    ).filter(link_counts > 0)
