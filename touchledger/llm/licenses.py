"""Detect licence notices anywhere in a document, even when reflowed or lightly edited.

MinHash LSH over sliding windows retrieves candidate notices, which are then verified by exact
shingle containment. The catalogue is sent to every task, so the documents are not shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchledger.llm import minhash
from touchledger.llm.batches import lengths_to_offsets, apply_text_udf
from touchledger.llm.license_notices import Notice, common_notices
from touchledger.llm.words import WordHasher, Words, hash_shingles

# Caps the catalogue sent to every task. The full SPDX licence list is a quarter of this size.
MAX_CATALOGUE_CHARS = 16 << 20

_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }.items()
)
# Two adjacent 32-bit MinHash values form one 64-bit band key.
_BAND_ROWS = 2
_SHINGLE_BATCH_SIZE = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NoticeSearchConfig:
    """Match criteria and false-negative tolerance for notice detection."""

    # Notices can be as short as three words, too short for longer shingles to distinguish.
    shingle_words: int = 2
    # Minimum fraction of a notice's shingles that must appear in a span of the notice's length.
    containment: float = 0.8
    # Maximum probability that a matching span shares no LSH band with its notice.
    miss_chance: float = 1e-5

    def bands(self, notice_shingles: int, window_size: int) -> int:
        """Return the band count needed for the least similar window that contains the notice."""
        min_overlap = math.ceil(self.containment * notice_shingles - 1e-9)
        similarity = min_overlap / (window_size + notice_shingles - min_overlap)
        return minhash.bands_needed(similarity, _BAND_ROWS, self.miss_chance)


def find_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] | None = None,
    config: NoticeSearchConfig = NoticeSearchConfig(),
) -> DataFrame:
    """Add a ``licenses`` column listing each match's containment and offsets, in text order.

    Case, punctuation and line breaks are ignored. ``start`` and ``end`` are code point offsets,
    with ``end`` exclusive. When matches overlap, as with versions of the same licence, the one with
    the highest score (matched minus missing shingles) is kept. Ties are broken by catalogue order.

    Rows are scanned independently, so duplicate rows get the same result. Null and empty texts get
    an empty list. A notice shorter than one shingle never matches.
    """
    notices = (
        common_notices() if notices is None else [Notice(*notice) for notice in notices]
    )
    if sum(len(notice.text or "") for notice in notices) > MAX_CATALOGUE_CHARS:
        raise ValueError(
            f"the catalogue has over {MAX_CATALOGUE_CHARS} characters; scan in parts"
        )
    scanner_factory = partial(_LicenseScanner, notices, config)
    return docs.withColumn(
        "licenses", apply_text_udf(scanner_factory, pa.list_(_FINDING_TYPE))
    )


class _Match(NamedTuple):
    merit: int
    notice: int
    containment: float
    first: int
    last: int


class _NoticeLengthBucket:
    """LSH index of notices two to four strides long, with windows sized to cover any occurrence."""

    def __init__(
        self, stride: int, notices: dict[int, np.ndarray], config: NoticeSearchConfig
    ):
        self.stride = stride
        self.blocks = math.ceil((max(map(len, notices.values())) - 1) / stride) + 1
        self.width = self.blocks * stride
        sizes = [len(np.unique(shingles)) for shingles in notices.values()]
        self.hashes = _BAND_ROWS * max(config.bands(size, self.width) for size in sizes)
        self._notices_with = defaultdict(list)
        for notice_id, shingles in notices.items():
            signature = _permute_hashes(
                shingles, minhash.hash_multipliers(self.hashes)
            ).min(axis=0)
            for key in signature.view(np.uint64).tolist():
                self._notices_with[key].append(notice_id)
        self._keys = np.array(sorted(self._notices_with), np.uint64)
        self._slot_bits = min(len(self._keys).bit_length() + 8, 26)
        self._occupied = np.zeros(1 << self._slot_bits, bool)
        self._occupied[self._slots(self._keys)] = True

    def collisions(self, minima: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (window shingle offset, notice id) for each band collision, given block minima."""
        num_windows = max(len(minima) - self.blocks + 1, 1)
        signatures = minima[:num_windows, : self.hashes].copy()
        for block in range(1, min(self.blocks, len(minima))):
            np.minimum(
                signatures,
                minima[block : block + num_windows, : self.hashes],
                out=signatures,
            )
        keys = signatures.view(np.uint64).ravel()
        hits = np.flatnonzero(self._occupied.take(self._slots(keys)))
        indexed_keys = self._keys.take(
            np.searchsorted(self._keys, keys[hits]), mode="clip"
        )
        for hit in hits[indexed_keys == keys[hits]].tolist():
            for notice_id in self._notices_with[int(keys[hit])]:
                yield hit * _BAND_ROWS // self.hashes * self.stride, notice_id

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _HASH_MULTIPLIER >> np.uint64(64 - self._slot_bits)).view(
            np.int64
        )


class _LicenseScanner:
    """Callable that indexes a notice catalogue and returns the findings for each input text."""

    def __init__(self, notices: list[Notice], config: NoticeSearchConfig):
        self._notices, self._search = notices, config
        self._reader = WordHasher(keep_punctuation=False)
        words = self._reader.read_folded([notice.text or "" for notice in notices])
        self._templates = [
            self._shingles(words, notice_id) for notice_id in range(len(notices))
        ]
        by_stride = defaultdict(dict)
        for notice_id, shingles in enumerate(self._templates):
            if len(shingles):
                by_stride[1 << max((len(shingles) - 1).bit_length() - 2, 0)][
                    notice_id
                ] = shingles
        self._classes = [
            _NoticeLengthBucket(stride, by_stride[stride], config)
            for stride in sorted(by_stride)
        ]
        self._multipliers = minhash.hash_multipliers(
            max((bucket.hashes for bucket in self._classes), default=0)
        )
        self._widest = max((bucket.width for bucket in self._classes), default=0)

    def __call__(self, texts: list[str]) -> list[list[tuple]]:
        words = self._reader.read_folded(texts)
        findings = [[] for _ in texts]
        for text_idx, notice_ids in self._candidates(words).items():
            shingles = self._shingles(words, text_idx)
            matches = [
                match
                for notice_id in notice_ids
                for match in self._matches(shingles, notice_id)
            ]
            map_offsets = _make_casefold_offset_mapper(texts[text_idx])
            for match in _drop_overlapping_matches(matches, len(shingles)):
                spdx_id, category, _ = self._notices[match.notice]
                start = words.starts[words.bounds[text_idx] + match.first]
                end = words.ends[
                    words.bounds[text_idx] + match.last + self._search.shingle_words - 1
                ]
                findings[text_idx].append(
                    (spdx_id, category, match.containment, *map_offsets([start, end]))
                )
        return findings

    def _shingles(self, words: Words, text_idx: int) -> np.ndarray:
        start, end = words.bounds[text_idx : text_idx + 2]
        return hash_shingles(words.hashes[start:end], self._search.shingle_words)

    def _candidates(self, words: Words) -> dict[int, set[int]]:
        """Return candidate notices per text. A window spanning several texts applies to each."""
        shingles = hash_shingles(words.hashes, self._search.shingle_words)
        batch_size = max(_SHINGLE_BATCH_SIZE, 2 * self._widest)
        windows = set()
        for offset in range(0, len(shingles), batch_size):
            minima = _permute_hashes(
                shingles[offset : offset + batch_size + 2 * self._widest],
                self._multipliers,
            )
            stride = 1
            for bucket in self._classes:
                while stride < bucket.stride:
                    minima = _merge_adjacent_minima(minima)
                    stride = 2 * stride
                for start, notice_id in bucket.collisions(minima):
                    windows.add((offset + start, bucket.width, notice_id))
        candidates = defaultdict(set)
        for start, width, notice_id in windows:
            first, last = np.searchsorted(
                words.bounds[:-1], [start, start + width - 1], "right"
            )
            for text_idx in range(first - 1, last):
                candidates[text_idx].add(notice_id)
        return candidates

    def _matches(self, shingles: np.ndarray, notice_id: int) -> Iterator[_Match]:
        """Yield each span, up to the notice's length, that meets the containment threshold."""
        template = self._templates[notice_id]
        notice_shingles = np.unique(template)
        positions = np.flatnonzero(np.isin(shingles, notice_shingles))
        hits = list(zip(positions.tolist(), shingles[positions].tolist()))
        window_counts, left = Counter(), 0
        for position, shingle in hits:
            window_counts[shingle] += 1
            while hits[left][0] <= position - len(template):
                evicted = hits[left][1]
                window_counts[evicted] -= 1
                if not window_counts[evicted]:
                    del window_counts[evicted]
                left += 1
            containment = len(window_counts) / len(notice_shingles)
            if containment >= self._search.containment:
                score = 2 * len(window_counts) - len(notice_shingles)
                yield _Match(score, notice_id, containment, hits[left][0], position)


def _permute_hashes(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32)[:, None] * multipliers


def _merge_adjacent_minima(minima: np.ndarray) -> np.ndarray:
    """Return the minima of adjacent block pairs, leaving an unpaired last block unchanged."""
    num_pairs = len(minima) // 2
    merged = np.empty_like(minima[num_pairs:])
    merged[-1] = minima[-1]
    np.minimum(minima[: 2 * num_pairs : 2], minima[1::2], out=merged[:num_pairs])
    return merged


def _drop_overlapping_matches(matches: list[_Match], num_shingles: int) -> list[_Match]:
    covered = np.zeros(num_shingles, bool)
    selected = []
    for match in sorted(
        matches, key=lambda m: (-m.merit, m.notice, m.first - m.last, m.first)
    ):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _make_casefold_offset_mapper(text: str):
    """Return a function that maps offsets in the case-folded text back to the original text.

    Case folding can expand characters: for example, sharp s (U+00DF) becomes "ss".
    """
    if len(text.casefold()) == len(text):
        return list
    return lengths_to_offsets(
        [len(character.casefold()) for character in text]
    ).searchsorted
