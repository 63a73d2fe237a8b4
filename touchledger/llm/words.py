"""Vectorised 64-bit word and shingle hashing that avoids creating a Python object per word."""

import string
import sys
from typing import NamedTuple

import numpy as np

from touchledger.llm.batches import lengths_to_offsets, concat_ranges

# Number of characters hashed per chunk. Longer words are split into multiple words.
_CHUNK_SIZE = 1 << 16
# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Flattened words for a batch of texts; text i spans ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WordHasher:
    """Finds and hashes words: alphanumeric runs, or non-whitespace runs if ``keep_punctuation``."""

    def __init__(self, keep_punctuation: bool):
        characters = _all_characters()
        self._in_word = (
            ~np.char.isspace(characters)
            if keep_punctuation
            else np.char.isalnum(characters)
        )
        self._powers = np.cumprod(np.full(_CHUNK_SIZE, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(_CHUNK_SIZE, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def read_folded(self, texts: list[str]) -> Words:
        """Like ``read``, but case-fold the texts first."""
        return self.read([text.casefold() for text in texts])

    def read(self, texts: list[str]) -> Words:
        """Return word hashes with start and end code point offsets relative to each text."""
        joined = "\n".join(texts) + "\n"
        chunks, offset = [], 0
        while offset < len(joined):
            code_points = np.frombuffer(
                joined[offset : offset + _CHUNK_SIZE].encode("utf-32-le"), np.uint32
            )
            edges = np.flatnonzero(
                np.diff(self._in_word.take(code_points), prepend=False, append=False)
            )
            if len(edges) and edges[-1] == len(code_points) and edges[-2] > 0:
                # The last word may cross the chunk boundary, so defer it to the next chunk.
                code_points = code_points[: edges[-2]]
                edges = edges[:-2]
            starts, ends = edges[::2], edges[1::2]
            chunks.append(
                (
                    self._identify(code_points, starts, ends),
                    starts + offset,
                    ends + offset,
                )
            )
            offset += len(code_points)
        hashes, starts, ends = map(np.concatenate, zip(*chunks))
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
        return Words(mix64(hashes), bounds, starts - base_offsets, ends - base_offsets)

    def _identify(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            self._powers[: len(code_points)] * (code_points + 1), out=prefix_sums[1:]
        )
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]


class WordShapeHasher(WordHasher):
    """Hashes each word's shape: the character classes (case, digit, punctuation) it contains."""

    def __init__(self):
        super().__init__(keep_punctuation=True)
        characters = _all_characters()
        predicates = np.char.isalpha, np.char.islower, np.char.isupper, np.char.isdigit
        self._kinds = self._in_word.astype(np.uint8)
        for char_class, predicate in enumerate(predicates, 2):
            self._kinds[predicate(characters)] = char_class
        for char_class, char in enumerate(string.punctuation, 2 + len(predicates)):
            self._kinds[ord(char)] = char_class

    def _identify(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        bits = np.left_shift(1, self._kinds.take(code_points), dtype=np.uint64)
        # Drop the lowest bit, which represents the whitespace between words.
        return np.bitwise_or.reduceat(bits, starts) >> np.uint64(1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every shingle of ``size`` consecutive words."""
    num_shingles = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_shingles].copy()
    for offset in range(1, size):
        combined *= np.uint64(_HASH_BASE)
        combined += hashes[offset : offset + num_shingles]
    return mix64(combined)


def shingles_by_text(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. Short texts are padded to one full shingle."""
    lengths = np.diff(words.bounds)
    padded_lengths = np.maximum(lengths, size)
    padded = np.insert(
        words.hashes, np.repeat(words.bounds[1:], padded_lengths - lengths), 0
    )
    counts = padded_lengths - size + 1
    return hash_shingles(padded, size)[
        concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts)
    ], lengths_to_offsets(counts)


def distinct_by_text(values: np.ndarray, text_indices: np.ndarray, num_texts: int):
    """Return each text's sorted distinct values and their offsets. Values must be below 2**31."""
    keys = np.sort(text_indices.astype(np.int64) << 32 | values.astype(np.int64))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys.astype(np.int32), np.searchsorted(keys, np.arange(num_texts + 1) << 32)


def bounds_to_text_indices(bounds: np.ndarray) -> np.ndarray:
    """Expand per-text offsets into the text index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
