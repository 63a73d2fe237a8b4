"""MinHash permutations, LSH band keys and collision probabilities."""

import math

import numpy as np

from touchledger.llm.words import mix64


def hash_multipliers(num_hashes: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which permutes well-mixed 32-bit hashes."""
    return mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the low 16 bits of ``num_hashes`` MinHash values for each text.

    Every text must have at least one shingle.
    """
    hashes = shingles.astype(np.uint32)
    permuted = np.empty_like(hashes)
    signatures = np.empty((len(offsets) - 1, num_hashes), np.uint16)
    for column, multiplier in enumerate(hash_multipliers(num_hashes)):
        np.multiply(hashes, multiplier, out=permuted)
        signatures[:, column] = np.minimum.reduceat(permuted, offsets[:-1])
    return signatures


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of ``band_rows`` values to a 64-bit key, seeded to keep bands distinct."""
    keys = mix64(np.arange(1, signatures.shape[1] // band_rows + 1, dtype=np.uint64))
    for row in range(band_rows):
        keys = mix64(keys + signatures[:, row::band_rows])
    return keys.view(np.int64)


def bands_needed(similarity: float, band_rows: int, false_negative_rate: float) -> int:
    """Return the minimum band count that stays within ``false_negative_rate`` at ``similarity``."""
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(similarity**band_rows))
    )
