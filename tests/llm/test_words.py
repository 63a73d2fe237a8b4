"""Test word hashing and the numerical helpers against plain Python references."""

import math
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.llm.corpus import generate_text
from touchledger.llm import minhash
from touchledger.llm.calibration import (
    PlattScale,
    binomial_cdf,
    recall_threshold,
    sigmoid,
)
from touchledger.llm.words import WordHasher, shingles_by_text

READER = WordHasher(keep_punctuation=False)


def _assert_matches_regex_tokenization(texts):
    tokens = READER.read(texts)
    matches = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    assert np.diff(tokens.bounds).tolist() == list(map(len, matches))
    all_matches = [match for text_matches in matches for match in text_matches]
    assert list(zip(tokens.starts, tokens.ends)) == [
        match.span() for match in all_matches
    ]
    words = [match[0] for match in all_matches]
    assert (
        len(set(zip(words, tokens.hashes)))
        == len(set(words))
        == len(set(tokens.hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(), max_size=5))
def test_tokenization_matches_regex_and_hashes_are_consistent(texts):
    _assert_matches_regex_tokenization(texts)


def test_words_are_not_split_at_chunk_boundaries():
    _assert_matches_regex_tokenization(
        [generate_text(60_000, 1), "", generate_text(100, 1)]
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [" ".join(map(str, range(start, start + 900))) for start in (0, 100)]
    signatures = minhash.compute_signatures(
        *shingles_by_text(READER.read(texts), 1), 4000
    )
    assert (signatures[0] == signatures[1]).mean() == approx(0.8, abs=0.02)


def test_binomial_cdf():
    pmf = [math.comb(30, k) * 0.8**k * 0.2 ** (30 - k) for k in range(31)]
    assert binomial_cdf(30, 0.8) == approx(np.cumsum(pmf), rel=1e-9)


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    calibrator = PlattScale.fit(scores, rng.random(20_000) < sigmoid(2 * scores - 1))
    assert (calibrator.slope, calibrator.offset) == approx((2, -1), abs=0.1)


def test_recall_threshold_meets_target_at_confidence_level():
    samples = np.random.default_rng(0).random((400, 1000))
    miss_rates = np.array([recall_threshold(positives, 0.95) for positives in samples])
    assert 0.92 < (miss_rates <= 0.05).mean() < 1
