"""Test benchmark leak detection using a brute-force reference and injected passages."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    create_df,
    create_edge_case_documents,
    generate_text,
    generate_words,
)
from tests.support.results import rows_of
from touchledger.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from touchledger.llm.hamming import HammingIndex, WindowHasher


def _detect_leaks(spark, texts, items, config=LeakSearchConfig()):
    result = find_leaks(
        create_df(spark, enumerate(texts)),
        create_df(spark, items, BENCHMARK_SCHEMA),
        config,
    )
    return [
        [tuple(leak.values()) for leak in doc_leaks]
        for _, doc_leaks in rows_of(result, "doc_id", "leaks")
    ]


def _shingles(text):
    return Counter(zip(*(text[shift:] for shift in range(5))))


def _brute_force_leaks(texts, items):
    """Find leaks by comparing every window with every item. Texts and items are word lists."""
    item_shingles = list(map(_shingles, items))
    item_frequency = Counter(
        shingle for shingles in item_shingles for shingle in shingles
    )

    def sum_weights(counts):
        return math.fsum(
            n * math.log1p(len(items) / item_frequency.get(s, 1))
            for s, n in counts.items()
        )

    def score_windows(text, item_id):
        for start in range(1 - len(items[item_id]), len(text)):
            window_shingles = _shingles(
                text[max(start, 0) : start + len(items[item_id])]
            )
            similarity = sum_weights(
                item_shingles[item_id] & window_shingles
            ) / sum_weights(item_shingles[item_id] | window_shingles)
            yield item_id, round(similarity, 12), max(start, 0)

    def find_text_leaks(text):
        text_shingles = set(_shingles(text))
        candidate_ids = [
            item_id
            for item_id, shingles in enumerate(item_shingles)
            if not text_shingles.isdisjoint(shingles)
        ]
        best_matches = [
            max(score_windows(text, item_id), key=lambda leak: leak[1])
            for item_id in candidate_ids
        ]
        return [leak for leak in best_matches if leak[1] >= 0.8]

    return list(map(find_text_leaks, texts))


@pytest.mark.parametrize("width", [7, 300])
def test_window_fingerprints_match_naive_simhash(width):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 900, np.uint64)
    weights = rng.integers(1, 5, 900)
    starts = np.arange(0, 900 - width, 37)
    fingerprints = WindowHasher(hashes, weights, width).fingerprints(starts, width)
    for start, fingerprint in zip(starts, fingerprints):
        window_hashes, window_weights = (
            hashes[start : start + width],
            weights[start : start + width],
        )
        votes = [
            window_weights[window_hashes >> np.uint64(bit) & 1 == 1].sum()
            for bit in range(64)
        ]
        assert int(fingerprint) == sum(
            1 << bit for bit in range(64) if 2 * votes[bit] > window_weights.sum()
        )


@pytest.mark.parametrize("radius, key_blocks", [(0, 1), (3, 1), (6, 2), (8, 2), (8, 3)])
def test_hamming_radius_search_matches_brute_force(radius, key_blocks):
    rng = np.random.default_rng(0)
    fingerprints = np.repeat(rng.integers(0, 2**64, 400, np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 11]) for n in range(800)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius, key_blocks).near(queries), expected
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=9000)]
)
def test_detects_items_of_any_length_at_any_offset(spark, search):
    rng = Random(0)
    items = [
        (length, " ".join(generate_words(length, length)))
        for length in [*range(5, 70), 400]
    ]
    offsets = [rng.choice([0, rng.randrange(50)]) for _ in items]
    texts = [
        f"{generate_text(offset, -1)} ({text.upper().replace(' ', ', ')}) {generate_text(rng.randrange(3), -2)}"
        for (_, text), offset in zip(items, offsets)
    ]
    expected = [[(item_id, 1, offset)] for (item_id, _), offset in zip(items, offsets)]
    assert _detect_leaks(spark, [*texts, generate_text(5000, 1000)], items, search) == [
        *expected,
        [],
    ]


def test_edited_items_are_scored_by_exact_similarity(spark):
    items = [generate_words(80, seed) for seed in range(100)]
    lightly_edited = [" ".join([*item[:40], "edited", *item[41:]]) for item in items]
    half_replaced = [" ".join(item[:40] + generate_words(40, 999)) for item in items]
    reordered = [" ".join(sorted(item)) for item in items]
    texts = [
        f"{generate_text(20, 998)} {text} {generate_text(9, 997)}"
        for text in lightly_edited + half_replaced + reordered
    ]
    leaks = _detect_leaks(
        spark, texts, [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    )
    detected = [leak for doc_leaks in leaks[:100] for leak in doc_leaks]
    assert len(detected) >= 99 and not any(leaks[100:])
    assert [similarity for _, similarity, _ in detected] == pytest.approx(
        [71 / 81] * len(detected)
    )


def test_detects_short_items_with_first_or_last_word_changed(spark):
    items = [generate_words(15 + seed % 45, seed) for seed in range(200)]
    edited = [["edited", *item[1:]] for item in items] + [
        [*item[:-1], "edited"] for item in items
    ]
    texts = [
        " ".join(generate_words(i % 13, -1) + item + generate_words(9, -2))
        for i, item in enumerate(edited)
    ]
    leaks = _detect_leaks(
        spark, texts, [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    )
    detected = [
        i % len(items) in [leak[0] for leak in doc_leaks]
        for i, doc_leaks in enumerate(leaks)
    ]
    assert sum(detected) >= 0.98 * len(texts)


@pytest.mark.parametrize("length, changed", [(60, 2), (100, 6), (200, 17), (400, 39)])
def test_detects_all_copies_just_above_threshold(spark, length, changed):
    items = [generate_words(length, seed) for seed in range(4000 // length)]
    texts = []
    for i, item in enumerate(items):
        num_replaced = changed + 2 * (i == 0)
        edited_prefix = item[: length // 2] + [
            f"x{word}" for word in generate_words(num_replaced, 500 + i)
        ]
        texts.append(
            generate_words(i % 23, 998)
            + edited_prefix
            + item[len(edited_prefix) :]
            + generate_words(9, 997)
        )
    expected = _brute_force_leaks(texts, items)
    assert not expected[0] and all(expected[1:])
    assert (
        _detect_leaks(spark, map(" ".join, texts), enumerate(map(" ".join, items)))
        == expected
    )


def test_repetitive_shifted_and_truncated_copies_match_brute_force(spark):
    rng = Random(0)
    items = [rng.choices("ab" if n % 2 else "abcdef", k=5 + 3 * n) for n in range(14)]
    items.append(list("abc" * 9))

    def mutate_random_item():
        item = rng.choice(items)
        position = rng.randrange(len(item))
        return (
            item[:position]
            + ["x"] * rng.randrange(2)
            + item[position + rng.randrange(3) :]
        )

    texts = [
        sum((mutate_random_item() for _ in range(1 + n % 3)), [])[n % 4 :]
        for n in range(80)
    ]
    expected = _brute_force_leaks(texts, items)
    assert (
        _detect_leaks(spark, map(" ".join, texts), enumerate(map(" ".join, items)))
        == expected
    )


def test_instruction_shared_by_all_items_is_not_a_leak(spark):
    instruction = generate_text(100, 0)
    items = [
        (item_id, f"{instruction} {generate_text(8, item_id)}")
        for item_id in range(1, 60)
    ]
    leaks = _detect_leaks(
        spark, [f"{instruction} {generate_text(8, 99)}", items[0][1]], items
    )
    assert leaks == [[], [(1, 1, 0)]]


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000, 1500])
def test_index_size_does_not_affect_similarity(spark, index_bytes):
    items = [generate_words(30, 100 + n % 3) + generate_words(50, n) for n in range(12)]
    edited = [
        [*item[: 6 * n], "edited", *item[6 * n + 1 :]] for n, item in enumerate(items)
    ]
    # These texts start with shingles that occur only in other items.
    prefix_swapped = [items[n - 1][:7] + item[7:] for n, item in enumerate(items)]
    texts = edited + prefix_swapped
    config = LeakSearchConfig(index_bytes=index_bytes)
    leaks = _detect_leaks(
        spark, map(" ".join, texts), enumerate(map(" ".join, items)), config
    )
    assert all(leaks) and leaks == _brute_force_leaks(texts, items)


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=100)]
)
def test_handles_edge_case_rows_and_items(spark, search):
    suffix = " ".join(EDGE_CASE_ROWS[10][1].split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(30, 2)),
        (4, suffix),
        (4, suffix),
    ]
    docs = create_edge_case_documents(spark)
    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    contaminated_docs = find_leaks(docs, benchmark, search).where("contaminated")
    matches = contaminated_docs.select("doc_id", "leaks.item_id")
    assert rows_of(matches) == [(5, [None]), (5, [None]), (2**63 - 1, [4])]
    clean_docs = drop_contaminated(docs, benchmark, search)
    assert clean_docs.columns == docs.columns
    assert rows_of(clean_docs, "leaks") == [("mine",)] * (len(EDGE_CASE_ROWS) - 3)


def test_empty_tables(spark):
    assert _detect_leaks(spark, [generate_text(30, 0)], []) == [[]]
    assert _detect_leaks(spark, [], [(1, generate_text(30, 0))]) == []
