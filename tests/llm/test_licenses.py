"""Test license detection using a brute-force reference and injected notices."""

from itertools import pairwise
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    create_edge_case_documents,
    generate_text,
    generate_words,
)
from tests.support.results import rows_of
from touchledger.llm.license_notices import Notice, common_notices
from touchledger.llm.licenses import NoticeSearchConfig, find_licenses


def _detect_licenses(spark, texts, notices=None):
    result = find_licenses(create_df(spark, enumerate(texts)), notices)
    return [doc_matches for _, doc_matches in rows_of(result, "doc_id", "licenses")]


@pytest.mark.parametrize("shingles, window", [(2, 4), (5, 10), (33, 80)])
def test_band_count_bounds_false_negative_rate_for_least_similar_window(
    shingles, window
):
    min_overlap = -(-4 * shingles // 5)
    similarity = min_overlap / (window + shingles - min_overlap)
    assert (1 - similarity**2) ** NoticeSearchConfig().bands(shingles, window) <= 1e-5


def test_distinguishes_similar_notices_and_reports_exact_spans(spark):
    notices = common_notices()
    notice_texts = [
        "\n# ".join(notice.text.upper().split()).rstrip(".") for notice in notices
    ]
    texts = [
        f"Straße {generate_text(i * 7, i)} {text} {generate_text(i, 0)}"
        for i, text in enumerate(notice_texts)
    ]
    for notice, notice_text, text, (match,) in zip(
        notices, notice_texts, texts, _detect_licenses(spark, texts)
    ):
        assert (match["license"], match["containment"]) == (notice.license, 1)
        assert text[match["start"] : match["end"]] == notice_text


def test_detects_spdx_tags_in_source_comments(spark):
    expected_by_text = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "/* SPDX-License-Identifier: LGPL-2.0-only */": ["LGPL-2.0"],
        "-- SPDX-License-Identifier: LGPL-2.1+": ["LGPL-2.1"],
        "<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->": ["CC-BY-NC-SA-4.0"],
        "Every file needs an SPDX-License-Identifier line.": [],
    }
    matches = _detect_licenses(spark, list(expected_by_text))
    assert [
        [match["license"] for match in doc_matches] for doc_matches in matches
    ] == list(expected_by_text.values())


def test_edited_notice_detection_matches_brute_force(spark):
    rng = Random(0)
    templates = [
        generate_words(length, length)
        for length in (3, 4, 6, 9, 17, 18, 33, 70, 140, 600)
    ]
    texts, expected = [], []
    for i in range(300):
        template = templates[i % len(templates)]
        edited = [word if rng.random() > 0.1 else "edited" for word in template]
        words = (
            generate_words(rng.randrange(99), 1000 + i)
            + edited
            + generate_words(i % 3, 999)
        )
        template_bigrams = set(pairwise(template))
        windows = (words[start : start + len(template)] for start in range(len(words)))
        max_containment = max(
            len(template_bigrams & set(pairwise(window))) for window in windows
        ) / len(template_bigrams)
        texts.append(" ".join(words))
        expected.append(
            [(str(len(template)), max_containment)] if max_containment >= 0.8 else []
        )
    notices = [
        Notice(str(len(template)), "made up", " ".join(template))
        for template in templates
    ]
    matches = _detect_licenses(spark, texts, notices)
    assert [
        [(match["license"], match["containment"]) for match in doc_matches]
        for doc_matches in matches
    ] == expected
    assert 100 < sum(map(len, expected)) < 250


def test_detects_notices_throughout_long_text_but_not_across_documents(spark):
    long_text = f"All rights reserved. {generate_text(200_000, 0)} CC BY-NC 4.0 and all rights reserved"
    matches = _detect_licenses(
        spark, [long_text, "It is released under", "the MIT License"]
    )
    assert [
        [match["category"] for match in doc_matches] for doc_matches in matches
    ] == [["restricted"] * 3, [], []]


def test_handles_edge_case_rows_notices_and_empty_input(spark):
    assert rows_of(find_licenses(create_edge_case_documents(spark)), "licenses") == [
        ([],)
    ] * len(EDGE_CASE_ROWS)
    assert _detect_licenses(
        spark, ["one two"], [("a", "b", None), ("c", "d", "one")]
    ) == [[]]
    assert _detect_licenses(spark, []) == []
