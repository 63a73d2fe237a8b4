"""Test line deduplication against brute-force pairwise edit distances."""

from functools import cache
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    create_edge_case_documents,
    generate_words,
)
from tests.support.results import rows_of
from touchledger.llm.line_dedup import dedup_lines
from touchledger.runtime import BROADCAST_BYTES


@cache
def _is_within_edit_distance(line, other, edits):
    while line and other and line[0] == other[0]:
        line, other = line[1:], other[1:]
    if not (line and other and edits):
        return max(len(line), len(other)) <= edits
    suffix_pairs = (line[1:], other), (line, other[1:]), (line[1:], other[1:])
    return any(_is_within_edit_distance(*pair, edits - 1) for pair in suffix_pairs)


def _generate_corrupted_lines(rng):
    """Yield lines of varying length with up to three random typos each."""
    originals = [
        "",
        " ",
        "a",
        "é𝔘b",
        *[" ".join(generate_words(count, count)) for count in (2, 3, 9, 30)],
    ]
    while True:
        line = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            position = rng.choice(
                [0, len(line) // 2, len(line), rng.randint(0, len(line))]
            )
            line = (
                line[:position]
                + rng.choice(["", "a", "é"])
                + line[position + rng.randrange(2) :]
            )
        yield line


@pytest.mark.parametrize(
    "max_edits, broadcast", [(0, True), (1, True), (1, False), (2, True)]
)
def test_removes_only_lines_within_edit_distance_of_earlier_line(
    spark, max_edits, broadcast
):
    session = spark.newSession()
    lines = _generate_corrupted_lines(Random(0))
    if not broadcast:
        session.conf.set(BROADCAST_BYTES.key, -1)
    docs = [[next(lines) for _ in range(8)] for _ in range(60)]
    seen_lines = set()
    expected = []
    for doc_id, doc_lines in enumerate(docs):
        exact_indices, near_indices = [], []
        for i, line in enumerate(doc_lines):
            if line.strip():
                if any(
                    _is_within_edit_distance(line, other, max_edits)
                    for other in seen_lines
                ):
                    (exact_indices if line in seen_lines else near_indices).append(i)
                seen_lines.add(line)
        text = "\n".join(
            line
            for i, line in enumerate(doc_lines)
            if i not in exact_indices + near_indices
        )
        expected.append(
            (
                doc_id,
                text,
                8,
                len(exact_indices),
                len(near_indices),
                sorted(exact_indices + near_indices),
            )
        )
    rows = [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in enumerate(docs)]
    assert (
        rows_of(dedup_lines(create_df(session, rows[::-1]).drop("source"), max_edits))
        == expected
    )


def test_handles_very_long_lines_and_large_near_duplicate_cluster(spark):
    long_line = " ".join(generate_words(60_000, 0))
    long_variants = [
        long_line,
        f"{long_line[:123_456]}#{long_line[123_456:]}",
        f"{long_line[:999]}##{long_line[1001:]}",
    ]
    short_variants = [f"see note {chr(0x4E00 + i)} below" for i in range(3000)]
    result = dedup_lines(create_df(spark, enumerate(long_variants + short_variants)))
    assert rows_of(result.where("n_near = 0"), "doc_id") == [(0,), (2,), (3,)]


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    docs = create_edge_case_documents(spark).unionByName(
        create_df(spark, [(None, "one\ntwo")]), True
    )
    result = dedup_lines(docs).toArrow()
    expected = create_df(spark, [*EDGE_CASE_ROWS, (None, "two")])
    assert rows_of(result, "doc_id", "text", "source") == rows_of(expected)
    assert set(result.column_names) > set(docs.columns)
    assert rows_of(result, "text", "n_lines")[:3] == [(None, 0), (None, 0), ("", 1)]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_df(spark, [])).count() == 0
