"""Test tokenization and packing using exact round trips and a naive best-fit reference."""

import base64
import os
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    create_edge_case_documents,
    generate_text,
)
from touchledger.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_tokens,
    write_packed,
)
from touchledger.llm.queries import default_vocabulary
from touchledger.llm.tokenizing import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="module")
def encoder():
    return default_vocabulary().encoder()


@pytest.fixture(scope="module")
def plain():
    entries = map(bytes.split, default_vocabulary().content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _unpack_segments(packed, eos_id):
    """Yield each segment's document ID, offset and token IDs, validating positions and padding."""
    rows = zip(packed.to_pylist(), as_matrix(packed), as_matrix(packed, "position_ids"))
    for row, token_ids, positions in rows:
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, row["n_tokens"])
        assert (token_ids[row["n_tokens"] :] == eos_id).all()
        bounds = pairwise(row["cu_seqlens"])
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], bounds
        ):
            assert np.array_equal(positions[start:end], np.arange(end - start))
            yield doc_id, offset, tuple(token_ids[start:end].tolist())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 37)))
def test_segment_tree_best_fit_matches_linear_search(lengths):
    expected = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in expected if load + length <= 37), default=0)
        if best_load:
            expected.remove(best_load)
        expected.append(best_load + length)
    loads = defaultdict(int)
    for length, bin_id in zip(lengths, best_fit_decreasing(lengths, 37)):
        loads[bin_id] += length
    assert sorted(loads.values()) == sorted(expected)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.text(" \n\t\x1c\x85  　's1é—語.") | st.text(), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain, texts):
    token_ids, offsets = encoder.encode(pa.array(["skipped ", *texts])[1:])
    actual = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [plain.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("pool", [1, 1 << 22])
def test_edge_case_rows_round_trip_and_only_oversized_documents_are_split(
    spark, encoder, plain, pool
):
    docs = create_edge_case_documents(spark).coalesce(2)
    packed = pack_tokens(
        docs, default_vocabulary(), length=512, pool_tokens=pool
    ).toArrow()
    segments = Counter(_unpack_segments(packed, encoder.end_id))
    for doc_id, text, _ in EDGE_CASE_ROWS:
        token_ids = encoder.encode(pa.array([text or ""]))[0].tolist()
        assert plain.decode(token_ids) == (text or "")
        token_ids.append(encoder.end_id)
        segments.subtract(
            (doc_id, offset, tuple(token_ids[offset : offset + 512]))
            for offset in range(0, len(token_ids), 512)
        )
    assert set(segments.values()) == {0}


def test_written_matrices_have_minimal_padding(spark, tmp_path):
    docs = create_df(
        spark, [(doc_id, generate_text(doc_id % 300, doc_id)) for doc_id in range(3000)]
    )
    packed = pack_tokens(docs.coalesce(1), default_vocabulary(), pool_tokens=100_000)
    manifest = write_packed(packed, str(tmp_path / "packed")).toPandas()
    written = pq.read_table(tmp_path / "packed")
    assert len(manifest) > 1 and manifest.n_segments.sum() == 3000
    assert as_matrix(written).shape == (manifest.n_rows.sum(), 2048)
    assert (
        written.group_by(["matrix_id", "row"]).aggregate([]).num_rows
        == written.num_rows
    )
    assert manifest.n_tokens.sum() > 0.99 * 2048 * written.num_rows


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 50256), ("piece_bpe_32k.model", 2)]
)
def test_other_vocabularies_encode_special_tokens_as_plain_text(spark, name, end_id):
    vocabulary = Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], name))
    packed = pack_tokens(
        create_df(spark, [(1, "a <|endoftext|> </s> b")]), vocabulary
    ).toArrow()
    ((_, _, token_ids),) = _unpack_segments(packed, end_id)
    assert len(token_ids) > 5 and token_ids.index(end_id) == len(token_ids) - 1


def test_empty_input_returns_no_sequences(spark):
    assert pack_tokens(create_df(spark, []), default_vocabulary()).count() == 0


def test_input_and_output_arrow_batch_sizes_are_bounded(spark, monkeypatch):
    def patched_map_in_arrow(df, pack_fn, _):
        def measure_batch_sizes(batches):
            input_batches = list(batches)
            yield pa.record_batch(
                {
                    "size": [
                        batch.nbytes
                        for batch in [*input_batches, *pack_fn(input_batches)]
                    ]
                }
            )

        return map_in_arrow(df, measure_batch_sizes, "size long")

    ids_df = spark.newSession().range(3000, numPartitions=1)
    docs = ids_df.selectExpr("id AS doc_id", "repeat('made up text ', 300) AS text")
    map_in_arrow = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", patched_map_in_arrow)
    batch_sizes = [
        size for (size,) in pack_tokens(docs, default_vocabulary()).collect()
    ]
    assert sum(batch_sizes) > 15 << 20 and max(batch_sizes) < 3 << 20
