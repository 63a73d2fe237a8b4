"""Test the corpus pipeline end to end with injected duplicates and benchmark leaks."""

import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    create_df,
    generate_labelled_documents,
    create_edge_case_documents,
    generate_text,
    table,
)
from tests.support.results import rows_of
from touchledger.llm import queries

ITEM = generate_text(25, "item")
ORIGINAL = generate_text(300, "original")
ROWS, QUALITIES = generate_labelled_documents(200)
INJECTED_ROWS = [
    (1000, ORIGINAL, "s0"),
    (1001, ORIGINAL, "s1"),
    (1002, f"{ORIGINAL} and a little more", "s2"),
    (1003, f"{generate_text(80, 'host')} {ITEM}", "s0"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(table(ROWS + INJECTED_ROWS), path / "documents.parquet")
    pq.write_table(table(QUALITIES, LABELS_SCHEMA), path / "labels.parquet")
    pq.write_table(table([(1, ITEM)], BENCHMARK_SCHEMA), path / "benchmark.parquet")
    return str(path)


def test_applies_each_stage_and_resumes_from_checkpoints(spark, folder, tmp_path):
    def read_output_ids(stage):
        (attempt_dir,) = (tmp_path / stage).iterdir()
        return sorted(pq.read_table(attempt_dir)["doc_id"].to_pylist())

    packed = corpus_pipeline.run(spark, folder, str(tmp_path)).toArrow()
    clean_ids = [doc_id for doc_id, quality in QUALITIES if quality]
    assert read_output_ids("quality_rules") == [*clean_ids, 1000, 1001, 1002, 1003]
    assert read_output_ids("near_duplicates") == [*clean_ids, 1000, 1003]
    assert read_output_ids("decontamination") == [*clean_ids, 1000]
    mixed_ids = read_output_ids("source_mix")
    assert len(set(mixed_ids)) < len(mixed_ids) and set(mixed_ids) < {*clean_ids, 1000}
    assert (
        sorted(
            doc_id for doc_ids in packed["doc_ids"].to_pylist() for doc_id in doc_ids
        )
        == mixed_ids
    )
    assert corpus_pipeline.run(spark, folder, str(tmp_path)).count() == packed.num_rows
    assert len(list(tmp_path.glob("*/attempt_*"))) == len(
        corpus_pipeline.PIPELINE_STAGES
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, folder, tmp_path, is_empty
):
    docs = create_df(spark, []) if is_empty else create_edge_case_documents(spark)
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    packed_ids = {
        doc_id
        for doc_ids in docs.toArrow()["doc_ids"].to_pylist()
        for doc_id in doc_ids
    }
    assert packed_ids == (set() if is_empty else {None, 5, 2**63 - 1})


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.deduplicated_lines,
        queries.quality_verdicts,
        queries.sharded_documents,
    ],
)
def test_native_queries_return_every_document_without_python_udfs(
    spark, folder, capsys, query
):
    result = query(spark, folder)
    result.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert rows_of(result, "doc_id") == [row[:1] for row in ROWS + INJECTED_ROWS]
