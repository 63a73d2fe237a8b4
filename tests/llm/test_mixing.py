"""Test source mixing against reference SQL targets and sequential Sainte-Lague apportionment."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    create_df,
    create_edge_case_documents,
    generate_text,
    table,
)
from tests.support.results import assert_same_rows, rows_of
from touchledger.llm.mixing import MixConfig, cycling_weights, mix_sources
from touchledger.runtime import create_small_df

# Skewed towards one source. Of the rest, one is capped immediately and one after redistribution.
SOURCE_COUNTS = {"hot": 600, "a": 150, "B": 10, "é": 75, None: 100}
ROWS = [
    (doc_id, generate_text(1 + doc_id % 80, doc_id), source)
    for doc_id, source in enumerate(Counter(SOURCE_COUNTS).elements())
]
DETERMINISTIC_COLUMNS = ("doc_id", "size", "source_size", "target")


def _mix(docs, config=MixConfig(shards=7)):
    return mix_sources(docs, cycling_weights(docs, (1, 2, 3)), config)


@pytest.fixture(scope="module")
def mix(spark):
    return _mix(create_df(spark, ROWS))


def test_sources_meet_their_capped_targets(mix):
    plan = mix.plan().toArrow()
    assert_same_rows(
        plan.select(DETERMINISTIC_COLUMNS),
        run_reference_sql(table(ROWS), "source_targets"),
    )
    plan = plan.to_pandas().assign(copies=lambda pdf: pdf.shards.map(len))
    assert (plan.taken <= 3 * plan["size"]).all()
    assert (plan.target == 3 * plan.source_size).any()
    for _, group in plan.groupby("source", dropna=False):
        assert group.taken.sum() == pytest.approx(group.target.max(), rel=0.01)
        assert (group.taken != group.copies * group["size"]).sum() <= 2
        assert group.copies.max() - group.copies.min() <= 1


def test_quotas_match_sequential_block_allocation(mix):
    targets = dict(rows_of(mix.plan(), "source", "target"))
    quotas = rows_of(mix.quotas())
    total_blocks = round(sum(targets.values()) / quotas[0][3])
    allocated, expected = Counter(), Counter()
    for shard in range(7):
        while allocated.total() < total_blocks * (shard + 1) // 7:
            next_source = max(
                targets,
                key=lambda source: targets[source] / (2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            expected[shard, next_source] += 1
    assert {(shard, source): blocks for shard, source, blocks, _ in quotas} == expected
    word_counts = Counter()
    for shard, source, text in rows_of(
        mix.documents(with_shard=True), "shard", "source", "text"
    ):
        word_counts[shard, source] += len(text.split())
    assert all(
        abs(word_counts[key] - blocks * quotas[0][3]) <= 100
        for key, blocks in expected.items()
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    docs = create_df(session, ROWS[::-1]).repartition(5)
    baseline = rows_of(mix.plan(), "doc_id", "shards")
    assert rows_of(_mix(docs).plan(), "doc_id", "shards") == baseline
    assert (
        rows_of(_mix(docs, MixConfig(shards=7, seed=1)).plan(), "doc_id", "shards")
        != baseline
    )


def test_custom_weights_budget_and_sizes(spark):
    weights = create_small_df(
        spark, "source string, weight int", source=["a", None], weight=[3, 1]
    )
    docs = create_df(spark, ROWS).withColumn("tokens", lit(1000))
    plan = mix_sources(docs, weights, MixConfig(budget=0.2), col("tokens")).plan()
    sampled_tokens = dict(rows_of(plan.groupBy("source").sum("taken")))
    expected = dict.fromkeys(SOURCE_COUNTS, 0) | {"a": 140_250, None: 46_750}
    assert sampled_tokens == pytest.approx(expected, rel=0.01)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    mix = _mix(docs)
    plan = mix.plan().toArrow()
    assert_same_rows(
        plan.select(DETERMINISTIC_COLUMNS),
        run_reference_sql(table(EDGE_CASE_ROWS), "source_targets"),
    )
    assert all(
        0 <= sampled_size <= 3 * size
        for size, sampled_size in rows_of(plan, "size", "taken")
    )
    assert mix.documents().columns == docs.columns
    assert rows_of(mix.documents().where("doc_id = 5"), "size") == [("mine",)] * 9
    assert rows_of(
        _mix(create_df(spark, [(1, None, "a")])).plan(), "target", "taken"
    ) == [(0, 0)]
    assert _mix(create_df(spark, [])).plan().count() == 0
