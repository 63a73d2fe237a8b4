"""Tests for shard assignment: balance, stability and output files."""

from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_df, create_edge_case_documents
from tests.support.results import rows_of
from touchledger.llm.sharding import ShardTable, assign_shards, write_shards


def _get_owner_names(table):
    return [table.names[owner] for owner in table.owners]


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(_get_owner_names(ShardTable.numbered(64))).values()) == {
        1024,
        1025,
    }
    weighted_counts = Counter(
        _get_owner_names(ShardTable({"a": 1, "b": 2.5, "c": 0.5}, 4001))
    )
    assert weighted_counts == pytest.approx({"a": 1000, "b": 2500, "c": 500}, abs=1)
    assert _get_owner_names(ShardTable("abc", 7)) == _get_owner_names(
        ShardTable("cab", 7)
    )


def test_adding_a_shard_causes_near_minimal_slot_reassignment():
    before, after = (_get_owner_names(ShardTable.numbered(count)) for count in (20, 21))
    assert sum(old != new for old, new in zip(before, after)) / len(before) < 1.2 / 21


@pytest.mark.parametrize(
    "shards, slots", [([], 7), ("ab", 9), ("abc", 2), ({"a": 0}, 7)]
)
def test_rejects_invalid_shard_configuration(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_rows_are_assigned_evenly_by_slot_and_written_once(spark, tmp_path):
    table = ShardTable.numbered(4, 1009)
    rows = [(i if i % 3 else None, f"text {i}", "hot") for i in range(8000)]
    sharded_df = assign_shards(create_df(spark, rows), table)
    owners = _get_owner_names(table)
    assert all(
        owners[slot] == shard for slot, shard in rows_of(sharded_df, "slot", "shard")
    )
    manifest_df = write_shards(sharded_df, str(tmp_path / "shards"))
    shard_sizes = dict(rows_of(manifest_df.groupBy("shard").sum("n_docs")))
    assert shard_sizes == pytest.approx(dict.fromkeys(table.names, 2000), rel=0.1)
    assert rows_of(spark.read.parquet(str(tmp_path / "shards"))) == rows_of(sharded_df)


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    table = ShardTable.numbered(5, 101)
    sharded_rows = rows_of(
        assign_shards(create_edge_case_documents(spark), table),
        "doc_id",
        "shard",
        "a.b c",
    )
    assert len(sharded_rows) == len(EDGE_CASE_ROWS) and {
        row[1] for row in sharded_rows
    } <= set(table.names)
    assert len({row for row in sharded_rows if row[0] == 5}) == 1
    assert (
        write_shards(
            assign_shards(create_df(spark, []), table), str(tmp_path / "none")
        ).count()
        == 0
    )
