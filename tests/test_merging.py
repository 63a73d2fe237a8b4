"""Test that merges shuffle only the affected rows, not the whole target table."""

import pytest

from tests.support.results import (
    assert_same_rows,
    run_reference_sql,
    rows_of,
    count_shuffled_rows,
)
from tests.support.tables import make_event, make_feed_line, write_dataset
from touchledger.jobs.merging import read_by_keys
from touchledger.plans import loading
from touchledger.runtime import BROADCAST_BYTES, create_small_df, generate_unique_name
from touchledger.sources.warehouse import RAW_EVENTS, Warehouse


@pytest.fixture
def tight(spark, tmp_path):
    """Return a warehouse whose session has a broadcast threshold too low for 100 keys."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 1500)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return Warehouse(
        session, str(tmp_path / "warehouse"), generate_unique_name("test") + "_"
    )


def test_feed_too_large_to_broadcast_does_not_shuffle_target_table(tight, tmp_path):
    events = [
        make_event(f"e{number}", "u", "2021-01-01 10:00") for number in range(5050)
    ]
    lines = [
        make_feed_line(n, row, user_id="uvv"[n % 3])
        for n, row in enumerate(events[-200:])
    ]
    folder = write_dataset(
        tmp_path / "data", web_events=events[:5000], event_feed=lines
    )
    merged = loading.upsert_web_events(tight.spark, folder, tight)
    assert 0 < count_shuffled_rows(merged, "page_url") < 1000
    assert_same_rows(merged, run_reference_sql(folder, "merged_events"))

    ids = create_small_df(
        tight.spark, "event_id string", event_id=[f"e{n}" for n in range(200)]
    )
    matched = read_by_keys(tight.raw.open(), RAW_EVENTS, ids)
    assert 0 < count_shuffled_rows(matched, "page_url") < 1000
    assert rows_of(matched, "event_id") == rows_of(ids)


@pytest.mark.parametrize("limit", [-1, 1500])
def test_replacing_many_keys_handles_nulls_and_duplicates(tight, limit):
    def create_pairs_df(values):
        return create_small_df(
            tight.spark, "a long, b long", **dict(zip("ab", zip(*values)))
        )

    tight.spark.conf.set(BROADCAST_BYTES.key, limit)
    unchanged = [(None, n) for n in range(100)]
    replaced = [(n, None) for n in [None, *range(100)]]
    with tight.raw.change() as tables:
        tables.write("pairs", create_pairs_df(unchanged + replaced * 2))
        tables.revise(
            "pairs", create_pairs_df(replaced * 2), create_pairs_df(replaced[1:2])
        )
    assert rows_of(tables.read("pairs")) == unchanged + replaced[1:2]
