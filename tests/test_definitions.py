"""Test that every plan with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.support.results import assert_same_rows, run_reference_sql
from touchledger.cli import get_all_plans
from touchledger.runtime import BROADCAST_BYTES, HEAVY_USER_ROWS, TILE_SIZE

PLANS = get_all_plans()

# Plans whose reference SQL file is named differently from the plan.
SQL_NAME_OVERRIDES = {
    "ingest_campaign_export": "canonical_events",
    "ingest_spend_export": "canonical_spend",
    "load_web_events": "loaded_events",
    "load_ad_spend": "loaded_spend",
    "load_raw_tables": "load_counts",
    "upsert_web_events": "merged_events",
    "restate_ad_spend": "restated_spend",
    "build_mart": "channel_roi",
    "build_sessions": "sessions",
    "build_conversions": "conversions",
    "build_touchpoints": "touchpoints",
    "publish_views": "attribution_view",
    "verify_mart_counts": "mart_counts",
    "resume_mart_build": "resumed_build",
    "stream_event_load": "delivered_events",
    "stream_sessions": "live_sessions",
    "stream_conversion_credit": "conversion_ends",
    "stream_channel_roi": "roi_cells",
    "stream_hourly_traffic": "hourly_traffic",
    "stream_spend_totals": "spend_totals",
}
REFERENCE_QUERIES = {
    name: SQL_NAME_OVERRIDES.get(name, name)
    for name in PLANS
    if files("touchledger.plans")
    .joinpath(f"sql/{SQL_NAME_OVERRIDES.get(name, name)}.sql")
    .is_file()
}
PLANS_WITH_ROUNDED_RATIOS = ("build_mart", "channel_roi", "exports_to_roi")

# Configs that force a few hundred rows through the code paths designed for billions.
EXECUTION_CONFIGS = {
    "plain": {},
    "thinned": {HEAVY_USER_ROWS.key: 200, TILE_SIZE.key: 7},
    "unbroadcast": {
        HEAVY_USER_ROWS.key: 1,
        BROADCAST_BYTES.key: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
}
PLANS_WITH_USER_HISTORIES = (
    "build_mart",
    "event_sessions",
    "session_quality",
    "conversion_key_violations",
    "attribution_lookback",
    "attribution_linear",
    "attribution_time_decay",
    "attribution_last_non_direct",
    "shapley_attribution",
    "assisted_conversions",
    "landing_page_credit",
    "session_timeout_sensitivity",
    "roi_by_model",
    "top_conversion_paths",
    "path_length_and_lag",
    "new_customer_cac",
    "reported_vs_attributed",
    "incremental_sessions",
    "incremental_attribution",
)
PLANS_WITH_LOOKUPS = (
    "upsert_web_events",
    "restate_ad_spend",
    "campaign_name_map",
    "build_mart",
)

CASES = [
    *[
        (name, dataset, "plain")
        for dataset in ("small_shop", "awkward_shop")
        for name in REFERENCE_QUERIES
    ],
    *[(name, "empty_shop", "plain") for name in PLANS],
    *[(name, "awkward_shop", "thinned") for name in PLANS_WITH_USER_HISTORIES],
    *[(name, "awkward_shop", "unbroadcast") for name in PLANS_WITH_LOOKUPS],
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently as each leaves Spark mostly idle."""

    def run_plan(name, dataset_dir, config_name):
        session = spark.newSession()
        for key, value in EXECUTION_CONFIGS[config_name].items():
            session.conf.set(key, value)
        return PLANS[name](session, dataset_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for name, dataset, config_name in (
        item.callspec.params["case"] for item in selected_tests
    ):
        dataset_dir = request.getfixturevalue(dataset)
        futures[name, dataset, config_name] = pool.submit(
            run_plan, name, dataset_dir, config_name
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_plan_matches_reference_sql(request, results, case):
    name, dataset, _ = case
    actual = results[case].result()
    if name in REFERENCE_QUERIES:
        expected = run_reference_sql(
            request.getfixturevalue(dataset), REFERENCE_QUERIES[name]
        )
        rounded_columns = (
            ("cpa", "cac", "roas") if name in PLANS_WITH_ROUNDED_RATIOS else ()
        )
        assert_same_rows(actual, expected, rounded_columns)
    else:
        assert actual.num_rows == 0


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_reference_sql_returns_rows_on_edge_case_dataset(awkward_shop, name):
    assert run_reference_sql(awkward_shop, REFERENCE_QUERIES[name]).num_rows > 0
