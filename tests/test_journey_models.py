"""Test journey-based models against brute-force NumPy reference implementations."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import spark_partition_id
from pytest import approx

from tests.support.results import query_duckdb, approx_rows, run_reference_sql, rows_of
from tests.support.tables import make_event, create_df
from touchledger.learning import chains, exposure, markov
from touchledger.plans import estimates
from touchledger.plans.definitions import build_query
from touchledger.runtime import HEAVY_USER_ROWS, create_small_df
from touchledger.schemas import CHANNEL_KEY


def _load_journeys(folder):
    """Return each user's session channels up to the first purchase, with a conversion flag."""
    query = f"""
        SELECT list([{", ".join(CHANNEL_KEY)}] ORDER BY user_seq), count(bought_in) > 0
        FROM (
          SELECT *, min(session_num) FILTER (event_type = 'purchase')
            OVER (PARTITION BY user_id) AS bought_in
          FROM ({build_query("labelled_events")})
          WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
        )
        WHERE is_session_start AND session_num <= coalesce(bought_in, session_num)
        GROUP BY user_id"""
    paths, labels = query_duckdb(folder, query).to_pydict().values()
    return [
        (list(map(tuple, path)), converted) for path, converted in zip(paths, labels)
    ]


def _load_source_journeys(folder):
    return [
        ([source for source, _, _ in path], converted)
        for path, converted in _load_journeys(folder)
    ]


def _count_transitions(journeys):
    paths = (
        ["start", *path, chains.WON if converted else chains.LOST]
        for path, converted in journeys
    )
    return Counter(transition for path in paths for transition in pairwise(path))


def _expected_conversion_probabilities(transitions, removed_state=chains.LOST):
    """Return each state's limiting conversion probability, with no transitions out of ``removed_state``."""
    states = list(
        {state for transition in transitions for state in transition} | {chains.WON}
    )
    matrix = np.zeros((len(states), len(states)))
    won_index = states.index(chains.WON)
    for (state, target), count in transitions.items():
        matrix[states.index(state), states.index(target)] = count * (
            state != removed_state
        )
    matrix[won_index, won_index] = 1
    matrix /= np.maximum(matrix.sum(axis=1, keepdims=True), 1)
    return dict(zip(states, np.linalg.matrix_power(matrix, 2**30)[:, won_index]))


def _create_transitions_df(spark, transitions):
    counts = {pair: count for pair, count in transitions.items() if pair[0] != "start"}
    states, targets = map(list, zip(*counts))
    schema = "state string, target string, moves long"
    return create_small_df(
        spark, schema, state=states, target=targets, moves=list(counts.values())
    )


def test_removal_effects_match_solving_the_chain_without_each_source(spark, shop):
    journeys = _load_source_journeys(shop)
    transitions = _count_transitions(journeys)
    conversions = sum(converted for _, converted in journeys)
    effects = {
        source: 1
        - _expected_conversion_probabilities(transitions, source)["start"]
        / _expected_conversion_probabilities(transitions)["start"]
        for source in {source for path, _ in journeys for source in path}
    }
    scale = conversions / sum(effects.values())
    expected = {
        key: approx((effect, effect * scale), abs=1e-9)
        for key, effect in effects.items()
    }
    rows = rows_of(estimates.markov_attribution(spark, shop))
    assert {row[0]: row[1:] for row in rows} == expected


def test_purchase_probabilities(spark, shop):
    journeys = _load_journeys(shop)
    transitions = _count_transitions(journeys)
    probabilities = _expected_conversion_probabilities(transitions)
    session_counts = Counter(state for path, _ in journeys for state in path)
    expected = {
        state: (
            count,
            transitions[state, chains.WON],
            approx(probabilities[state], rel=1e-9, abs=0),
        )
        for state, count in session_counts.items()
    }
    rows = rows_of(estimates.campaign_purchase_probability(spark, shop))
    assert {row[:3]: row[3:] for row in rows} == expected


def test_multi_block_chain_matches_reference(spark):
    """A bot alternates between a and b; rare states form a cycle, a linear path and a non-converting path."""
    journeys = [
        (list("ab" * 500), False),
        (list("cdcefgh"), True),
        (list("xxy"), False),
    ]
    journeys += [(list("ca"), True), (["d"], False)] * 50
    transitions = _count_transitions(journeys)
    transitions_df = _create_transitions_df(spark, transitions)
    states = {state for path, _ in journeys for state in path}
    expected = _expected_conversion_probabilities(transitions)
    probabilities = dict(
        rows_of(chains.compute_conversion_probabilities(transitions_df, block_size=2))
    )
    assert probabilities == approx(
        {state: expected[state] for state in states}, rel=1e-8, abs=0
    )
    removal_losses = {
        state: expected["start"]
        - _expected_conversion_probabilities(transitions, state)["start"]
        for state in states
    }
    conversions = dict(
        rows_of(
            chains.estimate_conversions_through_states(transitions_df, block_size=2)
        )
    )
    assert conversions == approx(
        {state: loss * len(journeys) for state, loss in removal_losses.items()},
        abs=1e-6,
    )


def test_large_chain_matches_fixed_point_iteration(spark):
    rng, num_states = np.random.default_rng(1), 3500
    paths = [
        [first, *rng.zipf(1.3, rng.integers(4)) % num_states]
        for first in range(num_states)
    ]
    transitions = _count_transitions(
        [(list(map(str, path)), rng.random() < 0.3) for path in paths]
    )
    visit_counts = Counter(str(state) for path in paths for state in path)
    expected = Counter()
    for _ in range(300):
        previous = expected | Counter({chains.WON: 1})
        expected = Counter()
        for (state, target), count in transitions.items():
            if state != "start":
                expected[state] += count / visit_counts[state] * previous[target]
    probabilities = dict(
        rows_of(
            chains.compute_conversion_probabilities(
                _create_transitions_df(spark, transitions)
            )
        )
    )
    assert num_states > chains.BLOCK_SIZE and probabilities == approx(
        expected, rel=1e-8, abs=0
    )


def test_blocks_are_distributed_across_tasks_and_solve_only_linked_states(
    spark, monkeypatch
):
    def spy_apply_in_arrow(grouped, solve_block, schema):
        calls.append((grouped._df, solve_block))
        return original_apply(grouped, solve_block, schema)

    def spy_solve(matrix, rhs):
        system_sizes.append(len(matrix))
        return original_solve(matrix, rhs)

    calls = []
    original_apply = GroupedData.applyInArrow
    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    transitions = _count_transitions(
        [([f"rare{n}", *"abab"[: n % 5]], n % 3 == 0) for n in range(398)]
    )
    probabilities = dict(
        rows_of(
            chains.compute_conversion_probabilities(
                _create_transitions_df(spark, transitions), block_size=100
            )
        )
    )
    expected = _expected_conversion_probabilities(transitions)
    assert len(probabilities) == 400 and probabilities == approx(
        {state: expected[state] for state in probabilities}
    )

    blocks_df, solve_block = calls[-1]
    assert len(set(rows_of(blocks_df.select(spark_partition_id())))) > 1
    system_sizes, original_solve = [], np.linalg.solve
    monkeypatch.setattr(np.linalg, "solve", spy_solve)
    solve_block(blocks_df.where("block = 0").toArrow())
    assert system_sizes == [2]


def test_slicing_heavy_users_preserves_purchase_probabilities(spark, awkward_shop):
    session = spark.newSession()
    session.conf.set(HEAVY_USER_ROWS.key, 200)
    unsliced = rows_of(estimates.campaign_purchase_probability(spark, awkward_shop))
    sliced = rows_of(estimates.campaign_purchase_probability(session, awkward_shop))
    assert sliced == approx_rows(unsliced, rel=1e-9)


@pytest.mark.parametrize("kind, effect", [("page_view", 0), ("purchase", 1)])
def test_models_handle_no_users_or_all_users_converting(spark, kind, effect):
    events = create_df(
        spark, "web_events", [make_event("a", "u", "2021-01-01 10:00", kind)]
    )
    assert rows_of(markov.compute_removal_effects(events)) == [
        ("google", effect, effect)
    ]
    assert rows_of(exposure.estimate_source_odds_ratios(events)) == [
        ("google", 1, effect, 1)
    ]


def test_source_odds_ratios_match_newtons_method(spark, shop):
    journeys = _load_source_journeys(shop)
    sources = sorted({source for path, _ in journeys for source in path} - {None})
    features = np.array(
        [[source in path for source in sources] + [1] for path, _ in journeys], float
    )
    labels = np.array([converted for _, converted in journeys], float)
    penalty = np.diag([2 * 0.0005 * len(journeys)] * len(sources) + [0])
    weights = np.zeros(len(sources) + 1)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )
    expected = zip(sources, features.sum(axis=0), labels @ features, np.exp(weights))
    rows = rows_of(estimates.regression_attribution(spark, shop))
    assert rows == approx_rows(expected, rel=1e-6)


def test_frequent_campaign_sets_match_levelwise_search(spark, shop):
    query = """
        SELECT list(DISTINCT utm_campaign) FROM web_events JOIN (
          SELECT user_id, min(event_ts) AS bought FROM web_events
          WHERE event_type = 'purchase' GROUP BY ALL
        ) USING (user_id)
        WHERE event_ts <= bought GROUP BY user_id"""
    baskets = [
        set(basket) - {None} for basket in query_duckdb(shop, query)[0].to_pylist()
    ]
    min_count, frequent_sets, frontier = (
        max(3, math.ceil(len(baskets) / 100)),
        {},
        [frozenset()],
    )
    while frontier:
        candidates = {
            items | {item}
            for items in frontier
            for item in set().union(*baskets) - items
        }
        counts = {
            items: sum(items <= basket for basket in baskets) for items in candidates
        }
        frontier = {
            items: count for items, count in counts.items() if count >= min_count
        }
        frequent_sets |= frontier
    expected = [
        (" + ".join(sorted(items)), len(items), count, count / len(baskets))
        for items, count in frequent_sets.items()
    ]
    assert rows_of(estimates.frequent_campaign_sets(spark, shop)) == sorted(expected)


def _compute_attributed_revenue(folder):
    touches = run_reference_sql(folder, "touches").to_pandas()
    return touches.assign(revenue=touches.weight * touches.amount.astype(float))


def _sum_costs(folder, *keys):
    spend = run_reference_sql(folder, "spend").to_pandas()
    costs = spend.assign(cost=spend.cost.astype(float)).groupby(list(keys)).cost.sum()
    return costs[costs > 0]


def test_roas_intervals_match_user_level_bootstrap(spark, shop):
    attributed = _compute_attributed_revenue(shop)
    costs = _sum_costs(shop, "utm_source")
    rows = rows_of(estimates.roas_confidence(spark, shop))
    assert [row[0] for row in rows] == list(costs.index)
    for source, _, roas, low, high in rows:
        user_roas = (
            attributed[attributed.utm_source == source].groupby("user_id").revenue.sum()
            / costs[source]
        )
        draws = (
            np.random.default_rng(1).poisson(1, (20_000, len(user_roas)))
            @ user_roas.to_numpy()
        )
        bounds = np.quantile(draws, [0.005, 0.06, 0.94, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert roas == approx(user_roas.sum())
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    assert rows_of(estimates.roas_confidence(spark, shop)) == rows


def test_reallocated_budgets_match_bisection_on_marginal_return(spark, shop):
    revenue = _compute_attributed_revenue(shop).groupby(list(CHANNEL_KEY)).revenue.sum()
    channels = (
        _sum_costs(shop, *CHANNEL_KEY)
        .to_frame()
        .join(revenue[revenue > 0], how="inner")
        .sort_index()
    )
    low, high = 1e-9, 1e9
    for _ in range(200):
        marginal_return = math.sqrt(low * high)
        unbounded = channels.revenue**2 / channels.cost / (2 * marginal_return) ** 2
        budget = unbounded.clip(channels.cost / 2, channels.cost * 2)
        low, high = (
            (marginal_return, high)
            if budget.sum() > channels.cost.sum()
            else (low, marginal_return)
        )
    channels = channels.assign(
        new_cost=budget, new_revenue=channels.revenue * np.sqrt(budget / channels.cost)
    )
    expected = (
        channels.drop(columns="cost").reset_index().itertuples(index=False, name=None)
    )
    rows = rows_of(estimates.budget_reallocation(spark, shop).drop("cost"))
    assert rows == approx_rows(expected, rel=1e-9)
