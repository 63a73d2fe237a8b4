"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm.corpus import create_df, create_edge_case_documents, generate_words
from tests.support.results import rows_of
from touchledger.llm import pair_tiles
from touchledger.llm.cliques import is_near_centroid
from touchledger.llm.components import connected_components, local_connected_components
from touchledger.llm.jaccard_join import jaccard_join
from touchledger.llm.pair_tiles import SimilarityConfig, prune_pairs
from touchledger.runtime import BROADCAST_BYTES, TILE_SIZE, create_small_df


def _generate_duplicate_clusters():
    """Generate a large cluster, a similarity chain, exact duplicates and a shared passage."""
    rng, texts, chain_words = Random(0), [], generate_words(120, 1)
    for i in range(90):
        variant = generate_words(120, 0)
        for _ in range(i % 4):
            variant[rng.randrange(120)] = f"edit{i}"
        texts.append(variant)
    for i in range(40):
        chain_words = [*chain_words[5:], *generate_words(5, 100 + i)]
        texts += [chain_words, generate_words(60, 2) + generate_words(i, 200 + i)]
        texts.append(generate_words(50, 300 + i % 30))
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def _generate_near_duplicates(count, seed):
    """Generate ``count`` texts that differ only in their last word."""
    return [" ".join([*generate_words(120, seed), f"stamp{i}"]) for i in range(count)]


def _brute_force_similar_pairs(texts):
    shingles = [
        set(zip(*[text.split()[shift:] for shift in range(5)])) for text in texts
    ]
    pairs = combinations(range(len(texts)), 2)
    scored_pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in pairs
    ]
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def _compute_component_ids(num_nodes, edges):
    component_ids = list(range(num_nodes))
    for a, b, *_ in edges:
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


@pytest.mark.parametrize(
    "settings, stamps",
    [
        ({}, 0),
        ({TILE_SIZE.key: 5, BROADCAST_BYTES.key: -1}, 0),
        ({TILE_SIZE.key: 5, BROADCAST_BYTES.key: -1}, 250),
    ],
)
def test_links_classes_and_representatives_match_brute_force(spark, settings, stamps):
    session = spark.newSession()
    # The first clique overlaps the large cluster and has exact duplicates; the second is isolated.
    texts = (
        _generate_duplicate_clusters()
        + _generate_near_duplicates(stamps, 0)
        + _generate_near_duplicates(stamps // 10, 0)
        + _generate_near_duplicates(stamps, 7)
    )
    for key, value in settings.items():
        session.conf.set(key, value)
    edges = _brute_force_similar_pairs(texts)
    component_ids = _compute_component_ids(len(texts), edges)
    degrees = np.bincount(
        [node for edge in edges for node in edge[:2]], minlength=len(texts)
    )
    joined = jaccard_join(create_df(session, enumerate(texts)))
    assert rows_of(joined.classes()) == list(
        zip(range(len(texts)), component_ids, degrees)
    )
    canonical_ids = {texts.index(text) for text in texts}
    assert rows_of(joined.links()) == [
        edge for edge in edges if canonical_ids.issuperset(edge[:2])
    ]
    assert rows_of(joined.representatives(), "doc_id") == [
        (n,) for n in sorted(set(component_ids))
    ]


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    session = spark.newSession()
    texts = _generate_near_duplicates(2000, 0)
    session.conf.set(TILE_SIZE.key, 16)
    outlier = " ".join(generate_words(120, 0) + generate_words(20, 1))
    prune = pair_tiles.prune
    tile_member_count = spark.sparkContext.accumulator(0)

    def count_and_prune(config, batches):
        for batch in batches:
            tile_member_count.add(len(batch["members"].flatten()))
            yield from prune(config, [batch])

    def patched_partial(func, *args):
        return partial(count_and_prune if func is prune else func, *args)

    monkeypatch.setattr("touchledger.llm.jaccard_join.partial", patched_partial)
    classes = jaccard_join(create_df(session, enumerate([*texts, outlier]))).classes()
    assert rows_of(classes) == [(doc_id, 0, 2000) for doc_id in range(2001)]
    assert (
        0
        < tile_member_count.value
        < 1.1 * len(texts) * SimilarityConfig().hashes / SimilarityConfig().band_rows
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_sets_near_centroid_are_pairwise_similar(threshold):
    rng = np.random.default_rng(0)
    centroid = np.arange(40)
    flips = [rng.permutation(80)[: i % 24] for i in range(900)]
    sets = [np.setxor1d(centroid, flipped) for flipped in flips]
    near_sets = [
        set(elements)
        for elements in sets
        if is_near_centroid(elements, centroid, threshold)
    ]
    assert 50 < len(near_sets) < len(sets)
    assert all(
        len(a & b) / len(a | b) >= threshold for a, b in combinations(near_sets, 2)
    )
    assert not is_near_centroid(centroid, centroid[:0], threshold)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    num_pairs = 50_000

    def count_retained_pairs(similarity, prefix_lengths):
        signatures = rng.random((num_pairs + 1, config.hashes)) > similarity
        signatures[-1] = False
        match_thresholds = [
            (length, config.least_matches(length)) for length in prefix_lengths
        ]
        return len(
            prune_pairs(
                signatures,
                np.arange(num_pairs),
                np.full(num_pairs, -1),
                match_thresholds,
            )[0]
        )

    assert (
        count_retained_pairs(0.8, range(config.step, config.hashes, config.step))
        == num_pairs
    )
    assert count_retained_pairs(0.2, [config.step]) < 0.02 * num_pairs


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = np.random.default_rng(0)
    path = rng.permutation(300)
    edges = np.sort([*zip(path, path[1:]), *rng.integers(300, 700, (250, 2))], axis=1)
    low, high = edges[edges[:, 0] < edges[:, 1]].T
    expected = _compute_component_ids(700, edges)
    assert local_connected_components(700, low, high).tolist() == expected
    components = connected_components(
        create_small_df(spark, "high long, low long", high=high, low=low)
    )
    assert rows_of(components) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]


def test_handles_edge_case_rows_with_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    docs = create_edge_case_documents(spark).drop("a.b c")
    joined = jaccard_join(docs.mapInArrow(fail_first_attempt, docs.schema))
    duplicate_rows = [row for row in rows_of(joined.classes()) if row[2]]
    assert duplicate_rows == [
        (None, 1, 3),
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (5, 5, 1),
        (5, 5, 1),
    ]
    deduplicated_docs = joined.representatives()
    assert deduplicated_docs.columns == docs.columns
    expected_ids = [None, -(2**63), 1, 4, 5, 5, 6, 2**63 - 1]
    assert rows_of(deduplicated_docs, "doc_id", "digest") == [
        (doc_id, "mine") for doc_id in expected_ids
    ]


def test_empty_input_has_no_classes_or_links(spark):
    joined = jaccard_join(create_df(spark, []))
    assert joined.classes().count() == joined.links().count() == 0
