"""Clique detection in very large groups of near-duplicates, without pairwise comparison.

Take any set of c shingles as a centroid. If two texts lack m1 and m2 of them and have e1 and e2
others, their similarity is at least (c - m1 - m2) / (c + e1 + e2). So all texts for which
(c - 2m) / (c + 2e) reaches the threshold match one another, and each is compared only once.
A page that occurs a billion times with different timestamps is such a clique.

The centroid is a majority vote over sampled members. The sample affects only performance.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, pmod, xxhash64
from pyspark.sql.types import StructType

from touchledger.llm.batches import slice_texts_by_bytes
from touchledger.llm.pair_tiles import Batches, SimilarityConfig
from touchledger.llm.words import WordHasher, shingles_by_text
from touchledger.operators.joins import as_lookup, lookup_hint
from touchledger.runtime import checkpoint, create_empty_df

# Approximate number of group members sampled to compute the centroid.
_CENTROID_SAMPLE_SIZE = 32


def empty_cliques(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``find_cliques``."""
    return create_empty_df(
        spark, StructType.fromDDL("node long, clique long, links long")
    )


def find_cliques(
    candidates: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    size_threshold: int,
    rule: SimilarityConfig,
) -> DataFrame:
    """Return each member's ``node``, ``clique`` (lowest node) and ``links`` (others' row count).

    Candidates are grouped by ``home``, and only groups larger than ``size_threshold`` are searched.
    ``with_text`` adds ``text`` and its number of ``copies`` to rows keyed by node.
    """
    group_sizes = candidates.groupBy("home").agg(count("*").alias("family"))
    large_groups = checkpoint(group_sizes.where(col("family") > size_threshold))
    if not large_groups.count():
        return empty_cliques(candidates.sparkSession)
    group_nodes = candidates.select("node", "home").join(
        lookup_hint(large_groups), "home"
    )
    centroids = (
        with_text(
            group_nodes.where(pmod(xxhash64("node"), "family") < _CENTROID_SAMPLE_SIZE)
        )
        .groupBy("home")
        .agg(collect_list("text").alias("voters"))
        .mapInArrow(partial(_compute_centroids, rule), "home long, centre binary")
    )
    # Near-duplicates can span several groups. These usually share a centroid and form one clique.
    members = checkpoint(
        with_text(group_nodes)
        .join(as_lookup(centroids), "home")
        .select("node", "copies", xxhash64("centre").alias("around"), "centre", "text")
        .mapInArrow(
            partial(_filter_near_centroid, rule), "node long, copies long, around long"
        )
    )
    totals = members.groupBy("around").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("rows")
    )
    links = (col("rows") - col("copies")).alias("links")
    return checkpoint(
        members.join(as_lookup(totals), "around").select("node", "clique", links)
    )


def is_near_centroid(
    shingles: np.ndarray, centroid: np.ndarray, threshold: float
) -> bool:
    """Return whether a shingle set is guaranteed to match every other set that passes this test."""
    shared = len(np.intersect1d(shingles, centroid, assume_unique=True))
    missing = len(centroid) - shared
    extra = len(shingles) - shared
    return (len(centroid) - 2 * missing) / (len(centroid) + 2 * extra) >= threshold


def _compute_centroids(rule: SimilarityConfig, batches: Batches) -> Batches:
    hasher = WordHasher(keep_punctuation=True)
    for batch in batches:
        for group_key, sample in zip(batch["home"].to_pylist(), batch["voters"]):
            shingle_sets = list(_shingle_sets(hasher, sample.values, rule))
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            centroid = shingles[2 * counts > len(shingle_sets)]
            yield pa.record_batch({"home": [group_key], "centre": [centroid.tobytes()]})


def _filter_near_centroid(rule: SimilarityConfig, batches: Batches) -> Batches:
    hasher = WordHasher(keep_punctuation=True)
    for batch in batches:
        is_near = [
            is_near_centroid(
                shingles, np.frombuffer(centroid.as_py(), np.uint64), rule.threshold
            )
            for shingles, centroid in zip(
                _shingle_sets(hasher, batch["text"], rule), batch["centre"]
            )
        ]
        yield batch.select(["node", "copies", "around"]).filter(
            pa.array(is_near, pa.bool_())
        )


def _shingle_sets(
    hasher: WordHasher, texts: pa.Array, rule: SimilarityConfig
) -> Iterator[np.ndarray]:
    for row_slice in slice_texts_by_bytes(texts):
        words = hasher.read_folded(texts[row_slice].to_pylist())
        shingles, offsets = shingles_by_text(words, rule.shingle_words)
        yield from map(np.unique, np.split(shingles, offsets[1:-1]))
