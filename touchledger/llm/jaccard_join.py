"""Near-duplicate clustering and deduplication using a Jaccard similarity join on word shingles.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Collapse exact duplicates into one text with a count, and compute each text's MinHash signature.
2. Treat texts that share an LSH band as candidates. Compare their signatures incrementally, and
   prune a pair as soon as it is very unlikely to reach the threshold.
3. Verify the remaining pairs against their full shingle sets.

Pairs are never materialised as individual rows. Pruning and verification run on bounded-size tiles,
so a bucket or near-duplicate group of any size is distributed across the cluster, and only texts
with a remaining candidate pair are shuffled. In very large groups, highly similar members skip
pairwise comparison with one another entirely; see ``cliques``.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchledger.llm import pair_tiles
from touchledger.llm.batches import limit_arrow_batch_size, valid_utf8_text
from touchledger.llm.cliques import find_cliques, empty_cliques
from touchledger.llm.columns import digest, unnest_columns, text_or_empty, nest_columns
from touchledger.llm.components import connected_components
from touchledger.llm.pair_tiles import SimilarityConfig
from touchledger.operators.joins import as_lookup, lookup_hint
from touchledger.runtime import TILE_SIZE, checkpoint, get_shuffle_partitions

# A text uses one unit of cell capacity per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 2000
# For groups of up to this many tiles, pairwise comparison is cheaper than clique detection.
_LARGE_FAMILY_TILES = 32


@dataclass(frozen=True)
class JaccardJoinResult:
    """The checkpointed result of ``jaccard_join``."""

    _docs: DataFrame
    _signed: DataFrame
    _texts: DataFrame
    _every_pair: Callable[[], DataFrame]
    _grouped: DataFrame

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

        A class is a connected component of the similarity graph, identified by its lowest id.
        ``n_links`` counts the other rows directly similar to this one, including exact duplicates.
        """
        is_singleton = col("n_links").isNull()
        return self._signed.join(self._grouped, "digest", "left").select(
            "doc_id",
            when(is_singleton, col("doc_id"))
            .otherwise(col("class_id"))
            .alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def links(self) -> DataFrame:
        """Return every matching pair of distinct texts with its similarity.

        Each text is identified by its lowest id. Unlike the other results, the output is
        quadratic in clique size.
        """
        id_lookup = lookup_hint(self._texts.select("node", "doc_id"))
        sorted_ids = array_sort(array("doc_id", "other_id"))
        return (
            self._every_pair()
            .select("node", inline(arrays_zip("partners", "similarities")))
            .join(id_lookup, "node")
            .join(id_lookup.toDF("partners", "other_id"), "partners")
            .select(sorted_ids[0], sorted_ids[1], "similarities")
            .toDF("doc_id", "other_id", "similarity")
        )

    def representatives(self) -> DataFrame:
        """Return one input row with the lowest id from each class, keeping the input schema."""
        rows = nest_columns(
            self._docs, doc_id=col("doc_id"), digest=digest(text_or_empty())
        )
        canonical = (
            rows.join(self._grouped, "digest")
            .where(col("is_head") & col("doc_id").eqNullSafe(col("class_id")))
            # Deduplicate on a separate key so Spark can still split a skewed digest in the join.
            .withColumn("origin", struct("doc_id", "digest"))
            .dropDuplicates(["origin"])
        )
        return unnest_columns(rows.join(self._grouped, "digest", "left_anti")).union(
            unnest_columns(canonical)
        )


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Link documents whose word shingle sets meet the Jaccard similarity threshold.

    Words are split on whitespace and compared case-insensitively. A text shorter than a shingle
    counts as one shingle, so null, empty and blank texts all match. Repeated rows are treated as
    exact duplicates. Classes whose lowest ids are equal, or both null, share a ``class_id`` but
    are not merged.
    """
    limit_arrow_batch_size(docs.sparkSession)
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        digest(text_or_empty()).alias("digest"),
        valid_utf8_text().alias("text"),
    )
    signatures = checkpoint(
        keyed_docs.mapInArrow(
            partial(pair_tiles.sign, config), pair_tiles.SIGNATURE_SCHEMA
        )
    )
    texts = checkpoint(
        signatures.groupBy("digest", "shingles", "signature", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    tile_size = TILE_SIZE.of(docs.sparkSession)
    candidates = _candidates(texts)
    with_text = partial(_join_text, texts, keyed_docs)

    def find_non_clique_links(cliques: DataFrame) -> DataFrame:
        with_cells = _assign_cells(candidates.join(cliques, "node", "left"), tile_size)
        pairs = checkpoint(_generate_candidate_pairs(with_cells, tile_size, config))
        return checkpoint(_verify_pairs(pairs, with_text, config))

    cliques = find_cliques(
        candidates, with_text, _LARGE_FAMILY_TILES * tile_size, config
    )
    verified = find_non_clique_links(cliques)

    def get_all_pairs() -> DataFrame:
        return (
            verified
            if cliques.isEmpty()
            else find_non_clique_links(empty_cliques(docs.sparkSession))
        )

    linked = verified.select("node", "root", "links").union(cliques)
    return JaccardJoinResult(
        docs, signatures, texts, get_all_pairs, as_lookup(_grouped(texts, linked))
    )


def _candidates(texts: DataFrame) -> DataFrame:
    """Return texts sharing an LSH bucket, with those buckets and their lowest node as ``home``."""
    entries = texts.select("node", posexplode("buckets").alias("band", "bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("node").alias("home"))
        .where(col("size") > 1)
    )
    return checkpoint(
        entries.join(as_lookup(shared_buckets), "bucket")
        .groupBy("node")
        .agg(
            collect_list(struct("band", "bucket", "size")).alias("shared"),
            F.min("home").alias("home"),
        )
        .join(texts.select("node", "shingles", "signature"), "node")
    )


def _assign_cells(candidates: DataFrame, tile_size: int) -> DataFrame:
    """Add ``cell``, the key that partitions texts for verification.

    Texts with the same ``home`` mostly pair with each other, so colocating them in one cell limits
    how often each text is replicated. Large groups are salted across several cells, and each
    clique gets dedicated cells.
    """
    candidates = candidates.withColumn("home", coalesce(-1 - col("clique"), "home"))
    min_cells = F.sum(ceil(col("shingles") / _SHINGLES_PER_PLACE)) / tile_size
    # Shrink cells to as little as quarter size if needed to give every task two tiles per group.
    target_cells = lit(2 * math.sqrt(get_shuffle_partitions(candidates.sparkSession)))
    num_cells = ceil(greatest(min_cells, least(4 * min_cells, target_cells)))
    large_groups = (
        candidates.groupBy("home").agg(num_cells.alias("cells")).where(col("cells") > 1)
    )
    cell = xxhash64("home", _hash_part_id(coalesce("cells", lit(1))))
    return candidates.join(as_lookup(large_groups), "home", "left").withColumn(
        "cell", cell
    )


def _generate_candidate_pairs(
    candidates: DataFrame, tile_size: int, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs left after pruning, as two parallel arrays per ``tile`` (pair of cells)."""
    entries = candidates.select("node", "cell", "clique", "signature", inline("shared"))
    clique = coalesce("clique", "node").alias("clique")
    member = struct("part", "node", "cell", clique, "signature")
    return (
        # Signatures are much smaller than texts, so more of them fit in a tile.
        _explode_bucket_parts(entries, 2 * tile_size)
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .groupBy("band", "bucket", "low", "high")
        .agg(
            sort_array(collect_list(member)).alias("members"),
            count_if(col("part") == col("low")).alias("low_count"),
            count_if(col("part") == col("high")).alias("high_count"),
        )
        .where(least("low_count", "high_count") > 0)
        .select("band", "members", "low_count")
        .mapInArrow(
            partial(pair_tiles.prune, config), pair_tiles.CANDIDATE_PAIRS_SCHEMA
        )
        .groupBy(xxhash64("low_cell", "high_cell").alias("tile"))
        .agg(collect_list(struct("left", "right")).alias("lists"))
        .select(
            "tile",
            *[flatten(f"lists.{side}").alias(side) for side in ("left", "right")],
        )
    )


def _explode_bucket_parts(entries: DataFrame, part_size: int) -> DataFrame:
    """Assign each entry a bucket ``part`` and emit one row per ``other`` part to compare it with.

    The bucket's largest clique goes in the last parts, which are never compared with each other.
    """
    largest_cliques = (
        entries.where(col("clique").isNotNull())
        .groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("clique", "count").alias("largest"), F.max("count").alias("settled")
        )
    )
    clique_size = coalesce("settled", lit(0))
    in_largest_clique = col("clique") == col("largest")
    regular_parts = ceil((col("size") - clique_size) / part_size)
    clique_parts = ceil(clique_size / part_size)
    part = when(in_largest_clique, regular_parts + _hash_part_id(clique_parts))
    parts_to_compare = when(in_largest_clique, regular_parts).otherwise(
        regular_parts + clique_parts
    )
    return (
        entries.join(as_lookup(largest_cliques), "bucket", "left")
        .where(parts_to_compare > 0)
        .withColumn("part", part.otherwise(_hash_part_id(regular_parts)))
        .withColumn("other", explode(sequence(lit(0), parts_to_compare - 1)))
    )


def _join_text(texts: DataFrame, named: DataFrame, rows: DataFrame) -> DataFrame:
    """Join ``text`` and its ``copies`` count onto ``rows``, which must be unique by ``node``."""
    join_key = struct("doc_id", "digest").alias("origin")
    keyed_rows = rows.join(texts.select("node", "copies", join_key), "node")
    joined = named.select(join_key, "text").join(as_lookup(keyed_rows), "origin")
    return joined.drop("origin").dropDuplicates(["node"])


def _verify_pairs(
    pairs: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    config: SimilarityConfig,
) -> DataFrame:
    """Join each tile's texts to its candidate pairs and verify their exact Jaccard similarity."""
    tiles_by_node = (
        pairs.select("tile", explode(array_union("left", "right")).alias("node"))
        .groupBy("node")
        .agg(collect_list("tile").alias("tiles"))
    )
    members = (
        with_text(tiles_by_node)
        .withColumn("tile", explode("tiles"))
        .groupBy("tile")
        .agg(
            collect_list(struct("node", "copies", "text")).alias("members"),
            F.sum(octet_length("text")).alias("size"),
        )
    )
    return members.join(pairs, "tile").mapInArrow(
        partial(pair_tiles.verify, config), pair_tiles.VERIFIED_SCHEMA
    )


def _grouped(texts: DataFrame, verified: DataFrame) -> DataFrame:
    """Return the class, link count and representative flag of each duplicated or linked text."""
    edges = verified.where(col("node") != col("root")).select("node", "root")
    roots = connected_components(edges.toDF("high", "low"))
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    members = checkpoint(
        texts.join(link_counts.join(roots, "node", "left"), "node", "left")
        .select(
            "digest",
            "doc_id",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .where(col("n_links") > 0)
    )
    min_member = F.min(struct(col("doc_id").isNull(), "doc_id", "digest"))
    representatives = members.groupBy("root").agg(min_member.alias("head"))
    return members.join(as_lookup(representatives), "root").select(
        "digest",
        "n_links",
        col("head.doc_id").alias("class_id"),
        (col("digest") == col("head.digest")).alias("is_head"),
    )


def _hash_part_id(num_parts: Column) -> Column:
    return pmod(xxhash64("node"), num_parts)
