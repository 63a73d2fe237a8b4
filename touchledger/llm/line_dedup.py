"""Corpus-wide deduplication of lines by exact match or bounded edit distance.

A *variant* of a line has one gap per allowed edit, and each gap deletes zero or one character. Two
lines are within the edit limit if and only if they have a variant with the same gaps and the same
text between them. All lines with the same variant key therefore match, so each is compared only
with the earliest one, avoiding all-pairs comparison within a group.

Generating every line's full deletion neighbourhood would produce many times the corpus size, so it
is expanded coarse to fine. Each gap initially covers a wide range of positions, all excluded from
the key. Lines that share a variant also share all its coarser keys, so only ranges with a shared
key are split further, down to single characters. This pruning introduces no false negatives.
"""

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    max_by,
    posexplode,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from touchledger.llm.columns import (
    WORD_PATTERN,
    digest,
    unnest_columns,
    text_or_empty,
    nest_columns,
)
from touchledger.operators.joins import as_lookup, lookup_hint
from touchledger.runtime import checkpoint

# Number of subranges a gap's position range is split into at each refinement level.
_FAN_OUT = 16


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from ``text`` every line within edit distance ``max_edits`` of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then position. The earlier line may be
    in the same document and may itself be removed. Blank lines are always kept. No rows are
    dropped, even if their text becomes empty, and null text stays null. Adds ``n_lines`` (count
    before removal), ``n_exact`` and ``n_near`` (counts removed), and ``removed_lines`` (zero-based
    line numbers).

    Rows with the same id and text are treated as one document and get the same result. Different
    texts with the same id are ordered by hash. Cost grows steeply with ``max_edits``.
    """
    duplicates_by_doc = (
        _find_duplicate_lines(_explode_lines(docs), max_edits)
        .groupBy("place.doc")
        .agg(
            collect_set(when(col("is_exact"), col("place.number"))).alias("exact"),
            collect_set(when(~col("is_exact"), col("place.number"))).alias("near"),
        )
    )
    exact, near = (coalesce(kind, array()) for kind in ("exact", "near"))
    lines = col("pieces")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    rows = (
        nest_columns(docs, doc=_document_key())
        .join(as_lookup(duplicates_by_doc), "doc", "left")
        .withColumns(
            {"n_exact": size(exact).cast("long"), "n_near": size(near).cast("long")}
        )
        .withColumn("removed_lines", sort_array(concat(exact, near)))
        .withColumn("pieces", split("row.text", "\n"))
        .withColumn("n_lines", greatest(size(lines), lit(0)).cast("long"))
        .withColumn(
            "text", array_join(transform(retained_indices, lambda i: lines[i]), "\n")
        )
    )
    return unnest_columns(rows, "text", "n_lines", "n_exact", "n_near", "removed_lines")


def _document_key() -> Column:
    """Build the composite key used to identify and sort documents."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("id"),
        xxhash64(text_or_empty()).alias("version"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its corpus position as ``place``."""
    return (
        docs.select(_document_key().alias("doc"), "text")
        .select("doc", posexplode(split(text_or_empty(), "\n")).alias("number", "line"))
        .where(col("line").rlike(WORD_PATTERN))
        .select(struct("doc", "number").alias("place"), "line")
    )


def _find_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines to remove. Exact duplicates are resolved first, by digest."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    # Use one more part than there are gaps so that every key includes part of the line.
    coarse_variants = _split_variants(
        _initial_variants(max_edits), max_edits, max_edits + 1
    )
    hashed = checkpoint(
        lines.select(
            "place",
            digest(col("line")).alias("digest"),
            _keys(coarse_variants, max_edits),
        )
    )
    distinct = checkpoint(
        hashed.groupBy("digest", "keys").agg(
            F.min("place").alias("first"), (count("*") > 1).alias("is_copied")
        )
    )
    exact_duplicates = (
        hashed.join(
            lookup_hint(distinct.where("is_copied").select("digest", "first")), "digest"
        )
        .where(col("place") != col("first"))
        .select("place", lit(True).alias("is_exact"))
    )
    if not max_edits:
        return exact_duplicates
    shared_keys = _find_shared_keys(distinct.withColumnRenamed("first", "place"))
    candidates = lines.join(as_lookup(shared_keys), "place").dropDuplicates(["place"])
    near_duplicates = _find_near_duplicates(
        _refine_shared_variants(
            candidates.withColumn("variants", coarse_variants), max_edits
        ),
        max_edits,
    )
    return exact_duplicates.union(near_duplicates.withColumn("is_exact", lit(False)))


def _refine_shared_variants(candidates: DataFrame, num_gaps: int) -> DataFrame:
    """Repeatedly split the ``variants`` listed in ``shared`` until every gap has one position."""
    variants = col("variants")
    gap_widths = transform(
        variants,
        lambda v: array_max(
            array(*[v[f"to{gap}"] - v[f"from{gap}"] for gap in range(num_gaps)])
        ),
    )
    shared_variants = F.filter(variants, lambda _, i: array_contains("shared", i))
    while True:
        refined = checkpoint(
            candidates.withColumn(
                "variants", _split_variants(shared_variants, num_gaps, _FAN_OUT)
            ).select("place", "line", "variants", _keys(variants, num_gaps))
        )
        if not refined.agg(F.max(array_max(gap_widths))).first()[0]:
            return refined
        candidates = refined.join(_find_shared_keys(refined), "place")


def _find_shared_keys(lines: DataFrame) -> DataFrame:
    """For each line sharing a key with another, return the indices of those keys as ``shared``."""
    shared_keys = (
        lines.select(explode(array_distinct("keys")).alias("key"))
        .groupBy("key")
        .count()
        .where(col("count") > 1)
        .select("key")
    )
    return (
        lines.select("place", posexplode("keys").alias("at", "key"))
        .join(as_lookup(shared_keys), "key")
        .groupBy("place")
        .agg(collect_list("at").alias("shared"))
    )


def _find_near_duplicates(lines: DataFrame, num_gaps: int) -> DataFrame:
    """Join each variant to the earliest line with the same key and verify the edit distance."""
    variant = col("variants")
    affix_lengths = struct(
        variant["from0"].alias("head"),
        (variant["length"] - variant[f"to{num_gaps - 1}"]).alias("tail"),
    )
    keyed = lines.select("place", inline(arrays_zip("keys", "variants")))
    first_occurrences = (
        keyed.groupBy("keys")
        .agg(F.min("place").alias("first"), count("*").alias("lines"))
        .where(col("lines") > 1)
    )
    texts = lines.select("place", "line")
    return (
        keyed.join(as_lookup(first_occurrences), "keys")
        .where(col("place") != col("first"))
        .groupBy("place", "first")
        .agg(
            max_by(affix_lengths, affix_lengths["head"] + affix_lengths["tail"]).alias(
                "ends"
            )
        )
        .join(texts, "place")
        .join(lookup_hint(texts.toDF("first", "earlier")), "first")
        .where(
            _within_edit_distance(col("line"), col("earlier"), col("ends"), num_gaps)
        )
        .select("place")
        .distinct()
    )


def _within_edit_distance(
    line: Column, other: Column, affix_lengths: Column, max_edits: int
) -> Column:
    """Check that two lines share the given prefix and suffix and are within ``max_edits`` edits.

    A common prefix and suffix add no distance, so the quadratic Levenshtein step skips them.
    """
    prefix_len = affix_lengths["head"]
    suffix_len = affix_lengths["tail"]
    trimmed = [
        substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
        for text in (line, other)
    ]
    return (
        (left(line, prefix_len) == left(other, prefix_len))
        & (right(line, suffix_len) == right(other, suffix_len))
        & (levenshtein(*trimmed, max_edits) >= 0)
    )


def _initial_variants(num_gaps: int) -> Column:
    """Build one variant per combination of deletions, with every gap spanning all positions.

    Gap g lies between positions ``from<g>`` and ``to<g>`` of a variant of ``length`` characters.
    ``lost<g>`` is the cumulative number of characters deleted up to and including that gap.
    """

    def build_variants(line_length: Column) -> Column:
        variants = []
        for deletions in product((0, 1), repeat=num_gaps):
            length = line_length - sum(deletions)
            fields = [length.alias("length")]
            for gap in range(num_gaps):
                num_deleted = lit(sum(deletions[: gap + 1])).alias(f"lost{gap}")
                fields += [
                    lit(0).alias(f"from{gap}"),
                    length.alias(f"to{gap}"),
                    num_deleted,
                ]
            variants.append(struct(*fields))
        return F.filter(array(*variants), lambda variant: variant["length"] >= 0)

    return flatten(transform(array(F.length("line")), build_variants))


def _split_variants(variants: Column, num_gaps: int, num_parts: int) -> Column:
    """Split each gap's range into up to ``num_parts`` subranges, one variant per combination."""

    def split_gap(gap: int, variant: Column) -> Column:
        low = variant[f"from{gap}"]
        high = variant[f"to{gap}"]
        step = floor((high - low) / num_parts).cast("int") + 1
        starts = sequence(low, high, step)
        if gap:
            starts = F.filter(starts, lambda start: start >= variant[f"from{gap - 1}"])
        return transform(
            starts,
            lambda start: variant.withField(f"from{gap}", start).withField(
                f"to{gap}", least(start + step - 1, high)
            ),
        )

    for gap in range(num_gaps):
        variants = flatten(transform(variants, partial(split_gap, gap)))
    return variants


def _keys(variants: Column, num_gaps: int) -> Column:
    """Hash each variant's gap positions together with the text outside its gap ranges."""

    def hash_variant(variant: Column) -> Column:
        starts = [lit(0), *[variant[f"to{gap}"] for gap in range(num_gaps)]]
        stops = [*[variant[f"from{gap}"] for gap in range(num_gaps)], variant["length"]]
        shifts = [lit(0), *[variant[f"lost{gap}"] for gap in range(num_gaps)]]
        segments = [
            substring("line", start + shift + 1, stop - start)
            for start, stop, shift in zip(starts, stops, shifts)
        ]
        return xxhash64(*stops, *segments)

    return transform(variants, hash_variant).alias("keys")
