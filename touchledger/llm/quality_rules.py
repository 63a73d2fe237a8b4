"""Filter low-quality documents by text statistics: two fixed rules and a learned decision list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when, xxhash64

from touchledger.llm.columns import (
    get_consistent_labels,
    bounded_sample,
    unnest_columns,
    text_or_empty,
    nest_columns,
)
from touchledger.llm.decision_lists import DecisionList, learn_decision_list
from touchledger.llm.text_statistics import COUNTS, RATIOS, with_statistics
from touchledger.runtime import checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_STATISTICS = ("n_words", *RATIOS)


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules to reject documents that are labelled 0 but pass the fixed rules.

    Rules are fitted to the statistics of at most ``max_examples`` labelled documents, sampled by id
    hash. Null and conflicting labels are ignored and rows are deduplicated. If either class has no
    examples, the decision list is empty.
    """
    sampled_labels = bounded_sample(
        checkpoint(get_consistent_labels(labels, label_col)), max_examples, "doc_id"
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = (
        _with_quality_metrics(labelled_docs)
        .where(~col("base_failed"))
        .select(xxhash64("doc_id").alias("draw"), "label", *_STATISTICS)
        .distinct()
        .orderBy("draw", *_STATISTICS)
        .limit(max_examples)
    )
    sample_matrix = np.array(sample.collect(), float).reshape(-1, len(sample.columns))
    _, label_values, *statistics = sample_matrix.T
    return learn_decision_list(
        dict(zip(_STATISTICS, statistics)), label_values == 0, min_precision
    )


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text count columns, ``base_failed``, ``kept`` and ``rejected_by``.

    A text fails the fixed rules if it has fewer than 10 words or more than 20% of its words are in
    repeated windows, so null and empty texts fail. ``rejected_by`` names the first matching rule.
    Rows are evaluated independently, so duplicates get the same result. A value equal to a
    threshold does not exceed it.
    """
    return unnest_columns(
        _evaluate_rules(docs, rules), *COUNTS, "base_failed", "kept", "rejected_by"
    )


def drop_rejected(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``apply_rules``, with only their original columns."""
    return unnest_columns(_evaluate_rules(docs, rules).where("kept"))


def _evaluate_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    reason = (
        when(col("n_words") < MIN_WORDS, "too short")
        .when(col("base_failed"), "too repetitive")
        .otherwise(rules.first_match())
    )
    evaluated = _with_quality_metrics(nest_columns(docs, text=col("text"))).withColumn(
        "rejected_by", reason
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def _with_quality_metrics(docs: DataFrame) -> DataFrame:
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_statistics(docs, text_or_empty()).withColumn("base_failed", failed)
