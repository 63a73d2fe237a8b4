"""Test text statistics against reference SQL, and rule learning against synthetic ground truth."""

from random import Random

import numpy as np
import pyarrow.parquet as pq

from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    run_reference_sql,
    create_df,
    generate_labelled_documents,
    create_edge_case_documents,
    table,
)
from tests.support.results import assert_same_rows, rows_of
from touchledger.llm import queries
from touchledger.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from touchledger.llm.quality_rules import apply_rules, drop_rejected, learn_rules


def test_counts_match_reference_sql_on_repetitive_and_edge_case_texts(spark):
    rng, fragments = Random(0), [
        "a",
        "a",
        "b",
        "#é",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(300)]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(40)]
    # Boundary case: exactly 20% of these words are repeated, which is still allowed.
    texts.append(" ".join(map(str, [*range(45), *range(5)])))
    rows = list(enumerate(texts + [text for _, text, _ in EDGE_CASE_ROWS]))
    expected = run_reference_sql(table(rows), "text_counts")
    verdicts_df = apply_rules(create_df(spark, rows), DecisionList())
    assert_same_rows(verdicts_df.select(expected.column_names), expected)


def test_sample_corpus_counts_match_reference_sql_and_verdicts_match_labels(
    spark, medium_shop
):
    verdicts = queries.quality_verdicts(spark, medium_shop).toArrow()
    expected = run_reference_sql(
        pq.read_table(f"{medium_shop}/documents.parquet"), "text_counts"
    )
    assert_same_rows(verdicts.select(expected.column_names), expected)
    labelled = verdicts.to_pandas().merge(
        pq.read_table(f"{medium_shop}/labels.parquet").to_pandas()
    )
    assert not labelled.kept[labelled.base_failed].any()
    assert (labelled.kept == labelled.quality)[~labelled.base_failed].mean() > 0.99


def test_learns_known_conjunction_from_noisy_labels():
    def generate_sample(seed):
        features = dict(zip("wxyz", np.random.default_rng(seed).random((4, 4000))))
        return features, (features["x"] > 0.7) & (features["y"] <= 0.4) | (
            features["z"] > 0.95
        )

    features, labels = generate_sample(0)
    rules = learn_decision_list(features, labels ^ (np.arange(4000) % 50 == 0)).rules
    assert len(rules) == 2 and sum(len(rule.conditions) for rule in rules) <= 5
    features, labels = generate_sample(1)
    assert (
        np.any([rule.covers(features.get) for rule in rules], axis=0) == labels
    ).mean() > 0.99


def test_rules_learned_from_bounded_sample_classify_held_out_documents(spark):
    rows, labels = generate_labelled_documents(600)
    labels_df = create_df(
        spark, [*labels[:300], (None, 0), (1, None), (2, 0)], LABELS_SCHEMA
    )
    rules = learn_rules(create_df(spark, rows + rows[:9]), labels_df, max_examples=200)
    verdicts_df = apply_rules(create_df(spark, rows[300:]), rules)
    assert rows_of(verdicts_df, "doc_id", "kept") == labels[300:]


def test_first_matching_rule_is_reported_and_threshold_is_exclusive(spark):
    rules = DecisionList(
        tuple(Rule((Condition("n_words", True, threshold),)) for threshold in (12, 11))
    )
    docs_df = create_df(
        spark, [(count, " ".join(map(str, range(count)))) for count in (9, 11, 12, 13)]
    )
    reasons = [
        reason
        for _, reason in rows_of(apply_rules(docs_df, rules), "doc_id", "rejected_by")
    ]
    assert reasons == ["too short", None, "n_words > 11", "n_words > 12"]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents(spark)
    rules = learn_rules(docs_df, create_df(spark, [], LABELS_SCHEMA))
    assert (
        rules
        == learn_rules(create_df(spark, []), create_df(spark, [(1, 0)], LABELS_SCHEMA))
        == DecisionList()
    )
    accepted_df = drop_rejected(docs_df, rules)
    assert accepted_df.columns == docs_df.columns
    assert rows_of(accepted_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 5, 5, 5, 2**63 - 1)
    ]
    assert apply_rules(docs_df, rules).where("kept").count() == 5
    assert apply_rules(create_df(spark, []), rules).count() == 0
