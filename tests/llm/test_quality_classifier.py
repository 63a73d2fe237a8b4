"""Test the quality classifier's held-out accuracy and convergence to the optimum."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    create_df,
    generate_corrupted_text,
    generate_labelled_documents,
    create_edge_case_documents,
    generate_text,
    table,
)
from tests.support.results import rows_of
from touchledger.llm import queries
from touchledger.llm.linear_svm import fit_hinge_loss
from touchledger.llm.quality_classifier import score_quality, train_quality_model

ROWS, QUALITIES = generate_labelled_documents(400)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 0), (5, 1), (5, 1), (9999, 0)]
    docs = create_df(spark, ROWS + EDGE_CASE_ROWS)
    labels = create_df(spark, QUALITIES + edge_case_labels, LABELS_SCHEMA)
    return train_quality_model(docs, labels, max_examples=300)


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    labels = np.sign(features @ np.arange(5) + rng.normal(size=200))
    sparse_rows = [(np.arange(5), vector) for vector in features]
    weights = fit_hinge_loss(sparse_rows, labels > 0, 5, cost=0.5, tolerance=1e-7)

    def objective(candidate):
        losses = np.maximum(1 - labels * (features @ candidate), 0)
        return candidate @ candidate / 2 + 0.5 * losses.sum()

    perturbed_weights = weights + 1e-3 * rng.normal(size=(500, 5))
    assert objective(weights) <= min(map(objective, perturbed_weights))


def test_classifies_unseen_texts_without_truncation(model):
    scorer, seeds = model.scorer(), range(1000, 1060)
    assert scorer([generate_text(seed - 970, seed) for seed in seeds]).min() > 0.7
    assert scorer([generate_corrupted_text(seed) for seed in seeds]).max() < 0.3
    clean_score, corrupted_score = scorer(
        [
            generate_text(50_000, 0),
            f"{generate_text(50_000, 0)} {generate_corrupted_text(0)}",
        ]
    )
    assert corrupted_score < clean_score


def test_held_out_labels_are_predicted_but_excluded_from_training(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    def train_and_score(labels):
        pq.write_table(table(labels, LABELS_SCHEMA), tmp_path / "labels.parquet")
        return rows_of(queries.quality_scores(spark, str(tmp_path)))

    pq.write_table(table(ROWS), tmp_path / "documents.parquet")
    scored_rows = train_and_score(QUALITIES)
    assert [(row[0], row[3]) for row in scored_rows] == QUALITIES
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scored_rows)
    assert (
        train_and_score(
            [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in QUALITIES]
        )
        == scored_rows
    )


def test_scores_edge_case_rows_and_gives_identical_texts_equal_scores(spark, model):
    scored_rows = rows_of(
        score_quality(create_edge_case_documents(spark), model), "text", "score"
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    distinct_pairs = {(text or "", score) for text, score in scored_rows}
    assert len(distinct_pairs) == len(dict(distinct_pairs))
    assert score_quality(create_df(spark, []), model).count() == 0


@pytest.mark.parametrize("labels, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    model = train_quality_model(
        create_df(spark, ROWS[:9]), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert model.scorer()(
        ["", generate_corrupted_text(0), generate_text(50, 0)]
    ) == pytest.approx([score] * 3)
