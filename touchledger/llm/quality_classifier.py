"""Score document quality with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Documents are represented by binary n-gram features over words and word shapes. Shape features
generalise to low-quality text with unseen vocabulary. Each feature is scaled by its log-count ratio
between high- and low-quality documents, and a linear hinge-loss model is fitted to the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from touchledger.llm.batches import (
    TextBatchFunction,
    apply_text_udf,
    slice_texts_by_bytes,
    valid_utf8_text,
)
from touchledger.llm.calibration import PlattScale
from touchledger.llm.columns import get_consistent_labels, bounded_sample
from touchledger.llm.linear_svm import SparseRow, fit_hinge_loss
from touchledger.llm.words import (
    WordShapeHasher,
    WordHasher,
    distinct_by_text,
    bounds_to_text_indices,
    hash_shingles,
)
from touchledger.operators.joins import lookup_hint
from touchledger.runtime import checkpoint

_WORD_GRAMS, _SHAPE_GRAMS = (1, 2), (1, 2, 3)
# Column 0 is the intercept. Shapes and words are hashed into separate column ranges after it.
_FIRST_SHAPE = 1
_FIRST_WORD = 1 << 16
_COLUMNS = 1 << 20
# Counts are shuffled in blocks of this many columns.
_COUNT_BLOCK_SIZE = 1 << 10
_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier whose size is independent of the training data."""

    ratios: np.ndarray = field(repr=False)
    weights: np.ndarray = field(repr=False)
    scale: PlattScale

    def scorer(self) -> TextBatchFunction:
        """Return a function that maps texts to their probability of being high quality."""
        featurizer = _NgramFeaturizer()

        def score(texts: list[str]) -> np.ndarray:
            columns, offsets = featurizer(texts)
            values = _normalise_features(columns, self.ratios[columns], offsets)
            return self.scale(
                np.add.reduceat(values * self.weights[columns], offsets[:-1])
            )

        return score


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 5_000,
    max_example_bytes: int = 32 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels``, using only text features.

    Log-count ratios are computed from all labelled rows, including duplicates. The hinge-loss model
    and its calibration are fitted to at most ``max_examples`` whole documents and
    ``max_example_bytes`` of text, sampled by id hash. Null and conflicting labels are ignored. If
    either class has no examples, every text gets the same score.
    """
    valid_labels = checkpoint(get_consistent_labels(labels, label_col))
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    counts = _document_frequencies(
        texts.join(lookup_hint(valid_labels), "doc_id").drop("doc_id")
    )
    sample = _sample_examples(texts, valid_labels, max_examples, max_example_bytes)
    targets = sample["label"].to_numpy()
    ratios = _log_ratios(counts, counts[:, 0]).astype(np.float32)
    if len(set(targets)) < 2:
        prior = np.log((counts[1, 0] + 1) / (counts[0, 0] + 1))
        return QualityModel(
            ratios, np.zeros_like(ratios), PlattScale(0.0, float(prior))
        )
    rows = list(_training_rows(sample["text"], targets, counts))
    weights = fit_hinge_loss(rows, targets, _COLUMNS, cost).astype(np.float32)
    return QualityModel(
        ratios,
        weights,
        PlattScale.fit(_out_of_fold_margins(rows, targets, cost), targets),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the whole text would be labelled 1.

    Scoring is deterministic. Null and empty texts have no n-grams and get the intercept-only score.
    """
    return docs.withColumn("score", apply_text_udf(model.scorer, pa.float64()))


class _NgramFeaturizer:
    """Extract each text's sorted, distinct feature columns, along with per-text offsets."""

    def __init__(self):
        self._words = WordHasher(keep_punctuation=True)
        self._shapes = WordShapeHasher()

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = self._words.read(texts)
        text_idx = bounds_to_text_indices(words.bounds)
        shapes = self._shapes.read(texts).hashes
        # A word's shape also encodes whether it repeats the previous word.
        shapes[1:] += (words.hashes[1:] == words.hashes[:-1]) & (
            text_idx[1:] == text_idx[:-1]
        )
        features = [(np.zeros(len(texts), np.uint64), np.arange(len(texts)))]
        for tokens, ngram_sizes, start, stop in (
            (shapes, _SHAPE_GRAMS, _FIRST_SHAPE, _FIRST_WORD),
            (words.hashes, _WORD_GRAMS, _FIRST_WORD, _COLUMNS),
        ):
            for size in ngram_sizes:
                columns = start + (
                    (hash_shingles(tokens, size) >> 32) * (stop - start) >> 32
                )
                same_text = text_idx[: len(columns)] == text_idx[size - 1 :]
                features.append(
                    (columns[same_text], text_idx[: len(columns)][same_text])
                )
        return distinct_by_text(*map(np.concatenate, zip(*features)), len(texts))


def _document_frequencies(labelled_docs: DataFrame) -> np.ndarray:
    """Compute the document frequency of each feature column for labels 0 and 1."""
    schema = "slab long, counts array<long>"
    blocks = labelled_docs.mapInArrow(_count_partition, schema).groupBy("slab")
    block_totals = blocks.applyInArrow(_sum_count_blocks, schema).toArrow()
    counts = np.zeros((2 * _COLUMNS // _COUNT_BLOCK_SIZE, _COUNT_BLOCK_SIZE), np.int64)
    for batch in block_totals.to_batches():
        counts[batch["slab"].to_numpy()] = (
            batch["counts"].flatten().to_numpy().reshape(-1, _COUNT_BLOCK_SIZE)
        )
    return counts.reshape(2, _COLUMNS)


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    featurizer = _NgramFeaturizer()
    counts = np.zeros(2 * _COLUMNS, np.int64)
    for batch in batches:
        for rows in slice_texts_by_bytes(batch["text"]):
            columns, offsets = featurizer(batch["text"][rows].to_pylist())
            labels = batch["label"][rows].to_numpy()
            np.add.at(
                counts, columns + _COLUMNS * np.repeat(labels, np.diff(offsets)), 1
            )
    blocks = counts.reshape(-1, _COUNT_BLOCK_SIZE)
    nonzero_idx = np.flatnonzero(blocks.any(axis=1))
    if len(nonzero_idx):
        yield pa.record_batch(
            {"slab": nonzero_idx, "counts": list(blocks[nonzero_idx])}
        )


def _sum_count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_COUNT_BLOCK_SIZE, np.int64)
    for batch in batches:
        total += (
            batch["counts"]
            .flatten()
            .to_numpy()
            .reshape(-1, _COUNT_BLOCK_SIZE)
            .sum(axis=0)
        )
    yield pa.record_batch({"slab": batch["slab"][:1], "counts": [total]})


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    sampled_docs = texts.join(
        broadcast(bounded_sample(labels, max_examples, "doc_id")), "doc_id"
    )
    examples = sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    hash_order = Window.orderBy(xxhash64("doc_id"), "doc_id")
    return (
        examples.withColumn("bytes", F.sum(octet_length("text")).over(hash_order))
        .where(col("bytes") <= max_bytes)
        .select("label", "text")
        .toArrow()
    )


def _log_ratios(counts: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios, smoothed by class size so that unseen n-grams are neutral."""
    sizes = (class_counts + 1)[:, None]
    negative_freq, positive_freq = counts / sizes + 2 / sizes.sum()
    return np.log(positive_freq / negative_freq)


def _normalise_features(
    columns: np.ndarray, ratios: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """L2-normalise each text's shape and word features separately so that neither dominates."""
    group_ids = 2 * bounds_to_text_indices(offsets) + (columns >= _FIRST_WORD)
    ratios = np.where(columns == 0, 0, ratios)
    norms = np.sqrt(1 + np.bincount(group_ids, ratios**2))
    return np.where(columns == 0, 1, ratios / norms[group_ids])


def _training_rows(
    texts: pa.Array, labels: np.ndarray, counts: np.ndarray
) -> Iterator[SparseRow]:
    """Yield a sparse feature row per example, using leave-one-out counts to avoid label leakage."""
    featurizer = _NgramFeaturizer()
    for rows in slice_texts_by_bytes(texts):
        columns, offsets = featurizer(texts[rows].to_pylist())
        self_counts = np.repeat(labels[rows], np.diff(offsets)) == np.array([[0], [1]])
        values = _normalise_features(
            columns,
            _log_ratios(counts[:, columns] - self_counts, counts[:, 0]),
            offsets,
        )
        yield from zip(
            *(np.split(x, offsets[1:-1]) for x in (columns, values.astype(np.float32)))
        )


def _out_of_fold_margins(
    rows: list[SparseRow], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each example's margin using a model trained on the other folds."""
    folds = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels)) % _FOLDS
    margins = np.empty(len(rows))
    for fold in range(_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        weights = fit_hinge_loss(
            [rows[i] for i in train_idx], labels[train_idx], _COLUMNS, cost
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = weights[rows[i][0]] @ rows[i][1]
    return margins
