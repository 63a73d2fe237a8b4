"""Evaluation metrics for predictive models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, floor

_SCORE_BINS = 10_000


def area_under_roc(df: DataFrame, score: Column, label: Column) -> float | None:
    """Compute ROC AUC, or return None unless both classes are present.

    The AUC is approximated from a histogram of the scores, which must lie between 0 and 1.
    """
    bins = df.groupBy(floor(score * _SCORE_BINS))
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(
        bins.agg(count_if(label), count_if(~label)).collect()
    ):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
