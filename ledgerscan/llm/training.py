"""Shared classifier utilities: sampling labelled examples and calibrating raw scores to probabilities."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default limit on the number of labelled documents used to train a classifier.
MAX_EXAMPLES = 200_000

_CALIBRATION_BINS = 1000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for up to ``max_examples`` ids hash-sampled from ``labels`` (``doc_id, label``).

    The limit lets the labels be broadcast, so the join doesn't shuffle any text. Null ids and labels other than
    0 and 1 are dropped. An id with conflicting labels is labelled 1.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").cast("double").isin(0, 1)
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )
    sampled = deduplicated.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    return docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear map from raw scores to probabilities, constant outside the knot range."""

    knots: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def constant(cls, probability: float) -> "Isotonic":
        """Create a calibrator that returns the same probability for every score."""
        return cls(np.zeros(1), np.array([probability]))

    @classmethod
    def fit(cls, scored: DataFrame) -> "Isotonic":
        """Fit on a non-empty DataFrame of ``raw`` scores (mostly between 0 and 1) and ``label``.

        Spark aggregates the rows into a fixed number of score bins; adjacent bins violating monotonicity are merged.
        """
        clipped = F.least(F.greatest("raw", F.lit(0.0)), F.lit(1.0))
        bins = scored.groupBy(F.floor(clipped * _CALIBRATION_BINS)).agg(
            F.avg("raw"), F.sum("label"), F.count("*")
        )
        _, knots, positives, counts = np.array(sorted(bins.collect()), float).T
        return cls(knots, pool_adjacent_violators(positives, counts))

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.knots, self.probabilities)


def pool_adjacent_violators(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``totals / weights``."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, weights, np.ones(len(totals))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_totals, pooled_weights, lengths = np.array(pools).T
    return np.repeat(pooled_totals / pooled_weights, lengths.astype(int))
