"""A quality classifier: kernel ridge regression over text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit linear.
Normal equations are accumulated per partition and then summed by Spark, so the size of the linear system depends
only on the number of features. They are accumulated separately for each fold, which gives every example an
out-of-fold score without another training pass. The calibration is fitted to those scores.

Scores depend only on the text, so identical texts get the same score. Null text is scored as empty, and duplicate
rows are each counted. With no labelled examples nothing is known to be bad, so every score is 1; if all examples
have the same label, every score is that label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.llm.batches import make_text_udf
from ledgerscan.llm.text_statistics import STATISTICS, text_statistics
from ledgerscan.llm.training import MAX_EXAMPLES, Isotonic, sample_labelled_examples
from ledgerscan.sources.scratch import materialize, scratch_scope

_FOLDS = 4

# Floor on the standard deviation, so that scaling doesn't over-amplify a near-constant statistic.
_MIN_DEVIATION = 0.1


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``n_features`` random features for the kernel exp(-|(x - y) / bandwidths|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. It has a few thousand parameters, regardless of training set size."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    calibration: Isotonic

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text as a whole is of good quality."""
        return make_text_udf(self._score_texts, "double")(text)

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.filter(self.score() >= threshold)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration(
                self.mean_label + self.features(text_statistics(texts)) @ self.weights
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    ridge: float = 0.1,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Train on up to ``max_examples`` documents that ``labels`` (``doc_id, label``) marks as good (1) or bad (0)."""
    n_stats = len(STATISTICS)
    # Assign duplicate texts to the same fold to prevent leakage across folds.
    example_stats = sample_labelled_examples(docs, labels, max_examples).select(
        "label",
        F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold"),
        make_text_udf(_compute_statistics, "array<double>")("text").alias("statistics"),
    )
    with scratch_scope():
        examples = materialize(example_stats, "quality-examples")
        stddev_exprs = (F.stddev_pop(F.col("statistics")[i]) for i in range(n_stats))
        mean_label, *stddevs = examples.agg(F.avg("label"), *stddev_exprs).first()
        if mean_label is None:
            return QualityModel(
                FourierFeatures.draw(np.ones(n_stats), 1, seed),
                np.zeros(1),
                1.0,
                Isotonic.constant(1.0),
            )
        features = FourierFeatures.draw(
            np.sqrt(n_stats) * np.maximum(stddevs, _MIN_DEVIATION), n_features, seed
        )
        equations = _build_normal_equations(examples, features, mean_label)
        out_of_fold_weights = np.array(
            [
                _solve_ridge(equations.sum(axis=0) - held_out, ridge)
                for held_out in equations
            ]
        )
        out_of_fold_scores = examples.mapInArrow(
            partial(
                _score_out_of_fold,
                features=features,
                weights=out_of_fold_weights,
                mean_label=mean_label,
            ),
            "raw double, label int",
        )
        return QualityModel(
            features,
            _solve_ridge(equations.sum(axis=0), ridge),
            mean_label,
            Isotonic.fit(out_of_fold_scores),
        )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    values = text_statistics(texts)
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel()
    )


def _to_statistics_matrix(examples: pa.RecordBatch) -> np.ndarray:
    return examples["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, mean_label: float
) -> np.ndarray:
    """Compute the Gram matrix A'A per fold, where a row of A is an example's features followed by its centred label."""
    size = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_FOLDS, size, size))
        for batch in batches:
            rows = np.column_stack(
                [
                    features(_to_statistics_matrix(batch)),
                    batch["label"].to_numpy() - mean_label,
                ]
            )
            for fold in range(_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows.T @ fold_rows
        cells = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": cells, "value": sums.ravel()[cells]})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((_FOLDS, size, size))
    upper.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return upper + np.triu(upper, 1).transpose(0, 2, 1)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:-1, :-1] + ridge * np.eye(len(equations) - 1), equations[:-1, -1]
    )


def _score_out_of_fold(
    batches: Iterator[pa.RecordBatch],
    features: FourierFeatures,
    weights: np.ndarray,
    mean_label: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw_scores = mean_label + (
            features(_to_statistics_matrix(batch)) * weights[batch["fold"].to_numpy()]
        ).sum(axis=1)
        yield pa.record_batch({"raw": raw_scores, "label": batch["label"]})
