"""Train, apply and evaluate a logistic regression model on named feature columns.

A linear model trains in a few iterations that shuffle only gradients. It is stored as a list of named weights,
so an auditor can read it and scoring is a plain column expression.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.sources.locations import Location
from ledgerscan.sources.tables import require_input

_REGULARIZATION = 1e-3

# Training converges when the loss improves by less than the tolerance, and fails at the iteration limit.
_TOLERANCE = 1e-6
PASS_LIMIT = 1000

# Number of hash slots per categorical (string) feature. Each slot in use gets a weight.
_CATEGORY_SLOTS = 1 << 16

# Round weights so that reruns give the same model; later digits depend on task completion order.
_WEIGHT_DECIMALS = 5

_SCORE_BINS = 10_000


class ConvergenceError(RuntimeError):
    """Raised when training does not converge within the iteration limit."""


@dataclass(frozen=True)
class Term:
    """The weight of a numeric or boolean ``feature``, or of the hash ``slot`` for a string feature's ``category``."""

    feature: str
    category: str | None = None
    slot: int | None = None
    weight: float = 0.0


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model. The log-odds of label 1 are the intercept plus the weighted terms."""

    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label: str
    ) -> "LogisticModel":
        """Fit the 0/1 ``label`` on a materialized ``train_df``. Every score is 0.5 unless both classes occur."""
        label_col = F.col(label).cast("double").alias("label")
        min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
        if min_label == max_label:
            return cls(intercept=0.0, terms=[])
        terms = _terms(train_df.select(*features))
        regression = LogisticRegression(
            maxIter=PASS_LIMIT, tol=_TOLERANCE, regParam=_REGULARIZATION
        )
        fitted = regression.fit(_assemble_vectors(train_df, terms, label_col))
        if fitted.summary.totalIterations >= PASS_LIMIT:
            raise ConvergenceError(
                f"The model of {label} didn't converge in {PASS_LIMIT} passes"
            )
        intercept, *weights = (
            round(float(w), _WEIGHT_DECIMALS)
            for w in [fitted.intercept, *fitted.coefficients]
        )
        return cls(
            intercept,
            [replace(term, weight=weight) for term, weight in zip(terms, weights)],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a saved model from a JSON file."""
        payload = json.loads(require_input(spark, path, "model").read_text())
        return cls(payload["intercept"], [Term(**term) for term in payload["terms"]])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        Location(spark, path).publish_text(json.dumps(asdict(self), indent=2))

    def score(self) -> Column:
        """Return the predicted probability of label 1 as an expression over the feature columns; never null."""
        log_odds = sum(
            (
                t.weight * _numeric_feature(t.feature)
                for t in self.terms
                if t.slot is None
            ),
            F.lit(self.intercept),
        )
        for feature in _get_text_features(self.terms):
            slot_weights = {
                term.slot: term.weight for term in self.terms if term.feature == feature
            }
            weights = json.dumps(
                [slot_weights.get(slot, 0) for slot in range(_CATEGORY_SLOTS)],
                separators=(",", ":"),
            )
            log_odds += F.coalesce(
                F.get(
                    F.from_json(F.lit(weights), "array<double>"), _hash_slot(feature)
                ),
                F.lit(0.0),
            )
        return 1 / (1 + F.exp(-log_odds))


def area_under_roc(predictions: DataFrame, score: str, label: str) -> float | None:
    """Estimate ROC AUC over the rows labelled 0 or 1. Return ``None`` unless both classes occur.

    Scores range from 0 to 1 and are counted in bins of width 0.0001 to avoid a sort. Rows in the same bin
    count as ties, so the error is at most half the fraction of positive-negative pairs that share a bin.
    """
    label_col = F.col(label).cast("int")
    by_bin = predictions.groupBy(F.floor(F.col(score) * _SCORE_BINS))
    negatives = positives = concordant = 0
    for _, bin_neg, bin_pos in sorted(
        by_bin.agg(F.count_if(label_col == 0), F.count_if(label_col == 1)).collect()
    ):
        concordant += bin_pos * (negatives + bin_neg / 2)
        negatives = negatives + bin_neg
        positives = positives + bin_pos
    return concordant / (negatives * positives) if negatives and positives else None


def _numeric_feature(feature: str) -> Column:
    return F.zeroifnull(F.col(feature).cast("double"))


def _hash_slot(feature: str) -> Column:
    return F.when(
        F.col(feature).isNotNull(), F.pmod(F.hash(feature), F.lit(_CATEGORY_SLOTS))
    )


def _get_text_features(terms: Sequence[Term]) -> list[str]:
    return sorted({term.feature for term in terms if term.slot is not None})


def _terms(features: DataFrame) -> list[Term]:
    string_cols = [name for name, dtype in features.dtypes if dtype == "string"]
    terms = [Term(name) for name in features.columns if name not in string_cols]
    if string_cols:
        values = features.unpivot([], string_cols, "feature", "category").dropna()
        slots = values.groupBy("feature", _hash_slot("category").alias("slot")).agg(
            F.min("category").alias("category")
        )
        terms += [
            Term(*row)
            for row in sorted(slots.select("feature", "category", "slot").collect())
        ]
    return terms


def _assemble_vectors(
    train_df: DataFrame, terms: Sequence[Term], label_col: Column
) -> DataFrame:
    """Return ``label`` and a ``features`` vector with one entry per term, sparse when there are many slots."""
    numeric_cols = [
        _numeric_feature(term.feature) for term in terms if term.slot is None
    ]
    dense_vector = array_to_vector(F.array(numeric_cols).cast("array<double>"))
    vocabulary = [
        f"{term.feature}={term.slot}" for term in terms if term.slot is not None
    ]
    if not vocabulary:
        return train_df.select(label_col, dense_vector.alias("features"))
    tokens = F.array(
        [
            F.concat_ws("=", F.lit(feature), _hash_slot(feature))
            for feature in _get_text_features(terms)
        ]
    )
    df = train_df.select(
        label_col, dense_vector.alias("numbers"), tokens.alias("slots")
    )
    df = CountVectorizerModel.from_vocabulary(
        vocabulary, "slots", "categories"
    ).transform(df)
    input_cols = ["numbers", "categories"] if numeric_cols else ["categories"]
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)
