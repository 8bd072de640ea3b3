"""Tests for the logistic model's convergence and handling of high-cardinality features."""

import pytest

from ledgerscan.models import scoring
from ledgerscan.models.scoring import ConvergenceError, LogisticModel


@pytest.fixture
def examples(spark):
    """Training data with 200 uninformative segments and one rating, rarer than any segment, that determines fraud."""
    return spark.range(8000, numPartitions=2).selectExpr(
        "concat('segment ', id % 200) AS segment",
        "if(id < 30, 'high', NULL) AS rating",
        "int(id < 30) AS fraud",
    )


def test_rare_rating_stays_predictive_alongside_high_cardinality_feature(examples):
    model = LogisticModel.fit(examples, ["segment", "rating"], "fraud")
    scores = dict(
        examples.withColumn("score", model.score())
        .groupBy("rating")
        .avg("score")
        .collect()
    )
    assert scores["high"] > 0.9 and scores[None] < 0.01


def test_fit_raises_on_non_convergence(examples, monkeypatch):
    monkeypatch.setattr(scoring, "PASS_LIMIT", 2)
    with pytest.raises(ConvergenceError, match="2 passes"):
        LogisticModel.fit(examples, ["segment", "rating"], "fraud")
