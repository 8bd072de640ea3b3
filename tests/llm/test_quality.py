"""Test the quality classifier and its components. The low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerscan.llm import queries
from ledgerscan.llm.quality import FourierFeatures, fit_quality_model
from ledgerscan.llm.text_statistics import STATISTICS, text_statistics
from ledgerscan.llm.training import sample_labelled_examples, pool_adjacent_violators
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)
from tests.support import make_df, collect_rows, get_shared_data_dir

LABEL_SCHEMA = "doc_id long, label int"


def make_low_quality_text(seed):
    return "BUY!! NOW!! " * (5 + seed) if seed % 2 else f"w{seed} " * 80


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_pool_adjacent_violators_matches_min_max_formula():
    rng = np.random.default_rng(2)
    weights = rng.integers(1, 9, 25).astype(float)
    totals = weights * rng.uniform(0, np.linspace(0.2, 1, 25))
    expected = [
        max(
            min(totals[a:b].sum() / weights[a:b].sum() for b in range(i + 1, 26))
            for a in range(i + 1)
        )
        for i in range(25)
    ]
    assert pool_adjacent_violators(totals, weights) == pytest.approx(expected)


def test_text_statistics_are_independent_of_adjacent_rows():
    stats = text_statistics(pa.array(["Go go go STOP!!", None, "", "Go go go STOP!!"]))
    stats_by_name = dict(zip(STATISTICS, stats[0]))
    assert [
        stats_by_name[name] * 8
        for name in ("plain", "capitalised", "shouted", "stutter", "top_word")
    ] == [3, 1, 1, 1, 1]
    assert not stats[1:3].any() and (stats[0] == stats[3]).all()


def test_distributed_fit_matches_local_ridge_regression_and_scores_edge_cases(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 3 == 0 else random_text(n, 20 + n))
        for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(120)]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    model = fit_quality_model(
        docs_df.repartition(5),
        make_df(spark, [*labels, (None, 1), (130, None), (1, 1)], LABEL_SCHEMA),
    )

    features = model.features(
        text_statistics(pa.array([text for _, text in rows[:120]]))
    )
    centred_labels = np.array([label for _, label in labels]) - model.mean_label
    assert model.weights == pytest.approx(
        np.linalg.solve(
            features.T @ features + 0.1 * np.eye(256), features.T @ centred_labels
        )
    )

    scores = collect_rows(docs_df.select("doc_id", model.score()))
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002]
    assert [n for n in range(120, 150) if dict(scores)[n] < 0.7] == list(
        range(120, 150, 3)
    )
    filtered_df = model.keep_good(docs_df, 0.7)
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        n for n, score in scores if score >= 0.7
    )
    assert_extra_columns_preserved(filtered_df)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(9001, 0), (9004, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    model = fit_quality_model(
        documents(spark, EDGE_CASE_ROWS), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert set(
        collect_rows(documents(spark, EDGE_CASE_ROWS).select(model.score()))
    ) == {(score,)}
    assert model.keep_good(documents(spark, []), 0.7).isEmpty()


def test_sampling_respects_max_examples(spark):
    docs_df = documents(spark, [(n, "x") for n in range(50)])
    labels_df = make_df(spark, [(n, 1) for n in range(50)], LABEL_SCHEMA)
    assert sample_labelled_examples(docs_df, labels_df, max_examples=7).count() == 7


def test_held_out_accuracy(spark):
    data_dir = get_shared_data_dir("sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    )
    is_correct = [
        predicted == label
        for predicted, label in collect_rows(
            scored_df.filter("held_out"), "predicted", "quality"
        )
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.95
