"""Tests for the ML models covering holdout accuracy, data leakage and degenerate input."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerscan.models.anomalies import compute_anomaly_scores
from ledgerscan.models.fraud import score_payments, train_fraud_model
from ledgerscan.models.peer_groups import (
    MEASURES,
    PeerGroups,
    fit_peer_groups,
    compute_peer_measures,
)
from ledgerscan.models.triage import triage_alerts
from ledgerscan.operators.senders import find_fraud_senders
from ledgerscan.queries import estimation, inputs, investigation
from ledgerscan.queries.definitions import WITH_RULES
from ledgerscan.rules import Screening
from ledgerscan.schemas import ACCOUNT_SCHEMA
from tests.support import (
    assert_same_rows,
    make_df,
    ledger,
    collect_rows,
    run_sql,
    get_shared_data_dir,
)


def area_under_roc(scores_and_labels: list[tuple]) -> float:
    """Return the ROC AUC, the probability that a positive row ranks above a negative one."""
    scores, labels = zip(*scores_and_labels)
    ranks = pd.Series(scores).rank()
    is_positive = np.array(labels, dtype=bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_fraud_model_meets_min_holdout_auc_and_can_be_reloaded(spark, tmp_path):
    data_dir = get_shared_data_dir("sf0.01")
    model_path = str(tmp_path / "model")
    payments = inputs.payments(spark, data_dir)
    accounts = inputs.accounts(spark, data_dir)
    scores, reported_auc = train_fraud_model(payments, accounts, model_path)
    measured_auc = area_under_roc(
        collect_rows(scores.dropna(), "fraud_score", "isfraud")
    )
    assert measured_auc >= 0.8
    assert reported_auc == pytest.approx(measured_auc, abs=0.005)
    assert_same_rows(
        score_payments(payments.where("step > 500"), accounts, model_path).collect(),
        scores.collect(),
    )


def test_future_labels_and_payments_do_not_leak_into_fraud_scores(
    spark, awkward_dir, tmp_path
):
    payments = inputs.payments(spark, awkward_dir)
    accounts = inputs.accounts(spark, awkward_dir)
    altered_payments = payments.where("step <= 150").withColumn(
        "isfraud", F.expr("if(step > 100, 1, isfraud)")
    )
    original_scores, altered_scores = (
        dict(
            collect_rows(
                train_fraud_model(df, accounts, str(tmp_path / name), 100).scores,
                "txn_id",
                "fraud_score",
            )
        )
        for name, df in (("original", payments), ("altered", altered_payments))
    )
    assert_same_rows(
        zip(original_scores),
        run_sql(
            f"{WITH_RULES} SELECT txn_id FROM monitored WHERE step > 100", awkward_dir
        ),
    )
    assert all(0 <= score <= 1 for score in original_scores.values())
    assert altered_scores == {
        txn_id: original_scores[txn_id] for txn_id in altered_scores
    }


def test_single_class_labels_produce_constant_scores(spark, awkward_dir, tmp_path):
    payments = inputs.payments(spark, awkward_dir).withColumn("isfraud", F.lit(0))
    accounts = inputs.accounts(spark, awkward_dir)
    fraud_result = train_fraud_model(payments, accounts, str(tmp_path / "model"), 100)
    triage_result = triage_alerts(Screening(payments), accounts)
    assert (fraud_result.area_under_roc, triage_result.area_under_roc) == (None, None)
    assert {
        *collect_rows(fraud_result.scores, "fraud_score"),
        *collect_rows(triage_result.scores, "triage_score"),
    } == {(0.5,)}


def test_triage_scores_every_flagged_account_and_meets_min_auc(spark):
    data_dir = get_shared_data_dir("sf0.01")
    scores, reported_auc = triage_alerts(
        inputs.screening(spark, data_dir), inputs.accounts(spark, data_dir)
    )
    sql = f"{WITH_RULES} SELECT account_id, count(*), sent_fraud FROM alerts JOIN senders ON account_id = nameorig"
    assert_same_rows(
        scores.drop("triage_score").collect(), run_sql(f"{sql} GROUP BY ALL", data_dir)
    )
    measured_auc = area_under_roc(collect_rows(scores, "triage_score", "sent_fraud"))
    assert measured_auc >= 0.75
    assert reported_auc == pytest.approx(measured_auc, abs=0.005)


def test_account_label_does_not_leak_into_its_own_triage_score(spark, awkward_dir):
    payments = inputs.payments(spark, awkward_dir)
    accounts = inputs.accounts(spark, awkward_dir)

    def compute_hub_score(label: int) -> float:
        relabelled = payments.withColumn(
            "isfraud", F.expr(f"if(nameorig = 'HUB', {label}, isfraud)")
        )
        scores = triage_alerts(Screening(relabelled), accounts, folds=2).scores
        return scores.where("account_id = 'HUB'").first().triage_score

    assert compute_hub_score(0) == compute_hub_score(1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_peer_groups_have_low_within_cluster_variance_and_can_be_reloaded(
    spark, tmp_path, scale
):
    payments = inputs.payments(spark, get_shared_data_dir(scale))
    model_path = str(tmp_path / "groups.json")
    senders = fit_peer_groups(payments, model_path)
    senders_pdf = senders.toPandas()
    log_features = np.log1p(senders_pdf[list(MEASURES)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    within_cluster_sse = (
        (
            (
                scaled_features
                - scaled_features.groupby(senders_pdf.peer_group).transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert set(senders_pdf.peer_group) <= set(range(8))
    assert within_cluster_sse <= 0.15 * (scaled_features**2).to_numpy().sum()
    assert collect_rows(
        PeerGroups.load(spark, model_path).assign(compute_peer_measures(payments))
    ) == collect_rows(senders)


def test_assigns_each_sender_to_nearest_centroid_on_edge_case_data(
    spark, awkward_dir, tmp_path
):
    model_path = str(tmp_path / "groups.json")
    senders = collect_rows(
        fit_peer_groups(inputs.payments(spark, awkward_dir), model_path)
    )
    sql = f"""{WITH_RULES} SELECT nameorig, count(amount), coalesce(sum(amount), 0), count(DISTINCT namedest)
    FROM monitored WHERE nameorig NOTNULL GROUP BY 1"""
    assert_same_rows([row[:4] for row in senders], run_sql(sql, awkward_dir))

    log_features = np.log1p(
        np.array([row[1:4] for row in senders], dtype=float).clip(min=0)
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = PeerGroups.load(spark, model_path).centres
    nearest = np.linalg.norm(
        scaled_features[:, None] - np.array(centroids), axis=2
    ).argmin(axis=1)
    assert [row[4] for row in senders] == nearest.tolist()


@pytest.mark.parametrize("senders", [1, 7])
def test_identical_senders_form_one_peer_group(spark, tmp_path, senders):
    payments = ledger(spark, *((1, 0.1, f"C{i}") for i in range(senders)))
    assert set(
        collect_rows(
            fit_peer_groups(payments, str(tmp_path / "groups.json")), "peer_group"
        )
    ) == {(0,)}


def test_sole_nighttime_sender_is_anomalous_due_to_night_share(spark):
    payments = ledger(spark, *((12, 100, f"C{i}") for i in range(49)), (3, 100, "OWL"))
    anomalies = compute_anomaly_scores(
        payments, make_df(spark, [], ACCOUNT_SCHEMA)
    ).where("anomaly_score > 0")
    assert_same_rows(
        collect_rows(anomalies, "nameorig", "anomaly_score", "main_reason"),
        [("OWL", math.log(50), "at_night_share")],
    )


def test_anomaly_scores_match_pairwise_peer_comparison(spark, awkward_dir):
    sql = f"""{WITH_RULES},
    measures AS (
        SELECT nameorig, coalesce(any_value(segment), 'unknown') AS segment, [
            count(amount), sum(amount), max(amount), count(DISTINCT namedest),
            least(
                coalesce(sum(amount), 0), (SELECT coalesce(sum(amount), 0) FROM monitored WHERE namedest = m.nameorig)
            ),
            avg(((step % 24 + 24) % 24 NOT BETWEEN 6 AND 21)::INT), avg((amount > 0 AND amount = oldbalanceorg)::INT),
            avg((amount BETWEEN 8000 AND 10000)::INT)
        ] AS xs
        FROM monitored m LEFT JOIN accounts ON account_id = nameorig WHERE nameorig NOTNULL GROUP BY nameorig
    ),
    bins AS (SELECT *, unnest(range(8)) AS measure, floor(32 * ln(1 + greatest(unnest(xs), 0))) AS bin FROM measures)
    SELECT nameorig, sum(surprise) FROM (
        SELECT own.nameorig, -ln(avg((peer.bin >= own.bin)::INT)) AS surprise
        FROM bins own JOIN bins peer USING (segment, measure) GROUP BY own.nameorig, measure
    ) GROUP BY nameorig"""
    scores = estimation.sender_anomaly_scores(spark, awkward_dir)
    assert_same_rows(
        collect_rows(scores, "nameorig", "anomaly_score"), run_sql(sql, awkward_dir)
    )


def test_unsupervised_anomaly_scores_meet_min_fraud_auc(spark):
    data_dir = get_shared_data_dir("sf0.01")
    scores = estimation.sender_anomaly_scores(spark, data_dir)
    assert_same_rows(
        collect_rows(scores, "nameorig"),
        run_sql(f"{WITH_RULES} SELECT nameorig FROM senders", data_dir),
    )
    labelled = scores.join(
        find_fraud_senders(inputs.payments(spark, data_dir)), "nameorig", "left"
    )
    assert area_under_roc(collect_rows(labelled, "anomaly_score", "sent_fraud")) >= 0.75


@pytest.mark.parametrize(
    "query",
    [
        estimation.fraud_classifier,
        estimation.alert_triage_model,
        estimation.learned_peer_groups,
        estimation.sender_anomaly_scores,
        investigation.account_communities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
