"""Approximate aggregates and model scores. These have no exact expected result, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.models.anomalies import compute_anomaly_scores
from ledgerscan.models.fraud import train_fraud_model
from ledgerscan.models.peer_groups import fit_peer_groups
from ledgerscan.models.triage import triage_alerts
from ledgerscan.operators import estimates
from ledgerscan.queries import inputs
from ledgerscan.sources.scratch import create_scratch_folder


def approx_velocity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 90th, 95th and 99th percentiles of sender totals, within a rank error of 0.1%."""
    return estimates.estimate_velocity_thresholds(inputs.payments(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and receivers per day, and distinct senders over a rolling three-day window."""
    return estimates.estimate_active_accounts(inputs.payments(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six amount percentiles per payment type, within a rank error of 0.1%."""
    return estimates.estimate_amount_quantiles(inputs.payments(spark, data_dir))


def approx_hub_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders and receivers with at least 0.1% of monitored payments, which can cause excessive alerts."""
    return estimates.find_hub_accounts(inputs.payments(spark, data_dir))


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score monitored payments after hour 500 with a fraud model trained on earlier labelled payments."""
    payments = inputs.payments(spark, data_dir)
    accounts = inputs.accounts(spark, data_dir)
    model_path = create_scratch_folder(spark, "fraud-model") / "model.json"
    return train_fraud_model(payments, accounts, model_path.uri).scores


def alert_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-sample score for how likely each flagged account is to have sent a fraudulent payment."""
    return triage_alerts(
        inputs.screening(spark, data_dir), inputs.accounts(spark, data_dir)
    ).scores


def learned_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into at most eight peer groups by payment count, total amount and receiver count."""
    model_path = create_scratch_folder(spark, "peer-groups") / "groups.json"
    return fit_peer_groups(inputs.payments(spark, data_dir), model_path.uri)


def sender_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's anomaly score within its customer segment, with the main contributing factor."""
    return compute_anomaly_scores(
        inputs.payments(spark, data_dir), inputs.accounts(spark, data_dir)
    )
