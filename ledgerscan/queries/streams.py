"""Streaming queries. Each runs a job until all available input is processed and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.queries import inputs
from ledgerscan.queries.definitions import WITH_RULES
from ledgerscan.queries.ingestion import INGEST_JOB_SQL
from ledgerscan.schemas import ALERT_SCHEMA, PAYMENT_SCHEMA, UPDATE_SCHEMA
from ledgerscan.sources.scratch import create_scratch_folder
from ledgerscan.streaming.figures import AlertKpiStream, HourlyVolumeStream
from ledgerscan.streaming.ledger import IngestStream, LedgerUpdateStream
from ledgerscan.streaming.rules import (
    DormancyStream,
    RapidMovementStream,
    StructuringStream,
    VelocityStream,
)
from ledgerscan.streaming.sources import stream_extracts, stream_table


def _stream_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, inputs.path(data_dir, "payments"), PAYMENT_SCHEMA)


def _folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream").uri


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest extracts as they arrive and append their deduplicated monitored payments to the output table."""
    lines = stream_extracts(
        spark, inputs.path(data_dir, "payment_lines"), source_format="lines"
    )
    return IngestStream(lines, _folder(spark)).drain().drop("other_fields")


STREAM_INGEST_SQL = INGEST_JOB_SQL


def stream_ledger_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the update feed and maintain the latest state of each payment."""
    updates = stream_table(
        spark, inputs.path(data_dir, "payment_updates"), UPDATE_SCHEMA
    )
    return LedgerUpdateStream(updates, _folder(spark)).drain()


STREAM_LEDGER_UPDATES_SQL = """
SELECT txn_id, update_id, change_kind, count(*) OVER (PARTITION BY txn_id) AS update_count,
    step, type, amount, nameorig, namedest, oldbalanceorg, isfraud
FROM (SELECT DISTINCT * FROM payment_updates) QUALIFY update_id = max(update_id) OVER (PARTITION BY txn_id)
"""


def stream_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit structuring alerts and update them as more payments arrive for the same window."""
    return StructuringStream(_stream_payments(spark, data_dir), _folder(spark)).drain()


STREAM_STRUCTURING_SQL = f"""{WITH_RULES}
SELECT nameorig AS account_id, window_id, transaction_count, total_amount AS alert_amount, unique_destinations
FROM structuring
"""


def stream_velocity_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update velocity alerts as sender totals and the population threshold change."""
    return VelocityStream(_stream_payments(spark, data_dir), _folder(spark)).drain()


STREAM_VELOCITY_SPIKE_SQL = f"""{WITH_RULES}
SELECT nameorig AS account_id, total_amount AS alert_amount, transaction_count, threshold FROM velocity
"""


def stream_dormant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sender's activity span and earliest payment, and update dormancy alerts."""
    return DormancyStream(_stream_payments(spark, data_dir), _folder(spark)).drain()


STREAM_DORMANT_ACTIVITY_SQL = f"""{WITH_RULES}
SELECT nameorig AS account_id, step_gap, earliest_amount::DECIMAL(28,2) AS alert_amount, transaction_count
FROM dormant
"""


def stream_rapid_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a rapid-movement alert as soon as both payments of a chain have arrived."""
    return RapidMovementStream(
        _stream_payments(spark, data_dir), _folder(spark)
    ).drain()


STREAM_RAPID_MOVEMENT_SQL = f"""{WITH_RULES}
SELECT txn_id_1, txn_id_2, account_a, account_b, account_c, amount_1::DECIMAL(28,2) AS alert_amount, step_gap
FROM chains
"""


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count, amount and labelled fraud count per hour and monitored type as payments arrive."""
    return HourlyVolumeStream(_stream_payments(spark, data_dir), _folder(spark)).drain()


STREAM_HOURLY_VOLUME_SQL = f"""{WITH_RULES}
SELECT step, type, count(*) AS tx_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
    count(*) FILTER (isfraud = 1) AS fraud_count
FROM monitored WHERE step IS NOT NULL GROUP BY 1, 2
"""


def stream_alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's per-rule KPIs as alerts arrive."""
    alerts = stream_table(spark, inputs.path(data_dir, "past_alerts"), ALERT_SCHEMA)
    return AlertKpiStream(
        alerts, _folder(spark), inputs.rule_catalog(spark, data_dir)
    ).drain()


STREAM_ALERT_KPIS_SQL = """
SELECT rule, coalesce(rule_label, rule) AS rule_label, count(*) AS total_alerts,
    count(account_id) AS alert_count, coalesce(sum(alert_amount), 0) AS flagged_amount
FROM past_alerts LEFT JOIN rule_catalog USING (rule) GROUP BY 1, 2
"""
