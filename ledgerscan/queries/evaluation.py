"""Queries for backtesting the rules against fraud labels and tuning their thresholds."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.operators import backtest, casework, drift, quality, tuning
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.queries import inputs
from ledgerscan.queries.definitions import WITH_RULES, alert_changes_sql, percentile_sql
from ledgerscan.rules import Screening
from ledgerscan.sources.scratch import materialize


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's account-level precision and recall against the fraud labels."""
    return backtest.rule_backtest(inputs.screening(spark, data_dir))


RULE_BACKTEST_SQL = f"""{WITH_RULES}, fraud AS (SELECT count(*) FROM senders WHERE sent_fraud)
SELECT r.rule, count(DISTINCT account_id) AS flagged_accounts,
    count(DISTINCT account_id) FILTER (sent_fraud) AS caught_accounts,
    (FROM fraud) - caught_accounts AS missed_accounts,
    caught_accounts / nullif(flagged_accounts, 0) AS precision_rate,
    caught_accounts / nullif((FROM fraud), 0) AS recall_rate
FROM report_rows r LEFT JOIN alerts a ON r.rule IN (a.rule, 'ALL') LEFT JOIN senders ON account_id = nameorig
GROUP BY r.rule
"""


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fraud-labelled accounts for each combination of triggered rules."""
    return backtest.rule_overlap(inputs.screening(spark, data_dir))


RULE_OVERLAP_SQL = f"""{WITH_RULES},
flags AS (
    SELECT nameorig IN (SELECT nameorig FROM structuring) AS structuring,
        nameorig IN (SELECT nameorig FROM velocity) AS velocity,
        nameorig IN (SELECT nameorig FROM dormant) AS dormant,
        EXISTS (FROM chains WHERE account_a = nameorig) AS rapid, sent_fraud
    FROM senders
)
SELECT structuring, velocity, dormant, rapid, count(*) AS account_count,
    count(*) FILTER (sent_fraud) AS fraud_accounts
FROM flags GROUP BY ALL
"""


def missed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud-labelled payments from unflagged senders to identify gaps in rule coverage."""
    return backtest.missed_fraud(inputs.screening(spark, data_dir))


MISSED_FRAUD_SQL = f"""{WITH_RULES}
SELECT txn_id, step, type, amount, nameorig, namedest FROM monitored
WHERE isfraud = 1 AND NOT EXISTS (FROM alerts WHERE account_id = nameorig)
"""


def duplicate_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that would be raised, withdrawn or changed by deduplicating payments."""
    payments = inputs.payments(spark, data_dir)
    deduplicated = materialize(
        quality.deduplicate_payments(filter_monitored(payments)), "deduplicated"
    )
    return casework.alert_changes(
        Screening(payments).tallies(), Screening(deduplicated).tallies()
    )


DUPLICATE_ALERT_IMPACT_SQL = alert_changes_sql(
    "(SELECT min(txn_id) AS txn_id, * EXCLUDE (txn_id) FROM payments GROUP BY ALL)"
)


def structuring_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count structuring alerts and detected fraud accounts for 18 combinations of window, limit and minimum count."""
    return tuning.sweep_structuring_thresholds(inputs.payments(spark, data_dir))


STRUCTURING_THRESHOLD_SWEEP_SQL = f"""{WITH_RULES},
settings AS (
    SELECT *, unnest([2, 3, 5]) AS min_count
    FROM (SELECT *, unnest([5000, 10000]) AS individual_max FROM (SELECT unnest([24, 72, 168]) AS window_hours))
),
hits AS (
    SELECT window_hours, individual_max, min_count, nameorig, sum(amount) AS amount
    FROM small JOIN settings ON amount < individual_max GROUP BY 1, 2, 3, 4, floor(step / window_hours)
    HAVING count(*) >= min_count AND sum(amount) >= 10000 AND count(DISTINCT namedest) >= 2
)
SELECT window_hours, individual_max, min_count, count(nameorig) AS alert_count,
    coalesce(sum(amount), 0) AS flagged_amount, count(DISTINCT nameorig) AS account_count,
    count(DISTINCT nameorig) FILTER (sent_fraud) AS fraud_accounts
FROM settings LEFT JOIN hits USING (window_hours, individual_max, min_count) LEFT JOIN senders USING (nameorig)
GROUP BY 1, 2, 3
"""


def velocity_percentile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the velocity threshold and count alerts and detected fraud accounts for 12 parameter combinations."""
    return tuning.sweep_velocity_thresholds(inputs.payments(spark, data_dir))


VELOCITY_PERCENTILE_SWEEP_SQL = f"""{WITH_RULES},
settings AS (SELECT *, unnest([1, 2, 5]) AS min_count FROM (SELECT unnest([75, 90, 95, 99]) AS pct)),
limits AS (
    SELECT pct, {percentile_sql("total_amount", "pct")}
    FROM (SELECT total_amount, unnest([75, 90, 95, 99]) AS pct FROM senders) GROUP BY pct
)
SELECT pct, min_count, threshold, count(nameorig) AS alert_count, count(*) FILTER (sent_fraud) AS fraud_accounts
FROM settings LEFT JOIN limits USING (pct)
LEFT JOIN senders ON total_amount >= cutoff AND transaction_count >= min_count
GROUP BY 1, 2, 3
"""


def dormancy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dormancy alerts and detected fraud accounts for 12 combinations of minimum gap and amount."""
    return tuning.sweep_dormancy_thresholds(inputs.payments(spark, data_dir))


DORMANCY_THRESHOLD_SWEEP_SQL = f"""{WITH_RULES},
settings AS (
    SELECT *, unnest([10000, 50000, 250000]) AS min_amount FROM (SELECT unnest([30, 100, 168, 336]) AS min_gap)
)
SELECT min_gap, min_amount, count(nameorig) AS alert_count, coalesce(sum(earliest_amount), 0) AS flagged_amount,
    count(*) FILTER (sent_fraud) AS fraud_accounts
FROM settings LEFT JOIN senders ON step_gap >= min_gap AND earliest_amount >= min_amount GROUP BY 1, 2
"""


def chain_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rapid-movement alerts and detected fraud accounts for maximum gaps of 1 to 72 hours between hops."""
    return tuning.chain_gap_sweep(inputs.payments(spark, data_dir))


CHAIN_GAP_SWEEP_SQL = f"""{WITH_RULES},
slow_chains AS (
    SELECT a.nameorig, b.step - a.step AS gap FROM monitored a JOIN monitored b ON a.namedest = b.nameorig
    WHERE b.step - a.step BETWEEN 1 AND 72 AND coalesce(a.nameorig <> b.namedest, true)
)
SELECT max_step_gap, count(gap) AS alert_count, count(DISTINCT nameorig) AS account_count,
    count(DISTINCT nameorig) FILTER (sent_fraud) AS fraud_accounts
FROM (SELECT unnest([1, 6, 12, 24, 48, 72]) AS max_step_gap)
LEFT JOIN slow_chains ON gap <= max_step_gap LEFT JOIN senders USING (nameorig) GROUP BY 1
"""


def velocity_threshold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the velocity threshold and alert count as of the end of each day."""
    return drift.compute_threshold_drift(inputs.payments(spark, data_dir))


VELOCITY_THRESHOLD_DRIFT_SQL = f"""{WITH_RULES},
dated AS (SELECT *, floor(step / 24)::BIGINT AS paid_on FROM monitored WHERE nameorig IS NOT NULL),
so_far AS (
    SELECT day_no, coalesce(sum(amount), 0) AS total, count(amount) AS payments
    FROM (SELECT DISTINCT paid_on AS day_no FROM dated) JOIN dated ON paid_on <= day_no GROUP BY day_no, nameorig
),
limits AS (SELECT day_no, count(*) AS sender_count, {percentile_sql("total", "95")} FROM so_far GROUP BY day_no)
SELECT day_no, sender_count, threshold, count(*) FILTER (total >= cutoff AND payments >= 2) AS alert_count
FROM so_far JOIN limits USING (day_no) GROUP BY 1, 2, 3
"""
