"""Queries for the detection rules, their evidence and their variants."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.jobs.alert_register import update_register
from ledgerscan.jobs.alerting import run_alerts
from ledgerscan.jobs.rule_check import run_rule_check
from ledgerscan.operators import senders
from ledgerscan.operators.filters import WATCH_BAND
from ledgerscan.queries import inputs
from ledgerscan.queries.definitions import WITH_RULES, percentile_sql
from ledgerscan.rules import (
    BandStructuringRule,
    DormancyRule,
    RapidMovementRule,
    StructuringRule,
    VelocityRule,
)
from ledgerscan.rules.alerts import STRUCTURING
from ledgerscan.rules.structuring import (
    BAND_RULE_VARIANTS,
    build_band_evidence,
    build_hourly_evidence,
)
from ledgerscan.rules.velocity import find_sender_baseline_spikes
from ledgerscan.sources.alert_csv import read_alerts_csv
from ledgerscan.sources.scratch import create_scratch_folder


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts from all four rules with their explanations, without exporting them."""
    return inputs.screening(spark, data_dir).alerts()


ALL_ALERTS_SQL = f"{WITH_RULES} FROM alerts"


def alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four rules on the stored payments, export the alerts to CSV and read them back."""
    export_path = create_scratch_folder(spark, "alerts").uri
    run_alerts(spark, inputs.path(data_dir, "payments"), export_path)
    return read_alerts_csv(spark, export_path, keep_empty_text=True)


ALERT_JOB_SQL = ALL_ALERTS_SQL


def rule_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag senders who split a large sum into small payments to multiple receivers in a three-day window."""
    return StructuringRule().alerts(inputs.payments(spark, data_dir))


RULE_STRUCTURING_SQL = f"{WITH_RULES} FROM alerts WHERE rule = 'STRUCTURING'"


def rule_velocity_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeat senders whose total outflow is at or above the 95th percentile of all senders."""
    return VelocityRule().alerts(inputs.payments(spark, data_dir))


RULE_VELOCITY_SPIKE_SQL = f"{WITH_RULES} FROM alerts WHERE rule = 'VELOCITY_SPIKE'"


def rule_dormant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag senders whose payments span 30 hours or more and whose earliest payment is at least 50,000."""
    return DormancyRule().alerts(inputs.payments(spark, data_dir))


RULE_DORMANT_ACTIVITY_SQL = f"{WITH_RULES} FROM alerts WHERE rule = 'DORMANT_ACTIVITY'"


def rule_rapid_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each chain in which a payment's receiver pays a third account within 24 hours."""
    return RapidMovementRule().alerts(inputs.payments(spark, data_dir))


RULE_RAPID_MOVEMENT_SQL = f"{WITH_RULES} FROM alerts WHERE rule = 'RAPID_MOVEMENT'"


def sender_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the structuring metrics for every sender and three-day window, flagged or not."""
    return StructuringRule().window_totals(inputs.payments(spark, data_dir))


SENDER_WINDOW_TOTALS_SQL = f"{WITH_RULES} SELECT * EXCLUDE (steps) FROM small_windows"


def structuring_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window, payment count, total, receiver count and payment hours for each structuring alert."""
    return StructuringRule().evidence(inputs.payments(spark, data_dir))


STRUCTURING_EVIDENCE_SQL = (
    f"{WITH_RULES} SELECT *, 'STRUCTURING' AS rule FROM structuring"
)


def sender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the velocity metrics (payment count and total amount) for every sender, flagged or not."""
    return senders.compute_sender_totals(inputs.payments(spark, data_dir))


SENDER_TOTALS_SQL = (
    f"{WITH_RULES} SELECT nameorig, transaction_count, total_amount FROM senders"
)


def velocity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender count and the exact 95th percentile of sender totals."""
    return VelocityRule().threshold(inputs.payments(spark, data_dir))


VELOCITY_THRESHOLD_SQL = f"{WITH_RULES} SELECT sender_count, threshold FROM population"


def velocity_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount, payment count and threshold for each velocity alert."""
    return VelocityRule().evidence(inputs.payments(spark, data_dir))


VELOCITY_EVIDENCE_SQL = f"""{WITH_RULES}
SELECT nameorig, total_amount, transaction_count, threshold, 'VELOCITY_SPIKE' AS rule FROM velocity
"""


def dormant_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last hour, the gap between them and the earliest amount for each dormancy alert."""
    return DormancyRule().evidence(inputs.payments(spark, data_dir))


DORMANT_EVIDENCE_SQL = f"""{WITH_RULES}
SELECT nameorig, first_step, last_step, transaction_count, step_gap,
    earliest_amount AS first_transaction_amount, 'DORMANT_ACTIVITY' AS rule
FROM dormant
"""


def chain_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both payments and all three accounts for each rapid-movement alert."""
    return RapidMovementRule().evidence(inputs.payments(spark, data_dir))


CHAIN_EVIDENCE_SQL = f"{WITH_RULES} SELECT *, 'RAPID_MOVEMENT' AS rule FROM chains"


def rule_band_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with repeated payments at or just below the reporting limit, for the narrow and wide bands."""
    return build_band_evidence(inputs.payments(spark, data_dir))


RULE_BAND_STRUCTURING_SQL = f"""{WITH_RULES}
SELECT setting, nameorig, floor(step / hours)::BIGINT AS window_id, count(*) AS transaction_count,
    sum(amount)::DECIMAL(28,2) AS total_amount, list(step ORDER BY txn_id) AS steps, 'STRUCTURING' AS rule
FROM monitored
JOIN (VALUES ('narrow', 9000, 1), ('wide', 8000, 72)) s(setting, low, hours) ON amount BETWEEN low AND 10000
WHERE nameorig IS NOT NULL AND step IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def structuring_hourly_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by hour for each hit of the structuring rule and its two band variants."""
    return build_hourly_evidence(
        inputs.payments(spark, data_dir),
        {STRUCTURING: StructuringRule(), **BAND_RULE_VARIANTS},
    )


STRUCTURING_HOURLY_EVIDENCE_SQL = f"""{WITH_RULES},
behind_hits AS (
    SELECT 'STRUCTURING' AS trial, nameorig, window_id, step, amount
    FROM small JOIN structuring USING (nameorig, window_id)
    UNION ALL
    SELECT trial, nameorig, floor(step / hours)::BIGINT, step, amount FROM monitored
    JOIN (VALUES ('BAND_NARROW', 9000, 1), ('BAND_WIDE', 8000, 72)) s(trial, low, hours) ON amount BETWEEN low AND 10000
    WHERE nameorig IS NOT NULL AND step IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY trial, nameorig, floor(step / hours)) >= 2
)
SELECT trial, nameorig, window_id, step, count(*) AS hour_count, sum(amount)::DECIMAL(28,2) AS hour_amount
FROM behind_hits GROUP BY ALL
"""


def daily_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the ledger as of the end of each day and return the alert history per account and rule."""
    return update_register(
        spark,
        inputs.path(data_dir, "payments"),
        create_scratch_folder(spark, "register").uri,
    )


DAILY_MONITORING_JOB_SQL = f"""{WITH_RULES},
days AS (SELECT DISTINCT floor(step / 24)::BIGINT AS day_no FROM monitored WHERE step IS NOT NULL),
known AS (FROM days JOIN monitored ON floor(step / 24) <= day_no WHERE nameorig IS NOT NULL),
so_far AS (
    SELECT day_no, nameorig, coalesce(sum(amount), 0) AS total, count(amount) AS payments, max(step) - min(step) AS gap,
        first(amount ORDER BY step, txn_id) FILTER (amount IS NOT NULL) AS earliest
    FROM known GROUP BY ALL
),
limits AS (SELECT day_no, {percentile_sql("total", "95")} FROM so_far GROUP BY day_no),
daily AS (
    SELECT day_no, nameorig AS account_id, 'STRUCTURING' AS rule, sum(amount) AS alert_amount
    FROM known WHERE amount < 10000 GROUP BY day_no, nameorig, floor(step / 72)
    HAVING count(*) >= 2 AND sum(amount) >= 10000 AND count(DISTINCT namedest) >= 2
    UNION ALL SELECT day_no, nameorig, 'VELOCITY_SPIKE', total
    FROM so_far JOIN limits USING (day_no) WHERE total >= cutoff AND payments >= 2
    UNION ALL SELECT day_no, nameorig, 'DORMANT_ACTIVITY', earliest FROM so_far WHERE gap >= 30 AND earliest >= 50000
    UNION ALL SELECT day_no, account_a, 'RAPID_MOVEMENT', amount_1 FROM days JOIN chains ON floor(step_2 / 24) <= day_no
)
SELECT account_id, rule, min(day_no) AS first_day, max(day_no) AS last_day, count(DISTINCT day_no) AS days_flagged,
    count(*) FILTER (is_open) AS open_alerts, coalesce(sum(alert_amount) FILTER (is_open), 0) AS open_amount
FROM (SELECT *, day_no = (SELECT max(day_no) FROM days) AS is_open FROM daily)
WHERE account_id IS NOT NULL GROUP BY ALL
"""


def rule_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the output of each built-in rule and band variant, then count its hits and flagged accounts."""
    return run_rule_check(inputs.payments(spark, data_dir))


RULE_CHECK_JOB_SQL = f"""{WITH_RULES},
hits(trial, account_id) AS (
    SELECT rule, account_id FROM alerts
    UNION ALL SELECT 'ALL_RULES', account_id FROM alerts
    UNION ALL SELECT 'BAND_' || upper(setting), nameorig FROM ({RULE_BAND_STRUCTURING_SQL})
),
trials(trial) AS (
    SELECT rule FROM report_rows WHERE rule <> 'ALL'
    UNION ALL VALUES ('ALL_RULES'), ('BAND_NARROW'), ('BAND_WIDE')
)
SELECT trials.trial, count(hits.trial) AS hit_count, count(DISTINCT account_id) AS account_count
FROM trials LEFT JOIN hits ON trials.trial = hits.trial GROUP BY 1
"""


def rolling_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring in a rolling 72-hour window, including cases that span two fixed windows."""
    return StructuringRule().rolling_hits(inputs.payments(spark, data_dir))


ROLLING_STRUCTURING_SQL = f"""{WITH_RULES}
SELECT nameorig, end_step, count(*) AS transaction_count, sum(amount)::DECIMAL(28,2) AS total_amount,
    count(DISTINCT namedest) AS unique_destinations
FROM (SELECT DISTINCT nameorig, step AS end_step FROM small) JOIN small USING (nameorig)
WHERE step BETWEEN end_step - 71 AND end_step
GROUP BY 1, 2 HAVING transaction_count >= 2 AND total_amount >= 10000 AND unique_destinations >= 2
"""


def funnel_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that receive a large sum in small payments from multiple senders in a three-day window."""
    return StructuringRule().funnel_hits(inputs.payments(spark, data_dir))


FUNNEL_ACCOUNTS_SQL = f"""{WITH_RULES}
SELECT namedest, floor(step / 72)::BIGINT AS window_id, count(*) AS transaction_count,
    sum(amount)::DECIMAL(28,2) AS total_amount, count(DISTINCT nameorig) AS unique_sources
FROM monitored WHERE amount < 10000 AND namedest IS NOT NULL AND step IS NOT NULL
GROUP BY 1, 2 HAVING total_amount >= 10000 AND unique_sources >= 2
"""


def rolling_band_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with repeated watch-band payments in a rolling 72-hour window."""
    return BandStructuringRule(WATCH_BAND, window_hours=72).rolling_hits(
        inputs.payments(spark, data_dir)
    )


ROLLING_BAND_STRUCTURING_SQL = f"""{WITH_RULES}, watched AS (FROM small WHERE amount >= 9000)
SELECT nameorig, end_step, min(step) AS first_step, count(*) AS transaction_count,
    sum(amount)::DECIMAL(28,2) AS total_amount
FROM (SELECT DISTINCT nameorig, step AS end_step FROM watched) JOIN watched USING (nameorig)
WHERE step BETWEEN end_step - 71 AND end_step
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def dormant_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments of 50,000 or more that follow at least 30 consecutive hours of sender inactivity."""
    return DormancyRule().reactivations(inputs.payments(spark, data_dir))


DORMANT_REACTIVATION_SQL = f"""{WITH_RULES}, dated AS (FROM monitored WHERE step IS NOT NULL)
SELECT p.txn_id, p.nameorig, p.step, p.amount, earlier.step AS previous_step,
    p.step - earlier.step AS silent_hours
FROM dated p ASOF JOIN dated earlier ON p.nameorig = earlier.nameorig AND p.step > earlier.step
WHERE p.amount >= 50000 AND silent_hours >= 30
"""


def risk_rated_dormant_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich dormancy alerts with account age, risk rating and a priority review flag."""
    return DormancyRule().risk_rated_alerts(
        inputs.payments(spark, data_dir), inputs.accounts(spark, data_dir)
    )


RISK_RATED_DORMANT_ALERTS_SQL = f"""{WITH_RULES}
SELECT nameorig AS account_id, earliest_amount::DECIMAL(28,2) AS alert_amount, risk_rating,
    first_step - opened_step AS account_age_hours,
    coalesce(risk_rating = 'high' OR account_age_hours < 2160, false) AS review_first
FROM dormant LEFT JOIN accounts ON nameorig = accounts.account_id
"""


def pass_through_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rapid-movement chains that forward 90 to 100 percent of the first amount."""
    return RapidMovementRule().pass_through_chains(inputs.payments(spark, data_dir))


PASS_THROUGH_CHAINS_SQL = f"""{WITH_RULES}
SELECT txn_id_1, txn_id_2, account_a, account_b, account_c, amount_1, amount_2, step_gap,
    amount_2::DOUBLE / amount_1::DOUBLE AS forwarded_share
FROM pass_through
"""


def chain_priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rapid-movement chain, giving higher priority to larger amounts and shorter delays."""
    return RapidMovementRule().priority_scores(inputs.payments(spark, data_dir))


CHAIN_PRIORITY_SCORES_SQL = f"""{WITH_RULES}
SELECT txn_id_1, txn_id_2, account_a AS account_id, step_gap,
    if(amount_1 > 0 AND amount_2 > 0, least(amount_1, amount_2), 0)::DECIMAL(18,2) AS moved_amount,
    moved_amount / sqrt(step_gap) AS score
FROM chains
"""


def personal_velocity_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a sender's payment count or total is at least three times its historical daily average."""
    return find_sender_baseline_spikes(inputs.payments(spark, data_dir))


PERSONAL_VELOCITY_SPIKE_SQL = f"""{WITH_RULES},
days AS (
    SELECT nameorig, floor(step / 24)::BIGINT AS day_no, count(*) AS payments, sum(amount) AS amount
    FROM monitored WHERE nameorig IS NOT NULL AND step IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT d.nameorig, d.day_no, d.payments AS tx_count, d.amount::DECIMAL(28,2) AS total_amount,
    count(*) AS history_days, avg(past.payments) AS baseline_count, avg(past.amount)::DOUBLE AS baseline_amount
FROM days d JOIN days past ON d.nameorig = past.nameorig AND past.day_no < d.day_no
GROUP BY d.nameorig, d.day_no, d.payments, d.amount
HAVING history_days >= 3 AND (
    d.payments * history_days >= 3 * sum(past.payments)
    OR (sum(past.amount) > 0 AND d.amount * history_days >= 3 * sum(past.amount))
)
"""


def peer_group_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat senders whose total is at or above the 95th percentile of their customer segment."""
    return VelocityRule().peer_group_hits(
        inputs.payments(spark, data_dir), inputs.accounts(spark, data_dir)
    )


PEER_GROUP_VELOCITY_SQL = f"""{WITH_RULES},
peers AS (
    SELECT nameorig, coalesce(segment, 'unknown') AS segment, total_amount, transaction_count
    FROM senders LEFT JOIN accounts ON nameorig = account_id
),
limits AS (SELECT segment, count(*) AS peer_count, {percentile_sql("total_amount", "95")} FROM peers GROUP BY 1)
SELECT peers.*, peer_count, threshold FROM peers JOIN limits USING (segment)
WHERE total_amount >= cutoff AND transaction_count >= 2
"""
