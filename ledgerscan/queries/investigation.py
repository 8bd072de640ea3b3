"""Queries for investigating current alerts and tracing funds through the payment graph."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.graph import (
    chains,
    communities,
    funding,
    networks,
    paths,
    risk,
    tracing,
)
from ledgerscan.operators import casework
from ledgerscan.queries import inputs
from ledgerscan.queries.definitions import WITH_RULES


def account_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per flagged account with its alerts, inflows, outflows, alert history and customer data."""
    accounts = inputs.accounts(spark, data_dir)
    past_alerts = inputs.past_alerts(spark, data_dir)
    return casework.build_case_files(
        inputs.screening(spark, data_dir), accounts, past_alerts
    )


ACCOUNT_CASE_FILES_SQL = f"""{WITH_RULES},
flagged AS (
    SELECT account_id, count(*) FILTER (rule = 'STRUCTURING') AS structuring_alerts,
        count(*) FILTER (rule = 'VELOCITY_SPIKE') AS velocity_alerts,
        count(*) FILTER (rule = 'DORMANT_ACTIVITY') AS dormant_alerts,
        count(*) FILTER (rule = 'RAPID_MOVEMENT') AS rapid_alerts,
        coalesce(sum(alert_amount), 0) AS total_alert_amount
    FROM alerts WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT f.*,
    (SELECT coalesce(sum(amount), 0) FROM monitored WHERE nameorig = f.account_id)::DECIMAL(28,2) AS sent_amount,
    (SELECT coalesce(sum(amount), 0) FROM monitored WHERE namedest = f.account_id)::DECIMAL(28,2)
        AS received_amount,
    (SELECT count(*) FROM past_alerts p WHERE p.account_id = f.account_id) AS past_alert_count,
    segment, risk_rating
FROM flagged f LEFT JOIN accounts USING (account_id)
"""


def alert_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current alerts with earlier exports, classifying accounts as new, recurring or lapsed per rule."""
    return casework.compare_with_past_alerts(
        inputs.screening(spark, data_dir), inputs.past_alerts(spark, data_dir)
    )


ALERT_RUN_COMPARISON_SQL = f"""{WITH_RULES}
SELECT account_id, rule, count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (NOT is_current) AS past_count,
    CASE WHEN past_count = 0 THEN 'new' WHEN current_count = 0 THEN 'lapsed' ELSE 'recurring' END AS status
FROM (
    SELECT account_id, rule, true AS is_current FROM alerts
    UNION ALL SELECT account_id, rule, false FROM past_alerts
)
WHERE account_id IS NOT NULL GROUP BY 1, 2
"""


def alert_payment_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source payments of each rule's alerts, for audit and investigation."""
    return casework.build_payment_lineage(inputs.screening(spark, data_dir))


ALERT_PAYMENT_LINEAGE_SQL = f"""{WITH_RULES},
priced AS (FROM monitored WHERE amount IS NOT NULL),
behind(rule, txn_id) AS (
    SELECT 'STRUCTURING', txn_id FROM small JOIN structuring USING (nameorig, window_id)
    UNION ALL SELECT 'VELOCITY_SPIKE', txn_id FROM priced JOIN velocity USING (nameorig)
    UNION ALL SELECT 'DORMANT_ACTIVITY', txn_id FROM priced JOIN dormant USING (nameorig)
    UNION ALL SELECT 'RAPID_MOVEMENT', unnest([txn_id_1, txn_id_2]) FROM chains
)
SELECT rule, txn_id, nameorig, amount, count(*) AS alert_count
FROM behind JOIN monitored USING (txn_id) GROUP BY ALL
"""


def flagged_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dashboard's gross flagged amount with the net amount after deduplicating payments."""
    return casework.flagged_exposure(inputs.screening(spark, data_dir))


FLAGGED_EXPOSURE_SQL = f"""{WITH_RULES},
behind(rule, txn_id) AS (
    SELECT 'STRUCTURING', txn_id FROM small JOIN structuring USING (nameorig, window_id)
    UNION ALL SELECT 'VELOCITY_SPIKE', txn_id FROM monitored JOIN velocity USING (nameorig)
    UNION ALL SELECT 'DORMANT_ACTIVITY', earliest_txn_id FROM dormant
    UNION ALL SELECT 'RAPID_MOVEMENT', txn_id_1 FROM chains
),
once AS (FROM behind UNION SELECT 'ALL', txn_id FROM behind)
SELECT r.rule,
    (SELECT coalesce(sum(alert_amount), 0) FROM alerts a WHERE r.rule IN (a.rule, 'ALL')) AS gross_amount,
    count(amount) AS payment_count, coalesce(sum(amount), 0) AS net_amount
FROM report_rows r LEFT JOIN once USING (rule) LEFT JOIN monitored USING (txn_id) GROUP BY r.rule
"""


def intermediary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment counts and amounts for each intermediary account in rapid-movement chains."""
    return casework.intermediary_summary(
        chains.Chains(inputs.payments(spark, data_dir))
    )


INTERMEDIARY_SUMMARY_SQL = f"""{WITH_RULES},
inbound AS (
    SELECT account_b, sum(amount_1)::DECIMAL(28,2) AS inbound_amount
    FROM (SELECT DISTINCT account_b, txn_id_1, amount_1 FROM chains) GROUP BY 1
),
outbound AS (
    SELECT account_b, sum(amount_2)::DECIMAL(28,2) AS outbound_amount
    FROM (SELECT DISTINCT account_b, txn_id_2, amount_2 FROM chains) GROUP BY 1
)
SELECT account_b AS account_id, count(*) AS chain_count, count(DISTINCT txn_id_1) AS inbound_payments,
    count(DISTINCT txn_id_2) AS outbound_payments, coalesce(max(inbound_amount), 0) AS inbound_amount,
    coalesce(max(outbound_amount), 0) AS outbound_amount, count(DISTINCT account_a) AS source_accounts,
    min(step_gap) AS min_step_gap
FROM chains JOIN inbound USING (account_b) JOIN outbound USING (account_b) GROUP BY account_b
"""


_WITH_ROUTES = f"""{WITH_RULES},
routes AS (
    SELECT txn_id::VARCHAR AS txn_path, 1 AS hop_count, [nameorig] AS payers, namedest AS payee,
        step AS first_step, step AS last_step, amount AS first_amount, amount AS last_amount
    FROM monitored WHERE nameorig IS NOT NULL
    UNION ALL
    SELECT txn_path || '>' || txn_id, hop_count + 1, list_append(payers, nameorig), namedest,
        first_step, step, first_amount, amount
    FROM routes JOIN monitored ON payee = nameorig
    WHERE hop_count < 4 AND step - last_step BETWEEN 1 AND 24 AND NOT list_contains(payers, nameorig)
)"""


def layering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rapid-movement paths of three or four hops through distinct accounts."""
    return paths.layering_chains(inputs.payments(spark, data_dir))


LAYERING_CHAINS_SQL = f"""{_WITH_ROUTES}
SELECT txn_path, hop_count, payers[1] AS origin_account, payee AS final_account, first_amount, last_amount,
    last_step - first_step AS elapsed_hours
FROM routes WHERE hop_count >= 3 AND NOT list_contains(payers, payee)
"""


def round_trip_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that quickly return to their sender in two to four hops, which the rapid-movement rule excludes."""
    return paths.find_round_trips(inputs.payments(spark, data_dir))


ROUND_TRIP_CYCLES_SQL = f"""{_WITH_ROUTES}
SELECT txn_path, hop_count, payee AS account_id, first_amount AS sent_amount, last_amount AS returned_amount,
    last_step - first_step AS elapsed_hours
FROM routes WHERE hop_count >= 2 AND payee = payers[1]
"""


def laundering_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by pass-through chains into connected components, each reviewable as one case."""
    return networks.laundering_networks(inputs.payments(spark, data_dir))


LAUNDERING_NETWORKS_SQL = f"""{WITH_RULES},
pairs AS (SELECT DISTINCT account_b AS one, unnest([account_a, account_c]) AS other FROM pass_through),
links AS (FROM pairs UNION SELECT other, one FROM pairs WHERE other IS NOT NULL),
members(account_id, network_id) USING KEY (account_id) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT links.other, min(changed.network_id)
    FROM members changed JOIN links ON changed.account_id = links.one
    JOIN recurring.members known ON known.account_id = links.other
    WHERE changed.network_id < known.network_id GROUP BY links.other
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size FROM members
"""


def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known fraudulent payments and all downstream payments reachable from them, with hop counts."""
    return tracing.trace_fraud_funds(inputs.payments(spark, data_dir))


TRACE_FRAUD_FUNDS_SQL = f"""{WITH_RULES},
reached AS (
    SELECT txn_id, 0 AS hop_count, txn_id AS source_txn_id, step, nameorig, namedest, amount
    FROM monitored WHERE isfraud = 1
    UNION
    SELECT p.txn_id, hop_count + 1, source_txn_id, p.step, p.nameorig, p.namedest, p.amount
    FROM reached r JOIN monitored p ON r.namedest = p.nameorig WHERE p.step - r.step BETWEEN 1 AND 24
)
FROM reached QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY hop_count, source_txn_id) = 1
"""


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by the funds it receives, directly or indirectly, from receivers of fraudulent payments."""
    return risk.propagate_risk(inputs.payments(spark, data_dir))


RISK_PROPAGATION_SQL = f"""{WITH_RULES},
usable AS (FROM monitored WHERE amount > 0 AND nameorig <> namedest),
shares AS (SELECT nameorig, namedest, amount / sum(amount) OVER (PARTITION BY nameorig) AS share FROM usable),
bases AS (
    SELECT account_id, max(base)::DOUBLE AS base FROM (
        SELECT nameorig AS account_id, 0 AS base FROM usable
        UNION ALL SELECT namedest, if(isfraud = 1, 1, 0) FROM usable
    ) GROUP BY account_id
),
scores(iteration, account_id, score) AS (
    SELECT 0, account_id, base FROM bases
    UNION ALL
    SELECT iteration + 1, account_id, sum(part) FROM (
        SELECT iteration, account_id, 0.15 * base AS part FROM scores JOIN bases USING (account_id)
        UNION ALL
        SELECT iteration, namedest, 0.85 * score * share FROM scores JOIN shares ON account_id = nameorig
    ) WHERE iteration < 10 GROUP BY 1, 2
)
SELECT account_id, base = 1 AS received_fraud, score AS risk_score
FROM scores JOIN bases USING (account_id) WHERE iteration = 10
"""


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a densely connected community, with metrics that help identify mule rings."""
    return communities.account_communities(inputs.payments(spark, data_dir))


def source_of_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each outgoing payment to the receipts that funded it in FIFO order, with the holding time."""
    return funding.source_of_funds(inputs.payments(spark, data_dir))


SOURCE_OF_FUNDS_SQL = f"""{WITH_RULES},
moved AS (FROM monitored WHERE amount > 0 AND step IS NOT NULL AND nameorig <> namedest),
receipts AS (SELECT *, sum(amount) OVER (PARTITION BY namedest ORDER BY step, txn_id) AS high FROM moved),
outgoing AS (
    SELECT *, sum(amount) OVER (PARTITION BY nameorig ORDER BY step, txn_id) AS paid,
        (SELECT coalesce(sum(amount), 0) FROM moved r WHERE r.namedest = o.nameorig AND r.step < o.step) AS received
    FROM moved o
),
covered AS (
    SELECT *, paid - greatest(max(paid - received) OVER (PARTITION BY nameorig ORDER BY step, txn_id), 0) AS high
    FROM outgoing
),
drawn AS (SELECT *, lag(high, 1, 0) OVER (PARTITION BY nameorig ORDER BY step, txn_id) AS low FROM covered)
SELECT o.txn_id, r.txn_id AS source_txn_id, o.nameorig AS account_id, r.nameorig AS source_account,
    (least(o.high, r.high) - greatest(o.low, r.high - r.amount))::DECIMAL(18,2) AS matched_amount,
    o.step - r.step AS held_hours
FROM drawn o JOIN receipts r ON r.namedest = o.nameorig AND least(o.high, r.high) > greatest(o.low, r.high - r.amount)
"""
