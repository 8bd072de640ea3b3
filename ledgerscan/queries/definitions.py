"""The rule definitions as DuckDB CTEs, shared by the queries' reference SQL."""


def percentile_sql(column: str, pct: str) -> str:
    """Build aggregates for ``threshold`` (the interpolated percentile) and ``cutoff`` (smallest value >= threshold)."""
    sorted_values = f"list({column} ORDER BY {column})"
    scaled_rank = f"((count(*) - 1) * {pct})"
    lower = f"{sorted_values}[{scaled_rank} // 100 + 1]"
    upper = f"{sorted_values}[({scaled_rank} + 99) // 100 + 1]"
    return f"{lower}::DOUBLE + ({upper} - {lower})::DOUBLE * ({scaled_rank} % 100) / 100 AS threshold, {upper} AS cutoff"


def rules_sql(ledger: str) -> str:
    """Build a ``WITH`` clause with CTEs for each rule's matches and for ``alerts``, over the relation ``ledger``."""
    return f"""
WITH RECURSIVE
monitored AS (SELECT * FROM {ledger} WHERE type IN ('TRANSFER', 'CASH_OUT')),
small AS (
    SELECT *, floor(step / 72)::BIGINT AS window_id FROM monitored
    WHERE amount < 10000 AND nameorig IS NOT NULL AND step IS NOT NULL
),
small_windows AS (
    SELECT nameorig, window_id, count(*) AS transaction_count, sum(amount)::DECIMAL(28,2) AS total_amount,
        count(DISTINCT namedest) AS unique_destinations, list(step ORDER BY txn_id) AS steps
    FROM small GROUP BY ALL
),
structuring AS (
    FROM small_windows WHERE transaction_count >= 2 AND total_amount >= 10000 AND unique_destinations >= 2
),
senders AS (
    SELECT nameorig, count(amount) AS transaction_count,
        coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
        min(step) AS first_step, max(step) AS last_step, max(step) - min(step) AS step_gap,
        first(amount ORDER BY step NULLS LAST, txn_id) FILTER (amount IS NOT NULL) AS earliest_amount,
        first(txn_id ORDER BY step NULLS LAST, txn_id) FILTER (amount IS NOT NULL) AS earliest_txn_id,
        coalesce(bool_or(isfraud = 1), false) AS sent_fraud
    FROM monitored WHERE nameorig IS NOT NULL GROUP BY nameorig
),
population AS (SELECT count(*) AS sender_count, {percentile_sql("total_amount", "95")} FROM senders),
velocity AS (FROM senders JOIN population ON total_amount >= cutoff WHERE transaction_count >= 2),
dormant AS (FROM senders WHERE step_gap >= 30 AND earliest_amount >= 50000),
chains AS (
    SELECT a.txn_id AS txn_id_1, b.txn_id AS txn_id_2, a.step AS step_1, a.nameorig AS account_a,
        a.namedest AS account_b, a.amount AS amount_1, b.step AS step_2, b.namedest AS account_c,
        b.amount AS amount_2, b.step - a.step AS step_gap
    FROM monitored a JOIN monitored b ON a.namedest = b.nameorig
    WHERE b.step - a.step BETWEEN 1 AND 24 AND coalesce(a.nameorig <> b.namedest, true)
),
pass_through AS (FROM chains WHERE amount_1 > 0 AND amount_2 BETWEEN amount_1::DECIMAL(28,2) * 0.9 AND amount_1),
alerts AS (
    SELECT nameorig AS account_id, 'STRUCTURING' AS rule, total_amount AS alert_amount,
        'Sender made ' || transaction_count || ' sub-threshold transactions totaling $'
        || regexp_replace(total_amount::VARCHAR, '0$', '') || ' across ' || unique_destinations
        || ' destinations within a 3 day window' AS alert_details, transaction_count
    FROM structuring
    UNION ALL
    SELECT nameorig, 'VELOCITY_SPIKE', total_amount,
        'Sender exceeds 95th percentile threshold across ' || transaction_count || ' transactions',
        transaction_count
    FROM velocity
    UNION ALL
    SELECT nameorig, 'DORMANT_ACTIVITY', earliest_amount,
        'Account dormant for ' || step_gap || ' hours then reactivated with $'
        || regexp_replace(earliest_amount::VARCHAR, '0$', ''), transaction_count
    FROM dormant
    UNION ALL
    SELECT account_a, 'RAPID_MOVEMENT', amount_1,
        'Funds moved through intermediary ' || account_b || ' to ' || account_c
        || ' within ' || step_gap || ' hours', 2
    FROM chains
),
report_rows(rule) AS (
    VALUES ('STRUCTURING'), ('VELOCITY_SPIKE'), ('DORMANT_ACTIVITY'), ('RAPID_MOVEMENT'), ('ALL')
)"""


WITH_RULES = rules_sql("payments")


def alert_changes_sql(ledger: str) -> str:
    """Build a query that diffs alerts per account and rule between ``payments`` and the relation ``ledger``."""
    return f"""
WITH both_runs AS (
    ({WITH_RULES} SELECT *, true AS is_before FROM alerts) UNION ALL ({rules_sql(ledger)} SELECT *, false FROM alerts)
),
compared AS (
    SELECT account_id, rule,
        count(*) FILTER (is_before) AS count_before, count(*) FILTER (NOT is_before) AS count_after,
        coalesce(sum(alert_amount) FILTER (is_before), 0) AS amount_before,
        coalesce(sum(alert_amount) FILTER (NOT is_before), 0) AS amount_after
    FROM both_runs WHERE account_id IS NOT NULL GROUP BY 1, 2
)
SELECT account_id, rule,
    CASE WHEN count_before = 0 THEN 'raised' WHEN count_after = 0 THEN 'withdrawn' ELSE 'changed' END AS status,
    count_before, count_after, amount_before, amount_after
FROM compared WHERE count_before <> count_after OR amount_before <> amount_after
"""
