"""Investigation views of the accounts, payments and amounts that contribute to alerts.

All views count chains instead of enumerating them, so their cost is linear in the ledger size even when a
high-volume intermediary makes the alert table itself very large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.money import total
from ledgerscan.graph.chains import FIRST_HOP, SECOND_HOP, Chains
from ledgerscan.plans.grid import fill_param_grid
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.rules.alerts import (
    ALL_RULES,
    DORMANT_ACTIVITY,
    RAPID_MOVEMENT,
    RULE_CODES,
    STRUCTURING,
    VELOCITY_SPIKE,
    with_all_rules_rows,
)
from ledgerscan.rules.screening import Screening, aggregate_alerts
from ledgerscan.rules.structuring import SENDER_WINDOW_KEYS
from ledgerscan.schemas import MONEY_GRAND_TOTAL

# Short rule names for reports that have one column per rule.
RULE_SHORT_NAMES = {
    STRUCTURING: "structuring",
    VELOCITY_SPIKE: "velocity",
    DORMANT_ACTIVITY: "dormant",
    RAPID_MOVEMENT: "rapid",
}


def flagged_accounts(screening: Screening) -> DataFrame:
    """Return one row per flagged account with its alert count per rule and ``total_alert_amount``."""
    alert_counts = [
        F.sum(F.when(F.col("rule") == code, F.col("alert_count")).otherwise(0)).alias(
            f"{name}_alerts"
        )
        for code, name in RULE_SHORT_NAMES.items()
    ]
    total_amount = total("alert_amount", MONEY_GRAND_TOTAL).alias("total_alert_amount")
    return screening.tallies().groupBy("account_id").agg(*alert_counts, total_amount)


def build_case_files(
    screening: Screening, accounts: DataFrame, past_alerts: DataFrame
) -> DataFrame:
    """Return one row per flagged account with alerts, sent and received totals, alert history and customer data."""
    sent_totals = screening.senders.select(
        F.col("nameorig").alias("account_id"),
        F.col("total_amount").alias("sent_amount"),
    )
    by_receiver = screening.payments.groupBy(F.col("namedest").alias("account_id"))
    past_alert_counts = past_alerts.groupBy("account_id").agg(
        F.count("*").alias("past_alert_count")
    )
    return (
        flagged_accounts(screening)
        .join(sent_totals, "account_id", "left")
        .join(
            by_receiver.agg(total("amount").alias("received_amount")),
            "account_id",
            "left",
        )
        .join(past_alert_counts, "account_id", "left")
        .fillna(0)
        .join(
            accounts.select("account_id", "segment", "risk_rating"),
            "account_id",
            "left",
        )
    )


def compare_alert_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join the ``before`` and ``after`` alert counts and amounts on account and rule."""

    def rename_metrics(alert_totals: DataFrame, suffix: str) -> DataFrame:
        return alert_totals.withColumnsRenamed(
            {"alert_count": f"count_{suffix}", "alert_amount": f"amount_{suffix}"}
        )

    return (
        rename_metrics(before, "before")
        .join(rename_metrics(after, "after"), ["account_id", "rule"], "full")
        .fillna(0)
    )


def compare_with_past_alerts(screening: Screening, past_alerts: DataFrame) -> DataFrame:
    """Classify each account and rule pair as 'new', 'recurring' or 'lapsed' relative to past alerts."""
    return compare_alert_totals(
        aggregate_alerts(past_alerts), screening.tallies()
    ).select(
        "account_id",
        "rule",
        F.col("count_after").alias("current_count"),
        F.col("count_before").alias("past_count"),
        _change_status(appeared="new", disappeared="lapsed", stayed="recurring"),
    )


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return account and rule pairs whose alert totals differ, marked as 'raised', 'withdrawn' or 'changed'."""
    has_changed = (F.col("count_before") != F.col("count_after")) | (
        F.col("amount_before") != F.col("amount_after")
    )
    changes = compare_alert_totals(before, after).filter(has_changed)
    status = _change_status(
        appeared="raised", disappeared="withdrawn", stayed="changed"
    )
    return changes.select(
        "account_id",
        "rule",
        status,
        "count_before",
        "count_after",
        "amount_before",
        "amount_after",
    )


def build_payment_lineage(screening: Screening) -> DataFrame:
    """Return one row per rule and contributing payment; ``alert_count`` is the number of alerts it contributes to."""
    flagged_senders = _tag_senders_with_rule(
        VELOCITY_SPIKE, screening.velocity_hits
    ).unionByName(_tag_senders_with_rule(DORMANT_ACTIVITY, screening.dormancy_hits))
    return (
        _build_structuring_lineage(screening)
        .unionByName(_build_sender_lineage(screening, flagged_senders))
        .unionByName(_build_chain_lineage(screening, FIRST_HOP, SECOND_HOP))
    )


def flagged_exposure(screening: Screening) -> DataFrame:
    """Compute the alerts' ``gross_amount`` and deduplicated ``net_amount``, per rule and overall.

    The net amount counts each payment once, however many alerts include it in their amount.
    """
    earliest_payments = screening.dormancy_hits.withColumnsRenamed(
        {"first_txn_id": "txn_id", "first_transaction_amount": "amount"}
    )
    contributing_payments = (
        _build_structuring_lineage(screening)
        .unionByName(
            _build_sender_lineage(
                screening,
                _tag_senders_with_rule(VELOCITY_SPIKE, screening.velocity_hits),
            )
        )
        .unionByName(_as_lineage(earliest_payments, F.lit(DORMANT_ACTIVITY)))
        .unionByName(_build_chain_lineage(screening, FIRST_HOP))
    )
    totals = (
        with_all_rules_rows(contributing_payments)
        .groupBy("rule", "txn_id", "amount")
        .agg(F.sum("alert_count").alias("alert_count"))
        .groupBy("rule")
        .agg(
            total(F.col("amount") * F.col("alert_count"), MONEY_GRAND_TOTAL).alias(
                "gross_amount"
            ),
            F.count("amount").alias("payment_count"),
            total("amount", MONEY_GRAND_TOTAL).alias("net_amount"),
        )
    )
    return fill_param_grid(totals, rule=[*RULE_CODES, ALL_RULES])


def intermediary_summary(chains: Chains) -> DataFrame:
    """Summarize chains per intermediary. Alerts flag the first sender and mention intermediaries only in text."""

    def col_for_hop(hop: int, column: str) -> Column:
        return F.when(F.col("hop") == hop, F.col(column))

    by_payment = chains.counts(FIRST_HOP, SECOND_HOP).groupBy(
        "account_b", "hop", "txn_id", "nameorig", "amount"
    )
    payments = by_payment.agg(
        F.sum("chains").alias("chains"), F.min("step_gap").alias("step_gap")
    )
    return payments.groupBy(F.col("account_b").alias("account_id")).agg(
        F.sum(col_for_hop(FIRST_HOP, "chains")).alias("chain_count"),
        F.count(col_for_hop(FIRST_HOP, "txn_id")).alias("inbound_payments"),
        F.count(col_for_hop(SECOND_HOP, "txn_id")).alias("outbound_payments"),
        total(col_for_hop(FIRST_HOP, "amount")).alias("inbound_amount"),
        total(col_for_hop(SECOND_HOP, "amount")).alias("outbound_amount"),
        F.count_distinct(col_for_hop(FIRST_HOP, "nameorig")).alias("source_accounts"),
        F.min("step_gap").alias("min_step_gap"),
    )


def _change_status(appeared: str, disappeared: str, stayed: str) -> Column:
    status = F.when(F.col("count_before") == 0, appeared).when(
        F.col("count_after") == 0, disappeared
    )
    return status.otherwise(stayed).alias("status")


def _as_lineage(
    payments: DataFrame, rule: Column, alert_count: Column | int = 1
) -> DataFrame:
    alert_count_col = F.lit(alert_count).cast("long").alias("alert_count")
    return payments.select(
        rule.alias("rule"), "txn_id", "nameorig", "amount", alert_count_col
    )


def _build_structuring_lineage(screening: Screening) -> DataFrame:
    candidates = screening.rules.structuring.candidates(screening.payments).select(
        *SENDER_WINDOW_KEYS, "txn_id", "amount"
    )
    matched = skew_aware_lookup(
        candidates,
        screening.structuring_hits.select(SENDER_WINDOW_KEYS),
        SENDER_WINDOW_KEYS,
    )
    return _as_lineage(matched, F.lit(STRUCTURING))


def _tag_senders_with_rule(rule: str, hits: DataFrame) -> DataFrame:
    return hits.select("nameorig", F.lit(rule).alias("rule"))


def _build_sender_lineage(
    screening: Screening, flagged_senders: DataFrame
) -> DataFrame:
    non_null_payments = screening.payments.select(
        "txn_id", "nameorig", "amount"
    ).dropna()
    return _as_lineage(
        skew_aware_lookup(non_null_payments, flagged_senders, ["nameorig"]),
        F.col("rule"),
    )


def _build_chain_lineage(screening: Screening, *hops: int) -> DataFrame:
    by_payment = screening.chains.counts(*hops).groupBy("txn_id", "nameorig", "amount")
    return _as_lineage(
        by_payment.agg(F.sum("chains").alias("chains")),
        F.lit(RAPID_MOVEMENT),
        F.col("chains"),
    )
