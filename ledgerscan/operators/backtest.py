"""Backtest the rules against the fraud labels. A fraud account is the sender of a payment labelled as fraud."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.operators.casework import RULE_SHORT_NAMES
from ledgerscan.operators.filters import is_fraud
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.rules.alerts import ALL_RULES
from ledgerscan.rules.screening import Screening


def rule_backtest(screening: Screening) -> DataFrame:
    """Compute account-level precision and recall for each rule and for all rules combined."""
    # Accounts that are neither flagged nor fraudulent affect no metric, so exclude them from the shuffle.
    account_flags = _build_account_flags(
        screening, screening.payments.filter(is_fraud())
    )
    rule_flags = {code: F.col(name) for code, name in RULE_SHORT_NAMES.items()}
    rule_flags[ALL_RULES] = F.greatest(*rule_flags.values())
    rule_metrics = [
        F.struct(
            F.lit(code).alias("rule"),
            F.count_if(is_flagged).alias("flagged_accounts"),
            F.count_if(is_flagged & F.col("sent_fraud")).alias("caught_accounts"),
            F.count_if(~is_flagged & F.col("sent_fraud")).alias("missed_accounts"),
        )
        for code, is_flagged in rule_flags.items()
    ]
    true_positives = F.col("caught_accounts")
    return (
        account_flags.agg(F.array(rule_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("precision_rate", F.try_divide(true_positives, "flagged_accounts"))
        .withColumn(
            "recall_rate",
            F.try_divide(true_positives, true_positives + F.col("missed_accounts")),
        )
    )


def rule_overlap(screening: Screening) -> DataFrame:
    """Count senders and fraud accounts per combination of triggered rules, including unflagged senders."""
    by_combination = _build_account_flags(screening, screening.payments).groupBy(
        *RULE_SHORT_NAMES.values()
    )
    return by_combination.agg(
        F.count("*").alias("account_count"),
        F.count_if("sent_fraud").alias("fraud_accounts"),
    )


def missed_fraud(screening: Screening) -> DataFrame:
    """Return payments labelled as fraud whose sender is null or was not flagged by any rule."""
    columns = ["txn_id", "step", "type", "amount", "nameorig", "namedest"]
    fraud_payments = screening.payments.filter(is_fraud()).select(columns)
    flagged_senders = screening.tallies().select(F.col("account_id").alias("nameorig"))
    return skew_aware_lookup(
        fraud_payments, flagged_senders, ["nameorig"], "left_anti"
    ).select(columns)


def _build_account_flags(screening: Screening, payments: DataFrame) -> DataFrame:
    """Return a flag per rule and ``sent_fraud`` for each account that is flagged or is a sender in ``payments``."""
    senders = payments.select(
        F.col("nameorig").alias("account_id"), is_fraud().alias("sent_fraud")
    ).dropna()
    alerts = screening.tallies().select(
        "account_id", F.lit(False).alias("sent_fraud"), "rule"
    )
    rule_flags = [
        F.max(F.col("rule").eqNullSafe(code)).alias(name)
        for code, name in RULE_SHORT_NAMES.items()
    ]
    by_account = alerts.unionByName(senders, allowMissingColumns=True).groupBy(
        "account_id"
    )
    return by_account.agg(*rule_flags, F.max("sent_fraud").alias("sent_fraud"))
