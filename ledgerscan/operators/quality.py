"""Data quality checks for duplicate payments, late-arriving payments and missing or invalid account records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.operators.filters import is_monitored
from ledgerscan.operators.senders import group_by_sender, volume_aggs
from ledgerscan.plans.running import with_previous_max
from ledgerscan.schemas import PAYMENT_VALUE_COLUMNS


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return one row per group of payments that differ only in ``txn_id``. Duplicates inflate rule metrics."""
    groups = payments.groupBy(*PAYMENT_VALUE_COLUMNS).agg(
        F.min("txn_id").alias("first_txn_id"),
        F.max("txn_id").alias("last_txn_id"),
        F.count("*").alias("copy_count"),
    )
    return groups.filter(F.col("copy_count") > 1).select(
        "first_txn_id",
        "last_txn_id",
        "copy_count",
        "step",
        "type",
        "amount",
        "nameorig",
        "namedest",
    )


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments on their value columns, keeping the first to arrive (lowest ``txn_id``)."""
    return (
        payments.groupBy(*PAYMENT_VALUE_COLUMNS)
        .agg(F.min("txn_id").alias("txn_id"))
        .select("txn_id", *PAYMENT_VALUE_COLUMNS)
    )


def find_account_record_issues(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the senders of monitored payments whose account record is missing or invalid, with their volume.

    ``gap`` is the first issue that applies:

    - 'mistyped': the ID matches an account (``listed_as``) only after trimming and uppercasing, so the rules
      treat one customer as two.
    - 'unlisted': the ID is not in ``accounts``.
    - 'before_opening': the sender made a payment before the account was opened.
    - 'unrated': the account has no risk rating.
    """
    senders = group_by_sender(payments).agg(
        *volume_aggs(), F.min("step").alias("first_step")
    )
    senders = senders.join(accounts, F.col("nameorig") == F.col("account_id"), "left")
    issue_type = (
        F.when(F.col("account_id").isNull(), "unlisted")
        .when(F.col("first_step") < F.col("opened_step"), "before_opening")
        .when(F.col("risk_rating").isNull(), "unrated")
    )
    issues = senders.select(
        "nameorig", issue_type.alias("gap"), "transaction_count", "total_amount"
    ).dropna(subset=["gap"])
    matches_normalized_id = (F.col("gap") == "unlisted") & (
        F.upper(F.trim("nameorig")) == F.col("listed_as")
    )
    joined = issues.join(
        accounts.select(F.col("account_id").alias("listed_as")),
        matches_normalized_id,
        "left",
    )
    return joined.withColumn(
        "gap",
        F.when(F.col("listed_as").isNotNull(), "mistyped").otherwise(F.col("gap")),
    )


def compute_arrival_delays(payments: DataFrame) -> DataFrame:
    """Count payments by arrival delay, the number of hours that a step lags the latest step seen so far.

    ``covered_share`` is the share of payments that a window with an allowed lateness of ``delay_hours`` would include.
    """
    payments_with_step = payments.dropna(subset=["step"]).select(
        "txn_id", "step", is_monitored().alias("is_monitored")
    )
    delay = F.greatest("latest_step", "step") - F.col("step")
    delay_counts = (
        with_previous_max(
            payments_with_step, position="txn_id", value="step", result="latest_step"
        )
        .groupBy(delay.alias("delay_hours"))
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if("is_monitored").alias("monitored_count"),
        )
    )
    # An unpartitioned window is safe here: there is at most one row for each hour that the ledger spans.
    cumulative_window = Window.orderBy("delay_hours")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    covered_share = F.sum("tx_count").over(cumulative_window) / F.sum("tx_count").over(
        unbounded_window
    )
    return delay_counts.withColumn("covered_share", covered_share)
