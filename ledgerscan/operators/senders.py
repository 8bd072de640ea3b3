"""Per-sender metrics over monitored payments. Payments with a null sender are excluded.

Every metric supports partial aggregation, so even a skewed sender with a third of all payments shuffles
only one row per task.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerscan.functions.money import total
from ledgerscan.operators.filters import is_fraud, filter_monitored

UNKNOWN_SEGMENT = "unknown"


def group_by_sender(payments: DataFrame, *extra_keys: str) -> GroupedData:
    """Group monitored payments by sender and ``extra_keys``, dropping rows with a null key."""
    keys = ["nameorig", *extra_keys]
    return filter_monitored(payments).dropna(subset=keys).groupBy(keys)


def volume_aggs() -> list[Column]:
    """Return the ``transaction_count`` and ``total_amount`` aggregates over non-null amounts."""
    return [
        F.count("amount").alias("transaction_count"),
        total("amount").alias("total_amount"),
    ]


def compute_sender_totals(payments: DataFrame) -> DataFrame:
    """Compute ``transaction_count`` and ``total_amount`` per sender."""
    return group_by_sender(payments).agg(*volume_aggs())


def build_sender_history(payments: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute all sender metrics needed by the velocity and dormancy rules in a single aggregation.

    Returns the totals, ``first_step``, ``last_step`` and ``earliest``, a struct with the ``txn_id`` and
    ``amount`` of the first payment with a non-null amount, ordered by step (nulls last) and then ID.
    """
    sort_key = F.struct(
        F.col("step").isNull().alias("undated"), "step", "txn_id", "amount"
    )
    return group_by_sender(payments, *extra_keys).agg(
        *volume_aggs(),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.min(F.when(F.col("amount").isNotNull(), sort_key)).alias("earliest"),
    )


def merge_histories(histories: DataFrame) -> DataFrame:
    """Merge ``build_sender_history`` rows from disjoint sets of payments into one row per sender."""
    return histories.groupBy("nameorig").agg(
        F.sum("transaction_count").alias("transaction_count"),
        total("total_amount").alias("total_amount"),
        F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step"),
        F.min("earliest").alias("earliest"),
    )


def aggregate_hourly_activity(payments: DataFrame) -> DataFrame:
    """Aggregate payments by sender and hour, including null keys, as input for all sender and hourly profiles."""
    by_hour = _select_activity_columns(payments).groupBy("nameorig", "step")
    return by_hour.agg(
        *(
            F.sum(name).alias(name)
            for name in (
                "payments",
                "frauds",
                "amounts",
                "amount",
                "balances",
                "balance",
            )
        ),
        F.min("first_id").alias("first_id"),
        F.min_by("first_amount", "first_id").alias("first_amount"),
    )


def build_sender_profile(activity: DataFrame) -> DataFrame:
    """Compute the velocity and activity profile columns per sender from ``aggregate_hourly_activity`` output."""
    by_sender = activity.dropna(subset=["nameorig"]).groupBy("nameorig")
    profile = by_sender.agg(
        F.sum("amounts").alias("tx_count"),
        total("amount").alias("total_amount"),
        F.count("step").alias("steps_active"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.min_by("first_amount", "first_id").alias("first_amount"),
        # Divide as double, because ``avg`` of a decimal would keep only six decimal places.
        F.try_divide(F.sum("balance").cast("double"), F.sum("balances")).alias(
            "avg_balance"
        ),
    )
    return profile.withColumns(
        {
            "total_tx": F.col("tx_count"),
            "avg_tx_per_step": F.try_divide("tx_count", "steps_active"),
            "step_span": F.col("last_step") - F.col("first_step"),
        }
    )


def build_velocity_profile(payments: DataFrame) -> DataFrame:
    """Compute each sender's count and sum of non-null amounts, active hours and payments per active hour."""
    profile = build_sender_profile(aggregate_hourly_activity(payments))
    return profile.select(
        "nameorig", "total_tx", "total_amount", "steps_active", "avg_tx_per_step"
    )


def build_activity_profile(payments: DataFrame) -> DataFrame:
    """Compute each sender's first and last hour, first amount in arrival order and average prior balance."""
    # None of these columns counts active hours, so the hourly pre-aggregation can be skipped.
    profile = build_sender_profile(_select_activity_columns(payments))
    return profile.select(
        "nameorig",
        "first_step",
        "last_step",
        "tx_count",
        "first_amount",
        "avg_balance",
        "step_span",
    )


def count_by_sender_hour(payments: DataFrame) -> DataFrame:
    """Count monitored payments per hour and sender as ``tx_count``."""
    counts = group_by_sender(payments, "step").agg(F.count("*").alias("tx_count"))
    return counts.select("step", "nameorig", "tx_count")


def find_fraud_senders(payments: DataFrame) -> DataFrame:
    """Return the distinct senders of labelled fraud, with a ``sent_fraud`` flag for use in an outer join."""
    return group_by_sender(payments.filter(is_fraud())).agg(
        F.lit(True).alias("sent_fraud")
    )


def with_segment(senders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the customer ``segment`` to a DataFrame with one row per sender, defaulting to 'unknown'."""
    segments = accounts.select(F.col("account_id").alias("nameorig"), "segment")
    return senders.join(segments, "nameorig", "left").fillna(
        {"segment": UNKNOWN_SEGMENT}
    )


def _select_activity_columns(payments: DataFrame) -> DataFrame:
    """Project each monitored payment onto the columns of ``aggregate_hourly_activity``."""
    has_amount = F.col("amount").isNotNull()
    return filter_monitored(payments).select(
        "nameorig",
        "step",
        F.lit(1).alias("payments"),
        is_fraud().cast("int").alias("frauds"),
        has_amount.cast("int").alias("amounts"),
        "amount",
        F.col("oldbalanceorg").isNotNull().cast("int").alias("balances"),
        F.col("oldbalanceorg").alias("balance"),
        F.when(has_amount, F.col("txn_id")).alias("first_id"),
        F.col("amount").alias("first_amount"),
    )
