"""Dormancy detection: accounts that are inactive for long periods and transfer large amounts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.functions.hours import HOURS_PER_DAY
from ledgerscan.functions.money import Number, exact
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.operators.senders import group_by_sender, build_sender_history
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.rules.alerts import DORMANT_ACTIVITY, as_alerts
from ledgerscan.schemas import MONEY_TOTAL

NEW_ACCOUNT_HOURS = 90 * HOURS_PER_DAY


@dataclass(frozen=True)
class DormancyRule:
    """Flags senders with a long span between first and last payment and a large earliest payment.

    A long span does not imply inactivity, so an account that pays every hour can be flagged.
    ``reactivations`` applies the same thresholds to actual periods of inactivity.
    """

    min_gap: int = 30
    min_amount: Number = 50_000

    def is_hit(self) -> Column:
        """Return the rule's predicate for rows from ``compute_dormancy_metrics``."""
        return self.spans_enough() & (
            F.col("first_transaction_amount") >= exact(self.min_amount)
        )

    def spans_enough(self) -> Column:
        """Return the minimum-span predicate, which stays true once met as more payments arrive."""
        return F.col("step_gap") >= self.min_gap

    def hits(self, sender_history: DataFrame) -> DataFrame:
        """Return the dormancy metrics of flagged senders, given the output of ``build_sender_history``."""
        return compute_dormancy_metrics(sender_history).filter(self.is_hit())

    def explain(self, hits: DataFrame) -> DataFrame:
        """Convert each row of ``hits`` to an alert."""
        return as_alerts(
            hits,
            DORMANT_ACTIVITY,
            account="nameorig",
            amount="first_transaction_amount",
            count=F.col("transaction_count"),
            hours=F.col("step_gap"),
        )

    def alerts(self, payments: DataFrame) -> DataFrame:
        """Return one alert per flagged sender."""
        return self.explain(self.evidence(payments))

    def evidence(self, payments: DataFrame, hits: DataFrame | None = None) -> DataFrame:
        """Return each flagged sender's first and last hour, gap and earliest amount, reusing ``hits`` if given."""
        hits = self.hits(build_sender_history(payments)) if hits is None else hits
        return hits.drop("first_txn_id").withColumn("rule", F.lit(DORMANT_ACTIVITY))

    def reactivations(self, payments: DataFrame) -> DataFrame:
        """Find large payments that end a sender's inactive period, with ``previous_step`` and ``silent_hours``.

        Gaps are computed between a sender's distinct active hours, so each window partition has at most one
        row per hour regardless of the sender's payment count.
        """
        is_large = F.col("amount") >= exact(self.min_amount)
        sender_window = Window.partitionBy("nameorig").orderBy("step")
        reactivation_hours = (
            group_by_sender(payments, "step")
            .agg(F.max(is_large).alias("has_large"))
            .withColumn("previous_step", F.lag("step").over(sender_window))
            .withColumn("silent_hours", F.col("step") - F.col("previous_step"))
            .filter(F.col("has_large") & (F.col("silent_hours") >= self.min_gap))
            .drop("has_large")
        )
        large_payments = (
            filter_monitored(payments)
            .filter(is_large)
            .select("txn_id", "nameorig", "step", "amount")
        )
        reactivation_payments = skew_aware_lookup(
            large_payments, reactivation_hours, ["nameorig", "step"]
        )
        return reactivation_payments.select(
            *large_payments.columns, "previous_step", "silent_hours"
        )

    def risk_rated_alerts(
        self,
        payments: DataFrame,
        accounts: DataFrame,
        new_account_hours: int = NEW_ACCOUNT_HOURS,
    ) -> DataFrame:
        """Enrich flagged senders with risk rating and age, marking high-risk or new accounts ``review_first``."""
        hits = self.evidence(payments).withColumnRenamed("nameorig", "account_id")
        account_lookup = accounts.select("account_id", "risk_rating", "opened_step")
        account_age = F.col("first_step") - F.col("opened_step")
        is_high_priority = (F.col("risk_rating") == "high") | (
            account_age < new_account_hours
        )
        return hits.join(account_lookup, "account_id", "left").select(
            "account_id",
            F.col("first_transaction_amount").cast(MONEY_TOTAL).alias("alert_amount"),
            "risk_rating",
            account_age.alias("account_age_hours"),
            is_high_priority.eqNullSafe(True).alias("review_first"),
        )


def compute_dormancy_metrics(sender_history: DataFrame) -> DataFrame:
    """Compute the dormancy rule's metrics from the output of ``build_sender_history``."""
    return sender_history.select(
        "nameorig",
        "first_step",
        "last_step",
        "transaction_count",
        (F.col("last_step") - F.col("first_step")).alias("step_gap"),
        F.col("earliest.amount").alias("first_transaction_amount"),
        F.col("earliest.txn_id").alias("first_txn_id"),
    )


def filter_low_activity(
    activity: DataFrame, span_threshold: int = 100, max_count: int = 2
) -> DataFrame:
    """Filter ``build_activity_profile`` output to rows with few payments over a long span, regardless of amount."""
    return activity.filter(
        (F.col("step_span") > span_threshold) & (F.col("tx_count") <= max_count)
    )
