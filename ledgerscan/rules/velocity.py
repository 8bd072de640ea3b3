"""Velocity rules: flag senders with unusually high outflow relative to other senders or their own history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.functions.hours import step_to_day
from ledgerscan.functions.money import Number, exact
from ledgerscan.functions.text import format_ordinal
from ledgerscan.operators.senders import (
    group_by_sender,
    compute_sender_totals,
    volume_aggs,
    with_segment,
)
from ledgerscan.plans.percentiles import exact_percentiles
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.rules.alerts import VELOCITY_SPIKE, as_alerts
from ledgerscan.sources.scratch import materialize


@dataclass(frozen=True)
class VelocityRule:
    """Flags repeat senders whose total outflow is at or above a percentile of all sender totals.

    Most accounts make a single payment and have no history, so senders are compared with the population.
    Senders with fewer than ``min_count`` payments count toward the threshold but are never flagged.
    """

    percentile: Number = 95
    min_count: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.percentile <= 100:
            raise ValueError(
                f"percentile must lie between 0 and 100, got {self.percentile}"
            )

    def threshold(self, payments: DataFrame) -> DataFrame:
        """Return one row with ``sender_count`` and the exact ``threshold`` (null if there are no senders)."""
        return self.measure(_materialize_sender_totals(payments)).agg(
            F.zeroifnull(F.max("population")).alias("sender_count"),
            F.max("percentile").alias("threshold"),
        )

    def measure(self, sender_totals: DataFrame) -> DataFrame:
        """Compute the rule's ``exact_percentiles`` row from materialized sender totals. Empty input yields no rows."""
        return exact_percentiles(sender_totals, "total_amount", [self.percentile])

    def hits(
        self, sender_totals: DataFrame, percentile_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the flagged rows of the materialized ``sender_totals``, with a ``threshold`` column.

        If a precomputed ``percentile_df`` is given, ``sender_totals`` only needs senders that may reach the threshold.
        """
        percentile_df = (
            self.measure(sender_totals) if percentile_df is None else percentile_df
        )
        stats = percentile_df.select(F.struct("cutoff", "percentile")).scalar()
        flagged = sender_totals.filter(self.reaches(stats["cutoff"]))
        return flagged.select(
            "nameorig",
            "total_amount",
            "transaction_count",
            stats["percentile"].alias("threshold"),
        )

    def explain(self, hits: DataFrame) -> DataFrame:
        """Convert each row of ``hits`` to an alert."""
        return as_alerts(
            hits,
            VELOCITY_SPIKE,
            account="nameorig",
            amount="total_amount",
            count=F.col("transaction_count"),
            ordinal=format_ordinal(self.percentile),
        )

    def alerts(self, payments: DataFrame) -> DataFrame:
        """Return one alert per flagged sender."""
        return self.explain(self.evidence(payments))

    def evidence(self, payments: DataFrame, hits: DataFrame | None = None) -> DataFrame:
        """Return each flagged sender's total, transaction count and threshold, reusing ``hits`` if provided."""
        hits = self.hits(_materialize_sender_totals(payments)) if hits is None else hits
        return hits.withColumn("rule", F.lit(VELOCITY_SPIKE))

    def peer_group_hits(self, payments: DataFrame, accounts: DataFrame) -> DataFrame:
        """Apply the rule with a threshold per customer segment, so senders are compared only with their peers."""
        sender_totals = materialize(
            with_segment(compute_sender_totals(payments), accounts), "peer-totals"
        )
        thresholds = exact_percentiles(
            sender_totals, "total_amount", [self.percentile], by=["segment"]
        )
        joined = skew_aware_lookup(
            sender_totals, materialize(thresholds, "peer-thresholds"), ["segment"]
        )
        return joined.filter(self.reaches(F.col("cutoff"))).select(
            "nameorig",
            "segment",
            "total_amount",
            "transaction_count",
            F.col("population").alias("peer_count"),
            F.col("percentile").alias("threshold"),
        )

    def reaches(self, cutoff: Column) -> Column:
        """Build the rule's predicate on sender totals. ``cutoff`` is the smallest total that meets the percentile."""
        return (F.col("total_amount") >= cutoff) & (
            F.col("transaction_count") >= self.min_count
        )


def find_sender_baseline_spikes(
    payments: DataFrame, factor: Number = 3, min_history_days: int = 3
) -> DataFrame:
    """Find days on which a sender's count or total is at least ``factor`` times its own daily average.

    The average covers all the sender's earlier active days, so later payments never change a row.
    """
    payments_with_day = payments.dropna(subset=["amount"]).withColumn(
        "day_no", step_to_day(F.col("step"))
    )
    history_window = (
        Window.partitionBy("nameorig")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = group_by_sender(payments_with_day, "day_no").agg(*volume_aggs())
    daily_totals = daily_totals.withColumns(
        {
            "history_days": F.count("*").over(history_window),
            "past_count": F.sum("transaction_count").over(history_window),
            "past_amount": F.sum("total_amount").over(history_window),
        }
    )

    def is_spike(current_col: str, past_col: str) -> Column:
        # Multiplying instead of dividing keeps the comparison exact.
        return (F.col(past_col) > 0) & (
            F.col(current_col) * F.col("history_days")
            >= exact(factor) * F.col(past_col)
        )

    spikes = daily_totals.filter(F.col("history_days") >= min_history_days).filter(
        is_spike("transaction_count", "past_count")
        | is_spike("total_amount", "past_amount")
    )
    return spikes.select(
        "nameorig",
        "day_no",
        F.col("transaction_count").alias("tx_count"),
        "total_amount",
        "history_days",
        (F.col("past_count") / F.col("history_days")).alias("baseline_count"),
        (F.col("past_amount").cast("double") / F.col("history_days")).alias(
            "baseline_amount"
        ),
    )


def _materialize_sender_totals(payments: DataFrame) -> DataFrame:
    return materialize(compute_sender_totals(payments), "sender-totals")
