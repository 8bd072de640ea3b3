"""Evaluate all four rules as of the end of multiple days, without screening the ledger once per day.

A sender's metrics change only on days with a payment, so each rule is evaluated on running totals that are valid
from one such day until the next. Window functions run over daily aggregates, never over individual payments.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.functions.hours import step_to_day
from ledgerscan.graph.chains import FIRST_HOP
from ledgerscan.operators.drift import compute_daily_cutoffs, holds_on
from ledgerscan.operators.senders import build_sender_history, volume_aggs
from ledgerscan.rules.alerts import (
    DORMANT_ACTIVITY,
    RAPID_MOVEMENT,
    STRUCTURING,
    VELOCITY_SPIKE,
)
from ledgerscan.rules.dormancy import compute_dormancy_metrics
from ledgerscan.rules.screening import Screening
from ledgerscan.rules.structuring import SENDER_WINDOW_KEYS, StructuringRule
from ledgerscan.rules.velocity import VelocityRule
from ledgerscan.schemas import MONEY_TOTAL
from ledgerscan.sources.scratch import materialize

# Sentinel for open-ended intervals, greater than the day of any step.
_MAX_DAY = 2**63 - 1


def compute_flagged_days(screening: Screening, days: Sequence[int]) -> DataFrame:
    """Compute ``first_day``, ``last_day`` and ``days_flagged`` over ``days`` per ``account_id`` and ``rule``.

    Every screened payment must have a non-null step. Flagged intervals are never exploded into one row per day.
    """
    days = sorted(set(days))
    rules = screening.rules
    payments = screening.payments.withColumn("from_day", step_to_day(F.col("step")))
    days_array = F.lit(list(days)).cast("array<long>")
    sender_history = materialize(_build_cumulative_history(payments), "running-history")

    def build_flags(df: DataFrame, rule: str, flagged_days: Column) -> DataFrame:
        intervals = df.select("nameorig", flagged_days.alias("days")).filter(
            F.array_size("days") > 0
        )
        return intervals.select(
            F.col("nameorig").alias("account_id"),
            F.lit(rule).alias("rule"),
            F.array_min("days").alias("first_day"),
            F.array_max("days").alias("last_day"),
            F.array_size("days").alias("days_flagged"),
        )

    def build_open_ended_flags(
        df: DataFrame, rule: str, trigger_step: Column
    ) -> DataFrame:
        first_hits = (
            df.dropna(subset=["nameorig"])
            .groupBy("nameorig")
            .agg(step_to_day(F.min(trigger_step)).alias("from_day"))
        )
        return build_flags(
            first_hits, rule, F.filter(days_array, lambda day: day >= F.col("from_day"))
        )

    # Several windows of one sender can trigger the rule on the same day, so trim overlaps to avoid double counting.
    structuring_intervals = _trim_overlaps(
        _find_structuring_intervals(payments, rules.structuring)
    )
    flags_by_rule = [
        _aggregate_intervals(
            build_flags(
                structuring_intervals, STRUCTURING, F.filter(days_array, holds_on)
            )
        ),
        _aggregate_intervals(
            build_flags(
                sender_history,
                VELOCITY_SPIKE,
                _days_over_threshold(sender_history, rules.velocity, days),
            )
        ),
        # These flags never expire, since later payments cannot shorten an activity span or remove a chain.
        build_open_ended_flags(
            compute_dormancy_metrics(sender_history).filter(rules.dormancy.is_hit()),
            DORMANT_ACTIVITY,
            F.col("last_step"),
        ),
        build_open_ended_flags(
            screening.chains.counts(FIRST_HOP),
            RAPID_MOVEMENT,
            F.col("step") + F.col("step_gap"),
        ),
    ]
    return reduce(DataFrame.unionByName, flags_by_rule)


def _aggregate_intervals(intervals: DataFrame) -> DataFrame:
    """Aggregate non-overlapping intervals of flagged days into one row per account and rule."""
    return intervals.groupBy("account_id", "rule").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("days_flagged").cast("int").alias("days_flagged"),
    )


def _build_cumulative_history(payments: DataFrame) -> DataFrame:
    """Return cumulative ``build_sender_history`` rows, each valid from ``from_day`` to ``until_day`` (exclusive)."""
    cumulative_window = Window.partitionBy("nameorig").orderBy("from_day")
    return build_sender_history(payments, "from_day").withColumns(
        {
            "until_day": F.lead("from_day").over(cumulative_window),
            "transaction_count": F.sum("transaction_count").over(cumulative_window),
            "total_amount": F.sum("total_amount")
            .over(cumulative_window)
            .cast(MONEY_TOTAL),
            "first_step": F.min("first_step").over(cumulative_window),
            "earliest": F.min("earliest").over(cumulative_window),
        }
    )


def _days_over_threshold(
    sender_history: DataFrame, rule: VelocityRule, days: Sequence[int]
) -> Column:
    """Return the days on which a history row is flagged. Thresholds are forward-filled on days without senders."""
    cutoffs = dict(compute_daily_cutoffs(sender_history, rule).collect())
    effective_cutoffs = [
        cutoffs.get(
            max(
                (cutoff_day for cutoff_day in cutoffs if cutoff_day <= day),
                default=None,
            )
        )
        for day in days
    ]
    thresholds = F.array([F.lit(cutoff) for cutoff in effective_cutoffs]).cast(
        f"array<{MONEY_TOTAL.simpleString()}>"
    )
    days_array = F.lit(list(days)).cast("array<long>")
    flagged_days = F.filter(
        days_array,
        lambda day, index: holds_on(day) & rule.reaches(F.get(thresholds, index)),
    )
    # Most totals are below the lowest threshold, so skip the per-day check for them.
    return F.when(rule.reaches(F.array_min(thresholds)), flagged_days)


def _find_structuring_intervals(
    payments: DataFrame, rule: StructuringRule
) -> DataFrame:
    """Return the day intervals in which a sender's window triggers the structuring rule."""
    is_new_destination = (
        F.row_number().over(
            Window.partitionBy(*SENDER_WINDOW_KEYS, "namedest").orderBy("from_day")
        )
        == 1
    )
    metrics = ("transaction_count", "total_amount", "unique_destinations")
    cumulative_window = Window.partitionBy(SENDER_WINDOW_KEYS).orderBy("from_day")
    return (
        rule.candidates(payments)
        .groupBy(*SENDER_WINDOW_KEYS, "namedest", "from_day")
        .agg(*volume_aggs())
        .withColumn(
            "unique_destinations",
            (is_new_destination & F.col("namedest").isNotNull()).cast("long"),
        )
        .groupBy(*SENDER_WINDOW_KEYS, "from_day")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in metrics})
        .withColumn("until_day", F.lead("from_day").over(cumulative_window))
        .filter(rule.is_hit())
    )


def _trim_overlaps(intervals: DataFrame) -> DataFrame:
    """Adjust the ends of each sender's intervals so that they cover the same days without overlapping."""
    cumulative_window = Window.partitionBy("nameorig").orderBy("from_day")
    covered_until = F.max(F.coalesce("until_day", F.lit(_MAX_DAY))).over(
        cumulative_window
    )
    until_day = F.least(covered_until, F.lead("from_day").over(cumulative_window))
    return intervals.select("nameorig", "from_day", until_day.alias("until_day"))
