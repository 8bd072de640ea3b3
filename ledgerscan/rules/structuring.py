"""Structuring detection: a large amount split into payments that are each below the reporting limit."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.functions.hours import HOURS_PER_DAY, step_to_period
from ledgerscan.functions.money import Number, exact
from ledgerscan.operators.filters import (
    NARROW_BAND,
    REPORTING_LIMIT,
    WIDE_BAND,
    AmountBand,
    filter_below_limit,
    filter_by_amount_band,
    filter_monitored,
)
from ledgerscan.operators.senders import group_by_sender, volume_aggs
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.rules.alerts import STRUCTURING, as_alerts
from ledgerscan.schemas import MONEY_TOTAL
from ledgerscan.sources.scratch import materialize

SENDER_WINDOW_KEYS = ["nameorig", "window_id"]

# Step lists are sorted in runs of at most 2^20 consecutive ids to distribute a skewed window across tasks.
_RUN_BITS = 20


def _check_window(window_hours: int) -> None:
    if window_hours < 1:
        raise ValueError(f"window_hours must be at least 1, got {window_hours}")


@dataclass(frozen=True)
class StructuringRule:
    """Flags a sender whose small payments to several receivers add up to a large total in one window.

    Only payments below ``individual_max`` are considered; larger ones are ignored and don't exempt the sender.
    Windows are tumbling and aligned to step 0, so by default steps 71 and 72 fall in different windows.
    ``rolling_hits`` detects patterns that cross these boundaries.
    """

    window_hours: int = 72
    individual_max: Number = REPORTING_LIMIT
    combined_min: Number = REPORTING_LIMIT
    min_count: int = 2
    min_receivers: int = 2

    def __post_init__(self) -> None:
        _check_window(self.window_hours)

    def candidates(self, payments: DataFrame) -> DataFrame:
        """Return the eligible payments with their ``window_id``."""
        return _with_window_id(
            filter_below_limit(payments, self.individual_max), self.window_hours
        )

    def window_totals(self, payments: DataFrame) -> DataFrame:
        """Compute the count, total amount and distinct receiver count of eligible payments per sender and window."""
        receiver_count = F.count_distinct("namedest").alias("unique_destinations")
        return (
            self.candidates(payments)
            .groupBy(SENDER_WINDOW_KEYS)
            .agg(*volume_aggs(), receiver_count)
        )

    def is_hit(self) -> Column:
        """Return the rule's predicate for rows from ``window_totals``."""
        return self.is_spread_out() & (
            F.col("total_amount") >= exact(self.combined_min)
        )

    def is_spread_out(self) -> Column:
        """Return the payment and receiver count predicate, which stays true once met as more payments arrive."""
        meets_min_count = F.col("transaction_count") >= self.min_count
        return meets_min_count & (F.col("unique_destinations") >= self.min_receivers)

    def hits(self, payments: DataFrame) -> DataFrame:
        """Return the rows of ``window_totals`` that the rule flags."""
        return self.window_totals(payments).filter(self.is_hit())

    def explain(self, hits: DataFrame) -> DataFrame:
        """Convert each row of ``hits`` to an alert."""
        days, remaining_hours = divmod(self.window_hours, HOURS_PER_DAY)
        return as_alerts(
            hits,
            STRUCTURING,
            account="nameorig",
            amount="total_amount",
            count=F.col("transaction_count"),
            receivers=F.col("unique_destinations"),
            length=f"{self.window_hours} hour" if remaining_hours else f"{days} day",
        )

    def alerts(self, payments: DataFrame) -> DataFrame:
        """Return one alert per flagged sender and window."""
        return self.explain(self.hits(payments))

    def evidence(self, payments: DataFrame, hits: DataFrame | None = None) -> DataFrame:
        """Return hits with ``steps``, their payment hours in arrival order, reusing materialized ``hits`` if given."""
        hits = (
            materialize(self.hits(payments), "structuring-hits")
            if hits is None
            else hits
        )
        return _with_steps(hits, self.candidates(payments))

    def funnel_hits(self, payments: DataFrame) -> DataFrame:
        """Apply the rule per receiver to find accounts that accumulate small payments from several senders.

        This detects smurfing where each sender pays only once and so evades the per-sender checks.
        """
        swapped = payments.withColumns(
            {"nameorig": F.col("namedest"), "namedest": F.col("nameorig")}
        )
        return self.hits(swapped).withColumnsRenamed(
            {"nameorig": "namedest", "unique_destinations": "unique_sources"}
        )

    def rolling_hits(self, payments: DataFrame) -> DataFrame:
        """Apply the rule to the trailing window ending at each hour in which a sender pays.

        Payments enter the window at their step and exit ``window_hours`` later, so all three metrics are
        running sums of entry and exit deltas. A receiver enters or exits only when the previous or next payment
        to it, respectively, is missing or at least ``window_hours`` away. This avoids collecting receiver sets,
        and a sender contributes at most one row per hour to the running sums.
        """
        window_hours = self.window_hours
        hourly_totals = (
            self.candidates(payments)
            .groupBy("nameorig", "namedest", "step")
            .agg(*volume_aggs())
        )
        step = F.col("step")
        pair_window = Window.partitionBy("nameorig", "namedest").orderBy("step")

        def flag_receiver_change(gap: Column) -> Column:
            return (
                F.col("namedest").isNotNull()
                & F.coalesce(gap >= window_hours, F.lit(True))
            ).cast("long")

        def build_delta(end_step: Column, sign: int, receiver_flag_col: str) -> Column:
            return F.struct(
                end_step.alias("end_step"),
                F.lit(sign > 0).alias("pays"),
                (sign * F.col("transaction_count")).alias("transaction_count"),
                (sign * F.col("total_amount")).alias("total_amount"),
                (sign * F.col(receiver_flag_col)).alias("unique_destinations"),
            )

        entry_delta = build_delta(step, 1, "receiver_enters")
        exit_delta = build_delta(
            F.try_add(step, F.lit(window_hours)), -1, "receiver_leaves"
        )
        metric_cols = ("transaction_count", "total_amount", "unique_destinations")
        deltas = (
            hourly_totals.withColumn(
                "receiver_enters",
                flag_receiver_change(step - F.lag(step).over(pair_window)),
            )
            .withColumn(
                "receiver_leaves",
                flag_receiver_change(F.lead(step).over(pair_window) - step),
            )
            .select("nameorig", F.inline(F.array(entry_delta, exit_delta)))
            .groupBy("nameorig", "end_step")
            .agg(
                F.max("pays").alias("pays"),
                *(F.sum(name).alias(name) for name in metric_cols),
            )
        )
        cumulative_window = Window.partitionBy("nameorig").orderBy(
            F.asc_nulls_last("end_step")
        )
        rolling_totals = deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in metric_cols}
        )
        hits = rolling_totals.filter(F.col("pays") & self.is_hit()).drop("pays")
        return hits.withColumn("total_amount", F.col("total_amount").cast(MONEY_TOTAL))


@dataclass(frozen=True)
class BandStructuringRule:
    """Flags a sender with repeated payments just below the limit in one window, regardless of receiver."""

    band: AmountBand = NARROW_BAND
    window_hours: int = 1
    min_count: int = 2

    def __post_init__(self) -> None:
        _check_window(self.window_hours)

    def candidates(self, payments: DataFrame) -> DataFrame:
        """Return the eligible payments with their ``window_id``."""
        return _with_window_id(
            filter_by_amount_band(payments, self.band), self.window_hours
        )

    def hits(self, payments: DataFrame) -> DataFrame:
        """Return the payment count and total amount for each flagged sender and tumbling window."""
        totals = (
            self.candidates(payments).groupBy(SENDER_WINDOW_KEYS).agg(*volume_aggs())
        )
        return totals.filter(F.col("transaction_count") >= self.min_count)

    def evidence(self, payments: DataFrame) -> DataFrame:
        """Return hits with ``steps``, their payment hours in arrival order."""
        return _with_steps(
            materialize(self.hits(payments), "band-hits"), self.candidates(payments)
        )

    def rolling_hits(self, payments: DataFrame) -> DataFrame:
        """Apply the rule to the trailing window ending at each hour in which a sender makes an in-band payment."""
        hourly_totals = group_by_sender(
            filter_by_amount_band(payments, self.band), "step"
        ).agg(*volume_aggs())
        trailing_window = (
            Window.partitionBy("nameorig")
            .orderBy("step")
            .rangeBetween(1 - self.window_hours, 0)
        )
        rolling_totals = hourly_totals.select(
            "nameorig",
            F.col("step").alias("end_step"),
            F.min("step").over(trailing_window).alias("first_step"),
            F.sum("transaction_count").over(trailing_window).alias("transaction_count"),
            F.sum("total_amount")
            .over(trailing_window)
            .cast(MONEY_TOTAL)
            .alias("total_amount"),
        )
        return rolling_totals.filter(F.col("transaction_count") >= self.min_count)


# Band rule presets: a narrow band over one hour and a wider band over three days.
BAND_SETTINGS = {
    "narrow": BandStructuringRule(NARROW_BAND, window_hours=1),
    "wide": BandStructuringRule(WIDE_BAND, window_hours=72),
}
BAND_RULE_VARIANTS = {
    f"BAND_{name.upper()}": rule for name, rule in BAND_SETTINGS.items()
}


def build_band_evidence(
    payments: DataFrame, settings: Mapping[str, BandStructuringRule] = BAND_SETTINGS
) -> DataFrame:
    """Build evidence for several band rules, labelled by ``setting``, from a single scan of the ledger."""
    in_any_band = filter_monitored(payments).filter(
        reduce(or_, (rule.band.holds() for rule in settings.values()))
    )
    in_any_band = materialize(
        in_any_band.select("txn_id", "step", "type", "amount", "nameorig"), "in-band"
    )
    evidence = (
        rule.evidence(in_any_band).select(F.lit(name).alias("setting"), "*")
        for name, rule in settings.items()
    )
    return reduce(DataFrame.unionByName, evidence)


def build_hourly_evidence(
    payments: DataFrame, variants: Mapping[str, StructuringRule | BandStructuringRule]
) -> DataFrame:
    """Compute ``hour_count`` and ``hour_amount`` per ``trial``, flagged sender and window, and active hour.

    Unlike an array of steps, these rows stay small regardless of the number of payments in a window.
    """

    def aggregate_by_hour(
        name: str, rule: StructuringRule | BandStructuringRule
    ) -> DataFrame:
        totals = (
            rule.candidates(payments)
            .groupBy(*SENDER_WINDOW_KEYS, "step")
            .agg(*volume_aggs())
        )
        return totals.join(rule.hits(payments), SENDER_WINDOW_KEYS, "left_semi").select(
            F.lit(name).alias("trial"), "*"
        )

    evidence = reduce(
        DataFrame.unionByName,
        (aggregate_by_hour(name, rule) for name, rule in variants.items()),
    )
    return evidence.withColumnsRenamed(
        {"transaction_count": "hour_count", "total_amount": "hour_amount"}
    )


def _with_window_id(payments: DataFrame, window_hours: int) -> DataFrame:
    valid_payments = payments.dropna(subset=["nameorig", "step"])
    return valid_payments.withColumn(
        "window_id", step_to_period(F.col("step"), window_hours)
    )


def _with_steps(hits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add an array of payment steps to each hit, ordered by ``txn_id``.

    An array has one element per payment in its window, so arrays are built for hits only. Bounded runs are
    sorted in parallel, and the final task for each window only concatenates them.
    """
    payments = skew_aware_lookup(
        candidates.select(*SENDER_WINDOW_KEYS, "txn_id", "step"),
        hits,
        SENDER_WINDOW_KEYS,
        "left_semi",
    )
    sorted_runs = payments.groupBy(
        *SENDER_WINDOW_KEYS, F.shiftright("txn_id", _RUN_BITS).alias("run")
    ).agg(
        F.sort_array(F.collect_list(F.struct("txn_id", "step")))["step"].alias("steps")
    )
    steps = sorted_runs.groupBy(SENDER_WINDOW_KEYS).agg(
        F.flatten(
            F.sort_array(F.collect_list(F.struct("run", "steps")))["steps"]
        ).alias("steps")
    )
    return hits.join(steps, SENDER_WINDOW_KEYS).withColumn("rule", F.lit(STRUCTURING))
