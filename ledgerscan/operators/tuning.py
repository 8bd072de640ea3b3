"""Threshold sweeps that report each rule's alerts and detected fraud across a parameter grid.

A sweep computes the rule's metrics once and evaluates every parameter combination against them, instead of
rerunning the rule for each. Combinations without alerts are reported with zeros.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.hours import step_to_period
from ledgerscan.functions.money import Number, exact, total
from ledgerscan.graph.chains import FIRST_HOP, Chains
from ledgerscan.operators.filters import REPORTING_LIMIT, filter_below_limit, is_fraud
from ledgerscan.operators.senders import (
    group_by_sender,
    find_fraud_senders,
    build_sender_history,
    volume_aggs,
)
from ledgerscan.plans.grid import explode_param_grid, fill_param_grid
from ledgerscan.plans.percentiles import exact_percentiles
from ledgerscan.rules.dormancy import compute_dormancy_metrics
from ledgerscan.schemas import MONEY_GRAND_TOTAL
from ledgerscan.sources.scratch import materialize


def sweep_structuring_thresholds(
    payments: DataFrame,
    window_hours: Sequence[int] = (24, 72, 168),
    individual_max: Sequence[int] = (5_000, 10_000),
    min_count: Sequence[int] = (2, 3, 5),
    combined_min: Number = REPORTING_LIMIT,
) -> DataFrame:
    """Summarize structuring alerts for every combination of window, amount limit and minimum count."""
    grid = {
        "window_hours": window_hours,
        "individual_max": individual_max,
        "min_count": min_count,
    }
    windows = (
        filter_below_limit(payments, max(individual_max))
        .dropna(subset=["nameorig", "step"])
        .select(
            "*",
            explode_param_grid(
                window_hours=window_hours, individual_max=individual_max
            ),
        )
        .filter(F.col("amount") < F.col("individual_max"))
        .groupBy(
            "nameorig",
            "window_hours",
            "individual_max",
            step_to_period(F.col("step"), F.col("window_hours")),
        )
        .agg(
            *volume_aggs(),
            (F.min("namedest") != F.max("namedest")).alias("several_receivers"),
        )
        .filter(
            F.col("several_receivers") & (F.col("total_amount") >= exact(combined_min))
        )
    )
    senders = (
        windows.select("*", explode_param_grid(min_count=min_count))
        .filter(F.col("transaction_count") >= F.col("min_count"))
        .groupBy("nameorig", *grid)
        .agg(F.count("*").alias("alerts"), F.sum("total_amount").alias("amount"))
    )
    totals = _with_fraud_flag(senders, payments).groupBy(*grid)
    totals = totals.agg(
        F.sum("alerts").alias("alert_count"),
        total("amount", MONEY_GRAND_TOTAL).alias("flagged_amount"),
        F.count("*").alias("account_count"),
        _fraud_account_count(),
    )
    return fill_param_grid(totals, **grid)


def sweep_velocity_thresholds(
    payments: DataFrame,
    pct: Sequence[int] = (75, 90, 95, 99),
    min_count: Sequence[int] = (1, 2, 5),
) -> DataFrame:
    """Compute the velocity threshold and alert count for every combination of percentile and minimum count."""
    senders = group_by_sender(payments).agg(
        *volume_aggs(), F.max(is_fraud()).alias("sent_fraud")
    )
    senders = materialize(senders, "sender-totals")
    percentiles = exact_percentiles(senders, "total_amount", pct).collect()

    def lookup_percentile(field: str) -> Column:
        cases = (F.when(F.col("pct") == row.pct, row[field]) for row in percentiles)
        return F.coalesce(*cases, F.lit(None))

    totals = (
        senders.select("*", explode_param_grid(pct=pct, min_count=min_count))
        .filter(F.col("total_amount") >= lookup_percentile("cutoff"))
        .filter(F.col("transaction_count") >= F.col("min_count"))
        .groupBy("pct", "min_count")
        .agg(F.count("*").alias("alert_count"), _fraud_account_count())
    )
    threshold = lookup_percentile("percentile").cast("double").alias("threshold")
    filled_totals = fill_param_grid(totals, pct=pct, min_count=min_count)
    return filled_totals.select(
        "pct", "min_count", threshold, "alert_count", "fraud_accounts"
    )


def sweep_dormancy_thresholds(
    payments: DataFrame,
    min_gap: Sequence[int] = (30, 100, 168, 336),
    min_amount: Sequence[int] = (10_000, 50_000, 250_000),
) -> DataFrame:
    """Summarize dormancy alerts for every combination of minimum gap and minimum amount."""
    gap = F.col("step_gap")
    amount = F.col("first_transaction_amount")
    meets_lowest_thresholds = (gap >= min(min_gap)) & (amount >= min(min_amount))
    totals = (
        _with_fraud_flag(
            compute_dormancy_metrics(build_sender_history(payments)).filter(
                meets_lowest_thresholds
            ),
            payments,
        )
        .select("*", explode_param_grid(min_gap=min_gap, min_amount=min_amount))
        .filter((gap >= F.col("min_gap")) & (amount >= F.col("min_amount")))
        .groupBy("min_gap", "min_amount")
        .agg(
            F.count("*").alias("alert_count"),
            total(amount, MONEY_GRAND_TOTAL).alias("flagged_amount"),
            _fraud_account_count(),
        )
    )
    return fill_param_grid(totals, min_gap=min_gap, min_amount=min_amount)


def chain_gap_sweep(
    payments: DataFrame, max_step_gap: Sequence[int] = (1, 6, 12, 24, 48, 72)
) -> DataFrame:
    """Summarize rapid-movement alerts for each maximum gap, in hours, between the two hops."""
    senders = (
        Chains(payments, max(max_step_gap))
        .counts(FIRST_HOP)
        .select("*", explode_param_grid(max_step_gap=max_step_gap))
        .filter(F.col("step_gap") <= F.col("max_step_gap"))
        .groupBy("nameorig", "max_step_gap")
        .agg(F.sum("chains").alias("alerts"))
    )
    totals = _with_fraud_flag(senders, payments).groupBy("max_step_gap")
    totals = totals.agg(
        F.sum("alerts").alias("alert_count"),
        F.count("nameorig").alias("account_count"),
        _fraud_account_count(),
    )
    return fill_param_grid(totals, max_step_gap=max_step_gap)


def _with_fraud_flag(senders: DataFrame, payments: DataFrame) -> DataFrame:
    return senders.join(find_fraud_senders(payments), "nameorig", "left")


def _fraud_account_count() -> Column:
    return F.count_if("sent_fraud").alias("fraud_accounts")
