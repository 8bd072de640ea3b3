"""FIFO matching of outgoing payments to the receipts that funded them, with no double counting.

Each receipt covers an interval of its account's cumulative received amount. Each outgoing payment consumes the
next interval, capped at the total received before its hour, and is matched to the receipts that it overlaps.

To avoid a window over all of an account's payments, they are grouped into runs by hour, direction and id
range. Intervals are computed and matched for runs first; payment intervals are then computed within each run
and matched within each pair of overlapping runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.operators.filters import filter_between_distinct_accounts
from ledgerscan.schemas import MONEY, MONEY_TOTAL
from ledgerscan.sources.scratch import materialize

# Ids are unique, so a run has at most 2^16 payments.
RUN_BITS = 16

_RUN = ["account_id", "is_receipt", "run"]


def source_of_funds(payments: DataFrame) -> DataFrame:
    """Return one row per outgoing payment and funding receipt, with the ``matched_amount`` and ``held_hours``.

    Uses monitored payments between distinct accounts with a non-null step and a positive amount, ordered by step
    and id. Any amount not covered by receipts from earlier hours counts as the account's own funds and has no row.
    """
    valid_payments = (
        filter_between_distinct_accounts(payments)
        .dropna(subset=["step"])
        .filter(F.col("amount") > 0)
    )
    entries = valid_payments.select(
        F.stack(F.lit(2), "nameorig", F.lit(False), "namedest", F.lit(True)).alias(
            "account_id", "is_receipt"
        ),
        F.struct("step", F.shiftright("txn_id", RUN_BITS).alias("ids")).alias("run"),
        F.struct("txn_id", "step", "nameorig").alias("payment"),
        "amount",
    )
    runs = _compute_run_intervals(entries).withColumn(
        "placed_run", F.struct("run", F.col("low").alias("run_low"))
    )
    run_overlaps = materialize(
        _find_interval_overlaps(runs, ["account_id"], "placed_run"), "funding-runs"
    )
    matched_runs = run_overlaps.select(
        "account_id",
        F.struct("low", "high").alias("meeting"),
        F.stack(F.lit(2), "spent", F.lit(False), "received", F.lit(True)).alias(
            "placed_run", "is_receipt"
        ),
    ).select("account_id", "is_receipt", "placed_run.*", "meeting")

    cumulative_amount = F.sum("amount").over(
        Window.partitionBy(_RUN).orderBy("payment.txn_id")
    )
    high = F.col("run_low") + F.col("within_run")
    payment_intervals = (
        entries.withColumn("within_run", cumulative_amount)
        .join(matched_runs, _RUN)
        .withColumns(
            {
                "low": F.greatest(high - F.col("amount"), "meeting.low"),
                "high": F.least(high, "meeting.high"),
            }
        )
    )
    return _find_interval_overlaps(
        payment_intervals, ["account_id", "meeting"], "payment"
    ).select(
        "spent.txn_id",
        F.col("received.txn_id").alias("source_txn_id"),
        "account_id",
        F.col("received.nameorig").alias("source_account"),
        (F.col("high") - F.col("low")).cast(MONEY).alias("matched_amount"),
        (F.col("spent.step") - F.col("received.step")).alias("held_hours"),
    )


def _compute_run_intervals(entries: DataFrame) -> DataFrame:
    """Compute each run's interval, from ``low`` to ``high``, of its account's cumulative received amount.

    The own funds an account has spent are the running maximum of cumulative payments minus cumulative receipts,
    floored at zero.
    """
    # Sort outgoing payments before receipts, so they can't be funded by receipts from the same hour.
    account_window = Window.partitionBy("account_id").orderBy(
        "run.step", "is_receipt", "run.ids"
    )
    amount = F.col("amount")
    is_receipt = F.col("is_receipt")

    def running_total(condition: Column) -> Column:
        return (
            F.sum(F.when(condition, amount).otherwise(0))
            .over(account_window)
            .cast(MONEY_TOTAL)
        )

    own_funds = F.greatest(
        F.max(F.col("paid") - F.col("received")).over(account_window), F.lit(0)
    )
    return (
        entries.groupBy(_RUN)
        .agg(F.sum(amount).alias("amount"))
        .withColumns(
            {"received": running_total(is_receipt), "paid": running_total(~is_receipt)}
        )
        .withColumn("used", F.col("paid") - own_funds)
        .select(
            *_RUN,
            F.when(is_receipt, F.col("received") - amount)
            .otherwise(F.lag("used", 1, 0).over(account_window))
            .alias("low"),
            F.when(is_receipt, F.col("received"))
            .otherwise(F.col("used"))
            .alias("high"),
        )
    )


def _find_interval_overlaps(
    intervals: DataFrame, within: Sequence[str], name: str
) -> DataFrame:
    """Find overlaps between ``spent`` and ``received`` intervals, each identified by the column ``name``.

    An overlap starts where one of its intervals starts, so a single pass ordered by ``low`` finds them all.
    """
    window = Window.partitionBy(*within).orderBy("low", "is_receipt")

    def latest_interval(condition: Column) -> Column:
        return F.last(F.when(condition, F.struct(name, "high")), ignorenulls=True).over(
            window
        )

    side_conditions = {"spent": ~F.col("is_receipt"), "received": F.col("is_receipt")}
    is_non_empty = F.col("low") < F.col("high")
    return (
        intervals.filter(is_non_empty)
        .select(
            *within,
            "low",
            *(
                latest_interval(condition).alias(side)
                for side, condition in side_conditions.items()
            ),
        )
        .dropna(subset=list(side_conditions))
        .withColumn("high", F.least("spent.high", "received.high"))
        .withColumns({side: F.col(side)[name] for side in side_conditions})
        .filter(is_non_empty)
    )
