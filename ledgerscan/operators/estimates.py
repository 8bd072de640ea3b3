"""Approximate statistics for very large ledgers, using fixed-size sketches to avoid shuffling every account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.functions.hours import step_to_day
from ledgerscan.functions.money import Number, exact
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.operators.senders import compute_sender_totals
from ledgerscan.schemas import MONEY_GRAND_TOTAL
from ledgerscan.session import get_shuffle_partitions

# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

# HyperLogLog sketches of 2^14 registers have a standard error of 0.8%.
_HLL_BITS = 14

# Number of hash counters per side (sender or receiver), as a multiple of the maximum possible number of hubs.
_COUNTERS_PER_HUB = 16


def estimate_velocity_thresholds(
    payments: DataFrame, percents: Sequence[int] = (90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of sender totals in one pass, returning ``pct``, ``sender_count`` and ``threshold``."""
    estimates = _estimate_percentiles(
        compute_sender_totals(payments), "total_amount", percents
    )
    return estimates.toDF("pct", "sender_count", "threshold")


def estimate_amount_quantiles(
    payments: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per payment type, for distributions too wide for equal-width bins."""
    non_null_payments = payments.dropna(subset=["type", "amount"])
    estimates = _estimate_percentiles(
        non_null_payments, "amount", percents, by=["type"]
    )
    return estimates.toDF("type", "pct", "amount_count", "amount_estimate")


def estimate_active_accounts(payments: DataFrame) -> DataFrame:
    """Count monitored payments per day and estimate distinct senders, receivers and rolling three-day senders.

    The rolling estimate merges the daily sketches, one row per day, so the ledger is scanned once.
    """

    def build_hll_sketch(account_col: str) -> Column:
        # Hash ids first because the sketch would skip empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(account_col).isNotNull(), F.xxhash64(account_col)), _HLL_BITS
        )

    dated_payments = _limit_partitions(
        filter_monitored(payments).dropna(subset=["step"])
    )
    daily_sketches = dated_payments.groupBy(
        step_to_day(F.col("step")).alias("day_no")
    ).agg(
        F.count("*").alias("tx_count"),
        build_hll_sketch("nameorig").alias("senders"),
        build_hll_sketch("namedest").alias("receivers"),
    )
    three_day_window = Window.orderBy("day_no").rangeBetween(-2, 0)
    return daily_sketches.select(
        "day_no",
        "tx_count",
        F.hll_sketch_estimate("senders").alias("senders"),
        F.hll_sketch_estimate("receivers").alias("receivers"),
        F.hll_sketch_estimate(
            F.hll_union_agg(daily_sketches.senders).over(three_day_window)
        ).alias("senders_3d"),
    )


def find_hub_accounts(payments: DataFrame, min_share: Number = 0.001) -> DataFrame:
    """Find heavy hitters: senders and receivers with at least ``min_share`` of their side's monitored payments.

    The first pass counts payments in a fixed number of hash counters. A hub's counter must reach the
    share, and at most ``1 / min_share`` counters per side can, so those are broadcast and the second pass
    counts only the accounts that hash to them. There are no false negatives and ``estimated_count`` is exact.
    """
    if not 1e-6 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.000001 and 1, got {min_share}")
    num_counters = int(_COUNTERS_PER_HUB / min_share)
    endpoints = (
        filter_monitored(payments)
        .select(F.col("nameorig").alias("sender"), F.col("namedest").alias("receiver"))
        .unpivot([], ["sender", "receiver"], "side", "account_id")
        .dropna()
        .withColumn("counter", F.pmod(F.xxhash64("account_id"), num_counters))
    )

    def meets_min_share(count_col: str) -> Column:
        return F.col(count_col) >= F.col("side_total") * exact(min_share)

    candidate_counters = (
        endpoints.groupBy("side", "counter")
        .count()
        .withColumn("side_total", F.sum("count").over(Window.partitionBy("side")))
        .filter(meets_min_share("count"))
    )
    return (
        endpoints.join(F.broadcast(candidate_counters), ["side", "counter"])
        .groupBy("side", "account_id", "side_total")
        .agg(F.count("*").alias("estimated_count"))
        .filter(meets_min_share("estimated_count"))
    )


def _estimate_percentiles(
    df: DataFrame, column: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    probabilities = [pct / 100 for pct in percents]
    stats = _limit_partitions(df).groupBy(*by)
    stats = stats.agg(
        F.count(column).alias("population"),
        F.min(column).alias("least"),
        F.max(column).alias("greatest"),
        F.percentile_approx(
            F.col(column).cast("double"), probabilities, _QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    # Clamp to the observed range: the sketch stores doubles, so a very large amount can round to just outside it.
    estimate = F.get("estimates", F.col("position")).cast(MONEY_GRAND_TOTAL)
    estimate = F.greatest("least", F.least("greatest", estimate)).cast(
        df.schema[column].dataType
    )
    exploded = stats.select(
        "*", F.posexplode(F.lit(list(percents))).alias("position", "pct")
    )
    return exploded.select(*by, "pct", "population", estimate)


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size, since a single task merges a group's per-partition sketches."""
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    )
