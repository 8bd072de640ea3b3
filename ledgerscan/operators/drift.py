"""Replay the velocity rule as of the end of each day to measure how fast a published threshold goes stale."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.functions.hours import step_to_day
from ledgerscan.operators.senders import group_by_sender, volume_aggs
from ledgerscan.plans.percentiles import (
    bucket_id,
    locate_percentiles,
    resolve_percentiles,
)
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.rules.velocity import VelocityRule
from ledgerscan.schemas import MONEY_TOTAL
from ledgerscan.sources.scratch import materialize


def compute_threshold_drift(
    payments: DataFrame, rule: VelocityRule = VelocityRule()
) -> DataFrame:
    """Compute the cumulative sender count, exact ``threshold`` and ``alert_count`` for each day with payments.

    Sender rows are not replicated for every day. A running total is valid from one active day until the next,
    so daily percentile bucket sizes are derived from senders entering and leaving each bucket. Only totals
    in the buckets that contain a day's percentile are inspected individually.
    """
    running_totals = materialize(
        _compute_running_totals(payments, rule.min_count), "running-totals"
    )
    buckets = materialize(_compute_daily_bucket_sizes(running_totals), "daily-buckets")
    candidates = _filter_threshold_candidates(running_totals, buckets, rule)
    thresholds = materialize(
        resolve_percentiles(candidates, by=["day_no"]), "daily-thresholds"
    )

    cutoffs = thresholds.select(
        "day_no", "cutoff", bucket_id(F.col("cutoff")).alias("cutoff_bucket")
    )
    in_higher_buckets = buckets.join(cutoffs, "day_no").filter(
        F.col("bucket") > F.col("cutoff_bucket")
    )
    in_cutoff_bucket = candidates.join(cutoffs, "day_no").filter(
        (F.col("bucket") == F.col("cutoff_bucket"))
        & (F.col("value") >= F.col("cutoff"))
    )
    flagged = in_higher_buckets.select("day_no", "repeaters").union(
        in_cutoff_bucket.select("day_no", "repeaters")
    )
    alert_counts = flagged.groupBy("day_no").agg(F.sum("repeaters").alias("alerts"))
    return thresholds.join(alert_counts, "day_no").select(
        "day_no",
        F.col("population").alias("sender_count"),
        F.col("percentile").alias("threshold"),
        F.col("alerts").alias("alert_count"),
    )


def compute_daily_cutoffs(totals: DataFrame, rule: VelocityRule) -> DataFrame:
    """Compute ``cutoff``, the minimum flagged total, per ``day_no`` from stored running ``total_amount`` intervals."""
    value = F.col("total_amount")
    running_totals = totals.select(
        "from_day", "until_day", value.alias("value"), bucket_id(value).alias("bucket")
    )
    buckets = _compute_daily_bucket_sizes(
        running_totals.withColumn("repeaters", F.lit(0))
    )
    return resolve_percentiles(
        _filter_threshold_candidates(running_totals, buckets, rule), by=["day_no"]
    ).select("day_no", "cutoff")


def holds_on(day: Column) -> Column:
    """Return whether ``day`` is in the validity interval ``[from_day, until_day)``. A null end is unbounded."""
    return (F.col("from_day") <= day) & F.coalesce(
        day < F.col("until_day"), F.lit(True)
    )


def _filter_threshold_candidates(
    running_totals: DataFrame, buckets: DataFrame, rule: VelocityRule
) -> DataFrame:
    """Return the running totals valid on each day that fall in the buckets containing that day's percentile."""
    target_buckets = locate_percentiles(
        buckets.drop("repeaters"), [rule.percentile], by=["day_no"]
    )
    return skew_aware_lookup(
        running_totals, materialize(target_buckets, "decisive-buckets"), ["bucket"]
    ).filter(holds_on(F.col("day_no")))


def _compute_running_totals(payments: DataFrame, min_count: int) -> DataFrame:
    """Compute each sender's running total as ``value``, valid over ``[from_day, until_day)``."""
    daily = group_by_sender(
        payments.withColumn("from_day", step_to_day(F.col("step"))), "from_day"
    ).agg(*volume_aggs())
    sender_window = Window.partitionBy("nameorig").orderBy("from_day")
    running_totals = daily.select(
        "from_day",
        F.lead("from_day").over(sender_window).alias("until_day"),
        F.sum("total_amount").over(sender_window).cast(MONEY_TOTAL).alias("value"),
        (F.sum("transaction_count").over(sender_window) >= min_count)
        .cast("long")
        .alias("repeaters"),
    )
    return running_totals.withColumn("bucket", bucket_id(F.col("value")))


def _compute_daily_bucket_sizes(running_totals: DataFrame) -> DataFrame:
    """Count the senders and repeat senders in each bucket at the end of each day."""

    def build_delta(day: str, sign: int) -> Column:
        return F.struct(
            F.col(day).alias("from_day"),
            F.lit(sign).alias("senders"),
            (sign * F.col("repeaters")).alias("repeaters"),
        )

    deltas = (
        running_totals.select(
            "bucket",
            F.inline(F.array(build_delta("from_day", 1), build_delta("until_day", -1))),
        )
        .dropna(subset=["from_day"])
        .groupBy("bucket", "from_day")
        .agg(F.sum("senders").alias("senders"), F.sum("repeaters").alias("repeaters"))
    )
    bucket_window = Window.partitionBy("bucket").orderBy("from_day")
    bucket_sizes = deltas.select(
        "bucket",
        "from_day",
        F.lead("from_day").over(bucket_window).alias("until_day"),
        F.sum("senders").over(bucket_window).alias("bucket_size"),
        F.sum("repeaters").over(bucket_window).alias("repeaters"),
    )
    # The list of days is bounded by the date range, not by the number of payments.
    days = running_totals.agg(F.collect_set("from_day")).scalar()
    return (
        bucket_sizes.filter(F.col("bucket_size") > 0)
        .withColumn("days", days)
        .select(
            F.explode(F.filter("days", holds_on)).alias("day_no"),
            "bucket",
            "bucket_size",
            "repeaters",
        )
    )
