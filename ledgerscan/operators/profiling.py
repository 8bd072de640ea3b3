"""Data profiling for a ledger: column statistics, payment types, hourly volume and sender activity."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from ledgerscan.functions.hours import HOURS_PER_DAY
from ledgerscan.functions.money import percentage
from ledgerscan.operators.filters import (
    WATCH_BAND,
    is_fraud,
    is_monitored,
    filter_monitored,
)
from ledgerscan.operators.senders import aggregate_hourly_activity
from ledgerscan.plans.grid import fill_param_grid
from ledgerscan.plans.histogram import build_histogram
from ledgerscan.plans.percentiles import exact_percentiles
from ledgerscan.rules.dormancy import filter_low_activity

_QUARTILES = (25, 50, 75)


def column_profile(df: DataFrame, type_counts: DataFrame | None = None) -> DataFrame:
    """Return one row per column of any DataFrame, with its position, type, ``row_count`` and ``null_count``.

    Pass the ``count_by_type`` output as ``type_counts`` to avoid scanning the input. The same applies to
    ``count_fraud_by_type`` and ``compute_ledger_totals``.
    """

    def describe_column(position: int, field: StructField) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            _sum_or_zero("tx_count").alias("row_count"),
            _sum_or_zero(F.element_at("null_counts", position)).alias("null_count"),
        )

    type_counts = (
        df.agg(*_row_and_null_count_aggs(df)) if type_counts is None else type_counts
    )
    columns = [
        describe_column(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return type_counts.agg(F.array(columns).alias("columns")).select(
        F.inline("columns")
    )


def count_fraud_by_type(
    payments: DataFrame, type_counts: DataFrame | None = None
) -> DataFrame:
    """Count payments and labelled fraud per type, most frequent first, to show which types need monitoring."""
    type_counts = count_by_type(payments) if type_counts is None else type_counts
    return (
        type_counts.dropna(subset=["type"])
        .select("type", "tx_count", "fraud_count")
        .orderBy(F.desc("tx_count"), "type")
    )


def compute_ledger_totals(
    payments: DataFrame, type_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row with the total, monitored, fraud and watch-band counts and the monitored percentage."""
    monitored_rows = _sum_or_zero(F.when(is_monitored(), F.col("tx_count")))
    return (count_by_type(payments) if type_counts is None else type_counts).agg(
        _sum_or_zero("tx_count").alias("total_rows"),
        monitored_rows.alias("monitored_rows"),
        percentage(monitored_rows, _sum_or_zero("tx_count")).alias("monitored_pct"),
        _sum_or_zero("fraud_count").alias("fraud_cases"),
        _sum_or_zero(F.when(is_monitored(), F.col("in_watch_band"))).alias(
            "watch_band_rows"
        ),
    )


def count_by_type(payments: DataFrame) -> DataFrame:
    """Count payments, nulls per column, labelled fraud and watch-band amounts for each type, including null."""
    return payments.groupBy("type").agg(
        *_row_and_null_count_aggs(payments),
        _sum_or_zero("isfraud").alias("fraud_count"),
        F.count_if(WATCH_BAND.holds()).alias("in_watch_band"),
    )


def preview_payments(payments: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` monitored payments in arrival order."""
    return filter_monitored(payments).orderBy("txn_id").limit(limit)


def amount_histogram(payments: DataFrame, bins: int = 100) -> DataFrame:
    """Build an equal-width histogram of monitored payment amounts."""
    return build_histogram(filter_monitored(payments), "amount", bins, "tx_count")


def hourly_volume(payments: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Count monitored payments and labelled fraud per hour, omitting hours without monitored payments.

    Pass the ``aggregate_hourly_activity`` output as ``activity`` to avoid scanning ``payments``.
    """
    if activity is not None:
        by_hour = activity.dropna(subset=["step"]).groupBy("step")
        return by_hour.agg(
            F.sum("payments").alias("tx_count"),
            _sum_or_zero("frauds").alias("fraud_count"),
        )
    by_hour = filter_monitored(payments).dropna(subset=["step"]).groupBy("step")
    return by_hour.agg(
        F.count("*").alias("tx_count"), F.count_if(is_fraud()).alias("fraud_count")
    )


def compute_hour_of_day_volume(payments: DataFrame) -> DataFrame:
    """Aggregate ``hourly_volume`` by hour of day and add each hour's ``fraud_rate``."""
    by_hour = hourly_volume(payments).groupBy(
        F.pmod("step", HOURS_PER_DAY).cast("int").alias("hour_of_day")
    )
    counts = by_hour.agg(
        F.sum("tx_count").alias("tx_count"), F.sum("fraud_count").alias("fraud_count")
    )
    return counts.withColumn("fraud_rate", F.col("fraud_count") / F.col("tx_count"))


def sender_hour_distribution(
    payments: DataFrame, limit: int = 10, activity: DataFrame | None = None
) -> DataFrame:
    """Count sender-hours for each of the ``limit`` lowest payment counts, and add the overall peak count."""
    sender_hours = (
        aggregate_hourly_activity(payments) if activity is None else activity
    ).dropna(subset=["nameorig", "step"])
    frequencies = sender_hours.groupBy(F.col("payments").alias("tx_count")).agg(
        F.count("*").alias("sender_hours")
    )
    # Reference both columns so the two uses of ``frequencies`` have identical plans and Spark computes it once.
    peak_count = frequencies.agg(
        F.max(F.struct("tx_count", "sender_hours"))["tx_count"]
    ).scalar()
    return (
        frequencies.orderBy("tx_count")
        .limit(limit)
        .withColumn("peak_tx_count", peak_count)
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for ``columns`` of a materialized ``df``.

    ``DataFrame.summary`` isn't used because its quartiles are approximate and not interpolated.
    """
    numeric_df = df.select([F.col(name).cast("double") for name in columns])
    unpivoted = numeric_df.unpivot([], list(columns), "measure", "value")
    stats = unpivoted.groupBy("measure").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartile_columns = {
        f"p{pct}": F.when(F.col("pct") == pct, F.col("percentile"))
        for pct in _QUARTILES
    }
    quartiles = (
        exact_percentiles(unpivoted, "value", _QUARTILES, by=["measure"])
        .groupBy("measure")
        .agg(*(F.max(value).alias(name) for name, value in quartile_columns.items()))
    )
    summary = stats.join(quartiles, "measure", "left").select(
        "measure",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *quartile_columns,
        "max_value",
    )
    return fill_param_grid(summary, ["value_count"], measure=columns)


def velocity_summary(velocity: DataFrame) -> DataFrame:
    """Run ``describe`` on the activity metrics of a materialized ``build_velocity_profile`` output."""
    return describe(velocity, ["total_tx", "steps_active", "avg_tx_per_step"])


def velocity_histograms(velocity: DataFrame, bins: int = 50) -> DataFrame:
    """Build histograms of payments per sender and per active hour.

    ``velocity`` is the materialized output of ``build_velocity_profile``.
    """
    return _build_sender_histograms(
        {"total_tx": velocity, "avg_tx_per_step": velocity}, bins
    )


def dormancy_histograms(activity: DataFrame, bins: int = 50) -> DataFrame:
    """Build histograms of ``step_span`` for all senders and ``first_amount`` for low-activity senders.

    ``activity`` is the materialized output of ``build_activity_profile``.
    """
    return _build_sender_histograms(
        {"step_span": activity, "first_amount": filter_low_activity(activity)}, bins
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.zeroifnull(F.sum(column))


def _row_and_null_count_aggs(df: DataFrame) -> list[Column]:
    def is_missing(field: StructField) -> Column:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        return column.isNull() | column.isNaN() if is_float else column.isNull()

    null_counts = F.array([F.count_if(is_missing(field)) for field in df.schema])
    return [F.count("*").alias("tx_count"), null_counts.alias("null_counts")]


def _build_sender_histograms(
    senders_by_metric: Mapping[str, DataFrame], bins: int
) -> DataFrame:
    histograms = (
        build_histogram(senders, metric, bins, "sender_count").select(
            F.lit(metric).alias("measure"), "*"
        )
        for metric, senders in senders_by_metric.items()
    )
    return reduce(DataFrame.unionByName, histograms)
