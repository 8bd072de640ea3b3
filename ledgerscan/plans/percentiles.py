"""Exact percentiles without a global sort or collecting all values in one task.

Spark's ``percentile`` holds every distinct value of a group in one buffer. Here, a first pass counts values
in a fixed number of narrow logarithmic buckets. The counts identify the buckets that contain the target
ranks, and a second pass sorts only the distinct values in those buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.functions.money import Number, exact
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.sources.scratch import materialize

# Buckets per factor of e. Each has a relative width of 0.2%, or 200,000 distinct cent values near one million.
_BUCKET_DENSITY = 512


def exact_percentiles(
    df: DataFrame, column: str, percents: Sequence[Number], by: Sequence[str] = ()
) -> DataFrame:
    """Compute percentiles of the non-null values of ``column``, one row per non-null ``by`` group and percent.

    Output columns are ``by``, ``pct``, ``population`` (the number of values), ``percentile`` (a double,
    interpolated linearly at zero-based rank ``(population - 1) * pct / 100``) and ``cutoff``, the smallest
    value at or above the percentile. Testing ``value >= cutoff`` is free of floating-point error.
    ``unrounded`` keeps the percentile as a decimal for decimal input. ``df`` is scanned twice.
    """
    values = df.select(
        *by, F.col(column).alias("value"), bucket_id(F.col(column)).alias("bucket")
    )
    values = values.filter(F.col("value").isNotNull())
    bucket_sizes = values.groupBy(*by, "bucket").agg(F.count("*").alias("bucket_size"))
    target_buckets = locate_percentiles(bucket_sizes, percents, by)
    if by:
        return resolve_percentiles(
            skew_aware_lookup(
                values, materialize(target_buckets, "buckets"), [*by, "bucket"]
            ),
            by,
        )
    # Without groups there are at most two buckets per percent, so broadcasting is safe.
    return resolve_percentiles(values.join(F.broadcast(target_buckets), "bucket"), by)


def bucket_id(value: Column) -> Column:
    """Return a logarithmic bucket ID that is monotonically non-decreasing in ``value``."""
    double_value = value.cast("double")
    return F.floor(
        F.signum(double_value) * F.log1p(F.abs(double_value)) * _BUCKET_DENSITY
    )


def locate_percentiles(
    bucket_sizes: DataFrame, percents: Sequence[Number], by: Sequence[str]
) -> DataFrame:
    """Given ``by, bucket, bucket_size``, find the one or two buckets containing each percentile's bounding ranks."""
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(
            f"Percentiles must lie between 0 and 100, got {list(percents)}"
        )
    window = Window.partitionBy(*by, "pct")
    quantile = (F.col("pct") / 100).cast("decimal(9,8)")
    return (
        bucket_sizes.withColumn(
            "pct", F.explode(F.array(*map(exact, sorted(set(percents)))))
        )
        .withColumn("population", F.sum("bucket_size").over(window))
        .withColumn(
            "values_before",
            F.sum("bucket_size").over(window.orderBy("bucket")) - F.col("bucket_size"),
        )
        .withColumn("rank", (F.col("population") - 1) * quantile)
        .filter(F.col("values_before") <= F.ceil("rank"))
        .filter(F.col("values_before") + F.col("bucket_size") > F.floor("rank"))
        .drop("bucket_size")
    )


def resolve_percentiles(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Interpolate percentiles from the ``locate_percentiles`` output joined to every ``value`` in its buckets."""
    # No value lies between a percentile's two buckets, so ranks are contiguous from the start of the lower one.
    window = Window.partitionBy(*by, "pct").orderBy("value")
    ranked = (
        candidates.groupBy(*by, "pct", "population", "rank", "values_before", "value")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "last_rank",
            F.min("values_before").over(window) + F.sum("copies").over(window) - 1,
        )
    )
    bounds = ranked.groupBy(*by, "pct", "population", "rank").agg(
        F.min(F.when(F.col("last_rank") >= F.floor("rank"), F.col("value"))).alias(
            "below"
        ),
        F.min(F.when(F.col("last_rank") >= F.ceil("rank"), F.col("value"))).alias(
            "cutoff"
        ),
    )
    fraction = (F.col("rank") % 1).cast("decimal(8,8)")
    percentile = F.col("below") + (F.col("cutoff") - F.col("below")) * fraction
    return bounds.select(
        *by,
        "pct",
        "population",
        percentile.cast("double").alias("percentile"),
        "cutoff",
        percentile.alias("unrounded"),
    )
