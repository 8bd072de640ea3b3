"""Equal-width histograms over the observed range of a column."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.money import Number


def build_histogram(
    df: DataFrame, column: str, bins: int, count_col: str = "value_count"
) -> DataFrame:
    """Count the non-null values of ``column`` in ``bins`` equal-width bins.

    Output columns are ``bin_no`` (1-based), ``bin_low``, ``bin_high`` and the count, named by ``count_col``.
    The maximum falls in the last bin and empty bins have a count of 0. The range of a constant column is
    padded by 0.5 on each side, and an empty or all-null column produces no bins. Decimals and integers are
    binned exactly, floats in double precision. ``df`` is scanned twice and only counts are shuffled.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, got {bins}")
    values = df.select(F.col(column).alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, bins = 0.0, 1.0, 0
    elif low == high:
        margin = 0.5 if isinstance(low, float) else Decimal("0.5")
        low, high = low - margin, high + margin

    bin_no = F.least(_bin_index(F.col("value"), low, high, bins) + 1, F.lit(bins))
    counts = values.groupBy(bin_no.alias("id")).agg(F.count("*").alias(count_col))
    width = float(high - low) / max(bins, 1)
    upper_edge = F.when(F.col("id") == bins, float(high)).otherwise(
        float(low) + F.col("id") * width
    )
    return (
        df.sparkSession.range(1, bins + 1, numPartitions=1)
        .join(counts, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin_no"),
            (float(low) + (F.col("id") - 1) * width).alias("bin_low"),
            upper_edge.alias("bin_high"),
            F.zeroifnull(count_col).alias(count_col),
        )
        .orderBy("bin_no")
    )


def _bin_index(value: Column, low: Number, high: Number, bins: int) -> Column:
    if isinstance(low, float):
        return F.floor(bins * (value - low) / (high - low))
    low = F.lit(Decimal(low))
    high = F.lit(Decimal(high))
    return F.call_function("div", bins * (value - low), high - low)
