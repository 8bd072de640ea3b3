"""A global running maximum that avoids shuffling the whole table into a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions are unique, so a block of 2^16 consecutive positions never has more than 65,536 rows.
_BLOCK_BITS = 16
_LEVELS = 64 // _BLOCK_BITS


def with_previous_max(
    df: DataFrame, position: str, value: str, result: str, levels: int = _LEVELS
) -> DataFrame:
    """Add a ``result`` column with the maximum ``value`` at any lower ``position``, or null for the first row.

    ``position`` must be a unique, non-null 64-bit integer. A window computes the running maximum within each
    block of consecutive positions; the maximum of preceding blocks is computed recursively from block maxima.
    """
    df = df.withColumn("_block", F.shiftright(position, _BLOCK_BITS))
    partition_cols = ["_block"] if levels > 1 else []
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = df.withColumn(result, F.max(value).over(window))
    if levels == 1:
        return within_block.drop("_block")
    block_maxima = df.groupBy(F.col("_block").alias(position)).agg(
        F.max(value).alias(value)
    )
    prefix_maxima = with_previous_max(
        block_maxima, position, value, result, levels - 1
    ).select(F.col(position).alias("_block"), F.col(result).alias("_carried"))
    combined = within_block.join(prefix_maxima, "_block").withColumn(
        result, F.greatest(result, "_carried")
    )
    return combined.drop("_block", "_carried")
