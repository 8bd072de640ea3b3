"""Small, fixed parameter grids for reports with one row per parameter combination."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_param_grid(**param_grid: Sequence) -> Column:
    """Return a generator column for ``select`` that explodes each row into one per parameter combination."""
    combinations = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(param_grid, values)))
        for values in product(
            *(dict.fromkeys(values) for values in param_grid.values())
        )
    )
    return F.inline(F.array(*combinations))


def fill_param_grid(
    totals: DataFrame, fill_cols: list[str] | None = None, **param_grid: Sequence
) -> DataFrame:
    """Left join the grid to ``totals`` so that every parameter combination has exactly one row.

    For missing combinations, ``fill_cols`` (by default all numeric columns) are filled with 0.
    """
    grid_df = totals.sparkSession.range(1, numPartitions=1).select(
        explode_param_grid(**param_grid)
    )
    return grid_df.join(totals, list(param_grid), "left").fillna(0, fill_cols)
