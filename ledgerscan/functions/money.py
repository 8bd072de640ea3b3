"""Exact arithmetic and formatting for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerscan.schemas import MONEY_TOTAL

Number = int | float | Decimal


def exact(value: Number) -> Column:
    """Return a decimal literal, so comparisons never cast monetary amounts to floating point."""
    return F.lit(Decimal(str(value)))


def total(amount: Column | str, result_type: DecimalType = MONEY_TOTAL) -> Column:
    """Return an aggregate that sums the non-null amounts, defaulting to 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(result_type)


def format_money(amount: Column) -> Column:
    """Format an amount for alert text, dropping one trailing zero: 10000.0, 100.1, 50000.25."""
    return F.regexp_replace(amount.cast(MONEY_TOTAL).cast("string"), "0$", "")


def format_with_commas(value: Column, decimals: int = 0) -> Column:
    """Format a number with comma thousands separators, rounding half to even."""
    return F.format_number(F.bround(value, decimals), decimals)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half up to one decimal, or null if ``whole`` is 0."""
    return F.try_divide(part.cast("decimal(20,0)") * 100, whole).cast("decimal(4,1)")
