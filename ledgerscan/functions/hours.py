"""Conversions for the ledger's ``step``: whole hours since the start of the period, with no calendar date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
_MICROSECONDS_PER_HOUR = 3_600_000_000


def timestamp_to_step(timestamp: Column, origin: Column) -> Column:
    """Convert a timestamp to whole hours since ``origin``, rounded down."""
    return step_to_period(
        F.timestamp_diff("MICROSECOND", origin, timestamp), _MICROSECONDS_PER_HOUR
    )


def step_to_period(step: Column, period_length: Column | int) -> Column:
    """Return the index of the fixed-length period containing ``step``. Period 0 starts at step 0.

    Uses integer floor division, because ``floor(step / period_length)`` would convert to a double and
    lose precision for very large steps.
    """
    truncated_quotient = F.call_function("div", step, F.lit(period_length))
    return truncated_quotient - (step % period_length < 0).cast("long")


def step_to_day(step: Column) -> Column:
    """Return the index of the day containing ``step``."""
    return step_to_period(step, HOURS_PER_DAY)
