"""Row filters on payments. All are simple predicates that Spark pushes down to the scan."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.money import Number, exact

# The payment types that move money out of an account to someone else's control.
MONITORED_TYPES = ("TRANSFER", "CASH_OUT")

# Payments at or above this amount must be reported, so launderers stay below it.
REPORTING_LIMIT = 10_000


def is_monitored() -> Column:
    """Return whether the payment's type is monitored. Matching is case- and whitespace-sensitive."""
    return F.col("type").isin(*MONITORED_TYPES)


def is_fraud() -> Column:
    """Return whether the payment is labelled as confirmed fraud; never null."""
    return F.col("isfraud").eqNullSafe(1)


def filter_monitored(payments: DataFrame) -> DataFrame:
    """Return payments of the monitored types."""
    return payments.filter(is_monitored())


def filter_between_distinct_accounts(payments: DataFrame) -> DataFrame:
    """Return the payment graph's edges: monitored payments whose sender and receiver are non-null and differ."""
    return filter_monitored(payments).filter(F.col("nameorig") != F.col("namedest"))


def filter_below_limit(
    payments: DataFrame, limit: Number = REPORTING_LIMIT
) -> DataFrame:
    """Return monitored payments strictly below ``limit``, including zero and negative amounts."""
    return filter_monitored(payments).filter(F.col("amount") < exact(limit))


@dataclass(frozen=True)
class AmountBand:
    """A range of amounts. The lower bound is always inclusive."""

    low: Number
    high: Number
    include_high: bool = True

    def holds(self) -> Column:
        """Return whether the payment's amount is within the band."""
        amount, high = F.col("amount"), exact(self.high)
        return (amount >= exact(self.low)) & (
            amount <= high if self.include_high else amount < high
        )


# Bands just below the reporting limit, where structured payments are concentrated.
WATCH_BAND = AmountBand(9_000, REPORTING_LIMIT, include_high=False)
NARROW_BAND = AmountBand(9_000, REPORTING_LIMIT)
WIDE_BAND = AmountBand(8_000, REPORTING_LIMIT)


def filter_by_amount_band(
    payments: DataFrame, band: AmountBand = WATCH_BAND
) -> DataFrame:
    """Return monitored payments with an amount in ``band``."""
    return filter_monitored(payments).filter(band.holds())
