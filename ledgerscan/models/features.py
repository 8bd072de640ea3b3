"""Features shared by the models. None of them uses the fraud label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.hours import HOURS_PER_DAY
from ledgerscan.operators.filters import WIDE_BAND
from ledgerscan.operators.senders import group_by_sender, volume_aggs

_DAYTIME_HOURS = (6, 21)


def log_scale(value: Column | str) -> Column:
    """Return ``log1p(value)``, treating negative and null values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def payment_indicators() -> dict[str, Column]:
    """Return per-payment boolean features, which are null when missing inputs leave them undetermined."""
    amount = F.col("amount")
    return {
        "transfer": F.col("type") == "TRANSFER",
        "at_night": ~F.pmod("step", HOURS_PER_DAY).between(*_DAYTIME_HOURS),
        "empties_account": (amount > 0) & (amount == F.col("oldbalanceorg")),
        "whole_hundreds": amount % 100 == 0,
        "near_limit": WIDE_BAND.holds(),
    }


def build_sender_features(payments: DataFrame) -> DataFrame:
    """Aggregate volume, first hour, largest payment, distinct receivers and each ``<indicator>_share`` by sender."""
    return group_by_sender(payments).agg(
        *volume_aggs(),
        F.min("step").alias("first_step"),
        F.max("amount").alias("largest_amount"),
        F.count_distinct("namedest").alias("unique_destinations"),
        *(
            F.avg(indicator.cast("int")).alias(f"{name}_share")
            for name, indicator in payment_indicators().items()
        ),
    )
