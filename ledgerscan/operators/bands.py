"""Diagnostics for the structuring rules: senders and payment frequency below the reporting limit."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.money import Number
from ledgerscan.operators.filters import (
    NARROW_BAND,
    REPORTING_LIMIT,
    WATCH_BAND,
    WIDE_BAND,
    AmountBand,
    filter_below_limit,
    filter_by_amount_band,
    filter_monitored,
)
from ledgerscan.operators.senders import group_by_sender
from ledgerscan.plans.skew import skew_aware_lookup

CANDIDATE_BANDS = {"watch": WATCH_BAND, "narrow": NARROW_BAND, "wide": WIDE_BAND}


def band_summary(
    payments: DataFrame, bands: Mapping[str, AmountBand] = CANDIDATE_BANDS
) -> DataFrame:
    """Count payments and distinct senders in each named band, along with the total monitored payment count."""
    # Payments outside every band share one group, so only senders seen in a band are shuffled.
    in_any_band = reduce(or_, (band.holds() for band in bands.values()))
    by_sender = filter_monitored(payments).groupBy(
        F.when(in_any_band, F.col("nameorig")).alias("sender")
    )
    sender_counts = by_sender.agg(
        F.count("*").alias("rows"),
        F.array([F.count_if(band.holds()) for band in bands.values()]).alias("in_band"),
    )
    summaries = [
        F.struct(
            F.lit(name).alias("band"),
            F.zeroifnull(F.sum("rows")).alias("monitored_rows"),
            F.zeroifnull(F.sum(F.col("in_band")[index])).alias("band_rows"),
            F.count(F.when(F.col("in_band")[index] > 0, F.col("sender"))).alias(
                "sender_count"
            ),
        )
        for index, name in enumerate(bands)
    ]
    return sender_counts.agg(F.array(summaries).alias("bands")).select(
        F.inline("bands")
    )


def band_sender_activity(
    payments: DataFrame, band: AmountBand = NARROW_BAND, limit: int = 10
) -> DataFrame:
    """Return the most frequent total payment counts among senders with at least one payment in ``band``."""
    sender_counts = group_by_sender(payments).agg(
        F.count("amount").alias("tx_count"), F.max(band.holds()).alias("seen")
    )
    return _get_most_frequent_counts(sender_counts.filter("seen"), limit)


def band_repeat_distribution(
    payments: DataFrame, band: AmountBand = WIDE_BAND, limit: int = 10
) -> DataFrame:
    """Return the most frequent per-sender counts of payments in ``band``."""
    return _get_most_frequent_counts(
        group_by_sender(filter_by_amount_band(payments, band)).agg(
            F.count("*").alias("tx_count")
        ),
        limit,
    )


def summarize_below_limit(
    payments: DataFrame, limit: Number = REPORTING_LIMIT
) -> DataFrame:
    """Return one row counting payments under ``limit``, senders, repeat senders and distinct per-sender counts."""
    sender_counts = (
        filter_below_limit(payments, limit)
        .groupBy("nameorig")
        .agg(F.count("*").alias("payments"))
    )
    known_sender_tx_count = F.when(F.col("nameorig").isNotNull(), F.col("payments"))
    return sender_counts.agg(
        F.zeroifnull(F.sum("payments")).alias("tx_count"),
        F.count(known_sender_tx_count).alias("sender_count"),
        F.count_if(known_sender_tx_count > 1).alias("repeat_senders"),
        F.count_distinct(known_sender_tx_count).alias("distinct_counts"),
    )


def get_repeat_sender_payments(
    payments: DataFrame, limit: Number = REPORTING_LIMIT
) -> DataFrame:
    """Return payments under ``limit`` from senders with more than one such payment, ordered by sender and time."""
    below_limit = filter_below_limit(payments, limit).select(
        "txn_id", "step", "nameorig", "namedest", "amount", "type"
    )
    repeat_senders = (
        group_by_sender(below_limit)
        .count()
        .filter(F.col("count") > 1)
        .select("nameorig")
    )
    matched = skew_aware_lookup(
        below_limit, repeat_senders, ["nameorig"], "left_semi"
    ).select(below_limit.columns)
    return matched.orderBy("nameorig", F.asc_nulls_last("step"), "txn_id")


def _get_most_frequent_counts(sender_counts: DataFrame, limit: int) -> DataFrame:
    frequencies = sender_counts.groupBy("tx_count").agg(
        F.count("*").alias("sender_count")
    )
    return frequencies.orderBy(F.desc("sender_count"), "tx_count").limit(limit)
