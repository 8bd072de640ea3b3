"""Unsupervised anomaly detection for senders, without fixed thresholds.

The score follows ECOD (Li et al., 2022): a sender's negative log tail probability among its peers, summed over
several measures. It is non-parametric, is robust to outliers, and identifies the measure that contributed most
to each score.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.models.features import log_scale, build_sender_features
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.operators.senders import with_segment
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.sources.scratch import materialize

# Higher values are more suspicious for all of these measures.
MEASURES = (
    "transaction_count",
    "total_amount",
    "largest_amount",
    "unique_destinations",
    "relayed_amount",
    "at_night_share",
    "empties_account_share",
    "near_limit_share",
)

# Tail probabilities use log-scale histograms (bins grow by about 3%), whose size is independent of ledger size.
_BIN_DENSITY = 32


def compute_anomaly_scores(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each sender's ``segment``, volume, non-negative ``anomaly_score`` and ``main_reason``.

    Each measure contributes ``ln(n / k)``, where k of the segment's n senders are at or above the sender's value.
    """
    received = (
        filter_monitored(payments)
        .groupBy(F.col("namedest").alias("nameorig"))
        .agg(F.sum("amount").alias("received"))
    )
    senders = with_segment(build_sender_features(payments), accounts).join(
        received, "nameorig", "left"
    )
    senders = senders.withColumn(
        "relayed_amount", F.least(F.zeroifnull("received"), "total_amount")
    )
    senders = materialize(senders, "sender-behaviour")

    sender_cols = ["nameorig", "segment", "transaction_count", "total_amount"]
    bins = F.array([F.floor(log_scale(name) * _BIN_DENSITY) for name in MEASURES])
    binned = senders.select(*sender_cols, F.posexplode(bins).alias("measure", "bin"))
    peer_window = Window.partitionBy("segment", "measure")
    inverse_tail_prob = F.sum("count").over(peer_window) / F.sum("count").over(
        peer_window.orderBy(F.desc("bin"))
    )
    bin_keys = ["segment", "measure", "bin"]
    tail_scores = materialize(
        binned.groupBy(bin_keys)
        .count()
        .select(*bin_keys, F.log(inverse_tail_prob).alias("surprise")),
        "tails",
    )

    measure_scores = [
        F.max(F.when(F.col("measure") == index, F.col("surprise")))
        for index in range(len(MEASURES))
    ]
    scored = (
        skew_aware_lookup(binned, tail_scores, bin_keys)
        .groupBy(sender_cols)
        .agg(F.array(measure_scores).alias("surprises"))
    )
    top_position = F.array_position("surprises", F.array_max("surprises")).cast("int")
    return scored.select(
        *sender_cols,
        sum(F.col("surprises")[index] for index in range(len(MEASURES))).alias(
            "anomaly_score"
        ),
        F.element_at(F.lit(list(MEASURES)), top_position).alias("main_reason"),
    )
