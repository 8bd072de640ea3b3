"""Networks of accounts that are connected by pass-through chains and can be investigated as one case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.money import Number
from ledgerscan.graph.chains import MAX_STEP_GAP, MIN_FORWARDED_SHARE, PassThroughChains
from ledgerscan.plans.components import connected_components
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.sources.scratch import materialize


def laundering_networks(
    payments: DataFrame,
    max_step_gap: int = MAX_STEP_GAP,
    min_share: Number = MIN_FORWARDED_SHARE,
) -> DataFrame:
    """Return each account in a pass-through chain with its connected component's minimum account id and size."""
    edges = materialize(
        PassThroughChains(payments, max_step_gap, min_share).links(), "links"
    )
    members = connected_components(edges, "account_b", "counterparty")
    members = materialize(members.toDF("account_id", "network_id"), "members")
    network_sizes = members.groupBy("network_id").agg(
        F.count("*").alias("network_size")
    )
    return skew_aware_lookup(members, network_sizes, ["network_id"]).select(
        "account_id", "network_id", "network_size"
    )
