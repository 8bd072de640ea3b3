"""Tracing of funds downstream from known fraud, with a maximum time gap between hops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.graph.chains import MAX_STEP_GAP
from ledgerscan.operators.filters import is_fraud, filter_monitored
from ledgerscan.plans.interval_join import Interval, interval_lookup
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.sources.scratch import IterationState, materialize, materialize_result

# Payments with the same sender and hour have the same predecessors, so the search treats them as one node.
_SENDER_HOUR = ["nameorig", "step"]
_NEXT_HOUR = ["namedest", "next_step"]

# Most paths end within this many hops. After that, each iteration adds shortcut edges of doubling length.
ITERATIONS_BEFORE_SHORTCUTS = 12


def trace_fraud_funds(
    payments: DataFrame, max_step_gap: int = MAX_STEP_GAP
) -> DataFrame:
    """Return labelled fraud and every monitored payment downstream of it, through any number of hops.

    A payment follows another if the other's receiver sends it 1 to ``max_step_gap`` hours later.
    ``hop_count`` is the distance from the nearest fraud, and ``source_txn_id`` the lowest fraud id at that distance.
    """
    payments = filter_monitored(payments)
    payment_columns = ["step", "nameorig", "namedest", "amount"]
    sources = payments.filter(is_fraud()).select(
        "txn_id",
        F.lit(0).alias("hop_count"),
        F.col("txn_id").alias("source_txn_id"),
        *payment_columns,
    )
    reachable = materialize_result(
        payments.sparkSession,
        lambda: _find_reachable_nodes(_build_links(payments, max_step_gap)),
        "reached",
    )
    downstream = skew_aware_lookup(
        payments.filter(~is_fraud()).select("txn_id", *payment_columns),
        reachable,
        _SENDER_HOUR,
    )
    return sources.unionByName(downstream)


def _build_links(payments: DataFrame, max_step_gap: int) -> DataFrame:
    """Build edges from each sender-hour to its receivers' next sender-hours, at most ``max_step_gap`` per payment."""
    hops = payments.select("txn_id", *_SENDER_HOUR, "namedest", "isfraud")
    sender_hours = payments.select(_SENDER_HOUR).distinct().toDF(*_NEXT_HOUR)
    edges = interval_lookup(
        hops, sender_hours, ["namedest"], Interval("step", "next_step", 1, max_step_gap)
    )
    min_fraud_id = F.min(F.when(is_fraud(), F.col("txn_id"))).alias("source_txn_id")
    return (
        edges.groupBy(*_SENDER_HOUR, *_NEXT_HOUR)
        .agg(min_fraud_id)
        .withColumn("length", F.lit(1))
    )


def _find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Find the sender-hours reachable from fraud, each with its nearest source.

    Each iteration expands the nodes that were just visited or got a better source. Edges point forward in
    time, so the search terminates. Shortcuts represent real paths, so they only speed up convergence.
    """
    edges = materialize(edges, "onward-links")
    state = IterationState("reached")
    fraud_edges = edges.dropna(subset=["source_txn_id"]).withColumn(
        "hop_count", F.lit(0)
    )
    visited = state.save(_select_nearest_source(_to_frontier(fraud_edges)))
    edges = shortcuts = edges.drop("source_txn_id")
    iterations = 0
    while not (frontier := visited.filter("is_new")).isEmpty():
        iterations += 1
        if iterations > ITERATIONS_BEFORE_SHORTCUTS and not shortcuts.isEmpty():
            shortcuts = materialize(_double_link_length(shortcuts), "shortcuts")
            edges = edges.unionByName(shortcuts)
        candidates = _to_frontier(skew_aware_lookup(edges, frontier, _SENDER_HOUR))
        visited = state.save(
            _select_nearest_source(
                visited.withColumn("is_new", F.lit(False)).unionByName(candidates)
            )
        )
    return visited.drop("is_new")


def _to_frontier(traversed_edges: DataFrame) -> DataFrame:
    hop_count = F.col("hop_count") + F.col("length")
    candidates = traversed_edges.select(
        *_NEXT_HOUR, hop_count, "source_txn_id", F.lit(True)
    )
    return candidates.toDF(*_SENDER_HOUR, "hop_count", "source_txn_id", "is_new")


def _select_nearest_source(candidates: DataFrame) -> DataFrame:
    nearest_source = F.min(F.struct("hop_count", "source_txn_id", "is_new")).alias(
        "best"
    )
    return (
        candidates.groupBy(_SENDER_HOUR)
        .agg(nearest_source)
        .select(*_SENDER_HOUR, "best.*")
    )


def _double_link_length(edges: DataFrame) -> DataFrame:
    """Extend equal-length edges by a single successor edge each, so that the edge count never grows."""
    successors = (
        edges.groupBy(_SENDER_HOUR)
        .agg(F.max(F.struct("next_step", "namedest")))
        .toDF(*_NEXT_HOUR, "further")
    )
    extended = skew_aware_lookup(edges, successors, _NEXT_HOUR)
    return extended.select(
        *_SENDER_HOUR, "further.*", (2 * F.col("length")).alias("length")
    )
