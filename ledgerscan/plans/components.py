"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Iterations
grow with the logarithm of a component's size, not with its diameter, and the edge list never grows. Each
step is a per-node min aggregation and a join, so no task has to hold a node's adjacency list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.sources.scratch import IterationState


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per non-null ``node`` of an undirected graph, with its ``component``.

    A component is identified by its minimum node ID. ``edges_df`` is scanned twice.
    """
    oriented = edges_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    state = IterationState("components")
    edges = state.save(
        oriented.filter(F.col("high") != F.col("low"))
        .distinct()
        .withColumn("moved", F.lit(True))
    )
    while not edges.filter("moved").isEmpty():
        edges = state.save(_small_star(_large_star(edges), measure_on=edges))
    # After convergence, each component is a star centred on its minimum node.
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    candidate_roots = oriented.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).dropna()
    return (
        members.unionByName(candidate_roots)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_aware_lookup(edges, min_neighbours, ["low"], "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, measure_on: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and rewire its other smaller neighbours to that minimum."""
    needs_rewiring = F.col("low") != F.col("least")
    rewired = skew_aware_lookup(
        edges, _find_min_neighbours(edges), ["high"], measure_on=measure_on
    ).select(
        F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))
