"""Community detection on the payment graph, used to identify mule rings.

Shared cash agents and bulk payers connect nearly all accounts into one component. Two measures prevent these
hubs from merging unrelated groups. First, an edge's weight is its share of the busier account's payments, so edges
to an agent have low weight. Second, groups merge only if their affinity is high. Affinity is the weight between
them divided by the geometric mean of their strengths, where strength is the total edge weight of a group's members.

Unlike modularity, affinity doesn't change as unrelated accounts are added, so a six-account ring is detected in a
graph of any size.

Larger graphs need more merge iterations, and most iterations change only a small part of the graph. The stored
graph is therefore rewritten only once most of its groups have merged. Until then, merges stay pending and each
iteration shuffles only the edges of the groups it changed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.operators.filters import filter_between_distinct_accounts
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.sources.scratch import IterationState, materialize

_ENDS = ("one", "other")

# Weights are integer millionths, so their sums and the resulting communities don't depend on partitioning.
_FULL_WEIGHT = 1_000_000

# Maximum size of the broadcast bitmap of changed groups, in 64-bit words. Prime, to spread out runs of group IDs.
BITMAP_WORDS = 499_979


def account_communities(payments: DataFrame, min_affinity: float = 0.05) -> DataFrame:
    """Return one row per account that has a monitored payment with another non-null account.

    ``community_id`` is the community's lowest account ID. ``internal_payments`` counts the payments between its
    members, and ``cohesion`` is the share of their traffic that is internal. Rings have high cohesion and more
    internal payments than members; an account with no high-affinity neighbor forms a singleton community. Groups
    merge iteratively, on a smaller graph each time, until no merges remain. ``payments`` is read
    more than once.
    """
    spark = payments.sparkSession
    edge_state = IterationState("edges")
    member_state = IterationState("members")
    merge_state = IterationState("merges")
    pending_state = IterationState("pending")
    candidate_state = IterationState("close")
    links = filter_between_distinct_accounts(payments).select(
        F.least("nameorig", "namedest").alias("one"),
        F.greatest("nameorig", "namedest").alias("other"),
    )
    members = member_state.save(_index_accounts(links))
    edges = edge_state.save(_build_weighted_edges(links, members))
    edges = edge_state.save_result(spark, partial(_with_strengths, edges))

    num_groups = members.count()
    pending = None
    candidates = _filter_by_affinity(edges, min_affinity)
    while not (
        merges := merge_state.save_result(spark, partial(_select_merges, candidates))
    ).isEmpty():
        pending = pending_state.save(_accumulate_merges(pending, merges))
        num_merged, num_absorbed = pending.agg(
            F.count("*"), F.count_if(F.col("group") != F.col("host"))
        ).first()
        if 2 * num_merged > num_groups:
            edges = edge_state.save(
                _contract_edges(_join_endpoint_attributes(edges, pending))
            )
            members = member_state.save(_update_memberships(members, pending))
            num_groups = num_groups - num_absorbed
            pending = None
            candidates = _filter_by_affinity(edges, min_affinity)
        else:
            recomputed = _filter_by_affinity(
                _recompute_changed_edges(edges, pending), min_affinity
            )
            candidates = candidate_state.save(
                _get_unchanged_edges(candidates, merges).unionByName(recomputed)
            )
    if pending is not None:
        members = member_state.save(_update_memberships(members, pending))
    return _summarize_communities(members, _count_internal_payments(edges, pending))


def _index_accounts(links: DataFrame) -> DataFrame:
    """Return each ``account_id`` with its ``traffic`` and the numeric ID of its initial singleton ``group``.

    Numeric IDs are cheaper to shuffle than names. They also break ties, and are ordered by name hash so that a
    sequence of tied groups with ascending names merges in parallel.
    """
    endpoints = links.select(F.explode(F.array(*_ENDS)).alias("account_id"))
    accounts = endpoints.groupBy("account_id").agg(F.count("*").alias("traffic"))
    return accounts.orderBy(F.xxhash64("account_id"), "account_id").withColumn(
        "group", F.monotonically_increasing_id()
    )


def _build_weighted_edges(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build one edge per linked account pair, keyed by group IDs, with its ``payments`` and ``weight``."""
    pairs = links.groupBy(*_ENDS).agg(F.count("*").alias("payments"))
    weight = F.ceil(
        F.col("payments") / F.greatest("one_traffic", "other_traffic") * _FULL_WEIGHT
    )
    return _join_endpoint_attributes(
        pairs, accounts, key="account_id", measure_on=links
    ).select(
        *(F.col(f"{end}_group").alias(end) for end in _ENDS),
        "payments",
        weight.alias("weight"),
    )


def _with_strengths(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array(*_ENDS)).alias("group"), "weight")
    return _join_endpoint_attributes(
        edges,
        materialize(
            endpoints.groupBy("group").agg(F.sum("weight").alias("strength")),
            "strength",
        ),
    )


def _join_endpoint_attributes(
    edges: DataFrame,
    attributes: DataFrame,
    key: str = "group",
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """Join the non-key columns of ``attributes`` to both endpoints, as ``one_<name>`` and ``other_<name>``.

    ``attributes`` grows with the account count, so use a shuffle join even if its files are small enough to broadcast.
    """
    joined = edges
    for end in _ENDS:
        lookup = attributes.toDF(
            *(end if name == key else f"{end}_{name}" for name in attributes.columns)
        ).hint("merge")
        joined = skew_aware_lookup(
            joined,
            lookup,
            [end],
            "left",
            measure_on=edges if measure_on is None else measure_on,
        )
    return joined


def _filter_by_affinity(edges: DataFrame, min_affinity: float) -> DataFrame:
    """Return the merge candidates: edges between distinct groups with an affinity of at least ``min_affinity``."""
    return edges.filter(
        (F.col("one") != F.col("other")) & (_affinity() >= min_affinity)
    ).drop("payments")


def _affinity() -> Column:
    return F.col("weight") / (F.sqrt("one_strength") * F.sqrt("other_strength"))


def _select_merges(close: DataFrame) -> DataFrame:
    """Return each merging ``group``, its merge target (``host``) and their combined ``joint_strength``.

    A group merges into its highest-affinity neighbor if that neighbor is stronger and proposes no merge of its own.
    """

    def rank_key(end: str) -> Column:
        return F.struct(
            F.col(f"{end}_strength").alias("strength"), F.col(end).alias("group")
        )

    def directed_edge(src: str, dst: str) -> Column:
        return F.struct(rank_key(src).alias("own"), rank_key(dst).alias("partner"))

    directed_edges = F.inline(
        F.array(directed_edge("one", "other"), directed_edge("other", "one"))
    )
    proposals = (
        close.select(_affinity().alias("affinity"), directed_edges)
        .groupBy("own.group", "own.strength")
        .agg(F.max(F.struct("affinity", "partner"))["partner"].alias("partner"))
        .filter(F.col("partner") > F.struct("strength", "group"))
        .select("group", "strength", "partner.group", "partner.strength")
        .toDF("group", "strength", "host", "host_strength")
    )
    proposals = materialize(proposals, "wishes")
    accepted = skew_aware_lookup(
        proposals, proposals.select(F.col("group").alias("host")), ["host"], "left_anti"
    )
    targets = accepted.groupBy("host").agg(
        (F.max("host_strength") + F.sum("strength")).alias("joint_strength")
    )
    absorbed = skew_aware_lookup(proposals.select("group", "host"), targets, ["host"])
    return absorbed.unionByName(targets.withColumn("group", F.col("host")))


def _accumulate_merges(pending: DataFrame | None, merges: DataFrame) -> DataFrame:
    """Return ``host`` and ``joint_strength`` per merged stored group, setting ``changed`` if ``merges`` affects it."""
    new_merges = merges.withColumn("changed", F.lit(True))
    if pending is None:
        return new_merges
    next_targets = merges.select("group", "host", "joint_strength").toDF(
        "host", "next_host", "next_strength"
    )
    updated = skew_aware_lookup(pending, next_targets, ["host"], "left").select(
        "group",
        F.coalesce("next_host", "host").alias("host"),
        F.coalesce("next_strength", "joint_strength").alias("joint_strength"),
        F.col("next_host").isNotNull().alias("changed"),
    )
    return updated.unionByName(
        new_merges.join(
            pending.filter(F.col("group") == F.col("host")), "group", "left_anti"
        )
    )


def _get_unchanged_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    unchanged = edges
    for end in _ENDS:
        unchanged = skew_aware_lookup(
            unchanged,
            merges.select(F.col("group").alias(end)),
            [end],
            "left_anti",
            measure_on=edges,
        )
    return unchanged


def _recompute_changed_edges(edges: DataFrame, pending: DataFrame) -> DataFrame:
    """Recompute the edges of groups changed in the latest iteration by aggregating the stored ``edges``."""
    candidates = _flag_endpoints(edges, pending.filter("changed")).filter(
        F.col("one_marked") | F.col("other_marked")
    )
    joined = _join_endpoint_attributes(
        candidates.select(edges.columns), pending, measure_on=edges
    )
    return _contract_edges(joined.filter(F.col("one_changed") | F.col("other_changed")))


def _flag_endpoints(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``one_marked`` and ``other_marked`` using a broadcast bitmap, without shuffling the edges.

    Every endpoint in ``groups`` is flagged. Bit collisions can cause false positives, so an exact join must follow.
    """

    def word_index(id_col: str) -> Column:
        return F.shiftright(id_col, 6) % BITMAP_WORDS

    def bit_mask(id_col: str) -> Column:
        return F.expr(f"shiftleft(1L, int(`{id_col}` % 64))")

    bitmap = groups.groupBy(word_index("group")).agg(F.bit_or(bit_mask("group")))
    for end in _ENDS:
        probed = edges.withColumn("word", word_index(end)).join(
            F.broadcast(bitmap.toDF("word", "bits")), "word", "left"
        )
        edges = probed.withColumn(
            f"{end}_marked", F.col("bits").bitwiseAND(bit_mask(end)) != 0
        ).drop("word", "bits")
    return edges


def _contract_edges(joined: DataFrame) -> DataFrame:
    """Replace each endpoint with its joined merge target, if any, and aggregate the resulting parallel edges."""
    merged_endpoints = [
        F.struct(
            F.coalesce(f"{end}_host", end).alias("group"),
            F.coalesce(f"{end}_joint_strength", f"{end}_strength").alias("strength"),
        )
        for end in _ENDS
    ]
    min_endpoint = F.least(*merged_endpoints)
    max_endpoint = F.greatest(*merged_endpoints)
    by_pair = joined.groupBy(
        min_endpoint["group"].alias("one"),
        max_endpoint["group"].alias("other"),
        min_endpoint["strength"].alias("one_strength"),
        max_endpoint["strength"].alias("other_strength"),
    )
    return by_pair.agg(
        F.sum("payments").alias("payments"), F.sum("weight").alias("weight")
    )


def _update_memberships(members: DataFrame, pending: DataFrame) -> DataFrame:
    absorbed = pending.filter(F.col("group") != F.col("host")).select("group", "host")
    updated = skew_aware_lookup(members, absorbed, ["group"], "left").withColumn(
        "group", F.coalesce("host", "group")
    )
    return updated.select(members.columns)


def _count_internal_payments(edges: DataFrame, pending: DataFrame | None) -> DataFrame:
    """Count internal ``payments`` per ``group`` after applying pending merges. Groups with none are omitted."""
    counts = edges.select(*_ENDS, "payments")
    is_internal = F.col("one") == F.col("other")
    if pending is not None:
        candidates = _flag_endpoints(counts, pending).filter(
            is_internal | (F.col("one_marked") & F.col("other_marked"))
        )
        joined = _join_endpoint_attributes(
            candidates.select(counts.columns),
            pending.select("group", "host"),
            measure_on=edges,
        )
        counts = joined.withColumns(
            {end: F.coalesce(f"{end}_host", end) for end in _ENDS}
        )
    return (
        counts.filter(is_internal)
        .groupBy(F.col("one").alias("group"))
        .agg(F.sum("payments").alias("payments"))
    )


def _summarize_communities(members: DataFrame, internal_counts: DataFrame) -> DataFrame:
    group_stats = members.groupBy("group").agg(
        F.min("account_id").alias("community_id"),
        F.count("*").alias("community_size"),
        F.sum("traffic").alias("group_traffic"),
    )
    return skew_aware_lookup(
        members, group_stats.join(internal_counts, "group", "left").fillna(0), ["group"]
    ).select(
        "account_id",
        "community_id",
        "community_size",
        F.col("payments").alias("internal_payments"),
        (2 * F.col("payments") / F.col("group_traffic")).alias("cohesion"),
    )
