"""Tests for graph analyses on synthetic graphs with known results, including high-degree accounts."""

import math
import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.graph import communities, funding, tracing
from ledgerscan.graph.chains import Chains, PassThroughChains
from ledgerscan.graph.communities import account_communities
from ledgerscan.graph.networks import laundering_networks
from ledgerscan.graph.paths import layering_chains, find_round_trips
from ledgerscan.graph.risk import propagate_risk
from ledgerscan.graph.tracing import trace_fraud_funds
from ledgerscan.operators.casework import intermediary_summary
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.queries import inputs
from ledgerscan.queries.investigation import TRACE_FRAUD_FUNDS_SQL
from tests.support import (
    Payment,
    assert_matches_sql,
    assert_same_rows,
    ledger,
    money,
    collect_rows,
    get_shared_data_dir,
)

# Joining this many inbound and outbound payments at a hub would take 2.5 billion comparisons.
PAYMENTS_PER_KIND = 50_000


def make_hub_payments(
    spark: SparkSession, sender_expr: str, receiver_expr: str, out_step: int
) -> DataFrame:
    """Build payments into HUB at step 1 and out at ``out_step``. Counterparties are SQL expressions over ``id``."""
    is_inbound = f"id < {PAYMENTS_PER_KIND}"
    return spark.range(2 * PAYMENTS_PER_KIND).selectExpr(
        "id AS txn_id",
        f"bigint(if({is_inbound}, 1, {out_step})) AS step",
        "'TRANSFER' AS type",
        "CAST(100 AS decimal(18,2)) AS amount",
        f"if({is_inbound}, {sender_expr}, 'HUB') AS nameorig",
        f"if({is_inbound}, 'HUB', {receiver_expr}) AS namedest",
        "int(id = 7) AS isfraud",
    )


@pytest.fixture
def relay_hub(spark) -> DataFrame:
    return make_hub_payments(spark, "concat('IN', id)", "concat('OUT', id)", out_step=2)


def test_counts_hub_chains_without_enumerating_them(relay_hub):
    summary = intermediary_summary(Chains(relay_hub))
    assert collect_rows(summary, "account_id", "chain_count", "source_accounts") == [
        ("HUB", PAYMENTS_PER_KIND**2, PAYMENTS_PER_KIND)
    ]


def test_finds_hub_network_and_trace_without_enumerating_chains(relay_hub):
    networks = (
        laundering_networks(relay_hub).select("network_id", "network_size").distinct()
    )
    assert collect_rows(networks) == [("HUB", 2 * PAYMENTS_PER_KIND + 1)]
    assert collect_rows(trace_fraud_funds(relay_hub).groupBy("hop_count").count()) == [
        (0, 1),
        (1, PAYMENTS_PER_KIND),
    ]


def test_prunes_dead_end_paths_through_hub(relay_hub):
    assert layering_chains(relay_hub).isEmpty()
    assert find_round_trips(relay_hub).isEmpty()


def test_prunes_paths_that_only_return_to_hub(relay_hub):
    return_payments = relay_hub.filter("nameorig = 'HUB'").withColumns(
        {
            "txn_id": -F.col("txn_id"),
            "step": F.col("step") + 1,
            "nameorig": F.col("namedest"),
            "namedest": F.lit("HUB"),
        }
    )
    assert layering_chains(relay_hub.union(return_payments)).isEmpty()


@pytest.mark.parametrize(
    ("counterparty", "out_step"), [("string(id)", 1), ("'PARTNER'", 2)]
)
def test_hub_without_chains_avoids_join_explosion(spark, counterparty, out_step):
    assert (
        Chains(make_hub_payments(spark, counterparty, counterparty, out_step))
        .pairs()
        .isEmpty()
    )


def test_hub_one_cent_below_pass_through_threshold_avoids_join_explosion(relay_hub):
    adjusted_amount = F.when(F.col("nameorig") == "HUB", F.lit(money(89.99))).otherwise(
        F.col("amount")
    )
    assert (
        PassThroughChains(relay_hub.withColumn("amount", adjusted_amount))
        .pairs()
        .isEmpty()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("seed", range(2))
def test_hub_pass_through_links_match_brute_force(spark, seed):
    rng = random.Random(seed)

    def make_random_payment(hub: str) -> tuple:
        accounts = rng.sample([hub, rng.choice(["A", "A", "B", "C", None])], 2)
        return (
            rng.choice([1, 2, 2, 26]),
            rng.choice([89.99, 90, 91, 95, 99.99, 100, 100.01, 111.12]),
            *accounts,
        )

    payments = [
        make_random_payment(f"HUB{hub}") for hub in range(60) for _ in range(16)
    ]
    expected = {
        (b, counterparty)
        for in_step, in_amount, a, b in payments
        for out_step, out_amount, sender, c in payments
        if b is not None
        and b == sender
        and 1 <= out_step - in_step <= 24
        and (a is None or a != c)
        if 9 * money(in_amount) <= 10 * money(out_amount) <= 10 * money(in_amount)
        for counterparty in (a, c)
    }
    assert_same_rows(
        PassThroughChains(ledger(spark, *payments)).links().collect(), expected
    )


def test_round_trip_is_reported_from_origin_regardless_of_highest_degree_account(spark):
    cycle = [
        (1, 100, "A", "B"),
        (25, 99, "B", "C"),
        (49, 98, "C", "D"),
        (73, 97, "D", "A"),
    ]
    for hub in "AC":
        payments = ledger(spark, *cycle, (500, 1, hub, "X"), (74, 1, "D", "A"))
        assert collect_rows(
            find_round_trips(payments), "txn_path", "account_id", "elapsed_hours"
        ) == [("1>2>3>4", "A", 72)]


def test_traces_full_path_with_hundreds_of_hops(spark, monkeypatch):
    monkeypatch.setattr(tracing, "ITERATIONS_BEFORE_SHORTCUTS", 0)
    payments = [
        Payment(hop, 5, f"M{hop}", f"M{hop + 1}", fraud=int(hop in (0, 100)))
        for hop in range(300)
    ]
    expected = [(hop + 1, hop, 1) for hop in range(100)] + [
        (hop + 101, hop, 101) for hop in range(200)
    ]
    assert (
        collect_rows(
            trace_fraud_funds(ledger(spark, *payments)),
            "txn_id",
            "hop_count",
            "source_txn_id",
        )
        == expected
    )


def test_shortcuts_preserve_hop_counts_and_sources(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(tracing, "ITERATIONS_BEFORE_SHORTCUTS", 0)
    assert_matches_sql(
        trace_fraud_funds(inputs.payments(spark, awkward_dir)),
        TRACE_FRAUD_FUNDS_SQL,
        awkward_dir,
    )


def test_risk_propagation_is_weighted_by_amount(spark):
    payments = ledger(
        spark,
        Payment(1, 5, "VICTIM", "MULE", fraud=1),
        (2, 30, "MULE", "X"),
        (2, 10, "MULE", "Y"),
    )
    scores = dict(
        collect_rows(
            propagate_risk(payments, iterations=2, damping=0.5),
            "account_id",
            "risk_score",
        )
    )
    assert scores == {"VICTIM": 0, "MULE": 0.5, "X": 0.1875, "Y": 0.0625}


def test_rings_sharing_cash_agent_form_separate_communities(spark):
    rings = [
        [f"RING{ring}-{member}" for member in range(size)]
        for ring, size in enumerate([3, 4, 5, 6, 8, 10])
    ]
    ring_payments = [
        (1, 5, ring[i - 1], ring[i]) for ring in rings for i in range(len(ring))
    ] * 2
    customers = [account for ring in rings for account in ring] + [
        f"CUSTOMER{i}" for i in range(3000)
    ]
    payments = ledger(
        spark, *ring_payments, *((2, 5, account, "AGENT") for account in customers)
    )
    by_community = (
        account_communities(payments)
        .filter("community_size > 1")
        .groupBy("community_id")
    )
    assert collect_rows(
        by_community.agg(F.sort_array(F.collect_list("account_id")))
    ) == [(ring[0], ring) for ring in rings]


def test_rings_are_not_merged_into_small_agent_community(spark):
    rings = [[f"RING{ring}-{member}" for member in range(6)] for ring in range(2)]
    customers = [f"CUSTOMER{i}" for i in range(50)]
    ring_payments = [(1, 5, ring[i - 1], ring[i]) for ring in rings for i in range(6)]
    cash_outs = [
        (2, 5, account, "AGENT") for account in [*rings[0], *rings[1], *customers]
    ]
    community_sizes = account_communities(
        ledger(spark, *ring_payments, *cash_outs)
    ).select("community_id", "community_size")
    assert collect_rows(community_sizes.distinct()) == [
        ("AGENT", 51),
        ("RING0-0", 6),
        ("RING1-0", 6),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_community_metrics_match_recomputed_values(spark, awkward_dir):
    payments = inputs.payments(spark, awkward_dir)
    edges = collect_rows(
        filter_monitored(payments).filter("nameorig <> namedest"),
        "nameorig",
        "namedest",
    )
    rows = account_communities(payments).collect()
    community_by_account = {row.account_id: row.community_id for row in rows}
    members = defaultdict(list)
    for account, community in community_by_account.items():
        members[community].append(account)
    internal_counts = Counter(
        community_by_account[a]
        for a, b in edges
        if community_by_account[a] == community_by_account[b]
    )
    total_degree = Counter(
        community_by_account[account] for edge in edges for account in edge
    )

    assert sorted(row.account_id for row in rows) == sorted(
        {account for edge in edges for account in edge}
    )
    for row in rows:
        community = row.community_id
        assert (community, row.community_size) == (
            min(members[community]),
            len(members[community]),
        )
        assert row.internal_payments == internal_counts[community]
        assert row.cohesion == pytest.approx(
            2 * internal_counts[community] / total_degree[community]
        )


def make_bulk_payments(
    spark: SparkSession, *kinds: tuple[int, float, str, str]
) -> DataFrame:
    """Build ``PAYMENTS_PER_KIND`` payments per (step, amount, sender, receiver), with accounts as SQL over ``id``."""
    values = ", ".join(
        f"{PAYMENTS_PER_KIND} * {i} + id + 10, {step}L, CAST({amount} AS decimal(18,2)), {sender_expr}, {receiver_expr}"
        for i, (step, amount, sender_expr, receiver_expr) in enumerate(kinds)
    )
    stack_expr = (
        f"stack({len(kinds)}, {values}) AS (txn_id, step, amount, nameorig, namedest)"
    )
    return spark.range(PAYMENTS_PER_KIND).selectExpr(stack_expr, "'TRANSFER' AS type")


def test_high_volume_pair_without_round_trips_deduplicates_to_three_hops(
    spark, scratch_rows
):
    payments = make_bulk_payments(
        spark, (60, 5, "'A'", "'B'"), (10, 5, "'B'", "'A'"), (110, 5, "'B'", "'A'")
    )
    assert find_round_trips(payments).isEmpty()
    assert max(row_count for _, row_count in scratch_rows) == 3


def test_fan_out_returning_to_origin_avoids_join_explosion(spark, scratch_rows):
    mule_expr = "concat('M', id)"
    payments = make_bulk_payments(
        spark,
        (1, 5, "'A'", "'HUB'"),
        (2, 5, "'HUB'", mule_expr),
        (3, 5, mule_expr, "'A'"),
    )
    assert layering_chains(payments).isEmpty()
    assert max(row_count for _, row_count in scratch_rows) <= 3 * PAYMENTS_PER_KIND + 2


def test_near_miss_amounts_at_hub_are_not_joined(spark, scratch_rows):
    bulk = make_bulk_payments(
        spark,
        (1, 100, "concat('IN', id)", "'HUB'"),
        (2, 85, "'HUB'", "concat('OUT', id)"),
    )
    payments = bulk.unionByName(
        ledger(spark, (1, 86, "X", "HUB"), (2, 99, "HUB", "Y")).select(bulk.columns)
    )
    pair_counts = (
        PassThroughChains(payments).pairs().groupBy("amount_1", "amount_2").count()
    )
    assert collect_rows(pair_counts) == [
        (money(86), money(85), PAYMENTS_PER_KIND),
        (money(100), money(99), PAYMENTS_PER_KIND),
    ]
    assert max(row_count for _, row_count in scratch_rows) <= 3 * PAYMENTS_PER_KIND


def test_lists_four_hop_chains_and_subchains_for_each_repeated_payment(spark):
    chain_payments = [
        (1, 100, "A", "B"),
        (25, 90, "B", "C"),
        (26, 80, "C", "D"),
        (50, 70, "D", "E"),
        (50, 60, "D", "E"),
    ]
    late_or_cyclic_payments = [(51, 5, "D", "F"), (27, 5, "D", "B")]
    assert collect_rows(
        layering_chains(ledger(spark, *chain_payments, *late_or_cyclic_payments))
    ) == [
        ("1>2>3", 3, "A", "D", money(100), money(80), 25),
        ("1>2>3>4", 4, "A", "E", money(100), money(70), 49),
        ("1>2>3>5", 4, "A", "E", money(100), money(60), 49),
        ("2>3>4", 3, "B", "E", money(90), money(70), 25),
        ("2>3>5", 3, "B", "E", money(90), money(60), 25),
    ]


def test_communities_merge_until_convergence(spark, scratch_rows):
    account_communities(inputs.payments(spark, get_shared_data_dir("sf0.1")))
    merge_counts = [row_count for label, row_count in scratch_rows if label == "merges"]
    assert len(merge_counts) > 7 and all(merge_counts[:-1]) and merge_counts[-1] == 0


def test_levels_with_few_merges_do_not_rewrite_graph(spark, scratch_rows):
    ring_payments = [
        (1, 5, f"RING{member}", f"RING{(member + 1) % 16}") for member in range(16)
    ]
    account_communities(
        ledger(
            spark,
            *ring_payments,
            *((2, 5, f"CUSTOMER{i}", "AGENT") for i in range(3000)),
        )
    )
    merge_indices = [
        i for i, (label, _) in enumerate(scratch_rows) if label == "merges"
    ]
    assert len(merge_indices) > 2
    assert max(
        row_count for _, row_count in scratch_rows[merge_indices[0] : merge_indices[-1]]
    ) <= len(ring_payments)


def brute_force_communities(
    edges: list[tuple[str, str]], tie_breakers: dict[str, int], min_affinity: float
) -> list[tuple]:
    """Return the expected ``account_communities`` rows, recomputing all weights and strengths at each level."""
    edge_counts = Counter(tuple(sorted(edge)) for edge in edges)
    degree = Counter(account for edge in edges for account in edge)
    group_by_account = {account: account for account in degree}
    while True:
        weights, strength, candidates = Counter(), Counter(), defaultdict(list)
        for (a, b), count in edge_counts.items():
            weight = math.ceil(count / max(degree[a], degree[b]) * 1_000_000)
            for src, dst in (
                (group_by_account[a], group_by_account[b]),
                (group_by_account[b], group_by_account[a]),
            ):
                weights[src, dst] += weight
                strength[src] += weight
        rank = {
            group: (total, tie_breakers[group], group)
            for group, total in strength.items()
        }
        for (src, dst), weight in weights.items():
            affinity = weight / (math.sqrt(strength[src]) * math.sqrt(strength[dst]))
            if src != dst and affinity >= min_affinity:
                candidates[src].append((affinity, rank[dst]))
        proposed_merges = {
            src: max(options)[1][2]
            for src, options in candidates.items()
            if max(options)[1] > rank[src]
        }
        if not proposed_merges:
            break
        accepted_merges = {
            src: dst
            for src, dst in proposed_merges.items()
            if dst not in proposed_merges
        }
        group_by_account = {
            account: accepted_merges.get(group, group)
            for account, group in group_by_account.items()
        }
    internal_counts = Counter(
        group_by_account[a]
        for a, b in edges
        if group_by_account[a] == group_by_account[b]
    )
    rows = []
    for group in set(group_by_account.values()):
        members = [
            account
            for account in group_by_account
            if group_by_account[account] == group
        ]
        cohesion = (
            2 * internal_counts[group] / sum(degree[account] for account in members)
        )
        rows += [
            (account, min(members), len(members), internal_counts[group], cohesion)
            for account in members
        ]
    return rows


@pytest.mark.parametrize(
    ("bystanders", "bitmap_words"), [(0, communities.BITMAP_WORDS), (280, 1)]
)
def test_communities_with_pending_merges_match_brute_force(
    spark, monkeypatch, bystanders, bitmap_words
):
    monkeypatch.setattr(communities, "BITMAP_WORDS", bitmap_words)
    rng = random.Random(5)
    edges = [tuple(f"A{i}" for i in rng.sample(range(300), 2)) for _ in range(600)]
    edges += edges[:40] + [(f"CUSTOMER{i}", "AGENT") for i in range(bystanders)]
    payments = ledger(spark, *((1, 5, *edge) for edge in edges))
    accounts = payments.selectExpr("explode(array(nameorig, namedest)) AS account")
    tie_breakers = dict(accounts.select("account", F.xxhash64("account")).collect())
    assert_same_rows(
        account_communities(payments, 0.08).collect(),
        brute_force_communities(edges, tie_breakers, 0.08),
    )


def test_source_of_funds_matches_fifo_allocation(spark, monkeypatch):
    monkeypatch.setattr(funding, "RUN_BITS", 6)
    rng = random.Random(3)
    payments = [
        (rng.randint(1, 6), rng.choice([1, 2, 3, 40]), *rng.sample("ABC", 2))
        for _ in range(300)
    ]
    queues, expected = defaultdict(deque), []
    for txn_id, (step, amount, sender, receiver) in sorted(
        enumerate(payments, start=1), key=lambda p: p[1][0]
    ):
        queues[receiver].extend([(txn_id, step, sender)] * amount)
        for _ in range(amount):
            if queues[sender] and queues[sender][0][1] < step:
                source_id, source_step, source_account = queues[sender].popleft()
                expected.append(
                    (txn_id, source_id, sender, source_account, step - source_step)
                )
    expected = [
        (*match[:4], money(units), match[4])
        for match, units in Counter(expected).items()
    ]
    assert_same_rows(
        funding.source_of_funds(ledger(spark, *payments)).collect(), expected
    )
