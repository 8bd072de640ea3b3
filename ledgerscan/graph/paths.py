"""Multi-hop payment routes: layering through several intermediaries, and round trips.

On a route each payment's receiver sends the next payment 1 to ``max_step_gap`` hours later. Amounts
aren't compared, so all payments with the same sender, receiver and hour are collapsed into one hop for the
search. Only matching routes are then expanded into every combination of their payments.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.graph.chains import (
    FIRST_HOP,
    HOP_COLUMNS,
    MAX_STEP_GAP,
    SECOND_HOP,
    Chains,
)
from ledgerscan.operators.filters import (
    MONITORED_TYPES,
    filter_between_distinct_accounts,
)
from ledgerscan.plans.interval_join import Interval, IntervalJoin
from ledgerscan.plans.skew import skew_aware_lookup, salted_join
from ledgerscan.sources.scratch import IterationState, materialize, materialize_result

_HOP = ["step", "nameorig", "namedest"]
_MAX_ROUND_TRIP_HOPS = 4


def layering_chains(
    payments: DataFrame,
    max_step_gap: int = MAX_STEP_GAP,
    min_hops: int = 3,
    max_hops: int = 4,
) -> DataFrame:
    """Find every route of ``min_hops`` to ``max_hops`` payments whose accounts are all non-null and distinct.

    Sub-routes of a longer route are also returned if they are long enough. Routes shorter than ``min_hops``
    are built only from hops whose receiver goes on to pay a third account.
    """
    if not 2 <= min_hops <= max_hops:
        raise ValueError(
            f"Need 2 <= min_hops <= max_hops, got {min_hops} and {max_hops}"
        )
    search = partial(
        _find_open_routes,
        max_step_gap=max_step_gap,
        min_hops=min_hops,
        max_hops=max_hops,
    )
    first_leg, last_leg = _leg_at(1), _leg_at(-1)
    return _find_routes(payments, search, max_hops).select(
        *_route_id_columns(),
        F.col("start").alias("origin_account"),
        F.col("end").alias("final_account"),
        first_leg["amount"].alias("first_amount"),
        last_leg["amount"].alias("last_amount"),
        (last_leg["step"] - first_leg["step"]).alias("elapsed_hours"),
    )


def find_round_trips(
    payments: DataFrame, max_step_gap: int = MAX_STEP_GAP
) -> DataFrame:
    """Find every route of two to four payments that returns to its first sender through distinct accounts.

    Each cycle is found from its highest-degree account, as an outbound and a return route of at most two hops
    each (Chiba and Nishizeki, 1985). Two hops are then joined only through an account that ranks below one of its
    two neighbours by degree. For m hops this yields at most about m^1.5 routes, and none through a lone hub.
    """
    search = partial(_find_cycles, max_step_gap=max_step_gap)
    first_leg, last_leg = _leg_at(1), _leg_at(-1)
    return _find_routes(payments, search, _MAX_ROUND_TRIP_HOPS).select(
        *_route_id_columns(),
        first_leg["nameorig"].alias("account_id"),
        first_leg["amount"].alias("sent_amount"),
        last_leg["amount"].alias("returned_amount"),
        (last_leg["step"] - first_leg["step"]).alias("elapsed_hours"),
    )


def _find_routes(
    payments: DataFrame, search: Callable[[DataFrame], DataFrame], max_hops: int
) -> DataFrame:
    """Run ``search`` on the first payment of each hop, then expand the routes to include the remaining payments."""
    payments = filter_between_distinct_accounts(payments)
    aggregated_hops = payments.groupBy(_HOP).agg(
        F.min("txn_id").alias("txn_id"),
        F.min_by("amount", "txn_id").alias("amount"),
        F.count("*").alias("payments"),
    )
    hops = materialize(aggregated_hops, "hops").withColumn(
        "type", F.lit(MONITORED_TYPES[0])
    )
    state = IterationState("routes")
    routes = state.save_result(
        payments.sparkSession, lambda: search(hops).select("start", "end", "legs")
    )

    route_hop_ids = routes.select(F.explode("legs.txn_id").alias("hop_id")).distinct()
    repeated_hops = hops.filter(F.col("payments") > 1).select(
        *_HOP, F.col("txn_id").alias("hop_id")
    )
    repeated_hops = materialize(
        repeated_hops.join(route_hop_ids, "hop_id"), "repeated-hops"
    )
    if repeated_hops.isEmpty():
        return routes
    hop_payments = materialize(
        skew_aware_lookup(payments, repeated_hops, _HOP).select(
            "hop_id", _as_leg().alias("choice")
        ),
        "choices",
    )
    for position in range(max_hops):
        routes = state.save(
            _expand_leg_payments(routes, position, repeated_hops, hop_payments)
        )
    return routes


def _expand_leg_payments(
    routes: DataFrame, position: int, repeated_hops: DataFrame, hop_payments: DataFrame
) -> DataFrame:
    """Expand each route into one row per payment of its hop at ``position``."""
    keyed_routes = routes.withColumn("hop_id", F.get("legs", position)["txn_id"])
    updated_legs = F.transform(
        "legs",
        lambda leg, index: F.when(index == position, F.col("choice")).otherwise(leg),
    )
    expanded = salted_join(
        keyed_routes.dropna(subset=["hop_id"]), hop_payments, ["hop_id"]
    ).withColumn("legs", updated_legs)
    unchanged = skew_aware_lookup(
        keyed_routes, repeated_hops.select("hop_id"), ["hop_id"], "left_anti"
    )
    return unchanged.select(routes.columns).unionByName(expanded.select(routes.columns))


def _find_open_routes(
    hops: DataFrame, max_step_gap: int, min_hops: int, max_hops: int
) -> DataFrame:
    def find_chained_hops() -> DataFrame:
        return (
            Chains(hops, max_step_gap)
            .counts(FIRST_HOP, SECOND_HOP)
            .select("hop", *HOP_COLUMNS)
            .distinct()
        )

    chained_hops = materialize_result(
        hops.sparkSession, find_chained_hops, "chained-hops"
    )
    first_hops, second_hops = (
        _as_routes(chained_hops.filter(F.col("hop") == hop))
        for hop in (FIRST_HOP, SECOND_HOP)
    )
    routes, results = first_hops, []
    for length in range(2, max_hops + 1):
        routes = _extend_routes(
            routes,
            first_hops if length < min_hops else second_hops,
            (1, max_step_gap),
            ending="elsewhere",
        )
        routes = routes.filter(~F.array_contains("legs.nameorig", F.col("end")))
        if length < max_hops:
            routes = materialize(routes, "routes")
        if length >= min_hops:
            results.append(routes)
    return reduce(DataFrame.unionByName, results)


def _find_cycles(hops: DataFrame, max_step_gap: int) -> DataFrame:
    """Find cycles, also joining hops backward in time because any account may have sent the earliest payment."""
    gap_bounds = ((1 - _MAX_ROUND_TRIP_HOPS) * max_step_gap, max_step_gap)
    ranked_hops = materialize(_with_ranks(hops.select(*HOP_COLUMNS)), "ranked-hops")
    routes = _as_routes(ranked_hops, start="sender", end="receiver")
    rank_decreases = F.col("start") > F.col("end")
    rank_increases = F.col("start") < F.col("end")

    outbound_routes = materialize(
        _extend_routes(routes.filter(rank_decreases), routes, gap_bounds).filter(
            ~rank_increases
        ),
        "ways-out",
    )
    return_routes = (
        _extend_routes(routes, routes.filter(rank_increases), gap_bounds)
        .unionByName(routes)
        .filter(rank_increases)
    )
    longer_cycles = _extend_routes(
        outbound_routes.filter(rank_decreases),
        materialize(return_routes, "ways-back"),
        gap_bounds,
        ending="at_start",
    )
    cycles = outbound_routes.filter(F.col("start") == F.col("end")).unionByName(
        longer_cycles
    )

    steps, length = F.col("legs.step"), F.size("legs")
    step_gaps = F.transform(
        steps, lambda step, position: F.get(steps, (position + 1) % length) - step
    )
    has_valid_gaps = (
        F.size(F.filter(step_gaps, lambda gap: gap.between(1, max_step_gap)))
        == length - 1
    )
    has_distinct_senders = F.size(F.array_distinct("legs.nameorig")) == length
    return cycles.filter(has_valid_gaps & has_distinct_senders).withColumn(
        "legs", F.sort_array("legs")
    )


def _with_ranks(hops: DataFrame) -> DataFrame:
    """Keep hops between accounts that both send and receive, adding each endpoint as a struct that sorts by degree."""
    endpoints = hops.unpivot([], ["nameorig", "namedest"], "side", "account")
    degrees = endpoints.groupBy("account").agg(
        F.count("*").alias("traffic"),
        F.count_if(F.col("side") == "nameorig").alias("sent"),
    )
    two_way_accounts = materialize(
        degrees.filter(F.col("sent").between(1, F.col("traffic") - 1)),
        "two-way-accounts",
    )
    ranked_hops = hops
    for account_column, rank_column in (
        ("nameorig", "sender"),
        ("namedest", "receiver"),
    ):
        ranks = two_way_accounts.select(
            F.col("account").alias(account_column),
            F.struct("traffic", "account").alias(rank_column),
        )
        ranked_hops = skew_aware_lookup(
            ranked_hops, ranks, [account_column], measure_on=hops
        )
    return ranked_hops


def _as_routes(
    hops: DataFrame, start: str = "nameorig", end: str = "namedest"
) -> DataFrame:
    return hops.select(
        F.col(start).alias("start"),
        F.col(end).alias("end"),
        F.col("step").alias("first_step"),
        F.col("step").alias("last_step"),
        F.array(_as_leg()).alias("legs"),
    )


def _extend_routes(
    routes: DataFrame,
    next_routes: DataFrame,
    gap_bounds: tuple[int, int],
    ending: Literal["anywhere", "at_start", "elsewhere"] = "anywhere",
) -> DataFrame:
    """Extend each route with the ``next_routes`` that start where it ends, keeping results that match ``ending``."""
    head = routes.select(
        "start",
        F.col("end").alias("via"),
        "first_step",
        F.col("last_step").alias("arrival"),
        "legs",
    )
    tail = next_routes.withColumnsRenamed(
        {"start": "via", "first_step": "departure", "legs": "more_legs"}
    )
    join_keys, unequal_columns = ["via"], None
    if ending == "at_start":
        tail = tail.withColumn("start", F.col("end"))
        join_keys = ["via", "start"]
    elif ending == "elsewhere":
        unequal_columns = ("start", "end")
    joined = IntervalJoin(
        head,
        tail,
        join_keys,
        Interval("arrival", "departure", *gap_bounds),
        unequal_columns,
    ).pairs()
    return joined.select(
        "start",
        "end",
        "first_step",
        "last_step",
        F.concat("legs", "more_legs").alias("legs"),
    )


def _as_leg() -> Column:
    return F.struct("step", "txn_id", "amount", "nameorig")


def _leg_at(position: int) -> Column:
    return F.element_at("legs", position)


def _route_id_columns() -> list[Column]:
    txn_path = F.array_join(F.col("legs.txn_id").cast("array<string>"), ">")
    return [txn_path.alias("txn_path"), F.size("legs").alias("hop_count")]
