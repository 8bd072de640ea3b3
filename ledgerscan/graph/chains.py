"""Detect two-hop chains: a monitored payment from A to B, followed by one from B to C some hours later.

C must differ from A, since money returned to the sender is a round trip. A null A or C passes this
check, while a null B or step never matches. Forwarding within the same hour does not count as a chain.

An account can have up to (incoming payments * outgoing payments) chains. Only ``pairs`` enumerates them all. The
other methods avoid pairing the payments of skewed accounts, so their cost stays linear in the ledger size.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.functions.money import Number, exact
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.plans.interval_join import Interval, IntervalJoin, interval_lookup
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.schemas import MONEY
from ledgerscan.sources.scratch import materialize

MAX_STEP_GAP = 24
MIN_FORWARDED_SHARE = 0.9

FIRST_HOP, SECOND_HOP = BOTH_HOPS = (1, 2)
_OTHER_HOP = {FIRST_HOP: SECOND_HOP, SECOND_HOP: FIRST_HOP}

# Payment columns and their aliases for each hop of a chain.
HOP_COLUMNS = ("txn_id", "step", "amount", "nameorig", "namedest")
_HOP_COLUMN_ALIASES = {
    FIRST_HOP: ("txn_id_1", "step_1", "amount_1", "account_a", "account_b"),
    SECOND_HOP: ("txn_id_2", "step_2", "amount_2", "account_b", "account_c"),
}

# The intermediary's counterparty column for each hop.
_COUNTERPARTY = {FIRST_HOP: "account_a", SECOND_HOP: "account_c"}


class Chains:
    """Two-hop chains within ``payments``, or from ``payments`` to ``second_hops`` if provided."""

    def __init__(
        self,
        payments: DataFrame,
        max_step_gap: int = MAX_STEP_GAP,
        second_hops: DataFrame | None = None,
    ):
        outgoing = _as_hops(
            payments if second_hops is None else second_hops, SECOND_HOP
        )
        self._join = _join_hops(
            _as_hops(payments, FIRST_HOP), outgoing, ["account_b"], max_step_gap
        )

    def pairs(self) -> DataFrame:
        """Return one row per chain, with both payments and all three accounts."""
        return _select_pair_columns(self._join.pairs())

    def counts(self, *hops: int) -> DataFrame:
        """Count the chains in which each payment is one of the given ``hops``.

        In each row, ``chains`` is a count of chains through ``account_b`` with the same ``step_gap``, and
        ``hop`` and ``HOP_COLUMNS`` describe their shared payment. A payment can have multiple rows, which
        callers must sum.
        """
        unskewed_pairs = self._join.calm_pairs().withColumn(
            "chains", F.lit(1).cast("long")
        )
        parts = [_select_hop_columns(unskewed_pairs, hops)]
        if self._join.crowded is not None:
            parts += [
                _select_hop_columns(self._count_crowded(hop), [hop]) for hop in hops
            ]
        return reduce(DataFrame.unionByName, parts)

    def _count_crowded(self, hop: int) -> DataFrame:
        """Count chains for skewed accounts as the intermediary's hourly payment counts minus round trips."""
        payments, candidates, interval = _get_skewed_join_inputs(hop, self._join)
        hour_keys = ["account_b", interval.right_step]
        counterparty = _COUNTERPARTY[hop]
        hourly_counts = candidates.groupBy(hour_keys).agg(F.count("*").alias("in_hour"))
        round_trips = candidates.groupBy(
            *hour_keys, F.col(_COUNTERPARTY[_OTHER_HOP[hop]]).alias(counterparty)
        ).count()
        pair_keys = ["account_b", counterparty]
        round_trips = materialize(
            round_trips.join(payments.select(pair_keys).distinct(), pair_keys),
            "returns",
        )
        in_window = interval_lookup(
            payments, hourly_counts, ["account_b"], interval, dense=True
        )
        joined = skew_aware_lookup(
            in_window, round_trips, [*hour_keys, counterparty], "left"
        )
        return joined.withColumn(
            "chains", F.col("in_hour") - F.zeroifnull("count")
        ).filter(F.col("chains") > 0)


class PassThroughChains:
    """Chains whose second hop forwards between ``min_share`` and 100% of a positive first-hop amount.

    The join key includes a log-scale amount bucket, so payments with very different amounts are never compared.
    """

    _KEYS = ["account_b", "size_class"]

    def __init__(
        self,
        payments: DataFrame,
        max_step_gap: int = MAX_STEP_GAP,
        min_share: Number = MIN_FORWARDED_SHARE,
    ):
        if not 0 < min_share < 1:
            raise ValueError(
                f"min_share must lie strictly between 0 and 1, got {min_share}"
            )
        self._log_tolerance = -math.log(min_share)
        self._least_onward = F.ceil(
            F.col("amount_1") * exact(min_share), MONEY.scale
        ).cast(MONEY)
        self._is_passed_on = F.col("amount_2").between(
            F.col("least_onward"), F.col("amount_1")
        )

        positive_payments = payments.filter(F.col("amount") > 0)
        candidate_buckets = F.explode(
            F.sequence(self._size_class("least_onward"), self._size_class("amount_1"))
        )
        incoming = _as_hops(positive_payments, FIRST_HOP).withColumn(
            "least_onward", self._least_onward
        )
        incoming = incoming.withColumn("size_class", candidate_buckets)
        outgoing = _as_hops(positive_payments, SECOND_HOP).withColumn(
            "size_class", self._size_class("amount_2")
        )
        self._join = _join_hops(incoming, outgoing, self._KEYS, max_step_gap)

    def pairs(self) -> DataFrame:
        """Return one row per chain, with both payments and all three accounts.

        For skewed accounts, each first hop's valid forwarded amounts are split into dyadic ranges of 1, 2, 4, ...
        cents, and each second hop joins on the ranges containing its amount, so only matching payments are paired.
        """
        chains = self._join.calm_pairs()
        if self._join.crowded is not None:
            incoming, outgoing = self._join.crowded
            incoming = incoming.withColumn(
                "cents",
                F.explode(
                    _dyadic_ranges_covering(
                        _to_cents("least_onward"), _to_cents("amount_1")
                    )
                ),
            )
            # Upper bound on the width of a payment's forwarded amount range, with a margin for rounding.
            max_width = (
                _to_cents("amount_2") * (1.001 * math.expm1(self._log_tolerance)) + 2
            )
            outgoing = outgoing.withColumn(
                "cents",
                F.explode(_dyadic_ranges_containing(_to_cents("amount_2"), max_width)),
            )
            range_join = _join_hops(
                incoming, outgoing, [*self._KEYS, "cents"], self._join.interval.max_gap
            )
            chains = chains.unionByName(range_join.pairs().drop("cents"))
        return _select_pair_columns(chains.filter(self._is_passed_on))

    def links(self) -> DataFrame:
        """Return the distinct (``account_b``, ``counterparty``) pairs in any chain. ``counterparty`` may be null."""
        counterparties = F.explode(F.array(*_COUNTERPARTY.values())).alias(
            "counterparty"
        )
        parts = [
            self._join.calm_pairs()
            .filter(self._is_passed_on)
            .select("account_b", counterparties)
        ]
        if self._join.crowded is not None:
            parts += [
                self._crowded_in_chains(hop).select("account_b", _COUNTERPARTY[hop])
                for hop in BOTH_HOPS
            ]
        return reduce(DataFrame.union, parts).distinct()

    def _crowded_in_chains(self, hop: int) -> DataFrame:
        """Return the skewed accounts' payments that are the given ``hop`` of any chain. May contain duplicates."""
        payments, candidates, interval = _get_skewed_join_inputs(hop, self._join)
        representatives = materialize(
            self._witnesses(candidates, _OTHER_HOP[hop]), "witnesses"
        )
        if hop == SECOND_HOP:
            representatives = representatives.withColumn(
                "least_onward", self._least_onward
            )
        chains = interval_lookup(
            payments, representatives, self._KEYS, interval, dense=True
        )
        return chains.filter(self._is_passed_on & self._join.differ()).select(
            payments.columns
        )

    def _size_class(self, amount_col: str, tolerances: float = 4) -> Column:
        return F.floor(F.log(amount_col) / (tolerances * self._log_tolerance))

    def _witnesses(self, payments: DataFrame, hop: int) -> DataFrame:
        """Select a few representative payments per hour, sufficient to test whether a chain exists.

        Any match in an amount bucket narrower than the tolerance also matches the bucket's minimum or maximum, so
        only those are needed. Two counterparties are kept per bound, since one may be excluded as a round trip.
        """
        amount = f"amount_{hop}"
        counterparty = _COUNTERPARTY[hop]
        bucket_keys = [*self._KEYS, f"step_{hop}", "slice"]
        bucketed = payments.withColumn(
            "slice", self._size_class(amount, tolerances=0.9)
        )
        bounds = bucketed.groupBy(*bucket_keys, counterparty).agg(
            F.array(F.min(amount), -F.max(amount)).alias("ends")
        )
        rank_window = Window.partitionBy(*bucket_keys, "end").orderBy(
            "signed_amount", counterparty
        )
        return (
            bounds.select(
                *bucket_keys,
                counterparty,
                F.posexplode("ends").alias("end", "signed_amount"),
            )
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") <= 2)
            .select(*bucket_keys, counterparty, F.abs("signed_amount").alias(amount))
        )


def _to_cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("long")


def _range_levels(max_width: Column) -> Column:
    return F.sequence(
        F.lit(0), F.least(F.ceil(F.log2(max_width)), F.lit(60)).cast("int")
    )


def _shift_right(cents: Column, level: Column) -> Column:
    return F.call_function("shiftright", cents, level)


def _range_id(level: Column, index: Column) -> Column:
    """Encode the ``index``-th range of 2^``level`` cents as a single integer: twice its midpoint."""
    return F.call_function("shiftleft", 2 * index + 1, level)


def _dyadic_ranges_covering(min_cents: Column, max_cents: Column) -> Column:
    """Return the minimal set of dyadic ranges that exactly covers ``min_cents`` to ``max_cents``, inclusive."""

    def boundary_ranges(level: Column) -> Column:
        start = -_shift_right(-min_cents, level)
        stop = _shift_right(max_cents + 1, level)
        return F.array(
            F.when((start < stop) & (start % 2 == 1), _range_id(level, start)),
            F.when((start < stop) & (stop % 2 == 1), _range_id(level, stop - 1)),
        )

    return F.array_compact(
        F.flatten(
            F.transform(_range_levels(max_cents - min_cents + 1), boundary_ranges)
        )
    )


def _dyadic_ranges_containing(cents: Column, max_width: Column) -> Column:
    """Return the dyadic range containing ``cents`` for each width up to ``max_width``."""
    return F.transform(
        _range_levels(max_width),
        lambda level: _range_id(level, _shift_right(cents, level)),
    )


def _as_hops(payments: DataFrame, hop: int) -> DataFrame:
    return (
        filter_monitored(payments).select(*HOP_COLUMNS).toDF(*_HOP_COLUMN_ALIASES[hop])
    )


def _join_hops(
    incoming: DataFrame, outgoing: DataFrame, join_keys: list[str], max_step_gap: int
) -> IntervalJoin:
    interval = Interval("step_1", "step_2", 1, max_step_gap)
    return IntervalJoin(
        incoming, outgoing, join_keys, interval, differing=("account_a", "account_c")
    )


def _get_skewed_join_inputs(
    hop: int, join: IntervalJoin
) -> tuple[DataFrame, DataFrame, Interval]:
    """Return the skewed accounts' payments for ``hop``, their candidate matches and the interval to join them on."""
    incoming, outgoing = join.crowded
    return (
        (incoming, outgoing, join.interval)
        if hop == FIRST_HOP
        else (outgoing, incoming, join.interval.reversed())
    )


def _step_gap() -> Column:
    return (F.col("step_2") - F.col("step_1")).alias("step_gap")


def _select_pair_columns(pairs: DataFrame) -> DataFrame:
    first_cols = ("step_1", "account_a", "account_b", "amount_1")
    second_cols = ("step_2", "account_c", "amount_2")
    return pairs.select("txn_id_1", "txn_id_2", *first_cols, *second_cols, _step_gap())


def _select_hop_columns(chains: DataFrame, hops: Sequence[int]) -> DataFrame:
    def hop_columns(hop: int) -> list[Column]:
        payment_cols = (
            F.col(alias).alias(name)
            for alias, name in zip(_HOP_COLUMN_ALIASES[hop], HOP_COLUMNS)
        )
        return [F.lit(hop).alias("hop"), *payment_cols]

    # Select a single hop directly so Spark can prune the columns that the caller doesn't use.
    columns = (
        hop_columns(hops[0])
        if len(hops) == 1
        else [F.inline(F.array([F.struct(hop_columns(h)) for h in hops]))]
    )
    return chains.select(*columns, "account_b", _step_gap(), "chains")
