"""Rapid movement detection: funds forwarded by an intermediary soon after they arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.money import Number
from ledgerscan.graph.chains import (
    MAX_STEP_GAP,
    MIN_FORWARDED_SHARE,
    Chains,
    PassThroughChains,
)
from ledgerscan.rules.alerts import RAPID_MOVEMENT, as_alerts
from ledgerscan.schemas import MONEY


@dataclass(frozen=True)
class RapidMovementRule:
    """Flags the first sender of every chain A to B to C whose hops are at most ``max_step_gap`` hours apart.

    Amounts aren't compared, and a payment raises one alert for each payment that follows it, so the same
    funds can be flagged many times.
    """

    max_step_gap: int = MAX_STEP_GAP

    def __post_init__(self) -> None:
        if self.max_step_gap < 1:
            raise ValueError(
                f"max_step_gap must be at least 1, got {self.max_step_gap}"
            )

    def evidence(self, payments: DataFrame, chains: Chains | None = None) -> DataFrame:
        """Return both payments and all three accounts of each chain, reusing the payments' ``chains`` if given."""
        return (
            (chains or Chains(payments, self.max_step_gap))
            .pairs()
            .withColumn("rule", F.lit(RAPID_MOVEMENT))
        )

    def alerts(self, payments: DataFrame) -> DataFrame:
        """Return one alert per chain, for the amount of its first payment."""
        return self.explain(self.evidence(payments))

    def explain(self, chains: DataFrame) -> DataFrame:
        """Convert each row of ``chains`` to an alert."""
        return as_alerts(
            chains,
            RAPID_MOVEMENT,
            account="account_a",
            amount="amount_1",
            count=F.lit(2),
            intermediary=F.col("account_b"),
            receiver=F.col("account_c"),
            hours=F.col("step_gap"),
        )

    def pass_through_chains(
        self, payments: DataFrame, min_share: Number = MIN_FORWARDED_SHARE
    ) -> DataFrame:
        """Find chains that forward nearly the full amount, typical of a money mule keeping a small commission."""
        chains = PassThroughChains(payments, self.max_step_gap, min_share).pairs()
        return chains.select(
            "txn_id_1",
            "txn_id_2",
            "account_a",
            "account_b",
            "account_c",
            "amount_1",
            "amount_2",
            "step_gap",
            (F.col("amount_2").cast("double") / F.col("amount_1")).alias(
                "forwarded_share"
            ),
        )

    def priority_scores(self, payments: DataFrame) -> DataFrame:
        """Score each chain by amount and speed, so analysts can review the highest-risk chains first.

        ``moved_amount`` is the upper bound on funds transferred across both hops. The score divides it by the
        square root of the elapsed hours: an amount forwarded in one hour scores the same as twice that in four.
        """
        both_positive = (F.col("amount_1") > 0) & (F.col("amount_2") > 0)
        moved_amount = (
            F.when(both_positive, F.least("amount_1", "amount_2"))
            .otherwise(0)
            .cast(MONEY)
        )
        return self.evidence(payments).select(
            "txn_id_1",
            "txn_id_2",
            F.col("account_a").alias("account_id"),
            "step_gap",
            moved_amount.alias("moved_amount"),
            (moved_amount / F.sqrt("step_gap")).alias("score"),
        )
