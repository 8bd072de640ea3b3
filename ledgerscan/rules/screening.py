"""Apply all four detection rules to a ledger."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.money import Number, total
from ledgerscan.graph.chains import FIRST_HOP, Chains
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.operators.senders import build_sender_history
from ledgerscan.rules.alerts import (
    DORMANT_ACTIVITY,
    RAPID_MOVEMENT,
    STRUCTURING,
    VELOCITY_SPIKE,
    combine_alerts,
)
from ledgerscan.rules.dormancy import DormancyRule
from ledgerscan.rules.rapid_movement import RapidMovementRule
from ledgerscan.rules.structuring import StructuringRule
from ledgerscan.rules.velocity import VelocityRule
from ledgerscan.schemas import MONEY_GRAND_TOTAL, require_columns
from ledgerscan.session import run_concurrently
from ledgerscan.sources.scratch import materialize

RULE_INPUT_COLUMNS = ("txn_id", "step", "type", "amount", "nameorig", "namedest")


@dataclass(frozen=True)
class RuleSet:
    """Threshold configuration for the four built-in rules."""

    structuring: StructuringRule = StructuringRule()
    velocity: VelocityRule = VelocityRule()
    dormancy: DormancyRule = DormancyRule()
    rapid_movement: RapidMovementRule = RapidMovementRule()

    @classmethod
    def from_settings(cls, settings: Mapping[str, Mapping[str, Number]]) -> "RuleSet":
        """Build a rule set that overrides default thresholds, e.g. ``{"velocity": {"percentile": 99}}``."""
        defaults = vars(cls())
        if unknown_rules := sorted(set(settings) - set(defaults)):
            raise ValueError(
                f"Unknown rules {unknown_rules}; the rules are {list(defaults)}"
            )
        return cls(
            **{name: replace(defaults[name], **settings[name]) for name in settings}
        )


class Screening:
    """One run of a ``RuleSet`` over ``payments``, from which alerts and their supporting views are derived.

    The constructor runs the shared work eagerly: it materializes ``senders``, the ``build_sender_history``
    output used by the velocity and dormancy rules, computes the exact ``velocity_threshold`` (``None`` if there
    are no senders), and identifies the accounts that ``chains`` must treat as hot keys.
    ``payments`` is scanned several times, so it should be a materialized table rather than an expensive query.
    """

    def __init__(self, payments: DataFrame, rules: RuleSet = RuleSet()):
        require_columns(payments, RULE_INPUT_COLUMNS, "the payments")
        self.payments = filter_monitored(payments)
        self.rules = rules
        spark = payments.sparkSession

        def compute_sender_stats() -> tuple[DataFrame, pa.Table]:
            sender_history = materialize(
                build_sender_history(payments), "sender-history"
            )
            return sender_history, rules.velocity.measure(sender_history).toArrow()

        (self.senders, threshold_table), self.chains = run_concurrently(
            spark,
            compute_sender_stats,
            lambda: Chains(payments, rules.rapid_movement.max_step_gap),
        )
        self.velocity_threshold: Decimal | None = next(
            iter(threshold_table["unrounded"].to_pylist()), None
        )
        self.structuring_hits = rules.structuring.hits(payments)
        self.velocity_hits = rules.velocity.hits(
            self.senders, spark.createDataFrame(threshold_table)
        )
        self.dormancy_hits = rules.dormancy.hits(self.senders)

    def alerts_by_rule(self) -> dict[str, DataFrame]:
        """Return each rule's alerts, keyed by rule code."""
        return {
            **self._sender_alerts(),
            RAPID_MOVEMENT: self.rules.rapid_movement.explain(self.chains.pairs()),
        }

    def alerts(self) -> DataFrame:
        """Return the union of all four rules' alerts, in the alert schema."""
        return combine_alerts(*self.alerts_by_rule().values())

    def tallies(self) -> DataFrame:
        """Compute ``aggregate_alerts`` of ``alerts`` without enumerating the chains of high-volume intermediaries."""
        chain_totals = self.chains.counts(FIRST_HOP).select(
            F.col("nameorig").alias("account_id"),
            F.lit(RAPID_MOVEMENT).alias("rule"),
            F.col("chains").alias("alert_count"),
            (F.col("amount") * F.col("chains")).alias("alert_amount"),
        )
        sender_alerts = combine_alerts(*self._sender_alerts().values()).withColumn(
            "alert_count", F.lit(1)
        )
        return _sum_by_account_and_rule(
            sender_alerts.select(chain_totals.columns).unionByName(chain_totals)
        )

    def _sender_alerts(self) -> dict[str, DataFrame]:
        return {
            STRUCTURING: self.rules.structuring.explain(self.structuring_hits),
            VELOCITY_SPIKE: self.rules.velocity.explain(self.velocity_hits),
            DORMANT_ACTIVITY: self.rules.dormancy.explain(self.dormancy_hits),
        }


def aggregate_alerts(alerts: DataFrame) -> DataFrame:
    """Compute ``alert_count`` and total ``alert_amount`` per ``account_id`` and ``rule``, excluding null accounts."""
    return _sum_by_account_and_rule(alerts.withColumn("alert_count", F.lit(1)))


def _sum_by_account_and_rule(alert_counts: DataFrame) -> DataFrame:
    by_account_and_rule = alert_counts.dropna(subset=["account_id"]).groupBy(
        "account_id", "rule"
    )
    return by_account_and_rule.agg(
        F.sum("alert_count").alias("alert_count"),
        total("alert_amount", MONEY_GRAND_TOTAL).alias("alert_amount"),
    )
