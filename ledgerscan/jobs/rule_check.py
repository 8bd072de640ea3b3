"""Rule development job: run the built-in rules and the band rule variants against one ledger."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.graph.chains import FIRST_HOP
from ledgerscan.plans.grid import fill_param_grid
from ledgerscan.rules.alerts import (
    DORMANT_ACTIVITY,
    RAPID_MOVEMENT,
    RULE_CODES,
    STRUCTURING,
    VELOCITY_SPIKE,
    check_alert_columns,
    combine_alerts,
)
from ledgerscan.rules.screening import RuleSet, Screening
from ledgerscan.rules.structuring import BAND_RULE_VARIANTS
from ledgerscan.session import run_concurrently
from ledgerscan.sources.scratch import materialize, scratch_scope

ALL_RULES_TRIAL = "ALL_RULES"


class RuleCheckError(RuntimeError):
    """Raised when a rule's alert count doesn't match its evidence row count."""


def run_rule_check(payments: DataFrame, rules: RuleSet = RuleSet()) -> DataFrame:
    """Return one row per ``trial`` with its ``hit_count`` and the number of distinct accounts flagged.

    Raises ``SchemaError`` if a built-in rule doesn't return exactly the five alert columns, and
    ``RuleCheckError`` if its alert count differs from its evidence row count.
    """
    with scratch_scope():
        trials = _run_trials(payments, rules).toArrow()
    for row in trials.to_pylist():
        if row["trial"] in RULE_CODES and row["hit_count"] != row["evidence_rows"]:
            raise RuleCheckError(
                "{trial} raised {hit_count} alerts from {evidence_rows} evidence rows".format(
                    **row
                )
            )
    return payments.sparkSession.createDataFrame(trials.drop_columns("evidence_rows"))


def _run_trials(payments: DataFrame, rules: RuleSet) -> DataFrame:
    screening, structuring_hits = run_concurrently(
        payments.sparkSession,
        lambda: Screening(payments, rules),
        lambda: materialize(rules.structuring.hits(payments), "structuring-hits"),
    )
    sender_rules = {
        STRUCTURING: (rules.structuring, structuring_hits),
        VELOCITY_SPIKE: (rules.velocity, screening.velocity_hits),
        DORMANT_ACTIVITY: (rules.dormancy, screening.dormancy_hits),
    }
    alerts = {code: rule.explain(hits) for code, (rule, hits) in sender_rules.items()}
    evidence = {
        code: rule.evidence(payments, hits).select(F.lit(1))
        for code, (rule, hits) in sender_rules.items()
    }
    # Enumerate the chains only once, to build the alerts. The evidence side of the check only needs their counts.
    alerts[RAPID_MOVEMENT] = rules.rapid_movement.explain(
        rules.rapid_movement.evidence(payments, screening.chains)
    )
    evidence[RAPID_MOVEMENT] = screening.chains.counts(FIRST_HOP).select("chains")
    for code, rule_alerts in alerts.items():
        check_alert_columns(rule_alerts, code)
    return _count_rows(
        alerts,
        evidence,
        {trial: rule.hits(payments) for trial, rule in BAND_RULE_VARIANTS.items()},
    )


def _count_rows(
    alerts: dict[str, DataFrame],
    evidence: dict[str, DataFrame],
    band_hits: dict[str, DataFrame],
) -> DataFrame:
    """Compute all per-trial counts in one query. Each ``evidence`` DataFrame has a single column of row counts."""
    trial_col = F.explode(F.array("rule", F.lit(ALL_RULES_TRIAL)))
    trial_dfs = [
        combine_alerts(*alerts.values()).select(trial_col, "account_id", F.lit(None))
    ]
    trial_dfs += [
        df.select(F.lit(trial), "nameorig", F.lit(None))
        for trial, df in band_hits.items()
    ]
    trial_dfs += [
        df.select(F.lit(trial), F.lit(None), "*") for trial, df in evidence.items()
    ]
    by_trial = (
        reduce(DataFrame.union, trial_dfs)
        .toDF("trial", "account_id", "evidence")
        .groupBy("trial")
    )
    counts = by_trial.agg(
        F.count_if(F.col("evidence").isNull()).alias("hit_count"),
        F.count_distinct("account_id").alias("account_count"),
        F.zeroifnull(F.sum("evidence")).alias("evidence_rows"),
    )
    return fill_param_grid(counts, trial=[*alerts, ALL_RULES_TRIAL, *band_hits])
