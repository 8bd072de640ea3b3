"""Risk propagation through the payment graph from accounts that received fraud proceeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.operators.filters import filter_between_distinct_accounts, is_fraud
from ledgerscan.plans.skew import HotKeys
from ledgerscan.sources.scratch import IterationState, materialize

# Iterations between checkpoints. Spark shuffles the edges once per interval, and recomputes at most one
# interval after losing an executor.
_CHECKPOINT_INTERVAL = 5


def propagate_risk(
    payments: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute personalised PageRank over positive monitored payments between distinct, non-null accounts.

    Scores start at 1 for accounts that ``received_fraud`` and at 0 otherwise. In each iteration an account
    gets ``1 - damping`` times its initial score plus ``damping`` times its payers' contributions, and a payer
    distributes its score in proportion to the amounts it sent. Scores aren't normalised.
    """
    valid_payments = filter_between_distinct_accounts(payments).filter(
        F.col("amount") > 0
    )
    edges = valid_payments.groupBy(
        F.col("nameorig").alias("account_id"), F.col("namedest").alias("payee")
    ).agg(F.sum("amount").alias("amount"), F.max(is_fraud()).alias("has_fraud"))
    edges = materialize(edges, "flows")
    hot_keys = HotKeys(["account_id"], edges)
    sent_totals = edges.groupBy("account_id").agg(
        F.sum("amount").cast("double").alias("sent")
    )
    edge_weights = hot_keys.join(edges, sent_totals).select(
        "account_id", "payee", (F.col("amount") / F.col("sent")).alias("share")
    )
    # Filter explicitly: Spark would infer this filter in only some iterations, preventing shuffle reuse in the others.
    edge_weights = materialize(edge_weights, "shares").filter(
        F.col("account_id").isNotNull() & F.col("payee").isNotNull()
    )
    seeds = materialize(
        edges.filter("has_fraud").select(F.col("payee").alias("account_id")).distinct(),
        "seeds",
    )

    # Keep scores sparse: only the seeds and the accounts reached so far are carried between iterations.
    state = IterationState("risk")
    scores = seeds.withColumn("risk_score", F.lit(1.0))
    reset_scores = seeds.withColumn("risk_score", F.lit(1 - damping))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = state.save(scores)
        contributions = hot_keys.join(edge_weights, scores).select(
            "payee", damping * F.col("risk_score") * F.col("share")
        )
        scores = (
            reset_scores.union(contributions)
            .groupBy("account_id")
            .agg(F.sum("risk_score").alias("risk_score"))
        )

    payer = F.struct("account_id", F.lit(False).alias("received_fraud"))
    payee = F.struct(
        F.col("payee").alias("account_id"), F.col("has_fraud").alias("received_fraud")
    )
    all_accounts = edges.select(F.inline(F.array(payer, payee))).unionByName(
        scores, allowMissingColumns=True
    )
    return all_accounts.groupBy("account_id").agg(
        F.max("received_fraud").alias("received_fraud"),
        F.zeroifnull(F.max("risk_score")).alias("risk_score"),
    )
