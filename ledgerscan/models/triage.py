"""Prioritize the review queue by each flagged account's probability of having sent a fraudulent payment."""

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.models.features import (
    log_scale,
    payment_indicators,
    build_sender_features,
)
from ledgerscan.models.scoring import LogisticModel, area_under_roc
from ledgerscan.operators.casework import RULE_SHORT_NAMES, flagged_accounts
from ledgerscan.operators.senders import find_fraud_senders
from ledgerscan.rules.dormancy import NEW_ACCOUNT_HOURS
from ledgerscan.rules.screening import Screening
from ledgerscan.session import run_concurrently
from ledgerscan.sources.scratch import materialize

logger = logging.getLogger(__name__)

_NON_FEATURE_COLUMNS = ("account_id", "alert_count", "sent_fraud")


class TriageScores(NamedTuple):
    """Out-of-fold scores and their estimated ROC AUC, which is ``None`` unless both classes occur."""

    scores: DataFrame
    area_under_roc: float | None


def triage_alerts(
    screening: Screening, accounts: DataFrame, folds: int = 4
) -> TriageScores:
    """Compute an out-of-fold ``triage_score`` for each flagged account.

    Accounts are split into ``folds`` by a hash of their id. Each fold is scored by a model trained on the others.
    """
    if folds < 2:
        raise ValueError(f"Held-out scores need at least two folds, got {folds}")
    features_df = materialize(_build_features(screening, accounts), "account-features")
    feature_cols = [
        name for name in features_df.columns if name not in _NON_FEATURE_COLUMNS
    ]

    def score_fold(fold: int) -> DataFrame:
        is_held_out = F.pmod(F.xxhash64("account_id"), folds) == fold
        model = LogisticModel.fit(
            features_df.filter(~is_held_out), feature_cols, "sent_fraud"
        )
        return features_df.filter(is_held_out).select(
            *_NON_FEATURE_COLUMNS, model.score().alias("triage_score")
        )

    scored_folds = run_concurrently(
        features_df.sparkSession, *(partial(score_fold, fold) for fold in range(folds))
    )
    scores = materialize(reduce(DataFrame.unionByName, scored_folds), "triage-scores")
    auc = area_under_roc(scores, "triage_score", "sent_fraud")
    logger.info("Estimated area under ROC of the held-out triage scores: %s", auc)
    return TriageScores(scores, auc)


def _build_features(screening: Screening, accounts: DataFrame) -> DataFrame:
    alert_count_cols = [f"{name}_alerts" for name in RULE_SHORT_NAMES.values()]
    volume_cols = [
        "total_alert_amount",
        "transaction_count",
        "total_amount",
        "largest_amount",
        "unique_destinations",
    ]
    share_cols = [f"{name}_share" for name in payment_indicators()]
    senders = build_sender_features(screening.payments).join(
        find_fraud_senders(screening.payments), "nameorig", "left"
    )
    senders = senders.fillna(False, ["sent_fraud"]).withColumnRenamed(
        "nameorig", "account_id"
    )
    enriched = (
        flagged_accounts(screening)
        .join(senders, "account_id")
        .join(accounts, "account_id", "left")
    )
    return enriched.select(
        "account_id",
        sum(map(F.col, alert_count_cols)).alias("alert_count"),
        "sent_fraud",
        *(log_scale(name).alias(name) for name in [*alert_count_cols, *volume_cols]),
        *share_cols,
        *((F.col(name) > 0).alias(f"any_{name}") for name in share_cols),
        "segment",
        "risk_rating",
        (F.col("first_step") - F.col("opened_step") < NEW_ACCOUNT_HOURS).alias(
            "is_new"
        ),
    )
