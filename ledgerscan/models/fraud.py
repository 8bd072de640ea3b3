"""A per-payment fraud model trained on labels from an earlier period."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.hours import HOURS_PER_DAY
from ledgerscan.models.features import log_scale, payment_indicators
from ledgerscan.models.scoring import LogisticModel, area_under_roc
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.rules.dormancy import NEW_ACCOUNT_HOURS
from ledgerscan.sources.scratch import materialize

logger = logging.getLogger(__name__)

_NON_FEATURE_COLUMNS = ("txn_id", "step", "isfraud")


class FraudScores(NamedTuple):
    """Scores for the holdout period, and their estimated ROC AUC if both classes are present."""

    scores: DataFrame
    area_under_roc: float | None


def train_fraud_model(
    payments: DataFrame,
    accounts: DataFrame,
    model_path: str,
    last_training_step: int = 500,
) -> FraudScores:
    """Train on monitored payments through ``last_training_step``, save the model and score later payments.

    ``model_path`` must be a new file, so that the model behind earlier scores stays available for audit.
    """
    examples = materialize(_build_features(payments, accounts), "payment-features")
    is_training = F.col("step") <= last_training_step
    feature_cols = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    model = LogisticModel.fit(
        examples.filter(is_training & F.col("isfraud").isin(0, 1)),
        feature_cols,
        "isfraud",
    )
    model.save(payments.sparkSession, model_path)
    scores = _score(examples.filter(~is_training), model)
    auc = area_under_roc(scores, "fraud_score", "isfraud")
    logger.info(
        "Saved the fraud model to %s; estimated area under ROC on the later period: %s",
        model_path,
        auc,
    )
    return FraudScores(scores, auc)


def score_payments(
    payments: DataFrame, accounts: DataFrame, model_path: str
) -> DataFrame:
    """Apply a saved model to monitored payments with a non-null step; return ``txn_id, isfraud, fraud_score``."""
    return _score(
        _build_features(payments, accounts),
        LogisticModel.load(payments.sparkSession, model_path),
    )


def _score(examples: DataFrame, model: LogisticModel) -> DataFrame:
    return examples.select("txn_id", "isfraud", model.score().alias("fraud_score"))


def _build_features(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build features using only data known at payment time: the payment's fields and both accounts' attributes."""
    amount = F.col("amount")
    balance = F.col("oldbalanceorg")
    time_of_day = F.pmod("step", HOURS_PER_DAY) * (2 * math.pi / HOURS_PER_DAY)
    features = {
        **payment_indicators(),
        "log_amount": log_scale(amount),
        "log_balance": log_scale(balance),
        "no_balance": balance == 0,
        "share_of_balance": F.when(
            (amount > 0) & (balance > 0),
            F.least(amount / balance.cast("double"), F.lit(1)),
        ),
        "time_sine": F.sin(time_of_day),
        "time_cosine": F.cos(time_of_day),
    }
    valid_payments = filter_monitored(payments).dropna(subset=["step"])
    valid_payments = valid_payments.select(
        *_NON_FEATURE_COLUMNS, "type", "amount", "oldbalanceorg", "nameorig", "namedest"
    )
    enriched = valid_payments
    for party, join_key in (("sender", "nameorig"), ("receiver", "namedest")):
        attributes = F.struct("segment", "risk_rating", "opened_step").alias(party)
        account_lookup = accounts.select(
            F.col("account_id").alias(join_key), attributes
        )
        enriched = skew_aware_lookup(
            enriched, account_lookup, [join_key], "left", measure_on=valid_payments
        )
        account_age = F.col("step") - F.col(party)["opened_step"]
        features[f"{party}_segment"] = F.col(party)["segment"]
        features[f"{party}_risk"] = F.col(party)["risk_rating"]
        features[f"{party}_is_new"] = F.when(
            account_age >= 0, account_age < NEW_ACCOUNT_HOURS
        )
    return enriched.select(
        *_NON_FEATURE_COLUMNS, *(value.alias(name) for name, value in features.items())
    )
