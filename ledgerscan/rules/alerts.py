"""The common alert format. Alerts have no primary key: duplicate rows can occur and each is a separate alert."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.money import format_money
from ledgerscan.functions.text import fill_template
from ledgerscan.schemas import ALERT_SCHEMA, SchemaError

STRUCTURING = "STRUCTURING"
VELOCITY_SPIKE = "VELOCITY_SPIKE"
DORMANT_ACTIVITY = "DORMANT_ACTIVITY"
RAPID_MOVEMENT = "RAPID_MOVEMENT"
RULE_CODES = (STRUCTURING, VELOCITY_SPIKE, DORMANT_ACTIVITY, RAPID_MOVEMENT)

# Analyst-facing explanation template for each rule's alerts.
EXPLANATION_TEMPLATES = {
    STRUCTURING: (
        "Sender made {count} sub-threshold transactions totaling ${amount} across {receivers} destinations"
        " within a {length} window"
    ),
    VELOCITY_SPIKE: "Sender exceeds {ordinal} percentile threshold across {count} transactions",
    DORMANT_ACTIVITY: "Account dormant for {hours} hours then reactivated with ${amount}",
    RAPID_MOVEMENT: "Funds moved through intermediary {intermediary} to {receiver} within {hours} hours",
}

# Rule code of the grand total row in per-rule reports.
ALL_RULES = "ALL"


def as_alerts(
    hits: DataFrame,
    rule: str,
    *,
    account: str,
    amount: str,
    count: Column,
    **details: Column | str,
) -> DataFrame:
    """Project a rule's hits to the alert schema.

    The amount, the count and ``details`` fill the placeholders in the rule's explanation template. The
    explanation is null if any value it uses is null.
    """
    explanation = fill_template(
        EXPLANATION_TEMPLATES[rule],
        amount=format_money(F.col(amount)),
        count=count,
        **details,
    )
    columns = (F.col(account), F.lit(rule), F.col(amount), explanation, count)
    return hits.select(
        [
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, ALERT_SCHEMA)
        ]
    )


def check_alert_columns(alerts: DataFrame, description: str) -> None:
    """Raise ``SchemaError`` unless ``alerts`` matches the alert schema's column names, order and types."""
    expected = ALERT_SCHEMA.simpleString()
    actual = alerts.schema.simpleString()
    if actual != expected:
        raise SchemaError(f"Expected {expected} from {description}, got {actual}")


def combine_alerts(*alert_dfs: DataFrame) -> DataFrame:
    """Union the alerts of built-in or custom rules, keeping duplicates."""
    for position, alerts in enumerate(alert_dfs, start=1):
        check_alert_columns(alerts, f"rule number {position}")
    return reduce(DataFrame.unionByName, alert_dfs)


def with_all_rules_rows(df: DataFrame) -> DataFrame:
    """Duplicate each row under ``ALL_RULES``, so one aggregation by ``rule`` also produces the grand total."""
    return df.withColumn("rule", F.explode(F.array("rule", F.lit(ALL_RULES))))
