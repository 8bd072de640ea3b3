"""Filter, sort and summarize exported alerts for analyst drill-down."""

from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.functions.money import Number, exact
from ledgerscan.operators.catalog import STANDARD_CATALOG, RuleCatalog

ANY_LABEL = "All"

# Use Unicode-aware case-insensitive matching, and treat only a line feed as a line terminator.
_SEARCH_FLAGS = "(?iud)"


@dataclass(frozen=True)
class Selection:
    """Filter criteria for the alert explorer. All filters are disabled by default.

    ``label`` is a rule's display label, matched exactly. The amount bounds are inclusive. ``account_pattern``
    is a case-insensitive Java regular expression that may match anywhere in the account id.
    """

    label: str = ANY_LABEL
    min_amount: Number | None = None
    max_amount: Number | None = None
    account_pattern: str = ""


def select_alerts(
    alerts: DataFrame,
    selection: Selection = Selection(),
    catalog: RuleCatalog = STANDARD_CATALOG,
) -> DataFrame:
    """Return the alerts matching ``selection``, unordered, with rule codes replaced by display labels."""
    if selection.label != ANY_LABEL:
        alerts = alerts.filter(catalog.has_label(F.col("rule"), selection.label))
    if selection.min_amount is not None:
        alerts = alerts.filter(F.col("alert_amount") >= exact(selection.min_amount))
    if selection.max_amount is not None:
        alerts = alerts.filter(F.col("alert_amount") <= exact(selection.max_amount))
    if selection.account_pattern:
        _validate_pattern(alerts.sparkSession, selection.account_pattern)
        alerts = alerts.filter(
            F.col("account_id").rlike(_SEARCH_FLAGS + selection.account_pattern)
        )
    label = catalog.label(F.col("rule")).alias("rule")
    return alerts.select(
        "account_id", label, "alert_amount", "transaction_count", "alert_details"
    )


def sort_by_amount_desc(selected_alerts: DataFrame) -> DataFrame:
    """Sort the selected alerts for analyst review, by descending amount and then account id."""
    # Alerts have no unique key. The partition id prevents skew when many identical alerts would go to a single task.
    return selected_alerts.orderBy(
        F.desc("alert_amount"), "account_id", F.spark_partition_id()
    )


def count_matches(selected_alerts: DataFrame) -> DataFrame:
    """Return one row with the number of selected alerts as ``match_count``."""
    return selected_alerts.agg(F.count("*").alias("match_count"))


def count_by_label(selected_alerts: DataFrame) -> DataFrame:
    """Count selected alerts per label for the explorer's chart, smallest first, with the total ``match_count``."""
    counts = selected_alerts.groupBy("rule").agg(F.count("*").alias("alert_count"))
    total_count = counts.agg(F.sum("alert_count")).scalar()
    return counts.withColumn("match_count", total_count).orderBy("alert_count", "rule")


def compute_amount_bounds(alerts: DataFrame) -> DataFrame:
    """Compute the amount slider's default range, truncated to integers, and count the alerts it shows and hides.

    Truncating the cents from the maximum amount excludes that alert from the range, which is why a
    ``Selection`` is unbounded by default.
    """
    amount = F.col("alert_amount")
    bounds = alerts.agg(F.min(amount), F.max(amount)).first()
    low, high = (F.lit(bound).cast("long") for bound in bounds)
    shown_count = F.count_if(amount.between(low, high))
    return alerts.agg(
        low.alias("min_amount"),
        high.alias("max_amount"),
        shown_count.alias("shown_alerts"),
        (F.count("*") - shown_count).alias("hidden_alerts"),
    )


def _validate_pattern(spark: SparkSession, pattern: str) -> None:
    try:
        spark.sql(
            "SELECT '' RLIKE :pattern", {"pattern": _SEARCH_FLAGS + pattern}
        ).first()
    except SparkRuntimeException as error:
        hint = r"Put text between \Q and \E to match it literally."
        raise ValueError(
            f"The account search {pattern!r} is not a valid regular expression. {hint}"
        ) from error
