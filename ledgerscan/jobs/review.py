"""The overview and explorer pages of the analysts' dashboard, served from an alert export."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerscan.functions.money import format_with_commas
from ledgerscan.operators.catalog import STANDARD_CATALOG, RuleCatalog
from ledgerscan.operators.explorer import Selection, sort_by_amount_desc, select_alerts
from ledgerscan.operators.kpis import AlertSummary, summarize
from ledgerscan.rules.alerts import VELOCITY_SPIKE
from ledgerscan.schemas import ALERT_SCHEMA, MONEY_GRAND_TOTAL
from ledgerscan.sources.alert_csv import (
    read_alerts_csv,
    read_threshold,
    write_alerts_csv,
)
from ledgerscan.sources.tables import read_table

logger = logging.getLogger(__name__)

EXPORT_FORMATS = ("csv", "parquet")

DRILL_DOWN_SCHEMA = StructType(
    [
        ALERT_SCHEMA[name]
        for name in (
            "account_id",
            "rule",
            "alert_amount",
            "transaction_count",
            "alert_details",
        )
    ]
)


class ExplorationResult(NamedTuple):
    """The alerts that match a selection, sorted by descending amount, and their count."""

    alerts: DataFrame
    match_count: int


def read_export(
    spark: SparkSession, export_path: str, export_format: str = "csv"
) -> DataFrame:
    """Read the five alert columns from the alert job's CSV export or from a Parquet archive of exports."""
    if export_format not in EXPORT_FORMATS:
        raise ValueError(
            f"Unknown export format {export_format!r}; use one of {EXPORT_FORMATS}"
        )
    if export_format == "csv":
        return read_alerts_csv(spark, export_path)
    return read_table(spark, export_path, ALERT_SCHEMA, "alert table").select(
        ALERT_SCHEMA.names
    )


def summarize_export(
    spark: SparkSession,
    export_path: str,
    export_format: str = "csv",
    catalog: RuleCatalog = STANDARD_CATALOG,
) -> AlertSummary:
    """Return the headline metrics, alerts per rule and the ten most flagged accounts."""
    return summarize(read_export(spark, export_path, export_format), catalog)


def velocity_threshold(spark: SparkSession, export_path: str) -> DataFrame:
    """Return one row with the export's velocity ``threshold``, rounded to cents, and its ``display`` string.

    Both are null if the export has no threshold.
    """
    threshold = F.bround(F.lit(read_threshold(spark, export_path)), 2).cast(
        MONEY_GRAND_TOTAL
    )
    return spark.range(1, numPartitions=1).select(
        F.lit(VELOCITY_SPIKE).alias("rule"),
        threshold.alias("threshold"),
        F.concat(F.lit("$"), format_with_commas(threshold, decimals=2)).alias(
            "display"
        ),
    )


def write_drill_down(alerts: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with all of the explorer's alerts as CSV, preserving their order, and read them back."""
    write_alerts_csv(alerts, path, DRILL_DOWN_SCHEMA)
    return read_alerts_csv(
        alerts.sparkSession, path, keep_empty_text=True, schema=DRILL_DOWN_SCHEMA
    )


def explore_export(
    spark: SparkSession,
    export_path: str,
    selection: Selection,
    export_format: str = "csv",
    catalog: RuleCatalog = STANDARD_CATALOG,
) -> ExplorationResult:
    """Filter the export by rule label, amount range and account search."""
    selected_alerts = select_alerts(
        read_export(spark, export_path, export_format), selection, catalog
    )
    match_count = selected_alerts.count()
    logger.info("%d alerts match %s", match_count, selection)
    return ExplorationResult(sort_by_amount_desc(selected_alerts), match_count)
