"""The alert job: runs all four rules on the stored payments and exports one table of alerts with explanations."""

import logging

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from ledgerscan.rules.screening import RuleSet, Screening
from ledgerscan.sources.alert_csv import write_alerts_csv, write_threshold
from ledgerscan.sources.scratch import scratch_scope
from ledgerscan.sources.tables import check_outputs, read_payments

logger = logging.getLogger(__name__)


def run_alerts(
    spark: SparkSession, table_path: str, export_path: str, rules: RuleSet = RuleSet()
) -> int:
    """Screen the payment table, overwrite the CSV export and its velocity threshold, and return the alert count."""
    check_outputs(spark, [export_path], inputs=[table_path])
    export_metrics = Observation()
    with scratch_scope():
        screening = Screening(read_payments(spark, table_path), rules)
        write_alerts_csv(
            screening.alerts().observe(export_metrics, F.count("*").alias("alerts")),
            export_path,
        )
    write_threshold(spark, export_path, screening.velocity_threshold)
    alert_count = export_metrics.get["alerts"]
    logger.info("Exported %d alerts to %s", alert_count, export_path)
    return alert_count
