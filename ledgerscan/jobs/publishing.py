"""The publishing job: writes one alert run's export, overview and full drill-down for analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.functions.money import format_with_commas
from ledgerscan.jobs.alerting import run_alerts
from ledgerscan.jobs.review import velocity_threshold, write_drill_down
from ledgerscan.operators.catalog import STANDARD_CATALOG, RuleCatalog
from ledgerscan.operators.explorer import Selection, sort_by_amount_desc, select_alerts
from ledgerscan.operators.kpis import build_report_section, summarize
from ledgerscan.rules.screening import RuleSet
from ledgerscan.sources.alert_csv import read_alerts_csv
from ledgerscan.sources.scratch import materialize, scratch_scope
from ledgerscan.sources.tables import check_outputs, replace_table


def publish_dashboard(
    spark: SparkSession,
    table_path: str,
    output_folder: str,
    selection: Selection = Selection(),
    rules: RuleSet = RuleSet(),
    catalog: RuleCatalog = STANDARD_CATALOG,
) -> DataFrame:
    """Screen the payment table and overwrite ``alerts``, ``drill_down`` and ``overview`` under ``output_folder``.

    The last two are built from the stored export and its threshold. The drill-down is a CSV folder with every
    alert that matches ``selection``, by descending amount. The returned overview has the sections 'headline',
    'rule', 'account' and 'threshold', plus 'drill_down' with the number of rows written for each rule label.
    """
    export_path, drill_down_path, overview_path = (
        f"{output_folder}/{name}" for name in ("alerts", "drill_down", "overview")
    )
    check_outputs(
        spark, [export_path, drill_down_path, overview_path], inputs=[table_path]
    )
    run_alerts(spark, table_path, export_path, rules)
    with scratch_scope():
        alerts = materialize(
            read_alerts_csv(spark, export_path, keep_empty_text=True), "exported-alerts"
        )
        drill_down = write_drill_down(
            sort_by_amount_desc(select_alerts(alerts, selection, catalog)),
            drill_down_path,
        )
        rule_counts = (
            drill_down.groupBy("rule")
            .count()
            .withColumn("display", format_with_commas(F.col("count")))
        )
        report = (
            summarize(alerts, catalog)
            .as_report()
            .union(
                build_report_section(
                    "threshold",
                    velocity_threshold(spark, export_path),
                    "rule",
                    "threshold",
                    "display",
                )
            )
            .union(
                build_report_section(
                    "drill_down", rule_counts, "rule", "count", "display"
                )
            )
        )
        return replace_table(report, overview_path)
