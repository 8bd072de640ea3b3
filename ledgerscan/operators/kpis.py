"""Dashboard KPIs, computed from exported alerts so that reviewing them never reruns the rules.

Alerts are not deduplicated, and an amount that is flagged twice is counted twice. For pre-aggregated input,
the optional ``count_col`` parameter names the column that holds the number of alerts in each row.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.functions.money import total, format_with_commas
from ledgerscan.operators.catalog import STANDARD_CATALOG, RuleCatalog
from ledgerscan.plans.grid import fill_param_grid
from ledgerscan.rules.alerts import ALL_RULES, RULE_CODES, with_all_rules_rows
from ledgerscan.schemas import MONEY_GRAND_TOTAL
from ledgerscan.sources.scratch import materialize


def headline(alerts: DataFrame, count_col: str | None = None) -> DataFrame:
    """Return one row with ``total_alerts``, ``total_flagged_amount`` and ``active_rules`` (rules with alerts)."""
    per_rule = alerts.groupBy("rule").agg(
        F.sum(_row_weight(count_col)).alias("alerts"),
        F.sum("alert_amount").alias("amount"),
    )
    return per_rule.agg(
        F.zeroifnull(F.sum("alerts")).alias("total_alerts"),
        total("amount", MONEY_GRAND_TOTAL).alias("total_flagged_amount"),
        F.count("rule").alias("active_rules"),
    )


def alerts_by_rule(alerts: DataFrame, count_col: str | None = None) -> DataFrame:
    """Count the alerts with a non-null account for each rule that has alerts, sorted by descending count."""
    alert_count = F.sum(
        F.when(F.col("account_id").isNotNull(), _row_weight(count_col)).otherwise(0)
    )
    counts = (
        alerts.dropna(subset=["rule"])
        .groupBy("rule")
        .agg(alert_count.alias("alert_count"))
    )
    return counts.orderBy(F.desc("alert_count"), "rule")


def build_rule_scorecard(
    alerts: DataFrame,
    catalog: RuleCatalog = STANDARD_CATALOG,
    count_col: str | None = None,
) -> DataFrame:
    """Return ``alerts_by_rule`` with rule labels and a zero count for each catalog rule without alerts."""
    codes = F.lit(catalog.codes).cast("array<string>")
    catalog_rules = alerts.sparkSession.range(1, numPartitions=1).select(
        F.explode(codes).alias("rule")
    )
    counts = alerts_by_rule(
        alerts.unionByName(catalog_rules, allowMissingColumns=True), count_col
    )
    return counts.select(
        "rule", catalog.label(F.col("rule")).alias("rule_label"), "alert_count"
    )


def compute_rule_totals(alerts: DataFrame) -> DataFrame:
    """Compute the alert count, distinct account count and flagged amount per built-in rule and overall."""
    by_rule = with_all_rules_rows(alerts).groupBy("rule")
    totals = by_rule.agg(
        F.count("*").alias("alert_count"),
        F.count_distinct("account_id").alias("account_count"),
        total("alert_amount", MONEY_GRAND_TOTAL).alias("flagged_amount"),
    )
    return fill_param_grid(totals, rule=[*RULE_CODES, ALL_RULES])


def top_accounts(
    alerts: DataFrame,
    catalog: RuleCatalog = STANDARD_CATALOG,
    limit: int = 10,
    count_col: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` accounts by flagged amount, with their rank and the rules they triggered."""
    sort_order = [F.desc("total_alert_amount"), F.asc("account_id")]
    ranked_accounts = (
        alerts.dropna(subset=["account_id"])
        .groupBy("account_id")
        .agg(
            total("alert_amount", MONEY_GRAND_TOTAL).alias("total_alert_amount"),
            F.sum(_row_weight(count_col)).alias("alert_count"),
        )
        .orderBy(sort_order)
        .limit(limit)
        .withColumn("account_rank", F.row_number().over(Window.orderBy(sort_order)))
    )
    # Collect rule codes for the top accounts only, so the large aggregation computes nothing but sums.
    by_account = (
        alerts.select("account_id", "rule")
        .join(F.broadcast(ranked_accounts), "account_id")
        .groupBy(ranked_accounts.columns)
    )
    rules_triggered = F.array_join(catalog.in_running_order(F.col("codes")), ", ")
    return (
        by_account.agg(F.collect_set("rule").alias("codes"))
        .select(
            "account_id",
            "total_alert_amount",
            "alert_count",
            rules_triggered.alias("rules_triggered"),
            catalog.label_list(rules_triggered).alias("rules_labelled"),
            "account_rank",
        )
        .orderBy("account_rank")
    )


class AlertSummary(NamedTuple):
    """DataFrames for the dashboard overview. Each is lazy, so only those that are displayed are computed."""

    headline: DataFrame
    rules: DataFrame
    top_accounts: DataFrame

    def as_report(self) -> DataFrame:
        """Combine all metrics into one DataFrame of ``section``, ``item``, ``figure`` and ``display`` text."""
        metrics = self.headline.unpivot([], self.headline.columns, "item", "figure")
        currency_symbol = F.when(
            F.col("item") == "total_flagged_amount", "$"
        ).otherwise("")
        metrics = metrics.withColumn(
            "display", F.concat(currency_symbol, format_with_commas(F.col("figure")))
        )
        return (
            build_report_section("headline", metrics, "item", "figure", "display")
            .union(
                build_report_section(
                    "rule", self.rules, "rule", "alert_count", "rule_label"
                )
            )
            .union(
                build_report_section(
                    "account",
                    self.top_accounts,
                    "account_id",
                    "total_alert_amount",
                    "rules_labelled",
                )
            )
        )


def summarize(
    alerts: DataFrame, catalog: RuleCatalog = STANDARD_CATALOG, limit: int = 10
) -> AlertSummary:
    """Build the overview: headline metrics, alerts per rule and the top ``limit`` accounts by flagged amount.

    The alerts are scanned once, eagerly, to materialize their totals per account and rule.
    """
    count_col = "copies"
    amount_sum = F.sum("alert_amount").alias("alert_amount")
    totals = materialize(
        alerts.groupBy("account_id", "rule").agg(
            F.count("*").alias(count_col), amount_sum
        ),
        "alert-sums",
    )
    return AlertSummary(
        headline(totals, count_col),
        build_rule_scorecard(totals, catalog, count_col),
        top_accounts(totals, catalog, limit, count_col),
    )


def build_report_section(
    name: str, df: DataFrame, item_col: str, figure_col: str, display_col: str
) -> DataFrame:
    """Map three columns of ``df`` to the report schema, under the section ``name``."""
    return df.select(
        F.lit(name).alias("section"),
        F.col(item_col).alias("item"),
        F.col(figure_col).cast(MONEY_GRAND_TOTAL).alias("figure"),
        F.col(display_col).alias("display"),
    )


def _row_weight(count_col: str | None) -> Column:
    return F.lit(1) if count_col is None else F.col(count_col)
