"""Dashboard KPI and alert explorer queries over historical alerts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.jobs import review
from ledgerscan.jobs.publishing import publish_dashboard
from ledgerscan.operators import explorer, kpis
from ledgerscan.operators.explorer import Selection
from ledgerscan.queries import inputs
from ledgerscan.queries.definitions import WITH_RULES
from ledgerscan.sources.alert_csv import read_alerts_csv, write_alerts_csv
from ledgerscan.sources.scratch import create_scratch_folder

# Default filters for the explorer queries.
MID_SIZED = Selection(min_amount=10_000, max_amount=500_000)
MID_SIZED_CHAINS = Selection(
    "Rapid Movement", 10_000, 500_000, account_pattern="c[1-4]"
)

_WITH_LABELS = """
WITH labelled AS (
    SELECT account_id, coalesce(rule_label, rule) AS rule, alert_amount, transaction_count, alert_details
    FROM past_alerts LEFT JOIN rule_catalog USING (rule)
),
mid_sized AS (FROM labelled WHERE alert_amount BETWEEN 10000 AND 500000)"""


def alerts_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts to CSV and read them back as the dashboard does. Only empty strings change, to null."""
    export_path = create_scratch_folder(spark, "alerts").uri
    write_alerts_csv(inputs.past_alerts(spark, data_dir), export_path)
    return read_alerts_csv(spark, export_path)


ALERTS_CSV_ROUND_TRIP_SQL = """
SELECT nullif(account_id, '') AS account_id, nullif(rule, '') AS rule, alert_amount,
    nullif(alert_details, '') AS alert_details, transaction_count
FROM past_alerts
"""


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the alert count, the total flagged amount and the number of rules with an alert."""
    return kpis.headline(inputs.past_alerts(spark, data_dir))


KPI_HEADLINE_SQL = """
SELECT count(*) AS total_alerts, coalesce(sum(alert_amount), 0) AS total_flagged_amount,
    count(DISTINCT rule) AS active_rules
FROM past_alerts
"""


def kpi_alerts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts for each rule code in the data, sorted by count descending."""
    return kpis.alerts_by_rule(inputs.past_alerts(spark, data_dir))


KPI_ALERTS_BY_RULE_SQL = (
    "SELECT rule, count(account_id) AS alert_count FROM past_alerts GROUP BY rule"
)


def kpi_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and alert count of each rule, with 0 for catalog rules that have no alerts."""
    return kpis.build_rule_scorecard(
        inputs.past_alerts(spark, data_dir), inputs.rule_catalog(spark, data_dir)
    )


KPI_RULE_SCORECARD_SQL = """
SELECT rule, coalesce(rule_label, rule) AS rule_label, count(account_id) AS alert_count
FROM past_alerts FULL JOIN rule_catalog USING (rule) GROUP BY 1, 2
"""


def kpi_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by flagged amount, with the rules that each one triggered."""
    return kpis.top_accounts(
        inputs.past_alerts(spark, data_dir), inputs.rule_catalog(spark, data_dir)
    )


KPI_TOP_ACCOUNTS_SQL = """
WITH per_rule AS (
    SELECT account_id, rule, rule_rank, sum(alert_amount) AS amount, count(*) AS alerts
    FROM past_alerts LEFT JOIN rule_catalog USING (rule) WHERE account_id IS NOT NULL GROUP BY 1, 2, 3
),
leaders AS (
    SELECT account_id, coalesce(sum(amount), 0) AS total_alert_amount, sum(alerts)::BIGINT AS alert_count,
        string_agg(rule, ', ' ORDER BY rule_rank NULLS LAST, rule) AS rules_triggered,
        (SELECT map(list(rule), list(rule_label)) FROM rule_catalog) AS labels
    FROM per_rule GROUP BY account_id ORDER BY 2 DESC, 1 LIMIT 10
)
SELECT * EXCLUDE (labels),
    array_to_string([coalesce(labels[trim(code)], trim(code)) FOR code IN split(rules_triggered, ',')], ', ')
        AS rules_labelled,
    row_number() OVER (ORDER BY total_alert_amount DESC, account_id)::INTEGER AS account_rank
FROM leaders
"""


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page as one table: headline KPIs, alerts per rule and the top ten accounts."""
    export_path = inputs.path(data_dir, "past_alerts")
    catalog = inputs.rule_catalog(spark, data_dir)
    return review.summarize_export(spark, export_path, "parquet", catalog).as_report()


OVERVIEW_REPORT_SQL = f"""
WITH headline AS (
    UNPIVOT (SELECT COLUMNS(*)::DECIMAL(38,2) FROM ({KPI_HEADLINE_SQL})) ON COLUMNS(*) INTO NAME item VALUE figure
)
SELECT 'headline' AS section, item, figure,
    if(item = 'total_flagged_amount', '$', '') || format('{{:,}}', round_even(figure, 0)::BIGINT) AS display
FROM headline
UNION ALL SELECT 'rule', rule, alert_count, rule_label FROM ({KPI_RULE_SCORECARD_SQL})
UNION ALL SELECT 'account', account_id, total_alert_amount, rules_labelled FROM ({KPI_TOP_ACCOUNTS_SQL})
"""


def dashboard_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current alerts and return their overview, velocity threshold and drill-down counts."""
    output_dir = create_scratch_folder(spark, "dashboard").uri
    catalog = inputs.rule_catalog(spark, data_dir)
    return publish_dashboard(
        spark, inputs.path(data_dir, "payments"), output_dir, catalog=catalog
    )


DASHBOARD_PUBLISH_JOB_SQL = f"""{WITH_RULES},
past_alerts AS (FROM alerts),
ranked AS (SELECT list(total_amount ORDER BY total_amount) AS totals, (count(*) - 1) * 95 AS place FROM senders),
exact AS (
    SELECT totals[place // 100 + 1] AS below,
        (below * 10000 + (totals[(place + 99) // 100 + 1] - below) * 100 * (place % 100))::HUGEINT AS hundredths,
        (sign(hundredths) * ((abs(hundredths) + 49 + abs(hundredths) // 100 % 2) // 100))::DECIMAL(30) * 0.01 AS figure
    FROM ranked
)
FROM ({OVERVIEW_REPORT_SQL})
UNION ALL SELECT 'threshold', 'VELOCITY_SPIKE', figure, '$' || format('{{:,.2f}}', figure::DOUBLE) FROM exact
UNION ALL SELECT 'drill_down', coalesce(rule_label, rule), count(*), format('{{:,}}', count(*))
FROM alerts LEFT JOIN rule_catalog USING (rule) GROUP BY 2
"""


def labelled_alerts(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the alerts matching ``selection`` (all by default), with rule codes replaced by display labels."""
    alerts = inputs.past_alerts(spark, data_dir)
    catalog = inputs.rule_catalog(spark, data_dir)
    return explorer.select_alerts(alerts, selection, catalog)


LABELLED_ALERTS_SQL = f"{_WITH_LABELS} FROM labelled"


def alerts_for_rule(
    spark: SparkSession, data_dir: str, label: str = "Dormant Activity"
) -> DataFrame:
    """Return all alerts with the given rule label."""
    return labelled_alerts(spark, data_dir, Selection(label))


ALERTS_FOR_RULE_SQL = f"{_WITH_LABELS} FROM labelled WHERE rule = 'Dormant Activity'"


def alerts_in_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts of any rule with an amount between 10,000 and 500,000 inclusive."""
    return labelled_alerts(spark, data_dir, MID_SIZED)


ALERTS_IN_AMOUNT_RANGE_SQL = f"{_WITH_LABELS} FROM mid_sized"


def alerts_account_search(
    spark: SparkSession, data_dir: str, pattern: str = "c1.*7|ç"
) -> DataFrame:
    """Return all alerts whose account ID matches a case-insensitive regular expression."""
    return labelled_alerts(spark, data_dir, Selection(account_pattern=pattern))


ALERTS_ACCOUNT_SEARCH_SQL = (
    f"{_WITH_LABELS} FROM labelled WHERE regexp_matches(account_id, 'c1.*7|ç', 'i')"
)


def explore_alerts(
    spark: SparkSession, data_dir: str, selection: Selection = MID_SIZED_CHAINS
) -> DataFrame:
    """Return the drill-down: alerts filtered by rule label, amount range and account pattern, largest first."""
    export_path = inputs.path(data_dir, "past_alerts")
    catalog = inputs.rule_catalog(spark, data_dir)
    return review.explore_export(
        spark, export_path, selection, "parquet", catalog
    ).alerts


EXPLORE_ALERTS_SQL = f"""{_WITH_LABELS}
FROM mid_sized WHERE rule = 'Rapid Movement' AND regexp_matches(account_id, 'c[1-4]', 'i')
"""


def explorer_match_count(
    spark: SparkSession, data_dir: str, selection: Selection = MID_SIZED_CHAINS
) -> DataFrame:
    """Return one row with the number of alerts matching the drill-down filters."""
    return explorer.count_matches(labelled_alerts(spark, data_dir, selection))


EXPLORER_MATCH_COUNT_SQL = f"SELECT count(*) AS match_count FROM ({EXPLORE_ALERTS_SQL})"


def explorer_rule_counts(
    spark: SparkSession, data_dir: str, selection: Selection = MID_SIZED
) -> DataFrame:
    """Count the selected alerts per rule label for the explorer chart."""
    return explorer.count_by_label(labelled_alerts(spark, data_dir, selection))


EXPLORER_RULE_COUNTS_SQL = f"""{_WITH_LABELS}
SELECT rule, count(*) AS alert_count, (SELECT count(*) FROM mid_sized) AS match_count FROM mid_sized GROUP BY 1
"""


def alert_amount_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount slider's default range and the number of alerts it includes and excludes."""
    return explorer.compute_amount_bounds(inputs.past_alerts(spark, data_dir))


ALERT_AMOUNT_BOUNDS_SQL = """
WITH bounds AS (
    SELECT trunc(min(alert_amount))::BIGINT AS min_amount, trunc(max(alert_amount))::BIGINT AS max_amount
    FROM past_alerts
),
shown AS (
    SELECT *, (SELECT count(*) FROM past_alerts WHERE alert_amount BETWEEN min_amount AND max_amount)
        AS shown_alerts
    FROM bounds
)
SELECT *, (SELECT count(*) FROM past_alerts) - shown_alerts AS hidden_alerts FROM shown
"""
