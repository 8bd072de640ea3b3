"""Queries for ingesting extracts, storing payments and merging corrections."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.jobs.corrections import StoredLedger
from ledgerscan.jobs.ingest import run_ingest
from ledgerscan.jobs.monitoring import MonitoringRun
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.operators.parsing import build_file_audit
from ledgerscan.queries import inputs
from ledgerscan.queries.definitions import WITH_RULES, alert_changes_sql, rules_sql
from ledgerscan.sources.scratch import create_scratch_folder
from ledgerscan.sources.tables import read_payments, replace_table

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_DIGITS = "[+-]?[0-9]+"
_DECIMAL = _DIGITS + "([.][0-9]+)?([eE][+-]?[0-9]+)?"


def _field_sql(header: str) -> str:
    return f"nullif(fields[list_position(header, '{header}')], '')"


def _number_sql(header: str, pattern: str, sql_type: str) -> str:
    field_expr = _field_sql(header)
    return f"if(regexp_full_match({field_expr}, '{pattern}'), TRY_CAST({field_expr} AS {sql_type}), NULL)"


_WITH_PARSED_LINES = f"""
WITH split AS (
    SELECT *, if(
        regexp_full_match(line_text, '{_CSV_FIELD}(?:,{_CSV_FIELD})*'),
        [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD}),', 1)],
        NULL
    ) AS fields
    FROM payment_lines WHERE line_text <> ''
),
data_lines AS (
    SELECT *, first_value(fields) OVER in_file AS header FROM split
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id) QUALIFY row_number() OVER in_file > 1
),
parsed AS (
    SELECT line_id, file_name, line_text,
        {_number_sql("step", _DIGITS, "BIGINT")} AS step, {_field_sql("type")} AS type,
        {_number_sql("amount", _DECIMAL, "DECIMAL(18,2)")} AS amount,
        {_field_sql("nameOrig")} AS nameorig, {_field_sql("nameDest")} AS namedest,
        {_number_sql("oldbalanceOrg", _DECIMAL, "DECIMAL(18,2)")} AS oldbalanceorg,
        {_number_sql("isFraud", _DIGITS, "INTEGER")} AS isfraud, {_field_sql("memo")} AS memo,
        CASE
            WHEN list_has_all(
                header, ['step', 'type', 'amount', 'nameOrig', 'nameDest', 'oldbalanceOrg', 'isFraud']
            ) IS NOT TRUE THEN 'missing_column'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
            WHEN (step IS NULL AND {_field_sql("step")} IS NOT NULL)
                OR (amount IS NULL AND {_field_sql("amount")} IS NOT NULL)
                OR (oldbalanceorg IS NULL AND {_field_sql("oldbalanceOrg")} IS NOT NULL)
                OR (isfraud IS NULL AND {_field_sql("isFraud")} IS NOT NULL) THEN 'bad_number'
        END AS reason,
        reason IS NULL AND type IN ('TRANSFER', 'CASH_OUT') AS kept
    FROM data_lines
)"""


def _ingest(spark: SparkSession, data_dir: str) -> str:
    output_dir = create_scratch_folder(spark, "ingest").uri
    source_path = inputs.path(data_dir, "payment_lines")
    run_ingest(
        spark,
        source_path,
        f"{output_dir}/payments",
        f"{output_dir}/quarantine",
        source_format="lines",
    )
    return output_dir


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw extracts and return the stored monitored payments, including their memos."""
    return read_payments(spark, f"{_ingest(spark, data_dir)}/payments").drop(
        "other_fields"
    )


INGEST_JOB_SQL = f"""{_WITH_PARSED_LINES}
SELECT line_id AS txn_id, step, type, amount, nameorig, namedest, oldbalanceorg, isfraud, memo
FROM parsed WHERE kept
"""


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw extracts and return the quarantined lines with their rejection reasons."""
    return spark.read.parquet(f"{_ingest(spark, data_dir)}/quarantine")


INGEST_QUARANTINE_SQL = f"""{_WITH_PARSED_LINES}
SELECT line_id, file_name, reason, line_text FROM parsed WHERE reason IS NOT NULL
"""


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts for each extract: read, rejected, loaded and retained for monitoring."""
    return build_file_audit(inputs.payment_lines(spark, data_dir))


INGEST_FILE_AUDIT_SQL = f"""{_WITH_PARSED_LINES}
SELECT file_name, count(line_id) AS data_lines, count(reason) AS rejected_lines,
    count(line_id) - count(reason) AS loaded_rows, count(*) FILTER (kept) AS kept_rows,
    ((2000 * kept_rows + loaded_rows) // nullif(2 * loaded_rows, 0) * 0.1)::DECIMAL(4,1) AS kept_pct
FROM (SELECT DISTINCT file_name FROM payment_lines) LEFT JOIN parsed USING (file_name) GROUP BY file_name
"""


def end_to_end_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw extracts, store the payments, export the alerts and return summary metrics per rule."""
    output_dir = create_scratch_folder(spark, "monitoring").uri
    return MonitoringRun(
        spark, inputs.path(data_dir, "payment_lines"), output_dir, source_format="lines"
    ).run()


END_TO_END_MONITORING_SQL = f"""{rules_sql(f"({INGEST_JOB_SQL})")}
SELECT r.rule, count(a.rule) AS alert_count, count(DISTINCT account_id) AS account_count,
    coalesce(sum(alert_amount), 0)::DECIMAL(38,2) AS flagged_amount
FROM report_rows r LEFT JOIN alerts a ON r.rule IN (a.rule, 'ALL') GROUP BY r.rule
"""


def stored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ledger, validating that it exists and has the expected columns."""
    return inputs.payments(spark, data_dir)


STORED_PAYMENTS_SQL = "FROM payments"


def store_monitored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monitored payments from an already typed ledger and return the stored table."""
    return replace_table(
        filter_monitored(inputs.payments(spark, data_dir)),
        create_scratch_folder(spark, "payments").uri,
    )


STORE_MONITORED_PAYMENTS_SQL = f"{WITH_RULES} FROM monitored"


def _create_stored_ledger(spark: SparkSession, data_dir: str) -> StoredLedger:
    ledger = StoredLedger(spark, create_scratch_folder(spark, "ledger").uri)
    ledger.load(inputs.payments(spark, data_dir))
    return ledger


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger, merge the change feed into it and return the merged table."""
    ledger = _create_stored_ledger(spark, data_dir)
    ledger.merge(inputs.payment_updates(spark, data_dir))
    return ledger.payments.read()


LEDGER_UPSERT_SQL = """
FROM payments WHERE txn_id NOT IN (SELECT txn_id FROM payment_updates)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, change_kind) FROM payment_updates
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY update_id DESC) = 1 AND change_kind <> 'VOID'
"""


def alert_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the alerts, merge the change feed and return the alerts that were raised, withdrawn or changed."""
    return _create_stored_ledger(spark, data_dir).refresh_alerts(
        inputs.payment_updates(spark, data_dir)
    )


ALERT_REFRESH_SQL = alert_changes_sql(f"({LEDGER_UPSERT_SQL})")
