"""Exploratory queries: profiles, distributions, data quality checks and amounts near the reporting limit."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.jobs.ledger_profile import run_ledger_profile
from ledgerscan.operators import bands, filters, profiling, quality, senders
from ledgerscan.queries import inputs
from ledgerscan.queries.definitions import WITH_RULES
from ledgerscan.rules.dormancy import filter_low_activity
from ledgerscan.sources.scratch import materialize, create_scratch_folder

_WITH_PROFILES = f"""{WITH_RULES},
named AS (FROM monitored WHERE nameorig IS NOT NULL),
sender_hours AS (SELECT step, nameorig, count(*) AS tx_count FROM named WHERE step IS NOT NULL GROUP BY 1, 2),
velocity_profile AS (
    SELECT nameorig, count(amount) AS total_tx, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
        count(DISTINCT step) AS steps_active, total_tx / nullif(steps_active, 0) AS avg_tx_per_step
    FROM named GROUP BY nameorig
),
activity AS (
    SELECT nameorig, min(step) AS first_step, max(step) AS last_step, count(amount) AS tx_count,
        first(amount ORDER BY txn_id) FILTER (amount IS NOT NULL) AS first_amount,
        avg(oldbalanceorg)::DOUBLE AS avg_balance, max(step) - min(step) AS step_span
    FROM named GROUP BY nameorig
),
rarely_used AS (FROM activity WHERE step_span > 100 AND tx_count <= 2)"""

_EXACT_BIN = "((x - lo) * 100)::HUGEINT * bins // ((hi - lo) * 100)::HUGEINT"
_FLOAT_BIN = "floor(bins * (x - lo) / (hi - lo))"


def _histogram_sql(
    values_sql: str, num_bins: int, count_col: str, bin_index_expr: str = _EXACT_BIN
) -> str:
    return f"""(
    WITH xs AS (SELECT x FROM ({values_sql}) t(x) WHERE x IS NOT NULL),
    grid AS (
        SELECT {num_bins} AS bins, unnest(range(1, {num_bins} + 1))::INTEGER AS bin_no, lo, hi FROM (
            SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM xs HAVING count(*) > 0
        )
    )
    SELECT bin_no, (lo * bins + (bin_no - 1) * (hi - lo))::DOUBLE / bins AS bin_low,
        (lo * bins + bin_no * (hi - lo))::DOUBLE / bins AS bin_high, count(x) AS {count_col}
    FROM grid LEFT JOIN xs ON bin_no = least({bin_index_expr} + 1, bins) GROUP BY 1, 2, 3
)"""


def monitored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers and cash-outs, which are the input to every rule."""
    return filters.filter_monitored(inputs.payments(spark, data_dir))


MONITORED_PAYMENTS_SQL = f"{WITH_RULES} FROM monitored"


def below_limit_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitored payments below the reporting limit."""
    return filters.filter_below_limit(inputs.payments(spark, data_dir))


BELOW_LIMIT_PAYMENTS_SQL = f"{WITH_RULES} FROM monitored WHERE amount < 10000"


def watch_band_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitored payments from 9,000 up to, but excluding, the reporting limit."""
    return filters.filter_by_amount_band(
        inputs.payments(spark, data_dir), filters.WATCH_BAND
    )


WATCH_BAND_PAYMENTS_SQL = (
    f"{WITH_RULES} FROM monitored WHERE amount >= 9000 AND amount < 10000"
)


def wide_band_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitored payments from 8,000 up to and including the reporting limit."""
    return filters.filter_by_amount_band(
        inputs.payments(spark, data_dir), filters.WIDE_BAND
    )


WIDE_BAND_PAYMENTS_SQL = (
    f"{WITH_RULES} FROM monitored WHERE amount BETWEEN 8000 AND 10000"
)


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five monitored payments in arrival order."""
    return profiling.preview_payments(inputs.payments(spark, data_dir))


PREVIEW_TRANSACTIONS_SQL = f"{WITH_RULES} FROM monitored ORDER BY txn_id LIMIT 5"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and null count for each ledger column."""
    return profiling.column_profile(inputs.payments(spark, data_dir))


PROFILE_COLUMNS_SQL = """
WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM payments) ON COLUMNS(*) INTO NAME name VALUE value_count)
SELECT name AS column_name, (cid + 1)::INTEGER AS column_no,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
    (SELECT count(*) FROM payments) AS row_count, (SELECT count(*) FROM payments) - value_count AS null_count
FROM pragma_table_info('payments') JOIN filled USING (name)
"""


def type_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fraud-labelled payments by payment type."""
    return profiling.count_fraud_by_type(inputs.payments(spark, data_dir))


TYPE_FRAUD_COUNTS_SQL = """
SELECT type, count(*) AS tx_count, coalesce(sum(isfraud), 0)::BIGINT AS fraud_count
FROM payments WHERE type IS NOT NULL GROUP BY type
"""


def monitored_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the ledger's monitored percentage, fraud count and watch-band payment count."""
    return profiling.compute_ledger_totals(inputs.payments(spark, data_dir))


MONITORED_SHARE_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (is_monitored) AS monitored_rows,
    ((2000 * monitored_rows + total_rows) // nullif(2 * total_rows, 0) * 0.1)::DECIMAL(4,1) AS monitored_pct,
    coalesce(sum(isfraud), 0)::BIGINT AS fraud_cases,
    count(*) FILTER (is_monitored AND amount >= 9000 AND amount < 10000) AS watch_band_rows
FROM (SELECT *, type IN ('TRANSFER', 'CASH_OUT') AS is_monitored FROM payments)
"""


def ledger_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration reports, store the monitored payments and return summary metrics."""
    output_dir = create_scratch_folder(spark, "profile").uri
    return run_ledger_profile(
        spark,
        inputs.path(data_dir, "payments"),
        f"{output_dir}/reports",
        f"{output_dir}/payments",
    )


LEDGER_PROFILE_JOB_SQL = f"""{_WITH_PROFILES}
SELECT *, (SELECT count(*) FROM activity) AS sender_count,
    (SELECT max(tx_count) FROM sender_hours) AS peak_tx_count,
    (SELECT count(*) FROM rarely_used) AS dormant_candidates
FROM ({MONITORED_SHARE_SQL})
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of monitored amounts with 100 equal-width bins."""
    return profiling.amount_histogram(inputs.payments(spark, data_dir))


AMOUNT_HISTOGRAM_SQL = f"{WITH_RULES} FROM {_histogram_sql('SELECT amount FROM monitored', 100, 'tx_count')}"


def below_threshold_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 100-bin histogram of monitored amounts below the reporting limit; structuring inflates the top bins."""
    return profiling.amount_histogram(below_limit_payments(spark, data_dir))


BELOW_THRESHOLD_HISTOGRAM_SQL = f"""{WITH_RULES}
FROM {_histogram_sql("SELECT amount FROM monitored WHERE amount < 10000", 100, "tx_count")}
"""


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitored payments and labelled fraud per hour to show whether fraud clusters in time."""
    return profiling.hourly_volume(inputs.payments(spark, data_dir))


HOURLY_VOLUME_SQL = f"""{WITH_RULES}
SELECT step, count(*) AS tx_count, count(*) FILTER (isfraud = 1) AS fraud_count
FROM monitored WHERE step IS NOT NULL GROUP BY step
"""


def fraud_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitored payment count and fraud rate by hour of day."""
    return profiling.compute_hour_of_day_volume(inputs.payments(spark, data_dir))


FRAUD_BY_HOUR_OF_DAY_SQL = f"""{WITH_RULES}
SELECT ((step % 24 + 24) % 24)::INTEGER AS hour_of_day, count(*) AS tx_count,
    count(*) FILTER (isfraud = 1) AS fraud_count, fraud_count / tx_count AS fraud_rate
FROM monitored WHERE step IS NOT NULL GROUP BY 1
"""


def sender_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitored payments per sender and hour to identify bursts."""
    return senders.count_by_sender_hour(inputs.payments(spark, data_dir))


SENDER_HOUR_COUNTS_SQL = f"{_WITH_PROFILES} FROM sender_hours"


def sender_hour_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution and maximum of payment counts per sender and hour."""
    return profiling.sender_hour_distribution(inputs.payments(spark, data_dir))


SENDER_HOUR_DISTRIBUTION_SQL = f"""{_WITH_PROFILES}
SELECT tx_count, count(*) AS sender_hours, max(tx_count) OVER () AS peak_tx_count
FROM sender_hours GROUP BY tx_count ORDER BY tx_count LIMIT 10
"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group of duplicate payments."""
    return quality.find_duplicate_payments(inputs.payments(spark, data_dir))


DUPLICATE_PAYMENTS_SQL = """
SELECT min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id, count(*) AS copy_count,
    step, type, amount, nameorig, namedest
FROM payments GROUP BY step, type, amount, nameorig, namedest, oldbalanceorg, isfraud HAVING count(*) > 1
"""


def register_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with a mistyped ID, no account record, payments before account opening or no risk rating."""
    return quality.find_account_record_issues(
        inputs.payments(spark, data_dir), inputs.accounts(spark, data_dir)
    )


REGISTER_GAPS_SQL = f"""{WITH_RULES}
SELECT nameorig,
    CASE
        WHEN meant.account_id IS NOT NULL THEN 'mistyped'
        WHEN listed.account_id IS NULL THEN 'unlisted'
        WHEN first_step < listed.opened_step THEN 'before_opening'
        WHEN listed.risk_rating IS NULL THEN 'unrated'
    END AS gap,
    transaction_count, total_amount, meant.account_id AS listed_as
FROM senders LEFT JOIN accounts listed ON listed.account_id = nameorig
LEFT JOIN accounts meant ON meant.account_id = if(listed.account_id IS NULL, upper(trim(nameorig)), NULL)
WHERE gap IS NOT NULL
"""


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of payment arrival delays to help choose a watermark delay."""
    return quality.compute_arrival_delays(inputs.payments(spark, data_dir))


LATE_ARRIVAL_AUDIT_SQL = """
SELECT delay_hours, count(*) AS tx_count, count(*) FILTER (type IN ('TRANSFER', 'CASH_OUT')) AS monitored_count,
    sum(count(*)) OVER (ORDER BY delay_hours) / sum(count(*)) OVER () AS covered_share
FROM (SELECT type, max(step) OVER (ORDER BY txn_id) - step AS delay_hours FROM payments WHERE step IS NOT NULL)
GROUP BY delay_hours
"""


def sender_velocity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's payment count, total amount, active hours and payments per active hour."""
    return senders.build_velocity_profile(inputs.payments(spark, data_dir))


SENDER_VELOCITY_PROFILE_SQL = f"{_WITH_PROFILES} FROM velocity_profile"


def sender_velocity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of activity metrics across all senders."""
    return profiling.velocity_summary(
        materialize(sender_velocity_profile(spark, data_dir), "velocity-profile")
    )


SENDER_VELOCITY_SUMMARY_SQL = f"""{_WITH_PROFILES},
measures(measure, x) AS (
    SELECT 'total_tx', total_tx FROM velocity_profile
    UNION ALL SELECT 'steps_active', steps_active FROM velocity_profile
    UNION ALL SELECT 'avg_tx_per_step', avg_tx_per_step FROM velocity_profile
    UNION ALL SELECT unnest(['total_tx', 'steps_active', 'avg_tx_per_step']), NULL
)
SELECT measure, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM measures GROUP BY measure
"""


def velocity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50-bin histograms of payments per sender and payments per active hour."""
    return profiling.velocity_histograms(
        materialize(sender_velocity_profile(spark, data_dir), "velocity-profile")
    )


VELOCITY_HISTOGRAMS_SQL = f"""{_WITH_PROFILES}
SELECT 'total_tx' AS measure, *
FROM {_histogram_sql("SELECT total_tx::DOUBLE FROM velocity_profile", 50, "sender_count", _FLOAT_BIN)}
UNION ALL SELECT 'avg_tx_per_step', *
FROM {_histogram_sql("SELECT avg_tx_per_step FROM velocity_profile", 50, "sender_count", _FLOAT_BIN)}
"""


def sender_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's first and last active hour, first amount and average pre-transaction balance."""
    return senders.build_activity_profile(inputs.payments(spark, data_dir))


SENDER_ACTIVITY_PROFILE_SQL = f"{_WITH_PROFILES} FROM activity"


def dormant_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with at most two payments and an activity span over 100 hours, regardless of amount."""
    return filter_low_activity(sender_activity_profile(spark, data_dir))


DORMANT_CANDIDATES_SQL = f"{_WITH_PROFILES} FROM rarely_used"


def dormancy_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50-bin histograms of sender activity spans and dormant candidates' first amounts."""
    return profiling.dormancy_histograms(
        materialize(sender_activity_profile(spark, data_dir), "activity-profile")
    )


DORMANCY_HISTOGRAMS_SQL = f"""{_WITH_PROFILES}
SELECT 'step_span' AS measure, * FROM {_histogram_sql("SELECT step_span FROM activity", 50, "sender_count")}
UNION ALL SELECT 'first_amount', *
FROM {_histogram_sql("SELECT first_amount FROM rarely_used", 50, "sender_count")}
"""


def band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and distinct senders in each candidate structuring band."""
    return bands.band_summary(inputs.payments(spark, data_dir))


BAND_SUMMARY_SQL = f"""{WITH_RULES}
SELECT band, (SELECT count(*) FROM monitored) AS monitored_rows, count(txn_id) AS band_rows,
    count(DISTINCT nameorig) AS sender_count
FROM (VALUES ('watch', 9000, 9999.99), ('narrow', 9000, 10000), ('wide', 8000, 10000)) b(band, low, high)
LEFT JOIN monitored ON amount BETWEEN low AND high GROUP BY band
"""


def band_sender_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent overall payment counts among senders with a payment from 9,000 to 10,000."""
    return bands.band_sender_activity(inputs.payments(spark, data_dir))


BAND_SENDER_ACTIVITY_SQL = f"""{WITH_RULES}
SELECT transaction_count AS tx_count, count(*) AS sender_count FROM senders
WHERE nameorig IN (SELECT nameorig FROM monitored WHERE amount BETWEEN 9000 AND 10000)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def band_repeat_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent per-sender counts of payments from 8,000 to 10,000."""
    return bands.band_repeat_distribution(inputs.payments(spark, data_dir))


BAND_REPEAT_DISTRIBUTION_SQL = f"""{_WITH_PROFILES}
SELECT tx_count, count(*) AS sender_count
FROM (SELECT count(*) AS tx_count FROM named WHERE amount BETWEEN 8000 AND 10000 GROUP BY nameorig)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def below_threshold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with payment, sender and repeat-sender counts for payments below the reporting limit."""
    return bands.summarize_below_limit(inputs.payments(spark, data_dir))


BELOW_THRESHOLD_SUMMARY_SQL = f"""{_WITH_PROFILES}
SELECT (SELECT count(*) FROM monitored WHERE amount < 10000) AS tx_count, count(*) AS sender_count,
    count(*) FILTER (n > 1) AS repeat_senders, count(DISTINCT n) AS distinct_counts
FROM (SELECT count(*) AS n FROM named WHERE amount < 10000 GROUP BY nameorig)
"""


def repeat_sender_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments below the reporting limit from senders with more than one such payment, for review."""
    return bands.get_repeat_sender_payments(inputs.payments(spark, data_dir))


REPEAT_SENDER_TRANSACTIONS_SQL = f"""{_WITH_PROFILES}
SELECT txn_id, step, nameorig, namedest, amount, type FROM named WHERE amount < 10000
QUALIFY count(*) OVER (PARTITION BY nameorig) > 1
"""
