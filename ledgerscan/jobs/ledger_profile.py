"""The profiling job: builds the chart tables and key findings for a new ledger."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.operators import profiling
from ledgerscan.operators.filters import filter_below_limit, filter_monitored
from ledgerscan.operators.senders import aggregate_hourly_activity, build_sender_profile
from ledgerscan.rules.dormancy import filter_low_activity
from ledgerscan.session import run_concurrently
from ledgerscan.sources.scratch import materialize, scratch_scope
from ledgerscan.sources.tables import check_outputs, read_payments, replace_table

logger = logging.getLogger(__name__)


def run_ledger_profile(
    spark: SparkSession, ledger_path: str, report_folder: str, table_path: str
) -> DataFrame:
    """Profile payments of all types at ``ledger_path`` and overwrite ``table_path`` with the monitored ones.

    Each report is written to a Parquet subfolder of ``report_folder``. Returns the one-row ``findings`` report.
    """
    check_outputs(spark, [report_folder, table_path], inputs=[ledger_path])
    payments = read_payments(spark, ledger_path)

    def write_report(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return replace_table(build(), f"{report_folder}/{name}")

    with scratch_scope():
        # Only these two steps scan the full ledger. Other reports read the smaller stored table or its aggregates.
        monitored, type_counts = run_concurrently(
            spark,
            lambda: replace_table(filter_monitored(payments), table_path),
            lambda: materialize(profiling.count_by_type(payments), "type-counts"),
        )
        stored_count, hourly_activity = run_concurrently(
            spark,
            monitored.count,
            lambda: materialize(aggregate_hourly_activity(monitored), "hours"),
        )
        logger.info("Stored %d monitored payments in %s", stored_count, table_path)
        senders = materialize(build_sender_profile(hourly_activity), "sender-profile")
        report_builders = {
            "velocity_summary": lambda: profiling.velocity_summary(senders),
            "velocity_histograms": lambda: profiling.velocity_histograms(senders),
            "dormancy_histograms": lambda: profiling.dormancy_histograms(senders),
            "findings": lambda: _summarize_findings(
                profiling.compute_ledger_totals(payments, type_counts),
                senders,
                hourly_activity,
            ),
            "amount_histogram": lambda: profiling.amount_histogram(monitored),
            "below_limit_histogram": lambda: profiling.amount_histogram(
                filter_below_limit(monitored)
            ),
            "sender_hour_distribution": lambda: profiling.sender_hour_distribution(
                monitored, activity=hourly_activity
            ),
            "hourly_volume": lambda: profiling.hourly_volume(
                monitored, hourly_activity
            ),
            "payment_types": lambda: profiling.count_fraud_by_type(
                payments, type_counts
            ),
            "columns": lambda: profiling.column_profile(payments, type_counts),
        }
        reports = run_concurrently(
            spark,
            *(
                partial(write_report, name, build)
                for name, build in report_builders.items()
            ),
        )
    return dict(zip(report_builders, reports))["findings"]


def _summarize_findings(
    totals: DataFrame, senders: DataFrame, hourly_activity: DataFrame
) -> DataFrame:
    return totals.select(
        "*",
        senders.agg(F.count("*")).scalar().alias("sender_count"),
        hourly_activity.dropna(subset=["nameorig", "step"])
        .agg(F.max("payments"))
        .scalar()
        .alias("peak_tx_count"),
        filter_low_activity(senders)
        .agg(F.count("*"))
        .scalar()
        .alias("dormant_candidates"),
    )
