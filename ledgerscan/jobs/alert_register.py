"""The daily monitoring job: maintains a persistent register of when each rule flagged each account."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.functions.hours import step_to_day
from ledgerscan.functions.money import total
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.operators.replay import compute_flagged_days
from ledgerscan.rules.screening import RuleSet, Screening
from ledgerscan.schemas import MONEY_GRAND_TOTAL
from ledgerscan.sources.scratch import scratch_scope
from ledgerscan.sources.tables import check_outputs, read_payments
from ledgerscan.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def update_register(
    spark: SparkSession,
    ledger_path: str,
    register_path: str,
    last_day: int | None = None,
    rules: RuleSet = RuleSet(),
) -> DataFrame:
    """Add the ledger's unprocessed days, up to ``last_day``, to the register and return it.

    A day is processed if it has a monitored payment, and its alerts are computed from all payments up to its end.
    For each account and rule the register has ``first_day``, ``last_day`` and the number of ``days_flagged``, and
    the ``open_alerts`` and ``open_amount`` of the last processed day. That day is committed atomically with the
    rows as a watermark, so the job is idempotent and an interrupted run can be retried.
    """
    check_outputs(spark, [register_path], inputs=[ledger_path])
    table = VersionedTable(spark, register_path)
    day = step_to_day(F.col("step"))
    payments = filter_monitored(read_payments(spark, ledger_path)).dropna(
        subset=["step"]
    )
    if last_day is not None:
        payments = payments.filter(day <= last_day)
    watermark = table.progress()
    new_payments = payments if watermark is None else payments.filter(day > watermark)
    # Safe to collect: the result grows with the number of days, not the number of payments.
    new_days = sorted(
        day_number for (day_number,) in new_payments.select(day).distinct().collect()
    )
    if new_days or not table.exists():
        with scratch_scope():
            screening = Screening(payments, rules)
            # Match the partitioning of the tallies to avoid shuffling them again when the two are combined.
            flagged_days = compute_flagged_days(screening, new_days).repartition(
                "account_id", "rule"
            )
            entries = flagged_days.unionByName(
                screening.tallies(), allowMissingColumns=True
            )
            if table.exists():
                entries = entries.unionByName(table.read(), allowMissingColumns=True)
            table.replace(
                _merge_register_entries(entries), progress=max(new_days, default=None)
            )
    logger.info(
        "Added %d days to %s, which now ends with day %s",
        len(new_days),
        register_path,
        table.progress(),
    )
    return table.read()


def _merge_register_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("account_id", "rule").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("days_flagged").alias("days_flagged"),
        F.zeroifnull(F.sum("alert_count")).alias("open_alerts"),
        total("alert_amount", MONEY_GRAND_TOTAL).alias("open_amount"),
    )
