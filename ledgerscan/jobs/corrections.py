"""Incremental updates to a stored ledger and its alerts from late postings, corrections and cancellations."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.operators.casework import alert_changes
from ledgerscan.operators.filters import is_monitored, filter_monitored
from ledgerscan.operators.updates import is_void, get_latest_updates
from ledgerscan.rules.screening import (
    RULE_INPUT_COLUMNS,
    RuleSet,
    Screening,
    aggregate_alerts,
)
from ledgerscan.schemas import (
    PAYMENT_SCHEMA,
    PAYMENT_VALUE_COLUMNS,
    UPDATE_SCHEMA,
    conform_to_schema,
)
from ledgerscan.sources.scratch import materialize, scratch_scope
from ledgerscan.sources.versioned import VersionedTable


class StoredLedger:
    """Versioned tables under ``folder``: ``payments``, ``alerts``, their latest ``changes`` and the applied updates.

    Every write is atomic, so an interrupted job leaves all tables usable and can be retried. The alerts
    record which load, merges and feed they came from. Monitored payments are stored separately,
    because screening reads them several times.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.payments = VersionedTable(
            spark, f"{folder}/payments", split_by=is_monitored()
        )
        self.alerts = VersionedTable(spark, f"{folder}/alerts")
        self.changes = VersionedTable(spark, f"{folder}/alert_changes")
        self._applied = VersionedTable(spark, f"{folder}/applied_updates")

    def load(self, payments: DataFrame) -> None:
        """Run a full load of ``payments``, clearing the applied updates and invalidating alerts from earlier loads."""
        payments = conform_to_schema(payments, PAYMENT_SCHEMA, "the payments")
        if self._applied.exists():
            self._applied.replace(self._applied.read().filter(F.lit(False)))
        self.payments.replace(
            payments, progress={"load": uuid.uuid4().hex, "merges": 0}
        )

    def merge(self, updates: DataFrame) -> None:
        """Apply each payment's latest update: a VOID deletes it, any other kind upserts it.

        Only changed payments are written. An update no newer than one that an earlier merge applied is
        ignored, so out-of-order and duplicate deliveries don't affect the result.
        """
        stored_payments = self.payments.read()
        changes = get_latest_updates(
            conform_to_schema(updates, UPDATE_SCHEMA, "the updates")
        )
        if self._applied.exists():
            applied_updates = self._applied.read().withColumnRenamed(
                "update_id", "applied_id"
            )
            is_newer = F.col("applied_id").isNull() | (
                F.col("update_id") > F.col("applied_id")
            )
            changes = changes.join(applied_updates, "txn_id", "left").filter(is_newer)
        extra_columns = stored_payments.drop(*PAYMENT_VALUE_COLUMNS)
        if extra_columns.columns != ["txn_id"]:
            changes = changes.join(extra_columns, "txn_id", "left")
        with scratch_scope():
            changes = materialize(changes, "ledger-changes")
            # Write payments first: if the job fails between the two writes, a retry reapplies the same changes.
            upsert_rows = changes.select(
                *stored_payments.columns, (~is_void()).alias("stays")
            )
            version = self.payments.progress()
            self.payments.upsert(
                upsert_rows,
                ["txn_id"],
                "stays",
                progress=version | {"merges": version["merges"] + 1},
            )
            self._applied.upsert(changes.select("txn_id", "update_id"), ["txn_id"])

    def screen(self, rules: RuleSet = RuleSet()) -> None:
        """Overwrite the stored alerts with a full run of ``rules`` over the stored payments."""
        with scratch_scope():
            self.alerts.replace(
                self._raise_alerts(rules), progress=self.payments.progress()
            )

    def refresh_alerts(
        self, updates: DataFrame, rules: RuleSet = RuleSet()
    ) -> DataFrame:
        """Merge ``updates``, screen again and report the alerts that were raised, withdrawn or changed.

        All accounts are screened, not only the corrected ones: any change affects the velocity threshold,
        and a corrected second hop changes the alerts of the first hop's sender. The report is stored as
        ``changes`` before the new alerts are committed, and repeating the last refresh returns it again.
        """
        if (
            not self.alerts.exists()
            or self.alerts.progress()["load"] != self.payments.progress()["load"]
        ):
            self.screen(rules)
        refresh_metadata = {
            "feed": _fingerprint(
                conform_to_schema(updates, UPDATE_SCHEMA, "the updates")
            ),
            "rules": repr(rules),
        }
        if self.alerts.progress() != self.payments.progress() | refresh_metadata:
            self.merge(updates)
            with scratch_scope():
                refreshed_alerts = materialize(
                    self._raise_alerts(rules), "refreshed-alerts"
                )
                self.changes.replace(
                    alert_changes(
                        aggregate_alerts(self.alerts.read()),
                        aggregate_alerts(refreshed_alerts),
                    )
                )
                self.alerts.replace(
                    refreshed_alerts,
                    progress=self.payments.progress() | refresh_metadata,
                )
        return self.changes.read()

    def _raise_alerts(self, rules: RuleSet) -> DataFrame:
        payments = self.payments.read_for_reuse(
            lambda df: filter_monitored(df).select(*RULE_INPUT_COLUMNS),
            where=is_monitored(),
        )
        return Screening(payments, rules).alerts()


def _fingerprint(updates: DataFrame) -> str:
    return str(
        updates.agg(
            F.sum(F.xxhash64(*UPDATE_SCHEMA.names).cast("decimal(28,0)"))
        ).first()[0]
    )
