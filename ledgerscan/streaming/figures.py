"""Streaming aggregations for dashboard metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.money import total
from ledgerscan.operators.catalog import STANDARD_CATALOG, RuleCatalog
from ledgerscan.operators.filters import is_fraud, filter_monitored
from ledgerscan.schemas import MONEY_GRAND_TOTAL
from ledgerscan.streaming.job import StreamJob


class HourlyVolumeStream(StreamJob):
    """Aggregates a payment stream into count, total amount and labelled fraud count per hour and monitored type."""

    _KEYS = ["step", "type"]

    def changes(self) -> DataFrame:
        by_hour = (
            filter_monitored(self.stream).dropna(subset=["step"]).groupBy(self._KEYS)
        )
        return by_hour.agg(
            F.count("*").alias("tx_count"),
            total("amount").alias("total_amount"),
            F.count_if(is_fraud()).alias("fraud_count"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, self._KEYS, progress=batch_id)


class AlertKpiStream(StreamJob):
    """Aggregates an alert stream into per-rule KPIs: total alerts, alerts with an account id and flagged amount."""

    def __init__(
        self, alerts: DataFrame, folder: str, catalog: RuleCatalog = STANDARD_CATALOG
    ):
        super().__init__(alerts, folder)
        self._catalog = catalog

    def changes(self) -> DataFrame:
        by_rule = self.stream.dropna(subset=["rule"]).groupBy("rule")
        return by_rule.agg(
            F.count("*").alias("total_alerts"),
            F.count("account_id").alias("alert_count"),
            total("alert_amount", MONEY_GRAND_TOTAL).alias("flagged_amount"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        label = self._catalog.label(F.col("rule")).alias("rule_label")
        kpis = batch.select(
            "rule", label, "total_alerts", "alert_count", "flagged_amount"
        )
        self.table.upsert(kpis, ["rule"], progress=batch_id)
