"""Process the payment change feed, whose messages can be duplicated or arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.schemas import PAYMENT_VALUE_COLUMNS


def is_void() -> Column:
    """Check whether the update voids its payment (null-safe). All other change kinds carry the full row."""
    return F.col("change_kind").eqNullSafe("VOID")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each payment's latest update by ``update_id``, with its number of feed rows as ``update_count``."""
    latest = updates.groupBy("txn_id").agg(
        F.max(F.struct("update_id", "change_kind", *PAYMENT_VALUE_COLUMNS)).alias(
            "latest"
        ),
        F.count("*").alias("update_count"),
    )
    value_columns = [f"latest.{name}" for name in PAYMENT_VALUE_COLUMNS]
    return latest.select(
        "txn_id",
        "latest.update_id",
        "latest.change_kind",
        "update_count",
        *value_columns,
    )
