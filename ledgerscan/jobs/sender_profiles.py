"""Per-sender aggregates for the velocity and dormancy rules, updated incrementally with each load."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.operators.senders import merge_histories, build_sender_history
from ledgerscan.sources.scratch import materialize, scratch_scope
from ledgerscan.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


class SenderProfiles:
    """The output of ``build_sender_history``, persisted at ``path``. Earlier loads are never reread.

    The names of completed loads are committed atomically with the profiles, so each load is applied exactly
    once, even if it is redelivered or the job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def finished_loads(self) -> list[str]:
        """Return the names of the committed loads, in the order they were added."""
        return self._table.progress() or []

    def add_load(self, name: str, payments: DataFrame) -> bool:
        """Upsert a load into its senders' profiles. Return ``False`` if it was already committed."""
        committed_loads = self.finished_loads()
        if name in committed_loads:
            logger.info("Load %s is already part of the sender profiles", name)
            return False
        with scratch_scope():
            profiles = build_sender_history(payments)
            if committed_loads:
                profiles = materialize(profiles, "load-history")
                existing_profiles = self.history().join(
                    profiles, "nameorig", "left_semi"
                )
                profiles = merge_histories(profiles.unionByName(existing_profiles))
            self._table.upsert(
                profiles, ["nameorig"], progress=[*committed_loads, name]
            )
        return True

    def add_loads(self, loads: Mapping[str, DataFrame]) -> list[str]:
        """Add each pending load in order and return the names of those added."""
        return [
            name for name, payments in loads.items() if self.add_load(name, payments)
        ]

    def history(self) -> DataFrame:
        """Return the profiles in the schema expected by ``VelocityRule.hits`` and ``DormancyRule.hits``."""
        return self._table.read()

    def read(self) -> DataFrame:
        """Return each sender's transaction count, total, first and last hour, and first transaction amount."""
        return (
            self.history()
            .withColumn("first_transaction_amount", F.col("earliest.amount"))
            .drop("earliest")
        )
