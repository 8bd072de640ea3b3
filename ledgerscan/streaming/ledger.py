"""Streaming jobs that load new extracts and payment updates into the ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerscan.operators.filters import filter_monitored
from ledgerscan.operators.parsing import (
    OPTIONAL_HEADERS,
    get_loaded_payments,
    rejected_lines,
    stage_lines,
)
from ledgerscan.operators.updates import get_latest_updates
from ledgerscan.sources.versioned import VersionedTable
from ledgerscan.streaming.job import StreamJob, deduplicate_stream, is_batch_committed

# CSV line ids are offset by the batch id times this value, so ids increase in arrival order.
IDS_PER_BATCH = 10**12


class IngestStream(StreamJob):
    """Appends monitored payments from ``stream_extracts`` to ``table`` and rejected lines to ``quarantine``."""

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        optional_headers: Sequence[str] = OPTIONAL_HEADERS,
    ):
        super().__init__(lines, folder)
        self._optional_headers = optional_headers
        self.quarantine = VersionedTable(self.spark, f"{folder}/quarantine")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        parsed = stage_lines(
            batch, self._optional_headers, first_id=batch_id * IDS_PER_BATCH + 1
        )
        if not is_batch_committed(self.quarantine, batch_id):
            self.quarantine.append(rejected_lines(parsed), progress=batch_id)
        self.table.append(
            filter_monitored(get_loaded_payments(parsed)), progress=batch_id
        )


class LedgerUpdateStream(StreamJob):
    """Upserts each payment's latest update and distinct update count from the change feed.

    A cancelled payment is kept as a tombstone, so an older update that arrives late can't restore it.
    """

    def changes(self) -> DataFrame:
        return get_latest_updates(deduplicate_stream(self.stream, ["update_id"]))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, ["txn_id"], progress=batch_id)
