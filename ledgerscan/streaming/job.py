"""Write streams to versioned tables with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscan.sources.scratch import scratch_scope
from ledgerscan.sources.versioned import VersionedTable

# State never expires and grows with the number of accounts, so default to the disk-backed RocksDB state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()

# The first deduplication stage spreads each key across up to this many tasks.
_DEDUP_SALT_BUCKETS = 256


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output ``table`` under ``folder``.

    Spark may replay the last micro-batch after a restart. The batch id is committed with the data, so a
    replayed batch that is already committed is not written again.
    """

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder
        self.table = VersionedTable(self.spark, f"{folder}/table")

    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose new or updated rows are passed to ``store``."""
        return self.stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The final write must go to ``table``, with ``batch_id`` as its progress."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` (e.g. '1 minute'), or stop once caught up if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.changes().writeStream.outputMode("update").trigger(**trigger)
        with _session_defaults(self.spark, _STATE_SETTINGS):
            return writer.foreachBatch(self._store_once).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def drain(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        return self.table.read()

    def _store_once(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            drain_batch(batch)
            return
        with scratch_scope():
            self.store(batch, batch_id)


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch has already been committed to ``table``."""
    latest_id = table.progress()
    if latest_id is not None and latest_id > batch_id:
        raise RuntimeError(
            f"The table holds batch {latest_id}, but the stream's checkpoint is back at {batch_id}"
        )
    return latest_id == batch_id


def drain_batch(batch: DataFrame) -> None:
    """Write a batch to the no-op sink. Streaming state only advances if the batch is fully consumed."""
    batch.write.format("noop").mode("append").save()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting one row per key in the batch where it first appears.

    Streaming deduplication has no map-side aggregation, so a hot key would overload a single task.
    To limit skew, rows are first deduplicated within salt buckets derived from the input partition id.
    """
    salted = stream.withColumn("_lane", F.spark_partition_id() % _DEDUP_SALT_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "_lane"]).drop("_lane").dropDuplicates(list(keys))
    )


@contextmanager
def _session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, so a query can copy them at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
