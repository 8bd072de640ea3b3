"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, cuts the lineage of loops and, unlike a cache, gives
the optimizer true sizes and lets later steps read only the columns they need.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.session import get_shuffle_partitions
from ledgerscan.sources.locations import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COALESCING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_INPUT_BYTES_PER_FILE = 32 << 20

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new folder that is deleted when the enclosing ``scratch_scope`` exits, or else at application exit."""
    root = shared_folder(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        application_folder = ManagedFolder(Location(spark, root), "ledgerscan")
        application_folder.remove_at_exit()
        _application_folders[key] = application_folder
    folder = ManagedFolder(_application_folders[key], label)
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Results must be written elsewhere before then."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return a scan of the result, so it can be reused without recomputation."""
    return _write_and_scan(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    return IterationState(label).save_result(spark, compute)


class IterationState:
    """Checkpoints the state of an iterative computation. Each save deletes the previous checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._folder: ManagedFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state. DataFrames built on the previous one can no longer be read."""
        return self.save_result(rows.sparkSession, lambda: rows)

    def save_result(
        self, spark: SparkSession, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Save the result of ``compute`` as the next state and delete its intermediate tables."""
        folder = create_scratch_folder(spark, self._label)
        with scratch_scope():
            saved_df = _write_and_scan(compute(), folder)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return saved_df


def _write_and_scan(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    _coalesce_if_small(rows).write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def _coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small table when AQE coalescing is disabled, to avoid writing one file per shuffle partition."""
    spark = rows.sparkSession
    if all(
        spark.conf.get(setting).lower() == "true" for setting in _COALESCING_SETTINGS
    ):
        return rows
    query_execution = rows._jdf.queryExecution()
    leaves = query_execution.optimizedPlan().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // _INPUT_BYTES_PER_FILE
    )
    if (
        num_files < get_shuffle_partitions(spark)
        and "hashpartitioning" in query_execution.executedPlan().toString()
    ):
        return rows.repartition(num_files)
    return rows
