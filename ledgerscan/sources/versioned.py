"""A versioned Parquet table with atomic commits, for merges and streaming sinks.

Spark can't overwrite a folder that it is reading, and a failure during an overwrite loses the table.
Instead, every write goes to a new subfolder and is committed by publishing a manifest that references it.
An interrupted write therefore leaves the previous version intact. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerscan.schemas import SchemaError
from ledgerscan.session import default_setting
from ledgerscan.sources.locations import Location, ManagedFolder
from ledgerscan.sources.scratch import materialize

MANIFEST_FOLDER = "_versions"

# Upserts are merged on read until this many are pending, which triggers compaction.
MAX_PENDING_UPSERTS = 8

# Tiered compaction: this many appended folders in one tier are merged into one folder in the next. Write
# amplification and the folder count therefore grow only logarithmically with the number of appends.
MERGE_WIDTH = 8

_REMOVED = "_removed"
_MATCHES = "_matches"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    base: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    progress: Any = None
    appends: int = 0
    split_by: str | None = None


class VersionedTable:
    """A versioned Parquet table stored at ``path``.

    Each write can include ``progress``, a JSON value such as a batch id. It is committed atomically with
    the data, so a restarted job can tell exactly which input has already been written.

    If a ``split_by`` predicate is given, ``replace`` writes the matching rows to a separate partition.
    """

    def __init__(self, spark: SparkSession, path: str, split_by: Column | None = None):
        self._spark = spark
        self._split_by = split_by
        self._root = Location(spark, path)
        self._manifests = self._root / MANIFEST_FOLDER
        self._version = 0
        self._written: list[ManagedFolder] = []

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().version > 0

    def progress(self) -> Any:
        """Return the progress saved with the latest commit, or ``None`` if there are no commits."""
        return self._current().progress

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the latest version, optionally filtered by ``where``.

        If ``where`` is the same predicate as the table's ``split_by``, the non-matching partition is pruned.
        """
        manifest = self._current()
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been written at {self._root.uri}")
        schema = StructType.fromJson(manifest.schema)
        folders = manifest.base
        if where is not None and str(where) == manifest.split_by:
            folders = [self._matching_part(name) for name in folders]
        df = self._scan(folders, schema)
        if manifest.upserts:
            changes = self._latest_changes(manifest)
            unchanged = df.join(changes, manifest.keys, "left_anti")
            df = unchanged.unionByName(
                changes.filter(~F.col(_REMOVED)).drop(_REMOVED)
            ).select(schema.names)
        return df if where is None else df.filter(where)

    def read_for_reuse(
        self,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table and apply ``narrow``. Materialize if upserts are pending, so they are merged only once."""
        df = narrow(self.read(where))
        return materialize(df, "merged") if self._current().upserts else df

    def replace(self, df: DataFrame, progress: Any = None) -> None:
        """Overwrite the table with ``df``."""
        current = self._current()
        split_by = None if self._split_by is None else str(self._split_by)
        updated = _Manifest(
            schema=df.schema.jsonValue(),
            base=[self._write(df, self._split_by)],
            split_by=split_by,
        )
        self._publish(current, updated, progress)

    def append(
        self,
        df: DataFrame,
        progress: Any = None,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df`` to a table without keys. ``arrange`` can sort or aggregate the rows of each new folder."""
        current = self._current()
        if current.schema is not None:
            self._check_columns(df, current)
        num_retained = len(current.base)
        carry = current.appends + 1
        while carry % MERGE_WIDTH == 0:
            num_retained = num_retained - (MERGE_WIDTH - 1)
            carry = carry // MERGE_WIDTH
        if folders_to_compact := current.base[num_retained:]:
            df = df.unionByName(self._scan(folders_to_compact, df.schema))
        base = [*current.base[:num_retained], self._write(arrange(df))]
        updated = replace(
            current,
            schema=df.schema.jsonValue(),
            base=base,
            appends=current.appends + 1,
        )
        self._publish(current, updated, progress)

    def upsert(
        self,
        df: DataFrame,
        keys: list[str],
        keep_flag: str | None = None,
        progress: Any = None,
    ) -> None:
        """Upsert one row per non-null key, writing only the changed rows instead of rewriting the table.

        ``keep_flag`` names an extra boolean column. Where it is false or null, the key is deleted instead.
        """
        if keep_flag is None:
            df = df.withColumn(_REMOVED, F.lit(False))
        else:
            df = df.withColumn(_REMOVED, ~F.col(keep_flag).eqNullSafe(True)).drop(
                keep_flag
            )
        current = self._current()
        if current.schema is None:
            self.replace(df.filter(~F.col(_REMOVED)).drop(_REMOVED), progress)
            return
        self._check_columns(df.drop(_REMOVED), current)
        upserts = [*current.upserts, self._write(df)]
        self._publish(current, replace(current, upserts=upserts, keys=keys), progress)
        if len(upserts) >= MAX_PENDING_UPSERTS:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table into a single data folder, preserving its contents and progress."""
        self.replace(self.read(), self.progress())

    def _check_columns(self, df: DataFrame, manifest: _Manifest) -> None:
        expected = StructType.fromJson(manifest.schema).simpleString()
        actual = df.schema.simpleString()
        if actual != expected:
            raise SchemaError(
                f"The table at {self._root.uri} holds {expected}, not {actual}"
            )

    def _latest_changes(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(_REMOVED, "boolean")
        upserts = [self._scan([name], schema) for name in manifest.upserts]
        if len(upserts) == 1:
            return upserts[0]
        sequenced = [
            df.withColumn("_order", F.lit(order)) for order, df in enumerate(upserts)
        ]
        latest_first = Window.partitionBy(*manifest.keys).orderBy(F.desc("_order"))
        ranked = reduce(DataFrame.unionByName, sequenced).withColumn(
            "_age", F.row_number().over(latest_first)
        )
        return ranked.filter(F.col("_age") == 1).drop("_order", "_age")

    def _scan(self, folder_names: list[str], schema: StructType) -> DataFrame:
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self._root.uri}/{name}" for name in folder_names))

    def _matching_part(self, name: str) -> str:
        partition_path = f"{name}/{_MATCHES}=true"
        return partition_path if (self._root / partition_path).exists() else name

    def _write(self, df: DataFrame, split_by: Column | None = None) -> str:
        folder = ManagedFolder(self._root, "rows")
        self._written.append(folder)
        if split_by is None:
            df.write.parquet(folder.uri)
        else:
            # Allow more concurrent writers than the two partitions need, or Spark sorts each task's rows by partition.
            with default_setting(
                df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 3
            ):
                df.withColumn(_MATCHES, split_by.eqNullSafe(True)).write.partitionBy(
                    _MATCHES
                ).parquet(folder.uri)
        return folder.name

    def _manifest_file(self, version: int) -> Location:
        return self._manifests / f"{version:012d}.json"

    def _current(self) -> _Manifest:
        if self._version == 0:
            committed = (
                name for name in self._manifests.names() if name.endswith(".json")
            )
            self._version = max(
                (int(name.removesuffix(".json")) for name in committed), default=0
            )
        while self._manifest_file(self._version + 1).is_file():
            self._version += 1
        if self._version == 0:
            return _Manifest()
        return _Manifest(**json.loads(self._manifest_file(self._version).read_text()))

    def _publish(self, previous: _Manifest, updated: _Manifest, progress: Any) -> None:
        manifest = replace(updated, version=previous.version + 1, progress=progress)
        self._manifest_file(manifest.version).publish_text(json.dumps(asdict(manifest)))
        self._version = manifest.version
        # Retain the previous version for in-flight readers. Folders written by other runs are never deleted.
        in_use = {*manifest.base, *manifest.upserts, *previous.base, *previous.upserts}
        for folder in self._written:
            if folder.name not in in_use:
                folder.remove()
        self._written = [folder for folder in self._written if folder.name in in_use]
