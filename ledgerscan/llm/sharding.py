"""Size-balanced sharding using longest-processing-time (LPT) scheduling of groups that must be co-located.

Groups are assigned in descending size order to the least loaded shard, tracked in a min-heap. Groups of equal
size are interchangeable, so the heap only needs the group count per size, and Spark maps individual groups to
the assignments. This is equivalent to scheduling the groups one by one. Only the size histogram is streamed
through a single task; a corpus of B bytes has fewer than sqrt(2B) distinct group sizes.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.llm.columns import (
    byte_count,
    document_key,
    hash_range_bucket,
    pack_row,
    int_div,
    text_digest,
    unpack_row,
)
from ledgerscan.sources.scratch import materialize, materialize_result

# Size of the length field stored with each record's text.
RECORD_HEADER_BYTES = 8

# Groups of equal size are joined to the schedule in pages, so that a very common size doesn't skew the join.
_PAGE_GROUPS = 256

_BATCH_ROWS = 10_000


def record_bytes(text: Column | str = "text") -> Column:
    """Return the stored size of a document in bytes, including its header."""
    return byte_count(text) + RECORD_HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    group: Column | None = None,
    key: Column | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based position within its shard.

    Rows with the same ``group`` get the same shard and consecutive slots. By default, rows are grouped by text,
    ``size`` is ``record_bytes``, and the ``key`` identifying rows within a group is derived from id and text.
    Shard sizes differ by at most the size of the last group assigned to the largest shard, so they are balanced
    unless a single group exceeds the average shard size.

    Null and empty texts form one group, as do null ``group`` values. Sizes that are null or below 1 are treated
    as 1. Ties are broken by lowest shard id, and by hash among groups. Duplicate rows each get a slot. With fewer
    groups than shards, or none, the higher-numbered shards stay empty. ``docs`` is read twice and shuffled once.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    spark = docs.sparkSession
    rows = docs.select(
        pack_row(),
        F.struct((text_digest() if group is None else group).alias("value")).alias(
            "group"
        ),
        F.greatest(
            record_bytes() if size is None else size.cast("long"), F.lit(1)
        ).alias("size"),
        F.xxhash64(document_key() if key is None else key).alias("order"),
    ).withColumn("cell", hash_range_bucket(spark, F.col("order")))
    cells = materialize_result(
        spark, lambda: _assign_cells(rows, shards), "shard-places"
    )
    index_in_cell = (
        F.row_number().over(Window.partitionBy("group", "cell").orderBy("order")) - 1
    )
    assigned = rows.join(cells, ["group", "cell"]).withColumn(
        "slot", F.col("offset") + index_in_cell
    )
    return unpack_row(assigned, "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new ``path`` as Parquet, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


class ShardLoadHeap:
    """A min-heap of shards ordered by load."""

    def __init__(self, shards: int):
        self._heap = [(0, shard) for shard in range(shards)]

    def add(self, size: int, num_groups: int) -> Counter[int]:
        """Assign each of ``num_groups`` equal-sized groups to the least loaded shard; return counts per shard."""
        counts = (
            self._fill_level(size, num_groups)
            if num_groups > 16 * len(self._heap)
            else Counter()
        )
        for _ in range(num_groups - counts.total()):
            load, shard = self._heap[0]
            heapq.heapreplace(self._heap, (load + size, shard))
            counts[shard] += 1
        return counts

    def _fill_level(self, size: int, num_groups: int) -> Counter[int]:
        """Bulk-assign groups up to the highest load all shards can reach, leaving fewer groups than shards."""

        def count_needed(level: int) -> Counter[int]:
            return Counter(
                {
                    shard: -((load - level) // size)
                    for load, shard in self._heap
                    if load < level
                }
            )

        levels = range(self._heap[0][0], self._heap[0][0] + size * num_groups + 1)
        counts = count_needed(
            levels[
                bisect_right(
                    levels, num_groups, key=lambda level: count_needed(level).total()
                )
                - 1
            ]
        )
        self._heap = sorted(
            (load + size * counts[shard], shard) for load, shard in self._heap
        )
        return counts


def _schedule_groups(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Convert group counts, in descending size order, to a range of group indices per size and shard."""

    def iter_assignments() -> Iterator[dict[str, int]]:
        loads = ShardLoadHeap(shards)
        for batch in batches:
            for size, num_groups in zip(
                batch["size"].to_pylist(), batch["count"].to_pylist()
            ):
                first = 0
                for shard, count in sorted(loads.add(size, num_groups).items()):
                    yield {
                        "size": size,
                        "shard": shard,
                        "first": first,
                        "last": first + count - 1,
                    }
                    first += count

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_assignments(), _BATCH_ROWS)
    )


def _assign_cells(df: DataFrame, shards: int) -> DataFrame:
    """Assign a ``shard`` and starting slot (``offset``) to each cell, a hash bucket of one group's rows."""
    cells = df.groupBy("group", "cell").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    cells = materialize(cells, "shard-cells")
    groups = cells.groupBy("group").agg(F.sum("size").alias("size"))
    sizes = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    schedule = sizes.mapInArrow(
        partial(_schedule_groups, shards=shards),
        "size long, shard long, first long, last long",
    )
    pages = F.sequence(
        int_div(F.col("first"), _PAGE_GROUPS), int_div(F.col("last"), _PAGE_GROUPS)
    )
    group_shards = (
        _with_offset(groups, within="size", weight=F.lit(1))
        .withColumn("page", int_div(F.col("offset"), _PAGE_GROUPS))
        .join(schedule.withColumn("page", F.explode(pages)), ["size", "page"])
        .filter(F.col("offset").between(F.col("first"), F.col("last")))
        .select("group", F.col("shard").cast("int"))
    )
    cell_shards = materialize(
        cells.drop("size").join(group_shards, "group"), "shard-members"
    )
    return _with_offset(
        cell_shards, within="shard", weight=F.col("rows"), then_by=("cell",)
    ).drop("rows")


def _with_offset(
    df: DataFrame, within: str, weight: Column, then_by: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``weight`` per ``within``, ordered by the hash of ``group``.

    Each hash range is summed separately, so no single task receives all rows of a hot key.
    """
    group_hash = F.xxhash64("group")
    df = df.withColumn("range", hash_range_bucket(df.sparkSession, group_hash))
    totals = df.groupBy(within, "range").agg(F.sum(weight).alias("total"))
    range_offset = F.sum("total").over(
        Window.partitionBy(within).orderBy("range")
    ) - F.col("total")
    local_offset = (
        F.sum(weight).over(
            Window.partitionBy(within, "range").orderBy(group_hash, "group", *then_by)
        )
        - weight
    )
    joined = df.join(
        totals.select(within, "range", range_offset.alias("offset")), [within, "range"]
    )
    return joined.withColumn("offset", F.col("offset") + local_offset).drop("range")
