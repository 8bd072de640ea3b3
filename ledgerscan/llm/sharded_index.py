"""Compact lookup indexes over 64-bit keys, split into bounded-size shards and used to annotate documents.

An index is a materialized table with one row of packed arrays per shard. An index within the size limit is
broadcast and probed without a shuffle. A larger one stays on the executors: each block of documents shuffles
its packed distinct keys to the shards and receives the lookup values. Both strategies give the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.llm.batches import (
    pack_runs,
    find_run_starts,
    iter_slices,
    make_text_udf,
    unpack_runs,
)
from ledgerscan.llm.columns import byte_count, document_key, pack_row, unpack_row

# Broadcast threshold for a single lookup structure.
BROADCAST_BYTES = 128 << 20

# Target text size per document block, and per lane (one task's share of the lookups against one shard).
BLOCK_BYTES = 8 << 20
LANE_BYTES = 64 << 20

# Maps a shard's arrays and a subset of its keys to one row of integers per key.
LookUp = Callable[[Mapping[str, bytes], np.ndarray], np.ndarray]

# Maps document columns to their lookup keys and a callback that builds the results from the lookup values.
Reader = Callable[..., tuple[np.ndarray, Callable[[np.ndarray], pa.StructArray]]]


def shard_of(key: Column, shards: int) -> Column:
    """Return the shard id for a hash. Shards are equal-width ranges of the unsigned hash space."""
    return F.shiftright(F.shiftrightunsigned(key, 32) * shards, 32)


def shard_runs(sorted_keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of the sorted unsigned keys and the offsets delimiting each shard's keys."""
    shard_ids = (sorted_keys >> 32) * shards >> 32
    run_starts = find_run_starts(shard_ids)
    return shard_ids[run_starts].astype(np.int64), np.append(run_starts, len(shard_ids))


@dataclass(frozen=True)
class ShardedIndex:
    """A materialized ``table`` of ``shard`` and binary columns; ``look_up`` returns ``width`` integers per key.

    Lookups against a missing shard return zeros. Multiple ``structures`` over the same keys can share a table
    and pool their size limits, so that all of them are probed in one pass.
    """

    table: DataFrame
    shards: int
    look_up: LookUp
    width: int = 1
    structures: int = 1

    def annotate(
        self,
        docs: DataFrame,
        inputs: Sequence[str],
        reader: Reader,
        fields: Mapping[str, str],
    ) -> DataFrame:
        """Add ``fields`` (name to type), computed by ``reader`` from the ``inputs`` columns (text column first)."""
        result_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"
        can_broadcast = self.size_in_bytes() <= self.structures * BROADCAST_BYTES
        probe = self._probe_in_place if can_broadcast else self._probe_by_shuffle
        return unpack_row(
            probe(docs, inputs, reader, result_type).select("row", "result.*"), *fields
        )

    def size_in_bytes(self) -> int:
        """Return the total size of the packed arrays across all shards."""
        row_bytes = sum(
            F.length(name).cast("long")
            for name in self.table.columns
            if name != "shard"
        )
        return self.table.agg(F.sum(row_bytes)).first()[0] or 0

    def _probe_in_place(
        self, docs: DataFrame, inputs: Sequence[str], reader: Reader, result_type: str
    ) -> DataFrame:
        shards = self.shards
        look_up = self.look_up
        width = self.width
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            {
                row.shard: row.asDict()
                for row in self.table.toLocalIterator(prefetchPartitions=True)
            }
        )

        def probe(*columns: pa.Array) -> pa.Array:
            keys, build_results = reader(*columns)
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            values = np.zeros((len(unique_keys), width), np.int64)
            shard_ids, offsets = shard_runs(unique_keys, shards)
            for shard, start, stop in zip(shard_ids.tolist(), offsets, offsets[1:]):
                if shard in broadcast_index.value:
                    values[start:stop] = look_up(
                        broadcast_index.value[shard], unique_keys[start:stop]
                    )
            return build_results(values[inverse])

        return docs.select(
            pack_row(), make_text_udf(probe, result_type)(*inputs).alias("result")
        )

    def _probe_by_shuffle(
        self, docs: DataFrame, inputs: Sequence[str], reader: Reader, result_type: str
    ) -> DataFrame:
        shards = self.shards
        look_up = self.look_up
        width = self.width
        message_schema = pa.schema(
            {"block": pa.int64(), "shard": pa.int64(), "payload": pa.binary()}
        )
        message_ddl = "block long, shard long, payload binary"

        def read_block(block: pa.Table) -> tuple[np.ndarray, Callable]:
            rows = block["row"].combine_chunks()
            return reader(*(rows.field(name) for name in inputs))

        def build_requests(block: pa.Table) -> pa.Table:
            keys = np.sort(read_block(block)[0])
            unique_keys = keys[find_run_starts(keys)]
            shard_ids, offsets = shard_runs(unique_keys, shards)
            block_ids = np.full(len(shard_ids), block["block"][0].as_py())
            return pa.table(
                [block_ids, shard_ids, pack_runs(unique_keys, offsets)],
                schema=message_schema,
            )

        def probe_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
            if not shard_table.num_rows:
                return message_schema.empty_table()
            (arrays,) = shard_table.to_pylist()
            payloads = requests["payload"].combine_chunks()
            key_batches = (
                unpack_runs(payloads[part], np.uint64) for part in iter_slices(payloads)
            )
            values = [
                pack_runs(look_up(arrays, keys).astype(np.int64), offsets)
                for keys, offsets in key_batches
            ]
            return pa.table(
                [requests["block"], requests["shard"], pa.chunked_array(values)],
                schema=message_schema,
            )

        def merge_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            keys, build_results = read_block(block)
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            shard_ids, offsets = shard_runs(unique_keys, shards)
            has_response = np.repeat(
                np.isin(shard_ids, responses["shard"].to_numpy()), np.diff(offsets)
            )
            response_values, _ = unpack_runs(
                responses.sort_by("shard")["payload"].combine_chunks(), np.int64
            )
            values = np.zeros((len(unique_keys), width), np.int64)
            values[has_response] = response_values.reshape(-1, width)
            return pa.table(
                {"row": block["row"], "result": build_results(values[inverse])}
            )

        total_bytes = docs.agg(F.sum(byte_count("text") + 64)).first()[0] or 1
        num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
        num_lanes = math.ceil(total_bytes / shards / LANE_BYTES)
        rows = docs.select(
            pack_row(), F.pmod(document_key(), F.lit(num_blocks)).alias("block")
        )
        requests = (
            rows.groupBy("block")
            .applyInArrow(build_requests, message_ddl)
            .withColumn("lane", F.col("block") % num_lanes)
        )
        replicas = self.table.withColumn(
            "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_lanes - 1)))
        )
        responses = (
            requests.groupBy("shard", "lane")
            .cogroup(replicas.groupBy("shard", "lane"))
            .applyInArrow(probe_shard, message_ddl)
        )
        schema = rows.select(
            "row", F.lit(None).cast(result_type).alias("result")
        ).schema
        return (
            rows.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(merge_responses, schema)
        )
