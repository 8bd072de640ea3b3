"""Exact top-k inner product search over sharded ball trees.

Vectors are partitioned into bounded-size shards, and each shard's tree is built once and materialized. Queries
are partitioned into blocks, and each task searches one shard for one block. A block searches a single shard
first, then progressively larger waves of shards. After each wave, a query's k-th best score becomes its lower
bound, so later trees are pruned from the start and return few rows.

Vectors are integer arrays, so scores and ties are exact; use ``quantise`` to convert floats. Rows with a null
id, vector or component are dropped. Shorter vectors are zero-padded, and scores that overflow are clamped to
the 64-bit range. Duplicate candidates are retained. Queries are deduplicated by id, keeping the minimum vector.
The result is empty if there are no queries or no candidates. Extra columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from ledgerscan.llm.ball_tree import BallTree
from ledgerscan.sources.scratch import IterationState, materialize

_WAVE_GROWTH = 16


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or to null if x is null or not finite."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class VectorIndex:
    """A vector index backed by a materialized table of ``shard, tree``."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 16_384, leaf_size: int = 64
    ) -> "VectorIndex":
        """Index all ``vec_id, vector`` rows, partitioning round-robin so that duplicate ids can't cause skew."""

        def build_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if shard_batches := list(batches):
                shard = pa.Table.from_batches(shard_batches)
                tree = BallTree.build(
                    shard["vec_id"].to_numpy(),
                    _to_padded_matrix(shard["vector"]),
                    leaf_size,
                )
                yield pa.record_batch(
                    {"shard": [shard["shard"][0].as_py()], "tree": [tree.to_bytes()]}
                )

        valid_vectors = _filter_valid_vectors(vectors, "vec_id")
        num_shards = max(1, math.ceil(vectors.count() / shard_rows))
        sharded = valid_vectors.repartition(num_shards).withColumn(
            "shard", F.spark_partition_id()
        )
        trees = sharded.mapInArrow(build_tree, "shard long, tree binary")
        return cls(materialize(trees, "ball-trees"), num_shards)

    def top_k(self, queries: DataFrame, k: int, block_rows: int = 4096) -> DataFrame:
        """Return the top matches for each ``query_id, vector`` row as ``query_id, rank, vec_id, score``.

        Each query gets up to ``k`` highest-scoring matches, ranked from 1 with ties broken by the smaller
        ``vec_id``. Vectors with the same id as the query are excluded.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        deduplicated = (
            _filter_valid_vectors(queries, "query_id")
            .groupBy("query_id")
            .agg(F.min("vector").alias("vector"))
        )
        query_df = materialize(deduplicated, "search-queries")
        num_blocks = max(1, math.ceil(query_df.count() / block_rows))
        query_df = query_df.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        state = IterationState("search-best")

        def save_top_k(matches: DataFrame) -> DataFrame:
            return state.save(
                matches.select(
                    "query_id", rank.alias("rank"), "vec_id", "score"
                ).filter(F.col("rank") <= k)
            )

        best = save_top_k(
            self._visit(
                query_df.withColumn("floor", F.lit(None).cast("double")),
                num_blocks,
                range(1),
                k,
            )
        )
        shards_searched = 1
        while shards_searched < self.shards:
            shard_offsets = range(
                shards_searched, min(shards_searched * _WAVE_GROWTH, self.shards)
            )
            min_scores = best.filter(F.col("rank") == k).select(
                "query_id", F.col("score").cast("double").alias("floor")
            )
            matches = self._visit(
                query_df.join(min_scores, "query_id", "left"),
                num_blocks,
                shard_offsets,
                k,
            )
            best = save_top_k(matches.unionByName(best.drop("rank")))
            shards_searched = shard_offsets.stop
        return best

    def _visit(
        self, queries: DataFrame, num_blocks: int, shard_offsets: range, k: int
    ) -> DataFrame:
        """For each query block b, search shard ``(b + offset) % shards`` for every offset in ``shard_offsets``."""
        schema = pa.schema(
            {name: pa.int64() for name in ("query_id", "vec_id", "score")}
        )

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not (block.num_rows and shard.num_rows):
                return schema.empty_table()
            tree = BallTree.from_bytes(shard["tree"][0].as_py())
            min_scores = block["floor"].fill_null(-np.inf).to_numpy()
            matches = tree.search(
                block["query_id"].to_numpy(),
                _to_padded_matrix(block["vector"]),
                k,
                min_scores,
            )
            return pa.table(list(matches), schema=schema)

        num_shards = F.lit(self.shards)
        offsets = F.sequence(F.lit(shard_offsets.start), F.lit(shard_offsets.stop - 1))
        shard_ids = F.transform(
            offsets, lambda offset: (F.col("block") + offset) % num_shards
        )
        block_ids = F.filter(
            F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)),
            lambda block: F.pmod(F.col("shard") - block, num_shards).between(
                shard_offsets.start, shard_offsets.stop - 1
            ),
        )
        grouped_queries = queries.withColumn("shard", F.explode(shard_ids)).groupBy(
            "block", "shard"
        )
        grouped_trees = self.trees.withColumn("block", F.explode(block_ids)).groupBy(
            "block", "shard"
        )
        return grouped_queries.cogroup(grouped_trees).applyInArrow(
            search_shard, "query_id long, vec_id long, score long"
        )


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    vector_type = df.schema["vector"].dataType
    if not (
        isinstance(vector_type, ArrayType)
        and isinstance(vector_type.elementType, IntegralType)
    ):
        raise TypeError(
            "Vectors must be arrays of integers; quantise() makes them from floats"
        )
    typed = df.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.col(id_column).isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix, using the smallest dtype that fits their values."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    dtype = np.min_scalar_type(min(values.min(initial=-1), ~values.max(initial=0)))
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
