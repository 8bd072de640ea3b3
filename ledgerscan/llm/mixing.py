"""Mix data sources according to target weights, using DataFrame operations only.

1. A word budget is allocated to sources by weight. Repeats are capped, and any excess goes to the other sources.
2. In each pass over a source (an epoch), documents are hashed to positions, and equal-width position ranges form
   the source's blocks. The last epoch is cut off at the position that brings the source closest to its target.
3. A hypergeometric splitting tree distributes each source's exact block quota across the output shards.
4. Each shard takes its blocks from a permutation of the source's blocks and shuffles their documents locally.

Planning reads a narrow table of document sizes. No source is ever globally sorted or collected, and only tables
with one row per source pass through a single task. The output is deterministic for a given seed.

Documents are never split, so a source misses its target by at most half a document. Documents without words are
never sampled. Null is treated as a regular source, and sources without a positive weight are excluded. Rows with
the same source, id and text each count, and are sampled or skipped together. Empty input produces an empty mix.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.llm.columns import (
    WORD_PATTERN,
    document_key,
    hash_range_bucket,
    pack_row,
    int_div,
    unpack_row,
    word_count,
)
from ledgerscan.llm.hypergeometric import split_quotas
from ledgerscan.plans.skew import broadcast_if_small
from ledgerscan.session import get_shuffle_partitions
from ledgerscan.sources.scratch import materialize

_POSITION_BITS = 62

# A prime larger than any quota, so multiplying by it permutes the block numbers modulo the quota.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixSettings:
    """``budget`` is the mix size as a multiple of the total word count; ``block_words`` is the mean block size."""

    budget: float = 1.0
    max_repeats: int = 1
    block_words: int = 16_384
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_repeats, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The budget can't be negative, and repeats, block and shard sizes must be at least 1"
            )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.get(
        F.lit([float(value) for value in pattern]), source_index % len(pattern)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


class Mix:
    """An eagerly planned mix of ``docs`` (``doc_id, text, source``) according to ``weights`` (``source, weight``)."""

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ):
        self._docs, self._settings = docs, settings
        self._sized = materialize(
            docs.select(
                "doc_id",
                _source_key(),
                document_key().alias("key"),
                word_count("text").alias("size"),
            ),
            "mix-sizes",
        )
        targets = materialize(
            _compute_source_targets(self._sized, weights, settings), "mix-targets"
        )
        sources = materialize(
            _with_quotas(targets, self._last_epoch_ends(targets), settings),
            "mix-sources",
        )
        self._sources = broadcast_if_small(sources)
        self.shards = max(
            1,
            math.ceil(
                (sources.agg(F.sum("quota")).first()[0] or 0) / settings.shard_blocks
            ),
        )
        self._blocks = broadcast_if_small(
            materialize(self._deal_blocks(sources), "mix-blocks")
        )

    def documents(self, labelled: bool = False) -> DataFrame:
        """Return one row for each time a document is sampled, adding ``epoch`` and ``shard`` if ``labelled``.

        Each shard is one partition, with its rows in pseudorandom order.
        """
        nonempty_docs = self._docs.filter(F.col("text").rlike(WORD_PATTERN))
        sampled = self._draw(
            nonempty_docs.select(pack_row(), _source_key(), document_key().alias("key"))
        )
        sort_key = F.xxhash64("shard", "epoch", "key", F.lit(self._settings.seed))
        shuffled = sampled.repartitionById(self.shards, "shard").sortWithinPartitions(
            sort_key
        )
        return (
            unpack_row(shuffled, "epoch", "shard") if labelled else unpack_row(shuffled)
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, words sampled (``taken``) and ``shards``."""
        join_keys = ["source_key", "key", "size"]
        samples_by_doc = self._draw(self._sized.filter(F.col("size") > 0)).groupBy(
            join_keys
        )
        assigned = samples_by_doc.agg(
            F.array_sort(F.collect_set(F.struct("epoch", "shard")))["shard"].alias(
                "shards"
            )
        )
        shards = F.coalesce("shards", F.array().cast("array<int>"))
        return (
            self._sized.join(assigned, join_keys, "left")
            .join(self._sources, "source_key")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                (F.col("size") * F.size(shards)).alias("taken"),
                "source_key.source",
                shards.alias("shards"),
            )
        )

    def _place(self, epoch_col: str) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self._settings.seed), epoch_col, "key"),
            64 - _POSITION_BITS,
        )

    def _last_epoch_ends(self, targets: DataFrame) -> DataFrame:
        """Return ``source_no, end``, where ``end`` is the exclusive cutoff position of a partial last epoch.

        The range containing the cutoff is found first, so only the documents in that range need sorting.
        """
        partial_epochs = targets.filter(F.col("rest") > 0).select(
            "source_key", "source_no", "epochs", "rest"
        )
        positions = (
            self._sized.filter(F.col("size") > 0)
            .join(broadcast_if_small(partial_epochs), "source_key")
            .select("source_no", "rest", "size", self._place("epochs").alias("place"))
            .withColumn(
                "range", hash_range_bucket(targets.sparkSession, F.col("place") * 2)
            )
        )
        ranges = _find_remainder_cutoffs(
            positions.withColumn("before", F.lit(0)), "range"
        )
        ranges = broadcast_if_small(
            materialize(ranges.select("source_no", "range", "before"), "mix-ranges")
        )
        cutoffs = _find_remainder_cutoffs(
            positions.join(ranges, ["source_no", "range"]), "place"
        )
        include_boundary = F.col("before") + F.col("words") / 2 <= F.col("rest")
        return cutoffs.select(
            "source_no", (F.col("place") + include_boundary.cast("long")).alias("end")
        )

    def _deal_blocks(self, sources: DataFrame) -> DataFrame:
        """Assign every block in each source's quota to a shard, returning ``source_no, block, shard``."""
        seed = self._settings.seed
        shard_quotas = split_quotas(
            sources.select("source_no", F.col("quota").alias("blocks")),
            self.shards,
            seed,
        )
        block_index = F.explode(
            F.sequence("first", F.col("first") + F.col("blocks") - 1)
        )
        permuted = F.col("turn").cast("decimal(18,0)") * _STRIDE + F.xxhash64(
            F.lit(seed), "source_no"
        )
        return (
            shard_quotas.repartition(
                min(self.shards, get_shuffle_partitions(sources.sparkSession)), "shard"
            )
            .join(self._sources.select("source_no", "quota"), "source_no")
            .withColumn("turn", block_index)
            .select(
                "source_no",
                F.pmod(permuted, F.col("quota")).cast("long").alias("block"),
                "shard",
            )
        )

    def _draw(self, df: DataFrame) -> DataFrame:
        block = F.col("epoch") * F.col("epoch_blocks") + int_div(
            F.col("place"), F.col("block_width")
        )
        return (
            df.join(self._sources, "source_key")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), "epochs")))
            .withColumn("place", self._place("epoch"))
            .filter(
                (F.col("epoch") < F.col("epochs")) | (F.col("place") < F.col("end"))
            )
            .select(*df.columns, "epoch", "source_no", block.alias("block"))
            .join(self._blocks, ["source_no", "block"])
        )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").alias("source")).alias("source_key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size and ``target``, split into full ``epochs`` and a remainder in words (``rest``).

    Uses water-filling: targets are min(limit, level * weight) at the level where they sum to the budget. With
    sources sorted by the level at which they reach their limit, each split into capped and uncapped sources
    gives a candidate level, and the solution is the highest candidate.
    """
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    positive_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    size = F.col("source_size")
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.when(weight > 0, size * settings.max_repeats).otherwise(0)
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(F.try_divide(limit, weight), "source_key")
    capped_words = F.sum(limit).over(fill_window) - limit
    uncapped_weight = F.sum(weight).over(
        fill_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    level = F.try_divide(
        settings.budget * F.sum(size).over(global_window) - capped_words,
        uncapped_weight,
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast("int")
    return (
        source_sizes.join(positive_weights, "source_key", "left")
        .withColumns(
            {
                "level": level,
                "source_no": F.row_number().over(Window.orderBy("source_key")),
            }
        )
        .withColumn(
            "target", F.least(limit, F.max("level").over(global_window) * weight)
        )
        .withColumns({"epochs": epochs, "rest": F.col("target") - epochs * size})
        .drop("weight", "level")
    )


def _find_remainder_cutoffs(positions: DataFrame, order: str) -> DataFrame:
    """For each source, find the value of the ``order`` column at which the cumulative word count reaches ``rest``.

    Also returns the word count at that value (``words``) and the running total preceding it (``before``).
    """
    words = F.col("words")
    words_before = F.col("before")
    remainder = F.col("rest")
    return (
        positions.groupBy("source_no", "rest", "before", order)
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "before",
            words_before
            + F.sum(words).over(Window.partitionBy("source_no").orderBy(order))
            - words,
        )
        .filter((words_before < remainder) & (remainder <= words_before + words))
    )


def _with_quotas(
    targets: DataFrame, cutoffs: DataFrame, settings: MixSettings
) -> DataFrame:
    def ceil_div(dividend: Column, divisor: Column) -> Column:
        return int_div(dividend - 1 + divisor, divisor)

    return (
        targets.join(cutoffs, "source_no", "left")
        .fillna({"end": 0})
        .withColumn(
            "epoch_blocks",
            F.greatest(F.lit(1), F.ceil(F.col("source_size") / settings.block_words)),
        )
        .withColumn(
            "block_width", ceil_div(F.lit(2**_POSITION_BITS), F.col("epoch_blocks"))
        )
        .withColumn(
            "quota",
            F.col("epochs") * F.col("epoch_blocks")
            + ceil_div(F.col("end"), F.col("block_width")),
        )
    )
