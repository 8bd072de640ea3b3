"""Skew-aware joins that salt hot keys to keep tasks balanced.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle, and it
detects skew by input size, not by a key's fan-out. Most joins here have an aggregated input or multiply
rows, so hot keys are salted explicitly: one side is split across tasks and the other is replicated to each.

Salting affects only partitioning. No rows are dropped and the result is the same as for an unsalted join.
Identical rows get the same salt, so a side that may have many duplicates should carry an ID or be aggregated.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.session import get_shuffle_partitions

# A key is hot if it has more rows than this on either side of a join.
ROWS_PER_SPLIT = 4096

# A key is high-fan-out (``is_crowded``) if the product of its left and right row counts exceeds this.
CROWDED_PAIRS = 2_000_000

# Sampling fraction for estimating row counts per key, small enough that the shuffle is negligible.
PROBE_RATE = 1 / 128

# Caps the list of hot keys, which is broadcast. Any key beyond the cap has under 1/10,000 of the rows and
# is joined unsalted.
MAX_HOT_KEYS = 10_000

# Broadcast row limit. A table of keys and counts this size takes tens of megabytes as a hash table.
BROADCAST_ROWS = 500_000

_SALT = "_salt"


class HotKeys:
    """The hot keys of a join of ``left`` and ``right``, detected once and reusable across iterations.

    Each hot key is split on the side where it has more rows. Without ``right``, only ``left`` is sampled
    and split, as outer, semi and anti joins require. Sampling costs an extra scan of the key columns.
    """

    def __init__(
        self, keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
    ):
        self._keys = list(keys)
        self._partitions = get_shuffle_partitions(left.sparkSession)
        self._sizes = _estimate_key_sizes(self._keys, left, right)
        # Cast keys to common types before hashing, or the two sides could disagree on which keys are hot.
        self._key_hash = F.xxhash64(
            *(F.col(key).try_cast(self._sizes.schema[key].dataType) for key in keys)
        )
        hot_keys = (
            self._sizes.filter((F.col("rows") > ROWS_PER_SPLIT) | F.col("is_crowded"))
            .select(
                self._key_hash.alias("key_hash"), "rows", "mostly_left", "is_crowded"
            )
            .orderBy(F.desc("rows"))
            .take(MAX_HOT_KEYS)
        )
        self._may_be_crowded = len(hot_keys) == MAX_HOT_KEYS or any(
            key.is_crowded for key in hot_keys
        )
        splits = {
            "_key_hash": [key.key_hash for key in hot_keys],
            "_split_left": [key.mostly_left for key in hot_keys],
            "_splits": [
                min(4 * self._partitions, math.ceil(key.rows / ROWS_PER_SPLIT))
                for key in hot_keys
            ],
        }
        self._splits = (
            F.broadcast(left.sparkSession.createDataFrame(pa.table(splits)))
            if hot_keys
            else None
        )

    def crowded(self) -> DataFrame | None:
        """Return all high-fan-out keys, without the ``MAX_HOT_KEYS`` cap, or ``None`` if known to be empty."""
        return (
            self._sizes.filter("is_crowded").select(self._keys)
            if self._may_be_crowded
            else None
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        multiplies: bool = False,
    ) -> DataFrame:
        """Join ``left`` and ``right`` on the join keys, salting hot keys.

        Spark sizes tasks by their input, so a join that ``multiplies`` rows is repartitioned across all
        shuffle partitions regardless of input size.
        """
        keys = self._keys
        if self._splits is not None:
            left, right, keys = (
                self._salt(left, is_left=True),
                self._salt(right, is_left=False),
                [*keys, _SALT],
            )
        if multiplies:
            left, right = (
                side.repartition(self._partitions, *keys) for side in (left, right)
            )
            left = left.hint("merge")
        return left.join(right, keys, how).drop(_SALT)

    def _salt(self, side: DataFrame, is_left: bool) -> DataFrame:
        # The salt is a deterministic hash of the row, so a retried task sends each row to the same partition.
        hashable_cols = [name for name, dtype in side.dtypes if "map<" not in dtype]
        row_salt = F.array(F.pmod(F.xxhash64(*hashable_cols), F.col("_splits")))
        all_salts = F.sequence(F.lit(0), F.coalesce(F.col("_splits") - 1, F.lit(0)))
        salts = F.when(F.col("_split_left") == is_left, row_salt).otherwise(all_salts)
        with_splits = side.withColumn("_key_hash", self._key_hash).join(
            self._splits, "_key_hash", "left"
        )
        return with_splits.select(*side.columns, F.explode(salts).alias(_SALT))


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join whose output may far exceed its inputs. Both inputs should be materialized."""
    return HotKeys(keys, left, right).join(left, right, multiplies=True)


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    ``how`` is inner, left, left_semi or left_anti. If either side is within the session's broadcast
    threshold, skew is harmless and a plain join is used; otherwise hot keys are salted. If ``df`` is
    expensive to compute, pass a cheaper DataFrame with the same keys as ``measure_on``.
    """
    stats_source = df if measure_on is None else measure_on
    if _is_broadcastable(stats_source) or _is_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), how)
    return HotKeys(keys, stats_source).join(df, lookup_df, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _estimate_key_sizes(
    keys: list[str], left: DataFrame, right: DataFrame | None
) -> DataFrame:
    def sample_keys(side: DataFrame, is_left: bool) -> DataFrame:
        return side.select(*keys, F.lit(is_left).alias("is_left")).sample(
            fraction=PROBE_RATE, seed=int(is_left)
        )

    samples = (
        sample_keys(left, True)
        if right is None
        else sample_keys(left, True).union(sample_keys(right, False))
    )
    left_count = F.count_if("is_left") / PROBE_RATE
    right_count = F.count_if(~F.col("is_left")) / PROBE_RATE
    return samples.groupBy(keys).agg(
        F.greatest(left_count, right_count).alias("rows"),
        (left_count >= right_count).alias("mostly_left"),
        (left_count * right_count > CROWDED_PAIRS).alias("is_crowded"),
    )
