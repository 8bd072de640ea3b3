"""Split exact quotas across shards with a tree of multivariate hypergeometric samples, in Spark SQL.

The root covers all shards and all blocks. Each node bisects its shard range, samples the left half's blocks
without replacement, and assigns the remainder to the right half. Quotas are preserved exactly, shard sizes
differ by at most one block, and each shard's source mix is distributed as if all blocks had been randomly
permuted. A node is one row with one entry per source, so individual blocks are never materialized or sorted.
Random values are derived by hashing the seed and the node, which makes task retries deterministic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.llm.columns import int_div
from ledgerscan.session import get_shuffle_partitions

# Tail cutoff: outcomes more than _TAIL * (standard deviation + 1) from the mean have a probability below 1e-15.
_TAIL = 10

_LEVELS_PER_STAGE = 8


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each source's ``blocks`` to shards as disjoint ranges. Return ``shard, source_no, first, blocks``."""
    zero = F.lit(0).cast("long")
    runs = F.array_sort(
        F.collect_list(F.struct("source_no", zero.alias("first"), "blocks"))
    )
    nodes = quotas.agg(runs.alias("runs")).withColumns(
        {"low": zero, "high": F.lit(shards).cast("long")}
    )
    left_blocks = _sample_left_blocks(seed)
    children = _split_into_halves()
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("left_blocks", left_blocks)
            .select(children)
            .filter(F.col("low") < F.col("high"))
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "low"
            )
    return nodes.select(
        F.col("low").cast("int").alias("shard"), F.inline("runs")
    ).filter(F.col("blocks") > 0)


def hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` appear in ``draws`` items taken without replacement from ``total``.

    Uses weighted reservoir sampling of size one in a single pass over the possible outcomes. Each weight is
    derived from the previous one, which avoids computing factorials.
    """
    sample_fraction = F.try_divide(draws, total)
    mean = successes * sample_fraction
    max_deviation = _TAIL * (
        F.sqrt(mean * (1 - F.try_divide(successes, total)) * (1 - sample_fraction)) + 1
    )
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        mass = acc["mass"] + acc["weight"]
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / 2**53
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        choice = F.when(uniform * mass < acc["weight"], outcome).otherwise(
            acc["choice"]
        )
        return _named_struct(weight=acc["weight"] * pmf_ratio, mass=mass, choice=choice)

    initial = _named_struct(
        weight=F.lit(1.0), mass=F.lit(0.0), choice=F.lit(0).cast("long")
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial,
        update_reservoir,
        lambda acc: acc["choice"],
    )


def _midpoint() -> Column:
    return int_div(F.col("low") + F.col("high"), 2)


def _sample_left_blocks(seed: int) -> Column:
    """Sample the left child's block count for each source in turn, from the remaining population."""

    def sample_source(acc: Column, run: Column) -> Column:
        node_seed = F.xxhash64(F.lit(seed), "low", "high", run["source_no"])
        return _let(
            hypergeometric(acc["urn"], run["blocks"], acc["wanted"], node_seed),
            lambda num_drawn: _named_struct(
                urn=acc["urn"] - run["blocks"],
                wanted=acc["wanted"] - num_drawn,
                drawn=F.array_append(acc["drawn"], num_drawn),
            ),
        )

    total_blocks = F.aggregate(
        "runs.blocks", F.lit(0).cast("long"), lambda acc, blocks: acc + blocks
    )
    sample_size = int_div(
        total_blocks * (_midpoint() - F.col("low")), F.col("high") - F.col("low")
    )
    initial = _named_struct(
        urn=total_blocks, wanted=sample_size, drawn=F.array().cast("array<long>")
    )
    return F.aggregate("runs", initial, sample_source, lambda acc: acc["drawn"])


def _split_into_halves() -> Column:
    def make_left_run(run: Column, num_drawn: Column) -> Column:
        return _named_struct(
            source_no=run["source_no"], first=run["first"], blocks=num_drawn
        )

    def make_right_run(run: Column, num_drawn: Column) -> Column:
        return _named_struct(
            source_no=run["source_no"],
            first=run["first"] + num_drawn,
            blocks=run["blocks"] - num_drawn,
        )

    return F.inline(
        F.array(
            _named_struct(
                low=F.col("low"),
                high=_midpoint(),
                runs=F.zip_with("runs", "left_blocks", make_left_run),
            ),
            _named_struct(
                low=_midpoint(),
                high=F.col("high"),
                runs=F.zip_with("runs", "left_blocks", make_right_run),
            ),
        )
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), body)[0]
