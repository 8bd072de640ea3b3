"""Tests for the reusable query plans against brute-force Python implementations."""

from collections import Counter
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerscan.functions.hours import step_to_period, timestamp_to_step
from ledgerscan.plans import skew
from ledgerscan.plans.components import connected_components
from ledgerscan.plans.histogram import build_histogram
from ledgerscan.plans.interval_join import Interval, IntervalJoin
from ledgerscan.plans.percentiles import exact_percentiles
from ledgerscan.plans.running import with_previous_max
from tests.support import assert_same_rows, make_df, collect_rows

LONGS = st.integers(-(2**63), 2**63 - 1)
NAMES = st.sampled_from(["hub", "hub", "hub", "a", "b", None])
TIMED_ROWS = st.lists(
    st.tuples(NAMES, st.none() | st.integers(-12, 12), NAMES), min_size=20, max_size=40
)


@given(
    st.lists(
        st.integers(-(10**12), 10**12) | st.integers(10**9, 10**9 + 5),
        min_size=1,
        max_size=60,
    )
)
@example([100, 200, 300, 1000])
@example([7] * 30)
def test_exact_percentiles_match_numpy(spark, cents):
    percents = [0, 12.5, 50, 95, 100]
    df = make_df(
        spark,
        [(Decimal(value) / 100,) for value in cents] + [(None,)],
        "v decimal(28,2)",
    )
    expected = [
        (
            pct,
            len(cents),
            float(np.percentile(cents, pct)) / 100,
            int(np.percentile(cents, pct, method="higher")),
        )
        for pct in percents
    ]
    actual = exact_percentiles(df, "v", percents).orderBy("pct").collect()
    for row, (pct, population, percentile, cutoff) in zip(
        actual, expected, strict=True
    ):
        assert (row.pct, row.population, row.cutoff * 100) == (pct, population, cutoff)
        assert row.percentile == pytest.approx(percentile)


@given(
    st.dictionaries(
        LONGS | st.integers(-70_000, 70_000),
        st.integers(-9, 99),
        min_size=10,
        max_size=80,
    )
)
def test_running_max_matches_sequential_scan(spark, values):
    positions = sorted(values)
    expected = zip(
        positions,
        [None, *accumulate((values[position] for position in positions), max)],
    )
    result = with_previous_max(
        make_df(spark, values.items(), "at long, value long"), "at", "value", "before"
    )
    assert_same_rows(collect_rows(result, "at", "before"), expected)


@given(st.lists(LONGS, min_size=1), st.integers(1, 1000))
@example([-(2**63), -73, -72, -1, 0, 71, 72, 2**63 - 1], 72)
def test_step_to_period_floors_over_full_long_range(spark, steps, hours):
    periods = make_df(spark, zip(steps), "step long").select(
        "step", step_to_period(F.col("step"), hours)
    )
    assert_same_rows(periods.collect(), [(step, step // hours) for step in steps])


def test_timestamp_to_step_returns_whole_hours_since_origin(spark):
    expected = {
        "2023-12-31 23:59:59.5": -1,
        "2024-01-01 00:59:59": 0,
        "2024-01-02 01:00:00": 25,
    }
    step = timestamp_to_step(
        F.to_timestamp_ntz("at"), F.to_timestamp_ntz(F.lit("2024-01-01"))
    )
    assert (
        dict(make_df(spark, zip(expected), "at string").select("at", step).collect())
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
@given(
    TIMED_ROWS, TIMED_ROWS, st.sampled_from([(1, 3), (-2, 2), (0, 0)]), st.booleans()
)
def test_interval_join_matches_nested_loop_join(
    spark, left, right, bounds, exclude_equal
):
    expected = [
        (key, left_step, a, right_step, c)
        for key, left_step, a in left
        for right_key, right_step, c in right
        if None not in (key, left_step, right_step)
        and key == right_key
        and bounds[0] <= right_step - left_step <= bounds[1]
        if not (exclude_equal and a is not None and a == c)
    ]
    dfs = make_df(spark, left, "k string, at long, a string"), make_df(
        spark, right, "k string, later long, c string"
    )
    join = IntervalJoin(
        *dfs,
        ["k"],
        Interval("at", "later", *bounds),
        ("a", "c") if exclude_equal else None,
    )
    assert_same_rows(collect_rows(join.pairs(), "k", "at", "a", "later", "c"), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_lookup_matches_plain_join_when_hot_keys_exceed_limit(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    keys = ["hub"] * 30 + [None] * 20 + ["busy"] * 10 + ["unlisted"] * 5 + ["rare"]
    df = make_df(spark, enumerate(keys), "id long, k string")
    lookup_df = make_df(
        spark,
        [("hub", 1), ("hub", 2), ("busy", 3), ("rare", 4), (None, 5)],
        "k string, v long",
    )
    assert collect_rows(
        skew.skew_aware_lookup(df, lookup_df, ["k"], how)
    ) == collect_rows(df.join(lookup_df, "k", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(300_000).withColumn(
        "k", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    )
    joined = skew.salted_join(skewed_df, spark.range(300_000).toDF("k"), ["k"])
    partition_sizes = Counter(
        dict(joined.groupBy(F.spark_partition_id()).count().collect())
    )
    assert partition_sizes.total() == 300_000
    assert max(partition_sizes.values()) < 90_000


def test_connected_components_of_long_path_star_and_isolated_nodes(spark):
    path = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 120)),
        (300, None),
        (301, 301),
        (None, None),
    ]
    expected = [
        *((node, 0) for node in range(40)),
        *((node, 100) for node in [*range(100, 120), 199]),
    ]
    components = connected_components(make_df(spark, edges, "a long, b long"), "a", "b")
    assert_same_rows(components.collect(), [*expected, (300, 300), (301, 301)])


def test_histogram_assigns_boundary_value_to_upper_bin(spark):
    df = make_df(
        spark,
        [(Decimal(text),) for text in ("0", "0.28", "0.29", "1")],
        "v decimal(18,2)",
    )
    non_empty_bins = build_histogram(df, "v", 100).filter("value_count > 0")
    assert collect_rows(non_empty_bins, "bin_no") == [(1,), (29,), (30,), (100,)]


@pytest.mark.parametrize("kind", ["long", "double", "decimal(18,2)"])
def test_histogram_pads_range_of_constant_column_by_half_a_unit(spark, kind):
    df = spark.range(3).select(F.lit(7).cast(kind).alias("v"))
    assert collect_rows(build_histogram(df, "v", 2)) == [
        (1, 6.5, 7.0, 0),
        (2, 7.0, 7.5, 3),
    ]
