"""Tests for weighted source mixing and hypergeometric splitting of quotas across shards."""

from collections import Counter
from itertools import groupby
from math import comb

import pytest
from pyspark.sql import functions as F

from ledgerscan.llm.hypergeometric import hypergeometric, split_quotas
from ledgerscan.llm.mixing import Mix, MixSettings, cyclic_weights
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_native_plan,
    documents,
    random_text,
    split_words,
)
from tests.support import make_df, large_input_plans, collect_rows

SOURCES = ["hot"] * 6 + ["Zed", "a", "é", None, "unweighted"]
ROWS = [
    (n, random_text(n, 100 + n * 37 % 300), SOURCES[n % len(SOURCES)])
    for n in range(330)
] + EDGE_CASE_ROWS
WEIGHTS = {
    "hot": 2.0,
    "Zed": 5.0,
    "a": 0.3,
    "é": 0.1,
    None: 1.0,
    "odd": 2.0,
    "absent": 9.0,
}
SETTINGS = MixSettings(budget=1.5, max_repeats=2, block_words=1000, shard_blocks=20)


def make_mix(spark, rows):
    return Mix(
        documents(spark, rows),
        make_df(spark, WEIGHTS.items(), "source string, weight double"),
        SETTINGS,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return make_mix(spark, ROWS)


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def compute_expected_targets(sizes):
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if source in WEIGHTS
    }
    remaining_budget = 1.5 * sum(sizes.values())
    while remaining_budget > 0:
        total_weight = sum(WEIGHTS[source] for source in uncapped_sources)
        targets |= {
            source: targets[source] + remaining_budget * WEIGHTS[source] / total_weight
            for source in uncapped_sources
        }
        capped_sources = {
            source for source in uncapped_sources if targets[source] > 2 * sizes[source]
        }
        remaining_budget = sum(
            targets[source] - 2 * sizes[source] for source in capped_sources
        )
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def test_targets_match_iterative_budget_redistribution(usage):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    assert {row.source: row.source_size for row in usage} == sizes
    assert {row.source: row.target for row in usage} == pytest.approx(
        compute_expected_targets(sizes)
    )


def test_each_source_is_within_half_a_document_of_target(usage):
    for source in {row.source for row in usage}:
        source_rows = [row for row in usage if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        repeats = {row.taken / row.size for row in source_rows if row.size}
        assert repeats <= {0, 1} or repeats <= {1, 2}


def test_mixed_documents_are_untruncated_and_match_usage(mix, usage):
    mixed = mix.documents(labelled=True)
    rows = mixed.collect()
    sample_counts = Counter(
        (row.doc_id, len(split_words(row.text)), row.shard) for row in rows
    )
    assert sample_counts == Counter(
        (row.doc_id, row.size, shard) for row in usage for shard in row.shards
    )
    assert sorted(shard for shard, _ in groupby(row.shard for row in rows)) == list(
        range(mix.shards)
    )
    assert_extra_columns_preserved(mixed)
    assert_native_plan(mixed)


def test_usage_is_independent_of_row_order_and_join_strategy(spark, usage):
    with large_input_plans(spark):
        actual = make_mix(spark, ROWS[::-1]).usage().collect()
    assert Counter(map(str, actual)) == Counter(map(str, usage))


def test_empty_corpus_returns_empty_mix(spark):
    empty_mix = make_mix(spark, [])
    assert empty_mix.usage().isEmpty() and empty_mix.documents().isEmpty()


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(1, "x", source) for source in ("a", None, "\U0001f600", "Z", "～", "a")],
    )
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "Z": 5,
        "a": 2,
        "～": 1,
        "\U0001f600": 5,
        None: 2,
    }


def test_split_quotas_preserves_totals_and_balances_shards(spark):
    quotas = {1: 3_000_000, 2: 1, 3: 0, 4: 777}
    allocations = collect_rows(
        split_quotas(
            make_df(spark, quotas.items(), "source_no int, blocks long"),
            shards=300,
            seed=1,
        )
    )
    shard_totals, source_totals = Counter(), Counter()
    for shard, source, first_block, blocks in allocations:
        assert first_block == source_totals[source]
        source_totals[source] += blocks
        shard_totals[shard] += blocks
    assert source_totals == Counter(quotas)
    assert (
        len(shard_totals) == 300
        and max(shard_totals.values()) - min(shard_totals.values()) <= 1
    )


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (F.lit(value).cast("long") for value in (30, 12, 10))
    observed_counts = dict(
        spark.range(20_000)
        .groupBy(hypergeometric(population, successes, draws, F.col("id")))
        .count()
        .collect()
    )
    for outcome in range(11):
        expected = comb(12, outcome) * comb(18, 10 - outcome) / comb(30, 10)
        assert observed_counts.get(outcome, 0) / 20_000 == pytest.approx(
            expected, abs=0.01
        )
