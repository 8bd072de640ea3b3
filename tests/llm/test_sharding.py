"""Test sharding against a greedy reference that assigns one group at a time."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscan.llm.sharding import ShardLoadHeap, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)


def compute_greedy_shard_loads(sizes, shards):
    loads = [0] * shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@settings(max_examples=100)
@given(
    st.dictionaries(st.integers(1, 5000), st.integers(1, 400), max_size=8),
    st.integers(1, 9),
)
def test_batch_assignment_of_equal_size_groups_matches_greedy_assignment(
    groups_by_size, shards
):
    heap, loads = ShardLoadHeap(shards), [0] * shards
    for size, num_groups in sorted(groups_by_size.items(), reverse=True):
        for shard, num_assigned in heap.add(size, num_groups).items():
            loads[shard] += size * num_assigned
    assert loads == compute_greedy_shard_loads(
        Counter(groups_by_size).elements(), shards
    )


def test_written_shards_have_expected_loads_colocated_duplicates_and_contiguous_slots(
    spark, tmp_path
):
    rows = [(n, random_text(n, n * 7 % 900)) for n in range(200)] + EDGE_CASE_ROWS
    rows += [(1000 + n, f"tied {n:04}") for n in range(900)] + [
        (2000 + n, "one of many copies") for n in range(600)
    ]
    write_shards(
        assign_shards(documents(spark, rows), shards=5), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    written_rows = written_df.select("doc_id", "text", "shard", "slot").collect()
    assert Counter(row[:2] for row in written_rows) == Counter(row[:2] for row in rows)

    group_sizes, loads = Counter(), [0] * 5
    for row in written_rows:
        size = len((row.text or "").encode()) + 8
        group_sizes[row.text or ""] += size
        loads[row.shard] += size
    assert loads == compute_greedy_shard_loads(group_sizes.values(), 5)
    assert len({(row.text or "", row.shard) for row in written_rows}) == len(
        group_sizes
    )
    for shard in range(5):
        slots = sorted(row.slot for row in written_rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    duplicate_slots = [
        row.slot for row in written_rows if row.text == "one of many copies"
    ]
    assert max(duplicate_slots) - min(duplicate_slots) == 599
    assert_extra_columns_preserved(written_df)


def test_empty_input_returns_no_rows_and_replaces_existing_output_columns(spark):
    assigned_df = assign_shards(
        documents(spark, []).withColumnRenamed("source", "Shard"), shards=3
    )
    assert assigned_df.isEmpty() and "Shard" not in assigned_df.columns
    assert assigned_df.dtypes[-2:] == [("shard", "int"), ("slot", "bigint")]
