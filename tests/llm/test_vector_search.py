"""Test ball tree search against brute-force pairwise scoring."""

import numpy as np
from pyspark.sql import functions as F

from ledgerscan.llm import ball_tree
from ledgerscan.llm.vector_search import VectorIndex, quantise
from tests.support import assert_same_rows, make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(rows, queries, k):
    def filter_valid(records):
        return [
            (n, vector)
            for n, vector in records
            if n is not None and vector is not None and None not in vector
        ]

    for query_id, query in dict(filter_valid(queries)).items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in filter_valid(rows)
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(scored[:k], start=1)
        )


def search(spark, rows, queries, k, **index_options):
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"shard": F.lit("x"), "score": F.lit("x")}
    )
    queries_df = (
        make_df(spark, queries, VECTOR_SCHEMA)
        .withColumnRenamed("vec_id", "query_id")
        .withColumn("block", F.lit("x"))
    )
    return (
        VectorIndex.build(vectors_df, **index_options)
        .top_k(queries_df, k, block_rows=20)
        .collect()
    )


def test_search_across_shards_and_blocks_matches_brute_force_with_ties_and_edge_cases(
    spark,
):
    edge_cases = [
        (1000, None),
        (1001, [1, None, 1]),
        (None, [9, 9, 9]),
        (1002, []),
        (1003, [0, 0, 0]),
        (1004, [1] * 2000),
    ]
    edge_cases += [(1005, [4, 4, -128]), (1005, [4, 4, -128]), (1006, [128])]
    rows = [
        *enumerate(np.random.default_rng(0).integers(-3, 4, (600, 3)).tolist()),
        *edge_cases,
    ]
    queries = rows[:600:15] + edge_cases
    assert_same_rows(
        search(spark, rows, queries, 5, shard_rows=30, leaf_size=4),
        brute_force(rows, queries, 5),
    )


def test_scores_are_exact_beyond_double_precision_with_fewer_than_k_candidates(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    assert_same_rows(search(spark, rows, rows, 5), brute_force(rows, rows, 5))


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    rows = [(n, [n % 17, n % 5]) for n in range(1, 1001)] + [(0, [20, 20])] * 1000
    index = VectorIndex.build(make_df(spark, rows, VECTOR_SCHEMA), shard_rows=200)
    shard_sizes = [
        len(ball_tree.BallTree.from_bytes(row.tree).ids)
        for row in index.trees.collect()
    ]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < 300
    queries = [rows[3], rows[-1]]
    queries_df = make_df(spark, queries, VECTOR_SCHEMA).withColumnRenamed(
        "vec_id", "query_id"
    )
    assert_same_rows(
        index.top_k(queries_df, 5).collect(), brute_force(rows, queries, 5)
    )


def test_empty_candidates_or_queries_return_no_rows(spark):
    assert (
        search(spark, [], [(1, [1])], 5) == []
        and search(spark, [(1, [1])], [], 5) == []
    )


def test_bounds_and_shared_score_thresholds_prune_branches(monkeypatch):
    vectors = np.random.default_rng(1).integers(-1000, 1000, (4096, 2))
    tree = ball_tree.BallTree.build(np.arange(4096), vectors, leaf_size=16)
    pushed = []
    original_push = ball_tree.heapq.heappush
    monkeypatch.setattr(
        ball_tree.heapq,
        "heappush",
        lambda heap, entry: (pushed.append(entry), original_push(heap, entry)),
    )
    _, ids, _ = tree.search(
        np.array([-1]), np.array([[3, 400]]), 3, np.array([-np.inf])
    )
    assert ids.tolist() == np.argsort(-vectors @ [3, 400], kind="stable")[:3].tolist()
    assert len(pushed) < len(tree.radii) / 3
    pushed.clear()
    assert (
        not len(
            tree.search(np.array([-1]), np.array([[3, 400]]), 3, np.array([1e9]))[0]
        )
        and not pushed
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    embeddings_df = make_df(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None],)],
        "embedding array<float>",
    )
    assert embeddings_df.select(quantise("embedding", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
