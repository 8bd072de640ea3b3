"""Test the built-in corpus queries on the shared test tables."""

import zlib
from collections import Counter

import pytest

from ledgerscan.llm import queries
from tests.llm.corpus import split_words
from tests.support import assert_matches_sql, run_sql, get_shared_data_dir


@pytest.fixture(scope="module")
def texts():
    return dict(
        run_sql("SELECT doc_id, text FROM documents", get_shared_data_dir("sf0.01"))
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.shared_line_removal, queries.SHARED_LINE_REMOVAL_SQL, id="lines"
        ),
        pytest.param(
            queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, id="vectors"
        ),
        pytest.param(
            queries.benchmark_contamination,
            queries.BENCHMARK_CONTAMINATION_SQL,
            id="contamination",
        ),
    ],
)
def test_queries_match_reference_sql(spark, query, sql):
    assert_matches_sql(
        query(spark, get_shared_data_dir("sf0.01")), sql, get_shared_data_dir("sf0.01")
    )


def test_default_source_mix_meets_token_budget(spark, texts):
    rows = queries.source_mix(spark, get_shared_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.02
    )


def test_default_shards_are_balanced(spark, texts):
    loads = Counter()
    for row in queries.balanced_shards(spark, get_shared_data_dir("sf0.01")).collect():
        encoded = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(encoded) + 8, zlib.crc32(encoded))
        loads[row.shard] += row.size
    assert sorted(loads) == list(range(24)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, texts):
    rows = queries.language_model_scores(spark, get_shared_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 1 for n in texts
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
