"""Tests for the Bloom filter language model against exact n-gram counts."""

import math
from collections import Counter

import numpy as np
import pytest

from ledgerscan.llm import bloom, language_model, sharded_index
from ledgerscan.llm.batches import pack_runs, unpack_runs
from ledgerscan.llm.language_model import BloomLanguageModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

TRAINING_ROWS = [
    (n, f"The cat sat on the mat {random_text(n, 40, vocabulary=60)}")
    for n in range(200)
] + EDGE_CASE_ROWS
HELD_OUT_ROWS = [
    (500, "the CAT sat on the mat"),
    (501, "mat the on sat cat the"),
    (502, "wholly unknown words"),
]


def tokenize(text):
    return [*split_words(ascii_lower(text)), "</s>"]


def extract_ngrams(text):
    padded = ["<s>", "<s>", *tokenize(text)]
    return [
        [tuple(padded[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(padded) + 1)
    ]


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "SHARD_TEXT_BYTES", 200_000)
        return BloomLanguageModel.train(documents(spark, TRAINING_ROWS), order=3)


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(1.7, 20_000)
    levels = bloom.probe_levels(bloom.build_filter(keys[:20_000], counts), keys)
    errors = levels - ([int(count).bit_length() for count in counts] + [0] * 20_000)
    assert errors.min() == 0 and (errors > 0).mean() < 0.02
    assert bloom.expected_counts(np.arange(4)).tolist() == [0, 1, 2.5, 5.5]


def test_unpack_runs_handles_full_and_sliced_arrays():
    values = np.arange(12).reshape(6, 2)
    offsets = np.array([0, 1, 1, 4, 6])
    packed = pack_runs(values, offsets)
    assert [part.tolist() for part in unpack_runs(packed, np.int64)] == [
        list(range(12)),
        [0, 2, 2, 8, 12],
    ]
    assert [part.tolist() for part in unpack_runs(packed[1:3], np.int64)] == [
        list(range(2, 8)),
        [0, 0, 6],
    ]
    assert [part.tolist() for part in unpack_runs(packed[:0], np.int64)] == [[], [0]]


def test_incremental_aggregation_builds_identical_shards(spark, model, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 200_000)
    monkeypatch.setattr(language_model, "WAITING_ENTRIES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    incremental_model = BloomLanguageModel.train(
        documents(session, TRAINING_ROWS).repartition(5), order=3
    )
    assert sorted(incremental_model.table.collect()) == sorted(model.table.collect())


def test_baseline_matches_exact_counts(spark, model):
    counts = Counter(token for row in TRAINING_ROWS for token in tokenize(row[1]))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert model.shards > 1 and (model.train_tokens, model.distinct_tokens) == (
        counts.total(),
        len(counts),
    )
    expected = [
        (
            doc_id,
            len(freqs),
            sum(count > 0 for count in freqs),
            sum(math.log10((count + 0.5) / smoothed_total) for count in freqs),
        )
        for doc_id, freqs in (
            (row[0], [counts[token] for token in tokenize(row[1])])
            for row in TRAINING_ROWS + HELD_OUT_ROWS
        )
    ]
    docs = documents(spark, TRAINING_ROWS + HELD_OUT_ROWS)
    scored = model.score(docs, baseline=True)
    assert_same_rows(
        collect_rows(scored, "doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert_same_rows(
        collect_rows(scored, "doc_id", "score"),
        collect_rows(model.score(docs), "doc_id", "score"),
    )


def test_scores_match_quantised_counts_and_prefer_training_word_order(spark, model):
    counts = Counter(
        ngram
        for row in TRAINING_ROWS
        for ngrams in extract_ngrams(row[1])
        for ngram in ngrams
    )
    counts["<s>",] = counts["<s>", "<s>"] = len(TRAINING_ROWS)
    smoothed_total = model.train_tokens + 0.5 * (model.distinct_tokens + 1)

    def quantised_count(ngram):
        return 0.75 * 2 ** counts[ngram].bit_length() - 0.5 if counts[ngram] else 0

    def log_probability(unigram, *higher_order_ngrams):
        probability = (quantised_count(unigram) + 0.5) / smoothed_total
        for ngram in higher_order_ngrams:
            if context_count := quantised_count(ngram[:-1]):
                weight = 0.5 * context_count / (context_count + 50)
                probability = (
                    weight * quantised_count(ngram) / context_count
                    + (1 - weight) * probability
                )
        return math.log10(probability)

    scored = model.score(documents(spark, TRAINING_ROWS + HELD_OUT_ROWS))
    scores = dict(collect_rows(scored, "text", "score"))
    for text, score in scores.items():
        assert score == pytest.approx(
            sum(log_probability(*ngrams) for ngrams in extract_ngrams(text)), rel=0.02
        )
    assert scores[HELD_OUT_ROWS[0][1]] > scores[HELD_OUT_ROWS[1][1]] + 5
    assert_extra_columns_preserved(scored)


@pytest.mark.parametrize("baseline", [False, True])
def test_scores_are_unchanged_when_filter_exceeds_broadcast_threshold(
    spark, model, monkeypatch, baseline
):
    docs = documents(spark, TRAINING_ROWS + HELD_OUT_ROWS)
    columns = [
        "doc_id",
        "score",
        *(["n_tokens", "n_known", "base_score"] if baseline else []),
    ]
    broadcast_scores = collect_rows(model.score(docs, baseline=baseline), *columns)
    for name, value in {
        "BROADCAST_BYTES": 0,
        "BLOCK_BYTES": 50_000,
        "LANE_BYTES": 30_000,
    }.items():
        monkeypatch.setattr(sharded_index, name, value)
    shuffle_scores = model.score(docs, baseline=baseline)
    assert_same_rows(collect_rows(shuffle_scores, *columns), broadcast_scores)
    assert_extra_columns_preserved(shuffle_scores)


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    empty_model = BloomLanguageModel.train(documents(spark, []))
    scored = empty_model.score(documents(spark, HELD_OUT_ROWS), baseline=True)
    assert set(collect_rows(scored, "n_known", "base_score", "score")) == {
        (0, 0.0, 0.0)
    }
    assert empty_model.score(documents(spark, [])).isEmpty()
