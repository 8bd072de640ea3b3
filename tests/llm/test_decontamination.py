"""Tests for the positional index and decontamination against a brute-force sliding-window reference."""

import re

from pyspark.sql import functions as F

from ledgerscan.llm.decontamination import Contamination
from ledgerscan.llm.inverted_index import PositionalIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_extra_columns_preserved,
    assert_native_plan,
    documents,
    random_text,
)
from tests.support import assert_same_rows, make_df, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (1, random_text(1, 30)),
    (1, random_text(1, 30)),
    (10, random_text(1, 12)),
    (2, "Short, ITEM"),
    (3, "école"),
    (4, "la " * 11),
    (5, None),
    (6, "?!"),
    (7, f"{random_text(7, 9)} nowhere"),
    (8, " ".join(EDGE_CASE_ROWS[-1][1].split()[-10:])),
    (9, "is repeated"),
    (None, "without an id"),
]
ROWS = [
    (1, f"before {random_text(1, 30).upper()} after"),
    (2, random_text(1, 9)),
    (3, random_text(1, 10).replace(" ", "_,\n")),
    (4, "a short item and a short-item but no short good item"),
    (5, "ÉCOLE"),
    (6, "la " * 9 + "di " + "la " * 14),
    (7, random_text(7, 9)),
    (8, " ".join(random_text(1, 30).split()[::-1])),
    *EDGE_CASE_ROWS,
]


def brute_force(rows, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    windows = [
        (item_id, words[start : start + 10])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(1, len(words) - 9))
    ]
    for doc_id, text, *_ in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def test_report_matches_brute_force_and_clean_documents_are_retained(spark):
    contamination = Contamination(
        documents(spark, ROWS),
        make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA).withColumn(
            "words", F.lit("x")
        ),
    )
    expected = list(brute_force(ROWS, BENCHMARK_ITEMS))
    assert_same_rows(contamination.report().collect(), expected)
    assert expected[:4] == [
        (1, 32, 30, [1, 10]),
        (2, 9, 0, []),
        (3, 10, 10, [1, 10]),
        (4, 12, 4, [2]),
    ]
    assert collect_rows(contamination.matches().filter("doc_id = 4")) == [
        (4, 2, 1, 3),
        (4, 2, 5, 7),
    ]
    clean_docs = contamination.clean_documents()
    assert_same_rows(
        collect_rows(clean_docs, "doc_id", "text"),
        [row[:2] for row, report in zip(ROWS, expected) if not report[2]],
    )
    assert_extra_columns_preserved(clean_docs)
    assert_native_plan(contamination.report())


def test_proximity_search_matches_words_within_slop(spark, as_if_large):
    texts = [
        "red rare fox",
        "red big rare fox",
        "fox red rare very old fox",
        "red a b c rare fox",
    ]
    index = PositionalIndex.build(documents(spark, [*enumerate(texts), (4, "red fox")]))
    phrases = make_df(
        spark, [(1, ["red", "rare", "fox"])], "phrase_id long, words array<string>"
    )
    assert collect_rows(index.find(phrases), "doc_id", "start", "end") == [(0, 0, 3)]
    assert collect_rows(index.find(phrases, slop=2), "doc_id", "start", "end") == [
        (0, 0, 3),
        (1, 0, 4),
        (2, 1, 6),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    contamination = Contamination(
        documents(spark, [(1, "two words")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_rows(contamination.report()) == [(1, 2, 0, [])]


def test_empty_corpus_returns_empty_report(spark):
    assert (
        Contamination(
            documents(spark, []), make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        )
        .report()
        .isEmpty()
    )
