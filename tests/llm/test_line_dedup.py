"""Tests for cross-document line deduplication and its perfect hash function."""

from collections import defaultdict

import numpy as np
import pytest

from ledgerscan.llm import line_dedup, sharded_index
from ledgerscan.llm.line_dedup import LineIndex
from ledgerscan.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
)
from tests.support import assert_same_rows, collect_rows

FOOTER = "All rights reserved, école"
ROWS = [
    (1, f"first\n{FOOTER}\n{FOOTER}\n{'é' * 19}\n{'é' * 20}"),
    (2, f"\t all RIGHTS reserved, école \r\n\n{'é' * 19}\n{'é' * 20}\n"),
    (3, f"{FOOTER}\n{'é' * 19}\n{'é' * 20}\n{FOOTER}"),
    (4, "All rights reserved, École"),
    (None, FOOTER),
    (5, "only two documents hold this\n" * 3),
    (6, "only two documents hold this"),
    (6, "only two documents hold this"),
    *(
        (
            100 + n,
            "\n".join(f"a numbered line, number {n * k % 701}" for k in range(20)),
        )
        for n in range(80)
    ),
    *EDGE_CASE_ROWS,
]


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-np.inf if doc_id is None else doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 20
            or len(doc_ids_by_line[normalize(x)]) < 3
            or max(doc_ids_by_line[normalize(x)]) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_hash_function_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.words.nbytes * 8 <= 3.5 * size + 512


@pytest.mark.parametrize("broadcast_bytes", [sharded_index.BROADCAST_BYTES, 0])
def test_line_deduplication_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 50)
    monkeypatch.setattr(sharded_index, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sharded_index, "BLOCK_BYTES", 5000)
    docs = documents(spark, ROWS)
    deduplicated = LineIndex.build(docs).drop_shared_lines(docs)
    actual = collect_rows(deduplicated, "doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(actual, brute_force(ROWS))
    assert {(1, f"first\n{'é' * 19}", 5, 3), (None, "", 1, 1), (9001, "", 1, 0)} <= set(
        actual
    )
    assert_extra_columns_preserved(deduplicated)


def test_empty_index_drops_no_lines(spark):
    index = LineIndex.build(documents(spark, []))
    assert collect_rows(
        index.drop_shared_lines(documents(spark, [(1, FOOTER)])), "text", "n_dropped"
    ) == [(FOOTER, 0)]
    assert index.drop_shared_lines(documents(spark, [])).isEmpty()
