"""Test ProbMinHash and near-duplicate clustering against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from ledgerscan.llm import near_duplicates
from ledgerscan.llm.near_duplicates import NearDuplicates
from ledgerscan.llm.prefix_filter import select_prefix_shingles
from ledgerscan.llm.prob_minhash import Shingles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, make_df, large_input_plans, collect_rows


def weighted_shingles(text):
    words = split_words((text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def probability_jaccard(x, y):
    union = x.keys() | y.keys()
    shared_weights = Counter((x[i], y[i]) for i in x.keys() & y.keys())
    return sum(
        n / sum(max(x[j] / x_i, y[j] / y_i) for j in union)
        for (x_i, y_i), n in shared_weights.items()
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force(rows):
    shingles = {row[1]: weighted_shingles(row[1]) for row in rows}
    clusters = {text: {text} for text in shingles}
    for left, right in combinations(shingles, 2):
        if not shingles[left].keys().isdisjoint(shingles[right].keys()):
            if probability_jaccard(shingles[left], shingles[right]) >= 0.8 - 1e-12:
                clusters |= dict.fromkeys(
                    merged := clusters[left] | clusters[right], merged
                )
    for doc_id, text, *_ in rows:
        ids = [row[0] for row in rows if row[1] in clusters[text]]
        yield doc_id, min(set(ids) - {None}, default=None), len(ids)


NODE_SCHEMA = "node long, text string"
CHAIN_WORDS = random_text(2, 400).split()
ROWS = [
    *((n, apply_random_edits(random_text(1, 150), n, n % 6)) for n in range(60)),
    *((100 + n, " ".join(CHAIN_WORDS[8 * n : 8 * n + 104])) for n in range(12)),
    *(
        (
            200 + n,
            apply_random_edits(
                apply_random_edits(random_text(1, 150), 900 + n // 2, 5), 200 + n, 1
            ),
        )
        for n in range(20)
    ),
    *((300 + n, f"{random_text(3, 60)} {random_text(300 + n, 30)}") for n in range(30)),
    *((400 + n, random_text(4, 30)) for n in range(70)),
    (500, random_text(5, 104)),
    (501, random_text(5, 84)),
    (502, random_text(6, 104)),
    (503, random_text(6, 83)),
    (504, "Two  WORDS"),
    (505, "two\nwords"),
    (506, "words two"),
    (507, apply_random_edits(EDGE_CASE_ROWS[-1][1], 0, 100)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def expected():
    return list(brute_force(ROWS))


def test_similarity_and_signature_estimates_match_probability_jaccard():
    texts = [
        random_text(seed, length, vocabulary=2)
        for seed, length in enumerate((30, 60, 500, 5, 3))
    ] + ["", None]
    shingles = Shingles.of(pa.array(texts), words=5)
    signatures = shingles.signatures(4096)
    for left, right in combinations(range(len(texts)), 2):
        exact = probability_jaccard(
            weighted_shingles(texts[left]), weighted_shingles(texts[right])
        )
        assert shingles.similarity(left, right) == pytest.approx(exact)
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            exact, abs=0.03
        )
    assert (
        Shingles.of(pa.array(texts[1:2]), words=5).signatures(4096)[0] == signatures[1]
    ).all()


def test_clusters_match_brute_force_and_keep_one_representative_each(spark, expected):
    dedup = NearDuplicates(documents(spark, ROWS))
    assert_same_rows(dedup.classes().collect(), expected)
    assert {
        (111, 100, 12),
        (501, 500, 2),
        (503, 503, 1),
        (505, 504, 2),
        (9003, 9001, 4),
    } <= set(expected)
    deduplicated_df = dedup.representatives()
    # Two unrelated texts share doc_id 9004, so it appears twice.
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id"),
        [(9004,), *{(class_id,) for _, class_id, _ in expected}],
    )
    assert_extra_columns_preserved(deduplicated_df)


@pytest.mark.parametrize(
    "tiled_stray_chunks", [1000, 2], ids=["only tiles", "tiles and regrouping"]
)
def test_chunked_neighbourhoods_match_brute_force(
    spark, expected, monkeypatch, tiled_stray_chunks
):
    monkeypatch.setattr(near_duplicates, "CHUNK_BYTES", 40_000)
    monkeypatch.setattr(near_duplicates, "TILED_STRAY_CHUNKS", tiled_stray_chunks)
    with large_input_plans(spark):
        assert_same_rows(
            NearDuplicates(documents(spark, ROWS)).classes().collect(), expected
        )


def test_prefix_filter_has_no_false_negatives(spark):
    # A two-word vocabulary produces repeated shingles, so the shingle weights vary.
    texts = [
        *dict.fromkeys(row[1] for row in ROWS),
        *(random_text(seed, 60 + seed, vocabulary=2) for seed in range(160)),
    ]
    prefixes = {node: set() for node in range(len(texts))}
    for node, shingle in select_prefix_shingles(
        make_df(spark, list(enumerate(texts)), NODE_SCHEMA), 5, 0.8 - 1e-9
    ).collect():
        prefixes[node].add(shingle)
    shingles = Shingles.of(pa.array(texts), words=5)
    similar_pairs = [
        pair
        for pair in combinations(prefixes, 2)
        if shingles.similarity(*pair) >= 0.8 - 1e-12
    ]
    assert len(similar_pairs) > 500 and all(
        prefixes[left] & prefixes[right] for left, right in similar_pairs
    )


def test_texts_that_share_only_boilerplate_are_not_compared_across_chunks(
    spark, scratch_rows
):
    boilerplate, count = random_text(7, 80), 20_000
    rows = [
        (n, f"{boilerplate} own{n} {random_text(1000 + n, 15)}") for n in range(count)
    ]
    duplicates = [(count + n, f"{text} appended") for n, text in rows[:50]]
    clusters_df = (
        NearDuplicates(documents(spark, rows + duplicates))
        .classes()
        .filter("class_size > 1")
    )
    assert_same_rows(
        clusters_df.collect(),
        [(doc_id, n, 2) for n in range(50) for doc_id in (n, count + n)],
    )
    assert dict(scratch_rows)["regrouped-neighbourhoods"] == 100


def test_empty_input_returns_no_rows(spark):
    dedup = NearDuplicates(documents(spark, []))
    assert dedup.classes().isEmpty() and dedup.representatives().isEmpty()
