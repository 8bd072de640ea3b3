"""Test fuzzy matching, context rules and the toxicity classifier. The abusive texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscan.llm import queries
from ledgerscan.llm.fuzzy_trie import FuzzyTrie, allowed_edits
from ledgerscan.llm.lexicon import ContextRules, Lexicon
from ledgerscan.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import make_df, collect_rows, get_shared_data_dir

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ("idiot", "loser", "worthless")


def edit_distance(source, target):
    prev_row, row = None, list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
            if min(i, j) > 1 and source[i - 2 : i] == target[j - 2 : j][::-1]:
                row[j] = min(row[j], prev_prev_row[j - 2] + 1)
    return row[-1]


@settings(max_examples=150)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), unique=True, max_size=20),
    st.lists(
        st.tuples(
            st.integers(0, 10), st.integers(0, 2), st.text("abé\U0001f600", max_size=2)
        ),
        max_size=6,
    ),
)
def test_fuzzy_trie_matches_brute_force_edit_distance(terms, changes):
    words = [
        "",
        "a" * 100,
        *(
            term[:pos] + inserted + term[pos + num_deleted :]
            for term in terms
            for pos, num_deleted, inserted in changes
        ),
    ]
    words += [
        term[:pos] + term[pos : pos + 2][::-1] + term[pos + 2 :] + inserted
        for term in terms
        for pos, _, inserted in changes
    ]
    term_indices, edit_counts = FuzzyTrie(terms).nearest(pa.array(words))
    for word, actual in zip(words, zip(edit_counts, term_indices)):
        distances = [(edit_distance(word, term), n) for n, term in enumerate(terms)]
        assert actual == min(
            (pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])),
            default=(0, -1),
        )


@pytest.mark.parametrize(
    ("text", "evidence"),
    [
        ("What an IDIOT!", 10),
        ("what an 1d!0t", 10),
        ("what an idiott", 8),
        ("what an ydiot", 8),
        ("what an idoit", 8),
        ("orthless", 8),
        ("wurthles", 6),
        ("idiot,loser", 20),
        ("idiot idiot idiot", 10),
        ("you are an idiot", 15),
        ('"you idiot" is an insult', 2),
        ("« idiot » but then again idiot", 10),
        ('a 5" nail\nidiot\na 6" nail', 10),
        ("someone called you an idiot", 4),
        ("idiot " + "filler " * 300 + "loser", 10),
        ("a lower bound", 0),
        (None, 0),
    ],
)
def test_evidence_score_depends_on_spelling_and_context(text, evidence):
    lexicon = Lexicon(
        FuzzyTrie(INSULTS),
        np.array([[10, 8, 6]] * 3),
        pa.array(["lower"]),
        ContextRules(),
    )
    assert lexicon.evidence(pa.array(['you said "', text, "you"])).tolist() == [
        0,
        evidence,
        0,
    ]


def test_learned_lexicon_flags_misspellings_but_not_quotations_or_benign_words(spark):
    abusive = [
        (n, f"{random_text(n, 30, 40)} {INSULTS[n % 3]} {INSULTS[(n + 1) % 3]}")
        for n in range(30)
    ]
    clean = [(n, f"{random_text(n, 30, 40)} a lower idiom") for n in range(30, 150)]
    held_out = [
        (200, "such an idiott and a l0ser"),
        (201, 'avoid "idiot" and "loser"'),
        (202, "lower idiom"),
    ]
    docs_df = documents(spark, abusive + clean + held_out + EDGE_CASE_ROWS)
    labels = [(n, int(n < 30)) for n in range(150)] + [
        (9001, 0),
        (9004, 0),
        (None, 1),
        (202, None),
    ]
    scores = collect_rows(
        docs_df.select(
            "doc_id",
            fit_toxicity_model(docs_df, make_df(spark, labels, LABEL_SCHEMA)).score(),
        )
    )
    assert len(scores) == 153 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [*range(30), 200]


def test_scores_are_zero_without_training_examples(spark):
    model = fit_toxicity_model(documents(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert set(
        collect_rows(documents(spark, EDGE_CASE_ROWS).select(model.score()))
    ) == {(0.0,)}


def test_held_out_precision_and_recall(spark):
    data_dir = get_shared_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        collect_rows(scored_df.filter("held_out"), "predicted", "toxic"), bool
    ).T
    assert toxic[predicted].mean() > 0.85 and predicted[toxic].mean() > 0.85
