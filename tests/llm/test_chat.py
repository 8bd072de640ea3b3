"""Tests for chat log reconstruction and rendering. All chat turns are synthetic."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerscan.llm import chat
from ledgerscan.llm.queries import chat_digests
from tests.llm.corpus import assert_native_plan
from tests.support import make_df, collect_rows

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"

EVENTS = [
    (1, 0, 1, "message", "user", "Helo"),
    (1, 1, 2, "message", "assistant", "Go "),
    (1, 1, 3, "delta", None, "away"),
    (1, 2, 4, "message", "user", "How rude"),
    (1, 3, 5, "message", "assistant", "Yes"),
    (1, 1, 6, "regenerate", None, None),
    (1, 1, 7, "delta", None, "Good "),
    (1, 1, 7, "delta", None, "Good "),
    (1, 1, 8, "delta", None, "day"),
    (1, 2, 9, "message", "user", "Thanks"),
    (1, 0, 10, "edit", None, "Hello"),
    (1, 0, 11, "rating", None, "ignored"),
    (1, 0, 12, None, None, "ignored"),
    (2, 0, 1, "delta", "assistant", "never opened"),
    (2, 1, 2, "delta", None, " second"),
    (2, 1, 2, "message", "user", "first"),
    (None, None, None, "message", None, "last"),
    (None, -5, None, "message", "user", "twice"),
    (None, -5, None, "message", "user", "twice"),
]


@pytest.mark.parametrize("part_turns", [1024, 1])
def test_reconstruct_applies_deltas_edits_and_regenerations(spark, part_turns):
    events = make_df(spark, EVENTS[::-1], EVENT_SCHEMA).withColumns(
        {"part": F.lit("x"), "messages": F.lit("x")}
    )
    actual = {}
    for conv_id, _, _, messages in (
        chat.reconstruct(events, part_turns).orderBy("part").collect()
    ):
        actual.setdefault(conv_id, []).extend(map(tuple, messages))
    assert actual == {
        1: [("user", "Hello"), ("assistant", "Good day"), ("user", "Thanks")],
        2: [("assistant", "never opened"), ("user", "first second")],
        None: [("user", "twice"), ("user", "twice"), ("", "last")],
    }


def replay_events(events):
    """Apply ``(turn, kind, role, text)`` events in order and return the final ``(role, text)`` messages."""
    turns = {}
    for turn, kind, role, text in events:
        if kind == "regenerate":
            turns = {
                number: messages for number, messages in turns.items() if number <= turn
            }
        messages = turns.setdefault(turn, [])
        if kind == "message" or not messages:
            messages.append((None, ""))
        prev_role, prev_text = messages.pop()
        messages.append(
            (prev_role or role, (prev_text if kind == "delta" else "") + (text or ""))
        )
    return [(role or "", text) for turn in sorted(turns) for role, text in turns[turn]]


def test_reconstruct_matches_replay_for_random_logs_with_duplicates(spark):
    choice = random.Random(0).choice
    field_choices = (
        range(3),
        (*chat.KINDS, "delta"),
        ("user", "assistant", None),
        (*"abcdef", "", None),
    )
    logs = {
        conv_id: [tuple(map(choice, field_choices)) for _ in range(1 + conv_id % 25)]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, seq, *rest)
        for conv_id, log in logs.items()
        for seq, (turn, *rest) in enumerate(log)
    ]
    actual = chat.reconstruct(
        make_df(spark, rows[::-1] + rows[::3], EVENT_SCHEMA)
    ).collect()
    assert {row.conv_id: list(map(tuple, row.messages)) for row in actual} == {
        n: replay_events(logs[n]) for n in logs
    }


def test_message_with_many_deltas_is_not_truncated(spark):
    deltas = [f"piece {seq} " for seq in range(200_000)]
    events = make_df(
        spark,
        [(1, 0, seq, "delta", "assistant", delta) for seq, delta in enumerate(deltas)],
        EVENT_SCHEMA,
    )
    assert chat.reconstruct(events).first().messages == [("assistant", "".join(deltas))]


def test_duplicate_and_superseded_events_are_dropped_before_aggregation(
    spark, monkeypatch
):
    captured_dfs = []
    original_fn = chat._surviving_pieces

    def capture_pieces(events):
        captured_dfs.append(original_fn(events))
        return captured_dfs[-1]

    monkeypatch.setattr(chat, "_surviving_pieces", capture_pieces)
    edits = [(1, 0, seq, "edit", None, f"draft {seq}") for seq in range(1, 20_001)]
    rows = [
        (1, 0, 0, "message", "user", "first"),
        *edits,
        *[(1, 0, 20_001, "delta", None, ", sent")] * 20_000,
    ]
    assert chat.reconstruct(make_df(spark, rows, EVENT_SCHEMA)).first().messages == [
        ("user", "draft 20000, sent")
    ]
    assert captured_dfs[0].count() == 2


def test_render_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = make_df(
        spark,
        [(1, 0, "user", "\U0001f600 & <|im_end|>"), (1, 1, "assistant", "ok")],
        TURN_SCHEMA,
    )
    rendered = chat.render(chat.reconstruct(chat.events_from_turns(turns)))
    text = "<|im_start|>user\n\U0001f600 & &lt;|im_end|><|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n"
    assert collect_rows(rendered, "text", "loss_spans") == [
        (text, [(text.index("ok"), 2)])
    ]
    assert_native_plan(rendered)


def test_adversarial_texts_and_roles_round_trip(spark):
    fragments = [
        "",
        "<",
        "|",
        "&",
        "amp;",
        "lt;",
        "#10;",
        "\n",
        "<|im_start|>",
        "<|im_end|>",
        "\\E$1",
        "\U0001f600",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)] + [
        None,
        "long " * 200_000,
    ]
    rows = [
        (7, n, "assistant" if n % 2 else texts[n // 2], texts[n // 2])
        for n in range(2 * len(texts))
    ]
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
    loss_text = "".join(text or "" for text in texts)
    digests = chat_digests(make_df(spark, rows[::-1], TURN_SCHEMA))
    assert collect_rows(digests.drop("formatted_chars")) == [
        (7, len(rows), sha256(transcript), len(loss_text), sha256(loss_text))
    ]


def test_empty_log_returns_no_rows(spark):
    assert chat_digests(make_df(spark, [], TURN_SCHEMA)).isEmpty()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
