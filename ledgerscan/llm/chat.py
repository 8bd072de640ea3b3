"""Convert chat event logs to training texts with loss masks, using only DataFrame operations.

A log has the columns ``conv_id, turn, seq, kind, role, text``. ``seq`` orders a conversation's events and
``turn`` identifies the message that an event applies to:

- ``message`` creates a message with a role and its initial text.
- ``delta`` appends a streamed chunk to it.
- ``edit`` replaces its text.
- ``regenerate`` resets its text and invalidates all prior events in later turns.

The log is shuffled once, by conversation. Long conversations are split into parts of consecutive turns, which
are aggregated and rendered by separate tasks. Concatenating the parts in order gives the full conversation.

Null texts and roles are treated as empty, null turns sort last, and null conversation ids form one conversation.
Events of an unknown kind are ignored. Events with a null ``seq`` sort first. Identical events are deduplicated
as redeliveries only if they have a ``seq``. Other ties are broken by kind (in the order above), role and text.
Multiple messages in the same turn are all kept, and later events apply to the last one. An event for a message
that doesn't exist yet creates it. An empty log produces no rows, and extra columns are ignored.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerscan.llm.columns import MAX_LONG, null_to_empty, int_div

KINDS = ("message", "delta", "edit", "regenerate")
_MESSAGE, _DELTA, _EDIT, _REGENERATE = range(1, len(KINDS) + 1)
_EVENT_ORDER = ("turn", "seq", "kind", "role", "text")

# ChatML delimiters. They enclose each turn's role and text, which are separated by a newline.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert complete messages (``conv_id, turn, role, text``) to one event each, with a null ``seq``."""
    null_seq = F.lit(None).cast("long").alias("seq")
    return turns.select(
        "conv_id", "turn", null_seq, F.lit("message").alias("kind"), "role", "text"
    )


def reconstruct(events: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Replay the event log and return ``conv_id, part, parts, messages``.

    Each row holds the final roles and texts, in order, for a range of ``turns_per_part`` turn numbers.
    ``parts`` is the conversation's row count.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(MAX_LONG))
    log = events.select(
        "conv_id",
        int_div(turn, turns_per_part).alias("part"),
        turn.alias("turn"),
        F.col("seq").cast("long").alias("seq"),
        F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("kind"),
        "role",
        null_to_empty("text").alias("text"),
    ).filter(F.col("kind") > 0)
    part_keys = ["conv_id", "part", "parts"]
    text = F.array_join(_collect_sorted("place", F.col("text")), "")
    messages = (
        _surviving_pieces(_filter_active_events(log))
        .groupBy(*part_keys, "message", "role")
        .agg(text.alias("text"))
    )
    return messages.groupBy(part_keys).agg(
        _collect_sorted("message", F.struct("role", "text")).alias("messages")
    )


def render(
    conversations: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """Render the output of ``reconstruct`` as ChatML and return ``conv_id, part, parts, text, loss_spans``.

    Each span gives the zero-based ``start`` and the ``length``, in code points, of a trained role's message body.
    """

    def format_turn(message: Column) -> Column:
        header = F.concat(
            F.lit(TURN_START),
            _replace(escape(message["role"]), "\n", "&#10;"),
            F.lit("\n"),
        )
        is_trained = message["role"].isin(list(trained_roles))
        return F.struct(
            header.alias("head"),
            escape(message["text"]).alias("body"),
            is_trained.alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (start + length + len(TURN_END)).alias("end"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END))
    )
    return conversations.withColumn(
        "turns", F.transform("messages", format_turn)
    ).select(
        "conv_id",
        "part",
        "parts",
        F.array_join(rendered_turns, "").alias("text"),
        F.aggregate("turns", initial, accumulate_spans, lambda acc: acc["spans"]).alias(
            "loss_spans"
        ),
    )


def escape(text: Column) -> Column:
    """Escape ``<|`` as ``&lt;|``. Ampersands are escaped only where they would start an escape sequence."""
    return _replace(
        F.regexp_replace(text, r"&(?=amp;|lt;\||#10;)", "&amp;"), "<|", "&lt;|"
    )


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return _replace(
        _replace(_replace(text, "&lt;|", "<|"), "&#10;", "\n"), "&amp;", "&"
    )


def read_messages(text: Column) -> Column:
    """Parse rendered ChatML into an array of ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.left(turn, F.length(turn) - len(TURN_END)), "\n", 2)
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return F.transform(
        F.filter(F.split(text, rf"\Q{TURN_START}\E"), lambda turn: turn != ""),
        parse_turn,
    )


def loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by ``loss_spans``."""
    span_texts = F.transform(
        loss_spans,
        lambda span: unescape(text.substr(span["start"] + 1, span["length"])),
    )
    return F.array_join(span_texts, "")


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _filter_active_events(log: DataFrame) -> DataFrame:
    """Drop events invalidated by the regeneration of an earlier turn, and add the conversation's ``parts`` count.

    The part count and the latest regeneration in earlier parts are propagated to each part through a sentinel
    row, which has a null turn and sorts first.
    """
    regen_seq = F.when(F.col("kind") == _REGENERATE, F.col("seq"))
    conversation_window = Window.partitionBy("conv_id")
    earlier_parts = conversation_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sentinel_rows = (
        log.groupBy("conv_id", "part")
        .agg(F.max(regen_seq).alias("seq"))
        .withColumns(
            {"seq": F.max("seq").over(earlier_parts), "kind": F.lit(_REGENERATE)}
        )
        .withColumn("parts", F.count("*").over(conversation_window))
        .filter(F.col("parts") > 1)
    )
    # Preceding rows in the same turn never have a higher seq, so only an earlier turn can invalidate an event.
    preceding = _part_window().rowsBetween(Window.unboundedPreceding, -1)
    annotated = log.unionByName(sentinel_rows, allowMissingColumns=True).withColumns(
        {
            "latest": F.max(regen_seq).over(preceding),
            "parts": F.coalesce(F.max("parts").over(preceding), F.lit(1)),
        }
    )
    return annotated.filter(
        F.col("turn").isNotNull()
        & (F.col("latest").isNull() | (F.col("seq") >= F.col("latest")))
    )


def _surviving_pieces(events: DataFrame) -> DataFrame:
    """Return the events that form the final text, with their position (``place``), ``message`` number and role.

    A message's text is its last creation, edit or regeneration plus any later deltas. Duplicates and superseded
    text are dropped here, using sorts that can spill to disk, so that only final text is ever collected into a row.
    """
    event = F.struct(*_EVENT_ORDER)
    kind = F.col("kind")
    position = F.col("place")
    part_window = _part_window()
    message_window = Window.partitionBy("conv_id", "part", "message")
    annotated = events.withColumns(
        {
            "place": F.row_number().over(part_window),
            "is_new": F.col("seq").isNull()
            | ~event.eqNullSafe(F.lag(event).over(part_window)),
            "opens": (kind == _MESSAGE)
            | ~F.col("turn").eqNullSafe(F.lag("turn").over(part_window)),
        }
    )
    first_role = F.min_by("role", F.when(F.col("role").isNotNull(), position)).over(
        message_window
    )
    last_reset = F.max(F.when(kind == _DELTA, 0).otherwise(position)).over(
        message_window
    )
    return (
        annotated.filter("is_new")
        .withColumn(
            "message",
            F.count_if("opens").over(
                part_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {"role": null_to_empty(first_role), "is_final": position >= last_reset}
        )
        .filter("is_final")
    )


def _part_window() -> WindowSpec:
    return Window.partitionBy("conv_id", "part").orderBy(*_EVENT_ORDER)


def _collect_sorted(order: str, value: Column) -> Column:
    return F.array_sort(F.collect_list(F.struct(order, value.alias("value"))))["value"]
