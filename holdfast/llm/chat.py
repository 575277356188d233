"""Convert chat logs to training texts with a loss mask, using only built-in DataFrame functions.

A log has one row per event. ``conv_id``, ``turn`` and ``message_id`` identify a message, and messages are ordered
by the last two, nulls last. ``seq`` orders the events within a message, and ``kind`` is the event type:

- ``message``, ``edit`` and ``regenerate`` overwrite the message with their ``text``,
- ``delta`` appends its text, as in a streamed reply,
- ``delete`` removes the message, unless a later event overwrites it.

Conversations are processed and returned in segments with a bounded number of turns, so even heavily skewed
logs are distributed across the cluster. Concatenate a conversation's segments in order to get its full text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    isnotnull,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURNS_PER_SEGMENT = 256
EVENT_TYPES = ("message", "edit", "regenerate", "delta", "delete")

# Opening and closing markers per role. Other roles use the generic template [ROLE]role[TEXT]text[/TEXT].
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE_OPEN = "[ROLE]"
TEXT_OPEN = "[TEXT]"
TEXT_CLOSE = "[/TEXT]"
CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE_OPEN,
    TEXT_OPEN,
    TEXT_CLOSE,
)

_SEGMENT_KEY = ("conv_id", "segment")
_MESSAGE_KEY = (*_SEGMENT_KEY, "turn", "message_id")
_MAX_SEGMENT_ID = (1 << 63) - 1


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert a table of completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log.

    Each row becomes a separate message, including duplicates. Rows within a turn are ordered by role and text.
    """
    turn_window = Window.partitionBy("conv_id", "turn").orderBy(
        asc_nulls_last("role"), coalesce("text", lit(""))
    )
    numbered = turns.select(
        "conv_id",
        "turn",
        row_number().over(turn_window).alias("message_id"),
        "role",
        "text",
    )
    return numbered.withColumns({"seq": lit(0).cast("long"), "kind": lit("message")})


def format_conversations(
    events: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Return the ``formatted`` text and the ``loss_spans`` of assistant messages per ``conv_id`` and ``segment``.

    Each span has a zero-based ``start`` and a ``length``, both in code points of the formatted text. A null text or
    role is treated as empty, and a null ``conv_id`` as a regular key. Events are deduplicated, and those with an
    unknown or null kind are dropped. A null ``seq`` sorts first, and deltas sort last among events with the same
    ``seq``. Other columns are ignored, and an empty log produces no rows.
    """
    return _render_segments(reconstruct_messages(events, turns_per_segment))


def reconstruct_messages(
    events: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Return the ``role`` and final ``text`` of each non-deleted message, using the earliest non-null role.

    Text is only collected from a message's last non-delta event onwards, so superseded versions use no memory.
    """
    segment = expr(
        f"coalesce((turn - pmod(turn, {turns_per_segment})) div {turns_per_segment}, {_MAX_SEGMENT_ID})"
    )
    text = coalesce("text", lit("")).alias("text")
    event_log = events.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        text,
    )
    event_log = (
        event_log.filter(col("kind").isin(*EVENT_TYPES))
        .repartition(*_SEGMENT_KEY)
        .distinct()
    )

    is_delta = col("kind") == "delta"
    newest_first = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        desc("seq"), is_delta.desc(), "kind", desc("text")
    )
    is_current = (
        count_if(~is_delta).over(
            newest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        == 0
    )
    fragment = struct("seq", is_delta.alias("is_delta"), "text")
    messages = (
        event_log.withColumn("is_current", is_current)
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.min(when(isnotnull("role"), struct("seq", "role")))["role"].alias("role"),
            array_join(
                sort_array(collect_list(when(col("is_current"), fragment)))["text"], ""
            ).alias("text"),
            bool_or(col("is_current") & (col("kind") == "delete")).alias("is_deleted"),
        )
    )
    return messages.filter("NOT is_deleted").select(
        *_MESSAGE_KEY, coalesce("role", lit("")).alias("role"), "text"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (``role``, ``text``) structs. This is the exact inverse of the template."""
    close_markers = [
        TEXT_CLOSE,
        *(close_marker for _, close_marker in ROLE_MARKERS.values()),
    ]

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_OPEN, 1), lit(len(ROLE_OPEN) + 1))
        text = substring_index(turn, TEXT_OPEN, -1)
        for role_name, (open_marker, _) in ROLE_MARKERS.items():
            role = when(turn.startswith(open_marker), role_name).otherwise(role)
            text = when(
                turn.startswith(open_marker), substr(turn, lit(len(open_marker) + 1))
            ).otherwise(text)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, "|".join(map(re.escape, close_markers))), ""),
        parse_turn,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the text covered by the loss spans, with no separator, and unescape it."""
    span_texts = transform(
        loss_spans, lambda span: substr(formatted, span["start"] + 1, span["length"])
    )
    return unescape(array_join(span_texts, ""))


def escape(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character, and double existing backslashes."""
    return regexp_replace(
        text,
        rf"(?=[\\\[<])(\\|(?={'|'.join(map(re.escape, CONTROL_STRINGS))}).)",
        r"$1\\",
    )


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, r"\\(.)", "$1")


def _render_segments(messages: DataFrame) -> DataFrame:
    prefix = concat(lit(ROLE_OPEN), escape(col("role")), lit(TEXT_OPEN))
    suffix = lit(TEXT_CLOSE)
    for role, (open_marker, close_marker) in ROLE_MARKERS.items():
        prefix = when(col("role") == role, open_marker).otherwise(prefix)
        suffix = when(col("role") == role, close_marker).otherwise(suffix)
    with_markers = messages.withColumns(
        {"opener": prefix, "text": escape(col("text")), "closer": suffix}
    )

    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(
        asc_nulls_last("turn"), asc_nulls_last("message_id")
    )
    rendered = concat("opener", "text", "closer")
    text_end = F.sum(length(rendered)).over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - length("closer")
    span = struct(
        (text_end - length("text")).alias("start"),
        length("text").cast("long").alias("length"),
    )
    with_spans = with_markers.select(
        *_SEGMENT_KEY,
        struct(
            row_number().over(segment_window).alias("place"), rendered.alias("text")
        ).alias("piece"),
        when(col("role") == "assistant", span).alias("span"),
    )
    return with_spans.groupBy(*_SEGMENT_KEY).agg(
        array_join(sort_array(collect_list("piece"))["text"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )
