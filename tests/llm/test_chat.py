"""Tests for chat event aggregation and reversible formatting. All conversations are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql.functions import col

from holdfast.llm.chat import (
    CONTROL_STRINGS,
    EVENT_TYPES,
    escape,
    events_from_turns,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from holdfast.operators.frames import create_local_df
from tests.comparison import get_physical_plan

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "\\\\",
    "[",
    "<",
    "/s>",
    "[\\INST]",
    "\n",
    " ",
    "$1",
    "é🙂",
    "hello",
    "",
]


def parse_conversations(formatted_df) -> dict:
    """Map each conversation ID to its (role, text) turns and the text selected by its loss mask."""
    text, conversations = col("formatted"), {}
    parsed_df = formatted_df.select(
        "conv_id",
        "segment",
        parse_turns(text),
        extract_loss_text(text, col("loss_spans")),
    )
    for conv_id, _, turns, loss_text in sorted(
        parsed_df.collect(), key=lambda row: row.segment
    ):
        previous_turns, previous_loss_text = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = (
            previous_turns + [tuple(turn) for turn in turns],
            previous_loss_text + loss_text,
        )
    return conversations


def test_event_aggregation_matches_sequential_replay(spark):
    rng, events, expected = Random(0), [], {}
    for conv_id in range(25):
        turns = []
        for turn in range(-2, rng.randrange(12)):
            role, text, deleted = (
                rng.choice(["user", "assistant", "system", "tool", "a[TEXT]\\"]),
                "",
                False,
            )
            for seq in range(rng.randint(1, 6)):
                kind = rng.choice([*EVENT_TYPES, "delta"])
                payload = "".join(rng.choices(FRAGMENTS, k=3))
                events += [
                    (conv_id, turn, 0, seq, kind, None if seq else role, payload)
                ] * rng.choice([1, 1, 2])
                text, deleted = (
                    (text + payload, deleted)
                    if kind == "delta"
                    else (payload, kind == "delete")
                )
            turns += [] if deleted else [(role, text)]
        if turns:
            expected[conv_id] = (
                turns,
                "".join(text for role, text in turns if role == "assistant"),
            )
    rng.shuffle(events)
    assert (
        parse_conversations(
            format_conversations(
                create_local_df(spark, events, EVENTS_SCHEMA), turns_per_segment=4
            )
        )
        == expected
    )


def test_applies_chat_template_and_loss_mask(spark):
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "</s>[INST] ok"),
        (1, 2, "assistant", "🙂 no"),
    ]
    row = format_conversations(
        events_from_turns(create_local_df(spark, turns, TURNS_SCHEMA))
    ).first()
    assert (
        row.formatted == r"[SYS]Be kind.[/SYS][INST]<\/s>[\INST] ok[/INST]<s>🙂 no</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["🙂 no"]


def test_escapes_all_control_strings(spark):
    texts = [("".join(Random(seed).choices(FRAGMENTS, k=8)),) for seed in range(200)]
    escaped = (
        create_local_df(spark, texts, "text string")
        .select(escape(col("text")))
        .collect()
    )
    assert not any(
        control in text for (text,) in escaped for control in CONTROL_STRINGS
    )


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "word " * 100_000
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    turns += [(1, 2, "assistant", "twice")] * 2 + [(None, 0, "assistant", long_text)]
    turns_df = create_local_df(spark, turns, TURNS_SCHEMA).selectExpr(
        "*", "'x' AS kind", "'x' AS seq"
    )
    events = events_from_turns(turns_df).selectExpr(
        "*", "'x' AS segment", "'x' AS formatted"
    )
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[("assistant", "twice")] * 2,
        ("user", "last"),
    ]
    assert parse_conversations(format_conversations(events)) == {
        1: (expected_turns, "twicetwice"),
        None: ([("assistant", long_text)], long_text),
    }
    assert format_conversations(events.limit(0)).count() == 0


def test_handles_edge_case_events(spark):
    rows = [
        (1, "delta", "b"),
        (1, "edit", "a"),
        (None, "delta", "old"),
        (2, "rating", "5"),
        (3, None, "?"),
    ]
    events = create_local_df(
        spark,
        [(1, 0, None, seq, kind, "user", text) for seq, kind, text in rows],
        EVENTS_SCHEMA,
    )
    assert parse_conversations(format_conversations(events)) == {
        1: ([("user", "ab")], "")
    }


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        format_conversations(
            create_local_df(
                spark, [(1, 0, 0, 0, "message", "user", "hi")], EVENTS_SCHEMA
            )
        )
    )
    assert plan.count(") Exchange") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
