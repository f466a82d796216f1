"""Tests for reconstructing and rendering messages from chat logs. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.builders import collect_sorted_tuples
from tests.comparison import get_physical_plan
from tests.llm.corpora import table, with_clashing_columns
from tocsin.llm.chat import (
    ChatTemplate,
    audit_formatted,
    reconstruct_messages,
    format_chat_logs,
    render_conversations,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id long, role string, seq long, kind string, text string"
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()

# Each case holds a message's (seq, kind, text) events and its expected text, or None if deleted.
EVENT_HISTORY_CASES = {
    "streamed": ([(1, "start", "a"), (2, "delta", "b"), (10, "delta", "b")], "abb"),
    "edited": (
        [(1, "start", "a"), (2, "edit", "b"), (3, "edit", "c"), (4, "delta", "d")],
        "cd",
    ),
    "regenerated": (
        [(1, "start", "a"), (2, "regenerate", "x"), (3, "delta", "b")],
        "b",
    ),
    "deleted": ([(1, "start", "a"), (2, "delete", None), (3, "delta", "late")], None),
    "restored": ([(1, "start", "a"), (2, "delete", None), (3, "edit", "b")], "b"),
    "delivered twice": ([(1, "start", "a"), (2, "delta", "b")] * 2, "ab"),
    "tied": (
        [(1, "delta", "d"), (1, "delta", "c"), (1, "edit", "b"), (1, "edit", "a")],
        "bcd",
    ),
    "with nulls": ([(None, "start", "a"), (1, "delta", None), (2, None, "x")], "a"),
    "of unknown kinds": ([(1, "start", "a"), (2, "typing", "x")], "a"),
    "without a start": ([(2, "delta", "b"), (1, "delta", "a")], "ab"),
    "edited often": (
        [(0, "start", "")] + [(n, "edit", f"v{n}") for n in range(1, 500)],
        "v499",
    ),
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.usefixtures("as_if_huge")
def test_reconstructs_messages_from_out_of_order_events(spark):
    rows = [
        (None, 0, message_id, "user", *event)
        for message_id, (events, _) in enumerate(EVENT_HISTORY_CASES.values())
        for event in events
    ]
    random.Random(0).shuffle(rows)
    messages_df = reconstruct_messages(
        with_clashing_columns(table(spark, EVENT_SCHEMA, rows))
    )
    text_by_id = dict(collect_sorted_tuples(messages_df, "message_id", "text"))
    assert {
        name: text_by_id.get(message_id)
        for message_id, name in enumerate(EVENT_HISTORY_CASES)
    } == {name: text for name, (_, text) in EVENT_HISTORY_CASES.items()}


def test_renders_log_with_loss_mask_on_assistant_turns(spark):
    rows = [
        (7, 1, 2, None, 4, "delta", "</s>"),
        (7, 1, 2, "assistant", 3, "start", "🙂"),
        (7, 0, 1, "user", 1, "start", "hi"),
        (7, 0, 1, None, 2, "edit", "a\\b"),
    ]
    rendered_df = format_chat_logs(table(spark, EVENT_SCHEMA, rows))
    expected = r"<|start|>user<|message|>a\\b<|end|><|start|>assistant<|message|>🙂<\/s><|end|>"
    assert collect_sorted_tuples(rendered_df) == [
        (7, 0, 2, expected, [(expected.index("🙂"), 6)])
    ]
    assert "Python" not in get_physical_plan(audit_formatted(rendered_df))
    assert get_physical_plan(rendered_df.select("*")).count("hashpartitioning") == 1


def test_escaping_prevents_turn_injection_via_role_or_text(spark):
    rng = random.Random(3)
    fragments = [
        *TEMPLATE.control_strings,
        "\\",
        "\\\\",
        "<",
        "|",
        ">",
        "<\\",
        "\n",
        "$1",
        "🙂",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(400)
    ]
    messages_df = table(
        spark, MESSAGE_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    formatted_col = col("formatted")
    [(text, parsed_turns, masked_texts)] = (
        render_conversations(messages_df)
        .select(
            formatted_col,
            TEMPLATE.parse(formatted_col),
            TEMPLATE.masked_texts(formatted_col, col("loss_spans")),
        )
        .collect()
    )
    assert list(map(tuple, parsed_turns)) == turns
    assert masked_texts == [text for role, text in turns if role == "assistant"]
    assert [text.count(control) for control in TEMPLATE.control_strings] == [
        400
    ] * 3 + [0] * 6


def test_splits_long_conversation_into_parts_without_data_loss(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(2500)]
    turns[1] = ("assistant", "é" * 2_000_000)
    messages_df = table(
        spark, MESSAGE_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    rendered_df = render_conversations(messages_df, turns_per_part=100)
    assert collect_sorted_tuples(rendered_df, "part", "n_turns") == [
        (part, 100) for part in range(25)
    ]
    assistant_text = "".join(text for _, text in turns[1::2])
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    [audit_row] = collect_sorted_tuples(audit_formatted(rendered_df))
    assert audit_row[:5] == (
        1,
        2500,
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )


def test_preserves_nulls_ties_and_duplicates_as_turns(spark):
    rows = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, 1, "user", "a")]
    rows += [(None, 0, None, None), (None, None, "system", "")]
    rendered_df = render_conversations(
        with_clashing_columns(table(spark, MESSAGE_SCHEMA, rows))
    )
    transcript = "system\n\n" + "\n\n" + "user\na\n" * 2 + "user\nb\n"
    assert collect_sorted_tuples(audit_formatted(rendered_df)) == [
        (None, 5, sha256(transcript), 0, sha256(""), 156)
    ]


def test_empty_log_returns_no_rows(spark):
    assert audit_formatted(format_chat_logs(table(spark, EVENT_SCHEMA, []))).isEmpty()


def test_rejects_template_with_unescapable_control_string():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(text_start="\n")
