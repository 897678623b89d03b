"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table
from tradesift.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_messages,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<a>", "<b>", "<next>", "<z>", reserved=("[INST]",))


def parse_formatted_parts(formatted_df, template):
    text_col = F.col("text")
    parts_df = formatted_df.orderBy("conv_id", "part").select(
        "*",
        parse_messages(text_col, template, F.col("continued_role")).alias("messages"),
        extract_loss_text(text_col, F.col("loss_spans"), template).alias("learnt"),
    )
    return parts_df.collect()


def test_merges_consecutive_same_role_rows_into_one_turn(spark, capsys):
    rows = [(1, 5, "assistant", "😀"), (1, 2, "user", "a"), (1, 3, "user", "[INST]\\")]
    rows.append((1, 9, "assistant", "<z>"))
    formatted_df = format_conversations(table(spark, rows, TURN_SCHEMA), SHORT_TEMPLATE)
    [row] = formatted_df.collect()
    assert row.text == r"<a>user<b>a<next>[\INST]\\<z><a>assistant<b>😀<next><\z><z>"
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "😀",
        r"<\z>",
    ]
    formatted_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "template, max_messages", [(ChatTemplate(), 512), (SHORT_TEMPLATE, 7)]
)
def test_text_with_control_strings_round_trips(spark, template, max_messages):
    rng = random.Random(6)
    fragments = [
        *template.control_strings,
        "<",
        "<|im_",
        "\\",
        "\\\\",
        "$1",
        "\n",
        "é",
        "😀",
        " ",
    ]
    roles = ["user", "assistant", "assistant", template.role_end, ""]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(200)]
    rows = [
        (min(i // 5, 20), i, rng.choice(roles), text) for i, text in enumerate(texts)
    ]
    formatted_df = format_conversations(
        table(spark, rows[::-1], TURN_SCHEMA), template, max_messages
    )
    parts = parse_formatted_parts(formatted_df, template)

    messages = [(part.conv_id, *message) for part in parts for message in part.messages]
    assert messages == [(conv_id, role, text) for conv_id, _, role, text in rows]
    expected_loss_text = "".join(
        text for _, _, role, text in rows if role == "assistant"
    )
    assert "".join(part.learnt for part in parts) == expected_loss_text
    assert max(len(part.messages) for part in parts) == min(100, max_messages)
    assert parts[-1].n_parts == parts[-1].part + 1
    assert not any(
        marker in part.text for part in parts for marker in template.reserved
    )


@pytest.mark.parametrize("max_messages", [1, 3, 512])
def test_turn_continues_across_parts(spark, max_messages):
    # The last synthetic turn has 596 messages, so it crosses a part boundary at every tested limit.
    roles = ["user", "assistant", "user", "user", *["assistant"] * 596]
    df = table(
        spark,
        [(1, i, role, "é" * (i % 3)) for i, role in enumerate(roles)],
        TURN_SCHEMA,
    )
    [unsplit] = format_conversations(df, max_messages=len(roles)).collect()
    text, spans = "", []
    for part in (
        format_conversations(df, max_messages=max_messages).orderBy("part").collect()
    ):
        spans += [(len(text) + start, length) for start, length in part.loss_spans]
        text += part.text
    assert len(text) == len(unsplit.text)
    assert (text, spans) == (unsplit.text, unsplit.loss_spans)


def test_handles_nulls_duplicates_and_long_messages(spark):
    long_text = "word " * 200_000
    rows = [(1, None, "assistant", long_text), (1, 0, None, None), (1, 1, "user", "b")]
    rows += [(1, 1, "user", "a")] * 2 + [(None, 0, "user", "no conversation")]
    [part] = parse_formatted_parts(
        format_conversations(table(spark, rows, TURN_SCHEMA)), ChatTemplate()
    )
    assert part.messages == [
        ("", ""),
        *[("user", text) for text in "aab"],
        ("assistant", long_text),
    ]
    assert part.learnt == long_text


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(table(spark, [], TURN_SCHEMA)).collect() == []


@pytest.mark.parametrize("marker", ["x", "<|im_start|>", "<|im", "a<b", "<\\>"])
def test_rejects_template_vulnerable_to_injection(marker):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end=marker)
