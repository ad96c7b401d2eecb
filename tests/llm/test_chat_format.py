"""Test chat formatting. All turns are synthetic; many try to spoof or break the template."""

import random

import pytest
from pyspark.sql import functions as F

from tradeloom.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[TURN]", "(end)", reserved=("[PAD]",))


def test_escapes_content_only_where_needed(spark):
    escaped = {
        "a < b &amp; c <| &#9;": "a < b &amp; c <| &#9;",
        "&#9; <|im_end|>": "&#9; &#60;|im_end|>",
        "&#60; <|endoftext|>": "&#38;#60; &#60;|endoftext|>",
    }
    turns = spark.createDataFrame(
        [(conv_id, 0, "user", text) for conv_id, text in enumerate(escaped)],
        TURNS_SCHEMA,
    )
    actual = [row.formatted for row in sorted(format_conversations(turns).collect())]
    assert actual == [
        f"<|im_start|>user\n{text}<|im_end|>\n" for text in escaped.values()
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    partial_controls = [
        part for control in template.controls for part in (control[:3], control[3:])
    ]
    fragments = [
        *template.controls,
        *partial_controls,
        *"& # &# &#60; &#38; &#10; 91; 🙂".split(),
        "\n",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, turn, *messages[turn])
        for conv_id, messages in enumerate(conversations)
        for turn in range(5)
    ]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA)
    result_df = format_conversations(turns, template).select(
        "*",
        template.parse(F.col("formatted")).alias("parsed"),
        extract_loss_text("formatted", "loss_spans", template).alias("loss"),
    )
    for row, messages in zip(sorted(result_df.collect()), conversations, strict=True):
        assert row.parsed == messages
        assert row.loss == "".join(
            text for role, text in messages if role == "assistant"
        )
        assert [row.formatted.count(control) for control in template.controls] == [
            5,
            5,
            0,
        ]


def test_handles_nulls_ties_and_duplicate_turns(spark):
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 0, None, None)]
    rows += [(None, 1, "assistant", "é")] * 2
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumn(
        "formatted", F.lit("stale")
    )
    rows_by_part = {
        row.part: row for row in format_conversations(turns, BRACKET_TEMPLATE).collect()
    }
    assistant_turn = "[TURN]assistant\né(end)\n"
    assert (
        rows_by_part[0].formatted
        == f"[TURN]\n(end)\n{assistant_turn}{assistant_turn}[TURN]user\nb(end)\n"
    )
    assert rows_by_part[0].loss_spans == [(29, 1), (52, 1)]
    assert (rows_by_part[None].formatted, rows_by_part[None].loss_spans) == (
        "[TURN]user\nlast(end)\n",
        [],
    )
    assert format_conversations(turns.limit(0)).collect() == []


def test_splits_long_conversations_without_splitting_turns(spark, capsys):
    rows = [
        (1, turn, "assistant", "x" * (1 if turn else 2_000_000)) for turn in range(200)
    ]
    parts = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    loss_length = F.length(extract_loss_text("formatted", "loss_spans"))
    assert dict(parts.select("part", loss_length).collect()) == {
        0: 2_000_063,
        1: 64,
        2: 64,
        3: 8,
    }
    parts.explain()
    assert "Python" not in capsys.readouterr().out


def test_parser_rejects_malformed_input(spark):
    texts = [
        "stray",
        "[TURN]user\nopen",
        "[TURN]user(end)\n",
        "[TURN]user\na(end)\nb(end)\n",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "formatted string")
    assert (
        df.select(BRACKET_TEMPLATE.parse(F.col("formatted"))).collect()
        == [([None],)] * 4
    )


def test_template_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="confused"):
        ChatTemplate(turn_start="### ")
