"""All conversations in this module are synthetic test data."""

import json
import random

import pytest
from pyspark.sql import functions as F

from curbstone.llm.chat import (
    format_conversations,
    format_records,
    extract_loss_texts,
    parse_turns,
)
from curbstone.llm.chat_layouts import (
    LAYOUTS,
    Fields,
    Layout,
    normalize_turns,
    turns_to_records,
)
from curbstone.llm.tables import SCHEMAS
from curbstone.operators.stacking import create_small_table
from tests.llm.support import uses_python_udf, with_conflicting_columns

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def records(spark, values):
    rows = [
        (i, 0, json.dumps(value) if isinstance(value, dict) else value)
        for i, value in enumerate(values)
    ]
    return create_small_table(spark, rows, "conv_id long, position long, record string")


def format_by_conv_id(spark, rows):
    turns = with_conflicting_columns(
        create_small_table(spark, rows, SCHEMAS["conversations"]).repartition(3)
    )
    text = F.col("text")
    result = format_conversations(turns_to_records(turns))
    assert not uses_python_udf(result)
    result = result.select(
        "*",
        parse_turns(text).alias("turns"),
        extract_loss_texts(text, F.col("loss_spans")).alias("loss"),
    )
    return {row.conv_id: row for row in result.collect()}


def test_normalizes_turns_for_each_layout(spark):
    messages = [{"role": role, "content": text, "name": "x"} for role, text in EXCHANGE]
    multipart_messages = [
        {"role": "user", "content": [{"type": "text", "text": "Q"}, {"text": "R"}]},
        messages[1],
    ]
    sharegpt_messages = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    cases = [
        ({"messages": messages, "meta": {"prompt": 1}}, "messages", EXCHANGE),
        (
            {"system": "S", "messages": multipart_messages},
            "message_parts",
            [("system", "S"), ("user", "Q\nR"), EXCHANGE[1]],
        ),
        ({"conversations": sharegpt_messages}, "from_value", EXCHANGE),
        (
            {"output": "A", "input": "I", "instruction": "Q"},
            "instruction_output",
            [("user", "Q\n\nI"), EXCHANGE[1]],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "text": "?"},
            "instruction_output",
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "response": "A", "system": None},
            "instruction_response",
            EXCHANGE,
        ),
        ({"prompt": "Q", "completion": "A"}, "prompt_completion", EXCHANGE),
        (
            {"question": "Q", "answer": 42},
            "question_answer",
            [EXCHANGE[0], ("assistant", "42")],
        ),
        ({"role": "tool", "content": None}, "message_content", [("tool", "")]),
        ({"prompt": "Q"}, None, None),
        ("{not json", None, None),
        ("[1, 2]", None, None),
        (None, None, None),
    ]
    actual = (
        normalize_turns(
            with_conflicting_columns(records(spark, [case[0] for case in cases]))
        )
        .orderBy("conv_id")
        .collect()
    )
    assert [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in actual
    ] == [case[1:] for case in cases]


def test_supports_custom_layouts(spark):
    nested_layout = Layout(
        "ticket",
        (
            Fields("user", (".case.asked",)),
            Fields("assistant", (".case.replies[].body",)),
        ),
    )
    values = [{"case": {"asked": "Q", "replies": [{"body": "A"}]}}, {"case": {}}]
    matched, unmatched = (
        format_conversations(records(spark, values), [*LAYOUTS, nested_layout])
        .orderBy("conv_id")
        .collect()
    )
    assert (
        matched.text
        == "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n"
    )
    assert (
        matched.n_unread,
        unmatched.n_unread,
        unmatched.text,
        unmatched.loss_spans,
    ) == (0, 1, "", [])
    with pytest.raises(ValueError):
        normalize_turns(records(spark, values), [nested_layout, nested_layout])


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(6)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|n|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "é😀",
        '"',
        "\0",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            i // 6,
            i % 6,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for i in range(600)
    ]
    for conv_id, row in format_by_conv_id(spark, rows).items():
        turns = [turn[2:] for turn in rows if turn[0] == conv_id]
        assert list(map(tuple, row.turns)) == turns
        assert row.loss == [text for role, text in turns if role == "assistant"]
        assert row.text.count("<|im_start|>") == row.text.count("<|im_end|>") == 6


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [(1, None, "user", "last"), (1, 2, "user", "b"), (1, 0, None, None)] + [
        (1, 2, "user", "a")
    ] * 2
    actual = format_by_conv_id(
        spark,
        rows
        + [(None, 0, "assistant", long_text)]
        + [(2, i, "assistant", str(i)) for i in range(3000)],
    )
    assert list(map(tuple, actual[1].turns)) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert actual[None].loss == [long_text]
    assert actual[2].loss == list(map(str, range(3000)))


def test_concatenated_records_match_formatted_conversation(spark):
    values = [
        {"role": "system", "text": "S"},
        "{not json",
        {"prompt": "Q", "completion": "é<|"},
    ]
    records_df = records(spark, values).withColumns(
        {"conv_id": F.lit(1), "position": F.col("conv_id")}
    )
    first, malformed, last = format_records(records_df).orderBy("position").collect()
    [conversation] = format_conversations(records_df).collect()
    assert (first.text + last.text, malformed.text) == (conversation.text, None)
    assert [
        last.text.encode()[start:end].decode() for start, end in last.loss_spans
    ] == ["é<\\|"]


def test_handles_empty_input(spark):
    assert format_by_conv_id(spark, []) == {}
