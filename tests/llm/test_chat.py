"""Tests for chat formatting and tokenization. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.chat import (
    ChatCodec,
    ChatTemplate,
    format_conversations,
    format_turns,
    load_tokenizer,
    decode_turns,
    build_training_sequences,
)
from tests.helpers import collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *ChatTemplate().control_strings,
    "\\",
    "[",
    "<",
    "INST]",
    "/s>",
    " ",
    "\n",
    "é",
    "字",
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(load_tokenizer())


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.sampled_from(["system", "user", "assistant"]) | tricky_texts, tricky_texts)
def test_turn_round_trips_without_marker_injection(codec, role, text):
    ids, mask, formatted = codec.encode_turn(role, text)
    assert codec.decode_turn(ids, mask) == (
        role,
        text,
        text if role == "assistant" else "",
    )
    expected_marker_count = 2 if role in codec.template.markers else 3
    assert (ids >= codec.tokenizer.n_vocab).sum() == expected_marker_count
    assert (
        sum(map(formatted.count, codec.template.control_strings))
        == expected_marker_count
    )


def test_markers_are_single_reserved_tokens_excluded_from_loss(codec):
    ids, mask, formatted = codec.encode_turn("assistant", "a</s>")
    content_ids = codec.tokenizer.encode_ordinary("a<\\/s>")
    assert formatted == "<s>a<\\/s></s>"
    assert ids.tolist() == [
        codec.reserved_ids["<s>"],
        *content_ids,
        codec.reserved_ids["</s>"],
    ]
    assert mask.tolist() == [False, *[True] * len(content_ids), False]

    train_on_closing_codec = ChatCodec(
        codec.tokenizer, ChatTemplate(train_on_closing=True)
    )
    assert train_on_closing_codec.encode_turn("assistant", "")[1].tolist() == [
        False,
        True,
    ]


def test_edge_case_turns_are_ordered_deterministically(spark, codec):
    long_text = "z" * 40_000 + " word" * 20_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 2, None, None),
        (1, 3, "assistant", long_text),
        (None, 0, "tool", "alone"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    turns_df = turns_df.selectExpr("*", "1 AS encoded", "1 AS position")
    decoded_df = decode_turns(format_conversations(turns_df, codec), codec).orderBy(
        "conv_id", "position"
    )
    assert collect_rows(
        decoded_df, "conv_id", "position", "role", "text", "loss_text"
    ) == [
        (None, 0, "tool", "alone", ""),
        (1, 0, "", "", ""),
        (1, 1, "assistant", long_text, long_text),
        (1, 2, "user", "a", ""),
        (1, 3, "user", "a", ""),
        (1, 4, "user", "b", ""),
        (1, 5, "user", "last", ""),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_splits_long_conversation_into_fixed_length_sequences(spark, codec):
    turns = [
        (("user", "assistant")[turn % 2], f"turn {turn} " * (turn % 19))
        for turn in range(90)
    ]
    turns_df = spark.createDataFrame(
        [(7, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    sequences = sorted(
        build_training_sequences(format_conversations(turns_df, codec), 16).collect()
    )

    encoded = [codec.encode_turn(*turn) for turn in turns]
    assert [i for seq in sequences for i in seq.input_ids] == [
        i for t in encoded for i in t[0]
    ]
    assert [m for seq in sequences for m in seq.loss_mask] == [
        m for t in encoded for m in t[1]
    ]
    assert {len(seq.input_ids) for seq in sequences[:-1]} == {16}


def test_formats_turns_without_shuffle(spark, codec):
    rows = [(1, None, "user", "c"), (1, 9, "assistant", "b"), (1, 2, "user", "a")]
    formatted_df = format_turns(spark.createDataFrame(rows, TURNS_SCHEMA), codec)
    assert (
        "Exchange" not in formatted_df._jdf.queryExecution().executedPlan().toString()
    )
    formatted_texts = [row.formatted for row in formatted_df.orderBy("order").collect()]
    assert formatted_texts == ["[INST]a[/INST]", "<s>b</s>", "[INST]c[/INST]"]


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="opening marker"):
        ChatTemplate({"user": ("<a>", "<b>"), "assistant": ("<a>", "<c>")})
