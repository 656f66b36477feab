"""Collapsing and rendering chat logs. All conversations here are made up for the tests."""

import random
import re
from unittest.mock import patch

import pytest

from etalage.llm.chats import ChatTemplate, format_chats, maximal_conversations
from etalage.session import overriding
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import (
    assert_native_plan,
    get_executed_plan,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, conv_id + 2 * turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    random.Random(0).shuffle(rows)
    return create_df(spark, TURNS_SCHEMA, rows)


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_keeps_only_first_occurrence_of_each_maximal_conversation(
    spark, many_partitions, turns_per_part
):
    rng = random.Random(1)
    messages = [
        ("user", "a"),
        ("assistant", "a"),
        ("user", ""),
        ("user", None),
        (None, "user"),
    ]
    conversations = [rng.choices(messages, k=rng.randint(1, 5)) for _ in range(600)]
    expected = [
        (conv_id, conversations.count(conversation))
        for conv_id, conversation in enumerate(conversations)
        if conversations.index(conversation) == conv_id
        and not any(
            len(other) > len(conversation)
            and other[: len(conversation)] == conversation
            for other in conversations
        )
    ]
    assert 100 < len(expected) < 400
    result = maximal_conversations(
        create_turns_df(spark, conversations), turns_per_part
    )
    assert_same_rows(result.select("conv_id", "n_copies").distinct(), expected)


def test_snapshots_collapse_into_one_rendered_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "Adiós"),
    ]
    turns = create_turns_df(spark, [messages[:2], messages, messages[:3], messages[:4]])
    ((conv_id, part, n_turns, n_copies, text, spans, has_marks),) = collect_rows(
        format_chats(turns)
    )
    assert (conv_id, part, n_turns, n_copies, has_marks) == (1, 0, 5, 1, False)
    assert text == "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in messages
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "Hello<|im_end|>",
        "Adiós<|im_end|>",
    ]

    plain_template = ChatTemplate(
        before_role="", after_role=": ", end_of_turn="", trained_role="user"
    )
    ((text, spans, has_marks),) = collect_rows(
        format_chats(turns, plain_template), "text", "trained_spans", "has_marks"
    )
    assert text.startswith("system: Be brief.\nuser: Hi") and not has_marks
    assert [text[span["start"] : span["end"]] for span in spans] == ["Hi 😀", "Bye"]


def test_short_conversation_is_one_row_regardless_of_turn_numbers(spark):
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [
            (1, turn, "user", str(turn))
            for turn in (-5, 1023, 1024, 1_700_000_000, None)
        ],
    )
    ((part, messages),) = collect_rows(maximal_conversations(turns), "part", "messages")
    assert (part, [message["text"] for message in messages]) == (
        0,
        ["-5", "1023", "1024", "1700000000", "None"],
    )


@pytest.mark.parametrize("few_long_turns", [True, False])
def test_splits_conversations_with_tied_or_null_turn_numbers(
    spark, many_partitions, few_long_turns
):
    tied = [(conv_id, 7, "user", f"tied {i}") for conv_id in (1, 2) for i in range(25)]
    unnumbered = [(2, None, None, f"unnumbered {i}") for i in range(20)]
    with patch("etalage.llm.chats.is_small", return_value=few_long_turns):
        result = maximal_conversations(
            create_df(spark, TURNS_SCHEMA, 2 * tied + unnumbered), turns_per_part=10
        )
    ids, parts, messages = zip(
        *sorted(collect_rows(result, "conv_id", "part", "messages"))
    )
    assert (set(ids), parts, list(map(len, messages))) == (
        {2},
        (0, 1, 2, 3, 4),
        [10, 10, 10, 10, 5],
    )
    assert [
        message["turn"] for part_messages in messages for message in part_messages
    ] == [7] * 25 + [None] * 20


def test_handles_edge_cases(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, None),
    ]
    rows += [(2, turn, "assistant", f"{turn:04d}" * 50) for turn in range(3000)]
    rows += [(3, 0, "user", "stop|here"), (None, 0, "user", "x")]
    template = ChatTemplate(
        before_role="", after_role=":", end_of_turn="|", after_turn=""
    )
    result = format_chats(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows)), template
    )
    malformed_chat, *parts, chat_with_marker = sorted(
        collect_rows(result, "conv_id", "text", "trained_spans", "has_marks")
    )
    assert malformed_chat == (
        1,
        "user:b|user:a|unknown:|",
        [],
        False,
    ) and chat_with_marker == (3, "user:stop|here|", [], True)
    trained_texts = [
        text[span["start"] : span["end"]]
        for _, text, spans, _ in parts
        for span in spans
    ]
    assert len(parts) == 3 and trained_texts == [
        f"{turn:04d}" * 50 + "|" for turn in range(3000)
    ]
    assert format_chats(create_df(spark, TURNS_SCHEMA, [])).count() == 0


def test_aggregated_texts_are_not_reshuffled(spark, small_dir):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            format_chats(spark.read.parquet(f"{small_dir}/conversations.parquet"))
        )
    assert len(re.findall(r"Exchange.*\n.*ObjectHashAggregate", plan)) == 1


def test_plan_has_no_python_operators(spark, small_dir):
    assert_native_plan(
        format_chats(spark.read.parquet(f"{small_dir}/conversations.parquet"))
    )
