"""Tests for conversation formatting. All chat turns are synthetic."""

import re

from hypothesis import given
from hypothesis import strategies as st

from stationlake.llm.chat import format_conversations, locate_turns
from stationlake.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    marked_turns,
    parse_turns,
    unescape,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_records

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENT_STRATEGY = st.sampled_from(
    [*CONTROL_STRINGS, "<", "[", "\\", "/s>", "|end|>", "\n", "0", "1", "😀"]
)
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY, max_size=6).map("".join)
CONVERSATION = [
    ("user", "Hi"),
    ("assistant", "<think>hm</think>Hello"),
    ("user", "Hi"),
    ("assistant", "Hi"),
]


def extract_span_texts(rendered):
    return [
        rendered["formatted"][start:end] for _, _, _, start, end, _ in rendered["spans"]
    ]


@given(TEXT_STRATEGY)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), max_size=4))
def test_spans_cover_output_and_match_message_texts(messages):
    rendered = locate_turns(marked_turns, messages, ())
    assert (
        parse_turns(rendered["formatted"]) == messages
        and not rendered["rewrites_history"]
    )
    assert list(map(unescape, extract_span_texts(rendered))) == [
        text for _, text in messages
    ]
    turns = [
        rendered["formatted"][start:end] for _, start, end, *_ in rendered["spans"]
    ]
    assert turns == [marked_turns([message]) for message in messages]


def test_locates_turns_in_template_with_unknown_markers():
    def render_with_brackets(messages):
        return "<s>" + "".join(
            f"[{text}]" if role == "user" else f" {text}</s>" for role, text in messages
        )

    rendered = locate_turns(render_with_brackets, CONVERSATION, ["assistant"])
    assert extract_span_texts(rendered) == [text for _, text in CONVERSATION]
    assert [span[-1] for span in rendered["spans"]] == [False, True, False, True]


def test_detects_history_rewrite_and_still_locates_turns():
    def render_without_prior_reasoning(messages):
        history = [
            (role, re.sub("<think>.*</think>", "", text))
            for role, text in messages[:-1]
        ]
        return marked_turns([*history, messages[-1]])

    rendered = locate_turns(render_without_prior_reasoning, CONVERSATION, ["assistant"])
    assert rendered["rewrites_history"]
    assert extract_span_texts(rendered) == ["Hi", "Hello", "Hi", "Hi"]
    assert extract_span_texts(
        locate_turns(lambda messages: marked_turns(messages[-2:]), CONVERSATION, ())
    ) == ["", "", "Hi", "Hi"]


def test_turn_order_is_deterministic_with_nulls_and_ties(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    rows += [(1, 0, None, None), (None, 0, "assistant", long_text)]
    result = collect_records(
        format_conversations(
            add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
        )
    )
    assert {row["conv_id"]: parse_turns(row["formatted"]) for row in result} == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", long_text)],
    }


def test_splits_long_conversation_without_losing_turns(spark_at_scale):
    rows = [(1, 10 * turn, "user", str(turn)) for turn in range(95)] + [
        (2, 10**12, "user", "x")
    ]
    result = format_conversations(
        spark_at_scale.createDataFrame(rows, SCHEMA), turns_per_part=10
    )
    parts = [
        parse_turns(row["formatted"])
        for row in collect_records(result.orderBy("conv_id", "part"))
    ]
    assert max(map(len, parts)) == 10
    assert [turn for part in parts for turn in part] == [row[2:] for row in rows]


def test_respects_part_size_limit_with_ties_gaps_and_duplicates(spark):
    tied_rows = [(1, 0, "user", f"{i:02d}") for i in range(25)]
    sparse_rows = [(2, turn, "user", str(turn)) for turn in [*range(19), 10**15, None]]
    duplicate_rows = [(None, 0, "user", "again")] * 11
    turns = spark.createDataFrame(
        [*sparse_rows, *duplicate_rows, *tied_rows][::-1], SCHEMA
    )
    result = collect_records(
        format_conversations(turns, turns_per_part=10).orderBy("conv_id", "part")
    )
    assert [(row["part"], row["n_parts"], len(row["spans"])) for row in result] == [
        *[(0, 2, 10), (1, 2, 1)],
        *[(0, 3, 10), (1, 3, 10), (2, 3, 5)],
        *[(0, 3, 10), (1, 3, 10), (2, 3, 1)],
    ]
    parsed_turns = [turn for row in result for turn in parse_turns(row["formatted"])]
    assert parsed_turns == [
        row[2:] for row in [*duplicate_rows, *tied_rows, *sparse_rows]
    ]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()
