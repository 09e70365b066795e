"""Format conversations with any chat template and locate each turn in the output.

The template is a black box from messages to a string. It is applied to successively longer prefixes
of a conversation, and the text each output appends to the previous one is that turn's span. If an
output does not start with the previous one, the template rewrites history.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable, Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stationlake.llm.chat_template import marked_turns
from stationlake.llm.frames import quoted_col, null_safe_key, text_or_empty
from stationlake.operators.joins import skew_join
from stationlake.operators.numbering import with_row_numbers
from stationlake.session import materialize

Messages = Sequence[tuple[str, str]]
Template = Callable[[Messages], str]

# Two probe texts that differ at both ends. Diffing their rendered outputs locates a turn's text.
_PROBES = "0", "1"

_OFFSET_FIELDS = [
    (name, pa.int64()) for name in ("start", "end", "text_start", "text_end")
]
_SPAN_TYPE = pa.struct(
    [("role", pa.string()), *_OFFSET_FIELDS, ("in_loss", pa.bool_())]
)
_RENDERED_TYPE = pa.struct(
    [
        ("formatted", pa.string()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("rewrites_history", pa.bool_()),
    ]
)


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 512,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation as ``formatted``, with ``spans`` and ``rewrites_history``.

    Each turn spans ``start`` to ``end``, and its text spans ``text_start`` to ``text_end``, as
    zero-based code point offsets. The text ranges of the ``in_loss`` spans form the loss mask. If
    the template rewrites history, texts are located in the final output instead, and each span
    covers only the text. The span is empty if the template omitted that text.

    Null roles and texts become empty strings, and long texts are not truncated. Null turn numbers
    sort last, ties are broken by role and then text, and duplicate rows are kept as separate turns.
    Rows with a null id form one conversation. Other columns are ignored.

    :param turns_per_part: Longer conversations are split into ``n_parts`` rows of at most this many
        consecutive turns, which are rendered independently and numbered from 0 in ``part``.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs room for a turn.")
    message = F.struct(
        quoted_col(order_column).isNull().alias("is_unnumbered"),
        quoted_col(order_column).alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    messages_df = turns.select(
        quoted_col(id_column).alias("id"), message.alias("message")
    )
    grouped = _assign_parts(messages_df, turns_per_part).groupBy(
        "id", "part", "n_parts"
    )
    grouped = grouped.agg(F.sort_array(F.collect_list("message")).alias("messages"))

    def render(conversations: pa.Array) -> pa.Array:
        message_lists = (
            [(m["role"], m["text"]) for m in messages.as_py()]
            for messages in conversations
        )
        return pa.array(
            (
                locate_turns(template, messages, loss_roles)
                for messages in message_lists
            ),
            _RENDERED_TYPE,
        )

    rendered = F.arrow_udf(render, from_arrow_type(_RENDERED_TYPE))("messages")
    fields = (rendered[field.name].alias(field.name) for field in _RENDERED_TYPE)
    return grouped.select(F.col("id").alias(id_column), "part", "n_parts", *fields)


def locate_turns(
    template: Template, messages: Messages, loss_roles: Collection[str]
) -> dict:
    """Render one conversation and compute its turn spans; see :func:`format_conversations`."""
    turn_offsets = list(_iter_incremental_offsets(template, messages))
    rewrites_history = len(turn_offsets) < len(messages)
    formatted = template(messages)
    if rewrites_history:
        text_spans = (
            _find_text_span(template, messages, turn, formatted)
            for turn in range(len(messages))
        )
        turn_offsets = [(*offsets, *offsets) for offsets in text_spans]
    spans = [
        (role, *offsets, role in loss_roles)
        for (role, _), offsets in zip(messages, turn_offsets)
    ]
    return {
        "formatted": formatted,
        "spans": spans,
        "rewrites_history": rewrites_history,
    }


def _iter_incremental_offsets(
    template: Template, messages: Messages
) -> Iterator[tuple[int, ...]]:
    """Yield the offsets of each turn and its text while each output extends the previous one."""
    previous_output = ""
    for turn in range(len(messages)):
        prefix = messages[: turn + 1]
        output = template(prefix)
        if not output.startswith(previous_output):
            return
        yield len(previous_output), len(output), *_find_text_span(
            template, prefix, turn, output, len(previous_output)
        )
        previous_output = output


def _find_text_span(
    template: Template,
    messages: Messages,
    turn: int,
    output: str,
    start_offset: int = 0,
) -> tuple[int, int]:
    """Locate a turn's text in ``output`` by substituting probe texts and diffing the results."""
    role = messages[turn][0]
    tail = output[start_offset:]
    probe_outputs = [
        template([*messages[:turn], (role, probe), *messages[turn + 1 :]])[
            start_offset:
        ]
        for probe in _PROBES
    ]
    prefix_len = min(_common_prefix_length(tail, other) for other in probe_outputs)
    suffix_len = min(
        _common_prefix_length(tail[prefix_len:][::-1], other[prefix_len:][::-1])
        for other in probe_outputs
    )
    return start_offset + prefix_len, len(output) - suffix_len


def _common_prefix_length(left: str, right: str) -> int:
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect.bisect_left(
        lengths, True, key=lambda length: left[:length] != right[:length]
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part`` and its conversation's ``n_parts``.

    Turns of long conversations are ranked with a distributed sort, so duplicate or missing turn
    numbers cannot make a part exceed ``turns_per_part``.
    """
    single_part_columns = {
        "part": F.lit(0).cast("long"),
        "n_parts": F.lit(1).cast("long"),
    }
    keyed_df = df.withColumn("conversation", null_safe_key(F.col("id")))
    n_parts = F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    long_conversations_df = (
        keyed_df.groupBy("conversation").agg(n_parts).where("n_parts > 1")
    )
    long_conversations_df = materialize(long_conversations_df, "long-conversations")
    if long_conversations_df.isEmpty():
        return df.withColumns(single_part_columns)
    joined_df = skew_join(
        keyed_df, long_conversations_df, "conversation", ["message"], "left"
    )
    single_part_df = (
        joined_df.where("n_parts IS NULL")
        .select(*df.columns)
        .withColumns(single_part_columns)
    )
    # Sorting by source partition id too lets duplicates of one turn spread across partitions.
    multi_part_df = joined_df.where("n_parts IS NOT NULL").withColumn(
        "origin", F.spark_partition_id()
    )
    ranked_df = with_row_numbers(
        multi_part_df, ["conversation", "message", "origin"], "rank"
    )
    min_ranks_df = ranked_df.groupBy("conversation").agg(F.min("rank").alias("first"))
    ranked_df = skew_join(
        ranked_df, materialize(min_ranks_df, "first-turns"), "conversation", ["rank"]
    )
    part = F.floor((F.col("rank") - F.col("first")) / turns_per_part)
    return single_part_df.unionByName(
        ranked_df.select(*df.columns, part.alias("part"), "n_parts")
    )
