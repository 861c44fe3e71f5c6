"""Format conversations with any chat template and locate each turn in the output, treating the template as opaque.

The conversation is rendered incrementally, one more turn at a time, and the text appended at each step is that
turn's span. Rendering again with a placeholder as the turn's content locates the content within the span.
If a rendering does not start with the previous one, the template rewrites history.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize
from entrylens.llm import chat_template
from entrylens.llm.batches import (
    rows_to_arrays,
    ddl_to_arrow_schema,
    quoted_col,
    iter_rows,
    text_of,
    with_computed_columns,
)
from entrylens.operators.skew import SizedTable, with_row_number

Message = Mapping[str, str]
Template = Callable[[Sequence[Message]], str]

SEGMENT_TURNS = 256

# Number of turns from the previous segment rendered as context. Using two preserves role alternation.
_CONTEXT_TURNS = 2
_ROWS_PER_BATCH = 1000
_SPAN = "struct<start: int, end: int>"
_FORMATTED_SCHEMA = f"""formatted string, turns array<struct<role: string, span: {_SPAN}, content: {_SPAN}>>,
    loss_spans array<{_SPAN}>, rewrites_history boolean"""


def _find_content_span(
    template: Template, messages: list[Message], index: int, rendered: str
) -> tuple[int, int] | None:
    """Return a message's content span in ``rendered``, or None if the content is dropped or affects other text."""
    placeholder = next(
        placeholder
        for attempt in count()
        if (placeholder := f"\ue000{attempt}\ue001") not in rendered
    )
    probe = template(
        [
            *messages[:index],
            {**messages[index], "content": placeholder},
            *messages[index + 1 :],
        ]
    )
    prefix, found, suffix = probe.partition(placeholder)
    is_match = (
        found
        and len(prefix) + len(suffix) <= len(rendered)
        and rendered.startswith(prefix)
        and rendered.endswith(suffix)
    )
    return (len(prefix), len(rendered) - len(suffix)) if is_match else None


def _format_segment(
    messages: list[Message],
    segment: int,
    template: Template,
    loss_roles: Collection[str],
) -> tuple:
    turn_indices = range(_CONTEXT_TURNS if segment else 0, len(messages))
    rendered = template(messages[: turn_indices.start]) if segment else ""
    context_length, turn_spans, content_spans, rewrites_history = (
        len(rendered),
        [],
        [],
        False,
    )
    for index in turn_indices:
        previous, rendered = rendered, template(messages[: index + 1])
        if rewrites_history := not rendered.startswith(previous):
            break
        turn_spans.append((len(previous), len(rendered)))
        content_spans.append(
            _find_content_span(template, messages[: index + 1], index, rendered)
        )
    if rewrites_history:
        context_length, rendered, turn_spans = (
            0,
            template(messages),
            [None] * len(turn_indices),
        )
        content_spans = [
            _find_content_span(template, messages, index, rendered)
            for index in turn_indices
        ]

    def shift_span(span: tuple[int, int] | None) -> tuple[int, int] | None:
        return span and (span[0] - context_length, span[1] - context_length)

    turns = [
        (messages[index]["role"], shift_span(span), shift_span(content_span))
        for index, span, content_span in zip(turn_indices, turn_spans, content_spans)
    ]
    loss_spans = [
        content_span
        for role, _, content_span in turns
        if content_span and role in loss_roles
    ]
    return rendered[context_length:], turns, loss_spans, rewrites_history


def _assign_segments(messages_df: DataFrame, segment_turns: int) -> DataFrame:
    """Assign each turn a ``segment``. The last turns of a segment are replicated into the next one as context."""
    lengths_df = messages_df.groupBy("conversation").agg(F.count("*").alias("length"))
    long_conversations = SizedTable.of(lengths_df.where(f"length > {segment_turns}"))
    with_length_df = long_conversations.attach_to(
        messages_df, ["conversation"], ["message"]
    )
    short_df = with_length_df.where("length IS NULL").selectExpr(
        "conversation", "message", "0L AS segment"
    )
    if not long_conversations.rows:
        return short_df
    long_df = with_length_df.where("length IS NOT NULL").selectExpr(
        "struct(conversation, message) AS row", "length"
    )
    numbered_df = materialize(
        with_row_number(long_df, "row", "number").selectExpr(
            "row.*", "length", "number"
        )
    )
    start_offsets = SizedTable.of(
        numbered_df.groupBy("conversation").agg(F.min("number").alias("first"))
    )
    index_expr = "number - first"
    lookahead_index_expr = f"least(number - first + {_CONTEXT_TURNS}, length - 1)"
    segment_expr = f"explode(sequence(({index_expr}) DIV {segment_turns}, {lookahead_index_expr} DIV {segment_turns})) AS segment"
    segmented_df = start_offsets.attach_to(
        numbered_df, ["conversation"], ["number"]
    ).selectExpr("conversation", "message", segment_expr)
    return short_df.unionByName(segmented_df)


def format_conversations(
    turns_df: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
    is_local: bool = False,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``conv_id`` and ``segment``.

    ``template`` renders a list of messages, each with a ``role`` and ``content``, as text. In the output, ``turns``
    holds each turn's ``role``, ``span`` and ``content`` span, and ``loss_spans`` holds the content spans of the
    ``loss_roles``. Spans are end-exclusive code point offsets into ``formatted``.

    A template may depend on all earlier turns, so by default each conversation is rendered in full as segment 0. Set
    ``is_local`` if rendering a turn depends on at most the two previous turns, as in the default template. Only then
    are conversations longer than ``segment_turns`` split into segments, numbered from 0, whose ``formatted`` values
    concatenate to the full text.

    When ``rewrites_history`` is true, turn spans are null, content spans are located in the final rendering, and each
    segment after the first includes its two context turns. A content span that cannot be located is null.

    Null roles and texts are treated as empty. Turns with the same number are ordered by role and text, and null turn
    numbers sort last. Duplicate rows are kept as separate turns, and rows with a null id form one conversation. Texts
    are never truncated. Empty input gives empty output, and other columns are ignored.
    """
    if segment_turns < _CONTEXT_TURNS:
        raise ValueError(
            f"segment_turns must be at least {_CONTEXT_TURNS}, not {segment_turns}"
        )
    sort_cols = (
        quoted_col("turn").isNull().alias("is_unnumbered"),
        quoted_col("turn").alias("turn"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    messages_df = turns_df.select(
        F.struct(quoted_col("conv_id").alias("id")).alias("conversation"),
        F.struct(
            *sort_cols, text_of("role").alias("role"), text_of("text").alias("content")
        ).alias("message"),
    )
    sorted_messages_expr = "transform(sort_array(collect_list(message)), m -> named_struct('role', m.role, 'content', m.content))"
    segments_df = (
        (
            _assign_segments(messages_df, segment_turns)
            if is_local
            else messages_df.selectExpr("*", "0L AS segment")
        )
        .groupBy(F.col("conversation.id").alias("conv_id"), "segment")
        .agg(F.expr(f"{sorted_messages_expr} AS messages"))
    )
    format_fn = partial(_format_segment, template=template, loss_roles=loss_roles)
    return with_computed_columns(
        segments_df, [F.col("messages"), F.col("segment")], format_fn, _FORMATTED_SCHEMA
    ).drop("messages")


def _digest_conversation(segments: Iterator[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, formatted, loss_spans in segments:
        formatted_chars += len(formatted)
        for role, content in chat_template.parse(formatted):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in loss_spans:
            content = chat_template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(content.encode())
            loss_chars += len(content)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def audit_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return one audit row per ``conv_id``, using only the default template's rendered text and the loss mask.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and ``loss_sha256`` hashes the
    unescaped text in the loss spans. Hashing is sequential, so one task streams a conversation's segments in order.
    """
    output_ddl = f"""conv_id {formatted_df.schema["conv_id"].dataType.simpleString()}, n_turns long, turns_sha256 string,
        loss_chars long, loss_sha256 string, formatted_chars long"""
    arrow_schema = ddl_to_arrow_schema(output_ddl)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            (conv_id, *_digest_conversation(segments))
            for conv_id, segments in groupby(iter_rows(batches), itemgetter(0))
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                rows_to_arrays(rows, arrow_schema), schema=arrow_schema
            )

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.select("conv_id", "formatted", "loss_spans").mapInArrow(
        audit_partition, output_ddl
    )
