"""Repair conversation structure and record every edit in an audit trail. ``turn_alignment`` computes the edits.

Conversations are split into *segments* of a few turns to bound task size. Most fit in one segment and need a single
shuffle. Longer ones have their turns numbered by a range sort. Each of their segments is aligned for every possible
start and end state, and a tree reduction over the segments selects the globally optimal states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize
from entrylens.functions.sql import sql_to_columns
from entrylens.llm import turn_alignment
from entrylens.llm.batches import (
    rows_to_arrays,
    ddl_to_arrow_schema,
    quoted_col,
    iter_rows,
    text_of,
    with_computed_columns,
)
from entrylens.llm.turn_alignment import DELETE, END, START, Transition, Turn
from entrylens.operators.skew import SizedTable, lookup, with_row_number

SEGMENT_TURNS = 32
FAN_OUT = 256
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_ROLES = {"u": "user", "a": "assistant"}
_DROPPED_DEFECTS = ("blank", "duplicate")

_ROWS_PER_BATCH = 1000
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
_REPAIRED_SCHEMA = f"{_COUNTS_SCHEMA}, audit string, turns array<struct<turn: long, role: string, text: string>>"
_TRANSITIONS_SCHEMA = (
    "crossings array<struct<before: string, after: string, cost: long, rank: int>>"
)
_SINGLE_SEGMENT_STATES = f"'{START}{END}' AS states"


def _detect_defects(messages: list[dict]) -> list[str | None]:
    """Return the first defect found in each message, or None for messages with no defect."""
    defects, seen = [], set()
    for message in messages:
        dedup_key = (message["role"], message["text"])
        trimmed = message["text"].rstrip(_WHITE_SPACE)
        if not trimmed:
            defects.append("blank")
        elif message["is_known_repeat"] or dedup_key in seen:
            defects.append("duplicate")
        else:
            defects.append(None if trimmed.endswith(_SENTENCE_ENDS) else "truncated")
        seen.add(dedup_key)
    return defects


def _get_usable_turns(
    messages: list[dict], defects: list[str | None]
) -> tuple[Turn, ...]:
    labeled_messages = zip(messages, defects)
    return tuple(
        Turn(message["role"][:1], defect == "truncated")
        for message, defect in labeled_messages
        if defect not in _DROPPED_DEFECTS
    )


def _drop_context_message(messages: list[dict], segment: int) -> list[dict]:
    """Drop the leading message that every segment except the first carries over from the previous segment."""
    return messages[1:] if segment else messages


def _compute_segment_transitions(
    messages: list[dict], segment: int, is_last: bool
) -> tuple[list[Transition]]:
    segment_messages = _drop_context_message(messages, segment)
    return (
        turn_alignment.crossings(
            _get_usable_turns(segment_messages, _detect_defects(segment_messages)),
            segment == 0,
            is_last,
        ),
    )


def _repair_segment(messages: list[dict], segment: int, states: str) -> tuple:
    segment_messages = _drop_context_message(messages, segment)
    defects = _detect_defects(segment_messages)
    cost, edit_script, target_roles = turn_alignment.find_best_alignment(
        _get_usable_turns(segment_messages, defects), *states
    )
    edits = iter(edit_script)
    roles = map(_ROLES.get, target_roles)
    audit = []
    repaired_turns = []
    for message, defect in [*zip(segment_messages, defects), (None, None)]:
        # Each message consumes any preceding insertions plus its own edit. The sentinel consumes trailing insertions.
        for edit in "D" if defect in _DROPPED_DEFECTS else edits:
            audit.append(edit)
            role = None if edit == "D" else next(roles)
            if edit == "I":
                repaired_turns.append((None, role, ""))
                continue
            if edit != "D":
                repaired_turns.append(
                    (
                        message["turn"],
                        message["role"] if edit == "K" else role,
                        message["text"],
                    )
                )
            break
    turn_numbers = [
        message["turn"] for message in messages if message["turn"] is not None
    ]
    gaps = sum(max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers))
    illegal = sum(
        prev["role"][:1] + curr["role"][:1] not in _VALID_ROLE_TRANSITIONS
        for prev, curr in pairwise(messages)
    )
    blank, duplicate, truncated = map(
        defects.count, ("blank", "duplicate", "truncated")
    )
    return (
        gaps,
        blank,
        duplicate,
        truncated,
        illegal,
        cost + DELETE * (blank + duplicate),
        "".join(audit),
        repaired_turns,
    )


def _parse_transitions(parts: list[dict]) -> list[list[Transition]]:
    return [
        [Transition(**transition) for transition in part["crossings"]] for part in parts
    ]


def _with_optimal_states(
    transitions_df: DataFrame, max_segments: int, fan_out: int
) -> DataFrame:
    """Add each ``segment``'s start and end ``states`` from its ``crossings``, for up to ``max_segments`` per conversation."""
    if max_segments <= 1:
        return transitions_df.selectExpr("*", _SINGLE_SEGMENT_STATES)
    parts_col = F.expr("sort_array(collect_list(struct(segment, crossings))) AS parts")
    parents_df = transitions_df.groupBy(
        "conversation", F.expr(f"segment DIV {fan_out} AS parent")
    ).agg(parts_col)
    merged_df = with_computed_columns(
        parents_df,
        [F.col("parts")],
        lambda parts: (turn_alignment.merge_transitions(_parse_transitions(parts)),),
        _TRANSITIONS_SCHEMA,
    )
    parents_df = materialize(merged_df.withColumnRenamed("parent", "segment"))
    parent_states_df = _with_optimal_states(
        parents_df.drop("parts"), ceil(max_segments / fan_out), fan_out
    )
    boundary_states_df = with_computed_columns(
        parents_df.join(
            parent_states_df.select("conversation", "segment", "states"),
            ["conversation", "segment"],
        ),
        [F.col("parts"), F.col("states")],
        lambda parts, states: (
            turn_alignment.find_boundary_states(_parse_transitions(parts), *states),
        ),
        "states string",
    )
    children_df = boundary_states_df.selectExpr(
        "conversation", "states", "posexplode(parts.segment) AS (place, segment)"
    )
    return children_df.selectExpr(
        "conversation", "segment", "substr(states, place + 1, 2) AS states"
    )


def _segment_long_conversations(
    messages_df: DataFrame, max_length: int, segment_turns: int, fan_out: int
) -> DataFrame:
    """Split conversations into segments without collecting any in one task. Requires a ``length`` column."""
    # Add a unique tiebreaker so that the range sort can spread identical rows across partitions.
    keyed_df = messages_df.selectExpr(
        "struct(conversation, message, monotonically_increasing_id() AS copy) AS row",
        "length",
    )
    content_hash_expr = (
        "unhex(sha2(to_json(array(row.message.role, row.message.text)), 256)) AS said"
    )
    numbered_df = with_row_number(materialize(keyed_df), "row", "number")
    numbered_df = materialize(
        numbered_df.selectExpr(
            "row.conversation", "row.message", "length", "number", content_hash_expr
        )
    )
    skew_safe_lookup = partial(lookup, spread_by=["number"], most_per_key=max_length)
    start_offsets_df = numbered_df.groupBy("conversation").agg(
        F.min("number").alias("start")
    )
    first_occurrences_df = numbered_df.groupBy("conversation", "said").agg(
        F.min("number").alias("first")
    )
    enriched_df = skew_safe_lookup(
        skew_safe_lookup(numbered_df, start_offsets_df, ["conversation"]),
        first_occurrences_df,
        ["conversation", "said"],
    )

    segment_expr = f"(number - start) DIV {segment_turns}"
    lookahead_segment_expr = (
        f"least(number - start + 1, length - 1) DIV {segment_turns}"
    )
    message_expr = "struct(message.turn, message.role, message.text, number > first AS is_known_repeat)"
    is_last_expr = f"max(segment = (length - 1) DIV {segment_turns}) AS is_last"
    segments_df = materialize(
        enriched_df.selectExpr(
            "*",
            f"explode(sequence({segment_expr}, {lookahead_segment_expr})) AS segment",
        )
        .groupBy("conversation", "segment")
        .agg(
            *sql_to_columns(
                f"sort_array(collect_list({message_expr})) AS messages", is_last_expr
            )
        )
    )
    transitions_df = with_computed_columns(
        segments_df,
        sql_to_columns("messages", "segment", "is_last"),
        _compute_segment_transitions,
        _TRANSITIONS_SCHEMA,
    )
    states_df = _with_optimal_states(
        transitions_df.drop("messages", "is_last"),
        ceil(max_length / segment_turns),
        fan_out,
    )
    return segments_df.drop("is_last").join(states_df, ["conversation", "segment"])


def repair(
    turns_df: DataFrame, segment_turns: int = SEGMENT_TURNS, fan_out: int = FAN_OUT
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``conv_id`` and 0-based ``segment``.

    Only a row's first defect is counted: ``blank`` if it contains only ASCII whitespace, ``duplicate`` if an earlier
    row has the same role and text, and ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``. Roles are identified
    by their first letter. ``illegal`` counts role transitions other than system-user, user-assistant and
    assistant-user, and ``gaps`` counts the missing turn numbers between existing ones.

    The repaired ``turns`` match the role pattern ``(s?(ua)+)?`` at minimum ``cost``: 1 to relabel a row as user or
    assistant, 2 to delete it, 5 to insert an empty turn with a null number, and 5 to keep a truncated row. Blank and
    duplicate rows are always deleted. ``audit`` has one letter per edit, and ties go to the lexicographically smallest
    audit. Summing the segments' counts and concatenating their audits and turns gives the same result as repairing
    the conversation unsegmented: ``segment_turns`` and ``fan_out`` only control task size.

    Null roles and texts are treated as empty. Null turn numbers sort first, and rows with the same turn are ordered
    by role and text, so a repeated row counts as a duplicate. Rows with a null id form one conversation. Texts are
    compared and kept in full, regardless of length. Empty input gives empty output, and other columns are ignored.
    """
    if segment_turns < 1 or fan_out < 2:
        raise ValueError(
            f"Need segment_turns from 1 and fan_out from 2, not {segment_turns} and {fan_out}"
        )
    message_cols = (
        quoted_col("turn").cast("long").alias("turn"),
        text_of("role").alias("role"),
        text_of("text").alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    messages_df = turns_df.select(
        F.struct(quoted_col("conv_id").alias("id")).alias("conversation"),
        F.struct(*message_cols, F.lit(False).alias("is_known_repeat")).alias("message"),
    )
    lengths_df = messages_df.groupBy("conversation").agg(F.count("*").alias("length"))
    long_conversations = SizedTable.of(
        lengths_df.where(f"length > {segment_turns}"), longest="max(length)"
    )
    short_df = (
        long_conversations.attach_to(
            messages_df, ["conversation"], ["message"], "left_anti"
        )
        if long_conversations.rows
        else messages_df
    )
    segments_df = short_df.groupBy("conversation").agg(
        F.expr("sort_array(collect_list(message)) AS messages")
    )
    segments_df = segments_df.selectExpr("*", "0L AS segment", _SINGLE_SEGMENT_STATES)
    if long_conversations.rows:
        long_df = long_conversations.attach_to(
            messages_df, ["conversation"], ["message"], "inner"
        )
        segments_df = segments_df.unionByName(
            _segment_long_conversations(
                long_df, long_conversations.measures["longest"], segment_turns, fan_out
            )
        )
    input_cols = ("messages", "segment", "states")
    input_df = segments_df.selectExpr("conversation.id AS conv_id", *input_cols)
    return with_computed_columns(
        input_df, sql_to_columns(*input_cols), _repair_segment, _REPAIRED_SCHEMA
    ).drop("messages", "states")


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode ``repair`` output into rows of ``conv_id``, ``turn``, ``role`` and ``text``, ready for a chat template.

    Turns are renumbered consecutively from 0 using a range sort, which avoids collecting a conversation in one task.
    ``original_turn`` is the turn number before repair, or null for inserted turns. Conversations whose turns were all
    deleted produce no rows.
    """
    exploded_df = repaired_df.selectExpr(
        "struct(conv_id) AS conversation",
        "segment",
        "posexplode(turns) AS (place, said)",
    )
    keyed_df = materialize(
        exploded_df.selectExpr(
            "struct(conversation, segment, place) AS key", "conversation", "said"
        )
    )
    numbered_df = materialize(with_row_number(keyed_df, "key", "number").drop("key"))
    start_offsets_df = numbered_df.groupBy("conversation").agg(
        F.min("number").alias("start")
    )
    return lookup(
        numbered_df, start_offsets_df, ["conversation"], ["number"]
    ).selectExpr(
        "conversation.conv_id",
        "number - start AS turn",
        "said.role",
        "said.text",
        "said.turn AS original_turn",
    )


def _summarize_segments(segments: Iterator[tuple]) -> tuple:
    totals, audits, digest, separator = (
        [0] * len(COUNT_COLUMNS),
        [],
        hashlib.sha256(),
        "",
    )
    for _, *counts, audit, turns in segments:
        totals = [total + count for total, count in zip(totals, counts)]
        audits.append(audit)
        for turn in turns:
            digest.update(f"{separator}{turn['role']}:{turn['text']}".encode())
            separator = "\n"
    return *totals, "".join(audits), digest.hexdigest()


def summarize(repaired_df: DataFrame) -> DataFrame:
    """Aggregate ``repair`` output to one row per ``conv_id`` with its counts, full ``audit`` and ``repaired_sha256``.

    The hash covers the ``role:text`` lines. Hashing is sequential, so one task streams the segments in order.
    """
    id_type = repaired_df.schema["conv_id"].dataType.simpleString()
    output_ddl = (
        f"conv_id {id_type}, {_COUNTS_SCHEMA}, audit string, repaired_sha256 string"
    )
    arrow_schema = ddl_to_arrow_schema(output_ddl)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            (conv_id, *_summarize_segments(segments))
            for conv_id, segments in groupby(iter_rows(batches), itemgetter(0))
        )
        while rows := list(islice(summaries, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                rows_to_arrays(rows, arrow_schema), schema=arrow_schema
            )

    sorted_df = repaired_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.select("conv_id", *COUNT_COLUMNS, "audit", "turns").mapInArrow(
        summarize_partition, output_ddl
    )
