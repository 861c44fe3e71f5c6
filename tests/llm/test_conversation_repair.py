import random
import re
from functools import cache, partial
from hashlib import sha256
from itertools import pairwise, product

import pytest

from entrylens.llm import conversation_repair, turn_alignment
from entrylens.llm.turn_alignment import Turn
from tests.comparing import assert_runs_without_the_package

# All chat turns in this file are synthetic test data, and many are intentionally malformed.
GRAMMAR = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def compute_reference_summary(rows):
    """Compute the expected repair summary for (turn, role, text) rows by dynamic programming over the role grammar."""
    rows = sorted(
        ((turn is not None, turn, role or "", text or "") for turn, role, text in rows)
    )
    messages, defects = [row[2:] for row in rows], []
    for index, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in messages[:index]
        defects.append(
            "b"
            if not non_whitespace
            else "d" if is_duplicate else "" if non_whitespace[-1] in ".!?" else "t"
        )

    @cache
    def find_best_repair(index, prev_role, inserts_left=2):
        next_role = "a" if prev_role == "u" else "u"
        candidates = (
            [(0, "", ())]
            if index == len(messages) and prev_role in ("", "a")
            else [(10**9, "", ())]
        )

        def add_candidate(cost, edit, lines, *next_state):
            suffix = find_best_repair(*next_state)
            candidates.append(
                (cost + suffix[0], edit + suffix[1], (*lines, *suffix[2]))
            )

        if inserts_left:
            add_candidate(
                5, "I", [f"{ROLES[next_role]}:"], index, next_role, inserts_left - 1
            )
        if index < len(messages):
            (role, text), truncation_penalty = messages[index], 5 * (
                defects[index] == "t"
            )
            add_candidate(2, "D", [], index + 1, prev_role)
            if defects[index] in ("", "t"):
                add_candidate(
                    1 + truncation_penalty,
                    "R",
                    [f"{ROLES[next_role]}:{text}"],
                    index + 1,
                    next_role,
                )
                if role[:1] == next_role or (prev_role, role[:1]) == ("", "s"):
                    add_candidate(
                        truncation_penalty, "K", [f"{role}:{text}"], index + 1, role[0]
                    )
        return min(candidates)

    for index, prev_role in product(range(len(messages), -1, -1), ("", "s", "u", "a")):
        find_best_repair(index, prev_role)
    cost, audit, lines = find_best_repair(0, "")
    turn_numbers = {row[1] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        from_role[:1] + to_role[:1] not in ("su", "ua", "au")
        for (from_role, _), (to_role, _) in pairwise(messages)
    )
    return (
        gaps,
        *map(defects.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def make_random_conversation(rng, length):
    def sample_role(turn):
        return rng.choice(
            [("user", "assistant")[turn % 2]] * 6
            + ["user", "system", "tool", "Admin", None]
        )

    def sample_text():
        return rng.choice(
            [f"Say {rng.randrange(60)}{rng.choice('..!?')}"] * 9
            + ["Say", "Fine. \n", " \t", None]
        )

    return [
        (rng.choice([turn] * 9 + [turn + 1, None]), sample_role(turn), sample_text())
        for turn in range(length)
    ]


@pytest.mark.parametrize("length", range(5))
def test_alignment_matches_brute_force_search(length):
    audits = [
        audit
        for size in range(length + 3)
        for audit in map("".join, product("DIKR", repeat=size))
    ]
    audits = [audit for audit in audits if len(audit) - audit.count("I") == length]
    for input_turns in product(
        map(Turn._make, product("sua", [False, True])), repeat=length
    ):
        candidates = []
        for audit in audits:
            size = len(audit) - audit.count("D")
            target = "s" * (size % 2) + "ua" * (size // 2)
            remaining_turns = iter(input_turns)
            cost = 0
            target_roles = iter(target)
            for edit in audit:
                turn = None if edit == "I" else next(remaining_turns)
                role = None if edit == "D" else next(target_roles)
                is_allowed = turn.initial == role if edit == "K" else role != "s"
                cost += (
                    {"D": 2, "I": 5, "K": 0, "R": 1}[edit]
                    + 5 * (edit in "KR" and turn[1])
                    + 99 * (not is_allowed)
                )
            candidates += [(cost, audit, target)] if GRAMMAR.fullmatch(target) else []
        assert turn_alignment.find_best_alignment(input_turns) == min(candidates)


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("assistant", " "),
    ]
    messages += [("user", "Cut o"), ("user", "Why?"), ("assistant", "Because.")]
    rows = [(1, 2 * turn, *message) for turn, message in enumerate(messages)]
    row = conversation_repair.repair(turns(spark, rows)).first()
    assert row[:9] == (1, 0, 7, 1, 1, 1, 3, 7, "KKDRDDKK")
    assert list(map(tuple, row.turns)) == [
        (0, "system", "Be brief."),
        (2, "user", "Hi!"),
        (6, "assistant", "Hello."),
        (12, "user", "Why?"),
        (14, "assistant", "Because."),
    ]


def test_valid_conversation_is_aligned_once_with_zero_cost_bound(monkeypatch):
    calls, original_align = [], turn_alignment._align
    monkeypatch.setattr(
        turn_alignment,
        "_align",
        lambda *args, **kwargs: calls.append(args) or original_align(*args, **kwargs),
    )
    valid_turns = tuple(Turn(initial, False) for initial in "s" + "ua" * 200)
    assert turn_alignment.find_best_alignment(valid_turns)[:2] == (0, "K" * 401)
    assert [(len(target), cost_bound) for _, target, cost_bound in calls] == [(401, 0)]


@pytest.mark.parametrize(
    "segment_turns, fan_out, limits", [(32, 256, "configure"), (3, 4, "tiny_limits")]
)
def test_segmented_repair_matches_reference(
    spark, request, segment_turns, fan_out, limits
):
    request.getfixturevalue(limits)
    rng = random.Random(segment_turns)
    conversations = {
        conv_id: make_random_conversation(rng, rng.randint(1, 14))
        for conv_id in (None, *range(150))
    }
    conversations[200] = make_random_conversation(rng, 150)
    conversations[201] = [(7, "user", "Again.")] * 70
    conversations[202] = [
        (None, None, None),
        (None, "user", "é" * 200_000 + "."),
        (None, "assistant", "é" * 200_000),
    ]
    rows = [
        (conv_id, *row)
        for conv_id, input_turns in conversations.items()
        for row in input_turns
    ]
    repaired_df = conversation_repair.repair(
        turns(spark, rng.sample(rows, len(rows))), segment_turns, fan_out
    )
    actual = {
        row.conv_id: row[1:]
        for row in conversation_repair.summarize(repaired_df).collect()
    }
    assert actual == {
        conv_id: compute_reference_summary(input_turns)
        for conv_id, input_turns in conversations.items()
    }
    assert (
        repaired_df.selectExpr("max(length(replace(audit, 'I', '')))").first()[0]
        == segment_turns
    )


def test_repaired_turns_are_numbered_without_gaps(spark, any_limits):
    rng = random.Random(1)
    lengths = {None: 9, 1: 120, **dict.fromkeys(range(2, 20), 6)}
    conversations = {
        conv_id: make_random_conversation(rng, length)
        for conv_id, length in lengths.items()
    }
    conversations[20] = [(0, "user", " ")]
    rows = [
        (conv_id, *row)
        for conv_id, input_turns in conversations.items()
        for row in input_turns
    ]
    actual = (
        conversation_repair.explode_repaired_turns(
            conversation_repair.repair(turns(spark, rows))
        )
        .orderBy("turn")
        .collect()
    )
    for conv_id, input_turns in conversations.items():
        repaired_turns = [row for row in actual if row.conv_id == conv_id]
        lines = "\n".join(f"{row.role}:{row.text}" for row in repaired_turns)
        assert [row.turn for row in repaired_turns] == list(range(len(repaired_turns)))
        assert (
            sha256(lines.encode()).hexdigest()
            == compute_reference_summary(input_turns)[-1]
        )
        assert {(row.original_turn, row.text) for row in repaired_turns} <= {
            (None, ""),
            *(row[::2] for row in input_turns),
        }


def test_empty_input_returns_no_repaired_turns(spark):
    assert conversation_repair.explode_repaired_turns(
        conversation_repair.repair(turns(spark, []))
    ).isEmpty()


def test_serialized_alignment_tasks_run_without_the_package():
    message = {"turn": 0, "role": "user", "text": "Hi!", "is_known_repeat": False}
    assert_runs_without_the_package(
        partial(conversation_repair._repair_segment, [message], 0, "^$")
    )
    assert_runs_without_the_package(
        partial(conversation_repair._compute_segment_transitions, [message], 0, False)
    )
