"""The cheapest edits that give turns the roles ``(s?(ua)+)?``: system, then users and assistants in pairs.

The grammar has one *target* string of each length. The turns are aligned to each feasible one by the table of Wagner
and Fischer (JACM 1974), of which only the diagonals that the cheapest alignment so far can pay for are filled
(Ukkonen, 1985). An alignment's *audit* spells its edits: Delete, Insert, Keep and Rerole. Of equally cheap ones, the
audit that sorts first wins.

A long conversation is aligned in stretches. A *state* says how much of the grammar is spelled where two of them meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple

REROLE = 1
DELETE = 2
INSERT = 5
KEEP_TRUNCATED = 5

# Between these two, a state is the initial of the last role.
START, END = "^", "$"
_INNER_STATES = (START, "s", "u", "a")

# Most conversations have one of a few shapes. Unlike ``lru_cache``, a dictionary can travel with a task.
_MAX_CACHE_SIZE = 2**14
_alignment_cache: dict[tuple, tuple[float, str, str]] = {}


class Turn(NamedTuple):
    initial: str
    is_truncated: bool


class Transition(NamedTuple):
    """The best way through a stretch from one state to another. ``rank`` orders the audits from the same state."""

    before: str
    after: str
    cost: int
    rank: int


def _get_target_roles(before: str, after: str, length: int) -> str | None:
    """The only string of this length that leads from one state to the other, if there is one."""
    alternating = (("au" if before == "u" else "ua") * length)[:length]
    for target in (
        (alternating, f"s{alternating}"[:length]) if before == START else (alternating,)
    ):
        reached = (before + target)[-1]
        if reached == after or after == END and reached in (START, "a"):
            return target
    return None


def _length_cost(turns: int, length: int) -> int:
    return DELETE * (turns - length) if turns > length else INSERT * (length - turns)


def _substitution_edit(turn: Turn, role: str) -> tuple[float, str]:
    extra = KEEP_TRUNCATED * turn.is_truncated
    return (
        (extra, "K")
        if turn.initial == role
        else (inf if role == "s" else REROLE + extra, "R")
    )


def _cost_without_shifts(turns: Sequence[Turn], target: str) -> float:
    """The cost of pairing turns and roles from the end, and deleting or inserting what is left over at the start."""
    paired = sum(
        _substitution_edit(turn, role)[0]
        for turn, role in zip(reversed(turns), reversed(target))
    )
    return (
        inf
        if len(target) > len(turns) and target[0] == "s"
        else paired + _length_cost(len(turns), len(target))
    )


def _align(
    turns: Sequence[Turn], target: str, incumbent: float, may_append: bool
) -> tuple[float, str]:
    """The cost and audit of the best alignment, unless it costs more than ``incumbent``.

    The table holds the cost of aligning what is left from each cell on, so the audit is traced from its first letter.
    """
    height, width = len(turns), len(target)
    # Leaving the diagonals between the two corners takes one more deletion and one more insertion per step.
    detour = int(
        min((incumbent - _length_cost(height, width)) / (DELETE + INSERT), height)
    )
    left = min(width - height, 0) - detour
    right = max(width - height, 0) + detour
    table: dict[tuple[int, int], tuple[float, str]] = {}
    outside = (inf, "")

    def moves(row: int, column: int) -> Iterator[tuple[float, str]]:
        if row < height:
            yield DELETE + table.get((row + 1, column), outside)[0], "D"
        if column < width:
            is_allowed = target[column] != "s" and (row < height or may_append)
            yield (INSERT if is_allowed else inf) + table.get(
                (row, column + 1), outside
            )[0], "I"
        if row < height and column < width:
            cost, edit = _substitution_edit(turns[row], target[column])
            yield cost + table[row + 1, column + 1][0], edit

    for row in range(height, -1, -1):
        for column in range(min(row + right, width), max(row + left, 0) - 1, -1):
            table[row, column] = min(moves(row, column), default=(0, ""))
    if table[0, 0][0] == inf or table[0, 0][0] > incumbent:
        return outside
    audit, row, column = "", 0, 0
    while edit := table[row, column][1]:
        audit, row, column = audit + edit, row + (edit != "I"), column + (edit != "D")
    return table[0, 0][0], audit


def find_best_alignment(
    turns: tuple[Turn, ...], before: str = START, after: str = END
) -> tuple[float, str, str]:
    """The cost, audit and target of the best edits that lead from one state to another; the cost may be infinite.

    Insertions after the last turn are left to the next stretch, unless there is none.
    """
    if known := _alignment_cache.get((turns, before, after)):
        return known
    if len(_alignment_cache) >= _MAX_CACHE_SIZE:
        _alignment_cache.clear()
    best = (inf, "", "")
    for length in sorted(
        range(2 * len(turns) + 2), key=lambda length: _length_cost(len(turns), length)
    ):
        if _length_cost(len(turns), length) > best[0]:
            break
        if (target := _get_target_roles(before, after, length)) is not None:
            incumbent = min(best[0], _cost_without_shifts(turns, target))
            best = min(
                best,
                (*_align(turns, target, incumbent, may_append=after == END), target),
            )
    _alignment_cache[turns, before, after] = best
    return best


def _rank_transitions(ways: dict[tuple[str, str], tuple]) -> list[Transition]:
    """Crossings from the cost and the audit, or anything that sorts like it, per pair of states."""
    possible = sorted(
        (audit, states, cost) for states, (cost, audit, _) in ways.items() if cost < inf
    )
    return [
        Transition(*states, cost, rank)
        for rank, (_, states, cost) in enumerate(possible)
    ]


def crossings(
    turns: tuple[Turn, ...], is_first: bool, is_last: bool
) -> list[Transition]:
    """All that the other stretches of a conversation need to know of this one."""
    befores = (START,) if is_first else _INNER_STATES
    afters = (END,) if is_last else _INNER_STATES
    return _rank_transitions(
        {
            (before, after): find_best_alignment(turns, before, after)
            for before in befores
            for after in afters
        }
    )


def _find_best_paths(
    stretches: Sequence[Sequence[Transition]],
) -> dict[tuple[str, str], tuple[int, bytes, str]]:
    """Per first and last state, the best route's cost, its rank in each stretch, and all its states.

    An inner stretch's audits all end with its last turn, so none starts with another, and routes sort by their ranks.
    """
    routes = {(state, state): (0, b"", state) for state in _INNER_STATES}
    for stretch in stretches:
        extended: dict[tuple[str, str], tuple[int, bytes, str]] = {}
        for (first, last), (cost, ranks, states) in routes.items():
            for way in stretch:
                if way.before == last:
                    route = (
                        cost + way.cost,
                        ranks + bytes([way.rank]),
                        states + way.after,
                    )
                    extended[first, way.after] = min(
                        route, extended.get((first, way.after), route)
                    )
        routes = extended
    return routes


def merge_transitions(stretches: Sequence[Sequence[Transition]]) -> list[Transition]:
    """The crossings of consecutive stretches, taken as one."""
    return _rank_transitions(_find_best_paths(stretches))


def find_boundary_states(
    stretches: Sequence[Sequence[Transition]], before: str, after: str
) -> str:
    """The best route's state before each stretch, and after the last."""
    return _find_best_paths(stretches)[before, after][2]
