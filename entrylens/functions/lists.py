"""SQL expressions for neighbor lists: rows with ``internal_id`` and the slots ``closest_0`` to ``closest_3``."""

from __future__ import annotations

from entrylens.sources.schemas import NEIGHBOR_COLUMNS

# All four slots, and the three that the viewer displays. The first slot is reserved for the entry itself.
ALL_SLOTS_ARRAY = f"array({', '.join(NEIGHBOR_COLUMNS)})"
DISPLAYED_SLOTS_ARRAY = f"array({', '.join(NEIGHBOR_COLUMNS[1:])})"

# Stored lists use the ids 1, 2, 3, 4 as a sentinel for "no match found".
IS_PLACEHOLDER = f"({ALL_SLOTS_ARRAY} <=> array(1L, 2L, 3L, 4L))"

# Zero-based index of the first slot that holds the entry's own id, or -1 if there is none.
SELF_SLOT_INDEX = f"(array_position({ALL_SLOTS_ARRAY}, internal_id) - 1)"


def array_to_slots(ids: str) -> list[str]:
    """Expand an array of ids into the slot columns, padding with nulls if the array is too short."""
    return [f"get({ids}, {i}) AS {slot}" for i, slot in enumerate(NEIGHBOR_COLUMNS)]


def move_self_to_front(from_index: str) -> list[str]:
    """Put the entry's own id in the first slot and shift the slots before ``from_index`` right by one.

    A negative ``from_index`` leaves the list unchanged.
    """
    shifted = ("internal_id", *NEIGHBOR_COLUMNS)
    return [
        f"if({from_index} >= {i}, {shifted[i]}, {slot}) AS {slot}"
        for i, slot in enumerate(NEIGHBOR_COLUMNS)
    ]


def fits_int32(column: str) -> str:
    """Return a predicate that checks whether a column is null or fits in a signed 32-bit integer."""
    return f"coalesce({column} BETWEEN {-(2**31)} AND {2**31 - 1}, true)"
