"""A hierarchical index over 64-bit codes in Gray order (the HA-index of Tang et al., EDBT 2015).

Adjacent codes in Gray order share many bits. Each index node covers a contiguous range of codes and contributes,
as a masked pattern, the bits common to that range that no ancestor already covers. The bit differences accumulated
along the paths to two nodes are a lower bound on the Hamming distance between any codes in their subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_PAIRS_PER_BATCH = 50_000
_ALL_BITS = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class TreeLevel:
    """All nodes at one depth of the tree. Node ``n`` has children ``2n`` and ``2n + 1``."""

    patterns: np.ndarray
    # Mask of the bits covered by each node and its ancestors.
    masks: np.ndarray


def build_levels(codes: np.ndarray, height: int) -> list[TreeLevel]:
    """Build the tree levels, ordered from root to leaves. The leaves are the ``codes``, at most ``2 ** height``."""
    levels = [TreeLevel(codes, np.full(len(codes), _ALL_BITS))]
    for _ in range(height):
        children = levels[-1]
        left = np.arange(0, len(children.patterns), 2)
        right = np.minimum(left + 1, len(children.patterns) - 1)
        shared_mask = (
            children.masks[left]
            & children.masks[right]
            & ~(children.patterns[left] ^ children.patterns[right])
        )
        levels.append(TreeLevel(children.patterns[left] & shared_mask, shared_mask))
    return levels[::-1]


def find_near_pairs(
    codes: np.ndarray,
    other_codes: np.ndarray | None,
    max_distance: int,
    match_mask: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for codes within ``max_distance`` that agree on ``match_mask``.

    Traverses both trees together, pruning any node pair whose accumulated Hamming distance exceeds the limit.
    If ``other_codes`` is None, performs a self-join on ``codes``.
    """
    is_self_join = other_codes is None
    height = (max(len(codes), 0 if is_self_join else len(other_codes)) - 1).bit_length()
    left_levels = build_levels(codes, height)
    right_levels = left_levels if is_self_join else build_levels(other_codes, height)
    root = np.zeros(1, np.int32)
    stack = [(0, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
    while stack:
        depth, left_idx, right_idx, compared_mask, distance = stack.pop()
        left = left_levels[depth]
        right = right_levels[depth]
        shared_mask = left.masks[left_idx] & right.masks[right_idx]
        diff_bits = (
            (left.patterns[left_idx] ^ right.patterns[right_idx])
            & shared_mask
            & ~compared_mask
        )
        distance = distance + np.bitwise_count(diff_bits)
        matches = np.flatnonzero(
            (distance <= max_distance) & (diff_bits & np.uint64(match_mask) == 0)
        )
        if depth == height:
            matches = (
                matches[left_idx[matches] != right_idx[matches]]
                if is_self_join
                else matches
            )
            yield left_idx[matches], right_idx[matches]
            continue
        parents = np.repeat(matches, 4)
        left_idx = (2 * left_idx[matches, None] + (0, 0, 1, 1)).ravel()
        right_idx = (2 * right_idx[matches, None] + (0, 1, 0, 1)).ravel()
        in_bounds = (left_idx < len(left_levels[depth + 1].masks)) & (
            right_idx < len(right_levels[depth + 1].masks)
        )
        children = np.flatnonzero(
            in_bounds & (left_idx <= right_idx) if is_self_join else in_bounds
        )
        for start in range(0, len(children), _PAIRS_PER_BATCH):
            batch = children[start : start + _PAIRS_PER_BATCH]
            stack.append(
                (
                    depth + 1,
                    left_idx[batch],
                    right_idx[batch],
                    shared_mask[parents[batch]],
                    distance[parents[batch]],
                )
            )


def _union_sets(roots: np.ndarray, nodes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Union ``nodes`` and ``other`` pairwise and return each node's root, the smallest member of its set."""
    while (is_disjoint := roots[nodes] != roots[other]).any():
        nodes = roots[nodes[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(nodes, other), np.minimum(nodes, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def find_spanning_edges(
    codes: np.ndarray,
    other_codes: np.ndarray | None,
    max_distance: int,
    match_mask: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges, at most one per code, that connect all pairs from ``find_near_pairs``.

    Indices into ``other_codes`` are offset by ``len(codes)``.
    """
    offset = 0 if other_codes is None else len(codes)
    nodes = np.arange(
        len(codes) if other_codes is None else len(codes) + len(other_codes)
    )
    roots = nodes.copy()
    for left_idx, right_idx in find_near_pairs(
        codes, other_codes, max_distance, match_mask
    ):
        roots = _union_sets(roots, left_idx, right_idx + offset)
    return roots[roots != nodes], nodes[roots != nodes]
