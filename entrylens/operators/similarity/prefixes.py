"""Prefix-filtered similarity join of two blocks of long vectors, applying the ``routing`` bounds within a task.

A vector's *prefix* consists of its rarest terms, up to the last one whose suffix norm reaches the minimum score.
A qualifying pair shares a term in both prefixes, and any shared term not in both comes after the prefix that ends first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from entrylens.operators.similarity import kernels
from entrylens.operators.similarity.kernels import (
    SCALE,
    flatten,
    select_scores,
    meets_min_score,
    round_scores,
    tail_lengths,
)

_MEETINGS_AT_ONCE = 50_000
_DENSE_WEIGHTS = 1_000_000
# Above this ratio of prefix matches to pairs, it is cheaper to score all pairs.
_MOST_MEETINGS = 0.02


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts + sizes - np.cumsum(sizes), sizes)


def _runs(keys: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each run of consecutive equal keys."""
    return (
        np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1)
        if len(keys)
        else []
    )


class _BlockPrefixes:
    """A block's prefix elements, with the suffix norm following each element (``after``) and each prefix (``rests``)."""

    def __init__(self, block: pa.Table, threshold: float) -> None:
        suffix_norms = tail_lengths(block["weights"]).values.to_numpy()
        prefix_idx = np.flatnonzero(suffix_norms >= threshold)
        self.rows, self.terms, self.weights = (
            values[prefix_idx] for values in flatten(block)
        )
        self.after = np.sqrt(suffix_norms[prefix_idx] ** 2 - self.weights**2)
        self.rests = np.full(block.num_rows, np.inf)
        np.minimum.at(self.rests, self.rows, self.after)


def _score_pairs(
    one: pa.Table, other: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the rounded scores of the given pairs, which must be sorted by their ``rows`` in ``one``."""
    (left_rows, left_terms, left_weights), (right_rows, right_terms, right_weights) = (
        flatten(one),
        flatten(other),
    )
    encoded = pc.dictionary_encode(right_terms)
    right_codes = encoded.indices.to_numpy()
    width = len(encoded.dictionary) + 1
    left_codes = (
        pc.index_in(left_terms, encoded.dictionary).fill_null(width - 1).to_numpy()
    )
    starts = np.searchsorted(right_rows, np.arange(other.num_rows + 1))
    chunk_size = max(_DENSE_WEIGHTS // width, 1)
    dense = np.zeros(chunk_size * width)
    scores = np.zeros(len(rows))
    sizes = np.diff(starts)[columns]
    for batch in _runs(rows // chunk_size + np.cumsum(sizes) // _DENSE_WEIGHTS):
        chunk = slice(
            *np.searchsorted(left_rows, [rows[batch[0]], rows[batch[-1]] + 1])
        )
        dense_idx = left_rows[chunk] % chunk_size * width + left_codes[chunk]
        right_idx = _concat_ranges(starts[columns[batch]], sizes[batch])
        dense[dense_idx] = left_weights[chunk] * SCALE
        products = (
            dense.take(
                np.repeat(rows[batch] % chunk_size * width, sizes[batch])
                + right_codes[right_idx]
            )
            * right_weights[right_idx]
        )
        scores[batch], dense[dense_idx] = (
            np.add.reduceat(products, np.cumsum(sizes[batch]) - sizes[batch]),
            0,
        )
    return round_scores(scores)


def _find_scores_above_threshold(
    one: pa.Table, other: pa.Table, min_score: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row in ``one``, row in ``other`` and rounded score of every pair scoring at least ``min_score``."""
    scaled_min_score = np.rint(min_score * SCALE)
    threshold = min_score - 1e-9
    left = _BlockPrefixes(one, threshold)
    right = _BlockPrefixes(other, threshold)
    term_order = np.argsort(right.terms)
    starts, ends = (
        np.searchsorted(right.terms[term_order], left.terms, side)
        for side in ("left", "right")
    )
    counts = ends - starts
    if counts.sum() > _MOST_MEETINGS * one.num_rows * other.num_rows:
        for offset, scores in kernels.cosines(one, other):
            rows, columns, values = select_scores(
                scores, meets_min_score(scores, scaled_min_score)
            )
            yield offset + rows, columns, values
        return
    row_offsets = (np.cumsum(counts) - counts)[np.searchsorted(left.rows, left.rows)]
    candidates = [np.zeros(0, np.int64)]
    for batch in _runs(row_offsets // _MEETINGS_AT_ONCE):
        left_idx = np.repeat(batch, counts[batch])
        right_idx = term_order[_concat_ranges(starts[batch], counts[batch])]
        rows, columns = left.rows[left_idx], right.rows[right_idx]
        pairs, pair_idx = np.unique(
            rows * other.num_rows + columns, return_inverse=True
        )
        suffix_bounds = np.full(len(pairs), np.inf)
        bounds = np.maximum(
            left.rests[rows] * right.after[right_idx],
            left.after[left_idx] * right.rests[columns],
        )
        np.minimum.at(suffix_bounds, pair_idx, bounds)
        candidates.append(
            pairs[
                np.bincount(pair_idx, left.weights[left_idx] * right.weights[right_idx])
                + suffix_bounds
                >= threshold
            ]
        )
    rows, columns = np.divmod(np.concatenate(candidates), other.num_rows)
    values = _score_pairs(one, other, rows, columns)
    yield tuple(array[values >= scaled_min_score] for array in (rows, columns, values))


def strong_pairs(one: pa.Table, other: pa.Table, min_score: float) -> pa.Table:
    """Return the pairs across two blocks that score at least ``min_score``. Pass one block twice for a self-join."""
    rows, columns, values = map(
        np.concatenate, zip(*_find_scores_above_threshold(one, other, min_score))
    )
    ids, copies = (
        np.stack([one[name].to_numpy()[rows], other[name].to_numpy()[columns]])
        for name in ("internal_id", "copies")
    )
    is_ascending = ids[0] < ids[1]
    ids, copies = (
        np.where(is_ascending, pair_values, pair_values[::-1])
        for pair_values in (ids, copies)
    )
    left_columns = {
        "internal_id": ids[0],
        "pool": one["pool"].take(rows),
        "copies": copies[0],
    }
    pairs = pa.table(
        {
            **left_columns,
            "neighbor_id": ids[1],
            "score": values / SCALE,
            "entries": copies[1],
        }
    )
    return pairs.filter(is_ascending) if one is other else pairs
