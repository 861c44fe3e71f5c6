"""Kernels used by ``percentiles`` for block pairs with many common terms. Scores are in units of 1e-9.

With terms ordered most frequent first, and weights scaled so that the first is 1, many queries share a prefix. A
*stem* is a run of terms shared by a group of queries, i.e. an edge in their compressed prefix tree. It changes only the
scores of index rows that contain its terms, so a query's histogram is built by adding those rows' new scores and
removing their old ones for each of its stems. Each stem is scored once for all its queries, leaving only a query's
rarest terms to be scored individually.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from entrylens.operators.similarity.counting import (
    get_brackets,
    compute_score_lower_bounds,
    prefix_sums,
)
from entrylens.operators.similarity.kernels import SCALE, Columns, flatten, round_scores

# Rare terms are grouped until their posting lists total about this many rows.
_GROUP_ROWS = 2000
# Limits in 64-bit words (one bit per row): per bitmap, across all bitmaps, and per batch of bitwise ORs.
_BITMAP_WORDS = 256
_ALL_WORDS = 4_000_000
_WORDS_AT_ONCE = 60_000
# Differences in this many low-order bits of a scaled weight are treated as floating-point noise.
_NOISE_BITS = 6
# Above this many brackets, sorting a stem's scores is cheaper than comparing them with each bracket.
_FEW_BRACKETS = 16
_SCORES_AT_ONCE = 500_000


def _encode_terms(
    query_terms: np.ndarray, index_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Dictionary-encode both sides with the index vocabulary. Also return its size, the code for unknown terms."""
    encoded = pc.dictionary_encode(index_terms)
    vocab_size = len(encoded.dictionary)
    codes = (
        pc.index_in(query_terms, encoded.dictionary).fill_null(vocab_size),
        encoded.indices,
    )
    return *(side.to_numpy().astype(np.int64) for side in codes), vocab_size


def _concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts - prefix_sums(sizes)[:-1], sizes)


class _GroupedVectors:
    """Vectors with terms sorted by ascending id, and the offsets of each term group within them."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, groups: np.ndarray) -> None:
        self._terms = np.sort(rows << 32 | terms) & 2**32 - 1
        group_ids = groups[self._terms]
        starts = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(group_ids, prepend=0)
        )
        runs = [
            rows[starts],
            prefix_sums(np.bincount(rows))[rows[starts]],
            starts,
            np.diff(starts, append=len(rows)),
        ]
        self._runs = np.array(runs, np.int32).take(
            np.argsort(group_ids[starts], kind="stable"), axis=1
        )
        self._edges = prefix_sums(
            np.bincount(group_ids[starts], minlength=groups[-1] + 1)
        )

    def of(self, group: int) -> tuple[np.ndarray, ...]:
        """Return the rows with a term in ``group``, their term counts before and through it, and the terms counted."""
        rows, row_start, run_start, run_size = self._runs[
            :, self._edges[group] : self._edges[group + 1]
        ].astype(np.int64)
        return (
            rows,
            run_start - row_start,
            run_start - row_start + run_size,
            self._terms[_concat_ranges(row_start, run_start - row_start + run_size)],
        )


def _count_first_overlaps(
    query_group: Sequence[np.ndarray],
    index_group: Sequence[np.ndarray],
    copies: np.ndarray,
) -> np.ndarray:
    """Count, per query, the entries that share a term with it in this group but not in any earlier group."""
    (_, prefix_sizes, sizes, query_terms), (rows, _, index_sizes, index_terms) = (
        query_group,
        index_group,
    )
    (query_terms, index_terms, vocab_size), copies = (
        _encode_terms(query_terms, index_terms),
        copies[rows],
    )
    # All rows packed into one word represent the same number of entries.
    bits = (np.arange(len(copies)) - np.searchsorted(copies, copies)) % 64
    words = np.repeat(np.cumsum(bits == 0) - 1, index_sizes)
    masks = np.repeat(1 << bits.astype(np.uint64), index_sizes)
    word_weights = copies[bits == 0] * 1.0
    width = ceil(
        len(word_weights)
        / ceil(len(word_weights) / min(_ALL_WORDS // vocab_size + 1, _BITMAP_WORDS))
    )

    starts, order, chunks = (
        prefix_sums(sizes),
        np.argsort(shapes := sizes << 32 | prefix_sizes),
        [],
    )
    for same_shape in np.split(order, np.flatnonzero(np.diff(shapes[order])) + 1):
        terms = query_terms[
            starts[same_shape] + np.arange(sizes[same_shape[0]])[:, None]
        ]
        chunk_size, split = (
            _WORDS_AT_ONCE // (len(terms) * width) + 1,
            prefix_sizes[same_shape[0]],
        )
        chunks += [
            (same_shape[i : i + chunk_size], terms[:, i : i + chunk_size], split)
            for i in range(0, len(same_shape), chunk_size)
        ]

    entries = np.zeros(len(sizes))
    union = np.bitwise_or.reduce
    for offset in range(0, len(word_weights), width):
        batch = slice(*np.searchsorted(words, [offset, offset + width]))
        batch_weights = word_weights[offset : offset + width]
        bitmaps = np.zeros((vocab_size + 1, len(batch_weights)), np.uint64)
        np.add.at(
            bitmaps.reshape(-1),
            index_terms[batch] * len(batch_weights) + words[batch] - offset,
            masks[batch],
        )
        for query_ids, terms, split in chunks:
            term_bitmaps = bitmaps.take(terms, axis=0)
            entries[query_ids] += (
                np.bitwise_count(
                    union(term_bitmaps[split:]) & ~union(term_bitmaps[:split])
                )
                @ batch_weights
            )
    return entries.astype(np.int64)


def overlaps(queries: pa.Table, index: pa.Table) -> Columns:
    """Return the number of ``entries`` sharing a term with each query, and ``least``, a lower bound on their scores.

    Terms are processed in groups, most frequent first, and each pair is counted in the first group it shares. The
    bitmaps used for this deduplication need a bit only for the index rows that have a term in that group.
    """
    index = index.sort_by("copies")
    (rows, query_terms, _), (index_rows, index_terms, _), copies = (
        flatten(queries),
        flatten(index),
        index["copies"].to_numpy(),
    )
    query_terms, index_terms, vocab_size = _encode_terms(query_terms, index_terms)
    doc_freqs = np.bincount(index_terms, minlength=1)
    in_vocab = query_terms < vocab_size
    term_ranks = np.argsort(order := np.argsort(-doc_freqs))
    groups = np.unique(
        prefix_sums(doc_freqs[order])[:-1] // _GROUP_ROWS, return_inverse=True
    )[1]
    entries_per_term = np.bincount(term_ranks[index_terms], copies[index_rows]).astype(
        np.int64
    )
    grouped_queries = _GroupedVectors(
        rows[in_vocab], term_ranks[query_terms[in_vocab]], groups
    )
    grouped_index = _GroupedVectors(index_rows, term_ranks[index_terms], groups)
    entries = np.zeros(queries.num_rows, np.int64)
    for group in range(groups[-1] + 1):
        rows, prefix_sizes, sizes, terms = grouped_queries.of(group)
        # Every entry with a query's most frequent term counts, so that term alone needs no deduplication.
        is_single_term = sizes == 1
        is_multi_term = sizes > 1
        entries[rows[is_single_term]] += entries_per_term[
            terms[np.repeat(is_single_term, sizes)]
        ]
        if is_multi_term.any():
            query_group = (
                rows[is_multi_term],
                prefix_sizes[is_multi_term],
                sizes[is_multi_term],
                terms[np.repeat(is_multi_term, sizes)],
            )
            entries[rows[is_multi_term]] += _count_first_overlaps(
                query_group, grouped_index.of(group), copies
            )
    return {
        "query": np.arange(queries.num_rows),
        "entries": entries,
        "least": compute_score_lower_bounds(queries, index),
    }


class _HistogramAccumulator:
    """Accumulates unscaled scores into histograms. A negative entry count removes a score."""

    def __init__(self, scales: np.ndarray, brackets: np.ndarray) -> None:
        self._scales, (_, self._low, self._high, self._step) = scales, brackets.T
        self._edges = (
            np.column_stack([np.ones_like(self._low), self._low, self._high + 1]) - 0.5
        ) / scales[:, None]
        self._positive, self._above = np.zeros((2, len(scales)))
        self._inside = np.zeros((3, 0), np.int64)
        self._listed = []
        self._waiting = 0

    def add(
        self, start: int, stop: int, scores: np.ndarray, entries: np.ndarray
    ) -> None:
        """Add ``scores`` to the brackets from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if stop - start > 2:
            scores, entries = self._undecided(slice(start, stop), scores, entries)
        if stop - start > _FEW_BRACKETS:
            order = np.argsort(scores)
            return self._add_sorted(
                np.arange(start, stop), scores[order], entries[order].astype(np.int64)
            )
        for slot, (min_positive, low, high) in enumerate(
            self._edges[start:stop].tolist(), start
        ):
            is_above = scores >= high
            self._above[slot] += entries.dot(is_above)
            self._positive[slot] += entries.dot(scores >= min_positive)
            if len(in_bracket := ((scores >= low) ^ is_above).nonzero()[0]):
                entry_counts = entries.take(in_bracket)
                self._list(
                    np.full(len(in_bracket), slot),
                    scores.take(in_bracket),
                    np.sign(entry_counts),
                    entry_counts,
                )

    def _undecided(
        self, slots: slice, scores: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the scores that lie above all or below all of these brackets, and return the rest."""
        min_edges = self._edges[slots].min(axis=0)
        max_edges = self._edges[slots].max(axis=0)
        is_above = scores >= max_edges[2]
        is_outside = is_above | (scores >= max_edges[0]) & (scores < min_edges[1])
        self._above[slots] += entries.dot(is_above)
        self._positive[slots] += entries.dot(is_outside)
        remaining = ((scores >= min_edges[0]) ^ is_outside).nonzero()[0]
        return scores.take(remaining), entries.take(remaining)

    def _add_sorted(
        self, slots: np.ndarray, scores: np.ndarray, entries: np.ndarray
    ) -> None:
        vectors = prefix_sums(np.sign(entries))
        entries = prefix_sums(entries)
        first_positive, low, high = np.searchsorted(scores, self._edges[slots]).T
        self._positive[slots] += entries[-1] - entries[first_positive]
        self._above[slots] += entries[-1] - entries[high]
        # Iterate over a bracket's scores or its buckets, whichever are fewer.
        sizes = np.minimum(
            high - low, (self._high[slots] - self._low[slots]) // self._step[slots] + 1
        )
        for batch in np.array_split(
            np.arange(len(slots)), 1 + sizes.sum() // _SCORES_AT_ONCE
        ):
            slot_idx, offsets = np.repeat(batch, sizes[batch]), _concat_ranges(
                0, sizes[batch]
            )
            start, by_bucket = low[slot_idx] + offsets, (sizes < high - low)[slot_idx]
            slot = slots[slot_idx[by_bucket]]
            lower_bounds = self._low[slot] + offsets[by_bucket] * self._step[slot]
            start[by_bucket] = np.searchsorted(
                scores, (lower_bounds - 0.5) / self._scales[slot]
            )
            end = np.where(
                offsets == sizes[slot_idx] - 1, high[slot_idx], np.roll(start, -1)
            )
            slot_idx, start, end = (
                values[start < end] for values in (slot_idx, start, end)
            )
            self._list(
                slots[slot_idx],
                scores[start],
                vectors[end] - vectors[start],
                entries[end] - entries[start],
            )

    def _list(self, *columns: np.ndarray) -> None:
        self._listed.append(columns)
        self._waiting += len(columns[0])
        if self._waiting > max(_SCORES_AT_ONCE, self._inside.shape[1]):
            self._merge_listed()

    def _merge_listed(self) -> None:
        slots, scores, *counts = map(np.concatenate, zip(*self._listed))
        scales = self._scales[slots]
        rounded = round_scores(scales * scores)
        # Use the same unscaled edges as the binary search, so a score is removed from the bucket it was added to.
        rounded = (
            rounded
            + (scores >= (rounded + 0.5) / scales)
            - (scores < (rounded - 0.5) / scales)
        )
        keys = slots << 32 | rounded - (rounded - self._low[slots]) % self._step[slots]
        rows = np.hstack(
            [self._inside, [keys, *(count.astype(np.int64) for count in counts)]]
        )
        rows = rows.take(np.argsort(rows[0], kind="stable"), axis=1)
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        sums = np.vstack([rows[0, starts], np.add.reduceat(rows[1:], starts, axis=1)])
        self._inside, self._listed, self._waiting = sums[:, sums[1:].any(axis=0)], [], 0

    def buckets(self, max_vectors: int) -> Columns:
        """Return the non-empty buckets per ``slot``. Underflow and overflow buckets report ``max_vectors`` vectors."""
        if self._listed:
            self._merge_listed()
        (keys, vectors, entries), all_slots, ones = (
            self._inside,
            np.arange(len(self._low)),
            np.ones_like(self._low),
        )
        slots, lower_bounds = keys >> 32, keys & 2**32 - 1
        below = (
            self._positive - self._above - np.bincount(slots, entries, len(all_slots))
        )
        columns = {
            "slot": (slots, all_slots, all_slots),
            "vectors": (vectors, ones * max_vectors, ones * max_vectors),
            "entries": (entries, below.astype(np.int64), self._above.astype(np.int64)),
            "lowest": (lower_bounds, ones, self._high + 1),
            "highest": (
                np.minimum(lower_bounds + self._step[slots] - 1, self._high[slots]),
                self._low - 1,
                ones * SCALE,
            ),
        }
        is_nonempty = np.concatenate(columns["entries"]) > 0
        return {
            name: np.concatenate(parts)[is_nonempty] for name, parts in columns.items()
        }


def _iter_shared_prefixes(
    paths: Sequence[list[int]],
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Traverse the prefix tree of sorted ``paths`` depth first, yielding each stem's path range, depth and steps."""
    stack = [(0, len(paths), 0)]
    while stack:
        start, stop, depth = stack.pop()
        first_path = paths[start]
        last_path = paths[stop - 1]
        prefix_len = len(first_path) if first_path is last_path else depth
        while (
            prefix_len < len(first_path)
            and first_path[prefix_len] == last_path[prefix_len]
        ):
            prefix_len += 1
        if prefix_len > depth:
            yield start, stop, depth, first_path[depth:prefix_len]
        start = bisect_right(paths, first_path[:prefix_len], start, stop)
        while start < stop:
            child_stop = bisect_right(
                paths, paths[start][prefix_len], start, stop, key=itemgetter(prefix_len)
            )
            stack.append((start, child_stop, prefix_len))
            start = child_stop


def histograms(queries: pa.Table, index: pa.Table) -> Columns:
    """Like ``counting.score_histograms`` over all pairs, but report bucket bounds instead of observed min and max."""
    (rows, query_terms, weights), (index_rows, index_terms, index_weights) = flatten(
        queries
    ), flatten(index)
    query_terms, index_terms, vocab_size = _encode_terms(query_terms, index_terms)
    term_order = np.sort(index_terms << 32 | np.arange(len(index_terms))) & 2**32 - 1
    index_rows = index_rows[term_order]
    index_weights = index_weights[term_order]
    copies = index["copies"].to_numpy()[index_rows] * 1.0
    posting_offsets = prefix_sums(np.bincount(index_terms, minlength=vocab_size + 1))

    # A step is a (term, scaled weight) pair. Vectors list their most frequent term last.
    starts = np.searchsorted(rows, np.arange(queries.num_rows + 1))
    scales = np.append(weights, 1)[starts[1:] - 1]
    scaled_weights = weights / scales[rows]
    weight_ids = np.unique(
        scaled_weights.view(np.int64) >> _NOISE_BITS, return_inverse=True
    )[1]
    _, first_idx, steps = np.unique(
        query_terms << 32 | weight_ids, return_index=True, return_inverse=True
    )
    postings = list(
        map(
            slice,
            posting_offsets[query_terms[first_idx]].tolist(),
            posting_offsets[query_terms[first_idx] + 1].tolist(),
        )
    )
    step_weights, steps = (
        scaled_weights[first_idx].tolist(),
        steps[query_terms < vocab_size].tolist(),
    )
    paths = [
        steps[start:end][::-1]
        for start, end in pairwise(
            prefix_sums(query_terms < vocab_size)[starts].tolist()
        )
    ]
    order = np.array(sorted(range(len(paths)), key=paths.__getitem__))

    brackets = get_brackets(queries)[order]
    is_used = brackets[:, :, 0] > 0
    slot_queries = order[is_used.nonzero()[0]]
    brackets = brackets[is_used]
    slot_offsets = prefix_sums(is_used.sum(axis=1)).tolist()
    accumulator = _HistogramAccumulator(scales[slot_queries] * SCALE, brackets)
    scores = np.zeros(index.num_rows)
    undo_stack = []
    for path_start, path_stop, depth, stem in _iter_shared_prefixes(
        [paths[query] for query in order]
    ):
        while len(undo_stack) > depth:
            updated_rows, old_scores = undo_stack.pop()
            scores[updated_rows] = old_scores
        stem_scores, entry_deltas = [], []
        for step in stem:
            updated_rows, entry_counts = (
                index_rows[posting_slice := postings[step]],
                copies[posting_slice],
            )
            old_scores = scores.take(updated_rows)
            scores[updated_rows] = new_scores = (
                old_scores + step_weights[step] * index_weights[posting_slice]
            )
            undo_stack.append((updated_rows, old_scores))
            stem_scores += new_scores, old_scores
            entry_deltas += entry_counts, -entry_counts
        accumulator.add(
            slot_offsets[path_start],
            slot_offsets[path_stop],
            np.concatenate(stem_scores),
            np.concatenate(entry_deltas),
        )
    buckets = accumulator.buckets(index.num_rows)
    slot = buckets.pop("slot")
    return {
        "query": slot_queries[slot],
        "rank": brackets[slot, 0],
        "bucket": buckets["lowest"],
        **buckets,
    }


def run_block_kernel(
    queries: pa.Table, index: pa.Table, kernel: Callable, labels: Sequence[str]
) -> pa.Table:
    """Run a kernel from this module and attach each query's ``labels`` columns to its results."""
    results = kernel(queries, index)
    query_rows = results.pop("query")
    return pa.table(
        {**{label: queries[label].take(query_rows) for label in labels}, **results}
    )
