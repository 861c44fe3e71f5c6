"""Kernels for ``percentiles`` that count a query's scores instead of keeping the top k. Scores are in billionths.

A pair that shares only the *hub* term scores the product of its two hub weights. With the index rows sorted by that
weight, those that reach a given score form a prefix, located by binary search and counted with a prefix sum. Only pairs
that share another term are scored explicitly. They are then subtracted from the prefix count.

Most queries without the hub overlap with so few entries that their percentile is 0. They need only the overlap count,
which is computed from a union of bitmaps, 64 index rows at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from entrylens.operators.similarity import kernels
from entrylens.operators.similarity.kernels import (
    SCALE,
    Columns,
    as_matrix,
    flatten,
    select_scores,
    meets_min_score,
    round_scores,
)

_QUERIES_AT_ONCE = 4000
# Scores that differ only in these low-order bits form a band.
_FINE_BITS = 22
_BANDS = 2 ** (SCALE.bit_length() - _FINE_BITS) + 1


def _get_term_weights(table: pa.Table, term: int | None) -> np.ndarray:
    rows, terms, weights = flatten(table)
    return np.bincount(rows, weights * (terms == term), table.num_rows)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def _build_descending_keys(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys, ``(row + 1) * SCALE - value``, for the given positive scores, and each key's entry count."""
    column_bits = len(copies).bit_length()
    packed = np.sort((((rows + 1) * SCALE - values) << column_bits) | columns)
    return packed >> column_bits, copies[packed & ((1 << column_bits) - 1)]


def compute_score_lower_bounds(queries: pa.Table, index: pa.Table) -> np.ndarray:
    """Return a lower bound on each query's score with any index row that shares a term with it."""
    (rows, _, weights), min_weights = flatten(queries), np.ones(queries.num_rows)
    np.minimum.at(min_weights, rows, np.abs(weights))
    return np.floor(min_weights * flatten(index)[2].min(initial=1) * SCALE)


def _count_overlaps(queries: pa.Table, index: pa.Table) -> Columns:
    """Count the ``vectors`` and ``entries`` that share a term with each query but none of its negative-weight terms.

    Each vector must list a term only once, with negative-weight terms last.
    """
    index = index.select(["copies", "terms", "weights"]).sort_by("copies")
    (index_rows, index_terms, _), (query_rows, query_terms, query_weights) = flatten(
        index
    ), flatten(queries)
    encoded = pc.dictionary_encode(index_terms)
    copies = index["copies"].to_numpy()
    index_codes = encoded.indices.to_numpy()
    sentinel = len(encoded.dictionary)
    # Each query has a positive and a negative run of terms. A sentinel term, in no index row, keeps both non-empty.
    run_starts = np.searchsorted(
        2 * query_rows + (query_weights < 0), np.arange(2 * queries.num_rows)
    )
    query_codes = np.insert(
        pc.index_in(query_terms, encoded.dictionary)
        .fill_null(sentinel)
        .to_numpy()
        .astype(np.intp),
        run_starts,
        sentinel,
    )
    run_starts += np.arange(len(run_starts))

    # All rows in a 64-bit word represent the same number of entries.
    bit_positions = (np.arange(len(copies)) - np.searchsorted(copies, copies)) % 64
    word_starts = np.flatnonzero(bit_positions == 0)
    masks = 1 << bit_positions[index_rows].astype(np.uint64)
    term_offsets = np.searchsorted(index_rows, [*word_starts, len(copies)])
    bitmaps, (vector_counts, entry_counts) = np.zeros(
        sentinel + 1, np.uint64
    ), np.zeros((2, queries.num_rows), np.int64)
    for copy_count, term_slice in zip(
        copies[word_starts], map(slice, term_offsets, term_offsets[1:])
    ):
        np.add.at(bitmaps, index_codes[term_slice], masks[term_slice])
        unions = np.bitwise_or.reduceat(bitmaps.take(query_codes), run_starts)
        overlaps = np.bitwise_count(unions[::2] & ~unions[1::2])
        vector_counts += overlaps
        entry_counts += overlaps * copy_count
        bitmaps[index_codes[term_slice]] = 0
    return {"vectors": vector_counts, "entries": entry_counts}


class SortedWeights:
    """Index rows sorted by descending hub weight."""

    def __init__(self, index: pa.Table, weights: np.ndarray) -> None:
        order = np.argsort(-weights, kind="stable")
        self.index = index.take(order)
        self.weights = weights[order]
        self._rising = -weights[order]
        self.copies = self.index["copies"].to_numpy()
        self.entries_before = prefix_sums(self.copies)

    def depth(
        self, query_weights: np.ndarray, min_scores: np.ndarray | int
    ) -> np.ndarray:
        """Count the rows whose hub-only score reaches the positive ``min_scores``, given scaled ``query_weights``."""
        row_counts = np.searchsorted(
            self._rising,
            (0.5 - min_scores) * (1 - 1e-14) / np.maximum(query_weights, 1e-9),
            "right",
        )
        # The division can overestimate the count, so correct it against the rounded product.
        while (
            is_overcounted := (row_counts > 0)
            & (round_scores(query_weights * self.weights[row_counts - 1]) < min_scores)
        ).any():
            row_counts[is_overcounted] = np.searchsorted(
                self._rising, self._rising[row_counts[is_overcounted] - 1]
            )
        return row_counts

    def buckets(
        self, query_weights: np.ndarray, brackets: np.ndarray
    ) -> tuple[Columns, np.ndarray, np.ndarray]:
        """Return the non-empty buckets of hub-only scores for each query's bracket, with their start and end rows."""
        (_, low, high, step), queries = brackets.T, np.arange(len(query_weights))
        rows_above = self.depth(query_weights, high + 1)
        row_counts = self.depth(query_weights, low) - rows_above
        bucket_counts = (high - low) // step + 1
        # Enumerate a bracket's rows or its buckets, whichever are fewer.
        sizes = np.minimum(row_counts, bucket_counts)
        query = np.repeat(queries, sizes)
        offsets = np.arange(len(query)) - prefix_sums(sizes)[query]
        row_buckets = (
            round_scores(
                query_weights[query] * self.weights[rows_above[query] + offsets]
            )
            - low[query]
        ) // step[query]
        bucket = low[query] + step[query] * np.where(
            (row_counts < bucket_counts)[query], row_buckets, offsets
        )
        is_new = (np.diff(query, prepend=-1) | np.diff(bucket, prepend=0)) != 0
        query, bucket = query[is_new], bucket[is_new]

        upper_bounds = np.concatenate(
            [np.minimum(bucket + step[query], high[query] + 1), low, high + SCALE]
        )
        query, bucket = np.concatenate([query, queries, queries]), np.concatenate(
            [bucket, np.ones_like(low), high + 1]
        )
        start, end = self.depth(query_weights[query], upper_bounds), self.depth(
            query_weights[query], bucket
        )
        query, bucket, start, end = (
            values[start < end] for values in (query, bucket, start, end)
        )
        lowest, highest = (
            round_scores(query_weights[query] * self.weights[row])
            for row in (end - 1, start)
        )
        return (
            {"query": query, "bucket": bucket, "lowest": lowest, "highest": highest},
            start,
            end,
        )


class _ScoredPairs:
    """The pairs in a chunk of queries that share a non-hub term, built from partial scores that exclude the hub."""

    def __init__(
        self, partial: np.ndarray, query_weights: np.ndarray, hub: SortedWeights
    ) -> None:
        query_count, self._width = partial.shape
        self._places = np.flatnonzero(partial > 0)
        row_starts = np.arange(query_count + 1) * partial.shape[1]
        self.sizes = np.diff(np.searchsorted(self._places, row_starts))
        self.columns = self._places - self.each(row_starts[:-1])
        self.values = round_scores(
            partial.take(self._places)
            + self.each(query_weights) * hub.weights.take(self.columns)
        )
        self.entries = hub.copies.take(self.columns)
        self._entries_before = prefix_sums(self.entries)

    def each(self, query_values: np.ndarray) -> np.ndarray:
        """Repeat each query's value once for each of its pairs."""
        return np.repeat(query_values, self.sizes)

    def among_first(self, rows: np.ndarray, prefix_length: np.ndarray) -> np.ndarray:
        """For each query in ``rows``, count the scored entries within the first ``prefix_length`` index rows."""
        start, end = (
            np.searchsorted(self._places, rows * self._width + column)
            for column in (0, prefix_length)
        )
        return self._entries_before[end] - self._entries_before[start]


def _select_ranks_in_chunk(
    pairs: _ScoredPairs,
    query_weights: np.ndarray,
    hub: SortedWeights,
    ranks: Sequence[int],
) -> Columns:
    queries = np.arange(len(query_weights))
    rows = np.repeat(queries, len(ranks))
    target_ranks = np.tile(ranks, len(query_weights))

    def count_hub_only(min_scores: np.ndarray | int) -> np.ndarray:
        prefix_length = hub.depth(query_weights[rows], min_scores)
        return hub.entries_before[prefix_length] - pairs.among_first(
            rows, prefix_length
        )

    def search_score_bits(
        scores: np.ndarray,
        bits: range,
        count_scored: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        for bit in reversed(bits):
            candidates = scores + 2**bit
            scores = np.where(
                count_scored(candidates) + count_hub_only(candidates) >= target_ranks,
                candidates,
                scores,
            )
        return scores

    bands = pairs.each(queries * _BANDS) + (pairs.values >> _FINE_BITS)
    band_counts = np.bincount(
        bands, pairs.entries * (pairs.values > 0), len(query_weights) * _BANDS
    ).astype(np.int64)
    band_suffix_sums = band_counts.reshape(-1, _BANDS)[:, ::-1].cumsum(axis=1)[:, ::-1]
    coarse_bits = range(_FINE_BITS, SCALE.bit_length())
    band_starts = search_score_bits(
        np.zeros_like(rows),
        coarse_bits,
        lambda scores: band_suffix_sums[rows, scores >> _FINE_BITS],
    )

    # Sort only the bands that contain a target rank.
    is_target_band = np.zeros(len(band_counts), bool)
    is_target_band[rows * _BANDS + (band_starts >> _FINE_BITS)] = True
    selected = np.flatnonzero(is_target_band.take(bands))
    selected = selected[pairs.values[selected] > 0]
    keys, entry_counts = _build_descending_keys(
        bands[selected] // _BANDS,
        pairs.columns[selected],
        pairs.values[selected],
        hub.copies,
    )
    entry_prefix_sums = prefix_sums(entry_counts)

    def get_cumulative_counts(min_scores: np.ndarray) -> np.ndarray:
        return entry_prefix_sums[
            np.searchsorted(
                keys, (rows + 1) * SCALE - np.minimum(min_scores, SCALE + 1), "right"
            )
        ]

    offsets = band_suffix_sums[
        rows, (band_starts >> _FINE_BITS) + 1
    ] - get_cumulative_counts(band_starts + 2**_FINE_BITS)
    rank_scores = search_score_bits(
        band_starts,
        range(_FINE_BITS),
        lambda scores: offsets + get_cumulative_counts(scores),
    )
    positive_counts = band_suffix_sums[rows, 0] + count_hub_only(1)
    above_counts = (
        offsets
        + get_cumulative_counts(rank_scores + 1)
        + count_hub_only(rank_scores + 1)
    )
    return {
        "query": rows,
        "rank": target_ranks,
        "billionths": rank_scores,
        "positive_count": positive_counts,
        "survivor_count": above_counts,
    }


def _select_scores_at_ranks(
    queries: pa.Table, index: pa.Table, ranks: Sequence[int]
) -> Iterator[Columns]:
    term = next(
        (mode["mode"] for mode in pc.mode(pc.list_flatten(index["terms"])).to_pylist()),
        None,
    )
    hub = SortedWeights(index, _get_term_weights(index, term))
    query_weights = _get_term_weights(queries, term) * SCALE
    for query_offset, scores in kernels.cosines(queries, hub.index, without=term):
        for start in range(0, len(scores), _QUERIES_AT_ONCE):
            partial_scores = scores[start : start + _QUERIES_AT_ONCE]
            chunk_weights = query_weights[query_offset + start :][: len(partial_scores)]
            result = _select_ranks_in_chunk(
                _ScoredPairs(partial_scores, chunk_weights, hub),
                chunk_weights,
                hub,
                ranks,
            )
            yield result | {"query": query_offset + start + result["query"]}


def _run_on_query_subset(
    mask: np.ndarray, kernel: Callable, queries: pa.Table, *args: object
) -> Iterator[Columns]:
    """Run ``kernel`` on the queries selected by ``mask``, if any, and map results back to the original row numbers."""
    rows = np.flatnonzero(mask)
    if len(rows):
        yield from (
            result | {"query": rows[result["query"]]}
            for result in kernel(queries.take(rows), *args)
        )


def ranked_scores(
    queries: pa.Table, index: pa.Table, ranks: Sequence[int]
) -> Iterator[Columns]:
    """Yield each query's ``rank``-th highest score, or 0, with the counts of entries above it and above 0.

    The hub is the index's most frequent term. The score is found bit by bit, by counting the entries that reach it.
    Scoring is skipped for a query that overlaps with fewer entries than the smallest rank.
    """
    overlaps = _count_overlaps(queries, index)["entries"]
    is_zero = (overlaps < min(ranks)) & (compute_score_lower_bounds(queries, index) > 0)
    rows = np.repeat(np.flatnonzero(is_zero), len(ranks))
    target_ranks = np.tile(ranks, is_zero.sum())
    counts = {"positive_count": overlaps[rows], "survivor_count": overlaps[rows]}
    yield {
        "query": rows,
        "rank": target_ranks,
        "billionths": np.zeros_like(rows),
        **counts,
    }
    yield from _run_on_query_subset(
        ~is_zero, _select_scores_at_ranks, queries, index, ranks
    )


def _build_histogram(
    scores: np.ndarray, copies: np.ndarray, brackets: np.ndarray
) -> Iterator[Columns]:
    _, low, high, step = brackets.T
    is_at_least_low = meets_min_score(scores, low[:, None])
    is_above = meets_min_score(scores, high[:, None] + 1)
    is_below = meets_min_score(scores, 1) ^ is_at_least_low
    min_scores = np.ones_like(low)
    max_scores = np.full_like(high, SCALE)
    duplicated = np.flatnonzero(copies > 1)
    for mask, lowest, highest in (
        (is_below, min_scores, low - 1),
        (is_above, high + 1, max_scores),
    ):
        vector_counts = mask.sum(axis=1, dtype=np.int32).astype(np.int64)
        counts = {
            "vectors": vector_counts,
            "entries": vector_counts
            + mask.take(duplicated, axis=1) @ (copies[duplicated] - 1),
        }
        yield {
            "query": np.arange(len(low)),
            "bucket": lowest,
            **counts,
            "lowest": lowest,
            "highest": highest,
        }

    keys, entry_counts = _build_descending_keys(
        *select_scores(scores, is_at_least_low ^ is_above), copies
    )
    rows, values = keys // SCALE, SCALE - keys % SCALE
    buckets = values - (values - low[rows]) % step[rows]
    starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(buckets, prepend=0))
    sizes = np.diff(starts, append=len(rows))
    bucket_stats = {
        "vectors": sizes,
        "entries": np.add.reduceat(entry_counts, starts),
        "lowest": values[starts + sizes - 1],
    }
    yield {
        "query": rows[starts],
        "bucket": buckets[starts],
        **bucket_stats,
        "highest": values[starts],
    }


def _label_buckets(
    buckets: Columns, query_offset: int, brackets: np.ndarray
) -> Columns:
    buckets = buckets | {
        "query": query_offset + buckets["query"],
        "rank": brackets[buckets["query"], 0],
    }
    is_used = (buckets["rank"] > 0) & (buckets["entries"] != 0)
    return {name: values[is_used] for name, values in buckets.items()}


def get_brackets(queries: pa.Table) -> np.ndarray:
    return as_matrix(queries["brackets"]).reshape(queries.num_rows, -1, 4)


def _count_above_brackets(queries: pa.Table, index: pa.Table) -> Iterator[Columns]:
    counts = {"query": np.arange(queries.num_rows), **_count_overlaps(queries, index)}
    for slot in get_brackets(queries).swapaxes(0, 1):
        lower_bounds = slot[:, 2] + 1
        yield _label_buckets(
            counts
            | {
                "bucket": lower_bounds,
                "lowest": lower_bounds,
                "highest": np.full_like(lower_bounds, SCALE),
            },
            0,
            slot,
        )


def _build_scored_histograms(
    queries: pa.Table, index: pa.Table, term: int | None
) -> Iterator[Columns]:
    hub = SortedWeights(index, _get_term_weights(index, term))
    query_weights = _get_term_weights(queries, term) * SCALE
    brackets = get_brackets(queries)
    for query_offset, scores in kernels.cosines(queries, hub.index, without=term):
        chunk_weights = query_weights[query_offset : query_offset + len(scores)]
        slots = np.maximum(
            brackets[query_offset : query_offset + len(chunk_weights)], [0, 1, 1, 1]
        ).swapaxes(0, 1)
        if chunk_weights.any():
            scored_prefix_sums = prefix_sums(
                ((is_scored := scores > 0) * hub.copies).ravel()
            )
            scores += np.outer(chunk_weights, hub.weights)
            scores *= is_scored
            for slot in slots:
                buckets, *row_bounds = hub.buckets(chunk_weights, slot)
                start, end = (
                    scored_prefix_sums[buckets["query"] * index.num_rows + bound]
                    for bound in row_bounds
                )
                yield _label_buckets(
                    buckets | {"vectors": np.zeros_like(start), "entries": start - end},
                    query_offset,
                    slot,
                )
        yield from (
            _label_buckets(buckets, query_offset, slot)
            for slot in slots
            for buckets in _build_histogram(scores, hub.copies, slot)
        )


def score_histograms(
    queries: pa.Table, index: pa.Table, hubs: Mapping[str, int]
) -> Iterator[Columns]:
    """Yield a score histogram, with per-bucket min and max, for each of a query's ``brackets`` (rank, low, high, step).

    Positive scores outside a bracket are only counted, in an underflow or overflow bucket. Rank 0 is an unused bracket.
    Each scored pair is also subtracted from the bucket where ``hub_histograms`` counts it. Scoring is skipped for a
    query without the hub if sharing any term guarantees a score above all its brackets.
    """
    term = hubs.get(queries["pool"][0].as_py())
    upper_bounds = get_brackets(queries)[:, :, 2].max(axis=1)
    is_above = (compute_score_lower_bounds(queries, index) > upper_bounds) & (
        _get_term_weights(queries, term) == 0
    )
    yield from _run_on_query_subset(is_above, _count_above_brackets, queries, index)
    yield from _run_on_query_subset(
        ~is_above, _build_scored_histograms, queries, index, term
    )


def hub_histograms(queries: pa.Table, index: pa.Table) -> Iterator[Columns]:
    """Yield histograms of query times index ``hub_weight``, like ``score_histograms`` with one bracket per query."""
    hub = SortedWeights(index, index["hub_weight"].to_numpy())
    query_weights = queries["hub_weight"].to_numpy() * SCALE
    brackets = as_matrix(queries["brackets"])
    for query_offset in range(0, len(query_weights), _QUERIES_AT_ONCE):
        chunk = slice(query_offset, query_offset + _QUERIES_AT_ONCE)
        buckets, start, end = hub.buckets(query_weights[chunk], brackets[chunk])
        counts = {
            "vectors": end - start,
            "entries": hub.entries_before[end] - hub.entries_before[start],
        }
        yield _label_buckets(buckets | counts, query_offset, brackets[chunk])
