"""Per-task similarity kernels that score a tile's queries against its index rows and keep a few results per query.

Scores are compared as integers scaled by 1e9, so results that differ only by floating-point noise tie. Index rows
are sorted by id, so ties resolve to the lowest id. Every kernel yields dictionaries of columns, in which ``query``
is the row number of the query that a result belongs to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement, product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCALE = 1_000_000_000
Columns = dict[str, np.ndarray]

# Target number of scores per chunk. A chunk may grow to four times this size to reach _USEFUL_ROWS rows.
_CHUNK_SCORES = 400_000
_USEFUL_ROWS = 32
# A term shared by more than this fraction of a tile's pairs is cheaper to score by dense matrix multiplication.
_DENSE_PAIR_FRACTION = 0.005
# Maximum number of elements in the index-side dense matrix.
_MAX_DENSE_ELEMENTS = 5_000_000
# Posting lists at least this long justify a separate call; shorter ones are batched.
_LONG_POSTING_LIST = 600
_PRODUCTS_PER_BATCH = 15_000
# Approximate size limits per input slice, since a kernel's arrays use several times the memory of its input.
_SLICE_ROWS, _SLICE_BYTES = 16_000, 10 * 2**20


def flatten(
    table: pa.Table | pa.RecordBatch, prefix: str = ""
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse vectors in ``table`` in COO format, as arrays of row numbers, terms and weights."""
    terms = table[f"{prefix}terms"]
    weights = table[f"{prefix}weights"]
    rows = np.repeat(
        np.arange(table.num_rows), pc.list_value_length(terms).fill_null(0).to_numpy()
    )
    return rows, pc.list_flatten(terms).to_numpy(), pc.list_flatten(weights).to_numpy()


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, with nulls as NaN."""
    return (
        pc.list_flatten(arrays).to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
    )


def tail_lengths(weights: pa.Array) -> pa.Array:
    """Return an upper bound on the L2 norm of the vector suffix starting at each weight."""
    sizes = pc.list_value_length(weights).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    cumulative_squares = np.concatenate(
        [[0.0], np.cumsum(pc.list_flatten(weights).to_numpy() ** 2)]
    )
    suffix_norms = np.sqrt(
        np.repeat(cumulative_squares[offsets[1:]], sizes)
        - cumulative_squares[:-1]
        + 1e-7
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), suffix_norms)


def _build_dense_matrix(
    shape: tuple[int, int], rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    matrix = np.zeros(shape)
    mask = columns >= 0
    matrix[rows[mask], columns[mask]] = weights[mask]
    return matrix


def cosines(
    queries: pa.Table,
    index: pa.Table,
    prefix: str = "",
    without: int | None = None,
    triangle: bool = False,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset of each chunk of queries and its unrounded cosine scores against all index rows.

    The term ``without`` is excluded. With ``triangle``, both sides must be the same table and only the lower
    triangle is scored, including the diagonal.
    """
    height, width = queries.num_rows, index.num_rows

    # Build an inverted index: term code t has the posting list index_rows[starts[t] : starts[t] + doc_freqs[t]].
    index_rows, index_terms, index_weights = flatten(index, prefix)
    encoded = pc.dictionary_encode(index_terms)
    codes = encoded.indices.to_numpy().astype(np.int64)
    term_order = np.sort(codes << 32 | np.arange(len(codes))) & 2**32 - 1
    index_rows = index_rows[term_order]
    index_weights = index_weights[term_order]
    doc_freqs = np.bincount(codes)
    starts = np.cumsum(doc_freqs) - doc_freqs

    rows, terms, weights = flatten(queries, prefix)
    codes = pc.index_in(terms, encoded.dictionary).fill_null(-1).to_numpy()
    matched = np.flatnonzero(
        codes >= 0 if without is None else (codes >= 0) & (terms != without)
    )
    rows, terms, weights = rows[matched], codes[matched], weights[matched] * SCALE
    counts = (
        np.argsort(term_order)[matched] + 1 - starts[terms]
        if triangle
        else doc_freqs[terms]
    )
    del encoded, codes, term_order, matched, index_terms

    pair_counts = np.bincount(terms, minlength=len(doc_freqs)) * doc_freqs
    dense_terms = np.flatnonzero(
        pair_counts > (_DENSE_PAIR_FRACTION * height + 1) * width
    )
    dense_terms = np.sort(
        dense_terms[
            np.argsort(-pair_counts[dense_terms], kind="stable")[
                : _MAX_DENSE_ELEMENTS // width
            ]
        ]
    )
    term_to_column = np.full(len(doc_freqs), -1)
    term_to_column[dense_terms] = np.arange(len(dense_terms))
    index_matrix = _build_dense_matrix(
        (width, len(dense_terms)),
        index_rows,
        np.repeat(term_to_column, doc_freqs),
        index_weights,
    )

    is_sparse = term_to_column[terms] < 0
    dense_rows = rows[~is_sparse]
    dense_columns = term_to_column[terms[~is_sparse]]
    dense_weights = weights[~is_sparse]
    rows, weights, posting_starts, counts = (
        rows[is_sparse],
        weights[is_sparse],
        starts[terms[is_sparse]],
        counts[is_sparse],
    )
    chunk_size = max(
        1, _CHUNK_SCORES // width, min(_USEFUL_ROWS, 4 * _CHUNK_SCORES // width)
    )
    chunk_size = min(chunk_size, max(1, 4 * _CHUNK_SCORES // max(len(dense_terms), 1)))
    for offset in range(0, height, chunk_size):
        chunk = slice(*np.searchsorted(dense_rows, [offset, offset + chunk_size]))
        shape = min(chunk_size, height - offset), len(dense_terms)
        query_matrix = _build_dense_matrix(
            shape,
            dense_rows[chunk] - offset,
            dense_columns[chunk],
            dense_weights[chunk],
        )
        scores = (
            query_matrix @ index_matrix[: offset + chunk_size if triangle else width].T
        )
        sparse_idx = np.arange(*np.searchsorted(rows, [offset, offset + chunk_size]))
        is_long = counts[sparse_idx] >= _LONG_POSTING_LIST
        long_idx, short_idx = sparse_idx[is_long], sparse_idx[~is_long]
        for row, weight, start, count in zip(
            *(
                values[long_idx].tolist()
                for values in (rows, weights, posting_starts, counts)
            )
        ):
            np.add.at(
                scores[row - offset],
                index_rows[start : start + count],
                weight * index_weights[start : start + count],
            )
        for batch in np.array_split(
            short_idx, 1 + counts[short_idx].sum() // _PRODUCTS_PER_BATCH
        ):
            sizes = counts[batch]
            postings = np.arange(sizes.sum()) + np.repeat(
                posting_starts[batch] + sizes - np.cumsum(sizes), sizes
            )
            targets = np.repeat(
                (rows[batch] - offset) * scores.shape[1], sizes
            ) + index_rows.take(postings)
            np.add.at(
                scores.reshape(-1),
                targets,
                np.repeat(weights[batch], sizes) * index_weights.take(postings),
            )
        if triangle:
            scores[:, offset:] = np.tril(scores[:, offset:])
        yield offset, scores


def _rowwise_cosines(table: pa.Table, other: pa.Table) -> np.ndarray:
    """Return the unrounded cosine score between corresponding rows of two tables."""
    rows, terms, weights = map(np.concatenate, zip(flatten(table), flatten(other)))
    order = np.lexsort((terms, rows))
    shared = np.flatnonzero((np.diff(rows[order]) == 0) & (np.diff(terms[order]) == 0))
    return (
        np.bincount(
            rows[order[shared]],
            weights[order[shared]] * weights[order[shared + 1]],
            len(table),
        )
        * SCALE
    )


def round_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores + 0.5).astype(np.int64)


def select_scores(
    scores: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and rounded value of every score selected by ``mask``."""
    flat_idx = np.flatnonzero(mask)
    rows = flat_idx // scores.shape[1]
    return rows, flat_idx - rows * scores.shape[1], round_scores(scores.take(flat_idx))


def meets_min_score(scores: np.ndarray, min_score: float | np.ndarray) -> np.ndarray:
    """Return a mask of the scores that round to at least ``min_score``, which must be a whole number."""
    return scores >= min_score - 0.5


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a rounded lower bound on each row's top ``k`` scores, using block maxima to avoid a full sort."""
    block_starts = np.arange(0, scores.shape[1], max(1, scores.shape[1] // (4 * k)))
    block_maxima = np.sort(np.maximum.reduceat(scores, block_starts, axis=1), axis=1)
    return np.floor(block_maxima[:, -min(k, len(block_starts)), None] + 0.5)


def _select_top_k_candidates(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a small superset of each row's top ``k`` positive scores, including ties."""
    return select_scores(
        scores, meets_min_score(scores, np.maximum(_top_k_lower_bound(scores, k), 1))
    )


def _places(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each element's 1-based rank within its row by ascending ``order``. Ties keep their input order."""
    ranks = np.empty_like(rows)
    ranks[np.lexsort((order, rows))] = (
        1 + np.arange(len(rows)) - np.searchsorted(rows, rows)
    )
    return ranks


def _filter_rows(kept: np.ndarray, **columns: np.ndarray) -> Columns:
    return {name: values[kept] for name, values in columns.items()}


def _encode_owners(queries: pa.Table, index: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``owner`` on both sides as integers that match exactly when the owners are equal and not null."""
    owners = pc.unique(index["owner"]).drop_null()
    query_codes, index_codes = (
        pc.index_in(side["owner"], owners) for side in (queries, index)
    )
    return query_codes.fill_null(-1).to_numpy(), index_codes.fill_null(-2).to_numpy()


def best_matches(queries: pa.Table, index: pa.Table, k: int) -> Iterator[Columns]:
    """Yield each query's top ``k`` positive matches, excluding rows with the same ``owner`` if that column exists.

    ``entries`` is the number of entries a match represents. The ``k``-th match also counts ties beyond the cutoff.
    """
    ids = index["internal_id"].to_numpy()
    copies = index["copies"].to_numpy()
    query_owners, index_owners = (
        _encode_owners(queries, index)
        if "owner" in index.column_names
        else (None, None)
    )
    for offset, scores in cosines(queries, index):
        if query_owners is not None:
            scores[
                query_owners[offset : offset + len(scores), None] == index_owners
            ] = 0
        rows, columns, values = _select_top_k_candidates(scores, k)
        ranks = _places(rows, -values)
        entries = copies[columns]
        kth_idx = np.flatnonzero(ranks == k)
        overflow_idx = np.flatnonzero(ranks > k)
        cutoff_idx = kth_idx[np.searchsorted(rows[kth_idx], rows[overflow_idx])]
        np.add.at(
            entries,
            cutoff_idx,
            entries[overflow_idx] * (values[overflow_idx] == values[cutoff_idx]),
        )
        matches = {
            "neighbor_id": ids[columns],
            "score": values / SCALE,
            "entries": entries,
        }
        yield _filter_rows(ranks <= k, query=offset + rows, place=ranks, **matches)


def _select_top_k(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Select each row's top ``k`` scores from unsorted input, breaking ties by the lowest column."""
    order = np.lexsort((columns, -values, rows))
    top_idx = order[
        np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    return rows[top_idx], columns[top_idx], values[top_idx]


def find_bidirectional_matches(
    block: pa.Table, other: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the top ``k`` matches of each side as (row, neighbor row, score) arrays, scoring each pair once.

    In a self-join, the first result covers neighbors up to and including each row, and the second covers later rows.
    """
    forward = []
    backward = []
    group_maxima = np.zeros((k, other.num_rows))
    num_buffered = 0
    for offset, scores in cosines(block, other, triangle=block is other):
        rows, columns, values = _select_top_k(*_select_top_k_candidates(scores, k), k)
        forward.append((offset + rows, columns, values))
        if block is other:
            np.fill_diagonal(scores[:, offset:], 0)
        # Assign rows round-robin to k groups. A column's smallest group maximum is a lower bound on its top k scores.
        maxima = group_maxima[:, : scores.shape[1]]
        for row in range(min(k, len(scores))):
            np.maximum(
                maxima[(offset + row) % k],
                scores[row::k].max(axis=0),
                out=maxima[(offset + row) % k],
            )
        rows, columns, values = select_scores(
            scores,
            meets_min_score(scores, np.maximum(round_scores(maxima.min(axis=0)), 1)),
        )
        backward.append((columns, offset + rows, values))
        if (num_buffered := num_buffered + len(rows)) > _CHUNK_SCORES or offset + len(
            scores
        ) == block.num_rows:
            columns, rows, values = map(np.concatenate, zip(*backward))
            mask = values >= round_scores(group_maxima.min(axis=0))[columns]
            backward = [_select_top_k(columns[mask], rows[mask], values[mask], k)]
            num_buffered = 0
    yield tuple(map(np.concatenate, zip(*forward)))
    yield backward[0]


def gated_matches(
    queries: pa.Table, index: pa.Table, k: int, gates: Sequence[str] = ("",)
) -> Iterator[Columns]:
    """Yield the top ``k`` text matches per query and ``gate`` among rows whose tag score exceeds the threshold.

    A gate is the column prefix of a tag vector and its ``threshold``. Text scores are computed once for all gates,
    and matches with a text score of zero are included.
    """
    ids = index["internal_id"].to_numpy()
    thresholds = [
        round_scores(queries[f"{gate}threshold"].fill_null(1).to_numpy() * SCALE)
        for gate in gates
    ]
    for (offset, text_scores), *gate_chunks in zip(
        *(cosines(queries, index, prefix) for prefix in ("text_", *gates))
    ):
        # Shift text scores up by one to reserve 0 for filtered-out rows.
        text_scores += 1
        for gate, (threshold, (_, tag_scores)) in enumerate(
            zip(thresholds, gate_chunks)
        ):
            masked_scores = text_scores * meets_min_score(
                tag_scores, threshold[offset : offset + len(tag_scores), None] + 1
            )
            rows, columns, values = _select_top_k(
                *_select_top_k_candidates(masked_scores, k), k
            )
            scores = {
                "text_score": (values - 1) / SCALE,
                "tag_score": round_scores(tag_scores[rows, columns]) / SCALE,
            }
            yield {
                "query": offset + rows,
                "gate": np.full(len(rows), gate),
                "neighbor_id": ids[columns],
                **scores,
            }


def admitted_matches(queries: pa.Table, index: pa.Table, k: int) -> Iterator[Columns]:
    """Like ``gated_matches``, for a tile whose pairs are all known to pass. Tags are scored only for the top ``k``."""
    ids = index["internal_id"].to_numpy()
    tags = [side.select(["terms", "weights"]) for side in (queries, index)]
    for offset, text_scores in cosines(queries, index, "text_"):
        rows, columns, values = _select_top_k(
            *_select_top_k_candidates(text_scores + 1, k), k
        )
        tag_scores = round_scores(
            _rowwise_cosines(tags[0].take(offset + rows), tags[1].take(columns))
        )
        scores = {"text_score": (values - 1) / SCALE, "tag_score": tag_scores / SCALE}
        yield {
            "query": offset + rows,
            "gate": np.zeros_like(rows),
            "neighbor_id": ids[columns],
            **scores,
        }


def strong_pairs(
    queries: pa.Table, index: pa.Table, min_score: float
) -> Iterator[Columns]:
    """Yield the index rows that score at least ``min_score`` and have a higher id than the query."""
    query_ids = queries["internal_id"].to_numpy()
    ids = index["internal_id"].to_numpy()
    copies = index["copies"].to_numpy()
    for offset, scores in cosines(queries, index):
        rows, columns, values = select_scores(
            scores, meets_min_score(scores, np.rint(min_score * SCALE))
        )
        matches = {
            "neighbor_id": ids[columns],
            "score": values / SCALE,
            "entries": copies[columns],
        }
        yield _filter_rows(
            query_ids[offset + rows] < ids[columns], query=offset + rows, **matches
        )


def all_products(queries: pa.Table, index: pa.Table, label: str) -> Iterator[Columns]:
    """Yield every nonzero dot ``product``, unrounded, with the index row's ``label`` column."""
    labels = index[label].to_numpy()
    for offset, scores in cosines(queries, index):
        rows, columns = np.nonzero(scores)
        yield {
            "query": offset + rows,
            label: labels[columns],
            "product": scores[rows, columns] / SCALE,
        }


def find_nearest_points(
    queries: pa.Table, index: pa.Table, k: int
) -> Iterator[Columns]:
    """Yield each query's ``k`` nearest neighbors by Euclidean distance between dense ``point`` arrays."""
    ids = index["internal_id"].to_numpy()
    query_points = as_matrix(queries["point"])
    index_points = as_matrix(index["point"])
    squared_norms = (index_points**2).sum(axis=1) * SCALE
    scaled_index = index_points.T * (2 * SCALE)
    chunk_size = max(min(index_points.shape[1], 32), _CHUNK_SCORES // len(ids))
    for offset in range(0, len(query_points), chunk_size):
        # The matrix product is fast but loses precision, so it only selects candidates.
        # Final distances are computed from coordinate differences.
        scores = query_points[offset : offset + chunk_size] @ scaled_index
        scores -= squared_norms
        rows, columns, _ = select_scores(
            scores, meets_min_score(scores, _top_k_lower_bound(scores, k) - 100)
        )
        distances = (
            np.floor(
                np.linalg.norm(
                    query_points[offset + rows] - index_points[columns], axis=1
                )
                * SCALE
                + 0.5
            )
            / SCALE
        )
        ranks = _places(rows, distances)
        yield _filter_rows(
            ranks <= k,
            query=offset + rows,
            place=ranks,
            neighbor_id=ids[columns],
            distance=distances,
        )


def replicate_to_kd_cells(
    batch: pa.RecordBatch, axes: np.ndarray, split_values: np.ndarray
) -> pa.RecordBatch:
    """Replicate each row to every k-d tree ``cell`` that contains its ``point`` or is within ``reach`` of it.

    Node ``n`` routes points up to ``split_values[n]`` on axis ``axes[n]`` to node ``2n``, and the rest to ``2n + 1``.
    """
    points = as_matrix(batch["point"])
    radii = batch["reach"].to_numpy()
    rows = np.arange(len(points))
    nodes = np.ones(len(points), np.int64)
    cell_offsets = np.zeros_like(points)
    while nodes[0] < len(axes):
        split_offsets = points[rows, axes[nodes]] - split_values[nodes]
        far_offsets = cell_offsets.copy()
        far_offsets[np.arange(len(rows)), axes[nodes]] = split_offsets
        near_nodes = 2 * nodes + (split_offsets > 0)
        crosses_split = np.linalg.norm(far_offsets, axis=1) < radii[rows]
        rows = np.concatenate([rows, rows[crosses_split]])
        nodes = np.concatenate([near_nodes, near_nodes[crosses_split] ^ 1])
        cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
    return batch.take(rows).append_column("cell", pa.array(nodes))


def _get_rows_per_slice(table: pa.Table) -> int:
    return ceil(
        table.num_rows
        / ceil(max(table.num_rows / _SLICE_ROWS, table.nbytes / _SLICE_BYTES))
    )


def run_sides(
    queries: pa.Table, index: pa.Table, kernel: Callable, labels: Sequence[str]
) -> pa.Table:
    """Run ``kernel`` and attach each query's ``labels`` columns to its results."""
    if not queries.num_rows or not index.num_rows:
        return pa.table({})
    index = index.sort_by("internal_id")
    slice_size = _get_rows_per_slice(queries)
    tables = []
    for offset in range(0, queries.num_rows, slice_size):
        query_slice = queries.slice(offset, slice_size)
        chunks = list(kernel(query_slice, index))
        results = {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }
        query_rows = results.pop("query")
        tables.append(
            pa.table(
                {
                    **{label: query_slice[label].take(query_rows) for label in labels},
                    **results,
                }
            )
        )
    # Skip empty results, whose inferred schema may differ from the others.
    return pa.concat_tables([table for table in tables if table.num_rows] or tables[:1])


def run_tile(tile: pa.Table, kernel: Callable, labels: Sequence[str]) -> pa.Table:
    return run_sides(
        tile.filter(tile["is_query"]),
        tile.filter(pc.invert(tile["is_query"])),
        kernel,
        labels,
    )


def _split_by_id(block: pa.Table) -> list[np.ndarray]:
    order = np.argsort(block["internal_id"].to_numpy())
    slice_size = _get_rows_per_slice(block)
    return [
        order[offset : offset + slice_size]
        for offset in range(0, len(order), slice_size)
    ]


def _match_bidirectional_by_slice(
    left: pa.Table, right: pa.Table, k: int
) -> list[tuple[np.ndarray, ...]]:
    """Run ``find_bidirectional_matches`` per slice pair and return each side's top ``k`` (row, neighbor id, score)."""
    # Reverse the slices so that a self-join only scores the lower triangle.
    slices = _split_by_id(left)[::-1]
    results = ([], [])
    for slice_pair in (
        combinations_with_replacement(slices, 2)
        if left is right
        else product(slices, _split_by_id(right))
    ):
        block = left.take(slice_pair[0])
        other = block if slice_pair[0] is slice_pair[1] else right.take(slice_pair[1])
        for matches, row_idx, neighbors, (rows, columns, values) in zip(
            results,
            slice_pair,
            (other, block),
            find_bidirectional_matches(block, other, k),
        ):
            matches.append(
                (row_idx[rows], neighbors["internal_id"].to_numpy()[columns], values)
            )
    return [
        _select_top_k(*map(np.concatenate, zip(*matches)), k) for matches in results
    ]


def run_bidirectional_blocks(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """Return the ``find_bidirectional_matches`` results for two blocks, along with their shared ``pools``.

    Pass the same block twice for a self-join.
    """
    pools = left["pools"][0].as_py() & right["pools"][0].as_py()
    tables = []
    for block, (rows, neighbors, values) in zip(
        (left, right), _match_bidirectional_by_slice(left, right, k)
    ):
        labels = {
            label: block[label].take(rows)
            for label in ("internal_id", "bag", "copy_rank")
        }
        matches = {"neighbor_id": neighbors, "score": values / SCALE}
        tables.append(
            pa.table({**labels, "pools": np.full(len(rows), pools), **matches})
        )
    return pa.concat_tables(tables)


def run_bidirectional_tile(tile: pa.Table, k: int) -> pa.Table:
    blocks = [
        tile.filter(pc.equal(tile["block"], block))
        for block in pc.unique(tile["block"])
    ]
    return run_bidirectional_blocks(blocks[0], blocks[-1], k)
