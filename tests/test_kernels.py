"""The in-task kernels against a dense matrix of all scores."""

import tracemalloc
from collections import Counter
from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entrylens.operators.similarity import counting, kernels, prefixes
from entrylens.operators.similarity.tiles import TileReducer
from tests.comparing import assert_runs_without_the_package

hypothesis_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)
seeds = st.integers(0, 10**6)
sizes = st.sampled_from([1, 2, 5, 40, 1500])
ks = st.integers(1, 11)


def make_random_vectors(seed, size):
    """Unit vectors with many ties and with common, middling and rare terms; and all their scores in billionths."""
    dice = np.random.default_rng(seed)
    counts = (
        dice.random((size, 12)) < [0.9, 0.4, 0.13, 0.12, *[0.03] * 8]
    ) * dice.integers(1, 3, (size, 12))
    matrix = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    table = pa.table(
        {
            "internal_id": np.arange(size),
            "copies": dice.integers(1, 4, size),
            "terms": pa.array(
                [np.flatnonzero(row) for row in matrix], pa.list_(pa.int64())
            ),
            "weights": pa.array(
                [row[row > 0] for row in matrix], pa.list_(pa.float64())
            ),
        }
    )
    return table, np.floor(matrix @ matrix.T * kernels.SCALE + 0.5)


def collect_sorted_rows(chunks, *names):
    return sorted(
        row
        for chunk in chunks
        for row in zip(*(chunk[name].tolist() for name in names))
    )


@hypothesis_settings
@given(seeds, sizes, ks)
def test_best_matches_and_their_ties(seed, size, k):
    table, scores = make_random_vectors(seed, size)
    copies = table["copies"].to_numpy()
    found = list(kernels.best_matches(table, table, k))
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    expected = [
        (i, j, scores[i, j] / kernels.SCALE)
        for i in range(size)
        for j in best[i]
        if scores[i, j] > 0
    ]
    assert collect_sorted_rows(found, "query", "neighbor_id", "score") == sorted(
        expected
    )
    counted = sum(
        np.bincount(chunk["query"], chunk["entries"], size) for chunk in found
    )
    last = np.maximum(np.take_along_axis(scores, best[:, -1:], 1), 1)
    assert counted.tolist() == ((scores >= last) @ copies).tolist()


@hypothesis_settings
@given(seeds, sizes, st.floats(0, 1))
def test_ranked_scores(seed, size, share):
    table, scores = make_random_vectors(seed, size)
    per_entry = -np.sort(-np.repeat(scores, table["copies"].to_numpy(), axis=1))
    rank = 1 + int(share * (per_entry.shape[1] - 1))
    expected = [
        (i, row[rank - 1], (row > 0).sum(), (row > row[rank - 1]).sum())
        for i, row in enumerate(per_entry)
    ]
    found = counting.ranked_scores(table, table, [rank])
    assert (
        collect_sorted_rows(
            found, "query", "billionths", "positive_count", "survivor_count"
        )
        == expected
    )


@hypothesis_settings
@given(seeds, sizes, ks)
def test_nearest_points(seed, size, k):
    points = np.random.default_rng(seed).integers(0, 6, (size, 3)) / 7
    distances = np.linalg.norm(points[:, None] - points[None], axis=2).round(9)
    expected = [
        (i, j)
        for i, row in enumerate(np.argsort(distances, axis=1, kind="stable"))
        for j in row[:k]
    ]
    table = pa.table({"internal_id": np.arange(size), "point": points.tolist()})
    assert collect_sorted_rows(
        kernels.find_nearest_points(table, table, k), "query", "neighbor_id"
    ) == sorted(expected)


def test_tails_never_underestimate():
    tails = kernels.tail_lengths(pa.array([[0.6, 0.8], [], [1.0]])).to_pylist()
    assert [len(row) for row in tails] == [2, 0, 1]
    assert all(
        0 <= found - true < 1e-6
        for found, true in zip([*tails[0], *tails[2]], [1, 0.8, 1])
    )


@hypothesis_settings
@given(seeds, st.sampled_from([1, 5, 40, 150]), st.sampled_from([1, 7, 10**7]))
def test_counted_and_scored_pairs_add_up_to_the_histogram(seed, size, step):
    (table, scores), dice = make_random_vectors(seed, size), np.random.default_rng(seed)
    low, high = np.sort(
        np.maximum(
            np.take_along_axis(scores, dice.integers(0, size, (size, 2)), 1), 1
        ).astype(int)
    ).T
    table = table.append_column(
        "brackets", [np.column_stack([low * 0 + 3, low, high, low * 0 + step]).tolist()]
    )
    table = table.append_column("pool", [["tags"] * size])
    holders = table.filter([terms[:1] == [0] for terms in table["terms"].to_pylist()])
    chunks = list(counting.score_histograms(table, table, {"tags": 0}))
    if len(holders):
        holders = holders.append_column(
            "hub_weight", [[weights[0] for weights in holders["weights"].to_pylist()]]
        )
        ids = holders["internal_id"].to_numpy()
        chunks += [
            chunk | {"query": ids[chunk["query"]]}
            for chunk in counting.hub_histograms(holders, holders)
        ]
    found, expected = Counter(), Counter()
    for query, bucket, entries in collect_sorted_rows(
        chunks, "query", "bucket", "entries"
    ):
        found[query, bucket] += entries
    copies = table["copies"].to_pylist()
    for i, j in zip(*np.nonzero(scores)):
        inside = scores[i, j] - (scores[i, j] - low[i]) % step
        expected[
            i,
            (
                1
                if scores[i, j] < low[i]
                else high[i] + 1 if scores[i, j] > high[i] else inside
            ),
        ] += copies[j]
    assert found == expected


@pytest.fixture
def scored(monkeypatch):
    """The number of positive scores in each chunk that is computed."""
    sizes, cosines = [], kernels.cosines

    def recording(*sides, **options):
        for first, chunk in cosines(*sides, **options):
            sizes.append(np.count_nonzero(chunk))
            yield first, chunk

    monkeypatch.setattr(kernels, "cosines", recording)
    return sizes


def test_a_query_that_overlaps_with_too_few_entries_is_not_scored(scored):
    table, scores = make_random_vectors(0, 700)
    expected = [
        (i, 0, count, count)
        for i, count in enumerate((scores > 0) @ table["copies"].to_numpy())
    ]
    found = counting.ranked_scores(table, table, [3000])
    assert (
        collect_sorted_rows(
            found, "query", "billionths", "positive_count", "survivor_count"
        )
        == expected
    )
    assert not scored


def test_pairs_above_every_bracket_are_counted_unscored_unless_vetoed(scored):
    index, scores = make_random_vectors(0, 700)
    vetoes = np.array([11 in terms for terms in index["terms"].to_pylist()])
    weights = [
        [*row[:-1], -2.0] if veto else row
        for row, veto in zip(index["weights"].to_pylist(), vetoes)
    ]
    brackets = [[5, 1, 1, 1, 0, 0, 0, 0]] * 700
    queries = pa.table(
        {
            "terms": index["terms"],
            "weights": weights,
            "brackets": brackets,
            "pool": ["tags"] * 700,
        }
    )
    met = (scores > 0) & ~np.outer(vetoes, vetoes)
    copies = index["copies"].to_numpy()
    expected = [
        (i, 5, 2, row.sum(), row @ copies) for i, row in enumerate(met) if row.any()
    ]
    found = counting.score_histograms(queries, index, {})
    assert (
        collect_sorted_rows(found, "query", "rank", "bucket", "vectors", "entries")
        == expected
    )
    assert vetoes.any() and not scored


def test_a_shared_term_too_light_to_score_is_no_overlap():
    terms = [[0, 1], [0, 2], [1]]
    weights = [[1e-6, 1.0], [1e-6, 1.0], [1.0]]
    table = pa.table({"terms": terms, "weights": weights, "copies": [1, 10, 100]})
    found = counting.ranked_scores(table, table, [200])
    assert collect_sorted_rows(found, "query", "positive_count") == [
        (0, 101),
        (1, 10),
        (2, 101),
    ]


def test_many_queries_select_several_ranks_from_a_small_index():
    (table, scores), ranks = make_random_vectors(0, 300), [1, 2, 7, 15]
    per_entry = -np.sort(
        -np.repeat(scores[:, :15], table["copies"].to_numpy()[:15], axis=1)
    )
    expected = [
        (i, at, row[at - 1], (row > row[at - 1]).sum())
        for i, row in enumerate(per_entry)
        for at in ranks
    ]
    with patch.object(counting, "_QUERIES_AT_ONCE", 7):
        found = counting.ranked_scores(table, table[:15], ranks)
        assert (
            collect_sorted_rows(found, "query", "rank", "billionths", "survivor_count")
            == expected
        )


def test_a_pair_that_shares_only_the_hub_is_counted_but_not_scored(scored):
    table, scores = make_random_vectors(0, 300)
    found = collect_sorted_rows(
        counting.ranked_scores(table, table, [1, 150]), "query", "positive_count"
    )[::2]
    others = [set(terms) - {0} for terms in table["terms"].to_pylist()]
    assert (
        sum(scored)
        == sum(bool(one & other) for one in others for other in others)
        < (scores > 0).sum() / 3
    )
    assert found == list(enumerate((scores > 0) @ table["copies"].to_numpy()))


@hypothesis_settings
@given(seeds, sizes, ks, st.booleans())
def test_one_scoring_gives_the_best_of_both_sides(seed, size, k, is_one_block):
    table, scores = make_random_vectors(seed, size + 1)
    cut = 1 + size // 3
    sides = (table, table) if is_one_block else (table[:cut], table[cut:])
    parts = (
        (np.tril(scores), np.triu(scores, 1))
        if is_one_block
        else (scores[:cut, cut:], scores[cut:, :cut])
    )
    with patch.object(kernels, "_CHUNK_SCORES", 3 * size):
        found = list(kernels.find_bidirectional_matches(*sides, k))
    for (rows, columns, values), part in zip(found, parts, strict=True):
        best = np.argsort(-part, axis=1, kind="stable")[:, :k]
        expected = [
            (i, j, part[i, j])
            for i in range(len(part))
            for j in best[i]
            if part[i, j] > 0
        ]
        assert list(zip(rows, columns, values)) == expected


@hypothesis_settings
@given(seeds, st.sampled_from([1, 5, 40]), ks)
def test_only_the_pairs_that_pass_a_gate_are_ranked(seed, size, k):
    (table, tags), (texts, text_scores) = make_random_vectors(
        seed, size
    ), make_random_vectors(seed + 1, size)
    cuts = np.take_along_axis(
        tags, np.random.default_rng(seed).integers(0, size, (size, 1)), 1
    )
    table = table.append_column("text_terms", texts["terms"]).append_column(
        "text_weights", texts["weights"]
    )
    table = table.append_column("threshold", [cuts[:, 0] / kernels.SCALE])
    for kernel, passing in (
        (kernels.gated_matches, tags > cuts),
        (kernels.admitted_matches, tags >= 0),
    ):
        best = np.argsort(-(text_scores + 1) * passing, axis=1, kind="stable")[:, :k]
        pairs = sorted((i, j) for i in range(size) for j in best[i] if passing[i, j])
        expected = [
            (i, j, text_scores[i, j] / kernels.SCALE, tags[i, j] / kernels.SCALE)
            for i, j in pairs
        ]
        assert (
            collect_sorted_rows(
                kernel(table, table, k),
                "query",
                "neighbor_id",
                "text_score",
                "tag_score",
            )
            == expected
        )


def test_the_kernels_travel_with_their_tasks():
    table = make_random_vectors(0, 9)[0]
    reducer = TileReducer(
        partial(counting.ranked_scores, ranks=[2]), "", ["internal_id"]
    )
    assert_runs_without_the_package(
        partial(kernels.run_sides, table, table, reducer.kernel, reducer.labels)
    )


@hypothesis_settings
@given(
    seeds,
    st.sampled_from([2, 5, 40, 200]),
    st.sampled_from([0.1, 0.5, 0.8, 1.0]),
    st.sampled_from([0, 100]),
)
def test_prefixes_lose_no_strong_pair_within_or_across_blocks(
    seed, size, min_score, most_meetings
):
    table, scores = make_random_vectors(seed, size)
    table, copies = (
        table.append_column("pool", pa.repeat("texts", size)),
        table["copies"].to_pylist(),
    )
    even, odd = (table.take(np.arange(first, size, 2)) for first in (0, 1))
    with patch.multiple(
        prefixes, _MOST_MEETINGS=most_meetings, _MEETINGS_AT_ONCE=70, _DENSE_WEIGHTS=200
    ):
        found = [
            prefixes.strong_pairs(*sides, min_score)
            for sides in ((even, even), (even, odd), (odd, odd))
        ]
    strong = np.argwhere(np.triu(scores >= round(min_score * kernels.SCALE), 1))
    expected = [
        (a, "texts", copies[a], b, scores[a, b] / kernels.SCALE, copies[b])
        for a, b in strong
    ]
    assert (
        sorted(tuple(row.values()) for row in pa.concat_tables(found).to_pylist())
        == expected
    )


def test_many_queries_with_many_common_terms_are_not_made_dense_at_once():
    def vectors(size, length):
        offsets = np.arange(size + 1, dtype=np.int32) * length
        terms = np.arange(size * length) % 300
        weights = np.full(len(terms), length**-0.5)
        return pa.table(
            [pa.ListArray.from_arrays(offsets, part) for part in (terms, weights)],
            ["terms", "weights"],
        )

    queries = vectors(60_000, 3)
    index = vectors(20, 300)
    tracemalloc.start()
    try:
        assert all(
            np.allclose(scores, kernels.SCALE / 10)
            for _, scores in kernels.cosines(queries, index)
        )
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
