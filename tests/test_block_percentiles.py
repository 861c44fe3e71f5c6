"""Tests for exact percentiles over an index with many common terms. All vectors are synthetic."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from entrylens.operators.similarity import stems
from tests.test_kernels import (
    hypothesis_settings,
    make_random_vectors,
    collect_sorted_rows,
    seeds,
    sizes,
)


@hypothesis_settings
@given(seeds, sizes, st.sampled_from([1, 30, 2000]))
def test_overlaps_count_each_entry_once(seed, size, group_rows):
    table, scores = make_random_vectors(seed, size)
    index = table[size // 3 :]
    with patch.multiple(
        stems, _GROUP_ROWS=group_rows, _BITMAP_WORDS=2, _WORDS_AT_ONCE=200
    ):
        actual = stems.overlaps(table, index)
    assert (
        actual["entries"].tolist()
        == ((scores[:, size // 3 :] > 0) @ index["copies"].to_numpy()).tolist()
    )


@hypothesis_settings
@given(seeds, st.sampled_from([1, 5, 40, 300]), st.sampled_from([1, 7, 10**7, 10**8]))
def test_histograms_match_brute_force(seed, size, step):
    (table, scores), rng = make_random_vectors(seed, size), np.random.default_rng(seed)
    index, scores = table[size // 3 :], scores[:, size // 3 :].astype(int)
    query_bounds = [
        {rank: sorted(np.maximum(rng.choice(row, 2), 1).tolist()) for rank in (3, 9)}
        for row in scores
    ]
    brackets = [
        [3, *bounds[3], step, 9, *bounds[9], step, 0, 0, 0, 0]
        for bounds in query_bounds
    ]
    with patch.object(stems, "_SCORES_AT_ONCE", 100):
        actual = stems.histograms(table.append_column("brackets", [brackets]), index)
    rows = collect_sorted_rows(
        [actual], "query", "rank", "bucket", "entries", "vectors", "lowest", "highest"
    )
    buckets = {row[:3]: row[3:] for row in rows}
    entry_counts = Counter()
    vector_counts = Counter()
    copies = index["copies"].to_pylist()
    for i, j in zip(*np.nonzero(scores)):
        for rank, (low, high) in query_bounds[i].items():
            score = int(scores[i, j])
            key = (
                i,
                rank,
                (
                    1
                    if score < low
                    else high + 1 if score > high else score - (score - low) % step
                ),
            )
            entry_counts[key] += copies[j]
            vector_counts[key] = (
                vector_counts[key] + 1 if low <= score <= high else len(index)
            )
            assert buckets[key][2] <= score <= buckets[key][3]
    assert [row[:5] for row in rows] == sorted(
        (*key, entry_counts[key], vector_counts[key]) for key in entry_counts
    )


def test_histograms_exclude_scores_that_round_to_zero():
    terms = [[1, 0], [2, 0], [1]]
    weights = [[1.0, 1e-6], [1.0, 1e-6], [1.0]]
    table = pa.table(
        {
            "terms": terms,
            "weights": weights,
            "copies": [1, 10, 100],
            "brackets": [[1, 5, 9, 1]] * 3,
        }
    )
    assert collect_sorted_rows(
        [stems.histograms(table, table)], "query", "entries"
    ) == [(0, 101), (1, 10), (2, 101)]
    assert (stems.overlaps(table, table)["least"] > 0).tolist() == [False, False, True]


def test_common_term_scoring_scales_linearly_with_index_size(monkeypatch):
    def count_computed_scores(size):
        raw_weights = np.column_stack(
            [np.linspace(4, 9, size), np.tile([3, 2, 1], (size, 1))]
        )
        weights = (
            raw_weights / np.linalg.norm(raw_weights, axis=1, keepdims=True)
        ).tolist()
        terms = [[10 + i, 3 + i % 5, 1 + i % 2, 0] for i in range(size)]
        batch_sizes = []
        table = pa.table(
            {
                "terms": terms,
                "weights": weights,
                "copies": [1] * size,
                "brackets": [[1, 1, 1, 1]] * size,
            }
        )
        monkeypatch.setattr(
            stems._HistogramAccumulator,
            "add",
            lambda *args: batch_sizes.append(len(args[-1])),
        )
        stems.histograms(table, table)
        return sum(batch_sizes)

    assert count_computed_scores(4000) < 4.5 * count_computed_scores(1000)
