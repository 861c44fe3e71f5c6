import numpy as np
import pytest
from pyspark.sql import functions as F

from entrylens.llm import kd_search


def vectors(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, vector array<{element_type}>")


def brute_force_top_k(queries, candidates, k, metric):
    def compute_cost(query, vector):
        return int(
            -np.dot(query, vector)
            if metric == "inner_product"
            else np.square(np.subtract(query, vector)).sum()
        )

    for query_id, query in queries:
        costs = (
            (compute_cost(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1)
        )


@pytest.mark.parametrize("metric", kd_search.METRICS)
@pytest.mark.parametrize("spread, shard_values", [(3, 150), (2**28, 10**6)])
def test_search_matches_brute_force(spark, metric, spread, shard_values):
    points = np.random.default_rng(0).integers(-spread, spread, (300, 3))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), -20))
    neighbors_df = kd_search.top_k(
        vectors(spark, rows[::7]),
        vectors(spark, rows),
        5,
        metric,
        shard_values=shard_values,
        leaf_rows=3,
    )
    assert sorted(map(tuple, neighbors_df.collect())) == list(
        brute_force_top_k(rows[::7], rows, 5, metric)
    )


def test_search_prunes_nodes_that_cannot_reach_kth_score(monkeypatch):
    points = np.random.default_rng(0).integers(0, 10_000, (4096, 2))
    tree = kd_search.KdTree.build(np.arange(4096), points, 8)
    bounds_calls = []
    original_bounds = kd_search.KdTree._bounds
    monkeypatch.setattr(
        kd_search.KdTree,
        "_bounds",
        lambda *args: bounds_calls.append(1) or original_bounds(*args),
    )
    assert (
        tree.search(points[:1], None, np.array([-(2**62)]), 3, "euclidean")[1][0] == 0
    )
    assert len(bounds_calls) < 60


def test_search_handles_edge_case_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan"), 1.0]),
        (4, [float("inf"), 1.0]),
        (5, [1e30, 0.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (6, []),
        (7, [0.5]),
        (7, [0.5]),
        (None, [9.0, 9.0]),
        *invalid_rows,
    ]
    quantized_df = vectors(spark, rows, "double").withColumn(
        "vector", kd_search.quantize(F.col("vector"), 256)
    )
    neighbors_df = kd_search.top_k(quantized_df.where("vec_id < 6"), quantized_df, 5)
    assert sorted(map(tuple, neighbors_df.collect())) == [
        (0, 1, 7, 256 * 128),
        (0, 2, 7, 256 * 128),
        (0, 3, 6, 0),
    ]


@pytest.mark.parametrize("metric", kd_search.METRICS)
@pytest.mark.parametrize("shard_values", [4, kd_search.SHARD_VALUES])
def test_search_supports_large_norm_queries_and_candidates(
    spark, metric, shard_values, capsys
):
    rows = list(
        enumerate(
            [[1, 2], [3, -1], [-2, 5], [2**30 + 1, 7], [-3, -(2**30)], [2**30, 2**29]]
        )
    )
    neighbors_df = kd_search.top_k(
        vectors(spark, rows), vectors(spark, rows), 3, metric, shard_values=shard_values
    )
    assert sorted(map(tuple, neighbors_df.collect())) == list(
        brute_force_top_k(rows, rows, 3, metric)
    )
    assert dict(neighbors_df.dtypes)["score"] == "bigint"
    neighbors_df.explain()
    plan = capsys.readouterr().out
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_score_overflow_raises_only_within_top_k(spark):
    candidates_df = vectors(spark, [(1, [2**62]), (2, [3])])
    assert list(
        map(
            tuple,
            kd_search.top_k(vectors(spark, [(0, [-8])]), candidates_df, 1).collect(),
        )
    ) == [(0, 1, 2, -24)]
    with pytest.raises(Exception, match="query 0 and row 1 overflows"):
        kd_search.top_k(vectors(spark, [(0, [8])]), candidates_df, 1).collect()


def test_strict_quantization_raises_only_when_finite_components_overflow_long(spark):
    def quantize_strict(vector):
        quantized_col = kd_search.quantize(F.col("vector"), 256, strict=True)
        return vectors(spark, [(0, vector)], "double").select(quantized_col).first()[0]

    assert quantize_strict([2.0**54, float("nan"), float("-inf"), None]) == [
        2**62,
        None,
        None,
        None,
    ]
    with pytest.raises(Exception, match="component overflows"):
        quantize_strict([1e30])
