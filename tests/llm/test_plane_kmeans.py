from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entrylens.llm import plane_kmeans


def compute_reference_clusters(rows, k=16, rounds=3, dimensions=64):
    """Run k-means with exact Python integers and return the centroids and each valid row's (id, cluster, distance)."""
    valid_rows = [
        (vec_id, x)
        for vec_id, x in rows
        if x and len(x) == dimensions and None not in x and all(map(isfinite, x))
    ]
    ids = [vec_id for vec_id, _ in valid_rows]
    vectors = np.array(
        [[floor(64 * x) for x in embedding] for _, embedding in valid_rows], object
    )
    init_order = sorted(
        range(len(ids)),
        key=lambda i: (ids[i] is None, sha256(f"1:{ids[i]}".encode()).hexdigest()),
    )
    centroids = vectors[init_order[:k]]
    for iteration in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster_id in set(nearest) if iteration < rounds else ():
            centroids[cluster_id] = vectors[nearest == cluster_id].sum(axis=0) // int(
                (nearest == cluster_id).sum()
            )
    int64_distances = [
        distance if distance < 2**63 else None for distance in distances.min(axis=1)
    ]
    return centroids.tolist(), sorted(
        zip(ids, nearest.tolist(), int64_distances), key=str
    )


def assert_matches_reference(spark, rows, **options):
    result = plane_kmeans.cluster(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), **options
    )
    assignments = sorted(map(tuple, result.assignments.collect()), key=str)
    assert (result.centroids, assignments) == compute_reference_clusters(
        rows, **options
    )
    return result


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 64, 70]),
    st.sampled_from([0, 1, 7, 27, 28, 62]),
)
def test_popcount_dot_products_are_exact(seed, dimensions, bits):
    vectors = np.random.default_rng(seed).integers(-(2**bits), 2**bits, (5, dimensions))
    vectors[0] = -(2**bits)
    packed = plane_kmeans.pack(vectors, plane_kmeans.count_bit_planes(vectors).max())
    assert packed.shape == (5, bits + 1, 1 + dimensions // 65)
    exact = vectors.astype(object)
    assert (plane_kmeans.dot_products(packed[:, None], packed) == exact @ exact.T).all()


def test_clusters_match_reference_on_edge_case_rows(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(0, 0.2, (400, 64)).tolist()))
    invalid_vectors = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *([invalid_value, *[0.5] * 63] for invalid_value in (None, nan, inf, -inf)),
    ]
    edge_case_rows = [
        rows[0],
        rows[0],
        (None, rows[1][1]),
        (500, [0.0] * 64),
        (501, [-1e-9] * 64),
        (502, [9.0] * 64),
    ]
    result = assert_matches_reference(
        spark, [*rows, *enumerate(invalid_vectors, 400), *edge_case_rows]
    )
    assert result.clusters().groupBy().sum("members").first()[0] == 406


def test_ties_use_lowest_cluster_id_and_empty_clusters_keep_centroids(spark):
    result = assert_matches_reference(
        spark, [(vec_id, [0.25, -0.25]) for vec_id in range(9)], k=3, dimensions=2
    )
    assert result.centroids == [[16, -16]] * 3 and result.clusters().collect() == [
        (0, 9, 0)
    ]


def test_negative_mean_is_rounded_down(spark):
    assert assert_matches_reference(
        spark, [(1, [0.0]), (2, [-1 / 64])], k=1, dimensions=1
    ).centroids == [[-1]]


@pytest.mark.parametrize("k", [2, 16])
def test_large_components_do_not_lose_precision(spark, k):
    rows = list(
        enumerate(
            [
                [1e30, -3.0],
                [-2e25, 1e7],
                [2e7, 0.5],
                [2e7, 1.5],
                [0.1, 0.2],
                [0.3, -4e16],
            ]
        )
    )
    assert_matches_reference(spark, rows, k=k, rounds=1, dimensions=2)


def test_assigns_new_vectors_to_existing_centroids(spark):
    rows = [
        (1, [0.0, 0.0]),
        (2, [1.0, -0.5]),
        (2, [1.0, -0.5]),
        (None, [-2.0, 0.0]),
        (3, None),
        (4, [nan, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "9 AS cluster")
    centroids = [[-64, 0], [64, 0]]
    assignments = sorted(
        map(tuple, plane_kmeans.assign(vectors_df, centroids).collect()), key=str
    )
    assert assignments == [
        (1, 0, 64**2),
        (2, 1, 32**2),
        (2, 1, 32**2),
        (None, 0, 64**2),
    ]
    assert plane_kmeans.assign(vectors_df.limit(0), centroids).isEmpty()
    for invalid_centroids in ([], [[]], [[1, 2], [3]]):
        with pytest.raises(ValueError):
            plane_kmeans.assign(vectors_df, invalid_centroids)
