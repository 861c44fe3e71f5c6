"""Exact k-means on integer vectors stored as bit planes.

A *bit plane* holds one bit of every component, packed into 64-bit words. In two's complement, plane ``p`` has weight
``2 ** p``, negated for the last (sign) plane. The dot product of two vectors is then the sum, over all pairs of their
planes, of both weights times the popcount of the planes' bitwise AND. Each vector uses only as many planes as its
largest component needs.

Vectors are packed once. Each iteration scans the planes once and shuffles a few rows of partial sums per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize_columns, scratch_table
from entrylens.functions.sql import sql_to_columns
from entrylens.llm.batches import quoted_col

_WORD_BITS = 64
_LONG_LIMIT = 2**63
# Number of words processed at a time, chosen to fit in the CPU cache.
_WORDS_AT_ONCE = 2**15


def count_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Return the two's complement bit width needed for the components of each integer vector."""
    return np.array(
        [
            int(max_value).bit_length() + 1
            for max_value in np.maximum(vectors, ~vectors).max(axis=1)
        ],
        np.int64,
    )


def pack(vectors: np.ndarray, num_planes: int) -> np.ndarray:
    """Pack integer vectors into 64-bit words, indexed by row, plane and group of 64 components."""
    bits = np.zeros(
        (len(vectors), num_planes, -(-vectors.shape[1] // _WORD_BITS) * _WORD_BITS),
        np.uint8,
    )
    for plane in range(num_planes):
        bits[:, plane, : vectors.shape[1]] = vectors >> plane & 1
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")


def _unpack_bits(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        np.ascontiguousarray(packed).view(np.uint8), axis=-1, bitorder="little"
    )


def _plane_weights(num_planes: int) -> list[int]:
    return [*(2**plane for plane in range(num_planes - 1)), -(2 ** (num_planes - 1))]


def dot_products(packed: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute exact dot products of packed vectors, broadcasting over all but the last two axes.

    Falls back to Python integers if a distance computed from the results could overflow a long.
    """
    num_planes = packed.shape[-2]
    other_num_planes = other.shape[-2]
    num_words = packed.shape[-1]
    dtype = (
        np.int64
        if num_words * _WORD_BITS * 4 ** max(num_planes, other_num_planes) < _LONG_LIMIT
        else object
    )
    total = np.zeros(np.broadcast_shapes(packed.shape[:-2], other.shape[:-2]), dtype)
    for plane, weight in enumerate(_plane_weights(num_planes)):
        for other_plane, other_weight in enumerate(_plane_weights(other_num_planes)):
            popcounts = np.bitwise_count(
                packed[..., plane, :] & other[..., other_plane, :]
            ).sum(axis=-1, dtype=np.int64)
            total += weight * other_weight * popcounts.astype(dtype, copy=False)
    return total


def _pack_batches(
    batches: Iterator[pa.RecordBatch], scale: float, dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = (
            batch["vector"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, dimensions)
        )
        quantized = np.floor(scale * values.astype(np.float64))
        is_finite = np.isfinite(quantized).all(axis=1)
        ids = batch["vec_id"].filter(is_finite)
        quantized = quantized[is_finite]
        fits_int64 = (np.abs(quantized) < _LONG_LIMIT).all()
        vectors = (
            quantized.astype(np.int64)
            if fits_int64
            else np.frompyfunc(int, 1, 1)(quantized)
        )
        plane_counts = count_bit_planes(vectors)
        for num_planes in np.unique(plane_counts).tolist():
            words = pack(vectors[plane_counts == num_planes], num_planes).view(np.int64)
            offsets = np.arange(len(words) + 1, dtype=np.int32) * words[0].size
            planes = pa.ListArray.from_arrays(offsets, words.ravel())
            yield pa.record_batch(
                {"vec_id": ids.filter(plane_counts == num_planes), "planes": planes}
            )


def _id_field_ddl(df: DataFrame) -> str:
    return f"vec_id {df.schema['vec_id'].dataType.simpleString()}"


def _to_bit_planes(
    vectors: DataFrame,
    scale: float,
    dimensions: int,
    id_column: str,
    vector_column: str,
) -> DataFrame:
    input_df = vectors.select(
        quoted_col(id_column).alias("vec_id"), quoted_col(vector_column).alias("vector")
    )
    pack_fn = partial(_pack_batches, scale=scale, dimensions=dimensions)
    return input_df.where(F.size("vector") == dimensions).mapInArrow(
        pack_fn, f"{_id_field_ddl(input_df)}, planes array<long>"
    )


def _iter_nearest_centroids(
    batches: Iterator[pa.RecordBatch], centroids: list[list[int]]
) -> Iterator[tuple]:
    """Yield the ids, bit planes, nearest centroid indices and squared distances for each chunk of vectors."""
    if not centroids:
        return
    centroid_array = np.array(centroids, object)
    packed_centroids = pack(centroid_array, count_bit_planes(centroid_array).max())
    squared_norms = dot_products(packed_centroids, packed_centroids)
    num_words = packed_centroids.shape[2]
    chunk_size = max(1, _WORDS_AT_ONCE // (len(packed_centroids) * num_words))
    for batch in batches:
        sizes = pc.list_value_length(batch["planes"])
        for size in pc.unique(sizes):
            same_size_batch = batch.filter(pc.equal(sizes, size))
            for chunk in (
                same_size_batch.slice(offset, chunk_size)
                for offset in range(0, same_size_batch.num_rows, chunk_size)
            ):
                packed = (
                    chunk["planes"]
                    .flatten()
                    .to_numpy()
                    .view(np.uint64)
                    .reshape(chunk.num_rows, -1, num_words)
                )
                products = dot_products(packed[:, None], packed_centroids)
                distances = (
                    dot_products(packed, packed)[:, None] - 2 * products + squared_norms
                )
                yield chunk["vec_id"], packed, distances.argmin(axis=1), distances.min(
                    axis=1
                )


def _count_set_bits(
    batches: Iterator[pa.RecordBatch], centroids: list[list[int]]
) -> Iterator[pa.RecordBatch]:
    """Count set bits per cluster, plane and component, with each set sign bit counting as -1.

    Unlike component sums, these counts can't overflow. Every vector has a plane 0, so that plane's member count is
    the cluster size.
    """
    bit_counts = defaultdict(int)
    member_counts = defaultdict(int)
    for _, packed, cluster_ids, _ in _iter_nearest_centroids(batches, centroids):
        for cluster_id in np.unique(cluster_ids).tolist():
            members = packed[cluster_ids == cluster_id]
            for plane, set_bits in enumerate(
                _unpack_bits(members).sum(axis=0, dtype=np.int64)
            ):
                bit_counts[cluster_id, plane] += (
                    set_bits if plane < packed.shape[1] - 1 else -set_bits
                )
                member_counts[cluster_id, plane] += len(members)
    if bit_counts:
        cluster_ids, planes = zip(*bit_counts)
        columns = {
            "cluster": cluster_ids,
            "plane": planes,
            "members": [*member_counts.values()],
            "ones": [*bit_counts.values()],
        }
        yield pa.record_batch(columns)


def _update_centroids(packed: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Return the centroids after one iteration. Collects one row per cluster, plane and component to the driver."""
    schema = "cluster long, plane long, members long, ones array<long>"
    totals_df = (
        packed.mapInArrow(partial(_count_set_bits, centroids=centroids), schema)
        .selectExpr(
            "cluster", "plane", "members", "posexplode(ones) AS (component, ones)"
        )
        .groupBy("cluster", "plane", "component")
        .agg(*sql_to_columns("sum(members)", "sum(ones)"))
    )
    sums, sizes = defaultdict(int), {}
    for cluster_id, plane, component, member_count, bit_count in totals_df.collect():
        sums[cluster_id, component] += bit_count << plane
        if plane == 0:
            sizes[cluster_id] = member_count
    return [
        (
            [
                sums[cluster_id, component] // sizes[cluster_id]
                for component in range(len(centroid))
            ]
            if cluster_id in sizes
            else centroid
        )
        for cluster_id, centroid in enumerate(centroids)
    ]


def _init_centroids(
    packed: DataFrame, k: int, seed: int, dimensions: int
) -> list[list[int]]:
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = []
    for row in packed.orderBy(id_hash.asc_nulls_last(), "planes").take(k):
        bits = _unpack_bits(
            np.array(row.planes, np.int64).reshape(-1, -(-dimensions // _WORD_BITS))
        )
        centroids.append(
            (
                np.array(_plane_weights(len(bits)), object)
                @ bits[:, :dimensions].astype(object)
            ).tolist()
        )
    return centroids


def _assign_batches(
    batches: Iterator[pa.RecordBatch], centroids: list[list[int]]
) -> Iterator[pa.RecordBatch]:
    for ids, _, cluster_ids, distances in _iter_nearest_centroids(batches, centroids):
        overflow_mask = distances >= _LONG_LIMIT
        distances = pa.array(
            np.where(overflow_mask, 0, distances).astype(np.int64), mask=overflow_mask
        )
        yield pa.record_batch(
            {
                "vec_id": ids,
                "cluster": cluster_ids.astype(np.int32),
                "distance": distances,
            }
        )


def _assign_clusters(packed: DataFrame, centroids: list[list[int]]) -> DataFrame:
    schema = f"{_id_field_ddl(packed)}, cluster int, distance long"
    return packed.mapInArrow(partial(_assign_batches, centroids=centroids), schema)


@dataclass(frozen=True)
class Clustering:
    """Final ``centroids`` by index, and materialized ``assignments`` (``vec_id``, ``cluster``, squared ``distance``)."""

    centroids: list[list[int]]
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return the size (``members``) and sum of squared distances (``inertia``) of each non-empty ``cluster``."""
        inertia_sql = (
            "if(count(distance) = count(1), try_sum(distance), NULL) AS inertia"
        )
        return self.assignments.groupBy("cluster").agg(
            *sql_to_columns("count(1) AS members", inertia_sql)
        )


def cluster(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    scale: float = 64,
    dimensions: int = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Run k-means on the vectors, quantizing each component ``x`` to the integer ``floor(scale * x)``.

    The initial centroids are the ``k`` vectors with the lowest SHA-256 of ``<seed>:<id>``, or all vectors if there are
    fewer. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and sets each
    non-empty cluster's centroid to its mean, rounded down. A final assignment runs after ``rounds`` iterations, or
    once the centroids stop changing.

    A vector is dropped if it is null, does not have ``dimensions`` components, or has a component that is null or
    non-finite after scaling. All other vectors are handled exactly at any magnitude; only a distance or inertia that
    overflows a long becomes null. Duplicate rows and ids each count and get an output row, and null ids are chosen last
    as initial centroids. Empty input gives no centroids and no rows. Other columns are ignored.
    """
    if k < 1 or rounds < 0 or dimensions < 1:
        raise ValueError(
            f"Need k and dimensions from 1 and rounds from 0, not {k}, {dimensions} and {rounds}"
        )
    with scratch_table(
        _to_bit_planes(vectors, scale, dimensions, id_column, vector_column)
    ) as packed:
        centroids = _init_centroids(packed, k, seed, dimensions)
        for _ in range(rounds):
            previous_centroids, centroids = centroids, _update_centroids(
                packed, centroids
            )
            if centroids == previous_centroids:
                break
        return Clustering(
            centroids, materialize_columns(_assign_clusters(packed, centroids))
        )


def assign(
    vectors: DataFrame,
    centroids: list[list[int]],
    scale: float = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Assign new vectors to ``centroids`` fitted with the same ``scale``, in one scan with no shuffle.

    The output schema matches ``Clustering.assignments``. Invalid vectors, ties and duplicate rows are handled as in
    ``cluster``, with ``dimensions`` inferred from the centroids.
    """
    if len(set(map(len, centroids))) != 1 or not centroids[0]:
        raise ValueError(
            "Need at least one centroid, and the same positive number of components in all"
        )
    return _assign_clusters(
        _to_bit_planes(vectors, scale, len(centroids[0]), id_column, vector_column),
        centroids,
    )
