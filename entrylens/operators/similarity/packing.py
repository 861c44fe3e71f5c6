"""Lossless compression of long TF-IDF vectors, for searches that replicate them to many cells.

Each weight is the product of a term count, an inverse document frequency and a per-vector scale factor. It is encoded
as the count, the document frequency, and the residual between the bit patterns of the weight and that product.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The header holds the vector's scale factor and the entry count as doubles. Each term is encoded as four longs.
_HEADER_BYTES, _TERM_BYTES = 16, 32
# Added to each residual so that small values of either sign fit in a single byte.
_BIAS = 128
_VECTORS_PER_BATCH = 2000


def _compute_idfs(doc_freqs: np.ndarray, entry_counts: np.ndarray | int) -> np.ndarray:
    return np.log((1 + entry_counts) / (1 + doc_freqs)) + 1


def _pack_vectors(
    terms: pa.Array, doc_freqs: pa.Array, weights: pa.Array, entry_count: int
) -> pa.Array:
    sizes = pc.list_value_length(terms).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    terms, doc_freqs, weights = (
        pc.list_flatten(column).to_numpy() for column in (terms, doc_freqs, weights)
    )
    idfs = _compute_idfs(doc_freqs, entry_count)
    freq_deltas = np.diff(doc_freqs, prepend=0)
    freq_deltas[offsets[:-1]] = doc_freqs[offsets[:-1]]
    scales = np.minimum.reduceat(weights / idfs, offsets[:-1])
    scaled_idfs = idfs * np.repeat(scales, sizes)
    counts = np.rint(weights / scaled_idfs).astype(np.int64)
    residuals = weights.view(np.int64) - (counts * scaled_idfs).view(np.int64) + _BIAS
    # Group bytes of the same significance to improve compression.
    byte_planes = (
        np.stack([terms, freq_deltas, counts, residuals], axis=1).view(np.uint8).T
    )
    headers = np.stack([scales, np.full_like(scales, entry_count)], axis=1)
    payloads = (
        zlib.compress(byte_planes[:, start:end].tobytes())
        for start, end in pairwise(offsets)
    )
    return pa.array(
        [header.tobytes() + payload for header, payload in zip(headers, payloads)],
        pa.binary(),
    )


def with_packed_vectors(vectors: DataFrame, entry_count: int) -> DataFrame:
    """Add the compressed ``packed`` column to vectors whose weights were fitted on ``entry_count`` entries."""
    pack_udf = F.arrow_udf(
        lambda terms, doc_freqs, weights: _pack_vectors(
            terms, doc_freqs, weights, entry_count
        ),
        "binary",
    )
    return vectors.withColumn("packed", pack_udf("terms", "dfs", "weights"))


def drop_unpacked_columns(rows: DataFrame) -> DataFrame:
    """Drop the ``terms`` and ``weights`` columns if a ``packed`` column is present."""
    return rows.drop("terms", "weights") if "packed" in rows.columns else rows


def _unpack_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    vectors = rows["packed"].to_pylist()
    payloads = (zlib.decompress(vector[_HEADER_BYTES:]) for vector in vectors)
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(_TERM_BYTES, -1)
        for payload in payloads
    ]
    sizes = [vector_planes.shape[1] for vector_planes in byte_planes]
    offsets = np.cumsum([0, *sizes], dtype=np.int32)
    headers = np.frombuffer(
        b"".join(vector[:_HEADER_BYTES] for vector in vectors)
    ).reshape(-1, 2)
    scales, entry_counts = np.repeat(headers.T, sizes, axis=1)
    terms, freq_deltas, counts, residuals = (
        np.ascontiguousarray(np.concatenate(byte_planes, axis=1).T).view(np.int64).T
    )
    totals = np.cumsum(freq_deltas)
    scaled_idfs = (
        _compute_idfs(
            totals - np.repeat((totals - freq_deltas)[offsets[:-1]], sizes),
            entry_counts,
        )
        * scales
    )
    weights = ((counts * scaled_idfs).view(np.int64) + residuals - _BIAS).view(
        np.float64
    )
    terms, weights = (
        pa.ListArray.from_arrays(offsets, values) for values in (terms, weights)
    )
    return (
        rows.drop_columns("packed")
        .append_column("terms", terms)
        .append_column("weights", weights)
    )


def unpacked(rows: pa.Table) -> pa.Table:
    """Decode ``packed``, if present, into the ``terms`` and ``weights`` removed by ``drop_unpacked_columns``."""
    if "packed" not in rows.column_names:
        return rows
    return pa.Table.from_batches(
        [
            _unpack_batch(batch)
            for batch in rows.to_batches(_VECTORS_PER_BATCH)
            if len(batch)
        ]
    )
