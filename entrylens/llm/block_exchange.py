"""Shuffle one small record per corpus byte, packing the records so that Spark only moves a few rows per block.

A *block* is a row with a ``block`` id and about a megabyte of text. In an *exchange*, each block partitions integer
records into buckets, each bucket computes one integer result per record, and the results are returned to their blocks.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from entrylens.llm.batches import ddl_to_arrow_schema

Block = dict[str, Any]
Records = Sequence[np.ndarray]
# Returns each record's relative rank among the last n records: twice the number of smaller ones plus the number of ties.
OrderingFn = Callable[[Records, int], np.ndarray]

# Sample size for choosing splitters: records per bucket, and an approximate cap on the total.
_SAMPLES_PER_BUCKET = 32
_MAX_SAMPLES = 1_000_000
# A task processes its buckets sequentially. Task startup costs about as much as processing one bucket.
_BUCKETS_PER_TASK = 8


def _pack_parts(records: Records, end_offsets: Sequence[int]) -> list[bytes]:
    """Split ``records`` at ``end_offsets`` and serialize each part in the ``pack`` format."""
    header, planes = [len(records)], []
    for values in records:
        min_value = values.min() if len(values) else 0
        deltas = (values - min_value).view(f"u{values.itemsize}")
        byte_width = (int(deltas.max(initial=0)).bit_length() + 7) // 8
        header += [min_value, byte_width]
        planes += [
            np.ascontiguousarray(deltas.view(np.uint8)[byte :: values.itemsize])
            for byte in range(byte_width)
        ]
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for start, end in zip([0, *end_offsets], end_offsets):
        header_bytes = np.array([end - start, *header], np.int64).tobytes()
        stream = compressor.compressobj(len(header_bytes) + len(planes) * (end - start))
        # Flush a zstd block after each byte plane, so that each plane is entropy-coded separately.
        zstd_blocks = [
            stream.compress(data) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for data in (header_bytes, *(plane[start:end] for plane in planes))
        ]
        parts.append(b"".join([*zstd_blocks, stream.flush()]))
    return parts


def pack(records: Records) -> bytes:
    """Serialize equal-length integer columns as compressed byte planes of their deltas from each column's minimum."""
    return _pack_parts(records, [len(records[0])])[0]


def _unpack_parts(parts: Iterable[bytes]) -> tuple[np.ndarray, list[int]]:
    """Unpack and concatenate several parts, returning the records and each part's end offset."""
    payloads = list(map(zstandard.ZstdDecompressor().decompress, parts))
    shapes = [struct.unpack_from("2q", data) for data in payloads]
    end_offsets = list(accumulate(num_rows for num_rows, _ in shapes))
    num_columns = shapes[0][1]
    records = np.zeros((num_columns, end_offsets[-1]), np.int64)
    byte_view = records.view(np.uint8).reshape(num_columns, end_offsets[-1], 8)
    for data, start, end in zip(payloads, [0, *end_offsets], end_offsets):
        header = np.frombuffer(data, np.int64, 2 * num_columns, 16).reshape(
            num_columns, 2
        )
        plane_indices = [
            (column, byte)
            for column, byte_width in enumerate(header[:, 1].tolist())
            for byte in range(byte_width)
        ]
        planes = np.frombuffer(data, np.uint8)[16 * (num_columns + 1) :].reshape(
            len(plane_indices), end - start
        )
        for (column, byte), plane in zip(plane_indices, planes):
            byte_view[column, start:end, byte] = plane
        records[:, start:end] += header[:, :1]
    return records, end_offsets


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack`` into an int64 matrix with one row per original column."""
    return _unpack_parts([packed])[0]


def map_blocks(
    blocks: DataFrame, block_fn: Callable[[Block], Sequence[Sequence]], output_ddl: str
) -> DataFrame:
    """Apply ``block_fn`` to each block to produce the ``output_ddl`` columns. Arrays are passed as NumPy arrays."""
    schema = ddl_to_arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                values = (
                    (
                        c.values.to_numpy(False)
                        if isinstance(c, pa.ListScalar)
                        else c.as_py()
                    )
                    for c in row
                )
                yield pa.record_batch(
                    list(block_fn(dict(zip(batch.schema.names, values)))), schema=schema
                )

    return blocks.mapInArrow(process_batches, output_ddl)


def exchange(
    blocks: DataFrame,
    partition_fn: Callable[[Block], tuple[np.ndarray, Records]],
    bucket_fn: Callable[[int, np.ndarray], np.ndarray],
    num_ranges: int,
) -> DataFrame:
    """Shuffle records to buckets, apply ``bucket_fn``, and return each ``block``'s packed ``answers`` in record order.

    Blocks that emit no records are omitted. ``partition_fn`` assigns each record a bucket id: one of ``num_ranges``
    even ids, an odd id for a small bucket between two ranges, or a negative id for a bucket private to the block.
    """
    num_tasks = max(
        ceil(num_ranges / _BUCKETS_PER_TASK),
        min(num_ranges, blocks.sparkSession.sparkContext.defaultParallelism),
    )

    def scatter(block: Block) -> list[list]:
        buckets, records = partition_fn(block)
        indices = np.argsort(
            buckets.astype(np.min_scalar_type(-2 * num_ranges - 2)), kind="stable"
        )
        if not len(indices):
            return [[]] * 5
        start_offsets = np.flatnonzero(
            np.diff(sorted_buckets := buckets[indices], prepend=sorted_buckets[0] - 1)
        )
        bucket_ids = sorted_buckets[start_offsets].tolist()
        end_offsets = [*start_offsets[1:].tolist(), len(indices)]
        index_deltas = np.diff(indices, prepend=0)
        index_deltas[start_offsets] = indices[start_offsets]
        return [
            bucket_ids,
            [block["block"] if bucket_id < 0 else 0 for bucket_id in bucket_ids],
            [block["block"]] * len(bucket_ids),
            _pack_parts([index_deltas], end_offsets),
            _pack_parts([values[indices] for values in records], end_offsets),
        ]

    def process_bucket(requests: pa.Table) -> pa.Table:
        records, end_offsets = _unpack_parts(requests["records"].to_pylist())
        results = bucket_fn(requests["bucket"][0].as_py(), records).astype(
            np.int64, copy=False
        )
        return requests.select(["block", "slots"]).append_column(
            "answers", [_pack_parts([results], end_offsets)]
        )

    def gather(responses: pa.Table) -> pa.Table:
        index_deltas, end_offsets = _unpack_parts(responses["slots"].to_pylist())
        indices = np.concatenate(
            [np.cumsum(part) for part in np.split(index_deltas[0], end_offsets[:-1])]
        )
        results = np.empty_like(indices)
        results[indices] = _unpack_parts(responses["answers"].to_pylist())[0][0]
        return pa.table({"block": responses["block"][:1], "answers": [pack([results])]})

    return (
        map_blocks(
            blocks,
            scatter,
            "bucket long, salt long, block long, slots binary, records binary",
        )
        .selectExpr("*", f"int(pmod(bucket DIV 2 + hash(salt), {num_tasks})) AS task")
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bucket", "salt")
        .applyInArrow(
            lambda requests: process_bucket(requests),
            "block long, slots binary, answers binary",
        )
        .groupBy("block")
        .applyInArrow(lambda responses: gather(responses), "block long, answers binary")
    )


def dense_rank_keys(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the zero-based dense rank of each non-negative key, and the number of distinct keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        indexed_keys = keys << index_bits
        indexed_keys |= np.arange(len(keys))
        indexed_keys.sort()
        order = indexed_keys & (1 << index_bits) - 1
        sorted_keys = indexed_keys >> index_bits
    else:
        sorted_keys = keys[order := np.argsort(keys)]
    is_new_key = np.zeros(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_new_key[1:])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_new_key)
    return ranks, int(np.count_nonzero(is_new_key)) + 1


def _compress_keys(keys: np.ndarray, counted: int) -> tuple[np.ndarray, int]:
    """Map keys to small ranks that preserve comparisons with the last ``counted`` keys; also return an upper bound."""
    if counted == len(keys):
        return dense_rank_keys(keys)
    reference_keys = np.unique(keys[len(keys) - counted :])
    return (
        np.searchsorted(
            np.column_stack([reference_keys, reference_keys + 1]).ravel(), keys, "right"
        ),
        2 * len(reference_keys) + 1,
    )


def lexicographic_ranks(records: Records, counted: int) -> tuple[np.ndarray, int]:
    """Like ``_compress_keys``, but compare records lexicographically by column. Values must be non-negative.

    The columns are bit-packed into a single key, which is compressed to its rank whenever it runs out of bits.
    """
    num_records = len(records[0])
    key_bits = 62 - (num_records.bit_length() if counted == num_records else 0)
    key = np.zeros(num_records, np.int64)
    used_bits = 0
    for values in records:
        values = values - (values.min() if num_records else 0)
        remaining_bits = int(values.max(initial=0)).bit_length()
        while used_bits + remaining_bits > key_bits:
            remaining_bits -= key_bits - used_bits
            key, upper_bound = _compress_keys(
                key << key_bits - used_bits | values >> remaining_bits, counted
            )
            values = values & (1 << remaining_bits) - 1
            used_bits = (upper_bound - 1).bit_length()
        key <<= remaining_bits
        key |= values
        used_bits += remaining_bits
    return _compress_keys(key, counted)


def compute_relative_ranks(reference_ranks: np.ndarray, upper_bound: int) -> np.ndarray:
    """Return the relative rank (see ``OrderingFn``) among ``reference_ranks`` of each value below ``upper_bound``."""
    counts = np.bincount(reference_ranks, minlength=upper_bound)
    return 2 * np.cumsum(counts) - counts


def lexicographic(records: Records, counted: int) -> np.ndarray:
    """Rank records lexicographically by column. Implements ``OrderingFn``."""
    ranks, upper_bound = lexicographic_ranks(records, counted)
    return compute_relative_ranks(ranks[len(ranks) - counted :], upper_bound)[ranks]


def choose_splitters(
    blocks: DataFrame,
    extract_records: Callable[[Block], Records],
    ordering: OrderingFn,
    total_records: float,
    bucket_rows: int,
) -> np.ndarray | None:
    """Sample splitters that divide about ``total_records`` into ranges of about ``bucket_rows``; None for one range."""
    num_buckets = ceil(total_records / bucket_rows)
    if num_buckets < 2:
        return None
    sample_rate = min(num_buckets * _SAMPLES_PER_BUCKET, _MAX_SAMPLES) / total_records

    def sample_block(block: Block) -> list[list[bytes]]:
        records = extract_records(block)
        sampled_indices = np.flatnonzero(
            np.random.default_rng(block["block"]).random(len(records[0])) < sample_rate
        )
        return [
            (
                [pack([values[sampled_indices] for values in records])]
                if len(sampled_indices)
                else []
            )
        ]

    block_samples = [
        unpack(row.records)
        for row in map_blocks(blocks, sample_block, "records binary").collect()
    ]
    if not block_samples:
        return None
    sample = np.concatenate(block_samples, axis=1)
    order = np.argsort(ranks := ordering(sample, sample.shape[1]), kind="stable")
    splitter_indices = order[np.arange(1, num_buckets) * len(order) // num_buckets]
    return sample[
        :, splitter_indices[np.unique(ranks[splitter_indices], return_index=True)[1]]
    ]


def assign_range_buckets(
    records: Records, splitters: np.ndarray | None, ordering: OrderingFn
) -> np.ndarray:
    """Return each record's bucket id: even if it falls between splitters, odd if it equals a splitter."""
    if splitters is None:
        return np.zeros(len(records[0]), np.int64)
    combined = [
        np.concatenate([values, splitter_values.astype(values.dtype)])
        for values, splitter_values in zip(records, splitters)
    ]
    return ordering(combined, splitters.shape[1])[: len(records[0])]


def sample_sort(
    blocks: DataFrame,
    extract_records: Callable[[Block], Records],
    ordering: OrderingFn,
    total_records: float,
    bucket_rows: int,
) -> DataFrame:
    """Run an ``exchange`` that assigns every record a global, non-contiguous rank preserving order and ties.

    A very frequent record is almost certain to be chosen as a splitter. Its duplicates need no sorting, so a block
    with many of them sends them to a private bucket to avoid skew.
    """
    splitters = choose_splitters(
        blocks, extract_records, ordering, total_records, bucket_rows
    )
    num_ranges = 1 if splitters is None else splitters.shape[1] + 1
    ranks_per_bucket = 8 * max(bucket_rows, ceil(total_records / num_ranges), 2**17)

    def partition_records(block: Block) -> tuple[np.ndarray, Records]:
        records = extract_records(block)
        buckets = assign_range_buckets(records, splitters, ordering)
        bucket_ids = np.arange(len(counts := np.bincount(buckets)))
        is_hot = (bucket_ids % 2 == 1) & (counts * num_ranges > len(buckets))
        return np.where(is_hot, -bucket_ids, bucket_ids)[buckets], records

    def rank_records(bucket: int, records: np.ndarray) -> np.ndarray:
        if bucket % 2:
            return np.full(records.shape[1], abs(bucket) * ranks_per_bucket)
        if records.shape[1] > ranks_per_bucket:
            raise RuntimeError(
                f"The splitters left {records.shape[1]} records in one bucket; raise bucket_rows"
            )
        return bucket * ranks_per_bucket + ordering(records, records.shape[1]) // 2

    return exchange(blocks, partition_records, rank_records, num_ranges)
