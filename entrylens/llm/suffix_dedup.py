"""Remove substrings that also occur in an earlier document, using a suffix array (Lee et al., ACL 2022).

Sorting shuffles tens of bytes per suffix, so suffixes that can't affect the result are pruned first:

1. Identical texts are deduplicated.
2. *Anchors* are content-defined substrings, sampled densely enough that every window contains one (closed syncmers;
   Edgar, PeerJ 2021). A window that contains an anchor unique to its document can't be a duplicate.
3. The remaining text is split into *pieces* by content-defined chunking, and identical pieces are deduplicated.

Pruning never drops a match. Later copies of a text or piece are removed entirely, without being sorted. All other
matches are found by ``difference_cover``, which sorts the suffixes of the distinct pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize, materialize_with_metrics, scratch_table
from entrylens.functions.sql import sql_to_columns
from entrylens.llm import block_exchange
from entrylens.llm.batches import (
    rows_to_arrays,
    ddl_to_arrow_schema,
    quoted_col,
    iter_rows,
    unique_column_name,
    to_utf8_bytes,
)
from entrylens.llm.block_exchange import Block, Records
from entrylens.llm.difference_cover import SuffixSorter, sliding_uint64_view
from entrylens.operators.skew import lookup

MIN_BYTES = 50
BLOCK_BYTES = 2**20
BUCKET_ROWS = 500_000

# On average, one in this many anchors is a piece boundary, unless it follows another such anchor by less than the
# minimum gap in bytes.
_ANCHORS_PER_CUT = 8
_MIN_CUT_GAP = 32
# Hash bits beyond those needed to enumerate the anchors. A collision only adds sorting work.
_SPARE_HASH_BITS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_SCHEMA = """block long, digests array<binary>, offsets array<long>, owners array<long>, lengths array<long>,
    data binary"""


def _digest(data: Column | str) -> Column:
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def _pack_into_blocks(strings: DataFrame, block_bytes: int) -> DataFrame:
    """Pack rows of ``digest``, ``offset``, ``owner`` and ``data`` into blocks.

    Callers must materialize the result to keep block assignments stable.
    """
    schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)

    def build_block(block_index: int, rows: list[tuple]) -> pa.RecordBatch:
        *metadata, texts = zip(*rows)
        row = (
            TaskContext.get().partitionId() << 32 | block_index,
            *metadata,
            list(map(len, texts)),
            b"".join(texts),
        )
        return pa.record_batch(rows_to_arrays([row], schema), schema=schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_index, rows, buffered_bytes = 0, [], 0
        for row in iter_rows(batches):
            if rows and buffered_bytes + len(row[-1]) > block_bytes:
                yield build_block(block_index, rows)
                block_index = block_index + 1
                rows = []
                buffered_bytes = 0
            rows.append(row)
            buffered_bytes += len(row[-1])
        if rows:
            yield build_block(block_index, rows)

    return strings.select("digest", "offset", "owner", "data").mapInArrow(
        pack_partition, _BLOCK_SCHEMA
    )


def _locate_positions(
    block: Block, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each position in a block to the index of its string and its offset within that string."""
    starts = np.cumsum(block["lengths"]) - block["lengths"]
    string_indices = np.searchsorted(starts, positions, "right") - 1
    return string_indices, positions - starts[string_indices]


@dataclass(frozen=True)
class _AnchorFilter:
    """Block exchange callbacks that find the anchors shared by multiple documents."""

    window: int
    buckets: int
    hash_bits: int

    @property
    def slack(self) -> int:
        """The window length minus the anchor length, in bytes."""
        return self.window * 3 // 10 - 2

    def anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the block's anchors.

        An anchor starts wherever a sliding range of hashed 8-byte words has its minimum at the first or last word.
        """
        words = sliding_uint64_view(block["data"])
        rolling_min = keys = (words * _HASH_MULTIPLIER).view(np.uint16)[3::4].copy()
        width, anchor_length = 1, self.window - self.slack
        while step := min(width, self.slack + 2 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        is_anchor = (rolling_min == keys[: len(rolling_min)]) | (
            rolling_min == keys[width - 1 :]
        )
        for end in np.cumsum(block["lengths"]).tolist():
            is_anchor[end - anchor_length + 1 : end] = False
        positions = np.flatnonzero(is_anchor)
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (*range(0, anchor_length - 8, 8), anchor_length - 8):
            hashes ^= words[offset:].take(positions)
            hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
        return positions, (hashes >> np.uint64(64 - self.hash_bits)).view(np.int64)

    def deal(self, block: Block) -> tuple[np.ndarray, Records]:
        hashes = np.sort(self.anchors(block)[1])
        distinct_hashes = hashes[np.diff(hashes, prepend=-1) > 0]
        return 2 * (distinct_hashes // -(-(2**self.hash_bits) // self.buckets)), [
            distinct_hashes
        ]

    @staticmethod
    def is_in_several_blocks(bucket: int, records: np.ndarray) -> np.ndarray:
        hash_ranks = block_exchange.dense_rank_keys(records[0])[0]
        return (np.bincount(hash_ranks) > 1)[hash_ranks]

    def pieces(self, block: Block) -> list:
        """Return the runs of windows containing only shared anchors, each with its text's digest, offset and owner."""
        (positions, hashes), text_ends = self.anchors(block), np.cumsum(
            block["lengths"]
        )
        owners = np.repeat(
            block["owners"], np.diff(np.searchsorted(positions, text_ends), prepend=0)
        )
        hash_ranks = block_exchange.dense_rank_keys(hashes)[0]
        is_shared = block_exchange.unpack(block["answers"])[0].astype(bool)
        owner_by_rank = np.empty(len(is_shared), np.int64)
        owner_by_rank[hash_ranks] = owners
        is_shared[hash_ranks[owners != owner_by_rank[hash_ranks]]] = True

        # Exclude windows that contain an unshared anchor or cross the end of a text. The gaps in between are the runs.
        unshared_positions = positions[~is_shared[hash_ranks]]
        ends = np.sort(
            np.concatenate(
                [unshared_positions - self.slack, text_ends - self.window + 1]
            )
        )
        starts = np.sort(np.concatenate([[0], unshared_positions + 1, text_ends]))[:-1]
        starts, ends = starts[starts < ends], ends[starts < ends]

        cut_points = positions[hashes % _ANCHORS_PER_CUT == 0]
        cut_points = cut_points[
            np.diff(cut_points, prepend=-_MIN_CUT_GAP) >= _MIN_CUT_GAP
        ]
        cut_points = cut_points[
            np.searchsorted(starts, cut_points)
            > np.searchsorted(ends, cut_points, "right")
        ]
        starts, ends = (
            np.sort(np.concatenate([bounds, cut_points])) for bounds in (starts, ends)
        )
        texts = [
            block["data"][start : end + self.window - 1]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        indices, local_offsets = _locate_positions(block, starts)
        return [
            block["digests"][indices],
            block["offsets"][indices] + local_offsets,
            block["owners"][indices],
            texts,
        ]


def _find_candidate_pieces(
    blocks: DataFrame, total_bytes: int, window: int, bucket_rows: int
) -> DataFrame:
    estimated_anchors = max(1, 2 * total_bytes // (window * 3 // 10))
    # An anchor record is one integer while a suffix record is several, so more anchors fit in a bucket.
    n_buckets = ceil(estimated_anchors / (5 * bucket_rows))
    anchor_filter = _AnchorFilter(
        window, n_buckets, estimated_anchors.bit_length() + _SPARE_HASH_BITS
    )
    shared_flags = block_exchange.exchange(
        blocks,
        anchor_filter.deal,
        anchor_filter.is_in_several_blocks,
        anchor_filter.buckets,
    )
    output_schema = "text_digest binary, offset long, owner long, data binary"
    return block_exchange.map_blocks(
        blocks.join(shared_flags, "block"), anchor_filter.pieces, output_schema
    )


def _spans_by_piece(block: Block, windows: np.ndarray, window: int) -> list:
    """Return each piece's digest, owner, and the spans within it that the given windows cover."""
    is_boundary = np.diff(windows, prepend=-2, append=-2) != 1
    (piece_indices, starts), (_, last_starts) = _locate_positions(
        block, windows[is_boundary[:-1]]
    ), _locate_positions(block, windows[is_boundary[1:]])
    spans = pa.StructArray.from_arrays([starts, last_starts + window], ["start", "end"])
    offsets = np.searchsorted(piece_indices, np.arange(len(block["lengths"]) + 1))
    return [
        block["digests"],
        block["owners"],
        pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
    ]


def _split_into_segments(texts: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Split long texts into overlapping segments so that no task holds more than one block at a time."""
    offsets_expr = f"sequence(0L, length(data) - {window}, {block_bytes})"
    segment_expr = f"struct(offset, substring(data, int(offset) + 1, {block_bytes + window - 1}) AS data)"
    return texts.selectExpr(
        "digest",
        "owner",
        f"inline(transform({offsets_expr}, offset -> {segment_expr}))",
    )


def _deduplicate_into_blocks(
    strings: DataFrame, window: int, block_bytes: int, stack: ExitStack
) -> tuple[DataFrame, dict[str, int]]:
    """Deduplicate on ``data``, keeping the lowest ``owner``, and materialize the result as blocks.

    Also returns metrics for the distinct strings: their count (``rows``), total bytes (``size``) and highest number
    of occurrences (``most_copies``).
    """

    def write_blocks(deduplicated: DataFrame) -> DataFrame:
        return stack.enter_context(
            scratch_table(
                _pack_into_blocks(
                    _split_into_segments(deduplicated, window, block_bytes), block_bytes
                )
            )
        )

    agg_exprs = [
        *sql_to_columns("min(owner) AS owner", "count(1) AS copies"),
        _digest("data").alias("digest"),
    ]
    metric_exprs = {
        "size": "coalesce(sum(length(data)), 0)",
        "most_copies": "coalesce(max(copies), 0)",
    }
    return materialize_with_metrics(
        strings.groupBy("data").agg(*agg_exprs).where("owner IS NOT NULL"),
        write_blocks,
        **metric_exprs,
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, block_bytes: int, bucket_rows: int
) -> tuple[DataFrame, int]:
    """Return each distinct text's ``text_digest``, lowest ``owner``, and ``starts`` and ``ends`` of spans to remove.

    Also returns the row count of the most frequent text.
    """
    with ExitStack() as stack, ExitStack() as staging_stack:
        text_blocks, text_metrics = _deduplicate_into_blocks(
            texts, window, block_bytes, staging_stack
        )
        segments = text_blocks.selectExpr(
            "inline(arrays_zip(digests, owners, offsets)) AS (text_digest, owner, offset)"
        )
        first_owners = stack.enter_context(
            scratch_table(segments.where("offset = 0").drop("offset"))
        )
        candidates = _find_candidate_pieces(
            text_blocks, text_metrics["size"], window, bucket_rows
        )
        pieces = staging_stack.enter_context(scratch_table(candidates))
        piece_blocks, piece_metrics = _deduplicate_into_blocks(
            pieces, window, block_bytes, stack
        )
        piece_metadata = pieces.withColumns(
            {"digest": _digest("data"), "length": F.length("data").cast("long")}
        ).drop("data")
        occurrences = stack.enter_context(scratch_table(piece_metadata))
        staging_stack.close()

        sorter = SuffixSorter(
            piece_blocks,
            piece_metrics["size"],
            piece_metrics["size"] - piece_metrics["rows"] * (window - 1),
            window,
            bucket_rows,
        )
        spans_schema = "digest binary, first_owner long, spans array<struct<start: long, end: long>>"
        with sorter.repeated_windows(
            partial(_spans_by_piece, window=window), spans_schema
        ) as repeated_spans:
            piece_spans = stack.enter_context(scratch_table(repeated_spans))

        # In a piece's first document, remove only the suffix array matches. In later ones, remove the whole piece.
        removed_spans_expr = "inline(if(owner > first_owner, array(struct(0L AS start, length AS end)), spans))"
        spans = (
            lookup(
                occurrences,
                piece_spans,
                ["digest"],
                ["text_digest", "offset"],
                "inner",
                piece_metrics["most_copies"],
            )
            .selectExpr("text_digest", "offset", removed_spans_expr)
            .groupBy("text_digest")
            .agg(
                *sql_to_columns(
                    *(
                        f"sort_array(collect_list(offset + {bound})) AS {bound}s"
                        for bound in ("start", "end")
                    )
                )
            )
            # Merge adjacent or overlapping spans. Both arrays are sorted, so a span ends only at a gap before the next.
            .selectExpr(
                "text_digest",
                "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]) AS starts",
                "filter(ends, (end, i) -> i = size(ends) - 1 OR end < starts[i + 1]) AS ends",
            )
        )
        return (
            materialize(first_owners.join(spans, "text_digest", "left")),
            text_metrics["most_copies"],
        )


def _remove_spans(data: Column, spans: Column) -> Column:
    def concat_retained_bytes(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text_bytes))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "").cast("binary")

    # The one-element array binds the bytes to a lambda variable, so they aren't copied for every retained slice.
    return F.transform(F.array(data), concat_retained_bytes)[0]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a lower integer id.

    Adds ``n_bytes``, ``n_removed``, ``n_spans``, the maximal ``removed_spans`` (UTF-8 offsets, end exclusive) and
    ``kept_bytes``, which is binary because a span may end inside a character. Matches are computed on the original
    input and never cross document boundaries. ``block_bytes`` and ``bucket_rows`` only affect task size.

    Null text is treated as empty, and texts are never truncated. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. Empty input gives empty output. Input columns
    are preserved unless their names collide with an output column.
    """
    if min_bytes < 10:
        raise ValueError(f"min_bytes must be at least 10, not {min_bytes}")
    owner = quoted_col(id_column).cast("long")
    data = to_utf8_bytes(text_column)
    texts = docs.select(owner.alias("owner"), data.alias("data")).where(
        f"length(data) >= {min_bytes}"
    )
    duplicate_spans, max_copies = _find_duplicate_spans(
        texts, min_bytes, block_bytes, bucket_rows
    )
    digest_column, match_column = (
        unique_column_name(docs, name) for name in ("text_digest", "found")
    )
    # Texts too short to match use their id as the join key, so that many empty texts don't create a hot key.
    join_key = F.when(F.length(data) >= min_bytes, _digest(data)).otherwise(
        owner.cast("string").cast("binary")
    )
    spans_by_text = duplicate_spans.selectExpr(
        f"text_digest AS {digest_column}",
        f"struct(owner, starts AS start, ends AS end) AS {match_column}",
    )
    joined = lookup(
        docs.withColumn(digest_column, join_key),
        spans_by_text,
        [digest_column],
        [id_column],
        most_per_key=max_copies,
    )

    n_bytes = F.length(data).cast("long")
    first_owner = F.col(f"{match_column}.owner")
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), n_bytes.alias("end"))
    )
    spans = F.when(owner > first_owner, full_span).when(
        owner == first_owner,
        F.arrays_zip(f"{match_column}.start", f"{match_column}.end"),
    )
    return (
        joined.withColumn("removed_spans", F.coalesce(spans, F.array()))
        .withColumn("kept_bytes", _remove_spans(data, F.col("removed_spans")))
        .withColumns(
            {"n_bytes": n_bytes, "n_removed": n_bytes - F.length("kept_bytes")}
        )
        .withColumn("n_spans", F.size("removed_spans").cast("long"))
        .drop(digest_column, match_column)
    )
