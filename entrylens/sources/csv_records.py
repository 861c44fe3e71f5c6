"""Split CSV files into records using multiple tasks per file, even when quoted fields contain line breaks.

A line feed ends a record if and only if an even number of quotes precede it in the file; doubled quotes don't affect
the parity. Spark divides a file into input *splits* of whole lines. A first scan counts each split's quotes, and the
records that end in it for both possible start states: outside or inside quotes. Prefix sums over these statistics give
each split its actual start state and record offset, so it can assemble its records independently.

Only fragments of records that cross split boundaries are shuffled. Extracting them requires a separate scan.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.sources.schemas import SchemaError

# Serialize this module with its tasks, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An input split: (file path, start byte offset, length in bytes).
Split = tuple[str, int, int]

_SPLIT_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS start",
    "_metadata.file_block_length AS length",
)
_FRAGMENT_SCHEMA = "file string, start long, record_number long, record binary"


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Group a task's lines by split, returning each split with an iterator over its batches of lines."""

    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in batches:
            run_ends = np.union1d(
                *(
                    pc.run_end_encode(batch[name]).run_ends.to_numpy()
                    for name in ("file", "start")
                )
            )
            for start, end in pairwise([0, *run_ends.tolist()]):
                yield tuple(
                    column[start].as_py() for column in batch.columns[:3]
                ), batch["line"][start:end]

    return (
        (split, map(itemgetter(1), chunks))
        for split, chunks in groupby(iter_chunks(), itemgetter(0))
    )


def _ends_inside_quotes(lines: pa.Array, starts_in_quotes: bool) -> np.ndarray:
    return (
        np.cumsum(pc.count_substring(lines, '"').to_numpy()) + starts_in_quotes
    ) % 2 == 1


def _is_non_empty(lines: pa.Array) -> np.ndarray:
    return ~pc.is_in(lines, pa.array([b"", b"\r"], lines.type)).to_numpy(
        zero_copy_only=False
    )


def _compute_split_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's quote parity and its counts of non-empty lines ending at even and odd cumulative parity."""
    for (file, start, length), chunks in _group_by_split(batches):
        is_odd, end_counts = False, np.zeros(2, np.int64)
        for lines in chunks:
            parity = _ends_inside_quotes(lines, is_odd)
            is_odd = bool(parity[-1])
            end_counts = end_counts + np.bincount(
                parity[_is_non_empty(lines)], minlength=2
            )
        stats = {
            "file": file,
            "start": start,
            "length": length,
            "is_odd": is_odd,
            "ends": end_counts,
        }
        yield pa.RecordBatch.from_pylist([stats])


def _compute_split_start_states(lines: DataFrame) -> dict[Split, tuple[bool, int]]:
    """Per split: whether it starts inside quotes, and the number of the record that it starts in."""
    stats = lines.mapInArrow(
        _compute_split_stats,
        "file string, start long, length long, is_odd boolean, ends array<long>",
    )
    states = {}
    for file, splits in groupby(sorted(stats.collect()), itemgetter(0)):
        in_quotes, record_count = False, 0
        for split in splits:
            states[split[:3]] = in_quotes, record_count
            in_quotes, record_count = (
                in_quotes != split.is_odd,
                record_count + split.ends[in_quotes],
            )
        if in_quotes:
            raise SchemaError(f"{file} ends inside quotes")
    return states


def _pieces(
    batches: Iterable[pa.RecordBatch], states: Mapping[Split, tuple], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete records if ``whole`` is true, otherwise its fragments of cross-split records."""

    def join_lines(
        lines: pa.Array, offsets: np.ndarray, first_number: int
    ) -> pa.RecordBatch:
        lines_by_record = pa.ListArray.from_arrays(offsets.astype(np.int32), lines)
        records = pc.binary_join(lines_by_record, pa.scalar(b"\n", lines.type))
        metadata = {
            "file": pa.repeat(split[0], len(records)),
            "start": pa.repeat(split[1], len(records)),
        }
        return pa.record_batch(
            {
                **metadata,
                "record_number": first_number + np.arange(len(records)),
                "record": records,
            }
        )

    for split, chunks in _group_by_split(batches):
        if split not in states:
            raise RuntimeError(
                f"{split[0]} has changed, or is divided differently, since its quotes were counted"
            )
        (in_quotes, record_number), pending_lines = states[split], []
        is_continuation = in_quotes
        for lines in chunks:
            parity = _ends_inside_quotes(lines, in_quotes)
            record_ends, lines = np.flatnonzero(
                ~parity & _is_non_empty(lines)
            ), pa.concat_arrays([*pending_lines, lines])
            offsets = np.concatenate([[0], len(lines) - len(parity) + 1 + record_ends])
            fragment_count = int(is_continuation and len(offsets) > 1)
            yield join_lines(
                lines,
                offsets[fragment_count:] if whole else offsets[: fragment_count + 1],
                record_number + fragment_count * whole,
            )
            in_quotes = bool(parity[-1])
            is_continuation = is_continuation and not fragment_count
            record_number = record_number + len(offsets) - 1
            pending_lines = [lines[offsets[-1] :]]
        if in_quotes and not whole:
            yield join_lines(
                pending_lines[0], np.array([0, len(pending_lines[0])]), record_number
            )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` as text, with its ``file`` and its 0-based ``record_number`` within that file.

    Quoting must follow RFC 4180, and a file that ends inside quotes raises ``SchemaError``. Records end with LF or
    CRLF. Empty lines between records are skipped. A compressed file is read as a single split. The driver stores two
    numbers per split.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        *_SPLIT_COLUMNS, "binary(value) AS line"
    )
    states = spark.sparkContext.broadcast(_compute_split_start_states(lines))
    complete_records = lines.mapInArrow(
        lambda batches: _pieces(batches, states.value, whole=True), _FRAGMENT_SCHEMA
    )
    fragments = lines.mapInArrow(
        lambda batches: _pieces(batches, states.value, whole=False), _FRAGMENT_SCHEMA
    )
    sorted_fragments_sql = (
        "sort_array(collect_list(struct(start, string(record) AS piece))).piece"
    )
    reassembled = fragments.groupBy("file", "record_number").agg(
        F.expr(f"array_join({sorted_fragments_sql}, '\\n') AS record")
    )
    records = complete_records.selectExpr(
        "file", "record_number", "string(record)"
    ).union(reassembled)
    return records.withColumn("record", F.btrim("record", F.lit("\r\n")))
