"""Helpers for applying a Python function to DataFrame rows in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from entrylens.functions.sql import identifier

# Python objects use many times the memory of the Arrow data, so convert at most this many bytes at a time.
SLICE_BYTES = 2**20
# The executor and its Python worker each hold off-heap buffers for several copies of a batch.
BATCH_BYTES = 4 * SLICE_BYTES
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, treating dots as literal characters."""
    return F.col(identifier(name))


def text_of(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def to_utf8_bytes(name: str) -> Column:
    """Cast a string column to binary, replacing null with empty bytes."""
    return F.coalesce(quoted_col(name).cast("binary"), F.lit(b""))


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already configures a size.

    The setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of ``batch``, each either a single row or at most ``SLICE_BYTES``."""
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        yield from slices(batch.slice(0, batch.num_rows // 2))
        yield from slices(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in slices(batch):
            yield from zip(*(values.to_pylist() for values in chunk.columns))


def rows_to_arrays(rows: Sequence[tuple], schema: pa.Schema) -> list[pa.Array]:
    return [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def with_computed_columns(
    frame: DataFrame,
    inputs: Sequence[Column],
    row_fn: Callable[..., tuple],
    columns: str,
) -> DataFrame:
    """Append the columns in the DDL string ``columns``, computed by applying ``row_fn`` to each row's ``inputs``.

    Does not shuffle. Existing columns with the same name as a new column are replaced; the others are preserved.
    """
    return with_computed_columns_batched(
        frame, inputs, lambda *values: list(map(row_fn, *values)), columns
    )


def with_computed_columns_batched(
    frame: DataFrame,
    inputs: Sequence[Column],
    batch_fn: Callable[..., Sequence[tuple]],
    columns: str,
) -> DataFrame:
    """Like ``with_computed_columns``, but ``batch_fn`` takes one list of values per input and returns a list of rows."""
    limit_arrow_batch_size(frame.sparkSession)
    new_fields = StructType.fromDDL(columns)
    new_arrow_schema = ddl_to_arrow_schema(columns)
    passthrough_fields = [
        field
        for field in frame.schema
        if field.name.lower() not in map(str.lower, new_fields.names)
    ]
    # Use positional column names internally, so that the caller's names cannot collide or need quoting.
    schema = StructType(
        [
            StructField(f"_{i}", field.dataType)
            for i, field in enumerate([*passthrough_fields, *new_fields])
        ]
    )
    names = schema.names
    num_passthrough = len(passthrough_fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch):
                results = batch_fn(
                    *(values.to_pylist() for values in chunk.columns[num_passthrough:])
                )
                yield pa.record_batch(
                    [
                        *chunk.columns[:num_passthrough],
                        *rows_to_arrays(results, new_arrow_schema),
                    ],
                    names=names,
                )

    indexed_columns = enumerate(
        [*(quoted_col(field.name) for field in passthrough_fields), *inputs]
    )
    result_df = frame.select(
        *(column.alias(f"_{i}") for i, column in indexed_columns)
    ).mapInArrow(process_batches, schema)
    return result_df.toDF(*(field.name for field in (*passthrough_fields, *new_fields)))
