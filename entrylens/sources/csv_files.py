"""CSV readers and writers for the entry export, the emotion scores and the category table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from entrylens import settings
from entrylens.checkpoints import materialize
from entrylens.functions.records import (
    is_well_formed,
    extract_raw_fields,
    unquote_field,
)
from entrylens.functions.sql import string_array
from entrylens.sources import csv_records, filesystem, schemas

# Quotes are escaped by doubling them, so a backslash is an ordinary character. Whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# charToEscapeQuoteEscaping defaults to NUL, which would make the reader drop NUL characters from the data.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder. Nulls and empty strings are both written as empty fields."""
    frame.write.csv(folder, emptyValue="", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files strictly: every file's header must match ``schema`` and every record must parse.

    Records may span lines, so Spark reads each file in one task. Use ``read_csv_with_record_numbers`` to read a large
    file in parallel.
    """
    return spark.read.csv(path, schema, enforceSchema=False, **_READ_OPTIONS)


def read_csv_with_record_numbers(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like ``read_csv``, but read each file in parallel and add a per-file ``record_number``, starting at 1."""
    is_data_record = f"""CASE
        WHEN record_number = 0 AND transform(fields, field -> {unquote_field("field")}) != {string_array(schema.names)}
            THEN raise_error(concat(file, ' has another header'))
        WHEN NOT {is_well_formed("record", "fields", len(schema))}
            THEN raise_error(concat('Record ', record_number, ' of ', file, ' is malformed'))
        ELSE record_number > 0 END"""
    field_exprs = (unquote_field(f"fields[{index}]") for index in range(len(schema)))
    casts = (
        f"CAST(nullif({expr}, '') AS {field.dataType.simpleString()})"
        for expr, field in zip(field_exprs, schema)
    )
    # Exploding a single-element array blocks predicate pushdown, which would repeat the parsing in the filter.
    return (
        csv_records.read_records(spark, path)
        .selectExpr("*", f"explode(array({extract_raw_fields('record')})) AS fields")
        .where(is_data_record)
        .selectExpr("record_number", *casts)
        .toDF("record_number", *schema.names)
    )


def _read_headers(spark: SparkSession, path: str) -> list[str]:
    return spark.read.csv(path, **_READ_OPTIONS).columns


def write_entry_export(entries: DataFrame, folder: str) -> None:
    write_csv(
        entries.select(*schemas.ENTRY_COLUMNS).toDF(*schemas.EXPORT_HEADERS), folder
    )


def write_single_file_export(entries: DataFrame, folder: str) -> None:
    """Write the entries to one file, sorted by id. The sort runs in parallel, and one task streams out the result."""
    write_entry_export(materialize(entries.orderBy("internal_id")).coalesce(1), folder)


def _build_export_schema(spark: SparkSession, path: str) -> StructType:
    headers = _read_headers(spark, path)
    missing = [header for header in schemas.EXPORT_HEADERS if header not in headers]
    if missing:
        raise schemas.SchemaError(f"{path}: missing headers {', '.join(missing)}")
    header_types = {
        header: schemas.ENTRIES[name].dataType
        for header, name in schemas.EXPORT_HEADERS.items()
    }
    return StructType(
        [
            StructField(header, header_types.get(header, header_types["Name"]))
            for header in headers
        ]
    )


def read_export_with_record_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_entry_export``, with a leading ``record_number`` column: the entry's 1-based position in its file."""
    df = read_csv_with_record_numbers(spark, path, _build_export_schema(spark, path))
    return df.select("record_number", *schemas.EXPORT_HEADERS).toDF(
        "record_number", *schemas.ENTRY_COLUMNS
    )


def read_entry_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export using the table's column names and types. Its 17 headers may appear in any order.

    If any file is too large for one task, the files are split across multiple tasks.
    """
    if any(
        size > settings.WHOLE_FILE_BYTES.of(spark)
        for _, size, _ in filesystem.list_data_files(spark, path)
    ):
        return read_export_with_record_numbers(spark, path).drop("record_number")
    df = read_csv(spark, path, _build_export_schema(spark, path))
    return df.select(*schemas.EXPORT_HEADERS).toDF(*schemas.ENTRY_COLUMNS)


def read_emotion_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the scorer's output files. Every column other than UUID is an emotion score."""
    return read_csv(
        spark, path, schemas.build_score_schema(_read_headers(spark, path))
    ).withColumnRenamed("UUID", "uuid")


def read_emotion_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-column file as emotion and category, regardless of its header names."""
    df = spark.read.csv(path, **_READ_OPTIONS)
    if len(df.columns) != 2:
        raise schemas.SchemaError(
            f"{path}: expected an emotion and a category column, found {df.columns}"
        )
    return df.toDF(*schemas.EMOTION_CATEGORIES.names)
