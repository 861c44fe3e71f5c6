"""Tests for reading a single CSV file with multiline fields in parallel."""

import csv
import random

import pytest

from entrylens import settings
from entrylens.plans import ingestion
from entrylens.sources import csv_files, csv_records, versions
from entrylens.sources.schemas import ENTRIES, EXPORT_HEADERS, SchemaError
from tests.comparing import assert_tables_equal

HEADER = ",".join(EXPORT_HEADERS)


def make_edge_case_entries(count):
    """Generate synthetic entries from random characters that CSV parsers often mishandle."""
    rng = random.Random(count)
    texts = [
        "".join(rng.choices('"",\\\r\n\n\t #a\0\ufeff\uffffé😀', k=rng.randint(1, 9)))
        for _ in range(count)
    ]
    texts[3:6] = [
        f"\n{HEADER}\n7{',' * 16}\n",
        "a line without a quote\n" * 300,
        "é" * 3000,
    ]
    return [
        (rng.randrange(50), text, 7, *[None] * 8, f" {text} ", *[None] * 4, text)
        for text in texts
    ]


def write_file(path, rows, line_ending="\n", headers=tuple(EXPORT_HEADERS)):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_ending).writerows([headers, *rows])
    return str(path)


@pytest.mark.parametrize(
    "split_bytes, batch_rows, ending",
    [(701, 10_000, "\n"), (4999, 3, "\r\n"), (10**8, 7, "\n")],
)
def test_preserves_record_content_and_numbering_across_split_boundaries(
    spark, tmp_path, configure, split_bytes, batch_rows, ending
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", 4)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rows = make_edge_case_entries(300)
    write_file(tmp_path / "journal_entries.csv", rows, ending)
    loaded_df = ingestion.load_entry_export(spark, str(tmp_path), str(tmp_path))
    assert sorted(map(tuple, loaded_df.collect())) == [
        (number, *row) for number, row in enumerate(rows, 1)
    ]
    assert versions.read_current(spark, f"{tmp_path}/loaded_entries").count() == 300


def test_parallel_read_of_large_files_matches_whole_file_read(
    spark, tmp_path, configure
):
    for count in (2000, 10):
        reversed_column_rows = [row[::-1] for row in make_edge_case_entries(count)]
        write_file(
            tmp_path / f"{count}.csv",
            reversed_column_rows,
            headers=[*EXPORT_HEADERS][::-1],
        )
    expected = csv_files.read_entry_export(spark, str(tmp_path)).toArrow()
    configure(settings.WHOLE_FILE_BYTES.key, 50_000)
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    entries = csv_files.read_entry_export(spark, str(tmp_path))
    entries = entries.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert_tables_equal(entries.drop_columns("task"), expected)
    assert max(entries["task"].value_counts().field("counts").to_pylist()) < 2000 / 4


@pytest.mark.parametrize("split_bytes", [2, 100])
def test_skips_blank_lines_and_allows_missing_trailing_newline(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    (tmp_path / "short.csv").write_text('\ufeffa,b\n\n\r\n1,"x\n\ny"')
    records_df = csv_records.read_records(spark, f"{tmp_path}/short.csv").drop("file")
    assert sorted(records_df.collect()) == [(0, "a,b"), (1, '1,"x\n\ny"')]


@pytest.mark.parametrize(
    "text, error, message",
    [
        (f'{HEADER}\n1,"cut off\n', SchemaError, "inside quotes"),
        ("Internal ID,People\n1,Ada\n", SchemaError, "Topics"),
        (f"{HEADER}\n1,too few\n", Exception, "Record 1 of .* is malformed"),
        (f'{HEADER}\n1,a "b" c{"," * 15}\n', Exception, "Record 1 of .* is malformed"),
        (f"{HEADER}\nno id{',' * 16}\n", Exception, "CAST_INVALID_INPUT"),
    ],
)
def test_rejects_malformed_file_without_publishing_version(
    spark, tmp_path, text, error, message
):
    (tmp_path / "damaged.csv").write_text(text)
    with pytest.raises(error, match=message):
        ingestion.load_export_file(
            spark, f"{tmp_path}/damaged.csv", f"{tmp_path}/entries"
        )
    assert versions.get_current_version(spark, f"{tmp_path}/entries") is None


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "one.csv", [])
    write_file(tmp_path / "other.csv", [], headers=sorted(EXPORT_HEADERS))
    with pytest.raises(Exception, match="another header"):
        csv_files.read_export_with_record_numbers(spark, str(tmp_path)).collect()


def test_entry_export_round_trip(spark, tmp_path):
    entries_df = spark.createDataFrame(make_edge_case_entries(3000), ENTRIES)
    csv_files.write_entry_export(entries_df, f"{tmp_path}/export")
    assert_tables_equal(
        csv_files.read_export_with_record_numbers(spark, f"{tmp_path}/export").drop(
            "record_number"
        ),
        entries_df,
    )
