"""Jobs that ingest entries from CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entrylens.checkpoints import materialize, resolve_output_path
from entrylens.operators import deliveries
from entrylens.sources import csv_files, versions
from entrylens.sources.archive import Archive
from entrylens.sources.schemas import ENTRY_COLUMNS


def ingest_export_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV records, write the valid ones as typed rows and quarantine the invalid ones with a reason.

    Every record is returned with its status: ``ok``, ``header``, ``blank``, ``malformed`` or ``bad_id``.
    """
    parsed = materialize(
        deliveries.parse_records(Archive(spark, input_dir).export_records())
    )
    with versions.new_version(
        spark, resolve_output_path(spark, output_dir, "delivery")
    ) as version_dir:
        versions.write_parquet(
            deliveries.get_accepted_records(parsed), f"{version_dir}/entries"
        )
        versions.write_parquet(
            deliveries.get_quarantined_records(parsed), f"{version_dir}/quarantine"
        )
    return parsed.select("record_id", "status", *ENTRY_COLUMNS)


def upsert_export_delivery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery into the stored entry table, keeping the latest record for each entry.

    The first run bootstraps from the entry export; later runs start from the current table version.
    """
    archive = Archive(spark, input_dir)
    table = resolve_output_path(spark, output_dir, "delivered_entries")
    current_version = versions.get_current_version(spark, table)
    entries = (
        spark.read.parquet(f"{current_version}/entries")
        if current_version
        else archive.entries(*ENTRY_COLUMNS[1:])
    )
    parsed = materialize(deliveries.parse_records(archive.export_records()))
    upserted = deliveries.upsert_entries(
        entries, deliveries.get_accepted_records(parsed)
    )
    with versions.new_version(spark, table) as version_dir:
        versions.write_parquet(
            deliveries.get_quarantined_records(parsed), f"{version_dir}/quarantine"
        )
        return versions.write_parquet(upserted, f"{version_dir}/entries")


def entries_csv_roundtrip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the entry export as CSV and read it back. Empty strings become null; all other values are preserved."""
    with versions.new_version(
        spark, resolve_output_path(spark, output_dir, "entry_export")
    ) as version_dir:
        csv_files.write_entry_export(
            Archive(spark, input_dir).entry_rows(), version_dir
        )
    return csv_files.read_entry_export(spark, version_dir)


def load_export_file(spark: SparkSession, file_path: str, table: str) -> DataFrame:
    """Replace the Parquet ``table`` with the entries from a single CSV file of any size, adding ``record_number``."""
    return versions.publish(
        csv_files.read_export_with_record_numbers(spark, file_path), table
    )


def load_entry_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the single file ``journal_entries.csv`` in parallel, keeping each record's place in it."""
    return load_export_file(
        spark,
        f"{input_dir}/journal_entries.csv",
        resolve_output_path(spark, output_dir, "loaded_entries"),
    )
