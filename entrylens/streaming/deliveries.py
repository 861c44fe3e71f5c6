"""Streaming jobs for incoming entries, emotion scores and viewer requests."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entrylens.checkpoints import (
    create_application_dir,
    materialize,
    resolve_output_path,
)
from entrylens.functions.sql import sql_to_columns
from entrylens.operators import cards, deliveries, emotions
from entrylens.operators.emotions import PROFILE_COLUMNS, EntryScores
from entrylens.plans.inputs import load_display_entries, load_display_profiles
from entrylens.sources import filesystem, schemas, versions
from entrylens.sources.archive import Archive
from entrylens.sources.batches import BatchTable, SnapshotTable
from entrylens.sources.buckets import BucketedTable
from entrylens.streaming.runner import has_files, read_stream, run_batches

_STATUS_COUNT_COLUMNS = {status: f"{status}_records" for status in deliveries.STATUSES}
_PROFILE_SCHEMA = ", ".join(f"{column} double" for column in PROFILE_COLUMNS)
# Each emotion is a column in the score table, which limits how many there can be.
_MAX_EMOTIONS = 10_000


def _count_statuses_by_file(parsed: DataFrame) -> DataFrame:
    count_exprs = (
        f"count_if(status = '{status}') AS {column}"
        for status, column in _STATUS_COUNT_COLUMNS.items()
    )
    return parsed.groupBy("file_name").agg(*sql_to_columns(*count_exprs))


def _merge_status_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("file_name").agg(
        *sql_to_columns(
            *(f"sum({name}) AS {name}" for name in _STATUS_COUNT_COLUMNS.values())
        )
    )


def stream_export_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV records as they arrive, quarantine invalid ones, and return status and entry counts per file."""
    folder = resolve_output_path(spark, output_dir, "live_deliveries")
    parsed = deliveries.parse_records(
        read_stream(Archive(spark, input_dir), "export_records", schemas.EXPORT_RECORDS)
    )
    entries = BatchTable(
        spark, f"{folder}/entries", deliveries.get_accepted_records(parsed).schema
    )
    quarantine = BatchTable(
        spark, f"{folder}/quarantine", deliveries.get_quarantined_records(parsed).schema
    )
    status_counts = BatchTable(
        spark,
        f"{folder}/tallies",
        _count_statuses_by_file(parsed).schema,
        _merge_status_counts,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = materialize(batch_df)
        entries.add(batch_id, deliveries.get_accepted_records(records))
        quarantine.add(batch_id, deliveries.get_quarantined_records(records))
        status_counts.add(batch_id, _count_statuses_by_file(records))

    run_batches(parsed, folder, process_batch)
    entry_counts = (
        entries.read()
        .groupBy("file_name")
        .agg(F.expr("count(DISTINCT internal_id) AS entry_count"))
    )
    return (
        status_counts.read()
        .join(entry_counts, "file_name", "left")
        .fillna(0, ["entry_count"])
    )


def _get_or_create_score_schema(
    archive: Archive, folder: str, names: Sequence[str] | None
) -> StructType:
    """Return the stream's schema, which is fixed on the first run because running sums are stored by position."""
    spark, table = archive.spark, f"{folder}/schema"
    if versions.get_current_version(spark, table) is None:
        if names is None and has_files(archive, "emotion_scores"):
            schema = archive.emotion_scores().schema
        else:
            emotion_rows = (
                archive.emotion_categories()
                .select("emotion")
                .distinct()
                .take(_MAX_EMOTIONS + 1)
            )
            if len(emotion_rows) > _MAX_EMOTIONS:
                raise schemas.SchemaError(
                    f"Expected at most {_MAX_EMOTIONS} emotions in the category table"
                )
            schema = schemas.build_score_schema(
                ["uuid", *(names or sorted(row.emotion for row in emotion_rows))]
            )
        with versions.new_version(spark, table) as version_folder:
            filesystem.write_text(spark, f"{version_folder}/schema.json", schema.json())
    schema_json = filesystem.read_text(
        spark, f"{versions.require_version(spark, table)}/schema.json"
    )
    schema = StructType.fromJson(json.loads(schema_json))
    if names and {"uuid", *names} != set(schema.names):
        raise schemas.SchemaError(
            f"The stream in {folder} was started with the columns {', '.join(schema.names)}"
        )
    return schema


def stream_emotion_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    emotion_names: Sequence[str] | None = None,
) -> DataFrame:
    """Update the stored emotion profiles as new scores arrive.

    ``emotion_names`` declares the score columns. If omitted, they are inferred from the existing score files, or from
    the category table if no files have arrived yet. A new minimum or maximum rescales every entry, so the state holds
    only running sums per uuid, and each micro-batch recomputes all profiles from them.
    """
    archive = Archive(spark, input_dir)
    folder = resolve_output_path(spark, output_dir, "live_profiles")
    stream = read_stream(
        archive,
        "emotion_scores",
        _get_or_create_score_schema(archive, folder, emotion_names),
    )
    emotion_cols = emotions.get_emotion_columns(stream)
    categories = archive.emotion_categories()
    uuid_owners = materialize(emotions.resolve_uuid_owners(archive.entry_rows()))
    merge_totals = partial(emotions.merge_totals, emotion_count=len(emotion_cols))
    totals = BatchTable(
        spark,
        f"{folder}/totals",
        emotions.compute_score_totals(stream).schema,
        merge_totals,
    )
    profiles = SnapshotTable(spark, f"{folder}/profiles")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(batch_id, emotions.compute_score_totals(batch_df))
        profiles.replace(
            batch_id,
            lambda: EntryScores.from_totals(
                uuid_owners, totals.read(), emotion_cols
            ).profiles(categories),
        )

    run_batches(stream, folder, process_batch)
    return versions.read_or_empty(
        spark, profiles.path, f"internal_id long, score_rows long, {_PROFILE_SCHEMA}"
    )


def stream_card_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one response per viewer request: the entry's display fields, its profile and its three stored neighbors.

    Each run buckets the entries and neighbor lists once, so a micro-batch reads only the requested rows.
    """
    archive = Archive(spark, input_dir)
    folder = resolve_output_path(spark, output_dir, "card_requests")

    def write_bucketed(df: DataFrame) -> BucketedTable:
        return BucketedTable(spark, create_application_dir(spark)).create_once(
            lambda: df, archive.entry_rows().count
        )

    entries = write_bucketed(
        load_display_entries(archive).join(
            load_display_profiles(archive), "internal_id", "left"
        )
    )
    neighbors = write_bucketed(archive.stored_neighbors())
    text_ddl = ", ".join(f"{field} string" for field in schemas.FIELDS)
    neighbor_ddl = ", ".join(
        f"{column} long" for column in schemas.NEIGHBOR_COLUMNS[1:]
    )
    schema = f"request_id long, internal_id long, found boolean, {text_ddl}, {_PROFILE_SCHEMA}, {neighbor_ddl}"
    responses = BatchTable(spark, f"{folder}/answers", schema)
    stream = read_stream(
        archive, "view_requests", schemas.VIEW_REQUESTS
    ).dropDuplicates(["request_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = materialize(batch_df)
        responses.add(
            batch_id,
            cards.requested_cards(
                requests, entries.matching(requests), neighbors.matching(requests)
            ),
        )

    run_batches(stream, folder, process_batch)
    return responses.read()
