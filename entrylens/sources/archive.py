"""Readers that load an archive's input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entrylens.operators.skew import SizedTable
from entrylens.sources import csv_files, filesystem, schemas, versions

# Pipeline stages whose neighbor lists a job can request. The last two are also table names.
TAG_NEIGHBOR_LISTS = "closest"
LISTS_WITH_FALLBACK = "lists_with_fallback"
FINAL_LISTS = "final_lists"

# Other tables that jobs publish for the viewer.
RECOMMENDATIONS = "recommendations"
VIEWER_RELEASE = "viewer"
EMOTION_PROFILES = "emotion_profiles"

# Maps each stage to the tables that can hold its lists, and each table to the subfolder within a version.
_LIST_TABLES = {
    LISTS_WITH_FALLBACK: {LISTS_WITH_FALLBACK: ""},
    FINAL_LISTS: {
        FINAL_LISTS: "published",
        RECOMMENDATIONS: "",
        VIEWER_RELEASE: "lists",
    },
}

# Stop words are inlined into the tokenizer expression, so their number is limited.
MAX_STOP_WORDS = 100_000


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, failing fast if a declared column is missing or has the wrong type."""
    schemas.validate_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_raw_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw entry export, including duplicate rows."""
    if _is_csv(path):
        return csv_files.read_entry_export(spark, path)
    return read_validated_parquet(spark, path, schemas.ENTRIES)


def read_emotion_scores(spark: SparkSession, path: str) -> DataFrame:
    if _is_csv(path):
        return csv_files.read_emotion_scores(spark, path)
    scores = spark.read.parquet(path)
    return scores.to(schemas.build_score_schema(scores.columns)).withColumnRenamed(
        "UUID", "uuid"
    )


def read_emotion_categories(spark: SparkSession, path: str) -> DataFrame:
    if _is_csv(path):
        return csv_files.read_emotion_categories(spark, path)
    return read_validated_parquet(spark, path, schemas.EMOTION_CATEGORIES)


def read_facet_tables(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union the per-facet Parquet tables of neighbor lists, casting string or integer ids to long."""
    id_exprs = [
        f"CAST({name} AS long) AS {name}"
        for name in ("internal_id", *schemas.NEIGHBOR_COLUMNS)
    ]
    tables = (
        spark.read.parquet(path).selectExpr(f"'{facet}' AS facet", *id_exprs)
        for facet, path in paths.items()
    )
    return reduce(DataFrame.unionByName, tables)


def read_final_lists(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the lists that the final stage published at ``table_path``, excluding quarantined lists."""
    return spark.read.schema(schemas.NEIGHBOR_LISTS).parquet(
        f"{versions.require_version(spark, table_path)}/published"
    )


def read_stored_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """Read long-format emotion profiles from the versioned CSV table at ``table_path``."""
    return csv_files.read_csv(
        spark, versions.require_version(spark, table_path), schemas.LONG_PROFILES
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read and deduplicate viewer requests."""
    return (
        read_validated_parquet(spark, path, schemas.VIEW_REQUESTS)
        .select("request_id", "internal_id", "facet")
        .distinct()
    )


def deduplicate_entries(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``internal_id``, shuffling only the id and ``columns``. Assumes rows sharing an id are identical."""
    return df.select("internal_id", *columns).dropDuplicates(["internal_id"])


@dataclass(frozen=True)
class Archive:
    """A folder with one ``<table>.parquet`` file or folder per table.

    The entries, the emotion scores and the emotion categories may instead be given as ``<table>.csv``.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        parquet_path, csv_path = (
            f"{self.folder}/{table}.{extension}" for extension in ("parquet", "csv")
        )
        only_csv = not filesystem.exists(
            self.spark, parquet_path
        ) and filesystem.exists(self.spark, csv_path)
        return csv_path if only_csv else parquet_path

    def _published(self, table: str) -> str | None:
        return versions.get_current_version(self.spark, f"{self.folder}/{table}")

    @cached_property
    def _entry_rows(self) -> DataFrame:
        return read_raw_entries(self.spark, self.path("journal_entries"))

    def entry_rows(self) -> DataFrame:
        """Return raw entries, including duplicates. Files are listed once, so a job sees a consistent snapshot."""
        return self._entry_rows

    @cached_property
    def _repeated_ids(self) -> SizedTable | None:
        """Return the duplicated ids, or ``None`` if the export is CSV or so small it needs a shuffle for parallelism."""
        ids = self.entry_rows().select("internal_id")
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            _is_csv(self.path("journal_entries"))
            or ids.rdd.getNumPartitions() <= parallelism
        ):
            return None
        return SizedTable.of(
            ids.groupBy("internal_id").count().where("count > 1").drop("count")
        )

    def entries(self, *columns: str) -> DataFrame:
        """Return ``internal_id`` and ``columns``, deduplicated by id.

        For a large export with few duplicated ids, only the rows with those ids are shuffled.
        """
        df = self.entry_rows().select("internal_id", *columns)
        if not columns or self._repeated_ids is None or not self._repeated_ids.is_small:
            return deduplicate_entries(df, *columns)
        unique_rows, duplicate_rows = (
            self._repeated_ids.attach_to(df, ["internal_id"], how=how)
            for how in ("anti", "semi")
        )
        return unique_rows.unionByName(deduplicate_entries(duplicate_rows, *columns))

    def emotion_scores(self) -> DataFrame:
        return read_emotion_scores(self.spark, self.path("emotion_scores"))

    def emotion_categories(self) -> DataFrame:
        return read_emotion_categories(self.spark, self.path("emotion_categories"))

    def _published_lists(self, stage: str) -> DataFrame | None:
        if stage == TAG_NEIGHBOR_LISTS:
            tables = {
                facet: f"{self.folder}/closest_{facet}" for facet in schemas.FACETS
            }
            if not any(
                versions.get_current_version(self.spark, table)
                for table in tables.values()
            ):
                return None
            folders = {
                facet: versions.require_version(self.spark, table)
                for facet, table in tables.items()
            }
            return read_facet_tables(self.spark, folders)
        subfolders = {
            folder: subfolder
            for table, subfolder in _LIST_TABLES[stage].items()
            if (folder := self._published(table))
        }
        latest = max(
            subfolders,
            key=lambda folder: versions.get_commit_time(self.spark, folder),
            default=None,
        )
        return latest and self.spark.read.schema(schemas.NEIGHBOR_LISTS).parquet(
            f"{latest}/{subfolders[latest]}"
        )

    def stored_neighbors(self, stage: str = FINAL_LISTS) -> DataFrame:
        """Read the latest neighbor lists published by ``stage`` in this folder, ignoring other stages.

        If the stage has published none, fall back to the lists supplied with the archive: the ``stored_neighbors``
        table, or one ``closest_<facet>.parquet`` per facet.
        """
        if (published := self._published_lists(stage)) is not None:
            return published
        if filesystem.exists(self.spark, path := self.path("stored_neighbors")):
            return read_validated_parquet(self.spark, path, schemas.NEIGHBOR_LISTS)
        paths = {facet: self.path(f"closest_{facet}") for facet in schemas.FACETS}
        if not all(filesystem.exists(self.spark, path) for path in paths.values()):
            raise versions.MissingTableError(
                f"{self.folder} has no stored lists, and none from the stage {stage}"
            )
        return read_facet_tables(self.spark, paths)

    def stored_profiles(self) -> DataFrame | None:
        """Read the latest long-format emotion profiles published in this folder, if any."""
        table_path = f"{self.folder}/{EMOTION_PROFILES}"
        return (
            read_stored_profiles(self.spark, table_path)
            if self._published(EMOTION_PROFILES)
            else None
        )

    def export_records(self) -> DataFrame:
        return read_validated_parquet(
            self.spark, self.path("export_records"), schemas.EXPORT_RECORDS
        )

    def revisions(self) -> DataFrame:
        return read_validated_parquet(
            self.spark, self.path("entry_revisions"), schemas.REVISIONS
        )

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("view_requests"))

    def stop_words(self) -> list[str]:
        """Return the archive's stop words, or Spark's default English list if the table is missing."""
        path = self.path("stop_words")
        if not filesystem.exists(self.spark, path):
            return StopWordsRemover.loadDefaultStopWords("english")
        rows = (
            self.spark.read.schema(schemas.STOP_WORDS)
            .parquet(path)
            .take(MAX_STOP_WORDS + 1)
        )
        words = [row.word for row in rows]
        if len(words) > MAX_STOP_WORDS or None in words:
            raise schemas.SchemaError(
                f"{path}: expected at most {MAX_STOP_WORDS} rows, each with a word"
            )
        return words
