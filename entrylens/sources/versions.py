"""Replace stored tables atomically, so readers never see a partial write.

Each write goes to a new ``v<number>-<token>`` folder and commits by creating an empty ``_COMMITTED`` marker there.
Readers use the latest committed version. No rename is needed, so this also works on object stores, and a job can
safely read the table it is replacing. Older versions are retained; ``list_superseded_versions`` lists those that can
be deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entrylens.sources import filesystem

COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME = re.compile(r"v(\d{10})-[0-9a-f]+")


class MissingTableError(FileNotFoundError):
    """Raised when a table has no committed version."""


def list_version_attempts(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Return the number and folder of every version, committed or not, newest first."""
    matches = filter(
        None,
        map(_VERSION_NAME.fullmatch, reversed(filesystem.list_children(spark, table))),
    )
    return [(int(match[1]), f"{table}/{match[0]}") for match in matches]


def is_committed(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, f"{folder}/{COMMIT_MARKER}")


def get_current_version(
    spark: SparkSession, table: str, before_version: float = inf
) -> str | None:
    """Return the folder of the latest committed version below ``before_version``, or ``None`` if there is none."""
    candidates = (
        folder
        for version, folder in list_version_attempts(spark, table)
        if version < before_version
    )
    return next((folder for folder in candidates if is_committed(spark, folder)), None)


def has_version(spark: SparkSession, table: str, number: int) -> bool:
    return any(
        is_committed(spark, folder)
        for version, folder in list_version_attempts(spark, table)
        if version == number
    )


def get_commit_time(spark: SparkSession, folder: str) -> int:
    return filesystem.get_modification_time(spark, f"{folder}/{COMMIT_MARKER}")


def require_version(
    spark: SparkSession, table: str, before_version: float = inf
) -> str:
    folder = get_current_version(spark, table, before_version)
    if folder is None:
        raise MissingTableError(f"{table} has no completely written version")
    return folder


def list_superseded_versions(spark: SparkSession, table: str) -> list[str]:
    """Return the folders older than the current version, so the table owner can apply a retention policy."""
    current_folder = get_current_version(spark, table)
    return [
        folder
        for _, folder in list_version_attempts(spark, table)
        if current_folder and folder < current_folder
    ]


@contextmanager
def new_version(
    spark: SparkSession, table: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new version folder and commit it atomically if the block exits without an exception."""
    if number is None:
        number = (
            max(
                (version for version, _ in list_version_attempts(spark, table)),
                default=0,
            )
            + 1
        )
    folder = f"{table}/v{number:010d}-{uuid.uuid4().hex[:12]}"
    yield folder
    filesystem.touch(spark, f"{folder}/{COMMIT_MARKER}")


def write_parquet(
    df: DataFrame,
    folder: str,
    sort_by: Sequence[str] = (),
    split_by: str | None = None,
    mode: str = "error",
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads the written files.

    ``sort_by`` sorts rows globally, so that filters on those columns can skip most files.
    ``split_by`` is a non-null string column to partition by; each partition can be read as a separate table.
    """
    partition_cols = [split_by] if split_by else []
    sorted_df = df.orderBy(*partition_cols, *sort_by) if sort_by else df
    sorted_df.write.parquet(
        folder, mode, partitionBy=partition_cols or None, compression=compression
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    # Spark reads an empty-string partition value back as null.
    return (
        stored_df.fillna("", partition_cols).select(*df.columns)
        if partition_cols
        else stored_df
    )


def publish(
    df: DataFrame, table: str, sort_by: Sequence[str] = (), split_by: str | None = None
) -> DataFrame:
    """Atomically replace ``table`` with ``df`` and return a DataFrame that reads the new version."""
    with new_version(df.sparkSession, table) as folder:
        return write_parquet(df, folder, sort_by, split_by)


def read_or_publish(
    spark: SparkSession, table: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read ``table``, building and publishing it first if it has no version yet."""
    folder = get_current_version(spark, table)
    return spark.read.parquet(folder) if folder else publish(build(), table)


def publish_by_facet(df: DataFrame, table: str) -> DataFrame:
    """Publish all facets atomically, partitioned by facet and sorted by entry id."""
    return publish(df, table, sort_by=["internal_id"], split_by="facet")


def read_current(spark: SparkSession, table: str, subtable: str = "") -> DataFrame:
    """Read the current version of ``table``, or the named ``subtable`` of a version that holds several tables."""
    return spark.read.parquet(f"{require_version(spark, table)}/{subtable}")


def read_or_empty(
    spark: SparkSession, table: str, schema: StructType | str
) -> DataFrame:
    """Read the current version of ``table``, or return an empty DataFrame if it has no version yet."""
    folder = get_current_version(spark, table)
    return spark.read.schema(schema).parquet(*([folder] if folder else []))
