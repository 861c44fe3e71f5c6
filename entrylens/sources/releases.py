"""Publish table releases with a retention policy that keeps only the most recent ones.

A release is a version as defined in ``versions``, so readers see either the old release or the new one, never a mix.
An expired release is deleted after the new one is committed, and only if this process wrote it. Pre-existing releases
are reported instead, because a folder's name doesn't prove who created it or what has been added to it since.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entrylens.sources import versions
from entrylens.sources.filesystem import ManagedFolder

_log = logging.getLogger(__name__)
_written: dict[str, ManagedFolder] = {}


@dataclass(frozen=True)
class PublishResult:
    """The new release's folder, and the expired releases that were ``removed`` or ``left`` for manual cleanup."""

    folder: str
    removed: list[str]
    left: list[str]


def _committed(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    return [
        release
        for release in versions.list_version_attempts(spark, table)
        if versions.is_committed(spark, release[1])
    ]


def publish(
    df: DataFrame,
    table: str,
    keep_releases: int,
    sort_by: Sequence[str] = (),
    split_by: str | None = None,
) -> PublishResult:
    """Publish ``df`` as the current release of ``table`` and expire all but the latest ``keep_releases`` releases.

    Older uncommitted writes don't count as releases and also expire.
    """
    if keep_releases < 1:
        raise ValueError(f"keep_releases must be at least 1, not {keep_releases}")
    spark = df.sparkSession
    with versions.new_version(spark, table) as folder:
        _written[folder] = ManagedFolder(spark, folder)
        versions.write_parquet(df, folder, sort_by, split_by, mode="append")

    retained = {path for _, path in _committed(spark, table)[:keep_releases]}
    expired = [
        path
        for _, path in versions.list_version_attempts(spark, table)
        if path < folder and path not in retained
    ]
    removed, skipped = (
        [path for path in expired if (path in _written) == is_managed]
        for is_managed in (True, False)
    )
    for path in removed:
        # Delete the commit marker first so that readers ignore a partially deleted release.
        _written[path].remove(versions.COMMIT_MARKER)
        _written.pop(path).remove()
    if skipped:
        _log.warning(
            "%d expired releases are from earlier runs and stay, up to %s",
            len(skipped),
            skipped[0],
        )
    return PublishResult(folder, removed, skipped)


def read_all_releases(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Union all committed releases, with ``release_number`` as the first column and ``is_current`` as the last."""
    current_folder = versions.require_version(spark, table)

    def read_release(number: int, folder: str) -> DataFrame:
        df = spark.read.schema(schema).parquet(folder)
        return df.selectExpr(
            f"{number} AS release_number",
            *schema.names,
            f"{folder == current_folder} AS is_current",
        )

    return reduce(
        DataFrame.union,
        (read_release(*release) for release in _committed(spark, table)),
    )
