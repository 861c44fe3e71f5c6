"""A bucketed entry table for streaming lookups and upserts, whose cost scales with batch size rather than table size."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from math import ceil, inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entrylens import settings
from entrylens.functions.sql import array_expr
from entrylens.operators.skew import SizedTable, top_k_per_group
from entrylens.sources import filesystem, versions

_LAYOUT_FILE = "_LAYOUT.json"
_MIN_BUCKETS = 8
# A bucket is compacted once its deltas exceed the maximum ratio of its rows. To account for file open overhead,
# each delta counts as at least the minimum ratio of a full bucket.
_MAX_DELTA_RATIO = 0.25
_MIN_DELTA_RATIO = 0.01
# Number of recent versions whose files are retained for in-flight readers.
_READABLE_VERSIONS = 4


@dataclass(frozen=True)
class _Manifest:
    """The table schema and the versions that hold each bucket's data.

    ``homes`` holds each bucket's base version: its last full rewrite, or ``None`` if it was empty then.
    ``deltas`` lists the (bucket, version, row count) of every change since.
    """

    schema: dict
    homes: list[str | None]
    bucket_rows: float = 0
    deltas: list[tuple[int, str, float]] = field(default_factory=list)

    @property
    def bucket(self) -> str:
        return f"pmod(xxhash64(internal_id), {len(self.homes)})"

    @property
    def used_versions(self) -> set[str]:
        return {*filter(None, self.homes), *(version for _, version, _ in self.deltas)}


class BucketedTable:
    """A versioned merge-on-read table, hash-bucketed by ``internal_id``.

    Each version stores only what it changed and references earlier versions for the rest. A change to a bucket is
    a *delta* of full rows, which supersede earlier rows with the same ids on read. Version 0 is the initial load.
    Readers see only committed versions, so they can read while a stream writes. Versions written by this instance
    are deleted once no recent version references them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._written: dict[str, filesystem.ManagedFolder] = {}
        self._in_use: deque[set[str]] = deque(maxlen=_READABLE_VERSIONS)

    def create_once(
        self,
        build_df: Callable[[], DataFrame],
        entry_count: Callable[[], int],
        size: Callable[[], int] = lambda: 0,
    ) -> BucketedTable:
        """Create the table from ``build_df`` if it does not exist. ``size`` (in bytes) adds buckets for large rows."""
        if versions.get_current_version(self.spark, self.path) is None:
            df, num_entries = build_df(), entry_count()
            buckets_by_size = size() / settings.BUCKET_BYTES.of(self.spark)
            num_buckets = ceil(
                max(
                    _MIN_BUCKETS,
                    num_entries / settings.BUCKET_ENTRIES.of(self.spark),
                    buckets_by_size,
                )
            )
            self._write(
                0,
                _Manifest(
                    df.schema.jsonValue(),
                    [None] * num_buckets,
                    num_entries / num_buckets,
                ),
                df,
                range(num_buckets),
            )
        return self

    def read(self) -> DataFrame:
        manifest = self._layout()
        return self._read(manifest, range(len(manifest.homes)))

    def matching(self, keys: DataFrame, before: float = inf) -> DataFrame:
        """Look up the ids in ``keys`` in the latest version below ``before``, reading only their buckets."""
        manifest = self._layout(before)
        ids = SizedTable.of(keys.select("internal_id").distinct())
        return ids.attach_to(
            self._read(manifest, self._touched(manifest, ids.frame)),
            ["internal_id"],
            how="left_semi",
        )

    def update(
        self,
        version_number: int,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert rows as version ``version_number``, unless that version exists. Requires one row per id.

        ``transform`` receives the rows with the ids in ``keys``, and possibly others. It may update or insert rows
        with those ids, and must return all other rows unchanged.
        """
        if versions.has_version(self.spark, self.path, version_number):
            return
        manifest = self._layout(version_number)
        min_delta_rows = _MIN_DELTA_RATIO * settings.BUCKET_ENTRIES.of(self.spark)
        new_delta_rows = {
            bucket: max(count, min_delta_rows)
            for bucket, count in self._touched(manifest, keys).items()
        }
        total_delta_rows = dict(new_delta_rows)
        for bucket, _, count in manifest.deltas:
            if bucket in total_delta_rows:
                total_delta_rows[bucket] += count
        rewrite_buckets = {
            bucket
            for bucket, count in total_delta_rows.items()
            if count > _MAX_DELTA_RATIO * manifest.bucket_rows
        }
        append_counts = {
            bucket: count
            for bucket, count in new_delta_rows.items()
            if bucket not in rewrite_buckets
        }
        existing_rows = self._read(manifest, rewrite_buckets)
        if append_counts:
            existing_rows = existing_rows.unionByName(
                self.matching(
                    keys.where(F.expr(manifest.bucket).isin(*append_counts)),
                    version_number,
                )
            )
        self._write(
            version_number,
            manifest,
            transform(existing_rows),
            rewrite_buckets,
            append_counts,
        )

    def superseded_versions(self) -> list[str]:
        """List older versions that are no longer referenced by any bucket, for the caller's retention policy."""
        referenced = {
            f"{self.path}/{version}" for version in self._layout().used_versions
        }
        return [
            folder
            for folder in versions.list_superseded_versions(self.spark, self.path)
            if folder not in referenced
        ]

    def _layout(self, before: float = inf) -> _Manifest:
        folder = versions.require_version(self.spark, self.path, before)
        return _Manifest(
            **json.loads(filesystem.read_text(self.spark, f"{folder}/{_LAYOUT_FILE}"))
        )

    @staticmethod
    def _touched(manifest: _Manifest, keys: DataFrame) -> dict[int, int]:
        """Count the rows of ``keys`` per bucket, omitting buckets with none."""
        return dict(keys.groupBy(F.expr(manifest.bucket)).count().collect())

    def _read(self, manifest: _Manifest, buckets: Collection[int]) -> DataFrame:
        def read_partitions(partitions: list[tuple[int, str]]) -> DataFrame:
            folders = (
                f"{self.path}/{version}/bucket={bucket}"
                for bucket, version in partitions
            )
            return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
                *folders
            )

        base_rows = read_partitions(
            [
                (bucket, manifest.homes[bucket])
                for bucket in buckets
                if manifest.homes[bucket]
            ]
        )
        deltas = [
            (bucket, version)
            for bucket, version, _ in manifest.deltas
            if bucket in buckets
        ]
        if not deltas:
            return base_rows
        changes = read_partitions(deltas).selectExpr(
            "*", "_metadata.file_path AS __file"
        )
        latest_changes = top_k_per_group(
            changes, ["internal_id"], "__file DESC", 1, "__place"
        ).select(*base_rows.columns)
        return latest_changes.unionByName(
            base_rows.join(changes.select("internal_id"), "internal_id", "left_anti")
        )

    def _write(
        self,
        version_number: int,
        manifest: _Manifest,
        rows: DataFrame,
        rewrite_buckets: Collection[int],
        append_counts: Mapping[int, float] | None = None,
    ) -> None:
        append_counts, base_versions = append_counts or {}, list(manifest.homes)
        # Assign each bucket its own partition. Hash partitioning would send several buckets to the same task.
        changed_buckets = sorted({*rewrite_buckets, *append_counts}) or [0]
        partition_expr = (
            "bucket"
            if len(changed_buckets) == len(base_versions)
            else f"array_position({array_expr(map(str, changed_buckets))}, bucket)"
        )
        bucketed = rows.selectExpr("*", f"{manifest.bucket} AS bucket")
        partitioned = bucketed.repartitionById(
            len(changed_buckets), F.expr(f"int({partition_expr})")
        )
        with versions.new_version(self.spark, self.path, version_number) as folder:
            version = folder.rpartition("/")[2]
            self._written[version] = filesystem.ManagedFolder(self.spark, folder)
            partitioned.sortWithinPartitions("bucket", "internal_id").write.parquet(
                folder, "append", partitionBy="bucket"
            )
            written = set(filesystem.list_children(self.spark, folder))
            for bucket in rewrite_buckets:
                base_versions[bucket] = (
                    version if f"bucket={bucket}" in written else None
                )
            deltas = [
                delta for delta in manifest.deltas if delta[0] not in rewrite_buckets
            ]
            deltas += [
                (bucket, version, count)
                for bucket, count in append_counts.items()
                if f"bucket={bucket}" in written
            ]
            manifest = replace(manifest, homes=base_versions, deltas=deltas)
            filesystem.write_text(
                self.spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(vars(manifest))
            )
        self._in_use.append({version, *manifest.used_versions})
        for unused_version in set(self._written).difference(*self._in_use):
            self._written.pop(unused_version).remove()
