"""Tables that a stream appends to or overwrites, with one committed folder per micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entrylens.sources import versions
from entrylens.sources.filesystem import ManagedFolder


@dataclass(frozen=True)
class BatchTable:
    """An append-only table. Each append is idempotent and writes only that batch's rows.

    ``fold`` compacts the rows of several batches into an equivalent smaller set, such as sums per key. It is applied
    on read, and its result is snapshotted every ``snapshot_every`` batches to keep reads fast as batches accumulate.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    fold: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 32

    def _committed(self, subfolder: str, start: float, before: float) -> dict[int, str]:
        attempts = versions.list_version_attempts(
            self.spark, f"{self.path}/{subfolder}"
        )
        in_range = (
            (batch_id, folder)
            for batch_id, folder in attempts
            if start <= batch_id < before
        )
        return {
            batch_id: folder
            for batch_id, folder in in_range
            if versions.is_committed(self.spark, folder)
        }

    def _write_once(self, subfolder: str, batch_id: int, df: DataFrame) -> None:
        if not self._committed(subfolder, batch_id, batch_id + 1):
            with versions.new_version(
                self.spark, f"{self.path}/{subfolder}", batch_id
            ) as folder:
                df.write.parquet(folder)

    def add(self, batch_id: int, df: DataFrame) -> None:
        self._write_once("batches", batch_id, df)
        if self.fold and (batch_id + 1) % self.snapshot_every == 0:
            self._write_once("snapshots", batch_id, self.read(before=batch_id + 1))

    def read(self, before: float = inf) -> DataFrame:
        """Read all committed batches, or only those with a batch id below ``before``."""
        snapshots = self._committed("snapshots", 0, before)
        snapshot_id = max(snapshots, default=-1)
        folders = [
            *self._committed("batches", snapshot_id + 1, before).values(),
            *([snapshots[snapshot_id]] if snapshots else []),
        ]
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return self.fold(df) if self.fold else df


@dataclass(frozen=True)
class SnapshotTable:
    """A table that each batch replaces in full. Read it with ``versions.read_current``.

    Of the versions written by this run, the latest ``kept`` are retained for in-flight readers.
    """

    spark: SparkSession
    path: str
    kept: int = 3
    _written: list[ManagedFolder] = field(default_factory=list)

    def replace(self, version: int, build_df: Callable[[], DataFrame]) -> None:
        """Write the result of ``build_df`` as ``version``, unless that version or a later one exists."""
        if versions.get_current_version(
            self.spark, self.path
        ) != versions.get_current_version(self.spark, self.path, version):
            return
        df = build_df()
        with versions.new_version(self.spark, self.path, version) as folder:
            managed_folder = ManagedFolder(self.spark, folder)
            df.write.parquet(folder, mode="append")
        self._written.append(managed_folder)
        if len(self._written) > self.kept:
            self._written.pop(0).remove()

    def read(self, before: float = inf) -> DataFrame:
        return self.spark.read.parquet(
            versions.require_version(self.spark, self.path, before)
        )
