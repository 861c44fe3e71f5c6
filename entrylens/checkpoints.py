"""Checkpointing of intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock, Thread
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from entrylens import settings
from entrylens.sources.filesystem import ManagedCheckpoint, ManagedFolder

METRICS_TIMEOUT_SECONDS = 10

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LARGE_TABLE_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}
_conf_lock = Lock()
_stage_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "stage_removals", default=None
)
_log = logging.getLogger(__name__)


def get_warehouse_dir(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/entrylens-{name}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, or in the warehouse where that is unset.

    On a cluster, a warehouse on the local file system is refused: every machine would see another one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        default_dir = get_warehouse_dir(spark, "checkpoints")
        if (
            not configured_dir
            and default_dir.startswith("file:")
            and sc.master.partition("[")[0] != "local"
        ):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or default_dir)
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, output_dir: str | None, table: str) -> str:
    """Log and return the path for ``table`` under ``output_dir``, defaulting to a new warehouse directory."""
    path = f"{output_dir or get_warehouse_dir(spark, f'output/{uuid.uuid4().hex}')}/{table}"
    _log.info("%s is stored in %s", table, path)
    return path


def _register_stage_cleanup(resource: ManagedCheckpoint | ManagedFolder) -> None:
    if (cleanup_stack := _stage_cleanup_stack.get()) is not None:
        cleanup_stack.callback(resource.remove)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to truncate its lineage. Its shuffle files are deleted as soon as it is written."""
    get_checkpoint_dir(frame.sparkSession)
    # A DataFrame captures this setting when it is created, not when it is executed.
    with _conf_lock, settings.overridden(
        frame.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}
    ):
        cleanup_enabled_df = frame.select("*")
    checkpoint = ManagedCheckpoint(cleanup_enabled_df)
    _register_stage_cleanup(checkpoint)
    return checkpoint.frame


def materialize_stage(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate checkpoints this thread created for it.

    Otherwise they would remain until the driver garbage-collects them or the application ends. They cannot be read
    afterwards, so ``build_fn`` must not expose or cache them. Stages may be nested.
    """
    with ExitStack() as cleanup_stack:
        token = _stage_cleanup_stack.set(cleanup_stack)
        try:
            result_df = build_fn()
        finally:
            _stage_cleanup_stack.reset(token)
        return materialize(result_df)


def _create_temp_dir(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, f"{get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}")


def create_application_dir(spark: SparkSession) -> str:
    """Create a checkpoint subdirectory that is deleted when the application, or the enclosing stage, ends."""
    temp_dir = _create_temp_dir(spark)
    temp_dir.remove_at_exit()
    _register_stage_cleanup(temp_dir)
    return temp_dir.location


def _write_and_read_back(frame: DataFrame, directory: str, **options: Any) -> DataFrame:
    with settings.overridden(frame.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        frame.write.save(f"{directory}/rows", "parquet", **options)
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{directory}/rows")


def materialize_columns(frame: DataFrame, split_by: str | None = None) -> DataFrame:
    """Like ``materialize``, but write Parquet to allow column pruning and partition pruning on ``split_by``."""
    return _write_and_read_back(
        frame, create_application_dir(frame.sparkSession), partitionBy=split_by
    )


@contextmanager
def scratch_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Store a large intermediate result until the context exits. Its shuffle files are deleted once it is written."""
    temp_dir = _create_temp_dir(frame.sparkSession)
    try:
        yield _write_and_read_back(
            frame, temp_dir.location, **_LARGE_TABLE_PARQUET_OPTIONS
        )
    finally:
        temp_dir.remove()


def materialize_freeing(frame: DataFrame) -> DataFrame:
    """Materialize the small result of a large shuffle, deleting the shuffle files immediately."""
    with scratch_table(frame) as scratch_df:
        return materialize(scratch_df)


class IterationCheckpoint:
    """Holds loop state in a ``scratch_table``, deleted only after the next one, which may read it, is written."""

    def __init__(self) -> None:
        self._current = ExitStack()

    def replace(self, frame: DataFrame) -> DataFrame:
        with self._current.pop_all():
            return self._current.enter_context(scratch_table(frame))

    def close(self) -> None:
        self._current.close()


def _get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict on timeout, as a busy application may drop the listener event."""
    metrics: dict[str, Any] = {}
    fetch_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    fetch_thread.start()
    fetch_thread.join(METRICS_TIMEOUT_SECONDS)
    return dict(metrics)


def materialize_with_metrics(
    frame: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame``, computing its row count (``rows``) and the given SQL aggregates in the same pass."""
    observation = Observation()
    metrics = [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {"rows": "count(1)", **aggregates}.items()
    ]
    materialized_df = materialize_fn(frame.observe(observation, *metrics))
    fallback_df = (
        materialized_df if set(materialized_df.columns) == set(frame.columns) else frame
    )
    return (
        materialized_df,
        _get_observed_metrics(observation)
        or fallback_df.agg(*metrics).first().asDict(),
    )
