"""SparkSession builder with defaults tuned for these jobs. Any other classic (non-Connect) session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tokenization and TF-IDF weighting cost far more CPU per byte than the 1 MB default assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single job generates several hundred classes and reuses most of them in later stages.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Both features slow down every plan, and a single-user batch application needs neither.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("entrylens").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
