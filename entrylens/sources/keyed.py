"""A lookup table bucketed by a unique key using Spark's native bucketing, so repeated joins don't shuffle it."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.functions.sql import identifier, text_literal
from entrylens.operators.skew import HotKeys
from entrylens.sources import filesystem, versions

_LAYOUT_FILE = "_LAYOUT.json"
_BUCKET_BYTES = 256 * 2**20


def _hash_value(value: object) -> str:
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()[:32]


def _get_catalog_name(folder: str) -> str:
    return f"entrylens_keyed_{_hash_value(folder)}"


def _write(
    df: DataFrame, table: str, key: str, fingerprint: str, size_bytes: int
) -> str:
    spark = df.sparkSession
    target_buckets = max(
        spark.sparkContext.defaultParallelism, ceil(size_bytes / _BUCKET_BYTES)
    )
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with versions.new_version(spark, table) as folder:
        # Repartition so that each task holds one bucket and writes it as a single file.
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            _get_catalog_name(folder),
            "parquet",
            path=filesystem.qualify_path(spark, f"{folder}/rows"),
        )
        layout = {
            "state": fingerprint,
            "buckets": num_buckets,
            "columns": df.schema.toNullable().toDDL(),
        }
        filesystem.write_text(spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(layout))
    return folder


def _layout(spark: SparkSession, folder: str) -> dict:
    return json.loads(filesystem.read_text(spark, f"{folder}/{_LAYOUT_FILE}"))


@dataclass(frozen=True)
class KeyedTable:
    """A table bucketed by ``key``. Layout metadata is stored with the data, so no persistent catalog is needed."""

    rows: DataFrame
    key: str
    buckets: int

    @classmethod
    def derived(
        cls,
        spark: SparkSession,
        table: str,
        key: str,
        sources: object,
        build: Callable[[], DataFrame],
        size_bytes: int,
    ) -> KeyedTable:
        """Open ``table``, first publishing the result of ``build`` if the table is missing or stale.

        ``sources`` is any JSON-serializable value that changes whenever the rows would. ``size_bytes`` is the
        estimated size of the table.
        """
        fingerprint = _hash_value([key, sources])
        folder = versions.get_current_version(spark, table)
        if folder is None or _layout(spark, folder)["state"] != fingerprint:
            folder = _write(build(), table, key, fingerprint, size_bytes)
        layout = _layout(spark, folder)
        table_name = _get_catalog_name(folder)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({layout["columns"]}) USING parquet
            CLUSTERED BY ({identifier(key)}) SORTED BY ({identifier(key)}) INTO {layout["buckets"]} BUCKETS
            LOCATION {text_literal(filesystem.qualify_path(spark, f"{folder}/rows"))}"""
        )
        return cls(spark.table(table_name), key, layout["buckets"])

    def lookup(
        self,
        df: DataFrame,
        key: str,
        spread_by: Sequence[str],
        columns: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Left join ``df`` to this table on ``key``. ``columns`` optionally selects and renames the table's columns.

        Only ``df`` is shuffled to match the buckets, and it should be cheap to read. Hot keys that would overload a
        single task are handled separately: their rows are filtered from both sides and combined with a skew join.
        """
        columns = columns or {
            name: name for name in self.rows.columns if name != self.key
        }
        lookup_df = self.rows.select(self.key, *columns).toDF(key, *columns.values())
        hot_keys = HotKeys.of(df, [key])
        if hot_keys.salts is None:
            return df.repartition(self.buckets, key).join(
                lookup_df.hint("merge"), key, "left"
            )
        hot_keys_df = F.broadcast(
            hot_keys.salts.selectExpr(f"{hot_keys.salts.columns[0]} AS hot_key")
        )
        is_hot = F.col(key).eqNullSafe(F.col("hot_key"))
        non_skewed_df = df.join(hot_keys_df, is_hot, "left_anti").repartition(
            self.buckets, key
        )
        skewed_df = hot_keys.join(
            *(side.join(hot_keys_df, is_hot, "left_semi") for side in (df, lookup_df)),
            spread_by,
        )
        return non_skewed_df.join(lookup_df.hint("merge"), key, "left").unionByName(
            skewed_df
        )
