"""Joins and rankings that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import inf
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens import settings
from entrylens.checkpoints import materialize, materialize_with_metrics
from entrylens.functions.sql import identifier

# Cap the number of salted keys to bound the broadcast size. Any other key has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task. ``salts`` holds the number of salt buckets for each key."""

    keys: tuple[str, ...]
    salts: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting ``rows`` per key. Only the key columns are read."""
        spark = rows.sparkSession
        threshold = settings.HOT_KEY_ROWS.of(spark)
        max_salts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        salt_count_sql = (
            f"CAST(least(ceil(4 * count / {threshold}), {max_salts}) AS int) AS __salts"
        )
        hot_keys_df = (
            rows.groupBy(*keys)
            .count()
            .where(f"count > {threshold}")
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .selectExpr(*(f"{key} AS __hot_{key}" for key in keys), salt_count_sql)
        )
        hot_keys_table = hot_keys_df.toArrow()
        return cls(
            tuple(keys),
            spark.createDataFrame(hot_keys_table) if hot_keys_table.num_rows else None,
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        spread_by: Sequence[str],
        how: str = "left",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``rows`` to a ``table`` that has few rows per key, on the join keys and ``extra_keys``.

        Rows with a hot key are salted by a hash of ``spread_by``, which is deterministic across task retries, and
        the table's rows for that key are replicated once per salt. All other keys join as usual.
        """
        left, right, salt_cols = self.spread(rows, table, spread_by, "__salt")
        return left.join(right, [*self.keys, *extra_keys, *salt_cols], how).drop(
            "__salt"
        )

    def spread(
        self, rows: DataFrame, table: DataFrame, spread_by: Sequence[str], salt_col: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both join sides salted, plus ``[salt_col]`` as an extra join key.

        If no key is hot, return the inputs unchanged and an empty list.
        """
        if self.salts is None:
            return rows, table, []
        hash_salt_sql = f"pmod(hash({', '.join(map(identifier, spread_by))}), coalesce(__salts, 1)) AS {salt_col}"
        all_salts_sql = f"explode(sequence(0, coalesce(__salts, 1) - 1)) AS {salt_col}"
        return (
            self._salted(rows, hash_salt_sql),
            self._salted(table, all_salts_sql),
            [salt_col],
        )

    def _salted(self, df: DataFrame, salt_sql: str) -> DataFrame:
        condition = F.expr(" AND ".join(f"{key} <=> __hot_{key}" for key in self.keys))
        return df.join(F.broadcast(self.salts), condition, "left").selectExpr(
            *map(identifier, df.columns), salt_sql
        )


def join_with_salting(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, salting each hot key across a grid of tasks."""
    hot_left = HotKeys.of(left, keys)
    hot_right = HotKeys.of(right, keys)
    salted_left, salted_right, row_salt = hot_left.spread(
        left, right, left.columns, "__row"
    )
    salted_right, salted_left, column_salt = hot_right.spread(
        salted_right, salted_left, right.columns, "__column"
    )
    return salted_left.join(salted_right, [*keys, *row_salt, *column_salt]).drop(
        "__row", "__column"
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    most_per_key: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has few rows per key, salting the keys that are hot in ``rows``.

    ``rows`` is counted first, so it should be cheap to read. The count is skipped if ``most_per_key``, a known
    upper bound on rows per key, is within the hot key threshold.
    """
    skip_salting = (
        most_per_key is not None
        and most_per_key <= settings.HOT_KEY_ROWS.of(rows.sparkSession)
    )
    hot_keys = HotKeys(tuple(keys)) if skip_salting else HotKeys.of(rows, keys)
    return hot_keys.join(rows, table, spread_by, how)


def row_bytes_sql(df: DataFrame) -> str:
    """Return a SQL expression for the in-memory size of a row of scalar columns."""
    lengths = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    return " + ".join([f"{8 + 8 * len(df.columns)}L", *lengths])


@dataclass(frozen=True)
class SizedTable:
    """A materialized table of scalar columns, with few rows per key, whose size determines the join strategy."""

    frame: DataFrame
    measures: Mapping[str, Any]
    broadcast_bytes: float = inf

    @classmethod
    def of(
        cls, df: DataFrame, broadcast_bytes: float = inf, **aggregates: str
    ) -> SizedTable:
        """Materialize ``df`` and record ``rows``, ``bytes`` and the given SQL aggregates in ``measures``.

        ``broadcast_bytes`` can lower the configured broadcast threshold for this table.
        """
        total_bytes_sql = f"coalesce(sum({row_bytes_sql(df)}), 0)"
        return cls(
            *materialize_with_metrics(df, bytes=total_bytes_sql, **aggregates),
            broadcast_bytes,
        )

    @classmethod
    def from_arrow(cls, spark: SparkSession, table: pa.Table) -> SizedTable:
        return cls(
            spark.createDataFrame(table),
            {"rows": table.num_rows, "bytes": table.nbytes},
        )

    @classmethod
    def empty(cls, spark: SparkSession, **column_types: str) -> SizedTable:
        """Create an empty table. ``column_types`` maps column names to Arrow type names."""
        return cls.from_arrow(
            spark, pa.schema(list(column_types.items())).empty_table()
        )

    @property
    def rows(self) -> int:
        return self.measures["rows"]

    @property
    def is_small(self) -> bool:
        return self.measures["bytes"] <= min(
            self.broadcast_bytes, settings.BROADCAST_BYTES.of(self.frame.sparkSession)
        )

    def select(self, *exprs: str) -> SizedTable:
        return replace(self, frame=self.frame.selectExpr(*exprs))

    def attach_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str] = (),
        how: str = "left",
    ) -> DataFrame:
        """Join ``rows`` to this table, using a broadcast join if it is small enough and ``lookup`` otherwise.

        Omit ``spread_by`` to skip salting when ``rows`` also has few rows per key.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.frame), list(keys), how)
        return lookup(
            rows,
            self.frame,
            keys,
            spread_by,
            how,
            most_per_key=None if spread_by else 1,
        )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group by the SQL ordering ``order_by``, ranked from 1 in ``rank_col``.

    A large group is never shuffled to a single task in full. For a small ``k``, Spark applies the limit in each task
    before the shuffle. For a larger ``k``, the limit is first applied to salted buckets of each group.
    """
    conf = rows.sparkSession.conf

    def take_top_k(df: DataFrame, *keys: str) -> DataFrame:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}"
        return df.selectExpr("*", rank_sql).where(f"{rank_col} <= {k}")

    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = f"pmod(xxhash64({', '.join(map(identifier, rows.columns))}), {conf.get('spark.sql.shuffle.partitions')})"
        rows = take_top_k(rows, *group_cols, salt).drop(rank_col)
    return take_top_k(rows, *group_cols)


def with_row_number(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a zero-based global row number ordered by a unique ``key``, avoiding a single-partition sort."""
    partitioned = materialize(
        rows.repartitionByRange(key).selectExpr(
            "*", "spark_partition_id() AS key_range"
        )
    )
    # Safe to collect: there is only one row per partition.
    sizes = partitioned.groupBy("key_range").count().toArrow().sort_by("key_range")
    offsets = rows.sparkSession.createDataFrame(
        sizes.append_column("range_end", pc.cumulative_sum(sizes["count"]))
    )
    local_rank_sql = f"row_number() OVER (PARTITION BY key_range ORDER BY {key})"
    return partitioned.join(F.broadcast(offsets), "key_range").selectExpr(
        *rows.columns, f"range_end - count + {local_rank_sql} - 1 AS {output_col}"
    )
