"""An equi-join of query and index rows, salted on both sides, with pairs reduced within each task.

The join key is ``pool`` and ``cell``. A large cell's index rows are split into *shards* and its queries into
*lanes*. One lane and one shard form a *tile*, and a task holds only one tile in memory at a time.

A shuffle writes each row once per tile that contains it. For an all-pairs scan of a large pool, each row is instead
materialized once, in a *block*, and a cross join of the blocks gives each task the two blocks it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entrylens import settings
from entrylens.checkpoints import materialize, materialize_with_metrics
from entrylens.functions.sql import sql_to_columns
from entrylens.operators.similarity import counting, kernels, packing, prefixes, stems
from entrylens.operators.skew import SizedTable

# Pickle the kernels by value so that executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(kernels)
cloudpickle.register_pickle_by_value(counting)
cloudpickle.register_pickle_by_value(packing)
cloudpickle.register_pickle_by_value(prefixes)
cloudpickle.register_pickle_by_value(stems)

_CELL_KEY = ("cell", "pool")
# Minimum work (pairs times weights per vector) that justifies the overhead of another task.
WORK_PER_TASK = 100_000_000
# If the replicated rows fit in this many tile sides, shuffling them is faster than materializing blocks.
_SHUFFLED_SIDES = 4

_EXPLODE_ALL_SHARDS = "explode(sequence(0, shards - 1))"
_SHARD_BY_ID = "pmod(xxhash64(internal_id), shards)"
_SHARD_BY_BAG = "pmod(xxhash64(bag, cell), shards)"
_EXPLODE_PROBED_SHARDS = f"explode(transform(sequence(0, visits - 1), visit -> ({_SHARD_BY_BAG} + visit) % shards))"


@dataclass(frozen=True)
class Vectors:
    """A DataFrame of ``pool``, ``internal_id`` and vector columns, with upper bounds on row count and total size."""

    frame: DataFrame
    rows: int
    weights: int
    size: str

    @classmethod
    def of(cls, frame: DataFrame, size: str = "size(terms)") -> Vectors:
        """Materialize ``frame`` and collect size metrics. ``size`` is the SQL for the number of weights in a row."""
        materialized_df, metrics = materialize_with_metrics(
            frame, weights=f"coalesce(sum({size}), 0)"
        )
        return cls(materialized_df, metrics["rows"], metrics["weights"], size)

    @property
    def mean_size(self) -> float:
        return self.weights / max(self.rows, 1)

    @property
    def tile_sides(self) -> int:
        """The number of tile sides needed to hold these vectors."""
        max_weights = self.limit(settings.TILE_WEIGHTS)
        max_rows = self.limit(settings.TILE_ROWS)
        return ceil(max(1, self.weights / max_weights, self.rows / max_rows))

    @property
    def cores(self) -> int:
        return self.frame.sparkSession.sparkContext.defaultParallelism

    def limit(self, setting: settings.ConfigLimit) -> int:
        return setting.of(self.frame.sparkSession)

    def having(self, frame: DataFrame) -> Vectors:
        """Return a copy backed by ``frame``, which holds these vectors or a subset, possibly with other columns."""
        return replace(self, frame=frame)

    def where(self, condition: str) -> Vectors:
        return self.having(self.frame.where(condition))


@dataclass(frozen=True)
class TileReducer:
    """A kernel, the DDL of its output ``columns``, and the query columns to pass through to the output."""

    kernel: Callable
    columns: str
    labels: Sequence[str]

    def repeating(self, *labels: str) -> TileReducer:
        return replace(self, labels=(*self.labels, *labels))

    def schema(self, queries: DataFrame) -> str:
        dtypes = dict(queries.dtypes)
        return ", ".join(
            [*(f"{label} {dtypes[label]}" for label in self.labels), self.columns]
        )


def _reduce_tiles(
    queries: DataFrame,
    index: DataFrame,
    reducer: TileReducer,
    tasks: int,
    partial: bool,
) -> DataFrame:
    """Salt both sides using their per-cell ``lanes`` and ``shards`` columns, and run the kernel on each tile."""
    salted_queries = queries.selectExpr(
        "*",
        "true AS is_query",
        "pmod(xxhash64(internal_id, 1), lanes) AS lane",
        f"{_EXPLODE_PROBED_SHARDS if partial else _EXPLODE_ALL_SHARDS} AS shard",
    )
    salted_index = index.selectExpr(
        "*",
        "false AS is_query",
        "explode(sequence(0, lanes - 1)) AS lane",
        f"{_SHARD_BY_BAG if partial else _SHARD_BY_ID} AS shard",
    )
    run_tile = kernels.run_tile
    unpack = packing.unpacked
    kernel = reducer.kernel
    labels = reducer.labels
    # Assign a cell's tiles to consecutive partitions. AQE would size partitions by bytes rather than compute cost.
    task_sql = (
        f"CAST(pmod(hash(cell, pool) + lane * shards + shard, {tasks}) AS int) AS task"
    )
    return (
        packing.drop_unpacked_columns(
            salted_queries.unionByName(
                salted_index.drop("bag"), allowMissingColumns=True
            )
        )
        .selectExpr("*", task_sql)
        .drop("field", "dfs", "copy_rank", "lanes", "shards", "visits")
        .repartitionById(tasks, "task")
        .groupBy(*_CELL_KEY, "lane", "shard", "task")
        .applyInArrow(
            lambda tile: run_tile(unpack(tile), kernel, labels), reducer.schema(queries)
        )
    )


def fits_shuffle_budget(weights: float, index: Vectors) -> bool:
    """Return whether a scan with this many ``weights`` across all its tiles is small enough to shuffle."""
    return weights <= _SHUFFLED_SIDES * index.limit(settings.TILE_WEIGHTS)


def materialize_blocks(
    rows: DataFrame, block: str, num_blocks: int, kind: str
) -> DataFrame:
    """Materialize one ``members`` array per ``block`` and ``kind`` (SQL expressions), with one partition per block."""
    members = F.collect_list(
        F.struct(*rows.drop("field", "dfs", "packed").columns)
    ).alias("members")
    partitioned = rows.selectExpr(
        "*", f"int({block}) AS block", f"{kind} AS kind"
    ).repartitionById(num_blocks, "block")
    return materialize(partitioned.groupBy("block", "kind").agg(members))


def materialize_stripes(
    rows: DataFrame, block: str, num_blocks: int, kind: str
) -> list[DataFrame]:
    """Materialize blocks in independently readable stripes of at most ``TURN_BLOCKS`` blocks, one per scan pass."""
    size = ceil(
        num_blocks / ceil(num_blocks / settings.TURN_BLOCKS.of(rows.sparkSession))
    )
    return [
        materialize_blocks(
            rows.where(f"({block}) DIV {size} = {start // size}"),
            block,
            min(size, num_blocks - start),
            kind,
        )
        for start in range(0, num_blocks, size)
    ]


def reduce_block_pairs(
    one: DataFrame,
    other: DataFrame,
    condition: str,
    run: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join two outputs of ``materialize_blocks`` without a shuffle, and apply ``run`` to each pair's members.

    ``condition`` is a SQL join condition over ``block``, ``kind``, ``other_block`` and ``other_kind``. In a
    self-join, a block paired with itself is passed to ``run`` as the same table object twice.
    """
    columns = StructType.fromDDL(schema).names
    right_blocks = other.toDF(*(f"other_{name}" for name in other.columns))
    is_same_sql = f"{one is other} AND block = other_block AND kind = other_kind"
    pairs = one.join(right_blocks.hint("shuffle_replicate_nl"), F.expr(condition))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_same, *members in zip(*batch.columns):
                left, right = (
                    pa.Table.from_struct_array(side.values) for side in members
                )
                result = run(left, left if is_same.as_py() else right)
                if result.num_rows:
                    yield from result.select(columns).to_batches()

    return pairs.selectExpr(
        f"{is_same_sql} AS is_same", "members", "other_members"
    ).mapInArrow(scan_partition, schema)


def scan_pools(
    queries: Vectors,
    index: Vectors,
    reducer: TileReducer,
    shards: int | None = None,
    tile_pairs: int | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Score each query once against every row in its pool, in blocks. Use when bounds prune too few pairs.

    ``tile_pairs`` overrides the configured limit, for kernels that keep most pairs. ``merge`` combines each query's
    results across shards. If it is given, a large scan processes queries in stripes and keeps only the merged rows.
    """
    shards = shards or index.tile_sides
    num_pairs = queries.rows * index.rows
    min_tasks = max(
        queries.tile_sides * shards,
        ceil(num_pairs / (tile_pairs or index.limit(settings.TILE_PAIRS))),
    )
    full_wave_tasks = ceil(min_tasks / index.cores) * index.cores
    max_useful_tasks = num_pairs * index.mean_size / WORK_PER_TASK
    lanes = ceil(max(min_tasks, min(full_wave_tasks, max_useful_tasks)) / shards)
    if not fits_shuffle_budget(queries.weights * shards + index.weights * lanes, index):
        lane_sql = f"pmod(xxhash64(internal_id, 1), {lanes})"
        schema = reducer.schema(queries.frame)
        index_blocks = materialize_blocks(
            index.frame, f"pmod(xxhash64(internal_id), {shards})", shards, "pool"
        )
        run = partial(kernels.run_sides, kernel=reducer.kernel, labels=reducer.labels)
        scan = partial(
            reduce_block_pairs,
            other=index_blocks,
            condition="kind = other_kind",
            run=run,
            schema=schema,
        )
        if merge is None:
            return scan(materialize_blocks(queries.frame, lane_sql, lanes, "pool"))
        stripe_results = map(
            scan, materialize_stripes(queries.frame, lane_sql, lanes, "pool")
        )
        return reduce(
            DataFrame.union, (materialize(merge(result)) for result in stripe_results)
        )
    split_exprs = ("*", "0L AS cell", f"{lanes}L AS lanes", f"{shards}L AS shards")
    query_df = queries.frame.selectExpr(*split_exprs)
    index_df = index.frame.selectExpr(*split_exprs)
    result = _reduce_tiles(
        query_df, index_df, reducer, tasks=lanes * shards, partial=False
    )
    return merge(result) if merge else result


def scan_in_place(queries: Vectors, index: Vectors, reducer: TileReducer) -> DataFrame:
    """Like ``scan_pools``, but broadcast the queries to avoid shuffling the index. They must fit in one tile side."""
    if queries.tile_sides > 1:
        raise ValueError("The queries are too large to broadcast")
    queries_bc = queries.frame.sparkSession.sparkContext.broadcast(
        queries.frame.drop("dfs").toArrow()
    )
    run_sides = kernels.run_sides
    kernel = reducer.kernel
    labels = reducer.labels

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pool in pc.unique(batch["pool"]):
                sides = (
                    side.filter(pc.equal(side["pool"], pool))
                    for side in (queries_bc.value, pa.table(batch))
                )
                yield from run_sides(*sides, kernel, labels).to_batches()

    return index.frame.drop("dfs", "packed").mapInArrow(
        scan_partition, reducer.schema(queries.frame)
    )


def _compute_cell_sizes(vectors: Vectors, prefix: str) -> DataFrame:
    size_aggs = sql_to_columns(
        f"sum(1D) AS {prefix}_rows", f"sum({vectors.size}) AS {prefix}_weights"
    )
    return vectors.frame.groupBy(*_CELL_KEY).agg(*size_aggs)


def scan_cells(
    queries: Vectors,
    index: Vectors,
    reducer: TileReducer,
    probe_rows: int | None = None,
) -> DataFrame:
    """Join two inputs with one row per vector and ``cell``, splitting each cell according to its measured size.

    If ``probe_rows`` is set, the scan is partial: in each cell, a query probes only enough shards to cover about
    that many rows, starting with the shard that contains its own ``bag``.
    """
    is_partial = probe_rows is not None
    probed_rows_sql = f"least(index_rows, {probe_rows})" if is_partial else "index_rows"
    cells = SizedTable.of(
        _compute_cell_sizes(queries, "query").join(
            _compute_cell_sizes(index, "index"), list(_CELL_KEY)
        ),
        pairs=f"coalesce(sum(query_rows * {probed_rows_sql}), 0)",
        weights="coalesce(sum(query_weights + index_weights), 0)",
    )
    num_pairs = cells.measures["pairs"]
    num_weights = cells.measures["weights"]

    # Cells are assigned to tasks by hash, so each task needs several tiles to balance the load.
    min_tasks = 4 * index.cores
    target_pairs = max(
        num_pairs / (2 * min_tasks), WORK_PER_TASK / max(index.mean_size, 1)
    )
    tile_pairs = min(target_pairs, index.limit(settings.TILE_PAIRS))
    tile_weights = index.limit(settings.TILE_WEIGHTS)
    tile_rows = index.limit(settings.TILE_ROWS)
    tasks = ceil(
        max(min_tasks, num_weights / tile_weights, num_pairs / (2 * tile_pairs))
    )

    # Square tiles minimize row replication.
    shard_rows = (
        probe_rows
        if is_partial
        else f"({tile_pairs} / least(query_rows, {sqrt(tile_pairs)}))"
    )
    shards = f"ceil(greatest(index_weights / {tile_weights}, index_rows / least({shard_rows}, {tile_rows}))) AS shards"
    size_ratios = f"query_weights / {tile_weights}, query_rows / {tile_rows}"
    query_sides = (
        f"greatest({size_ratios}, query_rows * index_rows / shards / {tile_pairs})"
    )
    probes = f"ceil(shards / ceil(index_rows / {probed_rows_sql})) AS visits"
    lanes = f"ceil({query_sides} * visits / shards) AS lanes"
    splits = (
        cells.select("*", shards)
        .select("*", probes)
        .select(*_CELL_KEY, lanes, "shards", "visits")
    )
    query_df, index_df = (
        splits.attach_to(side.frame, _CELL_KEY, ["internal_id"], "inner")
        for side in (queries, index)
    )
    return _reduce_tiles(query_df, index_df, reducer, tasks, is_partial)


def scan_within_cells(index: Vectors, reducer: TileReducer) -> DataFrame:
    """Run a partial self-join, using the first copy of each bag as the query.

    Each vector is shuffled once per cell and serves as both query and index row. Large cells are split into tiles
    that are not compared with each other. A pool's small cells are packed into tiles without being split.
    """
    tile_rows = index.limit(settings.CELL_ROWS)
    tile_weights = index.limit(settings.TILE_WEIGHTS)
    sizes = _compute_cell_sizes(index, "index").selectExpr(
        "*", f"if(index_rows > {tile_rows / 4}, cell, NULL) AS large"
    )
    # Small cells are packed by hash, so target half a tile to allow for uneven sizes.
    tiles = f"greatest(sum(index_weights) / {tile_weights}, sum(index_rows) / {tile_rows}) * if(large IS NULL, 2, 1)"
    totals = sql_to_columns(f"ceil({tiles}) AS tiles", "sum(index_weights) AS weights")
    splits = SizedTable.of(
        sizes.groupBy("pool", "large").agg(*totals), weights="coalesce(sum(weights), 0)"
    )
    shard_counts = splits.select("pool", "large AS cell", "tiles AS shards")
    pack_counts = replace(splits, frame=splits.frame.where("large IS NULL")).select(
        "pool", "tiles AS packs"
    )
    tile_sql = f"if(shards IS NULL, pmod(xxhash64(cell), packs), xxhash64(cell, {_SHARD_BY_BAG})) AS tile"
    run_sides = kernels.run_sides
    unpack = packing.unpacked
    kernel = reducer.kernel
    labels = reducer.labels

    def scan_tile(rows: pa.Table) -> pa.Table:
        distinct = unpack(
            rows.take(np.unique(rows["internal_id"], return_index=True)[1])
        )
        return run_sides(
            distinct.filter(pc.equal(distinct["copy_rank"], 1)),
            distinct,
            kernel,
            labels,
        )

    sharded = shard_counts.attach_to(
        packing.drop_unpacked_columns(index.frame), _CELL_KEY, ["internal_id"]
    )
    return (
        pack_counts.attach_to(sharded, ["pool"], ["internal_id"])
        .selectExpr("*", tile_sql)
        .drop("field", "dfs", "cell", "shards", "packs")
        .repartition(
            max(2 * index.cores, ceil(splits.measures["weights"] / tile_weights)),
            "pool",
            "tile",
        )
        .groupBy("pool", "tile")
        .applyInArrow(lambda rows: scan_tile(rows), reducer.schema(index.frame))
    )
