"""Exact top-k search over integer vectors, with one KD-tree per shard (Bentley, 1975; Hjaltason and Samet, 1999).

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each block first searches one
shard. A query's k-th score there is a lower bound used to prune bounding boxes in all other shards.

Vectors whose norm is too large for the trees' 64-bit arithmetic are scored with decimals instead, also partitioned
by block and shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize, materialize_with_metrics
from entrylens.llm.batches import quoted_col
from entrylens.operators.skew import top_k_per_group

METRICS = ("inner_product", "euclidean")
# Target number of vector components per shard; a query block holds a quarter as many.
SHARD_VALUES = 2**19
LEAF_ROWS = 64

_BLOCKS_PER_TASK = 16
# Below this squared norm, every score and bound fits in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**59
_LOWEST = np.iinfo(np.int64).min + 1
_HIGHEST = np.iinfo(np.int64).max
_TREE_SCHEMA = "shard long, ids array<long>, points array<long>, lows array<long>, highs array<long>"


def quantize(vector: Column, scale: int, strict: bool = False) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is not finite.

    A finite component that overflows a long raises an error if ``strict`` is set, and becomes null otherwise.
    """

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        scaled = value * scale
        quantized = F.when((scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled))
        if strict:
            return quantized.when(
                F.abs(value) < inf,
                F.raise_error("A quantized component overflows 64 bits"),
            )
        return quantized

    return F.transform(vector, quantize_component)


@dataclass(frozen=True)
class KdTree:
    """KD-tree with a tight bounding box per node. Node 1 is the root; node ``n`` has children ``2n`` and ``2n + 1``."""

    ids: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> KdTree:
        """Build a tree by splitting at the median of the widest axis until the leaves reach the target size."""
        num_leaves = 2 ** (ceil(len(ids) / max(leaf_rows, 2)) - 1).bit_length()
        lows, highs = np.zeros((2, 2 * num_leaves, points.shape[1]), np.int64)
        indices_by_node = {1: np.arange(len(ids))}
        for node in range(1, 2 * num_leaves):
            node_points = points[indices_by_node[node]]
            lows[node], highs[node] = node_points.min(axis=0), node_points.max(axis=0)
            if node < num_leaves:
                middle = len(node_points) // 2
                axis = (highs[node] - lows[node]).argmax()
                partitioned = indices_by_node.pop(node)[
                    np.argpartition(node_points[:, axis], middle)
                ]
                indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                    partitioned[:middle],
                    partitioned[middle:],
                )
        order = np.concatenate(list(indices_by_node.values()))
        return cls(ids[order], points[order], lows, highs)

    def _bounds(self, node: int, queries: np.ndarray, metric: str) -> np.ndarray:
        """Return an upper bound on each query's score in the node's bounding box, with a margin for rounding error."""
        if metric == "euclidean":
            terms = -((queries - queries.clip(self.lows[node], self.highs[node])) ** 2)
        else:
            terms = np.maximum(queries * self.lows[node], queries * self.highs[node])
        return terms.sum(axis=1, dtype=float) + 1e-12 * np.abs(terms).sum(
            axis=1, dtype=float
        )

    def search(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        min_scores: np.ndarray,
        k: int,
        metric: str,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each query's top ``k`` matches that meet its minimum score.

        Uses best-first search, visiting a node only for queries whose current k-th score it could still match or beat.
        """
        scores = np.full((len(queries), k), _LOWEST)
        ids = np.full((len(queries), k), _HIGHEST)
        thresholds = np.maximum(min_scores, _LOWEST + 1)
        heap = [
            (
                0.0,
                1,
                0,
                len(self.ids),
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            _, node, start, end, active_idx, bounds = heapq.heappop(heap)
            active_idx = active_idx[bounds >= thresholds[active_idx]]
            if not len(active_idx):
                continue
            vectors = queries[active_idx]
            if 2 * node < len(self.lows):
                middle = (start + end) // 2
                for child, row_range in (
                    (2 * node, (start, middle)),
                    (2 * node + 1, (middle, end)),
                ):
                    bounds = self._bounds(child, vectors, metric)
                    heapq.heappush(
                        heap, (-bounds.max(), child, *row_range, active_idx, bounds)
                    )
                continue
            leaf_scores = vectors @ self.points[start:end].T
            if metric == "euclidean":
                leaf_scores = (
                    2 * leaf_scores
                    - (vectors**2).sum(axis=1)[:, None]
                    - (self.points[start:end] ** 2).sum(axis=1)
                )
            if excluded_ids is not None:
                leaf_scores[excluded_ids[active_idx, None] == self.ids[start:end]] = (
                    _LOWEST
                )
            can_improve = leaf_scores.max(axis=1) >= thresholds[active_idx]
            active_idx = active_idx[can_improve]
            leaf_scores = leaf_scores[can_improve]
            all_scores = np.hstack([scores[active_idx], leaf_scores])
            all_ids = np.hstack(
                [
                    ids[active_idx],
                    np.broadcast_to(self.ids[start:end], leaf_scores.shape),
                ]
            )
            top_idx = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[active_idx], ids[active_idx] = (
                np.take_along_axis(values, top_idx, 1)
                for values in (all_scores, all_ids)
            )
            thresholds[active_idx] = np.maximum(
                thresholds[active_idx], scores[active_idx, -1]
            )
        meets_threshold = scores >= thresholds[:, None]
        return (
            np.nonzero(meets_threshold)[0],
            ids[meets_threshold],
            scores[meets_threshold],
        )


def _build_shard(table: pa.Table, leaf_rows: int) -> pa.Table:
    points = pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)
    tree = KdTree.build(table["id"].to_numpy(), points, leaf_rows)
    return pa.table(
        {
            "shard": table["shard"][:1],
            **{name: [array.ravel()] for name, array in vars(tree).items()},
        }
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, metric: str, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *tree_fields, block in zip(
            *batch.select(["ids", "points", "lows", "highs", "queries"]).columns
        ):
            ids, *flat_arrays = (field.values.to_numpy() for field in tree_fields)
            num_dims = len(flat_arrays[0]) // len(ids)
            tree = KdTree(ids, *(array.reshape(-1, num_dims) for array in flat_arrays))
            query_ids, keys, min_scores = (
                block.values.field(name).to_numpy() for name in ("id", "key", "floor")
            )
            vectors = (
                block.values.field("vector").flatten().to_numpy().reshape(-1, num_dims)
            )
            query_idx, match_ids, scores = tree.search(
                vectors, query_ids if skip_own else None, min_scores, k, metric
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx],
                    "key": keys[query_idx],
                    "vec_id": match_ids,
                    "score": scores,
                }
            )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(vector_column).alias("vector"),
    )
    if vectors_df.schema["vector"].dataType.simpleString() not in (
        "array<bigint>",
        "array<int>",
        "array<smallint>",
    ):
        raise TypeError(
            f"{vector_column} must hold arrays of integers; see quantized()"
        )
    squared_norm_expr = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    flagged_df = vectors_df.selectExpr(
        "*", f"{squared_norm_expr} >= {_MAX_SQUARED_LENGTH} AS is_long"
    )
    return flagged_df.where("id IS NOT NULL AND is_long IS NOT NULL")


def _compute_high_precision_scores(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    num_blocks: int,
    num_shards: int,
    metric: str,
) -> DataFrame:
    """Compute the exact score of every query-candidate pair, or null if it exceeds 38 digits."""
    block_expr, shard_expr = (
        f"pmod(xxhash64(id, vector), {count})" for count in (num_blocks, num_shards)
    )
    all_blocks_expr, all_shards_expr = (
        f"explode(sequence(0L, {count - 1}))" for count in (num_blocks, num_shards)
    )
    left_df = queries_df.selectExpr(
        "id", "key", "vector", f"{block_expr} AS block", f"{all_shards_expr} AS shard"
    )
    right_df = candidates_df.selectExpr(
        "id AS vec_id",
        "vector AS other",
        f"{all_blocks_expr} AS block",
        f"{shard_expr} AS shard",
    )
    left_df, right_df = (
        df.repartition(num_blocks * num_shards, "block", "shard")
        for df in (left_df, right_df)
    )
    decimal_x = "CAST(x AS decimal(20, 0))"
    term_expr = (
        f"try_multiply({decimal_x} - y, y - {decimal_x})"
        if metric == "euclidean"
        else f"try_multiply({decimal_x}, y)"
    )
    terms_expr = f"zip_with(vector, other, (x, y) -> {term_expr})"
    score_expr = f"aggregate({terms_expr}, CAST(0 AS decimal(38, 0)), (total, part) -> try_add(total, part)) AS score"
    return left_df.join(right_df, ["block", "shard"]).selectExpr(
        "id AS query_id", "key", "vec_id", score_expr
    )


def top_k(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_values: int = SHARD_VALUES,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the inner product, or the negated squared distance for ``"euclidean"``. Ties go to the lower id.
    ``skip_own`` excludes candidates with the query's id. ``shard_values`` and ``leaf_rows`` only affect task and
    leaf sizes.

    Rows with a null id, vector or component are dropped. A top-k score that overflows a long raises an error.
    Shorter vectors are zero-padded. Duplicate candidates are returned once per occurrence, while queries are
    deduplicated. The result is empty if either input is empty. Other columns are ignored.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(
            f"Expected a metric of {METRICS} and a positive k, not {metric!r} and {k}"
        )
    # No query can use more than k copies of a row, so cap duplicates at k to avoid shard skew.
    counts_df = (
        _filter_valid_vectors(vectors_df, id_column, vector_column)
        .groupBy("id", "is_long", "vector")
        .count()
    )
    candidates_df = counts_df.selectExpr(
        "id",
        "is_long",
        f"explode(array_repeat(vector, int(least(count, {k})))) AS vector",
    )
    stat_exprs = {"width": "max(size(vector))", "long": "count_if(is_long)"}
    candidates_df, candidate_stats = materialize_with_metrics(
        candidates_df, **stat_exprs
    )
    distinct_queries_df = _filter_valid_vectors(
        queries_df, id_column, vector_column
    ).distinct()
    valid_queries_df, query_stats = materialize_with_metrics(
        distinct_queries_df, **stat_exprs
    )

    num_dims = max(candidate_stats["width"] or 1, query_stats["width"] or 1)

    def compute_partition_counts(query_count: int, row_count: int) -> list[int]:
        """Return the number of query blocks and the number of shards."""
        return [
            max(1, ceil(count * num_dims / shard_values))
            for count in (4 * query_count, row_count)
        ]

    num_blocks, num_shards = compute_partition_counts(
        query_stats["rows"], candidate_stats["rows"]
    )
    padded_expr = (
        f"concat(vector, array_repeat(0L, {num_dims} - size(vector))) AS vector"
    )
    trees_df = materialize(
        candidates_df.where("NOT is_long")
        .selectExpr(
            "id", padded_expr, f"pmod(xxhash64(id, vector), {num_shards}) AS shard"
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _build_shard(shard, leaf_rows), _TREE_SCHEMA)
    )
    block_expr = f"pmod(xxhash64(id, vector), {num_blocks}) AS block"
    valid_queries_df = valid_queries_df.selectExpr(
        "id", "xxhash64(vector) AS key", padded_expr, block_expr, "is_long"
    )

    def search_shards(df: DataFrame, shards_expr: str, num_salts: int) -> DataFrame:
        """Search the shards in the array ``shards_expr`` for each block, salting the join ``num_salts`` ways."""
        blocks_df = df.groupBy("block").agg(
            F.expr("collect_list(struct(id, key, vector, floor)) AS queries")
        )
        salted_blocks_df = blocks_df.selectExpr(
            "queries",
            f"explode({shards_expr}) AS shard",
            f"pmod(hash(block), {num_salts}) AS lane",
        )
        salted_trees_df = trees_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS lane"
        )
        salted_blocks_df, salted_trees_df = (
            side.repartition(num_shards * num_salts, "shard", "lane")
            for side in (salted_blocks_df, salted_trees_df)
        )
        search_fn = partial(_search_tiles, k=k, metric=metric, skip_own=skip_own)
        return salted_blocks_df.join(salted_trees_df, ["shard", "lane"]).mapInArrow(
            search_fn, "query_id long, key long, vec_id long, score long"
        )

    initial_shard_expr = f"block % {num_shards}"
    unbounded_queries_df = valid_queries_df.where("NOT is_long").withColumn(
        "floor", F.lit(_LOWEST)
    )
    initial_matches_df = materialize(
        search_shards(
            unbounded_queries_df,
            f"array({initial_shard_expr})",
            ceil(num_blocks / num_shards / _BLOCKS_PER_TASK),
        )
    )
    kth_score = F.expr(f"if(count(1) = {k}, min(score), NULL) AS kth")
    min_scores_df = initial_matches_df.groupBy(
        F.col("query_id").alias("id"), "key"
    ).agg(kth_score)
    bounded_queries_df = unbounded_queries_df.join(
        min_scores_df, ["id", "key"], "left"
    ).withColumn("floor", F.coalesce("kth", "floor"))
    remaining_matches_df = search_shards(
        bounded_queries_df,
        f"array_remove(sequence(0L, {num_shards - 1}), {initial_shard_expr})",
        ceil(num_blocks / _BLOCKS_PER_TASK),
    )
    matches_df = initial_matches_df.unionByName(remaining_matches_df)
    padded_candidates_df = candidates_df.selectExpr("id", padded_expr, "is_long")
    for join_sides, row_counts in (
        (
            (valid_queries_df.where("is_long"), padded_candidates_df),
            (query_stats["long"], candidate_stats["rows"]),
        ),
        (
            (
                valid_queries_df.where("NOT is_long"),
                padded_candidates_df.where("is_long"),
            ),
            (query_stats["rows"], candidate_stats["long"]),
        ),
    ):
        if all(row_counts):
            scores_df = _compute_high_precision_scores(
                *join_sides, *compute_partition_counts(*row_counts), metric
            )
            matches_df = matches_df.unionByName(
                scores_df.where("query_id != vec_id") if skip_own else scores_df
            )
    # Overflowed distances rank last. An overflowed inner product may be the best, so rank it first to raise the error.
    order_by = (
        f"score DESC NULLS {'LAST' if metric == 'euclidean' else 'FIRST'}, vec_id"
    )
    top_k_df = top_k_per_group(matches_df, ["query_id", "key"], order_by, k, "rank")
    overflow_expr = "raise_error(concat('The score of query ', query_id, ' and row ', vec_id, ' overflows 64 bits'))"
    return top_k_df.selectExpr(
        "query_id",
        "rank",
        "vec_id",
        f"coalesce(try_cast(score AS long), {overflow_expr}) AS score",
    )
