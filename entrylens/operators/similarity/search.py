"""Top-k and threshold search by cosine similarity. Scores are rounded to nine decimals; ties go to the lower id.

Entries with the same ``bag`` have the same vector. Each bag is queried once and is represented in the index
by its few lowest ids, so a third of the collection sharing one tag costs no more than a handful of entries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens import settings
from entrylens.checkpoints import materialize, materialize_stage
from entrylens.functions.sql import double_literal, string_array
from entrylens.operators.similarity import kernels, prefixes, routing, tiles
from entrylens.operators.similarity.tiles import TileReducer, Vectors
from entrylens.operators.skew import SizedTable, lookup, top_k_per_group

BAG_KEY = ("bag", "pool")
QUERY_KEY = ("internal_id", "pool")
LABEL_COLUMNS = ("internal_id", *BAG_KEY)
# Computes the bag of a vector that isn't derived directly from term counts.
VECTOR_BAG_HASH = "unhex(md5(to_json(struct(terms, transform(weights, weight -> floor(weight * 1e13)))))) AS bag"

SearchFn = Callable[[Vectors, Vectors, int], DataFrame]
VectorizeFn = Callable[[DataFrame], DataFrame]

_MATCH_SCHEMA = "neighbor_id long, score double, entries long"
# Number of queries to sample and answer with a full scan when planning an exact search.
_SAMPLE_QUERY_COUNT = 400


def select_representatives(rows: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` lowest ids per bag, ranked by ``copy_rank``. Their ``copies`` sum to the bag's size."""
    bag_sizes_df = rows.groupBy(*BAG_KEY).count()
    return (
        top_k_per_group(rows, BAG_KEY, "internal_id", k, "copy_rank")
        .join(bag_sizes_df, list(BAG_KEY))
        .selectExpr(
            *rows.columns,
            "copy_rank",
            f"if(copy_rank = 1, greatest(count - {k}, 0) + 1, 1) AS copies",
        )
    )


def collect_top_k(found: DataFrame, order: str, k: int) -> DataFrame:
    """Return one row per query, with its top ``k`` rows by ``order`` collected into the ``matches`` array."""
    fields = [name for name in found.columns if name not in (*LABEL_COLUMNS, "place")]
    top_k_df = top_k_per_group(
        found.select(*LABEL_COLUMNS, *fields),
        LABEL_COLUMNS,
        f"{order}, neighbor_id",
        k,
        "place",
    )
    return top_k_df.groupBy(*LABEL_COLUMNS).agg(
        F.expr(
            f"sort_array(collect_list(struct(place, {', '.join(fields)}))) AS matches"
        )
    )


def deduplicate_pairs(found: DataFrame, *values: str) -> DataFrame:
    """Deduplicate pairs that were scored more than once, keeping the maximum of each ``values`` column."""
    max_exprs = (F.max(column).alias(column) for column in values)
    return (
        found.repartition(*QUERY_KEY)
        .groupBy(*LABEL_COLUMNS, "neighbor_id")
        .agg(*max_exprs)
    )


def make_top_k_reducer(k: int) -> TileReducer:
    return TileReducer(
        partial(kernels.best_matches, k=k),
        f"place long, {_MATCH_SCHEMA}",
        LABEL_COLUMNS,
    )


def _get_top_term_count(index: Vectors) -> int:
    return max(3, ceil(index.mean_size / 8))


def partial_scan(
    queries: Vectors, index: Vectors, k: int, effort: int = 1
) -> DataFrame:
    """Find approximate nearest neighbors with exact scores, at a cost linear in the number of vectors."""
    routed_sides = routing.route_by_top_terms(
        queries, index, width=effort * _get_top_term_count(index)
    )
    return tiles.scan_cells(
        *routed_sides,
        make_top_k_reducer(k),
        probe_rows=effort * routing.get_max_probe_rows(index),
    )


def _merge_tiles(found: DataFrame, k: int) -> DataFrame:
    running_total_sql = f"sum(entries) OVER (PARTITION BY {', '.join(LABEL_COLUMNS)} ORDER BY score DESC) AS at_least"
    return collect_top_k(
        found.selectExpr(*LABEL_COLUMNS, "neighbor_id", "score", running_total_sql),
        "score DESC",
        k,
    )


def scanned_matches(queries: Vectors, index: Vectors, k: int) -> DataFrame:
    return tiles.scan_pools(
        queries, index, make_top_k_reducer(k), merge=partial(_merge_tiles, k=k)
    )


def _search_in_place(queries: Vectors, index: Vectors, k: int) -> DataFrame:
    return _merge_tiles(tiles.scan_in_place(queries, index, make_top_k_reducer(k)), k)


def collect_pools_where(rows: DataFrame, agg_condition: str) -> list[str]:
    return [
        row.pool
        for row in rows.groupBy("pool")
        .agg(F.expr(f"{agg_condition} AS holds"))
        .where("holds")
        .collect()
    ]


def pool_filter_sql(pools: Sequence[str]) -> str:
    return f"array_contains({string_array(pools)}, pool)"


def sample_filter_sql(queries: Vectors) -> str:
    return f"pmod(xxhash64(internal_id, 2), {max(queries.rows, 8 * _SAMPLE_QUERY_COUNT)}) < {_SAMPLE_QUERY_COUNT}"


@dataclass(frozen=True)
class QueryRouter:
    """Routes queries using an index's cell sizes and a per-pool budget of candidates per query."""

    index: Vectors
    sizes: SizedTable
    budgets: SizedTable

    @classmethod
    def of(cls, index: Vectors) -> QueryRouter:
        budget = F.expr(
            f"count(1) * {index.limit(settings.ROUTED_PERCENT)} / 100 AS budget"
        )
        return cls(
            index,
            routing.compute_cell_sizes(index),
            SizedTable.of(index.frame.groupBy("pool").agg(budget)),
        )

    def _costed(self, queries: Vectors, floors_df: DataFrame) -> DataFrame:
        bounded_queries = Vectors.of(
            queries.frame.join(floors_df, list(QUERY_KEY), "left").fillna(0, ["floor"])
        )
        return self.budgets.attach_to(
            routing.with_candidate_counts(bounded_queries, self.index, self.sizes),
            ["pool"],
            ["internal_id"],
        )

    def paying_pools(
        self, sample_queries: Vectors, answers: DataFrame, k: int
    ) -> list[str]:
        """Return the pools where score thresholds would have saved the sample queries more than they cost to compute."""
        costs_df = self._costed(
            sample_queries,
            answers.selectExpr(*QUERY_KEY, f"get(matches, {k - 1}).score AS floor"),
        )
        probe_cost = _get_top_term_count(self.index) * routing.get_max_probe_rows(
            self.index
        )
        return collect_pools_where(
            costs_df, f"avg(budget - least(meetings, budget)) > {probe_cost}"
        )

    def route(
        self, queries: Vectors, pools: Sequence[str], k: int
    ) -> tuple[DataFrame, DataFrame]:
        """Route the queries in ``pools``. Return the ``matches`` of those within budget, and the over-budget queries.

        Replicating vectors to cells is the largest shuffle of a search. A large index is therefore processed one pool
        at a time, releasing each pool's replicas before the next begins.
        """
        pool_batches = (
            [[pool] for pool in pools] if self.index.tile_sides > 1 else [pools]
        )
        routed_dfs, over_budget_dfs = zip(
            *(self._route_together(queries, batch, k) for batch in pool_batches)
        )
        return reduce(DataFrame.unionByName, routed_dfs), reduce(
            DataFrame.unionByName, over_budget_dfs
        )

    def _route_together(
        self, queries: Vectors, pools: Sequence[str], k: int
    ) -> tuple[DataFrame, DataFrame]:
        pool_queries = queries.where(pool_filter_sql(pools))
        pool_index = self.index.where(pool_filter_sql(pools))

        def compute_costs() -> DataFrame:
            kth_matches_df = partial_scan(pool_queries, pool_index, k).where(
                f"place = {k}"
            )
            return self._costed(
                pool_queries,
                kth_matches_df.groupBy(*QUERY_KEY).agg(F.expr("max(score) AS floor")),
            )

        def find_matches() -> DataFrame:
            within_budget = pool_queries.having(
                costs_df.where("meetings < budget").drop("meetings", "budget")
            )
            routed_sides = routing.by_shared_terms(within_budget, pool_index, "floor")
            candidates_df = tiles.scan_cells(
                *routed_sides, make_top_k_reducer(k).repeating("floor")
            )
            return _merge_tiles(candidates_df.where("score >= floor - 2e-9"), k)

        costs_df = materialize_stage(compute_costs)
        return materialize_stage(find_matches), costs_df.where(
            "meetings >= budget"
        ).select(*queries.frame.columns)


def exact_matches(queries: Vectors, index: Vectors, k: int) -> DataFrame:
    """Return each query's top ``k`` ``matches`` with a positive score, omitting queries that have none.

    Each match has ``neighbor_id``, ``score`` and ``at_least``: the number of entries with an equal or higher score.

    A query can be *routed*: an approximate search gives a lower bound on its ``k``-th best score, and the query then
    probes only the terms that can reach that threshold. Candidates are counted up front, and a query with too many
    falls back to a full scan of its pool. A sample of queries determines for each pool whether computing thresholds
    is worthwhile, so the search costs no more than scoring every pair once. Long vectors always use a full scan.
    """
    if routing.is_small(index) or routing.has_long_vectors(index):
        return scanned_matches(queries, index, k)
    router = QueryRouter.of(index)
    sample_filter = sample_filter_sql(queries)
    sample_queries = Vectors.of(queries.frame.where(sample_filter))
    remaining_queries = queries.where(f"NOT ({sample_filter})")
    # With an in-place scan, a task holds one batch of a large index at a time rather than a whole block.
    search_fn = (
        _search_in_place
        if sample_queries.tile_sides == 1 < index.tile_sides
        else scanned_matches
    )
    matches_df = materialize(search_fn(sample_queries, index, k))
    pools = router.paying_pools(sample_queries, matches_df, k)
    unrouted_df = remaining_queries.frame.where(f"NOT {pool_filter_sql(pools)}")
    if pools:
        routed_df, over_budget_df = router.route(remaining_queries, pools, k)
        matches_df = matches_df.unionByName(routed_df)
        unrouted_df = unrouted_df.unionByName(over_budget_df)
    return scanned_matches(Vectors.of(unrouted_df), index, k).unionByName(matches_df)


def project_matches_sql(matches_sql: str = "matches") -> str:
    """Return SQL that projects each match to its ``place``, ``neighbor_id`` and ``score`` fields."""
    return f"transform({matches_sql}, m -> named_struct('place', m.place, 'neighbor_id', m.neighbor_id, 'score', m.score))"


def exact_matches_in_place(queries: Vectors, index: Vectors, k: int) -> DataFrame:
    """Like ``exact_matches``, but avoid shuffling a repeatedly queried index when there are few queries.

    A large index of long vectors needs a full scan anyway, so it is scanned in place if the queries fit in one task.
    """
    is_large_full_scan = routing.has_long_vectors(index) and not routing.is_small(index)
    if queries.tile_sides > 1 or (
        queries.rows > routing.get_max_probe_rows(index) and not is_large_full_scan
    ):
        return exact_matches(queries, index, k)
    return _search_in_place(queries, index, k)


def join_bag_matches(
    rows: DataFrame, matches_df: DataFrame, pool_size: int
) -> DataFrame:
    """Join each row to its bag's ``matches``, defaulting to an empty array."""
    members_df = rows.select(*LABEL_COLUMNS)
    joined_df = lookup(
        members_df,
        matches_df.select(*BAG_KEY, "matches"),
        BAG_KEY,
        ["internal_id"],
        most_per_key=pool_size,
    )
    return joined_df.selectExpr(
        "pool", "internal_id", "coalesce(matches, array()) AS matches"
    )


def match_within(
    rows: DataFrame,
    vectorize: VectorizeFn,
    k: int,
    pool_size: int,
    search: SearchFn = exact_matches,
) -> DataFrame:
    """Return each row's ``pool``, ``internal_id`` and top ``k`` ``matches`` within its pool, allowing self-matches.

    ``vectorize`` converts rows to vectors, and ``pool_size`` is an upper bound on the rows in a pool.
    """
    index = Vectors.of(vectorize(select_representatives(rows, k)))
    return join_bag_matches(
        rows, search(index.where("copy_rank = 1"), index, k), pool_size
    )


def match_against(
    rows: DataFrame,
    vectorize: VectorizeFn,
    index: Vectors,
    k: int,
    pool_size: int,
    search: SearchFn = exact_matches,
) -> DataFrame:
    """Like ``match_within``, but search another collection's index of ``k`` representatives per bag."""
    queries = Vectors.of(
        vectorize(top_k_per_group(rows, BAG_KEY, "internal_id", 1, "copy_rank"))
    )
    return join_bag_matches(rows, search(queries, index, k), pool_size)


def non_self_matches_sql(k: int, id_col: str = "internal_id") -> str:
    """Return SQL for the first ``k`` ``matches``, excluding self-matches. The search must have requested ``k + 1``."""
    return f"slice(filter(matches, match -> match.neighbor_id != {id_col}), 1, {k})"


def explode_matches(
    matches_df: DataFrame,
    matches_sql: str,
    *keys: str,
    values: Sequence[str] = ("score",),
) -> DataFrame:
    """Return one row per match: the ``keys`` expressions, a 1-based ``match_rank``, ``neighbor_id`` and ``values``."""
    return matches_df.selectExpr(
        "*", f"posexplode({matches_sql}) AS (place, match)"
    ).selectExpr(
        *keys,
        "place + 1 AS match_rank",
        *(f"match.{name}" for name in ("neighbor_id", *values)),
    )


def explode_padded_matches(matches_df: DataFrame, k: int, *keys: str) -> DataFrame:
    """Explode each match list to exactly ``k`` rows, excluding self-matches and padding unfilled ranks with nulls."""
    padded_sql = f"zip_with(sequence(1, {k}), {non_self_matches_sql(k)}, (place, match) -> match)"
    return explode_matches(matches_df, padded_sql, *keys)


def find_similar_pairs(bags: Vectors, min_score: float) -> DataFrame:
    """Return all pairs of bags within a pool that score at least ``min_score``. Expects one representative per bag."""
    if not 0 < min_score <= 1:
        raise ValueError(f"min_score must be above 0 and at most 1, not {min_score}")
    reducer = TileReducer(
        partial(kernels.strong_pairs, min_score=min_score),
        _MATCH_SCHEMA,
        (*QUERY_KEY, "copies"),
    )
    if routing.is_small(bags):
        pairs_df = tiles.scan_pools(bags, bags, reducer)
    elif routing.has_long_vectors(bags):
        num_blocks = bags.tile_sides
        kernel = partial(prefixes.strong_pairs, min_score=min_score)
        blocks = tiles.materialize_blocks(
            bags.frame, f"pmod(xxhash64(internal_id), {num_blocks})", num_blocks, "pool"
        )
        join_condition = "kind = other_kind AND block <= other_block"
        pairs_df = tiles.reduce_block_pairs(
            blocks, blocks, join_condition, kernel, reducer.schema(bags.frame)
        )
    else:
        floor_sql = double_literal(min_score)
        pairs_df = tiles.scan_cells(
            *routing.by_shared_terms(bags, bags, floor_sql, floor_sql, min_df=2),
            reducer,
        )
    return pairs_df.selectExpr(
        "pool",
        "internal_id AS left_id",
        "neighbor_id AS right_id",
        "score",
        "copies AS left_entries",
        "entries AS right_entries",
    )
