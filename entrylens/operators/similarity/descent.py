"""Approximate nearest neighbors by NN-descent (Dong et al., WWW 2011): a neighbor's neighbor is likely a neighbor too.

A partial scan over the highest-weighted terms seeds the neighbor lists. Each descent iteration runs a local join over
every vector's neighbors and top reverse neighbors. The pairs are scored, and each list keeps the best old and new ones.
Only neighborhoods changed by the previous iteration are joined, so the cost is linear in the number of vectors.

After each iteration a sample is audited, and a pool that meets the quality targets is done. If descent stalls, the
missing matches are unreachable from the current lists, so seeds from more terms are merged into the results.
"""

from __future__ import annotations

import logging
from functools import partial, reduce
from math import ceil, inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize
from entrylens.functions.sql import array_sum
from entrylens.operators.similarity import packing, routing, search, tiles
from entrylens.operators.similarity.audits import Audit
from entrylens.operators.similarity.search import (
    LABEL_COLUMNS,
    QUERY_KEY,
    pool_filter_sql,
)
from entrylens.operators.similarity.tiles import Vectors
from entrylens.operators.skew import lookup, top_k_per_group
from entrylens.operators.tfidf import Corpus

# Extra matches kept per list during refinement, since near misses lead to true neighbors.
_EXTRA_MATCHES = 1
# Heuristics for sizing the seed scan. Only the audit decides when the lists are good enough.
_MISSED_BY_ALL_TERMS = 0.02
_LEAST_TERM_SHARE = 0.12
# If a descent iteration leaves more than the first fraction of a pool's shortfall, the pool is reseeded next. If it
# leaves more than the second, descent is disabled for that pool and it is only reseeded from then on.
_STALLED_SHARE, _USELESS_SHARE = 0.7, 0.9

_log = logging.getLogger(__name__)


def _seed_terms(index: Vectors, recall: float) -> int:
    """Estimate how many top-weighted terms are needed for ``recall``. Doubling them roughly halves the miss rate."""
    term_fraction = _MISSED_BY_ALL_TERMS / max(1 - recall, _MISSED_BY_ALL_TERMS)
    return max(3, ceil(index.mean_size * max(term_fraction, _LEAST_TERM_SHARE)))


def _find_seed_matches(index: Vectors, k: int, recall: float) -> DataFrame:
    cells = routing.route_by_top_terms(
        index, index, _seed_terms(index, recall), cell_rows=1
    )[1]
    return tiles.scan_within_cells(cells, search.make_top_k_reducer(k))


def _build_neighborhoods(lists: DataFrame, max_reverse_neighbors: int) -> DataFrame:
    """Return the ``members`` of each ``center`` with a new edge: itself, its neighbors and top reverse neighbors."""
    edges = lists.selectExpr(*QUERY_KEY, "inline(matches)").where(
        "neighbor_id != internal_id"
    )
    forward_edges = edges.selectExpr(
        "pool", "internal_id AS center", "neighbor_id AS member", "is_old"
    )
    reverse_edges = top_k_per_group(
        edges,
        ["pool", "neighbor_id"],
        "score DESC, internal_id",
        max_reverse_neighbors,
        "follower",
    )
    return (
        forward_edges.union(
            reverse_edges.select("pool", "neighbor_id", "internal_id", "is_old")
        )
        .groupBy("pool", "center")
        .agg(
            F.expr("array_append(collect_set(member), center) AS members"),
            F.expr("min(is_old) AS is_old"),
        )
        .where("NOT is_old")
    )


def _local_joins(lists: DataFrame, index: Vectors, k: int) -> DataFrame:
    """Return each query's top matches among the members of its neighborhoods.

    Neighborhoods with the same minimum member hash share a cell, which needs each vector only once.
    """
    cell_sql = "array_min(transform(members, member -> xxhash64(member))) AS cell"
    cell_members = materialize(
        _build_neighborhoods(lists, k)
        .selectExpr("pool", cell_sql, "explode(members) AS internal_id")
        .distinct()
    )
    cell_vectors = lookup(
        cell_members, index.frame, QUERY_KEY, ["cell"], "inner", most_per_key=index.rows
    )
    return tiles.scan_within_cells(
        index.having(cell_vectors), search.make_top_k_reducer(k)
    )


def _merge_neighbor_lists(
    k: int, *candidates: DataFrame, old: DataFrame | None = None
) -> DataFrame:
    """Merge candidate pairs and the ``old`` lists into materialized top-k lists. ``is_old`` flags existing matches."""
    pair_dfs = [
        pairs.selectExpr(*LABEL_COLUMNS, "neighbor_id", "score", "false AS is_old")
        for pairs in candidates
    ]
    if old is not None:
        old_pairs = old.selectExpr(*LABEL_COLUMNS, "inline(matches)")
        pair_dfs.append(
            old_pairs.selectExpr(
                *LABEL_COLUMNS, "neighbor_id", "score", "true AS is_old"
            )
        )
    distinct_pairs = search.deduplicate_pairs(
        reduce(DataFrame.union, pair_dfs), "score", "is_old"
    )
    return materialize(search.collect_top_k(distinct_pairs, "score DESC", k))


def near_best_matches(
    queries: Vectors,
    index: Vectors,
    k: int,
    score_share: float = 0.95,
    recall: float = 0.9,
    matched: float = 0.98,
) -> DataFrame:
    """Approximate ``search.exact_matches`` for the first copies in the index. Omits ``at_least`` and may miss matches.

    On a sample of every pool, excluding self-matches, it finds ``score_share`` of the exact top scores, ``recall`` of
    the exact matches or equally good ones, and some match for the fraction ``matched`` of the entries that have one.
    """
    quality_targets = (
        f"{array_sum('found.score')} - {score_share} * {array_sum('best.score')}",
        f"size(filter(found, match -> match.score >= array_min(best.score))) - {recall} * size(best)",
        f"sign(size(found)) - {matched} * sign(size(best))",
    )
    audit = Audit.of(queries, index, k, search.exact_matches_in_place, quality_targets)
    list_length = k + _EXTRA_MATCHES
    lists = _merge_neighbor_lists(
        list_length, _find_seed_matches(index, list_length, recall)
    )
    shortfalls, descent_shortfalls, reseed_only_pools, effort, finished_lists = (
        audit.shortfalls(lists),
        {},
        set(),
        1,
        [],
    )
    while shortfalls:
        finished_lists.append(lists.where(f"NOT {pool_filter_sql(list(shortfalls))}"))
        shortfall_ratios = {
            pool: gap / descent_shortfalls.get(pool, inf)
            for pool, gap in shortfalls.items()
        }
        reseed_only_pools |= {
            pool for pool in shortfalls if shortfall_ratios[pool] > _USELESS_SHARE
        }
        stalled_pools = [
            pool
            for pool in shortfalls
            if shortfall_ratios[pool] > _STALLED_SHARE or pool in reseed_only_pools
        ]
        descent_shortfalls, candidates = {
            pool: gap for pool, gap in shortfalls.items() if pool not in stalled_pools
        }, []
        _log.info(
            "Pools short of the bound: %s; of these, seeded again: %s",
            shortfalls,
            stalled_pools,
        )
        if descent_shortfalls:
            descent_filter = pool_filter_sql(list(descent_shortfalls))
            candidates.append(
                _local_joins(
                    lists.where(descent_filter),
                    index.where(descent_filter),
                    list_length,
                )
            )
        if stalled_pools:
            effort *= 2
            candidates.append(
                search.partial_scan(
                    queries.where(pool_filter_sql(stalled_pools)),
                    index.where(pool_filter_sql(stalled_pools)),
                    list_length,
                    effort,
                )
            )
        lists = _merge_neighbor_lists(
            list_length, *candidates, old=lists.where(pool_filter_sql(list(shortfalls)))
        )
        shortfalls = audit.shortfalls(lists, list(shortfalls))
    matches_sql = search.project_matches_sql(f"slice(matches, 1, {k})")
    return reduce(DataFrame.union, finished_lists, lists).selectExpr(
        *LABEL_COLUMNS, f"{matches_sql} AS matches"
    )


def match_transcripts(
    rows: DataFrame, corpus: Corpus, k: int, recall: float
) -> DataFrame:
    """Run ``search.match_within`` with ``near_best_matches`` on long texts, packing their vectors for the shuffle."""

    def vectorize(term_counts: DataFrame) -> DataFrame:
        return packing.with_packed_vectors(
            corpus.vocabulary.vectors(term_counts), corpus.entry_count
        )

    return search.match_within(
        rows,
        vectorize,
        k,
        corpus.entry_count,
        partial(near_best_matches, recall=recall),
    )
