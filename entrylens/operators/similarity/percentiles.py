"""Percentiles of each entry's similarity scores against all entries, including zero scores and the self-match.

Scores are non-negative, so a percentile is the ``rank``-th highest positive score, or 0 if there are fewer.
Pairs with no shared term can therefore be skipped. Pairs that share only a hub (a high-frequency term such as
"county") are counted from the hub's sorted weights instead of being scored. When many other terms are also frequent,
the index is stored in blocks instead of routed, and queries with the same frequent terms reuse scores (see ``stems``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial, reduce
from math import ceil, floor, isqrt, log, sqrt

from pyspark.sql import DataFrame

from entrylens import settings
from entrylens.checkpoints import (
    materialize_freeing,
    materialize_with_metrics,
    materialize_stage,
)
from entrylens.functions.sql import sql_to_columns
from entrylens.operators.similarity import (
    counting,
    kernels,
    pool_blocks,
    routing,
    stems,
    tiles,
)
from entrylens.operators.similarity.hubs import HubBlocks, Hubs
from entrylens.operators.similarity.search import (
    BAG_KEY,
    LABEL_COLUMNS,
    QUERY_KEY,
    exact_matches,
    select_representatives,
)
from entrylens.operators.similarity.tiles import TileReducer, Vectors
from entrylens.operators.skew import lookup
from entrylens.operators.tfidf import Corpus

# An estimated percentile's relative rank error exceeds RANK_ERROR with probability at most FAILURE_RATE.
RANK_ERROR = 0.04
FAILURE_RATE = 0.002

_LABELS = (*LABEL_COLUMNS, "copies")
_RESULT_COLUMNS = (
    *_LABELS,
    "rank",
    f"billionths / {kernels.SCALE} AS threshold",
    "positive_count",
    "survivor_count",
)
# A bracket (candidate score range) is split into _BUCKET_COUNT buckets until it holds at most _LISTED_VECTORS vectors,
# then into one bucket per score. A tile emits a row per query and bucket, so both limits are divided among the ranks.
_BUCKET_COUNT = 48
_LISTED_VECTORS = 256
_MIN_BUCKETS = 8
_BUCKET_SCHEMA = (
    "rank long, bucket long, vectors long, entries long, lowest long, highest long"
)


def quantile_to_rank(entry_count: int, quantile: float | Fraction) -> int:
    """Return the 1-based descending rank of the score nearest to ascending position ``quantile * (N - 1)``."""
    return entry_count - floor(
        Fraction(str(quantile)) * (entry_count - 1) + Fraction(1, 2)
    )


def _build_bag_vectors(corpus: Corpus, df: DataFrame) -> DataFrame:
    return corpus.vocabulary.vectors(select_representatives(df, 1))


def build_distinct_vectors(corpus: Corpus, fields: Sequence[str]) -> Vectors:
    """Build one vector per field and bag, identified by the bag's lowest id, with its size in ``copies``."""
    return Vectors.of(_build_bag_vectors(corpus, corpus.pools(*fields)))


def find_saturated_bags(vectors: DataFrame, rank: int) -> DataFrame:
    """Return the bags that score 1 against at least ``rank`` entries, given all bags' representative ``vectors``.

    Vectors that score 1 differ by less than 0.0001 in every weight. Any weight well above that must therefore belong
    to a term with a document frequency of at least ``rank``, which leaves only a few candidate bags to compare.
    """
    is_common = f"zip_with(dfs, weights, (df, weight) -> df >= {rank} OR weight < 2e-4)"
    candidates = Vectors.of(vectors.where(f"array_min({is_common})"))
    top_matches = exact_matches(candidates.where("copy_rank = 1"), candidates, 1)
    return top_matches.where(f"matches[0].at_least >= {rank}").select(*BAG_KEY)


def _select_in_single_shard(
    queries: Vectors, index: Vectors, ranks: Sequence[int]
) -> DataFrame:
    """Select the scores at ``ranks`` directly. The index must fit in a single task."""
    schema = "rank long, billionths long, positive_count long, survivor_count long"
    reducer = TileReducer(
        partial(counting.ranked_scores, ranks=sorted(set(ranks))), schema, _LABELS
    )
    return tiles.scan_pools(queries, index, reducer, shards=1)


def required_sample_size(
    rank_error: float = RANK_ERROR, failure_rate: float = FAILURE_RATE
) -> int:
    """Return the sample size that bounds any percentile's rank error, by the Dvoretzky-Kiefer-Wolfowitz inequality."""
    if not (0 < rank_error < 1 and 0 < failure_rate < 1):
        raise ValueError(
            f"rank_error and failure_rate must lie between 0 and 1, not {rank_error} and {failure_rate}"
        )
    return ceil(log(2 / failure_rate) / (2 * rank_error**2))


def _sample(
    corpus: Corpus, fields: Sequence[str], sample_size: int
) -> tuple[Vectors, int]:
    """Sample about ``sample_size`` entries and return their distinct vectors and the actual sample size."""
    is_sampled = (
        f"pmod(xxhash64(internal_id), {max(corpus.entry_count, 1)}) < {sample_size}"
    )
    sample, metrics = materialize_with_metrics(corpus.pools(*fields).where(is_sampled))
    return Vectors.of(_build_bag_vectors(corpus, sample)), metrics["rows"] // len(
        fields
    )


def _rank_confidence_interval(fraction: float, sample_size: int) -> tuple[int, int]:
    """Return the sample ranks three standard errors below and above the cutoff for the top ``fraction`` of scores."""
    margin = 1 + 3 * sqrt(sample_size * fraction * (1 - fraction))
    return ceil(fraction * sample_size + margin), max(
        floor(fraction * sample_size - margin), 1
    )


def _estimate_initial_brackets(
    corpus: Corpus,
    fields: Sequence[str],
    bags: Vectors,
    ranks: Sequence[int],
    vector_count: int,
) -> DataFrame:
    """Estimate ``lowest`` and ``highest`` bounds on each bag's score at each ``rank`` among ``vector_count`` vectors."""
    sample, sample_size = _sample(corpus, fields, required_sample_size())
    intervals = {
        rank: _rank_confidence_interval(rank / corpus.entry_count, sample_size)
        for rank in ranks
    }
    estimates = _select_in_single_shard(
        bags, sample, [bound for interval in intervals.values() for bound in interval]
    )
    brackets = ", ".join(
        f"struct({rank}L, at[{low}], at[{high}])"
        for rank, (low, high) in intervals.items()
    )
    return (
        estimates.groupBy(*QUERY_KEY)
        .agg(
            *sql_to_columns(
                "map_from_entries(collect_list(struct(rank, billionths))) AS at"
            )
        )
        .selectExpr(
            *QUERY_KEY,
            f"inline(array({brackets})) AS (rank, lowest, highest)",
            f"{vector_count}L AS vectors",
        )
    )


def _compute_non_hub_histograms(
    queries: Vectors, bags: Vectors, hubs: Hubs
) -> DataFrame:
    """Compute score histograms for pairs that share a non-hub term, subtracting their hub-only counts."""
    reducer = TileReducer(
        partial(counting.score_histograms, hubs=hubs.terms), _BUCKET_SCHEMA, _LABELS
    )
    return tiles.scan_cells(
        *routing.by_shared_terms(queries, bags, without=hubs.term), reducer
    )


def _compute_hub_histograms(
    queries: Vectors, hubs: Hubs, blocks: HubBlocks
) -> DataFrame:
    """Compute score histograms for all pairs that share the hub, ignoring any other shared terms.

    Blocks outside a bracket are counted from their totals. Only blocks that overlap it are scanned.
    """
    bracket_expr = "explode(transform(sequence(1, size(brackets), 4), start -> slice(brackets, start, 4))) AS brackets"
    query_brackets = queries.frame.selectExpr(
        *_LABELS, hubs.weight, bracket_expr
    ).where("brackets[0] > 0")
    block_bounds = blocks.with_bounds(query_brackets).where("most > 0")
    is_above = "least > brackets[2]"
    is_below = "least > 0 AND most < brackets[1]"
    outside_counts = block_bounds.where(f"{is_above} OR {is_below}").selectExpr(
        *_LABELS,
        "brackets[0] AS rank",
        f"if({is_above}, brackets[2] + 1, 1) AS bucket",
        *("vectors", "entries", "least AS lowest", "most AS highest"),
    )
    overlapping = block_bounds.where(f"NOT ({is_above} OR {is_below})").select(
        *query_brackets.columns, "cell"
    )
    reducer = TileReducer(counting.hub_histograms, _BUCKET_SCHEMA, _LABELS)
    return outside_counts.unionByName(
        tiles.scan_cells(blocks.rows.having(overlapping), blocks.rows, reducer)
    )


def _make_routed_histogram_fn(bags: Vectors) -> Callable[[Vectors], DataFrame]:
    """Return a function that computes partial score histograms for queries against all ``bags``."""
    hubs = Hubs.of(bags)
    block_rows = isqrt(bags.limit(settings.TILE_PAIRS))
    if not hubs.terms:
        return lambda queries: _compute_non_hub_histograms(queries, bags, hubs)
    blocks = HubBlocks.of(
        bags.frame.selectExpr(*QUERY_KEY, "copies", hubs.weight), block_rows, size="1"
    )
    return lambda queries: _compute_non_hub_histograms(queries, bags, hubs).unionByName(
        _compute_hub_histograms(queries, hubs, blocks)
    )


def _with_brackets(bags: Vectors, brackets: DataFrame, rank_count: int) -> Vectors:
    """Inner-join each bag to an array of its ``brackets`` for all ranks, so each pass scores its pairs only once."""
    bucket_count, max_listed_vectors = (
        max(limit // rank_count, _MIN_BUCKETS)
        for limit in (_BUCKET_COUNT, _LISTED_VECTORS)
    )
    # The 1e-9 margin allows for rounding differences when another tile sums a score in a different order.
    bucket_width = f"if(vectors <= {max_listed_vectors}, 1, ceil((highest - lowest + 3) / {bucket_count}))"
    flattened = f"flatten(collect_list(array(rank, greatest(lowest - 1, 1), highest + 1, {bucket_width})))"
    padded = f"slice(concat({flattened}, array_repeat(0L, {4 * rank_count})), 1, {4 * rank_count}) AS brackets"
    return Vectors.of(
        bags.frame.join(
            brackets.groupBy(*QUERY_KEY).agg(*sql_to_columns(padded)), list(QUERY_KEY)
        )
    )


def _find_target_buckets(partial_histograms: DataFrame) -> DataFrame:
    """Merge the partial histograms and keep the bucket that contains each target score."""
    aggregations = (
        "sum(vectors) AS vectors",
        "sum(entries) AS entries",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
    )
    window = "PARTITION BY internal_id, pool, rank"
    return (
        partial_histograms.groupBy(*_LABELS, "rank", "bucket")
        .agg(*sql_to_columns(*aggregations))
        .selectExpr(
            "*",
            f"sum(entries) OVER ({window} ORDER BY bucket DESC) - entries AS above",
            f"sum(entries) OVER ({window}) AS positive_count",
        )
        .where("least(rank, positive_count) BETWEEN above + 1 AND above + entries")
    )


def _select_by_narrowing(
    bags: Vectors,
    brackets: DataFrame,
    rank_count: int,
    histogram_fn: Callable[[Vectors], DataFrame],
) -> DataFrame:
    """Run distributed selection by narrowing each bracket to one score. A bad initial estimate only adds passes."""
    is_unresolved = "positive_count >= rank AND lowest < highest"
    resolved = []
    while True:
        target_buckets = _find_target_buckets(
            histogram_fn(_with_brackets(bags, brackets, rank_count))
        )
        buckets, metrics = materialize_with_metrics(
            target_buckets, materialize_freeing, open=f"count_if({is_unresolved})"
        )
        resolved.append(buckets.where(f"NOT ({is_unresolved})"))
        if not metrics["open"]:
            break
        brackets = buckets.where(is_unresolved)
    return reduce(DataFrame.unionByName, resolved).selectExpr(
        "*",
        "if(positive_count < rank, 0, lowest) AS billionths",
        "if(positive_count < rank, positive_count, above) AS survivor_count",
    )


def _select_in_blocks(
    corpus: Corpus, fields: Sequence[str], bags: Vectors, ranks: Sequence[int]
) -> DataFrame:
    """Select the scores at ``ranks`` by scanning blocks instead of routing.

    Scoring is skipped for any rank that exceeds the number of entries sharing a term with the bag.
    """
    blocks = pool_blocks.PoolBlocks.of(bags)
    rank_literals = ", ".join(f"{rank}L" for rank in sorted(set(ranks)))

    def find_low_overlap_bags() -> DataFrame:
        reducer = TileReducer(stems.overlaps, "entries long, least double", _LABELS)
        overlaps = blocks.scan(bags.where(f"array_max(dfs) < {max(ranks)}"), reducer)
        totals = overlaps.groupBy(*_LABELS).agg(
            *sql_to_columns("sum(entries) AS positive_count", "min(least) AS least")
        )
        return totals.where(f"positive_count < {max(ranks)} AND least > 0").drop(
            "least"
        )

    low_overlap_bags = materialize_stage(find_low_overlap_bags)
    zero_score_exprs = (
        f"explode(array({rank_literals})) AS rank",
        "0L AS billionths",
        "positive_count AS survivor_count",
    )
    unscored = low_overlap_bags.selectExpr("*", *zero_score_exprs).where(
        "positive_count < rank"
    )
    bags_to_score = Vectors.of(
        bags.frame.join(
            low_overlap_bags.where(f"positive_count < {min(ranks)}"),
            list(QUERY_KEY),
            "left_anti",
        )
    )
    if not bags_to_score.rows:
        return unscored.selectExpr(*_RESULT_COLUMNS)
    brackets = _estimate_initial_brackets(
        corpus, fields, bags_to_score, ranks, bags.rows
    ).join(unscored, [*QUERY_KEY, "rank"], "left_anti")
    histogram_fn = partial(
        blocks.scan, reducer=TileReducer(stems.histograms, _BUCKET_SCHEMA, _LABELS)
    )
    scored = _select_by_narrowing(bags_to_score, brackets, len(ranks), histogram_fn)
    return scored.selectExpr(*_RESULT_COLUMNS).union(
        unscored.selectExpr(*_RESULT_COLUMNS)
    )


def compute_bag_thresholds(
    corpus: Corpus,
    fields: Sequence[str],
    ranks: Sequence[int],
    bags: Vectors | None = None,
) -> DataFrame:
    """Compute the exact ``threshold``, ``positive_count`` and ``survivor_count`` per non-empty bag and ``rank``.

    Pass ``bags`` to reuse an existing ``build_distinct_vectors`` result for the same fields.
    """
    bags = bags or build_distinct_vectors(corpus, fields)
    if bags.tile_sides == 1 and routing.is_small(bags):
        return _select_in_single_shard(bags, bags, ranks).selectExpr(*_RESULT_COLUMNS)
    if pool_blocks.are_worthwhile(bags):
        return materialize_stage(lambda: _select_in_blocks(corpus, fields, bags, ranks))
    brackets = _estimate_initial_brackets(corpus, fields, bags, ranks, bags.rows)
    return _select_by_narrowing(
        bags, brackets, len(ranks), _make_routed_histogram_fn(bags)
    ).selectExpr(*_RESULT_COLUMNS)


def _expand_bags_to_entries(
    corpus: Corpus,
    fields: Sequence[str],
    bag_stats: DataFrame,
    value_columns: Sequence[str],
) -> DataFrame:
    entries = corpus.pools(*fields).select(*LABEL_COLUMNS)
    joined = lookup(
        entries,
        bag_stats.select(*BAG_KEY, *value_columns),
        BAG_KEY,
        ["internal_id"],
        most_per_key=corpus.entry_count,
    )
    return joined.selectExpr(
        "pool AS facet",
        "internal_id",
        *(f"coalesce({name}, 0) AS {name}" for name in value_columns),
    )


def compute_exact_thresholds(
    corpus: Corpus, facets: Sequence[str], quantile: float
) -> DataFrame:
    """Compute the ``threshold`` per ``facet`` and entry, with counts of the scores above 0 and above the threshold."""
    bag_stats = compute_bag_thresholds(
        corpus, facets, [quantile_to_rank(corpus.entry_count, quantile)]
    )
    return _expand_bags_to_entries(
        corpus, facets, bag_stats, ["threshold", "positive_count", "survivor_count"]
    )


def estimate_thresholds(
    corpus: Corpus, facets: Sequence[str], quantile: float, sample_size: int
) -> DataFrame:
    """Estimate each entry's ``threshold`` from its scores against about ``sample_size`` random entries."""
    sample, actual_size = _sample(corpus, facets, sample_size)
    bag_stats = _select_in_single_shard(
        build_distinct_vectors(corpus, facets),
        sample,
        [quantile_to_rank(actual_size, quantile)],
    )
    return _expand_bags_to_entries(
        corpus, facets, bag_stats.selectExpr(*_RESULT_COLUMNS), ["threshold"]
    )
