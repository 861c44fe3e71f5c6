"""Candidate generation: route vectors to the same cell if they share a term that could yield a high enough score.

Vectors list their terms rarest first. If ``t`` is the rarest term that two vectors share, their cosine comes from
``t`` and later terms alone, so it is bounded by the product of their *suffix norms* (``tails``): their L2 norms from
``t`` on (Bayardo et al., WWW 2007; Anastasiu and Karypis, ICDE 2014). Common terms come last and have small suffix
norms, so a query with a score threshold (``floor``) seldom has to scan their long posting lists.

Rare terms are hashed into shared cells. A common term has dedicated cells, one per band of suffix norms.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens import settings
from entrylens.checkpoints import materialize
from entrylens.operators.similarity import kernels
from entrylens.operators.similarity.tiles import Vectors
from entrylens.operators.skew import SizedTable

_MAX_BANDS = 8
_EXPLODE_CELLS = "explode_outer(cells.cell) AS cell"


def is_small(index: Vectors, routes_per_row: int = 1) -> bool:
    """Return whether a full index scan is cheaper than routing every vector to a few cells."""
    return index.rows * routes_per_row <= index.limit(settings.UNROUTED_ROWS)


def has_long_vectors(index: Vectors) -> bool:
    """Return whether the vectors are too long to replicate once per term (e.g. transcripts)."""
    return index.mean_size > index.limit(settings.ROUTED_TERMS)


def get_max_probe_rows(index: Vectors) -> int:
    """Return the maximum number of rows in a cell that are cheap to scan without splitting it further."""
    return 4 * index.limit(settings.CELL_ROWS)


def _shared_cell_sql(key: str, num_cells: int) -> str:
    return f"-1 - pmod(xxhash64({key}), {max(num_cells, 1)})"


def _dedicated_cell_sql(key: str) -> str:
    return f"(xxhash64({key}) | shiftleft(1L, 63))"


def _with_cells(
    vectors: Vectors, floor_sql: str, cells_sql: str, *keep: str
) -> DataFrame:
    """Return each vector's ``keep`` columns and its sorted ``cells`` array, with shared cells first."""
    suffix_norms = F.arrow_udf(kernels.tail_lengths, "array<double>")("weights").alias(
        "tails"
    )
    # Allow a tolerance, since a score may have been rounded up to its threshold.
    threshold = F.expr(f"greatest({floor_sql} - 1e-9, 0) AS needed")
    return vectors.frame.select("*", suffix_norms, threshold).selectExpr(
        *keep, f"sort_array(array_distinct({cells_sql})) AS cells"
    )


def _explode_cells_with_pair_dedup(
    vectors: Vectors, floor_sql: str, cells_sql: str, without: str, veto: float
) -> Vectors:
    """Explode to one row per vector and cell, such that each pair scores only in the first cell it shares.

    Cell ids are negative and term ids are not, so earlier shared cells can be appended as sentinel terms of weight
    ``veto``. With 1 on one side and -2 on the other, any sentinel in common makes the score negative.

    In a common term's dedicated cell, only pairs that share no rarer term score. The replica for that cell keeps the
    weights from that term on, plus the weight of ``without``. Earlier common terms are also sentinels, and the shared
    cells stand in for the rare terms.
    """
    passthrough_cols = [
        name
        for name in vectors.frame.columns
        if name not in ("terms", "weights", "dfs", "packed")
    ]
    rare_count_sql = (
        f"size(filter(dfs, df -> df <= {vectors.limit(settings.CELL_ROWS)})) AS rare"
    )
    excluded_term_sql = f"coalesce({without}, -1L)"
    cells_df = _with_cells(
        vectors,
        floor_sql,
        cells_sql,
        *passthrough_cols,
        "terms",
        "weights",
        rare_count_sql,
    ).selectExpr(
        "*",
        "size(filter(cells, visit -> visit.start = 0)) AS shared",
        f"int(array_position(terms, {excluded_term_sql})) AS skip",
    )
    earlier_terms_sql = f"array_remove(slice(terms, rare + 1, greatest(start - rare - 1, 0)), {excluded_term_sql})"

    def scored_slices_sql(column: str) -> str:
        excluded_slice_sql = (
            f"slice({column}, greatest(skip, 1), int(skip > 0 AND skip < start))"
        )
        return (
            f"{excluded_slice_sql}, slice({column}, greatest(start, 1), size({column}))"
        )

    return vectors.having(
        materialize(cells_df)
        .selectExpr(
            "*",
            "slice(cells.cell, 1, shared) AS shared_cells",
            "posexplode(cells) AS (earlier, visit)",
        )
        .selectExpr("*", "visit.*")
        .selectExpr(
            "*",
            f"concat(slice(shared_cells, 1, earlier), {earlier_terms_sql}) AS vetoes",
        )
        .selectExpr(
            *passthrough_cols,
            "cell",
            f"concat({scored_slices_sql('terms')}, vetoes) AS terms",
            f"concat({scored_slices_sql('weights')}, array_repeat({veto}D, size(vetoes))) AS weights",
        )
    )


def _term_cells_sql(
    index: Vectors, max_bands: int = _MAX_BANDS, min_df: int = 1, without: str = "NULL"
) -> tuple[str, str]:
    """Return the SQL expressions for a query's cells and an index row's cells.

    Each ``cell`` is paired with ``start``, the 1-based position of its term in the vector, or 0 for a shared cell.
    """
    cell_rows = index.limit(settings.CELL_ROWS)
    shared_cell = _shared_cell_sql("term", ceil(index.weights / cell_rows))
    num_bands = f"least(ceil(dfs[i] / {get_max_probe_rows(index)}), {max_bands})"
    dedicated_cell = (
        f"named_struct('start', i + 1, 'cell', {_dedicated_cell_sql('term, band')})"
    )

    def build_cells_sql(min_norm: str, max_norm: str) -> str:
        first_band, last_band = (
            f"least(floor({norm} * {num_bands}), {num_bands} - 1)"
            for norm in (min_norm, max_norm)
        )
        return f"""flatten(transform(terms, (term, i) -> CASE
            WHEN tails[i] < needed OR dfs[i] < {min_df} OR term <=> {without} THEN array()
            WHEN dfs[i] <= {cell_rows} THEN array(named_struct('start', 0, 'cell', {shared_cell}))
            ELSE transform(sequence({first_band}, {last_band}), band -> {dedicated_cell}) END))"""

    # An index row goes to the band of its suffix norm. A query probes every band that could reach its threshold.
    return build_cells_sql("needed / tails[i]", "1D"), build_cells_sql(
        "tails[i]", "tails[i]"
    )


def by_shared_terms(
    queries: Vectors,
    index: Vectors,
    query_floor: str | None = None,
    index_floor: str = "0D",
    min_df: int = 1,
    without: str = "NULL",
) -> tuple[Vectors, Vectors]:
    """Assign cells so that every pair with a positive score at or above its threshold scores exactly once.

    The thresholds are SQL expressions; ``index_floor`` must hold for all queries. Routing skips terms below ``min_df``
    and the term given by the SQL expression ``without``, so pairs that share no other term may not be compared.
    """
    query_cells_sql, index_cells_sql = _term_cells_sql(
        index, _MAX_BANDS if query_floor else 1, min_df, without
    )
    return (
        _explode_cells_with_pair_dedup(
            queries, query_floor or "0D", query_cells_sql, without, veto=-2
        ),
        _explode_cells_with_pair_dedup(
            index, index_floor, index_cells_sql, without, veto=1
        ),
    )


def compute_cell_sizes(index: Vectors) -> SizedTable:
    """Return the ``count`` of index rows that ``by_shared_terms`` would put in each cell, without replicating vectors."""
    cells_df = _with_cells(index, "0D", _term_cells_sql(index)[1], "pool").selectExpr(
        "pool", _EXPLODE_CELLS
    )
    return SizedTable.of(cells_df.groupBy("cell", "pool").count())


def with_candidate_counts(
    queries: Vectors, index: Vectors, cell_sizes: SizedTable
) -> DataFrame:
    """Add ``meetings``, the number of candidates routing would generate per query. Requires a ``floor`` column."""
    join_keys = ["internal_id", "pool"]
    cells_df = _with_cells(
        queries, "floor", _term_cells_sql(index)[0], *join_keys
    ).selectExpr(*join_keys, _EXPLODE_CELLS)
    counts_df = cell_sizes.attach_to(cells_df, ["cell", "pool"], ["internal_id"])
    return queries.frame.join(
        counts_df.groupBy(*join_keys).agg(
            F.expr("coalesce(sum(count), 0) AS meetings")
        ),
        join_keys,
    )


def route_by_top_terms(
    queries: Vectors, index: Vectors, width: int, cell_rows: int | None = None
) -> tuple[Vectors, Vectors]:
    """Assign cells by each vector's ``width`` highest-weighted terms. This finds most good matches, but not all.

    A pair of common terms is far more selective than either term alone, so the top pairs also get a cell.
    Rare terms share cells of about ``cell_rows`` vectors.
    """
    cell_rows = cell_rows or index.limit(settings.CELL_ROWS)
    num_shared_cells = ceil(min(index.weights, index.rows * width) / cell_rows)
    term_cell = f"if(part.df > {cell_rows}, {_dedicated_cell_sql('part.term')}, {_shared_cell_sql('part.term', num_shared_cells)})"
    pair_cell = _shared_cell_sql(
        "least(one, other), greatest(one, other)", num_shared_cells
    )
    # A term that occurs in only one entry can't match another entry, so it ranks last.
    term_structs = "transform(terms, (term, i) -> struct(dfs[i] > 1 AS linking, weights[i] AS weight, term, dfs[i] AS df))"
    term_cells = f"transform(heavy, part -> {term_cell})"
    pair_cells = f"flatten(transform(common, (one, i) -> transform(slice(common, 1, i), other -> {pair_cell})))"

    def route(vectors: Vectors) -> Vectors:
        return vectors.having(
            vectors.frame.selectExpr(
                "*", f"slice(sort_array({term_structs}, false), 1, {width}) AS heavy"
            )
            .selectExpr(
                "*",
                f"filter(slice(heavy, 1, 3), part -> part.df > {get_max_probe_rows(index)}).term AS common",
            )
            .selectExpr(
                *vectors.frame.columns,
                f"explode(array_union({term_cells}, {pair_cells})) AS cell",
            )
        )

    return route(queries), route(index)
