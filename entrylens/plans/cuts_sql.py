"""DuckDB reference queries for the exact (non-approximate) jobs in ``cuts``."""

from entrylens.plans.common_sql import RECOMMENDED, build_query

FACET_THRESHOLDS = build_query(
    RECOMMENDED,
    """SELECT facet, internal_id, threshold, count(*) FILTER (score > 0) AS positive_count,
        count(*) FILTER (score > threshold) AS survivor_count
    FROM judged GROUP BY ALL""",
)

FALLBACK_ENTRIES_WITH_REASON = build_query(
    RECOMMENDED,
    "with_terms AS (SELECT DISTINCT field AS facet, internal_id, true AS has_terms FROM counts)",
    """SELECT facet, internal_id,
        CASE WHEN coalesce(CASE facet WHEN 'people' THEN people WHEN 'places' THEN places ELSE topics END, '') = ''
            THEN 'untagged' WHEN has_terms THEN 'all_cut' ELSE 'no_terms' END AS reason
    FROM duds JOIN entries USING (internal_id) LEFT JOIN with_terms USING (facet, internal_id)""",
)

CUTOFF_COMPARISON = build_query(
    RECOMMENDED,
    "report AS (SELECT facet, unnest([50, 75, 90, 99]) AS cut_percent FROM facets)",
    """cuts AS (
        SELECT *, sorted[(cut_percent * (len(sorted) - 1) + 50) // 100 + 1] AS cut
        FROM report LEFT JOIN sorted_scores USING (facet))""",
    """SELECT facet, cut_percent, count(*) FILTER (survivors = 0) AS duds,
        count(*) FILTER (survivors BETWEEN 1 AND 3) AS short_lists, count(*) FILTER (cut = 0) AS zero_thresholds,
        coalesce(sum(survivors), 0)::BIGINT AS survivor_pairs
    FROM (SELECT *, len(list_filter(sorted, lambda score: score > cut)) AS survivors FROM cuts) GROUP BY ALL""",
)
