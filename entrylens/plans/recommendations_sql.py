"""DuckDB SQL reference queries for the jobs in ``recommendations``."""

from entrylens.plans.common_sql import (
    RECOMMENDED,
    SELF_MOVED_FIRST,
    SLOTS_FROM_IDS,
    WEIGHTS,
    top_k_subquery,
    build_query,
    text_lists_cte,
)

PEOPLE_LISTS = build_query(
    RECOMMENDED,
    f"SELECT internal_id, {SLOTS_FROM_IDS} FROM tag_lists WHERE facet = 'people'",
)
PLACES_LISTS = build_query(
    RECOMMENDED,
    f"SELECT internal_id, {SLOTS_FROM_IDS} FROM tag_lists WHERE facet = 'places'",
)
TOPICS_LISTS = build_query(
    RECOMMENDED,
    f"SELECT internal_id, {SLOTS_FROM_IDS} FROM tag_lists WHERE facet = 'topics'",
)

FINAL_LISTS = build_query(
    RECOMMENDED,
    f"SELECT facet, internal_id, {SLOTS_FROM_IDS}, is_dud AS used_fallback FROM final_lists",
)

_REPLACED = """
replaced AS (
    SELECT facet, internal_id, coalesce(r.ids, t.ids) AS ids, r.ids IS NOT NULL AS used_fallback
    FROM tag_lists t LEFT JOIN replacements r USING (facet, internal_id))"""

FINAL_LISTS_WITH_PLACEHOLDER_FALLBACK = build_query(
    RECOMMENDED,
    "placeholders AS (SELECT facet, internal_id FROM tag_lists WHERE ids = [1, 2, 3, 4])",
    text_lists_cte("replacements", "placeholders", "placeholders"),
    _REPLACED,
    f"""SELECT facet, internal_id, {SLOTS_FROM_IDS}, used_fallback
    FROM (SELECT * REPLACE ({SELF_MOVED_FIRST} AS ids) FROM replaced)""",
)

FULLY_REPAIRED_LISTS = build_query(
    RECOMMENDED,
    text_lists_cte("replacements", "duds", "members"),
    _REPLACED,
    f"""SELECT facet, internal_id, {SLOTS_FROM_IDS}, used_fallback
    FROM (SELECT * REPLACE ([internal_id] || list_filter(ids, lambda id: id != internal_id) AS ids) FROM replaced)""",
)

STORED_LISTS_WITH_FALLBACK = build_query(
    WEIGHTS,
    "duds AS (SELECT facet, internal_id FROM stored SEMI JOIN entries USING (internal_id) WHERE is_placeholder)",
    text_lists_cte("dud_lists", "duds", "duds"),
    f"""SELECT facet, internal_id, {SLOTS_FROM_IDS}, replaced
    FROM (
        SELECT facet, internal_id, coalesce(d.ids, s.ids) AS ids, d.ids IS NOT NULL AS replaced
        FROM stored s LEFT JOIN dud_lists d USING (facet, internal_id))""",
)

STORED_LISTS_WITH_SELF_MOVED = build_query(
    f"""SELECT facet, internal_id, {SLOTS_FROM_IDS}, ids IS DISTINCT FROM old AS moved,
        list_min(ids || [internal_id]) >= -2147483648 AND list_max(ids || [internal_id]) <= 2147483647 AS fits_int32
    FROM (SELECT facet, internal_id, ids AS old, {SELF_MOVED_FIRST} AS ids FROM stored)"""
)

STORED_LISTS_WITH_SELF_INSERTED = build_query(
    f"""SELECT facet, internal_id, {SLOTS_FROM_IDS}, repair
    FROM (
        SELECT facet, internal_id,
            CASE WHEN closest_0 = internal_id THEN 'none' WHEN list_contains(ids, internal_id) THEN 'moved'
                ELSE 'inserted' END AS repair,
            if(repair = 'inserted', [internal_id] || ids, {SELF_MOVED_FIRST}) AS ids
        FROM stored)"""
)

SCORED_SLOTS = build_query(
    RECOMMENDED,
    """slots AS (
        SELECT facet, internal_id, is_dud, generate_subscripts(ids, 1)::INT - 1 AS slot, unnest(ids) AS neighbor_id
        FROM final_lists)""",
    "texts AS (SELECT internal_id, neighbor_id, score AS text_score FROM scores WHERE facet = 'transcript')",
    """origins AS (
        SELECT *, CASE WHEN NOT is_dud AND score > threshold THEN 'tag' WHEN is_dud AND text_score > 0 THEN 'text'
            ELSE 'pad' END AS origin
        FROM slots JOIN judged USING (facet, internal_id, neighbor_id)
        LEFT JOIN texts USING (internal_id, neighbor_id))""",
    """SELECT facet, internal_id, slot, neighbor_id,
        CASE origin WHEN 'tag' THEN score WHEN 'text' THEN text_score ELSE 0 END AS score, origin
    FROM origins""",
)

FALLBACK_LISTS_AMONG_ALL_ENTRIES = build_query(
    RECOMMENDED,
    text_lists_cte("lists", "duds", "members"),
    f"SELECT facet, internal_id, {SLOTS_FROM_IDS} FROM lists",
)

TAG_MATCHES_RERANKED_BY_TEXT = build_query(
    RECOMMENDED,
    """survivors AS (
        SELECT j.facet, internal_id, neighbor_id, coalesce(s.score, 0) AS text_score, j.score AS tag_score
        FROM judged j LEFT JOIN (SELECT * FROM scores WHERE facet = 'transcript') s USING (internal_id, neighbor_id)
        WHERE j.score > threshold)""",
    f"""SELECT facet, internal_id, match_rank, neighbor_id, text_score, tag_score
    FROM {top_k_subquery("survivors", "facet, internal_id", 4, "text_score DESC")}""",
)

TOP_10_ABOVE_P90 = build_query(
    RECOMMENDED,
    "cuts AS (SELECT facet, internal_id, sorted[(90 * (len(sorted) - 1) + 50) // 100 + 1] AS cut FROM sorted_scores)",
    """survivors AS (
        SELECT * FROM scores JOIN cuts USING (facet, internal_id) WHERE score > cut AND neighbor_id != internal_id)""",
    f"SELECT facet, internal_id, match_rank, neighbor_id, score FROM {top_k_subquery('survivors', 'facet, internal_id', 10)}",
)
