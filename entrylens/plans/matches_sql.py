"""DuckDB reference queries for the exact (non-approximate) jobs in ``matches``."""

from entrylens.plans.common_sql import (
    TAGS,
    WEIGHTS,
    top_k_subquery,
    cosines,
    build_query,
    unit_weights_cte,
)

_NON_SELF_SCORES = (
    "others AS (SELECT * FROM scores WHERE score > 0 AND neighbor_id != internal_id)"
)
_NON_SELF_TEXT_SCORES = "others WHERE facet = 'transcript'"

_GROUP_PAIRS = """
bags AS (
    SELECT field AS facet, min(internal_id) AS id, count(*) AS members
    FROM (SELECT field, internal_id, list((term, tf) ORDER BY term) AS bag FROM counts GROUP BY ALL)
    GROUP BY field, bag),
group_pairs AS (
    SELECT s.facet, a.id AS left_id, b.id AS right_id, score, a.members AS left_entries, b.members AS right_entries
    FROM scores s
    JOIN bags a ON a.facet = s.facet AND a.id = internal_id JOIN bags b ON b.facet = s.facet AND b.id = neighbor_id
    WHERE score >= 0.8)"""

TEXT_MATCHES = build_query(
    WEIGHTS,
    _NON_SELF_SCORES,
    f"""SELECT internal_id, match_rank, neighbor_id, score
    FROM {top_k_subquery(_NON_SELF_TEXT_SCORES, "internal_id", 3)}""",
)

SIMILAR_TAG_PAIRS = build_query(
    WEIGHTS,
    _GROUP_PAIRS,
    "SELECT * FROM group_pairs WHERE facet != 'transcript' AND left_id < right_id",
)

SIMILAR_TEXT_PAIRS = build_query(
    WEIGHTS,
    _GROUP_PAIRS,
    """SELECT * EXCLUDE (facet) FROM group_pairs
    WHERE facet = 'transcript' AND (left_id < right_id OR left_id = right_id AND left_entries > 1)""",
)

BLENDED_MATCHES = build_query(
    WEIGHTS,
    """blended AS (
        SELECT internal_id, neighbor_id, round(sum(cosine) / 3, 9) AS score
        FROM scores WHERE facet != 'transcript' AND neighbor_id != internal_id GROUP BY ALL)""",
    f"SELECT internal_id, match_rank, neighbor_id, score FROM {top_k_subquery('blended WHERE score > 0', 'internal_id', 3)}",
)

CROSS_DOCUMENT_MATCHES = build_query(
    WEIGHTS,
    _NON_SELF_SCORES,
    """candidates AS (
        SELECT others.*, b.parent_id AS neighbor_parent_id
        FROM others JOIN entries a USING (internal_id) JOIN entries b ON b.internal_id = neighbor_id
        WHERE facet != 'transcript' AND coalesce(a.parent_id != b.parent_id, true))""",
    f"""SELECT facet, internal_id, match_rank, neighbor_id, neighbor_parent_id, score
    FROM {top_k_subquery("candidates", "facet, internal_id", 3)}""",
)

WHOLE_TAG_MATCHES = build_query(
    TAGS,
    "counts AS (SELECT facet AS field, internal_id, tag AS term, 1 AS tf FROM tags)",
    """vocabulary AS (
        SELECT field, term, ln((1 + (SELECT count(*) FROM entries)) / (1 + count(*))) + 1 AS idf
        FROM counts GROUP BY field, term)""",
    unit_weights_cte("weights", "counts", "vocabulary"),
    cosines("scores", "weights", "weights"),
    _NON_SELF_SCORES,
    f"""SELECT facet, internal_id, match_rank, neighbor_id, score, shared_terms AS shared_tags
    FROM {top_k_subquery("others", "facet, internal_id", 3)}""",
)

DOCUMENT_MATCHES = build_query(
    WEIGHTS,
    """documents AS (
        SELECT field, parent_id AS internal_id, term,
            sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY field, parent_id)) AS weight
        FROM weights JOIN entries USING (internal_id)
        WHERE parent_id IS NOT NULL AND field != 'transcript' GROUP BY field, parent_id, term)""",
    cosines("document_scores", "documents", "documents"),
    f"""SELECT facet, internal_id AS parent_id, match_rank, neighbor_id AS related_parent_id, score
    FROM {top_k_subquery("document_scores WHERE score > 0 AND neighbor_id != internal_id", "facet, internal_id", 3)}""",
)

TEXT_MATCH_TAG_SCORES = build_query(
    WEIGHTS,
    _NON_SELF_SCORES,
    f"by_text AS {top_k_subquery(_NON_SELF_TEXT_SCORES, 'internal_id', 3)}",
    "tagged AS (SELECT DISTINCT field AS facet, internal_id FROM weights WHERE field != 'transcript')",
    """pairs AS (
        SELECT facet, internal_id, coalesce(scores.cosine, 0) AS tag_score, match_rank IS NOT NULL AS is_text_match
        FROM tagged JOIN (SELECT facet, internal_id AS neighbor_id FROM tagged) USING (facet)
        LEFT JOIN scores USING (facet, internal_id, neighbor_id)
        LEFT JOIN (SELECT internal_id, neighbor_id, match_rank FROM by_text) USING (internal_id, neighbor_id)
        WHERE neighbor_id != internal_id)""",
    """SELECT facet, internal_id, (count(*) FILTER (is_text_match))::INT AS judged_count,
        round(avg(tag_score) FILTER (is_text_match), 9) AS text_match_score,
        round(list_avg(max(tag_score, 3)), 9) AS best_score, round(avg(tag_score), 9) AS chance_score
    FROM tagged LEFT JOIN pairs USING (facet, internal_id) GROUP BY ALL""",
)
