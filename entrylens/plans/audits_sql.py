"""DuckDB reference queries for the jobs in ``audits``."""

from entrylens.plans.common_sql import LINKS, WEIGHTS, build_query

ENTRY_PROBLEMS = build_query(
    """flags AS (
        SELECT internal_id,
            internal_id IN (SELECT internal_id FROM journal_entries GROUP BY ALL HAVING count(*) > 1) AS repeated_row,
            try_cast(internal_id AS INT) IS NULL AS id_beyond_int32,
            trim(uuid, ' ') != '' AND count(*) OVER (PARTITION BY uuid) > 1 AS shared_uuid,
            coalesce(trim(uuid, ' '), '') = '' AS no_uuid,
            coalesce(trim(text_only_transcript, ' '), '') = '' AS no_transcript,
            coalesce(trim(people, ' '), '') = '' AS no_people,
            coalesce(trim(places, ' '), '') = '' AS no_places,
            coalesce(trim(topics, ' '), '') = '' AS no_topics
        FROM entries)""",
    """SELECT internal_id, problem
    FROM flags UNPIVOT (applies FOR problem IN (COLUMNS(* EXCLUDE (internal_id)))) WHERE applies""",
)

UUID_LINKS = build_query(
    "owned AS (SELECT uuid, max(internal_id) AS internal_id, count(*) AS owners FROM entries GROUP BY uuid)",
    "scored AS (SELECT uuid, count(*) AS scorings FROM emotion_scores GROUP BY uuid)",
    """SELECT uuid, internal_id, coalesce(owners, 0) AS entry_count, coalesce(scorings, 0) AS score_rows,
        CASE WHEN owners IS NULL THEN 'unknown' WHEN scorings IS NULL THEN 'unscored' WHEN owners > 1 THEN 'shared'
            WHEN scorings > 1 THEN 'repeated' ELSE 'linked' END AS status
    FROM owned FULL JOIN scored USING (uuid) WHERE uuid IS NOT NULL""",
)

LIST_PROBLEMS = build_query(
    "slots AS (SELECT *, unnest(ids) AS id FROM stored)",
    """flags AS (
        SELECT facet, internal_id,
            internal_id NOT IN (SELECT internal_id FROM entries) AS unknown_entry,
            bool_or(is_placeholder) AS placeholder,
            bool_or(id = internal_id AND closest_0 IS DISTINCT FROM internal_id) AS self_misplaced,
            bool_and(id IS DISTINCT FROM internal_id) AS self_absent,
            count(id) < 4 AS empty_slot,
            count(DISTINCT id) < count(id) AS repeated_match,
            bool_or(id IS NOT NULL AND id NOT IN (SELECT internal_id FROM entries)) AS unknown_match
        FROM slots GROUP BY facet, internal_id)""",
    """SELECT facet, internal_id, problem
    FROM flags UNPIVOT (applies FOR problem IN (COLUMNS(* EXCLUDE (facet, internal_id)))) WHERE applies
    UNION ALL
    SELECT facet, internal_id, 'missing_row'
    FROM (SELECT * FROM facets, entries) ANTI JOIN stored USING (facet, internal_id)""",
)

EXPOSURE = build_query(
    """shown AS (
        SELECT facet, internal_id AS owner, closest_1, is_placeholder, unnest(list_distinct(ids[2:])) AS id
        FROM stored SEMI JOIN entries USING (internal_id))""",
    """SELECT f.facet, internal_id, count(id) AS shown_count, count(*) FILTER (id = closest_1) AS first_count,
        count(*) FILTER (is_placeholder) AS placeholder_count
    FROM facets f CROSS JOIN entries LEFT JOIN shown s ON s.facet = f.facet AND id = internal_id AND owner != id
    GROUP BY ALL""",
)

AGREED_LINKS = build_query(
    LINKS,
    "held AS (SELECT * FROM links SEMI JOIN facets USING (facet))",
    """SELECT internal_id, match_id, bool_or(facet = 'people') AS by_people, bool_or(facet = 'places') AS by_places,
        bool_or(facet = 'topics') AS by_topics,
        EXISTS (SELECT 1 FROM held b WHERE b.internal_id = a.match_id AND b.match_id = a.internal_id) AS mutual
    FROM held a GROUP BY internal_id, match_id HAVING count(*) >= 2""",
)

MATCH_EXPLANATIONS = build_query(
    WEIGHTS,
    """shown AS (
        SELECT facet, internal_id, unnest(list_distinct(ids[2:])) AS match_id
        FROM stored SEMI JOIN facets USING (facet))""",
    """shared AS (
        SELECT s.*, a.term, round(a.weight * b.weight, 9) AS contribution
        FROM shown s JOIN weights a ON a.field = facet AND a.internal_id = s.internal_id
        JOIN weights b ON b.field = facet AND b.internal_id = match_id AND b.term = a.term
        WHERE match_id != s.internal_id)""",
    """SELECT facet, internal_id, match_id,
        row_number() OVER (PARTITION BY facet, internal_id, match_id ORDER BY contribution DESC, term)::INT
            AS term_rank,
        term, contribution
    FROM shared QUALIFY term_rank <= 3""",
)

RESCORED_LINKS = build_query(
    WEIGHTS,
    LINKS,
    """SELECT l.internal_id, match_id,
        coalesce(max(score) FILTER (facet = 'people'), 0) AS people_score,
        coalesce(max(score) FILTER (facet = 'places'), 0) AS places_score,
        coalesce(max(score) FILTER (facet = 'topics'), 0) AS topics_score,
        coalesce(max(score) FILTER (facet = 'transcript'), 0) AS text_score
    FROM distinct_links l LEFT JOIN scores s ON s.internal_id = l.internal_id AND neighbor_id = match_id
    GROUP BY ALL""",
)
