"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries favor readability over scalability: they score every pair and sort every list. They expect the
archive's tables to be registered as views with the same names.
"""

from __future__ import annotations


def build_query(*parts: str) -> str:
    """Build a query from the base CTEs and ``parts``: any additional CTEs, followed by the final SELECT."""
    return "WITH RECURSIVE " + ",\n".join((_BASE_CTES, *parts[:-1])) + "\n" + parts[-1]


_BASE_CTES = """
entries AS (SELECT DISTINCT * FROM journal_entries),
facets AS (SELECT unnest(['people', 'places', 'topics']) AS facet),
requests AS (SELECT DISTINCT * FROM view_requests),
stored AS (
    SELECT *, [closest_0, closest_1, closest_2, closest_3] AS ids,
        coalesce(closest_0 = 1 AND closest_1 = 2 AND closest_2 = 3 AND closest_3 = 4, false) AS is_placeholder
    FROM stored_neighbors)"""

MARKUP = r"\||\[\[|\]\]|\\[rtn]"
TRANSCRIPT_MARKUP = rf"{MARKUP}|\[|\]"
# The English weekday and month names.
CALENDAR_WORDS = (
    "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday"
    "|January|February|March|April|May|June|July|August|September|October|November|December"
)
NOISE_PATTERN = f"{TRANSCRIPT_MARKUP}|{CALENDAR_WORDS}"
SLOTS_FROM_IDS = (
    "ids[1] AS closest_0, ids[2] AS closest_1, ids[3] AS closest_2, ids[4] AS closest_3"
)
SELF_MOVED_FIRST = """CASE WHEN list_position(ids, internal_id) IS NULL THEN ids
    ELSE [internal_id] || list_filter(ids, lambda id, i: i != list_position(ids, internal_id)) END"""
VALID_DATE = r"""CASE WHEN regexp_full_match(first_date, '\d{4}-\d\d-\d\d') AND first_date >= '0001'
    THEN try_cast(first_date AS DATE) END"""
PROFILE_COLUMNS = (
    "joy_gratitude, excitement, neutral, anger, sad, fear, satisfaction, hope"
)


def display_cte(name: str, source: str) -> str:
    return f"""
{name} AS (
    SELECT internal_id,
        regexp_replace(coalesce(people, ''), '{MARKUP}', ', ', 'g') AS people,
        regexp_replace(coalesce(places, ''), '{MARKUP}', ', ', 'g') AS places,
        regexp_replace(coalesce(topics, ''), '{MARKUP}', ', ', 'g') AS topics,
        regexp_replace(text_only_transcript, '{MARKUP}', ' ', 'g') AS transcript
    FROM {source})"""


def weighted(source: str, prefix: str = "") -> str:
    """Build the text cleaning, TF-IDF and cosine similarity CTEs for ``source``, prepending ``prefix`` to their names."""
    return rf"""
{prefix}size AS (SELECT count(*) AS n FROM {source}),
{prefix}cleaned AS (
    SELECT internal_id,
        regexp_replace(coalesce(text_only_transcript, ''), '{NOISE_PATTERN}', ' ', 'g') AS transcript,
        regexp_replace(coalesce(people, ''), '{MARKUP}', ' ', 'g') AS people,
        regexp_replace(coalesce(places, ''), '{MARKUP}', ' ', 'g') AS places,
        regexp_replace(coalesce(topics, ''), '{MARKUP}', ' ', 'g') AS topics
    FROM {source}),
{prefix}counts AS (
    SELECT field, internal_id, term, count(*) AS tf
    FROM (
        SELECT field, internal_id, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
        FROM {prefix}cleaned UNPIVOT (text FOR field IN (people, places, topics, transcript)))
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL),
{prefix}vocabulary AS (
    SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS occurrences,
        ln((1 + (SELECT n FROM {prefix}size)) / (1 + count(*))) + 1 AS idf
    FROM {prefix}counts GROUP BY field, term),
{unit_weights_cte(f"{prefix}weights", f"{prefix}counts", f"{prefix}vocabulary")},
{cosines(f"{prefix}scores", f"{prefix}weights", f"{prefix}weights")}"""


def unit_weights_cte(name: str, term_counts: str, vocabulary: str) -> str:
    return f"""
{name} AS (
    SELECT field, internal_id, term, tf,
        tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY field, internal_id)) AS weight
    FROM {term_counts} JOIN {vocabulary} USING (field, term))"""


def cosines(name: str, left: str, right: str) -> str:
    return f"""
{name} AS (
    SELECT field AS facet, a.internal_id, b.internal_id AS neighbor_id, count(*)::INT AS shared_terms,
        sum(a.weight * b.weight) AS cosine, round(sum(a.weight * b.weight), 9) AS score
    FROM {left} a JOIN {right} b USING (field, term)
    GROUP BY ALL)"""


def top_k_subquery(
    source: str, partition_by: str, k: int, order_by: str = "score DESC"
) -> str:
    """Build a subquery that selects the top ``k`` rows of ``source`` per partition, numbered by ``match_rank``."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}, neighbor_id)::INT AS match_rank
    FROM {source} QUALIFY match_rank <= {k})"""


def text_lists_cte(
    name: str, query_entries: str, candidates: str, prefix: str = ""
) -> str:
    """Build a CTE of the top four same-facet ``candidates`` by transcript similarity, per facet and query entry."""
    return f"""
{name} AS (
    SELECT a.facet, a.internal_id, list(b.internal_id ORDER BY coalesce(score, 0) DESC, b.internal_id)[:4] AS ids
    FROM {query_entries} a JOIN {candidates} b USING (facet)
    LEFT JOIN (SELECT * FROM {prefix}scores WHERE facet = 'transcript') s
        ON s.internal_id = a.internal_id AND s.neighbor_id = b.internal_id
    GROUP BY ALL)"""


def recommender_ctes(source: str, prefix: str = "") -> str:
    """Build the CTEs from ``weighted``, followed by those for the thresholds and each recommender stage."""
    return f"""{weighted(source, prefix)},
{prefix}members AS (SELECT facet, internal_id FROM facets, {source}),
{prefix}all_scores AS (
    SELECT a.facet, a.internal_id, b.internal_id AS neighbor_id, coalesce(score, 0) AS score
    FROM {prefix}members a JOIN {prefix}members b USING (facet)
    LEFT JOIN {prefix}scores s ON s.facet = a.facet AND s.internal_id = a.internal_id AND s.neighbor_id = b.internal_id),
{prefix}sorted_scores AS (SELECT facet, internal_id, list_sort(list(score)) AS sorted FROM {prefix}all_scores GROUP BY ALL),
{prefix}judged AS (
    SELECT * FROM {prefix}all_scores
    JOIN (
        SELECT facet, internal_id, sorted[(75 * (len(sorted) - 1) + 50) // 100 + 1] AS threshold
        FROM {prefix}sorted_scores)
    USING (facet, internal_id)),
{prefix}tag_lists AS (
    SELECT facet, internal_id, NOT bool_or(score > threshold) AS is_dud,
        min_by(neighbor_id, (if(score > threshold, -score, 0), neighbor_id), 4) AS ids
    FROM {prefix}judged GROUP BY facet, internal_id),
{prefix}duds AS (SELECT facet, internal_id FROM {prefix}tag_lists WHERE is_dud),
{text_lists_cte(f"{prefix}dud_lists", f"{prefix}duds", f"{prefix}duds", prefix)},
{prefix}final_lists AS (
    SELECT facet, internal_id, is_dud, {SELF_MOVED_FIRST} AS ids
    FROM (
        SELECT facet, internal_id, is_dud, coalesce(d.ids, t.ids) AS ids
        FROM {prefix}tag_lists t LEFT JOIN {prefix}dud_lists d USING (facet, internal_id)))"""


def tags_cte(source: str) -> str:
    return rf"""
tags AS (
    SELECT DISTINCT facet, internal_id, trim(regexp_replace(piece, '\[\[|\]\]|\\[rtn]', '', 'g'), ' ') AS tag
    FROM (
        SELECT facet, internal_id, unnest(string_split(text, '|')) AS piece
        FROM {source} UNPIVOT (text FOR facet IN (people, places, topics)))
    WHERE tag != '')"""


DISPLAY = display_cte("display", "entries")
WEIGHTS = weighted("entries")
RECOMMENDED = recommender_ctes("entries")
TAGS = tags_cte("entries")

LINKS = """
links AS (
    SELECT DISTINCT * FROM (SELECT facet, internal_id, unnest(ids) AS match_id FROM stored WHERE NOT is_placeholder)
    WHERE match_id != internal_id
        AND internal_id IN (SELECT internal_id FROM entries) AND match_id IN (SELECT internal_id FROM entries)),
distinct_links AS (SELECT DISTINCT internal_id, match_id FROM links)"""

REVISED = """
winners AS (
    SELECT * FROM entry_revisions WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY internal_id ORDER BY edited_at DESC NULLS LAST, revision_id DESC) = 1),
revised AS (
    SELECT internal_id, text_only_transcript, people, places, topics, revision_id
    FROM winners WHERE change_type = 'upsert'
    UNION ALL
    SELECT internal_id, text_only_transcript, people, places, topics, NULL
    FROM entries ANTI JOIN winners USING (internal_id))"""

LONG_SCORES = """
long_scores AS (
    SELECT uuid, emotion, if(isfinite(cell), cell, NULL) AS score
    FROM emotion_scores UNPIVOT INCLUDE NULLS (cell FOR emotion IN (COLUMNS(* EXCLUDE (uuid)))))"""

PROFILES = f"""{LONG_SCORES},
owners AS (SELECT uuid, max(internal_id) AS internal_id FROM entries GROUP BY uuid),
categories AS (
    SELECT unnest(names) AS category, generate_subscripts(names, 1)::INT AS position
    FROM (SELECT ['Joy-Gratitude', 'Excitement', 'Neutral', 'Anger', 'Sad', 'Fear', 'Satisfaction', 'Hope'] AS names)),
normalized AS (
    SELECT *, (raw_score - min(raw_score) OVER w) / nullif(max(raw_score) OVER w - min(raw_score) OVER w, 0)
        AS scaled_score
    FROM (
        SELECT internal_id, emotion, if(min(score) = max(score), min(score), avg(score)) AS raw_score
        FROM long_scores JOIN owners USING (uuid) GROUP BY ALL)
    WINDOW w AS (PARTITION BY emotion)),
means AS (
    SELECT internal_id, category, position, count(scaled_score)::INT AS emotion_count, avg(scaled_score) AS mean_score,
        first(emotion ORDER BY round(scaled_score, 9) DESC, emotion) FILTER (scaled_score IS NOT NULL) AS top_emotion
    FROM (SELECT * FROM (SELECT DISTINCT internal_id FROM normalized), categories)
    LEFT JOIN (SELECT * FROM normalized JOIN emotion_categories USING (emotion)) USING (internal_id, category)
    GROUP BY ALL),
profiles AS (
    SELECT internal_id, category, position,
        (mean_score - min(mean_score) OVER w) / coalesce(nullif(max(mean_score) OVER w - min(mean_score) OVER w, 0), 1)
            * if(category = 'Satisfaction', 0.75, 1) AS value
    FROM means WINDOW w AS (PARTITION BY category)),
points AS (
    SELECT internal_id, list(value ORDER BY position) AS point, count(value) AS known FROM profiles GROUP BY ALL),
wide_profiles(internal_id, {PROFILE_COLUMNS}) AS (
    SELECT internal_id, point[1], point[2], point[3], point[4], point[5], point[6], point[7], point[8] FROM points)"""
