"""DuckDB reference queries for the exact (non-approximate) jobs in ``emotions``."""

from entrylens.plans.common_sql import (
    DISPLAY,
    PROFILES,
    TAGS,
    VALID_DATE,
    top_k_subquery,
    build_query,
)

LONG_PROFILES = build_query(
    PROFILES, "SELECT internal_id, category, position, value FROM profiles"
)

PROFILES_BY_SHEET = build_query(
    PROFILES,
    """SELECT internal_id, category, (dense_rank() OVER (ORDER BY internal_id) - 1) // 1000 AS sheet, position, value
    FROM profiles""",
)

SCALED_SCORES = build_query(
    PROFILES, "SELECT internal_id, emotion, raw_score, scaled_score FROM normalized"
)

CATEGORY_MEANS = build_query(
    PROFILES,
    "SELECT internal_id, category, emotion_count, mean_score, top_emotion FROM means",
)

NEAREST_PROFILES = build_query(
    PROFILES,
    """distances AS (
        SELECT a.internal_id, b.internal_id AS neighbor_id, round(list_distance(a.point, b.point), 9) AS distance
        FROM points a JOIN points b ON a.internal_id != b.internal_id WHERE a.known = 8 AND b.known = 8)""",
    f"SELECT internal_id, match_rank, neighbor_id, distance FROM {top_k_subquery('distances', 'internal_id', 3, 'distance')}",
)

TAG_PROFILES = build_query(
    PROFILES,
    TAGS,
    """SELECT facet, tag, category, count(value) AS entry_count, avg(value) AS mean_value
    FROM tags JOIN profiles USING (internal_id) GROUP BY ALL""",
)

DOCUMENT_PROFILES = build_query(
    PROFILES,
    """SELECT parent_id, category, count(value) AS entry_count, avg(value) AS mean_value, max(value) AS max_value
    FROM entries JOIN profiles USING (internal_id) WHERE parent_id IS NOT NULL GROUP BY ALL""",
)

MONTHLY_PROFILES = build_query(
    PROFILES,
    f"""SELECT if({VALID_DATE} IS NULL, 'undated', first_date[:7]) AS entry_month, category,
        count(value) AS entry_count, avg(value) AS mean_value, max(value) AS max_value
    FROM entries JOIN profiles USING (internal_id) GROUP BY ALL""",
)

TOP_ENTRIES_PER_CATEGORY = build_query(
    PROFILES,
    DISPLAY,
    """SELECT category,
        row_number() OVER (PARTITION BY category ORDER BY round(value, 9) DESC, internal_id)::INT AS entry_rank,
        internal_id, round(value, 9) AS value, people, places, topics, transcript
    FROM profiles JOIN display USING (internal_id) WHERE value IS NOT NULL QUALIFY entry_rank <= 10""",
)

CORRELATIONS = build_query(
    PROFILES,
    """names AS (
        SELECT column_name AS emotion, category
        FROM (DESCRIBE emotion_scores) LEFT JOIN emotion_categories ON emotion = column_name
        WHERE column_name != 'uuid')""",
    """measured AS (
        SELECT a.emotion AS left_emotion, b.emotion AS right_emotion,
            count(*) AS shared, corr(a.raw_score, b.raw_score) AS r
        FROM normalized a JOIN normalized b USING (internal_id)
        WHERE a.raw_score IS NOT NULL AND b.raw_score IS NOT NULL GROUP BY ALL)""",
    """SELECT a.emotion AS left_emotion, b.emotion AS right_emotion, coalesce(shared, 0) AS entry_count,
        if(isfinite(r), r, NULL) AS correlation, coalesce(a.category = b.category, false) AS same_category
    FROM names a JOIN names b ON a.emotion < b.emotion
    LEFT JOIN measured m ON m.left_emotion = a.emotion AND m.right_emotion = b.emotion""",
)

LEADING_CATEGORIES = build_query(
    PROFILES,
    """charts AS (
        SELECT 'standard' AS setting, * FROM profiles
        UNION ALL
        SELECT 'trial', internal_id, category, rank() OVER (PARTITION BY internal_id ORDER BY category)::INT,
            value / if(category = 'Satisfaction', 0.75, 1)
        FROM profiles)""",
    """SELECT setting, internal_id, if(value IS NULL, NULL, category) AS category,
        if(value IS NULL, NULL, position) AS position, value
    FROM charts
    QUALIFY row_number() OVER (PARTITION BY setting, internal_id ORDER BY round(value, 9) DESC, charts.position) = 1""",
)
