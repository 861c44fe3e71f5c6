"""DuckDB SQL reference queries for the exact jobs in ``terms``."""

from entrylens.plans.common_sql import (
    CALENDAR_WORDS,
    TRANSCRIPT_MARKUP,
    WEIGHTS,
    build_query,
)

CLEANED_ENTRIES = build_query(
    WEIGHTS,
    """SELECT internal_id, transcript AS text_transcript,
        people AS text_people, places AS text_places, topics AS text_topics
    FROM cleaned""",
)

UNIT_WEIGHTS = build_query(
    WEIGHTS, "SELECT field, internal_id, term, tf, weight FROM weights"
)

VOCABULARY = build_query(
    WEIGHTS, "SELECT field, term, df, occurrences, idf FROM vocabulary"
)

KEYWORDS = build_query(
    WEIGHTS,
    "tag_terms AS (SELECT DISTINCT internal_id, term, true AS found FROM counts WHERE field != 'transcript')",
    """SELECT internal_id,
        row_number() OVER (PARTITION BY internal_id ORDER BY round(weight, 9) DESC, term)::INT AS term_rank,
        term, round(weight, 9) AS weight, found IS NOT NULL AS in_tags
    FROM weights LEFT JOIN tag_terms USING (internal_id, term)
    WHERE field = 'transcript' QUALIFY term_rank <= 5""",
)

NOISE_WORD_EFFECTS = build_query(
    WEIGHTS,
    rf"""uncleaned AS (
        SELECT term, count(DISTINCT internal_id) AS df, count(*) AS occurrences
        FROM (
            SELECT internal_id, unnest(regexp_extract_all(
                lower(regexp_replace(text_only_transcript, '{TRANSCRIPT_MARKUP}', ' ', 'g')), '[\p{{L}}\p{{N}}_]{{2,}}'
            )) AS term
            FROM entries)
        WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY term)""",
    f"""SELECT term, coalesce(b.df, 0) AS df_before, coalesce(a.df, 0) AS df_after,
        coalesce(b.occurrences, 0) AS occurrences_before, coalesce(a.occurrences, 0) AS occurrences_after,
        CASE WHEN df_after = 0 THEN 'removed' WHEN df_before = 0 THEN 'created' ELSE 'changed' END AS effect,
        regexp_full_match(term, lower('{CALENDAR_WORDS}')) AS intended
    FROM uncleaned b FULL JOIN (SELECT * FROM vocabulary WHERE field = 'transcript') a USING (term)
    WHERE df_before != df_after OR occurrences_before != occurrences_after""",
)
