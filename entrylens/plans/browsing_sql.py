"""DuckDB reference queries for the tag jobs in ``browsing``."""

from entrylens.plans.common_sql import TAGS, VALID_DATE, build_query

TAG_INDEX = build_query(
    TAGS,
    f"""SELECT facet, tag, count(*) AS entry_count, count(DISTINCT parent_id) AS document_count,
        min({VALID_DATE}) AS earliest_date, max({VALID_DATE}) AS latest_date
    FROM tags JOIN entries USING (internal_id) GROUP BY ALL""",
)

TAG_PAIRS = build_query(
    TAGS,
    "counted AS (SELECT *, count(*) OVER (PARTITION BY facet, tag) AS reach FROM tags)",
    """SELECT a.facet AS left_facet, a.tag AS left_tag, b.facet AS right_facet, b.tag AS right_tag,
        count(*) AS together, count(*) * (SELECT count(*) FROM entries) / (a.reach * b.reach) AS lift
    FROM counted a JOIN counted b USING (internal_id) WHERE a.facet < b.facet
    GROUP BY a.facet, a.tag, b.facet, b.tag, a.reach, b.reach""",
)

TAG_VARIANTS = build_query(
    TAGS,
    r"""named AS (
        SELECT facet, tag, count(*) AS entry_count, regexp_extract_all(lower(tag), '[\p{L}\p{M}\p{N}_]+') AS parts,
            list_filter(parts, lambda part, i: i = len(parts) OR NOT regexp_full_match(part, '\p{Ll}\p{M}*')) AS name
        FROM tags GROUP BY facet, tag)""",
    """spelled AS (
        SELECT *, CASE WHEN count(DISTINCT nullif(parts, name)) OVER (PARTITION BY facet, name) > 1
            THEN parts ELSE name END AS words
        FROM named)""",
    """SELECT facet, tag, entry_count, first(tag) OVER w AS usual_tag, first(entry_count) OVER w AS usual_entry_count
    FROM spelled WHERE len(words) > 0
    WINDOW w AS (PARTITION BY facet, words ORDER BY entry_count DESC, tag) QUALIFY tag != usual_tag""",
)

UNTAGGED_MENTIONS = build_query(
    TAGS,
    r"""linked AS (
        SELECT internal_id,
            trim(unnest(regexp_extract_all(text_only_transcript, '\[\[([^\[\]|]+)(\|[^\[\]]*)?\]\]', 1)), ' ') AS tag
        FROM entries)""",
    """SELECT internal_id, facet, tag, count(*) AS mentions
    FROM linked JOIN (SELECT DISTINCT facet, tag FROM tags) USING (tag) ANTI JOIN tags USING (internal_id, facet, tag)
    GROUP BY ALL""",
)
