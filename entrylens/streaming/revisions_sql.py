"""DuckDB reference queries for the output of the ``revisions`` jobs after the entire stream is processed."""

from entrylens.plans.common_sql import (
    REVISED,
    top_k_subquery,
    display_cte,
    build_query,
    tags_cte,
    weighted,
)
from entrylens.plans.updates_sql import frozen_scores_ctes

_SAVED_PAGES_CTE = """
saved AS (
    SELECT DISTINCT revision_id AS internal_id, internal_id AS own_id, edited_at,
        text_only_transcript, people, places, topics
    FROM entry_revisions WHERE change_type = 'upsert')"""

DISPLAYED_REVISED_ENTRIES = build_query(
    REVISED,
    display_cte("display", "revised"),
    "SELECT display.*, revision_id FROM display JOIN revised USING (internal_id)",
)

REVISED_TAG_COUNTS = build_query(
    REVISED,
    tags_cte("revised"),
    "SELECT facet, tag, count(*) AS entry_count FROM tags GROUP BY ALL",
)

REVISION_MATCHES = build_query(
    _SAVED_PAGES_CTE,
    frozen_scores_ctes("saved"),
    """candidates AS (
        SELECT * FROM frozen_scores JOIN (SELECT internal_id, own_id FROM saved) USING (internal_id)
        WHERE facet != 'transcript' AND score > 0 AND neighbor_id != own_id)""",
    f"""SELECT internal_id AS revision_id, facet, match_rank, neighbor_id, score
    FROM {top_k_subquery("candidates", "facet, internal_id", 3)}""",
)

DAILY_TAG_GAPS = build_query(
    _SAVED_PAGES_CTE,
    weighted("saved"),
    "with_terms AS (SELECT DISTINCT field AS facet, internal_id, true AS has_terms FROM counts)",
    """SELECT edited_at::DATE AS edit_day, facet, count(*) AS upserts, count(*) - count(has_terms) AS termless
    FROM saved CROSS JOIN facets LEFT JOIN with_terms USING (facet, internal_id)
    WHERE edited_at IS NOT NULL GROUP BY ALL""",
)
