"""DuckDB SQL reference queries for the jobs in ``updates``."""

from entrylens.plans.common_sql import (
    RECOMMENDED,
    REVISED,
    SLOTS_FROM_IDS,
    WEIGHTS,
    top_k_subquery,
    cosines,
    build_query,
    recommender_ctes,
    unit_weights_cte,
    weighted,
)
from entrylens.plans.recommendations_sql import STORED_LISTS_WITH_SELF_INSERTED


def frozen_scores_ctes(source: str) -> str:
    """Build the CTEs for ``frozen_scores``: cosine similarities between ``source`` and the existing entries.

    The vocabulary and IDF weights are fitted on the existing entries only.
    """
    weights_cte = unit_weights_cte("frozen_weights", "outside_counts", "vocabulary")
    scores_cte = cosines("frozen_scores", "frozen_weights", "weights")
    return ",".join([WEIGHTS, weighted(source, "outside_"), weights_cte, scores_cte])


REVISED_ENTRIES = build_query(REVISED, "SELECT * FROM revised")

VOCABULARY_CHANGES = build_query(
    WEIGHTS,
    REVISED,
    weighted("revised", "new_"),
    """SELECT field, term, coalesce(a.df, 0) AS df_before, coalesce(b.df, 0) AS df_after, b.idf AS idf_after
    FROM vocabulary a FULL JOIN new_vocabulary b USING (field, term)""",
)

REFRESHED_LISTS = build_query(
    RECOMMENDED,
    REVISED,
    recommender_ctes("revised", "new_"),
    f"""SELECT facet, internal_id, {SLOTS_FROM_IDS},
        CASE WHEN old IS NULL THEN 'added' WHEN ids IS NULL THEN 'removed' WHEN old = ids THEN 'same'
            ELSE 'changed' END AS outcome
    FROM (SELECT facet, internal_id, ids AS old FROM final_lists)
    FULL JOIN new_final_lists USING (facet, internal_id)""",
)

LIST_CHANGES = build_query(
    RECOMMENDED,
    f"""SELECT facet, internal_id,
        CASE WHEN old IS NULL THEN 'insert' WHEN ids IS NULL THEN 'delete' ELSE 'update' END AS operation,
        {SLOTS_FROM_IDS}
    FROM (SELECT facet, internal_id, ids AS old FROM stored) FULL JOIN final_lists USING (facet, internal_id)
    WHERE ids IS NULL OR old IS DISTINCT FROM list_resize(ids, 4)""",
)

PURGED_LISTS = build_query(
    REVISED,
    """slots AS (
        SELECT facet, internal_id, unnest(ids) AS id, generate_subscripts(ids, 1) AS place
        FROM stored SEMI JOIN revised USING (internal_id))""",
    f"""SELECT facet, internal_id, {SLOTS_FROM_IDS}, removed
    FROM (
        SELECT facet, internal_id, list(id ORDER BY place) FILTER (live) AS ids,
            count(id) FILTER (NOT live)::INT AS removed
        FROM (SELECT *, id IN (SELECT internal_id FROM revised) AS live FROM slots) GROUP BY ALL)""",
)

RETAINED_RELEASES = f"""
SELECT keep_releases, releases.*, release_number = 3 AS is_current
FROM (SELECT unnest([1, 2]) AS keep_releases), (
    SELECT 1 AS release_number, facet, internal_id, closest_0, closest_1, closest_2, closest_3 FROM stored_neighbors
    UNION ALL SELECT 2, * EXCLUDE (repair) FROM ({STORED_LISTS_WITH_SELF_INSERTED})
    UNION ALL SELECT 3, * EXCLUDE (removed) FROM ({PURGED_LISTS})) releases
WHERE release_number > 3 - keep_releases AND facet IN ('people', 'places', 'topics')"""

NEW_ENTRY_MATCHES = build_query(
    REVISED,
    "added AS (SELECT * FROM revised ANTI JOIN entries USING (internal_id))",
    frozen_scores_ctes("added"),
    """bases AS (
        SELECT facet, internal_id,
            if((facet, internal_id) IN (SELECT (field, internal_id) FROM frozen_weights), 'tags', 'text') AS basis
        FROM facets, added)""",
    """candidates AS (
        SELECT b.*, neighbor_id, score
        FROM bases b JOIN frozen_scores s
            ON s.internal_id = b.internal_id AND s.facet = if(basis = 'tags', b.facet, 'transcript')
        WHERE score > 0)""",
    f"""SELECT facet, internal_id, match_rank, neighbor_id, score, basis
    FROM {top_k_subquery("candidates", "facet, internal_id", 3)}""",
)
