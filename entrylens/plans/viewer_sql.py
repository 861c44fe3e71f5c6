"""DuckDB SQL reference queries for the jobs in ``viewer``."""

from entrylens.plans.common_sql import (
    DISPLAY,
    PROFILE_COLUMNS,
    PROFILES,
    RECOMMENDED,
    SELF_MOVED_FIRST,
    build_query,
)

_MATCH_NUMBERS = "numbers AS (SELECT unnest([1, 2, 3]) AS match_number)"
_MATCH_FIELDS = """m.people AS match_people, m.places AS match_places, m.topics AS match_topics,
    m.transcript AS match_transcript"""


def _cards_sql(lists_table: str) -> str:
    return f"""SELECT d.internal_id, f.facet, match_number, ids[match_number + 1] AS match_id,
        d.people, d.places, d.topics, d.transcript, {_MATCH_FIELDS}, {PROFILE_COLUMNS}
    FROM display d CROSS JOIN facets f CROSS JOIN numbers
    LEFT JOIN {lists_table} l ON l.internal_id = d.internal_id AND l.facet = f.facet
    LEFT JOIN display m ON m.internal_id = ids[match_number + 1]
    LEFT JOIN wide_profiles p ON p.internal_id = d.internal_id"""


DISPLAYED_ENTRIES = build_query(DISPLAY, "SELECT * FROM display")

CARDS_FROM_STORED_LISTS = build_query(
    DISPLAY, PROFILES, _MATCH_NUMBERS, _cards_sql("stored")
)

CARDS_FROM_FRESH_LISTS = build_query(
    DISPLAY, PROFILES, RECOMMENDED, _MATCH_NUMBERS, _cards_sql("final_lists")
)

REQUESTED_ENTRIES = build_query(
    DISPLAY,
    """SELECT request_id, r.internal_id, d.internal_id IS NOT NULL AS found, people, places, topics, transcript
    FROM requests r LEFT JOIN display d USING (internal_id)""",
)

REQUESTED_MATCHES = build_query(
    DISPLAY,
    _MATCH_NUMBERS,
    f"""SELECT request_id, match_number, ids[match_number + 1] AS match_id, {_MATCH_FIELDS}
    FROM requests CROSS JOIN numbers LEFT JOIN stored USING (internal_id, facet)
    LEFT JOIN display m ON m.internal_id = ids[match_number + 1]""",
)

REQUESTED_PROFILES = build_query(
    PROFILES,
    "SELECT request_id, position, internal_id, category, value FROM requests JOIN profiles USING (internal_id)",
)

RESPONSES_FROM_FINAL_LISTS = build_query(
    DISPLAY,
    PROFILES,
    _MATCH_NUMBERS,
    f"""published AS (
        SELECT facet, internal_id, {SELF_MOVED_FIRST} AS ids FROM stored SEMI JOIN facets USING (facet)
        WHERE least(internal_id, list_min(ids)) >= -(2 ** 31) AND greatest(internal_id, list_max(ids)) < 2 ** 31)""",
    f"""SELECT request_id, match_number, r.internal_id, d.internal_id IS NOT NULL AS found,
        d.people, d.places, d.topics, d.transcript, {PROFILE_COLUMNS}, ids[match_number + 1] AS match_id,
        {_MATCH_FIELDS}
    FROM requests r CROSS JOIN numbers
    LEFT JOIN display d ON d.internal_id = r.internal_id
    LEFT JOIN wide_profiles p ON p.internal_id = d.internal_id
    LEFT JOIN published l ON l.internal_id = d.internal_id AND l.facet = r.facet
    LEFT JOIN display m ON m.internal_id = ids[match_number + 1]""",
)
