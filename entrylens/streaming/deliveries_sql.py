"""DuckDB SQL equivalents of the results that the ``deliveries`` jobs return after consuming the entire stream."""

from entrylens.plans.common_sql import DISPLAY, PROFILE_COLUMNS, PROFILES, build_query
from entrylens.plans.ingestion_sql import PARSED

FILE_STATUS_COUNTS = build_query(
    PARSED,
    """SELECT file_name,
        count(*) FILTER (status = 'ok') AS ok_records,
        count(*) FILTER (status = 'header') AS header_records,
        count(*) FILTER (status = 'blank') AS blank_records,
        count(*) FILTER (status = 'malformed') AS malformed_records,
        count(*) FILTER (status = 'bad_id') AS bad_id_records,
        count(DISTINCT internal_id) AS entry_count
    FROM parsed GROUP BY file_name""",
)

PROFILES_WITH_ROW_COUNTS = build_query(
    PROFILES,
    """scorings AS (
        SELECT owners.internal_id, count(*) AS score_rows FROM emotion_scores JOIN owners USING (uuid) GROUP BY ALL)""",
    f"SELECT internal_id, score_rows, {PROFILE_COLUMNS} FROM scorings JOIN wide_profiles USING (internal_id)",
)

ENRICHED_REQUESTS = build_query(
    DISPLAY,
    PROFILES,
    f"""SELECT request_id, r.internal_id, d.internal_id IS NOT NULL AS found, people, places, topics, transcript,
        {PROFILE_COLUMNS}, closest_1, closest_2, closest_3
    FROM requests r LEFT JOIN display d ON d.internal_id = r.internal_id
    LEFT JOIN wide_profiles p ON p.internal_id = d.internal_id
    LEFT JOIN stored s ON s.internal_id = d.internal_id AND s.facet = r.facet""",
)
