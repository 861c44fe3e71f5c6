"""DuckDB reference queries for the jobs in ``ingestion``."""

from entrylens.plans.common_sql import build_query
from entrylens.sources.schemas import ENTRY_COLUMNS, ENTRY_NUMERIC_COLUMNS

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_COLUMNS = ", ".join(ENTRY_COLUMNS)


def _parse_field_sql(name: str) -> str:
    field_expr = f"cells[{ENTRY_COLUMNS.index(name) + 1}]"
    if name in ENTRY_NUMERIC_COLUMNS:
        return f"if(regexp_full_match({field_expr}, '[0-9]+'), try_cast({field_expr} AS BIGINT), NULL)"
    return f"nullif({field_expr}, '')"


PARSED = f"""
split_records AS (
    SELECT *, list_transform(regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS cells
    FROM export_records),
parsed AS (
    SELECT record_id, file_name,
        CASE WHEN coalesce(record_text, '') = '' THEN 'blank'
            WHEN NOT regexp_full_match(record_text || ',', '(?:(?:{_FIELD_PATTERN}),){{17}}') THEN 'malformed'
            WHEN cells[1] = 'Internal ID' THEN 'header'
            WHEN {_parse_field_sql("internal_id")} IS NULL THEN 'bad_id' ELSE 'ok' END AS status,
        {", ".join(f"if(status = 'ok', {_parse_field_sql(name)}, NULL) AS {name}" for name in ENTRY_COLUMNS)}
    FROM split_records)"""

PARSED_RECORDS = build_query(PARSED, "SELECT * EXCLUDE (file_name) FROM parsed")

UPSERTED_ENTRIES = build_query(
    PARSED,
    """delivered AS (
        SELECT * FROM parsed WHERE status = 'ok' QUALIFY record_id = max(record_id) OVER (PARTITION BY internal_id))""",
    f"""SELECT {_COLUMNS},
        if(internal_id IN (SELECT internal_id FROM entries), 'replaced', 'inserted') AS outcome, record_id
    FROM delivered
    UNION ALL
    SELECT {_COLUMNS}, 'kept', NULL FROM entries ANTI JOIN delivered USING (internal_id)""",
)

ENTRIES_WITHOUT_EMPTY_STRINGS = "SELECT {} FROM journal_entries".format(
    ", ".join(
        name if name in ENTRY_NUMERIC_COLUMNS else f"nullif({name}, '') AS {name}"
        for name in ENTRY_COLUMNS
    )
)
