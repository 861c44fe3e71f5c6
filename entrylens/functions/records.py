"""SQL expressions for strict RFC 4180 parsing of a single CSV record.

Spark's ``from_csv`` repairs malformed quoting instead of reporting it, and treats U+FFFF as a line terminator.
"""

from __future__ import annotations

# Matches one field and its trailing comma. It never backtracks, so it runs in linear time and cannot overflow the stack.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'


def extract_raw_fields(record: str) -> str:
    """Extract the fields with their quoting intact, stopping at the first malformed field."""
    return f"regexp_extract_all(concat({record}, ','), r'{_CSV_FIELD_PATTERN}', 1)"


def unquote_field(field: str) -> str:
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def is_well_formed(record: str, fields: str, expected_count: int) -> str:
    """Check that ``fields`` from ``extract_raw_fields`` has ``expected_count`` elements and covers the whole record."""
    consumed_bytes = (
        f"aggregate({fields}, 0, (total, field) -> total + octet_length(field) + 1)"
    )
    return f"(size({fields}) = {expected_count} AND {consumed_bytes} = octet_length({record}) + 1)"
