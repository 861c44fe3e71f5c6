"""Parse, quarantine and upsert the raw CSV records of an entry delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from entrylens.functions.records import (
    is_well_formed,
    extract_raw_fields,
    unquote_field,
)
from entrylens.operators.skew import top_k_per_group
from entrylens.sources.schemas import (
    ENTRY_COLUMNS,
    ENTRY_NUMERIC_COLUMNS,
    EXPORT_HEADERS,
)

STATUSES = ("ok", "header", "blank", "malformed", "bad_id")


def _parse_unsigned_long(expr: str) -> str:
    return rf"if({expr} RLIKE r'\A[0-9]+\z', try_cast({expr} AS long), NULL)"


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``status`` and the 17 entry columns, which are null unless the status is ``ok``. Supports streaming input."""
    status_expr = f"""CASE
        WHEN coalesce(record_text, '') = '' THEN 'blank'
        WHEN NOT {is_well_formed("record_text", "fields", len(ENTRY_COLUMNS))} THEN 'malformed'
        WHEN cells[0] = '{next(iter(EXPORT_HEADERS))}' THEN 'header'
        WHEN {_parse_unsigned_long("cells[0]")} IS NULL THEN 'bad_id'
        ELSE 'ok' END"""
    column_exprs = (
        (
            _parse_unsigned_long(f"cells[{i}]")
            if name in ENTRY_NUMERIC_COLUMNS
            else f"nullif(cells[{i}], '')"
        )
        for i, name in enumerate(ENTRY_COLUMNS)
    )
    # Exploding single-element arrays blocks predicate pushdown, so downstream filters don't repeat the parsing.
    return (
        records.selectExpr(
            "*", f"explode(array({extract_raw_fields('record_text')})) AS fields"
        )
        .selectExpr(
            "*", f"transform(fields, field -> {unquote_field('field')}) AS cells"
        )
        .selectExpr("*", f"explode(array({status_expr})) AS status")
        .selectExpr(
            *records.columns,
            "status",
            *(
                f"if(status = 'ok', {expr}, NULL) AS {name}"
                for name, expr in zip(ENTRY_COLUMNS, column_exprs)
            ),
        )
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.where("status = 'ok'").select(
        "record_id", "file_name", *ENTRY_COLUMNS
    )


def get_quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return the invalid records that need manual repair, with their raw text and rejection reason."""
    invalid = parsed.where("status IN ('malformed', 'bad_id')")
    return invalid.selectExpr(
        "record_id", "file_name", "record_text", "status AS reason"
    )


def upsert_entries(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest accepted record for each id into ``entries``, adding ``outcome`` and ``record_id``."""
    latest_records = top_k_per_group(
        records, ["internal_id"], "record_id DESC", 1, "place"
    )
    unchanged = entries.join(latest_records, "internal_id", "left_anti")
    upserted = latest_records.join(
        entries.selectExpr("internal_id", "'replaced' AS outcome"),
        "internal_id",
        "left",
    )
    return upserted.selectExpr(
        *ENTRY_COLUMNS, "coalesce(outcome, 'inserted') AS outcome", "record_id"
    ).unionByName(
        unchanged.selectExpr(*ENTRY_COLUMNS, "'kept' AS outcome", "NULL AS record_id")
    )
