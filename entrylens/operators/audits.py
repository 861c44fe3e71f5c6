"""Data quality checks for the assumptions other jobs make about entries, scores and stored lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from entrylens.checkpoints import materialize
from entrylens.functions import lists as slots
from entrylens.functions.sql import sql_to_columns
from entrylens.operators.cards import per_facet
from entrylens.operators.recommender import LIST_KEY
from entrylens.operators.skew import SizedTable, lookup
from entrylens.operators.stored_lists import with_unknown_ids
from entrylens.sources.schemas import FIELDS, source_column


def _explode_violations(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    """Return a row with ``keys`` and ``problem`` for each violation condition that an input row matches."""
    violations_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in conditions.items()
    )
    return df.selectExpr(*keys, f"explode(array({violations_sql})) AS problem").where(
        "problem IS NOT NULL"
    )


def audit_entries(entry_rows: DataFrame) -> DataFrame:
    """Return all violations for each entry. Text columns are reduced to boolean flags before any shuffle."""
    blank_checks = {
        f"no_{name}": f"coalesce(trim({source_column(name)}), '') = ''"
        for name in ("uuid", *FIELDS)
    }
    flagged = entry_rows.selectExpr(
        "internal_id",
        "uuid",
        *(f"{sql} AS {name}" for name, sql in blank_checks.items()),
    )
    entries = materialize(flagged.groupBy(*flagged.columns).count())
    duplicate_uuids = (
        entries.where("NOT no_uuid")
        .groupBy("uuid")
        .agg(*sql_to_columns("count(1) AS owners"))
        .where("owners > 1")
    )
    conditions = {
        "repeated_row": "count > 1",
        "id_beyond_int32": f"NOT {slots.fits_int32('internal_id')}",
        "shared_uuid": "owners > 1",
        **{name: name for name in blank_checks},
    }
    return _explode_violations(
        lookup(entries, duplicate_uuids, ["uuid"], ["internal_id"]),
        ["internal_id"],
        conditions,
    )


def audit_uuid_links(entry_rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Reconcile entries and scores by uuid.

    For each uuid in either table, return the entry that receives its scores, its entry and score row counts, and a
    ``status``.
    """
    owners = (
        entry_rows.where("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(
            *sql_to_columns(
                "max(internal_id) AS internal_id",
                "count(DISTINCT internal_id) AS entry_count",
            )
        )
    )
    score_counts = (
        scores.where("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(*sql_to_columns("count(1) AS score_rows"))
    )
    status_expr = """CASE WHEN entry_count = 0 THEN 'unknown' WHEN score_rows = 0 THEN 'unscored'
        WHEN entry_count > 1 THEN 'shared' WHEN score_rows > 1 THEN 'repeated' ELSE 'linked' END AS status"""
    return (
        owners.join(score_counts, "uuid", "full")
        .fillna(0, ["entry_count", "score_rows"])
        .selectExpr("*", status_expr)
    )


def audit_lists(lists: DataFrame, entry_ids: SizedTable) -> DataFrame:
    """Return all violations for each stored list, plus a ``missing_row`` for each entry and facet with no list."""
    annotated = with_unknown_ids(lists, entry_ids).selectExpr(
        "*", f"array_compact({slots.ALL_SLOTS_ARRAY}) AS listed"
    )
    conditions = {
        "unknown_entry": "array_contains(unknown, internal_id)",
        "placeholder": slots.IS_PLACEHOLDER,
        "self_misplaced": f"{slots.SELF_SLOT_INDEX} > 0",
        "self_absent": f"{slots.SELF_SLOT_INDEX} < 0",
        "empty_slot": f"size(listed) < size({slots.ALL_SLOTS_ARRAY})",
        "repeated_match": "size(array_distinct(listed)) < size(listed)",
        "unknown_match": "arrays_overlap(listed, unknown)",
    }
    missing = per_facet(entry_ids.frame).join(lists, list(LIST_KEY), "left_anti")
    return _explode_violations(annotated, LIST_KEY, conditions).unionByName(
        missing.selectExpr(*LIST_KEY, "'missing_row' AS problem")
    )
