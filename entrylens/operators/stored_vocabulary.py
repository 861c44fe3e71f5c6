"""Incremental updates to a stored vocabulary, tokenizing only the changed entries."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from entrylens.checkpoints import materialize_with_metrics
from entrylens.functions.sql import sql_to_columns
from entrylens.operators import tfidf
from entrylens.sources.schemas import FIELDS


def update_vocabulary(
    vocabulary: DataFrame,
    entry_count: int,
    changes: DataFrame,
    stop_words: Collection[str],
) -> tuple[DataFrame, int]:
    """Return the updated vocabulary and entry count. In ``changes``, ``sign`` marks entries as added or removed."""
    counts, metrics = materialize_with_metrics(
        tfidf.count_terms(tfidf.tokens(changes, stop_words, FIELDS, keep=["sign"])),
        added="coalesce(sum(sign), 0)",
    )
    entry_count += metrics["added"] // len(FIELDS)
    deltas = counts.selectExpr(
        "field", "sign", "inline(arrays_zip(terms, tfs)) AS (term, tf)"
    ).selectExpr("field", "term", "sign AS df", "sign * tf AS occurrences")
    updated = (
        vocabulary.select(*deltas.columns)
        .unionByName(deltas)
        .groupBy("field", "term")
        .agg(*sql_to_columns("sum(df) AS df", "sum(occurrences) AS occurrences"))
        .where("df > 0")
    )
    return (
        updated.selectExpr("*", f"{tfidf.smoothed_idf_sql('df', entry_count)} AS idf"),
        entry_count,
    )
