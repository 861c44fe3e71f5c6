"""Emotion profiles in the viewer's CSV layout: one row per category and one column per entry, split into sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.operators.emotions import CATEGORY_COLUMNS, PROFILE_COLUMNS
from entrylens.operators.skew import with_row_number


def write_sheets(profiles: DataFrame, folder: str, entries_per_sheet: int) -> None:
    """Write wide profiles to a new folder, sorted by id, with one CSV file per ``sheet=<number>`` partition."""
    if entries_per_sheet < 1:
        raise ValueError(
            f"entries_per_sheet must be at least 1, not {entries_per_sheet}"
        )
    lines_sql = ", ".join(
        f"concat('{label},', array_join(CAST(members.{column} AS array<string>), ',', ''))"
        for label, column in {"": "internal_id", **CATEGORY_COLUMNS}.items()
    )
    sheets = (
        with_row_number(profiles, "internal_id", "place")
        .groupBy(F.expr(f"place DIV {entries_per_sheet} AS sheet"))
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(internal_id, {', '.join(PROFILE_COLUMNS)}))) AS members"
            )
        )
        .selectExpr("sheet", f"explode(array({lines_sql})) AS line")
    )
    # Sheets vary in column count, so lines are pre-joined. A delimiter that never occurs in them prevents quoting.
    sheets.write.partitionBy("sheet").csv(folder, sep="\t")


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read sheets as long-format profiles with a ``sheet`` number, which is null for unpartitioned files."""
    files = (
        spark.read.schema("value string")
        .option("wholetext", True)
        .format("text")
        .load(path)
    )
    sheet_sql = (
        "CAST(sheet AS long)" if "sheet" in files.columns else "CAST(NULL AS long)"
    )
    grid_sql = (
        r"transform(array_remove(split(value, r'\r?\n'), ''), line -> split(line, ','))"
    )
    cells_sql = "slice(arrays_zip(header, line), 2, size(header) - 1)"
    return (
        files.selectExpr(f"{sheet_sql} AS sheet", f"explode(array({grid_sql})) AS grid")
        .selectExpr(
            "sheet", "get(grid, 0) AS header", "posexplode(grid) AS (position, line)"
        )
        .where("position > 0")
        .selectExpr(
            "sheet",
            "position",
            "line[0] AS category",
            f"inline({cells_sql}) AS (id, cell)",
        )
        .selectExpr(
            "*",
            "CAST(id AS long) AS internal_id",
            "CAST(nullif(cell, '') AS double) AS value",
        )
        .select("internal_id", "category", "sheet", "position", "value")
    )
