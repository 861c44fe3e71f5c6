"""Helpers for building SQL expressions: quoted identifiers, literals and arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return a SQL string literal. Dollar signs are escaped too, because Spark substitutes ``${name}`` in SQL text."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float) -> str:
    return f"{float(value)!r}D"


def string_literal_list(values: Iterable[str]) -> str:
    return ", ".join(map(text_literal, values))


def array_expr(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def string_array(values: Iterable[str | None]) -> str:
    elements = ("NULL" if value is None else text_literal(value) for value in values)
    return f"CAST({array_expr(elements)} AS array<string>)"


def double_array(values: Iterable[float | None]) -> str:
    elements = ("NULL" if value is None else double_literal(value) for value in values)
    return f"CAST({array_expr(elements)} AS array<double>)"


def array_sum(array: str) -> str:
    return f"aggregate({array}, 0D, (total, addend) -> total + addend)"


def sql_to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns, for DataFrame methods that do not accept SQL strings."""
    return [F.expr(expr) for expr in exprs]
