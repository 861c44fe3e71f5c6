"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui rö su ta ve wi".split()


def generate_words(seed: int, word_count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(word_count)
    ]


def generate_prose(seed: int, word_count: int = 80, words_per_line: int = 20) -> str:
    """Generate ``word_count`` synthetic words, split into lines that each end with a period."""
    words = generate_words(seed, word_count)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, word_count, words_per_line)
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)))


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\n\nTwo words\n\n",
    "É é 😀 \x00   İ",
    "x" * 30_000,
    "a " * 9_000,
]
