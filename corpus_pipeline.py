"""Pipeline from raw documents to training tokens: clean, deduplicate, sanitize, mix and encode.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages but the last return
the columns of the ``documents`` table and drop any others. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from entrylens.checkpoints import IterationCheckpoint, materialize_columns
from entrylens.llm import bpe, jobs, pii, quality_rules, simhash

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_updated_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Replace ``text`` with ``new_text_col`` and recompute ``n_chars`` where it changed. Null text stays null."""
    is_changed = f"text != {new_text_col}"
    return docs.selectExpr(
        "doc_id",
        f"if({is_changed}, {new_text_col}, text) AS text",
        "lang",
        "source",
        f"if({is_changed}, length({new_text_col}), n_chars) AS n_chars",
    )


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including null and empty documents.

    Text is never truncated, and duplicate rows are treated identically. Nulls in other columns are preserved.
    """
    return _with_updated_text(
        quality_rules.clean_lines(docs.select(*COLUMNS)).where("kept"), "clean_text"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Null and empty texts form a single group.

    Text is fingerprinted without truncation. Duplicate rows collapse to one, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def sanitize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that disclose it. All rows are kept, including duplicates.

    Text is scanned without truncation. Null and empty texts are unchanged, as are nulls in other columns.
    """
    return _with_updated_text(pii.sanitize(docs.select(*COLUMNS)), "sanitized_text")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target language and source proportions. Null sources form a single group.

    Each text is weighted by its uncapped word count. Null and empty texts have zero weight and are sampled at the
    rate of an average text from their source. Duplicate rows each count and are sampled equally often.
    """
    classifier = jobs.fit_domain_classifier(spark, sf_dir)
    mixture = jobs.build_tempered_mixture(
        classifier.with_posteriors(docs.select(*COLUMNS)), classifier
    )
    return mixture.sample().select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether the round trip is lossless. Null text yields no tokens.

    Text is encoded without truncation. All rows are kept, including duplicates, as are nulls in other columns.
    """
    encoded_df = bpe.round_trip(docs.select(*COLUMNS), jobs.load_tokenizer(spark))
    return encoded_df.selectExpr(
        "* EXCEPT (text, decoded)",
        "decoded = binary(coalesce(text, '')) AS is_lossless",
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("pii", sanitize),
    ("mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to shared storage and deleted once the next stage's output has been written.
    """
    docs, (*intermediate_stages, final_stage) = jobs.read_table(
        spark, sf_dir, "documents"
    ), (stage for _, stage in STAGES)
    with closing(IterationCheckpoint()) as checkpoint:
        for stage in intermediate_stages:
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
        return materialize_columns(final_stage(spark, docs, sf_dir))
