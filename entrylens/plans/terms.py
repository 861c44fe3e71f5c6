"""Text processing jobs: cleaning, TF-IDF weights, vocabularies and keywords."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize_with_metrics, resolve_output_path
from entrylens.functions.sql import sql_to_columns, string_array
from entrylens.functions.text import (
    CALENDAR_WORDS,
    normalize_for_matching,
    parse_iso_date,
)
from entrylens.operators import tfidf
from entrylens.operators.skew import top_k_per_group
from entrylens.plans.inputs import fit_corpus
from entrylens.sources import versions
from entrylens.sources.archive import Archive
from entrylens.sources.schemas import FACETS, FIELDS, TEXT_COLUMNS, TRANSCRIPT

# A HyperLogLog sketch with 2^14 buckets has a standard error below one percent.
_SKETCH_BITS = 14


def clean_entries(
    spark: SparkSession, input_dir: str, noise_words: Collection[str] = CALENDAR_WORDS
) -> DataFrame:
    """Normalize entry text for matching: replace nulls with empty strings, and markup and noise words with spaces."""
    cleaned_cols = (
        normalize_for_matching(field, noise_words).alias(f"text_{field}")
        for field in (TRANSCRIPT, *FACETS)
    )
    return (
        Archive(spark, input_dir)
        .entries(*TEXT_COLUMNS)
        .select("internal_id", *cleaned_cols)
    )


def noise_word_audit(
    spark: SparkSession,
    input_dir: str,
    before: Collection[str] = (),
    after: Collection[str] = CALENDAR_WORDS,
) -> DataFrame:
    """Return the transcript terms whose counts change when switching from one noise-word list to another.

    ``effect`` is ``removed``, ``created`` or ``changed``. ``intended`` is true for the noise words themselves and
    false for terms affected by a substring match, such as "Mayor".
    """
    archive = Archive(spark, input_dir)
    entries = archive.entries("text_only_transcript")
    stop_words = archive.stop_words()

    def compute_term_stats(noise_words: Collection[str], suffix: str) -> DataFrame:
        tokens = tfidf.tokens(
            entries, stop_words, [TRANSCRIPT], noise_words=noise_words
        )
        terms = tfidf.compute_document_frequencies(tfidf.count_terms(tokens))
        return terms.selectExpr(
            "term", f"df AS df_{suffix}", f"occurrences AS occurrences_{suffix}"
        )

    return (
        compute_term_stats(before, "before")
        .join(compute_term_stats(after, "after"), "term", "full")
        .fillna(0)
        .where("df_before != df_after OR occurrences_before != occurrences_after")
        .selectExpr(
            *(
                "term",
                "df_before",
                "df_after",
                "occurrences_before",
                "occurrences_after",
            ),
            "CASE WHEN df_after = 0 THEN 'removed' WHEN df_before = 0 THEN 'created' ELSE 'changed' END AS effect",
            f"array_contains({string_array(word.lower() for word in (*before, *after))}, term) AS intended",
        )
    )


def tfidf_vectors(
    spark: SparkSession, input_dir: str, noise_words: Collection[str] = CALENDAR_WORDS
) -> DataFrame:
    """Return the L2-normalized TF-IDF vectors used for all matching, with one row per field, entry and term."""
    corpus = fit_corpus(Archive(spark, input_dir), noise_words=noise_words)
    return corpus.vocabulary.postings(corpus.counts.drop("bag")).select(
        "field", "internal_id", "term", "tf", "weight"
    )


def vocabulary_idf(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each field's vocabulary and publish it with the entry count, so new text can be scored later."""
    corpus = fit_corpus(Archive(spark, input_dir))
    vocabulary = corpus.vocabulary.table.drop("term_id").selectExpr(
        "*", f"{corpus.entry_count}L AS entry_count"
    )
    return versions.publish(
        vocabulary, resolve_output_path(spark, output_dir, "vocabulary")
    ).drop("entry_count")


def entry_keywords(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """Return each entry's top ``k`` transcript terms by TF-IDF weight, flagging those that appear in its tags."""
    corpus = fit_corpus(Archive(spark, input_dir))
    weights = corpus.vocabulary.postings(corpus.of(TRANSCRIPT).drop("bag"))
    rounded_weights = weights.selectExpr(
        "internal_id", "term", "floor(weight * 1e9 + 0.5D) / 1e9 AS weight"
    )
    tag_terms = (
        corpus.of(*FACETS)
        .groupBy("internal_id")
        .agg(F.expr("flatten(collect_list(terms)) AS tag_terms"))
    )
    return (
        top_k_per_group(
            rounded_weights, ["internal_id"], "weight DESC, term", k, "term_rank"
        )
        .join(tag_terms, "internal_id")
        .selectExpr(
            "internal_id",
            "term_rank",
            "term",
            "weight",
            "array_contains(tag_terms, term) AS in_tags",
        )
    )


def approx_vocabulary_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct term count per field and entry year, and for ``all`` years by merging the HLL sketches."""
    archive = Archive(spark, input_dir)
    entries = (
        archive.entries("first_date", *TEXT_COLUMNS)
        .withColumn("written", parse_iso_date("first_date"))
        .selectExpr("*", "if(written IS NULL, 'undated', left(first_date, 4)) AS year")
    )
    return (
        tfidf.tokens(entries, archive.stop_words(), FIELDS, keep=["year"])
        .selectExpr("field", "year", "explode(tokens) AS term")
        .groupBy("field", "year")
        .agg(
            *sql_to_columns(
                "count(1) AS occurrences",
                f"hll_sketch_agg(term, {_SKETCH_BITS}) AS sketch",
            )
        )
        .selectExpr("*", "explode(array(year, 'all')) AS entry_year")
        .groupBy("field", "entry_year")
        .agg(
            *sql_to_columns(
                "sum(occurrences) AS occurrences", "hll_union_agg(sketch) AS merged"
            )
        )
        .selectExpr(
            "field",
            "entry_year",
            "occurrences",
            "hll_sketch_estimate(merged) AS distinct_terms",
        )
    )


def approx_common_terms(
    spark: SparkSession, input_dir: str, share: float = 0.04, tolerance: float = 0.01
) -> DataFrame:
    """Find stop word candidates: terms that appear in approximately ``share`` of the entries or more.

    Uses a frequent-items sketch to avoid shuffling the whole vocabulary. The sketch is sized from the term count so
    that the error in any count is at most ``tolerance`` times the number of entries.
    """
    archive = Archive(spark, input_dir)
    tokens = tfidf.tokens(
        archive.entries(*TEXT_COLUMNS), archive.stop_words(), FIELDS, keep=[]
    )
    document_terms, metrics = materialize_with_metrics(
        tokens.selectExpr("field", "array_distinct(tokens) AS terms"),
        terms="coalesce(sum(size(terms)), 0)",
    )
    entry_count = metrics["rows"] // len(FIELDS)
    terms = document_terms.selectExpr("field", "explode(terms) AS term")
    return tfidf.find_frequent_terms(
        terms, metrics["terms"], share * entry_count, tolerance * entry_count
    )
