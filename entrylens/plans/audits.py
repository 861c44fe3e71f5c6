"""Jobs that validate the input data and audit the stored neighbor lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entrylens.checkpoints import resolve_output_path
from entrylens.operators import audits, stored_lists
from entrylens.plans.inputs import load_entry_ids, fit_corpus
from entrylens.sources import versions
from entrylens.sources.archive import Archive
from entrylens.sources.schemas import FACETS, TRANSCRIPT

SCORE_COLUMNS = {
    **{facet: f"{facet}_score" for facet in FACETS},
    TRANSCRIPT: "text_score",
}


def validate_entries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a data quality report for all entries: duplicate rows, oversized ids, shared UUIDs and blank fields."""
    findings = audits.audit_entries(Archive(spark, input_dir).entry_rows())
    return versions.publish(
        findings, resolve_output_path(spark, output_dir, "entry_problems")
    )


def uuid_link_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit links from emotion scores to entries, reporting unknown, unscored, shared or repeatedly scored UUIDs."""
    archive = Archive(spark, input_dir)
    return audits.audit_uuid_links(archive.entry_rows(), archive.emotion_scores())


def neighbor_table_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a data quality report for the stored neighbor lists.

    The report covers missing rows, placeholders, misplaced self-matches, gaps and dangling references.
    """
    archive = Archive(spark, input_dir)
    findings = audits.audit_lists(archive.stored_neighbors(), load_entry_ids(archive))
    return versions.publish(
        findings, resolve_output_path(spark, output_dir, "list_problems")
    )


def match_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count how often each entry appears as a match, to find entries overused as filler or never recommended."""
    archive = Archive(spark, input_dir)
    return stored_lists.exposure(archive.stored_neighbors(), archive.entries())


def facet_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the strongest recommendations: stored matches on which several facets agree, and whether they are mutual."""
    archive = Archive(spark, input_dir)
    return stored_lists.agreement(
        stored_lists.links(archive.stored_neighbors(), load_entry_ids(archive))
    )


def explain_matches(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` shared tag terms that contribute most to each stored match's score."""
    archive = Archive(spark, input_dir)
    return stored_lists.explain(
        archive.stored_neighbors(), fit_corpus(archive, FACETS), k
    )


def rescore_stored_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rescore every stored match using the current tags and transcripts to detect stale recommendations."""
    archive = Archive(spark, input_dir)
    links = stored_lists.links(archive.stored_neighbors(), load_entry_ids(archive))
    return stored_lists.rescore(links, fit_corpus(archive), SCORE_COLUMNS)
