"""Streaming jobs over entry revisions, which can arrive late, duplicated and out of order.

Revisions are accepted however late they arrive, so there is no watermark and seen ids are never evicted from state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.checkpoints import (
    materialize,
    materialize_with_metrics,
    resolve_output_path,
)
from entrylens.functions.sql import sql_to_columns
from entrylens.operators import matching, tags, tfidf
from entrylens.operators.cards import displayed
from entrylens.operators.recommender import DISPLAYED_MATCH_COUNT
from entrylens.operators.revisions import (
    live_entries,
    merge_revisions,
    winning_revisions,
    working_table,
)
from entrylens.operators.similarity import search
from entrylens.plans.inputs import fit_corpus
from entrylens.sources import filesystem, versions
from entrylens.sources.archive import Archive
from entrylens.sources.batches import BatchTable, SnapshotTable
from entrylens.sources.buckets import BucketedTable
from entrylens.sources.schemas import FACETS, REVISIONS, TEXT_COLUMNS
from entrylens.streaming.runner import read_stream, run_batches

LIVE_ENTRIES = "live_entries"
LIVE_TAG_COUNTS = "live_tag_counts"


def _read_revision_stream(archive: Archive) -> DataFrame:
    return read_stream(archive, "entry_revisions", REVISIONS).drop("received_at")


def _read_tag_upserts(archive: Archive) -> DataFrame:
    """Stream upserts deduplicated by ``revision_id``, excluding the transcript column."""
    upserts_df = _read_revision_stream(archive).where("change_type = 'upsert'")
    return upserts_df.select(
        "revision_id", "internal_id", "edited_at", *FACETS
    ).dropDuplicates(["revision_id"])


def _get_or_create_entry_state(
    archive: Archive, job_dir: str, *columns: str
) -> BucketedTable:
    """Return the entry state table, initialized from the export. Batch ``n`` writes version ``n + 1``."""

    def estimate_text_bytes() -> int:
        if "text_only_transcript" not in columns:
            return 0
        return sum(
            size
            for _, size, _ in filesystem.list_data_files(
                archive.spark, archive.path("journal_entries")
            )
        )

    return BucketedTable(archive.spark, f"{job_dir}/entries").create_once(
        lambda: working_table(archive.entries(*columns)),
        lambda: archive.entry_rows().count(),
        estimate_text_bytes,
    )


def _read_display_entries(entries: BucketedTable) -> DataFrame:
    return displayed(live_entries(entries.read()), "revision_id")


def read_live_entries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the entries that ``stream_entry_upserts`` maintains in ``output_dir``, as of its last completed batch."""
    return _read_display_entries(
        BucketedTable(spark, f"{output_dir}/{LIVE_ENTRIES}/entries")
    )


def stream_entry_upserts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revisions into the viewer's entry table and return it formatted for display.

    Each batch writes only the entries it changes. Use ``read_live_entries`` to read the table while the stream runs.
    """
    archive = Archive(spark, input_dir)
    job_dir = resolve_output_path(spark, output_dir, LIVE_ENTRIES)
    entries = _get_or_create_entry_state(archive, job_dir, *TEXT_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize(winning_revisions(batch_df))
        entries.update(
            batch_id + 1,
            latest_df,
            lambda stored_df: merge_revisions(stored_df, latest_df),
        )

    run_batches(_read_revision_stream(archive), job_dir, process_batch)
    return _read_display_entries(entries)


def _build_tag_count_deltas(state_df: DataFrame, sign: int) -> DataFrame:
    return tags.explode_tags(live_entries(state_df)).withColumn(
        "entry_count", F.lit(sign)
    )


def _sum_tag_count_deltas(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.groupBy(*tags.TAG_KEY)
        .agg(F.expr("sum(entry_count) AS entry_count"))
        .where("entry_count != 0")
    )


def read_live_tag_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts that ``stream_tag_counts`` maintains in ``output_dir``, as of its last completed batch."""
    return versions.read_current(spark, f"{output_dir}/{LIVE_TAG_COUNTS}/counts")


def stream_tag_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of entry counts per person, place and topic, readable with ``read_live_tag_counts``.

    Each batch increments the counts for its entries' new tags and decrements those for their previous tags.
    """
    archive = Archive(spark, input_dir)
    job_dir = resolve_output_path(spark, output_dir, LIVE_TAG_COUNTS)
    entries = _get_or_create_entry_state(archive, job_dir, *FACETS)
    counts = SnapshotTable(spark, f"{job_dir}/counts")
    counts.replace(
        0, lambda: _sum_tag_count_deltas(_build_tag_count_deltas(entries.read(), 1))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        latest_df = materialize(winning_revisions(batch_df))
        previous_df = materialize(entries.matching(latest_df, before=version))
        deltas_df = _build_tag_count_deltas(previous_df, -1).unionByName(
            _build_tag_count_deltas(merge_revisions(previous_df, latest_df), 1)
        )
        counts.replace(
            version,
            lambda: _sum_tag_count_deltas(
                counts.read(before=version).unionByName(deltas_df)
            ),
        )
        entries.update(
            version, latest_df, lambda stored_df: merge_revisions(stored_df, latest_df)
        )

    run_batches(
        _read_revision_stream(archive).drop("text_only_transcript"),
        job_dir,
        process_batch,
    )
    return counts.read()


def stream_revision_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = DISPLAYED_MATCH_COUNT,
) -> DataFrame:
    """Store each upsert's ``k`` nearest neighbors per facet in the unrevised corpus, excluding self-matches."""
    archive = Archive(spark, input_dir)
    job_dir = resolve_output_path(spark, output_dir, "revision_matches")
    stop_words = archive.stop_words()
    corpus = fit_corpus(archive, FACETS, stop_words=stop_words)
    index = matching.build_index(corpus, FACETS, k + 1)
    schema = (
        "revision_id long, facet string, match_rank int, neighbor_id long, score double"
    )
    matches = BatchTable(spark, f"{job_dir}/matches", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        queries_df = batch_df.selectExpr(
            "revision_id AS internal_id", "internal_id AS own_id", *FACETS
        )
        tokens_df = tfidf.tokens(
            queries_df, stop_words, FACETS, keep=["internal_id", "own_id"]
        )
        counts_df, metrics = materialize_with_metrics(tfidf.count_terms(tokens_df))
        neighbors_df = matching.outside_matches(
            counts_df.drop("own_id"), metrics["rows"], corpus.vocabulary, index, k + 1
        )
        joined_df = neighbors_df.join(
            counts_df.selectExpr("internal_id", "field AS pool", "own_id"),
            list(search.QUERY_KEY),
        )
        non_self_sql = search.non_self_matches_sql(k, "own_id")
        matches.add(
            batch_id,
            search.explode_matches(
                joined_df, non_self_sql, "internal_id AS revision_id", "pool AS facet"
            ),
        )

    run_batches(_read_tag_upserts(archive), job_dir, process_batch)
    return matches.read()


def stream_daily_tag_gaps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count, per edit date and facet, the upserts whose tags yield no tokens and therefore need the fallback."""
    archive = Archive(spark, input_dir)
    job_dir = resolve_output_path(spark, output_dir, "daily_tag_gaps")
    dated_df = (
        _read_tag_upserts(archive)
        .where("edited_at IS NOT NULL")
        .selectExpr("*", "CAST(edited_at AS date) AS edit_day")
    )
    daily_df = (
        tfidf.tokens(dated_df, archive.stop_words(), FACETS, keep=["edit_day"])
        .groupBy(*sql_to_columns("edit_day", "field AS facet"))
        .agg(
            *sql_to_columns(
                "count(1) AS upserts", "count_if(size(tokens) = 0) AS termless"
            )
        )
    )
    table_path = f"{job_dir}/counts"
    run_batches(
        daily_df,
        job_dir,
        lambda totals_df, _: versions.publish(totals_df, table_path),
        mode="complete",
    )
    return versions.read_or_empty(spark, table_path, daily_df.schema)
