"""Streaming tests covering multiple input batches, crash recovery and restarts."""

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from entrylens import settings
from entrylens.sources import buckets, versions
from entrylens.sources.batches import BatchTable, SnapshotTable
from entrylens.sources.buckets import BucketedTable
from entrylens.sources.schemas import SchemaError
from entrylens.streaming import deliveries, revisions
from tests.archives import make_edge_case_tables, write_archive, write_table

STREAMED_TABLES = {
    deliveries.stream_export_ingest: "export_records",
    deliveries.stream_emotion_profiles: "emotion_scores",
    deliveries.stream_card_requests: "view_requests",
    revisions.stream_entry_upserts: "entry_revisions",
    revisions.stream_tag_counts: "entry_revisions",
    revisions.stream_revision_matches: "entry_revisions",
    revisions.stream_daily_tag_gaps: "entry_revisions",
}


def test_batch_table_compacts_into_snapshots_and_ignores_replayed_batches(
    spark, tmp_path
):
    table = BatchTable(
        spark,
        str(tmp_path),
        "id long",
        lambda df: df.selectExpr("sum(id) AS id"),
        snapshot_every=2,
    )
    for batch_id in (0, 1, 1, 2):
        table.add(batch_id, spark.range(10**batch_id, 10**batch_id + 1))
    spark.range(5000, 5001).write.parquet(f"{tmp_path}/batches/v0000000003-abc")
    assert [table.read(before).first().id for before in (0, 1, 2, 9)] == [
        None,
        1,
        11,
        111,
    ]
    assert {Path(file).parts[-3] for file in table.read().inputFiles()} == {
        "snapshots",
        "batches",
    }


def read_profiles(spark, output_dir):
    return versions.read_current(spark, f"{output_dir}/live_profiles/profiles")


def test_stream_rejects_changed_emotions_on_restart(spark, bare_archive, tmp_path):
    profile = deliveries.stream_emotion_profiles(
        spark, bare_archive, str(tmp_path), ["glee"]
    ).first()
    assert profile.score_rows == 1
    with pytest.raises(SchemaError, match="glee"):
        deliveries.stream_emotion_profiles(spark, bare_archive, str(tmp_path), ["fury"])


def test_invalid_records_are_quarantined(spark, odd_archive, tmp_path):
    totals = (
        deliveries.stream_export_ingest(spark, odd_archive, str(tmp_path))
        .groupBy()
        .sum()
        .first()
    )
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/live_deliveries/quarantine/batches/*"
    )
    counts_by_reason = dict(quarantine_df.groupBy("reason").count().collect())
    assert counts_by_reason == {
        reason: totals[f"sum({reason}_records)"] for reason in ("malformed", "bad_id")
    }


def test_stream_uses_rocksdb_state_store(spark, bare_archive, tmp_path):
    revisions.stream_daily_tag_gaps(spark, bare_archive, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "daily_tag_gaps/progress/offsets/0").read_text()
    )


def test_bucketed_table_reads_and_rewrites_only_matching_buckets(
    spark, tmp_path, capsys
):
    initial_df = spark.range(200).selectExpr("id AS internal_id", "0 AS edits")
    table = BucketedTable(spark, str(tmp_path)).create_once(
        lambda: initial_df, initial_df.count
    )
    keys_df = initial_df.where("internal_id = 7")
    for _ in range(2):
        table.update(
            1,
            keys_df,
            lambda df: df.selectExpr(
                "internal_id", "edits + int(internal_id = 7) AS edits"
            ),
        )
    assert len(list(tmp_path.glob("v*1-*/bucket=*"))) == 1
    assert table.read().selectExpr("count(1)", "sum(edits)").first() == (200, 1)
    assert [table.matching(keys_df, before).collect() for before in (1, 2)] == [
        [(7, 0)],
        [(7, 1)],
    ]
    table.matching(keys_df).explain()
    assert (
        len(table.matching(keys_df).inputFiles()) == 1
        and "hashpartitioning" not in capsys.readouterr().out
    )


def test_multi_bucket_update_writes_rows_proportional_to_batch_size(
    spark, tmp_path, configure, monkeypatch
):
    configure(settings.BUCKET_ENTRIES.key, 500)
    monkeypatch.setattr(buckets, "_READABLE_VERSIONS", 1)
    initial_df = spark.range(4000).selectExpr("id AS internal_id", "0L AS edits")
    edits = dict.fromkeys(range(4000), 0)
    total_edits = F.sum("edits").alias("edits")
    table = BucketedTable(spark, str(tmp_path)).create_once(
        lambda: initial_df, initial_df.count
    )

    def upsert_and_count(batch_id, ids):
        batch_df = spark.createDataFrame(
            [(entry_id, 1) for entry_id in ids], initial_df.schema
        )
        table.update(
            batch_id,
            batch_df,
            lambda df: df.union(batch_df).groupBy("internal_id").agg(total_edits),
        )
        edits.update({entry_id: edits.get(entry_id, 0) + 1 for entry_id in ids})
        assert sorted(table.read().collect()) == sorted(edits.items())
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"v*{batch_id}-*/bucket=*/*.parquet")
        )

    assert [
        upsert_and_count(1, range(0, 4200, 100)),
        upsert_and_count(2, range(0, 4200, 50)),
    ] == [42, 84]
    assert table.matching(
        initial_df.where("internal_id = 100"), before=2
    ).collect() == [(100, 1)]
    # A large batch compacts the deltas, so the versions that contained them can be deleted.
    assert (
        upsert_and_count(3, range(2000)) == 4004
        and len(versions.list_version_attempts(spark, table.path)) == 1
    )


def test_snapshot_table_expires_only_versions_it_wrote(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(0, lambda: spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), kept=2)
    for version in (1, 2, 3, 1):
        table.replace(version, lambda: table.read().selectExpr("id + 1 AS id"))
    assert [
        version for version, _ in versions.list_version_attempts(spark, table.path)
    ] == [3, 2, 0]
    assert table.read().first().id == 3
