"""Storage tests for table replacement, reruns, failed writes, CSV inputs and schema validation."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from entrylens.plans import audits, emotions, ingestion, terms
from entrylens.sources import csv_files, versions
from entrylens.sources.archive import Archive
from entrylens.sources.schemas import FACETS, SchemaError
from tests.archives import make_edge_case_tables, write_archive
from tests.comparing import assert_tables_equal, run_sql


def stop(*_):
    raise OSError("stopped")


@pytest.fixture
def csv_archive(spark, odd_archive, tmp_path):
    source = Archive(spark, odd_archive)
    csv_dir = tmp_path / "csv"
    csv_files.write_entry_export(
        source.entry_rows().repartition(2), f"{csv_dir}/journal_entries.csv"
    )
    csv_files.write_csv(
        source.emotion_scores().withColumnRenamed("uuid", "UUID"),
        f"{csv_dir}/emotion_scores.csv",
    )
    csv_files.write_csv(
        source.emotion_categories().toDF("Feeling", "Group"),
        f"{csv_dir}/emotion_categories.csv",
    )
    spark.read.parquet(source.path("stop_words")).write.parquet(
        f"{csv_dir}/stop_words.parquet"
    )
    return Archive(spark, str(csv_dir))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table_path = str(tmp_path / "numbers")
    with pytest.raises(versions.MissingTableError):
        versions.read_current(spark, table_path)
    first_df = versions.publish(spark.range(3), table_path)
    with pytest.raises(Exception, match="stopped"):
        versions.publish(
            first_df.selectExpr("if(id = 2, raise_error('stopped'), id) AS id"),
            table_path,
        )
    assert versions.read_current(spark, table_path).count() == 3
    versions.publish(first_df.where("id > 0"), table_path)
    assert versions.read_current(spark, table_path).count() == 2
    assert versions.get_current_version(
        spark, table_path
    ) not in versions.list_superseded_versions(spark, table_path)
    assert first_df.count() == 3


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    # Generate random strings from characters that commonly break CSV parsers.
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('"",\\\r\n\t #a\0\ufeffé', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    texts.append('ab"\n' * 300_000)
    rows = [
        {"internal_id": i, "uuid": text, "topics": text[::-1]}
        for i, text in enumerate(texts)
    ]
    archive = write_archive(tmp_path, journal_entries=rows)
    assert_tables_equal(
        ingestion.entries_csv_roundtrip(spark, archive),
        Archive(spark, archive).entry_rows(),
    )


def test_ingestion_splits_records_into_entries_and_quarantine(
    spark, odd_archive, tmp_path
):
    records_df = ingestion.ingest_export_records(spark, odd_archive, str(tmp_path))
    [table_path] = tmp_path.iterdir()
    for part, statuses in (
        ("entries", "'ok'"),
        ("quarantine", "'malformed', 'bad_id'"),
    ):
        stored_df = versions.read_current(spark, str(table_path), part).select(
            "record_id"
        )
        assert_tables_equal(
            stored_df, records_df.where(f"status IN ({statuses})").select("record_id")
        )
        assert not stored_df.isEmpty()


def test_scores_load_from_csv(spark, odd_archive, csv_archive, tmp_path):
    paths = map(csv_archive.path, ("emotion_scores", "emotion_categories"))
    loaded_df = emotions.load_emotion_csv(spark, *paths, f"{tmp_path}/long").where(
        "emotion = 'calm.ish'"
    )
    expected_sql = """SELECT nullif(uuid, '') AS uuid, 'calm.ish' AS emotion,
        if(isfinite("calm.ish"), "calm.ish", NULL) AS score, 'Neutral' AS category FROM emotion_scores"""
    assert_tables_equal(loaded_df, run_sql(odd_archive, expected_sql))


def test_delivery_upsert_is_idempotent(spark, odd_archive, tmp_path):
    first_df, second_df = (
        ingestion.upsert_export_delivery(spark, odd_archive, str(tmp_path))
        for _ in range(2)
    )
    assert_tables_equal(second_df.drop("outcome"), first_df.drop("outcome"))
    reasons_df = (
        versions.read_current(spark, f"{tmp_path}/delivered_entries", "quarantine")
        .select("reason")
        .distinct()
    )
    assert sorted(reasons_df.collect()) == [("bad_id",), ("malformed",)]


@pytest.mark.parametrize(
    "columns", [["* EXCEPT (dates)"], ["* EXCEPT (dates)", "1 AS dates"]]
)
def test_missing_or_mistyped_column_fails_fast(spark, odd_archive, tmp_path, columns):
    Archive(spark, odd_archive).entry_rows().selectExpr(*columns).write.parquet(
        f"{tmp_path}/journal_entries.parquet"
    )
    with pytest.raises(SchemaError, match="dates is"):
        audits.validate_entries(spark, str(tmp_path))


def test_incomplete_csv_header_is_rejected_in_any_file(spark, csv_archive, tmp_path):
    (tmp_path / "short.csv").write_text("Internal ID,People\n1,Ada\n")
    with pytest.raises(SchemaError, match="Topics"):
        csv_files.read_entry_export(spark, f"{tmp_path}/short.csv")
    Path(csv_archive.path("journal_entries"), "zz.csv").write_text(
        "Internal ID,People\n"
    )
    with pytest.raises(Exception, match="header"):
        csv_archive.entry_rows().collect()
