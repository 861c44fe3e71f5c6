"""Tests for release retention and the bucketed table that serves lookups."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from entrylens import settings
from entrylens.sources import releases, versions
from entrylens.sources.keyed import KeyedTable
from entrylens.sources.schemas import FACETS
from tests.archives import make_edge_case_tables, write_archive
from tests.comparing import assert_tables_equal


def list_version_numbers(table_dir):
    return sorted(int(path.name[1:11]) for path in table_dir.glob("v0*"))


def test_failed_release_deletes_nothing_and_is_cleaned_up_by_next_release(
    spark, tmp_path
):
    table_path = str(tmp_path)
    releases.publish(spark.range(3), table_path, 1)
    with pytest.raises(Exception, match="stopped"):
        releases.publish(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
            table_path,
            1,
        )
    releases.publish(
        versions.read_current(spark, table_path).where("id > 0"), table_path, 1
    )
    assert (
        list_version_numbers(tmp_path) == [3]
        and versions.read_current(spark, table_path).count() == 2
    )


def test_retention_preserves_unmanaged_files_and_reports_unmanaged_versions(
    spark, tmp_path
):
    versions.publish(spark.range(1), str(tmp_path))
    (tmp_path / "notes.txt").write_text("mine")
    latest_release = [
        releases.publish(spark.range(size), str(tmp_path), 1) for size in (2, 3)
    ][-1]
    assert (
        list_version_numbers(tmp_path) == [1, 3] and (tmp_path / "notes.txt").exists()
    )
    assert [Path(version_dir).name[:11] for version_dir in latest_release.left] == [
        "v0000000001"
    ]


def find_shuffle_free_scans(df):
    """Execute ``df`` and return the bucketed scans in its final plan that feed a join's sort without an exchange."""
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    return re.findall(
        r" Sort .*\n(?:.* (?:Project|Filter|ColumnarToRow)\b.*\n)*.*Bucketed: true",
        plan,
    )


def test_keyed_lookup_spreads_hot_key_across_partitions(spark, tmp_path, configure):
    configure(settings.HOT_KEY_ROWS.key, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_df = spark.range(3200).selectExpr("id AS key", "-id AS value")
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 7 WHEN id < 3500 THEN id END AS key"
    )
    df = KeyedTable.derived(
        spark, str(tmp_path), "key", 1, lambda: lookup_df, 0
    ).lookup(skewed_df, "key", ["id"])
    assert_tables_equal(df, skewed_df.join(lookup_df, "key", "left"))
    partition_sizes_df = (
        df.selectExpr("spark_partition_id() AS task", "value").groupBy("task").count()
    )
    assert max(
        row["count"] for row in partition_sizes_df.collect()
    ) < 2500 and find_shuffle_free_scans(df)
