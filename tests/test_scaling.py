"""Query plan tests for skew handling, deduplication and scan pruning."""

from collections import defaultdict
from contextlib import closing
from dataclasses import replace
from unittest.mock import Mock

import pytest

from entrylens import checkpoints, settings
from entrylens.operators import skew
from entrylens.operators.similarity import kernels, routing, search, tiles
from entrylens.operators.similarity.tiles import Vectors
from entrylens.plans import audits, terms
from entrylens.plans.inputs import fit_corpus
from entrylens.sources import filesystem
from entrylens.sources.archive import Archive
from entrylens.sources.schemas import FACETS, NEIGHBOR_COLUMNS
from tests.archives import write_archive
from tests.comparing import assert_tables_equal


@pytest.fixture
def scored_pairs(spark, monkeypatch):
    """Map each kernel name to a list of accumulators, one per scan, that count scored pairs."""
    counters = defaultdict(list)
    reduce_tiles = tiles._reduce_tiles

    def reduce_tiles_spy(queries, index, reducer, *args, **kwargs):
        kernel = reducer.kernel
        counter = spark.sparkContext.accumulator(0)
        counters[getattr(kernel, "func", kernel).__name__].append(counter)
        wrapped = replace(
            reducer,
            kernel=lambda lhs, rhs: counter.add(len(lhs) * len(rhs))
            or kernel(lhs, rhs),
        )
        return reduce_tiles(queries, index, wrapped, *args, **kwargs)

    monkeypatch.setattr(tiles, "_reduce_tiles", reduce_tiles_spy)
    return counters


@pytest.fixture
def scores(spark, monkeypatch):
    """Return an accumulator that counts the cosine scores computed across all kernels."""
    counter = spark.sparkContext.accumulator(0)
    cosines = kernels.cosines

    def cosines_spy(*args, **kwargs):
        for offset, chunk in cosines(*args, **kwargs):
            counter.add(chunk.size)
            yield offset, chunk

    monkeypatch.setattr(kernels, "cosines", cosines_spy)
    return counter


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_spreads_hot_and_null_keys_across_partitions(spark, configure):
    configure(settings.HOT_KEY_ROWS.key, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 7 WHEN id < 3500 THEN id END AS key"
    )
    lookup_df = spark.range(3200).selectExpr("id AS key", "-id AS value")
    joined_df = skew.lookup(skewed_df, lookup_df, ["key"], ["id"])
    assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task", "value")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 2500


def test_sized_table_is_broadcast_only_below_threshold(spark, configure, capsys):
    configure(settings.BROADCAST_BYTES.key, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_dfs = (
        spark.range(10).selectExpr("id", f"repeat('x', {length}) AS text")
        for length in (1, 100)
    )
    small_df, large_df = (
        skew.SizedTable.of(df).attach_to(spark.range(50), ["id"]) for df in lookup_dfs
    )
    assert "Broadcast" in get_query_plan(small_df, capsys)
    assert "Broadcast" not in get_query_plan(large_df, capsys)


def test_large_vocabulary_broadcasts_only_frequent_terms(
    spark, odd_archive, configure, capsys
):
    expected = terms.tfidf_vectors(spark, odd_archive).toArrow()
    configure(settings.BROADCAST_BYTES.key, 3000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    weights_df = terms.tfidf_vectors(spark, odd_archive)
    plan = get_query_plan(weights_df, capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert_tables_equal(weights_df, expected)


def test_metrics_are_recomputed_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "METRICS_TIMEOUT_SECONDS", 0)
    assert checkpoints.materialize_with_metrics(spark.range(5), total="sum(id)")[1] == {
        "rows": 5,
        "total": 10,
    }


def test_iteration_checkpoint_retains_only_latest_table(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "METRICS_TIMEOUT_SECONDS", 0)
    with closing(checkpoints.IterationCheckpoint()) as checkpoint:
        first_df = checkpoint.replace(spark.range(5))
        second_df, metrics = checkpoints.materialize_with_metrics(
            first_df.where("id > 1"), checkpoint.replace
        )
        files = [df.inputFiles()[0] for df in (first_df, second_df)]
        assert metrics == {"rows": 3} and [
            filesystem.exists(spark, file) for file in files
        ] == [False, True]
    assert not filesystem.exists(spark, files[1])


def test_local_default_checkpoint_dir_is_rejected_on_cluster():
    cluster_session = Mock(
        conf={"spark.sql.warehouse.dir": "file:/somewhere/spark-warehouse"}
    )
    cluster_session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoints.get_checkpoint_dir(cluster_session)


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_k_df = skew.top_k_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], "id", 3, "place"
    )
    assert "3, Partial" in get_query_plan(top_k_df, capsys)


def test_row_numbering_avoids_single_partition(spark, configure, capsys):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = skew.with_row_number(
        spark.range(500).selectExpr("-3 * id AS key"), "key", "place"
    )
    assert sorted(numbered_df.collect()) == [
        (3 * row_number - 1497, row_number) for row_number in range(500)
    ]
    assert "SinglePartition" not in get_query_plan(numbered_df, capsys)


def test_scan_prunes_columns_and_pushes_down_filters(spark, odd_archive, capsys):
    plan = get_query_plan(audits.uuid_link_audit(spark, odd_archive), capsys)
    assert "ReadSchema: struct<internal_id:bigint,uuid:string>" in plan
    assert "PushedFilters: [IsNotNull(uuid)]" in plan


def test_deduplication_and_score_threshold_prune_candidate_pairs(
    spark, sample_archive, configure
):
    configure(settings.CELL_ROWS.key, 4)
    corpus = fit_corpus(Archive(spark, sample_archive), ["places"])
    vectors = Vectors.of(
        corpus.vocabulary.vectors(
            search.select_representatives(corpus.pools("places"), 1)
        )
    )

    def count_candidate_pairs(min_score):
        queries, index = routing.by_shared_terms(vectors, vectors, min_score)
        return (
            queries.frame.select("cell")
            .join(index.frame.select("cell"), "cell")
            .count()
        )

    assert vectors.rows < 0.6 * corpus.entry_count
    assert count_candidate_pairs("0.7D") < 0.1 * count_candidate_pairs(None)


@pytest.fixture
def county_archive(tmp_path):
    """Write an archive of synthetic places that share only the term "County", weighted differently in each."""
    places = (
        " ".join([*(f"town{i}part{part}" for part in range(1 + i)), "County"])
        for i in range(48)
    )
    texts = (f"word{i % 5} word{i % 7}" for i in range(48))
    rows = [
        dict(zip(("internal_id", "places", "text_only_transcript"), row))
        for row in zip(range(48), places, texts)
    ]
    return write_archive(tmp_path, journal_entries=rows)


def test_queries_are_routed_when_routing_reduces_scored_pairs(
    spark, sample_archive, configure, scored_pairs
):
    corpus = fit_corpus(Archive(spark, sample_archive), ["people"])

    def collect_top_matches():
        matches_df = search.match_within(
            corpus.pools("people"), corpus.vocabulary.vectors, 3, corpus.entry_count
        )
        return search.explode_matches(
            matches_df, "matches", "internal_id", values=["score", "at_least"]
        ).toArrow()

    expected = collect_top_matches()
    for setting, value in (
        (settings.UNROUTED_ROWS, 1),
        (settings.CELL_ROWS, 3),
        (settings.ROUTED_PERCENT, 15),
    ):
        configure(setting.key, value)
    assert_tables_equal(collect_top_matches(), expected)
    all_pairs, trial, probed, routed, scanned = (
        counter.value for counter in scored_pairs["best_matches"]
    )
    assert routed and scanned and trial + probed + routed + scanned < 0.7 * all_pairs


def test_top_k_salts_groups_for_large_k(spark, capsys):
    top_k_df = skew.top_k_per_group(
        spark.range(9000).selectExpr("id", "id % 2 AS key"),
        ["key"],
        "id",
        1500,
        "place",
    )
    assert sorted(top_k_df.collect()) == [(i, i % 2, i // 2 + 1) for i in range(3000)]
    assert "xxhash64" in get_query_plan(top_k_df, capsys)


def test_salted_join_handles_skew_on_both_sides(spark, configure):
    configure(settings.HOT_KEY_ROWS.key, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df, right_df = (
        spark.range(90).selectExpr("greatest(id, 60) AS key", f"id AS {name}")
        for name in ("a", "b")
    )
    joined_df = skew.join_with_salting(left_df, right_df, ["key"])
    assert_tables_equal(joined_df, left_df.join(right_df, "key"))
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 0.4 * 61**2


def test_large_export_shuffles_only_duplicate_entries(
    spark, odd_archive, configure, capsys
):
    expected = Archive(spark, odd_archive).entries("people").toArrow()
    configure("spark.sql.files.maxPartitionBytes", 1000)
    entries_df = Archive(spark, odd_archive).entries("people")
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(entries_df, capsys)
    assert_tables_equal(entries_df, expected)


def test_tag_search_prunes_transcript_partitions(spark, odd_archive, capsys):
    plan = get_query_plan(
        fit_corpus(Archive(spark, odd_archive)).pools("people"), capsys
    )
    assert "= people)]" in plan.partition("PartitionFilters")[2].splitlines()[0]
