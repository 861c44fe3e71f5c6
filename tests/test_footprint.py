"""Tests for the jobs' data replication, shuffles and per-task memory use. All texts are synthetic."""

from datetime import datetime

import numpy as np
import pytest

from entrylens import settings
from entrylens.operators import graphs
from entrylens.operators.learning.topics import TopicModel
from entrylens.operators.similarity import percentiles, tiles
from entrylens.sources import csv_files
from entrylens.sources.archive import Archive
from entrylens.sources.buckets import BucketedTable
from tests.archives import write_archive
from tests.comparing import assert_tables_equal


@pytest.fixture
def wordy_archive(tmp_path, configure):
    """Write sparsely tagged 40-word transcripts and lower the limits so they count as a large index."""

    def make_entry(i):
        text = " ".join(f"word{(3 * i + position) % 97}" for position in range(40))
        return {
            "internal_id": i + 1,
            "text_only_transcript": text,
            "people": f"Name{i % 3}" if 4 < i < 11 else None,
        }

    configure(settings.TILE_WEIGHTS.key, 330)
    configure(settings.UNROUTED_ROWS.key, 20)
    upsert_fields = {"change_type": "upsert", "received_at": datetime(2024, 3, 1)}
    revisions = [
        {**make_entry(i), **upsert_fields, "revision_id": i} for i in range(24, 33)
    ]
    return write_archive(
        tmp_path,
        journal_entries=list(map(make_entry, range(24))),
        entry_revisions=revisions,
    )


@pytest.fixture
def transcript_copies(spark, monkeypatch):
    """Record the maximum replication factor of the transcript vectors in each repartition."""
    replication_factors = []
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartitionById

    def repartition_spy(df, *args):
        for terms_col in {"terms", "text_terms"} & set(df.columns):
            counts = (
                df.where(f"size({terms_col}) > 30")
                .groupBy("internal_id")
                .count()
                .collect()
            )
            replication_factors.append(max((count for _, count in counts), default=0))
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionById", repartition_spy)
    return replication_factors


def make_random_points(spark, seed="id"):
    point_expr = f"transform(sequence(1, 8), axis -> hash({seed}, axis) / 2e9 + hash(id, -axis) / 2e15) AS point"
    return spark.range(96).selectExpr("id AS internal_id", point_expr)


@pytest.mark.parametrize("tile_weights", [30, 2_000_000])
def test_topic_evidence_is_summed_without_exploding_terms(
    spark, configure, capsys, tile_weights
):
    configure(settings.TILE_WEIGHTS.key, tile_weights)
    topic_expr = "concat('topic', id % 3) AS topic"
    rules_df = spark.range(48).selectExpr(
        "concat('word', id DIV 3) AS term", topic_expr, "1D + id % 3 AS evidence"
    )
    model = TopicModel(rules_df, spark.range(3).selectExpr(topic_expr, "0D AS prior"))
    terms_expr = "transform(sequence(0, 15), at -> concat('word', at)) AS terms"
    suggestions_df = model.suggest(
        spark.range(4).selectExpr("id AS internal_id", terms_expr), 2
    )
    suggestions_df.explain()
    assert "explode(terms" not in capsys.readouterr().out
    probabilities = np.round(np.exp([0, -4, -8]) / np.exp([0, -4, -8]).sum(), 9)
    expected = [
        (i, f"topic{3 - rank}", probabilities[rank - 1], rank)
        for i in range(4)
        for rank in (2, 1)
    ]
    assert sorted(suggestions_df.collect()) == expected


def test_multiple_percentiles_do_not_increase_bucket_count(spark):
    vectors = tiles.Vectors.of(
        spark.range(1).selectExpr(
            "id AS internal_id", "'people' AS pool", "array(1L) AS terms"
        )
    )

    def count_buckets(num_ranks):
        wide_range_exprs = (
            "1000L AS lowest",
            "9000000L AS highest",
            "5000L AS vectors",
        )
        brackets_df = vectors.frame.selectExpr(
            "internal_id",
            "pool",
            f"explode(sequence(1L, {num_ranks})) AS rank",
            *wide_range_exprs,
        )
        _, low, high, step = np.reshape(
            percentiles._with_brackets(vectors, brackets_df, num_ranks).frame.first()[
                -1
            ],
            (-1, 4),
        ).T
        return ((high - low) // step + 1).sum()

    assert count_buckets(4) <= count_buckets(1)


def test_single_file_writer_does_not_sort_or_shuffle(
    spark, tmp_path, configure, monkeypatch, capsys
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_write_csv = csv_files.write_csv
    monkeypatch.setattr(
        csv_files,
        "write_csv",
        lambda df, path: df.explain() or original_write_csv(df, path),
    )
    archive = write_archive(
        tmp_path, journal_entries=[{"internal_id": i * 37 % 100} for i in range(110)]
    )
    csv_files.write_single_file_export(
        Archive(spark, archive).entry_rows(), f"{tmp_path}/export"
    )
    plan, [file] = capsys.readouterr().out, (tmp_path / "export").glob("*.csv")
    assert "Sort" not in plan and "Exchange" not in plan
    ids = [int(line.partition(",")[0]) for line in file.read_text().splitlines()[1:]]
    assert ids == sorted(i * 37 % 100 for i in range(110))


def test_pagerank_does_not_broadcast_ranks_for_large_graph(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ring_edges_df = spark.range(20_000).selectExpr(
        "id AS internal_id", "(id + 1) % 20000 AS match_id"
    )
    ranks_df = graphs.pagerank(
        ring_edges_df.select("internal_id"), ring_edges_df, iterations=2
    )
    ranks_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert ranks_df.where("abs(centrality * 20000 - 1) < 1e-9").count() == 20_000


@pytest.mark.parametrize("scan", [tiles.scan_pools, tiles.scan_cells])
def test_tile_row_count_is_bounded_for_short_vectors(spark, configure, scan):
    def emit_tile_shape(queries, index):
        yield {
            "query": np.zeros(1, np.int64),
            "height": [queries.num_rows],
            "width": [index.num_rows],
        }

    configure("spark.entrylens.tileRows", 100)
    cell_exprs = ["0L AS cell"] if scan is tiles.scan_cells else []
    vectors = tiles.Vectors.of(
        spark.range(300).selectExpr(
            "id AS internal_id", "'' AS pool", "array(1L) AS terms", *cell_exprs
        )
    )
    tile_shapes = scan(
        vectors,
        vectors,
        tiles.TileReducer(emit_tile_shape, "height long, width long", ()),
    ).collect()
    assert (
        sum(height * width for height, width in tile_shapes) == 300**2
        and max(map(max, tile_shapes)) < 130
    )


def get_writer_task_ids(version_dir):
    """Return the ID of the task that wrote each bucket file."""
    return [file.name.split("-")[1] for file in version_dir.glob("bucket=*/part-*")]


def test_each_new_bucket_is_written_by_separate_task(spark, tmp_path):
    BucketedTable(spark, str(tmp_path)).create_once(
        lambda: spark.range(200).toDF("internal_id"), lambda: 200
    )
    task_ids = get_writer_task_ids(max(tmp_path.glob("v*")))
    assert len(set(task_ids)) == len(task_ids) == 8


def test_each_updated_bucket_is_written_by_separate_task(spark, tmp_path):
    df = spark.range(200).toDF("internal_id")
    table = BucketedTable(spark, str(tmp_path)).create_once(lambda: df, lambda: 200)
    table.update(
        1,
        df.where("pmod(xxhash64(internal_id), 8) NOT IN (2, 5)"),
        lambda existing_df: existing_df,
    )
    task_ids = get_writer_task_ids(max(tmp_path.glob("v*")))
    assert len(set(task_ids)) == len(task_ids) == 6
    assert_tables_equal(table.read(), df)
