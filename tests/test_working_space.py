"""Tests for peak disk and memory usage. All texts are synthetic."""

import time
import tracemalloc
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from entrylens import checkpoints, settings
from entrylens.operators.similarity import kernels, packing, routing, search, tiles
from entrylens.plans.inputs import fit_corpus
from entrylens.sources import filesystem
from entrylens.sources.archive import Archive
from tests.archives import write_archive
from tests.comparing import assert_tables_equal


@pytest.fixture
def long_texts(tmp_path, configure):
    """Write an archive of mostly untagged 40-word transcripts, with limits lowered so they span several blocks."""

    def make_entry(i):
        text = " ".join(f"word{(3 * i + position) % 97}" for position in range(40))
        return {
            "internal_id": i + 1,
            "text_only_transcript": text,
            "people": f"Name{i % 3}" if 4 < i < 11 else None,
        }

    configure(settings.TILE_WEIGHTS.key, 330)
    configure(settings.UNROUTED_ROWS.key, 20)
    revisions = [
        {**make_entry(i), "change_type": "upsert", "revision_id": i}
        for i in range(24, 30)
    ]
    return write_archive(
        tmp_path,
        journal_entries=list(map(make_entry, range(24))),
        entry_revisions=revisions,
    )


@pytest.fixture
def new_shuffles(spark):
    """Return a function that counts this test's shuffles still on disk, waiting up to five seconds for cleanup."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def get_shuffle_ids():
        return {
            file.name.split("_")[1]
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def count_remaining_shuffles():
        deadline = time.monotonic() + 5
        while (
            remaining := len(get_shuffle_ids() - initial_ids)
        ) and time.monotonic() < deadline:
            time.sleep(0.05)
        return remaining

    initial_ids = get_shuffle_ids()
    return count_remaining_shuffles


def test_materialize_removes_shuffle_files(spark, new_shuffles):
    shuffled_df = spark.range(100).repartition(3)
    materialized_df = checkpoints.materialize(shuffled_df)
    assert new_shuffles() == 0
    assert sorted(row.id for row in materialized_df.collect()) == list(range(100))


def is_materialized(df, capsys):
    """Return whether ``df`` can be read without a shuffle."""
    df.explain()
    return "Exchange" not in capsys.readouterr().out


def test_materialize_columns_removes_shuffle_files(spark, new_shuffles):
    materialized_df = checkpoints.materialize_columns(
        spark.range(100).selectExpr("id % 50 AS id").distinct()
    )
    assert new_shuffles() == 0
    assert sorted(row.id for row in materialized_df.collect()) == list(range(50))


def build_tag_index(spark, archive, facet):
    corpus = fit_corpus(Archive(spark, archive), [facet])
    return tiles.Vectors.of(
        corpus.vocabulary.vectors(search.select_representatives(corpus.pools(facet), 1))
    )


def test_routed_search_materializes_results(spark, odd_archive, configure, capsys):
    configure(settings.ROUTED_PERCENT.key, 1000)
    index = build_tag_index(spark, odd_archive, "people")
    matches_df, _ = search.QueryRouter.of(index).route(index, ["people"], 2)
    assert is_materialized(matches_df, capsys)
    assert sorted(matches_df.collect()) == sorted(
        search.scanned_matches(index, index, 2).collect()
    )


@pytest.fixture
def new_steps(spark):
    """Return a function that lists this test's remaining checkpoints in the shared checkpoint directory."""
    checkpoint_dir = checkpoints.get_checkpoint_dir(spark)
    initial_checkpoints = set(filesystem.list_children(spark, checkpoint_dir))
    return (
        lambda: set(filesystem.list_children(spark, checkpoint_dir))
        - initial_checkpoints
    )


def test_stage_removes_only_its_own_intermediate_checkpoints(spark, new_steps):
    def double(df):
        return checkpoints.materialize_columns(checkpoints.materialize(df)).selectExpr(
            "2 * id AS id"
        )

    input_df = checkpoints.materialize(spark.range(3))
    result_df = checkpoints.materialize_stage(
        lambda: double(checkpoints.materialize_stage(lambda: double(input_df)))
    )
    with pytest.raises(ZeroDivisionError):
        checkpoints.materialize_stage(lambda: double(input_df).limit(1 // 0))
    assert len(new_steps()) == 2
    assert [sorted(row.id for row in df.collect()) for df in (input_df, result_df)] == [
        [0, 1, 2],
        [0, 4, 8],
    ]


def test_large_index_is_routed_one_pool_at_a_time(
    spark, odd_archive, configure, monkeypatch
):
    corpus = fit_corpus(Archive(spark, odd_archive), pools := ["people", "places"])
    index = tiles.Vectors.of(
        corpus.vocabulary.vectors(
            search.select_representatives(corpus.pools(*pools), 1)
        )
    )
    expected = sorted(search.scanned_matches(index, index, 2).collect())
    calls = []
    route = routing.by_shared_terms

    def route_spy(queries, pool_index, floor):
        calls.append({row.pool for row in pool_index.frame.collect()})
        return route(queries, pool_index, floor)

    configure(settings.ROUTED_PERCENT.key, 1000)
    configure(settings.TILE_ROWS.key, index.rows - 1)
    monkeypatch.setattr(routing, "by_shared_terms", route_spy)
    assert (
        sorted(search.QueryRouter.of(index).route(index, pools, 2)[0].collect())
        == expected
    )
    assert calls == [{"people"}, {"places"}]


def test_vector_packing_is_compact_and_lossless(spark, tmp_path):
    texts = [
        " ".join(f"word{i * position % 211}" for position in range(i))
        for i in range(120)
    ]
    rows = [
        {"internal_id": i, "text_only_transcript": text}
        for i, text in enumerate([*texts, "ox ox elm elm elm"])
    ]
    corpus = fit_corpus(
        Archive(spark, write_archive(tmp_path, journal_entries=rows)), ["transcript"]
    )
    vectors = packing.with_packed_vectors(
        corpus.vocabulary.vectors(corpus.counts), corpus.entry_count
    ).toArrow()
    original = vectors.select(["terms", "weights"])
    packed = vectors.select(["packed"])
    assert packing.unpacked(packed).to_pylist() == original.to_pylist()
    assert packed.nbytes < original.nbytes / 3


@pytest.fixture
def seated_pools(spark, monkeypatch):
    """Record ``(pool, is_packed)`` for the vectors that an approximate search repartitions into tiles."""
    recorded_pools = set()
    dataframe_cls = type(spark.range(0))
    repartition = dataframe_cls.repartition

    def repartition_spy(df, *args):
        if "tile" in df.columns:
            recorded_pools.update(
                (row.pool, "weights" not in df.columns)
                for row in df.select("pool").collect()
            )
        return repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    return recorded_pools


@pytest.mark.parametrize("without", [None, 3])
def test_routing_drops_rarer_term_weights_and_scores_each_pair_once(
    spark, configure, without
):
    """Use one vector per non-empty subset of six terms, of which the first two are rare."""
    configure(settings.CELL_ROWS.key, 2)
    subsets = {i: [term for term in range(6) if i >> term & 1] for i in range(1, 64)}
    rows = [
        (i, "", ids, [term + 1 for term in ids], [len(ids) ** -0.5] * len(ids))
        for i, ids in subsets.items()
    ]
    schema = "internal_id long, pool string, terms array<long>, dfs array<long>, weights array<double>"
    vectors = tiles.Vectors.of(spark.createDataFrame(rows, schema))
    routed = routing.by_shared_terms(vectors, vectors, without=str(without or "NULL"))
    nonzero_count = sum(
        weight > 0 for row in routed[0].frame.collect() for weight in row.weights
    )
    assert nonzero_count < 0.8 * sum(
        len(ids) * len(set(ids) - {without}) for ids in subsets.values()
    )

    reducer = tiles.TileReducer(
        partial(kernels.all_products, label="other"),
        "other long, product double",
        ["internal_id"],
    )
    index = routed[1].having(routed[1].frame.selectExpr("*", "internal_id AS other"))
    actual = tiles.scan_cells(routed[0], index, reducer).where("product > 0").collect()
    shared_terms = {
        (left, right): set(subsets[left]) & set(subsets[right])
        for left in subsets
        for right in subsets
    }
    assert sorted(actual) == [
        (
            left,
            right,
            pytest.approx(
                len(terms) / (len(subsets[left]) * len(subsets[right])) ** 0.5
            ),
        )
        for (left, right), terms in shared_terms.items()
        if terms - {without}
    ]


def make_random_block(num_rows, terms_per_row, first_id=0):
    rng = np.random.default_rng(first_id)
    offsets = np.arange(num_rows + 1, dtype=np.int32) * terms_per_row
    terms = (
        np.arange(terms_per_row) * 40 + rng.integers(0, 40, (num_rows, terms_per_row))
    ).ravel()
    weights = rng.integers(1, 4, (num_rows, terms_per_row))
    weights = (weights / np.linalg.norm(weights, axis=1, keepdims=True)).ravel()
    arrays = {
        "terms": pa.ListArray.from_arrays(offsets, terms),
        "weights": pa.ListArray.from_arrays(offsets, weights),
    }
    constant_columns = dict.fromkeys(
        ("copies", "copy_rank", "pools", "bag"), np.ones(num_rows, np.int64)
    )
    return pa.table(
        {
            "internal_id": first_id + rng.permutation(num_rows),
            **constant_columns,
            **arrays,
        }
    )


def measure_peak_memory(run):
    tracemalloc.start()
    try:
        return run(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_query_batch_is_scored_in_slices():
    queries = make_random_block(100_000, 12)
    index = make_random_block(50, 12)
    kernel = partial(kernels.best_matches, k=1)
    expected, unsliced_peak = measure_peak_memory(
        lambda: list(kernel(queries, index.sort_by("internal_id")))
    )
    actual, sliced_peak = measure_peak_memory(
        lambda: kernels.run_sides(queries, index, kernel, ["internal_id"])
    )
    query_idx, neighbor_ids = (
        np.concatenate([chunk[name] for chunk in expected])
        for name in ("query", "neighbor_id")
    )
    assert np.array_equal(actual["internal_id"], queries["internal_id"].take(query_idx))
    assert (
        np.array_equal(actual["neighbor_id"], neighbor_ids)
        and sliced_peak < unsliced_peak / 2
    )


def test_trial_queries_scan_large_index_in_place(
    spark, sample_archive, configure, monkeypatch
):
    index = build_tag_index(spark, sample_archive, "people")
    expected = sorted(search.exact_matches(index, index, 2).collect())
    query_counts = []
    scan = tiles.scan_in_place
    configure(settings.UNROUTED_ROWS.key, 1)
    configure(settings.TILE_ROWS.key, 400)
    monkeypatch.setattr(
        tiles,
        "scan_in_place",
        lambda *args: query_counts.append(args[0].rows) or scan(*args),
    )
    assert sorted(search.exact_matches(index, index, 2).collect()) == expected
    assert 0 < sum(query_counts) < index.rows / 4


@pytest.mark.parametrize("with_itself", [False, True])
def test_transcript_blocks_are_scored_in_slices(monkeypatch, with_itself):
    left = make_random_block(1500, 200)
    blocks = left, left if with_itself else make_random_block(1500, 200, first_id=1500)
    monkeypatch.setattr(kernels, "_SLICE_BYTES", 2**40, raising=False)
    expected, unsliced_peak = measure_peak_memory(
        lambda: kernels.run_bidirectional_blocks(*blocks, 3)
    )
    monkeypatch.setattr(kernels, "_SLICE_BYTES", 2**20)
    actual, sliced_peak = measure_peak_memory(
        lambda: kernels.run_bidirectional_blocks(*blocks, 3)
    )
    assert_tables_equal(actual, expected)
    assert sliced_peak < unsliced_peak / 2
