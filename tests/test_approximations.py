"""Check that the approximate jobs stay within their error bounds of the exact results."""

from collections import defaultdict
from functools import partial
from math import floor

import pytest

from entrylens import settings
from entrylens.operators.similarity import descent, search
from entrylens.operators.similarity.descent import near_best_matches
from entrylens.operators.similarity.tiles import Vectors
from entrylens.plans import emotions, terms
from entrylens.plans.common_sql import LONG_SCORES, VALID_DATE, WEIGHTS, build_query
from entrylens.plans.inputs import fit_corpus
from entrylens.sources.archive import Archive
from tests.comparing import assert_tables_equal, fetch_sql_rows


@pytest.fixture(params=["odd_archive", "sample_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def partial_search(configure):
    """Shrink the cells so that a search over a thousand entries does not compare every pair."""
    configure(settings.CELL_ROWS.key, 25)


def entry_count(archive):
    return fetch_sql_rows(archive, build_query("SELECT count(*) FROM entries"))[0][0]


def assert_near_optimal(rows, candidates):
    """Assert that the ranked matches in ``rows`` are near optimal, given all exact positive scores in ``candidates``."""
    exact_scores = defaultdict(dict)
    matches_by_entry = defaultdict(list)
    for entry, neighbor, score in candidates:
        exact_scores[entry][neighbor] = score
    for row in sorted(rows, key=lambda row: row.match_rank):
        matches_by_entry[row.internal_id].append(row)
    for entry, matches in matches_by_entry.items():
        ranked = sorted(
            {
                (-row.score, row.neighbor_id)
                for row in matches
                if row.neighbor_id is not None
            }
        )
        assert [row.match_rank for row in matches] == [1, 2, 3]
        assert [row.neighbor_id for row in matches] == [
            neighbor for _, neighbor in ranked
        ] + [None] * (3 - len(ranked))
        assert all(
            exact_scores[entry][neighbor] == -negated_score
            for negated_score, neighbor in ranked
        )
    optimal_total = sum(
        sum(sorted(scores.values())[-3:]) for scores in exact_scores.values()
    )
    assert sum(row.score or 0 for row in rows) >= 0.9 * optimal_total
    assert sum(
        matches[0].neighbor_id is not None for matches in matches_by_entry.values()
    ) >= 0.95 * len(exact_scores)
    top_scores = {
        entry: sorted(scores.values())[-3:] for entry, scores in exact_scores.items()
    }
    hit_count = sum(
        row.score >= top_scores[row.internal_id][0]
        for row in rows
        if row.neighbor_id is not None
    )
    assert hit_count >= 0.9 * sum(map(len, top_scores.values()))


def test_search_expands_beyond_one_tile(spark, odd_archive, configure):
    configure(settings.CELL_ROWS.key, 1)
    configure(settings.TILE_WEIGHTS.key, 20)
    corpus = fit_corpus(Archive(spark, odd_archive), ["topics"])
    approx_search = partial(near_best_matches, score_share=1)
    approx_df, exact_df = (
        search.match_within(
            corpus.pools("topics"),
            corpus.vocabulary.vectors,
            4,
            corpus.entry_count,
            method,
        )
        for method in (approx_search, search.exact_matches)
    )
    score_dfs = (
        search.explode_matches(df, "matches", "internal_id").drop("neighbor_id")
        for df in (approx_df, exact_df)
    )
    assert_tables_equal(*score_dfs)


def test_descent_iteration_finds_neighbors_of_neighbors(spark, configure):
    """The vectors lie on a quarter circle, and each neighbor list is seeded with only the next vector."""
    configure(settings.CELL_ROWS.key, 6)
    vector_exprs = (
        "array(0L, 1L) AS terms",
        "array(cos(id / 50), sin(id / 50)) AS weights",
        "1L AS copies",
    )
    label_exprs = (
        "1 AS copy_rank",
        "id AS internal_id",
        "binary(string(id)) AS bag",
        "'circle' AS pool",
    )
    index = Vectors.of(spark.range(1, 61).selectExpr(*label_exprs, *vector_exprs))
    seeded_df = descent._merge_neighbor_lists(
        3,
        spark.range(1, 60).selectExpr(
            *label_exprs, "id + 1 AS neighbor_id", "0.5D AS score"
        ),
    )
    refined_df = descent._merge_neighbor_lists(
        3, descent._local_joins(seeded_df, index, 3), old=seeded_df
    )
    neighbors = {
        row.internal_id: {match.neighbor_id for match in row.matches}
        for row in refined_df.collect()
    }
    assert all(neighbors[i] == {i - 1, i, i + 1} for i in range(2, 60)) and neighbors[
        1
    ] == {1, 2, 3}
    assert descent._build_neighborhoods(
        descent._merge_neighbor_lists(3, old=refined_df), 3
    ).isEmpty()


def test_descent_reaches_score_target_from_poor_seeds(
    spark, sample_archive, configure, monkeypatch
):
    configure(settings.CELL_ROWS.key, 60)
    calls = []
    original_local_joins = descent._local_joins
    monkeypatch.setattr(descent, "_seed_terms", lambda index, recall: 3)
    monkeypatch.setattr(
        descent,
        "_local_joins",
        lambda *args: calls.append(1) or original_local_joins(*args),
    )
    monkeypatch.delattr(search, "partial_scan")
    corpus = fit_corpus(Archive(spark, sample_archive), ["transcript"])
    approx_df, exact_df = (
        search.match_within(
            corpus.pools("transcript"),
            corpus.vocabulary.vectors,
            4,
            corpus.entry_count,
            method,
        )
        for method in (
            partial(near_best_matches, score_share=0.96, recall=0),
            search.exact_matches,
        )
    )
    total_expr = f"sum(aggregate({search.non_self_matches_sql(3)}.score, 0D, (total, score) -> total + score))"
    assert (
        calls
        and approx_df.selectExpr(total_expr).first()[0]
        >= 0.95 * exact_df.selectExpr(total_expr).first()[0]
    )


def test_emotion_quantiles(spark, archive):
    sorted_scores_sql = "SELECT emotion, list(score ORDER BY score) FROM long_scores WHERE score IS NOT NULL GROUP BY emotion"
    scores_by_emotion = dict(
        fetch_sql_rows(archive, build_query(LONG_SCORES, sorted_scores_sql))
    )
    rows = emotions.approx_emotion_quantiles(spark, archive).collect()
    assert len(rows) == 5 * len(scores_by_emotion)
    for row in rows:
        scores = scores_by_emotion[row.emotion]
        assert (row.value_count, row.min_score, row.max_score) == (
            len(scores),
            scores[0],
            scores[-1],
        )
        ranks = [rank for rank, score in enumerate(scores, 1) if score == row.estimate]
        target_rank = row.quantile_percent * len(scores) / 100
        assert min(abs(rank - target_rank) for rank in ranks) <= 0.005 * len(scores) + 1


def test_emotion_quantiles_without_scores(spark, empty_archive):
    rows = emotions.approx_emotion_quantiles(spark, empty_archive).collect()
    assert {(row.estimate, row.value_count, row.min_score) for row in rows} == {
        (None, 0, None)
    }


def test_vocabulary_size(spark, archive):
    exact_sql = f"""
        SELECT field, year, sum(tf)::BIGINT, count(DISTINCT term)
        FROM counts JOIN (
            SELECT internal_id, unnest(['all', if({VALID_DATE} IS NULL, 'undated', first_date[:4])]) AS year
            FROM entries
        ) USING (internal_id) GROUP BY ALL ORDER BY ALL"""
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in fetch_sql_rows(archive, build_query(WEIGHTS, exact_sql))
    ]
    assert sorted(terms.approx_vocabulary_size(spark, archive).collect()) == expected


@pytest.mark.parametrize("tolerance", [0.01, 0])
def test_common_terms(spark, archive, tolerance):
    num_entries = entry_count(archive)
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(
            archive, build_query(WEIGHTS, "SELECT field, term, df FROM vocabulary")
        )
    }
    approx = {
        row[:2]: row[2]
        for row in terms.approx_common_terms(
            spark, archive, tolerance=tolerance
        ).collect()
    }
    assert {
        key for key, doc_freq in exact.items() if doc_freq >= 0.05 * num_entries
    } <= set(approx)
    assert all(
        exact[key] >= 0.03 * num_entries
        and abs(doc_freq - exact[key]) <= tolerance * num_entries
        for key, doc_freq in approx.items()
    )
