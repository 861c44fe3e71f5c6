from pathlib import Path

import numpy as np
import pytest

from entrylens.checkpoints import IterationCheckpoint
from entrylens.llm import mixing
from entrylens.llm.domains import DomainClassifier
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_from_texts

SCORED_SCHEMA = "doc_id long, source string, n_tokens long, posteriors array<double>"


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(0)
    sources = rng.choice(["web", "books", None], 3000, p=[0.6, 0.25, 0.15]).tolist()
    posteriors = rng.beta(0.6, 0.3, 3000).tolist()
    token_counts = rng.integers(0, 200, 3000).tolist()
    return spark.createDataFrame(
        [
            (doc_id, sources[doc_id], token_counts[doc_id], [p, 1 - p])
            for doc_id, p in enumerate(posteriors)
        ],
        SCORED_SCHEMA,
    )


def test_posteriors_reflect_domain_vocabulary(spark):
    examples = [
        ("sea", "wave tide salt " * 900),
        ("land", "hill rock " * 1350),
        (None, "wave"),
        ("sea", None),
    ]
    classifier = DomainClassifier.fit(
        spark.createDataFrame(examples, "domain string, text string")
    )
    rows = collect_by_id(
        classifier.with_posteriors(
            make_documents_from_texts(
                spark, ["tide salt", "rock", "wave wave hill hill", *EDGE_CASE_TEXTS]
            )
        )
    )
    assert classifier.domains == ["land", "sea"]
    assert (
        rows[0].posteriors[1] > 0.99
        and rows[1].posteriors[0] > 0.99
        and 0.2 < rows[2].posteriors[0] < 0.8
    )
    assert (rows[3].n_tokens, rows[3].posteriors) == (0, [0.5, 0.5])
    assert all(sum(row.posteriors) == pytest.approx(1) for row in rows.values())


def test_expected_and_sampled_tokens_match_targets(scored):
    source_weights = {"web": 1, "books": 2, mixing.OTHER_SOURCES: 1}
    mixture = mixing.mix(scored, ["a", "b"], {"a": 1, "b": 1}, source_weights, size=0.8)
    token_budget = 0.8 * scored.groupBy().sum("n_tokens").first()[0]
    membership_exprs = (
        "posteriors[0]",
        "posteriors[1]",
        *(f"int(source <=> {name})" for name in ("'web'", "'books'", "NULL")),
    )
    for df, multiplier, tolerance in (
        (mixture.rated, "rate", 0.002),
        (mixture.sample(), "1", 0.03),
    ):
        token_fractions = df.selectExpr(
            *(
                f"sum({multiplier} * n_tokens * {membership}) / {token_budget}D"
                for membership in membership_exprs
            )
        ).first()
        assert tuple(token_fractions) == pytest.approx(
            (0.5, 0.5, 0.25, 0.5, 0.25), abs=tolerance
        )
    assert all(
        group.expected == pytest.approx(group.target, rel=0.01)
        for group in mixture.groups.collect()
    )


def test_rates_stay_in_bounds_when_target_is_infeasible(scored):
    mixture = mixing.mix(
        scored,
        ["a", "b"],
        mixing.temperature_weights(1),
        {"books": 1, "absent": 1},
        max_rate=2,
        max_steps=8,
    )
    max_rates_df = mixture.rated.groupBy("source").agg({"rate": "max"})
    # Books have 25% of the tokens, so max_rate caps them at 50%. The others' rate r minimizes (0.5 - 0.75 r)^2 + 0.75 r^2.
    assert dict(max_rates_df.collect()) == pytest.approx(
        {"books": 2, "web": 2 / 7, None: 2 / 7}, abs=0.01
    )


def test_sampling_is_independent_of_partitioning(scored):
    def collect_copy_counts(df):
        rated_df = mixing.mix(
            df,
            ["a", "b"],
            mixing.temperature_weights(0),
            mixing.temperature_weights(0.5),
            max_steps=3,
        ).rated
        return dict(rated_df.select("doc_id", "copies").collect())

    assert collect_copy_counts(scored) == collect_copy_counts(scored.repartition(7))


def test_per_source_targets_are_met_at_high_cardinality(spark):
    source_expr = "if(id % 3 = 0, 'hot', concat('site ', id % 4000)) AS source"
    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        source_expr,
        "50 + id % 70 AS n_tokens",
        "array(1D) AS posteriors",
    )
    rated_df = mixing.mix(
        docs, ["all"], mixing.temperature_weights(1), mixing.temperature_weights(0.5)
    ).rated
    source_totals_df = (
        rated_df.selectExpr("source", "n_tokens", "rate * n_tokens AS drawn")
        .groupBy("source")
        .sum()
    )
    available_tokens, expected_tokens = np.array(
        source_totals_df.drop("source").collect()
    ).T
    targets = (
        available_tokens.sum() * available_tokens**0.5 / (available_tokens**0.5).sum()
    )
    assert (
        len(available_tokens) == 4001
        and np.abs(expected_tokens - targets).sum() <= 1e-4 * available_tokens.sum()
    )


def test_tiny_source_reaches_its_target(spark):
    rows = [
        *((doc_id, f"site {doc_id}", 10**6, [1.0]) for doc_id in range(20)),
        (20, "tiny", 1, [1.0]),
    ]
    mixture = mixing.mix(
        spark.createDataFrame(rows, SCORED_SCHEMA),
        ["all"],
        mixing.temperature_weights(1),
        mixing.temperature_weights(0.5),
    )
    assert collect_by_id(mixture.rated)[20].rate == pytest.approx(
        20_000_001 / 20_001, rel=0.002
    )
    assert mixture.converged


def test_nearly_empty_domain_without_target_does_not_block_convergence(scored):
    junk_posterior_expr = "if(doc_id % 100 = 0, 0.02D, 0D)"
    docs = scored.selectExpr(
        "* EXCEPT (posteriors)",
        f"array({junk_posterior_expr}, 1 - {junk_posterior_expr}) AS posteriors",
    )
    mixture = mixing.mix(
        docs,
        ["junk", "good"],
        {"good": 1},
        mixing.temperature_weights(0.5),
        max_steps=20,
    )
    assert mixture.converged
    assert all(
        row.expected == pytest.approx(row.target, rel=1e-3)
        for row in mixture.groups.collect()
        if row.target
    )


def test_checkpoints_exclude_text_and_are_cleaned_up(scored, monkeypatch):
    checkpoints = []
    original_replace = IterationCheckpoint.replace

    def replace_and_record(checkpoint, df):
        result_df = original_replace(checkpoint, df)
        checkpoints.append(
            (result_df.columns, Path(result_df.inputFiles()[0].removeprefix("file:")))
        )
        assert sum(path.exists() for _, path in checkpoints) <= 2
        return result_df

    monkeypatch.setattr(IterationCheckpoint, "replace", replace_and_record)
    docs = scored.selectExpr("*", "'some words' AS text")
    rated_df = mixing.mix(
        docs,
        ["a", "b"],
        mixing.temperature_weights(0),
        mixing.temperature_weights(0),
        max_steps=3,
    ).rated
    assert len(checkpoints) == 5 and not any(
        "text" in columns or path.exists() for columns, path in checkpoints
    )
    assert rated_df.where("text = 'some words'").count() == 3000


@pytest.mark.parametrize(
    "steps, limits", [(4, "tiny_limits"), (4, "configure"), (18, "configure")]
)
def test_rates_match_dense_projected_gradient_descent(scored, request, steps, limits):
    request.getfixturevalue(limits)
    mixture = mixing.mix(
        scored,
        ["a", "b"],
        {"a": 1, "b": 9},
        mixing.temperature_weights(0),
        max_rate=2,
        max_steps=steps,
    )
    rows = mixture.rated.collect()
    token_counts = np.array([row.n_tokens for row in rows])
    membership = np.array(
        [
            [*row.posteriors, *(row.source == name for name in ("web", "books", None))]
            for row in rows
        ]
    )
    available_tokens = token_counts @ membership
    targets = token_counts.sum() * np.array([0.1, 0.9, 1 / 3, 1 / 3, 1 / 3])
    rates = np.ones(len(rows))
    for _ in range(steps):
        rates = (
            rates
            - 2
            / 3
            * membership
            @ (((rates * token_counts) @ membership - targets) / available_tokens)
        ).clip(0, 2)
    assert len(rows) == 3000 and (rates.min(), rates.max()) == (0, 2)
    assert [row.rate for row in rows] == pytest.approx(rates, abs=1e-7)
    assert not mixture.converged


@pytest.mark.parametrize(
    "weights",
    [
        {"web": -1},
        {"web": float("nan")},
        lambda name, available_tokens: -available_tokens,
    ],
)
def test_rejects_invalid_weights(scored, weights):
    with pytest.raises(ValueError):
        mixing.mix(scored, ["a", "b"], mixing.temperature_weights(1), weights)
