from itertools import product

import numpy as np
import pytest

from entrylens.llm import line_crf, quality_classifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    generate_prose,
)


def make_corrupted_text(seed):
    """Generate low-quality text by replacing the spaces in prose with symbol noise."""
    return generate_prose(seed).replace(" ", (" | ", "### ", "!! ")[seed % 3])


def test_forward_backward_matches_brute_force():
    chain_lengths = np.array([4, 0, 1, 3])
    coupling = 0.7
    unary_scores = np.random.default_rng(0).normal(size=8)
    label_sequences = np.array(list(product([0, 1], repeat=8)))
    agreements = (label_sequences[:, :-1] == label_sequences[:, 1:])[
        :, [0, 1, 2, 5, 6]
    ].sum(axis=1)
    weights = np.exp(label_sequences @ unary_scores + coupling * agreements)
    marginals, expected_agreements, log_partition = line_crf.forward_backward(
        unary_scores, coupling, chain_lengths
    )
    assert marginals == pytest.approx(weights @ label_sequences / weights.sum())
    assert (expected_agreements, log_partition) == pytest.approx(
        (weights @ agreements / weights.sum(), np.log(weights.sum()))
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = make_documents_from_texts(
        spark,
        [
            make_corrupted_text(seed) if seed % 2 else generate_prose(seed)
            for seed in range(80)
        ]
        + EDGE_CASE_TEXTS[:3],
    )
    edge_case_labels = [(0, 1), (1, 1), (2, None), (3, 7), (None, 0), (80, 1), (999, 1)]
    return docs, spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(80)] + edge_case_labels,
        "doc_id long, quality int",
    )


def test_classifies_unseen_lines_and_documents(spark, training):
    mixed_text = f"{generate_prose(100, 120)}\n\n{make_corrupted_text(101)}"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(100),
        make_corrupted_text(100),
        make_corrupted_text(101),
        make_corrupted_text(102),
        mixed_text,
    ]
    rows = collect_by_id(
        quality_classifier.score(
            make_documents_from_texts(spark, texts), quality_classifier.fit(*training)
        )
    )
    assert [rows[doc_id].score for doc_id in range(3)] == [0, 0, 0] and all(
        0 <= row.score <= 1 for row in rows.values()
    )
    assert [
        rows[doc_id].predicted for doc_id in range(len(EDGE_CASE_TEXTS), len(texts) - 1)
    ] == [1, 0, 0, 0]
    row = rows[len(texts) - 1]
    assert [round(score) for score in row.line_scores] == [1] * 6 + [0] * 4
    line_lengths = [len(line) for line in mixed_text.split("\n") if line]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=line_lengths))


def test_training_sample_respects_document_and_line_limits(training):
    docs, labels = training
    sample = quality_classifier._sample_training_data
    assert sample(docs, labels.toDF("doc_id", "label"), 10, 10**6).count() <= 10
    line_limited_df = sample(docs, labels.toDF("doc_id", "label"), 100, 22)
    assert sum(len(row.text.splitlines()) for row in line_limited_df.collect()) == 20


def test_score_defaults_to_half_without_labels(training):
    docs, labels = training
    assert (
        quality_classifier.score(docs, quality_classifier.fit(docs, labels.limit(0)))
        .first()
        .score
        == 0.5
    )


def test_optimizer_converges_on_ill_conditioned_objective():
    curvatures = np.geomspace(1e-2, 1e4, 300)
    evaluated_points = []

    def objective(point):
        evaluated_points.append(point)
        return curvatures @ point**2 / 2, curvatures * point

    assert (
        objective(line_crf._minimize(objective, np.full(300, 10.0)))[0] < 1e-3
        and len(evaluated_points) > 500
    )


def test_crf_fit_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    chain_lengths = np.array([3] * 60)
    features = rng.normal(size=(180, line_crf.NUM_FEATURES)).astype(np.float32)
    labels = (features[:, 0] + rng.normal(0, 2, 180) > 0).astype(float)
    model = line_crf.LineCrf.fit(features, labels, chain_lengths)
    label_sequences = np.array(list(product([0, 1], repeat=3)))
    chains = np.pad(
        ((features - model.means) / model.spreads).reshape(60, 3, -1),
        ((0, 0), (1, 1), (0, 0)),
    )

    def compute_probabilities(parameters):
        current_weights, previous_weights, next_weights = parameters[2:].reshape(3, -1)
        unary_scores = (
            parameters[1]
            + chains[:, 1:4] @ current_weights
            + chains[:, :3] @ previous_weights
            + chains[:, 2:] @ next_weights
        )
        potentials = np.exp(
            unary_scores @ label_sequences.T
            + parameters[0] * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        return potentials / potentials.sum(axis=1, keepdims=True)

    def compute_loss(parameters):
        target_indices = (labels.reshape(60, 3) @ [4, 2, 1]).astype(int)
        return (
            -np.log(
                compute_probabilities(parameters)[np.arange(60), target_indices]
            ).sum()
            / 180
            + 1e-4 * parameters @ parameters / 2
        )

    perturbations = 0.02 * np.eye(len(model.parameters))
    assert all(
        compute_loss(model.parameters) < compute_loss(model.parameters + delta)
        for delta in (*perturbations, *-perturbations)
    )
    assert model.marginals(features, chain_lengths) == pytest.approx(
        (compute_probabilities(model.parameters) @ label_sequences).ravel(), abs=1e-5
    )
