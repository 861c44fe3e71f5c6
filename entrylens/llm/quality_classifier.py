"""Score document quality as the length-weighted fraction of high-quality lines, as estimated by ``line_crf``."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize
from entrylens.llm.batches import (
    quoted_col,
    text_of,
    with_computed_columns,
    with_computed_columns_batched,
)
from entrylens.llm.line_crf import NUM_FEATURES, LineCrf, line_features

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_LINES = 400_000


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    """Sample labelled texts in deterministic hash order (``draw``), up to the document and line limits."""
    majority_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label != 0.5")
    )
    sampled_labels = materialize(
        majority_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id").selectExpr(
        "xxhash64(doc_id, text) AS draw", "label > 0.5 AS is_good", "text"
    )
    line_counts = labelled.select(
        "draw", (F.regexp_count("text", F.lit("\n")) + 1).alias("lines")
    ).distinct()
    candidates = (
        line_counts.where(f"lines <= {max_lines}").orderBy("draw").limit(max_documents)
    )
    selected = candidates.selectExpr(
        "draw", "sum(lines) OVER (ORDER BY draw) AS total"
    ).where(f"total <= {max_lines}")
    return labelled.join(
        F.broadcast(materialize(selected)), "draw", "left_semi"
    ).distinct()


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> LineCrf:
    """Fit the CRF on a random sample of whole labelled documents, capped at ``max_documents`` and ``max_lines``.

    Lines inherit their document's label: 1 for high quality, 0 for low. Documents are concatenated in pairs so that
    the model also sees label transitions. Other labels and null ids are ignored. Duplicate labels are resolved by
    majority vote, and ties are treated as unlabelled. With no labelled text, the model predicts 0.5 for every line.
    """
    texts = docs.select(
        quoted_col(id_column).alias("doc_id"), text_of(text_column).alias("text")
    )
    doc_labels = labels.select(
        quoted_col(id_column).alias("doc_id"),
        quoted_col(label_column).cast("double").alias("label"),
    )
    sample = _sample_training_data(texts, doc_labels, max_documents, max_lines)
    featurized = with_computed_columns(
        sample,
        [F.col("text")],
        lambda text: (line_features(text)[0].tobytes(),),
        "lines binary",
    )
    rows = sorted(featurized.select("draw", "is_good", "lines").collect())
    features = np.frombuffer(b"".join(row.lines for row in rows), np.float32).reshape(
        -1, NUM_FEATURES
    )
    line_counts = np.array(
        [len(row.lines) // (NUM_FEATURES * features.itemsize) for row in rows], np.int64
    )
    line_labels = np.repeat([float(row.is_good) for row in rows], line_counts)
    return LineCrf.fit(
        features,
        line_labels,
        np.pad(line_counts, (0, len(line_counts) % 2)).reshape(-1, 2).sum(axis=1),
    )


def _score(texts: list[str], model: LineCrf) -> list[tuple]:
    features, line_lengths = zip(*map(line_features, texts))
    line_counts = np.array(list(map(len, line_lengths)))
    marginals = np.split(
        model.marginals(np.concatenate(features), line_counts),
        np.cumsum(line_counts)[:-1],
    )
    scores = (
        min(probs @ lengths / max(lengths.sum(), 1), 1.0)
        for probs, lengths in zip(marginals, line_lengths)
    )
    return [
        (score, int(score >= 0.5), probs) for score, probs in zip(scores, marginals)
    ]


def score(docs: DataFrame, model: LineCrf, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and ``line_scores``, using only the text.

    ``line_scores`` holds the marginal probability of high quality for each line that contains a word, and ``score``
    is their length-weighted mean. Null texts and texts without words score 0. Texts are never truncated, duplicate
    rows get the same score, and empty input gives empty output. Input columns are preserved unless their names
    collide with an output column.
    """
    output_schema = "score double, predicted int, line_scores array<double>"
    return with_computed_columns_batched(
        docs, [text_of(text_column)], partial(_score, model=model), output_schema
    )
