"""Correlation, PCA, least-squares regression and clustering over a small number of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from entrylens.functions.sql import (
    array_expr,
    double_array,
    sql_to_columns,
    string_array,
)
from entrylens.operators.emotions import EntryScores, collect_category_mapping


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariances of columns without nulls; zeros if there are no rows."""

    count: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        upper = np.triu_indices(len(columns))
        means_expr = array_expr(f"coalesce(avg({name}), 0)" for name in columns)
        covariances_expr = array_expr(
            f"coalesce(covar_pop({columns[i]}, {columns[j]}), 0)"
            for i, j in zip(*upper)
        )
        row_count, means, upper_covariances = df.selectExpr(
            "count(1)", means_expr, covariances_expr
        ).first()
        covariances = np.zeros((len(columns), len(columns)))
        covariances[upper] = covariances.T[upper] = upper_covariances
        return cls(row_count, np.array(means), covariances)

    def principal_axes(self, component_count: int) -> np.ndarray:
        """Return the top principal axes, one per row, each signed so its largest-magnitude coefficient is positive."""
        axes = np.linalg.eigh(self.covariances)[1].T[::-1][:component_count]
        max_abs_indices = np.abs(axes).round(12).argmax(axis=1)
        return axes * np.sign(axes[np.arange(len(axes)), max_abs_indices])[:, None]

    def least_squares(self) -> list[float] | None:
        """Regress the last column on the others and return the intercept and slopes, or None if they aren't unique."""
        cov_xx = self.covariances[:-1, :-1]
        cov_xy = self.covariances[:-1, -1]
        stddevs = np.sqrt(np.diag(cov_xx))
        if (
            stddevs.min() < 1e-13
            or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0] < 1e-12
        ):
            return None
        slopes = np.linalg.solve(cov_xx, cov_xy)
        return [float(self.means[-1] - self.means[:-1] @ slopes), *slopes.tolist()]


def compute_emotion_correlations(
    scores: EntryScores, categories: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of every emotion pair in one pass, using the entries that have both scores."""
    emotions = sorted(scores.emotions)
    category_map = collect_category_mapping(categories, scores.emotions)
    points = scores.frame.selectExpr(
        f"{array_expr(f'raw[{scores.emotions.index(name)}]' for name in emotions)} AS point"
    )
    # An all-null row doesn't affect the aggregates, but ensures an output row per pair even if no entry is scored.
    null_row = points.sparkSession.sql(
        f"SELECT {double_array([None] * len(emotions))} AS point"
    )
    # These aggregates merge central moments, which are numerically stable even for low-variance columns.
    aggregates = sql_to_columns(
        "count(a) AS n",
        "min(a) < max(a) AND min(b) < max(b) AS both_vary",
        "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS pearson",
    )
    emotion_array = string_array(emotions)
    category_array = string_array(map(category_map.get, emotions))
    return (
        points.unionByName(null_row)
        .selectExpr("point", "posexplode(point) AS (y, later)")
        .selectExpr("y", "later", "posexplode(slice(point, 1, y)) AS (x, earlier)")
        .selectExpr(
            "x",
            "y",
            "nvl2(later, earlier, NULL) AS a",
            "nvl2(earlier, later, NULL) AS b",
        )
        .groupBy("x", "y")
        .agg(*aggregates)
        .selectExpr(
            f"{emotion_array}[x] AS left_emotion",
            f"{emotion_array}[y] AS right_emotion",
            "n AS entry_count",
            "if(both_vary AND abs(pearson) < 2, greatest(-1, least(1, pearson)), NULL) AS correlation",
            f"coalesce({category_array}[x] = {category_array}[y], false) AS same_category",
        )
    )


def k_means(
    points: DataFrame, row_count: int, k: int, label: str, iterations: int = 40
) -> DataFrame:
    """Cluster ``row_count`` materialized rows by ``point``, adding the cluster id in the column named by ``label``."""
    if row_count < 2 or k < 2:
        return points.selectExpr("*", f"0 AS {label}")
    features = points.withColumn("features", array_to_vector("point"))
    model = KMeans(k=k, seed=1, maxIter=iterations, tol=0.002, predictionCol=label).fit(
        features
    )
    return model.transform(features).drop("features")
