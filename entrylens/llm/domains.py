"""Probabilistic domain classification of documents with multinomial naive Bayes over hashed words, in pure Spark SQL."""

from __future__ import annotations

import json
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.functions.sql import sql_to_columns
from entrylens.llm.batches import quoted_col, text_of, unique_column_name

# Every word is hashed into one of this many features, so the model's size doesn't depend on the corpus.
NUM_FEATURES = 4096
MAX_DOMAINS = 256


def collection_literal(values: list | dict, sql_type: str) -> Column:
    """Build a column from a large or nested list, or a dictionary, using a single JSON literal."""
    return F.from_json(F.lit(json.dumps(values)), sql_type)


def _hash_features(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"\S+"), 0),
        lambda word: F.pmod(F.hash(word), NUM_FEATURES),
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with a log prior and per-feature log likelihoods for each domain."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: list[list[float]]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        domain_column: str = "domain",
        text_column: str = "text",
    ) -> DomainClassifier:
        """Fit on rows with a non-null domain. If there are none, fall back to a single ``unlabelled`` domain."""
        domain = quoted_col(domain_column).cast("string").alias("domain")
        counts_df = (
            labelled_df.select(
                domain, F.explode(_hash_features(text_of(text_column))).alias("feature")
            )
            .where("domain IS NOT NULL")
            .groupBy("domain", "feature")
            .count()
            .groupBy("domain")
            .agg(
                *sql_to_columns(
                    "map_from_entries(collect_list((feature, count))) AS counts",
                    "sum(count) AS words",
                )
            )
        )
        smoothing_expr = f"feature -> ln((coalesce(counts[feature], 0) + 1) / (words + {NUM_FEATURES}))"
        model_df = counts_df.selectExpr(
            "domain",
            "words",
            f"transform(sequence(0, {NUM_FEATURES - 1}), {smoothing_expr})",
        )
        rows = model_df.orderBy("domain").limit(MAX_DOMAINS + 1).collect()
        if len(rows) > MAX_DOMAINS:
            raise ValueError(f"{domain_column} has more than {MAX_DOMAINS} values")
        if not rows:
            return cls(["unlabelled"], [0.0], [[0.0] * NUM_FEATURES])
        domains, word_counts, log_likelihoods = map(list, zip(*rows))
        return cls(
            domains,
            [log(count / sum(word_counts)) for count in word_counts],
            log_likelihoods,
        )

    def with_posteriors(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``n_tokens`` (the word count) and ``posteriors`` (probabilities in the order of ``domains``).

        Words aren't independent, so the summed log likelihood is divided by the square root of the word count. Null
        or empty text has no tokens and gets the priors. Existing columns with either name are replaced. Does not
        trigger a shuffle.
        """
        features_column, scores_column, odds_column = (
            unique_column_name(docs, name) for name in ("features", "scores", "odds")
        )

        def score_domain(log_prior: float, log_likelihoods: list[float]) -> Column:
            weights = collection_literal(log_likelihoods, "array<double>")
            total_log_likelihood = F.aggregate(
                features_column, F.lit(0.0), lambda acc, feature: acc + weights[feature]
            )
            return log_prior + total_log_likelihood / F.sqrt(
                F.greatest(F.size(features_column), F.lit(1))
            )

        total_odds = F.aggregate(odds_column, F.lit(0.0), lambda acc, x: acc + x)
        return (
            docs.withColumn(features_column, _hash_features(text_of(text_column)))
            .withColumn(
                scores_column,
                F.array(*map(score_domain, self.log_priors, self.log_likelihoods)),
            )
            .withColumn(
                odds_column,
                F.transform(
                    scores_column,
                    lambda score: F.exp(score - F.array_max(scores_column)),
                ),
            )
            .withColumn("n_tokens", F.size(features_column).cast("long"))
            .withColumn(
                "posteriors", F.transform(odds_column, lambda x: x / total_odds)
            )
            .drop(features_column, scores_column, odds_column)
        )
