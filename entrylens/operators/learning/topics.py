"""Suggest topic tags from the terms in a transcript.

The model is naive Bayes over all terms and topics that co-occur in an entry. Training uses joins and aggregations, and
scoring is a tiled sparse matrix multiplication, so there is no limit on vocabulary size or the number of topics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens import settings
from entrylens.checkpoints import materialize, materialize_with_metrics
from entrylens.functions.sql import double_literal, sql_to_columns
from entrylens.operators.similarity import kernels, tiles
from entrylens.operators.similarity.tiles import TileReducer, Vectors
from entrylens.operators.skew import SizedTable, top_k_per_group
from entrylens.sources import versions

# Weight of a topic's own term distribution when interpolated with the corpus distribution (Jelinek-Mercer smoothing).
# An unseen term then contributes equally to every topic that lacks it, so those pairs don't need to be stored.
_OWN_SHARE = 0.2


@dataclass(frozen=True)
class TopicModel:
    """``rules`` holds the log ``evidence`` per ``term`` and ``topic``; ``topics`` holds each topic's log ``prior``."""

    rules: DataFrame
    topics: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> TopicModel:
        """Fit on rows with a transcript's distinct ``terms`` and its topic ``labels``."""
        training_data, metrics = materialize_with_metrics(
            examples.select("terms", "labels"), terms="coalesce(sum(size(terms)), 1)"
        )
        labelled = training_data.selectExpr("explode(labels) AS topic", "terms")
        topics = SizedTable.of(
            labelled.groupBy("topic").agg(
                *sql_to_columns(
                    "ln(count(1)) AS prior", "sum(size(terms)) AS topic_terms"
                )
            )
        )
        terms = training_data.selectExpr("explode(terms) AS term")
        doc_freqs = SizedTable.of(terms.groupBy("term").agg(F.expr("count(1) AS df")))
        cooccurrences = materialize(
            labelled.selectExpr("explode(terms) AS term", "topic")
            .groupBy("term", "topic")
            .count()
        )
        pair_stats = topics.attach_to(
            doc_freqs.attach_to(cooccurrences, ["term"], ["topic"]), ["topic"], ["term"]
        )
        lift = f"(count / topic_terms) / (df / {metrics['terms']})"
        evidence = f"ln(1 + {double_literal(_OWN_SHARE / (1 - _OWN_SHARE))} * {lift}) AS evidence"
        return cls(
            pair_stats.selectExpr("term", "topic", evidence),
            topics.frame.select("topic", "prior"),
        )

    def save(self, table: str) -> TopicModel:
        """Write the model as a new version of ``table`` and return it reloaded from storage."""
        with versions.new_version(self.rules.sparkSession, table) as version_dir:
            return TopicModel(
                versions.write_parquet(self.rules, f"{version_dir}/rules"),
                versions.write_parquet(self.topics, f"{version_dir}/topics"),
            )

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> TopicModel:
        version_dir = versions.require_version(spark, table)
        return cls(
            spark.read.parquet(f"{version_dir}/rules"),
            spark.read.parquet(f"{version_dir}/topics"),
        )

    def _evidence(
        self, texts: DataFrame, keys: tuple[str, ...], topics: SizedTable
    ) -> DataFrame:
        """Compute ``evidence`` per text and ``topic_id``, pre-aggregated over terms within each task.

        A topic with a large number of rules is split into several vectors, each of which produces its own row.
        """
        tile_weights = settings.TILE_WEIGHTS.of(texts.sparkSession)
        split_counts = self.rules.groupBy("topic").agg(
            F.expr(f"ceil(8 * count(1) / {tile_weights}) AS parts")
        )
        index_exprs = ("'' AS pool", "rules.term AS terms", "rules.evidence AS weights")
        index = Vectors.of(
            SizedTable.of(topics.attach_to(split_counts, ["topic"]))
            .attach_to(self.rules, ["topic"], ["term"])
            .groupBy(
                "topic_id",
                F.expr("xxhash64(topic, pmod(hash(term), parts)) AS internal_id"),
            )
            .agg(
                F.expr(
                    "collect_list(struct(xxhash64(term) AS term, evidence)) AS rules"
                )
            )
            .selectExpr("internal_id", "topic_id", *index_exprs)
        )
        query_exprs = (
            "transform(terms, term -> xxhash64(term)) AS terms",
            "array_repeat(1D, size(terms)) AS weights",
        )
        queries = Vectors.of(texts.selectExpr(*keys, "'' AS pool", *query_exprs))
        reducer = TileReducer(
            partial(kernels.all_products, label="topic_id"),
            "topic_id long, product double",
            keys,
        )
        dot_products = tiles.scan_pools(
            queries, index, reducer, tile_pairs=tile_weights
        )
        return dot_products.withColumnRenamed("product", "evidence")

    def suggest(self, term_counts: DataFrame, top_k: int) -> DataFrame:
        """Return the ``top_k`` most likely topics and their ``confidence`` for each transcript in ``term_counts``.

        Terms aren't truly independent, so the log odds are divided by the square root of the number of terms.
        """
        texts = term_counts.selectExpr(
            "internal_id", "terms", "sqrt(greatest(size(terms), 1)) AS damping"
        )
        keys = ("internal_id", "damping")
        topics = SizedTable.of(
            self.topics.selectExpr("*", "monotonically_increasing_id() AS topic_id")
        )
        # A topic that shares no term with a text can only rank in its top k if it has one of the k highest priors.
        top_prior_ids = [
            row.topic_id
            for row in topics.frame.orderBy(F.desc("prior"), "topic").take(top_k)
        ]
        fallback_topic_id = F.explode(F.lit(top_prior_ids).cast("array<long>")).alias(
            "topic_id"
        )
        fallbacks = texts.select(*keys, fallback_topic_id, F.expr("0D AS evidence"))
        candidates = (
            self._evidence(texts, keys, topics)
            .unionByName(fallbacks)
            .repartition("internal_id")
        )
        evidence_totals = candidates.groupBy(*keys, "topic_id").agg(
            F.expr("sum(evidence) AS total")
        )
        entry_window = "OVER (PARTITION BY internal_id)"
        scored = (
            topics.attach_to(evidence_totals, ["topic_id"], ["internal_id"])
            .selectExpr(
                "*",
                f"exp((prior + total - max(prior + total) {entry_window}) / damping) AS odds",
            )
            .selectExpr(
                "internal_id",
                "topic",
                f"round(odds / sum(odds) {entry_window}, 9) AS confidence",
            )
        )
        return top_k_per_group(
            scored, ["internal_id"], "confidence DESC, topic", top_k, "suggestion_rank"
        )
