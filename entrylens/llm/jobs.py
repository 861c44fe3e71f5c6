"""Jobs that run each operator on a full table in a corpus directory, which has one ``<table>.parquet`` per table."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize, materialize_columns
from entrylens.llm import (
    bpe,
    chat,
    conversation_repair,
    kd_search,
    licenses,
    mixing,
    pii,
    plane_kmeans,
    quality_classifier,
    quality_rules,
    simhash,
    suffix_dedup,
    weighted_sampling,
)
from entrylens.llm.domains import DomainClassifier, collection_literal

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LOW_QUALITY = "low quality"
MAX_DOMAIN_EXAMPLES = 50_000

_IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 3 <=> 1"


def read_table(
    spark: SparkSession, input_dir: str, table: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table}.parquet").select(*columns or "*")


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents", "doc_id", "text")


def read_turns(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(
        spark, input_dir, "conversations", "conv_id", "turn", "role", "text"
    )


def load_tokenizer(spark: SparkSession, ranks_path: str | None = None) -> bpe.Tokenizer:
    """Load the BPE tokenizer from ``ranks_path``, defaulting to the multilingual vocabulary in ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.of(
        spark,
        bpe.read_ranks(
            ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        ),
    )


def fit_domain_classifier(
    spark: SparkSession, input_dir: str, max_examples: int = MAX_DOMAIN_EXAMPLES
) -> DomainClassifier:
    """Fit a domain classifier on a hash-based sample of at most ``max_examples`` labelled document ids.

    High-quality documents use their language as the domain; low-quality documents share the ``LOW_QUALITY`` domain.
    """
    labels_df = read_table(spark, input_dir, "labels", "doc_id", "quality").dropna()
    quality_df = labels_df.groupBy("doc_id").agg(
        F.expr("avg(quality) >= 0.5 AS is_good")
    )
    sample_df = materialize(
        quality_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    training_df = read_table(
        spark, input_dir, "documents", "doc_id", "text", "lang"
    ).join(F.broadcast(sample_df), "doc_id")
    return DomainClassifier.fit(
        training_df.selectExpr("text", f"if(is_good, lang, '{LOW_QUALITY}') AS domain")
    )


def build_tempered_mixture(
    scored_df: DataFrame, classifier: DomainClassifier
) -> mixing.Mixture:
    """Weight each language and source by the square root of its size, giving the low-quality domain zero weight."""
    return mixing.mix(
        scored_df,
        classifier.domains,
        mixing.temperature_weights(0.5, without=[LOW_QUALITY]),
        mixing.temperature_weights(0.5),
    )


def formatted_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation with the default chat template, including turn spans and a loss mask."""
    return chat.format_conversations(read_turns(spark, input_dir), is_local=True)


def repaired_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repair conversations to have alternating roles and no blank or duplicate turns, and report the edits."""
    return conversation_repair.repair(read_turns(spark, input_dir))


def declared_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licences declared in each document and their positions in the text."""
    return licenses.scan(_read_texts(spark, input_dir))


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's PII and PII-disclosing terms as counts and ``kind:start:end`` spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_spans_expr = format_spans(
        "slice(pii_spans, 1, size(pii_spans) - int(n_terms))"
    )
    return pii.sanitize(_read_texts(spark, input_dir)).selectExpr(
        *("doc_id", "n_email", "n_ip", "n_card", "n_phone"),
        f"sha2({base_spans_expr}, 256) AS base_sha256",
        f"{format_spans('pii_spans')} AS spans",
        "n_terms",
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_texts(spark, input_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score document quality with a model fit on two thirds of the labels. The rest are ``held_out`` for evaluation."""
    docs = _read_texts(spark, input_dir)
    labels_df = read_table(spark, input_dir, "labels", "doc_id", "quality")
    scored_df = quality_classifier.score(
        docs, quality_classifier.fit(docs, labels_df.where(f"NOT ({_IS_HELD_OUT})"))
    )
    return scored_df.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def mixing_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's domain posteriors, with its sampling rate and count from ``build_tempered_mixture``."""
    classifier = fit_domain_classifier(spark, input_dir)
    docs = read_table(spark, input_dir, "documents", "doc_id", "source", "text")
    rates_df = build_tempered_mixture(
        materialize_columns(classifier.with_posteriors(docs).drop("text")), classifier
    ).rated
    return rates_df.withColumn(
        "posteriors", F.map_from_arrays(F.lit(classifier.domains), "posteriors")
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate passages seen in earlier documents, returning removal counts and a digest of the remaining bytes."""
    return suffix_dedup.remove_repeats(_read_texts(spark, input_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_round_trip(
    spark: SparkSession, input_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        _read_texts(spark, input_dir), load_tokenizer(spark, ranks_path), packed=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def closest_embeddings(
    spark: SparkSession, input_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by quantized inner product for each id divisible by ``query_stride``."""
    embeddings_df = read_table(spark, input_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id",
        kd_search.quantize(F.col("embedding"), 256, strict=True).alias("vector"),
    )
    return kd_search.top_k(
        vectors_df.where(F.col("vec_id") % query_stride == 0), vectors_df, k
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, the lines removed by each rule, and whether it passes the filter."""
    return quality_rules.clean_lines(_read_texts(spark, input_dir)).drop(
        "text", "clean_text"
    )


def embedding_clusters(
    spark: SparkSession, input_dir: str, k: int = 16, num_iterations: int = 3
) -> DataFrame:
    """Return each valid vector's cluster, squared distance, cluster and total inertia, and centroid digest."""
    clustering = plane_kmeans.cluster(
        read_table(spark, input_dir, "embeddings"), k, num_iterations
    )
    inertia_by_cluster = dict(
        clustering.clusters().select("cluster", "inertia").take(k)
    )
    inertias = [inertia_by_cluster.get(cluster_id, 0) for cluster_id in range(k)]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.select(
        "*",
        collection_literal(inertias, "array<long>")[F.col("cluster")].alias(
            "cluster_inertia"
        ),
        F.lit(None if None in inertias else str(sum(inertias)))
        .try_cast("long")
        .alias("inertia"),
        collection_literal(digests, "array<string>")[F.col("cluster")].alias(
            "centroid_sha256"
        ),
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's fingerprint for comparison with ``weighted_sampling.estimate_jaccard_similarity``."""
    return weighted_sampling.with_fingerprints(_read_texts(spark, input_dir)).drop(
        "text"
    )
