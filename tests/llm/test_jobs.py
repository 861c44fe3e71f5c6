"""Test the jobs and the pipeline on a sample corpus against the operator tests' reference implementations."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from entrylens.llm import bpe, chat, conversation_repair, jobs
from entrylens.llm.pii_patterns import find_entities
from tests.llm import (
    test_chat,
    test_conversation_repair,
    test_kd_search,
    test_licenses,
    test_plane_kmeans,
    test_quality_rules,
    test_simhash,
    test_suffix_dedup,
)
from tests.llm.corpora import collect_by_id


def read_pairs(data_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_col)
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_archive):
    texts_by_id = read_pairs(sample_archive, "documents", "doc_id", "text")
    assert list(texts_by_id) == list(range(len(texts_by_id)))
    return list(texts_by_id.values())


def test_quality_verdicts(spark, sample_archive, texts):
    rows = collect_by_id(jobs.quality_verdicts(spark, sample_archive))
    assert [rows[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(test_quality_rules.plain_measures, texts)
    )
    labels = read_pairs(sample_archive, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                rows[doc_id].kept == quality
                for doc_id, quality in labels.items()
                if not rows[doc_id].base_failed
            ]
        )
        > 0.98
    )


def test_quality_scores_on_held_out_labels(spark, sample_archive):
    rows = collect_by_id(jobs.quality_scores(spark, sample_archive))
    labels = read_pairs(sample_archive, "labels", "doc_id", "quality")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    for label in (0, 1):
        held_out = [
            rows[doc_id]
            for doc_id in labels
            if rows[doc_id].held_out and labels[doc_id] == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_simhash_groups(spark, sample_archive, texts):
    fingerprints = list(map(test_simhash.plain_fingerprint, texts))
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in test_simhash.compute_reference_groups(
            fingerprints, 4
        ).items()
    }
    assert (
        set(map(tuple, jobs.simhash_groups(spark, sample_archive).collect()))
        == expected
    )


def test_repeated_passages(spark, sample_archive, texts):
    rows = collect_by_id(jobs.repeated_passages(spark, sample_archive))
    for doc_id, spans, deduplicated in test_suffix_dedup.brute_force_dedup(
        enumerate(texts), 50
    ):
        assert (rows[doc_id].n_spans, rows[doc_id].kept_sha256) == (
            len(spans),
            sha256(deduplicated).hexdigest(),
        )


def test_declared_licenses(spark, sample_archive, texts):
    actual = {
        row[:2]: row.containment
        for row in jobs.declared_licenses(spark, sample_archive).collect()
    }
    assert actual and actual == test_licenses.brute_force_license_scan(texts)


def test_personal_data(spark, sample_archive, texts):
    for doc_id, row in collect_by_id(jobs.personal_data(spark, sample_archive)).items():
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_entities(texts[doc_id])
        )
        assert row.base_sha256 == sha256(
            expected_spans.encode()
        ).hexdigest() and row.spans.startswith(expected_spans)


def test_closest_embeddings(spark, sample_archive):
    embeddings = read_pairs(sample_archive, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, np.floor(256 * np.array(vector)).astype(int))
        for vec_id, vector in embeddings.items()
    ]
    expected = test_kd_search.brute_force_top_k(
        [row for row in rows if row[0] % 50 == 0], rows, 5, "inner_product"
    )
    assert sorted(
        map(tuple, jobs.closest_embeddings(spark, sample_archive).collect())
    ) == list(expected)


def test_mixing_rates(spark, sample_archive, texts):
    classifier = jobs.fit_domain_classifier(spark, sample_archive)
    rows = sorted(jobs.mixing_rates(spark, sample_archive).collect())
    words = [text.encode().split() for text in texts]
    vocabulary_df = spark.createDataFrame(
        [(word,) for word in set().union(*words)], "word binary"
    )
    feature_indices = {
        bytes(word): index
        for word, index in vocabulary_df.selectExpr(
            "word", "pmod(hash(word), 4096)"
        ).collect()
    }
    log_likelihoods = np.array(classifier.log_likelihoods)
    token_counts = np.array(list(map(len, words)))
    doc_log_likelihoods = np.array(
        [
            log_likelihoods[:, list(map(feature_indices.get, doc_words))].sum(axis=1)
            for doc_words in words
        ]
    )
    scores = (
        classifier.log_priors + doc_log_likelihoods / np.sqrt(token_counts)[:, None]
    )
    posteriors = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
    assert np.allclose(
        [[row.posteriors[domain] for domain in classifier.domains] for row in rows],
        posteriors,
    )

    sources = np.array([row.source for row in rows])
    membership = np.hstack([posteriors, sources[:, None] == np.unique(sources)])
    available_tokens = token_counts @ membership
    rates = np.ones(len(rows))
    weights = np.split(np.sqrt(available_tokens), [len(classifier.domains)])
    weights[0][classifier.domains.index(jobs.LOW_QUALITY)] = 0
    targets = token_counts.sum() * np.concatenate(
        [group_weights / group_weights.sum() for group_weights in weights]
    )
    for _ in range(500):
        rates = (
            rates
            - 2
            / 3
            * membership
            @ (((rates * token_counts) @ membership - targets) / available_tokens)
        ).clip(0)
        if np.allclose([row.rate for row in rows], rates, atol=1e-6):
            break
    assert [row.rate for row in rows] == pytest.approx(rates, abs=1e-4)
    assert (rates * token_counts) @ membership == pytest.approx(
        targets, abs=0.005 * token_counts.sum()
    )


def test_conversations(spark, sample_archive):
    turns_by_id = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_archive}/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        turns_by_id[row["conv_id"]].append((row["turn"], row["role"], row["text"]))
    formatted_df = chat.audit_formatted_conversations(
        jobs.formatted_conversations(spark, sample_archive)
    )
    expected = {
        conv_id: test_chat.compute_expected_digests([row[1:] for row in turns])
        for conv_id, turns in turns_by_id.items()
    }
    assert {row.conv_id: row[1:] for row in formatted_df.collect()} == expected
    repaired_df = conversation_repair.summarize(
        jobs.repaired_conversations(spark, sample_archive)
    )
    expected = {
        conv_id: test_conversation_repair.compute_reference_summary(turns)
        for conv_id, turns in turns_by_id.items()
    }
    assert {row.conv_id: row[1:] for row in repaired_df.collect()} == expected


def test_embedding_clusters(spark, sample_archive):
    embeddings = read_pairs(sample_archive, "embeddings", "vec_id", "embedding")
    centroids, assignments = test_plane_kmeans.compute_reference_clusters(
        embeddings.items()
    )
    inertias = [
        sum(distance for _, cluster_id, distance in assignments if cluster_id == i)
        for i in range(16)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = {
        (
            vec_id,
            cluster_id,
            distance,
            inertias[cluster_id],
            sum(inertias),
            digests[cluster_id],
        )
        for vec_id, cluster_id, distance in assignments
    }
    assert (
        set(map(tuple, jobs.embedding_clusters(spark, sample_archive).collect()))
        == expected
    )


def test_document_fingerprints(spark, sample_archive, texts):
    fingerprints = {
        doc_id: np.frombuffer(fingerprint, "u2")
        for doc_id, fingerprint in jobs.document_fingerprints(
            spark, sample_archive
        ).collect()
    }
    word_counts = [Counter(text.lower().split()) for text in texts]
    for doc_id in range(0, len(texts), 10):
        similarity, other_id = max(
            ((fingerprints[doc_id] == fingerprints[other_id]).mean(), other_id)
            for other_id in fingerprints
            if other_id != doc_id
        )
        assert similarity == pytest.approx(
            (word_counts[doc_id] & word_counts[other_id]).total()
            / (word_counts[doc_id] | word_counts[other_id]).total(),
            abs=0.16,
        )


def test_pipeline_applies_every_stage(spark, sample_archive, texts):
    rows = bpe.decode(
        corpus_pipeline.run(spark, sample_archive), jobs.load_tokenizer(spark)
    ).collect()
    decoded = {row.doc_id: row.decoded.decode() for row in rows}
    labels = read_pairs(sample_archive, "labels", "doc_id", "quality")
    assert len(set(decoded.values())) == len(decoded) > len(texts) / 2
    assert not any(
        labels.get(doc_id) == 0 or find_entities(text)
        for doc_id, text in decoded.items()
    )
    assert all(
        row.is_lossless and row.n_chars == len(decoded[row.doc_id]) for row in rows
    )
    assert np.mean([text == texts[doc_id] for doc_id, text in decoded.items()]) > 0.7
    top_language, input_count = Counter(
        read_pairs(sample_archive, "documents", "doc_id", "lang").values()
    ).most_common(1)[0]
    assert np.mean(
        [row.lang == top_language for row in rows]
    ) < 0.9 * input_count / len(texts)
