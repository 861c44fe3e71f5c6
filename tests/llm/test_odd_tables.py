"""Test every operator and pipeline stage on empty input and on edge-case rows with conflicting column names."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from entrylens.llm import (
    bpe,
    chat,
    conversation_repair,
    jobs,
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
from entrylens.llm.domains import DomainClassifier
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

CONFLICTING_COLUMNS = """Kept n_words clean_text fingerprint component_id row_key text_hash replacements n_email term score label
    n_tokens token_ids decoded posteriors features scores odds rate copies copy group count text_digest first_owner
    found n_bytes data owner template license words input_0 segment messages formatted rank id shard salt name steps
    draw expected target supply conversation message states audit cost planes cluster distance sketch leads
    rows""".split()


def _mix(docs):
    classifier = DomainClassifier.fit(docs, "lang")
    weights = mixing.temperature_weights(0.5)
    return mixing.mix(
        classifier.with_posteriors(docs), classifier.domains, weights, weights
    ).rated


def _bpe_round_trip(docs):
    tokenizer = bpe.Tokenizer.of(
        docs.sparkSession, {bytes([byte]): byte for byte in range(256)}
    )
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


def _score(docs):
    return quality_classifier.score(
        docs,
        quality_classifier.fit(docs, docs.selectExpr("*", "doc_id % 2 AS quality")),
    )


def _format(docs):
    turns_df = docs.selectExpr(
        "*", "doc_id AS conv_id", "n_chars AS turn", "lang AS role"
    )
    return chat.audit_formatted_conversations(chat.format_conversations(turns_df))


def _search(docs):
    vectors_df = docs.selectExpr("*", "doc_id AS vec_id", "array(n_chars, 1) AS vector")
    return kd_search.top_k(vectors_df, vectors_df, 2)


def _repair(docs):
    turns_df = docs.selectExpr(
        "*", "doc_id AS conv_id", "n_chars AS turn", "lang AS role"
    )
    return conversation_repair.summarize(conversation_repair.repair(turns_df))


def _cluster(docs):
    vectors_df = docs.selectExpr(
        "*", "doc_id AS vec_id", "array(n_chars, 1) AS embedding"
    )
    return plane_kmeans.cluster(vectors_df, k=2, dimensions=2).assignments


ROW_PRESERVING_TRANSFORMS = [
    quality_rules.clean_lines,
    pii.sanitize,
    suffix_dedup.remove_repeats,
    _mix,
    _bpe_round_trip,
    _score,
]
ROW_PRESERVING_TRANSFORMS += [weighted_sampling.with_fingerprints]
OTHER_TRANSFORMS = [
    simhash.drop_near_duplicates,
    licenses.scan,
    _format,
    _search,
    _repair,
    _cluster,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (doc_id, text, "en", "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, generate_prose(1) + "\nAll rights reserved.", None, None, 5)] * 2
    rows += [(None, generate_prose(2), "fr", "web", 7), (None,) * 5]
    rows += [(21, generate_prose(3, 20_000), "en", "books", 9)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, "a.b c"))
    )


@pytest.fixture(scope="module")
def outcomes(spark, odd_docs, sample_archive):
    """Yield futures for each case's dtypes and rows. Cases run concurrently since planning dominates on small inputs."""

    def run_operator(operator):
        result_df = operator(odd_docs)
        empty_df = operator(odd_docs.limit(0))
        assert empty_df.dtypes == result_df.dtypes and not empty_df.collect()
        return result_df.dtypes, result_df.collect()

    cases = {
        operator: operator for operator in ROW_PRESERVING_TRANSFORMS + OTHER_TRANSFORMS
    }
    cases |= {
        name: partial(stage, spark, sf_dir=sample_archive)
        for name, stage in corpus_pipeline.STAGES
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(run_operator, operator)
            for case, operator in cases.items()
        }


@pytest.mark.parametrize("operator", ROW_PRESERVING_TRANSFORMS + OTHER_TRANSFORMS)
def test_operators_handle_edge_cases(outcomes, odd_docs, operator):
    dtypes, rows = outcomes[operator].result()
    assert rows and len({name.lower() for name, _ in dtypes}) == len(dtypes)
    if operator in ROW_PRESERVING_TRANSFORMS:
        passthrough_values = [
            (row["a.b c"], row.salt, row.text_hash, row.features, row.found)
            for row in rows
        ]
        assert passthrough_values == [("mine",) * 5] * odd_docs.count()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_cases(spark, outcomes, odd_docs, sample_archive, name):
    dtypes, rows = outcomes[name].result()
    assert name == "byte_bpe" or dtypes == odd_docs.dtypes[:5]
    if name == "mixing":
        classifier = jobs.fit_domain_classifier(spark, sample_archive)
        rated_rows = jobs.build_tempered_mixture(
            classifier.with_posteriors(odd_docs), classifier
        ).rated.collect()
        assert len(rated_rows) == 13 and all(
            abs(row.copies - row.rate) < 1 for row in rated_rows
        )
        assert Counter(map(tuple, rows)) == Counter(
            row[:5] for row in rated_rows for _ in range(row.copies)
        )
    else:
        assert (
            len(rows)
            == {"quality_rules": 4, "simhash_near_dedup": 9, "pii": 13, "byte_bpe": 13}[
                name
            ]
        )
