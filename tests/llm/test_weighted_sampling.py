from collections import Counter
from math import exp, floor, inf, log, nan

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from entrylens.llm import weighted_sampling
from entrylens.llm.weighted_sampling import (
    Sampler,
    estimate_jaccard_similarity,
    with_fingerprints,
    with_weighted_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    generate_prose,
)


def generalised_jaccard(weights, other):
    return (Counter(weights) & Counter(other)).total() / (
        Counter(weights) | Counter(other)
    ).total()


def compute_reference_fingerprint(weights, num_samples):
    """Run the published algorithm without vectorization, using the same random numbers as ``Sampler``."""
    multipliers = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
    codes = []

    def mix_bits(bits):
        for multiplier in multipliers:
            bits = bits * multiplier % 2**64
            bits ^= bits >> 32
        return bits

    for sample in range(1, num_samples + 1):
        draws = [(inf, 0xFFFF)]
        for term, weight in weights.items():
            bits = mix_bits(xxhash.xxh3_64_intdigest(term.encode()) ^ mix_bits(sample))
            hashes = (
                bits,
                *(mix_bits(bits ^ multiplier) for multiplier in multipliers),
            )
            exp1, exp2, exp3 = (
                -log(1 - ((hash_value >> 16) + 0.5) / 2**48) for hash_value in hashes
            )
            c = exp1 + exp2
            r = exp3 - log(exp1 / (exp1 + exp2))
            beta = exp3 / r
            t = floor(log(weight) / r + beta)
            draws.append((c / (exp(r * (t - beta)) * exp(r)), (bits + t) % 2**16))
        codes.append(min(draws)[1].to_bytes(2))
    return b"".join(codes)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS[:5],
        *EDGE_CASE_TEXTS[6:],
        generate_prose(1),
        generate_prose(1).upper(),
        "b a b é É b",
        generate_prose(2, 3000),
    ]
    rows = collect_by_id(
        with_fingerprints(make_documents_from_texts(spark, texts), sampler=Sampler(16))
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].fingerprint == compute_reference_fingerprint(
            Counter((text or "").lower().split()), 16
        )


def test_fingerprint_is_independent_of_batching(monkeypatch):
    words = generate_prose(3, 2000).split() + ["again"] * 7
    doc_indices = np.arange(len(words)) % 3
    weights = np.ones(len(words))
    expected = Sampler().fingerprints(3, doc_indices, pa.array(words), weights)
    monkeypatch.setattr(weighted_sampling, "_DRAWS_KEPT", 5000)
    monkeypatch.setattr(weighted_sampling, "_DRAWS_AT_ONCE", 1)
    assert (
        Sampler().fingerprints(
            1, 0 * doc_indices[1::3], pa.array(words[1::3]), weights[1::3]
        )
        == expected[1:2]
    )


def test_collision_rate_approximates_generalised_jaccard(spark):
    rng = np.random.default_rng(0)
    base = {
        f"term {i}": weight
        for i, weight in enumerate(rng.lognormal(0, 1.5, 40).tolist())
    }
    variants = [
        base,
        {"another": 1.0},
        dict.fromkeys(base, 1.0),
        dict(list(base.items())[:25]),
    ]
    variants += [
        {term: factor * weight for term, weight in base.items()}
        for factor in (0.1, 0.8, 2)
    ]
    weights_df = spark.createDataFrame(
        list(enumerate(variants)), "doc_id long, weights map<string, double>"
    )
    fingerprints_df = with_weighted_fingerprints(weights_df, sampler=Sampler(8192))
    pairs_df = fingerprints_df.selectExpr(
        "*", f"X'{collect_by_id(fingerprints_df)[0].fingerprint.hex()}' AS first"
    )
    actual = dict(
        pairs_df.select(
            "doc_id", estimate_jaccard_similarity("fingerprint", "first")
        ).collect()
    )
    assert actual == pytest.approx(
        {i: generalised_jaccard(base, variant) for i, variant in enumerate(variants)},
        abs=0.02,
    )


def test_ignores_invalid_weights(spark):
    weight_maps = [
        {"a": 2.0},
        {"a": 2.0, "b": 0.0, "c": -1.0, "d": nan, "e": inf, "f": None},
        {},
        None,
    ]
    df = spark.createDataFrame(
        list(enumerate(weight_maps)), "doc_id long, weights map<string, double>"
    )
    fingerprints = [
        row.fingerprint
        for _, row in sorted(collect_by_id(with_weighted_fingerprints(df)).items())
    ]
    assert (
        fingerprints[0]
        == fingerprints[1]
        == with_fingerprints(make_documents_from_texts(spark, ["a A"]))
        .first()
        .fingerprint
    )
    assert fingerprints[1] != fingerprints[2] == fingerprints[3]


def test_estimates_similarity_between_text_columns(spark):
    pairs = [
        (generate_prose(1), generate_prose(1)),
        (None, " "),
        ("", "word"),
        (generate_prose(1, 400), generate_prose(1, 300)),
        (generate_prose(1), generate_prose(2)),
    ]
    df = with_fingerprints(
        spark.createDataFrame(pairs, "old string, new string"),
        {"old": "one", "new": "other"},
    )
    actual = [
        row[0]
        for row in df.select(estimate_jaccard_similarity("one", "other")).collect()
    ]
    assert actual[:3] == [1, 1, 0] and actual[3:] == pytest.approx([0.75, 0], abs=0.12)
