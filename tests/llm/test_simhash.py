import random
import re

import numpy as np
import pytest
import xxhash

from entrylens.llm import gray_index, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_documents_from_texts,
    generate_prose,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(fingerprints, max_distance):
    groups = {}
    for start in range(len(fingerprints)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in groups:
                groups[node] = start
                stack += [
                    i
                    for i, other in enumerate(fingerprints)
                    if (fingerprints[node] ^ other).bit_count() <= max_distance
                ]
    return groups


def make_clustered_fingerprints(seed, count):
    """Generate chains of near-duplicate fingerprints, one dense cluster and the boundary values."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < count:
        base = fingerprints[5] if rng.random() < 0.33 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return fingerprints


def test_near_pairs_match_brute_force():
    codes, other_codes = (
        np.array(sorted(make_clustered_fingerprints(1, count)), np.uint64)
        for count in (300, 77)
    )
    actual = [
        pair
        for batch in gray_index.find_near_pairs(codes, other_codes, 4, 0)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == list(
        zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ other_codes) <= 4))
    )


def test_table_count_and_leading_bits_grow_with_corpus_size():
    table_configs = [
        simhash._PermutationTables.cheapest(size, 4, simhash.SHARD_ROWS)
        for size in (10**5, 10**8, 10**11)
    ]
    assert [(tables.count, tables.leading_bits) for tables in table_configs] == [
        (5, 12),
        (15, 20),
        (35, 27),
    ]


@pytest.mark.parametrize(
    "max_distance, shard_rows, leading",
    [(4, 8192, 1), (4, 7, 1), (4, 9, 3), (0, 7, 2), (9, 50, 1)],
)
def test_groups_match_brute_force_regardless_of_sharding(
    spark, monkeypatch, max_distance, shard_rows, leading
):
    tables = simhash._PermutationTables(max_distance + leading, leading)
    monkeypatch.setattr(simhash._PermutationTables, "cheapest", lambda *_: tables)
    fingerprints = make_clustered_fingerprints(2, 400)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "doc_id long, fingerprint long"
    )
    rows = simhash.group_fingerprints(df, max_distance, shard_rows).collect()
    assert {row.doc_id: row.component_id for row in rows} == compute_reference_groups(
        fingerprints, max_distance
    )


def test_texts_are_fingerprinted_and_grouped(spark, any_limits):
    long_text = generate_prose(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} tail",
        "ONE",
        "a b c",
        "a b c d e",
        *[generate_prose(2)] * 12,
        generate_prose(3),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    rows = collect_by_id(
        simhash.find_near_duplicate_groups(make_documents_from_texts(spark, texts))
    )
    assert [
        rows[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in rows.items()
    } == compute_reference_groups(fingerprints, 4)
    assert rows[len(EDGE_CASE_TEXTS) + 1].component_id == len(EDGE_CASE_TEXTS)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (7, generate_prose(1)),
        (3, generate_prose(1)),
        (3, generate_prose(1)),
        (None, generate_prose(1)),
        (3, generate_prose(2)),
        (None, generate_prose(3)),
        (9, None),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(spark, rows).selectExpr("*", "1 AS row_key")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row_key"]
    assert sorted(map(str, (row[:2] for row in deduplicated_df.collect()))) == sorted(
        map(str, rows[2:3] + rows[4:])
    )
