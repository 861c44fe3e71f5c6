import random

import numpy as np
import pytest

from entrylens.llm import block_exchange
from entrylens.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def brute_force_dedup(rows, window):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded_docs:
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            is_removed[start : start + window] |= (
                doc_id is not None
                and first_doc_ids[data[start : start + window]] < doc_id
            )
        spans = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, spans, np.frombuffer(data, np.uint8)[~is_removed].tobytes()


def assert_matches_brute_force(spark, rows, window=50, **size_limits):
    result_rows = remove_repeats(
        make_documents_df(spark, rows), window, **size_limits
    ).collect()
    actual = [
        (row.doc_id, list(map(list, row.removed_spans)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(brute_force_dedup(rows, window), key=str)
    for row in result_rows:
        assert (row.n_bytes - row.n_removed, row.n_spans) == (
            len(row.kept_bytes),
            len(row.removed_spans),
        )


def make_overlapping_texts(seed, count):
    """Generate texts from overlapping excerpts of two sources (one nearly periodic), separated by random words."""
    rng = random.Random(seed)
    sources = [
        generate_prose(seed, 150),
        "".join(rng.choices(["a", "ab", "b"], [12, 6, 1], k=600)),
    ]

    def sample_excerpt():
        start = rng.randrange(600)
        return rng.choice(sources)[
            start : start + rng.choice([30, 49, 50, 51, 90, 300])
        ] + generate_prose(rng.random(), 2)

    return [
        (doc_id, "".join(sample_excerpt() for _ in range(3)))
        for doc_id in rng.sample(range(-500, 500), count)
    ]


def test_edge_case_rows_match_brute_force(spark):
    shared_text = generate_prose(1, 30)
    edge_case_id_rows = [
        (-(2**63), shared_text[:70]),
        (2**63 - 1, shared_text),
        (None, shared_text),
        (None, generate_prose(2)),
        (50, generate_prose(2)),
    ]
    duplicate_rows = [
        (20, generate_prose(3)),
        (20, generate_prose(3)),
        (20, generate_prose(3) + "!"),
        (21, generate_prose(3)),
        (30, "x" * 49),
        (31, "x" * 50),
    ]
    multibyte_rows = [(40, "é" * 30), (41, "©" + "é" * 25)]
    assert_matches_brute_force(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *edge_case_id_rows,
            *duplicate_rows,
            *multibyte_rows,
        ],
    )


@pytest.mark.parametrize("window", [12, 50, 70])
def test_matches_brute_force_with_many_blocks_and_buckets(spark, tiny_limits, window):
    repeated_char_rows = [(600 + length, "-" * length) for length in range(45, 200, 7)]
    rows = [
        *make_overlapping_texts(window, 60),
        *repeated_char_rows,
        (900, generate_prose(4, 1500)),
        (901, generate_prose(4, 1500)[3:]),
    ]
    assert_matches_brute_force(spark, rows, window, block_bytes=4000, bucket_rows=1500)


def test_pack_unpack_round_trip():
    records = np.array([[-(2**63), 2**63 - 1, 0], [5, 5, 5], [0, 256, 70_000]])
    assert (block_exchange.unpack(block_exchange.pack(records)) == records).all()
    assert block_exchange.unpack(block_exchange.pack(records[:, :0])).shape == (3, 0)


def test_crafted_hash_collision_is_not_treated_as_duplicate(spark):
    # The second prefix was crafted to collide with the first under a simple 64-bit hash.
    prefixes = ["the quick brown ", "zcjlokcwTB92<!0<"] * 2
    rows = [
        (i, f"{prefix}fox jumps over the lazy dog today.{i}")
        for i, prefix in enumerate(prefixes)
    ]
    result_rows = (
        remove_repeats(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.n_removed for row in result_rows] == [0, 0, 50, 50]


def test_detects_single_byte_difference_at_any_window_offset(spark):
    window = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWX"
    variants = [f"{'.' * (i % 9)}{window[:i]}#{window[i + 1 :]}" for i in range(50)]
    rows = list(enumerate([*variants, *(f"{text}!" for text in variants)]))
    assert_matches_brute_force(spark, rows, block_bytes=500, bucket_rows=40)
