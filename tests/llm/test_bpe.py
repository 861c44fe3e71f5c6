import os
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from entrylens.llm import bpe, jobs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    generate_prose,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE))


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.Codec(ranks).encode, make_tiktoken_encoding(ranks).encode_ordinary


@settings(max_examples=1500, deadline=None)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("aeinst h'.0\n", max_size=120)
)
def test_backtracking_encoder_matches_tiktoken(encoders, text):
    encode, reference_encode = encoders
    assert np.frombuffer(encode(text), "<u4").tolist() == reference_encode(text)


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # A letter, a digit and a period each merge with any following byte, so the token ids reveal piece boundaries.
    merged_tokens = (
        first + bytes([second]) for first in (b"a", b"1", b".") for second in range(256)
    )
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(merged_tokens, len(BYTE_RANKS))
    }
    codec = bpe.Codec(ranks)
    reference = make_tiktoken_encoding(ranks)
    for start in (*range(0, 0xD800, 0x800), *range(0xE000, 0x110000, 0x800)):
        text = "".join(
            f"a{character}1{character}.{character}"
            for character in map(chr, range(start, start + 0x800))
        )
        assert np.array_equal(
            np.frombuffer(codec.encode(text), "<u4"), reference.encode_ordinary(text)
        ), hex(start)


def test_full_caches_stay_bounded_without_changing_token_ids(
    monkeypatch, ranks, encoders
):
    monkeypatch.setattr(bpe, "_MEMO_PIECES", 40)
    monkeypatch.setattr(bpe, "_MEMO_PAIRS", 40)
    codec = bpe.Codec(ranks)
    text = generate_prose(2, 3000)
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == encoders[1](text)
    assert 30 <= len(codec) <= 40 and 30 <= len(codec.compatible) <= 40


def test_token_unreachable_by_merges_matches_only_whole_piece():
    ranks = BYTE_RANKS | {
        b"bc": 256,
        b"ab": 257,
        b"cd": 258,
        b"abcd": 259,
        b"aa": 260,
        b"aaaa": 261,
    }
    codec = bpe.Codec(ranks)
    reference = make_tiktoken_encoding(ranks)
    for text in ("abcd", "abcde", "abcdabcd", "a" * 7, "aabcaaab"):
        assert np.frombuffer(
            codec.encode(text), "<u4"
        ).tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize(
    "unusable", [{b"a": 0}, BYTE_RANKS | {b"abc": 256, b"ab": 257}]
)
def test_rejects_invalid_vocabularies(unusable):
    with pytest.raises(ValueError):
        bpe.Codec(unusable)


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, ranks, encoders, packed):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 3000),
        "<|endoftext|> it's 12345   \n\n x",
        " " * 500,
    ]
    tokenizer = bpe.Tokenizer.of(spark, ranks)
    rows = collect_by_id(
        bpe.decode(
            bpe.encode(
                make_documents_from_texts(spark, texts), tokenizer, packed=packed
            ),
            tokenizer,
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        expected = encoders[1](text or "")
        assert (
            np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        ) == expected
        assert (row.n_tokens, bytes(row.decoded)) == (
            len(expected),
            (text or "").encode(),
        )


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [None, [256], [-1], [None], [0xC3]]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    rows = collect_by_id(bpe.decode(encoded_df, bpe.Tokenizer.of(spark, BYTE_RANKS)))
    assert [rows[doc_id].decoded for doc_id in range(5)] == [
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_sample_corpus_round_trip(spark, sample_archive, encoders):
    rows = collect_by_id(jobs.token_round_trip(spark, sample_archive))
    for doc_id, text in jobs.read_table(
        spark, sample_archive, "documents", "doc_id", "text"
    ).collect():
        token_ids = np.array(encoders[1](text), "<u4")
        assert rows[doc_id][1:] == (
            len(token_ids),
            sha256(token_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
