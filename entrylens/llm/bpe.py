"""Byte-level BPE without a merge loop (van Antwerpen and Neubeck, 2024; Berglund and van der Merwe, NCMA 2023).

Two tokens are *compatible* if running BPE on their concatenated bytes yields the same two tokens. A text's encoding
is the unique tokenization in which all adjacent tokens are compatible, so it can be found by greedy longest match
with backtracking. Dead-end positions are never revisited, which keeps the search linear.

Bytes are represented as Latin-1 characters because the Aho-Corasick automaton matches strings.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from entrylens.llm.batches import quoted_col, text_of, with_computed_columns

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters and numbers assigned after Unicode 16.0. ``tiktoken`` splits using that version,
# where they are unassigned, while ``regex`` may classify them as letters or numbers.
_NEWER_UNICODE_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_UNICODE_RANGES = "".join(
    "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
    for hex_range in _NEWER_UNICODE_CODE_POINTS.split()
)
# The first character class is a fast path that skips Latin, Greek and Cyrillic text without checking every range.
_NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-\u0557](?<=[{_NEWER_UNICODE_RANGES}])")
_NONCHARACTER = "\uffff"

# Size limits for each worker's two caches, and the maximum length of a cached piece. Idle workers also retain
# their caches, so an executor may hold more copies than it has cores.
_MEMO_PIECES = 150_000
_MEMO_PAIRS = 150_000
_MAX_CACHED_PIECE_CHARS = 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file on the driver. Each line holds a Base64 token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _evict_cache_entries(cache: dict) -> None:
    """Evict the newest quarter of a full cache, since the earliest entries are the most likely to be frequent."""
    for _ in range(len(cache) // 4):
        cache.popitem()


class Codec(dict):
    """BPE encoder and decoder for a vocabulary. The dict itself caches the packed token ids of each text piece."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = regex.compile(pattern)
        self.ids = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self.size = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_id.get, range(self.size)), pa.large_binary()
        )
        self.lengths = [len(tokens_by_id.get(rank, b"")) for rank in range(self.size)]
        # Per token: the pair it is merged from, and its longest proper prefix reachable by merges; -1 if absent.
        self.lefts, self.rights, self.shorter = (
            array("i", [-1]) * self.size for _ in range(3)
        )
        # Token pairs are keyed by ``left * size + right``.
        self.merges: dict[int, int] = {}
        self.compatible: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        self._recover_merges()

    def _recover_merges(self) -> None:
        """Derive each token's final merge. Tokens unreachable by merges are only used to match an entire piece."""
        reachable = {token: rank for token, rank in self.ids.items() if len(token) == 1}
        for token in sorted(self.ids, key=self.ids.get):
            for split_idx in range(1, len(token)):
                left = reachable.get(token[:split_idx])
                right = reachable.get(token[split_idx:])
                if None not in (left, right) and self._stay_apart(left, right):
                    reachable[token] = self.merges[left * self.size + right] = rank = (
                        self.ids[token]
                    )
                    self.lefts[rank], self.rights[rank] = left, right
                    break
        for token, rank in reachable.items():
            prefixes = (token[:split_idx] for split_idx in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), -1
            )
            self.automaton.add_word(token, (rank, len(token) - 1))
        self.automaton.make_automaton()
        if any(
            len(self._backtrack(token)) == 2
            for token in self.ids.keys() - reachable.keys()
        ):
            raise ValueError(
                "The vocabulary ranks a token before one of the two that it is merged from"
            )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check compatibility: undo both tokens' merges in reverse and verify no cross-boundary merge takes priority."""
        get_merge = self.merges.get
        lefts = self.lefts
        rights = self.rights
        size = self.size
        rank_limit = size
        while get_merge(left * size + right, size) >= rank_limit:
            if rights[left] >= 0 and (left > right or lefts[right] < 0):
                rank_limit, left = left, rights[left]
            elif lefts[right] >= 0:
                # Equal-rank merges apply left to right, so here the cross-boundary merge also wins ties.
                rank_limit, right = right + 1, lefts[right]
            else:
                return True
        return False

    def _backtrack(self, piece: str) -> list[int]:
        lengths = self.lengths
        next_prefix = self.shorter
        compatibility_cache = self.compatible
        size = self.size
        longest_match = [-1] * (len(piece) + 1)
        for last_idx, (token, start_offset) in self.automaton.iter(piece):
            longest_match[last_idx - start_offset] = token
        tokens = []
        dead_ends = set()
        start = 0
        token = longest_match[0]
        while start < len(piece):
            if token < 0:
                dead_ends.add(start)
                token = tokens.pop()
                start = start - lengths[token]
                token = next_prefix[token]
                continue
            end = start + lengths[token]
            is_valid = end not in dead_ends
            if is_valid and tokens:
                pair_key = tokens[-1] * size + token
                is_valid = compatibility_cache.get(pair_key)
                if is_valid is None:
                    if len(compatibility_cache) >= _MEMO_PAIRS:
                        _evict_cache_entries(compatibility_cache)
                    is_valid = compatibility_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                start, token = end, longest_match[end]
            else:
                token = next_prefix[token]
        return tokens

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [self.ids[data]] if data in self.ids else self._backtrack(data)
        packed = pack(f"<{len(tokens)}I", *tokens)
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            if len(self) >= _MEMO_PIECES:
                _evict_cache_entries(self)
            self[piece] = packed
        return packed

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` with the split pattern, treating characters newer than Unicode 16.0 as unassigned."""
        masked_text, num_replaced = (
            (text, 0)
            if text.isascii()
            else _NEWER_UNICODE_PATTERN.subn(_NONCHARACTER, text)
        )
        if not num_replaced:
            return self.pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(masked_text)
        ]

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as token ids packed into little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self._pieces(text)))

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode ``ids`` to bytes, or return None if any id is out of vocabulary."""
        if not len(ids):
            return b""
        if ids.min() < 0 or ids.max() >= self.size:
            return None
        tokens = self.tokens.take(ids)
        _, offsets, data = tokens.buffers()
        return (
            None
            if tokens.null_count
            else data[: np.frombuffer(offsets, np.int64)[len(ids)]].to_pybytes()
        )


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary broadcast to the executors. It is the size of the vocabulary file, regardless of corpus size."""

    shared: Broadcast

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> Tokenizer:
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern must not have capturing groups")
        return cls(
            spark.sparkContext.broadcast({"ranks": dict(ranks), "pattern": pattern})
        )

    @property
    def codec(self) -> Codec:
        """The codec, built once per worker process and cached in the broadcast value, which is reused across tasks."""
        state = self.shared.value
        if "codec" not in state:
            state["codec"] = Codec(state["ranks"], state["pattern"])
        return state["codec"]


def _to_encoded_row(ids: bytes, packed: bool) -> tuple:
    return len(ids) // 4, ids if packed else np.frombuffer(ids, "<i4")


def _encoded_schema(packed: bool) -> str:
    return f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"


def _decode(ids: bytes | list[int | None] | None, tokenizer: Tokenizer) -> tuple:
    if isinstance(ids, bytes):
        return (
            (
                tokenizer.codec.decode(np.frombuffer(ids, "<u4"))
                if len(ids) % 4 == 0
                else None
            ),
        )
    return (
        (
            None
            if ids is None or None in ids
            else tokenizer.codec.decode(np.array(ids, np.int64))
        ),
    )


def _encode(text: str, tokenizer: Tokenizer, packed: bool) -> tuple:
    return _to_encoded_row(tokenizer.codec.encode(text), packed)


def _round_trip(text: str, tokenizer: Tokenizer, packed: bool) -> tuple:
    ids = tokenizer.codec.encode(text)
    return *_to_encoded_row(ids, packed), *_decode(ids, tokenizer)


def encode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``: an array, or little-endian unsigned 32-bit integers if ``packed``.

    Special tokens are not supported and are encoded as ordinary text. Null text is treated as empty and yields no ids.
    Texts and pieces are never truncated, duplicate rows are encoded identically, and empty input gives empty output.
    Other columns are preserved unless their names collide with an output column. Does not shuffle.
    """
    encode_fn = partial(_encode, tokenizer=tokenizer, packed=packed)
    return with_computed_columns(
        docs_df, [text_of(text_column)], encode_fn, _encoded_schema(packed)
    )


def decode(
    encoded_df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids into a ``decoded`` column, which is null for null or unknown ids.

    The column is binary because a token sequence may end mid-character. Cast it to a string to read it.
    """
    return with_computed_columns(
        encoded_df,
        [quoted_col(ids_column)],
        partial(_decode, tokenizer=tokenizer),
        "decoded binary",
    )


def round_trip(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    round_trip_fn = partial(_round_trip, tokenizer=tokenizer, packed=packed)
    return with_computed_columns(
        docs_df,
        [text_of(text_column)],
        round_trip_fn,
        f"{_encoded_schema(packed)}, decoded binary",
    )
