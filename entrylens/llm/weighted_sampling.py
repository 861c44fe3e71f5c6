"""Document fingerprinting with consistent weighted sampling (Ioffe, ICDM 2010).

A document is a set of weighted terms. For each *sample*, every term draws two Gamma(2, 1) variates and one uniform
variate, seeded by the term's hash so that they are consistent across documents. Combined with the term's weight, these
give a *step* (a quantized log weight) and an exponential waiting time. The sample is the term with the minimum waiting
time, together with its step. The probability that two documents produce the same sample is exactly their generalised
Jaccard similarity: the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.

A fingerprint stores a 16-bit hash of each sample, so different samples collide with probability 1/65,536.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.functions.sql import identifier
from entrylens.llm.batches import quoted_col, text_of, with_computed_columns_batched

SAMPLE_BYTES = 2

# Batch sizes: the draws computed at a time (sized to fit the CPU cache) and the draws held in memory at a time.
_DRAWS_AT_ONCE = 2**13
_DRAWS_KEPT = 2**22
_EMPTY_TERM_SENTINEL = np.uint64(2**64 - 1)
_CODE_BITS = 8 * SAMPLE_BYTES
_CODE = 2**_CODE_BITS - 1
_QUANTILES = 2.0 ** (64 - _CODE_BITS)
# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values *= multiplier
        values ^= values >> np.uint64(32)
    return values


def _bits_to_exponential(bits: np.ndarray) -> np.ndarray:
    """Convert random bits to standard exponential variates, using the leading bits as the quantile."""
    return -np.log(
        (_QUANTILES - 0.5 - (bits >> _CODE_BITS).view(np.int64)) * (1 / _QUANTILES)
    )


def _weighted(bits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Convert random bits to weighted draws: the waiting-time quantile, followed by a hash of the term and its step.

    The sum of two exponential variates is Gamma(2, 1), and the ratio of either to the sum is uniform and independent
    of it. Three exponentials therefore yield both gamma variates, ``width`` and ``exp1 + exp2``, and the uniform
    ``offset``. The most common weight, 1, then has step 0 and waiting time ``exp1``, so its draw is the input bits.
    """
    if (weights == 1).all():
        return bits
    exp1, exp2, exp3 = map(
        _bits_to_exponential,
        (bits, *(_mix_bits(bits ^ stream) for stream in _HASH_MULTIPLIERS)),
    )
    width = np.log(1 + exp2 / exp1) + exp3
    offset = exp3 / width
    steps = np.floor(np.log(weights) / width + offset)
    wait_times = (exp1 + exp2) / np.exp(width * (steps - offset + 1))
    quantiles = (
        np.minimum((1 - np.exp(-wait_times)) * _QUANTILES, _QUANTILES - 1)
        .astype(np.int64)
        .view(np.uint64)
    )
    return np.where(
        steps == 0,
        bits,
        quantiles << _CODE_BITS
        | (bits + steps.astype(np.int64).view(np.uint64)) & _CODE,
    )


@dataclass(frozen=True)
class Sampler:
    """Consistent weighted sampler. Fingerprints are only comparable if they use the same ``samples`` and ``seed``.

    Similarity estimates have a standard error of at most ``0.5 / sqrt(samples)``.
    """

    samples: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples < 1 or self.seed < 0:
            raise ValueError(
                f"Need samples from 1 and a seed from 0, not {self.samples} and {self.seed}"
            )

    def _draws(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a draw per weighted term and sample. Draws sort by waiting time and end in the sample's hash."""
        streams = _mix_bits(np.arange(1, self.samples + 1, dtype=np.uint64))
        draws = np.empty((len(terms), self.samples), np.uint64)
        batch_size = max(1, _DRAWS_AT_ONCE // self.samples)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(terms), batch_size)
        ):
            draws[batch] = _weighted(
                _mix_bits(terms[batch, None] ^ streams), weights[batch, None]
            )
        return draws

    def fingerprints(
        self, size: int, doc_ids: np.ndarray, terms: pa.Array, weights: np.ndarray
    ) -> list[bytes]:
        """Compute fingerprints for ``size`` documents. ``weights`` must be positive and are summed per document and term."""
        encoded = pc.dictionary_encode(terms)
        min_draws = np.full((size, self.samples), _EMPTY_TERM_SENTINEL)
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab, repeat(self.seed)),
            np.uint64,
            len(vocab),
        )
        doc_term_keys, key_indices = np.unique(
            doc_ids * len(vocab) + encoded.indices.to_numpy(), return_inverse=True
        )
        doc_ids, term_ids = np.divmod(doc_term_keys, max(len(vocab), 1))

        # Deduplicate (weight, term) pairs across documents so that each pair's draws are computed only once.
        unique_weights, weight_ids = np.unique(
            np.bincount(key_indices, weights), return_inverse=True
        )
        unique_pairs, pair_ids = np.unique(
            weight_ids * len(vocab) + term_ids, return_inverse=True
        )
        batch_size = max(1, _DRAWS_KEPT // self.samples)
        for start in range(0, len(unique_pairs), batch_size):
            weight_ids, term_ids = np.divmod(
                unique_pairs[start : start + batch_size], len(vocab)
            )
            draws = self._draws(hashes[term_ids], unique_weights[weight_ids])
            in_batch = pair_ids // batch_size == start // batch_size
            batch_doc_ids, offsets = np.unique(doc_ids[in_batch], return_index=True)
            for doc_id, draw_indices in zip(
                batch_doc_ids.tolist(),
                np.split(pair_ids[in_batch] - start, offsets[1:]),
            ):
                np.minimum(
                    min_draws[doc_id],
                    draws.take(draw_indices, axis=0).min(axis=0),
                    out=min_draws[doc_id],
                )
        return [codes.tobytes() for codes in min_draws.astype(f">u{SAMPLE_BYTES}")]


def _fingerprint_texts(
    *columns: Sequence[str], sampler: Sampler
) -> list[tuple[bytes, ...]]:
    texts = list(dict.fromkeys(chain(*columns)))
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(pa.array(texts, pa.large_string())))
    is_word = pc.not_equal(tokens.flatten(), "")
    doc_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word)
    fingerprints = dict(
        zip(
            texts, sampler.fingerprints(len(texts), doc_ids, words, np.ones(len(words)))
        )
    )
    return [tuple(map(fingerprints.get, row)) for row in zip(*columns)]


def _fingerprint_weights(
    rows: Sequence[list | None], sampler: Sampler
) -> list[tuple[bytes]]:
    entries = pa.array(
        rows, pa.list_(pa.struct({"key": pa.large_string(), "value": pa.float64()}))
    )
    doc_ids, (terms, weights) = (
        pc.list_parent_indices(entries).to_numpy(),
        entries.flatten().flatten(),
    )
    return list(
        zip(sampler.fingerprints(len(rows), doc_ids, terms, weights.to_numpy()))
    )


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    sampler: Sampler = Sampler(),
) -> DataFrame:
    """Add a binary ``fingerprint`` of ``text``, or one for each text column that ``columns`` maps to an output name.

    Texts are lowercased, split on whitespace and weighted by term frequency, so identical texts and duplicate rows
    get identical fingerprints. Null and blank texts share a sentinel fingerprint. Texts are never truncated, and
    empty input gives empty output. Existing columns are preserved unless an output column has the same name.
    No shuffle is required.
    """
    columns = columns or {"text": "fingerprint"}
    output_schema = ", ".join(f"{identifier(name)} binary" for name in columns.values())
    return with_computed_columns_batched(
        docs,
        list(map(text_of, columns)),
        partial(_fingerprint_texts, sampler=sampler),
        output_schema,
    )


def with_weighted_fingerprints(
    rows: DataFrame, weights_column: str = "weights", sampler: Sampler = Sampler()
) -> DataFrame:
    """Like ``with_fingerprints``, but read a map of terms to arbitrary weights, such as TF-IDF.

    Null maps are treated as empty. Weights that aren't positive and finite are ignored.
    """
    weights = quoted_col(weights_column).cast("map<string, double>")
    valid_entries = F.map_entries(
        F.map_filter(weights, lambda _, weight: (weight > 0) & (weight < float("inf")))
    )
    return with_computed_columns_batched(
        rows,
        [valid_entries],
        partial(_fingerprint_weights, sampler=sampler),
        "fingerprint binary",
    )


def estimate_jaccard_similarity(
    fingerprint: Column | str, other: Column | str
) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    positions = F.sequence(F.lit(1), F.length(fingerprint), F.lit(SAMPLE_BYTES))
    matches = F.filter(
        positions,
        lambda pos: F.substring(fingerprint, pos, SAMPLE_BYTES)
        == F.substring(other, pos, SAMPLE_BYTES),
    )
    return F.size(matches) * SAMPLE_BYTES / F.length(other)
