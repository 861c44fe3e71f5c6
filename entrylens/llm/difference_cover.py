"""Sort suffixes across all blocks with DC3 (Kärkkäinen and Sanders, ICALP 2003; Kulla and Sanders, 2007).

The suffixes at positions 1 and 2 modulo 3 form the *sample*. Their leading triples are sorted and replaced by
lexicographic names, the string of names is sorted recursively, and the remaining suffixes are merged in. Every sort
is a distributed sample sort.

A block's string at ``level`` holds one symbol per sampled position of the parent level, in the same order. This
interleaves ``2 ** level`` strings, so consecutive symbols are stored with that stride. Each symbol represents
``3 ** level`` bytes. Only the first ``depth`` bytes of a suffix matter, so the recursion stops once a few symbols
cover that length. Each level ranks its suffixes on two fewer parent-level symbols than its parent, which compares the
trailing bytes directly. Two suffixes therefore tie if and only if their first ``depth`` bytes are equal, without hashing.

A block stores the ``lengths`` and ``owners`` of its pieces, and their bytes in ``data``. A *window* is a suffix whose
first ``depth`` bytes lie within a single piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from entrylens.checkpoints import scratch_table
from entrylens.llm import block_exchange
from entrylens.llm.block_exchange import Block, Records, compute_relative_ranks, unpack

# Sorting suffixes directly on this many symbols is cheaper than the three exchanges another recursion level needs.
_BASE_CASE_SYMBOLS = 6
_BYTES_PER_COLUMN = 7


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,)).copy()


def _rank_suffixes(records: Records, counted: int) -> np.ndarray:
    """Rank suffixes (an ``OrderingFn``). Any two reach sampled positions after a common shift of at most two symbols."""
    (
        residues,
        first_symbols,
        second_symbols,
        first_ranks,
        second_ranks,
        *trailing_bytes,
    ) = records
    ranks = np.zeros(len(residues), np.int64)
    counted_start = len(residues) - counted
    # Each sort key orders two residue classes. The primary is ranked against both, the secondary against the primary only.
    next_rank = np.where(residues == 0, first_ranks, second_ranks)
    for primary, secondary, sort_key in (
        (1, 2, [first_ranks, *trailing_bytes]),
        (0, 1, [first_symbols, next_rank, *trailing_bytes]),
        (2, 0, [first_symbols, second_symbols, second_ranks]),
    ):
        indices = np.flatnonzero(residues != 3 - primary - secondary)
        split_idx = np.searchsorted(indices, counted_start)
        is_secondary = residues[indices] == secondary
        key_ranks, rank_bound = block_exchange.lexicographic_ranks(
            [values[indices] for values in sort_key], len(indices) - split_idx
        )
        ranks_in_both = compute_relative_ranks(key_ranks[split_idx:], rank_bound)
        ranks_in_primary = compute_relative_ranks(
            key_ranks[split_idx:][~is_secondary[split_idx:]], rank_bound
        )
        ranks[indices] += np.concatenate([ranks_in_both, ranks_in_primary])[
            key_ranks + rank_bound * is_secondary
        ]
    return ranks


@dataclass(frozen=True)
class _RecursionLevel:
    """Per-block computations for one level of the DC3 recursion."""

    depth: int
    level: int = 0

    @property
    def below(self) -> _RecursionLevel:
        return replace(self, level=self.level + 1)

    @property
    def above(self) -> _RecursionLevel:
        return replace(self, level=self.level - 1)

    @property
    def compared(self) -> int:
        """The length in bytes of the prefix used to rank suffixes at this level."""
        return self.depth - (3**self.level - 1)

    @property
    def is_last(self) -> bool:
        return _BASE_CASE_SYMBOLS * 3**self.level >= self.compared

    def _padded_size(self, block: Block) -> int:
        period = next(3**power for power in count() if 3**power >= self.depth)
        return -(-int(block["lengths"].sum()) // period) * period

    def _sample(self, values: np.ndarray, shift: int = 0) -> np.ndarray:
        """Return the values ``shift`` symbols after each sampled position."""
        stride = 2**self.level
        symbols = np.roll(values, -shift * stride).view(f"V{stride * values.itemsize}")
        sample = np.empty((len(symbols) // 3, 2), symbols.dtype)
        sample[:, 0], sample[:, 1] = symbols[1::3], symbols[2::3]
        return sample.view(values.dtype).ravel()

    def _following(
        self, values: np.ndarray, positions: np.ndarray, shift: int
    ) -> np.ndarray:
        return np.roll(values, -shift * 2**self.level).take(positions)

    def _offsets(self, block: Block) -> np.ndarray:
        """Return the starting byte offset of each symbol."""
        if self.level == 0:
            return np.arange(self._padded_size(block))
        return self.above._sample(self.above._offsets(block))

    def _last_bytes(
        self, block: Block, positions: np.ndarray, skip_bytes: int
    ) -> Records:
        """Pack the compared bytes of the given suffixes, after the first ``skip_bytes``, into order-preserving integers."""
        words = sliding_uint64_view(block["data"])
        offsets = self._offsets(block).take(positions)
        starts = range(skip_bytes, self.compared, _BYTES_PER_COLUMN)
        unused_bits = (
            64 - 8 * min(self.compared - start, _BYTES_PER_COLUMN) for start in starts
        )
        return [
            (words.take(offsets + start).byteswap() >> bits).view(np.int64)
            for start, bits in zip(starts, unused_bits)
        ]

    def symbols(self, block: Block) -> np.ndarray:
        if self.level == 0:
            return np.frombuffer(
                block["data"].ljust(self._padded_size(block), b"\0"), np.uint8
            )
        if self.level == 1:
            # Three bytes packed into an integer already form a lexicographic name, so no sort is needed.
            data = self.above.symbols(block).astype(np.int32)
            return self.above._sample(
                data << 16 | np.roll(data, -1) << 8 | np.roll(data, -2)
            )
        return unpack(block["names"])[0]

    def wanted(self, block: Block) -> np.ndarray:
        """Return a mask of the suffixes to rank: the windows at level 0, otherwise those the parent's merge reads."""
        if self.level == 0:
            lengths = block["lengths"]
            run_lengths = np.column_stack(
                [lengths - self.depth + 1, np.full_like(lengths, self.depth - 1)]
            ).ravel()
            run_lengths[-1] += self._padded_size(block) - lengths.sum()
            return np.repeat(np.tile([True, False], len(lengths)), run_lengths)
        return self.above._sample(self.above._looked_at(self.above.wanted(block)))

    def _looked_at(self, required_mask: np.ndarray) -> np.ndarray:
        return (
            required_mask
            | np.roll(required_mask, 2**self.level)
            | np.roll(required_mask, 2 * 2**self.level)
        )

    def sampled_triples(self, block: Block) -> Records:
        symbols = self.symbols(block)
        return [self._sample(symbols, shift) for shift in range(3)]

    def wanted_prefixes(self, block: Block) -> Records:
        symbols = self.symbols(block)
        positions = np.flatnonzero(self.wanted(block))
        full_symbols = [
            self._following(symbols, positions, shift)
            for shift in range(self.compared // 3**self.level)
        ]
        return [
            *full_symbols,
            *self._last_bytes(block, positions, len(full_symbols) * 3**self.level),
        ]

    def suffixes(self, block: Block) -> Records:
        """Return the residue, first two symbols, two sample ranks and trailing bytes of each suffix to be ranked."""
        symbols = self.symbols(block)
        required_mask = self.wanted(block)
        stride = 2**self.level
        all_residues = np.tile(
            np.repeat(np.arange(3, dtype=np.uint8), stride),
            len(symbols) // (3 * stride),
        )
        ranks = np.zeros(len(symbols) + 2 * stride, np.int64)
        ranks[np.flatnonzero(self._looked_at(required_mask) & (all_residues > 0))] = (
            unpack(block["ranks"])[0]
        )
        ranks[len(symbols) :] = ranks[: 2 * stride]
        residues = all_residues.take(positions := np.flatnonzero(required_mask))
        first_ranks = ranks.take(positions + stride * (residues == 0))
        second_ranks = ranks[stride:].take(positions + stride * (residues != 1))
        leading_symbols = (
            self._following(symbols, positions, shift) for shift in (0, 1)
        )
        return [
            residues,
            *leading_symbols,
            first_ranks,
            second_ranks,
            *self._last_bytes(block, positions, self.below.compared),
        ]


def _find_window_representatives(
    splitter_ids: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """Return the index of each window's representative. ``splitter_ids`` holds the splitter each window equals, or 0.

    A block's windows that equal the same splitter are represented by one with the lowest owner, all others by themselves.
    """
    matched_indices = np.flatnonzero(splitter_ids)
    representatives = np.arange(len(splitter_ids))
    matched_indices = matched_indices[
        np.argsort(owners[matched_indices], kind="stable")
    ]
    _, first_indices, inverse_indices = np.unique(
        splitter_ids[matched_indices], return_index=True, return_inverse=True
    )
    representatives[matched_indices] = matched_indices[first_indices][inverse_indices]
    return representatives


def _flag_duplicate_windows(bucket: int, records: np.ndarray) -> np.ndarray:
    """Merge a range of the suffix array and compare adjacent prefixes to find runs of equal windows.

    The lowest bit of each result is the duplicate flag. The higher bits hold the bucket id for splitter buckets, else 0.
    """
    num_records = records.shape[1]
    packed_keys = np.sort(
        _rank_suffixes(records[:-1], num_records) << 31 | np.arange(num_records)
    )
    order = packed_keys & 2**31 - 1
    prefix_ranks = packed_keys >> 31
    owners = records[-1, order]
    run_starts = np.flatnonzero(np.diff(prefix_ranks, prepend=-1))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = owners > np.repeat(
        np.minimum.reduceat(owners, run_starts), np.diff(run_starts, append=len(order))
    )
    return is_duplicate + 2 * abs(bucket) * (bucket % 2)


@dataclass(frozen=True)
class SuffixSorter:
    """Distributed suffix sorter over materialized ``blocks``, given their total byte and window counts."""

    blocks: DataFrame
    size: int
    windows: int
    depth: int
    bucket_rows: int

    def _wanted_count(self, level: _RecursionLevel) -> float:
        """Estimate an upper bound on the number of suffixes to rank. Deeper levels cover more of each piece's tail."""
        tail_fraction = min((3**level.level - 1) / (self.depth - 1), 1)
        return (self.windows + tail_fraction * (self.size - self.windows)) * (
            2 / 3
        ) ** level.level

    @contextmanager
    def _with_sample_ranks(
        self, strings_df: DataFrame, level: _RecursionLevel
    ) -> Iterator[DataFrame]:
        """Yield ``strings_df`` with the ``ranks`` of its sampled suffixes, which are the next level's suffixes."""
        child_level = level.below
        column_ordering = block_exchange.lexicographic
        with ExitStack() as result_stack, ExitStack() as intermediate_stack:
            names_df = (
                strings_df.select("block", "lengths", "data")
                if level.level == 0
                else None
            )
            if names_df is None:
                num_triples = self.size * (2 / 3) ** child_level.level
                triple_ranks_df = block_exchange.sample_sort(
                    strings_df,
                    level.sampled_triples,
                    column_ordering,
                    num_triples,
                    self.bucket_rows,
                )
                triple_ranks_df = triple_ranks_df.toDF("block", "names").join(
                    self.blocks.select("block", "lengths", "data"), "block"
                )
                names_df = intermediate_stack.enter_context(
                    scratch_table(triple_ranks_df)
                )
            if child_level.is_last:
                sort_args = (names_df, child_level.wanted_prefixes, column_ordering)
            else:
                sort_args = (
                    intermediate_stack.enter_context(
                        self._with_sample_ranks(names_df, child_level)
                    ),
                    child_level.suffixes,
                    _rank_suffixes,
                )
            ranks_df = block_exchange.sample_sort(
                *sort_args, self._wanted_count(child_level), self.bucket_rows
            )
            ranked_df = result_stack.enter_context(
                scratch_table(ranks_df.toDF("block", "ranks").join(strings_df, "block"))
            )
            intermediate_stack.close()
            yield ranked_df

    @contextmanager
    def repeated_windows(
        self, report_fn: Callable[[Block, np.ndarray], list], output_ddl: str
    ) -> Iterator[DataFrame]:
        """Apply ``report_fn`` to each block and its windows that also occur in a lower owner, with schema ``output_ddl``."""
        top_level = _RecursionLevel(self.depth)

        def get_window_owners(block: Block) -> np.ndarray:
            return np.repeat(block["owners"], block["lengths"] - top_level.depth + 1)

        def partition_windows(block: Block) -> tuple[np.ndarray, Records]:
            # Very frequent windows become splitters. To avoid skew, only one copy per block goes to the splitter's bucket.
            suffixes = top_level.suffixes(block)
            owners = get_window_owners(block)
            buckets = block_exchange.assign_range_buckets(
                suffixes, splitters, _rank_suffixes
            )
            is_representative = _find_window_representatives(
                buckets * (buckets % 2), owners
            ) == np.arange(len(owners))
            return np.where(is_representative, buckets, -buckets), [*suffixes, owners]

        def report_duplicates(block: Block) -> list:
            (splitter_ids, duplicate_flags), owners = np.divmod(
                unpack(block["answers"])[0], 2
            ), get_window_owners(block)
            representatives = _find_window_representatives(splitter_ids, owners)
            window_starts = np.flatnonzero(top_level.wanted(block))
            return report_fn(
                block,
                window_starts[
                    (duplicate_flags[representatives] > 0)
                    | (owners > owners[representatives])
                ],
            )

        with ExitStack() as result_stack:
            with self._with_sample_ranks(
                self.blocks.select("block", "lengths", "owners", "data"), top_level
            ) as ranked_df:
                sort_args = (
                    top_level.suffixes,
                    _rank_suffixes,
                    self.windows,
                    self.bucket_rows,
                )
                splitters = block_exchange.choose_splitters(ranked_df, *sort_args)
                num_ranges = 1 if splitters is None else splitters.shape[1] + 1
                merged_df = block_exchange.exchange(
                    ranked_df, partition_windows, _flag_duplicate_windows, num_ranges
                )
                flags_df = result_stack.enter_context(scratch_table(merged_df))
            yield block_exchange.map_blocks(
                self.blocks.join(flags_df, "block"), report_duplicates, output_ddl
            )
