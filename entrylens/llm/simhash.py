"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and a Gray-order hierarchical index.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance ``d`` differ in at most ``d``
blocks, so each is indexed once per combination of matching blocks, permuted to the front (Manku et al., WWW 2007).
Each *permutation table* is sorted by Gray rank and split into shards whose size is bounded regardless of skew.
A shard's common bit pattern is the root node of its index: Spark prunes shard pairs by their root nodes, and
``gray_index`` traverses the remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize, materialize_with_metrics
from entrylens.functions.sql import array_expr, sql_to_columns
from entrylens.llm import gray_index
from entrylens.llm.batches import (
    quoted_col,
    unique_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from entrylens.operators.graphs import find_connected_components
from entrylens.operators.skew import SizedTable, lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_ROWS = 8192

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_MAX_TABLES = 128
# Broadcast threshold for the group labels and the keys of rows to drop.
_BROADCAST_BYTES = 2**23


def _compute_simhash(data: bytes, shingle_words: int) -> tuple[int]:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (
        int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        ),
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit long where each bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts without words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")
    compute_fingerprint = partial(_compute_simhash, shingle_words=shingle_words)
    return with_computed_columns(
        docs, [to_utf8_bytes(text_column)], compute_fingerprint, "fingerprint long"
    )


@dataclass(frozen=True)
class _PermutationTables:
    """A split of the fingerprint into ``blocks`` blocks, at least ``leading`` of which match in near duplicates."""

    blocks: int
    leading: int

    @classmethod
    def cheapest(
        cls, n_fingerprints: int, max_distance: int, shard_rows: int
    ) -> _PermutationTables:
        """Pick the lowest-cost layout. More tables add replication, but their longer prefixes reduce shard pairs."""
        candidates = [
            cls(max(max_distance, 1) + leading, leading) for leading in range(1, 6)
        ]
        feasible = (tables for tables in candidates if tables.count <= _MAX_TABLES)
        return min(
            feasible,
            key=lambda t: t.count
            * (1 + 4 * n_fingerprints / 2**t.leading_bits / shard_rows),
        )

    @property
    def count(self) -> int:
        return comb(self.blocks, self.leading)

    @property
    def leading_bits(self) -> int:
        return 64 // self.blocks * self.leading

    def codes(self) -> Iterator[str]:
        """Yield a SQL expression for each table's permuted fingerprint. Leftover bits stay in the lowest positions."""
        width, extra_bits = divmod(64, self.blocks)
        for leading_blocks in combinations(range(self.blocks), self.leading):
            low_to_high = sorted(range(self.blocks), key=leading_blocks.__contains__)
            shift_exprs = (
                f"shiftleft(shiftright(fingerprint, {extra_bits + block * width}) & {2**width - 1}, {extra_bits + position * width})"
                for position, block in enumerate(low_to_high)
            )
            yield " | ".join([f"(fingerprint & {2**extra_bits - 1})", *shift_exprs])


def _build_shards(
    fingerprints: DataFrame, tables: _PermutationTables, shard_rows: int
) -> DataFrame:
    """Split distinct fingerprints into Gray-ordered shards, each with its root node and first and last prefixes."""
    ranked = fingerprints.selectExpr(
        "fingerprint AS node",
        f"posexplode({array_expr(tables.codes())}) AS (table_id, code)",
    )
    ranked = ranked.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    # Materialize the sort so that row ids are stable across task retries.
    ordered = materialize(ranked.orderBy("table_id", "rank"))
    prefix_expr = f"shiftrightunsigned(rank, {64 - tables.leading_bits})"
    shard_expr = f"(monotonically_increasing_id() DIV {shard_rows}) * {tables.count} + table_id AS shard"
    return materialize(
        ordered.selectExpr("*", shard_expr)
        .groupBy("table_id", "shard")
        .agg(
            *sql_to_columns(
                "sort_array(collect_list(struct(rank, code, node))) AS members",
                "bit_and(code) AS pattern",
                "~(bit_and(code) ^ bit_or(code)) AS mask",
                f"array_distinct(array(min_by({prefix_expr}, rank), max_by({prefix_expr}, rank))) AS ends",
            )
        )
        .selectExpr(
            "table_id",
            "shard",
            "pattern",
            "mask",
            "ends",
            "members.code AS codes",
            "members.node AS nodes",
        )
    )


def _build_tiles(shards: DataFrame, max_distance: int) -> DataFrame:
    """Build one tile per shard, plus one per shard pair with a common prefix and root nodes within ``max_distance``."""
    prefixes = shards.selectExpr(
        "table_id", "explode(ends) AS prefix", "shard", "pattern", "mask"
    )
    other_prefixes = prefixes.toDF(
        "table_id", "prefix", "other", "other_pattern", "other_mask"
    )
    candidate_pairs = (
        prefixes.join(other_prefixes, ["table_id", "prefix"])
        .where(
            f"shard < other AND bit_count((pattern ^ other_pattern) & mask & other_mask) <= {max_distance}"
        )
        .select("shard", "other")
    )
    members = shards.select("shard", "codes", "nodes")
    pair_tiles = candidate_pairs.join(members, "shard").join(
        members.toDF("other", "other_codes", "other_nodes"), "other"
    )
    n_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pair_tiles.unionByName(members, allowMissingColumns=True).repartition(
        n_partitions, "shard", "other"
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, leading_bits: int
) -> Iterator[pa.RecordBatch]:
    prefix_mask = 2**64 - 2 ** (64 - leading_bits)
    for batch in batches:
        for tile in zip(
            *batch.select(["codes", "nodes", "other_codes", "other_nodes"]).columns
        ):
            codes, nodes, other_codes, other_nodes = (
                c.values.to_numpy() if c.is_valid else None for c in tile
            )
            if other_codes is not None:
                other_codes = other_codes.view(np.uint64)
                nodes = np.concatenate([nodes, other_nodes])
            src, dst = gray_index.find_spanning_edges(
                codes.view(np.uint64), other_codes, max_distance, prefix_mask
            )
            endpoints = nodes[src], nodes[dst]
            yield pa.record_batch(
                {"low": np.minimum(*endpoints), "high": np.maximum(*endpoints)}
            )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Add ``component_id``, the lowest id in the connected component, to rows of ``doc_id`` and ``fingerprint``.

    The search is exact, and ``shard_rows`` only affects task size. ``fingerprints`` is scanned multiple times.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31, not {max_distance}")
    deduplicated, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id"))
    )
    tables = _PermutationTables.cheapest(metrics["rows"], max_distance, shard_rows)
    shards = _build_shards(deduplicated, tables, shard_rows)
    find_edges = partial(
        _find_tile_edges, max_distance=max_distance, leading_bits=tables.leading_bits
    )
    edges = (
        _build_tiles(shards, max_distance)
        .mapInArrow(find_edges, "low long, high long")
        .distinct()
    )
    nodes = deduplicated.selectExpr("fingerprint AS internal_id", "lowest_id")
    grouped = materialize(
        find_connected_components(nodes, edges).join(nodes, "internal_id")
    )
    group_labels = (
        grouped.where("group_size > 1")
        .groupBy("group_id")
        .agg(F.min("lowest_id").alias("name"))
    )
    labelled = SizedTable.of(group_labels, _BROADCAST_BYTES).attach_to(
        grouped, ["group_id"], ["internal_id"]
    )
    components = labelled.selectExpr(
        "internal_id AS fingerprint",
        "if(group_size > 1, name, lowest_id) AS component_id",
    )
    return lookup(fingerprints, components, ["fingerprint"], ["doc_id"]).select(
        *fingerprints.columns, "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in the group) for each input row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each group is a connected component.
    Null and empty texts get fingerprint 0 and are matched like any other. Texts are never truncated.
    Grouping depends only on the text, so duplicate and null ids are safe; a group with only null ids has a null
    ``component_id``. Empty input gives empty output, and other columns are ignored.
    """
    texts = docs.select(
        quoted_col(id_column).alias("doc_id"), quoted_col(text_column).alias("text")
    )
    return group_fingerprints(
        materialize(with_fingerprints(texts, shingle_words).drop("text")), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one lowest-id row per group from ``find_near_duplicate_groups``, preserving all columns.

    The rows to drop are identified using narrow keys. Texts are shuffled only if there are too many keys to
    broadcast, or if an id appears more than once with the same text.
    """
    key_column = unique_column_name(docs, "row_key")
    key_parts = (
        quoted_col(id_column).isNull(),
        quoted_col(id_column),
        F.xxhash64(to_utf8_bytes(text_column)),
    )
    with_sort_key = docs.withColumn(
        key_column,
        F.struct(*(part.alias(f"part_{i}") for i, part in enumerate(key_parts))),
    )
    groups = find_near_duplicate_groups(
        with_sort_key, shingle_words, max_distance, key_column, text_column
    )
    by_key = groups.groupBy(F.col("doc_id").cast("string").alias(key_column))
    key_stats = by_key.agg(
        *sql_to_columns("max(doc_id = component_id) AS leads", "count(1) AS rows")
    )
    duplicates = SizedTable.of(
        key_stats.where("rows > 1 OR NOT leads"),
        _BROADCAST_BYTES,
        repeated="count_if(rows > 1)",
    )
    with_join_key = with_sort_key.withColumn(
        key_column, F.col(key_column).cast("string")
    )
    deduplicated = (
        with_join_key.dropDuplicates([key_column])
        if duplicates.measures["repeated"]
        else with_join_key
    )
    keys_to_drop = replace(
        duplicates, frame=duplicates.frame.where("NOT leads").select(key_column)
    )
    return keys_to_drop.attach_to(deduplicated, [key_column], how="left_anti").drop(
        key_column
    )
