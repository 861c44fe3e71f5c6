"""Size thresholds that control how work is partitioned. They never change the result of an exact job."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer limit that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# A table is broadcast only if its size has been measured and does not exceed this threshold.
BROADCAST_BYTES = ConfigLimit("spark.entrylens.broadcastBytes", 64 * 2**20)

# A join key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = ConfigLimit("spark.entrylens.hotKeyRows", 50_000)

# Maximum (vector, term) weights on each side of a tile, and maximum pairs scored per tile.
TILE_WEIGHTS = ConfigLimit("spark.entrylens.tileWeights", 2_000_000)
TILE_PAIRS = ConfigLimit("spark.entrylens.tilePairs", 4_000_000_000)

# Maximum vectors on each side of a tile. Every vector has a memory overhead regardless of its length.
# Percentile scan blocks have fewer columns and hold up to three times as many vectors.
TILE_ROWS = ConfigLimit("spark.entrylens.tileRows", 100_000)

# Blocks processed per iteration of a large scan. Candidates are pruned to the top matches between iterations.
TURN_BLOCKS = ConfigLimit("spark.entrylens.turnBlocks", 8)

# Routing replicates every vector several times, so it is only worthwhile for an index with more vectors than this.
UNROUTED_ROWS = ConfigLimit("spark.entrylens.unroutedRows", 100_000)

# Routing replicates a vector once per term, so an index averaging more terms per vector than this is scanned instead.
ROUTED_TERMS = ConfigLimit("spark.entrylens.routedTerms", 32)

# A routed pair costs several times as much as a scanned pair, so a query is routed only if it would then be
# compared with less than this percentage of its candidate pool.
ROUTED_PERCENT = ConfigLimit("spark.entrylens.routedPercent", 25)

# Target number of vectors per cell when grouping rare terms or nearby points.
CELL_ROWS = ConfigLimit("spark.entrylens.cellRows", 1_000)

# A document with more distinct terms than this is never aggregated into a single row.
DOCUMENT_TERMS = ConfigLimit("spark.entrylens.documentTerms", 20_000)

# For an entry with more people than this, person pairs are generated only where no other entry could establish them.
CROWD_SIZE = ConfigLimit("spark.entrylens.crowdSize", 200)

# Target number of entries per bucket for tables that a stream looks up or updates by entry id.
BUCKET_ENTRIES = ConfigLimit("spark.entrylens.bucketEntries", 100_000)

# For bucketed tables that include transcripts, the approximate maximum bytes of source export files per bucket.
BUCKET_BYTES = ConfigLimit("spark.entrylens.bucketBytes", 32 * 2**20)

# Target range partition size for sorting cards, small enough for a task to sort without spilling.
CARD_RANGE_BYTES = ConfigLimit("spark.entrylens.cardRangeBytes", 128 * 2**20)

# A multiline CSV file up to this size is parsed by a single task. Splitting it requires extra scans.
WHOLE_FILE_BYTES = ConfigLimit("spark.entrylens.wholeFileBytes", 128 * 2**20)
