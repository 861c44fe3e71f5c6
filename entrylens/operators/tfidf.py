"""Term counts, vocabularies and L2-normalized TF-IDF vectors.

*Term counts* have one row per text and field: ``field``, the sorted distinct ``terms``, their ``tfs``, and ``bag``,
a hash shared by texts with the same terms and counts. Texts with no terms keep their row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens import settings
from entrylens.checkpoints import (
    materialize,
    materialize_columns,
    materialize_with_metrics,
)
from entrylens.functions import text
from entrylens.functions.sql import sql_to_columns, string_literal_list
from entrylens.operators.skew import SizedTable, row_bytes_sql
from entrylens.sources.schemas import FACETS, TRANSCRIPT

ENTRY_KEY = ("internal_id",)
_SKETCH_CAPACITY = 50_000
# Sentinel exponent, greater than the log2 of any count.
_NO_POWER = 64


def _explode_fields(
    df: DataFrame, field_exprs: dict[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and field, with the field's ``value``."""
    wide_df = df.select(
        *keep, *[expr.alias(field) for field, expr in field_exprs.items()]
    )
    stack_args = ", ".join(f"'{field}', {field}" for field in field_exprs)
    return wide_df.selectExpr(
        *keep, f"stack({len(field_exprs)}, {stack_args}) AS (field, value)"
    )


def tokens(
    df: DataFrame,
    stop_words: Collection[str],
    fields: Sequence[str],
    keep: Sequence[str] = ENTRY_KEY,
    noise_words: Collection[str] = text.CALENDAR_WORDS,
) -> DataFrame:
    """Tokenize ``fields`` into one row per input row and field, with every term occurrence in ``tokens``."""
    texts = _explode_fields(
        df,
        {field: text.normalize_for_matching(field, noise_words) for field in fields},
        keep,
    )
    tokenized = texts.select(
        *keep, "field", text.tokenize_words("value").alias("words")
    )
    return tokenized.select(
        *keep, "field", text.remove_stop_words("words", stop_words).alias("tokens")
    )


def tokenize_tags(
    df: DataFrame, facets: Sequence[str] = FACETS, keep: Sequence[str] = ENTRY_KEY
) -> DataFrame:
    """Like ``tokens``, but treat each whole tag as a single token."""
    values = _explode_fields(df, {facet: F.col(facet) for facet in facets}, keep)
    return values.select(*keep, "field", text.parse_tags("value").alias("tokens"))


def count_terms(tokenized: DataFrame) -> DataFrame:
    """Convert ``tokens`` to term counts. Terms are counted within each row, so no shuffle is needed."""
    keep = [name for name in tokenized.columns if name != "tokens"]
    # The single-element explode stops the optimizer from inlining the tokenizer into the lambdas below.
    sorted_tokens = tokenized.selectExpr(
        *keep, "explode(array(sort_array(tokens))) AS sorted"
    )
    run_ends_sql = "array_compact(transform(sorted, (term, i) -> if(term <=> get(sorted, i + 1), NULL, i)))"
    return sorted_tokens.selectExpr("*", f"{run_ends_sql} AS ends").selectExpr(
        *keep,
        "unhex(md5(array_join(sorted, '|'))) AS bag",
        "transform(ends, last -> sorted[last]) AS terms",
        "transform(ends, (last, i) -> last - coalesce(get(ends, i - 1), -1)) AS tfs",
    )


def compute_document_frequencies(counts: DataFrame) -> DataFrame:
    """Compute the document frequency (``df``) and total ``occurrences`` per ``field`` and ``term``."""
    exploded = counts.selectExpr(
        "field", "inline(arrays_zip(terms, tfs)) AS (term, tf)"
    )
    return exploded.groupBy("field", "term").agg(
        *sql_to_columns("count(1) AS df", "sum(tf) AS occurrences")
    )


def smoothed_idf_sql(doc_freq: str, entry_count: int | str) -> str:
    """Return SQL for the IDF, smoothed as if one extra entry contained every term. The value is at least 1."""
    return f"ln((1 + {entry_count}) / (1 + {doc_freq})) + 1"


@dataclass(frozen=True)
class Vocabulary:
    """Fitted term weights: ``field``, ``term``, ``df``, ``occurrences``, ``idf`` and ``term_id``."""

    terms: SizedTable

    @classmethod
    def fit(cls, counts: DataFrame, entry_count: int) -> Vocabulary:
        # Term ids depend on partitioning, so the checkpoint is needed to keep them stable.
        term_exprs = (
            f"{smoothed_idf_sql('df', entry_count)} AS idf",
            "monotonically_increasing_id() AS term_id",
        )
        sorted_terms = compute_document_frequencies(counts).sortWithinPartitions(
            "term", "field"
        )
        return cls(SizedTable.of(sorted_terms.selectExpr("*", *term_exprs)))

    @property
    def table(self) -> DataFrame:
        return self.terms.frame

    @cached_property
    def _common_terms(self) -> DataFrame:
        """The most frequent terms that fit within the broadcast threshold, selected in whole ``log2(df)`` buckets."""
        bucket_sql = "floor(log2(df))"
        bucket_sizes = self.table.groupBy(F.expr(bucket_sql)).agg(
            F.expr(f"sum({row_bytes_sql(self.table)})")
        )
        remaining_bytes = settings.BROADCAST_BYTES.of(self.table.sparkSession)
        min_bucket = _NO_POWER
        for bucket, bucket_bytes in sorted(bucket_sizes.take(_NO_POWER), reverse=True):
            if bucket_bytes > remaining_bytes:
                break
            remaining_bytes = remaining_bytes - bucket_bytes
            min_bucket = bucket
        return self.table.where(f"{bucket_sql} >= {min_bucket}")

    def _weighted(self, counts: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return one row per text and in-vocabulary term with its ``raw`` weight, and the text's key columns.

        For a large vocabulary, only the common terms are broadcast. They account for most rows and all hot keys, so
        the remaining shuffle is small and evenly distributed.
        """
        keys = [name for name in counts.columns if name not in ("terms", "tfs")]
        join_keys = ["term", "field"]
        terms = counts.selectExpr(*keys, "inline(arrays_zip(terms, tfs)) AS (term, tf)")
        if self.terms.is_small:
            matched = terms.join(F.broadcast(self.table), join_keys)
        else:
            common = F.broadcast(self._common_terms)
            matched = terms.join(common, join_keys).unionByName(
                terms.join(common, join_keys, "left_anti").join(self.table, join_keys)
            )
        return matched.selectExpr("*", "tf * idf AS raw"), keys

    def postings(self, counts: DataFrame) -> DataFrame:
        """Return unit vectors in long format: a row per text and term, with ``term``, ``tf``, ``df`` and ``weight``.

        For a small vocabulary, the counts are repartitioned by entry before the arrays are exploded, so the window
        here and downstream steps can reuse that partitioning.
        """
        weighted, keys = self._weighted(
            counts.repartition(*ENTRY_KEY) if self.terms.is_small else counts
        )
        weight_sql = "raw / sqrt(sum(raw * raw) OVER (PARTITION BY internal_id, field)) AS weight"
        return weighted.selectExpr(
            *keys, "term", "term_id", "df", "CAST(tf AS long) AS tf", weight_sql
        )

    def vectors(self, counts: DataFrame) -> DataFrame:
        """Return unit vectors as arrays, dropping out-of-vocabulary terms and any texts left with no terms."""
        weighted, keys = self._weighted(counts)
        return assemble_vectors(weighted, keys, "raw")


def assemble_vectors(
    postings: DataFrame, keys: Sequence[str], weight_col: str, normalize: bool = True
) -> DataFrame:
    """Aggregate postings into one row per key with the arrays ``terms`` (ids, rarest first), ``dfs``, ``weights``."""
    components_sql = f"sort_array(collect_list(struct(df, term_id, {weight_col} AS weight))) AS parts"
    l2_norm = (
        "sqrt(aggregate(parts.weight, 0D, (total, weight) -> total + weight * weight))"
    )
    unit_weights = f"zip_with(parts.weight, array_repeat({l2_norm}, size(parts)), (weight, length) -> weight / length)"
    weights_sql = unit_weights if normalize else "parts.weight"
    aggregated = postings.groupBy(*keys).agg(F.expr(components_sql))
    return aggregated.selectExpr(
        *keys, "parts.term_id AS terms", "parts.df AS dfs", f"{weights_sql} AS weights"
    )


@dataclass(frozen=True)
class Corpus:
    """The materialized term counts of a collection, and the vocabulary fitted on them."""

    counts: DataFrame
    vocabulary: Vocabulary
    entry_count: int

    @classmethod
    def fit(
        cls,
        entries: DataFrame,
        stop_words: Collection[str],
        fields: Sequence[str],
        keep: Sequence[str] = ENTRY_KEY,
        noise_words: Collection[str] = text.CALENDAR_WORDS,
    ) -> Corpus:
        """Fit on the words of ``entries``, which must have one row per entry."""
        return cls._from_tokens(
            tokens(entries, stop_words, fields, keep, noise_words), fields
        )

    @classmethod
    def fit_whole_tags(cls, entries: DataFrame) -> Corpus:
        return cls._from_tokens(tokenize_tags(entries), FACETS)

    @classmethod
    def _from_tokens(cls, tokenized: DataFrame, fields: Sequence[str]) -> Corpus:
        # Transcripts account for most of the counts, so store them separately to let tag searches skip them.
        split_by_field = TRANSCRIPT in fields and len(fields) > 1
        materialize_fn = (
            partial(materialize_columns, split_by="field")
            if split_by_field
            else materialize
        )
        counts, metrics = materialize_with_metrics(
            count_terms(tokenized), materialize_fn
        )
        entry_count = metrics["rows"] // len(fields)
        return cls(counts, Vocabulary.fit(counts, entry_count), entry_count)

    def of(self, *fields: str) -> DataFrame:
        """Return the term counts for the given fields."""
        return self.counts.where(f"field IN ({string_literal_list(fields)})")

    def pools(self, *fields: str) -> DataFrame:
        """Return the term counts for the given fields, with each field as a separate search ``pool``."""
        return self.of(*fields).selectExpr("*", "field AS pool")


def find_frequent_terms(
    terms: DataFrame, num_rows: int, min_count: float, max_error: float
) -> DataFrame:
    """Find the terms in each ``field`` whose ``df_estimate`` over ``num_rows`` rows is at least ``min_count``.

    A sketch's error is at most 3.5 times its row count divided by its capacity. Terms are hash-partitioned across
    enough fixed-capacity sketches to stay within ``max_error``, with headroom for skew.
    """
    num_sketches = max(1, ceil(8 * num_rows / max(max_error, 1) / _SKETCH_CAPACITY))
    top_k_agg = F.expr(
        f"approx_top_k(term, {_SKETCH_CAPACITY}, {_SKETCH_CAPACITY}) AS found"
    )
    sketches = terms.groupBy("field", F.expr(f"pmod(hash(term), {num_sketches})")).agg(
        top_k_agg
    )
    return sketches.selectExpr("field", "inline(found) AS (term, df_estimate)").where(
        f"df_estimate >= {min_count}"
    )
