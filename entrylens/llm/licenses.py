"""Licence notice detection with MinHash LSH over sliding windows (Broder, 1997), in pure Spark SQL.

A notice is too small a fraction of its document for their MinHashes to match. Templates are therefore split into
*chunks* of a few shingles, and documents into *windows* that overlap enough for every chunk-sized span to fit in one.
A template becomes a candidate when one of its chunks shares a band with a window, and is then verified by exact
containment.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log, log1p

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.functions.sql import (
    double_literal,
    sql_to_columns,
    string_literal_list,
    text_literal,
)
from entrylens.llm.batches import quoted_col, text_of
from entrylens.llm.license_templates import TEMPLATES
from entrylens.operators.skew import SizedTable

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MAX_MISS_PROBABILITY = 1e-4

# Retrieval uses shorter shingles to cover short notices. Any match on longer shingles also matches on these.
_RETRIEVAL_SHINGLE_WORDS = 3
_CHUNK_SHINGLES = 4
_WINDOW_SHINGLES = 2 * _CHUNK_SHINGLES - 1
_WORDS_EXPR = "regexp_extract_all(lower(text), {}, 0) AS words".format(
    text_literal(r"[\p{L}\p{N}]+")
)


def compute_num_bands(
    chunk_shingles: int, min_containment: float, rows_per_band: int, max_miss: float
) -> int:
    """Return the number of LSH bands needed for a window to miss a chunk with probability at most ``max_miss``.

    A passage that meets ``min_containment`` for a template also meets it for one of its chunks. That gives a lower
    bound on the Jaccard similarity ``j`` of the chunk and its enclosing window, and all ``b`` bands miss with
    probability ``(1 - j ** rows_per_band) ** b``.
    """
    min_overlap = ceil(min_containment * chunk_shingles)
    similarity = min_overlap / (_WINDOW_SHINGLES + chunk_shingles - min_overlap)
    return ceil(log(max_miss) / log1p(-(similarity**rows_per_band)))


def _with_shingle_hashes(
    texts_df: DataFrame, key_column: str, bigrams: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute each text's retrieval shingle ``hashes``. A shingle starting with one of ``bigrams`` is truncated to it."""
    is_bigram_expr = " OR ".join(
        f"words[i] = {text_literal(a)} AND words[i + 1] = {text_literal(b)}"
        for a, b in bigrams
    )
    shingle_hash_expr = f"""CASE WHEN {is_bigram_expr or "false"} THEN xxhash64(words[i], words[i + 1])
        WHEN i + 2 < size(words) THEN xxhash64(words[i], words[i + 1], words[i + 2]) END"""
    hashes_expr = f"array_compact(transform(slice(words, 2, size(words)), (_, i) -> {shingle_hash_expr})) AS hashes"
    return texts_df.selectExpr(key_column, _WORDS_EXPR).selectExpr(
        key_column, hashes_expr
    )


def _compute_band_keys(
    hashed_df: DataFrame,
    key_columns: Sequence[str],
    window_size: int,
    num_bands: int,
    rows_per_band: int,
) -> DataFrame:
    """Compute a ``band_key`` for each band and each window of ``window_size`` shingles.

    The stride is one chunk, and the last window is aligned to the end of the text.
    """
    starts_expr = f"explode(if(size(hashes) = 0, array(), sequence(0, size(hashes) - 1, {_CHUNK_SHINGLES}))) AS start"
    clamped_start_expr = f"least(start, size(hashes) - {window_size})"
    member_exprs = (
        f"hashes[greatest({clamped_start_expr} + {offset}, 0)] AS member_{offset}"
        for offset in range(window_size)
    )
    minhash_exprs = (
        f"least({', '.join(f'xxhash64(band * {rows_per_band} + {row}, member_{offset})' for offset in range(window_size))})"
        for row in range(rows_per_band)
    )
    return (
        hashed_df.selectExpr("*", starts_expr)
        .selectExpr(*key_columns, *member_exprs)
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        .selectExpr(*key_columns, f"{' ^ '.join(minhash_exprs)} AS band_key")
    )


def _shingles_expr(width_expr: str) -> str:
    """Build a SQL expression for text shingles whose word count is given by the SQL expression ``width_expr``."""
    return f"transform(slice(words, {width_expr}, size(words)), (_, i) -> array_join(slice(words, i + 1, {width_expr}), ' '))"


def _create_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    rows_sql = ", ".join(
        f"({template_id}, {string_literal_list(template)})"
        for template_id, template in enumerate(templates)
    )
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline(array({rows_sql})) AS (template, license, text)"
    )


def _find_lsh_candidates(
    texts_df: DataFrame,
    templates_df: DataFrame,
    min_containment: float,
    rows_per_band: int,
    max_miss: float,
) -> DataFrame:
    """Return each ``text_hash`` that shares a band with a template, with the comma-separated ids in ``templates``."""
    short_templates_df = templates_df.selectExpr(_WORDS_EXPR).where(
        f"size(words) < {_RETRIEVAL_SHINGLE_WORDS}"
    )
    bigrams = short_templates_df.selectExpr("collect_set(words)").first()[0]
    if any(len(words) < 2 for words in bigrams):
        raise ValueError("Every template needs at least two words")
    hashed_templates_df = _with_shingle_hashes(templates_df, "template", bigrams)
    min_chunk_size = hashed_templates_df.selectExpr(
        f"min(least(size(hashes), {_CHUNK_SHINGLES}))"
    ).first()[0]
    num_bands = max(
        compute_num_bands(size, min_containment, rows_per_band, max_miss)
        for size in range(min_chunk_size, _CHUNK_SHINGLES + 1)
    )
    lsh_index = SizedTable.of(
        _compute_band_keys(
            hashed_templates_df, ["template"], _CHUNK_SHINGLES, num_bands, rows_per_band
        ).distinct()
    )
    windows_df = _compute_band_keys(
        _with_shingle_hashes(texts_df, "text_hash", bigrams),
        ["text_hash"],
        _WINDOW_SHINGLES,
        num_bands,
        rows_per_band,
    )
    collisions_df = lsh_index.attach_to(
        windows_df, ["band_key"], ["text_hash"], "inner"
    ).select("text_hash", "template")
    template_ids_expr = "concat_ws(',', collect_list(string(template))) AS templates"
    return collisions_df.distinct().groupBy("text_hash").agg(F.expr(template_ids_expr))


def scan(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    rows_per_band: int = 1,
    max_miss: float = MAX_MISS_PROBABILITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document id and declared licence: ``doc_id``, ``license`` and details of the best match.

    ``templates`` are (licence, notice) pairs, each notice having at least two words. A document matches a template
    if it contains at least ``min_containment`` of the template's distinct shingles; a template shorter than a shingle
    counts as one shingle. Words are case-insensitive sequences of letters and digits. The match details are the
    ``template`` index, the ``containment``, and the 0-based positions of the matching ``first_word`` and
    ``last_word``. Ties go to the first template.

    The number of bands is derived so that a matching passage is missed with a probability of at most ``max_miss``.
    Increasing ``rows_per_band`` gives fewer false-positive candidates but requires many more bands.

    Null and empty texts match nothing, and long texts are never truncated. Rows with the same id, including a null
    id, are aggregated together. Empty input gives an empty result, and other columns are ignored.
    """
    if (
        not templates
        or shingle_words < _RETRIEVAL_SHINGLE_WORDS
        or not (0 < min_containment <= 1 and 0 < max_miss < 1)
    ):
        raise ValueError(
            f"Expected templates, shingles of {_RETRIEVAL_SHINGLE_WORDS} words or more, and shares from 0 to 1"
        )
    texts_df = docs.select(
        quoted_col(id_column).alias("doc_id"), text_of(text_column).alias("text")
    )
    # Include the id in the hash so that heavily duplicated text doesn't become a hot key.
    texts_df = texts_df.selectExpr("*", "xxhash64(doc_id, text) AS text_hash")
    templates_df = _create_template_df(docs.sparkSession, templates)
    candidates = SizedTable.of(
        _find_lsh_candidates(
            texts_df, templates_df, min_containment, rows_per_band, max_miss
        )
    )

    template_shingles_df = (
        templates_df.selectExpr("template", "license", _WORDS_EXPR)
        .selectExpr("*", f"least(size(words), {shingle_words}) AS width")
        .selectExpr(
            "template",
            "license",
            "width",
            f"array_distinct({_shingles_expr('width')}) AS wanted",
        )
    )
    # Tokenize each text once and shingle it once per width, regardless of how many templates it is compared with.
    templates_by_width_df = template_shingles_df.groupBy("width").agg(
        F.expr("collect_list(template) AS equally_wide")
    )
    widths_expr = f"explode(sequence(2, {shingle_words})) AS width"
    template_ids_expr = "array_intersect(CAST(split(templates, ',') AS array<int>), equally_wide) AS numbers"
    # The templates are inlined in the query text, which bounds the broadcast size.
    scored_df = (
        candidates.attach_to(texts_df, ["text_hash"], how="inner")
        .selectExpr("doc_id", "templates", _WORDS_EXPR)
        .selectExpr("*", widths_expr)
        .join(F.broadcast(templates_by_width_df), "width")
        .selectExpr("doc_id", "words", "width", template_ids_expr)
        .where("size(numbers) > 0")
        .selectExpr(
            "doc_id", "numbers", f"explode(array({_shingles_expr('width')})) AS held"
        )
        .selectExpr("doc_id", "held", "explode(numbers) AS template")
        .join(F.broadcast(template_shingles_df), "template")
        .selectExpr("*", "array_intersect(held, wanted) AS shared")
        .selectExpr(
            *("doc_id", "license", "template"),
            "size(shared) / size(wanted) AS containment",
            "array_position(held, get(shared, 0)) - 1 AS first_word",
            "array_position(held, try_element_at(shared, -1)) + width - 2 AS last_word",
        )
    )
    details_expr = "struct(template, containment, first_word, last_word)"
    return (
        scored_df.where(f"containment >= {double_literal(min_containment)}")
        .groupBy("doc_id", "license")
        .agg(
            *sql_to_columns(
                f"max_by({details_expr}, struct(containment, -template, -first_word, -last_word)) AS best"
            )
        )
        .select("doc_id", "license", "best.*")
    )
