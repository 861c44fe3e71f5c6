"""Redact PII and the terms that disclose it (C-sanitization; Sánchez and Batet, JASIST 2016).

The protected *entities* are the addresses and numbers detected by ``pii_patterns``. An entity ``c`` has information
content ``IC(c) = -log p(c)``, of which a term ``t`` discloses ``PMI(c; t) = log p(c | t) - log p(c)``. The ratio
``PMI / IC`` is the term's *disclosure* score: 1 if the term identifies the entity, 0 if it is uninformative. All
probabilities are relative document frequencies over the whole corpus.

A single occurrence says little about an entity, so all entities of a kind are also scored together as a *pool*: a term
that only appears in documents with a card number reveals that one is present, even if the number always differs.

Entity spans are excluded from term extraction. Duplicates and near duplicates of a text share one *origin* and count
as a single observation.

A term that reaches the disclosure threshold is generalized to its *stem*, such as ``mar*``. Stems are counted like
terms, and if the stem also reaches the threshold, the term is redacted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from heapq import nsmallest
from math import log

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize, scratch_table
from entrylens.functions.sql import double_literal, sql_to_columns
from entrylens.llm.batches import (
    rows_to_arrays,
    ddl_to_arrow_schema,
    iter_rows,
    slices,
    text_of,
    unique_column_name,
    with_computed_columns,
)
from entrylens.llm.pii_patterns import KINDS, Span, find_entities, normalize_entity
from entrylens.operators.skew import SizedTable, join_with_salting, lookup

REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 3
# A task flushes its partial counts once it has buffered this many terms.
_TERMS_PER_FLUSH = 200_000
# Broadcast threshold for term tables. Kept small because every Python worker holds its own copy.
_BROADCAST_BYTES = 2**23
# Near-duplicate detection: words per shingle, and the number of smallest hashes kept in the MinHash sketch.
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 64
_PII_TEXT_SCHEMA = """text_hash long, entities array<struct<entity: long, is_pool: boolean>>, terms array<string>,
    sketch array<long>"""
_SANITIZED_SCHEMA = f"""{", ".join(f"n_{kind} long" for kind in KINDS)}, n_terms long,
    pii_spans array<struct<kind: string, start: int, end: int>>, sanitized_text string"""


@dataclass(frozen=True)
class SanitizationPolicy:
    """Thresholds that determine which terms are sanitized.

    A term is sanitized if it discloses at least ``max_disclosure`` of an entity's information. The two co-occur if
    they appear in the same document, at any distance. Any rare word in that document would seem to identify the
    entity, so they must co-occur in ``min_texts`` texts with distinct origins. A text is a near duplicate if at least
    ``near_copy_share`` of its shingles appear first in other texts that contain an entity.

    Rare words co-occur with a pool by chance far more often. A pool therefore requires enough texts to make a chance
    match no more likely than ``min_texts`` co-occurrences with an entity that appears in no other document.
    """

    max_disclosure: float = 0.98
    min_texts: int = 2
    near_copy_share: float = 0.8


def _stem(term: str) -> str | None:
    return (
        f"{term[:_STEM_LENGTH]}*"
        if len(term) > _STEM_LENGTH + 1 and term.isalpha()
        else None
    )


def _terms(words: Iterable[str]) -> set[str]:
    return set(map(str.lower, words))


def _extract_context_terms(text: str, entities: Iterable[Span]) -> set[str]:
    """Return the terms of a text, excluding its entity spans."""
    parts, cursor = [], 0
    for start, end in sorted(entity[1:] for entity in entities):
        parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return _terms(_TERM_PATTERN.findall(" ".join([*parts, text[cursor:]])))


def _compute_minhash_sketch(text: str) -> list[int]:
    """Return the smallest shingle hashes of a text, hashing each occurrence of a repeated shingle separately."""
    words = text.lower().encode().split()
    shingles = Counter(
        map(
            b" ".join,
            zip(*(words[start:] for start in range(min(_SHINGLE_WORDS, len(words))))),
        )
    )
    hashes = (
        xxhash.xxh64_intdigest(shingle, occurrence)
        for shingle, count in shingles.items()
        for occurrence in range(count)
    )
    return [value - 2**63 for value in nsmallest(_SKETCH_SIZE, hashes)]


def _hash_entity(name: str) -> int:
    return xxhash.xxh64_intdigest(name.encode()) - 2**63


def _extract_pii_features(texts: Iterable[tuple[str, int]]) -> Iterator[tuple]:
    """Yield the hash, entities and pools, terms and stems, and MinHash sketch of each text that contains PII."""
    for text, text_hash in texts:
        if spans := find_entities(text):
            entities = {
                (_hash_entity(normalize_entity(kind, text[start:end])), False)
                for kind, start, end in spans
            }
            pools = {(_hash_entity(kind), True) for kind, _, _ in spans}
            terms = _extract_context_terms(text, spans)
            yield text_hash, [*entities, *pools], terms.union(
                filter(None, map(_stem, terms))
            ), _compute_minhash_sketch(text)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts: Counter[str | None] = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.record_batch(
            {
                "term": pa.array(counts, pa.string()),
                "n": pa.array(counts.values(), pa.int64()),
            }
        )
        counts.clear()
        return batch.drop_null()

    for text, _ in iter_rows(batches):
        terms = _extract_context_terms(text, find_entities(text))
        counts.update(terms)
        counts.update(set(map(_stem, terms)))
        if len(counts) >= _TERMS_PER_FLUSH:
            yield flush()
    yield flush()


def _select_hashed_texts(docs: DataFrame, text_column: str) -> DataFrame:
    return docs.select(text_of(text_column).alias("text")).selectExpr(
        "text", "xxhash64(text) AS text_hash"
    )


def _find_texts_with_pii(texts_df: DataFrame) -> DataFrame:
    """Return one row per distinct text containing PII, with its ``entities``, ``terms``, ``sketch`` and ``copies``."""
    schema = ddl_to_arrow_schema(_PII_TEXT_SCHEMA)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch):
                yield pa.record_batch(
                    rows_to_arrays(
                        list(_extract_pii_features(iter_rows([chunk]))), schema
                    ),
                    schema=schema,
                )

    agg_exprs = sql_to_columns(
        "count(1) AS copies",
        *(f"first({name}) AS {name}" for name in ("entities", "terms", "sketch")),
    )
    return (
        texts_df.mapInArrow(extract_features, _PII_TEXT_SCHEMA)
        .groupBy("text_hash")
        .agg(*agg_exprs)
    )


def _find_near_duplicate_origins(
    pii_texts_df: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Map each near duplicate's ``text_hash`` to its ``origin``: the first text, by hash, with most of its sketch."""
    shingles_df = pii_texts_df.selectExpr(
        "text_hash", "size(sketch) AS size", "explode(sketch) AS shingle"
    )
    shingle_stats_df = shingles_df.groupBy("shingle").agg(
        *sql_to_columns("min(text_hash) AS first", "count(1) AS texts")
    )
    shared_shingles = SizedTable.of(
        shingle_stats_df.where("texts > 1").drop("texts"), _BROADCAST_BYTES
    )
    matches_df = shared_shingles.attach_to(
        shingles_df, ["shingle"], ["text_hash"], "inner"
    ).where("first < text_hash")
    matches_by_text = (
        matches_df.groupBy("text_hash", "size", "first")
        .count()
        .groupBy("text_hash", "size")
    )
    overlap_df = matches_by_text.agg(
        *sql_to_columns(
            "sum(count) AS borrowed", "min_by(first, (-count, first)) AS origin"
        )
    )
    return overlap_df.where(
        f"borrowed / size >= {double_literal(policy.near_copy_share)}"
    ).select("text_hash", "origin")


def _find_recurring_entities(
    mentions_df: DataFrame, num_docs: int, policy: SanitizationPolicy
) -> SizedTable:
    """Return each ``entity`` to score, with its document frequency (``with_entity``) and limits on disclosing terms.

    A disclosing term can appear in at most ``most_with_term`` documents, and must co-occur with the entity in at least
    ``fewest_texts`` texts. Entities that appear in exactly the same texts have identical co-occurrence counts, so only
    one representative is scored.
    """
    agg_exprs = sql_to_columns(
        "sum(copies) AS with_entity",
        "count(1) AS texts",
        "bit_xor(text_hash) AS text_set",
    )
    recurring_df = (
        mentions_df.groupBy("entity", "is_pool")
        .agg(*agg_exprs)
        .where(f"texts >= {policy.min_texts}")
    )
    deduplicated_df = recurring_df.groupBy(
        "text_set", "texts", "with_entity", "is_pool"
    ).agg(F.min("entity").alias("entity"))
    # The bound follows from together <= with_entity. Round up to keep terms that are exactly on the boundary.
    max_frequency_sql = f"ceil(with_entity * pow({num_docs} / with_entity, {double_literal(1 - policy.max_disclosure)}))"
    min_information = policy.min_texts * log(num_docs / max(policy.min_texts, 1))
    pool_min_texts_sql = (
        f"try_divide({double_literal(min_information)}, ln({num_docs} / with_entity))"
    )
    min_texts_sql = (
        f"greatest({policy.min_texts}, if(is_pool, {pool_min_texts_sql}, NULL))"
    )
    bounds_df = deduplicated_df.selectExpr(
        "entity",
        "with_entity",
        f"{max_frequency_sql} AS most_with_term",
        f"{min_texts_sql} AS fewest_texts",
    )
    return SizedTable.of(
        bounds_df, _BROADCAST_BYTES, most_with_term="coalesce(max(most_with_term), 0)"
    )


def _compute_disclosure_scores(
    texts_df: DataFrame, num_docs: int, policy: SanitizationPolicy, stack: ExitStack
) -> DataFrame:
    """Return the maximum ``disclosure`` of each ``term`` and stem that could reach the policy's threshold."""
    pii_texts_df = stack.enter_context(scratch_table(_find_texts_with_pii(texts_df)))
    mentions_df = pii_texts_df.selectExpr("text_hash", "copies", "inline(entities)")
    entities = _find_recurring_entities(mentions_df, num_docs, policy)
    # Skip counting terms when there are no entities to score.
    partial_counts_df = texts_df.where(F.lit(entities.rows > 0)).mapInArrow(
        _count_document_frequencies, "term string, n long"
    )
    terms = partial_counts_df.groupBy("term").agg(F.sum("n").alias("with_term"))
    candidate_filter = f"with_term BETWEEN {policy.min_texts} AND {entities.measures['most_with_term']}"
    terms = SizedTable.of(terms.where(candidate_filter), _BROADCAST_BYTES)

    text_terms_df = pii_texts_df.selectExpr("text_hash", "explode(terms) AS term")
    text_terms_df = stack.enter_context(
        scratch_table(terms.attach_to(text_terms_df, ["term"], ["text_hash"], "inner"))
    )
    mentions_df = mentions_df.join(
        _find_near_duplicate_origins(pii_texts_df, policy), "text_hash", "left"
    )
    mentions_df = stack.enter_context(
        scratch_table(
            entities.attach_to(mentions_df, ["entity"], ["text_hash"], "inner")
        )
    )
    cooccurrences_df = (
        join_with_salting(text_terms_df, mentions_df, ["text_hash"])
        .where("with_term <= most_with_term")
        .groupBy("entity", "with_entity", "fewest_texts", "term", "with_term")
        .agg(
            *sql_to_columns(
                "sum(copies) AS together",
                "count(DISTINCT coalesce(origin, text_hash)) AS texts",
            )
        )
        .where("texts >= fewest_texts")
    )
    information_sql = f"ln({num_docs} / with_entity)"
    disclosure = F.expr(
        f"max(try_divide(ln(together / with_term) + {information_sql}, {information_sql})) AS disclosure"
    )
    return cooccurrences_df.groupBy("term").agg(disclosure)


def find_disclosing_terms(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Return each lowercase ``term`` that reaches the threshold, with its maximum ``disclosure`` and ``replacement``."""
    with ExitStack() as stack:
        scores_df = _compute_disclosure_scores(
            _select_hashed_texts(docs, text_column), max(docs.count(), 1), policy, stack
        )
        disclosing_df = scores_df.where(
            f"disclosure >= {double_literal(policy.max_disclosure)}"
        )
        disclosing_df = materialize(
            with_computed_columns(
                disclosing_df,
                [F.col("term")],
                lambda term: (_stem(term),),
                "stem string",
            )
        )
    disclosing_stems_df = disclosing_df.where("endswith(term, '*')").selectExpr(
        "term AS stem", "true AS stem_discloses"
    )
    scores_df = lookup(
        disclosing_df.where("NOT endswith(term, '*')"),
        disclosing_stems_df,
        ["stem"],
        ["term"],
    )
    replacement = F.when(F.col("stem_discloses").isNull(), F.col("stem"))
    return scores_df.select(
        "term",
        "disclosure",
        F.coalesce(replacement, F.lit(REDACTION_PLACEHOLDER)).alias("replacement"),
    )


def _sanitize(text: str, replacements: Mapping[str, str]) -> tuple:
    entity_spans, term_spans = find_entities(text), []
    edits = [(start, end, f"[{kind.upper()}]") for kind, start, end in entity_spans]
    if replacements and any(
        map(replacements.__contains__, map(str.lower, _TERM_PATTERN.findall(text)))
    ):
        entity_mask = bytearray(len(text))
        for _, start, end in entity_spans:
            entity_mask[start:end] = b"\1" * (end - start)
        for match in _TERM_PATTERN.finditer(text):
            if match[0].lower() in replacements and not all(
                entity_mask[match.start() : match.end()]
            ):
                term_spans.append(("term", *match.span()))
                edits.append((*match.span(), replacements[match[0].lower()]))
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if end > cursor:
            parts += [text[cursor:start], replacement]
            cursor = end
    counts = Counter(kind for kind, _, _ in entity_spans)
    return (
        *(counts[kind] for kind in KINDS),
        len(term_spans),
        entity_spans + term_spans,
        "".join(parts) + text[cursor:],
    )


def _replacements_by_text(texts_df: DataFrame, disclosing_df: DataFrame) -> DataFrame:
    """Collect the (term, replacement) pairs for each ``text_hash`` whose text contains a disclosing term."""
    inputs = [F.col("text")]
    tokenized_df = with_computed_columns(
        texts_df.distinct(),
        inputs,
        lambda text: (_terms(_TERM_PATTERN.findall(text)),),
        "terms array<string>",
    )
    matches_df = lookup(
        tokenized_df.selectExpr("text_hash", "explode(terms) AS term"),
        disclosing_df,
        ["term"],
        ["text_hash"],
        "inner",
    )
    return matches_df.groupBy("text_hash").agg(
        F.expr("collect_set(array(term, replacement))")
    )


def sanitize(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``sanitized_text``, ``pii_spans``, and the span counts ``n_<kind>`` and ``n_terms``.

    Entities are replaced with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. Terms from ``find_disclosing_terms``
    are replaced wherever they occur and get spans of kind ``term``. Spans are end-exclusive code point offsets into
    the original text, ordered by kind and start. Where spans overlap, their union is replaced.

    Text without entities or disclosing terms is unchanged, and null text becomes an empty string. Texts are never
    truncated. Duplicates and near duplicates count toward document frequencies, but not as independent observations.
    Empty input gives empty output. Other columns are preserved unless they share an output column's name.
    """
    text = text_of(text_column)
    disclosing_terms = SizedTable.of(
        find_disclosing_terms(docs, policy, text_column).drop("disclosure"),
        _BROADCAST_BYTES,
    )
    if disclosing_terms.is_small:
        broadcast_replacements = docs.sparkSession.sparkContext.broadcast(
            dict(disclosing_terms.frame.collect())
        )
        return with_computed_columns(
            docs,
            [text],
            lambda value: _sanitize(value, broadcast_replacements.value),
            _SANITIZED_SCHEMA,
        )

    # The term table is too large to broadcast, so join each distinct text to the replacements it needs.
    hash_column = unique_column_name(docs, "text_hash")
    replacements_column = unique_column_name(docs, "replacements")
    replacements_df = _replacements_by_text(
        _select_hashed_texts(docs, text_column), disclosing_terms.frame
    ).toDF(hash_column, replacements_column)
    salt_columns = [
        name
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    joined_df = lookup(
        docs.withColumn(hash_column, F.xxhash64(text)),
        replacements_df,
        [hash_column],
        salt_columns,
    )
    inputs = [text, F.col(replacements_column)]
    sanitized_df = with_computed_columns(
        joined_df,
        inputs,
        lambda value, pairs: _sanitize(value, dict(pairs or ())),
        _SANITIZED_SCHEMA,
    )
    return sanitized_df.drop(hash_column, replacements_column)
