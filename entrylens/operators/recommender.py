"""Recommender stages: rank by tags, fall back to transcripts, and move each entry to the front of its own list.

A match *qualifies* if its tag score is strictly above a percentile of all the entry's scores. A *fallback entry*
(``is_dud``) has no qualifying match, not even itself. Lists have ``facet``, ``internal_id`` and the four slot columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize, materialize_stage
from entrylens.functions import lists as slots
from entrylens.functions.sql import string_literal_list
from entrylens.operators.similarity import descent, percentiles, search, triangles
from entrylens.operators.similarity.tiles import Vectors
from entrylens.operators.skew import SizedTable, top_k_per_group
from entrylens.operators.tfidf import Corpus
from entrylens.sources.schemas import FACETS, NEIGHBOR_COLUMNS, TRANSCRIPT

LIST_KEY = ("facet", "internal_id")
LIST_COLUMNS = (*LIST_KEY, *NEIGHBOR_COLUMNS)
LIST_LENGTH = len(NEIGHBOR_COLUMNS)
DISPLAYED_MATCH_COUNT = LIST_LENGTH - 1
DEFAULT_QUANTILE = 0.75


@dataclass(frozen=True)
class RecommenderOptions:
    """The facets to match, the quantile used as each entry's score threshold, and the number of matches to keep.

    ``placeholder_duds`` identifies fallback entries by a first-stage list of 1, 2, 3, 4, as in stored lists.
    ``fallback_to_all`` matches fallback entries against all entries instead of only each other.
    ``insert_self`` reinserts an entry that was displaced from its own list by its duplicates.
    """

    facets: Sequence[str] = FACETS
    quantile: float = DEFAULT_QUANTILE
    k: int = LIST_LENGTH
    placeholder_duds: bool = False
    fallback_to_all: bool = False
    insert_self: bool = False

    def __post_init__(self) -> None:
        if (
            not self.facets
            or not set(self.facets) <= set(FACETS)
            or len(set(self.facets)) < len(self.facets)
        ):
            raise ValueError(
                f"facets must be different ones of {', '.join(FACETS)}, not {self.facets!r}"
            )
        if not 0 <= self.quantile <= 1:
            raise ValueError(f"quantile must lie from 0 to 1, not {self.quantile}")
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")


DEFAULT_OPTIONS = RecommenderOptions()


def get_top_matches_above_threshold(
    corpus: Corpus, options: RecommenderOptions
) -> DataFrame:
    """Return the top ``k`` qualifying ``matches`` for each ``facet`` and entry.

    The percentile itself is not needed: a score is above the m-th highest exactly if fewer than m entries reach it.
    """
    rank = percentiles.quantile_to_rank(corpus.entry_count, options.quantile)
    top_matches = search.match_within(
        corpus.pools(*options.facets),
        corpus.vocabulary.vectors,
        options.k,
        corpus.entry_count,
    )
    qualifying_sql = search.project_matches_sql(
        f"filter(matches, match -> match.at_least < {rank})"
    )
    return top_matches.selectExpr(
        "pool AS facet", "internal_id", f"{qualifying_sql} AS matches"
    )


def pad_match_lists(ranked: DataFrame, members: DataFrame) -> DataFrame:
    """Add the slot columns: the ids in ``matches``, padded with the facet's lowest-id other ``members`` (score 0)."""
    lowest_ids = top_k_per_group(
        members.select(*LIST_KEY), ["facet"], "internal_id", LIST_LENGTH, "place"
    )
    padding = lowest_ids.groupBy("facet").agg(
        F.expr("sort_array(collect_list(internal_id)) AS fillers")
    )
    return (
        SizedTable.of(padding)
        .attach_to(ranked, ["facet"], ["internal_id"])
        .selectExpr("*", "array_union(matches.neighbor_id, fillers) AS ids")
        .selectExpr(*ranked.columns, *slots.array_to_slots("ids"))
    )


def _get_facet_members(corpus: Corpus, fields: Sequence[str]) -> DataFrame:
    return corpus.of(*fields).selectExpr("field AS facet", "internal_id")


def build_tag_lists(corpus: Corpus, options: RecommenderOptions) -> DataFrame:
    """First stage: build padded lists ranked by tags, with their qualifying ``matches`` and the ``is_dud`` flag."""
    lists = pad_match_lists(
        get_top_matches_above_threshold(corpus, options),
        _get_facet_members(corpus, options.facets),
    )
    needs_fallback_sql = (
        slots.IS_PLACEHOLDER if options.placeholder_duds else "size(matches) = 0"
    )
    return lists.selectExpr("*", f"{needs_fallback_sql} AS is_dud")


def get_fallback_transcripts(duds: DataFrame, corpus: Corpus) -> DataFrame:
    """Return the transcript term counts of the fallback entries, with one ``pool`` per facet."""
    return materialize(
        corpus.of(TRANSCRIPT).join(
            duds.selectExpr("internal_id", "facet AS pool"), "internal_id"
        )
    )


def lists_among_duds(duds: DataFrame, corpus: Corpus) -> DataFrame:
    """Build padded lists by matching each facet's fallback entries against each other by transcript.

    The three standard facets share one index, so a pair is scored once no matter how many facets it falls back in.
    Stored lists may contain any number of extra facets, which are searched separately.
    """
    vectorize = corpus.vocabulary.vectors
    is_standard_facet = f"facet IN ({string_literal_list(FACETS)})"
    pool_mask = F.expr(
        f"bit_or(if({is_standard_facet}, {triangles.pool_bit(FACETS, 'facet')}, 0)) AS pools"
    )
    per_entry = duds.groupBy("internal_id").agg(
        pool_mask, F.expr(f"count_if(NOT {is_standard_facet}) AS further")
    )
    entry_facets = SizedTable.of(per_entry, further="sum(further)").select(
        "internal_id", "pools"
    )
    transcripts = entry_facets.attach_to(
        corpus.of(TRANSCRIPT), ["internal_id"], how="inner"
    )
    top_matches = triangles.match_within(
        transcripts, FACETS, vectorize, LIST_LENGTH, corpus.entry_count
    )
    if entry_facets.measures["further"]:
        extra_transcripts = get_fallback_transcripts(
            duds.where(f"NOT {is_standard_facet}"), corpus
        )
        extra_matches = search.match_within(
            extra_transcripts, vectorize, LIST_LENGTH, corpus.entry_count
        )
        top_matches = top_matches.unionByName(
            extra_matches.withColumn("matches", F.expr(search.project_matches_sql()))
        )
    return pad_match_lists(top_matches.withColumnRenamed("pool", "facet"), duds)


def lists_among_all(duds: DataFrame, corpus: Corpus) -> DataFrame:
    """Build padded lists by matching fallback entries against all transcripts, once per entry for all its facets."""
    transcripts = corpus.pools(TRANSCRIPT)
    vectorize = corpus.vocabulary.vectors
    index = Vectors.of(
        vectorize(search.select_representatives(transcripts, LIST_LENGTH))
    )
    queries = transcripts.join(duds, "internal_id", "left_semi")
    top_matches = search.match_against(
        queries, vectorize, index, LIST_LENGTH, corpus.entry_count
    )
    ranked = top_matches.selectExpr(
        "pool AS facet", "internal_id", f"{search.project_matches_sql()} AS matches"
    )
    padded = pad_match_lists(ranked, _get_facet_members(corpus, [TRANSCRIPT]))
    return duds.select(*LIST_KEY).join(padded.drop("facet"), "internal_id")


def with_text_fallback(
    lists: DataFrame, corpus: Corpus, fallback_to_all: bool = False
) -> DataFrame:
    """Second stage: replace the rows flagged ``is_dud`` with lists ranked by transcript.

    ``lists`` is read several times, so it should be materialized. The weights fitted on all entries are reused.
    """
    build_fallback_lists = lists_among_all if fallback_to_all else lists_among_duds
    fallback_lists = build_fallback_lists(lists.where("is_dud"), corpus).selectExpr(
        "*", "true AS is_dud"
    )
    return lists.where("NOT is_dud").unionByName(fallback_lists.select(*lists.columns))


def with_self_first(lists: DataFrame, insert_self: bool = False) -> DataFrame:
    """Last stage: move each entry to the front of its own list. ``own_slot`` holds its original position, or -1.

    An entry missing from its own list is added only if ``insert_self`` is set, which drops the last match.
    """
    source_slot_sql = (
        f"if(own_slot < 0, {LIST_LENGTH - 1}, own_slot)" if insert_self else "own_slot"
    )
    extra_columns = [name for name in lists.columns if name not in LIST_COLUMNS]
    with_own_slot = lists.selectExpr("*", f"{slots.SELF_SLOT_INDEX} AS own_slot")
    return with_own_slot.selectExpr(
        *LIST_KEY,
        *slots.move_self_to_front(source_slot_sql),
        *extra_columns,
        "own_slot",
    )


def build_final_lists(
    corpus: Corpus, options: RecommenderOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Run all three stages. ``corpus`` must cover the facets and the transcript."""
    tag_lists = materialize_stage(lambda: build_tag_lists(corpus, options))
    return with_self_first(
        with_text_fallback(tag_lists, corpus, options.fallback_to_all),
        options.insert_self,
    )


def build_recommendations(
    corpus: Corpus, options: RecommenderOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the final lists in the storage schema, with the ``used_fallback`` flag."""
    return build_final_lists(corpus, options).selectExpr(
        *LIST_COLUMNS, "is_dud AS used_fallback"
    )


def find_fallback_entries(
    corpus: Corpus,
    options: RecommenderOptions = DEFAULT_OPTIONS,
    index: Vectors | None = None,
) -> DataFrame:
    """Return the term counts of entries with no qualifying match, with the facet in ``pool``.

    An entry's best score is its self-similarity of 1, so an entry with terms falls back only if enough entries score 1
    with it that the percentile is also 1. Pass ``index`` to reuse an existing index of the facets' tags.
    """
    term_counts = corpus.pools(*options.facets)
    rank = percentiles.quantile_to_rank(corpus.entry_count, options.quantile)
    vectors = (
        index.frame
        if index
        else corpus.vocabulary.vectors(search.select_representatives(term_counts, 1))
    )
    saturated_bags = SizedTable.of(
        percentiles.find_saturated_bags(vectors, rank)
    ).select("*", "true AS crowded")
    return (
        saturated_bags.attach_to(term_counts, search.BAG_KEY, ["internal_id"])
        .where("crowded OR size(terms) = 0")
        .drop("crowded")
    )


def build_approx_lists(
    corpus: Corpus, recall: float, options: RecommenderOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return approximate ``matches`` with no threshold. ``basis`` is ``text`` among fallback entries, else ``tags``.

    Each search blocks on a small audit after every step, so the two run concurrently to keep the executors busy.
    """
    k = options.k
    vectorize = corpus.vocabulary.vectors
    find_matches = partial(descent.near_best_matches, recall=recall)
    tags = corpus.pools(*options.facets)
    index = Vectors.of(vectorize(search.select_representatives(tags, k)))
    fallback_keys = materialize(
        find_fallback_entries(corpus, options, index).select(*search.QUERY_KEY)
    )
    tag_queries = tags.join(fallback_keys, list(search.QUERY_KEY), "left_anti")

    @inheritable_thread_target(tags.sparkSession)
    def match_fallback_entries() -> DataFrame:
        transcripts = get_fallback_transcripts(
            fallback_keys.withColumnRenamed("pool", "facet"), corpus
        )
        return descent.match_transcripts(transcripts, corpus, k, recall)

    with ThreadPoolExecutor(1) as thread_pool:
        text_future = thread_pool.submit(match_fallback_entries)
        tag_matches = search.join_bag_matches(
            tag_queries,
            find_matches(index.where("copy_rank = 1"), index, k),
            corpus.entry_count,
        )
    lists = tag_matches.selectExpr("*", "'tags' AS basis").union(
        text_future.result().selectExpr("*", "'text'")
    )
    return lists.withColumnRenamed("pool", "facet")
