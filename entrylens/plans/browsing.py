"""Browsing jobs: tag indexes, community detection and recommendation graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entrylens.functions import lists as slots
from entrylens.functions.text import parse_tags
from entrylens.operators import graphs, tags
from entrylens.operators.stored_lists import links
from entrylens.plans.inputs import load_entry_ids
from entrylens.sources.archive import Archive
from entrylens.sources.schemas import FACETS, TEXT_COLUMNS


def tag_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an index of untokenized people, places and topics tags, with usage counts and date ranges."""
    return tags.index(
        Archive(spark, input_dir).entries("parent_id", "first_date", *FACETS)
    )


def tag_cooccurrence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of tags from different facets."""
    return tags.compute_cooccurrence(Archive(spark, input_dir).entries(*FACETS))


def tag_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find merge candidates: tags that differ from a more frequent one only in case, punctuation or missing initials."""
    return tags.find_tag_variants(Archive(spark, input_dir).entries(*FACETS))


def untagged_mentions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find people, places and topics that are linked in a transcript but missing from the entry's tags."""
    return tags.find_untagged_mentions(Archive(spark, input_dir).entries(*TEXT_COLUMNS))


def people_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect communities of frequently co-tagged people, such as households, using label propagation."""
    people = (
        Archive(spark, input_dir)
        .entries("people")
        .select(parse_tags("people").alias("persons"))
    )
    labels = graphs.propagate_labels(
        *tags.build_companion_graph(people)
    ).withColumnRenamed("label", "community")
    return graphs.with_group_size(labels, "person", "community", "community_size")


def mutual_match_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group entries into the connected components of the mutual recommendation graph."""
    archive = Archive(spark, input_dir)
    ids = load_entry_ids(archive)
    return graphs.find_connected_components(
        ids.frame, graphs.find_mutual_pairs(links(archive.stored_neighbors(), ids))
    )


def match_pagerank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each entry's PageRank in the recommendation graph."""
    archive = Archive(spark, input_dir)
    ids = load_entry_ids(archive)
    return graphs.pagerank(ids.frame, links(archive.stored_neighbors(), ids))


def match_reachability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the minimum hop count from any requested entry to each entry, following displayed matches."""
    archive = Archive(spark, input_dir)
    ids = load_entry_ids(archive)
    edges = links(
        archive.stored_neighbors(), ids, slots.DISPLAYED_SLOTS_ARRAY, placeholders=True
    )
    return graphs.compute_shortest_hops(ids.frame, edges, archive.requests())
