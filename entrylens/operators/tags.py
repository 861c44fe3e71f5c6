"""Statistics on whole tags: people, places and topics as editors wrote them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens import settings
from entrylens.checkpoints import materialize, materialize_with_metrics
from entrylens.functions.sql import sql_to_columns
from entrylens.functions.text import LINK_TARGET_PATTERN, parse_iso_date, parse_tags
from entrylens.operators.skew import (
    SizedTable,
    join_with_salting,
    lookup,
    top_k_per_group,
)
from entrylens.operators.tfidf import tokenize_tags
from entrylens.sources.schemas import FACETS

TAG_KEY = ("facet", "tag")

# Two people are companions if they share at least _MIN_SHARED_ENTRIES entries, and those make up at least
# 1 / _MAX_ENTRY_COUNT_RATIO of each person's entries.
_MIN_SHARED_ENTRIES = 2
_MAX_ENTRY_COUNT_RATIO = 10
_PAIR_COLUMNS = ("person", "companion", "reach")
# Bucket large groups into a bounded number of size tiers, so no window partition holds all of a person's groups.
_TIER = "floor(log2(cast_size)) * 256 + pmod(hash(cast_id), 256) AS tier"


def explode_tags(entries: DataFrame, *keep: str) -> DataFrame:
    """Return one row per input row and distinct tag, with the ``keep`` columns, ``facet`` and ``tag``."""
    return tokenize_tags(entries, keep=keep).selectExpr(
        *keep, "field AS facet", "explode(tokens) AS tag"
    )


def index(entries: DataFrame) -> DataFrame:
    """Return each tag's entry count, document count, and earliest and latest valid entry dates."""
    return (
        explode_tags(
            entries.withColumn("written", parse_iso_date("first_date")),
            "parent_id",
            "written",
        )
        .groupBy(*TAG_KEY)
        .agg(
            *sql_to_columns(
                "count(1) AS entry_count",
                "count(DISTINCT parent_id) AS document_count",
                "min(written) AS earliest_date",
                "max(written) AS latest_date",
            )
        )
    )


def compute_cooccurrence(entries: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` of each pair of tags from different facets that share an entry."""
    tag_sets, metrics = materialize_with_metrics(
        entries.select(*(parse_tags(facet).alias(facet) for facet in FACETS))
    )
    stack_args = ", ".join(
        f"'{left}', {left}, '{right}', {right}"
        for left, right in combinations(FACETS, 2)
    )
    pairs = (
        tag_sets.selectExpr(
            f"stack(3, {stack_args}) AS (left_facet, lefts, right_facet, rights)"
        )
        .selectExpr("left_facet", "explode(lefts) AS left_tag", "right_facet", "rights")
        .selectExpr(
            "left_facet", "left_tag", "right_facet", "explode(rights) AS right_tag"
        )
    )
    facet_tags = tag_sets.unpivot([], list(FACETS), "facet", "tags").selectExpr(
        "facet", "explode(tags) AS tag"
    )
    tag_counts = SizedTable.of(facet_tags.groupBy(*TAG_KEY).count())
    pair_counts = pairs.groupBy(*pairs.columns).agg(F.expr("count(1) AS together"))
    for side, other in (("left", "right"), ("right", "left")):
        side_counts = tag_counts.select(
            f"facet AS {side}_facet", f"tag AS {side}_tag", f"count AS {side}_count"
        )
        pair_counts = side_counts.attach_to(
            pair_counts, [f"{side}_facet", f"{side}_tag"], [f"{other}_tag"]
        )
    lift_sql = (
        f"together * {metrics['rows']}D / (double(left_count) * right_count) AS lift"
    )
    return pair_counts.selectExpr(*pairs.columns, "together", lift_sql)


def find_tag_variants(entries: DataFrame) -> DataFrame:
    """Find tags with the same words and numbers as a more frequent tag in their facet, returned as ``usual_tag``.

    Initials (single letters followed by another word) may be missing but must not conflict. A name without initials
    therefore matches one with initials only if no other initials occur with that name.
    """
    is_initial = r"part RLIKE r'^\p{Ll}\p{M}*$' AND place < size(parts) - 1"
    normalized = materialize(
        explode_tags(entries)
        .groupBy(*TAG_KEY)
        .agg(F.expr("count(1) AS entry_count"))
        .selectExpr(
            "*", r"regexp_extract_all(lower(tag), r'[\p{L}\p{M}\p{N}_]+', 0) AS parts"
        )
        .where("size(parts) > 0")
        .withColumn("written", F.array_join("parts", " "))
        .withColumn(
            "name",
            F.expr(
                f"array_join(filter(parts, (part, place) -> NOT ({is_initial})), ' ')"
            ),
        )
    )
    is_unambiguous = F.expr(
        "min(nullif(written, name)) <=> max(nullif(written, name)) AS is_unambiguous"
    )
    flagged = lookup(
        normalized,
        normalized.groupBy("facet", "name").agg(is_unambiguous),
        ["facet", "name"],
        ["tag"],
    )
    spellings = materialize(
        flagged.selectExpr(
            *TAG_KEY, "entry_count", "if(is_unambiguous, name, written) AS spelling"
        )
    )
    keys = ["facet", "spelling"]
    canonical_tags = top_k_per_group(
        spellings, keys, "entry_count DESC, tag", 1, "place"
    ).selectExpr(*keys, "tag AS usual_tag", "entry_count AS usual_entry_count")
    return (
        lookup(spellings, canonical_tags, keys, ["tag"])
        .where("tag != usual_tag")
        .drop("spelling")
    )


def find_untagged_mentions(entries: DataFrame) -> DataFrame:
    """Find names linked in each entry's transcript that are tags on other entries but not on that entry."""
    link_targets = F.regexp_extract_all(
        "text_only_transcript", F.lit(LINK_TARGET_PATTERN), 1
    ).alias("linked")
    entries_with_links = materialize(
        entries.select("internal_id", *FACETS, link_targets)
    )
    entry_tags = explode_tags(entries_with_links, "internal_id")
    mentions = (
        entries_with_links.selectExpr("internal_id", "explode(linked) AS name")
        .groupBy("internal_id", F.expr("trim(name) AS tag"))
        .agg(F.expr("count(1) AS mentions"))
    )
    matched = SizedTable.of(entry_tags.select(*TAG_KEY).distinct()).attach_to(
        mentions, ["tag"], ["internal_id"], "inner"
    )
    return matched.join(entry_tags, ["internal_id", *TAG_KEY], "left_anti")


def _count_pairs_within_groups(members: DataFrame) -> DataFrame:
    """Sum ``entries`` for each pair of people who share a group and have entry counts within the allowed ratio."""
    sorted_members = F.expr(
        "sort_array(collect_list(struct(reach, person))) AS everyone"
    )
    groups = members.groupBy("cast_id", "entries").agg(sorted_members)
    candidates_sql = f"filter(slice(everyone, 1, place), other -> other.reach * {_MAX_ENTRY_COUNT_RATIO} >= one.reach)"
    return (
        groups.selectExpr("*", "posexplode(everyone) AS (place, one)")
        .selectExpr(
            "entries", "one.*", f"explode({candidates_sql}.person) AS companion"
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.expr("sum(entries) AS weight"))
    )


def _count_pairs_with_prefix_filter(members: DataFrame) -> DataFrame:
    """Like ``_count_pairs_within_groups``, but prefix-filter large groups (``is_crowd``) to avoid generating all pairs.

    Each person's largest groups are pruned while their combined entry count stays below the minimum support. No
    companion pair is lost, because the smallest group two companions share is pruned for neither. Entries from large
    groups are then counted for the resulting candidate pairs.
    """
    large_groups = members.where("is_crowd").selectExpr("*", _TIER)
    tier_cutoffs = (
        large_groups.groupBy("person", "reach", "tier")
        .agg(F.expr("sum(entries) AS entries"))
        .selectExpr(
            "*", "sum(entries) OVER (PARTITION BY person ORDER BY tier DESC) AS so_far"
        )
        .where(_min_support_sql("so_far"))
        .groupBy("person")
        .agg(F.expr("max(tier) AS highest"))
    )
    prefix_members = lookup(large_groups, tier_cutoffs, ["person"], ["cast_id"]).where(
        "tier <= highest"
    )
    zero_weight_members = prefix_members.withColumn("entries", F.lit(0)).select(
        *members.columns
    )
    pairs = materialize(
        _count_pairs_within_groups(
            members.where("NOT is_crowd").unionByName(zero_weight_members)
        )
    )
    large_group_weights = (
        join_with_salting(
            pairs,
            large_groups.selectExpr("person AS companion", "cast_id", "entries"),
            ["companion"],
        )
        .join(large_groups, ["person", "cast_id"], "left_semi")
        .selectExpr(*_PAIR_COLUMNS, "entries AS weight")
    )
    return (
        pairs.unionByName(large_group_weights)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.expr("sum(weight) AS weight"))
    )


def _min_support_sql(count_col: str) -> str:
    return f"{count_col} >= {_MIN_SHARED_ENTRIES} AND {count_col} * {_MAX_ENTRY_COUNT_RATIO} >= reach"


def build_companion_graph(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vertices (all people) and edges (``person``, ``companion`` pairs in both directions) of the graph.

    ``people`` holds each entry's group of people in the array ``persons``. An edge's ``weight`` is the number of
    shared entries, and a person's ``reach`` is their entry count. Identical groups are merged and people below the
    minimum support are dropped before pairs are generated.
    """
    is_large = f"size(persons) > {settings.CROWD_SIZE.of(people.sparkSession)}"
    groups, metrics = materialize_with_metrics(
        people.groupBy(F.expr("sort_array(persons) AS persons")).agg(
            F.expr("count(1) AS entries")
        ),
        crowds=f"count_if({is_large})",
    )
    keyed_groups = groups.selectExpr(
        "*",
        "unhex(md5(array_join(persons, '|'))) AS cast_id",
        "size(persons) AS cast_size",
        f"{is_large} AS is_crowd",
    )
    members = keyed_groups.withColumn("person", F.explode("persons")).drop("persons")
    entry_counts = SizedTable.of(
        members.groupBy("person").agg(F.expr("sum(entries) AS reach"))
    )
    eligible = entry_counts.attach_to(members, ["person"], ["cast_id"]).where(
        _min_support_sql("reach")
    )
    pairs = (
        _count_pairs_with_prefix_filter(materialize(eligible))
        if metrics["crowds"]
        else _count_pairs_within_groups(eligible)
    )
    edges_sql = "stack(2, person, companion, companion, person) AS (person, companion)"
    return entry_counts.frame.select("person"), pairs.where(
        _min_support_sql("weight")
    ).selectExpr(edges_sql, "weight")
