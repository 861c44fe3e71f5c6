"""Iterative graph algorithms. Every step is checkpointed, so plans stay short and a lost executor costs one step.

Links are directed edges from ``internal_id`` to ``match_id``. A list has four slots, so out-degree is small and an
entry's outgoing links fit in an array. In-degree is unbounded, so incoming links are only ever aggregated.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize, materialize_with_metrics
from entrylens.functions.sql import double_literal, sql_to_columns
from entrylens.operators.skew import SizedTable, top_k_per_group

_LAYERS_PER_CHECKPOINT = 16
# Broadcast only the small, final contraction steps, so the components of a large graph stay on the executors.
_MERGE_BROADCAST_BYTES = 2**18
# Broadcast ranks only for tiny graphs, since it sends every entry's rank through the driver on each iteration.
_RANK_BROADCAST_BYTES = 2**19


def _build_adjacency_lists(entry_ids: DataFrame, links: DataFrame) -> DataFrame:
    targets = links.groupBy("internal_id").agg(F.expr("collect_set(match_id) AS found"))
    joined = entry_ids.join(targets, "internal_id", "left")
    return joined.selectExpr("internal_id", "coalesce(found, array()) AS targets")


def with_group_size(
    members: DataFrame, member_col: str, group_col: str, size_col: str
) -> DataFrame:
    """Return ``member_col`` and ``group_col``, with the group's member count as ``size_col``."""
    sizes = SizedTable.of(
        members.groupBy(group_col).agg(F.expr(f"count(1) AS {size_col}"))
    )
    return sizes.attach_to(members, [group_col], [member_col]).select(
        member_col, group_col, size_col
    )


def find_mutual_pairs(links: DataFrame) -> DataFrame:
    """Return the (``low``, ``high``) id pairs that are linked in both directions."""
    endpoints = sql_to_columns(
        "least(internal_id, match_id) AS low", "greatest(internal_id, match_id) AS high"
    )
    pairs = links.groupBy(*endpoints).agg(
        F.expr("min(internal_id) < max(internal_id) AS is_mutual")
    )
    return pairs.where("is_mutual").select("low", "high")


def _materialize_merge_step(df: DataFrame) -> SizedTable:
    return SizedTable.of(df, _MERGE_BROADCAST_BYTES)


def _contract_edges(pairs: DataFrame) -> list[SizedTable]:
    """Contract edges until none remain, returning each step's mapping from ``node`` to its ``merged`` node.

    Each node merges into the node with the lowest hash among itself and its neighbors. This shrinks any graph by a
    constant fraction (Bögeholz et al., ICDE 2020), so even a long chain takes a logarithmic number of steps.
    """
    edges = _materialize_merge_step(pairs)
    mappings = []
    while edges.rows:
        neighbors = edges.frame.selectExpr(
            "stack(4, low, low, low, high, high, low, high, high) AS (node, near)"
        )
        representative = F.expr(
            f"min_by(near, xxhash64({len(mappings)}, near)) AS merged"
        )
        mapping = _materialize_merge_step(neighbors.groupBy("node").agg(representative))
        relabeled = mapping.select("node AS low", "merged AS one").attach_to(
            edges.frame, ["low"], ["high"]
        )
        relabeled = mapping.select("node AS high", "merged AS other").attach_to(
            relabeled, ["high"], ["low"]
        )
        remaining = relabeled.where("one != other").selectExpr(
            "least(one, other) AS low", "greatest(one, other) AS high"
        )
        edges = _materialize_merge_step(remaining.distinct())
        mappings.append(mapping)
    return mappings


def find_connected_components(entry_ids: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each entry's connected component as ``group_id`` (the component's lowest id) and ``group_size``."""
    # Walk the contractions in reverse. A component is identified by its final step and root node.
    roots = SizedTable.empty(
        pairs.sparkSession, node="int64", step="int32", root="int64"
    )
    for step, mapping in reversed(list(enumerate(_contract_edges(pairs)))):
        joined = roots.select("node AS merged", "step", "root").attach_to(
            mapping.frame, ["merged"], ["node"]
        )
        root_exprs = (
            f"coalesce(step, {step}) AS step",
            "coalesce(root, merged) AS root",
        )
        roots = _materialize_merge_step(joined.selectExpr("node", *root_exprs))
    components = roots.frame.groupBy("step", "root").agg(
        *sql_to_columns("min(node) AS group_id", "count(1) AS group_size")
    )
    members = _materialize_merge_step(components).attach_to(
        roots.frame, ["step", "root"], ["node"]
    )
    return entry_ids.join(
        members.withColumnRenamed("node", "internal_id"), "internal_id", "left"
    ).selectExpr(
        "internal_id",
        "coalesce(group_id, internal_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def pagerank(
    entry_ids: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each entry's PageRank ``centrality``, ``in_links`` and ``out_links``.

    Dangling nodes (entries with no outgoing links) distribute their rank evenly across all entries.
    """
    nodes, metrics = materialize_with_metrics(_build_adjacency_lists(entry_ids, links))
    node_count = max(metrics["rows"], 1)
    damping_sql = double_literal(damping)
    # An entry's rank is the inflow from its incoming links plus a base rank common to all entries.
    inflows = SizedTable.empty(
        links.sparkSession, internal_id="int64", inflow="double", in_links="int64"
    )
    base_rank = 1 / node_count
    for _ in range(iterations):
        contrib_expr = f"(coalesce(inflow, 0) + {double_literal(base_rank)}) / size(targets) AS share"
        contribs = inflows.attach_to(nodes, ["internal_id"]).selectExpr(
            "explode(targets) AS internal_id", contrib_expr
        )
        inflows = SizedTable.of(
            contribs.groupBy("internal_id").agg(
                *sql_to_columns(
                    f"{damping_sql} * sum(share) AS inflow", "count(1) AS in_links"
                )
            ),
            _RANK_BROADCAST_BYTES,
            passed_on="coalesce(sum(inflow), 0)",
        )
        base_rank = (1 - inflows.measures["passed_on"]) / node_count
    return inflows.attach_to(nodes, ["internal_id"]).selectExpr(
        "internal_id",
        f"coalesce(inflow, 0) + {double_literal(base_rank)} AS centrality",
        "coalesce(in_links, 0) AS in_links",
        "CAST(size(targets) AS long) AS out_links",
    )


def compute_shortest_hops(
    entry_ids: DataFrame, links: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return each entry's minimum ``hops`` from any of ``sources``, and the lowest ``start_id`` at that distance.

    Uses a multi-source breadth-first search that carries only the unvisited entries into each step.
    """
    unvisited = _build_adjacency_lists(entry_ids, links)
    layers = []
    candidates = sources.selectExpr("internal_id", "internal_id AS start_id")
    for hops in count():
        min_start_ids = candidates.groupBy("internal_id").agg(
            F.expr("min(start_id) AS start_id")
        )
        state, metrics = materialize_with_metrics(
            unvisited.join(min_start_ids, "internal_id", "left"),
            reached="count(start_id)",
        )
        frontier = state.where("start_id IS NOT NULL")
        unvisited = state.where("start_id IS NULL").drop("start_id")
        layers.append(frontier.selectExpr("internal_id", f"{hops} AS hops", "start_id"))
        if metrics["reached"] in (0, metrics["rows"]):
            break
        if len(layers) == _LAYERS_PER_CHECKPOINT:
            layers = [
                materialize(reduce(DataFrame.unionByName, layers).hint("rebalance"))
            ]
        candidates = frontier.selectExpr("explode(targets) AS internal_id", "start_id")
    return reduce(DataFrame.unionByName, layers).unionByName(
        unvisited.select("internal_id"), allowMissingColumns=True
    )


def propagate_labels(
    persons: DataFrame, companions: DataFrame, iterations: int = 10
) -> DataFrame:
    """Assign each ``person`` a community ``label`` using synchronous weighted label propagation.

    Companions vote with their edge weight and the person with weight 1; ties go to the lowest label. Stops early once
    no label changes. A companion must appear in a minimum fraction of a person's entries, which keeps degrees small.
    """
    self_loops = (
        companions.select("person")
        .distinct()
        .selectExpr("person", "person AS companion", "1L AS weight")
    )
    edges = materialize(companions.unionByName(self_loops))
    labels = SizedTable.of(
        edges.where("person = companion").selectExpr("person", "person AS label")
    )
    for _ in range(iterations):
        votes = (
            labels.select("person AS companion", "label")
            .attach_to(edges, ["companion"], how="inner")
            .repartition("person")
            .groupBy("person", "label")
            .agg(
                *sql_to_columns(
                    "sum(weight) AS votes", "bool_or(person = companion) AS is_same"
                )
            )
        )
        top_labels = top_k_per_group(votes, ["person"], "votes DESC, label", 1, "place")
        labels = SizedTable.of(top_labels, changed="count_if(NOT is_same)")
        if not labels.measures["changed"]:
            break
    return labels.attach_to(persons, ["person"]).selectExpr(
        "person", "coalesce(label, person) AS label"
    )
