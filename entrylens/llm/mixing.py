"""Resample a corpus to match target token shares per domain and source, using only Spark SQL.

Document ``i`` has ``n_i`` tokens and a membership ``p_ig`` in each group ``g``: its posterior for a domain, and 1 for
its own source. With a sampling rate of ``r_i``, the group's expected token count is ``E_g = sum_i r_i n_i p_ig``.
Projected gradient descent finds the rates that minimize ``sum_g (E_g - T_g)^2 / S_g`` subject to ``r_i >= 0``, where
``T_g`` is the group's target and ``S_g`` its supply of available tokens.

Each step is one aggregation over a narrow table that excludes the text. Rates are checkpointed every few steps; in
between, executors recompute them by replaying the steps since the last checkpoint. Only domain totals are collected to
the driver. Sources and their steps stay in a table, so there can be as many sources as documents. Each checkpoint is
deleted once the next one is written.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from math import ceil, inf, isnan

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.checkpoints import (
    IterationCheckpoint,
    materialize_columns,
    materialize_with_metrics,
)
from entrylens.functions.sql import array_expr, double_literal, sql_to_columns
from entrylens.llm.batches import quoted_col, unique_column_name
from entrylens.llm.domains import collection_literal
from entrylens.operators.skew import SizedTable, row_bytes_sql

# Relative weights by group, or a function that computes a weight from a group's name and token supply columns.
Weights = Mapping[str, float] | Callable[[Column, Column], Column]

OTHER_SOURCES = "(other)"

# The gradient's Lipschitz constant is at most 2: the domains and the sources each contribute 1.
_STEP_SIZE = 2 / 3
# Round each step so that it does not depend on the order in which partial sums from tasks are added.
_STEP_DECIMALS = 9
_CHECKPOINT_INTERVAL = 8
_SOURCE_BYTES_PER_FILE = 2**25


def temperature_weights(exponent: float, without: Collection[str] = ()) -> Weights:
    """Weight groups by ``supply ** exponent``: 1 keeps the original proportions, 0 makes them uniform."""
    return lambda name, supply: F.when(
        ~name.isin(list(without)), F.pow(supply, float(exponent))
    )


@dataclass(frozen=True)
class Mixture:
    """Documents with their sampling ``rate`` and sampled number of ``copies``, plus per-group fit statistics.

    ``groups`` has one row per domain and source, with its ``kind``, ``name``, and available (``supply``), ``target``
    and ``expected`` token counts. ``converged`` is false if the fit reached ``max_steps`` before converging.
    """

    rated: DataFrame
    groups: DataFrame
    converged: bool

    def sample(self) -> DataFrame:
        """Return each document repeated ``copies`` times."""
        copy_column = unique_column_name(self.rated, "copy")
        return self.rated.withColumn(
            copy_column, F.explode(F.array_repeat(F.lit(0), "copies"))
        ).drop(copy_column)


def _get_group_weight(weights: Weights, name: Column, supply: Column) -> Column:
    """Return a group's weight, or null if it has none."""
    if callable(weights):
        return weights(name, supply).cast("double")
    return F.try_element_at(
        collection_literal(dict(weights), "map<string, double>"), name
    )


def _source_group(source: Column, weights: Weights) -> Column:
    is_own_group = (
        source.isNotNull() if callable(weights) else source.isin(list(weights))
    )
    return F.when(is_own_group, source).otherwise(OTHER_SOURCES)


def _create_domain_df(
    spark: SparkSession, domains: Sequence[str], **data: Sequence[float]
) -> DataFrame:
    index = F.col("id").cast("int")
    columns = (
        collection_literal(list(values), "array<double>")[index].alias(name)
        for name, values in data.items()
    )
    names = collection_literal(list(domains), "array<string>")[index].alias("name")
    return spark.range(len(domains), numPartitions=1).select(names, *columns)


def _with_targets(
    groups_df: DataFrame, weights: Weights, token_budget: float
) -> DataFrame:
    """Allocate ``token_budget`` across non-empty groups by weight, or by supply if their total weight is 0."""
    supply = F.col("supply")
    weight = F.coalesce(
        F.when(supply >= 1, _get_group_weight(weights, F.col("name"), supply)),
        F.lit(0.0),
    )
    total_weight, total_supply, min_weight = groups_df.agg(
        F.sum(weight), F.sum(supply), F.min(weight)
    ).first()
    explicit_weights = () if callable(weights) else weights.values()
    if any(
        not value >= 0
        for value in (total_weight or 0, min_weight or 0, *explicit_weights)
    ):
        raise ValueError("Weights must be numbers, and not negative")
    share = weight / total_weight if total_weight else supply / (total_supply or 1)
    return groups_df.select("name", "supply", (share * token_budget).alias("target"))


def _aggregate_tokens_by_source(
    docs: DataFrame, rate: Column, domain_count: int
) -> DataFrame:
    """Sum the ``expected`` tokens per source ``name`` at the given rates, with a ``by_domain`` breakdown."""
    tokens_df = docs.select(
        "name", "posteriors", (rate * F.col("n_tokens")).alias("tokens")
    )
    by_domain = array_expr(
        f"sum(tokens * posteriors[{index}])" for index in range(domain_count)
    )
    return tokens_df.groupBy("name").agg(
        *sql_to_columns(
            "coalesce(sum(tokens), 0) AS expected", f"{by_domain} AS by_domain"
        )
    )


def _materialize_sources(
    sources_df: DataFrame, domain_count: int, checkpoint: IterationCheckpoint
) -> SizedTable:
    """Checkpoint the sources and collect size and convergence metrics.

    ``by_domain`` is the expected token count per domain, and ``moved`` is the total absolute change in the last step.
    ``most_moved`` is the largest change of any source with a non-zero target, relative to that source's size.
    """
    materialized_df, metrics = materialize_with_metrics(
        sources_df,
        checkpoint.replace,
        bytes=f"coalesce(sum({row_bytes_sql(sources_df)} + 8 * (size(steps) + size(by_domain) + 4)), 0)",
        by_domain=array_expr(
            f"coalesce(sum(by_domain[{index}]), 0)" for index in range(domain_count)
        ),
        moved="coalesce(sum(abs(expected - before)), 0)",
        most_moved="coalesce(max(sign(target) * abs(expected - before) / greatest(target, supply, 1)), 0)",
    )
    return SizedTable(materialized_df, metrics)


def _apply_gradient_steps(
    rate: Column,
    domain_steps: list[list[float]],
    source_steps: Column,
    start_step: int,
    max_rate: float,
) -> Column:
    """Apply the steps from ``start_step`` onward to a document's ``rate``, clipping to ``[0, max_rate]`` after each."""

    def apply_step(rate: Column, step_index: Column) -> Column:
        step = collection_literal(domain_steps, "array<array<double>>")[step_index]
        domain_updates = (
            F.col("posteriors")[index] * step[index]
            for index in range(max(map(len, domain_steps), default=0))
        )
        return F.least(
            F.greatest(
                rate - sum(domain_updates, source_steps[step_index]), F.lit(0.0)
            ),
            F.lit(float(max_rate)),
        )

    return F.aggregate(
        collection_literal(list(range(start_step, len(domain_steps))), "array<int>"),
        rate,
        apply_step,
    )


def mix(
    scored: DataFrame,
    domains: Sequence[str],
    domain_weights: Weights,
    source_weights: Weights,
    size: float = 1.0,
    max_rate: float = inf,
    tolerance: float = 1e-4,
    max_steps: float = inf,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    group_tolerance: float = 1e-3,
) -> Mixture:
    """Fit sampling rates for rows with ``n_tokens`` and ``posteriors`` from a ``DomainClassifier`` over ``domains``.

    The token budget is ``size`` times the corpus's token count. The fit converges when a step's total change, over
    the domains and over the sources, is in each case at most ``tolerance`` times the budget, and no group with a
    positive target changes by more than ``group_tolerance`` times the larger of its target and supply. Rates and steps
    are unbounded unless ``max_rate`` or ``max_steps`` is set. ``scored`` is read twice: a few columns for the fit, and
    all columns for the result.

    Conflicting or infeasible targets are approximated as closely as possible; see ``groups`` for the outcome. A group
    without a weight has a target of 0. With callable weights, each source is its own group, regardless of cardinality.
    Null sources and sources missing from a weight mapping are grouped under ``OTHER_SOURCES``. ``copies`` is the rate,
    stochastically rounded using a hash of the row and ``seed`` so that task retries are deterministic.

    Documents without tokens affect no totals but still get a rate. Duplicate rows each count and are sampled
    identically. Empty input gives empty output. Other columns are preserved unless they share an output column's name.
    """
    if not (size >= 0 and tolerance >= 0 and group_tolerance >= 0):
        raise ValueError(
            "The size and the tolerances must be numbers, and not negative"
        )
    spark = scored.sparkSession
    source = quoted_col(source_column).cast("string")
    group = _source_group(source, source_weights)
    row_hash = F.xxhash64(F.lit(seed), quoted_col(id_column), source, "n_tokens")
    initial_rate = float(min(size, max_rate))
    empty_steps_sql = "CAST(array() AS array<double>) AS steps"
    narrow_df = scored.select(
        group.alias("name"), row_hash.alias("draw"), "n_tokens", "posteriors"
    )
    source_step_sql = f"round({double_literal(_STEP_SIZE)} * (expected - target) / greatest(supply, 1), {_STEP_DECIMALS})"
    update_exprs = (
        "name",
        "supply",
        "target",
        "expected AS before",
        f"array_append(steps, {source_step_sql}) AS steps",
    )
    domain_steps: list[list[float]] = []

    with closing(IterationCheckpoint()) as doc_checkpoint, closing(
        IterationCheckpoint()
    ) as source_checkpoint:
        docs, checkpoint_step = (
            doc_checkpoint.replace(narrow_df.withColumn("rate", F.lit(initial_rate))),
            0,
        )
        baseline_df = _aggregate_tokens_by_source(docs, F.lit(1.0), len(domains))
        baseline_exprs = (
            f"expected AS {name}" for name in ("before", "supply", "target")
        )
        sources = _materialize_sources(
            baseline_df.selectExpr("*", *baseline_exprs, empty_steps_sql),
            len(domains),
            source_checkpoint,
        )
        supplies = sources.measures["by_domain"]
        token_budget, expected = size * sum(supplies), [
            supply * initial_rate for supply in supplies
        ]
        domain_targets_df = _with_targets(
            _create_domain_df(spark, domains, supply=supplies),
            domain_weights,
            token_budget,
        )
        targets = [row.target for row in domain_targets_df.collect()]
        source_targets_df = _with_targets(
            sources.frame.selectExpr("name", "expected AS supply"),
            source_weights,
            token_budget,
        )
        initial_df = source_targets_df.selectExpr(
            "*", f"supply * {double_literal(initial_rate)} AS expected", empty_steps_sql
        )
        # Reuse the size metrics, since these rows are no larger than the ones already measured.
        sources, converged = SizedTable(initial_df, sources.measures), False

        while not converged and len(domain_steps) < max_steps:
            residuals = (
                (tokens - target) / max(supply, 1)
                for tokens, target, supply in zip(expected, targets, supplies)
            )
            domain_steps.append(
                [round(_STEP_SIZE * residual, _STEP_DECIMALS) for residual in residuals]
            )
            updated_sources = sources.select(*update_exprs)
            rate = _apply_gradient_steps(
                F.col("rate"), domain_steps, F.col("steps"), checkpoint_step, max_rate
            )
            updated_docs = (
                updated_sources.attach_to(docs, ["name"], ["draw"])
                .withColumn("rate", rate)
                .select(*docs.columns)
            )
            if len(domain_steps) == checkpoint_step + _CHECKPOINT_INTERVAL:
                updated_docs = docs = doc_checkpoint.replace(updated_docs)
                checkpoint_step = len(domain_steps)
            totals_df = updated_sources.attach_to(
                _aggregate_tokens_by_source(updated_docs, F.col("rate"), len(domains)),
                ["name"],
            )
            num_files = max(1, ceil(sources.measures["bytes"] / _SOURCE_BYTES_PER_FILE))
            sources = _materialize_sources(
                totals_df.coalesce(num_files), len(domains), source_checkpoint
            )
            previous_expected, expected = expected, sources.measures["by_domain"]
            deltas = [
                abs(current - previous)
                for current, previous in zip(expected, previous_expected)
            ]
            relative_deltas = [
                delta / max(target, supply, 1)
                for delta, target, supply in zip(deltas, targets, supplies)
                if target
            ]
            total_delta = max(sum(deltas), sources.measures["moved"])
            if isnan(total_delta):
                raise ValueError("Token counts, posteriors and targets must be finite")
            converged = (
                total_delta <= tolerance * token_budget
                and max([*relative_deltas, sources.measures["most_moved"]])
                <= group_tolerance
            )
        sources = SizedTable(materialize_columns(sources.frame), sources.measures)

    group_column, steps_column, hash_column = (
        unique_column_name(scored, name) for name in ("name", "steps", "draw")
    )
    keyed_df = scored.withColumns({group_column: group, hash_column: row_hash})
    joined_df = sources.select(
        f"name AS {group_column}", f"steps AS {steps_column}"
    ).attach_to(keyed_df, [group_column], [hash_column])
    rate = _apply_gradient_steps(
        F.lit(initial_rate), domain_steps, F.col(steps_column), 0, max_rate
    )
    copies = F.floor(
        F.col("rate") + F.shiftrightunsigned(hash_column, 11) / 2**53
    ).cast("int")
    rated_df = (
        joined_df.withColumn("rate", rate)
        .withColumn("copies", copies)
        .drop(group_column, steps_column, hash_column)
    )
    domain_stats_df = _create_domain_df(
        spark, domains, supply=supplies, target=targets, expected=expected
    )
    source_stats_df = sources.frame.selectExpr(
        "'source' AS kind", *domain_stats_df.columns
    )
    return Mixture(
        rated_df,
        domain_stats_df.selectExpr("'domain' AS kind", "*").unionByName(
            source_stats_df
        ),
        converged,
    )
