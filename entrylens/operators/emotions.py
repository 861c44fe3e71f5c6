"""Aggregate an external scorer's fine-grained emotion scores into eight scaled categories per entry.

Scores stay in wide format (one row per entry) until output, which shuffles far less data than one row per emotion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.checkpoints import materialize_with_metrics
from entrylens.functions.sql import (
    array_expr,
    double_array,
    double_literal,
    sql_to_columns,
    identifier,
    array_sum,
    string_array,
    string_literal_list,
)

# The categories in chart order, mapped to their wide profile columns, and the weights of those that are scaled down.
CATEGORY_COLUMNS = {
    "Joy-Gratitude": "joy_gratitude",
    "Excitement": "excitement",
    "Neutral": "neutral",
    "Anger": "anger",
    "Sad": "sad",
    "Fear": "fear",
    "Satisfaction": "satisfaction",
    "Hope": "hope",
}
CATEGORY_WEIGHTS = {"Satisfaction": 0.75}

CATEGORIES = tuple(CATEGORY_COLUMNS)
PROFILE_COLUMNS = tuple(CATEGORY_COLUMNS.values())
PROFILE_ARRAY = array_expr(PROFILE_COLUMNS)
IS_COMPLETE_PROFILE = f"({' + '.join(PROFILE_COLUMNS)} IS NOT NULL)"


@dataclass(frozen=True)
class ChartConfig:
    """Display ``order`` and ``weights`` of the chart categories. Categories without a weight are drawn at full size."""

    order: Sequence[str]
    weights: Mapping[str, float]

    @classmethod
    def of(
        cls, order: Sequence[str] = CATEGORIES, weights: Sequence[float] | None = None
    ) -> ChartConfig:
        """Build a config with one weight per category in ``order``, or ``CATEGORY_WEIGHTS`` if none are given."""
        if sorted(order) != sorted(CATEGORIES):
            raise ValueError(
                f"order must hold each of {', '.join(CATEGORIES)} once, not {order!r}"
            )
        return cls(
            order,
            (
                CATEGORY_WEIGHTS
                if weights is None
                else dict(zip(order, weights, strict=True))
            ),
        )

    def weighted(self, profiles: DataFrame) -> DataFrame:
        """Multiply the values of unweighted wide profiles by the category weights."""
        column_weights = {
            CATEGORY_COLUMNS[category]: weight
            for category, weight in self.weights.items()
        }
        return profiles.withColumns(
            {
                column: F.col(column) * weight
                for column, weight in column_weights.items()
            }
        )


STANDARD_CHART = ChartConfig.of()
UNWEIGHTED_CHART = ChartConfig(CATEGORIES, {})


@dataclass(frozen=True)
class ValueRange:
    """The minimum and maximum of a column; both are None if it has no non-null values."""

    low: float | None
    high: float | None

    @property
    def varies(self) -> bool:
        return self.low != self.high

    def scaled(self, expr: str) -> str:
        """Return SQL that min-max scales ``expr`` to [0, 1], or maps it to 0 if the column is constant."""
        if not self.varies:
            return f"if({expr} IS NULL, NULL, 0D)"
        return f"(({expr} - {double_literal(self.low)}) / {double_literal(self.high - self.low)})"


def _materialize_with_ranges(
    df: DataFrame, exprs: Sequence[str]
) -> tuple[DataFrame, list[ValueRange]]:
    materialized, metrics = materialize_with_metrics(
        df,
        lows=array_expr(f"min({expr})" for expr in exprs),
        highs=array_expr(f"max({expr})" for expr in exprs),
    )
    return materialized, list(map(ValueRange, metrics["lows"], metrics["highs"]))


def get_emotion_columns(scores: DataFrame) -> list[str]:
    return [name for name in scores.columns if name != "uuid"]


def _finite_or_null(score: str) -> str:
    """Return SQL that replaces a NaN or infinite score with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({score}) < double('inf'), {score}, NULL)"


def unpivot_scores(
    scores: DataFrame, category_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Unpivot the scorer's table to ``uuid``, ``emotion``, ``score`` and the ``category`` from ``category_map``."""
    emotions = get_emotion_columns(scores)
    exploded = scores.selectExpr(
        "uuid", f"posexplode({array_expr(map(identifier, emotions))}) AS (place, cell)"
    )
    return exploded.selectExpr(
        "uuid",
        f"{string_array(emotions)}[place] AS emotion",
        f"{_finite_or_null('cell')} AS score",
        f"{string_array(map((category_map or {}).get, emotions))}[place] AS category",
    )


def _aggregate_by_uuid(
    rows: DataFrame, row_count_expr: str, emotion_count: int, **templates: str
) -> DataFrame:
    """Aggregate by ``uuid`` into one array column per SQL template, substituting each emotion's index for ``{}``."""
    arrays = (
        f"{array_expr(map(sql.format, range(emotion_count)))} AS {name}"
        for name, sql in templates.items()
    )
    return rows.groupBy("uuid").agg(
        *sql_to_columns(f"{row_count_expr} AS score_rows", *arrays)
    )


def compute_score_totals(scores: DataFrame) -> DataFrame:
    """Return each uuid's ``score_rows`` and the per-emotion ``sums``, ``counts`` and ``highs`` of its finite scores."""
    score_exprs = [
        f"{_finite_or_null(identifier(name))} AS score_{i}"
        for i, name in enumerate(get_emotion_columns(scores))
    ]
    valid_scores = scores.where("uuid IS NOT NULL").selectExpr("uuid", *score_exprs)
    aggregates = {
        "sums": "sum(score_{})",
        "counts": "count(score_{})",
        "highs": "max(score_{})",
    }
    return _aggregate_by_uuid(valid_scores, "count(1)", len(score_exprs), **aggregates)


def merge_totals(totals: DataFrame, emotion_count: int) -> DataFrame:
    """Merge the ``compute_score_totals`` results of multiple deliveries."""
    aggregates = {
        "sums": "sum(sums[{}])",
        "counts": "sum(counts[{}])",
        "highs": "max(highs[{}])",
    }
    return _aggregate_by_uuid(totals, "sum(score_rows)", emotion_count, **aggregates)


def resolve_uuid_owners(entry_rows: DataFrame) -> DataFrame:
    """Map each uuid to the entry that receives its scores: the one with the highest id."""
    return (
        entry_rows.where("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(F.expr("max(internal_id) AS internal_id"))
    )


def collect_category_mapping(
    categories: DataFrame, emotions: Sequence[str]
) -> dict[str, str]:
    """Return the emotion-to-category mapping, filtered so that at most one row per score column is collected."""
    return dict(
        categories.where(f"emotion IN ({string_literal_list(emotions)})")
        .select("emotion", "category")
        .collect()
    )


@dataclass(frozen=True)
class EntryScores:
    """One row per scored entry, with ``internal_id``, ``score_rows`` and a ``raw`` array of per-emotion mean scores."""

    frame: DataFrame
    emotions: Sequence[str]
    ranges: Sequence[ValueRange]

    @classmethod
    def of(cls, entry_rows: DataFrame, scores: DataFrame) -> EntryScores:
        return cls.from_totals(
            resolve_uuid_owners(entry_rows),
            compute_score_totals(scores),
            get_emotion_columns(scores),
        )

    @classmethod
    def from_totals(
        cls, owners: DataFrame, totals: DataFrame, emotions: Sequence[str]
    ) -> EntryScores:
        """Compute each entry's mean scores from totals. Both inputs are unique by uuid, so the join has no key skew."""
        # If all scores are equal, use that score as the mean to avoid floating-point error from the sum.
        all_equal = f"abs(total / counts[i] - highs[i]) <= (counts[i] - 1) * {double_literal(2**-53)} * abs(highs[i])"
        means = f"transform(sums, (total, i) -> if(counts[i] = 0 OR {all_equal}, highs[i], total / counts[i])) AS raw"
        joined = totals.join(owners, "uuid").selectExpr(
            "internal_id", "score_rows", means
        )
        df, ranges = _materialize_with_ranges(
            joined, [f"raw[{i}]" for i in range(len(emotions))]
        )
        return cls(df, emotions, ranges)

    def _scaled(self, index_expr: str) -> str:
        """Return SQL that min-max scales ``raw[index_expr]`` across all entries; null for a constant emotion."""
        minimums = double_array(bounds.low for bounds in self.ranges)
        spans = double_array(
            bounds.high - bounds.low if bounds.varies else None
            for bounds in self.ranges
        )
        return f"(raw[{index_expr}] - {minimums}[{index_expr}]) / {spans}[{index_expr}]"

    def _places(self, categories: DataFrame) -> list[list[int]]:
        """Return the ``raw`` indices of each category's non-constant emotions, sorted by emotion name."""
        category_map = collect_category_mapping(categories, self.emotions)
        non_constant = sorted(
            (name, i) for i, name in enumerate(self.emotions) if self.ranges[i].varies
        )
        return [
            [i for name, i in non_constant if category_map.get(name) == category]
            for category in CATEGORIES
        ]

    def normalized(self) -> DataFrame:
        """Return one row per entry and ``emotion``, with ``raw_score`` and ``scaled_score``."""
        return self.frame.selectExpr(
            "*", "posexplode(raw) AS (place, raw_score)"
        ).selectExpr(
            "internal_id",
            f"{string_array(self.emotions)}[place] AS emotion",
            "raw_score",
            f"{self._scaled('place')} AS scaled_score",
        )

    def category_means(self, categories: DataFrame) -> DataFrame:
        """Return the count and mean of the scaled scores, and the top emotion, per entry and ``category``."""
        category_structs = ", ".join(
            f"struct('{category}', CAST({array_expr(map(str, indices))} AS array<int>))"
            for category, indices in zip(CATEGORIES, self._places(categories))
        )
        top_index = "get(places, CAST(array_position(compared, array_max(compared)) AS int) - 1)"
        return (
            self.frame.selectExpr(
                "*", f"inline(array({category_structs})) AS (category, places)"
            )
            .selectExpr(
                "*", f"transform(places, place -> {self._scaled('place')}) AS scores"
            )
            .selectExpr(
                "*",
                "transform(scores, score -> floor(score * 1e9 + 0.5D)) AS compared",
                "array_compact(scores) AS present",
            )
            .selectExpr(
                "internal_id",
                "category",
                "size(present) AS emotion_count",
                f"try_divide({array_sum('present')}, size(present)) AS mean_score",
                f"{string_array(self.emotions)}[{top_index}] AS top_emotion",
            )
        )

    def _mean(self, indices: Sequence[int]) -> str:
        scaled = [self.ranges[i].scaled(f"raw[{i}]") for i in indices]
        total = " + ".join(["0D", *(f"coalesce({score}, 0)" for score in scaled)])
        count = " + ".join(["0D", *(f"double(raw[{i}] IS NOT NULL)" for i in indices)])
        return f"try_divide({total}, {count})"

    def profiles(
        self, categories: DataFrame, chart: ChartConfig = STANDARD_CHART
    ) -> DataFrame:
        """Build wide profiles: ``internal_id``, ``score_rows`` and a column per category, scaled across all entries."""
        means = (
            f"{self._mean(indices)} AS {name}"
            for name, indices in zip(PROFILE_COLUMNS, self._places(categories))
        )
        df, ranges = _materialize_with_ranges(
            self.frame.selectExpr("internal_id", "score_rows", *means), PROFILE_COLUMNS
        )
        scaled_exprs = (
            f"{bounds.scaled(column)} AS {column}"
            for column, bounds in zip(PROFILE_COLUMNS, ranges)
        )
        return chart.weighted(df.selectExpr("internal_id", "score_rows", *scaled_exprs))


def _category_structs_sql(chart: ChartConfig) -> str:
    return array_expr(
        f"named_struct('category', '{category}', 'position', {position}, 'value', {CATEGORY_COLUMNS[category]})"
        for position, category in enumerate(chart.order, 1)
    )


def unpivot_profiles(
    profiles: DataFrame, *keys: str, chart: ChartConfig = STANDARD_CHART
) -> DataFrame:
    """Unpivot each wide profile into eight rows of ``keys``, ``category``, 1-based ``position`` and ``value``."""
    return profiles.selectExpr(*keys, f"inline({_category_structs_sql(chart)})")


def pivot_profiles(profiles: DataFrame) -> DataFrame:
    """Pivot long profiles to one row per entry, with a column per category."""
    agg_exprs = (
        f"max(if(category = '{category}', value, NULL)) AS {name}"
        for category, name in CATEGORY_COLUMNS.items()
    )
    return profiles.groupBy("internal_id").agg(*sql_to_columns(*agg_exprs))


def get_top_category(profiles: DataFrame, chart: ChartConfig) -> DataFrame:
    """Return each unweighted wide profile's top ``category`` under the ``chart`` weights; chart order breaks ties."""
    rounded_values = "transform(cells, cell -> round(cell.value, 9))"
    top_expr = f"get(cells, int(array_position({rounded_values}, array_max({rounded_values}))) - 1) AS leader"
    weighted = chart.weighted(profiles).selectExpr(
        "internal_id", f"{_category_structs_sql(chart)} AS cells"
    )
    return weighted.selectExpr("internal_id", top_expr).select(
        "internal_id", "leader.*"
    )


def get_complete_profile_points(profiles: DataFrame) -> DataFrame:
    """Return ``internal_id`` and a ``point`` array of category values for the entries that have all eight."""
    return profiles.where(IS_COMPLETE_PROFILE).selectExpr(
        "internal_id", f"{PROFILE_ARRAY} AS point"
    )


def summarize_profiles(
    profiles: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Apply the named aggregate functions to each category, returning one row per group and ``category``."""

    def build_summary_struct(category: str, column: str) -> str:
        fields = ", ".join(
            f"{function}({column}) AS {name}" for name, function in aggregates.items()
        )
        return f"struct('{category}' AS category, {fields})"

    structs = ", ".join(
        build_summary_struct(category, column)
        for category, column in CATEGORY_COLUMNS.items()
    )
    return (
        profiles.groupBy(*keys)
        .agg(F.expr(f"array({structs}) AS cells"))
        .selectExpr(*keys, "inline(cells)")
    )
