"""Jobs that build and analyze emotion profiles from raw emotion scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from entrylens.checkpoints import resolve_output_path
from entrylens.functions.sql import array_expr, double_array, sql_to_columns
from entrylens.functions.text import parse_iso_date
from entrylens.operators import emotions, tags
from entrylens.operators.cards import displayed
from entrylens.operators.emotions import (
    CATEGORIES,
    PROFILE_COLUMNS,
    STANDARD_CHART,
    ChartConfig,
    EntryScores,
)
from entrylens.operators.learning import statistics
from entrylens.operators.recommender import DISPLAYED_MATCH_COUNT
from entrylens.operators.similarity import points
from entrylens.operators.skew import SizedTable, top_k_per_group
from entrylens.plans.inputs import load_entry_scores, build_wide_profiles
from entrylens.sources import archive as tables
from entrylens.sources import csv_files, sheets, versions
from entrylens.sources.archive import Archive
from entrylens.sources.schemas import FACETS, FIELDS, TEXT_COLUMNS

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def build_emotion_profiles(
    spark: SparkSession,
    entries_path: str,
    scores_path: str,
    categories_path: str,
    table: str,
    chart: ChartConfig = STANDARD_CHART,
) -> DataFrame:
    """Build long-format profiles from three Parquet or CSV inputs and replace the CSV table at ``table``."""
    scores = EntryScores.of(
        tables.read_raw_entries(spark, entries_path),
        tables.read_emotion_scores(spark, scores_path),
    )
    wide_profiles = scores.profiles(
        tables.read_emotion_categories(spark, categories_path), chart
    )
    long_profiles = emotions.unpivot_profiles(wide_profiles, "internal_id", chart=chart)
    with versions.new_version(spark, table) as version_dir:
        csv_files.write_csv(long_profiles, version_dir)
    return long_profiles


def emotion_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    order: Sequence[str] = CATEGORIES,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Aggregate raw emotion scores into eight scaled, ordered categories per entry and write them as CSV.

    ``weights`` are multipliers for the categories in ``order``. By default, Satisfaction is weighted by 0.75.
    """
    paths = map(
        Archive(spark, input_dir).path,
        ("journal_entries", "emotion_scores", "emotion_categories"),
    )
    table = resolve_output_path(spark, output_dir, tables.EMOTION_PROFILES)
    return build_emotion_profiles(spark, *paths, table, ChartConfig.of(order, weights))


def leading_emotions(
    spark: SparkSession,
    input_dir: str,
    order: Sequence[str] = tuple(sorted(CATEGORIES)),
    weights: Sequence[float] = (1,) * len(CATEGORIES),
) -> DataFrame:
    """Return each entry's top category under the standard chart config and under a trial ``order`` and ``weights``."""
    archive = Archive(spark, input_dir)
    profiles = load_entry_scores(archive).profiles(
        archive.emotion_categories(), emotions.UNWEIGHTED_CHART
    )
    standard, trial = (
        emotions.get_top_category(profiles, chart).selectExpr(
            f"'{setting}' AS setting", "*"
        )
        for setting, chart in (
            ("standard", STANDARD_CHART),
            ("trial", ChartConfig.of(order, weights)),
        )
    )
    return standard.unionByName(trial)


def load_emotion_csv(
    spark: SparkSession, scores_path: str, categories_path: str, table: str
) -> DataFrame:
    """Unpivot the scorer's wide CSV files into a Parquet ``table`` of scores labelled with their category."""
    scores = csv_files.read_emotion_scores(spark, scores_path)
    categories = csv_files.read_emotion_categories(spark, categories_path)
    category_mapping = emotions.collect_category_mapping(
        categories, emotions.get_emotion_columns(scores)
    )
    return versions.publish(emotions.unpivot_scores(scores, category_mapping), table)


def profile_sheets_roundtrip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    entries_per_sheet: int = 1000,
) -> DataFrame:
    """Export the profiles as CSV sheets with one column per entry, then read them back."""
    with versions.new_version(
        spark, resolve_output_path(spark, output_dir, "profile_sheets")
    ) as version_dir:
        sheets.write_sheets(
            build_wide_profiles(Archive(spark, input_dir)),
            version_dir,
            entries_per_sheet,
        )
    return sheets.read_sheets(spark, version_dir)


def normalize_emotions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each entry's emotion scores in long format, min-max scaled per emotion across all entries."""
    return load_entry_scores(Archive(spark, input_dir)).normalized()


def category_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean score, emotion count and top emotion for each entry and category."""
    archive = Archive(spark, input_dir)
    return load_entry_scores(archive).category_means(archive.emotion_categories())


def closest_by_emotion(
    spark: SparkSession, input_dir: str, k: int = DISPLAYED_MATCH_COUNT
) -> DataFrame:
    """Find the ``k`` nearest neighbors by emotion profile for each entry with a complete profile."""
    return points.nearest_others(
        emotions.get_complete_profile_points(
            build_wide_profiles(Archive(spark, input_dir))
        ),
        k,
    )


def tag_emotion_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean emotion profile of the entries tagged with each person, place and topic."""
    archive = Archive(spark, input_dir)
    tag_profiles = tags.explode_tags(
        archive.entries(*FACETS).join(build_wide_profiles(archive), "internal_id"),
        *PROFILE_COLUMNS,
    )
    return emotions.summarize_profiles(
        tag_profiles, tags.TAG_KEY, entry_count="count", mean_value="avg"
    )


def document_emotion_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean and maximum of each category over the scored pages of each journal or letter."""
    archive = Archive(spark, input_dir)
    page_profiles = (
        archive.entries("parent_id")
        .where("parent_id IS NOT NULL")
        .join(build_wide_profiles(archive), "internal_id")
    )
    return emotions.summarize_profiles(
        page_profiles,
        ["parent_id"],
        entry_count="count",
        mean_value="avg",
        max_value="max",
    )


def emotion_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly mean and maximum of each category, grouping entries without a valid date as ``undated``."""
    archive = Archive(spark, input_dir)
    entry_months = (
        archive.entries("first_date")
        .withColumn("written", parse_iso_date("first_date"))
        .selectExpr(
            "internal_id",
            "if(written IS NULL, 'undated', left(first_date, 7)) AS entry_month",
        )
    )
    profiles_with_month = entry_months.join(build_wide_profiles(archive), "internal_id")
    return emotions.summarize_profiles(
        profiles_with_month,
        ["entry_month"],
        entry_count="count",
        mean_value="avg",
        max_value="max",
    )


def top_entries_per_category(
    spark: SparkSession, input_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-scoring entries per emotion category, with their text formatted for display."""
    archive = Archive(spark, input_dir)
    scores = emotions.unpivot_profiles(
        build_wide_profiles(archive), "internal_id"
    ).where("value IS NOT NULL")
    rounded_scores = scores.selectExpr(
        "category", "internal_id", "round(value, 9) AS value"
    )
    top_k = SizedTable.of(
        top_k_per_group(
            rounded_scores, ["category"], "value DESC, internal_id", k, "entry_rank"
        )
    )
    # Semi-join on the top-k IDs first to avoid shuffling the other transcripts.
    entry_rows = top_k.select("internal_id").attach_to(
        archive.entry_rows(), ["internal_id"], ["internal_id"], "left_semi"
    )
    top_entries = top_k.frame.join(
        displayed(tables.deduplicate_entries(entry_rows, *TEXT_COLUMNS)), "internal_id"
    )
    return top_entries.select("category", "entry_rank", "internal_id", "value", *FIELDS)


def emotion_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise emotion correlations and flag same-category pairs, to help validate the category mapping."""
    archive = Archive(spark, input_dir)
    return statistics.compute_emotion_correlations(
        load_entry_scores(archive), archive.emotion_categories()
    )


def approx_emotion_quantiles(
    spark: SparkSession, input_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of each emotion's raw scores, to reveal outliers that would distort min-max scaling."""
    percents_sql = array_expr(map(str, percents))
    probabilities_sql = double_array(percent / 100 for percent in percents)
    # The aggregates ignore this all-null row, but it keeps every emotion in the output when the table is empty.
    null_row = spark.sql("SELECT NULL AS uuid")
    return (
        emotions.unpivot_scores(
            Archive(spark, input_dir)
            .emotion_scores()
            .unionByName(null_row, allowMissingColumns=True)
        )
        .groupBy("emotion")
        .agg(
            *sql_to_columns(
                f"percentile_approx(score, {probabilities_sql}, {_SKETCH_ACCURACY}) AS estimates",
                "count(score) AS value_count",
                "min(score) AS min_score",
                "max(score) AS max_score",
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip({percents_sql}, coalesce(estimates, array()))) AS (quantile_percent, estimate)",
        )
        .select(
            "emotion",
            "quantile_percent",
            "estimate",
            "value_count",
            "min_score",
            "max_score",
        )
    )
