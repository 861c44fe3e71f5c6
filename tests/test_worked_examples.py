"""Tests against hand-computed results, using synthetic names and texts."""

import pytest

from entrylens.operators.emotions import CATEGORIES
from entrylens.operators.similarity.percentiles import quantile_to_rank
from entrylens.plans import browsing, emotions, ingestion, terms
from entrylens.sources.schemas import NEIGHBOR_COLUMNS
from tests.archives import write_archive

TWELVE_ENTRIES = [
    ("Ada Stone|Ben Reed", "river ferry crossing"),
    ("Ada Stone", "letter home"),
    ("Ada Stone", "letter school"),
    ("Ben Reed|Cy Marsh", "school meeting"),
    ("Cy Marsh", "meeting hall"),
    ("Dee Frost", "snow storm"),
    (None, "Monday river ferry crossing"),
    ("", "river ferry broke"),
    ("J|the", "wheat harvest [[barn]]"),
    (None, "wheat harvest river"),
    ("Ada Reed", "letter river"),
    ("Ben Stone|Cy Marsh", None),
]


def write_archive_from_entries(archive_dir, entries):
    rows = [
        {"internal_id": i, "people": tags, "text_only_transcript": text}
        for i, (tags, text) in enumerate(entries, 1)
    ]
    return write_archive(archive_dir, journal_entries=rows)


def collect_neighbor_lists(df):
    return {
        row.internal_id: [row[column] for column in NEIGHBOR_COLUMNS]
        for row in df.collect()
    }


def test_cleaning_and_tokenizing(spark, tmp_path):
    archive = write_archive_from_entries(
        tmp_path,
        [("O'Neil J. Éauê 1847 a_b well-known", "Mayor Augusta may\\n[x]\nMAY")],
    )
    assert (
        terms.clean_entries(spark, archive).first().text_transcript
        == " or  a may  x \nMAY"
    )
    actual = {
        row.term
        for row in terms.tfidf_vectors(spark, archive)
        .where("field = 'people'")
        .collect()
    }
    assert actual == {"neil", "éauê", "1847", "a_b", "well", "known"}


def test_emotion_profiles(spark, tmp_path):
    emotion_names = (
        "repose",
        "heart's ease",
        "fury",
        "spite",
        "zeal",
        "Surprise (glad)",
        "glee",
    )
    scores = [
        (0.1, 0.8, 0.9, 0.4, 0, 1, 0.2),
        (0.3, 0.2, 0.1, 0.4, 1, 0, None),
        (0.5, 0.8, 0.5, 0.4, 0.5, 0.5, 0.6),
    ]
    archive = write_archive(
        tmp_path,
        journal_entries=[{"internal_id": i, "uuid": str(i)} for i in range(3)],
        emotion_scores=[
            {"uuid": str(i), **dict(zip(emotion_names, row))}
            for i, row in enumerate(scores)
        ],
    )
    values_by_category = {}
    for row in (
        emotions.emotion_profiles(spark, archive).orderBy("internal_id").collect()
    ):
        values_by_category.setdefault(row.category, []).append(row.value)
    assert values_by_category["Joy-Gratitude"] == [0, None, 1]
    assert values_by_category["Anger"] == pytest.approx([1, 0, 0.5])
    assert values_by_category["Excitement"] == [0, 0, 0]
    assert values_by_category["Satisfaction"] == pytest.approx([0.25, 0, 0.75])
    assert values_by_category["Hope"] == [None] * 3


def test_record_statuses(spark, tmp_path):
    delimiters = "," * 16
    expected = {
        f'12{delimiters}"a, ""b""\n\\"': "ok",
        f"Internal ID{delimiters}": "header",
        "": "blank",
        f'12{delimiters}"cut off': "malformed",
        f'12{delimiters}stray"quote': "malformed",
        f"12{delimiters},": "malformed",
        f"-12{delimiters}": "bad_id",
        f"{2**63}{delimiters}": "bad_id",
    }
    records = [
        {"record_id": i, "file_name": "a.csv", "record_text": text}
        for i, text in enumerate(expected)
    ]
    archive = write_archive(tmp_path, export_records=records)
    parsed_df = ingestion.ingest_export_records(spark, archive).orderBy("record_id")
    assert [row.status for row in parsed_df.collect()] == list(expected.values())
    assert parsed_df.first().topics == 'a, "b"\n\\'


@pytest.mark.parametrize(
    ("entries", "quantile", "rank"),
    [(12, 0.75, 4), (1, 0.75, 1), (6, 0.9, 1), (46, 0.7, 14), (5, 0, 5)],
)
def test_quantile_to_rank_uses_exact_arithmetic(entries, quantile, rank):
    assert quantile_to_rank(entries, quantile) == rank


def write_scored_archive(archive_dir, parents=(), **scores):
    """Write an archive with sequential entry IDs starting at 1 and the given score column for each emotion."""
    rows = [
        {"uuid": f"u{i}", **dict(zip(scores, values))}
        for i, values in enumerate(zip(*scores.values()), 1)
    ]
    parent_by_id = dict(enumerate(parents, 1))
    entries = [
        {"internal_id": i, "uuid": f"u{i}", "parent_id": parent_by_id.get(i)}
        for i in range(1, len(rows) + 1)
    ]
    return write_archive(archive_dir, journal_entries=entries, emotion_scores=rows)


def test_tag_variants_do_not_merge_different_numbers_or_initials(spark, tmp_path):
    canonical = "Ward 1|John A. Smith|Mary K. Reed|St. Ives|Company A"
    candidates = (
        "Ward 2|John B. Smith|John Smith|JOHN A SMITH|Mary Reed|st ives|Company"
    )
    df = browsing.tag_variants(
        spark,
        write_archive_from_entries(
            tmp_path, [(canonical, ""), (canonical, ""), (candidates, "")]
        ),
    )
    expected = {
        "JOHN A SMITH": "John A. Smith",
        "Mary Reed": "Mary K. Reed",
        "st ives": "St. Ives",
    }
    assert dict(df.select("tag", "usual_tag").collect()) == expected


def test_correlation_is_defined_for_low_variance_and_null_for_constant_scores(
    spark, tmp_path
):
    glee = [0, 0.9, 0.9000001, 0.9000002, 0.9000003]
    zeal = [None, 0.1, 0.2, 0.3, 0.4]
    archive = write_scored_archive(
        tmp_path, glee=glee, zeal=zeal, fury=[0.7, 0.1, 0.1, 0.1, 0.1]
    )
    correlations = {
        row[:2]: row[2:4]
        for row in emotions.emotion_correlations(spark, archive).collect()
    }
    assert correlations["glee", "zeal"] == (4, pytest.approx(1))
    assert (correlations["fury", "zeal"], correlations["dread", "zeal"]) == (
        (4, None),
        (0, None),
    )


def test_untagged_mentions_reports_known_tags_missing_from_entry(spark, tmp_path):
    text = "[[Ada Stone|Ada]] met [[Ben Reed]], [[Nobody]] and [[ Ada Stone ]]"
    archive = write_archive_from_entries(
        tmp_path, [("Ada Stone", "[[Ada Stone]]"), ("Ben Reed", text)]
    )
    mentions_df = browsing.untagged_mentions(spark, archive).select(
        "internal_id", "facet", "tag", "mentions"
    )
    assert mentions_df.collect() == [(2, "people", "Ada Stone", 2)]


def test_document_profiles_aggregate_scored_pages(spark, tmp_path):
    archive = write_scored_archive(
        tmp_path, parents=[7, 7, 7, 8, None], fury=[0.0, 0.2, None, 0.6, 0.8]
    )
    anger_df = emotions.document_emotion_profiles(spark, archive).where(
        "category = 'Anger'"
    )
    assert [tuple(row) for row in sorted(anger_df.drop("category").collect())] == [
        pytest.approx((7, 2, 0.125, 0.25)),
        pytest.approx((8, 1, 0.75, 0.75)),
    ]


def test_categories_can_be_reordered_and_reweighted(spark, tmp_path):
    archive = write_scored_archive(tmp_path, trust=[0.0, 1.0], repose=[0.0, 1.0])
    profiles_df = emotions.emotion_profiles(
        spark, archive, order=CATEGORIES[::-1], weights=[0.5, 2, 1, 1, 1, 1, 1, 1]
    )
    assert sorted(profiles_df.where("value > 0").collect()) == [
        (2, "Hope", 1, 0.5),
        (2, "Satisfaction", 2, 2.0),
    ]
    with pytest.raises(ValueError):
        emotions.emotion_profiles(spark, archive, order=CATEGORIES[1:])


def test_noise_words_match_literally_and_longest_first(spark, tmp_path):
    archive = write_archive_from_entries(tmp_path, [("", "Monday a.m. arms Mrs. Reed")])
    cleaned_df = terms.clean_entries(spark, archive, ["a.m.", "Mr", "Mrs.", ""])
    assert cleaned_df.first().text_transcript == "Monday   arms   Reed"


def collect_people_lists(df):
    return collect_neighbor_lists(df.where("facet = 'people'"))
