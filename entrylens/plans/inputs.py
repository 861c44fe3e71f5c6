"""Derived inputs shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from entrylens.functions.text import CALENDAR_WORDS
from entrylens.operators.cards import displayed
from entrylens.operators.emotions import EntryScores, pivot_profiles
from entrylens.operators.skew import SizedTable
from entrylens.operators.tfidf import Corpus
from entrylens.sources.archive import Archive
from entrylens.sources.schemas import FIELDS, TEXT_COLUMNS, source_column


def fit_corpus(
    archive: Archive,
    fields: Sequence[str] = FIELDS,
    extra_columns: Sequence[str] = (),
    stop_words: Collection[str] | None = None,
    noise_words: Collection[str] = CALENDAR_WORDS,
) -> Corpus:
    """Fit TF-IDF weights on the given ``fields`` of all entries, retaining ``extra_columns`` in the term counts."""
    entries = archive.entries(*extra_columns, *map(source_column, fields))
    resolved_stop_words = archive.stop_words() if stop_words is None else stop_words
    return Corpus.fit(
        entries,
        resolved_stop_words,
        fields,
        ("internal_id", *extra_columns),
        noise_words,
    )


def load_entry_ids(archive: Archive) -> SizedTable:
    return SizedTable.of(archive.entries())


def load_display_entries(archive: Archive) -> DataFrame:
    return displayed(archive.entries(*TEXT_COLUMNS))


def load_entry_scores(archive: Archive) -> EntryScores:
    return EntryScores.of(archive.entry_rows(), archive.emotion_scores())


def build_wide_profiles(archive: Archive) -> DataFrame:
    """Return one row per scored entry, with ``internal_id`` and a column for each emotion category."""
    return (
        load_entry_scores(archive)
        .profiles(archive.emotion_categories())
        .drop("score_rows")
    )


def load_display_profiles(archive: Archive) -> DataFrame:
    """Load the archive's published profiles in wide format, or compute them if none have been published."""
    stored_profiles = archive.stored_profiles()
    return (
        build_wide_profiles(archive)
        if stored_profiles is None
        else pivot_profiles(stored_profiles)
    )
