"""Cleaning, tokenizing and display formatting of transcripts and tags."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from entrylens.functions.sql import string_literal_list
from entrylens.sources.schemas import TRANSCRIPT, source_column

# English weekday and month names. They indicate an entry's date but carry no information about its topic.
CALENDAR_WORDS = (
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday "
    "January February March April May June July August September October November December"
).split()

# Editor markup: link brackets and the two-character escapes \r, \t and \n. The pipe is the tag delimiter.
_TAG_MARKUP_TOKENS = ("[[", "]]", "\\r", "\\t", "\\n")


def _build_alternation_pattern(*literals: str) -> str:
    """Build a regex that matches any of ``literals``, trying them in order.

    The pattern starts with a character class of their first characters, which Java scans for several times faster
    than it evaluates an alternation at every position.
    """
    first_chars = re.escape("".join(sorted({literal[0] for literal in literals})))
    suffixes = "|".join(
        f"(?<={re.escape(literal[0])}){re.escape(literal[1:])}" for literal in literals
    )
    return f"[{first_chars}](?:{suffixes})"


TAG_MARKUP_PATTERN = _build_alternation_pattern(*_TAG_MARKUP_TOKENS)
MARKUP_PATTERN = _build_alternation_pattern("|", *_TAG_MARKUP_TOKENS)

# Captures the target name of a [[name]] or [[name|alias]] link.
LINK_TARGET_PATTERN = r"\[\[([^\[\]|]+)(?:\|[^\[\]]*)?\]\]"

# A word is a run of two or more letters, numbers or underscores in any script.
WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_]+"


def normalize_for_matching(
    field: str, noise_words: Collection[str] = CALENDAR_WORDS
) -> Column:
    """Normalize a field for matching: replace markup and noise words with spaces, and null with an empty string.

    ``noise_words`` apply only to the transcript. They are matched literally and case-sensitively, even inside words.
    """
    longest_first = sorted(filter(None, noise_words), key=len, reverse=True)
    noise_pattern = (
        _build_alternation_pattern("|", *_TAG_MARKUP_TOKENS, "[", "]", *longest_first)
        if field == TRANSCRIPT
        else MARKUP_PATTERN
    )
    return F.regexp_replace(
        F.expr(f"coalesce({source_column(field)}, '')"), noise_pattern, " "
    )


def format_for_display(field: str) -> Column:
    """Format a field for display: separate tags with commas and strip markup from the transcript."""
    if field == TRANSCRIPT:
        return F.regexp_replace(source_column(field), MARKUP_PATTERN, " ")
    return F.regexp_replace(F.expr(f"coalesce({field}, '')"), MARKUP_PATTERN, ", ")


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase words, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def remove_stop_words(column: str, stop_words: Collection[str]) -> Column:
    """Remove stop words from an array column, preserving duplicates of other words."""
    if not stop_words:
        return F.col(column)
    return F.expr(
        f"filter({column}, word -> word NOT IN ({string_literal_list(stop_words)}))"
    )


def parse_tags(column: str) -> Column:
    """Parse a pipe-delimited column into distinct, trimmed tags without markup. Null yields an empty array."""
    raw_tags = f"split(coalesce({column}, ''), '[|]')"
    tags = f"transform({raw_tags}, piece -> trim(regexp_replace(piece, r'{TAG_MARKUP_PATTERN}', '')))"
    return F.expr(f"array_distinct(array_remove({tags}, ''))")


def parse_iso_date(column: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid date in strict yyyy-MM-dd format."""
    is_well_formed = rf"{column} RLIKE r'\A\d{{4}}-\d\d-\d\d\z' AND {column} >= '0001'"
    return F.expr(f"if({is_well_formed}, try_cast({column} AS date), NULL)")
