"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much content.

The rules follow the line filters of C4 (Raffel et al., JMLR 2020) and RefinedWeb (Penedo et al., NeurIPS 2023).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from entrylens.llm.batches import text_of, with_computed_columns

_SYMBOLS = b"#*$%&|<>"
_NOISE_PUNCTUATION = b"#*$%&<>!?=_~^{}"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_SENTENCE_END_PATTERN = re.compile(r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]""")
_MENU_SEPARATORS = ("|", "•", " › ", " > ", " / ", " :: ")
# English navigation links that make up an entire line.
MENU_ITEM_PATTERN = re.compile(
    r"\W*(?:home|menu|next(?: page)?|previous(?: page)?|back to top|skip to (?:main )?content|read more"
    r"|(?:log|sign) ?(?:in|out|up)|contact us|about us|share this|page \d+ of \d+)\W*"
)
# English boilerplate phrases from site-wide notices.
BOILERPLATE_PATTERN = re.compile(
    r"all rights reserved|privacy policy|cookie policy|uses? cookies|use of cookies|terms of (?:use|service)"
    r"|enable javascript|javascript is (?:disabled|required)|lorem ipsum|subscribe to our|add to cart|click here"
)

_LINE_RULES = ("navigation", "boilerplate", "punctuation")
_QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long,
    lost_share double, clean_text string"""


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the document-level rules, followed by thresholds and patterns for the line-level rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_words_per_menu_item: int = 3
    # Longer lines that contain a boilerplate phrase are treated as prose about that topic.
    max_notice_chars: int = 160
    # Shorter lines, such as "Yes.", recur in ordinary prose.
    min_repeated_line_words: int = 4
    max_noisy_share: float = 0.1
    min_noisy_marks: int = 4
    # Both patterns are matched against the lowercased line. Replace or extend them for other languages.
    menu_item: re.Pattern[str] = MENU_ITEM_PATTERN
    notice: re.Pattern[str] = BOILERPLATE_PATTERN


def _count_chars(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _count_word_chars(data: bytes) -> int:
    return len(data.translate(None, _NON_WORD_BYTES))


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(
        min(next_start - start, 3) for start, next_start in zip(starts, starts[1:])
    )


def _first_failed_rule(line: str, is_duplicate: bool, limits: Thresholds) -> str | None:
    """Return the name of the first rule that a non-blank line fails, or None if it passes all of them."""
    match_text = line.lower() if len(line) <= limits.max_notice_chars else ""
    n_separators = sum(map(line.count, _MENU_SEPARATORS))
    is_menu = n_separators and len(
        line.split()
    ) - n_separators <= limits.max_words_per_menu_item * (n_separators + 1)
    if is_menu or limits.menu_item.fullmatch(match_text):
        return "navigation"
    if (
        limits.notice.search(match_text)
        or is_duplicate
        and len(line.split()) >= limits.min_repeated_line_words
    ):
        return "boilerplate"
    n_noise_chars = _count_chars(line.encode(), _NOISE_PUNCTUATION)
    is_noisy = (
        n_noise_chars >= limits.min_noisy_marks
        and n_noise_chars > limits.max_noisy_share * len(line)
    )
    return "punctuation" if is_noisy or not _SENTENCE_END_PATTERN.search(line) else None


def _evaluate_document(text: str, limits: Thresholds) -> tuple:
    retained_lines = []
    seen = set()
    failure_counts = Counter()
    n_dup_lines = 0
    for line in text.split("\n"):
        failed_rule = None
        if line.strip(" \t\v\f\r"):
            n_dup_lines += line in seen
            failed_rule = _first_failed_rule(line, line in seen, limits)
            seen.add(line)
        if failed_rule:
            failure_counts[failed_rule] += 1
        else:
            retained_lines.append(line)
    data = text.encode()
    clean_text = "\n".join(retained_lines)
    words = data.split()
    word_chars = _count_word_chars(data)
    n_repeat_words = _count_repeated_words(words)
    lost_share = (
        (word_chars - _count_word_chars(clean_text.encode())) / word_chars
        if failure_counts
        else 0.0
    )
    base_failed = len(
        words
    ) < limits.min_words or 100 * n_repeat_words > limits.max_repeat_percent * len(
        words
    )
    is_kept = not base_failed and lost_share <= limits.max_lost_share
    metrics = (
        len(words),
        word_chars,
        _count_chars(data, _SYMBOLS),
        n_dup_lines,
        n_repeat_words,
    )
    return (
        *metrics,
        base_failed,
        is_kept,
        *(failure_counts[rule] for rule in _LINE_RULES),
        lost_share,
        clean_text,
    )


def clean_lines(
    docs: DataFrame, limits: Thresholds = Thresholds(), text_column: str = "text"
) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to each document, without a shuffle.

    A line is removed by the first rule it fails, and counted in ``n_<rule>_lines``:

    - *navigation*: short items between separators, or a standalone link such as "Back to top";
    - *boilerplate*: a short cookie, JavaScript or legal notice, or a duplicate of an earlier line;
    - *punctuation*: no sentence-ending punctuation, or too many symbols such as ``#`` and ``!``.

    ``lost_share`` is the fraction of word characters removed. A document is ``kept`` unless that fraction is too high
    or ``base_failed`` is set, meaning the original text has too few words or too many words in repeated trigrams.

    Blank lines are preserved, and a text with no failing lines is returned unchanged. Null text is treated as empty
    and rejected. Texts are never truncated, duplicate rows get the same result, and empty input gives empty output.
    Input columns are preserved unless their names collide with an output column.
    """
    return with_computed_columns(
        docs,
        [text_of(text_column)],
        partial(_evaluate_document, limits=limits),
        _QUALITY_SCHEMA,
    )
