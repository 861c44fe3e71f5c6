import random
import re
from collections import Counter

import pytest

from entrylens.llm.quality_rules import (
    MENU_ITEM_PATTERN,
    BOILERPLATE_PATTERN,
    Thresholds,
    clean_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    generate_prose,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigram_counts = Counter(
        tuple(words[start : start + 3]) for start in range(len(words) - 2)
    )
    repeat_starts = [
        start
        for start in range(len(words) - 2)
        if trigram_counts[tuple(words[start : start + 3])] > 1
    ]
    num_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_quality_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1),
        "a b c d a b c e\n#<x>\n#<x>\n \n ",
        f"{generate_prose(2)}\n{generate_prose(2)}",
        generate_prose(3, 49),
    ]
    rows = collect_by_id(clean_lines(make_documents_from_texts(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id][2:8] == plain_measures(text or "")
        assert rows[doc_id].kept == (text == generate_prose(1))


@pytest.mark.parametrize(
    "rule, line",
    [
        ("navigation", "Home | Our products | Help."),
        ("navigation", "» Back to top."),
        ("boilerplate", "This site uses cookies."),
        ("boilerplate", generate_prose(1).split("\n")[0]),
        ("punctuation", "a heading without an end"),
        ("punctuation", "BUY!! THIS!! NOW!!"),
    ],
)
def test_removes_failing_line_and_keeps_document(spark, rule, line):
    row = clean_lines(
        make_documents_from_texts(
            spark, [f"{generate_prose(1)}\n{line}\n\n{generate_prose(2)}"]
        )
    ).first()
    assert row.clean_text == f"{generate_prose(1)}\n\n{generate_prose(2)}"
    assert row.kept and row[f"n_{rule}_lines"] == 1
    assert row.lost_share == pytest.approx(len(line.replace(" ", "")) / row.word_chars)


def test_rejects_document_exceeding_max_lost_share(spark):
    docs = make_documents_from_texts(
        spark, [f"{generate_prose(1, 20)}\n{generate_prose(2).replace(' ', ' | ')}"]
    )
    row = clean_lines(docs).first()
    assert not row.base_failed and not row.kept
    assert clean_lines(docs, Thresholds(max_lost_share=0.9)).first().kept


def test_clean_text_is_unchanged(spark):
    texts = [
        generate_prose(4),
        generate_prose(5).replace("\n", "\r\n"),
        f"Yes.\n{generate_prose(6)}\nYes.",
        "我们走吧。" + generate_prose(7),
    ]
    assert all(
        row.kept and row.clean_text == row.text
        for row in clean_lines(make_documents_from_texts(spark, texts)).collect()
    )


def plain_verdict(text):
    """Apply the default rules and return the cleaned text and whether the document is kept."""
    lines, kept_lines = text.split("\n"), []
    for line_index, line in enumerate(lines):
        words, short_line = line.split(), line.lower() * (len(line) <= 160)
        separators, symbols = re.findall(r"[|•]| (?:[›>/]|::) ", line), re.findall(
            r"[#*$%&<>!?=_~^{}]", line
        )
        violations = (
            separators and len(words) <= 4 * len(separators) + 3,
            MENU_ITEM_PATTERN.fullmatch(short_line)
            or BOILERPLATE_PATTERN.search(short_line),
            line in lines[:line_index] and len(words) >= 4,
            len(symbols) >= 4 and 10 * len(symbols) > len(line),
            not any(word.rstrip("\"')]").endswith((".", "!", "?")) for word in words),
        )
        kept_lines += [] if words and any(violations) else [line]
    metrics_before, metrics_after = plain_measures(text), plain_measures(
        clean_text := "\n".join(kept_lines)
    )
    return (
        clean_text,
        not metrics_before[5] and 10 * metrics_after[1] >= 6 * metrics_before[1],
    )


def test_filter_results_match_reference(spark):
    rng = random.Random(0)
    edge_case_lines = [
        "Home | Shop > Help",
        "Read more",
        "Click here, please.",
        "Yes.",
        "",
        "#$% wow!!",
        "no end",
        '"So."',
    ]

    def generate_line():
        return rng.choice(
            [generate_prose(rng.randrange(30), 15)] * 5
            + [generate_prose(rng.random(), 15)[:-1], *edge_case_lines]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(25))) for _ in range(300)
    ]
    rows = collect_by_id(clean_lines(make_documents_from_texts(spark, texts)))
    assert [
        (rows[doc_id].clean_text, rows[doc_id].kept) for doc_id in range(300)
    ] == list(map(plain_verdict, texts))
    assert {(row.base_failed, row.kept) for row in rows.values()} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_supports_custom_patterns_for_other_languages(spark):
    german_thresholds = Thresholds(
        menu_item=re.compile(r"nach oben\W*"),
        notice=re.compile("alle rechte vorbehalten"),
    )
    row = clean_lines(
        make_documents_from_texts(
            spark, [f"{generate_prose(1)}\nNach oben.\nAlle Rechte vorbehalten."]
        ),
        german_thresholds,
    ).first()
    assert (row.clean_text, row.n_navigation_lines, row.n_boilerplate_lines) == (
        generate_prose(1),
        1,
        1,
    )
