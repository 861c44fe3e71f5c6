import random
import re
from functools import cache

import pytest

from entrylens.llm import licenses
from entrylens.llm.license_templates import TEMPLATES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    generate_prose,
)


@cache
def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force_license_scan(texts):
    max_containment = {}
    for name, template in TEMPLATES:
        width = max(width for width in (2, 3, 4, 5) if shingles(template, width))
        template_shingles = shingles(template, width)
        for doc_id, text in enumerate(texts):
            if (
                containment := len(template_shingles & shingles(text, width))
                / len(template_shingles)
            ) >= 0.8:
                max_containment[doc_id, name] = max(
                    containment, max_containment.get((doc_id, name), 0)
                )
    return max_containment


def make_texts_with_licenses():
    """Yield each template at random offsets in prose: verbatim, uppercased across lines, and with one word replaced."""
    rng = random.Random(0)
    for seed, (_, template) in enumerate(TEMPLATES):
        words = template.split()
        words[rng.randrange(len(words))] = "changed"
        for notice in (
            template,
            template.upper().replace(" ", "\n * "),
            " ".join(words),
        ):
            yield f"{generate_prose(seed, rng.randrange(9))} {notice} {generate_prose(-seed, rng.randrange(9))}"


def test_scan_matches_brute_force(spark, any_limits):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_texts_with_licenses(),
        generate_prose(1, 30_000) + " All rights reserved",
        generate_prose(2),
        "all rights",
    ]
    actual = {
        (row.doc_id, row.license): row.containment
        for row in licenses.scan(make_documents_from_texts(spark, texts)).collect()
    }
    assert actual == brute_force_license_scan(texts)
    assert any(containment < 1 for containment in actual.values())


def test_spdx_tags_headings_and_versions_match_only_the_expected_license(spark):
    notices = {
        "# SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "MIT License": "MIT",
        "BSD 3-Clause License": "BSD-3-Clause",
        "GNU General Public License v3.0": "GPL-3.0",
        "GNU Affero General Public License v3": "AGPL-3.0",
        "CC BY-SA 3.0": "CC-BY-SA-3.0",
        "Creative Commons Attribution-NonCommercial-NoDerivs 2.5": "CC-BY-NC-ND-2.5",
    }
    layouts = ("{}", "{}\n\n" + generate_prose(1, 20), generate_prose(2, 21) + "\n{}")
    texts = [layout.format(notice) for notice in notices for layout in layouts]
    matches_df = licenses.scan(
        make_documents_from_texts(
            spark, [*texts, "A license from MIT", "MIT", "CC BY-SA 9.0"]
        )
    )
    expected = enumerate(name for name in notices.values() for _ in layouts)
    assert sorted((row.doc_id, row.license) for row in matches_df.collect()) == list(
        expected
    )


def test_matches_include_offsets_and_are_deduplicated(spark):
    text = "One, two: share it with anyone you like, three."
    docs = make_documents_df(spark, [(1, text), (1, text), (None, text)])
    matches_df = licenses.scan(docs, [("Own", "Share it with anyone you like")])
    assert {tuple(row) for row in matches_df.collect()} == {
        (doc_id, "Own", 0, 1.0, 2, 7) for doc_id in (1, None)
    }
    assert matches_df.count() == 2


@pytest.mark.parametrize(
    "shingle_count, similarity, rows", [(1, 1 / 7, 1), (4, 4 / 7, 1), (4, 4 / 7, 3)]
)
def test_num_bands_is_minimal_for_target_false_negative_rate(
    shingle_count, similarity, rows
):
    num_bands = licenses.compute_num_bands(shingle_count, 0.8, rows, 1e-4)
    assert (
        (1 - similarity**rows) ** num_bands
        <= 1e-4
        < (1 - similarity**rows) ** (num_bands - 1)
    )


@pytest.mark.parametrize(
    "piece, similarity", [("c d e", 1 / 7), ("b c d e f g", 4 / 7), ("x y z", 0)]
)
@pytest.mark.parametrize("rows", [1, 2])
def test_band_collision_rate_matches_expected_probability(
    spark, piece, similarity, rows
):
    def collect_band_keys(text, length):
        hashed_df = licenses._with_shingle_hashes(
            make_documents_from_texts(spark, [text]), "doc_id", []
        )
        return {
            row.band_key
            for row in licenses._compute_band_keys(
                hashed_df, ["doc_id"], length, 10_000, rows
            ).collect()
        }

    assert len(
        collect_band_keys(piece, 4) & collect_band_keys("a b c d e f g h i", 7)
    ) / 10_000 == pytest.approx(similarity**rows, abs=0.015)


def test_rejects_template_too_short_for_retrieval(spark):
    with pytest.raises(ValueError):
        licenses.scan(make_documents_from_texts(spark, ["text"]), [("Own", "word")])
