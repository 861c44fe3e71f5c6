import random
import re
from collections import defaultdict
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from entrylens.llm import pii
from entrylens.llm.pii_patterns import find_entities, normalize_entity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    generate_prose,
)

# All names, addresses and numbers in this file are synthetic test data.
CARD_NUMBER = "4111 1111 1111 1111"


def passes_luhn(digits):
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 8 <= len(digits) <= 15),
}


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ (é1",
                "@b.c",
                "1.2",
                ".255",
                ".256",
                ".0007",
                "+1 555",
                "0100",
                CARD_NUMBER,
            ]
        )
    )
)
def test_entities_match_reference_patterns(parts):
    text = "".join(parts)
    assert find_entities(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def test_scans_long_character_runs_in_linear_time():
    assert (
        find_entities("a" * 10**6 + " @" + "1" * 10**6 + " 1.1.1." + "9" * 10**4) == []
    )


def make_corpus():
    disclosing_texts = [
        f"{generate_prose(seed, 8)} Zyxwell Martinsen, clerk, of Kew: Ann@example.org"
        for seed in range(3)
    ]
    clean_texts = [
        f"{generate_prose(seed, 8)} The clerk of the market." for seed in range(3, 30)
    ]
    duplicate_texts = [
        f"Quillon pays with {CARD_NUMBER} from 10.0.0.1, +1 (555) 010-0199."
    ] * 4
    return [*disclosing_texts, *duplicate_texts, *clean_texts, *EDGE_CASE_TEXTS]


def test_disclosing_terms_are_generalized_or_redacted(spark, any_limits):
    texts = make_corpus()
    rows = collect_by_id(pii.sanitize(make_documents_from_texts(spark, texts)))
    assert (
        rows[0].sanitized_text
        == f"{generate_prose(0, 8)} [REDACTED] mar*, clerk, of [REDACTED]: [EMAIL]"
    )
    spans = [(span.kind, texts[0][span.start : span.end]) for span in rows[0].pii_spans]
    assert spans == [
        ("email", "Ann@example.org"),
        ("term", "Zyxwell"),
        ("term", "Martinsen"),
        ("term", "Kew"),
    ]
    assert rows[3].sanitized_text == "Quillon pays with [CARD] from [IP], [PHONE]."
    assert (
        rows[3].n_email,
        rows[3].n_ip,
        rows[3].n_card,
        rows[3].n_phone,
        rows[3].n_terms,
    ) == (0, 1, 1, 1, 0)
    assert all(
        rows[doc_id].sanitized_text == (texts[doc_id] or "")
        and not rows[doc_id].pii_spans
        for doc_id in range(7, len(texts))
    )


def test_disclosure_is_pmi_normalized_by_entity_self_information(spark):
    texts = [*make_corpus(), "Zyxwell again, without the address."]
    docs = make_documents_from_texts(spark, texts)
    strict_policy = pii.SanitizationPolicy(max_disclosure=0.8)
    disclosures = {
        row.term: row.disclosure
        for row in pii.find_disclosing_terms(docs, strict_policy).collect()
    }
    assert disclosures["zyxwell"] == pytest.approx(
        log((3 / 4) / (3 / len(texts))) / -log(3 / len(texts))
    )
    assert disclosures["kew"] == pytest.approx(1) and "clerk" not in disclosures
    assert collect_by_id(pii.sanitize(docs, strict_policy))[
        len(texts) - 1
    ].sanitized_text.startswith("[REDACTED] again")


def test_disclosing_term_is_redacted_regardless_of_distance_from_entity(
    spark, any_limits
):
    body = generate_prose(0, 400)
    pii_texts = [f"Zyxwell\n{body * repeats}\nann@example.org" for repeats in (1, 2, 3)]
    docs = make_documents_from_texts(
        spark,
        [*pii_texts, *(f"{body} {generate_prose(seed, 8)}" for seed in range(1, 20))],
    )
    rows = collect_by_id(pii.sanitize(docs))
    assert [rows[doc_id].sanitized_text for doc_id in range(3)] == [
        f"[REDACTED]\n{body * n}\n[EMAIL]" for n in (1, 2, 3)
    ]


def test_singleton_entities_are_pooled_by_kind(spark):
    pii_texts = [
        f"Zyxwell {'Kew' if i < 2 else 'the'} clerk writes to client{i}@example.org"
        for i in range(8)
    ]
    rows = collect_by_id(
        pii.sanitize(
            make_documents_from_texts(
                spark, [*pii_texts, *(f"the clerk writes to {i}" for i in range(40))]
            )
        )
    )
    assert [rows[doc_id].n_terms for doc_id in range(48)] == [1] * 8 + [0] * 40
    # "Kew" co-occurs with an email address in only two documents, which could be chance.
    assert rows[0].sanitized_text == "[REDACTED] Kew clerk writes to [EMAIL]"


def test_overlapping_entities_are_fully_redacted(spark):
    row = pii.sanitize(
        make_documents_from_texts(spark, ["call +10.20.30.40 55 now"])
    ).first()
    assert (row.n_ip, row.n_phone, row.sanitized_text) == (1, 1, "call [PHONE] now")


def test_term_extraction_excludes_entity_spans(spark):
    pii_texts = [
        f"{generate_prose(i, 8)} mail{i % 2}@example.com +1 555 0100 {i:03}"
        for i in range(12)
    ]
    assert (
        pii.find_disclosing_terms(
            make_documents_from_texts(
                spark, [*pii_texts, *(generate_prose(seed) for seed in range(50))]
            )
        ).collect()
        == []
    )


def test_near_duplicates_count_as_one_cooccurrence(spark):
    advert = "Our bakery opens early and sells sourdough, rye and pastries. Write to shop@example.org"
    pii_texts = [
        f"{generate_prose(seed, 9)} Quillon, quill@example.org" for seed in (100, 101)
    ]
    texts = [
        f"{advert} today",
        f"{advert} soon",
        *pii_texts,
        *(generate_prose(seed, 9) for seed in range(50)),
    ]
    rows = collect_by_id(pii.sanitize(make_documents_from_texts(spark, texts)))
    assert rows[0].sanitized_text == texts[0].replace("shop@example.org", "[EMAIL]")
    assert rows[2].sanitized_text == f"{generate_prose(100, 9)} qui*, [EMAIL]"


def compute_reference_disclosures(texts, policy):
    """Return the score of each disclosing term. Assumes texts are identical or unrelated, with no near-duplicates."""
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for kind, start, end in find_entities(texts[doc_id]):
            docs_by_entity[normalize_entity(kind, texts[doc_id][start:end])].add(doc_id)
            docs_by_entity[kind].add(doc_id)
            text = text[:start] + " " * (end - start) + text[end:]
        for term in re.findall(r"\w+", text.lower()):
            docs_by_term[term].add(doc_id)
    disclosures = defaultdict(float)
    for entity, entity_docs in docs_by_entity.items():
        self_information = log(len(texts) / len(entity_docs))
        min_support = (
            2 if ":" in entity else max(2, 2 * log(len(texts) / 2) / self_information)
        )
        for term, term_docs in docs_by_term.items():
            if (
                len({texts[doc_id] for doc_id in term_docs & entity_docs})
                >= min_support
            ):
                disclosures[term] = max(
                    disclosures[term],
                    1
                    + log(len(term_docs & entity_docs) / len(term_docs))
                    / self_information,
                )
    return {
        term: disclosure
        for term, disclosure in disclosures.items()
        if disclosure >= policy.max_disclosure
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_disclosures_match_reference(spark, seed):
    rng, texts = random.Random(seed), []
    for _ in range(150):
        person_id = rng.randrange(25)
        contact = rng.choice(
            [f"p{person_id}@example.org", f"10.0.0.{person_id}", "", "", ""]
        ) * (person_id < 12)
        words = [
            *(f"word{rng.randrange(300)}" for _ in range(12)),
            f"Name{person_id}" * (rng.random() < 0.6),
            contact,
        ]
        texts += [" ".join(rng.sample(words, len(words)))] * rng.choice([1, 1, 1, 3])
    policy = pii.SanitizationPolicy(max_disclosure=0.71)
    actual = dict(
        pii.find_disclosing_terms(make_documents_from_texts(spark, texts), policy)
        .select("term", "disclosure")
        .collect()
    )
    assert actual and actual == pytest.approx(
        compute_reference_disclosures(texts, policy)
    )
