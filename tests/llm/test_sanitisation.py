"""Tests for detecting PII and redacting the terms that disclose it.

All addresses, numbers, names and diagnoses in these tests are synthetic.
"""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm.identifiers import find_identifiers
from ridelake.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_documents_df,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    doubled = "".join(
        str(d * (1 + i % 2)) for i, d in enumerate(reversed(digits(value)))
    )
    return sum(digits(doubled)) % 10 == 0


# Unoptimised reference regex and match validator for each identifier type.
REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}
FRAGMENTS = [
    *"a@.- +(é01٣",
    "a@b.c",
    "@b.c",
    "255.",
    "256",
    "1.2.3.4",
    "4111 1111",
    "+1 555 01",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert find_identifiers(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a@", "+1", "@a.b ", "0" * 5000 + "999."]
)
def test_finds_match_after_long_repeated_prefix_in_linear_time(unit):
    text = unit * (600_000 // len(unit)) + ", x@example.com"
    assert find_identifiers(text) == [("email", len(text) - 13, len(text))]


def test_redacts_each_identifier_type_with_code_point_offsets(spark):
    text = "🙂 a@example.com, 192.0.2.1, 4111-1111-1111-1111, +1 (202) 555-0100, 192.0.2.256"
    [row] = sanitise(make_documents_df(spark, [text])).collect()
    assert row.text == "🙂 [EMAIL], [IP], [CARD], [PHONE], 192.0.2.256"
    expected_spans = [
        ("email", 2, 15),
        ("ip", 17, 26),
        ("card", 28, 47),
        ("phone", 49, 66),
    ]
    assert [span[:3] for span in row.spans] == expected_spans


# The email address appears in 1 of 16 documents, so its information content is 4 bits. A
# co-occurring term with a document frequency of 1, 2, 4 or 16 discloses 4, 3, 2 or 0 bits.
CLINICAL_TEXTS = [
    "Zorvath, bo@example.com, has measles in 1987 near Ulm. Far from there lives Zorvath, aloof",
    "who has measles in 1981 near us",
    *["who has mumps in 1982 near us"] * 2,
    *["who has gout in 1983 near us"] * 12,
]
HYPERNYMS = {
    "measles": "virus",
    "mumps": "virus",
    "virus": "illness",
    "gout": "illness",
}


@pytest.mark.parametrize(
    ("alpha", "diagnosis"), [(1, "measles"), (1.5, "virus"), (2, "illness")]
)
def test_generalises_terms_until_below_disclosure_threshold(spark, alpha, diagnosis):
    policy = SanitisationPolicy(alpha=alpha, broader_terms=HYPERNYMS)
    first_text, *other_texts = (
        row.text
        for row in collect_by_id(
            sanitise(make_documents_df(spark, CLINICAL_TEXTS), policy)
        ).values()
    )
    assert first_text == (
        f"[REMOVED], [EMAIL], has {diagnosis} in 198* near [REMOVED]. "
        "[REMOVED] [REMOVED] [REMOVED] [REMOVED] [REMOVED], [REMOVED]"
    )
    assert other_texts == CLINICAL_TEXTS[1:]


@pytest.mark.parametrize("min_support", [1, 2])
def test_redacts_surname_regardless_of_distance_from_email(spark, min_support):
    body = "thank you for the letter " * 40
    letters = [f"Dear Zorvath, {body}{word} bo@example.com" for word in ("now", "too")]
    texts = letters + [f"Dear reader, {body}"] * 14
    rows_by_id = collect_by_id(
        sanitise(
            make_documents_df(spark, texts), SanitisationPolicy(min_support=min_support)
        )
    )
    expected_rare_terms = ["[REMOVED]"] * 2 if min_support == 1 else ["now", "too"]
    expected = [f"Dear [REMOVED], {body}{word} [EMAIL]" for word in expected_rare_terms]
    assert [row.text for row in rows_by_id.values()] == expected + texts[2:]


def test_redactions_match_document_level_cooccurrence_reference(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(120):
        person_ids = [
            rng.randrange(rng.choice([3, 60])) for _ in range(rng.randrange(4))
        ]
        words = [str(rng.randrange(rng.choice([20, 999]))) for _ in range(40)]
        words += [f"p{person_id}" for person_id in person_ids if rng.random() < 0.5]
        words += [f"p{person_id}@example.com" for person_id in person_ids]
        rows.append((doc_id, ", ".join(rng.sample(words, len(words)))))
    rows += rows[:10]
    entities_and_terms = [
        (set(re.findall(r"\w+@", text)), set(re.findall(r"\w+", text)))
        for _, text in rows
    ]
    doc_freq = Counter(
        item for entities, terms in entities_and_terms for item in entities | terms
    )
    cooccurrences = Counter(
        (e, term)
        for entities, terms in entities_and_terms
        for e in entities
        for term in terms
    )

    def discloses(entity, term):
        information = math.log2(len(rows) / doc_freq[entity])
        return (
            information + math.log2(cooccurrences[entity, term] / doc_freq[term])
            >= information / 1.25
        )

    def redact_word(word, entities):
        if "@" in word:
            return "[EMAIL]"
        return (
            "[REMOVED]" if any(discloses(entity, word) for entity in entities) else word
        )

    expected = Counter(
        (doc_id, ", ".join(redact_word(word, entities) for word in text.split(", ")))
        for (doc_id, text), (entities, _) in zip(rows, entities_and_terms)
    )
    assert (
        Counter(row[:2] for row in sanitise(documents(spark, rows)).collect())
        == expected
    )


def test_redacts_all_names_in_long_email_list(spark):
    email_list = "".join(f"name{i} box{i}@example.com\n" for i in range(20_000))
    rows_by_id = collect_by_id(
        sanitise(make_documents_df(spark, [email_list] * 2 + ["other"] * 14))
    )
    assert Counter(rows_by_id[1].text.splitlines()) == {"[REMOVED] [EMAIL]": 20_000}


def test_redacts_terms_that_frequently_cooccur_with_named_entities(spark):
    texts = [f"the mayor Ada Quill said {i}" for i in range(300)] + [
        "the baker said so"
    ] * 600
    rows_by_id = collect_by_id(
        sanitise(
            make_documents_df(spark, texts),
            SanitisationPolicy(names=["ada quill"], min_support=2),
        )
    )
    expected = [f"the [REMOVED] [NAME] said {i}" for i in range(300)] + texts[300:]
    assert [row.text for row in rows_by_id.values()] == expected


def test_returns_all_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (None, "a@example.com"), (6, LONG_TEXT + " 192.0.2.7")]
    actual = sanitise(
        documents(spark, rows), SanitisationPolicy(min_support=2)
    ).collect()
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected += [(None, "[EMAIL]"), (6, LONG_TEXT + " [IP]")]
    assert Counter(row[:2] for row in actual) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_generalisation_terminates_on_hypernym_cycle():
    assert SanitisationPolicy(broader_terms={"a": "b", "b": "a"}).ladder("a") == [
        "a",
        "b",
    ]
