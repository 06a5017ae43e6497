"""Identifiers against their plain patterns, and revealing terms. All personal data is made up for the test."""

import hashlib
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from gaugeline.llm.queries import personal_data
from gaugeline.llm.sanitisation import (
    SanitisationPolicy,
    find_revealing_terms,
    sanitise,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_text,
    make_dirty_documents,
)

OFFICE_TEXTS = [
    "Write to ann@example.org, the Ombudsman of the town",
    "the ombudsman (ANN@example.org) is in town",
    "Ask the town ombudsman: ann@example.org",
    "Señor, the ombudsman has left",
    "a quokka was seen by bob@example.org",
    "a quokka was seen by bob@example.org",
    *["the town is quiet"] * 94,
]


def reference_identifier_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in text
                else "@"
            ),
            bool,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(float(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"@.a_+-( é10", "a.b", "@b.c", "1.2", "256", "4111", "1111 1111"]
        ),
        max_size=25,
    )
)
def test_linear_scan_matches_reference_regexes(fragments):
    assert find_identifiers("".join(fragments)) == reference_identifier_spans(
        "".join(fragments)
    )


def test_finds_all_corpus_identifiers_without_flagging_clean_documents(
    spark, corpus_dir, texts
):
    rows = personal_data(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_identifier_spans(texts[row.doc_id] or "")
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and (spans or not row.spans)


def test_disclosure_is_mutual_information_over_information_content(spark):
    disclosures = find_revealing_terms(
        make_documents(spark, OFFICE_TEXTS), SanitisationPolicy(max_disclosure=0.5)
    ).collect()
    assert [row.disclosure for row in disclosures] == [
        pytest.approx(math.log(3 / 4 / 0.03) / -math.log(0.03))
    ]


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_redacts_revealing_terms_corpus_wide_without_counting_duplicates(
    request, session
):
    docs = make_documents(request.getfixturevalue(session), OFFICE_TEXTS)
    result = collect_by_id(sanitise(docs), "sanitised", "spans")
    assert result[0] == (
        "Write to [EMAIL], the [REDACTED] of the town",
        [("email", 9, 24), ("term", 30, 39)],
    )
    assert result[3] == ("Señor, the [REDACTED] has left", [("term", 11, 20)])
    assert result[4][0] == "a quokka was seen by [EMAIL]"
    assert result[99] == ("the town is quiet", [])


def test_term_far_from_entity_uses_document_level_cooccurrence(spark):
    bodies = [generate_text(seed, 60) for seed in range(4)]
    signature = generate_text("signature", 30)
    letters = [
        f"Zebulon {body} {signature} zebulon@example.org" for body in bodies[:3]
    ] + ["zebulon@example.org"]
    near_duplicates = [
        f"quokka {bodies[3]} bob@example.org {signature} {ending}"
        for ending in ("rest", "quiet")
    ]
    docs = make_documents(
        spark,
        [
            *letters,
            *near_duplicates,
            *[" ".join([*bodies, signature, "rest quiet"])] * 40,
        ],
    )
    assert [row.disclosure for row in find_revealing_terms(docs).collect()] == [1.0]
    result = collect_by_id(sanitise(docs), "sanitised")
    assert result[0] == f"[REDACTED] {bodies[0]} {signature} [EMAIL]"
    assert result[4].startswith("quokka")


def test_generalises_terms_until_safe(spark):
    notes = [
        "Dragon Pox needs fumarol, an antidraconic",
        "antidraconic fumarol for dragon pox",
        "+1 555 010.0.0.1",
    ]
    generalisations = {
        "Fumarol": "antidraconic",
        "antidraconic": "a medicine",
        "a medicine": "antidraconic",
    }
    result = collect_by_id(
        sanitise(
            make_documents(spark, notes + ["rest"] * 20),
            SanitisationPolicy(["dragon pox"], generalisations),
        ),
        "sanitised",
    )
    assert (result[0], result[2]) == (
        "[REDACTED] needs a medicine, an a medicine",
        "[PHONE]",
    )


def test_handles_dirty_and_empty_input(spark, empty_dir):
    docs = make_dirty_documents(spark)
    rows = sanitise(docs).collect()
    assert len(rows) == docs.count()
    assert all(
        (row.sanitised, row.spans, row.note) == (row.text or "", [], "mine")
        for row in rows
    )
    assert personal_data(spark, empty_dir).count() == 0
