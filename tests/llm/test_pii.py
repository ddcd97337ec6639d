"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterspan.llm.pii.sanitise import (
    RedactionPolicy,
    find_disclosures,
    find_mentions,
    sanitise,
)
from rosterspan.llm.pii.spans import IDENTIFIER_PREFILTER_PATTERN, find_entities
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_of,
)

FRAGMENTS = [
    *"a@.-_+ ()10é",
    "255",
    "256",
    "x.org",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "0000000",
    "@b.c",
]


def passes_luhn(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_reference_matches(text):
    """Return direct identifier spans matched by the reference regexes, ordered by start offset, then pattern order."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def make_clinic_corpus():
    """Build a corpus in which an email address co-occurs with two identifying terms in four letters.

    The remaining documents use similar words without the address.
    """
    rng = random.Random(1)
    rows = [
        (i, f"{generate_text(rng, 30)} write to the ward at Brightside")
        for i in range(196)
    ]
    rows[:4] = [(doc_id, f"{text} oncology") for doc_id, text in rows[:4]]
    letter = "write to Zyxwell, ward oncology, at Brindlemoor: kim@mail.example"
    letters = [(-i, f"Note{i}: {letter}") for i in (1, 2, 3)]
    return [
        *rows,
        *letters,
        (-4, f"Zyxwell oncology KIM@mail.example Brindlemoor {'the ' * 40}(ZYXWELL)"),
    ]


def get_sanitised_texts(spark, rows, min_support=3, **policy_kwargs):
    redacted_df = sanitise(
        create_documents_df(spark, rows),
        RedactionPolicy(min_support=min_support, **policy_kwargs),
    ).where(F.size("spans") > 0)
    return {row.doc_id: row.text for row in redacted_df.collect()}


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_patterns(text):
    actual = [span[:3] for span, _ in find_entities(text)]
    assert sorted(actual, key=lambda span: span[1]) == find_reference_matches(text)
    assert not actual or re.search(IDENTIFIER_PREFILTER_PATTERN, text)


def test_preserves_rows_and_detects_spans_on_edge_case_input(spark):
    rng = random.Random(2)
    rows = [
        (i, "🙂" + "".join(rng.choices(FRAGMENTS, k=12))) for i in range(500)
    ] + make_edge_case_rows()
    rows += [(None, "a@b.c"), (None, "a@b.c")]
    docs = create_documents_df(spark, rows).withColumns(
        {"spans": F.lit(1), "original": F.col("text"), "hidden": F.lit(1)}
    )
    result = sanitise(docs)
    assert result.columns == docs.columns
    assert rows_of(result, "doc_id", "original") == Counter(rows)
    for row in result.collect():
        expected = (
            find_reference_matches(row.original)
            if re.search("[0-9@]", row.original or "")
            else []
        )
        assert [span[:3] for span in row.spans if span.kind != "term"] == expected
        assert (row.text == row.original) == (not expected)


def test_very_long_runs_are_scanned_in_linear_time(spark):
    runs = ["a" * 500_000, "7" * 500_000, "1 " * 200_000, "0" * 5000 + ".1.1.1"]
    result = get_sanitised_texts(
        spark, [(i, f"{run} / kim@mail.example") for i, run in enumerate(runs)]
    )
    assert result == {
        i: f"{run} / [EMAIL]" for i, run in enumerate([*runs[:3], "[IP]"])
    }


def test_identifying_terms_are_generalised_or_redacted(spark):
    result = get_sanitised_texts(spark, make_clinic_corpus())
    assert result.keys() == {-1, -2, -3, -4}
    assert result[-1] == "Note1: write to [REDACTED], ward oncology, at bri*: [EMAIL]"
    assert result[-4].endswith("the ([REDACTED])")


def test_stricter_policy_redacts_partially_identifying_terms(spark):
    result = get_sanitised_texts(spark, make_clinic_corpus(), alpha=1.5)
    assert result.keys() == {-1, -2, -3, -4}
    assert "oncology" not in result[-1]


def test_disclosure_is_pointwise_mutual_information(spark):
    docs = create_documents_df(spark, make_clinic_corpus())
    policy = RedactionPolicy(alpha=2)
    disclosures = {
        row.term: row
        for row in find_disclosures(docs, find_mentions(docs, policy), policy).collect()
    }
    assert (
        disclosures["zyxwell"].pmi
        == disclosures["zyxwell"].information
        == pytest.approx(math.log2(200 / 4))
    )
    assert disclosures["oncology"].pmi == pytest.approx(
        math.log2((4 / 200) / (4 / 200 * 8 / 200))
    )
    assert "ward" not in disclosures


def test_duplicate_texts_do_not_increase_support(spark):
    rows = [
        (i, "Quillon wrote from 10.0.0.1" if i < 5 else "something else")
        for i in range(50)
    ]
    assert set(get_sanitised_texts(spark, rows).values()) == {"Quillon wrote from [IP]"}


def test_default_policy_redacts_unique_terms_at_any_distance_from_single_mention(spark):
    filler = "call the quiet line " * 3
    rows = [
        (0, f"Faraway {filler}+1 (555) 010-0000, Quillon"),
        *((i, f"{filler} Unique{i}") for i in range(1, 30)),
    ]
    expected = [(0, f"[REDACTED] {filler}[PHONE], qui*"), *rows[1:]]
    assert rows_of(
        sanitise(create_documents_df(spark, rows)), "doc_id", "text"
    ) == Counter(expected)


def test_cooccurrence_ignores_distance_and_terms_below_min_support_are_kept(spark):
    gaps = ["", "the " * 40, "the " * 400]
    rows = [
        (i, f"Quillon {gap}kim@mail.example 10.0.0.1 {i}once")
        for i, gap in enumerate(gaps)
    ]
    rows += [(i, "the end") for i in range(3, 50)]
    expected = {
        i: f"[REDACTED] {gap}[EMAIL] [IP] {i}once" for i, gap in enumerate(gaps)
    }
    assert get_sanitised_texts(spark, rows) == expected


def test_redacts_configured_names_and_their_identifying_terms(spark):
    rows = [
        (i, f"case{i} of Kim Roe in Quillon" if i < 3 else "of Kim Roeder in town")
        for i in range(50)
    ]
    expected = {i: f"case{i} of [NAME] in [REDACTED]" for i in range(3)}
    assert get_sanitised_texts(spark, rows, names=("Kim Roe",)) == expected


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []
