"""Test PII detection and redaction. All PII and secrets are synthetic or published examples."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.llm.pii import BASE_KINDS, PiiScanner, find_pii, redact_pii
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, collect_sorted_rows

SCANNER = PiiScanner()
CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"@.-+ (_)a1é😀",
    "a@b.c",
    "1.2.3.4",
    "256",
    "007",
    CARD_NUMBER,
    "+1 555 010 ",
    " version ",
]


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    doubled = (
        str(digit << i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        14 <= len(extract_digits(text)) <= 19
        and sum(extract_digits("".join(doubled))) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_pii(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in SCANNER.spans(text.encode())
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_reference_regexes(text):
    actual = [
        span[:3] for span in SCANNER.spans(text.encode()) if span.kind in BASE_KINDS
    ]
    assert actual == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("4111 1111 1111 1112 and 1.2.3.256", []),
        ("to GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("BE68 5390 0754 7034 BIC GKCCBEBB", [("iban", "BE68 5390 0754 7034")]),
        ("AT611904300234573201 100 EUR", [("iban", "AT611904300234573201")]),
        ("BE69 5390 0754 7034 BIC GKCCBEBB", []),
        ("to GB83 WEST 1234 5698 7654 32.", []),
        (
            f"+1 (202) 555-0143 {CARD_NUMBER}",
            [("tel", "+1 (202) 555-0143"), ("pan", CARD_NUMBER)],
        ),
        ("Call (202) 555-0143", [("tel", "(202) 555-0143")]),
        ("There were 2025550143 grains", []),
        ("Call about order 2025550143", []),
        (f"tel{' ' * 29}2025550143", [("tel", "2025550143")]),
        (f"hotel{' ' * 29}2025550143", []),
        (f"2025550143{' ' * 29}telescopes", []),
        ("SSN: 078-05-1120, not 666-05-1120", [("ssn", "078-05-1120")]),
        ("part 078-05-1120", []),
        ("from 2001:db8::ff00:42 at 12:30:45", [("ipv6", "2001:db8::ff00:42")]),
        ('db_password = "x7Kq2mZp9w". token: unknown', [("secret", "x7Kq2mZp9w")]),
    ],
)
def test_validates_matches_with_checksums_and_context(text, expected):
    assert scan_pii(text) == expected


def test_context_adjusts_score_without_dropping_base_spans():
    texts = (b"version 1.2.3.4", b"1.2.3.4", b"server 1.2.3.4")
    assert [SCANNER.spans(text)[0].score for text in texts] == [0.55, 0.8, 1.0]
    assert PiiScanner(threshold=0.6).spans(texts[0]) == []


def test_scans_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "+1", "a.", ":", "token="):
        SCANNER.spans((fragment * 100_000 + " @").encode())
    assert time.process_time() - start_time < 20


def test_redacts_only_detected_spans(documents):
    text = "😀 write to 10.0.0.1@example.com or +44 20 7946 0958."
    redacted_df = redact_pii(documents([*EDGE_CASE_ROWS, (50, text)]))
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected.append((50, "😀 write to [EMAIL] or [PHONE]."))
    assert_same_rows(
        collect_sorted_rows(redacted_df, "doc_id", "redacted_text"), expected
    )


def test_span_offsets_are_in_code_points(documents):
    result = find_pii(documents([*EDGE_CASE_ROWS, (50, "😀é a@example.com")]))
    assert result.count() == len(EDGE_CASE_ROWS) + 1
    assert collect_sorted_rows(result.selectExpr("doc_id", "inline(pii_spans)")) == [
        (50, "email", 3, 16, 0.9)
    ]
    assert find_pii(documents([])).count() == 0
