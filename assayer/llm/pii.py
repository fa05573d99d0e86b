"""Detect and redact PII using regex patterns, validators and context keywords.

Each PII kind has a pattern, a validator and a base score. A positive context keyword shortly before
or after a validated span raises the score, and a keyword that suggests a non-PII number lowers it.
The four base kinds score high enough to always pass the default threshold. Formats that are common
outside PII, such as a bare ten-digit number, pass only with a positive context keyword.
"""

import ipaddress
import math
import string
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from assayer.llm.frames import with_struct_fields
from assayer.llm.texts import to_bytes_list, apply_batch_udf, utf8

BASE_KINDS = ("email", "ip", "card", "phone")
DEFAULT_THRESHOLD = 0.5
CONTEXT_CHARS = 32
SUPPORT, DOUBT = 0.35, 0.25

_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, score: DOUBLE>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A detected PII span, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


class Recogniser(NamedTuple):
    """A detection rule for one PII kind. Skips texts that contain no byte from ``needs``."""

    kind: str
    needs: bytes
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    context: str


def passes_luhn(number: str) -> bool:
    """Return whether the digits in ``number`` pass the Luhn (mod 10) checksum."""
    digits = [int(char) for char in reversed(_extract_digits(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN has a valid length and passes the ISO 7064 mod-97 checksum."""
    chars = iban.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in chars[4:] + chars[:4])
    return 15 <= len(chars) <= 34 and int(number) % 97 == 1


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_card(text: str) -> bool:
    return 14 <= len(_extract_digits(text)) <= 19 and passes_luhn(text)


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3 and bool(_extract_digits(text))


def _is_ssn(text: str) -> bool:
    area = text[:3]
    group = text[4:6]
    serial = text[7:]
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def _has_high_entropy(text: str) -> bool:
    probabilities = [count / len(text) for count in Counter(text).values()]
    return (
        bool(_extract_digits(text))
        and -sum(p * math.log2(p) for p in probabilities) >= 2.5
    )


_DIGITS = string.digits.encode()
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta"
_PHONE_WORDS = "phone|tel|telephone|mobile|call|fax|telefon|téléphone|teléfono"
_HOST_WORDS = "ip|ipv4|ipv6|host|server|client|address"
_SECRET_WORDS = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key"
# Keywords suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "isbn|issn|doi|sku|serial|version|release|build|invoice|order|tracking"
)

# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the
# check digits. Only the length separates these IBANs from a trailing amount or a word like "BIC".
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_GROUP = "(?: ?[A-Z0-9]{4})"
_IBAN_PATTERNS = (
    *(
        f"(?:{codes})[0-9]{{2}}{_IBAN_GROUP}{{{n}}}"
        for n, codes in _IBAN_GROUPS.items()
    ),
    f"[A-Z]{{2}}[0-9]{{2}}{_IBAN_GROUP}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?",
)

# Base kinds come first; the remaining kinds cannot overlap earlier matches. The lookbehinds in the
# first two patterns do not affect results; they avoid retrying a long run at every character.
RECOGNISERS = (
    Recogniser(
        "email",
        b"@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.9,
        "e-?mail|mail|mailto|contact|courriel|correo",
    ),
    Recogniser(
        "ip", _DIGITS, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, 0.8, _HOST_WORDS
    ),
    Recogniser("card", _DIGITS, r"[0-9](?:[ -]?[0-9])++", _is_card, 0.85, _CARD_WORDS),
    Recogniser("phone", b"+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.8, _PHONE_WORDS),
    Recogniser(
        "iban",
        _DIGITS,
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(_IBAN_PATTERNS)})\b",
        passes_mod97,
        0.85,
        "iban|account|bank|konto|compte|cuenta",
    ),
    # Fallbacks for card and international phone numbers whose base match ran into adjacent digits.
    Recogniser(
        "pan",
        _DIGITS,
        r"\b(?:[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{14})\b",
        passes_luhn,
        0.6,
        _CARD_WORDS,
    ),
    Recogniser(
        "tel",
        b"+",
        r"\+[0-9]{1,3} ?(?:\([0-9]{2,4}\)|[0-9]{2,4}) [0-9]{3,4}[ -][0-9]{4}\b",
        _is_phone,
        0.7,
        _PHONE_WORDS,
    ),
    Recogniser(
        "ssn",
        _DIGITS,
        r"\b[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}\b",
        _is_ssn,
        0.3,
        "ssn|social security|taxpayer",
    ),
    Recogniser(
        "tel",
        _DIGITS,
        r"(?:\([0-9]{3}\)|\b[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}\b|\b0(?:[ ./-]?[0-9]){9,11}\b",
        _is_phone,
        0.3,
        _PHONE_WORDS,
    ),
    Recogniser(
        "ipv6",
        b":",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
        0.6,
        _HOST_WORDS,
    ),
    Recogniser(
        "secret",
        b":=",
        rf"""(?i:{_SECRET_WORDS})["']? ?[:=] ?["']?\K[^\s"',;]{{7,}}[^\s"',;.]""",
        _has_high_entropy,
        0.4,
        _SECRET_WORDS,
    ),
    Recogniser("secret", b"K", r"\bAKIA[A-Z0-9]{16}\b", bool, 0.8, _SECRET_WORDS),
)


class PiiScanner:
    """Scan text with the compiled recognisers, discarding matches scored below ``threshold``."""

    def __init__(self, threshold: float = DEFAULT_THRESHOLD):
        self._threshold = threshold
        self._doubts = _compile_keyword_search(_NEGATIVE_CONTEXT_WORDS)
        self._rules = [
            (r, regex.compile(r.pattern), _compile_keyword_search(r.context))
            for r in RECOGNISERS
        ]
        self._unneeded = bytes(
            set(range(256)).difference(*(r.needs for r in RECOGNISERS))
        )

    def spans(self, data: bytes) -> list[Span]:
        """Return the PII spans in UTF-8 text, sorted by start and then by ``RECOGNISERS`` order."""
        trigger_bytes = set(data.translate(None, self._unneeded))
        if not trigger_bytes:
            return []
        text = data.decode(errors="replace")
        spans, matched_mask = [], bytearray(len(text))
        for rule, pattern, search_keywords in self._rules:
            for match in (
                () if trigger_bytes.isdisjoint(rule.needs) else pattern.finditer(text)
            ):
                start, end = match.span()
                is_eligible = (
                    rule.kind in BASE_KINDS or matched_mask.find(1, start, end) < 0
                )
                if not is_eligible or not rule.confirms(match[0]):
                    continue
                score = min(
                    1.0,
                    round(
                        rule.score + self._context(text, start, end, search_keywords), 2
                    ),
                )
                if score >= self._threshold:
                    spans.append(Span(rule.kind, start, end, score))
                    matched_mask[start:end] = b"\1" * (end - start)
        return sorted(spans, key=lambda span: span.start)

    def _context(
        self, text: str, start: int, end: int, search_keywords: Callable
    ) -> float:
        # Include one extra character on each side so truncated words do not match as keywords.
        before = text[max(0, start - CONTEXT_CHARS - 1) : start].rjust(
            CONTEXT_CHARS + 1
        )
        context = (
            f"{before} {text[end : end + CONTEXT_CHARS + 1].ljust(CONTEXT_CHARS + 1)}"
        )
        return SUPPORT * bool(search_keywords(context)) - DOUBT * bool(
            self._doubts(context)
        )


def find_pii(
    docs: DataFrame, threshold: float = DEFAULT_THRESHOLD, text: str = "text"
) -> DataFrame:
    """Add or replace ``pii_spans``, an array of the PII spans detected in each row's full text.

    Matches of the same base kind are leftmost and non-overlapping, and a match that fails
    validation is not retried. Different base kinds may overlap; other kinds never overlap any span.
    Null or empty text has no spans. Rows are scanned independently, so duplicate rows get identical
    results.
    """

    def make_detector() -> Callable[[pa.Array], pa.Array]:
        scanner = PiiScanner(threshold)
        return lambda texts: pa.array(
            map(scanner.spans, to_bytes_list(texts)), _SPANS_ARROW_TYPE
        )

    return docs.withColumn(
        "pii_spans", apply_batch_udf(utf8(text), _SPANS_SCHEMA, make_detector)
    )


def redact_pii(
    docs: DataFrame, threshold: float = DEFAULT_THRESHOLD, text: str = "text"
) -> DataFrame:
    """Add ``pii_spans`` as in :func:`find_pii`, plus ``redacted_text`` with each span masked.

    Each span is replaced by a tag for its kind, such as ``[EMAIL]``; overlapping spans share the
    first span's tag. Text without PII is unchanged, and null text becomes an empty string.
    """

    def make_redactor() -> Callable[[pa.Array], pa.Array]:
        scanner = PiiScanner(threshold)

        def redact_batch(batch: pa.Array) -> pa.Array:
            texts = to_bytes_list(batch)
            spans = [scanner.spans(data) for data in texts]
            redacted = pa.array(map(_redact_spans, texts, spans), pa.string())
            columns = [pa.array(spans, _SPANS_ARROW_TYPE), redacted]
            return pa.StructArray.from_arrays(columns, ["pii_spans", "redacted_text"])

        return redact_batch

    schema = f"STRUCT<pii_spans: {_SPANS_SCHEMA}, redacted_text: STRING>"
    return with_struct_fields(docs, apply_batch_udf(utf8(text), schema, make_redactor))


def _redact_spans(data: bytes, spans: list[Span]) -> str:
    text = data.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _compile_keyword_search(keywords: str) -> Callable:
    return regex.compile(rf"(?i)(?<=\P{{L}})(?:{keywords})(?=\P{{L}})").search
