"""Detection and replacement of PII entities and terms within a single text."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import regex

STEM_CHARS = 3


class Span(NamedTuple):
    """A code point range from ``start`` (inclusive) to ``end`` (exclusive), with its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def _extract_digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


def _is_ipv4_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(found))]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


class _Detector(NamedTuple):
    pattern: regex.Pattern
    is_valid: Callable[[str], bool] = bool
    canonical: Callable[[str], str] = str.lower


# Patterns for direct identifiers. (*SKIP) does not affect the matches; it stops the regex engine from retrying a long
# failed match at every character.
_DETECTORS = {
    "email": _Detector(
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    ),
    "ip": _Detector(regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ipv4_address),
    "card": _Detector(
        regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card, _extract_digits
    ),
    "phone": _Detector(
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone, _extract_digits
    ),
}
# Matches every text that contains a direct identifier. Valid as both a Python and a Java regex.
IDENTIFIER_PREFILTER_PATTERN = (
    r"[@+0-9](?:(?<=@)[A-Za-z0-9-]|(?<=\+)[0-9]|\.[0-9]+\.[0-9]|(?:[ -]?[0-9]){13})"
)

_WORD_PATTERN = regex.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_entities(text: str, names: Sequence[str] = ()) -> Iterator[tuple[Span, str]]:
    """Yield the span and canonical entity key for each mention of a direct identifier or one of ``names``.

    Each kind is matched independently, left to right and without overlaps. Matches that fail validation are dropped.
    """
    for kind, detector in _detectors(tuple(names)).items():
        for match in detector.pattern.finditer(text):
            if detector.is_valid(match[0]):
                yield Span(
                    kind, *match.span(), f"[{kind.upper()}]"
                ), f"{kind}:{detector.canonical(match[0])}"


def find_terms(
    text: str, entity_spans: Iterable[Span]
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(term, start, end)`` for each word that does not overlap an entity span.

    A term is a word with leading and trailing ASCII punctuation stripped and ASCII letters lowercased.
    """
    entity_mask = bytearray(len(text))
    for span in entity_spans:
        entity_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    for match in _WORD_PATTERN.finditer(text.translate(_ASCII_LOWERCASE_TABLE)):
        term = match[0].strip(string.punctuation)
        if term and entity_mask.find(1, *match.span()) < 0:
            start = match.start() + match[0].index(term)
            yield term, start, start + len(term)


def generalised(term: str) -> str:
    """Generalise ``term`` to its prefix followed by a wildcard. The result never collides with a real term."""
    return term[:STEM_CHARS] + "*"


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace ``spans``, which must be sorted by start. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


@lru_cache(maxsize=4)
def _detectors(names: tuple[str, ...]) -> dict[str, _Detector]:
    if not names:
        return _DETECTORS
    return {
        **_DETECTORS,
        "name": _Detector(regex.compile(r"(?<!\w)\L<names>(?!\w)", names=names)),
    }
