"""Find and validate candidate PII spans in text. Every search runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "national_id",
    "account",
    "secret",
    "birth_date",
    "address",
    "name",
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_BASE_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
}
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser patterns, used only to generate candidates.
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}\b"
_DIGIT_REGION = re.compile(r"[0-9](?:[^0-9]{0,256}+[0-9])*+")
_DIGIT_REGION_MARGIN = 128
_LOOSE_NUMBERS = {
    "ip": re.compile(
        r"(?<![\w:])(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4}(?![\w:])"
    ),
    "card": re.compile(r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})\b"),
    "phone": re.compile(
        r"(?:\([0-9]{2,4}\) ?|\b[0-9]{3,4}[ ./-])[0-9]{3,4}[ .-][0-9]{4}\b"
    ),
    "national_id": re.compile(r"\b[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}\b"),
    "account": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    "birth_date": re.compile(
        r"\b(?:(?:[0-9]{1,2}[./]){2}[0-9]{4}|[0-9]{4}(?:-[0-9]{2}){2})\b"
    ),
    "address": re.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}"),
}
_SECRET = re.compile(
    r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[\w-]++"
)
_OBFUSCATED_EMAIL = re.compile(
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,4}"
)
_NAME = re.compile(rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,3}}")


class Span(NamedTuple):
    """A half-open text range ``[start, end)``, with offsets in code points."""

    kind: str
    start: int
    end: int


def find_base_matches(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each base pattern, without validating them."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, domain.end())
    yield from _find_matches_near_digits(text, _BASE_NUMBERS)
    yield from (
        Span("phone", *match.span()) for match in _INTERNATIONAL_PHONE.finditer(text)
    )


def find_loose_matches(text: str) -> Iterator[Span]:
    """Yield candidate spans that match any of the loose PII patterns."""
    yield from _find_matches_near_digits(text, _LOOSE_NUMBERS)
    if _has_digit(text):
        yield from (Span("secret", *match.span()) for match in _SECRET.finditer(text))
    if "[at]" in text or "(at)" in text:
        yield from (
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    yield from (Span("name", *match.span()) for match in _NAME.finditer(text))


def is_valid_base(kind: str, value: str) -> bool:
    """Return whether a base pattern match passes validation for its kind."""
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(extract_digits(value)) <= 19 and passes_luhn(
            extract_digits(value)
        )
    return kind == "email" or 8 <= len(extract_digits(value)) <= 15


def extract_digits(value: str) -> str:
    """Return ``value`` with all non-digit characters removed."""
    return re.sub(r"[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in string.digits)


def _find_matches_near_digits(
    text: str, patterns: dict[str, re.Pattern]
) -> Iterator[Span]:
    """Yield all matches of ``patterns``, scanning only the regions around digits.

    Assumes that no match extends more than ``_DIGIT_REGION_MARGIN`` from one of its digits.
    """
    if not _has_digit(text):
        return
    for region in _DIGIT_REGION.finditer(text):
        start, stop = (
            max(0, region.start() - _DIGIT_REGION_MARGIN),
            region.end() + _DIGIT_REGION_MARGIN,
        )
        for kind, pattern in patterns.items():
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, stop)
            )
