"""Weak-supervision labeling functions that vote on whether a candidate span is PII, or abstain."""

from __future__ import annotations

import re
from typing import NamedTuple

from cohortcast.llm.pii_spans import Span, extract_digits, is_valid_base, passes_luhn

YES, ABSTAIN, NO = 1, 0, -1
CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 4

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna anne antonio barbara bob carlos carmen charles claire daniel david
    elizabeth emily emma francisco hans isabel jacques james jane javier jean jennifer john jose
    josé joseph juan julia karen klaus laura linda luis manuel maria maría marie mark mary michael
    michel monika nathalie patricia paul peter philippe pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang""".split()
)
FAMILY_NAMES = frozenset(
    """anderson becker bernard brown davis doe dubois dupont durand fernandez fernández fischer
    garcia garcía gonzalez gonzález hernandez jackson johnson jones laurent lee leroy lopez lópez
    martin martinez martínez meyer miller moore moreau müller perez pérez rodriguez rodríguez
    sanchez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams
    wilson""".split()
)
# Street suffixes, and words found in the names of places, organisations and published works.
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way".split()
)
INSTITUTION_WORDS = frozenset(
    """agency airport bank city college commons company corporation county department foundation
    general group hospital hotel inc institute international license ltd museum national public
    republic school society states the united university""".split()
)
# Common top-level domains, and the issuer prefixes of the major card networks.
TOP_LEVEL_DOMAINS = frozenset(
    "at ch com de edu es eu fr gov info io net org uk".split()
)
CARD_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# Context words that tend to precede each kind of PII, and those that precede non-PII numbers.
CUES = {
    "email": "contact correo courriel email mail mailto reach write",
    "ip": "address client host ip ipv login",
    "card": "amex card carte credit debit kreditkarte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "national_id": "social ssn taxpayer",
    "account": "account compte cuenta iban konto transfer",
    "secret": "apikey auth bearer credential key passwd password secret token",
    "birth_date": "birth birthday born dob geboren nacimiento naissance",
    "address": "address adresse dirección live lives resides ship",
    "name": "dear dr frau herr madame miss monsieur mr mrs ms name señor señora signed",
}
NEGATIVE_CUES = frozenset(
    """build checksum commit digest invoice isbn md model order part published release released
    section serial sha sku tracking updated version""".split()
)

_CUE_SETS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
_LETTERS = re.compile(r"[^\W\d_]+")
_NANP_PHONE = re.compile(
    r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"
)
_SOCIAL_SECURITY = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}")


class Candidate(NamedTuple):
    """Labeler input: a span's kind, its value, and the lowercase words in and around it."""

    kind: str
    value: str
    is_base_match: bool
    is_embedded: bool
    words: list[str]
    before: list[str]
    after: list[str]


def describe(text: str, span: Span, is_base_match: bool) -> Candidate:
    """Build a ``Candidate`` from ``span`` and its surrounding context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - CONTEXT_CHARACTERS) : span.start].lower()
    after = text[span.end : span.end + CONTEXT_CHARACTERS].lower()
    return Candidate(
        span.kind,
        value,
        is_base_match,
        bool(
            re.search(r"(\w|[0-9][./-])\Z", before[-2:])
            or re.match(r"\w|[./-][0-9]", after)
        ),
        _LETTERS.findall(value.lower()),
        _LETTERS.findall(before)[-CONTEXT_WORDS:],
        _LETTERS.findall(after)[:CONTEXT_WORDS],
    )


def strict_format(candidate: Candidate) -> int:
    """Pattern: vote YES for an exact, valid format and NO if the kind's validation fails."""
    kind, value = candidate.kind, candidate.value
    if kind == "card":
        return (
            YES
            if 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value))
            else NO
        )
    if candidate.is_base_match or kind == "email":
        return YES if is_valid_base(kind, value) else NO
    if kind == "ip":
        return YES if value.count("::") == 1 or value.count(":") == 7 else NO
    if kind == "account":
        rotated = (value[4:] + value[:4]).replace(" ", "")
        return (
            YES
            if int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
            else NO
        )
    pattern = {"phone": _NANP_PHONE, "national_id": _SOCIAL_SECURITY}.get(kind)
    return YES if pattern and pattern.fullmatch(value) else ABSTAIN


def placeholder(candidate: Candidate) -> int:
    """Pattern: vote NO if the value is a single repeated word or digit."""
    parts = (
        candidate.words
        if candidate.kind in ("name", "address")
        else extract_digits(candidate.value)
    )
    is_long_enough = len(parts) >= (2 if isinstance(parts, list) else 6)
    return NO if is_long_enough and len(set(parts)) == 1 else ABSTAIN


def embedded(candidate: Candidate) -> int:
    """Pattern: vote NO if the value is a substring of a longer word or number."""
    return NO if candidate.is_embedded else ABSTAIN


def known_start(candidate: Candidate) -> int:
    """Gazetteer: vote YES for a known given name or card prefix, NO for an unknown card prefix."""
    if candidate.kind == "card":
        return YES if extract_digits(candidate.value).startswith(CARD_PREFIXES) else NO
    has_given_name = candidate.kind == "name" and not GIVEN_NAMES.isdisjoint(
        candidate.words[:-1]
    )
    return YES if has_given_name else ABSTAIN


def known_ending(candidate: Candidate) -> int:
    """Gazetteer: vote YES if the last word is a family name, street suffix or top-level domain."""
    gazetteers = {
        "name": FAMILY_NAMES,
        "address": STREET_WORDS,
        "email": TOP_LEVEL_DOMAINS,
    }
    suffixes = gazetteers.get(candidate.kind, frozenset())
    return ABSTAIN if suffixes.isdisjoint(candidate.words[-1:]) else YES


def institution(candidate: Candidate) -> int:
    """Gazetteer: vote NO if a name refers to a place, organisation or published work."""
    is_listed = any(
        word in INSTITUTION_WORDS or word in STREET_WORDS for word in candidate.words
    )
    return NO if candidate.kind == "name" and is_listed else ABSTAIN


def cue(candidate: Candidate) -> int:
    """Context: vote YES if a cue word for this kind closely precedes the value."""
    context_words = candidate.before
    if candidate.kind == "name":
        context_words = context_words[-2:] + candidate.words[:1]
    return ABSTAIN if _CUE_SETS[candidate.kind].isdisjoint(context_words) else YES


def counter_cue(candidate: Candidate) -> int:
    """Context: vote NO if a cue word for a non-PII number closely precedes the value."""
    return ABSTAIN if NEGATIVE_CUES.isdisjoint(candidate.before[-2:]) else NO


LABELERS = (
    strict_format,
    placeholder,
    embedded,
    known_start,
    known_ending,
    institution,
    cue,
    counter_cue,
)
