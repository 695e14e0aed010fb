"""Labeling functions that vote on whether a candidate span is PII.

A span is a struct column with its `kind`, its `value`, and the text `before` and `after` it.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
    zeroifnull,
)

MIN_CARD_DIGITS = 13

# Gazetteers. The name lists cover common English, German, French and Spanish names.
GIVEN_NAMES = """Alice Ana Andrea Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire
    Daniel David Elizabeth Emily Emma Hans Isabel James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Karen Klaus Laura Linda Lisa Louis Lucas Lukas Manuel Maria Marie Mark Mary
    María Michael Michel Monika Nathalie Patricia Paul Peter Pierre Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas William"""
SURNAMES = """Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer
    Garcia García González Jackson Johnson Jones Kim Lee López Martin Martínez Meyer Miller Moore
    Moreau Müller Nguyen Patel Petit Pérez Rodríguez Schmidt Schneider Smith Sánchez Taylor Thompson
    Wagner Wang Weber White Williams Wilson"""
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
INSTITUTIONS = """Bank City College Commons Company County Foundation Group Inc Institute Kingdom
    License Public School States University"""
ROLE_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
EMAIL_TLDS = "com de edu es fr gov io net org uk"

# Context keywords that indicate each kind of PII, and keywords that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-mail email mail mailto write",
    "ip": "address client connected host ip login",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone",
    "ssn": "security social ssn",
    "name": "author dear name named regards signed sincerely",
    "address": "address deliver lives living resides ship",
}
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
NON_PII_NUMBER_KEYWORDS = (
    "build invoice isbn order ref release serial sku tracking version"
)


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes 1 for PII, -1 for non-PII and 0 to abstain.

    `reliability` is the prior accuracy of its votes, which is re-estimated from the corpus.
    `at_least` is a lower bound on that estimate. A labeler meant to override others needs a high
    lower bound, as it would otherwise be penalized for disagreeing with them.
    """

    name: str
    reliability: float
    vote: Callable[[Column], Column]
    at_least: float = 0.55


def count_digits(span: Column) -> Column:
    return length(_extract_digits(span))


def is_well_formed(span: Column) -> Column:
    """Check the value's range, length and checksum. Return null for kinds that have no checks."""
    value = span["value"]
    octets = split(value, r"\.").try_cast("array<int>")
    return _dispatch_by_kind(
        span,
        email=lit(True),
        ip=forall(octets, lambda octet: octet.isNotNull() & (octet <= 255)),
        card=count_digits(span).between(MIN_CARD_DIGITS, 19)
        & _passes_luhn(_extract_digits(span)),
        phone=count_digits(span).between(8, 15),
        ssn=~value.rlike("^(?:000|666|9)|-00-|0000$"),
    )


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span["value"], "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0).cast(
        "array<int>"
    )
    total = aggregate(
        transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
    )
    return total % 10 == 0


def _build_keyword_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _dispatch_by_kind(span: Column, **checks: Column) -> Column:
    return coalesce(
        *(when(span["kind"] == kind, check) for kind, check in checks.items())
    )


def _make_pattern_voter(
    field: str,
    positive_patterns: Mapping[str, str],
    negative_patterns: Mapping[str, str],
) -> Callable[[Column], Column]:
    """Build a voter that matches `field` against per-kind patterns, trying positive ones first."""

    def vote(span: Column) -> Column:
        votes = (
            when((span["kind"] == kind) & span[field].rlike(pattern), label)
            for label, patterns in ((1, positive_patterns), (-1, negative_patterns))
            for kind, pattern in patterns.items()
        )
        return coalesce(*votes, lit(0))

    return vote


def _vote_on_passed_checks(span: Column) -> Column:
    """Vote 1 on well-formed spans, except phone numbers, where length alone is not evidence."""
    return zeroifnull(((span["kind"] != "phone") & is_well_formed(span)).cast("int"))


def _vote_on_failed_checks(span: Column) -> Column:
    return zeroifnull(is_well_formed(span).cast("int") - 1)


def _vote_on_title(span: Column) -> Column:
    """Vote 1 on a name after a title, and -1 on one with neither a title nor a gazetteer match."""
    has_title = span["before"].rlike(_build_keyword_pattern(TITLES) + r"\.? \z")
    is_unknown = ~span["value"].rlike(
        _build_keyword_pattern(f"{GIVEN_NAMES} {SURNAMES}")
    )
    return (
        when(span["kind"] != "name", 0)
        .when(has_title, 1)
        .otherwise(-is_unknown.cast("int"))
    )


def _vote_on_boundaries(span: Column) -> Column:
    """Vote -1 on a span that is part of a longer word, path or number."""
    is_embedded = span["before"].rlike(r"[\w/#$]\z") | span["after"].rlike(
        r"^(?:[\w/]|\.[0-9])"
    )
    return -is_embedded.cast("int")


_POSITIVE_FORMAT_PATTERNS = {
    "card": r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})$",
    "phone": r"\([0-9]+\)|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$",
    "ip": r"^(?:1?[0-9]{2}|2[0-2][0-9])\.",
}
_NEGATIVE_FORMAT_PATTERNS = {"card": "", "ip": r"^[0-9](?:\.[0-9]{1,2}){3}$"}
_POSITIVE_PREFIX_PATTERNS = {
    "name": "^" + _build_keyword_pattern(GIVEN_NAMES),
    "card": "^(?:2[2-7]|3[04-8]|4|5[1-5]|6[0245])",
}
_NEGATIVE_PREFIX_PATTERNS = {
    "card": "",
    "email": "^" + _build_keyword_pattern(ROLE_MAILBOXES),
    "ip": r"^(?:0|10|127|192\.168|255)\.",
}
_POSITIVE_SUFFIX_PATTERNS = {
    "name": _build_keyword_pattern(SURNAMES) + "$",
    "address": _build_keyword_pattern(STREET_TYPES) + "$",
    "email": _build_keyword_pattern(EMAIL_TLDS) + "$",
}
_NEGATIVE_SUFFIX_PATTERNS = {
    "name": _build_keyword_pattern(INSTITUTIONS) + "$",
    "address": "",
}
_POSITIVE_CONTEXT_PATTERNS = {
    kind: "(?iu)" + _build_keyword_pattern(words)
    for kind, words in CONTEXT_KEYWORDS.items()
}
_NEGATIVE_CONTEXT_PATTERNS = dict.fromkeys(
    ("ip", "card", "phone", "ssn"),
    "(?i)" + _build_keyword_pattern(NON_PII_NUMBER_KEYWORDS) + r".{0,9}\z",
)

# An empty negative pattern matches every value, so the vote is -1 unless the positive one matches.
LABELERS = (
    Labeler("regex_passed_checks", 0.9, _vote_on_passed_checks),
    Labeler("regex_failed_checks", 0.999, _vote_on_failed_checks, at_least=0.999),
    Labeler(
        "regex_layout",
        0.7,
        _make_pattern_voter(
            "value", _POSITIVE_FORMAT_PATTERNS, _NEGATIVE_FORMAT_PATTERNS
        ),
    ),
    Labeler(
        "gazetteer_opening",
        0.8,
        _make_pattern_voter(
            "value", _POSITIVE_PREFIX_PATTERNS, _NEGATIVE_PREFIX_PATTERNS
        ),
    ),
    Labeler(
        "gazetteer_ending",
        0.8,
        _make_pattern_voter(
            "value", _POSITIVE_SUFFIX_PATTERNS, _NEGATIVE_SUFFIX_PATTERNS
        ),
    ),
    Labeler(
        "context_cue",
        0.9,
        _make_pattern_voter("before", _POSITIVE_CONTEXT_PATTERNS, {}),
    ),
    Labeler(
        "context_counter_cue",
        0.95,
        _make_pattern_voter("before", {}, _NEGATIVE_CONTEXT_PATTERNS),
        at_least=0.95,
    ),
    Labeler("context_title", 0.9, _vote_on_title),
    Labeler("context_edges", 0.85, _vote_on_boundaries),
)
