"""Weak supervision labeling functions. Each votes on a candidate span: 1 (PII), -1 (not PII) or 0 (abstain)."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# The standard format of each PII kind.
_FORMAT_PATTERNS = {
    "email": r"\.[A-Za-z]{2,}$",
    "ip": r"^[1-9]\d{1,2}(?:\.(?:0|[1-9]\d*)){3}$",
    "card": r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{3,4}$",
    "phone": r"^\+[1-9]",
    "secret": r"^(?=.{32})(?:\D*+\d++){5}",
    "account": r"^(?:[A-Z]{2}\d\d|\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$)",
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
    "local_phone": r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
    "masked_email": r"[A-Za-z]{2}$",
}
_PLACEHOLDER_PATTERN = r"^\W*+(\w)(?:\W*+\1)++$|(?i:xxxxxx|placeholder)"

# Common given names in English, German, French and Spanish, in that order.
_GIVEN_NAMES = _any_of("""
    Alice Andrew Barbara Charles Daniel David Elizabeth Emily Emma George James Jane Jennifer Jessica John Joseph Karen
    Linda Margaret Mary Matthew Michael Olivia Patricia Paul Peter Richard Robert Sarah Susan Thomas William
    Andreas Anna Günter Hans Jörg Julia Jürgen Katharina Klaus Lukas Monika Petra Sabine Stefan Ursula Wolfgang
    André Camille Catherine Élise François Hélène Isabelle Jacques Jean Louis Marie Michel Nathalie Nicolas Philippe
    Pierre Sophie
    Ana Antonio Carlos Carmen Francisco Isabel Javier Jesús Jose José Juan Laura Luis Manuel Maria María Miguel
    """)
_STREET_TYPES = _any_of(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
)
_NON_PERSON_WORDS = _any_of(
    "Airport Bank City College Company Foundation Hospital Inc License Ltd Museum School University"
)

# Known indicators of each kind: email providers, card issuers, API key prefixes, street types and given names.
_GAZETTEER_PATTERNS = {
    "email": r"(?i)@"
    + _any_of("aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"),
    "card": r"^(?:4|5[1-5]|3[47]|6011)",
    "secret": r"^" + _any_of("AIza AKIA eyJ gh[pos]_ glpat- sk- sk_live_ xox[bp]-"),
    "address": rf" {_STREET_TYPES}\b",
    "name": rf"(?<!\pL){_GIVEN_NAMES}[ -]",
}
_NEGATIVE_GAZETTEER_PATTERNS = {
    "email": r"(?i)^" + _any_of("info noreply no-reply postmaster support") + "@",
    "ip": r"^(?:0|127|255)\.",
    "local_phone": r"^\(?8(?:00|77|88)\b",
    "name": rf"\b{_NON_PERSON_WORDS}\b",
}

# Context keywords that precede each PII kind, and those that precede a non-sensitive number or code.
_CUES = {
    "email": "contact email mail write",
    "ip": "address client from host ip server",
    "card": "amex card carte karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone",
    "secret": "apikey auth bearer credentials? key passwd password secret token",
    "account": "account acct card compte cuenta iban konto passport routing",
    "national_id": "insurance security ssn taxpayer",
    "local_phone": "call cell fax mobile phone tel telefon telephone",
    "birth_date": "birth birthday born dob geboren nacid[ao] naissance",
    "address": "address adresse lives? resides?",
    "masked_email": "contact email mail write",
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient regards signed sincerely sra?",
}
_NEGATIVE_CUES = "build checksum commit digest doi hash invoice isbn md5 order serial sha[0-9]* sku tracking version"


def _matches(span: Column, field: str, patterns: Mapping[str, str]) -> Column:
    return F.coalesce(
        *[
            F.when(span["kind"] == kind, span[field].rlike(pattern))
            for kind, pattern in patterns.items()
        ]
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _build_cue_pattern(words: str, max_gap_words: int) -> str:
    return rf"(?i)(?<![a-z]){_any_of(words)}(?:[\W_]++[^\W_]++){{0,{max_gap_words}}}[\W_]*+$"


def _has_negative_cue(span: Column) -> Column:
    return span["before"].rlike(_build_cue_pattern(_NEGATIVE_CUES, 1))


def format_vote(span: Column) -> Column:
    """Vote for values in their kind's standard format and against placeholders.

    A format match is ignored after a negative cue, because hashes and order numbers resemble keys and account numbers.
    """
    return _vote(
        _matches(span, "value", _FORMAT_PATTERNS) & ~_has_negative_cue(span),
        span["value"].rlike(_PLACEHOLDER_PATTERN),
    )


def checksum_vote(span: Column) -> Column:
    return span["is_valid"].cast("int")


def gazetteer_vote(span: Column) -> Column:
    return _vote(
        _matches(span, "value", _GAZETTEER_PATTERNS),
        _matches(span, "value", _NEGATIVE_GAZETTEER_PATTERNS),
    )


def cue_vote(span: Column) -> Column:
    cue_patterns = {
        kind: _build_cue_pattern(words, 1 if kind == "name" else 2)
        for kind, words in _CUES.items()
    }
    return _vote(_matches(span, "before", cue_patterns), _has_negative_cue(span))


def setting_vote(span: Column) -> Column:
    """Vote for secrets assigned as quoted strings, and against values embedded in a path, word or decimal number."""
    is_embedded = span["before"].rlike(r"(?:[/#$\pL]|\d[.,])$") | span["after"].rlike(
        r"^(?:[/\pL]|[.,]\d)"
    )
    return _vote(
        (span["kind"] == "secret") & span["before"].rlike("""[=:] ?["']$"""),
        is_embedded,
    )


LABELERS = {
    "format": format_vote,
    "checksum": checksum_vote,
    "gazetteer": gazetteer_vote,
    "cue": cue_vote,
    "setting": setting_vote,
}
