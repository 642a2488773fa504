"""Extract candidate PII spans: four validated base kinds, plus loose matches for the weak labelers to vote on."""

import re
import string
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40

# Possessive quantifiers and lookbehinds avoid rescanning long runs without changing the matches.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CAPITALISED_WORD_PATTERN = r"\p{Lu}[\p{L}\p{M}'’-]*[\p{Ll}\p{M}]"

# These patterns must also be valid in Arrow's regex engine, which prefilters for the few texts that have a match.
LOOSE_PATTERNS = {
    "secret": r"\b[A-Za-z0-9_-]{20,}",
    "account": r"\b(?:[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?|\d{4}(?:[ -]\d{4}){3}|\d{8,19})\b",
    "national_id": r"\b[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}\b",
    "local_phone": r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}\b",
    "birth_date": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    "address": r"\b[0-9]{1,5}(?: [A-Z][a-z]+){2,4}\b",
    "masked_email": r"\b[\w.-]{1,40} ?[\[(]at[\])] ?[\w-]{1,40}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+",
    "name": rf"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})+",
}
KINDS = (*BASE_KINDS, *LOOSE_PATTERNS)

# Longer runs of capitalised words, such as a title and a name in a heading, become sliding windows of this many words.
_NAME_WORDS = 4
_NAME_RUN_PATTERN = regex.compile(rf"(?<!\w)(?<!\w['’-]){LOOSE_PATTERNS['name']}(?!\w)")

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
            "before": pa.string(),
            "after": pa.string(),
            "is_valid": pa.bool_(),
        }
    )
)


def find_candidates(text: Column) -> Column:
    """Return a text's candidate spans with context, ordered by ``KINDS`` and then start. Offsets are in code points.

    ``is_valid`` indicates that the value passes its kind's range or checksum validation, and is always true for base
    spans. Loose candidates that overlap a base span are excluded.
    """

    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def candidates(texts: pa.Array) -> pa.Array:
        patterns = {"base": "[0-9@]", **LOOSE_PATTERNS}
        match_flags = zip(
            *[
                pc.match_substring_regex(texts, pattern).to_pylist()
                for pattern in patterns.values()
            ]
        )
        kinds_per_text = (
            [kind for kind, is_match in zip(patterns, row) if is_match]
            for row in match_flags
        )
        spans = [
            list(_iter_candidates(text.as_py(), kinds)) if kinds else []
            for text, kinds in zip(texts, kinds_per_text)
        ]
        return pa.array(spans, _CANDIDATES_TYPE)

    return candidates(text)


def _iter_candidates(text: str, kinds: list[str]) -> Iterator[tuple]:
    spans = (
        [(*span, True) for span in _iter_base_spans(text)] if "base" in kinds else []
    )
    base_span_mask = bytearray(len(text))
    for _, start, end, _ in spans:
        base_span_mask[start:end] = b"\1" * (end - start)
    for kind in filter(LOOSE_PATTERNS.get, kinds):
        for start, end in _iter_loose_spans(text, kind):
            if base_span_mask.find(1, start, end) < 0:
                spans.append(
                    (kind, start, end, kind == "account" and _is_iban(text[start:end]))
                )
    for kind, start, end, is_valid in spans:
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield kind, start, end, text[start:end], before, after, is_valid


def _iter_loose_spans(text: str, kind: str) -> Iterator[tuple[int, int]]:
    if kind != "name":
        yield from (
            match.span() for match in re.finditer(LOOSE_PATTERNS[kind], text, re.ASCII)
        )
        return
    for run in _NAME_RUN_PATTERN.finditer(text):
        starts = list(
            accumulate(
                (len(word) + 1 for word in run[0].split(" ")), initial=run.start()
            )
        )
        yield from (
            (start, next_start - 1)
            for start, next_start in zip(
                starts, starts[min(_NAME_WORDS, len(starts) - 1) :]
            )
        )


def _iter_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each base kind, skipping those that fail validation."""
    cursor = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = match.start()
        if start < cursor:
            yield "email", start, (cursor := match.end())
    for match in _IP_PATTERN.finditer(text):
        if all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match[0].split(".")
        ):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        compact[0].isalpha()
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )
