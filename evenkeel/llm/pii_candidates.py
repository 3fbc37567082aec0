"""PII candidate generation and feature extraction using only built-in SQL functions.

The patterns use possessive quantifiers and lookbehinds to prevent catastrophic backtracking and
stack overflows on any input.
"""

import operator
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from evenkeel.llm.spans import let, prefix_scan

_CONTEXT_CHARS = 32

_OCTET = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_STREET = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way"


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of the value's digits modulo 10, which is 0 for a valid card number."""
    digits = reverse(regexp_extract_all(value, lit(r"\d"), 0)).cast("array<int>")
    weighted = transform(digits, lambda digit, i: digit * (1 + i % 2))
    return (
        aggregate(weighted, lit(0), lambda acc, n: acc + n + (n > 9).cast("int")) % 10
    )


def _count_matches(value: Column, pattern: str) -> Column:
    return regexp_count(value, lit(pattern))


def _is_card(value: Column) -> Column:
    return when(
        _count_matches(value, r"\d").between(12, 19), luhn_remainder(value) == 0
    ).otherwise(False)


@dataclass(frozen=True)
class CandidateGenerator:
    """A pattern for candidate spans of one kind. Matches that pass ``rule`` always count as PII.

    ``needs`` is a cheaper prefilter pattern present in every match; texts without it are skipped.
    """

    kind: str
    pattern: str
    rule: Callable[[Column], Column] = lambda value: lit(False)
    needs: str = r"\d"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        needs="@",
    ),
    CandidateGenerator(
        "ip",
        r"(?<!\d)\d++(?:\.\d++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    CandidateGenerator("card", r"\d(?:[ -]?\d){11,}+", _is_card),
    CandidateGenerator(
        "phone",
        r"\+\d[ ().\d-]+\d",
        lambda value: _count_matches(value, r"\d").between(9, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++(?i:{_AT}[\w-]++(?:{_DOT}[\w-]++)++)",
        needs=rf"[aA@](?i)t?(?<=[\[({{ ]at| @)[\])}} ] ?[\w-]++{_DOT}[\w-]",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+?\d{1,3}[ .-])?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}\b",
    ),
    CandidateGenerator(
        "phone", r"(?<![\w+])(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]?\d{2,4}){2,4}\b"
    ),
    CandidateGenerator(
        "card", r"(?<!\d)\d{4}([ .-]?)\d{4,6}\1\d{4,5}(?:\1\d{3,4})?(?!\d)"
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidateGenerator("national_id", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b"
    ),
    CandidateGenerator("birth_date", r"(?<![\w.])\d{1,4}([./-])\d{1,2}\1\d{2,4}\b"),
    CandidateGenerator(
        "address", rf"(?<!\w)\d{{1,5}}(?: [A-Z][a-z]++){{1,3}} (?:{_STREET})\b"
    ),
)

KINDS = tuple(dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS))
RULE_KINDS = KINDS[:4]

# Keywords that indicate a kind of PII, or non-PII ("other"), when found shortly before a span.
CONTEXT_KEYWORDS = {
    "email": "mail|email|contact|write|reach",
    "ip": "ip|ipv6|host|client|login",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|telefon|call|fax|mobile|cell",
    "national_id": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "other": "order|invoice|ticket|ref|serial|part|isbn|sku|tracking|version|build|total|released",
}

# Patterns for a span's count features and boolean shape features.
_COUNT_FEATURE_PATTERNS = (
    r"\d",
    "[A-Za-z]",
    r"\w+",
    " ",
    "-",
    r"\.",
    ":",
    "/",
    r"[\[({]",
    r"(?i)\bdot\b|@",
)
_SHAPE_FEATURE_PATTERNS = (
    r"^\+",
    r"^\(?0",
    "^[3-6]",
    r"\d{5}",
    "::",
    r"^(?:19|20)\d\d\b|\b(?:19|20)\d\d$",
)


def find_candidates(text: Column) -> Column:
    """Return each generator's leftmost non-overlapping matches with their ``value`` and context."""
    matches_by_prefilter = defaultdict(list)
    for generator_index, generator in enumerate(CANDIDATE_GENERATORS):
        matches_by_prefilter[generator.needs].append(_matches(text, generator_index))
    prefiltered = (
        when(text.rlike(prefilter), concat(*matches))
        for prefilter, matches in matches_by_prefilter.items()
    )
    return concat(*(matches.otherwise(array()) for matches in prefiltered))


def features(candidate: Column) -> Column:
    """Build an integer feature vector from a candidate's generator, format and context."""
    value = candidate.value
    before = candidate.before
    after = candidate.after
    has_keyword = {
        kind: before.rlike(rf"(?i)\b(?:{keywords})\b[^\d\n]*$")
        for kind, keywords in CONTEXT_KEYWORDS.items()
    }
    flags = [
        *(candidate.generator == index for index in range(len(CANDIDATE_GENERATORS))),
        *map(value.rlike, _SHAPE_FEATURE_PATTERNS),
        candidate.by_rule,
        _is_card(value),
        coalesce(
            *(when(candidate.kind == k, flag) for k, flag in has_keyword.items()),
            lit(False),
        ),
        has_keyword["other"],
        before.rlike(r"(?:\w[/.-]?|[#$€£] ?)\z"),
        before.rlike(r"[\d)] \z"),
        after.rlike(r"^[/.,:-]?\w"),
        after.rlike(r"^ \d"),
    ]
    counts = [
        length(value),
        *(_count_matches(value, pattern) for pattern in _COUNT_FEATURE_PATTERNS),
    ]
    return concat(array(*flags).cast("array<int>"), array(*counts))


def _matches(text: Column, generator_index: int) -> Column:
    """Return one generator's matches as candidate spans.

    Spark does not report match offsets, so they are derived from cumulative match and gap lengths.
    """
    generator = CANDIDATE_GENERATORS[generator_index]

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: struct(
                lit(generator.kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                generator.rule(values[i]).alias("by_rule"),
                lit(generator_index).alias("generator"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(
            split(text, generator.pattern), lambda gaps: build_spans(values, gaps)
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(generator.pattern), 0), locate_matches)
