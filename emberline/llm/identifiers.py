"""Column expressions for regex-based detection of direct personal identifiers (PII)."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from emberline.functions.binding import let
from emberline.llm.spans import match_spans

_MENTIONS_TYPE = "array<struct<kind: string, start: int, end: int, entity: long>>"


class Detector(NamedTuple):
    """A detection rule for one kind of PII.

    `pattern` runs only on texts that pass the cheap `might_hold` prefilter. Matches that fail
    `valid` are dropped. `spelling` returns a match's canonical form, which identifies the entity.
    """

    kind: str
    pattern: str
    might_hold: Callable[[Column], Column] = isnotnull
    valid: Callable[[Column], Column] = isnotnull
    spelling: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(value, r"\."), lambda part: part.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    def is_valid_card(digits: Column) -> Column:
        reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
        luhn_sum = aggregate(
            transform(reversed_digits, apply_weight), lit(0), lambda acc, x: acc + x
        )
        return length(digits).between(16, 19) & (luhn_sum % 10 == 0)

    return let(_extract_digits(value), is_valid_card)


def _has_embedded_number(value: Column) -> Column:
    """Check for a phone or card number that other detectors miss because of adjacent digits."""
    card_pattern = r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    has_card = exists(regexp_extract_all(value, lit(card_pattern), 0), _is_card_number)
    n_digits = length(_extract_digits(value))
    return (value.startswith("+") & (n_digits > 15)) | ((n_digits > 16) & has_card)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# matching time and unbounded stack use on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        might_hold=lambda text: text.contains("@"),
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_digit,
        _is_ipv4_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _has_digit,
        _is_card_number,
        _extract_digits,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        might_hold=lambda text: text.contains("+"),
        valid=lambda value: length(_extract_digits(value)).between(8, 15),
        spelling=_extract_digits,
    ),
    Detector(
        "numbers",
        r"\+?[0-9][\x20().0-9-]*[0-9]",
        _has_digit,
        _has_embedded_number,
        _extract_digits,
    ),
)


def find_identifiers(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return an array of `(kind, start, end, entity)` mentions, ordered by detector, then position.

    `entity` is a hash shared by all mentions of the same identifier.
    """

    def find_mentions(detector: Detector) -> Column:
        def build_mention(span: Column) -> Column:
            kind = lit(detector.kind)
            entity = xxhash64(kind, detector.spelling(span["value"]))
            return struct(kind, span["start"], span["end"], entity)

        matches = match_spans(text, lit(detector.pattern))
        valid_matches = F.filter(matches, lambda span: detector.valid(span["value"]))
        mentions = transform(valid_matches, build_mention).cast(_MENTIONS_TYPE)
        return when(detector.might_hold(text), mentions).otherwise(
            array().cast(_MENTIONS_TYPE)
        )

    return concat(*map(find_mentions, detectors))
