"""Detects PII (email addresses, IP addresses, card numbers and phone numbers) and replaces text spans.

All functions build column expressions. Offsets are zero-based code point positions with exclusive ends.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    forall,
    greatest,
    length,
    lit,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from cardvigil.functions.columns import any_of, let_bind
from cardvigil.llm.expressions import extract_matches, prefix_scan

_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiDetector:
    """Detects leftmost, non-overlapping matches of `pattern`. Matches that fail `accepts` are dropped, not retried."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(extract_matches(value, "[0-9]")), luhn_term)
    return length(_extract_digits(value)).between(16, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. Without them, a long run of
# letters takes quadratic time and a long run of digits overflows the stack.
DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiDetector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    PiiDetector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiDetector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
PII_KINDS = tuple(detector.kind for detector in DETECTORS)


def contains_pii(text: Column) -> Column:
    """Return whether any detector finds PII in `text`. Null text returns false."""
    has_match = any_of(
        exists(extract_matches(text, detector.pattern), detector.accepts)
        for detector in DETECTORS
    )
    return when(text.rlike("[0-9@]"), has_match).otherwise(False)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return each match's `value`, `start` and `end`, and the text `before` and `after` it up to the adjacent matches."""

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_span(end: Column, i: Column) -> Column:
            fields = {"value": values[i], "start": end - length(values[i]), "end": end}
            fields |= {"before": gaps[i], "after": gaps[i + 1]}
            return struct(*(field.alias(name) for name, field in fields.items()))

        end_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(end_deltas, add), build_span)

    return let_bind(
        struct(
            extract_matches(text, pattern).alias("values"),
            split(text, pattern).alias("gaps"),
        ),
        build_spans,
    )


def mentions(text: Column) -> Column:
    """Return validated PII spans (see `find_match_spans`) with their `kind`, ordered by `PII_KINDS`, then position."""

    def detect_spans(detector: PiiDetector) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, detector.pattern),
            lambda match: detector.accepts(match["value"]),
        )
        return transform(
            valid_matches, lambda match: match.withField("kind", lit(detector.kind))
        )

    return concat(*map(detect_spans, DETECTORS))


def sort_spans(spans: Column) -> Column:
    """Sort spans by `start`, longest first on ties, and add `covered`, the maximum `end` of all preceding spans."""
    keyed_spans = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )

    def add_covered_offsets(sorted_spans: Column) -> Column:
        running_max_ends = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        return let_bind(
            running_max_ends,
            lambda ends: transform(
                sorted_spans, lambda span, i: span.withField("covered", ends[i])
            ),
        )

    return let_bind(sort_array(keyed_spans)["span"], add_covered_offsets)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its `replacement`. Spans contained in another span are ignored."""

    def apply_replacements(utf32_bytes: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan the text from the start.
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_BOM),
                    substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column) -> Column:
            return concat(
                slice_text(span["covered"], greatest(span["covered"], span["start"])),
                span["replacement"],
            )

        outermost_spans = F.filter(
            sort_spans(spans), lambda span: span["end"] > span["covered"]
        )
        suffix = slice_text(coalesce(array_max(spans["end"]), lit(0)), length(text))
        return concat(array_join(transform(outermost_spans, build_segment), ""), suffix)

    return let_bind(encode(text, "UTF-32"), apply_replacements)
