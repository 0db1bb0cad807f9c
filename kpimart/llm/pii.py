"""Detect and mask personally identifiable information (PII).

A regex finds candidate spans, a validator confirms them, and context keywords raise or lower their
score. Everything is a per-row column expression, with no shuffles or Python UDFs. The patterns use
possessive quantifiers and match only from the start of a character run, so a megabyte of digits or
letters is scanned in linear time without overflowing the stack.
"""

import codecs
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    exists,
    flatten,
    get,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from kpimart.llm.columns import (
    let,
    prefix_sums,
    text_or_empty,
    total,
    with_struct_fields,
)

CONTEXT_CHARS = 40
POSITIVE_CUE_BONUS = 0.35
NEGATIVE_CUE_PENALTY = 0.2
MIN_SCORE = 0.5
# Context keywords suggesting that a number is not PII.
NEGATIVE_CUES = (
    "dummy",
    "invoice",
    "isbn",
    "order",
    "placeholder",
    "sample",
    "serial",
    "sku",
    "version",
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return total(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN, which must be uppercase and contain no spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * when(character <= "9", 10).otherwise(100)
            + conv(character, 36, 10).cast("int")
        ) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid(digits: Column) -> Column:
        return length(digits).between(min_digits, max_digits) & passes_luhn(digits)

    return lambda match: let(_extract_digits(match), is_valid)


class Detector(NamedTuple):
    """Detection rule for one kind of PII.

    Matches of ``pattern`` that pass ``valid`` get the base ``score``, plus a bonus if any of the ``cues`` is nearby.
    Every match contains at least one character in ``needs``, so texts with none of them are skipped.
    """

    kind: str
    pattern: str
    needs: str
    score: float
    cues: Sequence[str]
    valid: Callable[[Column], Column] = lambda match: lit(True)


_DIGITS = "0123456789"
_CARD_CUES = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CUES = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
_HOST_CUES = ("address", "client", "host", "ip", "login", "server")

# These base scores are high enough that negative cues cannot push them below MIN_SCORE.
BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.9,
        ("contact", "email", "mail", "write"),
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _DIGITS,
        0.75,
        _HOST_CUES,
        lambda match: match.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}(?![0-9])){{3}}+$"
        ),
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _DIGITS,
        0.85,
        _CARD_CUES,
        _make_card_validator(16, 19),
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        0.75,
        _PHONE_CUES,
        lambda match: length(_extract_digits(match)).between(8, 15),
    ),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        _DIGITS,
        0.85,
        ("account", "bank", "iban", "konto"),
        lambda match: let(
            replace(match, lit(" ")),
            lambda iban: (length(iban) >= 15) & passes_mod97(iban),
        ),
    ),
    Detector(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _DIGITS,
        0.3,
        _CARD_CUES,
        _make_card_validator(13, 15),
    ),
    Detector(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _DIGITS,
        0.4,
        ("social security", "ssn", "taxpayer"),
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Detector(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(-]|[0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _DIGITS,
        0.3,
        _PHONE_CUES,
    ),
    Detector(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}(?![\w:])",
        ":",
        0.6,
        _HOST_CUES,
    ),
    Detector(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        _DIGITS,
        0.3,
        ("apikey", "bearer", "key", "password", "secret", "token"),
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    if not words:
        return lit(0)
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast(
        "int"
    )


def _run_detector(text: Column, detector: Detector) -> Column:
    """Return one detector's scored spans. Offsets are prefix sums of the match and gap lengths."""

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_size = lit(CONTEXT_CHARS)
            context = concat_ws(
                " ", right(gaps[i], context_size), left(gaps[i + 1], context_size)
            )
            adjustment = POSITIVE_CUE_BONUS * _contains_any_word(
                context, detector.cues
            ) - NEGATIVE_CUE_PENALTY * _contains_any_word(context, NEGATIVE_CUES)
            return when(
                detector.valid(matches[i]),
                struct(
                    lit(detector.kind).alias("kind"),
                    (end - length(matches[i])).alias("start"),
                    end.alias("end"),
                    F.round(least(detector.score + adjustment, lit(1.0)), 2).alias(
                        "score"
                    ),
                ),
            )

        ends = prefix_sums(
            transform(matches, lambda match, i: length(gaps[i]) + length(match))
        )
        return array_compact(transform(ends, build_span))

    return let(
        regexp_extract_all(text, lit(detector.pattern), 0),
        lambda matches: when(
            exists(matches, detector.valid),
            let(
                split(text, detector.pattern), lambda gaps: locate_spans(matches, gaps)
            ),
        ),
    )


def detect_spans(
    text: Column,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans ``(kind, start, end, score)`` in ``text``, ordered by detector and then by start.

    Offsets are in code points, and ``end`` is exclusive. Within a kind, matches are leftmost and non-overlapping,
    and a match that fails validation is not retried at a shorter length. Spans of different kinds may overlap.
    """

    def escape_characters(characters: str) -> str:
        return "".join(
            rf"\x{{{ord(character):x}}}" for character in sorted(set(characters))
        )

    def run_detectors(present_chars: Column) -> Column:
        detector_spans = (
            when(
                present_chars.rlike(f"[{escape_characters(detector.needs)}]"),
                _run_detector(text, detector),
            )
            for detector in detectors
        )
        return flatten(array_compact(array(*detector_spans)))

    prefilter_chars = escape_characters(
        "".join(detector.needs for detector in detectors)
    )
    spans = let(regexp_replace(text, f"[^{prefilter_chars}]+", ""), run_detectors).cast(
        _SPANS_SCHEMA
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""

    def build_masked_text(
        utf32_text: Column, boundaries: Column, depths: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def build_segment(boundary: Column, i: Column) -> Column:
            unmasked_start = coalesce(get(boundaries, i - 1)["at"], lit(0))
            segment = concat(
                slice_text(unmasked_start, boundary["at"]),
                lit("["),
                upper(boundary["kind"]),
                lit("]"),
            )
            return when((boundary["step"] == 1) & (depths[i] == 1), segment)

        tail = substr(text, element_at(boundaries, -1)["at"] + 1)
        return concat(array_join(transform(boundaries, build_segment), ""), tail)

    def get_boundaries(span_array: Column, field: str, step: int) -> Column:
        return transform(
            span_array,
            lambda span: struct(
                span[field].alias("at"),
                lit(step).alias("step"),
                span["kind"].alias("kind"),
            ),
        )

    def mask_all(span_array: Column) -> Column:
        sorted_boundaries = sort_array(
            concat(
                get_boundaries(span_array, "start", 1),
                get_boundaries(span_array, "end", -1),
            )
        )
        # UTF-32 uses four bytes per character, so slicing does not need to scan the preceding text.
        return let(
            encode(text, "UTF-32"),
            lambda utf32_text: let(
                sorted_boundaries,
                lambda boundaries: let(
                    prefix_sums(boundaries["step"]),
                    lambda depths: build_masked_text(utf32_text, boundaries, depths),
                ),
            ),
        )

    return let(
        spans,
        lambda span_array: when(size(span_array) > 0, mask_all(span_array)).otherwise(
            text
        ),
    )


def find_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column to ``docs`` by running ``detect_spans`` on each full text.

    Null or empty text has no spans. Rows are processed independently, so duplicate rows and null ids are preserved.
    An existing ``spans`` column is overwritten; all other columns pass through.
    """
    return with_struct_fields(
        docs, struct(detect_spans(text_or_empty(), detectors, min_score).alias("spans"))
    )


def mask_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in the ``text`` column. Null text stays null, and all rows and other columns are preserved."""
    return docs.withColumn(
        "text",
        mask_spans(col("text"), detect_spans(text_or_empty(), detectors, min_score)),
    )
