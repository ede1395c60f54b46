"""PII detection and redaction using native Spark expressions, with no shuffle.

A regex finds candidate spans, a validator checks them, and context keywords raise or lower each
span's score. Patterns use possessive quantifiers and are anchored at the start of a run wherever
that preserves their matches, to prevent catastrophic backtracking and stack overflows.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm import checksums
from hoopmart.llm.arrays import let, prefix_scan, cumulative_sum

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.15

SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
UTF_32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    `pattern` is a Java regex that must not match the empty string. A match that fails `confirm` is
    dropped without retrying a shorter one. `trigger` is a cheaper prefilter regex that lets most
    texts skip the full search; every match must contain a match of it. A `fallback` span is dropped
    if it is contained in an earlier span.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    trigger: str = "[0-9]"
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    fallback: bool = False


def _make_card_validator(min_digits: int) -> Callable[[Column], Column]:
    return lambda number: checksums.digit_count(number).between(
        min_digits, 19
    ) & checksums.passes_luhn(number)


CARD_KEYWORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
PHONE_KEYWORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
BANK_KEYWORDS = ("bank", "account", "transfer", "konto", "compte", "cuenta")
SERIAL_KEYWORDS = ("order", "invoice", "tracking", "serial", "isbn", "sku")
SECRET_NAME_PATTERN = "password|passwd|secret|token|api[_-]?key"
# Minimum length of a secret with no digits, to avoid flagging an ordinary word after "token:".
PASSPHRASE_CHARS = 16

# Countries whose IBANs end in a full group of four, keyed by length (ISO 13616). Other IBANs end
# in a shorter group, but these need an exact length so the match does not run into the next word.
WHOLE_GROUP_IBANS = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    32: "LC",
}


def _iban_pattern() -> str:
    group = "(?: [A-Z0-9]{4})"
    fixed_length_patterns = [
        f"(?<=(?:{countries.replace(' ', '|')})..){group}{{{length // 4 - 1}}}"
        for length, countries in WHOLE_GROUP_IBANS.items()
    ]
    account_patterns = [
        "[A-Z0-9]{11,30}",
        *fixed_length_patterns,
        group + "{2,7}(?: [A-Z0-9]{1,3})?",
    ]
    return rf"\b[A-Z]{{2}}[0-9]{{2}}(?:{'|'.join(account_patterns)})\b"


# Pattern and validator are sufficient here: context never lowers these scores below `MIN_SCORE`.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        trigger="@",
        supporting=("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        checksums.has_byte_parts,
        supporting=("ip", "address", "host", "server", "client"),
        doubting=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        _make_card_validator(14),
        supporting=CARD_KEYWORDS,
        doubting=SERIAL_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        lambda number: checksums.digit_count(number).between(10, 15),
        supporting=PHONE_KEYWORDS,
    ),
)

# Base scores below `MIN_SCORE` need a positive keyword; a negative keyword suppresses some others.
CONTEXT_RECOGNIZERS = (
    Recognizer(
        "iban",
        _iban_pattern(),
        0.7,
        checksums.passes_mod_97,
        supporting=("iban", *BANK_KEYWORDS),
        fallback=True,
    ),
    # A card's primary account number (PAN) that is adjacent to other digits or has only 13 digits.
    Recognizer(
        "pan",
        r"\b[2-6](?:[0-9]{12,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        0.55,
        _make_card_validator(13),
        supporting=CARD_KEYWORDS,
        doubting=SERIAL_KEYWORDS,
        fallback=True,
    ),
    # A North American phone number that is adjacent to other digits or has no country code.
    Recognizer(
        "tel",
        r"(?:\+1[ -]?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        0.55,
        supporting=PHONE_KEYWORDS,
        doubting=SERIAL_KEYWORDS,
        fallback=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.55,
        supporting=("ssn", "social security"),
        doubting=SERIAL_KEYWORDS,
        fallback=True,
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        0.3,
        checksums.passes_routing_check,
        supporting=("routing", "aba", *BANK_KEYWORDS),
        doubting=SERIAL_KEYWORDS,
        fallback=True,
    ),
    Recognizer(
        "key",
        r"\bA[KS]IA[A-Z0-9]{16}\b",
        0.7,
        trigger="A[KS]IA",
        supporting=("key", "access", "credentials"),
        fallback=True,
    ),
    Recognizer(
        "secret",
        rf"""(?<=[=: "'])(?i)(?<=(?:{SECRET_NAME_PATTERN})["']? ?[=:] ?["']?)"""
        r"""[^\s"']{8,}+""",
        0.6,
        lambda value: value.rlike("[0-9]") | (F.length(value) >= PASSPHRASE_CHARS),
        trigger="[=:]",
        doubting=("example", "placeholder"),
        fallback=True,
    ),
)

RECOGNIZERS = (*CORE_RECOGNIZERS, *CONTEXT_RECOGNIZERS)


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the validated PII spans scoring at least `min_score`. Null or empty text has none.

    Each span has `start` and exclusive `end` offsets in code points, its recognizer's list index
    (`rank`) and `kind`, and a `score` of at most 1. Spans are sorted by start, then rank. Spans of
    the same kind never overlap, but spans of different kinds may.
    """
    empty_spans = F.array().cast(SPANS_TYPE)

    def run_recognizers(input_text: Column) -> Column:
        span_arrays = []
        for trigger in dict.fromkeys(recognizer.trigger for recognizer in recognizers):
            spans = [
                _find_validated_spans(input_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
                if recognizer.trigger == trigger
            ]
            span_arrays.append(
                F.when(input_text.rlike(trigger), F.concat(*spans)).otherwise(
                    empty_spans
                )
            )
        return F.sort_array(
            F.filter(
                F.concat(empty_spans, *span_arrays),
                lambda span: span.score >= min_score,
            )
        )

    fallback_ranks = [
        rank for rank, recognizer in enumerate(recognizers) if recognizer.fallback
    ]
    spans = let(text.cast("string"), run_recognizers)
    return let(
        spans, lambda sorted_spans: _drop_contained_spans(sorted_spans, fallback_ranks)
    )


def redact_text(text: Column, spans: Column) -> Column:
    """Replace each span from `find_spans` with a placeholder such as `[EMAIL]`. Nulls are preserved.

    Overlapping spans are merged into one placeholder, named after the first span's kind.
    """

    def build_redacted_text(
        pii_spans: Column, utf32_text: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so a code point can be indexed without scanning from the start.
            chunk = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(UTF_32_BOM), chunk), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), placeholder),
            )

        suffix = slice_text(
            max_ends[F.size(pii_spans)], (F.length(utf32_text) / 4).cast("int")
        )
        return F.concat(
            F.array_join(F.transform(pii_spans, render_segment), ""), suffix
        )

    def replace_spans(pii_spans: Column) -> Column:
        bindings = F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            _running_max_end(pii_spans).alias("reach"),
        )
        redacted = let(
            bindings,
            lambda bound: build_redacted_text(pii_spans, bound.wide, bound.reach),
        )
        return F.when(F.size(pii_spans) > 0, redacted).otherwise(text)

    return let(spans, replace_spans)


def redact_documents(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact PII in the `text` column, preserving all rows and other columns."""
    text = F.col("text").cast("string")
    return documents.withColumn(
        "text", redact_text(text, find_spans(text, recognizers, min_score))
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find one recognizer's spans. Spark gives no match offsets, so sum the match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], context_chars), F.left(gaps[i + 1], context_chars)
            )
            span = F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_context(context, recognizer).alias("score"),
            )
            return (
                F.when(recognizer.confirm(matches[i]), span)
                if recognizer.confirm
                else span
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.filter(
            F.transform(cumulative_sum(segment_lengths), build_span),
            lambda span: span.isNotNull(),
        )

    bindings = F.struct(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0).alias("matches"),
        F.split(text, recognizer.pattern).alias("gaps"),
    )
    return let(bindings, lambda bound: locate_matches(bound.matches, bound.gaps))


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    score = F.lit(recognizer.score)
    adjustments = (
        (recognizer.supporting, POSITIVE_CONTEXT_BONUS),
        (recognizer.doubting, -NEGATIVE_CONTEXT_PENALTY),
    )
    for keywords, delta in adjustments:
        if keywords:
            keyword_pattern = (
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
            )
            score += F.when(context.rlike(keyword_pattern), delta).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 6)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the first i spans, for i from 0 to the number of spans."""
    return prefix_scan(F.array_prepend(spans.getField("end"), 0), F.greatest)


def _drop_contained_spans(spans: Column, ranks: list[int]) -> Column:
    """Drop spans of the given ranks that are contained in an earlier span."""

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: ~span.rank.isin(ranks) | (span.end > max_ends[i])
        )

    return let(_running_max_end(spans), filter_spans)
