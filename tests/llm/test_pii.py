"""Test PII spans against reference regular expressions. All personal data here is synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from hoopmart.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    assert_colliding_columns_unchanged,
    assert_runs_in_the_jvm,
    documents,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.league import values
from tests.support.session import get_physical_plan

CARD_NUMBER = "4111111111111111"


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts, **options) -> list:
    return apply_to_texts(spark, lambda text: pii.find_spans(text, **options), texts)


def redact_texts(spark, texts) -> list:
    return apply_to_texts(
        spark, lambda text: pii.redact_text(text, pii.find_spans(text)), texts
    )


def test_core_spans_match_reference_regexes(spark):
    rng = random.Random(16)
    fragments = [
        *"a@@..-_+ ()1😀é\n",
        "x.y",
        "a@b.c",
        "0255",
        "256",
        "1.2.3.4",
        CARD_NUMBER,
    ]
    fragments.append("+1 (555) 010-99")
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "9" * 30 + ".1.1.1",
        "0" * 30 + "1.1.1.1",
    ]
    core_spans = [
        [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in REFERENCE_RULES
        ]
        for spans in detect_spans(spark, texts)
    ]
    assert core_spans == [reference_spans(text) for text in texts]


def test_extended_detectors_use_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": "pay [IBAN] or [IBAN]",
        "pay GB83 WEST 1234 5698 7654 32": None,
        f"{CARD_NUMBER} 5500-0055-5555-5559": "[PAN] [PAN]",
        "card 4111111111111112": None,
        "4222222222222": "[PAN]",
        "invoice 4222222222222": None,
        f"+1 (555) 010-9999 {CARD_NUMBER}": "[TEL] [PAN]",
        "+1 (555) 010-9999": "[PHONE]",
        "219-09-9999": "[SSN]",
        "666-09-9999, or order 219-09-9999": None,
        "Routing: 123456780": "Routing: [ROUTING]",
        "rerouting 123456780": None,
        "routing 123456789": None,
        'API_KEY = "made-up-0123"': 'API_KEY = "[SECRET]"',
        "password=hunter2hunter2": "password=[SECRET]",
        f"password={'x' * 70}1": "password=[SECRET]",
        "password: correcthorsebattery": "password: [SECRET]",
        "the secret: patience, version 4.0": None,
        "AKIA" + "MADEUP00" * 2: "[KEY]",
    }
    assert redact_texts(spark, expected) == [
        redacted or original for original, redacted in expected.items()
    ]


def test_iban_ending_in_full_group_excludes_trailing_text(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "AT61 1904 3002 3457 3201",
    ]
    suffixes = [".", " BIC ABCDBEBB", " EUR", " 2024", " 2024 EUR"]
    redacted = redact_texts(
        spark,
        [" ".join(ibans), *(iban + suffix for iban in ibans for suffix in suffixes)],
    )
    assert redacted == [
        "[IBAN] [IBAN] [IBAN]",
        *[f"[IBAN]{suffix}" for suffix in suffixes] * 3,
    ]


def test_only_nearby_context_words_affect_score(spark):
    texts = [
        CARD_NUMBER,
        f"{CARD_NUMBER} is my VISA",
        f"order {CARD_NUMBER}",
        f"card{' ' * 60}{CARD_NUMBER}",
    ]
    assert [span.score for [span] in detect_spans(spark, texts)] == [0.7, 1, 0.55, 0.7]
    assert [len(spans) for spans in detect_spans(spark, texts, min_score=0.9)] == [
        0,
        1,
        0,
        0,
    ]


def test_long_runs_and_many_spans_do_not_hang_or_overflow(spark):
    adversarial = [
        "a" * 300_000 + " @ 1",
        "1 " * 100_000,
        "7" * 100_000,
        "+1" + "(" * 300_000,
    ]
    pii_heavy = ["é a@b.cd " * 20_000, "a@" + "b." * 100_000 + "c"]
    assert redact_texts(spark, [*adversarial, *pii_heavy]) == [
        *adversarial,
        "é [EMAIL] " * 20_000,
        "[EMAIL]",
    ]


def test_redaction_changes_only_detected_spans(spark):
    rows = [(None, f"\ufeff😀 {CARD_NUMBER}@mail.example\ufeff 1.2.3.4")] * 2
    rows += enumerate(EDGE_CASE_TEXTS)
    corpus_df = with_colliding_columns(documents(spark, rows))
    result_df = pii.redact_documents(corpus_df)
    expected = [(None, "\ufeff😀 [EMAIL]\ufeff [IP]")] * 2 + rows[2:]
    assert values(result_df, "doc_id", "text") == expected
    assert_colliding_columns_unchanged(result_df)
    assert pii.redact_documents(corpus_df.filter(F.lit(False))).isEmpty()


def test_sample_corpus_spans_match_reference_without_shuffle(spark, samples):
    result_df = queries.personal_data_spans(spark, samples / "sf0.01")
    expected = []
    for row in read_sample_table(samples, "sf0.01", "documents").itertuples():
        spans = reference_spans(row.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert values(result_df.drop("spans")) == sorted(expected)
    assert_runs_in_the_jvm(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
