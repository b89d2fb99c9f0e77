"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import random
import re

import pytest

from stayframe.llm.pii import CORE_RECOGNIZERS, find_pii, passes_luhn, passes_mod97
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_df_from_rows,
    make_df_from_texts,
    with_conflicting_columns,
)


def core_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            13 <= len(weighted) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_checksums():
    assert passes_luhn("4111 1111 1111 1111") and not passes_luhn("4111 1111 1111 1112")
    assert passes_mod97("GB82 WEST 1234 5698 7654 32")
    assert not passes_mod97("GB82 WEST 1234 5698 7654 23")


def test_core_recognizers_match_reference_scan_in_any_context(spark):
    rng = random.Random(18)
    fragments = [
        "@",
        "a.b",
        "_",
        ".",
        "1.2",
        "025.",
        "300",
        "+4",
        "4111",
        " ",
        "-",
        "(",
        "😀",
        "٣",
    ]
    texts = [
        "".join(rng.choices([*fragments, " version ", "18181818"], k=80))
        for _ in range(800)
    ]
    kinds = {recognizer.kind for recognizer in CORE_RECOGNIZERS}
    rows = sorted(find_pii(make_df_from_texts(spark, texts)).collect())
    actual = [[span[:3] for span in row.pii if span.kind in kinds] for row in rows]
    assert actual == list(map(core_spans, texts))
    assert {span[0] for spans in actual for span in spans} == kinds


def test_redaction_depends_on_checksums_and_context(spark):
    cases = {
        "Mail é ann@example.org.": "Mail é <EMAIL>.",
        "ann@192.0.2.7.example.org at 192.0.2.7": "<EMAIL> at <IP>",
        "Pay GB82 WEST 1234 5698 7654 32 now": "Pay <IBAN> now",
        "BE68 5390 0754 7034 EUR": "<IBAN> EUR",
        "From 2001:db8::8a2e:370:7334, at 12:30:45": "From <IPV6>, at 12:30:45",
        "Call (202) 555-0143 today": "Call <LOCAL_PHONE> today",
        "Phone +1 (202) 555-0143": "Phone <PHONE>",
        "Routing 123456780": "Routing <ROUTING_NUMBER>",
        "+1 (202) 555-0143 4111111111111111 192.0.2.7": "<PHONE> <CARD> <IP>",
        "7 4111 1111 1111 1111 12 2030": "7 <CARD> 12 2030",
        "It is 123-45-6789": "It is <SSN>",
    }
    non_pii_texts = [
        "Order 123-45-6789",
        "Rooms 202 555 0143",
        "Population 123456780",
        "Routing 123456789",
    ]
    non_pii_texts += [
        "Card 4111 1111 1111 1112",
        "GB00 WEST 1234 5698 7654 32",
        "1.2.3.256",
    ]
    cases |= {text: text for text in non_pii_texts}
    redacted_df = find_pii(make_df_from_texts(spark, cases), redact=True)
    assert dict(collect_sorted_rows(redacted_df, "text", "redacted")) == cases


def test_context_words_adjust_score(spark):
    texts = [
        "version 10.0.0.1",
        "see 10.0.0.1",
        "server 10.0.0.1",
        f"server{' ' * 60}10.0.0.1",
    ]
    scores = [
        row.pii[0].score
        for row in sorted(find_pii(make_df_from_texts(spark, texts)).collect())
    ]
    assert scores == pytest.approx([0.55, 0.75, 1, 0.75])


def test_handles_edge_case_rows(spark):
    long_text = "a" * 500_000 + " " + "1" * 500_000 + ".1.1.1 @ ann@example.org"
    rows = [(1, None), (2, ""), (None, "a@b.c"), (None, "a@b.c"), (3, long_text)]
    redacted_df = find_pii(
        with_conflicting_columns(make_df_from_rows(spark, rows), "pii", "redacted"),
        redact=True,
    )
    assert redacted_df.columns == ["doc_id", "text", "odd.name", "pii", "redacted"]
    assert collect_sorted_rows(
        redacted_df.selectExpr("doc_id", "size(pii)", "right(redacted, 9)")
    ) == [
        *[(None, 1, "<EMAIL>")] * 2,
        (1, 0, ""),
        (2, 0, ""),
        (3, 1, "@ <EMAIL>"),
    ]


def test_handles_empty_input(spark):
    assert find_pii(make_df_from_texts(spark, [])).isEmpty()
