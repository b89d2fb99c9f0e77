"""PII detection using regex matching, checksum validation and context-based scoring."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stayframe.llm.batches import annotate

CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# Words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

# A detected entity as (kind, start, end, score).
Span = tuple[str, int, int, float]

_NOT_DIGIT = re.compile(r"[^0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")


def passes_luhn(number: str) -> bool:
    """Return whether the digits have a valid payment card length and Luhn checksum."""
    digits = _NOT_DIGIT.sub("", number)
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum (ISO 7064)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_routing_number(number: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(number, (3, 7, 1) * 3)) % 10
        == 0
    )


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_phone_number(number: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", number)) <= 15


def _is_ipv4(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        return not ipaddress.IPv6Address(address).is_reserved
    except ValueError:
        return False


class Recognizer(NamedTuple):
    """Detection rules for one kind of PII."""

    kind: str
    trigger: str  # RE2 prefilter that every match must contain, used to skip most texts quickly.
    pattern: str  # The first capture group is the candidate span.
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str
    shrinks: bool = False  # Whether to retry an invalid match without its last word.
    is_fallback: bool = False  # Whether to drop spans that earlier spans already cover.


# These base scores are high enough that context cannot push them below the default threshold.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        # The second alternative consumes a non-address run in one step, keeping the scan linear.
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        bool,
        0.9,
        "contact correo courriel email mail mailto",
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})",
        _is_ipv4,
        0.75,
        "address client host ip login server",
    ),
    Recognizer(
        "card",
        r"(?:[0-9][ -]?){13}",
        r"([0-9](?:[ -]?[0-9])+)",
        passes_luhn,
        0.8,
        "amex card carte credit debit karte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        _is_phone_number,
        0.75,
        "call fax mobile phone tel telefon telephone teléfono téléphone",
    ),
)
_, _IP, _CARD, _PHONE = CORE_RECOGNIZERS

# Recognizers with a base score below the default threshold need a supporting word nearby.
EXTENDED_RECOGNIZERS = (
    # Fallbacks for when a core pattern greedily consumes an adjacent number and fails validation.
    _CARD._replace(
        kind="embedded_card",
        pattern=r"\b(?=([2-6][0-9]{12,18}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3})\b)",
        score=0.6,
        is_fallback=True,
    ),
    _PHONE._replace(
        kind="embedded_phone",
        pattern=r"(\+[0-9][ ().0-9-]{6,40}[0-9])\b",
        score=0.6,
        shrinks=True,
        is_fallback=True,
    ),
    Recognizer(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        passes_mod97,
        0.9,
        "account bank compte cuenta iban konto transfer",
        shrinks=True,
    ),
    Recognizer(
        "ipv6",
        r":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4})(?![\w:])",
        _is_ipv6,
        0.6,
        _IP.supporting_words,
    ),
    Recognizer(
        "ssn",
        r"[0-9]-[0-9]{2}-[0-9]{4}",
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _is_social_security_number,
        0.55,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"[0-9]{9}",
        r"\b([0-9]{9})\b",
        _is_routing_number,
        0.3,
        "aba bank routing wire",
    ),
    Recognizer(
        "local_phone",
        r"[0-9]\)?[ ./-][0-9]{2}",
        r"(?<![\w+(])(?<![0-9)][ ./-])(\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4})(?![ ./-]?[0-9])",
        _is_phone_number,
        0.3,
        _PHONE.supporting_words,
    ),
)

RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS

_SPANS_SCHEMA = "pii array<struct<kind: string, start: long, end: long, score: double>>"


def find_pii(
    docs: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    min_score: float = 0.5,
    redact: bool = False,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``pii``: validated ``(kind, start, end, score)`` spans scoring at least ``min_score``.

    Offsets are in code points and ends are exclusive. Spans are ordered by recognizer, then by
    start, and spans of different kinds may overlap. With ``redact``, also add a ``redacted`` column
    in which each group of overlapping spans is replaced by a placeholder such as ``<EMAIL>``.

    A null or empty text has no spans and is redacted to an empty string. Runtime is linear in text
    length. Each input row, including duplicates, produces one output row with the columns in
    ``keep`` (all by default). The new columns overwrite existing columns of the same name.
    """

    def scan_batch(texts: pa.Array) -> list:
        spans = [[] for _ in range(len(texts))]
        for recognizer in recognizers:
            prefilter_mask = pc.match_substring_regex(texts, recognizer.trigger)
            for row_idx in pc.indices_nonzero(prefilter_mask).to_pylist():
                text = texts[row_idx].as_py()
                candidates = _find_validated_spans(text, recognizer)
                if recognizer.is_fallback:
                    candidates = _drop_covered_spans(
                        candidates, spans[row_idx], len(text)
                    )
                spans[row_idx] += [span for span in candidates if span[-1] >= min_score]
        return (
            [spans, list(map(_redact_spans, texts.to_pylist(), spans))]
            if redact
            else [spans]
        )

    schema = f"{_SPANS_SCHEMA}, redacted string" if redact else _SPANS_SCHEMA
    return annotate(docs, text_col, lambda: scan_batch, schema, keep)


def _find_validated_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    for match in re.finditer(recognizer.pattern, text):
        value = match[1]
        while value and not recognizer.confirm(value):
            value = value.rpartition(" ")[0] if recognizer.shrinks else None
        if value:
            start = match.start(1)
            end = match.start(1) + len(value)
            yield recognizer.kind, start, end, _score_in_context(
                text, start, end, recognizer
            )


def _drop_covered_spans(
    candidates: Iterator[Span], existing_spans: list[Span], text_length: int
) -> list[Span]:
    covered = np.zeros(text_length, bool)
    for _, start, end, _ in existing_spans:
        covered[start:end] = True
    return [span for span in candidates if not covered[span[1] : span[2]].all()]


def _score_in_context(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(_LETTERS.findall(context.lower()))
    has_supporting_word = not context_words.isdisjoint(
        recognizer.supporting_words.split()
    )
    has_negative_word = not context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
    return round(
        min(
            1.0,
            recognizer.score
            + CONTEXT_BOOST * has_supporting_word
            - CONTEXT_PENALTY * has_negative_word,
        ),
        6,
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders.

    Overlapping spans share one placeholder, named after the earliest span (the longest on a tie).
    """
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.removeprefix('embedded_').upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
