"""Tests for secret scanning. All credentials are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from stayframe.frames import create_small_df
from stayframe.llm import randomness
from stayframe.llm.secret_scan import ENCODINGS, find_secrets
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_df_from_rows,
    make_df_from_texts,
    with_conflicting_columns,
)

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def match_known_patterns(text: str) -> list[tuple[str, int, int]]:
    matches = [
        *[
            ("assign", m)
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        *[("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        *[("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    return [(kind, *match.span()) for kind, match in matches]


def test_known_patterns_match_reference_scan(spark):
    rng = random.Random(13)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "abc",
    ]
    fragments += ["AKIA", "QRST2345", "0123456789ab", "token=", "token: "]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    findings_df = find_secrets(make_df_from_texts(spark, texts))
    assert_no_python_udfs(findings_df)
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in match_known_patterns(text)
    ]
    assert {kind for _, kind, *_ in expected} == {"assign", "access", "hex"}
    spans = collect_sorted_rows(
        findings_df.filter("kind != 'random'"), "doc_id", "kind", "start", "end"
    )
    assert spans == sort_rows(expected)


def test_randomness_tests_are_calibrated_and_detect_target_patterns(spark):
    rng = random.Random(14)
    random_tokens = [[rng.randrange(62) for _ in range(60)] for _ in range(1000)]
    skewed = [rng.choice([3, 58]) for _ in range(60)]
    alternating = [rng.randrange(31) + 31 * (i % 2) for i in range(60)]
    rows = enumerate([skewed, alternating, list(range(60)), *random_tokens])
    randomness_tests = (
        randomness.uniformity,
        randomness.runs,
        randomness.serial_correlation,
    )
    p_values = array(
        *[test_fn(col("symbols"), lit(62)) for test_fn in randomness_tests]
    ).alias("p")
    df = create_small_df(spark, rows, "key int, symbols array<int>").repartition(4)
    results = [values for _, values in collect_sorted_rows(df.select("key", p_values))]
    for test_index in range(3):
        assert results[test_index][test_index] < 1e-6
        assert 20 <= sum(values[test_index] < 0.05 for values in results[3:]) <= 80
    assert results[2][0] > 0.99


def test_detects_random_tokens_and_their_encoding_but_ignores_identifiers(spark):
    rng = random.Random(15)
    encodings = [name for name in ENCODINGS if name != "hex"] * 20
    lengths = [32, 44, 200]
    keys = [
        "".join(rng.choices(ENCODINGS[name], k=rng.choice(lengths)))
        for name in encodings
    ]
    words = "get set user account handler factory request buffer index manager default".split()
    identifiers = ["".join(map(str.title, rng.choices(words, k=6))) for _ in range(500)]
    non_secrets = [
        "donaudampfschifffahrtsgesellschaft",
        "some/long/path/to/a_file-name",
        "1" * 23,
    ]
    texts = [f"é {token}." for token in keys + identifiers + non_secrets]
    findings = (
        find_secrets(make_df_from_texts(spark, texts))
        .filter("kind = 'random'")
        .collect()
    )

    true_positives = [row for row in findings if row.doc_id < len(keys)]
    assert len(true_positives) >= 0.97 * len(keys)
    assert len(true_positives) >= 0.95 * len(findings)
    assert all(
        texts[row.doc_id][row.start : row.end] == keys[row.doc_id]
        for row in true_positives
    )
    long_findings = [row for row in true_positives if row.end - row.start == 200]
    assert [row.encoding for row in long_findings] == [
        encodings[row.doc_id] for row in long_findings
    ]


def test_duplicate_documents_do_not_suppress_findings(spark):
    rng = random.Random(16)
    texts = [
        f"use {''.join(rng.choices(ENCODINGS['base62'], k=40))} here" for _ in range(60)
    ]
    baseline = collect_sorted_rows(
        find_secrets(make_df_from_texts(spark, texts)), "doc_id", "p_value"
    )
    duplicated_id, p_value = next(row for row in baseline if 1 / 4 < row[1] < 1 / 2)
    findings_df = find_secrets(
        make_df_from_texts(spark, texts + [texts[duplicated_id]] * 1000)
    )
    duplicate_findings = [(doc_id, p_value) for doc_id in range(60, 1060)]
    assert (
        collect_sorted_rows(findings_df, "doc_id", "p_value")
        == baseline + duplicate_findings
    )


def test_detects_keys_in_mixed_alphabet_tokens(spark):
    rng = random.Random(17)
    texts, expected = [], []
    cases = [
        ("é example.com/my-app/", "", "_raw-view"),
        ("sk_live_", "+", ""),
        ("sk_live_", "/", " and so on"),
        ("example.com/v1/my-app/", "_", "/edit"),
        ("example.com/v1/my-app/", "", ""),
    ]
    for doc_id, (prefix, separator, suffix) in enumerate(cases * 4):
        key = separator.join(
            "".join(rng.choices(ENCODINGS["base62"], k=size)) for size in (8, 36)
        )
        texts.append(prefix + key + suffix)
        expected.append((doc_id, len(prefix), len(prefix + key)))
    actual = collect_sorted_rows(
        find_secrets(make_df_from_texts(spark, texts)), "doc_id", "start", "end"
    )
    for (doc_id, start, end), span in zip(expected, actual, strict=True):
        assert span[0] == doc_id and span[1] <= start and end <= span[2]
        # Adjacent words that share an alphabet with a long segment of the key could be part of the key.
        assert texts[doc_id][span[1] : start] in ("", "app/")
        assert texts[doc_id][end : span[2]] in ("", "_raw-view", "/edit")


@pytest.mark.parametrize("texts", [[], [None, "", "nothing here"]])
def test_returns_empty_result_without_secrets(spark, texts):
    assert find_secrets(make_df_from_texts(spark, texts)).isEmpty()


def test_handles_edge_case_rows(spark):
    short_text = "password=hunter22"
    long_text = "é " * 500_000 + "token: abcdefgh " * 20_000
    rows = [
        (1, short_text),
        (1, short_text),
        (None, short_text),
        (2, long_text),
        (3, "Ab1" * 100_000),
    ]
    findings_df = find_secrets(
        with_conflicting_columns(
            make_df_from_rows(spark, rows), "kind", "token", "start"
        )
    )
    summary_df = findings_df.groupBy("doc_id").agg(count("*"), F.max("end"))
    assert collect_sorted_rows(summary_df) == [
        (None, 1, 17),
        (1, 1, 17),
        (2, 20_000, len(long_text) - 1),
    ]
