"""Tests for I-Match fingerprints."""

import collections
import math
import random

import pytest
from pyspark.sql.functions import col, xxhash64

from stayframe.frames import create_small_df
from stayframe.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    signature_similarity,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    assert_no_python_udfs,
    generate_text,
    make_df_from_rows,
    make_df_from_texts,
    with_conflicting_columns,
)

RNG = random.Random(1)
TEXTS = [f"The {generate_text(RNG, 300)}" for _ in range(100)]


@pytest.fixture(scope="module")
def lexicon(spark):
    """Build a lexicon of the terms that appear in 2 to 20 of the 100 documents."""
    return build_lexicon(
        make_df_from_texts(spark, TEXTS), min_idf=math.log(4.9), max_idf=math.log(51)
    )


def test_lexicon_keeps_terms_within_document_frequency_range(spark, lexicon):
    doc_frequencies = collections.Counter(
        word for text in TEXTS for word in set(text.lower().split())
    )
    expected_terms = make_df_from_texts(
        spark, [word for word, count in doc_frequencies.items() if 2 <= count <= 20]
    )
    assert collect_sorted_rows(lexicon) == collect_sorted_rows(
        expected_terms.select(xxhash64("text"))
    )


def test_signatures_depend_only_on_lexicon_term_set_and_tolerate_edits(spark, lexicon):
    words = TEXTS[0].split()
    obfuscated = f"{', '.join(reversed(words)).upper()} the THE unheardof {words[9]}"
    variants = [
        TEXTS[0],
        obfuscated,
        " ".join(words[:-10]),
        " ".join(words[:200]),
        TEXTS[1],
    ]
    fingerprints = fingerprint_documents(make_df_from_texts(spark, variants), lexicon)
    assert_no_python_udfs(fingerprints)
    original, *others = [
        signatures for _, signatures in collect_sorted_rows(fingerprints)
    ]
    pairs = [(index, original, other) for index, other in enumerate(others)]
    pairs = create_small_df(spark, pairs, "place int, a array<long>, b array<long>")
    scores = collect_sorted_rows(
        pairs.select(
            "place", signature_similarity(col("a"), col("b")).alias("likeness")
        )
    )
    equivalent, trimmed, truncated, unrelated = [score for _, score in scores]
    assert 1 == equivalent > trimmed > truncated > unrelated == 0


def test_heavily_duplicated_document_keeps_its_lexicon_terms(spark, lexicon):
    skewed_docs = make_df_from_texts(spark, TEXTS + TEXTS[:1] * 49)
    actual_lexicon = build_lexicon(
        skewed_docs, min_idf=math.log(4.9), max_idf=math.log(51)
    )
    assert collect_sorted_rows(actual_lexicon) == collect_sorted_rows(lexicon)
    variants = make_df_from_texts(spark, [TEXTS[0], " ".join(TEXTS[0].split()[:-10])])
    pair = tuple(
        signatures
        for _, signatures in collect_sorted_rows(
            fingerprint_documents(variants, actual_lexicon)
        )
    )
    pair = create_small_df(spark, [pair], "a array<long>, b array<long>")
    assert pair.select(signature_similarity(col("a"), col("b"))).first()[0] > 0


def test_handles_edge_case_rows(spark, lexicon):
    long_text = "unheardof " * 200_000 + TEXTS[0]
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (3, "?!"),
        (4, "the"),
        (5, long_text),
        (None, TEXTS[0]),
    ]
    docs = with_conflicting_columns(
        make_df_from_rows(spark, rows), "term", "signatures", "place", "text_hash"
    )
    actual = collect_sorted_rows(fingerprint_documents(docs, lexicon))
    signatures = dict(actual)
    assert len(actual) == 6
    assert signatures[1] == signatures[2] != signatures[3] != signatures[4]
    assert signatures[5] == signatures[None]


def test_handles_empty_input(spark):
    empty_df = make_df_from_texts(spark, [])
    assert fingerprint_documents(empty_df, build_lexicon(empty_df)).isEmpty()
