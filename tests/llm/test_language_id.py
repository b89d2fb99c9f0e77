"""Tests for language identification labels and spans."""

import random

import numpy as np
import pytest

from stayframe.frames import create_small_df
from stayframe.llm import language_id
from stayframe.llm.viterbi import viterbi_decode
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    make_df_from_rows,
    make_df_from_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (generate_text(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    rows += [
        (generate_text(rng, 80), None),
        (None, "ka"),
        ("12 34", "digits"),
        ("", "empty"),
    ]
    return language_id.train(create_small_df(spark, rows, "text string, lang string"))


def identify_languages(spark, model, texts) -> list:
    return sorted(
        language_id.identify_language(
            make_df_from_texts(spark, texts), model, keep=["doc_id"]
        ).collect()
    )


@pytest.mark.parametrize(("spread", "penalty"), [(20, 25), (2, 300), (9, 0)])
def test_viterbi_finds_optimal_path(spread, penalty):
    rng = np.random.default_rng(8)
    lengths = [1, 700, 2, 64, 129]
    scores = rng.integers(-spread, 1, (sum(lengths), 3), dtype=np.int32)
    boundaries = np.cumsum(lengths)[:-1]
    labels = viterbi_decode(
        scores, np.isin(np.arange(len(scores)), [0, *boundaries]), penalty
    )
    for rows, path in zip(np.split(scores, boundaries), np.split(labels, boundaries)):
        best_scores = np.zeros(3)
        for row in rows:
            best_scores = np.maximum(best_scores, best_scores.max() - penalty) + row
        num_switches = np.count_nonzero(np.diff(path))
        assert (
            rows[np.arange(len(rows)), path].sum() - penalty * num_switches
            == best_scores.max()
        )


def test_predicts_language_of_held_out_texts(spark, model):
    rng = random.Random(9)
    languages = list(SYLLABLES) * 20
    rows = identify_languages(
        spark, model, [generate_text(rng, 6, lang).upper() for lang in languages]
    )
    assert model.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in rows] == languages
    assert min(row.lang_score for row in rows) > 0.99


def test_spans_split_on_passage_and_script_changes_but_not_loanwords(spark, model):
    rng = random.Random(10)
    first_passage = f"{generate_text(rng, 20)} schungber {generate_text(rng, 20)}"
    passages = [
        ("ka", first_passage),
        ("sch", generate_text(rng, 8, "sch")),
        ("zh", "жище"),
        ("ka", generate_text(rng, 9)),
    ]
    text = "😀 " + " 42 ".join(passage for _, passage in passages)
    (row,) = identify_languages(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == passages
    assert row.lang_pred == "ka" and 0.7 < row.lang_score < 0.9


def test_handles_edge_case_rows(spark, model):
    long_text = "kaki " * 100_000 + "schung " * 200_000
    rows = [(1, None), (2, ""), (3, "1 + 2 😀 ́"), (4, "日本語"), (5, long_text)]
    docs = make_df_from_rows(spark, [*rows, (None, "tako"), (None, "tako")])
    labelled_df = language_id.identify_language(
        with_conflicting_columns(docs, "LANG_PRED", "c0"), model
    )
    assert labelled_df.columns[2:] == [
        "c0",
        "odd.name",
        "lang_pred",
        "lang_score",
        "lang_spans",
    ]
    assert collect_sorted_rows(
        labelled_df.drop("text"), "doc_id", "lang_pred", "lang_score"
    ) == [
        *[(None, "ka", pytest.approx(1, abs=0.01))] * 2,
        *[(doc_id, "und", 0) for doc_id in (1, 2, 3)],
        (4, "ka", 0),
        (5, "sch", pytest.approx(0.75)),
    ]


def test_handles_empty_input_and_empty_training_data(spark, model):
    empty_df = create_small_df(spark, [], "text string, lang string")
    assert language_id.identify_language(empty_df, model).isEmpty()
    assert identify_languages(spark, language_id.train(empty_df), ["tako"]) == [
        (0, "und", 0, [])
    ]
