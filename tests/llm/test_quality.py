"""Tests for boosted trees and the quality classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stayframe.frames import create_small_df
from stayframe.llm import boosting, quality
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    generate_text,
    make_df_from_rows,
    make_df_from_texts,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_trees_learn_interaction_and_prediction_matches_manual_traversal():
    rng = np.random.default_rng(11)
    samples = rng.normal(size=(4000, 5))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 3] > -0.5)).astype(float)
    model = boosting.fit(samples[:3000], labels[:3000])
    assert ((model.predict(samples[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    margin = model.intercept
    for features, thresholds, leaves in zip(*model[:3]):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert model.predict(samples[:1]) == pytest.approx(1 / (1 + np.exp(-margin)))


def test_statistics_are_independent_of_other_texts_in_batch():
    batch_stats = quality.text_statistics(pa.array(["Go", "go go Stop. é", ""]))
    single_stats = quality.text_statistics(pa.array(["go go Stop. é"]))
    assert all(
        batch_stats[name][1] == single_stats[name][0] and batch_stats[name][2] == 0
        for name in single_stats
    )
    stat_names = ("bytes", "words", "stutters", "distinct_words", "sentence_ends")
    assert [single_stats[name][0] for name in stat_names] == [14, 4, 0.25, 0.75, 0.25]


def test_classifies_quality_of_held_out_texts(spark):
    rng = random.Random(12)
    # Corrupt the text to create synthetic low-quality examples.
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 40,
    )
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(400)]
    texts = [
        text if doc_id % 2 else rng.choice(corruptions)(text)
        for doc_id, text in enumerate(texts)
    ]
    docs = make_df_from_texts(spark, texts)
    labels_df = create_small_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(300)], LABEL_SCHEMA
    )
    model = quality.train(docs, labels_df, max_rows=150)
    scores = collect_sorted_rows(quality.score(docs, model, keep=["doc_id"]))[300:]
    assert sum((score >= 0.5) == doc_id % 2 for doc_id, score in scores) >= 98

    retrained_model = quality.train(
        docs.repartition(3, "text"), labels_df.union(labels_df), max_rows=150
    )
    assert np.array_equal(model.leaves, retrained_model.leaves)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, "long " * 500_000),
    ]
    docs = with_conflicting_columns(
        make_df_from_rows(spark, rows), "quality_score", "quality", "good", "row"
    )
    labels_df = create_small_df(
        spark, [(1, 0), (2, None), (3, 1), (3, 0), (None, 1), (99, 1)], LABEL_SCHEMA
    )
    scored_df = quality.score(
        docs, quality.train(docs, with_conflicting_columns(labels_df, "text"))
    )
    scores = [
        score for (score,) in collect_sorted_rows(scored_df.select("quality_score"))
    ]
    assert scored_df.columns.count("quality_score") == 1
    assert len(scores) == 6 and all(0 < score < 0.5 for score in scores)


def test_handles_empty_input_and_empty_training_data(spark):
    model = quality.train(
        make_df_from_texts(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert quality.score(make_df_from_texts(spark, []), model).isEmpty()
    assert (
        quality.score(make_df_from_texts(spark, ["a"]), model).first().quality_score
        == 0.5
    )
