"""Tests for entropy balancing and sampling rate rounding."""

import random

import numpy as np
import pytest

from stayframe.frames import create_small_df
from stayframe.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_no_python_udfs, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus where source ``B`` is too small for its weight and ``é`` has 1,000 identical texts."""
    rng = random.Random(2)
    sources = ["B"] * 5 + ["a"] * 150 + ["c"] * 900 + [None] * 300
    rows = [("w " * int(rng.expovariate(1 / 40)), source) for source in sources]
    rows += [("one\ttwo\nthree " * 10, "é")] * 1000
    return create_small_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, cyclic_weights([5, 2, 1]))


@pytest.fixture(scope="module")
def sources(plan):
    return dict(
        list(plan.toArrow().to_pandas().fillna({"source": "null"}).groupby("source"))
    )


def test_redistributes_capped_source_excess_by_weight(sources):
    sizes = {name: rows["size"].sum() for name, rows in sources.items()}
    share = (sum(sizes.values()) - 3 * sizes["B"]) / 10
    expected = {
        "B": 3 * sizes["B"],
        "a": 2 * share,
        "c": share,
        "é": 5 * share,
        "null": 2 * share,
    }
    assert {name: rows.target.max() for name, rows in sources.items()} == pytest.approx(
        expected
    )


def test_rates_are_exponential_in_size_and_meet_targets(sources):
    for rows in sources.values():
        assert rows.rate @ rows["size"] == pytest.approx(rows.target.max(), abs=0.02)
        uncapped = rows[(rows.rate < 3) & (rows["size"] > 0)]
        assert (np.log(uncapped.rate) / uncapped["size"]).round(9).nunique() <= 1
    assert sources["a"].rate.max() == 3 and sources["c"].rate.min() < 0.1


def test_rounded_rates_meet_targets_within_half_a_document(plan, sources):
    assert_no_python_udfs(plan)
    for rows in sources.values():
        assert ((rows.copies - rows.rate).abs() < 1).all()
        assert (
            abs(rows.copies @ rows["size"] - rows.target.max())
            <= rows["size"].max() / 2 + 0.1
        )


def test_mix_is_independent_of_partitioning(docs, plan):
    repartitioned_df = docs.repartition(5, "text")
    mixed_df = apply_mix(
        repartitioned_df, plan_mix(repartitioned_df, cyclic_weights([5, 2, 1]))
    )
    expected = collect_sorted_rows(plan.where("copies > 0"), "doc_id", "copies")
    assert collect_sorted_rows(mixed_df.groupBy("doc_id").count()) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", "a"),
        (3, "x", "a"),
        (3, "x", "a"),
    ]
    rows += [(4, "w " * 500_000, "unwanted"), (5, "", "unwanted"), (6, None, None)]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "size", "copies", "kind", "row"
    )
    mixed_df = apply_mix(docs, plan_mix(docs, named_weights({"a": 1, None: 1})))
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df.groupBy("doc_id").count()) == [
        (None, 3),
        (1, 1),
        (2, 1),
        (3, 6),
        (6, 1),
    ]


def test_handles_empty_input(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    assert apply_mix(empty_df, plan_mix(empty_df, cyclic_weights([1]))).isEmpty()
