"""Test the generic operators against hand-computed or brute-force results."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from stayframe.frames import create_small_df
from stayframe.operators import joins
from stayframe.operators.copies import count_duplicates, expand_duplicates
from stayframe.operators.graph import connected_components
from stayframe.operators.itemsets import frequent_itemsets
from stayframe.operators.joins import join_null_safe, build_key_filter, matching
from stayframe.operators.ranges import repartition_by_sampled_range
from stayframe.operators.ranking import with_global_rank
from stayframe.operators.sketches import profile_columns, find_heavy_hitters
from stayframe.operators.spans import find_span_conflicts
from tests.comparing import sort_rows, collect_sorted_rows
from tests.datasets import day


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_small_df(spark, [(1, "a"), (None, "b")], "key long, x string")
    right_df = create_small_df(spark, [(None, "c"), (2, "d")], "key long, y string")
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert collect_sorted_rows(joined_df) == [
        (None, "b", "c"),
        (1, "a", None),
        (2, None, "d"),
    ]


@pytest.mark.parametrize("limit", [0, 100])
@pytest.mark.parametrize("wanted", ["false", "a IS NULL", "id IN (3, 14, 40)"])
def test_key_filter_result_is_independent_of_size_thresholds(
    spark, monkeypatch, limit, wanted
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", limit)
    df = spark.range(99).selectExpr(
        "id", "nullif(id % 7, 0) AS a", "string(id % 2) AS b"
    )
    keys, batch_df = ["a", "b"], df.filter(wanted)
    assert collect_sorted_rows(
        build_key_filter(batch_df, keys)(df)
    ) == collect_sorted_rows(matching(df, batch_df, keys))


def test_sampled_range_partitions_are_balanced_and_disjoint(spark):
    nullable_date_expr = "date_add(DATE '2022-01-01', nullif(int(id % 2), 0)) AS date"
    df = spark.range(3000).selectExpr(nullable_date_expr, "id")
    partitioned_df = repartition_by_sampled_range(
        df, df.filter("id % 3 = 0"), ["date", "id"], min_rows=1
    )
    partition_ids = [
        row[-1]
        for row in collect_sorted_rows(
            partitioned_df.withColumn("range", spark_partition_id())
        )
    ]
    assert partition_ids == sorted(partition_ids)
    assert [600 < count < 1400 for count in Counter(partition_ids).values()] == [
        True
    ] * 3


def test_expand_duplicates_preserves_counts_across_chunks(spark):
    counts = [(None, 1), ("a", 4), ("b", 9)]
    df = create_small_df(spark, [*counts, ("c", 0)], "value string, copies long")
    assert (
        collect_sorted_rows(count_duplicates(expand_duplicates(df, chunk_size=4)))
        == counts
    )


def test_span_conflicts_compare_only_adjacent_spans_and_include_duplicates(spark):
    def january_dates(*days):
        return tuple(day(f"2022-01-{day_num:02d}") for day_num in days)

    bounds = [(1, 10), (2, 3), (5, 6), (12, 12), (20, 15), (25, 26), (25, 26), (25, 26)]
    schema = "key int, valid_from date, valid_to date"
    spans_df = create_small_df(
        spark, [(1, *january_dates(*span)) for span in bounds], schema
    )
    assert collect_sorted_rows(find_span_conflicts(spans_df, ["key"]).drop("key")) == [
        january_dates(2, 3, 10),
        january_dates(20, 15, 12),
        january_dates(25, 26, 26),
        january_dates(25, 26, 26),
    ]


def test_global_rank_and_running_total_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [0] * 40 + random.Random(1).choices(range(-5, 30), k=80)
    ranked_df = with_global_rank(
        create_small_df(session, [(x,) for x in values], "x long"), "x"
    )
    assert collect_sorted_rows(ranked_df) == sort_rows(
        (
            x,
            1 + sum(y > x for y in values),
            sum(y for y in values if y >= x),
            sum(values),
        )
        for x in values
    )


def test_connected_components_of_chain_star_and_ring(spark):
    chain = [(node + 1, node) for node in range(199)]
    star = [(1500, node) for node in range(1000, 1500)]
    ring = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-1, -1)]
    edges_df = create_small_df(
        spark, [*chain, *star, *ring, (5000, 5000)], "source long, target long"
    )
    assert collect_sorted_rows(
        connected_components(edges_df), "node", "component", "size"
    ) == [
        *[(node, -3, 3) for node in (-3, -2, -1)],
        *[(node, 0, 200) for node in range(200)],
        *[(node, 1000, 501) for node in range(1000, 1501)],
    ]


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(
        create_small_df(spark, [], "source long, target long")
    ).isEmpty()


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(2)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(0, 7))) for _ in range(180)]
    baskets += [list("klmnopqrstuv")] * 20
    counts = Counter(
        subset
        for basket in baskets
        for size in (1, 2, 3)
        for subset in itertools.combinations(basket, size)
    )
    df = create_small_df(
        spark, [(basket,) for basket in baskets], "items array<string>"
    )
    assert collect_sorted_rows(frequent_itemsets(df.coalesce(2), 0.1, 3)) == sort_rows(
        (list(subset), count, count / 200)
        for subset, count in counts.items()
        if count >= 20
    )


def test_profile_reports_exact_counts_and_approximate_cardinality(spark):
    df = spark.range(200_000, numPartitions=5).selectExpr(
        "id", "IF(id % 4 = 0, NULL, string(id % 8)) AS few", "date(NULL) AS empty"
    )
    all_null, low_cardinality, high_cardinality = collect_sorted_rows(
        profile_columns(df)
    )
    assert (all_null, low_cardinality) == (
        ("empty", 200_000, 200_000, 0),
        ("few", 200_000, 50_000, 6),
    )
    assert abs(high_cardinality[3] - 200_000) < 0.03 * 200_000
    assert collect_sorted_rows(profile_columns(spark.range(0))) == [("id", 0, 0, 0)]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(301_000, numPartitions=4).selectExpr(
        """CASE WHEN id >= 300000 THEN NULL WHEN id % 1000 < 330 THEN -1
        WHEN id % 1000 < 335 THEN -2 WHEN id % 1000 < 339 THEN -3 ELSE id END AS key"""
    )
    heavy_hitters = collect_sorted_rows(find_heavy_hitters(df, "key"))
    assert [(row[0], row[2]) for row in heavy_hitters] == [(-2, 300_000), (-1, 300_000)]
    assert 0 <= heavy_hitters[0][1] - 1500 <= 150
    assert 0 <= heavy_hitters[1][1] - 99_000 <= 150
    assert find_heavy_hitters(df.filter("key IS NULL"), "key").isEmpty()
