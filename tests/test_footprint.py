"""Shuffle, broadcast and disk footprint of jobs. All test data is synthetic."""

import itertools
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count_if, desc

from stayframe.analytics import jobs as analytics_jobs
from stayframe.analytics.stays import state_runs
from stayframe.frames import create_small_df, union_all
from stayframe.functions.parsing import money_from_parts, parse_money, with_money_parts
from stayframe.learning.prices import predict_prices, train_price_model
from stayframe.llm import scratch
from stayframe.models.rentals import Rentals
from stayframe.models.reports import PAST_DATE, RECENT_DATE, monthly_revenue_by_amenity
from stayframe.models.staging import night_dedup_order, parse_calendar, staged_calendar
from stayframe.models.warehouse import Warehouse
from stayframe.operators import checks, joins, ranges, ranking
from stayframe.operators.bitmaps import distinct_days, apply_bloom_filter
from stayframe.operators.packing import ListDictionaryEncoder, row_hash
from stayframe.operators.ranking import deduplicate_by_key
from stayframe.operators.runs import collapse_runs
from stayframe.plans import jobs, merges
from stayframe.quality import audits
from stayframe.sources.schemas import CALENDAR, to_ddl
from stayframe.sources.tables import StoredTable
from stayframe.workspace import materialize
from tests.comparing import collect_sorted_rows


@pytest.fixture
def session(spark):
    """A session with automatic broadcast joins disabled, and AQE off so that plans are final."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def warehouse(session, tmp_path) -> Warehouse:
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture
def many_keys(monkeypatch):
    """Treat every set of keys as too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)


@pytest.fixture
def many_nights(monkeypatch):
    """Treat every fact table as large enough to be written in slices."""
    monkeypatch.setattr(ranges, "MIN_ROWS_PER_SLICE", 1)
    monkeypatch.setattr(ranges, "MAX_SLICES", 3)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def find_plan_nodes(df, *node_names: str) -> list:
    """Return the physical plan nodes with the given names."""
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() in node_names:
            matches.append(node)
        children = node.children()
        stack += [children.apply(n) for n in range(children.size())]
    return matches


def get_plan_node_schemas(df, *node_names: str) -> list[str]:
    """Return the schemas of the physical plan nodes with the given names."""
    return [node.schema().catalogString() for node in find_plan_nodes(df, *node_names)]


def get_shuffle_row_counts(df) -> list[int]:
    """Return the row count written by each shuffle. ``df`` must have been collected."""
    shuffles = find_plan_nodes(df, "Exchange")
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def find_unencoded_amenity_nodes(*dfs) -> list[str]:
    """Return the schemas of shuffles and sorts whose nightly rows hold amenities as strings."""
    schemas = [
        schema for df in dfs for schema in get_plan_node_schemas(df, "Exchange", "Sort")
    ]
    assert schemas
    return [
        schema
        for schema in schemas
        if "date:date" in schema and "amenities:array<string>" in schema
    ]


@pytest.mark.parametrize("max_items", [0, 1, 100])
def test_list_dictionary_encoding_round_trips(spark, max_items):
    lists = [
        None,
        [],
        ["a"],
        ["b", "a", "a", "A"],
        [None, "a", ""],
        ['crêpe "🥞"', "x" * 999],
    ]
    df = create_small_df(spark, enumerate(lists), "id long, items array<string>")
    encoder = ListDictionaryEncoder(df, "items", max_items)
    decoded_df = encoder.unpack(encoder.pack(df).repartition(2))
    assert dict(decoded_df.collect()) == dict(enumerate(lists))


def test_partitioned_write_does_not_shuffle_unencoded_amenities(
    session, worked_dir, written
):
    assert collect_sorted_rows(
        jobs.write_partitioned(session, worked_dir), "row_count"
    ) == [(8,), (11,)]
    assert not find_unencoded_amenity_nodes(*written)


def test_incremental_refresh_shuffles_unencoded_amenities_only_for_recent_days(
    session, worked_dir, written
):
    assert jobs.refresh_incremental(session, worked_dir, lookback_days=0).count() == 19
    assert not find_unencoded_amenity_nodes(*written[:-1])
    assert written[-1].count() == 5


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(40_000).selectExpr("id", "nullif(id % 7, 0) AS a")
    filtered_df = apply_bloom_filter(df, df.filter("id % 10 = 0"), 4000)
    assert filtered_df.filter("id % 10 = 0").count() == 4000
    assert filtered_df.count() < 5000


def test_keys_over_limit_are_not_broadcast_despite_small_size_estimate(
    session, many_keys
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    filtered_df = joins.build_key_filter(session.range(0, 100, 10), ["id"])(
        session.range(100)
    )
    assert collect_sorted_rows(filtered_df) == [(n,) for n in range(0, 100, 10)]
    assert not any(
        "id:" in schema
        for schema in get_plan_node_schemas(filtered_df, "BroadcastExchange")
    )


def test_row_hash_distinguishes_null_positions(spark):
    lists = [
        None,
        [],
        [None],
        [""],
        ["null"],
        ["a", None],
        [None, "a"],
        ["a", "b"],
        ["ab"],
    ]
    values = [
        (items, *pair)
        for items in lists
        for pair in [(1, None), (None, 1), (None, None)]
    ]
    df = create_small_df(spark, values, "items array<string>, a long, b long")
    assert df.select(row_hash(df, *df.columns)).distinct().count() == len(values)


@pytest.mark.parametrize("partition_by", [None, "date"])
def test_reading_large_merges_does_not_shuffle_full_rows(
    session, tmp_path, many_keys, partition_by
):
    def make_nights(start: int, end: int, amenity: str):
        return session.range(start, end, numPartitions=2).selectExpr(
            "nullif(id, 0) AS id",
            "date_from_unix_date(int(id % 2)) AS date",
            f"array('{amenity}') AS amenities",
        )

    table = StoredTable(
        session, str(tmp_path / "a table"), ["id", "date"], (), partition_by
    )
    table.replace(make_nights(0, 20_000, "first"))
    table.merge(make_nights(0, 9000, "second"), deletes=make_nights(8000, 10_000, ""))
    table.merge(make_nights(5000, 9500, "third"), deletes=make_nights(4000, 5000, ""))
    expected_ranges = [
        (0, 4000, "second"),
        (5000, 9500, "third"),
        (10_000, 20_000, "first"),
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        union_all(make_nights(*args) for args in expected_ranges)
    )
    assert not find_unencoded_amenity_nodes(table.read())


def test_backfill_does_not_shuffle_unencoded_amenities(session, messy_dir, written):
    assert (
        not jobs.fact_backfill(session, messy_dir).filter("amenities_changed").isEmpty()
    )
    assert not find_unencoded_amenity_nodes(*written)


def test_finds_duplicate_keys_without_shuffling_all_rows(session):
    df = session.range(20_000).selectExpr(
        "nullif(id div 200, 0) AS owner",
        "date_from_unix_date(nullif(int(id % 200), 9) - 99) AS day",
    )
    duplicates_df = df.filter(
        "(owner IS NULL OR owner = 5) AND (day IS NULL OR day = '1969-12-31')"
    )
    result_df = checks.find_duplicate_keys(df.union(duplicates_df), ["owner", "day"])
    assert set(result_df.collect()) == {(*key, 2) for key in duplicates_df.collect()}
    assert max(get_shuffle_row_counts(result_df)) < 1000


def test_large_batch_finds_merge_candidates_without_shuffling_table(
    session, tmp_path, many_keys
):
    table = StoredTable(session, str(tmp_path), key=["id"])
    table.replace(session.range(20_000).selectExpr("id", "1 AS price"))
    batch_df = session.range(0, 20_000, 10).selectExpr("id", "int(id % 20) AS price")
    assert not any(
        "price" in schema
        for schema in get_plan_node_schemas(
            merges.read_merge_candidates(table, batch_df), "Exchange"
        )
    )
    merges.upsert_by_priority(table, batch_df, [desc("price")])
    assert collect_sorted_rows(table.read().groupBy("price").count()) == [
        (1, 19_000),
        (10, 1000),
    ]


def test_price_outliers_ranks_only_listings_with_wide_price_range(session):
    price_expr = (
        "CASE id WHEN 0 THEN 500.000000001 WHEN 1 THEN 500 WHEN 2 THEN 20 ELSE 100 END"
    )
    nights_df = session.range(1000).selectExpr(
        "id div 10 AS listing_id",
        "date_from_unix_date(int(id)) AS date",
        f"CAST({price_expr} AS decimal(38,9)) AS price",
    )
    outliers_df = audits.price_outliers(nights_df)
    assert [(str(row.price), row.median_price) for row in outliers_df.collect()] == [
        ("500.000000001", 100)
    ]
    filter_row_counts = [
        node.metrics().apply("numOutputRows").value()
        for node in find_plan_nodes(outliers_df, "Filter")
    ]
    assert filter_row_counts[:2] == [1, 10]


def test_revenue_restatement_stages_calendar_once(session, worked_dir, written):
    jobs.revenue_restatement(session, worked_dir)
    assert sum("calendar.parquet" in "".join(df.inputFiles()) for df in written) == 1


def test_top_listings_and_market_totals_share_one_calendar_scan(
    session, worked_dir, written
):
    top_listings_df = analytics_jobs.top_listings(session, worked_dir)
    assert len(written) == 1
    assert "calendar.parquet" not in "".join(top_listings_df.inputFiles())


def get_fact_write_row_counts(dfs) -> list[int]:
    """Return the row count of each fact table write."""
    return [df.count() for df in dfs if {"price", "has_ac"} <= set(df.columns)]


@pytest.mark.parametrize("known", ["true", "id = 5", "id IS NULL", "false"])
def test_each_row_matches_exactly_one_slice_for_any_sample(spark, many_nights, known):
    df = spark.range(90).selectExpr("nullif(id % 30, 7) AS id")
    slices = map(df.where, ranges.build_slice_predicates(df.filter(known), "id"))
    assert collect_sorted_rows(union_all(slices)) == collect_sorted_rows(df)


def test_warehouse_refresh_does_not_shuffle_unencoded_amenities(
    session, worked_dir, written
):
    assert not jobs.refresh_warehouse(session, worked_dir, lookback_days=0).isEmpty()
    assert get_fact_write_row_counts(written) == [19, 5]
    assert not find_unencoded_amenity_nodes(*written)


def test_reading_large_merges_shuffles_each_key_once(session, tmp_path, many_keys):
    table = StoredTable(session, str(tmp_path), key=["id"])
    base_df = session.range(20_000).selectExpr("id div 2 AS id", "1 AS price")
    updates_df = session.range(9900, 15_000).selectExpr("id", "2 AS price")
    table.replace(base_df)
    table.merge(updates_df)
    result_df = table.read()
    assert sorted(result_df.collect()) == sorted(
        base_df.filter("id < 9900").union(updates_df).collect()
    )
    assert (
        sum(row_count >= 5100 for row_count in get_shuffle_row_counts(result_df)) == 1
    )


def test_distinct_days_are_shuffled_as_bitmaps(session):
    df = session.range(20_000).selectExpr(
        "nullif(id div 400, 0) AS owner",
        "date_from_unix_date(nullif(int(id % 200), 9) - 99) AS day",
    )
    result_df = distinct_days(df, "owner", "day")
    assert sorted(result_df.collect(), key=repr) == sorted(
        df.distinct().collect(), key=repr
    )
    assert max(get_shuffle_row_counts(result_df)) < 500


def test_staging_ranks_prices_exactly_without_shuffling_decimals(session):
    prices = [
        None,
        "",
        "n/a",
        "$5.00",
        "5.00\n",
        "5",
        "5.000000001",
        "$1,000.10",
        "0e99",
        "-0.01",
    ]
    prices += [
        "999999999.99",
        "999999999.999999999",
        "1000000000.00",
        "1000000000.000000001",
    ]
    prices += [
        "-999999999.999999999",
        "-1e9",
        "-1e20",
        "1e20",
        "9" * 29 + ".999999999",
        "1e29",
    ]
    pairs = enumerate(itertools.combinations_with_replacement(prices, 2))
    rows = [(key, None, "t", n, pair[n], 1, 1) for key, pair in pairs for n in (0, 1)]
    calendar_df = create_small_df(session, rows, to_ddl(CALENDAR))
    staged_df = staged_calendar(calendar_df)
    expected_df = deduplicate_by_key(
        parse_calendar(calendar_df), ["listing_id", "date"], night_dedup_order()
    )
    assert staged_df.dtypes == expected_df.dtypes
    assert sorted(staged_df.collect()) == sorted(expected_df.collect())
    assert not any(
        "price:decimal" in schema
        for schema in get_plan_node_schemas(staged_df, "Exchange", "Sort")
    )


def test_bitmap_runs_match_row_based_runs(spark):
    days_df = spark.range(150 * 600).selectExpr(
        "id div 600 + 1 AS n", "int(id % 600) - 256 AS number"
    )
    df = days_df.filter(
        "n % 3 = 0 OR pmod(hash(n, floor(number / n), 1), 4) > 0"
    ).selectExpr(
        "nullif(n, 1) AS owner",
        "date_from_unix_date(number) AS day",
        "nullif(pmod(hash(n, floor(number / n)), 3), 0) AS state",
    )
    bitmap_runs_df = collapse_runs(df, "owner", "day", ["state"], few_values=True)
    assert collect_sorted_rows(bitmap_runs_df) == collect_sorted_rows(
        collapse_runs(df, "owner", "day", ["state"])
    )


def test_state_runs_does_not_sort_nightly_rows(session, messy_dir):
    nights_df = materialize(Rentals.from_folder(session, messy_dir).staged_calendar)
    assert not any(
        "date:date" in schema
        for schema in get_plan_node_schemas(state_runs(nights_df), "Sort")
    )


def assert_no_decimal_per_night(dfs) -> None:
    """Assert that nightly rows are not shuffled, sorted or stored with a wide decimal price."""
    schemas = [
        schema for df in dfs for schema in get_plan_node_schemas(df, "Exchange", "Sort")
    ]
    schemas += [df.schema.simpleString() for df in dfs]
    nightly_schemas = [schema for schema in schemas if "date:date" in schema]
    assert nightly_schemas
    assert not any("price:decimal" in schema for schema in nightly_schemas)


def test_price_model_is_fitted_on_vectors_without_metadata(worked, monkeypatch):
    fit_inputs = []
    original_fit = LinearRegression.fit

    def record_fit(estimator, df):
        fit_inputs.append(df)
        return original_fit(estimator, df)

    monkeypatch.setattr(LinearRegression, "fit", record_fit)
    listings_df = worked.staged_listings
    scored_df = predict_prices(train_price_model(listings_df), listings_df)
    assert scored_df.filter("predicted_price > 0").count() == listings_df.count()
    (training_df,) = fit_inputs
    assert {field.name: field.metadata for field in training_df.schema} == {
        "features": {},
        "label": {},
    }


def test_successive_slices_decrease_in_size(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MIN_ROWS_PER_SLICE", 1)
    df = spark.range(5000)
    sizes = df.agg(*map(count_if, ranges.build_slice_predicates(df, "id"))).first()
    assert sum(sizes) == 5000
    assert all(later < earlier for earlier, later in itertools.pairwise(sizes))
    assert sizes[0] < 5000 / 4
    assert sizes[-1] < 5000 / 25


def test_rare_values_do_not_trigger_parquet_plain_encoding_fallback(spark, tmp_path):
    df = spark.range(40_000, numPartitions=1).selectExpr(
        "array('Wifi', 'Air conditioning', 'First aid kit', md5(string(id))) AS amenities"
    )
    encoder = ListDictionaryEncoder(df, "amenities", 3)
    table = StoredTable(spark, str(tmp_path))
    table.replace(encoder.pack(df), unpack=encoder.unpack)
    assert table.read().collect() == df.collect()
    (file,) = tmp_path.rglob("*.parquet")
    assert "PLAIN" not in pq.read_metadata(file).row_group(0).column(0).encodings


@pytest.mark.parametrize("flood", ["7", "NULL"])
def test_skewed_key_is_deduplicated_before_shuffle(session, flood):
    df = session.range(101_000).selectExpr(
        f"if(id < 1000, nullif(id % 13, 0), {flood}) AS owner",
        "nullif(id % 20, 3) AS day",
        "id",
    )
    result_df = ranking.deduplicate_partitioned(df, "owner", "day", [desc("id")])
    expected_df = deduplicate_by_key(df, ["owner", "day"], [desc("id")])
    assert sorted(result_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
    assert max(get_shuffle_row_counts(result_df)) < 1000


def test_money_parts_preserve_exact_cents(spark):
    prices_df = spark.range(60_000).selectExpr(
        "concat(array('', '$', '  $')[id % 3], if(id % 2 = 0, id, 1000000000 - id),"
        " array('', '.', concat('.', id % 10), format_string('.%02d', id % 100),"
        " format_string('.%02d ', id % 100), '.005', ' ')[id % 7]) AS price"
    )
    parsed_df = with_money_parts(prices_df, "price")
    assert (
        parsed_df.filter(money_from_parts() == parse_money("price")).count() == 60_000
    )


def test_revenue_from_money_parts_matches_decimal_sum(spark):
    prices = [
        None,
        "$5.10",
        "-0.000000001",
        "123456789.987654321",
        "-999999999.999999999",
    ]
    prices += ["999999999.999999999", "1000000000.000000001", "-1e20"]
    pairs = enumerate(itertools.combinations_with_replacement(prices, 2))
    rows = [(key, price) for key, pair in pairs for price in pair * 20]
    nights_df = create_small_df(spark, rows, "key int, text string").selectExpr(
        "date_from_unix_date(nullif(key, 5) * 31) AS date",
        "1 AS reservation_id",
        "true AS has_ac",
        "text",
    )
    result_df = monthly_revenue_by_amenity(
        materialize(with_money_parts(nights_df, "text"))
    )
    expected_df = monthly_revenue_by_amenity(
        nights_df.withColumn("price", parse_money("text"))
    )
    assert result_df.dtypes == expected_df.dtypes
    assert sorted(result_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_shuffle_cleanup_context_restores_session_config(session):
    original_conf = session.conf.getAll
    with scratch._shuffle_cleanup_enabled(session):
        assert session.conf.getAll != original_conf
    assert session.conf.getAll == original_conf
