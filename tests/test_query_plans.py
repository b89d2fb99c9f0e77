"""Test the physical plan properties needed to scale to large inputs."""

import re

import pyarrow.parquet as pq
import pytest

from stayframe.analytics import occupancy, pricing, stays
from stayframe.models.rentals import Rentals
from stayframe.plans import merges
from stayframe.plans.deliveries import UpdatedRentals
from stayframe.quality import audits
from stayframe.quality.jobs import quality_report


@pytest.fixture
def large(spark, messy_dir):
    """Rentals in a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Rentals.from_folder(session, messy_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_duplicates_are_dropped_before_the_only_shuffle(large, plan_of):
    _, map_side_plan = plan_of(large.staged_calendar).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", map_side_plan)


def test_daily_fact_uses_one_equi_join_and_no_python_udfs(large, plan_of):
    plan = plan_of(large.daily_fact)
    assert len(re.findall(r"(SortMerge|ShuffledHash)Join", plan)) == 1
    assert not re.search("Broadcast|NestedLoop|Cartesian|Python|SinglePartition", plan)


def test_stay_reports_reuse_daily_fact_partitioning(large, plan_of):
    shuffle_count = plan_of(large.daily_fact).count("Exchange")
    assert plan_of(large.longest_stay).count("Exchange") == shuffle_count
    assert (
        plan_of(stays.chained_stays(large.daily_fact)).count("Exchange")
        == shuffle_count
    )


@pytest.mark.parametrize(
    "analysis",
    [
        stays.state_runs,
        stays.unbookable_nights,
        pricing.price_spans,
        occupancy.rolling_occupancy,
        audits.price_outliers,
        audits.stay_rule_violations,
    ],
)
def test_per_listing_analysis_adds_one_shuffle(large, plan_of, analysis):
    assert plan_of(analysis(large.staged_calendar)).count("Exchange") == 2


def test_date_filters_are_pushed_down_to_calendar_scan(large, plan_of):
    assert "EqualTo(date,2021-07-12)" in plan_of(large.neighborhood_price_change)
    recent_df = UpdatedRentals(large.feeds).daily_fact.filter("date >= '2022-07-08'")
    assert plan_of(recent_df).count("GreaterThanOrEqual(date,2022-07-08)") == 2


def test_daily_fact_prunes_listings_scan_to_three_columns(large, plan_of):
    assert "struct<id:bigint,neighborhood:string,amenities:string>" in plan_of(
        large.daily_fact
    )


def find_nearest_join_or_exchange(plan: str, path_fragment: str) -> list[str]:
    """Return the nearest join or exchange above each file scan matching ``path_fragment``."""
    lines, node_names = plan.splitlines(), []
    depths = [re.search(r"\w|$", line).start() for line in lines]
    for index in (
        n
        for n, line in enumerate(lines)
        if "FileScan" in line and path_fragment in line
    ):
        while not (
            node_match := re.match(r"\w*(Join|Exchange)", lines[index][depths[index] :])
        ):
            index = max(n for n in range(index) if depths[n] < depths[index])
        node_names.append(node_match[0])
    return node_names


def test_quality_checks_read_materialized_tables(spark, messy_dir, plan_of):
    plan = plan_of(quality_report(spark, messy_dir))
    assert set(re.findall(r"Join .*(LeftAnti|LeftOuter|Inner)", plan)) == {"LeftAnti"}
