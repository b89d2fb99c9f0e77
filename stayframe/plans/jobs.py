"""Jobs that run a build, refresh or merge on the feeds in ``data_dir``.

Each job loads a scratch warehouse from the initial extract, applies any incremental updates it
covers, and reads the result back from storage. Only ``build_all``, ``refresh_warehouse`` and
``rerun_report`` publish that warehouse to the session catalog; the others leave the catalog as is.
"""

import datetime
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayframe.frames import format_result, create_small_df, union_all
from stayframe.functions.nights import NIGHT_KEY
from stayframe.models.core import daily_fact
from stayframe.models.relations import RELATIONS, REPORTS
from stayframe.models.rentals import Rentals
from stayframe.models.warehouse import Warehouse, open_rentals, build_write_spec
from stayframe.plans import (
    comparison,
    corrections,
    deliveries,
    merges,
    partitions,
    update,
)
from stayframe.plans.build import build
from stayframe.plans.concurrency import side_by_side
from stayframe.plans.deliveries import UpdatedRentals
from stayframe.plans.dictionary import compute_and_describe
from stayframe.quality.screens import SCREENS
from stayframe.sources.feeds import Feeds
from stayframe.sources.tables import StoredTable
from stayframe.workspace import scratch_folder


def build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten relations to the session catalog and list them with their row counts."""
    outcomes = build(spark, data_dir, scratch_folder(spark)).outcomes
    rows = [
        (
            name,
            relation.layer,
            relation.table_name,
            relation.stored_as,
            outcomes[name].row_count,
        )
        for name, relation in RELATIONS.items()
    ]
    schema = "relation string, layer string, table_name string, stored_as string, row_count bigint"
    return create_small_df(spark, rows, schema)


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quality-gated build at each screening level and report each relation's status.

    The builds run sequentially so that only one build's calendar shuffle is on disk at a time.
    """
    run_build = functools.partial(build, spark, data_dir, gated=True, publish=False)
    rows = [
        (screen_name, name, outcome.status, outcome.failed_checks, outcome.row_count)
        for screen_name, screen in SCREENS.items()
        for name, outcome in run_build(
            scratch_folder(spark), screen=screen
        ).outcomes.items()
    ]
    schema = "run string, relation string, status string, failed_checks bigint, row_count bigint"
    return create_small_df(spark, rows, schema)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document each relation's columns and their checks, from the feeds or a built warehouse."""
    return compute_and_describe(open_rentals(spark, data_dir))


def rerun_report(
    spark: SparkSession,
    data_dir: str,
    past_date: datetime.date = datetime.date(2021, 10, 15),
    recent_date: datetime.date = datetime.date(2022, 4, 15),
) -> DataFrame:
    """Build, then republish the price report for the given dates using only the stored fact table."""
    root = scratch_folder(spark)
    build(spark, data_dir, root)
    report = update.rerun_report(
        spark, root, "neighborhood_price_change", past_date, recent_date
    )
    return format_result(report)


def compare_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an unscreened build with the most strictly screened one, by relation and column."""
    roots = {screen_name: scratch_folder(spark) for screen_name in ("raw", "clean")}
    run_build = functools.partial(build, spark, data_dir, publish=False)
    build_tasks = [
        functools.partial(run_build, root, screen=SCREENS[name])
        for name, root in roots.items()
    ]
    side_by_side(spark, *build_tasks)
    return comparison.compare_builds(spark, *roots.values(), scratch_folder(spark))


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by month and return control totals for each partition."""
    table = partitions.fact_by_month(Warehouse.scratch(spark))
    partitions.write_by_month(
        table, *build_write_spec(Rentals.from_folder(spark, data_dir), "daily_fact")
    )
    return format_result(partitions.month_summary(table))


def refresh_incremental(
    spark: SparkSession, data_dir: str, lookback_days: int = partitions.LOOKBACK_DAYS
) -> DataFrame:
    """Apply calendar updates within the lookback window and return the day-partitioned fact table."""
    rentals = Rentals.from_folder(spark, data_dir)
    table = Warehouse.scratch(spark).table("daily_fact", by_day=True)
    table.replace(*build_write_spec(rentals, "daily_fact"))
    nights = UpdatedRentals(rentals.feeds).staged_calendar
    partitions.refresh(
        table, daily_fact(nights, rentals.amenity_timeline), lookback_days
    )
    return format_result(table.read())


def refresh_warehouse(
    spark: SparkSession, data_dir: str, lookback_days: int = partitions.LOOKBACK_DAYS
) -> DataFrame:
    """Refresh the fact partitions in the lookback window and return the three published reports."""
    root = scratch_folder(spark)
    build(spark, data_dir, root, by_day=True)
    update.refresh_warehouse(spark, data_dir, root, lookback_days)
    reports = [
        spark.table(RELATIONS[name].catalog_name).select(lit(name).alias("report"), "*")
        for name in REPORTS
    ]
    return format_result(union_all(reports, fill_missing=True))


def calendar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late bookings, cancellations, prices and nights, and return the staged calendar."""
    calendar_table, feeds = _create_scratch_table(spark, data_dir, "staged_calendar")
    merges.merge_calendar_updates(calendar_table, feeds.read("calendar_updates"))
    return format_result(merges.read_merged(calendar_table))


def listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert listing updates and return the listing dimension."""
    dimension_table, feeds = _create_scratch_table(spark, data_dir, "listing_dimension")
    merges.merge_listing_updates(dimension_table, feeds.read("listing_updates"))
    return format_result(merges.read_merged(dimension_table))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each listing's neighborhood and baseline price."""
    feeds = Feeds(spark, data_dir)
    table = Warehouse.scratch(spark).table_at("core/dim_listings_history")
    table.replace(
        deliveries.build_listing_history(
            feeds.read("listings"), feeds.read("listing_updates")
        )
    )
    return format_result(table.read())


def amenity_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and backdated change events and return the amenity history."""
    history_table, feeds = _create_scratch_table(spark, data_dir, "amenity_history")
    before = history_table.read()
    merges.merge_amenity_events(history_table, feeds.read("amenity_updates"))
    return format_result(merges.classify_span_changes(before, history_table.read()))


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late listing records and backdated amenity changes, returning corrected fact rows."""
    fact_table, feeds = _create_scratch_table(spark, data_dir, "daily_fact")
    amenity_listing_ids = feeds.read("amenity_updates").select("listing_id")
    affected_ids = amenity_listing_ids.union(feeds.read("listing_updates").select("id"))
    return corrections.backfill_fact(
        fact_table, UpdatedRentals(feeds).amenity_timeline, affected_ids
    )


def lookback_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late calendar corrections outside the lookback window and their revenue impact."""
    feeds = Feeds(spark, data_dir)
    missed_updates = corrections.lookback_misses(
        feeds.read("calendar"), feeds.read("calendar_updates")
    )
    return format_result(missed_updates)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the monthly revenue report after applying all incremental updates."""
    warehouse = Warehouse.scratch(spark)
    rentals = Rentals.from_folder(spark, data_dir)
    # Stage the calendar once for both reports. Clustering is not worth it for two full scans.
    calendar_table = warehouse.table_at("state/nights", NIGHT_KEY)
    calendar_table.replace(rentals.staged_calendar)
    rentals.use("staged_calendar", calendar_table.read())
    warehouse.store(rentals, "monthly_revenue_by_amenity")

    updated_rentals = UpdatedRentals(rentals.feeds)
    merges.merge_calendar_updates(
        calendar_table, rentals.feeds.read("calendar_updates")
    )
    updated_rentals.use("staged_calendar", calendar_table.read())
    report_table = warehouse.table("monthly_revenue_by_amenity")
    return format_result(
        corrections.restate_revenue(
            report_table, updated_rentals.monthly_revenue_by_amenity
        )
    )


def apply_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, apply all incremental updates, and return each relation's row count before and after."""
    warehouse = Warehouse.scratch(spark)
    outcomes = build(spark, data_dir, warehouse.folder.root, publish=False).outcomes
    update.apply_deliveries(spark, data_dir, warehouse.folder.root)
    updated_rentals = warehouse.reopen()
    counts = [
        (name, outcomes[name].row_count, updated_rentals[name].count())
        for name in RELATIONS
    ]
    return create_small_df(
        spark, counts, "relation string, rows_before bigint, rows_after bigint"
    )


def _create_scratch_table(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[StoredTable, Feeds]:
    """Write a relation from the initial extract to a scratch table; return the table and feeds."""
    rentals = Rentals.from_folder(spark, data_dir)
    table = Warehouse.scratch(spark).table(name)
    table.replace(*build_write_spec(rentals, name))
    return table, rentals.feeds
