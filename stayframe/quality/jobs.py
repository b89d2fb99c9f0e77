"""Jobs that check, audit and profile the feeds or built warehouse in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stayframe.frames import format_result, union_with_label
from stayframe.functions.nights import NIGHT_KEY
from stayframe.functions.parsing import parse_flag, parse_money, parse_tag_array
from stayframe.models.relations import REPORTS
from stayframe.models.warehouse import Warehouse, open_rentals
from stayframe.operators import checks, sketches
from stayframe.operators.spans import find_span_conflicts
from stayframe.quality import audits, reconciliation
from stayframe.quality.suite import CHECKS, PRICE_RULE, ROOM_TYPES, run_checks
from stayframe.sources.schemas import SOURCES

_LISTING_FEEDS = ("listings", "listing_updates")
_ACTIVITY_FEEDS = (
    "calendar",
    "amenities_changelog",
    "calendar_updates",
    "amenity_updates",
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the sources and the ten relations, reporting violation counts and status."""
    rentals = open_rentals(spark, data_dir)
    rentals.keep("staged_calendar", "amenity_history", "amenity_timeline")
    rentals.keep("daily_amenities", "daily_fact", *REPORTS, without=["amenities"])
    return run_checks(rentals)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in required columns per listing, in the first relation that requires each column."""
    rentals = open_rentals(spark, data_dir)
    required_cols = {
        "listings": ["host_id", "neighborhood"],
        "calendar": ["date"],
        "amenities_changelog": ["listing_id", "change_at", "amenities"],
        "staged_listings": ["room_type"],
        "staged_calendar": ["is_available", "price"],
    }
    null_counts = {
        name: checks.count_nulls(
            _with_listing_id(rentals[name]), columns, col("listing_id")
        )
        for name, columns in required_cols.items()
    }
    return union_with_label("relation", null_counts)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each listing feed, which would fan out fact rows."""
    duplicates = {
        feed: checks.count_duplicate_variants(records.drop("loaded_at"), ["listing_id"])
        for feed, records in _read_listing_feeds(spark, data_dir).items()
    }
    return union_with_label("relation", duplicates)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listing and date pairs in the raw calendar, with their price range."""
    return format_result(
        checks.count_duplicate_variants(
            open_rentals(spark, data_dir).calendar,
            NIGHT_KEY,
            F.min(parse_money("price")).alias("lowest_price"),
            F.max(parse_money("price")).alias("highest_price"),
        )
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find room types outside the accepted set in each listing feed."""
    invalid_values = {
        feed: checks.find_unaccepted_values(records, "room_type", ROOM_TYPES)
        for feed, records in _read_listing_feeds(spark, data_dir).items()
    }
    return union_with_label("relation", invalid_values)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan listing ids in every relation that has a referential integrity check."""
    rentals = open_rentals(spark, data_dir)
    audits.stage_orphans_only(rentals)
    rentals.keep("staged_calendar")
    orphans = {
        name: check.violations(rentals[name], rentals).withColumn(
            "severity", lit(check.severity)
        )
        for name, relation_checks in CHECKS.items()
        for check in relation_checks
        if check.kind == "relationships"
    }
    return union_with_label("relation", orphans)


def check_expression(
    spark: SparkSession, data_dir: str, rule: str = PRICE_RULE
) -> DataFrame:
    """Return the staged nights for which the SQL condition ``rule`` is false."""
    nights = open_rentals(spark, data_dir).staged_calendar
    return format_result(checks.find_rule_violations(nights, rule))


def check_span_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inverted or overlapping spans in the amenity history, change events and reservations."""
    rentals = open_rentals(spark, data_dir)
    history = rentals.amenity_history.select(
        "listing_id", "valid_from", "valid_to"
    ).dropna()
    span_sets = {
        "history": history.withColumn("copies", lit(1)),
        "events": audits.build_event_spans(rentals.staged_changelog),
        "reservations": audits.build_reservation_spans(rentals.calendar).withColumn(
            "copies", lit(1)
        ),
    }
    return find_span_conflicts(
        union_with_label("span_set", span_sets), ["span_set", "listing_id"]
    )


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw price in the sources with its parsed amount and row count."""
    feeds = open_rentals(spark, data_dir).feeds
    counts_by_feed = {
        feed: _count_raw_values(feeds.read(feed), "price")
        for feed in ("calendar", "listings")
    }
    amount = parse_money("raw_text").alias("amount")
    value_counts = union_with_label("source", counts_by_feed)
    return format_result(value_counts.select("source", "raw_text", amount, "row_count"))


def clean_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw availability flag with its parsed value and row count."""
    value_counts = _count_raw_values(
        open_rentals(spark, data_dir).calendar, "available"
    )
    return value_counts.select(
        "raw_text", parse_flag("raw_text").alias("is_available"), "row_count"
    )


def clean_tag_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amenity list of every listing record and change event."""
    feeds = open_rentals(spark, data_dir).feeds
    baselines = _with_listing_id(feeds.read("listings")).select(
        "listing_id", lit(None).cast("timestamp_ntz").alias("change_at"), "amenities"
    )
    raw_amenities = {
        "listings": baselines,
        "amenities_changelog": feeds.read("amenities_changelog"),
    }
    return union_with_label("source", raw_amenities).withColumn(
        "amenities", parse_tag_array("amenities")
    )


def calendar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw calendar rows that cannot be staged and reconcile row counts by month."""
    calendar = open_rentals(spark, data_dir).calendar
    quarantine = Warehouse.scratch(spark).table_at("quarantine/unstaged_calendar")
    quarantine.replace(reconciliation.get_quarantined_rows(calendar))
    return reconciliation.reconcile_row_counts(calendar, quarantine.read())


def orphan_listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings with activity but no listing record, and the revenue affected."""
    rentals = open_rentals(spark, data_dir)
    audits.stage_orphans_only(rentals)
    nights = rentals.staged_calendar
    events = rentals.staged_changelog
    return format_result(
        audits.find_orphan_listings(nights, events, rentals.staged_listings)
    )


def reservation_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservation ids used by more than one listing."""
    nights = open_rentals(spark, data_dir).staged_calendar
    return format_result(audits.find_reused_reservations(nights))


def copied_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each calendar listing to a group of likely duplicates linked by shared reservations."""
    rentals = open_rentals(spark, data_dir)
    nights = (
        rentals.calendar
        if rentals.is_derived("staged_calendar")
        else rentals.staged_calendar
    )
    listing_ids = nights.select("listing_id").dropna().distinct()
    return audits.group_copied_listings(rentals.staged_calendar, listing_ids)


def stay_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations that violate their listing's minimum or maximum nights."""
    return audits.stay_rule_violations(open_rentals(spark, data_dir).staged_calendar)


def changelog_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose amenity version was chosen from conflicting events with the same timestamp."""
    return audits.find_tied_amenity_versions(
        open_rentals(spark, data_dir).staged_changelog
    )


def amenity_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amenity list origins by month, including revenue with no amenity data."""
    rentals = open_rentals(spark, data_dir)
    return format_result(
        audits.summarize_amenity_provenance(
            rentals.staged_calendar, rentals.amenity_timeline
        )
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each listing's calendar, which truncate its stays."""
    return audits.find_calendar_gaps(open_rentals(spark, data_dir).calendar)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nightly prices far from their listing's median, which are likely data entry errors."""
    return format_result(
        audits.price_outliers(open_rentals(spark, data_dir).staged_calendar)
    )


def duplicate_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of the calendar deduplication rule on monthly revenue."""
    return format_result(
        audits.measure_deduplication_impact(open_rentals(spark, data_dir).calendar)
    )


def neighborhood_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a neighborhood in the reports."""
    return audits.find_neighborhood_misspellings(
        open_rentals(spark, data_dir).staged_listings
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every source column."""
    feeds = open_rentals(spark, data_dir).feeds
    profiles = {feed: sketches.profile_columns(feeds.read(feed)) for feed in SOURCES}
    return union_with_label("source", profiles)


def approx_heavy_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that account for at least 0.5% of a feed's rows."""
    feeds = open_rentals(spark, data_dir).feeds
    heavy_hitters = {
        feed: sketches.find_heavy_hitters(feeds.read(feed), "listing_id")
        for feed in _ACTIVITY_FEEDS
    }
    return union_with_label("source", heavy_hitters)


def _with_listing_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "listing_id")


def _read_listing_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    feeds = open_rentals(spark, data_dir).feeds
    return {
        feed: _with_listing_id(feeds.read(feed).filter("id IS NOT NULL"))
        for feed in _LISTING_FEEDS
    }


def _count_raw_values(df: DataFrame, column: str) -> DataFrame:
    raw_text = col(column).cast("string").alias("raw_text")
    return df.groupBy(raw_text).agg(count("*").alias("row_count"))
