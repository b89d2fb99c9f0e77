"""Streaming monitors for booking changes, hourly feed quality and amenity edit sessions."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    sha2,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from stayframe.functions.nights import NIGHT_KEY
from stayframe.models.staging import night_dedup_order
from stayframe.models.warehouse import Warehouse
from stayframe.operators.joins import build_key_filter
from stayframe.operators.windows import time_slot, with_lag
from stayframe.plans.deliveries import parse_calendar_updates
from stayframe.plans.merges import upsert_by_priority
from stayframe.quality.suite import PRICE_RULE
from stayframe.sources.tables import StoredTable

_VERSION_KEY = (*NIGHT_KEY, "loaded_at")

# Error-level checks on the update feed: counter column -> SQL predicate matching invalid rows.
_FEED_ERRORS = {
    "null_keys": "listing_id IS NULL OR date IS NULL",
    "null_flags": "available IS NULL",
    "null_prices": "price IS NULL",
    "negative_prices": f"NOT ({PRICE_RULE})",
}
_COUNTERS = ("row_count", *_FEED_ERRORS, "orphan_rows")


def booking_changes_table(warehouse: Warehouse) -> StoredTable:
    """Return the output table of :func:`maintain_booking_changes`."""
    return warehouse.table_at("monitoring/booking_changes", _VERSION_KEY)


def feed_quality_table(warehouse: Warehouse) -> StoredTable:
    """Return the output table of :func:`maintain_feed_quality`."""
    return warehouse.table_at("monitoring/feed_grades", ["hour_start"])


def edit_sessions_table(warehouse: Warehouse) -> StoredTable:
    """Return the output table of :func:`maintain_edit_sessions`."""
    return warehouse.table_at(
        "monitoring/edit_sessions", ["listing_id", "session_start"]
    )


def maintain_booking_changes(
    calendar_updates: DataFrame, nights: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Derive booking, cancellation and rebooking events from calendar updates.

    ``nights`` is the staged calendar before any update. The full version history of each night
    is stored, so late-arriving updates are ordered correctly and adjacent changes are recomputed.
    """
    versions_table = warehouse.table_at("state/night_versions", _VERSION_KEY)
    changes_table = booking_changes_table(warehouse)

    def process_batch(batch: DataFrame, _: int) -> None:
        upsert_by_priority(versions_table, batch, night_dedup_order())
        # False positives from the filter are harmless: the same changes are just rewritten.
        key_filter = build_key_filter(batch, NIGHT_KEY, exact=False)
        affected = versions_table.look_up(key_filter)
        changes_table.merge(
            detect_booking_changes(affected, key_filter(nights)), deletes=affected
        )

    return parse_calendar_updates(calendar_updates).writeStream.foreachBatch(
        process_batch
    )


def detect_booking_changes(versions: DataFrame, nights: DataFrame) -> DataFrame:
    """Return the versions that change a night's reservation, with ``nights`` as the baseline."""
    min_loaded_at = expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'").alias("loaded_at")
    staged = nights.select(
        *NIGHT_KEY, "reservation_id", min_loaded_at, lit(True).alias("is_staged")
    )
    history = versions.unionByName(staged, allowMissingColumns=True)
    change_type = (
        when(col("previous_reservation_id").isNull(), "booked")
        .when(col("reservation_id").isNull(), "cancelled")
        .otherwise("rebooked")
    )
    return (
        with_lag(
            history, NIGHT_KEY, "loaded_at", "reservation_id", "previous_reservation_id"
        )
        .filter(
            "is_staged IS NULL AND reservation_id IS DISTINCT FROM previous_reservation_id"
        )
        .select(
            *_VERSION_KEY,
            change_type.alias("kind"),
            "previous_reservation_id",
            "reservation_id",
            "price",
        )
    )


def maintain_feed_quality(
    calendar_updates: DataFrame, listings: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count invalid updates per load hour and set each hour's status to pass, warn or error.

    ``listings`` are the staged listings. The table stores the last processed batch ID to make
    replays idempotent, so it must only be used with a single checkpoint location.
    """
    quality_table = feed_quality_table(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = _count_feed_errors(batch, listings)
        if quality_table.exists():
            existing = quality_table.read()
            if not existing.filter(col("_batch") == batch_id).isEmpty():
                return
            counts = counts.unionByName(existing.select(*counts.columns))
        quality_table.replace(
            _evaluate_hourly_quality(counts).withColumn(
                "_batch", lit(batch_id).cast("long")
            )
        )

    return calendar_updates.writeStream.foreachBatch(process_batch)


def _count_feed_errors(updates: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute quality counters per hour and listing, aggregating before the join to avoid skew."""
    hour_start = window("loaded_at", "1 hour").start.alias("hour_start")
    counts = updates.groupBy(hour_start, "listing_id").agg(
        count("*").alias("row_count"),
        *[
            count_if(expr(predicate)).alias(name)
            for name, predicate in _FEED_ERRORS.items()
        ],
    )
    known_listings = listings.select(
        "listing_id", lit(True).alias("is_known")
    ).distinct()
    is_orphan = col("listing_id").isNotNull() & col("is_known").isNull()
    return (
        counts.join(known_listings, "listing_id", "left")
        .withColumn("orphan_rows", when(is_orphan, col("row_count")).otherwise(0))
        .select("hour_start", *_COUNTERS)
    )


def _evaluate_hourly_quality(counts: DataFrame) -> DataFrame:
    status = (
        when(greatest(*_FEED_ERRORS) > 0, "error")
        .when(col("orphan_rows") > 0, "warn")
        .otherwise("pass")
    )
    hourly_counts = counts.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in _COUNTERS]
    )
    return hourly_counts.withColumn("status", status)


def maintain_edit_sessions(
    events: DataFrame, warehouse: Warehouse, gap_minutes: int = 30
) -> DataStreamWriter:
    """Deduplicate and sessionize raw amenity edits. A late edit can merge two sessions."""
    edits = events.filter("listing_id IS NOT NULL AND change_at IS NOT NULL").select(
        "listing_id", "change_at", sha2("amenities", 256).alias("digest")
    )
    edits_table = warehouse.table_at("state/amenity_edits", edits.columns)
    sessions_table = edit_sessions_table(warehouse)

    def process_batch(batch: DataFrame, _: int) -> None:
        edits_table.merge(batch.distinct())
        recomputed = sessionize_edits(
            edits_table.matching(batch, ["listing_id"]), gap_minutes
        )
        stale = (
            sessions_table.matching(batch, ["listing_id"])
            if sessions_table.exists()
            else None
        )
        sessions_table.merge(recomputed, deletes=stale)

    return edits.writeStream.foreachBatch(process_batch)


def sessionize_edits(edits: DataFrame, gap_minutes: int) -> DataFrame:
    """Group each listing's edits into sessions with gaps of at most ``gap_minutes``.

    Edits in one time bucket of that length always share a session, so they are pre-aggregated.
    This limits skew: even a hot listing contributes only one row per bucket to the window.
    """
    buckets = edits.groupBy(
        "listing_id", time_slot("change_at", gap_minutes).alias("slot")
    ).agg(
        F.min("change_at").alias("first"),
        F.max("change_at").alias("last"),
        count("*").alias("edits"),
    )
    listing_window = Window.partitionBy("listing_id").orderBy("slot")
    gap = col("first") - lag("last").over(listing_window)
    return (
        buckets.withColumn("resumes", gap > datetime.timedelta(minutes=gap_minutes))
        .withColumn("session", count_if("resumes").over(listing_window))
        .groupBy("listing_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("edits").alias("edits"),
        )
        .drop("session")
    )
