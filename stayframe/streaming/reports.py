"""Streams that maintain the revenue and stay reports, along with the staged calendar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from stayframe.frames import union_all
from stayframe.functions.nights import NIGHT_KEY, month
from stayframe.models.core import daily_fact
from stayframe.models.reports import (
    REQUIRED_AMENITY_FLAGS,
    filter_revenue_nights,
    longest_stay,
    with_monthly_share,
)
from stayframe.models.staging import night_dedup_order, parse_calendar
from stayframe.models.warehouse import Warehouse
from stayframe.operators.joins import build_key_filter, matching
from stayframe.plans.merges import (
    upsert_by_priority,
    merge_calendar_updates,
    select_rows_to_upsert,
)
from stayframe.sources.tables import StoredTable
from stayframe.workspace import materialize

# The counts detect when retractions leave a segment with no nights or no priced nights.
_REVENUE_DELTA_COLUMNS = (
    "month",
    "has_ac",
    "total_revenue",
    "_nights",
    "_priced_nights",
)


def maintain_monthly_revenue(
    calendar: DataFrame, timeline: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Stage raw calendar rows and incrementally update monthly revenue by air conditioning.

    Each batch adds the revenue of the upserted rows and retracts that of the rows they replace,
    which avoids re-aggregating the stored nights. ``timeline`` is static.
    """
    nights_table = warehouse.table("staged_calendar")
    report_table = warehouse.table("monthly_revenue_by_amenity")

    def process_batch(batch: DataFrame, _: int) -> None:
        if not nights_table.exists():
            deltas = _compute_revenue_deltas(
                upsert_by_priority(nights_table, batch, night_dedup_order()), timeline
            )
        else:
            existing = materialize(
                nights_table.look_up(build_key_filter(batch, NIGHT_KEY, exact=False))
            )
            baseline = _get_baseline_totals(report_table, nights_table, timeline)
            upserted = nights_table.merge(
                select_rows_to_upsert(batch, existing, NIGHT_KEY, night_dedup_order())
            )
            # Use a sort-merge join: upserted rows can be small on disk but too many to broadcast.
            overlapping = build_key_filter(existing, NIGHT_KEY, exact=False)(
                upserted
            ).hint("merge")
            replaced_deltas = _compute_revenue_deltas(
                matching(existing, overlapping, NIGHT_KEY), timeline
            )
            deltas = union_all(
                [
                    baseline,
                    _compute_revenue_deltas(upserted, timeline),
                    _negate_deltas(replaced_deltas),
                ]
            )
        report_table.replace(_build_revenue_report(deltas, nights_table.version()))

    return parse_calendar(
        calendar.filter("listing_id IS NOT NULL")
    ).writeStream.foreachBatch(process_batch)


def maintain_longest_stay(
    calendar_updates: DataFrame, timeline: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Merge updates into the existing staged calendar and recompute stays for affected listings.

    Listings with no remaining bookable stay are deleted from the report. ``timeline`` is static.
    """
    nights_table = warehouse.table("staged_calendar")
    report_table = warehouse.table("longest_stay")

    def process_batch(batch: DataFrame, _: int) -> None:
        merge_calendar_updates(nights_table, batch)
        affected_ids = batch.select("listing_id").dropna().distinct()
        # Only listings that have the required amenities at some point can have a qualifying stay.
        eligible = build_key_filter(affected_ids, ["listing_id"])(timeline).filter(
            " AND ".join(REQUIRED_AMENITY_FLAGS)
        )
        fact = daily_fact(
            build_key_filter(eligible, ["listing_id"])(nights_table.read()), eligible
        )
        report_table.merge(longest_stay(fact), deletes=affected_ids)

    return calendar_updates.writeStream.foreachBatch(process_batch)


def _compute_revenue_deltas(nights: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return each night's contribution to the totals for its month and segment."""
    priced_count = col("price").isNotNull().cast("long")
    revenue_nights = filter_revenue_nights(daily_fact(nights, timeline), "has_ac")
    return revenue_nights.select(month(), "has_ac", "price", lit(1), priced_count).toDF(
        *_REVENUE_DELTA_COLUMNS
    )


def _negate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.withColumns({name: -col(name) for name in _REVENUE_DELTA_COLUMNS[2:]})


def _get_baseline_totals(
    report_table: StoredTable, nights_table: StoredTable, timeline: DataFrame
) -> DataFrame:
    """Return the baseline revenue and counts for the stored nights.

    Reuse the report if it was built from the current version of the nights table. Otherwise
    recompute, as happens after a failure between the two writes or if another job has modified
    either table.
    """
    if (
        report_table.exists()
        and "_nights_version" in (existing := report_table.read()).columns
    ):
        current_totals = existing.filter(
            col("_nights_version") == nights_table.version()
        )
        if not current_totals.isEmpty():
            return current_totals.select(*_REVENUE_DELTA_COLUMNS)
    return _compute_revenue_deltas(nights_table.read(), timeline)


def _build_revenue_report(deltas: DataFrame, nights_version: int) -> DataFrame:
    segment_totals = deltas.groupBy("month", "has_ac").agg(
        when(F.sum("_priced_nights") > 0, F.sum("total_revenue")).alias(
            "total_revenue"
        ),
        F.sum("_nights").alias("_nights"),
        F.sum("_priced_nights").alias("_priced_nights"),
    )
    report = with_monthly_share(segment_totals.filter("_nights > 0"))
    return report.withColumn("_nights_version", lit(nights_version).cast("long"))
