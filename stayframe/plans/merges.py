"""Merge incremental updates into stored tables.

Each merge reads the existing rows that match the incoming keys and writes only the rows that
change. Merges are idempotent and independent of batching and arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, bool_and, col, lit, struct, when

from stayframe.models import core, staging
from stayframe.models.amenities import amenity_history
from stayframe.operators.copies import count_duplicates, expand_duplicates
from stayframe.operators.joins import join_null_safe, build_key_filter
from stayframe.operators.ranking import deduplicate_by_key
from stayframe.plans.deliveries import (
    parse_calendar_updates,
    latest_night_first,
    latest_record_first,
)
from stayframe.sources.schemas import LISTINGS
from stayframe.sources.tables import StoredTable


def read_merge_candidates(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Read the existing rows that match an incoming key. The result may include false positives."""
    if not table.exists():
        return incoming.limit(0)
    return table.look_up(build_key_filter(incoming, table.key, exact=False))


def select_rows_to_upsert(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Return the incoming rows that rank first for their key. Ties keep the existing row."""
    candidates = incoming.withColumn("_incoming", lit(True)).unionByName(
        existing.withColumn("_incoming", lit(False)), allowMissingColumns=True
    )
    deduplicated = deduplicate_by_key(candidates, keys, [*order_by, asc("_incoming")])
    return deduplicated.filter("_incoming").select(*incoming.columns)


def upsert_by_priority(
    table: StoredTable, incoming: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Upsert and return the incoming rows that outrank all others for their key by ``order_by``."""
    return table.merge(
        select_rows_to_upsert(
            incoming, read_merge_candidates(table, incoming), table.key, order_by
        )
    )


def merge_calendar_updates(
    calendar_table: StoredTable, calendar_updates: DataFrame
) -> None:
    """Upsert the latest version of each night into the staged calendar."""
    _upsert_with_action(
        calendar_table, parse_calendar_updates(calendar_updates), latest_night_first()
    )


def merge_listing_updates(
    dimension_table: StoredTable, listing_updates: DataFrame
) -> None:
    """Upsert the latest record for each listing into the listing dimension.

    The raw record is also stored as a tiebreaker against records in later batches.
    """
    records = listing_updates.withColumn("_record", struct(*LISTINGS))
    passthrough_cols = ("loaded_at", "_record")
    incoming = core.listing_dimension(
        staging.staged_listings(records, *passthrough_cols), *passthrough_cols
    )
    _upsert_with_action(dimension_table, incoming, latest_record_first("_record."))


def merge_keyless_rows(table: StoredTable, incoming: DataFrame) -> None:
    """Insert keyless rows, preserving duplicates within a batch. Replaying a batch adds nothing."""
    table.merge(expand_duplicates(count_duplicates(incoming), number_as="_copy"))


def read_merged(table: StoredTable) -> DataFrame:
    """Read a merged table with each row's ``action``: kept, updated or inserted."""
    return table.read().fillna({"action": "kept"})


def merge_amenity_events(history_table: StoredTable, amenity_events: DataFrame) -> None:
    """Merge raw change events, however far backdated, into their listings' stored history.

    Each span stores the event selected for its start date, so the changelog is not reread. A new
    event can insert or update spans but never deletes one.
    """
    events = staging.staged_changelog(amenity_events)
    if history_table.exists():
        existing_spans = history_table.matching(events, ["listing_id"])
        events = events.unionByName(existing_spans.select("listing_id", "_event.*"))
    history_table.merge(amenity_history(events))


def classify_span_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add an ``action`` to each span in ``after``: inserted, updated or kept since ``before``."""
    join_keys = ["listing_id", "valid_from"]
    tracked_values = struct("amenities", "valid_to")
    action = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == tracked_values, "kept")
        .otherwise("updated")
    )
    joined = join_null_safe(
        after,
        before.select(*join_keys, tracked_values.alias("_before")),
        join_keys,
        "left",
    )
    return joined.withColumn("action", action).drop("_before")


def _upsert_with_action(
    table: StoredTable, incoming: DataFrame, order_by: Sequence[Column]
) -> None:
    """Like :func:`upsert_by_priority`; ``action`` records whether the initial extract had the key."""
    existing = read_merge_candidates(table, incoming).withColumn(
        "_incoming", lit(False)
    )
    # Deduplicate the batch first so that a hot key cannot skew the window partitions below.
    deduplicated_batch = deduplicate_by_key(incoming, table.key, order_by).withColumns(
        {"_incoming": lit(True), "action": lit("inserted")}
    )
    is_new = bool_and(col("action").eqNullSafe("inserted")).over(
        Window.partitionBy(*table.key)
    )
    candidates = deduplicated_batch.unionByName(
        existing, allowMissingColumns=True
    ).withColumn("action", when(is_new, "inserted").otherwise("updated"))
    upserts = deduplicate_by_key(
        candidates, table.key, [*order_by, asc("_incoming")]
    ).filter("_incoming")
    table.merge(upserts.select(*incoming.columns, "action"))
