"""Reconcile raw calendar rows: each is either staged as valid or quarantined with a reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from stayframe.functions.nights import NIGHT_KEY, month
from stayframe.models.staging import night_dedup_order, parse_calendar
from stayframe.operators.copies import count_duplicates, expand_duplicates
from stayframe.operators.joins import matching
from stayframe.operators.ranking import deduplicate_by_key
from stayframe.quality.suite import PRICE_RULE
from stayframe.workspace import materialize

QUARANTINE_REASONS = ("no_listing", "repeat", "outranked", "failing")


def get_quarantined_rows(calendar: DataFrame) -> DataFrame:
    """Return the raw rows that do not produce a valid staged night, each with a ``reason``.

    ``no_listing`` rows have no listing id, ``repeat`` rows are exact duplicates, ``outranked``
    rows are dropped when deduplicating by night, and ``failing`` rows survive deduplication but
    have a missing or invalid date, availability flag or price.
    """
    # Most nights have a single valid row. Only the others go through the joins below.
    candidate_keys = (
        parse_calendar(calendar)
        .groupBy(*NIGHT_KEY)
        .agg(((count("*") > 1) | bool_or(_is_invalid_night())).alias("suspect"))
        .filter("suspect OR listing_id IS NULL")
    )
    candidates = materialize(
        count_duplicates(matching(calendar, candidate_keys, NIGHT_KEY))
    )
    parsed = parse_calendar(candidates.withColumn("raw", struct(*calendar.columns)))
    deduplicated = deduplicate_by_key(
        parsed, NIGHT_KEY, [*night_dedup_order(), asc("raw")]
    )
    flagged = parsed.join(
        deduplicated.select("raw", lit(True).alias("won")), "raw", "left"
    )

    no_listing = when(col("listing_id").isNull(), "no_listing")
    first_reason = no_listing.when(isnull("won"), "outranked").when(
        _is_invalid_night(), "failing"
    )
    first_occurrence = struct(first_reason.alias("reason"), lit(1).alias("copies"))
    duplicates = struct(
        no_listing.otherwise("repeat").alias("reason"),
        (col("copies") - 1).alias("copies"),
    )
    classified = flagged.select("raw.*", inline(array(first_occurrence, duplicates)))
    return expand_duplicates(classified.filter("reason IS NOT NULL"))


def reconcile_row_counts(calendar: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count each month's raw rows, quarantined rows by reason, and remaining valid rows."""
    combined = calendar.select(month()).unionByName(
        quarantine.select(month(), "reason"), allowMissingColumns=True
    )
    raw_count = count_if(col("reason").isNull())
    return combined.groupBy("month").agg(
        raw_count.alias("raw_rows"),
        *[
            count_if(col("reason") == reason).alias(f"{reason}_rows")
            for reason in QUARANTINE_REASONS
        ],
        (raw_count - count("reason")).alias("good_rows"),
    )


def _is_invalid_night() -> Column:
    return expr(f"date IS NULL OR is_available IS NULL OR ({PRICE_RULE}) IS NOT TRUE")
