"""Record linkage between listing records with a null id and calendars with no listing record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    asc,
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    desc,
    floor,
    get,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    sort_array,
    when,
    zeroifnull,
)

from stayframe.functions.nights import revenue
from stayframe.functions.parsing import parse_money, parse_tag_array
from stayframe.functions.tags import normalize_tags
from stayframe.operators.ranking import deduplicate_by_key, top_n_per_group
from stayframe.operators.similarity import nearest_sets
from stayframe.workspace import materialize

# The number of price tokens added to each amenity set. Prices share one fewer token per factor of
# exp(_PRICE_STEP) between them, so a large price difference outweighs similar amenities.
_PRICE_TOKENS = 6
_PRICE_STEP = 0.2


def match_orphans(
    nights: DataFrame,
    amenity_history: DataFrame,
    records: DataFrame,
    threshold: float = 0.72,
    margin: float = 0.03,
) -> DataFrame:
    """Return one row per calendar listing missing from the raw ``records``, with its match if any.

    Each orphan's earliest valid amenity list and geometric mean nightly price are compared with
    the amenities and price of the ``records`` that have a null id. ``status`` is

    - ``matched`` if the two are mutual best matches by at least ``margin``; only then are the
      record's name, host and neighborhood populated;
    - ``ambiguous`` if there are candidates, but no unambiguous match;
    - ``no_candidate`` if no record reaches a ``similarity`` of ``threshold``;
    - ``no_evidence`` if the orphan has no amenities to compare.
    """
    orphans = materialize(_build_orphan_features(nights, amenity_history, records))
    null_id_records = materialize(_get_records_without_id(records))
    queries = orphans.filter("items IS NOT NULL").select(
        col("listing_id").alias("id"), "items"
    )
    # The margin check needs the true second-best match, not just any record above the threshold.
    candidates = nearest_sets(
        queries, null_id_records.select("id", "items"), 2, threshold, thorough=True
    )

    best = get("neighbors", 0)
    second_best = get("neighbors", 1)
    best_candidates = candidates.select(
        col("id").alias("listing_id"),
        best.id.alias("id"),
        best.similarity.alias("similarity"),
        (best.similarity - zeroifnull(second_best.similarity) >= margin).alias(
            "is_clear"
        ),
    )
    best_candidates = materialize(best_candidates)
    matches = _filter_unambiguous_matches(best_candidates, margin).join(
        null_id_records.drop("items"), "id"
    )
    status = (
        when(col("id").isNotNull(), "matched")
        .when(col("similarity").isNotNull(), "ambiguous")
        .when(col("items").isNotNull(), "no_candidate")
        .otherwise("no_evidence")
    )
    return (
        orphans.join(
            best_candidates.select("listing_id", "similarity"), "listing_id", "left"
        )
        .join(matches, "listing_id", "left")
        .select(
            "listing_id",
            status.alias("status"),
            "similarity",
            "listing_name",
            "host_id",
            "neighborhood",
            "revenue",
        )
    )


def _build_orphan_features(
    nights: DataFrame, amenity_history: DataFrame, records: DataFrame
) -> DataFrame:
    known_ids = records.select(col("id").alias("listing_id"))
    log_price = avg(log("price")).alias("log_price")
    calendar_stats = nights.groupBy("listing_id").agg(revenue(), log_price)
    orphan_history = amenity_history.join(known_ids, "listing_id", "left_anti").filter(
        array_size("amenities") > 0
    )
    earliest_amenities = deduplicate_by_key(
        orphan_history, ["listing_id"], [asc_nulls_last("valid_from")]
    )
    return (
        calendar_stats.join(known_ids, "listing_id", "left_anti")
        .join(earliest_amenities, "listing_id", "left")
        .select(
            "listing_id",
            "revenue",
            _build_match_tokens(col("amenities"), col("log_price")),
        )
    )


def _get_records_without_id(records: DataFrame) -> DataFrame:
    """Deduplicate the records with a null id and assign each a surrogate ``id``."""
    tokenized = records.filter("id IS NULL").select(
        col("name").alias("listing_name"),
        "host_id",
        "neighborhood",
        _build_match_tokens(parse_tag_array("amenities"), log(parse_money("price"))),
    )
    deduplicated = tokenized.filter("items IS NOT NULL").distinct()
    return deduplicated.withColumn("id", monotonically_increasing_id())


def _build_match_tokens(amenities: Column, log_price: Column) -> Column:
    """Combine the normalized amenities with one token for each overlapping price bucket."""
    scaled_log_price = log_price / _PRICE_STEP
    price_tokens = [
        concat(
            lit(f"Price {shift}:"), floor((scaled_log_price + shift) / _PRICE_TOKENS)
        )
        for shift in range(_PRICE_TOKENS)
    ]
    tokens = concat(normalize_tags(amenities), array_compact(array(*price_tokens)))
    return sort_array(tokens).alias("items")


def _filter_unambiguous_matches(candidates: DataFrame, margin: float) -> DataFrame:
    """Keep ``is_clear`` candidates that also beat all others for the same record by ``margin``."""
    top_two = top_n_per_group(
        candidates, ["id"], [desc("similarity"), asc("listing_id")], 2
    )
    meets_margin = (count("*") == 1) | (
        F.max("similarity") - F.min("similarity") >= margin
    )
    return (
        top_two.groupBy("id")
        .agg(
            min_by("listing_id", "place").alias("listing_id"),
            (min_by("is_clear", "place") & meets_margin).alias("wins"),
        )
        .filter("wins")
        .drop("wins")
    )
