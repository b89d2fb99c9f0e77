"""Difference-in-differences estimates of each amenity's effect on revenue.

A listing's revenue per night is compared before and after an amenity change, which removes
listing fixed effects. The revenue trend of unchanged listings in the same neighborhood (the
control group) is subtracted, which removes seasonality and local trends. All transitions are then
fitted jointly to separate the effects of amenities that change at the same time. The estimates
are causal under the parallel trends assumption: without the change, the listing's revenue would
have followed its control group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stayframe.frames import create_small_df
from stayframe.functions.nights import booked_price, has_date
from stayframe.functions.tags import normalize_tags
from stayframe.learning.regression import fit_first_differences
from stayframe.models.amenities import with_timeline
from stayframe.operators.joins import join_skewed_aggregate
from stayframe.operators.spans import span_window
from stayframe.workspace import materialize


def amenity_revenue_effect(
    nights: DataFrame, timeline: DataFrame, min_listings: int = 5
) -> DataFrame:
    """Estimate the effect on revenue per night of every amenity that any listing added or removed.

    ``switches`` counts the transitions used to estimate ``effect_per_night``, and
    ``listing_count`` counts their listings. A removal is treated as a negated addition.
    Transitions are weighted by their number of nights, with no minimum.
    ``revenue_without`` is those listings' revenue per night without the amenity.
    ``standard_error`` is clustered by listing, and ``effect_low`` and ``effect_high`` bound a 95%
    confidence interval. ``status`` is ``estimated``, or the reason the effect is null:

    - ``no_comparison``: no change has nights before and after it as well as a control group;
    - ``too_few_listings``: fewer than ``min_listings`` listings changed it. These amenities are
      pooled into one coefficient so that they do not bias the others;
    - ``always_changed_with_others``: it is collinear with other amenities, so its effect is not
      identified.
    """
    normalized = timeline.filter("amenities IS NOT NULL").withColumn(
        "amenities", normalize_tags("amenities")
    )
    amenity_sets = materialize(
        normalized.select(
            "listing_id", "valid_from", "valid_to", "neighborhood", "amenities"
        )
    )
    transitions = materialize(_compute_spell_transitions(nights, amenity_sets))
    summary = materialize(_summarize_switches(transitions))

    eligible = summary.filter(col("listing_count") >= min_listings)
    amenity_names = [
        row.amenity
        for row in eligible.orderBy(desc("listing_count"), "amenity").collect()
    ]
    estimates = zip(
        amenity_names, *fit_first_differences(transitions, "listing_id", amenity_names)
    )
    schema = "amenity string, effect_per_night double, standard_error double"
    effects = create_small_df(nights.sparkSession, estimates, schema).filter(
        "NOT isnan(effect_per_night)"
    )

    listing_count = col("listing_count")
    effect = col("effect_per_night")
    corrected_std_error = col("standard_error") * sqrt(
        try_divide(listing_count, listing_count - 1)
    )
    margin = col("standard_error") * _t_quantile(listing_count - 1)
    status = (
        when(effect.isNotNull(), "estimated")
        .when(listing_count == 0, "no_comparison")
        .when(listing_count < min_listings, "too_few_listings")
        .otherwise("always_changed_with_others")
    )
    return (
        _changed_amenities(amenity_sets)
        .join(summary, "amenity", "left")
        .fillna({"switches": 0, "listing_count": 0})
        .join(effects, "amenity", "left")
        .withColumn("standard_error", corrected_std_error)
        .withColumns({"effect_low": effect - margin, "effect_high": effect + margin})
        .withColumn("status", status)
    )


def _changed_amenities(amenity_sets: DataFrame) -> DataFrame:
    with_previous = amenity_sets.withColumn(
        "before", lag("amenities").over(span_window("listing_id"))
    )
    changed = concat(
        array_except("amenities", "before"), array_except("before", "amenities")
    )
    return with_previous.select(explode(changed).alias("amenity")).distinct()


def _daily_revenue(nights: DataFrame, amenity_sets: DataFrame) -> DataFrame:
    """Compute ``revenue`` and ``spell`` for each night that has a date and a neighborhood.

    A spell is a period in which a listing's amenity set is unchanged. ``growth`` is the
    day-over-day revenue change, or null unless the previous night is in the same spell.
    """
    listing_window = Window.partitionBy("listing_id").orderBy("date")
    hashed_sets = amenity_sets.withColumn("set_key", xxhash64("amenities")).drop(
        "amenities"
    )
    is_consecutive = col("is_steady") & (
        datediff("date", lag("date").over(listing_window)) == 1
    )
    return (
        with_timeline(nights.filter(has_date()), hashed_sets)
        .filter("neighborhood IS NOT NULL")
        .withColumn("revenue", zeroifnull(booked_price()).cast("double"))
        .withColumn(
            "is_steady", col("set_key").eqNullSafe(lag("set_key").over(listing_window))
        )
        .select(
            "listing_id",
            "date",
            "neighborhood",
            "set_key",
            "revenue",
            count_if(~col("is_steady")).over(listing_window).alias("spell"),
            when(
                is_consecutive, col("revenue") - lag("revenue").over(listing_window)
            ).alias("growth"),
        )
    )


def _compute_market_baseline(daily_revenue: DataFrame) -> DataFrame:
    """Compute each neighborhood's daily revenue ``level`` from its unchanged listings.

    The level is the cumulative sum of their mean growth. A date with no growth observation starts
    a new ``stretch``, and levels are only comparable within the same stretch.
    """
    cumulative_window = Window.partitionBy("neighborhood").orderBy("date")
    mean_growth = daily_revenue.groupBy("neighborhood", "date").agg(
        avg("growth").alias("growth")
    )
    return mean_growth.select(
        "neighborhood",
        "date",
        F.sum(zeroifnull("growth")).over(cumulative_window).alias("level"),
        count_if(col("growth").isNull()).over(cumulative_window).alias("stretch"),
    )


def _compute_spell_transitions(nights: DataFrame, amenity_sets: DataFrame) -> DataFrame:
    """Compute amenities ``gained`` and ``lost`` and net revenue ``change`` between adjacent spells."""
    daily_revenue = materialize(_daily_revenue(nights, amenity_sets))
    amenity_lookup = amenity_sets.select(
        "listing_id", xxhash64("amenities").alias("set_key"), "amenities"
    )
    spells = (
        join_skewed_aggregate(
            daily_revenue,
            _compute_market_baseline(daily_revenue),
            ["neighborhood", "date"],
        )
        .groupBy("listing_id", "stretch", "spell", "set_key")
        .agg(
            count("*").alias("nights"),
            avg("revenue").alias("revenue"),
            avg(col("revenue") - col("level")).alias("excess"),
        )
        .join(amenity_lookup.distinct(), ["listing_id", "set_key"])
    )
    spell_window = Window.partitionBy("listing_id", "stretch").orderBy("spell")
    previous_spell = lag(struct("nights", "revenue", "excess", "amenities")).over(
        spell_window
    )
    return (
        spells.withColumn("before", previous_spell)
        .filter("before IS NOT NULL")
        .select(
            "listing_id",
            array_except("amenities", "before.amenities").alias("gained"),
            array_except("before.amenities", "amenities").alias("lost"),
            (col("excess") - col("before.excess")).alias("change"),
            # Inverse-variance weight: the effective sample size of a difference of two means.
            (1 / (1 / col("nights") + 1 / col("before.nights"))).alias("weight"),
            col("before.revenue").alias("revenue_before"),
            "revenue",
        )
    )


def _summarize_switches(transitions: DataFrame) -> DataFrame:
    additions, removals = (
        transitions.select(
            explode(array_col).alias("amenity"), col(revenue_col).alias("without"), "*"
        )
        for array_col, revenue_col in (
            ("gained", "revenue_before"),
            ("lost", "revenue"),
        )
    )
    return (
        additions.union(removals)
        .groupBy("amenity")
        .agg(
            count("*").alias("switches"),
            count_distinct("listing_id").alias("listing_count"),
            (F.sum(col("without") * col("weight")) / F.sum("weight")).alias(
                "revenue_without"
            ),
        )
    )


def _t_quantile(degrees_of_freedom: Column) -> Column:
    """Approximate the 97.5% quantile of Student's t-distribution using Fisher's expansion.

    Accurate to within 1% for four or more degrees of freedom.
    """
    inverse = try_divide(lit(1), degrees_of_freedom)
    return 1.960 + 2.372 * inverse + 2.823 * inverse**2 + 2.556 * inverse**3
