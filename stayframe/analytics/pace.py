"""Booking pace: how bookings for each stay date accumulate across load days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lag,
    struct,
    to_date,
    zeroifnull,
)

from stayframe.functions import money
from stayframe.functions.nights import (
    NIGHT_KEY,
    count_booked_nights,
    booked_price,
    is_booked,
    has_date,
    count_nights,
    revenue,
)
from stayframe.operators.ranking import deduplicate_by_key
from stayframe.plans.deliveries import parse_calendar_updates, latest_night_first


def booking_pace(nights: DataFrame, calendar_updates: DataFrame) -> DataFrame:
    """Return each stay date's nights, bookings and revenue as of the end of every ``load_day``.

    ``gained_nights``, ``lost_nights`` and ``revenue_change`` are relative to the previous load
    day, or to the staged ``nights`` for the first. Replacing one reservation with another is
    neither a gain nor a loss. To avoid rebuilding a snapshot per day, each update is compared with
    the version it replaces and the deltas are accumulated onto each date's baseline totals.
    """
    updates = calendar_updates.withColumn("load_day", to_date("loaded_at"))
    measures = count_nights(), count_booked_nights(), revenue()
    baseline = nights.filter(has_date()).groupBy("date").agg(*measures)
    deltas = _compute_daily_deltas(nights, parse_calendar_updates(updates))

    # Load days have low cardinality (at most one per calendar day), so they fit in one array.
    load_days = updates.agg(collect_set("load_day")).scalar()
    dates = baseline.join(deltas.select("date").distinct(), "date", "full")
    date_spine = dates.withColumn("load_days", load_days).withColumn(
        "load_day", explode("load_days")
    )

    running_window = Window.partitionBy("date").orderBy("load_day")
    gained, lost, revenue_delta = map(zeroifnull, ("gained", "lost", "moved"))
    return (
        date_spine.join(deltas, ["date", "load_day"], "left")
        .select(
            "load_day",
            "date",
            (
                zeroifnull("nights") + F.sum(zeroifnull("added")).over(running_window)
            ).alias("nights"),
            (
                zeroifnull("booked_nights") + F.sum(gained - lost).over(running_window)
            ).alias("booked"),
            money.add_money(
                zeroifnull("revenue"), F.sum(revenue_delta).over(running_window)
            ).alias("revenue"),
            revenue_delta.alias("revenue_change"),
            gained.alias("gained_nights"),
            lost.alias("lost_nights"),
        )
        .withColumnRenamed("booked", "booked_nights")
        .filter("nights > 0")
    )


def _compute_daily_deltas(nights: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute deltas per stay date and load day.

    ``added`` counts new calendar nights, ``gained`` and ``lost`` count nights that became booked
    or unbooked, and ``moved`` is the revenue change.
    """
    state = struct(is_booked().alias("booked"), booked_price().alias("earned"))
    latest_updates = deduplicate_by_key(
        updates, [*NIGHT_KEY, "load_day"], latest_night_first()
    )
    staged = nights.select(*NIGHT_KEY, state.alias("staged"))
    previous_state = lag("now").over(Window.partitionBy(*NIGHT_KEY).orderBy("load_day"))
    was_booked = col("before.booked").eqNullSafe(True)
    current_revenue, previous_revenue = (
        money.sum_money(col(f"{version}.earned")) for version in ("now", "before")
    )
    return (
        latest_updates.select(*NIGHT_KEY, "load_day", state.alias("now"))
        .join(staged, list(NIGHT_KEY), "left")
        .withColumn("before", coalesce(previous_state, "staged"))
        .groupBy("date", "load_day")
        .agg(
            count_if(col("before").isNull()).alias("added"),
            count_if(col("now.booked") & ~was_booked).alias("gained"),
            count_if(was_booked & ~col("now.booked")).alias("lost"),
            money.difference(current_revenue, previous_revenue).alias("moved"),
        )
    )
