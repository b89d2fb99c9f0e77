"""Jobs that train models on the source feeds or built warehouse in ``data_dir``.

Predictions are returned with the held-out ground truth so that each model can be evaluated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stayframe.frames import format_result
from stayframe.functions.nights import NIGHT_KEY, is_booked
from stayframe.learning import amenity_effect, forecast, prices
from stayframe.learning.bookings import BookingModel
from stayframe.learning.orphan_match import match_orphans
from stayframe.learning.seasons import split_last_days
from stayframe.learning.segments import segment_listings
from stayframe.models.core import get_listing_neighborhoods
from stayframe.models.warehouse import open_rentals
from stayframe.plans.deliveries import UpdatedRentals
from stayframe.quality.audits import stage_orphans_only
from stayframe.workspace import materialize, scratch_folder


def price_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a baseline price for each priced listing, holding out every fifth id for testing.

    The model is saved to ``model_dir``, a new directory, and can be loaded with ``PipelineModel``.
    """
    split = when(col("listing_id") % 5 == 0, "test").otherwise("train")
    listings = open_rentals(spark, data_dir).staged_listings.withColumn("split", split)
    model = prices.train_price_model(listings.filter("split = 'train'"))
    model.save(model_dir or scratch_folder(spark))
    scored = prices.predict_prices(model, listings.filter("listing_price > 0"))
    return format_result(
        scored.select("listing_id", "split", "listing_price", "predicted_price")
    )


def booking_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict nightly booking probabilities for the last eight weeks, training on earlier nights.

    The model is saved to ``model_dir``, a new directory, and can be loaded with ``BookingModel``.
    """
    nights = open_rentals(spark, data_dir).staged_calendar
    train_df, test_df = split_last_days(
        materialize(nights.select(*NIGHT_KEY, "reservation_id")), 56
    )
    model = BookingModel.train(train_df)
    model.save(model_dir or scratch_folder(spark))
    return model.score(test_df.select(*NIGHT_KEY, is_booked().alias("booked")))


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each neighborhood's occupancy for the last four weeks, training on earlier days."""
    rentals = open_rentals(spark, data_dir)
    occupancy = forecast.daily_occupancy(
        rentals.staged_calendar, rentals.staged_listings
    )
    return forecast.forecast_occupancy(*split_last_days(materialize(occupancy), 28))


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listings into six market segments by their amenities."""
    return segment_listings(open_rentals(spark, data_dir).staged_listings)


def amenity_revenue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each amenity's causal effect on revenue per night, with a 95% confidence interval."""
    rentals = open_rentals(spark, data_dir)
    return amenity_effect.amenity_revenue_effect(
        rentals.staged_calendar, rentals.amenity_timeline
    )


def orphan_record_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match calendars that have no listing record to source records with a null id.

    If a later update supplied the record with its id, ``delivered_neighborhood`` can be used to
    validate the match.
    """
    rentals = open_rentals(spark, data_dir)
    stage_orphans_only(rentals)
    null_id_updates = (
        rentals.feeds.read("listing_updates").filter("id IS NULL").drop("loaded_at")
    )
    records = rentals.listings.unionByName(null_id_updates)
    orphans = match_orphans(rentals.staged_calendar, rentals.amenity_history, records)
    updated_neighborhoods = get_listing_neighborhoods(
        UpdatedRentals(rentals.feeds).staged_listings
    )
    ground_truth = updated_neighborhoods.withColumnRenamed(
        "neighborhood", "delivered_neighborhood"
    )
    return format_result(orphans.join(ground_truth, "listing_id", "left"))
