"""Daily occupancy forecasts from market-wide seasonality plus a per-neighborhood offset."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, zeroifnull

from stayframe.functions.nights import is_booked, has_date, count_nights
from stayframe.learning.seasons import SEASON_FEATURES, with_season_features
from stayframe.models.core import get_listing_neighborhoods

# Shrink each neighborhood's offset as if it had this many extra nights at the market level.
_PRIOR_NIGHTS = 60


def daily_occupancy(nights: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the ``nights`` count and ``occupancy`` rate per neighborhood and date."""
    return (
        nights.filter(has_date())
        .join(get_listing_neighborhoods(listings), "listing_id")
        .groupBy("neighborhood", "date")
        .agg(count_nights(), avg(is_booked().cast("double")).alias("occupancy"))
    )


def forecast_occupancy(history: DataFrame, target_days: DataFrame) -> DataFrame:
    """Add ``forecast_occupancy`` for each ``neighborhood`` and ``date`` in ``target_days``.

    ``history`` is the output of :func:`daily_occupancy` for past dates. Unseen neighborhoods fall
    back to the market-wide forecast. If ``history`` is empty, the forecast is 0.5.
    """
    if history.isEmpty():
        return target_days.withColumn("forecast_occupancy", lit(0.5))
    stages = [
        VectorAssembler(inputCols=SEASON_FEATURES, outputCol="features"),
        LinearRegression(
            labelCol="occupancy",
            weightCol="nights",
            regParam=1e-3,
            standardization=False,
        ),
    ]
    train_df = with_season_features(history)
    market_model = Pipeline(stages=stages).fit(train_df)

    weighted_residual_sum = F.sum(
        col("nights") * (col("occupancy") - col("prediction"))
    )
    offset = (weighted_residual_sum / (F.sum("nights") + _PRIOR_NIGHTS)).alias("level")
    neighborhood_offsets = (
        market_model.transform(train_df).groupBy("neighborhood").agg(offset)
    )
    forecast = least(greatest(col("prediction") + zeroifnull("level"), lit(0)), lit(1))
    return (
        market_model.transform(with_season_features(target_days))
        .join(neighborhood_offsets, "neighborhood", "left")
        .select(*target_days.columns, forecast.alias("forecast_occupancy"))
    )
