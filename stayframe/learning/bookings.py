"""Booking probability model for listing nights, based on booking history and seasonality."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from stayframe.frames import create_small_df
from stayframe.functions.nights import (
    count_booked_nights,
    is_booked,
    has_date,
    month,
    count_nights,
)
from stayframe.learning.seasons import SEASON_FEATURES, with_season_features
from stayframe.workspace import materialize

# Additive smoothing: the pseudocount added to each listing's booked and unbooked nights.
_PRIOR_NIGHTS = 8

_COUNT_COLUMNS = ("nights", "booked_nights")


@dataclass(frozen=True)
class BookingModel:
    """A logistic regression with each listing's historical ``nights`` and ``booked_nights``."""

    regression: PipelineModel
    track_records: DataFrame

    @classmethod
    def train(cls, nights: DataFrame) -> Self:
        """Train the model on staged nights.

        A night's own month is excluded from its listing's booking history to prevent target
        leakage. Nights with identical features are then aggregated into weighted rows, so the
        iterative solver processes a few rows per day regardless of the number of listings.
        """
        dated_nights = nights.filter(has_date()).select(
            "listing_id", "date", "reservation_id", month()
        )
        listing_window = Window.partitionBy("listing_id")
        other_month_counts = [
            F.sum(name).over(listing_window) - col(name) for name in _COUNT_COLUMNS
        ]
        monthly_stats = (
            dated_nights.groupBy("listing_id", "month")
            .agg(count_nights(), count_booked_nights())
            .withColumn("log_odds", F.round(_log_odds(*other_month_counts), 1))
        )
        monthly_stats = materialize(monthly_stats)
        weighted_rows = (
            dated_nights.join(monthly_stats, ["listing_id", "month"])
            .groupBy("date", "log_odds", is_booked().cast("double").alias("label"))
            .agg(count("*").alias("weight"))
        )
        # Add one row per class so the fit stays finite when the history contains only one class.
        prior = create_small_df(
            nights.sparkSession, [(0.0, 1), (1.0, 1)], "label double, weight long"
        )
        train_df = (
            with_season_features(weighted_rows)
            .unionByName(prior, allowMissingColumns=True)
            .fillna(0)
        )

        stages = [
            VectorAssembler(
                inputCols=["log_odds", *SEASON_FEATURES], outputCol="features"
            ),
            LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4),
        ]
        totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        regression = Pipeline(stages=stages).fit(materialize(train_df))
        return cls(regression, monthly_stats.groupBy("listing_id").agg(*totals))

    def score(self, nights: DataFrame) -> DataFrame:
        """Add ``booking_probability`` to dated nights, using only ``listing_id`` and ``date``."""
        log_odds = _log_odds(col("nights"), col("booked_nights")).alias("log_odds")
        joined = nights.join(
            self.track_records.select("listing_id", log_odds), "listing_id", "left"
        )
        scored = self.regression.transform(
            with_season_features(joined.fillna({"log_odds": 0.0}))
        )
        probability = vector_to_array("probability")[1].alias("booking_probability")
        return scored.select(*nights.columns, probability)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(f"{path}/regression")
        self.track_records.write.parquet(f"{path}/track_records")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        regression = PipelineModel.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/track_records"))


def _log_odds(total_nights: Column, booked_nights: Column) -> Column:
    return log(
        (booked_nights + _PRIOR_NIGHTS) / (total_nights - booked_nights + _PRIOR_NIGHTS)
    )
