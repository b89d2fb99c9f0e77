"""Regression model that predicts a listing's baseline price from other listings' prices."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    lit,
    log,
    log1p,
    lower,
    stddev_pop,
    trim,
    when,
)

from stayframe.frames import create_small_df
from stayframe.functions.parsing import parse_tag_array
from stayframe.functions.tags import normalize_tags
from stayframe.workspace import materialize

_CATEGORICAL_COLUMNS = ("neighborhood", "room_type", "property_type", "bathrooms")

# The numeric feature columns and the defaults used to impute their missing values.
_NUMERIC_DEFAULTS = {
    "capacity_accommodated": 3,
    "bedrooms": 1,
    "beds": 2,
    "listing_ratings": 4.5,
}

# The fallback prediction when the training data has no prices.
_DEFAULT_PRICE = 100

# Values outside this range are data entry errors. Like nulls, they get a missing-value indicator.
VALID_SIZE_RANGE = (0, 1000)

# Regularization: shrink each coefficient as if this many extra listings had shown no effect.
_SHRINKAGE = 2.0


def train_price_model(listings: DataFrame) -> PipelineModel:
    """Fit a ridge regression of the log price to the staged listings with a positive price.

    Every observed category and amenity is a feature, with no minimum frequency. Spark solves the
    regression in one pass when there are few features and with L-BFGS otherwise; both solvers
    reach the same optimum.
    """
    priced_listings = listings.filter("listing_price > 0")
    if priced_listings.isEmpty():
        fallback_df = create_small_df(
            listings.sparkSession, [(_DEFAULT_PRICE,)], "listing_price int"
        )
        priced_listings = priced_listings.unionByName(
            fallback_df, allowMissingColumns=True
        )
    train_df = materialize(
        priced_listings.select(
            *_build_feature_columns(), log("listing_price").alias("label")
        )
    )
    row_count, label_stddev = train_df.agg(count("*"), stddev_pop("label")).first()
    # Spark divides the penalty by the standard deviation of the labels, so cancel that out here.
    reg_param = _SHRINKAGE * (label_stddev or 1) / row_count

    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="trait_vector", vocabSize=2**31 - 1
    )
    input_cols = ["trait_vector", *[f"log_{name}" for name in _NUMERIC_DEFAULTS]]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    ridge = LinearRegression(regParam=reg_param, standardization=False, maxIter=500)
    encoder = Pipeline(stages=[vectorizer, assembler]).fit(train_df)
    # The encoder's plan holds metadata for every feature. Materialize the vectors without it, or
    # Spark sends that metadata to every task on every iteration.
    vectors = (
        encoder.transform(train_df)
        .select("features", "label")
        .withMetadata("features", {})
    )
    return PipelineModel([*encoder.stages, ridge.fit(materialize(vectors))])


def predict_prices(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Add a positive ``predicted_price`` to staged listings, without using their actual price."""
    scored = model.transform(listings.select("*", *_build_feature_columns()))
    return scored.select(*listings.columns, exp("prediction").alias("predicted_price"))


def _build_feature_columns() -> list[Column]:
    categories = [
        concat_ws("=", lit(name), lower(trim(name))) for name in _CATEGORICAL_COLUMNS
    ]
    amenities = coalesce(
        normalize_tags(parse_tag_array("amenities")), array(lit("amenities="))
    )
    valid_values = {
        name: when(col(name).between(*VALID_SIZE_RANGE), col(name))
        for name in _NUMERIC_DEFAULTS
    }
    missing_indicators = [
        when(value.isNull(), f"{name}=") for name, value in valid_values.items()
    ]
    numeric_features = [
        log1p(coalesce(value, lit(_NUMERIC_DEFAULTS[name]))).alias(f"log_{name}")
        for name, value in valid_values.items()
    ]
    tokens = concat(array_compact(array(*categories, *missing_indicators)), amenities)
    return [tokens.alias("traits"), *numeric_features]
