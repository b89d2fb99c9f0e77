"""Seasonality features and time-based train/test splitting."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, datediff, lit, sin, unix_date

_CYCLE_DAYS = {"year": 365.25, "week": 7, "half_week": 3.5}

SEASON_FEATURES = [
    f"{cycle}_{term}" for cycle in _CYCLE_DAYS for term in ("sin", "cos")
]


def with_season_features(df: DataFrame) -> DataFrame:
    """Add the ``SEASON_FEATURES`` Fourier terms, which extrapolate to months unseen in training."""
    fourier_terms = {}
    for cycle, period_days in _CYCLE_DAYS.items():
        angle = unix_date("date") * (2 * math.pi / period_days)
        fourier_terms |= {f"{cycle}_sin": sin(angle), f"{cycle}_cos": cos(angle)}
    return df.withColumns(fourier_terms)


def split_last_days(df: DataFrame, holdout_days: int) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test), where test covers the ``holdout_days`` ending on the latest date.

    Rows with a null date are dropped.
    """
    max_date = df.agg(F.max("date")).first()[0]
    age_days = datediff(lit(max_date).cast("date"), "date")
    return df.filter(age_days >= holdout_days), df.filter(age_days < holdout_days)
