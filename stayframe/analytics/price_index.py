"""A monthly price index per neighborhood that controls for listings entering and leaving.

A listing's monthly mean log price is fitted by least squares with listing and month fixed
effects. Demeaning within each listing eliminates the listing effects exactly. This leaves one
months-by-months linear system per neighborhood, whose coefficients are simple sums over
listings.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    log,
    size,
    sort_array,
)

from stayframe.functions.nights import has_date, month
from stayframe.models.core import get_listing_neighborhoods


def matched_price_index(nights: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each neighborhood's monthly price index, with its first month as the base of 100.

    The index is null for months not connected to the base month by a chain of shared listings.
    """
    observations = (
        nights.where(has_date() & (col("price") > 0))
        .groupBy("listing_id", month())
        .agg(avg(log("price")).alias("log_price"))
        .join(get_listing_neighborhoods(listings), "listing_id")
    )

    # A nested function is pickled by value, so executors don't need this package installed.
    def solve_price_index(equations: pd.DataFrame) -> pd.DataFrame:
        months = equations[equations.month == equations.other_month].sort_values(
            "month"
        )
        overlap = equations.pivot(
            index="month", columns="other_month", values="overlap"
        )
        overlap = overlap.fillna(0).to_numpy()

        is_connected = np.arange(len(months)) == 0
        for _ in range(len(months)):
            is_connected = overlap[is_connected].any(axis=0)
        free_idx = np.flatnonzero(is_connected)[1:]

        normal_matrix = np.diag(months.listing_count.to_numpy()) - overlap
        month_effects = np.where(is_connected, 0.0, np.nan)
        month_effects[free_idx] = np.linalg.solve(
            normal_matrix[np.ix_(free_idx, free_idx)],
            months.excess.to_numpy()[free_idx],
        )
        result = months[["neighborhood", "month", "listing_count"]]
        return result.assign(price_index=100 * np.exp(month_effects))

    schema = "neighborhood string, month date, listing_count bigint, price_index double"
    return (
        _build_normal_equations(observations)
        .groupBy("neighborhood")
        .applyInPandas(solve_price_index, schema)
    )


def _build_normal_equations(observations: DataFrame) -> DataFrame:
    """Sum normal-equation terms per neighborhood and month pair, over listings in both months.

    Listings with the same set of months are pre-aggregated, so only distinct sets are exploded.
    """
    listing_window = Window.partitionBy("listing_id")
    demeaned = observations.select(
        "neighborhood",
        "month",
        sort_array(collect_list("month").over(listing_window)).alias("seen_in"),
        (col("log_price") - avg("log_price").over(listing_window)).alias("excess"),
    )
    month_set_totals = demeaned.groupBy("neighborhood", "month", "seen_in").agg(
        count("*").alias("listing_count"), F.sum("excess").alias("excess")
    )
    return (
        month_set_totals.withColumn("overlap", col("listing_count") / size("seen_in"))
        .withColumn("other_month", explode("seen_in"))
        .groupBy("neighborhood", "month", "other_month")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("listing_count", "excess", "overlap")
            ]
        )
    )
