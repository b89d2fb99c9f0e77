"""First-difference regression on binary features, fitted by weighted least squares."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from stayframe.frames import create_small_df
from stayframe.workspace import materialize


def fit_first_differences(
    transitions: DataFrame,
    cluster_col: str,
    feature_names: Sequence[str],
    block_size: int = 512,
) -> tuple[np.ndarray, np.ndarray]:
    """Regress each transition's ``change`` on the features it ``gained`` (+1) and ``lost`` (-1).

    Transitions are weighted by ``weight``. Returns the coefficients of ``feature_names`` (NaN if
    not identified) and their standard errors, clustered by ``cluster_col``. Features not in
    ``feature_names`` are pooled into one additional coefficient.

    Spark aggregates the sparse normal equations for all features, and the driver solves them
    directly as one system, using memory quadratic in the number of features. They are collected
    ``block_size`` rows at a time, which does not affect the result.
    """
    num_features = len(feature_names) + 1
    design = materialize(_build_design_matrix(transitions, cluster_col, feature_names))
    entries = design.select("*", inline("entries"))
    weighted_value = col("weight") * col("value")

    gram = _sum_outer_products(design, col("weight"), num_features, block_size)
    rhs = entries.groupBy("trait").agg(F.sum(weighted_value * col("change"))).toArrow()
    gram_inverse = np.linalg.pinv(gram, rcond=1e-12, hermitian=True)
    coefficients = gram_inverse @ np.bincount(
        rhs[0].to_numpy(), rhs[1].to_numpy(), num_features
    )
    is_identified = np.isclose(np.einsum("ij,ji->i", gram_inverse, gram), 1)

    coefficients_df = create_small_df(
        transitions.sparkSession, enumerate(coefficients), "trait int, effect double"
    )
    residual = first("change") - F.sum(col("value") * col("effect"))
    cluster_scores = (
        entries.join(broadcast(coefficients_df), "trait")
        .groupBy("cluster", "step", "weight")
        .agg(residual.alias("residual"), _collect_sparse_vector())
        .select("cluster", "weight", "residual", inline("entries"))
        .groupBy("cluster", "trait")
        .agg(F.sum(weighted_value * col("residual")).alias("value"))
    )
    score_cov = _sum_outer_products(
        cluster_scores.groupBy("cluster").agg(_collect_sparse_vector()),
        lit(1),
        num_features,
        block_size,
    )
    std_errors = np.sqrt(
        np.maximum(np.einsum("ij,ji->i", gram_inverse @ score_cov, gram_inverse), 0)
    )
    return np.where(is_identified, coefficients, np.nan)[:-1], std_errors[:-1]


def _build_design_matrix(
    transitions: DataFrame, cluster_col: str, feature_names: Sequence[str]
) -> DataFrame:
    """Build the sparse design matrix: one row of ``entries`` per transition, keyed by ``step``."""
    feature_lookup = create_small_df(
        transitions.sparkSession, enumerate(feature_names), "trait int, name string"
    )
    observations = transitions.select(
        col(cluster_col).alias("cluster"), "gained", "lost", "change", "weight"
    )
    with_ids = materialize(
        observations.withColumn("step", monotonically_increasing_id())
    )
    group_cols = ["cluster", "step", "change", "weight"]
    additions, removals = (
        with_ids.select(
            *group_cols, explode(array_col).alias("name"), lit(sign).alias("sign")
        )
        for array_col, sign in (("gained", 1.0), ("lost", -1.0))
    )
    return (
        additions.union(removals)
        .join(broadcast(feature_lookup), "name", "left")
        .fillna({"trait": len(feature_names)})
        .groupBy(*group_cols, "trait")
        .agg(F.sum("sign").alias("value"))
        .groupBy(*group_cols)
        .agg(_collect_sparse_vector())
    )


def _collect_sparse_vector() -> Column:
    """Collect a group's ``(trait, value)`` pairs into a sparse vector."""
    return collect_list(struct("trait", "value")).alias("entries")


def _sum_outer_products(
    vectors: DataFrame, weight: Column, num_features: int, block_size: int
) -> np.ndarray:
    """Compute the weighted sum of the outer products of each ``entries`` vector with itself."""
    matrix_entries = materialize(
        vectors.select(
            "entries", weight.alias("scale"), inline("entries").alias("row", "left")
        )
        .select("row", (col("scale") * col("left")).alias("left"), inline("entries"))
        .groupBy("row", "trait")
        .agg(F.sum(col("left") * col("value")).alias("value"))
    )
    matrix = np.zeros((num_features, num_features))
    for start in range(0, num_features, block_size):
        block = matrix_entries.filter(
            col("row").between(start, start + block_size - 1)
        ).toArrow()
        matrix[block["row"].to_numpy(), block["trait"].to_numpy()] = block[
            "value"
        ].to_numpy()
    return matrix
