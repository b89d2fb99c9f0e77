"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from stayframe.operators.joins import join_skewed_aggregate
from stayframe.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as ``(source, target)`` rows.

    Returns each ``node`` that is linked to another, the smallest node of its ``component`` and
    the component's ``size``. Each iteration merges every node into its lowest-hash neighbor.
    Reseeding the hash per iteration shrinks any graph by a constant factor in expectation, so
    even a long chain converges in a logarithmic number of iterations. Neighbors are aggregated,
    never collected, and every iteration is materialized to shared storage.
    """
    contractions = []
    edges_df = materialize(_simplify(edges_df))
    while not edges_df.isEmpty():
        contractions.append(
            materialize(_find_min_hash_neighbors(edges_df, seed=len(contractions)))
        )
        edges_df = materialize(_simplify(_contract_edges(edges_df, contractions[-1])))

    # No edges remain. Replay the contractions in reverse to resolve each node's final leader.
    labels_df = edges_df.toDF("node", "leader")
    for leaders_df in reversed(contractions):
        labels_df = leaders_df.join(
            labels_df.toDF("leader", "final"), "leader", "left"
        ).select("node", coalesce("final", "leader").alias("leader"))
    labels_df = materialize(labels_df)
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_skewed_aggregate(labels_df, components_df, ["leader"]).drop("leader")


def _simplify(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = ("source", "target")
    canonical_df = edges_df.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return canonical_df.filter("source != target").distinct()


def _find_min_hash_neighbors(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the lowest-hash node among itself and its neighbors."""
    source_hash, target_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("source", "target")
    )
    min_hash_endpoint = when(source_hash <= target_hash, col("source")).otherwise(
        col("target")
    )
    return (
        edges_df.withColumn("node", explode(array("source", "target")))
        .groupBy("node")
        .agg(min_by(min_hash_endpoint, least(source_hash, target_hash)).alias("leader"))
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leaders."""
    for endpoint in ("source", "target"):
        joined_df = edges_df.join(leaders_df.toDF(endpoint, "leader"), endpoint)
        edges_df = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges_df
