"""Market segmentation that clusters listings by the common amenities they offer."""

import itertools
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    explode,
    lit,
    try_divide,
    zip_with,
)

from stayframe.analytics.amenities import baseline_sets
from stayframe.frames import create_small_df

_CLUSTERS_PER_SEGMENT = 4


@dataclass(frozen=True, eq=False)
class _ClusterGroup:
    clusters: list[int]
    size: int
    mean: np.ndarray

    def cost_of_joining(self, other: Self) -> float:
        """Return the increase in within-cluster sum of squares from merging with ``other``."""
        weight = self.size * other.size / (self.size + other.size)
        return weight * np.sum((self.mean - other.mean) ** 2)

    def joined(self, other: Self) -> Self:
        size = self.size + other.size
        mean = (self.size * self.mean + other.size * other.mean) / size
        return _ClusterGroup(self.clusters + other.clusters, size, mean)


def segment_listings(
    listings: DataFrame, num_segments: int = 6, min_share: float = 0.05, seed: int = 1
) -> DataFrame:
    """Assign a ``segment`` to each staged listing with a valid amenity list; 0 is the largest.

    Each listing is encoded as a binary vector over the amenities offered by at least ``min_share``
    of the listings. ``squared_distance`` is its squared distance from its segment's centroid.

    With one centroid per segment, k-means often splits one segment and merges two others. To avoid
    this, it runs once with extra centroids, and Ward's method then merges the closest clusters.
    """
    amenity_sets = baseline_sets(listings)
    vocabulary = _common_amenities(amenity_sets, min_share)
    if not vocabulary:
        default_columns = {"segment": lit(0).cast("long"), "squared_distance": lit(0.0)}
        return amenity_sets.select("listing_id").withColumns(default_columns)

    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "amenities", "features"
    ).transform(amenity_sets)
    kmeans = KMeans(k=num_segments * _CLUSTERS_PER_SEGMENT, maxIter=8, seed=seed)
    clustered = kmeans.setPredictionCol("cluster").fit(vectors).transform(vectors)
    summaries = clustered.groupBy("cluster").agg(
        count("*"), Summarizer.mean(col("features"))
    )
    groups = [
        _ClusterGroup([cluster], size, mean.toArray())
        for cluster, size, mean in sorted(summaries.collect())
    ]

    assignments = [
        (cluster, segment, group.mean.tolist())
        for segment, group in enumerate(_merge_closest_groups(groups, num_segments))
        for cluster in group.clusters
    ]
    schema = "cluster int, segment bigint, mean array<double>"
    segment_lookup = broadcast(
        create_small_df(listings.sparkSession, assignments, schema)
    )
    diffs = zip_with(
        vector_to_array("features"), "mean", lambda value, mean: value - mean
    )
    squared_distance = aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x)
    return clustered.join(segment_lookup, "cluster").select(
        "listing_id", "segment", squared_distance.alias("squared_distance")
    )


def _common_amenities(amenity_sets: DataFrame, min_share: float) -> list[str]:
    """Collect the amenities offered by at least ``min_share`` of the listings.

    The result size is bounded by the mean list length divided by ``min_share``, a few hundred.
    """
    counts = (
        amenity_sets.select(explode("amenities").alias("amenity"))
        .groupBy("amenity")
        .count()
    )
    frequent = counts.filter(
        try_divide("count", lit(amenity_sets.count())) >= min_share
    )
    return sorted(row.amenity for row in frequent.collect())


def _merge_closest_groups(
    groups: list[_ClusterGroup], target_count: int
) -> list[_ClusterGroup]:
    while len(groups) > target_count:
        closest = min(
            itertools.combinations(groups, 2),
            key=lambda pair: _ClusterGroup.cost_of_joining(*pair),
        )
        groups = [group for group in groups if group not in closest] + [
            _ClusterGroup.joined(*closest)
        ]
    return sorted(groups, key=lambda group: -group.size)
