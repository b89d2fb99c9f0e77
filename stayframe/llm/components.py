"""Connected components by alternating star contractions (Kiveris et al., 2014).

Deduplication graphs consist of many small stars and a few huge ones, and converge in a few
iterations. Arbitrary graphs converge in a polylogarithmic number of iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from stayframe.llm.scratch import MaterializedFrame, broadcast_if_small

# Number of edges a task contracts at once, using tens of megabytes of memory.
EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` of the ``(source, target)`` edges to the minimum id in its ``component``.

    Each task contracts its edges into stars centred on their minimum node. Every edge is then
    redirected to its target's centre, and this repeats until each node has one centre and no
    centre points to another. Edges are never grouped by centre, so huge components cause no skew.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = [np.zeros((0, 2), np.int64)]
        for batch in batches:
            buffer.append(np.column_stack(batch.columns))
            if sum(map(len, buffer)) >= chunk_links:
                yield _contract_to_stars(np.concatenate(buffer))
                # Carry over the last edge, in case its source has more edges in the next chunk.
                buffer = [buffer[-1][-1:]]
        yield _contract_to_stars(np.concatenate(buffer))

    edges = edges.select("source", "target").filter("source != target")
    previous_frames = []
    while True:
        edges_by_source = edges.repartition("source").sortWithinPartitions(
            "source", "target"
        )
        stars = MaterializedFrame(
            edges_by_source.mapInArrow(contract_partition, "source long, target long")
        )
        for frame in previous_frames:
            frame.discard()
        nodes = MaterializedFrame(
            stars.rows.select(
                explode(array("source", "target")).alias("node"), "target"
            )
            .groupBy("node")
            .agg(F.min("target").alias("component"), F.max("target").alias("rival"))
        )
        unconverged = nodes.rows.filter("component != rival")
        if unconverged.isEmpty():
            stars.discard()
            return nodes.rows.select("node", "component")
        target_updates = broadcast_if_small(
            unconverged.select(col("node").alias("target"), "component")
        )
        joined = stars.rows.join(target_updates, "target", "left")
        edges = joined.select("source", coalesce("component", "target").alias("target"))
        previous_frames = [stars, nodes]


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the minimum node in its component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Rewrite edges so that each node points to the minimum node in its component."""
    nodes, node_idx = np.unique(edges, return_inverse=True)
    centres = nodes[label_components(len(nodes), *node_idx.reshape(-1, 2).T)]
    return pa.record_batch({"source": nodes, "target": centres}).filter(
        nodes != centres
    )
