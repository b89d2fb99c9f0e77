"""Exact top-k inner product search, using one M-tree per block of vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stayframe.llm.batches import column
from stayframe.llm.mtree import MTree
from stayframe.llm.scratch import store
from stayframe.operators.ranking import top_n_per_group


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_vectors: int = 16_384,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``(query_id, rank, vec_id, score)``.

    Both inputs need an integer id and a numeric array column. A query never matches its own id,
    ties are broken by ascending id, and all candidates are returned if there are fewer than ``k``.
    Scores are doubles, which are exact for integer components while sums stay below ``2**53``.
    Both inputs are hash-partitioned into blocks by id, so identical vectors do not cause skew,
    and every query block searches the tree of every vector block.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated and other columns are ignored. If
    either input is empty, the result is empty.
    """
    queries, vectors = (
        _materialize_valid_vectors(df, id_col, vector_col) for df in (queries, vectors)
    )
    num_query_blocks = max(1, -(-queries.count() // block_queries))
    num_vector_blocks = max(1, -(-vectors.count() // block_vectors))
    grouped_queries = _group_by_tile(
        queries, _hash_block(num_query_blocks), _explode_all_blocks(num_vector_blocks)
    )
    grouped_vectors = _group_by_tile(
        vectors, _explode_all_blocks(num_query_blocks), _hash_block(num_vector_blocks)
    )

    def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        query_ids = tile_queries["id"].to_numpy()
        ids = np.zeros((0, k), np.int64)
        scores = np.zeros((0, k))
        if len(tile_queries) and len(tile_vectors):
            matrix = _to_matrix(tile_queries["vector"], tile_vectors["vector"])
            tree = MTree(tile_vectors["id"].to_numpy(), matrix[len(query_ids) :])
            ids, scores, _ = tree.search(query_ids, matrix[: len(query_ids)], k)
        matched_idx = np.nonzero(scores > -np.inf)
        columns = [query_ids[matched_idx[0]], ids[matched_idx], scores[matched_idx]]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    candidates_df = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return top_k_df.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _materialize_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    typed_df = df.select(
        column(id_col).cast("long"), column(vector_col).cast("array<double>")
    )
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return store(
        typed_df.toDF("id", "vector")
        .filter(col("id").isNotNull() & is_finite)
        .distinct()
    )


def _group_by_tile(
    df: DataFrame, query_block: Column, vector_block: Column
) -> GroupedData:
    tiled_df = df.select(
        "*", query_block.alias("query_block"), vector_block.alias("vector_block")
    )
    return tiled_df.groupBy("query_block", "vector_block")


def _hash_block(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).cast("int")


def _explode_all_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _to_matrix(*columns: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors from all columns into one matrix, zero-padded to the longest vector."""
    vectors = pa.chunked_array([chunk for values in columns for chunk in values.chunks])
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
