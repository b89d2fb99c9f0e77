"""Near-duplicate detection using LSH forest candidates and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The forest's candidate edges group representatives into connected components (neighbourhoods).
3. Matches are verified exactly within each neighbourhood. Each text is shuffled to one small
   block, along with the neighbourhood's most central document, the anchor.
4. Most neighbourhoods fit in one block. In the others, documents connected to the anchor are
   already resolved, so a large cluster of near-duplicates takes linear time. The unresolved ones
   are compared with every member, in tiles of bounded size, using their symmetric differences
   from the anchor.
5. Pages generated from one template are all unresolved. A count filter shows that each has too
   many unique shingles to match another such page, so those comparisons are skipped.

No step emits more than one edge per input document.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from stayframe.llm import minhash
from stayframe.llm.arrays import iter_group_indices, factorize
from stayframe.llm.batches import column
from stayframe.llm.components import connected_components, label_components
from stayframe.llm.scratch import broadcast_if_small, store

# Target number of documents and shingles for a block, or for one side of a tile.
DOCUMENTS_PER_BLOCK = 64
TILE_DOCUMENTS = 512
SHINGLES_PER_BUCKET = 500_000

_PRODUCT_COLUMNS = 4096


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents match if the Jaccard similarity of their word shingle sets is greater than or
    equal to ``threshold``. ``component_id`` is the smallest integer id in the connected component
    of matches, and ``kept`` is true if that is the document's own id. There are no false
    positives. A match is missed only if every tree misses it, which is very rare for thresholds
    of 0.8 and above.

    Texts are compared in full, with A to Z lowercased. A text shorter than a shingle produces one
    shingle. A null or blank text has no shingles and matches nothing. A row with a null id also
    matches nothing and is kept. Rows that share an id are one document, which can match through
    any of its texts. An empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(column(id_col).cast("long"), column(text_col)).toDF(
        "doc_id", "text"
    )
    signatures = store(minhash.compute_signatures(texts, shingle_words))
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    min_doc_id = F.min("doc_id").alias("doc_id")
    representatives = valid_signatures.groupBy("digest", "paths", "sketch").agg(
        min_doc_id
    )
    candidates = store(minhash.find_lsh_candidates(representatives, threshold))
    blocks = _assign_blocks(candidates, valid_signatures)
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    block_results = store(
        _verify_within_blocks(texts, blocks, shingle_words, min_jaccard)
    )
    edges = store(
        block_results.select("source", "target").union(
            _verify_across_blocks(block_results, min_jaccard)
        )
    )
    components = connected_components(edges).toDF("representative", "component")

    exact_duplicates = valid_signatures.groupBy("digest").agg(
        F.min("doc_id"), count("*")
    )
    exact_duplicates = store(
        exact_duplicates.toDF("digest", "first", "copies").filter("copies > 1")
    )
    representative = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
    return (
        signatures.join(broadcast_if_small(exact_duplicates), "digest", "left")
        .withColumn("representative", representative)
        .join(broadcast_if_small(components), "representative", "left")
        .withColumn("component_id", coalesce("component", "representative"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        .select("doc_id", "n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, threshold)
    id_counts = groups.groupBy("doc_id", "kept").count()
    flagged_ids = store(
        id_counts.filter("NOT kept OR count > 1").toDF("listed_id", "kept", "count")
    )
    join_condition = docs[id_col].eqNullSafe(flagged_ids["listed_id"])
    unique_docs = docs.join(
        broadcast_if_small(flagged_ids), join_condition, "left_anti"
    )
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids), join_condition, "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_col, text_col]))


def choose_askers(members: DataFrame, bar: Fraction) -> DataFrame:
    """Add ``asking`` to flag the probes: members that cover an endpoint of every missing edge.

    The members outside the anchor's component are one valid probe set. The non-isolated members
    are another, since no two isolated members reach the Jaccard threshold ``bar``. If the first
    set does not fit in one tile, the neighbourhood uses the smaller of the two.
    """
    sizes = members.groupBy("neighbourhood").agg(
        count("*").alias("size"), count_if("outside").alias("outsiders")
    )
    oversized = store(sizes.filter(col("outsiders") > TILE_DOCUMENTS))
    if oversized.isEmpty():
        return members.withColumn("asking", col("outside"))

    members = members.withColumn("member", xxhash64("source", "difference"))
    members_to_check = members.join(
        broadcast_if_small(oversized), "neighbourhood", "left_semi"
    )
    isolated = store(_find_isolated_members(members_to_check, bar))
    mostly_isolated = store(
        isolated.groupBy("neighbourhood")
        .count()
        .join(oversized, "neighbourhood")
        .filter("size - count < outsiders")
        .select("neighbourhood", lit(True).alias("mostly_loners"))
    )
    isolated_flags = isolated.select("member", lit(True).alias("loner"))
    is_probe = when(col("mostly_loners"), col("loner").isNull()).otherwise(
        col("outside")
    )
    return (
        members.join(broadcast_if_small(mostly_isolated), "neighbourhood", "left")
        .join(broadcast_if_small(isolated_flags), "member", "left")
        .withColumn("asking", is_probe)
    )


def _find_isolated_members(members: DataFrame, bar: Fraction) -> DataFrame:
    """Return each neighbourhood's members that have too many unique shingles to match each other.

    The symmetric difference of two matching sets is at most ``(1 - bar) / (1 + bar)`` of their
    combined size. A shingle that appears in only one member's ``difference`` counts towards that
    limit in every pair involving the member.
    """
    offsets = sequence(lit(1), length("difference"), lit(8))
    shingles = transform(
        offsets, lambda offset: substring("difference", offset, lit(8))
    )
    max_ratio = (1 - bar) / (1 + bar)
    sizes = members.select("member", "n_shingles").distinct()
    return (
        members.filter("length(difference) > 0")
        .select("neighbourhood", "member", explode(shingles).alias("shingle"))
        .groupBy("neighbourhood", "shingle")
        .agg(F.min("member").alias("member"), F.max("member").alias("last"))
        .filter("member = last")
        .groupBy("neighbourhood", "member")
        .count()
        .join(sizes, "member")
        .filter(
            col("count") * max_ratio.denominator
            > col("n_shingles") * max_ratio.numerator
        )
        .select("neighbourhood", "member")
    )


def _num_buckets(n_shingles: Column, docs_per_bucket: int) -> Column:
    """Return the number of buckets a group needs to meet the document and shingle targets."""
    needed = greatest(
        count(n_shingles) / docs_per_bucket, F.sum(n_shingles) / SHINGLES_PER_BUCKET
    )
    return least(ceil(needed), count(n_shingles)).cast("int")


def _hash_bucket(doc_id: str, num_buckets_col: str) -> Column:
    return pmod(xxhash64(doc_id), col(num_buckets_col)).cast("int")


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0), col(num_buckets_col) - 1)


def _assign_blocks(candidates: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return each candidate's ``neighbourhood``, with its ``anchor`` and number of ``blocks``."""
    neighbourhoods = connected_components(candidates).toDF("doc_id", "neighbourhood")
    similarities = candidates.select(col("source").alias("doc_id"), "closeness")
    members = store(
        similarities.unionByName(
            signatures.select("doc_id", "n_shingles"), allowMissingColumns=True
        )
        .join(broadcast_if_small(neighbourhoods), "doc_id")
        .groupBy("neighbourhood", "doc_id")
        .agg(
            F.sum("closeness").alias("closeness"),
            F.max("n_shingles").alias("n_shingles"),
        )
    )
    layout = store(
        members.groupBy("neighbourhood").agg(
            max_by("doc_id", "closeness").alias("anchor"),
            _num_buckets(col("n_shingles"), DOCUMENTS_PER_BLOCK).alias("blocks"),
        )
    )
    assignments = members.join(broadcast_if_small(layout), "neighbourhood")
    return assignments.select("doc_id", "neighbourhood", "anchor", "blocks")


def _verify_within_blocks(
    texts: DataFrame, blocks: DataFrame, shingle_words: int, bar: Fraction
) -> DataFrame:
    """Emit an edge from each document to the first one in its component within its block.

    For neighbourhoods with several blocks, ``outside`` flags documents that are not in the anchor's
    component, and ``difference`` holds the symmetric difference from the anchor's shingle set.
    The anchor's ``difference`` is null, as it has already been compared with every member.
    """

    def verify_block(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        shingle_sets = minhash.build_shingle_sets(
            block["text"].combine_chunks(), shingle_words
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        # If the anchor id has several texts, every block must choose the same one.
        has_anchor_id = ids == block["anchor"][0].as_py()
        anchor = max(
            np.flatnonzero(has_anchor_id), key=lambda row: shingle_sets[row].tobytes()
        )
        differences = [
            np.setxor1d(shingles, shingle_sets[anchor], assume_unique=True)
            for shingles in shingle_sets
        ]
        labels = _cluster_by_exact_jaccard(
            sizes, differences, np.ones(len(ids), bool), bar
        )
        is_fully_compared = has_anchor_id | (block["blocks"][0].as_py() == 1)
        packed = [difference.tobytes() for difference in differences]
        return pa.table(
            {
                "neighbourhood": block["neighbourhood"],
                "source": ids,
                "target": ids[labels],
                "n_shingles": sizes,
                "outside": labels != labels[anchor],
                "difference": pa.array(packed, pa.binary(), mask=is_fully_compared),
            }
        )

    is_anchor = col("doc_id") == col("anchor")
    hashed_block = array(_hash_bucket("doc_id", "blocks"))
    target_blocks = when(is_anchor, _all_buckets("blocks")).otherwise(hashed_block)
    return (
        texts.filter("text IS NOT NULL")
        .join(broadcast_if_small(blocks), "doc_id")
        .withColumn("block", explode(target_blocks))
        .repartition("neighbourhood", "block")
        .distinct()
        .groupBy("neighbourhood", "block")
        .applyInArrow(
            verify_block,
            "neighbourhood long, source long, target long, n_shingles long, outside boolean, "
            "difference binary",
        )
    )


def _verify_across_blocks(block_results: DataFrame, bar: Fraction) -> DataFrame:
    """Find edges across blocks by comparing every probe bucket with every member bucket."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["source"].to_numpy()
        differences = [
            np.frombuffer(raw, np.uint64) for raw in tile["difference"].to_pylist()
        ]
        sizes = tile["n_shingles"].to_numpy()
        is_probe = tile["asking"].to_numpy()
        root_ids = ids[_cluster_by_exact_jaccard(sizes, differences, is_probe, bar)]
        return pa.table({"source": ids, "target": root_ids}).filter(ids != root_ids)

    members = choose_askers(block_results.filter("difference IS NOT NULL"), bar)
    diff_size = length("difference") / 8
    tiling = members.groupBy("neighbourhood").agg(
        _num_buckets(when(col("asking"), diff_size), TILE_DOCUMENTS).alias("rows"),
        _num_buckets(diff_size, TILE_DOCUMENTS).alias("columns"),
    )
    members = members.join(
        broadcast_if_small(store(tiling.filter("rows > 0"))), "neighbourhood"
    )
    member_cols = ["neighbourhood", "source", "n_shingles", "difference"]
    probe_side = members.filter("asking").select(
        *member_cols,
        "asking",
        _hash_bucket("source", "rows").alias("row"),
        explode(_all_buckets("columns")).alias("column"),
    )
    member_side = members.select(
        *member_cols,
        lit(False),
        explode(_all_buckets("rows")),
        _hash_bucket("source", "columns"),
    )
    tiles = probe_side.union(member_side).groupBy("neighbourhood", "row", "column")
    return tiles.applyInArrow(verify_tile, "source long, target long")


def _cluster_by_exact_jaccard(
    sizes: np.ndarray,
    differences: list[np.ndarray],
    is_probe: np.ndarray,
    bar: Fraction,
) -> np.ndarray:
    """Label connected components after comparing each probe with every document.

    The symmetric difference of two sets equals that of their symmetric differences from a third
    set, so the full shingle sets are not needed.
    """
    lengths = np.array([len(difference) for difference in differences])
    doc_indices = np.repeat(np.arange(len(sizes)), lengths)
    codes, _ = factorize(np.concatenate(differences))
    is_shared = np.bincount(codes)[codes] > 1
    doc_indices, (codes, _) = doc_indices[is_shared], factorize(codes[is_shared])

    probes = np.flatnonzero(is_probe)
    overlap = np.zeros((len(probes), len(sizes)), np.int64)
    for _, entries in iter_group_indices(codes // _PRODUCT_COLUMNS):
        col_indices = codes[entries] % _PRODUCT_COLUMNS
        incidence = np.zeros((len(sizes), col_indices.max() + 1), np.float32)
        incidence[doc_indices[entries], col_indices] = 1
        overlap += (incidence[probes] @ incidence.T).astype(np.int64)

    diff_sizes = lengths[probes, None] + lengths - 2 * overlap
    size_sums = sizes[probes, None] + sizes
    twice_intersection = size_sums - diff_sizes
    twice_union = size_sums + diff_sizes
    meets_threshold = (
        twice_intersection * bar.denominator >= twice_union * bar.numerator
    )
    left, right = np.nonzero(meets_threshold & (twice_intersection > 0))
    return label_components(len(sizes), probes[left], right)
