"""Word shingles, their MinHash signatures, and the LSH forest over them (Bawa et al., 2005).

Each tree is the list of all signatures sorted by one slice of their values, called the path.
Documents that share a long path prefix sort next to each other and are likely to be similar.
"""

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, explode, lit, substring

from stayframe.llm.arrays import GOLDEN_RATIO_64, distinct, mix64
from stayframe.llm.batches import annotate
from stayframe.llm.components import label_components
from stayframe.llm.words import split_words

NUM_TREES = 16
TREE_DEPTH = 16
NUM_HASHES = NUM_TREES * TREE_DEPTH

# A document's region in a tree is the longest prefix it shares with this many other paths.
REGION_SIZE = 8

# Drop a candidate if its estimated similarity is this many standard errors below the threshold.
_MARGIN = 5


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_words`` words as sorted 64-bit hashes.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts)
    # Zero-pad each text so that shingles never span two texts and short texts fill a shingle.
    padded = np.zeros(len(words.hashes) + shingle_words * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.hashes)) + shingle_words * words.owners] = words.hashes
    shingles = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        shingles = shingles * GOLDEN_RATIO_64 + padded[offset : offset + len(shingles)]
    shingles = mix64(shingles)

    starts = words.first_word[:-1] + shingle_words * np.arange(len(texts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the shingle count, ``digest`` and MinHash signature of each ``(doc_id, text)`` row.

    ``paths`` holds 16 bits of every MinHash value and provides the sort keys. ``sketch`` holds two
    other bits of each value and is used to estimate similarity.
    """
    multipliers = mix64(np.arange(1, NUM_HASHES + 1)).astype(np.uint32) | np.uint32(1)

    def minhash_batch(batch: pa.Array) -> list:
        shingle_sets = build_shingle_sets(batch, shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        # The sentinel keeps reduceat in bounds for a trailing empty set; its value is unused.
        values = np.concatenate([*shingle_sets, np.zeros(1, np.uint64)]).astype(
            np.uint32
        )
        starts = np.cumsum([0, *sizes])
        minhashes = np.stack(
            [np.minimum.reduceat(values * m, starts)[:-1] for m in multipliers], 1
        )
        mixed = mix64(minhashes)
        bits = [(mixed & np.uint64(1 << bit_index)) > 0 for bit_index in (16, 17)]
        return [
            sizes,
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [row.tobytes() for row in mixed.astype(np.uint16)],
            [row.tobytes() for row in np.packbits(np.hstack(bits), axis=1)],
        ]

    schema = "n_shingles long, digest binary, paths binary, sketch binary"
    return annotate(texts, "text", lambda: minhash_batch, schema, keep=["doc_id"])


def find_lsh_candidates(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return ``(source, target)`` edges connecting the documents that may reach ``threshold``.

    A document emits at most one edge per tree, to the first candidate in its connected component.
    ``closeness`` is its mean estimated similarity to its candidates. The trees are
    range-partitioned, so a skewed prefix is spread over as many tasks as needed.
    """
    paths = [
        concat(
            lit(bytes([tree])),
            substring("paths", 2 * TREE_DEPTH * tree + 1, 2 * TREE_DEPTH),
        )
        for tree in range(NUM_TREES)
    ]
    # Unrelated two-bit values collide with probability 1/4.
    match_prob = (1 + 3 * threshold) / 4
    cutoff = (
        threshold
        - _MARGIN * math.sqrt(match_prob * (1 - match_prob) / NUM_HASHES) * 4 / 3
    )

    scan = functools.partial(scan_trees, cutoff=cutoff)
    return (
        signatures.select(explode(array(*paths)).alias("path"), "doc_id", "sketch")
        .orderBy("path", "doc_id")
        .mapInArrow(scan, "source long, target long, closeness double")
    )


def scan_trees(
    batches: Iterable[pa.RecordBatch], cutoff: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting nearby sorted rows whose estimated similarity reaches ``cutoff``."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        ids = rows["doc_id"].to_numpy()
        paths, sketches = (
            np.frombuffer(b"".join(rows[name].to_numpy(False)), np.uint8).reshape(
                len(ids), -1
            )
            for name in ("path", "sketch")
        )
        paths = paths[:, 1:].copy().view(np.uint16)
        carryover = [rows.take(_carryover_rows(paths))]
        yield _build_neighbour_edges(ids, paths, sketches, cutoff)


def find_prefix_neighbours(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct candidate pairs of row indices in the sorted ``paths``.

    Rows are paired within their regions. Near-duplicates can saturate each other's regions, so
    regions are also computed over distinct paths, and the branches under every shared prefix are
    paired regardless of their size. Two paths or branches are paired through their boundary rows:
    the last row of the earlier one and the first row of the later one.
    """
    prefix_lengths = _common_prefix_lengths(paths)
    path_ends = np.flatnonzero(prefix_lengths < paths.shape[1])
    left_path, right_path = _region_pairs(prefix_lengths[path_ends])
    pairs = [
        _region_pairs(prefix_lengths),
        (path_ends[left_path], path_ends[right_path - 1] + 1),
    ]
    for depth in range(1, paths.shape[1]):
        pairs.extend(_branch_pairs(prefix_lengths, depth))
    pair_keys = np.concatenate([left * len(paths) + right for left, right in pairs])
    return np.divmod(distinct(pair_keys), len(paths))


def _common_prefix_lengths(paths: np.ndarray) -> np.ndarray:
    """Return the length of the common prefix of each path and the next."""
    return np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1)


def _carryover_rows(paths: np.ndarray) -> np.ndarray:
    """Return the row indices the next batch needs: the ends of the last branches at each depth."""
    prefix_lengths = np.append(_common_prefix_lengths(paths), 0)
    depths = range(1, paths.shape[1] + 1)
    branch_ends = [
        np.flatnonzero(prefix_lengths <= depth)[-REGION_SIZE - 1 :] for depth in depths
    ]
    return distinct(np.concatenate(branch_ends))


def _branch_pairs(
    prefix_lengths: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the boundary rows of nearby branches that diverge after ``depth`` common values."""
    branch_ends = np.flatnonzero(prefix_lengths <= depth)
    is_sibling = is_fork = prefix_lengths[branch_ends] == depth
    for offset in range(REGION_SIZE):
        left_branch = np.flatnonzero(is_sibling)
        yield branch_ends[left_branch], branch_ends[left_branch + offset] + 1
        is_sibling = is_sibling[:-1] & is_fork[offset + 1 :]


def _region_pairs(prefix_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of nearby indices where one is in the other's region.

    Where few documents are similar, the first value of the path defines a region. Where
    boilerplate or many near-duplicates make the tree dense, regions use as long a prefix as needed.
    """
    window_depth = sliding_window_view(
        np.pad(prefix_lengths, REGION_SIZE), REGION_SIZE
    ).min(axis=1)
    region_depth = np.maximum(
        sliding_window_view(window_depth, REGION_SIZE + 1).max(axis=1), 1
    )

    left_indices = []
    right_indices = []
    common_depth = prefix_lengths
    for gap in range(1, REGION_SIZE + 1):
        left = np.flatnonzero(
            common_depth >= np.minimum(region_depth[:-gap], region_depth[gap:])
        )
        left_indices.append(left)
        right_indices.append(left + gap)
        common_depth = np.minimum(common_depth[:-1], prefix_lengths[gap:])
    return np.concatenate(left_indices), np.concatenate(right_indices)


def _build_neighbour_edges(
    ids: np.ndarray, paths: np.ndarray, sketches: np.ndarray, cutoff: float
) -> pa.RecordBatch:
    left, right = find_prefix_neighbours(paths)

    low_bits, high_bits = np.hsplit(
        (sketches[left] ^ sketches[right]).view(np.uint64), 2
    )
    similarity = (
        1 - np.bitwise_count(low_bits | high_bits).sum(axis=1) / NUM_HASHES * 4 / 3
    )
    is_candidate = similarity >= cutoff
    left = left[is_candidate]
    right = right[is_candidate]
    similarity = similarity[is_candidate]

    endpoints = np.concatenate([left, right])
    degrees = np.bincount(endpoints, minlength=len(ids))
    similarity_sums = np.bincount(endpoints, np.tile(similarity, 2), len(ids))
    connected = np.flatnonzero(degrees)
    roots = label_components(len(ids), left, right)[connected]
    columns = [
        ids[connected],
        ids[roots],
        similarity_sums[connected] / degrees[connected],
    ]
    return pa.record_batch(columns, names=["source", "target", "closeness"])
