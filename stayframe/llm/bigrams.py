"""Extract bigrams from a corpus and partition them into evenly sized shards."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from stayframe.llm.arrays import GOLDEN_RATIO_64, factorize, pair_hash, mix64
from stayframe.llm.batches import slice_batches
from stayframe.llm.parcels import make_records
from stayframe.llm.scratch import MaterializedFrame
from stayframe.llm.words import split_words

# End-of-text token. Also used as the context of a text's first word.
END_TOKEN = np.uint64(0)

# Occurrence count per document and bigram. ``trains`` marks records in the training set.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("context", "u8"),
        ("word", "u8"),
        ("doc_id", "i8"),
        ("count", "i4"),
        ("trains", "?"),
    ]
)

# Number of records a task holds in memory at once, at about 150 bytes each.
OCCURRENCES_PER_SHARD = 1_000_000
MIN_SHARDS = 64

# A key is hot if it would fill this fraction of a shard. Only the hottest keys are redistributed.
_HOT_SHARE = 1 / 16
_MAX_HOT_KEYS = 200_000
# Hot key detection samples 1 in 16 documents and about 32 occurrences of a borderline hot key.
_SAMPLED_DOCUMENTS = 16
_SAMPLED_OCCURRENCES = 32

# The most frequent words get a short id in the high bits, which compresses far better than a hash.
_SHORT_ID_BITS = 16
_MIN_OCCURRENCES_PER_DOCUMENT = 1e-4


class ShardLayout(NamedTuple):
    """Shard assignment for bigrams and words. Affects performance but never drops data."""

    shards: int
    frequent_words: np.ndarray
    hot_contexts: np.ndarray
    hot_bigrams: np.ndarray

    def slot_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition hashes into shard ids, preserving their order."""
        high_bits = hashes >> np.uint64(32)
        return (high_bits * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)

    def home_of(self, bigrams: np.ndarray) -> np.ndarray:
        """Return each bigram's home shard, keyed by context (plus word for hot contexts)."""
        keys = bigrams["context"].copy()
        hot_mask = pd.Index(keys).isin(self.hot_contexts)
        keys[hot_mask] = pair_hash(keys[hot_mask], bigrams["word"][hot_mask])
        return self.slot_of(keys)

    def is_hot(self, bigrams: np.ndarray) -> np.ndarray:
        """Return a mask of the bigrams that occur in too many documents to score on one shard."""
        return pd.Index(hash_bigrams(bigrams)).isin(self.hot_bigrams)

    def scorer_of(self, occurrences: np.ndarray) -> np.ndarray:
        """Return each occurrence's scoring shard: its home shard, or salted by document if hot."""
        shard_ids = self.home_of(occurrences)
        hot_mask = self.is_hot(occurrences)
        shard_ids[hot_mask] = self.slot_of(
            pair_hash(occurrences["doc_id"][hot_mask], occurrences["word"][hot_mask])
        )
        return shard_ids


def hash_bigrams(bigrams: np.ndarray) -> np.ndarray:
    """Hash the ``(context, word)`` pair of each record."""
    return pair_hash(bigrams["context"], bigrams["word"])


def iter_occurrence_chunks(
    batches: Iterable[pa.RecordBatch], frequent_words: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield roughly shard-sized ``OCCURRENCE_DTYPE`` chunks for ``(text, doc_id, trains)`` rows."""
    buffer = []
    num_buffered = 0
    frequent_index = pd.Index(frequent_words)
    for batch in slice_batches(batches):
        buffer.append(_count_occurrences(batch, frequent_index))
        num_buffered += len(buffer[-1])
        if num_buffered >= OCCURRENCES_PER_SHARD:
            chunk = np.concatenate(buffer)
            buffer = []
            num_buffered = 0
            yield chunk
    if buffer:
        yield np.concatenate(buffer)


def plan_shard_layout(
    texts: DataFrame, occurrences_per_shard: int = OCCURRENCES_PER_SHARD
) -> ShardLayout:
    """Choose the shard count and detect hot keys from a deterministic, hash-based sample."""
    sample_rate = min(
        1.0,
        _SAMPLED_OCCURRENCES
        * _SAMPLED_DOCUMENTS
        / (occurrences_per_shard * _HOT_SHARE),
    )
    is_sampled = pmod(xxhash64("doc_id"), lit(_SAMPLED_DOCUMENTS)) == 0
    sampled_texts = MaterializedFrame(texts.where(is_sampled))
    frequent_words = _frequent_words(sampled_texts.rows)

    def sample_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_occurrence_chunks(batches, frequent_words):
            sample = chunk[
                pair_hash(chunk["doc_id"], hash_bigrams(chunk)) / 2.0**64 <= sample_rate
            ]
            keys = [
                sample["context"].astype(np.int64),
                hash_bigrams(sample).astype(np.int64),
            ]
            yield pa.record_batch(keys, names=["context", "bigram"])

    sampled_keys = MaterializedFrame(
        sampled_texts.rows.mapInArrow(sample_keys, "context long, bigram long")
    )

    def find_hot_keys(key_col: str) -> np.ndarray:
        frequent_keys = (
            sampled_keys.rows.groupBy(key_col)
            .count()
            .where(col("count") >= _SAMPLED_OCCURRENCES)
        )
        top_keys = frequent_keys.orderBy(desc("count"), key_col).limit(_MAX_HOT_KEYS)
        return top_keys.toArrow()[key_col].to_numpy().astype(np.uint64)

    estimated_occurrences = sampled_keys.rows.count() * _SAMPLED_DOCUMENTS / sample_rate
    num_shards = max(MIN_SHARDS, round(estimated_occurrences / occurrences_per_shard))
    layout = ShardLayout(
        num_shards, frequent_words, find_hot_keys("context"), find_hot_keys("bigram")
    )
    sampled_texts.discard()
    sampled_keys.discard()
    return layout


def _frequent_words(texts: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the most frequent words, up to the number of short ids."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, counts = np.unique(
                split_words(batch["text"]).hashes, return_counts=True
            )
            yield pa.record_batch({"word": words.astype(np.int64), "count": counts})

    word_counts = (
        texts.mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .sum("count")
    )
    # The minimum frequency bounds the number of words to rank, regardless of corpus size.
    candidates = word_counts.where(
        col("sum(count)") > texts.count() * _MIN_OCCURRENCES_PER_DOCUMENT
    )
    top_words = candidates.orderBy(desc("sum(count)"), "word").limit(
        2**_SHORT_ID_BITS - 1
    )
    return np.sort(top_words.toArrow()["word"].to_numpy().astype(np.uint64))


def _word_ids(hashes: np.ndarray, frequent_index: pd.Index) -> np.ndarray:
    """Map frequent words to short ids spread over the hash range; other words keep their hash."""
    ordinals = frequent_index.get_indexer(hashes) + 1
    short_ids = (ordinals * 2**_SHORT_ID_BITS // (len(frequent_index) + 1)).astype(
        np.uint64
    )
    return np.where(ordinals > 0, short_ids << np.uint64(64 - _SHORT_ID_BITS), hashes)


def _count_occurrences(batch: pa.RecordBatch, frequent_index: pd.Index) -> np.ndarray:
    words = split_words(batch["text"])
    tokens = np.insert(
        _word_ids(words.hashes, frequent_index), words.first_word[1:], END_TOKEN
    )
    contexts = np.roll(tokens, 1)
    row_idx = np.repeat(np.arange(batch.num_rows), words.counts + 1)
    salts = mix64(np.arange(batch.num_rows, dtype=np.uint64) * GOLDEN_RATIO_64)
    codes, unique_idx = factorize(pair_hash(contexts, tokens) ^ salts[row_idx])
    return make_records(
        OCCURRENCE_DTYPE,
        context=contexts[unique_idx],
        word=tokens[unique_idx],
        doc_id=batch["doc_id"].to_numpy()[row_idx[unique_idx]],
        count=np.bincount(codes),
        trains=batch["trains"].to_numpy(zero_copy_only=False)[row_idx[unique_idx]],
    )
