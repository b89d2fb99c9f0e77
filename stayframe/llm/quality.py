"""Quality classification using gradient-boosted trees over document-level text statistics."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from stayframe.llm import boosting
from stayframe.llm.arrays import factorize, pair_hash, run_sums
from stayframe.llm.batches import annotate, column
from stayframe.llm.ordering import sample_by_hash
from stayframe.llm.scratch import broadcast_if_small, store
from stayframe.llm.words import TokenizedTexts, split_words

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "commas_and_stops": b",.",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{}~",
    "separators": b"|\t",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 100_000,
    params: boosting.BoostingParams = boosting.BoostingParams(),
) -> boosting.TreeEnsemble:
    """Train the classifier on at most ``max_rows`` labelled documents, sampled by id hash.

    Only the sample's features are collected to the driver, about 200 bytes per row, and the model
    does not depend on row order. Label 1 is positive (good) and any other is negative. Null labels
    and ids are ignored, documents are deduplicated, and multiple labels for an id are averaged.
    Without labels, every text scores 0.5.
    """
    binary_label = (column(label_col).cast("double") == 1).cast("double")
    valid_labels = (
        labels.select(column(id_col), binary_label).toDF("doc_id", "good").dropna()
    )
    texts = docs.select(column(id_col), column(text_col)).toDF("doc_id", "text")
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("good").alias("good"))
    sampled_labels = store(
        sample_by_hash(
            store(mean_labels.join(texts, "doc_id", "semi")), "doc_id", max_rows
        )
    )

    def extract_features(batch: pa.Array) -> list:
        return [[row.tobytes() for row in _build_feature_matrix(batch)]]

    labelled_df = texts.join(broadcast_if_small(sampled_labels), "doc_id")
    features_df = annotate(
        labelled_df, "text", lambda: extract_features, "row binary", ["doc_id", "good"]
    )
    # An id may have multiple texts, so apply the row limit again.
    sample = features_df.distinct().orderBy("doc_id", "row").limit(max_rows).toArrow()
    num_features = _build_feature_matrix(pa.array([""])).shape[1]
    features = np.frombuffer(b"".join(sample["row"].to_pylist())).reshape(
        -1, num_features
    )
    return boosting.fit(features, sample["good"].to_numpy(), params)


def score(
    docs: DataFrame,
    model: boosting.TreeEnsemble,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``quality_score``: the probability that a document is good, based only on its text.

    A null text is scored as an empty string, whose features are all 0. Each input row, including
    duplicates, produces one output row with the columns in ``keep`` (all by default). An existing
    ``quality_score`` column is overwritten.
    """

    def predict(texts: pa.Array) -> list:
        return [model.predict(_build_feature_matrix(texts))]

    return annotate(docs, text_col, lambda: predict, "quality_score double", keep)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-agnostic length, character, word shape and repetition features."""
    words = split_words(texts)
    return {**_byte_statistics(words), **_word_statistics(words)}


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float64)


def _byte_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    byte_ranges = zip(words.first_byte[:-1], words.first_byte[1:] - 1)
    counts = np.stack(
        [
            np.bincount(words.data[start:end], minlength=256)
            for start, end in byte_ranges
        ]
    )
    sizes = counts.sum(axis=1)
    fractions = counts / np.maximum(sizes, 1)[:, None]
    return {
        "bytes": sizes,
        "byte_entropy": -(fractions * np.log2(np.where(counts, fractions, 1))).sum(
            axis=1
        ),
        **{
            name: fractions[:, list(byte_class)].sum(axis=1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    text_idx = words.owners
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return run_sums(values, words.first_word, np.float64) / np.maximum(
            words.counts, 1
        )

    def count_occurrences_in_text(hashes: np.ndarray) -> np.ndarray:
        codes, _ = factorize(pair_hash(text_idx, hashes))
        return np.bincount(codes)[codes]

    prev_hashes = np.roll(words.hashes, 1) * (np.diff(text_idx, prepend=-1) == 0)
    word_freqs = count_occurrences_in_text(words.hashes)
    bigram_freqs = count_occurrences_in_text(pair_hash(prev_hashes, words.hashes))
    return {
        "words": words.counts,
        "word_length": mean_per_text(lengths),
        "short_words": mean_per_text(lengths <= 3),
        "long_words": mean_per_text(lengths >= 15),
        "capitalised_words": mean_per_text(
            (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
        ),
        "sentence_ends": mean_per_text(last_bytes == ord(".")),
        "stutters": mean_per_text(prev_hashes == words.hashes),
        "distinct_words": mean_per_text(1 / word_freqs),
        "distinct_pairs": mean_per_text(1 / bigram_freqs),
        "word_concentration": mean_per_text(word_freqs - 1)
        / np.maximum(words.counts, 1),
    }
