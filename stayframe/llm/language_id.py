"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored by its character n-grams.
Viterbi decoding then finds the best label sequence for each text, with a penalty for every
language switch. The model is a fixed-size table per language, estimated from all labelled texts.
"""

import collections
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.llm.arrays import factorize, run_sums
from stayframe.llm.batches import (
    MAX_SLICE_BYTES,
    annotate,
    column,
    limit_arrow_batch_size,
    slice_batches,
    text_or_empty,
)
from stayframe.llm.viterbi import viterbi_decode
from stayframe.llm.words import TokenizedTexts, split_words

UNDETERMINED = "und"

# Unicode scripts with their own character class. Letters of all other scripts share one class.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil "
    "Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Ethiopic Khmer Han Hangul "
    "Hiragana Katakana"
).split()
_MARK, _OTHER_LETTER = 1, 2
_NUM_CHAR_CLASSES = _OTHER_LETTER + 1 + len(SCRIPTS)

# A language is a candidate for any script that makes up at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01

# At 0.5 MB per language, this caps the model shipped to tasks at 128 MB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_NUM_NGRAM_ORDERS = 4

# Scores are integers in units of 1/16 nat. One word can penalise a candidate by at most 8 nats.
_UNITS_PER_NAT = 16
_MAX_EVIDENCE = 8
_EXCLUDED_SCORE = -(1 << 20)

_RESULT_SCHEMA = (
    "lang_pred string, lang_score double, "
    "lang_spans array<struct<lang: string, start: long, end: long>>"
)


class LanguageModel(NamedTuple):
    """N-gram log probabilities and candidate languages by script, with one column per language."""

    languages: list[str]
    log_chances: np.ndarray  # One row per hashed n-gram.
    candidates: np.ndarray  # One row per script.


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train a model on the n-gram and script counts of all labelled rows, including duplicates.

    Languages whose texts are all null or contain no letters are omitted. Empty input gives a
    model with no languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(text_or_empty(text_col), column(lang_col).cast("string"))
    labelled = labelled.toDF("text", "lang").filter("lang IS NOT NULL")
    lang_rows = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} distinct values")
    languages = sorted(row.lang for row in lang_rows)
    char_classes = character_classes()

    def count_partition_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = collections.defaultdict(
            lambda: np.zeros(_NUM_FEATURES + _NUM_CHAR_CLASSES)
        )
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))]
                ):
                    totals[languages.index(lang.as_py())] += _count_features(
                        chunk["text"], char_classes
                    )
        for lang_idx, counts in totals.items():
            feature_idx = np.flatnonzero(counts)
            flat_idx = feature_idx * len(languages) + lang_idx
            yield pa.record_batch({"cell": flat_idx, "count": counts[feature_idx]})

    partial_counts = labelled.mapInArrow(
        count_partition_features, "cell long, count double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((_NUM_FEATURES + _NUM_CHAR_CLASSES, len(languages)), np.float32)
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    return _estimate_model(languages, counts[:_NUM_FEATURES], counts[_NUM_FEATURES:])


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans``, based solely on each row's full text.

    Spans are ``(lang, start, end)`` with code point offsets and an exclusive end. Each language
    switch costs ``switch_penalty`` nats. ``lang_pred`` is the language with the most letters, with
    ties broken by name. ``lang_score``, from 0 to 1, is that language's fraction of the letters
    times its probability on its spans. Letters in a script that no trained language uses are not
    attributed to any language, so they lower the score.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
    has no languages. Each input row, including duplicates, produces one output row with the
    columns in ``keep`` (default: all). New columns replace those of the same name.
    """
    char_classes = character_classes()
    penalty = round(switch_penalty * _UNITS_PER_NAT)

    def predict_batch(texts: pa.Array) -> list:
        if not model.languages:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, [])]
        return _label_texts(split_words(texts), model, char_classes, penalty)

    # Intermediate arrays have one column per language, so use smaller slices for more languages.
    slice_bytes = MAX_SLICE_BYTES // max(1, len(model.languages) // 8)
    return annotate(
        docs, text_col, lambda: predict_batch, _RESULT_SCHEMA, keep, slice_bytes
    )


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to class: combining mark, letter script, or 0."""
    all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    all_chars = all_chars.decode("utf-32-le", "surrogatepass")
    char_classes = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in ((_MARK, r"\p{M}+"), (_OTHER_LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = class_id
    for class_id, script in enumerate(SCRIPTS, _OTHER_LETTER + 1):
        for match in regex.finditer(rf"\p{{Script={script}}}+", all_chars):
            class_slice = char_classes[match.start() : match.end()]
            class_slice[class_slice == _OTHER_LETTER] = class_id
    return char_classes


class _WordChars:
    """Lowercased characters of the distinct words. Each word includes trailing whitespace."""

    def __init__(self, words: TokenizedTexts, char_classes: np.ndarray):
        self.of_word, unique_idx = factorize(words.hashes)
        offsets = pa.py_buffer(np.append(words.starts, len(words.data)))
        padded_words = pa.LargeStringArray.from_buffers(
            len(words.starts), offsets, pa.py_buffer(words.data)
        )
        lowercased = pc.utf8_lower(padded_words.take(unique_idx))
        self.lengths = pc.utf8_length(lowercased).to_numpy()
        self.bounds = np.append(0, np.cumsum(self.lengths))
        joined = "".join(lowercased.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.classes = char_classes[code_points]
        self._letters = code_points * (self.classes > 0)

    def features(self) -> Iterator[np.ndarray]:
        """For each order, yield the hashed n-gram ending at each character, or 0 if there is none.

        An n-gram may start or end with a non-letter next to a run of letters, but never spans one.
        """
        ngram_hashes = np.zeros(len(self._letters), np.uint32)
        is_valid = self._letters > 0
        for lag in range(_NUM_NGRAM_ORDERS):
            lagged = np.roll(self._letters, lag)
            ngram_hashes = (
                (ngram_hashes ^ ngram_hashes >> np.uint32(15)) + lagged + np.uint32(1)
            )
            ngram_hashes *= np.uint32(0x9E3779B1)
            if lag == 1:
                is_valid = is_valid | (lagged > 0)
            yield (ngram_hashes >> np.uint32(32 - _FEATURE_BITS)) * is_valid
            if lag:
                is_valid = is_valid & (lagged > 0)


def _count_features(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    vocab = _WordChars(split_words(texts), char_classes)
    weights = np.repeat(np.bincount(vocab.of_word), vocab.lengths).astype(float)
    ngram_counts = sum(
        np.bincount(ngrams, weights, _NUM_FEATURES) for ngrams in vocab.features()
    )
    script_counts = np.bincount(vocab.classes, weights, _NUM_CHAR_CLASSES)
    ngram_counts[0] = script_counts[:_OTHER_LETTER] = 0
    return np.concatenate([ngram_counts, script_counts])


def _estimate_model(
    languages: list[str], ngram_counts: np.ndarray, script_counts: np.ndarray
) -> LanguageModel:
    """Estimate probabilities, smoothed towards the language mean so unseen n-grams are neutral."""
    lang_idx = np.flatnonzero(script_counts.sum(axis=0))
    probs, script_shares = (
        x[:, lang_idx] / x.sum(axis=0)[lang_idx] for x in (ngram_counts, script_counts)
    )
    mean_probs = probs.sum(axis=1, keepdims=True) / max(len(lang_idx), 1)
    log_probs = np.ascontiguousarray(
        np.log(0.99 * probs + 0.01 * mean_probs + 1e-9), np.float32
    )
    lang_names = [languages[i] for i in lang_idx]
    return LanguageModel(lang_names, log_probs, script_shares >= MIN_SCRIPT_SHARE)


def _score_words(
    vocab: _WordChars, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's score per language, and whether any language uses its script."""
    char_log_probs = sum(
        model.log_chances.take(ngrams, axis=0) for ngrams in vocab.features()
    )
    log_probs = run_sums(char_log_probs, vocab.bounds, np.float32) / _NUM_NGRAM_ORDERS
    is_candidate = model.candidates[
        np.maximum.reduceat(vocab.classes, vocab.bounds[:-1])
    ]
    is_known = is_candidate.any(axis=1)
    max_log_prob = np.where(is_candidate, log_probs, -np.inf).max(axis=1, keepdims=True)
    scores = np.rint(
        np.clip(log_probs - max_log_prob, -_MAX_EVIDENCE, 0) * _UNITS_PER_NAT
    )
    return (np.where(is_candidate, scores, _EXCLUDED_SCORE) * is_known[:, None]).astype(
        np.int32
    ), is_known


def _label_texts(
    words: TokenizedTexts, model: LanguageModel, char_classes: np.ndarray, penalty: int
) -> list:
    num_texts = len(words.counts)
    num_languages = len(model.languages)
    vocab = _WordChars(words, char_classes)
    vocab_scores, is_known = _score_words(vocab, model)
    letter_counts = run_sums(vocab.classes >= _OTHER_LETTER, vocab.bounds)

    word_idx = np.flatnonzero(letter_counts[vocab.of_word])
    vocab_idx = vocab.of_word[word_idx]
    text_idx = words.owners[word_idx]
    scores = vocab_scores.take(vocab_idx, axis=0)
    is_first_word = np.diff(text_idx, prepend=-1) != 0
    labels = viterbi_decode(scores, is_first_word, penalty)

    span_starts = np.flatnonzero(is_first_word | (np.diff(labels, prepend=-1) != 0))
    bounds = np.append(span_starts, len(labels))
    span_text_idx = text_idx[span_starts]
    span_labels = labels[span_starts]
    letters_by_lang = np.zeros((num_texts, num_languages))
    np.add.at(
        letters_by_lang,
        (span_text_idx, span_labels),
        run_sums((letter_counts * is_known)[vocab_idx], bounds),
    )
    pred_lang = letters_by_lang.argmax(axis=1)

    is_pred_span = span_labels == pred_lang[span_text_idx]
    logits = np.zeros((num_texts, num_languages))
    np.add.at(
        logits,
        span_text_idx[is_pred_span],
        run_sums(scores, bounds)[is_pred_span] / _UNITS_PER_NAT,
    )
    pred_prob = np.exp(
        logits[np.arange(num_texts), pred_lang] - np.logaddexp.reduce(logits, axis=1)
    )
    total_letters = np.bincount(text_idx, letter_counts[vocab_idx], num_texts)
    letter_share = letters_by_lang.max(axis=1) / np.maximum(total_letters, 1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    start = words.code_points(span_text_idx, words.starts[word_idx[span_starts]])
    end = words.code_points(span_text_idx, words.ends[word_idx[bounds[1:] - 1]])
    fields = {"lang": lang_names.take(span_labels), "start": start, "end": end}
    spans = pa.record_batch(fields).to_struct_array()
    return [
        lang_names.take(np.where(total_letters > 0, pred_lang, num_languages)),
        np.minimum(letter_share * pred_prob, 1.0),
        pa.ListArray.from_arrays(
            np.searchsorted(span_text_idx, np.arange(num_texts + 1)), spans
        ),
    ]
