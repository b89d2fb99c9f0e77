"""Score a corpus with a hierarchical Pitman-Yor bigram model trained on a subset of it.

The model is too large to broadcast, so each document's distinct bigrams are shuffled to the model's
shards, and each shard emits one subtotal per document.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stayframe.llm.arrays import distinct, factorize, mix64, sum_by_code
from stayframe.llm.batches import column, text_or_empty
from stayframe.llm.bigrams import (
    OCCURRENCE_DTYPE,
    OCCURRENCES_PER_SHARD,
    iter_occurrence_chunks,
    hash_bigrams,
    plan_shard_layout,
)
from stayframe.llm.parcels import (
    MESSAGE_SCHEMA,
    partition_into_messages,
    iter_messages,
    pack,
    build_messages,
    unpack_messages,
    make_records,
)
from stayframe.llm.pitman_yor import (
    PitmanYorModel,
    PitmanYorConfig,
    cogroup_by_shard,
    fit,
    index_bigram_words,
)

_WORD_LOOKUP_DTYPE = np.dtype([("word", "u8")])
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_SUBTOTAL_DTYPE = np.dtype([(name, "i8") for name in ("doc_id", *_SUM_COLUMNS)])

# Log probabilities are summed in fixed point with these units, so sums are order-independent.
_BASE_UNIT = 2.0**-32
_SCORE_UNIT = 2.0**-20


def score_documents(
    docs: DataFrame,
    is_training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    config: PitmanYorConfig = PitmanYorConfig(),
    occurrences_per_shard: int = OCCURRENCES_PER_SHARD,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every document.

    To score one corpus against another, pass their union and select the training corpus with
    ``is_training``. Each text is tokenized into words, with A to Z lowercased, followed by an end
    token. The output columns are:

    - ``doc_id``, which must be an integer, and ``n_tokens``;
    - ``n_known``, the in-vocabulary token count, and ``train_tokens``, the training token count;
    - ``base_score``, the log10 probability under a unigram baseline with add-0.5 smoothing;
    - ``score``, the log10 probability under the model, whose predictions are averaged over the
      Gibbs samples, and the per-token ``perplexity``.

    A null or empty text contains only the end token, and texts are never truncated. Rows sharing
    an id, including duplicates, are aggregated into one document. Rows with a null id are dropped,
    other columns are ignored, and a null ``is_training`` is treated as false. Without training
    data, every token is the unknown word and has probability 1. Empty input returns no rows.
    """
    input_cols = [
        text_or_empty(text_col),
        column(id_col).cast("long"),
        is_training.eqNullSafe(True),
    ]
    texts = (
        docs.select(*input_cols)
        .toDF("text", "doc_id", "trains")
        .where("doc_id IS NOT NULL")
    )
    layout = plan_shard_layout(texts, occurrences_per_shard)
    model = fit(texts, layout, config)

    def emit_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_occurrence_chunks(batches, layout.frequent_words):
            yield from partition_into_messages(
                chunk, layout.scorer_of(chunk)
            ).to_batches()

    subtotals = _score_shards(texts.mapInArrow(emit_occurrences, MESSAGE_SCHEMA), model)
    schema = ", ".join(f"{name} long" for name in _SUBTOTAL_DTYPE.names)
    score = col("score") * _SCORE_UNIT
    return (
        subtotals.groupBy("slot")
        .applyInArrow(_sum_subtotals, schema)
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(model.tokens).cast("long").alias("train_tokens"),
            (col("base_score") * _BASE_UNIT).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )
    )


def _look_up_words(occurrences_df: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Fetch the model's record for each word in each occurrence shard. Unknown words get zeros."""
    layout = model.layout
    word_dtype = model.settings.word_type

    def build_requests(key: tuple, parcels: pa.Table) -> pa.Table:
        bigrams = unpack_messages(parcels, OCCURRENCE_DTYPE)
        words = distinct(np.concatenate([bigrams["context"], bigrams["word"]]))
        return partition_into_messages(
            make_records(_WORD_LOOKUP_DTYPE, word=words),
            layout.slot_of(words),
            key[0].as_py(),
        )

    def build_responses(
        word_shard_id: int, word_shard: pa.Table, requests: pa.Table
    ) -> pa.Table:
        known_words = unpack_messages(word_shard, word_dtype)
        index = pd.Index(known_words["word"].copy())
        records = np.concatenate([known_words, np.zeros(1, word_dtype)])
        # Responses are in request order, so the word hashes need not be sent back.
        records["word"] = 0
        responses = [
            (shard_id, pack(records.take(index.get_indexer(request["word"]))))
            for shard_id, request in iter_messages(requests, _WORD_LOOKUP_DTYPE)
        ]
        return build_messages(responses, word_shard_id)

    return cogroup_by_shard(
        model.words,
        occurrences_df.groupBy("slot").applyInArrow(build_requests, MESSAGE_SCHEMA),
        build_responses,
        MESSAGE_SCHEMA,
    )


def _collect_hot_seats(model: PitmanYorModel) -> np.ndarray:
    """Collect hot bigrams' seating records, which all shards need. The layout caps their number."""
    layout = model.layout
    seating_dtype = model.settings.seat_type

    def filter_hot_bigrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, seating in iter_messages(batch, seating_dtype):
                hot_seating = seating[layout.is_hot(seating)]
                yield from partition_into_messages(
                    hot_seating, np.zeros(len(hot_seating), np.int64)
                ).to_batches()

    return unpack_messages(
        model.seats.mapInArrow(filter_hot_bigrams, MESSAGE_SCHEMA).toArrow(),
        seating_dtype,
    )


def _score_shards(occurrences_df: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Score each shard and return ``_SUBTOTAL_DTYPE`` messages partitioned by document id."""
    hot_seating = _collect_hot_seats(model)
    model_summary = model._replace(seats=None, words=None)
    config, layout = model.settings, model.layout

    def score_shard(_: int, parcels: pa.Table, lookups: pa.Table) -> pa.Table:
        occurrences = unpack_messages(parcels, OCCURRENCE_DTYPE)
        local_seating = unpack_messages(
            lookups.filter(lookups["holds_seats"]), config.seat_type
        )
        seating = np.concatenate(
            [local_seating[~layout.is_hot(local_seating)], hot_seating]
        )
        words = unpack_messages(
            lookups.filter(pc.invert(lookups["holds_seats"])), config.word_type
        )

        bigram_codes, unique_idx = factorize(hash_bigrams(occurrences))
        # A bigram with no seating record has a training count of 0 or 1, recoverable in this shard.
        train_counts = sum_by_code(bigram_codes, occurrences["trains"], len(unique_idx))
        token_scores = _token_scores(
            occurrences.take(unique_idx), train_counts, seating, words, model_summary
        )
        doc_codes, unique_idx = factorize(occurrences["doc_id"])
        sums = {
            name: sum_by_code(
                doc_codes, values[bigram_codes] * occurrences["count"], len(unique_idx)
            )
            for name, values in zip(_SUM_COLUMNS, token_scores)
        }
        subtotals = make_records(
            _SUBTOTAL_DTYPE, doc_id=occurrences["doc_id"][unique_idx], **sums
        )
        return partition_into_messages(
            subtotals, layout.slot_of(mix64(subtotals["doc_id"] >> 8))
        )

    seating_df = model.seats.drop("sums").withColumn("holds_seats", lit(True))
    words_df = _look_up_words(occurrences_df, model).withColumn(
        "holds_seats", lit(False)
    )
    return cogroup_by_shard(
        occurrences_df, seating_df.unionByName(words_df), score_shard, MESSAGE_SCHEMA
    )


def _token_scores(
    bigrams: np.ndarray,
    train_counts: np.ndarray,
    seating: np.ndarray,
    words: np.ndarray,
    model: PitmanYorModel,
) -> list[np.ndarray]:
    """Return each bigram's per-token contribution to the four ``_SUM_COLUMNS``."""
    config = model.settings
    _, context_idx, target_idx = index_bigram_words(bigrams)
    seating_idx = pd.Index(hash_bigrams(seating)).get_indexer(hash_bigrams(bigrams))
    matched_idx = np.flatnonzero(seating_idx >= 0)
    customer_counts = train_counts.copy()
    table_counts = train_counts.copy()
    customer_counts[matched_idx] = seating["count"][seating_idx[matched_idx]]
    # Word counts are also context counts: each token is the context of exactly one other, with the
    # end token acting as the context of the first word.
    word_counts = words["count"].copy()

    prob_sums = np.zeros(len(bigrams))
    for sample in range(config.samples):
        parent_probs = config.parent.predict(
            words["served_at"][:, sample],
            words["parent_tables"][:, sample],
            model.parent_customers[sample],
            model.parent_tables[sample],
            1 / (model.vocabulary + 1),
        )
        table_counts[matched_idx] = seating["tables"][seating_idx[matched_idx], sample]
        context_tables = words["own_tables"][:, sample][context_idx]
        prob_sums += config.contexts.predict(
            customer_counts,
            table_counts,
            word_counts[context_idx],
            context_tables,
            parent_probs[target_idx],
        )

    base_log_probs = np.log10(
        (word_counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
    )
    return [
        np.ones(len(bigrams), np.int64),
        (word_counts > 0)[target_idx],
        np.rint(base_log_probs / _BASE_UNIT).astype(np.int64)[target_idx],
        np.rint(np.log10(prob_sums / config.samples) / _SCORE_UNIT).astype(np.int64),
    ]


def _sum_subtotals(parcels: pa.Table) -> pa.Table:
    subtotals = unpack_messages(parcels, _SUBTOTAL_DTYPE)
    codes, unique_idx = factorize(subtotals["doc_id"])
    sums = {
        name: sum_by_code(codes, subtotals[name], len(unique_idx))
        for name in _SUM_COLUMNS
    }
    return pa.table({"doc_id": subtotals["doc_id"][unique_idx], **sums})
