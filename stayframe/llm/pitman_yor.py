"""Fit a hierarchical Pitman-Yor language model with blocked Gibbs sampling (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Each of its tables is a customer in a parent restaurant shared by all
contexts. The parent's base distribution is uniform over the vocabulary plus one unknown word.

Both the bigrams and the vocabulary grow with the corpus, so both stay sharded. In each sweep, the
bigram shards send their table counts to the word shards. These resample the parent's seating and
return the values the bigram shards need to resample their own. A singleton bigram always has one
table, so after the initial count only repeated bigrams are resampled.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from stayframe.llm.arrays import factorize, sum_by_code
from stayframe.llm.bigrams import ShardLayout, iter_occurrence_chunks, hash_bigrams
from stayframe.llm.parcels import (
    MESSAGE_SCHEMA,
    partition_into_messages,
    iter_messages,
    pack,
    build_messages,
    unpack_messages,
    make_records,
)
from stayframe.llm.scratch import MaterializedFrame
from stayframe.llm.seating import Prior

_BIGRAM_DTYPE = np.dtype([("context", "u8"), ("word", "u8"), ("count", "i8")])
# A word's token count, and the number of singleton bigrams with it as context and as target.
_WORD_DTYPE = np.dtype(
    [("word", "u8"), ("count", "i8"), ("own_tables", "i8"), ("served_at", "i8")]
)
# The new-table weight of a word's restaurant, and the word's probability under the parent.
_DRAW_DTYPE = np.dtype([("openness", "f4"), ("chance", "f4")])

# Stored shard messages carry a few sums, which are the only values collected to the driver.
_SHARD_SCHEMA = f"{MESSAGE_SCHEMA}, sums array<long>"


class PitmanYorConfig(NamedTuple):
    """Priors for the two levels of the hierarchy, and Gibbs sampler settings."""

    contexts: Prior = Prior(discount=0.9, strength=1000.0)
    parent: Prior = Prior(discount=0.8, strength=1000.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    @property
    def seat_type(self) -> np.dtype:
        """Dtype of a seating record: a bigram and its table count in each of the latest sweeps."""
        return np.dtype([*_BIGRAM_DTYPE.descr, ("tables", "i8", (self.samples,))])

    @property
    def word_type(self) -> np.dtype:
        """Dtype of a word record, with per-sample context, target and parent table counts."""
        sampled_fields = ("own_tables", "served_at", "parent_tables")
        return np.dtype(
            [
                *_WORD_DTYPE.descr[:2],
                *[(name, "i8", (self.samples,)) for name in sampled_fields],
            ]
        )

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so retried tasks draw the same values."""
        return np.random.default_rng([self.seed, len(stream_key), *stream_key])


class PitmanYorModel(NamedTuple):
    """A fitted model's seating samples. ``seats`` and ``words`` hold one message per shard."""

    settings: PitmanYorConfig
    layout: ShardLayout
    seats: DataFrame
    words: DataFrame
    tokens: int
    vocabulary: int
    parent_customers: np.ndarray
    parent_tables: np.ndarray


class _ParentState(NamedTuple):
    """Global state of the parent restaurant, shared by all word shards during one sweep."""

    dish_weight: float
    customers: int


def fit(
    texts: DataFrame, layout: ShardLayout, config: PitmanYorConfig
) -> PitmanYorModel:
    """Count bigrams in the ``(text, doc_id, trains)`` training rows and run the Gibbs sampler."""
    bigram_counts = MaterializedFrame(
        _count_bigrams(texts.filter("trains"), layout, config)
    )
    word_counts = MaterializedFrame(
        _count_words(bigram_counts.rows.filter("sums IS NULL"))
    )
    vocab_size, num_tokens, num_singletons = _collect_totals(
        word_counts.rows, 3
    ).tolist()

    # A seating shard's sums are its table count and its share of the parent's table count.
    state, weights = bigram_counts, []
    for sweep in range(config.burn_in + config.samples + 1):
        seating_df = state.rows.filter("sums IS NOT NULL")
        num_tables, num_parent_tables = _collect_totals(seating_df, 2)
        rng = config.random(sweep)
        new_table_weight = config.parent.draw_openness(
            max(num_parent_tables, vocab_size), rng
        )
        weights.append(new_table_weight / (vocab_size + 1))
        if sweep < config.burn_in + config.samples:
            parent = _ParentState(weights[-1], num_singletons + num_tables)
            next_state = MaterializedFrame(
                _run_gibbs_sweep(
                    seating_df, word_counts.rows, parent, sweep, layout, config
                )
            )
            state.discard()
            state = next_state

    latest_weights = weights[-config.samples :]
    words_df = MaterializedFrame(
        _seat_words(state.rows, word_counts.rows, latest_weights, layout, config)
    ).rows
    word_counts.discard()
    num_customers, num_tables = np.split(
        _collect_totals(words_df, 2 * config.samples), 2
    )
    return PitmanYorModel(
        config,
        layout,
        state.rows,
        words_df,
        num_tokens,
        vocab_size,
        num_customers,
        num_tables,
    )


def index_bigram_words(
    bigrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct words, and each bigram's context and target index into them.

    Responses from the word shards, concatenated in shard order, align with the returned words.
    """
    all_words = np.concatenate([bigrams["context"], bigrams["word"]])
    codes, unique_idx = factorize(all_words)
    words, inverse_idx = np.unique(all_words[unique_idx], return_inverse=True)
    return words, *np.split(inverse_idx[codes], 2)


def cogroup_by_shard(left: DataFrame, right: DataFrame, func, schema: str) -> DataFrame:
    """Cogroup on ``slot`` and apply ``func(slot, left_messages, right_messages)`` to each group."""
    cogrouped = left.groupBy("slot").cogroup(right.groupBy("slot"))
    return cogrouped.applyInArrow(lambda key, a, b: func(key[0].as_py(), a, b), schema)


def _with_sums(messages: pa.Table, sums: Iterable[int] | None = None) -> pa.Table:
    column = pa.array(
        [None if sums is None else list(sums)] * len(messages), pa.list_(pa.int64())
    )
    return messages.append_column("sums", column)


def _build_shard(shard_id: int, records: np.ndarray, sums: Iterable[int]) -> pa.Table:
    return _with_sums(build_messages([(shard_id, pack(records))], shard_id), sums)


def _collect_totals(shards_df: DataFrame, num_sums: int) -> np.ndarray:
    sums = [coalesce(F.sum(col("sums")[i]), lit(0)) for i in range(num_sums)]
    return np.array(shards_df.agg(*sums).first())


def _merge_bigram_counts(bigrams: np.ndarray) -> np.ndarray:
    """Sum the counts per distinct bigram and return the records in a deterministic order."""
    codes, unique_idx = factorize(hash_bigrams(bigrams))
    counts = sum_by_code(codes, bigrams["count"], len(unique_idx))
    context = bigrams["context"][unique_idx]
    word = bigrams["word"][unique_idx]
    order = np.argsort(context + (word >> np.uint64(24)))
    return make_records(_BIGRAM_DTYPE, context=context, word=word, count=counts).take(
        order
    )


def _count_bigrams(
    texts: DataFrame, layout: ShardLayout, config: PitmanYorConfig
) -> DataFrame:
    """Count bigrams and build the initial seating for each shard.

    The result also contains ``_WORD_DTYPE`` messages for the word shards, marked by null ``sums``.
    """

    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bigrams in map(
            _merge_bigram_counts, iter_occurrence_chunks(batches, layout.frequent_words)
        ):
            yield from partition_into_messages(
                bigrams, layout.home_of(bigrams)
            ).to_batches()

    def count_shard(key: tuple, messages: pa.Table) -> pa.Table:
        bigrams = _merge_bigram_counts(unpack_messages(messages, _BIGRAM_DTYPE))
        words, context_idx, target_idx = index_bigram_words(bigrams)
        is_singleton = (bigrams["count"] == 1) & ~layout.is_hot(bigrams)
        word_counts = make_records(
            _WORD_DTYPE,
            word=words,
            count=sum_by_code(target_idx, bigrams["count"], len(words)),
            own_tables=sum_by_code(context_idx, is_singleton, len(words)),
            served_at=sum_by_code(target_idx, is_singleton, len(words)),
        )
        repeated = {name: bigrams[name][~is_singleton] for name in _BIGRAM_DTYPE.names}
        # Table counts grow roughly as count ** discount, which makes a good initial estimate.
        table_counts = np.rint(repeated["count"] ** config.contexts.discount)[:, None]
        seating = make_records(config.seat_type, **repeated, tables=table_counts)
        shard = _build_shard(key[0].as_py(), seating, [int(table_counts.sum()), 0])
        return pa.concat_tables(
            [
                shard,
                _with_sums(partition_into_messages(word_counts, layout.slot_of(words))),
            ]
        )

    partial_counts_df = texts.mapInArrow(count_chunks, MESSAGE_SCHEMA)
    return partial_counts_df.groupBy("slot").applyInArrow(count_shard, _SHARD_SCHEMA)


def _count_words(partial_counts_df: DataFrame) -> DataFrame:
    """Build sorted ``_WORD_DTYPE`` shards with their word, token and singleton bigram totals."""

    def count_shard(key: tuple, messages: pa.Table) -> pa.Table:
        partial_counts = unpack_messages(messages, _WORD_DTYPE)
        words, codes = np.unique(partial_counts["word"], return_inverse=True)
        sums = {
            name: sum_by_code(codes, partial_counts[name], len(words))
            for name in _WORD_DTYPE.names[1:]
        }
        totals = [len(words), sums["count"].sum(), sums["served_at"].sum()]
        return _build_shard(
            key[0].as_py(), make_records(_WORD_DTYPE, word=words, **sums), totals
        )

    return partial_counts_df.groupBy("slot").applyInArrow(count_shard, _SHARD_SCHEMA)


def _emit_table_counts(
    seating_df: DataFrame,
    layout: ShardLayout,
    config: PitmanYorConfig,
    num_samples: int,
) -> DataFrame:
    """Send each word's latest table counts, as context and as target, to its word shard."""
    word_dtype = config._replace(samples=num_samples).word_type

    def emit_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, bigrams in iter_messages(batch, config.seat_type):
                words, context_idx, target_idx = index_bigram_words(bigrams)
                table_counts = bigrams["tables"][:, -num_samples:]
                context_tables, target_tables = (
                    sum_by_code(codes, table_counts, len(words))
                    for codes in (context_idx, target_idx)
                )
                records = make_records(
                    word_dtype,
                    word=words,
                    own_tables=context_tables,
                    served_at=target_tables,
                )
                yield from partition_into_messages(
                    records, layout.slot_of(words), shard_id
                ).to_batches()

    return seating_df.mapInArrow(emit_counts, MESSAGE_SCHEMA)


def _seat_parent(
    word_shard: pa.Table,
    count_messages: pa.Table,
    weights: list[float],
    config: PitmanYorConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Aggregate a word shard's table counts and sample the parent's seating once per weight.

    Also return the indices of the words that each bigram shard sent counts for.
    """
    word_dtype = config._replace(samples=len(weights)).word_type
    fixed_counts = unpack_messages(word_shard, _WORD_DTYPE)
    words = make_records(
        word_dtype, word=fixed_counts["word"], count=fixed_counts["count"]
    )
    keys = fixed_counts["word"].copy()
    totals = {
        name: np.tile(fixed_counts[name][:, None], len(weights))
        for name in _WORD_DTYPE.names[2:]
    }
    word_idx_by_shard = {}
    for shard_id, partial_counts in iter_messages(count_messages, word_dtype):
        word_idx_by_shard[shard_id] = np.searchsorted(keys, partial_counts["word"])
        for name, total in totals.items():
            total[word_idx_by_shard[shard_id]] += partial_counts[name]
    for name, total in totals.items():
        words[name] = total
    for sample, weight in enumerate(weights):
        words["parent_tables"][:, sample] = config.parent.draw_tables(
            totals["served_at"][:, sample], np.full(len(words), weight), rng
        )
    return words, word_idx_by_shard


def _run_gibbs_sweep(
    seating_df: DataFrame,
    words_df: DataFrame,
    parent: _ParentState,
    sweep: int,
    layout: ShardLayout,
    config: PitmanYorConfig,
) -> DataFrame:
    """Resample the table counts of the parent, then those of every context."""

    def resample_parent(
        word_shard_id: int, word_shard: pa.Table, count_messages: pa.Table
    ) -> pa.Table:
        rng = config.random(sweep, word_shard_id, 0)
        words, word_idx_by_shard = _seat_parent(
            word_shard, count_messages, [parent.dish_weight], config, rng
        )
        customer_counts = words["served_at"][:, 0]
        table_counts = words["parent_tables"][:, 0]
        # Draw the parent's word probabilities from a Dirichlet. The gamma draws have a very large
        # sum, so normalize by its expected value.
        masses = (
            rng.gamma(customer_counts - config.parent.discount * table_counts)
            + parent.dish_weight
        )
        parent_probs = masses / (config.parent.strength + parent.customers)
        new_table_weights = config.contexts.draw_openness(
            words["own_tables"][:, 0], rng
        )
        draws = make_records(
            _DRAW_DTYPE, openness=new_table_weights, chance=parent_probs
        )
        responses = build_messages(
            [
                (shard_id, pack(draws[word_idx]))
                for shard_id, word_idx in word_idx_by_shard.items()
            ],
            word_shard_id,
        )
        subtotal = _build_shard(word_shard_id, draws[:0], [table_counts.sum()])
        return pa.concat_tables([_with_sums(responses, [0]), subtotal])

    def resample_contexts(
        shard_id: int, seating_shard: pa.Table, responses: pa.Table
    ) -> pa.Table:
        bigrams = unpack_messages(seating_shard, config.seat_type)
        draws = unpack_messages(responses, _DRAW_DTYPE)
        _, context_idx, target_idx = index_bigram_words(bigrams)
        weights = (
            draws["openness"][context_idx].astype(float) * draws["chance"][target_idx]
        )
        rng = config.random(sweep, shard_id, 1)
        table_counts = config.contexts.draw_tables(bigrams["count"], weights, rng)
        bigrams["tables"] = np.column_stack([bigrams["tables"][:, 1:], table_counts])
        num_parent_tables = sum(sums[0] for sums in responses["sums"].to_pylist())
        return _build_shard(shard_id, bigrams, [table_counts.sum(), num_parent_tables])

    responses_df = cogroup_by_shard(
        words_df,
        _emit_table_counts(seating_df, layout, config, 1),
        resample_parent,
        _SHARD_SCHEMA,
    )
    return cogroup_by_shard(seating_df, responses_df, resample_contexts, _SHARD_SCHEMA)


def _seat_words(
    seating_df: DataFrame,
    words_df: DataFrame,
    weights: list[float],
    layout: ShardLayout,
    config: PitmanYorConfig,
) -> DataFrame:
    """Return the parent's seating for each sample, with its customer and table totals."""

    def sample_parent(
        word_shard_id: int, word_shard: pa.Table, count_messages: pa.Table
    ) -> pa.Table:
        words, _ = _seat_parent(
            word_shard, count_messages, weights, config, config.random(0, word_shard_id)
        )
        sums = [*words["served_at"].sum(axis=0), *words["parent_tables"].sum(axis=0)]
        return _build_shard(word_shard_id, words, sums)

    return cogroup_by_shard(
        words_df,
        _emit_table_counts(seating_df, layout, config, len(weights)),
        sample_parent,
        _SHARD_SCHEMA,
    )
