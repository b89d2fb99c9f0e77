"""Tests for word splitting, batch slicing, record packing, graph components and scratch tables."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from stayframe.frames import create_small_df
from stayframe.llm import parcels
from stayframe.llm.batches import slice_batches
from stayframe.llm.components import connected_components
from stayframe.llm.ordering import with_global_position
from stayframe.llm.scratch import broadcast_if_small
from stayframe.llm.words import split_words
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import words_of


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x00\x1c\xa0😀", max_size=40), min_size=1, max_size=6)
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array(["skipped", *texts]).slice(1))
    expected = [word for text in texts for word in words_of(text)]
    assert actual.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )

    starts, ends = (
        actual.code_points(actual.owners, offsets)
        for offsets in (actual.starts, actual.ends)
    )
    substrings = [
        texts[text_index][start:end]
        for text_index, start, end in zip(actual.owners, starts, ends)
    ]
    assert words_of(" ".join(substrings)) == expected


def test_slice_batches_limits_size_without_splitting_texts():
    texts = ["a" * size for size in (0, 5, 500, 3, 3, 0, 9, 9)]
    batches = [
        batch[0].to_pylist()
        for batch in slice_batches([pa.record_batch([texts], ["text"])], 10)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1])) < 10 for batch in batches)


def test_partitions_records_into_messages_by_slot():
    dtype = np.dtype(
        [("key", "u8"), ("counts", "i8", (3,)), ("share", "f4"), ("flag", "?")]
    )
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=99, dtype=np.uint64)
    counts = rng.integers(-9, 2**40, (99, 3))
    records = parcels.make_records(
        dtype, key=keys, counts=counts, share=0.3, flag=keys % 2
    )
    slots = rng.integers(300, 303, 99)
    messages = parcels.partition_into_messages(records, slots)
    assert messages["slot"].to_pylist() == [300, 301, 302]
    assert np.array_equal(
        parcels.unpack_messages(messages.slice(1, 1), dtype), records[slots == 301]
    )
    assert len(parcels.unpack(parcels.pack(records[:0]), dtype)) == 0


def test_connected_components_of_chain_and_star_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (300, 300),
    ]
    actual = connected_components(
        create_small_df(session, edges, "source long, target long"), chunk_links=7
    )
    expected = [(node, node // 100 * 100) for node in (*range(24), *range(100, 200))]
    assert collect_sorted_rows(actual) == expected


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ordered = with_global_position(session.range(100), desc("id"))
    assert collect_sorted_rows(ordered) == [(key, 99 - key) for key in range(100)]


def test_adds_broadcast_hint_only_to_small_tables(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**6)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
