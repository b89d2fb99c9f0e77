"""Tests for byte-level BPE, using tiktoken on unsegmented text as the reference."""

import base64

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stayframe.frames import create_small_df
from stayframe.llm import bpe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_df_from_rows,
    make_df_from_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def whole() -> tiktoken.Encoding:
    lines = map(bytes.split, bpe.default_rank_file().read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def choppy() -> bpe.Codec:
    return bpe.Codec(bpe.default_rank_file().read_bytes(), segment_chars=1)


@settings(database=None, deadline=None, max_examples=500)
@given(text=st.text("the's ll1²_.,!\n\t\r\x1c\x85\xa0é́語，。😀", max_size=60))
def test_splitting_at_every_safe_boundary_preserves_tokens(whole, choppy, text):
    assert choppy.encode(text) == whole.encode_ordinary(text)


def test_round_trips_edge_case_rows(spark, whole):
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>\x00"),
        (4, "It's  naïve,\n\n 語. " * 20_000),
    ]
    rows += [(None, "twice"), (None, "twice")]
    encoded = bpe.encode(
        with_conflicting_columns(make_df_from_rows(spark, rows), "n_tokens", "c0")
    )
    assert encoded.columns[2:] == ["c0", "odd.name", "n_tokens", "token_ids", "decoded"]
    actual = encoded.withColumn("again", bpe.decode(col("token_ids"))).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == whole.encode_ordinary(row.text or "")
        assert row.n_tokens == len(row.token_ids)
        assert row.decoded == row.again == (row.text or "").encode()


@pytest.mark.parametrize("character", [" ", "a"])
def test_round_trips_long_run_without_safe_boundary(choppy, character):
    text = character * 1_200_000 + "x"
    assert choppy.decode(choppy.encode(text)) == text.encode()


def test_packed_ids_are_little_endian(spark, whole):
    row = bpe.encode(make_df_from_texts(spark, ["Hello, world"]), packed=True).first()
    assert np.frombuffer(row.token_ids, "<u4").tolist() == whole.encode_ordinary(
        row.text
    )


def test_decode_returns_raw_bytes_or_null(spark, whole):
    truncated_ids = whole.encode_ordinary("😀")[:1]
    rows = enumerate([truncated_ids, [], None, [None], [-1], [10**6]])
    df = create_small_df(spark, rows, "key int, ids array<int>")
    decoded = [
        raw for _, raw in collect_sorted_rows(df.select("key", bpe.decode(col("ids"))))
    ]
    assert decoded == ["😀".encode()[:3], b"", None, None, None, None]


def test_handles_empty_input(spark):
    assert bpe.encode(make_df_from_texts(spark, [])).isEmpty()
