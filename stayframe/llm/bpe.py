"""Byte-level BPE with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from stayframe.llm.batches import annotate

# Pre-tokenization pattern for the rank files. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A match always ends where whitespace follows non-whitespace, or punctuation follows a letter or
# digit. SPLIT_PATTERN has no lookbehind, so splitting there does not change the tokens.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[,.;:!?，。、]")

SEGMENT_CHARS = 16_384


def default_rank_file() -> Path:
    """Return the path of the 50,000-token vocabulary in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"


def encode(
    docs: DataFrame,
    rank_file: str | Path | None = None,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    packed: bool = False,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Tokenize texts, adding ``n_tokens``, ``token_ids`` and ``decoded`` (the decoded raw bytes).

    ``token_ids`` is an array or, if ``packed``, a buffer of little-endian uint32 values that
    training data loaders can memory-map. Long texts are encoded in segments of about
    ``segment_chars``, which gives the same ids as encoding them whole. Special tokens are
    treated as ordinary text. The rank file is read on the driver and shipped to the executors.

    Null or empty texts have no tokens. Each input row, including duplicates, produces one output
    row with the columns in ``keep`` (default: all). New columns replace those of the same name.
    """
    rank_file_content = Path(rank_file or default_rank_file()).read_bytes()

    def make_encoder():
        codec = Codec(rank_file_content, segment_chars)

        def encode_texts(texts: pa.Array) -> list:
            ids = [codec.encode(text) for text in texts.to_pylist()]
            arrays = [np.array(row, "<i4") for row in ids]
            output_ids = [array.tobytes() for array in arrays] if packed else arrays
            return [list(map(len, ids)), output_ids, list(map(codec.decode, ids))]

        return encode_texts

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return annotate(docs, text_col, make_encoder, schema, keep)


def decode(token_ids: Column, rank_file: str | Path | None = None) -> Column:
    """Decode an array of token ids to raw bytes.

    Return null if the array is null or contains a null or unknown id. The result is binary
    because a slice of a token sequence may end in the middle of a multi-byte character.
    """
    rank_file_content = Path(rank_file or default_rank_file()).read_bytes()

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(rank_file_content)
        for batch in batches:
            rows = (row.as_py() for row in batch)
            decoded = [codec.decode(ids) if codec.knows(ids) else None for ids in rows]
            yield pa.array(decoded, pa.binary())

    return decode_ids(token_ids)


def split_at_safe_boundaries(text: str, segment_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``segment_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Codec:
    """BPE encoder and decoder built from the contents of a rank file."""

    def __init__(self, rank_file_content: bytes, segment_chars: int = SEGMENT_CHARS):
        fields = rank_file_content.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2]))
        )
        self._ids = frozenset(self._ranks.values())
        self._segment_chars = segment_chars
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._unsplit = None

    def encode(self, text: str) -> list[int]:
        """Encode a text of any length to token ids."""
        ids = []
        for segment in split_at_safe_boundaries(text, self._segment_chars):
            if len(segment) <= 4 * self._segment_chars:
                ids += self._splitting.encode_ordinary(segment)
            else:
                ids += self._encode_by_match(segment)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """Decode token ids to raw bytes."""
        return self._splitting.decode_bytes(ids)

    def knows(self, ids: list[int | None] | None) -> bool:
        """Return whether ``ids`` is not None and every id is in the vocabulary."""
        return ids is not None and self._ids.issuperset(ids)

    def _encode_by_match(self, segment: str) -> list[int]:
        """Pre-tokenize in Python, as huge runs of one character class overflow tiktoken's regex."""
        self._unsplit = self._unsplit or self._encoding(r"(?s).+")
        matches = regex.findall(SPLIT_PATTERN, segment)
        return [
            token for match in matches for token in self._unsplit.encode_ordinary(match)
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
