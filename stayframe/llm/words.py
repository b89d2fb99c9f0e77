"""Vectorised word tokenization and hashing for batches of texts.

A word is a run of characters other than ASCII whitespace. Words are identified by a 64-bit hash
of their bytes, after lowercasing A to Z.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayframe.llm.arrays import GOLDEN_RATIO_64, positions_within_runs, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class TokenizedTexts(NamedTuple):
    """A tokenized batch of texts. Text ``i`` contains words ``first_word[i]:first_word[i + 1]``."""

    data: np.ndarray  # The UTF-8 bytes of all texts, each followed by a space.
    first_byte: np.ndarray
    first_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_word)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets within the given texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.first_byte[text_indices]
        continuation_counts = np.searchsorted(
            continuation_offsets, offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return offsets - text_starts - continuation_counts


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` and hash each word. The input must not contain nulls."""
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, space
    )
    first_byte = np.frombuffer(padded_texts.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(padded_texts.buffers()[2], np.uint8, first_byte[-1])

    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    lowercased = data | ((data - np.uint8(65) < 26) * np.uint8(32))
    hashes = _hash_ranges(lowercased, starts, ends)
    return TokenizedTexts(
        data, first_byte, np.searchsorted(starts, first_byte), starts, ends, hashes
    )


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in a single chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        content = uint64_view[offsets] << unused_bits
        return mix64(content + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_indices] - 1) // 8
    offsets = np.repeat(starts[long_indices], extra_chunks) + 8 * (
        positions_within_runs(extra_chunks) + 1
    )
    chunk_hashes = hash_chunks(
        offsets, np.repeat(ends[long_indices], extra_chunks) - offsets
    )
    hashes[long_indices] += np.add.reduceat(
        chunk_hashes, np.cumsum(extra_chunks) - extra_chunks
    )
    return hashes
