"""Tokenize batches of texts into words and word shingles, represented as arrays of 64-bit hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from innmart.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    ranges,
    mix64,
    utf8_bytes,
)

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_TABLE = _build_translation_table(string.whitespace.encode())
PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch, with word `counts` per text and byte `offsets` from the start of each text."""

    hashes: np.ndarray
    offsets: np.ndarray
    initials: np.ndarray
    counts: np.ndarray


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
) -> TokenizedTexts:
    """Split non-null texts into words and hash them. `initials` holds the first two bytes of each word."""
    encoded = utf8_bytes(texts)
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
        return mix64(
            (uint64_view[positions] << excess_bits)
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) >> 3
    word_index = np.repeat(long_words, extra_chunks)
    chunk_offsets = ranges(1, extra_chunks) << 3
    np.add.at(
        hashes,
        word_index,
        hash_chunks(
            starts[word_index] + chunk_offsets, lengths[word_index] - chunk_offsets
        ),
    )

    text_starts = (
        counts_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64)) + 1
    )
    counts = np.diff(np.searchsorted(starts, text_starts))
    initials = np.ndarray(len(data) - 1, "<u2", data, strides=1)[starts]
    return TokenizedTexts(
        hashes, starts - np.repeat(text_starts[:-1], counts), initials, counts
    )


def shingle_hashes(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of `size` words, and the shingle count per text.

    A text with fewer than `size` words yields one shingle, or none if it has no words.
    """
    ends = np.cumsum(words.counts)
    padded = np.insert(words.hashes, np.repeat(ends, size - 1), 0)
    rolling_hashes = np.zeros(max(len(padded) - size + 1, 0), np.uint64)
    for offset in range(size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    return (
        mix64(
            rolling_hashes[
                ranges(counts_to_offsets(words.counts + size - 1)[:-1], counts)
            ]
        ),
        counts,
    )


def shingles_of(text: bytes, size: int) -> list[tuple[bytes, ...]]:
    """Return the same shingles as `shingle_hashes`, but as word tuples for exact comparison."""
    words = text.lower().split()
    return list(zip(*(words[offset:] for offset in range(min(size, len(words))))))
