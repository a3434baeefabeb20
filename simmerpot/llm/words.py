"""Tokenize batches of texts into hashed words without allocating a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from simmerpot.functions.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    slice_by_size,
    concat_ranges,
    mix64,
)

SPACE = ord(" ")

# Intermediate arrays are many times larger than the text; this size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 18

_LOWER_CASE = bytes(range(256)).lower()
_WHITESPACE_TO_SPACE = bytes(SPACE if bytes([b]).isspace() else b for b in _LOWER_CASE)
_NON_ALNUM_TO_SPACE = bytes(
    b if b > 127 or bytes([b]).isalnum() else SPACE for b in _LOWER_CASE
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text `i` spans the words `first[i]:first[i + 1]`."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def small_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), max_bytes):
            yield batch[chunk]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return _hash_words(*_translate_bytes(texts, _WHITESPACE_TO_SPACE))


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. Each ideograph or kana is a separate word."""
    return _hash_words(*normalize_text_bytes(texts))


def normalize_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `text_bytes`, but normalized to the space-delimited words of `tokenize_normalized`."""
    texts = pc.utf8_lower(texts)
    data, _ = text_bytes(texts)
    # Characters with lead bytes C3 to C9 are Latin letters and do not need the regex passes.
    if ((data == 0xC2) | (data > 0xC9)).any():
        texts = pc.replace_substring_regex(
            texts, r"[^\x00-\x7f\xc0-\xff\pL\pM\pN]", " "
        )
        texts = pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
    return _translate_bytes(texts, _NON_ALNUM_TO_SPACE)


def ngram_hashes(words: Words, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
    num_words = len(words.hashes)
    remaining = np.repeat(words.first[1:], words.counts) - np.arange(num_words)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    ngrams = words.hashes.copy()
    for offset in range(1, width):
        ngrams *= _GOLDEN_RATIO
        np.add(
            ngrams,
            padded[offset : offset + num_words],
            out=ngrams,
            where=remaining > offset,
        )
    return mix64(ngrams)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes in O(log `width`) passes."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        factor = np.uint64(pow(int(_GOLDEN_RATIO), window_size, 1 << 64))
        hashes = hashes[:-step] * factor + hashes[step:]
        window_size += step
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values


def _translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text, apply the translation table, and return bytes and offsets."""
    texts = texts.cast(pa.string()).fill_null("")
    data, offsets = text_bytes(pc.binary_join_element_wise(texts, "", " "))
    return np.frombuffer(data.tobytes().translate(table), np.uint8), offsets


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    lengths = ends - starts

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(content + remaining.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = long_words[counts_to_segment_ids(extra_blocks)]
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    tail_hashes = hash_blocks(
        starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, counts_to_offsets(extra_blocks)[:-1]
    )
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, offsets[:-1])
