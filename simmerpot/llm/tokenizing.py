"""Batch-encode texts with a `tokenizers` file, caching the token ids of frequent words."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from simmerpot.functions.arrays import counts_to_offsets, slice_by_size, concat_ranges
from simmerpot.llm.words import byte_lengths, text_bytes

_MAX_REMEMBERED_BYTES = 3 << 20
_BYTES_PER_CALL = 1 << 14

_LETTER, _SIGN, _BLANK, _OTHER_ASCII = 1, 2, 3, 4


class BatchEncoder:
    """Equivalent to `Tokenizer.encode(text, add_special_tokens=False)`, but several times faster.

    Byte-level BPE pre-tokenizes with a regex before applying merges. Splitting a text at boundaries
    that the regex is guaranteed to produce preserves the token ids and yields highly repetitive
    pieces. Their ids are stored in a cache with a fixed byte limit and least-frequently-used
    eviction. For other tokenizer types, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._byte_kinds = _byte_kinds(json.loads(tokenizer_json))
        self._pieces = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._counts = np.zeros(0, np.int64)
        self._uses = np.zeros(0, np.int64)

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if self._pieces.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget_rarest()
        data, text_offsets = text_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)

        num_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces = encoded.dictionary
        self._learn(self._pieces[num_cached:])

        indices = encoded.indices.to_numpy()[num_cached:]
        frequencies = np.bincount(indices, minlength=len(self._pieces))
        frequencies[:num_cached] += self._uses
        self._uses = frequencies
        ids, counts = self._ids_of(indices)
        return ids, counts_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]

    def _ids_of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and token counts of the cached pieces at `indices`."""
        counts = self._counts[indices]
        return (
            self._ids[concat_ranges(counts_to_offsets(self._counts)[indices], counts)],
            counts,
        )

    def _forget_rarest(self) -> None:
        """Evict the least frequently used pieces until the cache fits, oldest first on ties."""
        ranked = np.argsort(self._uses, kind="stable")[::-1]
        # Arrow stores a four-byte offset for each piece.
        fits = (
            np.cumsum(byte_lengths(self._pieces)[ranked] + 4) <= _MAX_REMEMBERED_BYTES
        )
        retained = np.sort(ranked[fits])
        self._ids, self._counts = self._ids_of(retained)
        self._pieces, self._uses = self._pieces.take(retained), self._uses[retained]

    def _learn(self, pieces: pa.Array) -> None:
        ids, counts = [self._ids], [self._counts]
        for chunk in slice_by_size(byte_lengths(pieces), _BYTES_PER_CALL):
            words = pieces[chunk].to_numpy(zero_copy_only=False).tolist()
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(words))
            )
        self._ids, self._counts = np.concatenate(ids), np.concatenate(counts)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, before whitespace runs, and letter to symbol."""
        byte_classes = np.frombuffer(
            data.tobytes().translate(self._byte_kinds), np.uint8
        )
        before = byte_classes[:-1]
        after = byte_classes[1:]
        non_space = (before != 0) & (before != _BLANK)
        # Two-byte characters from U+00C0 upward are never whitespace.
        non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = non_space & (after == _BLANK) | (before == _LETTER) & (
            after == _SIGN
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def _byte_kinds(config: dict) -> bytes:
    """Build a byte-to-class translation table, all zeros if no split is known to be safe."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return bytes(256)
    added_token_bytes = "".join(token["content"] for token in added_tokens).encode()

    def classify_byte(byte: bytes) -> int:
        if byte.isalpha():
            return _LETTER
        if byte.isspace():
            return 0 if byte in added_token_bytes else _BLANK
        if not b"!" <= byte <= b"~":
            return 0
        return _OTHER_ASCII if byte in added_token_bytes else _SIGN

    return bytes(classify_byte(bytes([value])) for value in range(256))
