"""Split texts into sentences of normalized words, reversing simple obfuscation."""

import string
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from simmerpot.functions.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)

# Words and sentences that exceed these limits are split, not truncated.
MAX_WORD_CHARS = 24
MAX_SENTENCE_WORDS = 32

_SEPARATORS = b'\t\v\f\r,;:/()[]{}<>"'
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_IGNORED_PUNCTUATION = bytes(set(string.punctuation.encode()) - set(_SEPARATORS))

_NON_ASCII_SYMBOL = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_NEEDS_REPAIR = (
    rf"{_NON_ASCII_SYMBOL}|\S{{{MAX_WORD_CHARS + 1}}}|(^|\s)(\S +){{3}}\S(\s|$)"
)
_REPAIRS = (
    (regex.compile(r"\p{Cf}"), ""),
    (regex.compile(_NON_ASCII_SYMBOL), " "),
    (
        regex.compile(r"(?<!\S)(?:\S +){3,}\S(?!\S)"),
        lambda match: match[0].replace(" ", ""),
    ),
    (regex.compile(rf"[^ \n]{{{MAX_WORD_CHARS}}}"), r"\g<0> "),
)


class Sentences(NamedTuple):
    """The flattened words of a batch of texts. Sentence `i` is `words[first[i]:first[i + 1]]`."""

    words: pa.Array
    first: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Lowercase and tokenize, removing in-word punctuation and joining `s p a c e d` letters."""
        lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        normalized = pa.array(map(_normalize_text, lowered), pa.string())
        needs_repair = pc.match_substring_regex(normalized, _NEEDS_REPAIR)
        repaired = pa.array(
            map(_repair_text, normalized.filter(needs_repair).to_pylist()), pa.string()
        )
        lines = pc.split_pattern(
            pc.replace_with_mask(normalized, needs_repair, repaired), "\n"
        )

        tokens = pc.ascii_split_whitespace(lines.flatten())
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        line_starts = counts_to_offsets(is_word)[
            counts_to_offsets(tokens.value_lengths().to_numpy())
        ]
        sentences_per_line = -(-np.diff(line_starts) // MAX_SENTENCE_WORDS)
        line_ids = counts_to_segment_ids(sentences_per_line)
        starts = line_starts[line_ids] + MAX_SENTENCE_WORDS * concat_ranges(
            0, sentences_per_line
        )
        text_ids = counts_to_segment_ids(lines.value_lengths().to_numpy())[line_ids]
        return cls(
            tokens.flatten().filter(is_word),
            np.append(starts, line_starts[-1]),
            text_ids,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each sentence."""
        return np.diff(self.first)


def _normalize_text(text: bytes | None) -> bytes:
    text = text or b""
    for terminator in (b". ", b"! ", b"? "):
        text = text.replace(terminator, b"\n")
    return text.translate(_TO_SPACE, _IGNORED_PUNCTUATION)


def _repair_text(text: str) -> str:
    for pattern, replacement in _REPAIRS:
        text = pattern.sub(replacement, text)
    return text
