"""Fingerprints from closed syncmers (Edgar, PeerJ 2021), as built-in column expressions.

A text is a sequence of symbols, and a k-mer is k consecutive symbols. A k-mer is a closed syncmer
if its first or last s-mer has the smallest hash. Selection depends only on the k-mer itself, so a
passage has the same anchors at any position, and an edit changes only the anchors that overlap it.
About 2 in `k - s + 1` k-mers are selected, and two texts that share `2k - s - 1` consecutive
symbols always share a syncmer.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from simmerpot.functions.columns import ColumnOrName, as_column

# Thai, Lao, kana and CJK ideographs: scripts written without spaces between words.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"

WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPTS}]++|\S"
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: `k`, `s` and the regex that matches one symbol.

    Fingerprints are comparable only when computed with the same parameters.

    Null text is treated as empty, and a text without symbols has no anchors. Any other text without
    a syncmer has fewer than `2k - s - 1` symbols and gets a single anchor covering the whole text.
    Runtime is linear in the text length, and rows are processed independently.
    """

    k: int = 7
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and smaller than k")

    def anchors(self, text: ColumnOrName) -> Column:
        """Return the syncmers in order, as structs of 0-based symbol `position` and 64-bit `hash`.

        If several s-mers tie for the smallest hash, a k-mer qualifies when any is first or last.
        """
        return self._each(
            text,
            lambda pos, kmer_hash: struct(
                pos.alias("position"), kmer_hash.alias("hash")
            ),
        )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the upper 32 bits of the anchor hashes, as a sorted array of distinct integers."""
        hashes = self._each(
            text, lambda _, kmer_hash: shiftright(kmer_hash, 32).cast("int")
        )
        return sort_array(array_distinct(hashes))

    def _each(
        self, text: ColumnOrName, emit: Callable[[Column, Column], Column]
    ) -> Column:
        matches = regexp_extract_all(
            coalesce(as_column(text), lit("")), lit(self.symbol), 0
        )

        def extract_anchors(symbols: Column) -> Column:
            count = size(symbols)
            smers = transform(symbols, lambda _, pos: _hash_ngram(symbols, pos, self.s))
            whole_text = emit(
                lit(0), _hash_ngram(symbols, lit(0), 2 * self.k - self.s - 2)
            )
            fallback = array_repeat(whole_text, least(count, lit(1)))

            def build_anchors(positions: Column) -> Column:
                anchors = transform(
                    positions, lambda pos: emit(pos, _hash_ngram(symbols, pos, self.k))
                )
                return when(size(positions) > 0, anchors).otherwise(fallback)

            return _let(when(count >= self.k, _let(smers, self._closed)), build_anchors)

        return _let(
            transform(matches, lambda symbol: xxhash64(symbol)), extract_anchors
        )

    def _closed(self, smers: Column) -> Column:
        def is_closed(pos: Column) -> Column:
            first, *inner, last = (
                get(smers, pos + offset) for offset in range(self.k - self.s + 1)
            )
            return least(first, last) <= least(*inner, last, lit(None))

        return F.filter(sequence(lit(0), size(smers) - self.k), is_closed)


def with_fingerprints(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Add or replace the `fingerprint` and positional `anchors` columns.

    Preserves all rows, including duplicates, and all other columns. Requires no shuffle.
    """
    return docs.withColumns(
        {
            "fingerprint": syncmers.fingerprint("text"),
            "anchors": syncmers.anchors("text"),
        }
    )


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1.0 if both are empty."""
    union_size = size(array_union(left, right))
    return coalesce(try_divide(size(left) + size(right), union_size) - 1, lit(1.0))


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a string with eight hexadecimal digits per anchor."""
    digits = transform(
        fingerprint,
        lambda value: substring(F.hex(value.cast("long") + 3 * 2**31), 2, 8),
    )
    return array_join(digits, "")


def _hash_ngram(symbols: Column, start: Column, length: int) -> Column:
    return xxhash64(
        get(symbols, start),
        *(get(symbols, start + offset) for offset in range(1, length)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` reads it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
