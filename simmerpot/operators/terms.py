"""Multi-pattern matching of search terms against recipe ingredients.

Terms are compiled into an Aho-Corasick automaton that each task runs over its partition: one pass
regardless of the number of terms, and no shuffle. Spark has no built-in equivalent, and one
`contains` per term is over ten times slower for a few hundred terms. The term list is split into
bounded-size shards, with one pass each, so no process holds more than one shard in memory.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lower,
    sort_array,
    when,
)

from simmerpot.functions.columns import with_column_no_pushdown
from simmerpot.sources.scratch import materialize

SHARD_CHARS = 1_000_000

# Sentinel for the empty term, prepended to every text. It cannot occur in lowercased text.
_TEXT_START = "S"
_WORD_CATEGORIES = ("L", "M", "Nd")


def with_term_ids(
    recipes: DataFrame,
    terms: DataFrame,
    *,
    output: str = "term_ids",
    whole_words: bool = False,
    empty_matches_all: bool = False,
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Add a column with the distinct IDs of the terms each recipe matches, in ascending order.

    A recipe matches a term when one of its ingredient lines contains it literally, ignoring case.

    Args:
        recipes: DataFrame with an `ingredients` column.
        terms: DataFrame of `term_id` and `term`. Neither has to be unique. Null terms never match.
        whole_words: only match occurrences with no adjacent letter, mark or digit.
        empty_matches_all: make an empty term match any text instead of none.
        shard_chars: target shard size. A shard is closed once it reaches this many characters.
    """
    text = lower("ingredients")
    phrase = when(col("term") != "", lower("term"))
    if empty_matches_all:
        text = concat(lit(f"{_TEXT_START}\n"), text)
        phrase = phrase.when(col("term") == "", _TEXT_START)
    phrases = terms.select("term_id", phrase.alias("phrase")).filter(
        ~col("phrase").contains("\n")
    )

    tagged = recipes.withColumn(output, array().cast("array<bigint>"))
    for shard_index, ids_by_phrase in enumerate(_iter_shards(phrases, shard_chars)):
        if shard_index and not tagged.isStreaming:
            tagged = materialize(tagged, "partly-searched")
        matched_ids = _search_in_tasks(
            coalesce(text, lit("")), ids_by_phrase, whole_words
        )
        merged_ids = sort_array(array_union(output, matched_ids))
        tagged = with_column_no_pushdown(tagged, output, merged_ids)
    return tagged


def _iter_shards(
    phrases: DataFrame, shard_chars: int
) -> Iterator[dict[str, list[int]]]:
    """Yield one mapping of phrase to term IDs per shard."""
    shard, char_count = defaultdict(list), 0
    for term_id, phrase in phrases.toLocalIterator():
        shard[phrase].append(term_id)
        char_count += len(phrase)
        if char_count >= shard_chars:
            yield shard
            shard, char_count = defaultdict(list), 0
    if shard:
        yield shard


def _search_in_tasks(
    text: Column, ids_by_phrase: Mapping[str, list[int]], whole_words: bool
) -> Column:
    """Return the term IDs for every phrase occurrence in `text`, using an Arrow UDF."""
    automaton = ahocorasick.Automaton()
    for phrase_index, phrase in enumerate(ids_by_phrase):
        automaton.add_word(phrase, phrase_index)
    automaton.make_automaton()
    id_lists = pa.array(ids_by_phrase.values(), pa.list_(pa.int64()))
    lengths = np.array([len(phrase) for phrase in ids_by_phrase])

    def search_lines(lines: np.ndarray) -> pa.ListArray:
        # No phrase contains a newline, so all lines can be searched as a single string.
        joined = "\n".join(lines)
        matches = np.fromiter(chain.from_iterable(automaton.iter(joined)), np.int64)
        ends, phrase_indices = matches.reshape(-1, 2).T
        if whole_words:
            is_whole_word = ~_has_adjacent_word_char(
                joined, ends + 1 - lengths[phrase_indices], ends + 1
            )
            ends = ends[is_whole_word]
            phrase_indices = phrase_indices[is_whole_word]
        line_starts = np.cumsum([0, *(len(line) + 1 for line in lines)])
        return _concatenate_runs(
            id_lists.take(phrase_indices), np.searchsorted(ends, line_starts)
        )

    @arrow_udf("array<bigint>")
    def find_phrases(texts: pa.Array) -> pa.Array:
        lines = pc.split_pattern(texts, "\n")
        encoded = lines.flatten().dictionary_encode()
        ids_per_distinct_line = search_lines(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return _concatenate_runs(
            ids_per_distinct_line.take(encoded.indices), lines.offsets
        )

    return find_phrases(text)


def _concatenate_runs(
    lists: pa.ListArray, boundaries: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the `lists` between each pair of consecutive `boundaries` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


def _has_adjacent_word_char(
    text: str, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return whether each span of `text` is adjacent to a letter, mark or digit."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    neighbours, inverse = np.unique(
        [code_points[starts], code_points[stops + 1]], return_inverse=True
    )
    is_word_char = [
        unicodedata.category(chr(code)).startswith(_WORD_CATEGORIES)
        for code in neighbours
    ]
    return np.array(is_word_char, bool)[inverse].any(axis=0)
