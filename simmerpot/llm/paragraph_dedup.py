"""Remove duplicate and near-duplicate paragraphs using MinHash LSH.

A paragraph is one line of text. Line-level comparison would miss a passage embedded in otherwise
different lines, so such passages are detected first and also treated as paragraphs. Candidate pairs
are verified by exact Jaccard similarity. Matches form clusters, and the first paragraph of each
cluster is kept.

Passages are detected with sparse anchors, which can stop a few words short of the true boundaries.
Each passage therefore stores its adjacent words (margins), and is extended over those that match
the margins of its first occurrence.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from simmerpot.functions.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from simmerpot.llm.minhash import SIGNATURE_SCHEMA, ShingleSets
from simmerpot.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    take_row_keys,
)
from simmerpot.llm.similarity import (
    SPAN_KEY,
    Jaccard,
    with_item_numbers,
    cluster_by_similarity,
)
from simmerpot.llm.spans import remove_spans
from simmerpot.llm.words import (
    Words,
    split_on_whitespace,
    ngram_hashes,
    sliding_minimum,
    small_batches,
    text_bytes,
    rolling_hashes,
)
from simmerpot.sources.scratch import Workspace, materialize

MINHASHES_PER_BAND = 4

# Margins hold the words adjacent to a passage, nearest first: hashes and cumulative byte lengths.
_SIDES = ("before", "after")
_MARGINS_SCHEMA = ", ".join(
    f"{side} struct<words: array<int>, bytes: array<int>>" for side in _SIDES
)


def required_bands(similarity: float, recall: float) -> int:
    """Return the minimum number of LSH bands that achieves `recall` at the given similarity."""
    p_mismatch = 1 - similarity**MINHASHES_PER_BAND
    return math.ceil(math.log(1 - recall, p_mismatch)) if p_mismatch else 1


def remove_repeated_paragraphs(
    docs: DataFrame,
    measure: Jaccard = Jaccard(),
    recall: float = 0.998,
    passage_words: int = 50,
) -> DataFrame:
    """Return each row's `doc_id` and `text`, removing paragraphs that duplicate an earlier one.

    Paragraphs are ordered by id, then by position; duplicates can occur within a single document.
    `spans` lists the removed byte ranges, `n_spans` and `n_removed` count the ranges and bytes, and
    `n_bytes` is the original size. `n_shared` counts the paragraphs that have a match anywhere,
    including first occurrences, which are kept.

    LSH finds a fraction `recall` of the pairs exactly at the threshold, and more above it. Every
    non-blank line is compared; a line shorter than a shingle matches lines with the same words.

    A verbatim passage of `passage_words` words is always detected, regardless of position; shorter
    ones may be, down to two thirds of that length. It is removed as far as it matches its first
    occurrence. Where it overlaps another repeated passage, up to a third of `passage_words` may
    remain at that end.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document, and each receives its result. Other columns are ignored, and empty input produces
    empty output.
    """
    anchor_words = passage_words - passage_words // 3
    if anchor_words < measure.shingle_words:
        raise ValueError("passages must be longer than a shingle")
    compute_signatures = partial(
        _compute_paragraph_signatures,
        width=measure.shingle_words,
        bands=required_bands(measure.percent / 100, recall),
        anchor_words=anchor_words,
        margin_words=passage_words - anchor_words,
    )
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    with Workspace(spark, "paragraphs") as work:
        with Workspace(spark, "passages") as anchor_work:
            anchors = _find_shared_anchors(
                anchor_work, texts, anchor_words, passage_words
            )
            signatures = texts.join(anchors, ROW_KEY, "left").mapInArrow(
                compute_signatures,
                f"{ROW_KEY_SCHEMA}, start long, end long, {_MARGINS_SCHEMA}, {SIGNATURE_SCHEMA}",
            )
            items = work.store(
                with_item_numbers(signatures).withColumn("keys", _band_keys(measure))
            )
        clusters = cluster_by_similarity(
            work, texts, items, _build_band_buckets, measure
        )
        clusters = work.store(clusters.join(_first_margins(items), "digest", "left"))

        # A passage may match its enclosing line, but they are the same occurrence. An item that
        # starts after another in its cluster ends is a duplicate, even inside the representative.
        row_id, row_hash = (col(f"leader.{name}") for name in ROW_KEY)
        same_row = (col("row_id") == row_id) & (col("row_hash") == row_hash)
        first_end = F.min("end").over(Window.partitionBy(*ROW_KEY, "leader"))
        matched = items.join(clusters, "digest").repartition(*ROW_KEY)
        matched = matched.withColumn("is_first", same_row & (col("start") < first_end))
        span = struct(
            (col("start") - _repeated_margin("before")).alias("start"),
            (col("end") + _repeated_margin("after")).alias("end"),
        )
        duplicate_spans = matched.groupBy(*ROW_KEY).agg(
            collect_set(when(~col("is_first"), span)).alias("spans"),
            F.size(collect_set("start")).cast("long").alias("n_shared"),
        )
        duplicate_spans = materialize(duplicate_spans, "repeated-paragraphs")
    return remove_spans(texts, duplicate_spans).select(
        "doc_id",
        col("kept").cast("string").alias("text"),
        "n_bytes",
        "n_removed",
        "n_spans",
        coalesce("n_shared", lit(0)).alias("n_shared"),
        "spans",
    )


def _band_keys(measure: Jaccard) -> Column:
    """Null out the keys of sets so small they can only match exactly; digests already cover those."""
    size = col("n_shingles")
    return when(100 * size >= measure.percent * (size + 1), col("keys"))


def _build_band_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", explode("keys").alias("bucket"))


def _first_margins(items: DataFrame) -> DataFrame:
    """Return the span key and words of the first non-empty margin for each digest and side."""

    def first_margin(side: str) -> Column:
        words = col(f"{side}.words")
        margin = struct(struct(*SPAN_KEY).alias("place"), words.alias("words"))
        return F.min(when(F.size(words) > 0, margin)).alias(f"first_{side}")

    with_margin = items.filter(F.size("before.words") + F.size("after.words") > 0)
    return with_margin.groupBy("digest").agg(*map(first_margin, _SIDES))


def _repeated_margin(side: str) -> Column:
    """Return how many bytes of an item's margin on `side` match its first occurrence's margin."""
    margin = col(side)
    first = col(f"first_{side}")
    matches = zip_with(
        margin["words"], first["words"], lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = array_position(array_append(matches, False), False).cast("int") - 1
    may_repeat = (F.size(margin["words"]) > 0) & (struct(*SPAN_KEY) > first["place"])
    return coalesce(when(may_repeat, get(margin["bytes"], prefix_length - 1)), lit(0))


def _find_shared_anchors(
    work: Workspace, texts: DataFrame, anchor_words: int, passage_words: int
) -> DataFrame:
    """Return each text's repeated anchors, with their counts and a hash of their document ids."""
    anchors = work.store(
        texts.mapInArrow(
            partial(
                _find_anchors, length=anchor_words, spacing=passage_words - anchor_words
            ),
            f"{ROW_KEY_SCHEMA}, word long, anchor long",
        )
    )
    doc_ids_hash = F.hash(count("*"), bit_xor("row_id")).alias("sharers")
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("uses"), doc_ids_hash
    )
    shared = anchor_counts.filter(col("uses") > 1)
    by_doc = anchors.join(work.store(shared), "anchor").groupBy(*ROW_KEY)
    sorted_anchors = sort_array(collect_set(struct("word", "uses", "sharers")))
    return work.store(by_doc.agg(sorted_anchors.alias("anchors")))


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, spacing: int
) -> Iterator[pa.RecordBatch]:
    """Select content-defined n-grams of `length` words, at most `spacing` words apart."""
    for batch in small_batches(batches):
        words = split_on_whitespace(batch["text"])
        inner = rolling_hashes(words.hashes, length - spacing)
        minima = sliding_minimum(inner, spacing + 1)
        starts = np.flatnonzero(
            (minima == inner[: len(minima)]) | (minima == inner[spacing:])
        )
        row = np.searchsorted(words.first, starts, "right") - 1
        in_bounds = starts + length <= words.first[row + 1]
        starts, row = starts[in_bounds], row[in_bounds]
        hashes = rolling_hashes(words.hashes, length)[starts].view(np.int64)
        anchors = {"word": starts - words.first[row], "anchor": hashes}
        yield pa.record_batch(take_row_keys(batch, row) | anchors)


def _compute_paragraph_signatures(
    batches: Iterator[pa.RecordBatch],
    width: int,
    bands: int,
    anchor_words: int,
    margin_words: int,
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1 << 19):
        words = split_on_whitespace(batch["text"])
        bounds = _line_bounds(batch["text"], words)
        lines = np.stack([bounds[:-1], bounds[1:]])
        passages, is_extendable = _find_passage_bounds(
            batch["anchors"], words, anchor_words
        )
        (first, stop), inverse = np.unique(
            np.hstack([lines, passages]), axis=1, return_inverse=True
        )

        row = np.searchsorted(words.first, first, "right") - 1
        # Full lines include their trailing newline, so removing them leaves no blank line.
        is_full_line = (
            np.isin(first, bounds)
            & np.isin(stop, bounds)
            & (stop < words.first[row + 1])
        )
        end = np.where(
            is_full_line, words.starts[stop - 1 + is_full_line], words.ends[stop - 1]
        )
        start = words.starts[first]
        text_start = words.text_starts[row]
        # Only passages have margins, not the lines that start or end with them.
        has_margin = np.zeros((2, len(first)), bool)
        has_margin[:, inverse.ravel()[lines.shape[1] :]] = is_extendable
        before, after = has_margin * [
            first - words.first[row],
            words.first[row + 1] - stop,
        ]
        sets = _shingle_paragraphs(words, bounds, first, stop, width)
        yield pa.record_batch(
            take_row_keys(batch, row)
            | {"start": start - text_start, "end": end - text_start}
            | {
                "before": _margins(
                    words, first, start, before.clip(max=margin_words), -1
                )
            }
            | {"after": _margins(words, stop - 1, end, after.clip(max=margin_words), 1)}
            | sets.signatures(bands, MINHASHES_PER_BAND)
        )


def _shingle_paragraphs(
    words: Words, bounds: np.ndarray, first: np.ndarray, stop: np.ndarray, width: int
) -> ShingleSets:
    """Build each paragraph's shingle set. A line under `width` words becomes one short shingle."""
    by_line = words._replace(first=bounds)
    shingles = np.concatenate(
        [ngram_hashes(words, width), ngram_hashes(by_line, width)]
    )
    starts = first + len(words.hashes) * (stop - first < width)
    return ShingleSets.of_runs(
        shingles, starts, np.maximum(stop - first - width + 1, 1)
    )


def _margins(
    words: Words,
    edge_word: np.ndarray,
    edge_byte: np.ndarray,
    counts: np.ndarray,
    step: int,
) -> pa.Array:
    """Build margins of `counts` words after each edge if `step` is 1, or before it if -1."""
    segment_ids = counts_to_segment_ids(counts)
    offsets = counts_to_offsets(counts)
    indices = edge_word[segment_ids] + step * concat_ranges(1, counts)
    distances = step * (
        (words.ends if step > 0 else words.starts)[indices] - edge_byte[segment_ids]
    )
    fields = (words.hashes[indices].astype(np.int32), distances.astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, values) for values in fields]
    return pa.StructArray.from_arrays(lists, ["words", "bytes"])


def _line_bounds(texts: pa.Array, words: Words) -> np.ndarray:
    """Return the index of each line's first word, followed by the total word count."""
    data, offsets = text_bytes(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    row = np.searchsorted(offsets, newlines, "right") - 1
    line_starts = np.searchsorted(
        words.starts, newlines - offsets[row] + words.text_starts[row]
    )
    return np.union1d(line_starts, words.first)


def _find_passage_bounds(
    anchor_lists: pa.Array, words: Words, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range of each run of overlapping anchors shared by the same documents.

    Also return whether each end is extendable, i.e. not overlapped by an anchor at least as frequent.
    """
    anchors = anchor_lists.flatten()
    row = counts_to_segment_ids(anchor_lists.value_lengths().fill_null(0).to_numpy())
    starts = words.first[row] + anchors.field("word").to_numpy()
    doc_ids_hash = anchors.field("sharers")
    is_disjoint = np.diff(starts) >= anchor_words
    count_diff = np.diff(anchors.field("uses").to_numpy())
    is_boundary, extend_left, extend_right = np.ones((3, len(starts) + 1), bool)
    is_boundary[1:-1] = is_disjoint | (np.diff(doc_ids_hash.to_numpy()) != 0)
    extend_left[1:-1], extend_right[1:-1] = is_disjoint | (
        count_diff > 0
    ), is_disjoint | (count_diff < 0)
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    passages = np.stack([starts[is_first], starts[is_last] + anchor_words])
    return passages, np.stack([extend_left[:-1][is_first], extend_right[1:][is_last]])
