"""Exact substring deduplication with a distributed sparse suffix array.

**Suffix sampling.** Each window of `min_bytes` is anchored at its minimizer: the position where
the following bytes, called the *lead*, have the lowest hash. Identical windows have the same
anchor, so only the suffixes at anchors are sorted, each with the bytes that its windows cover
before and after the anchor. Anchors with a unique lead are dropped before any text is shuffled.

**Range partitioning.** Sampled splitters partition the suffixes into buckets. Each task sorts one
bucket and compares adjacent suffixes. Most splitters are truncated to a lead, so that no match
crosses the bucket boundary.

**Skew handling.** A lead that fills much of a bucket is split across buckets, so its suffixes must
be compared across bucket boundaries. Each bucket forwards its distinct suffixes with that lead to
another pass, which uses denser anchors and therefore longer leads. In the final pass a lead is a
whole window, and each bucket has forwarded only a few copies of it.

**Passages.** A fixed number of words varies in byte length, but their hashes do not. Repeated word
sequences are therefore found by running the same search with each word replaced by its hash.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from simmerpot.functions.arrays import slice_by_size, mix64
from simmerpot.functions.columns import integer_divide
from simmerpot.llm.ordering import with_prefix_sums
from simmerpot.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    hash_sample_filter,
    select_keyed_texts,
    take_row_keys,
)
from simmerpot.llm.spans import remove_spans
from simmerpot.llm.suffix_sort import match_extents
from simmerpot.llm.words import (
    CHUNK_BYTES,
    split_on_whitespace,
    byte_lengths,
    sliding_minimum,
    small_batches,
    text_bytes,
    rolling_hashes,
)
from simmerpot.session import small_arrow_batches
from simmerpot.sources.scratch import Workspace, materialize

# A suffix and its preceding bytes, which together cover `start:end` of a text. A row with null
# `before` and `suffix` represents a confirmed duplicate span.
_SUFFIX_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, end long, before binary, suffix binary"
_ARROW_SUFFIX_SCHEMA = pa.schema(
    dict.fromkeys([*ROW_KEY, "start", "end"], pa.int64())
    | dict.fromkeys(["before", "suffix"], pa.binary())
)
_PASSAGES_TYPE = "array<struct<start: long, end: long, words: long>>"
_ARROW_PASSAGES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start", "end", "words"], pa.int64()))
)
_BYTES_PER_HASH = 8
_DENSITY_FACTOR_PER_PASS = 16
_SAMPLES_PER_BUCKET = 20
_WINDOWS_PER_BATCH = 1 << 15


class _Anchoring(NamedTuple):
    """Minimizer parameters: a window of `min_bytes` is anchored within its first `spacing` bytes."""

    min_bytes: int
    spacing: int

    @property
    def lead(self) -> int:
        """The number of bytes, starting at an anchor, that all of its windows contain."""
        return self.min_bytes - self.spacing + 1

    def denser(self) -> "_Anchoring":
        return self._replace(spacing=math.ceil(self.spacing / _DENSITY_FACTOR_PER_PASS))


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 400,
    suffixes_per_bucket: int = 40_000,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings and return each row's `doc_id` and remaining bytes (`kept`).

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs at
    another position in any document. All occurrences are removed, including overlapping ones. A
    span boundary may split a multi-byte character, so `kept` is binary. `spans` holds the maximal
    removed ranges, `n_spans` their count, `n_removed` their total bytes, and `n_bytes` the
    original size.

    If `passage_words` is set, a second search reports every repeated sequence of that many words,
    regardless of its byte length, without removing it. `passages` holds the maximal ranges covered
    by those sequences, each with its byte range `start:end` in the input and its word count
    `words`. `n_repeated_words` is the sum of those counts. Words are split on ASCII whitespace and
    compared by 64-bit hashes that ignore ASCII case.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows match each other and all copies lose their text. Other columns are ignored.
    Empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    repeated_spans = _find_repeated_spans(texts, min_bytes, suffixes_per_bucket)
    output_columns = ["n_bytes", "n_removed", "n_spans", "spans", "kept"]
    if passage_words:
        texts = _with_passages(texts, passage_words, suffixes_per_bucket)
        output_columns += ["n_repeated_words", "passages"]
    return remove_spans(texts, repeated_spans).select("doc_id", *output_columns)


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, suffixes_per_bucket: int
) -> DataFrame:
    """Return the row key and duplicate `spans` of each text that has any. Spans may overlap."""
    anchoring = _Anchoring(min_bytes, spacing=math.ceil(0.64 * min_bytes))
    with Workspace(texts.sparkSession, "suffixes") as workspace:
        anchored = _with_repeated_anchors(workspace, texts, anchoring)
        suffixes = anchored.mapInArrow(
            partial(_extract_suffixes, min_bytes=min_bytes), _SUFFIX_SCHEMA
        )
        count = anchored.agg(F.sum(size("anchors"))).first()[0]

        span_dfs = [suffixes.limit(0)]
        while count:
            buckets = math.ceil(count / suffixes_per_bucket)
            compared = workspace.store(
                _sort_and_compare(suffixes, count, buckets, anchoring)
            )
            span_dfs.append(compared.filter(isnull("suffix")))
            suffixes = compared.filter(isnotnull("suffix"))
            anchoring, count = anchoring.denser(), suffixes.count()

        spans = collect_set(struct("start", "end")).alias("spans")
        return materialize(
            reduce(DataFrame.union, span_dfs).groupBy(*ROW_KEY).agg(spans), "repeats"
        )


def _with_passages(
    texts: DataFrame, min_words: int, suffixes_per_bucket: int
) -> DataFrame:
    """Add the `passages` and `n_repeated_words` columns to the keyed texts."""
    hashed = texts.mapInArrow(_encode_word_hashes, f"{ROW_KEY_SCHEMA}, text binary")
    with small_arrow_batches(texts.sparkSession):
        repeated_spans = _find_repeated_spans(
            hashed, min_words * _BYTES_PER_HASH, suffixes_per_bucket
        )
    locate_udf = arrow_udf(_locate_passages, _PASSAGES_TYPE)
    total_words = aggregate(
        "passages.words", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        texts.join(repeated_spans, ROW_KEY, "left")
        .withColumn(
            "passages", locate_udf(when(size("spans") > 0, col("text")), "spans")
        )
        .withColumn("n_repeated_words", total_words)
        .drop("spans")
    )


def _encode_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words = split_on_whitespace(batch["text"])
        encoded = [
            hashes.tobytes() for hashes in np.split(words.hashes, words.first[1:-1])
        ]
        yield pa.record_batch(
            take_row_keys(batch, np.arange(len(batch))) | {"text": encoded}
        )


def _locate_passages(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Find word runs whose hashes lie fully in spans, as a partial hash may match by chance."""
    passages = [[] for _ in range(len(texts))]
    for chunk in slice_by_size(byte_lengths(texts), CHUNK_BYTES):
        words = split_on_whitespace(texts[chunk])
        for row, spans in enumerate(span_lists[chunk].to_pylist()):
            if not spans:
                continue
            covered = np.zeros(
                (words.first[row + 1] - words.first[row]) * _BYTES_PER_HASH, bool
            )
            for span in spans:
                covered[span["start"] : span["end"]] = True
            is_repeated = covered.reshape(-1, _BYTES_PER_HASH).all(axis=1)
            bounds = words.first[row] + np.flatnonzero(
                np.diff(is_repeated, prepend=False, append=False)
            )
            start_word = bounds[0::2]
            end_word = bounds[1::2]
            text_offset = words.text_starts[row]
            start = words.starts[start_word] - text_offset
            end = words.ends[end_word - 1] - text_offset
            passages[chunk.start + row] = list(zip(start, end, end_word - start_word))
    return pa.array(passages, _ARROW_PASSAGES_TYPE)


def _with_repeated_anchors(
    workspace: Workspace, texts: DataFrame, anchoring: _Anchoring
) -> DataFrame:
    """Return candidate texts with the `anchors` whose lead hash occurs more than once.

    Hashes only prefilter anchors. Matches are confirmed later by comparing bytes.
    """
    with Workspace(texts.sparkSession, "anchors") as staging:
        anchors = texts.mapInArrow(
            partial(_find_anchors, anchoring=anchoring),
            f"{ROW_KEY_SCHEMA}, start int, anchor int, end int, lead long",
        )
        anchors = staging.store(anchors)
        repeated_leads = staging.store(
            anchors.groupBy("lead").count().filter(col("count") > 1)
        )
        sorted_anchors = sort_array(collect_set(array("start", "anchor", "end"))).alias(
            "anchors"
        )
        candidates = staging.store(
            anchors.join(repeated_leads, "lead").groupBy(*ROW_KEY).agg(sorted_anchors)
        )
        return workspace.store(texts.drop("doc_id").join(candidates, ROW_KEY))


def _find_anchors(
    batches: Iterator[pa.RecordBatch], anchoring: _Anchoring
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows that share an anchor, with the hash of its lead."""
    overlap = anchoring.min_bytes - 1
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64))
    positions = np.arange(_WINDOWS_PER_BATCH + overlap, dtype=np.uint64)
    position_mask = np.uint64(2**32 - 1)

    def find_runs(data: np.ndarray, offsets: np.ndarray, base: int) -> np.ndarray:
        block = data[base : base + _WINDOWS_PER_BATCH + overlap]
        leads = rolling_hashes(byte_hashes.take(block), anchoring.lead)
        minimizers = sliding_minimum(
            leads & ~position_mask | positions[: len(leads)], anchoring.spacing
        )
        # Also split runs at the start of each text, and where its windows would overrun its end.
        text_bounds = (
            offsets[slice(*np.searchsorted(offsets, [base, base + len(block) + 1]))]
            - base
        )
        splits = np.concatenate(
            [text_bounds, text_bounds - overlap, [0, len(minimizers)]]
        ).clip(0, len(minimizers))
        bounds = np.union1d(
            np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, splits
        )
        start = base + bounds[:-1]
        end = base + bounds[1:] + overlap
        anchor = (minimizers[bounds[:-1]] & position_mask).view(np.int64)
        row = np.searchsorted(offsets, start, "right") - 1
        relative_offsets = np.stack([start, base + anchor, end]) - offsets[row]
        return np.vstack([row, relative_offsets, leads[anchor].view(np.int64)])[
            :, end <= offsets[row + 1]
        ]

    for batch in small_batches(batches, 1 << 22):
        data, offsets = text_bytes(batch["text"])
        if block_starts := range(0, len(data) - overlap, _WINDOWS_PER_BATCH):
            row, *relative_offsets, lead = np.hstack(
                [find_runs(data, offsets, base) for base in block_starts]
            )
            bounds = dict(
                zip(("start", "anchor", "end"), np.array(relative_offsets, np.int32))
            )
            yield pa.record_batch(take_row_keys(batch, row) | bounds | {"lead": lead})


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1 << 20):
        columns = [*batch.select(ROW_KEY).columns, batch["text"].cast(pa.binary())]
        anchor_iter = iter(
            batch["anchors"].flatten().flatten().to_numpy().reshape(-1, 3).tolist()
        )
        rows = []
        for row_id, row_hash, text, count in zip(
            *(
                column.to_pylist()
                for column in [*columns, batch["anchors"].value_lengths()]
            )
        ):
            doc_rows = []
            for _, (start, anchor, end) in zip(range(count), anchor_iter):
                content = text[start:anchor], text[anchor:end]
                # Periodic text yields many identical suffixes. A few copies cover the same range.
                if (
                    len(doc_rows) > 1
                    and doc_rows[-2][4:] == doc_rows[-1][4:] == content
                ):
                    if start - doc_rows[-2][2] <= min_bytes:
                        doc_rows.pop()
                doc_rows.append((row_id, row_hash, start, end, *content))
            rows += doc_rows
        yield _to_record_batch(rows)


def _sort_and_compare(
    suffixes: DataFrame, count: int, buckets: int, anchoring: _Anchoring
) -> DataFrame:
    """Run one pass, returning the duplicate spans and the suffixes to compare in the next pass."""
    salted = suffixes.withColumn(
        "salt", xxhash64(*ROW_KEY, "start", lit(anchoring.spacing))
    )
    splitters, split_leads = _draw_splitters(salted, count, buckets, anchoring)

    @arrow_udf("int")
    def assign_bucket(suffix: pa.Array, salt: pa.Array) -> pa.Array:
        keys = zip(suffix.to_numpy(zero_copy_only=False), salt.to_numpy().tolist())
        return pa.array([bisect_right(splitters, key) for key in keys], pa.int32())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare_bucket(batches, anchoring, split_leads)

    return (
        salted.withColumn("bucket", assign_bucket("suffix", "salt"))
        .drop("salt")
        .repartitionById(len(splitters) + 1, "bucket")
        .mapInArrow(compare, _SUFFIX_SCHEMA)
    )


def _draw_splitters(
    salted: DataFrame, count: int, buckets: int, anchoring: _Anchoring
) -> tuple[list[tuple], set[bytes]]:
    """Return the range splitters and the leads that they split across buckets.

    The sample has a fixed size per bucket and is ranked on the executors. Only the splitters, one
    per bucket, are collected to the driver.
    """
    if buckets == 1:
        return [], set()
    is_sampled = hash_sample_filter(
        xxhash64("salt"), buckets * _SAMPLES_PER_BUCKET, count
    )
    sample = (
        salted.filter(is_sampled)
        .select("suffix", "salt", lit(1).alias("samples"))
        .distinct()
    )
    sort_keys = [col("suffix"), col("salt")]
    lead = substring("suffix", 1, anchoring.lead)
    rank = col("samples_before")
    half_bucket = _SAMPLES_PER_BUCKET // 2
    is_split = (F.min(lead) == F.max(lead)) & lit(anchoring.spacing > 1)
    with Workspace(salted.sparkSession, "splitters") as workspace:
        ranked = with_prefix_sums(sample, sort_keys, "samples", keep_in=workspace)
        # Each group pairs the sample at a bucket's midpoint with the one at its upper boundary.
        boundaries = (
            ranked.filter(rank % half_bucket == 0)
            .groupBy(integer_divide(rank + half_bucket, _SAMPLES_PER_BUCKET))
            .agg(
                F.max(lead).alias("lead"),
                when(is_split, F.max(struct(*sort_keys))).alias("cut_at"),
                F.count("*").alias("samples"),
            )
            .filter(col("samples") == 2)
            .collect()
        )
    splitters = {tuple(row.cut_at or [row.lead]) for row in boundaries}
    return sorted(splitters), {row.lead for row in boundaries if row.cut_at}


def _compare_bucket(
    batches: Iterator[pa.RecordBatch], anchoring: _Anchoring, split_leads: set[bytes]
) -> Iterator[pa.RecordBatch]:
    """Emit one bucket's duplicate spans and its re-anchored suffixes for the next pass.

    Only distinct suffixes are buffered and sorted. Exact duplicates are emitted as whole spans.
    """
    first_locations, duplicated_locations = {}, set()
    for batch in batches:
        duplicates = []
        columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in _ARROW_SUFFIX_SCHEMA.names
        )
        for row in zip(*(column.tolist() for column in columns)):
            location, content = row[:4], row[4:]
            if first_locations.setdefault(content, location) is not location:
                duplicated_locations.add(first_locations[content])
                duplicates.append((*location, None, None))
        yield _to_record_batch(duplicates)
    if not first_locations:
        return

    left_extents, right_extents = match_extents(
        *zip(*first_locations), anchoring.lead, anchoring.min_bytes
    )
    rows = []
    for ((before, suffix), location), left_extent, right_extent in zip(
        first_locations.items(), left_extents.tolist(), right_extents.tolist()
    ):
        anchor = location[2] + len(before)
        if location in duplicated_locations:
            rows.append((*location, None, None))
        elif right_extent:
            rows.append(
                (*location[:2], anchor - left_extent, anchor + right_extent, None, None)
            )
        if suffix[: anchoring.lead] in split_leads:
            rows += _reanchor_suffix(location, before, suffix, anchoring.denser())
        if len(rows) >= 10_000:
            yield _to_record_batch(rows)
            rows = []
    yield _to_record_batch(rows)


def _reanchor_suffix(
    location: tuple, before: bytes, suffix: bytes, anchoring: _Anchoring
) -> list[tuple]:
    """Reassign a suffix's windows to evenly spaced anchors, stepping back from the original one."""
    *key, base, _ = location
    content = before + suffix
    last_window = len(content) - anchoring.min_bytes
    rows = []
    for anchor in range(len(before), -1, -anchoring.spacing):
        start = max(anchor - anchoring.spacing + 1, 0)
        last_start = min(anchor, last_window)
        if start <= last_start:
            end = last_start + anchoring.min_bytes
            parts = content[start:anchor], content[anchor:end]
            rows.append((*key, base + start, base + end, *parts))
    return rows


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_ARROW_SUFFIX_SCHEMA)
    return pa.record_batch(list(map(list, columns)), schema=_ARROW_SUFFIX_SCHEMA)
