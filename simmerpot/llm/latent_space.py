"""Latent semantic analysis: TF-IDF vectors of passages, reduced by a distributed randomized SVD.

Feature hashing maps words to a fixed number of terms, so the matrices collected or broadcast here
are bounded by `NUM_TERMS` rows regardless of corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame

from simmerpot.functions.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from simmerpot.llm.words import Words, tokenize_normalized, small_batches

NUM_TERMS = 1 << 15

# Term ID used to pad the last block of a text. Its weight is zero.
_PADDING = 0
_OVERSAMPLING = 8
_TERMS_PER_CHUNK = 1 << 9
_CHUNK_SCHEMA = "slab int, sums binary"
# Each row packs a small batch of texts: all their terms, plus one value per text in other columns.
_TOKENIZED_TEXTS_SCHEMA = "terms binary, blocks binary, weights binary, counted binary"
_TERM_TYPE = np.min_scalar_type(NUM_TERMS - 1)
_ROWS_PER_RUN = 16
# Small enough that the gathered rows are still in the CPU cache when they are summed.
_ROWS_PER_GATHER = 1 << 10
_MIN_BYTES_PER_TASK = 1 << 20
_MAX_BYTES_PER_TASK = 1 << 27


class Passages(NamedTuple):
    """Texts split into blocks of terms. Passages are overlapping windows of two adjacent blocks."""

    blocks: np.ndarray
    first_block: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, words: Words, passage_words: int) -> Self:
        """Split texts into passages. A text with no words has none, and a short text has one."""
        block_size = passage_words // 2
        block_counts = np.where(
            words.counts > 0, np.maximum(-(-words.counts // block_size), 2), 0
        )
        offsets = counts_to_offsets(block_counts)
        terms = np.full(offsets[-1] * block_size, _PADDING, np.int32)
        term_ids = np.maximum(
            words.hashes.view(np.int64) & (NUM_TERMS - 1), _PADDING + 1
        )
        terms[concat_ranges(offsets[:-1] * block_size, words.counts)] = term_ids
        return cls.of_blocks(terms.reshape(-1, block_size), block_counts)

    @classmethod
    def of_blocks(cls, blocks: np.ndarray, block_counts: np.ndarray) -> Self:
        """Build passages from texts already split into `block_counts` blocks each."""
        counts = np.maximum(block_counts - 1, 0)
        first_block = concat_ranges(counts_to_offsets(block_counts)[:-1], counts)
        first_word = concat_ranges(0, counts) * blocks.shape[1]
        return cls(blocks, first_block, counts_to_segment_ids(counts), first_word)

    def terms(self) -> np.ndarray:
        """Return the sorted terms of each passage."""
        term_ids = np.hstack([self.blocks[:-1], self.blocks[1:]]).take(
            self.first_block, axis=0
        )
        term_ids.sort(axis=1)
        return term_ids

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by a matrix with one row per term."""
        product = np.empty((len(self.first_block), matrix.shape[1]), np.float32)
        for chunk in _iter_gather_slices(len(product), self.blocks.shape[1]):
            starts = self.first_block[chunk]
            terms = self.blocks[starts[0] : starts[-1] + 2]
            sums = np.add.reduce(matrix.take(terms.T, axis=0), dtype=np.float32)
            product[chunk] = (sums[:-1] + sums[1:]).take(starts - starts[0], axis=0)
        return product

    def transposed_times(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Multiply the transposed count matrix by a matrix with one row per passage.

        Return the terms that occur and their rows of the product.
        """
        block_values = np.zeros((len(self.blocks) + 1, matrix.shape[1]), np.float32)
        block_values[self.first_block + 1] = matrix
        terms = self.blocks.ravel()
        counts = np.bincount(terms)
        present = np.flatnonzero(counts)
        # NumPy sorts integers of up to 16 bits in linear time.
        order = np.argsort(terms.astype(_TERM_TYPE), kind="stable")
        block_idx = order // self.blocks.shape[1]
        return present, _group_sums(
            block_values[:-1] + block_values[1:], block_idx, counts[present]
        )

    def lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        terms = self.terms()
        dup_idx = _find_duplicate_indices(terms)
        first_idx = np.maximum.accumulate(
            (np.diff(dup_idx, prepend=-1) > 1) * (dup_idx - 1)
        )
        # The n-th occurrence of a term increases its squared count by 2n - 1.
        increments = np.ones(terms.shape, np.float32)
        increments.ravel()[dup_idx] = 2 * (dup_idx - first_idx).astype(np.float32) + 1
        return np.sqrt(np.einsum("ij,ij->i", np.square(idf).take(terms), increments))

    def latent(self, idf: np.ndarray, projection: np.ndarray) -> np.ndarray:
        """Project the passages' L2-normalized TF-IDF vectors into the latent space."""
        vectors = self.times(projection)
        vectors /= self.lengths(idf)[:, None]
        return vectors


def compute_idf(tokenized_df: DataFrame, passage_words: int) -> np.ndarray:
    """Compute each term's IDF over all passages of the texts flagged as `counted`."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_TERMS)
        for passages, _, idf_mask in _read_passages(batches, passage_words):
            terms = passages.terms().compress(idf_mask, axis=0)
            terms.put(_find_duplicate_indices(terms), _PADDING)
            batch_freqs = np.bincount(terms.ravel(), minlength=NUM_TERMS)
            batch_freqs[_PADDING] = len(terms)
            doc_freqs += batch_freqs
        yield _split_matrix(doc_freqs)

    doc_freqs = _sum_matrix_chunks(
        tokenized_df.mapInArrow(count_doc_freqs, _CHUNK_SCHEMA), np.float64, 1
    )
    num_passages = doc_freqs[_PADDING, 0]
    idf = np.log1p((num_passages + 1) / (doc_freqs[:, 0] + 1))
    idf[_PADDING] = 0
    return idf.astype(np.float32)


def fit_projection(
    texts: DataFrame, text_bytes: int, passage_words: int, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the IDF and the projection from term counts onto the top `rank` singular vectors.

    `texts` has columns `text`, `weight` (its SVD weight) and `counted` (whether it contributes to
    the IDF). Texts are tokenized once and persisted to executor disk, at two bytes per term, for
    the three passes over them. Lost partitions are recomputed.

    Each task emits a matrix of `NUM_TERMS` rows regardless of its input size, so small partitions
    are coalesced, without a shuffle, based on the total input size `text_bytes`.
    """
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(text_bytes / (num_cores * _MAX_BYTES_PER_TASK))
    num_tasks = min(num_cores * num_waves, math.ceil(text_bytes / _MIN_BYTES_PER_TASK))
    tokenize_fn = partial(_tokenize_texts, passage_words=passage_words)
    tokenized_df = texts.coalesce(max(num_tasks, 1)).mapInArrow(
        tokenize_fn, _TOKENIZED_TEXTS_SCHEMA
    )
    tokenized_df.persist(StorageLevel.DISK_ONLY)
    try:
        idf = compute_idf(tokenized_df, passage_words)
        return idf, _randomized_svd(tokenized_df, num_tasks, idf, passage_words, rank)
    finally:
        tokenized_df.unpersist()


def _randomized_svd(
    tokenized_df: DataFrame,
    num_tasks: int,
    idf: np.ndarray,
    passage_words: int,
    rank: int,
) -> np.ndarray:
    """Compute the projection from term counts onto the top `rank` right singular vectors.

    Uses the randomized SVD of Halko, Martinsson and Tropp (SIAM Review 2011). The first pass
    estimates the range of the TF-IDF matrix by random projection, and the second finds the singular
    vectors within that range. In both, each task multiplies by its own passages, weighted by their
    text's `weight`. If the matrix has a lower rank, the remaining columns are 0. Half precision is
    sufficient for the result and halves the broadcast size.
    """
    width = rank + _OVERSAMPLING
    sketch_fn = partial(
        _range_sketch, idf=idf, width=width, passage_words=passage_words
    )
    basis = _sum_matrix_chunks(
        tokenized_df.mapInArrow(sketch_fn, _CHUNK_SCHEMA), np.float32, width, num_tasks
    )
    _orthonormalize(basis)
    basis *= idf[:, None]

    basis_bc = tokenized_df.sparkSession.sparkContext.broadcast(
        basis.astype(np.float16)
    )
    gram_fn = partial(
        _squares_in_span, span=basis_bc, idf=idf, passage_words=passage_words
    )
    grouped_cells = tokenized_df.mapInArrow(gram_fn, "cell long, value double").groupBy(
        "cell"
    )
    gram = np.zeros((width, width))
    for cell, value in grouped_cells.sum("value").collect():
        gram.flat[cell] = value
    basis_bc.destroy()

    top_eigvecs = np.linalg.eigh(gram).eigenvectors[:, ::-1][:, :rank]
    return (basis @ top_eigvecs.astype(np.float32)).astype(np.float16)


def _orthonormalize(matrix: np.ndarray) -> None:
    """Overwrite a tall matrix with its left singular vectors.

    Vectors with negligible singular values are set to 0.
    """
    chunks = np.split(matrix, NUM_TERMS // _TERMS_PER_CHUNK)
    eigvals, transform = np.linalg.eigh(
        sum(chunk.T @ chunk.astype(np.float64) for chunk in chunks)
    )
    transform *= np.where(eigvals > eigvals[-1] * 1e-12, eigvals, np.inf) ** -0.5
    for chunk in chunks:
        chunk[:] = chunk @ transform


def _tokenize_texts(
    batches: Iterator[pa.RecordBatch], passage_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        passages = Passages.of(tokenize_normalized(batch["text"]), passage_words)
        counts = np.bincount(passages.text, minlength=len(batch))
        columns = {
            "terms": passages.blocks.astype(_TERM_TYPE),
            "blocks": (counts + (counts > 0)).astype(np.int32),
            "weights": np.asarray(batch["weight"], np.float32),
            "counted": np.asarray(batch["counted"], bool),
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in columns.items()}
        )


def _read_passages(
    batches: Iterator[pa.RecordBatch], passage_words: int
) -> Iterator[tuple[Passages, np.ndarray, np.ndarray]]:
    """Deserialize each tokenized row into passages, their weights and their `counted` flags."""
    for batch in batches:
        for row in zip(*batch.columns):
            terms, block_counts, weights, idf_mask = (
                np.frombuffer(cell.as_buffer(), dtype)
                for cell, dtype in zip(row, (_TERM_TYPE, np.int32, np.float32, bool))
            )
            terms = terms.astype(np.int32).reshape(-1, passage_words // 2)
            passages = Passages.of_blocks(terms, block_counts)
            yield passages, weights[passages.text, None], idf_mask[passages.text]


def _find_duplicate_indices(terms: np.ndarray) -> np.ndarray:
    """Return the flat indices of terms equal to the previous term in the same row."""
    flat = terms.ravel()
    is_duplicate = np.zeros(terms.size, bool)
    is_duplicate[1:] = flat[1:] == flat[:-1]
    is_duplicate[:: terms.shape[1]] = False
    return np.flatnonzero(is_duplicate)


def _range_sketch(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, width: int, passage_words: int
) -> Iterator[pa.RecordBatch]:
    """Multiply a random matrix by a partition's passage matrix, then by its transpose.

    The seed is fixed so that all tasks use the same random matrix.
    """
    projection = idf[:, None] * np.random.default_rng(0).standard_normal(
        (NUM_TERMS, width), np.float32
    )
    product = np.zeros((NUM_TERMS, width), np.float32)
    for passages, weights, _ in _read_passages(batches, passage_words):
        projected = passages.latent(idf, projection)
        projected *= weights
        terms, sums = passages.transposed_times(projected)
        for chunk in _iter_gather_slices(len(terms), rows_each=2):
            sums[chunk] += product.take(terms[chunk], axis=0)
            product[terms[chunk]] = sums[chunk]
    if product.any():
        yield _split_matrix(product * idf[:, None])


def _iter_gather_slices(num_sums: int, rows_each: int) -> Iterator[slice]:
    """Yield slices over `num_sums` outputs, each gathering about `_ROWS_PER_GATHER` input rows."""
    step = max(_ROWS_PER_GATHER // rows_each, 1)
    return (slice(start, start + step) for start in range(0, num_sums, step))


def _row_sums(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the matrix rows selected by each row of `indices`."""
    sums = np.empty((len(indices), matrix.shape[1]), np.float32)
    for chunk in _iter_gather_slices(*indices.shape):
        np.add.reduce(
            matrix.take(indices[chunk].T, axis=0), dtype=np.float32, out=sums[chunk]
        )
    return sums


def _group_sums(
    matrix: np.ndarray, indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum the matrix rows at `indices` in consecutive, non-empty groups of sizes `counts`.

    Groups of equal size are summed together, and large groups are first split into short runs.
    This avoids `np.add.reduceat`, which would traverse the matrix column by column.
    """
    starts = counts_to_offsets(counts)[:-1]
    sums = matrix.take(indices[starts], axis=0)
    for count in range(2, _ROWS_PER_RUN + 1):
        if len(groups := np.flatnonzero(counts == count)):
            sums[groups] = _row_sums(
                matrix, indices[starts[groups, None] + np.arange(count)]
            )

    if len(large_groups := np.flatnonzero(counts > _ROWS_PER_RUN)):
        num_runs = -(-counts[large_groups] // _ROWS_PER_RUN)
        remaining = (
            np.repeat(counts[large_groups], num_runs)
            - concat_ranges(0, num_runs) * _ROWS_PER_RUN
        )
        large_indices = indices[
            concat_ranges(starts[large_groups], counts[large_groups])
        ]
        run_sums = _group_sums(
            matrix, large_indices, np.minimum(remaining, _ROWS_PER_RUN)
        )
        sums[large_groups] = _group_sums(run_sums, np.arange(len(run_sums)), num_runs)
    return sums


def _squares_in_span(
    batches: Iterator[pa.RecordBatch],
    span: Broadcast,
    idf: np.ndarray,
    passage_words: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted Gram matrix entries of a partition's passages in the basis `span`."""
    basis = span.value.astype(np.float32)
    gram = np.zeros((basis.shape[1], basis.shape[1]))
    for passages, weights, _ in _read_passages(batches, passage_words):
        projected = passages.latent(idf, basis)
        gram += projected.T @ (projected * weights)
    yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})


def _split_matrix(matrix: np.ndarray) -> pa.RecordBatch:
    """Split a task's matrix into chunks of terms so they can be aggregated in parallel."""
    chunks = [
        chunk.tobytes() for chunk in np.split(matrix, NUM_TERMS // _TERMS_PER_CHUNK)
    ]
    return pa.record_batch(
        {"slab": np.arange(len(chunks), dtype=np.int32), "sums": chunks}
    )


def _sum_matrix_chunks(
    chunks_df: DataFrame, dtype: type, num_cols: int, min_tasks: int = 1
) -> np.ndarray:
    """Sum the per-task matrices using at least `min_tasks` tasks, capped at the chunk count."""

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for chunk_id, sums in zip(batch["slab"].to_pylist(), batch["sums"]):
                totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(
                    sums.as_buffer(), dtype
                )
        for chunk_id, total in totals.items():
            yield pa.record_batch(
                {"slab": np.array([chunk_id], np.int32), "sums": [total.tobytes()]}
            )

    num_cores = chunks_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(max(num_cores, min_tasks), NUM_TERMS // _TERMS_PER_CHUNK)
    matrix = np.zeros(
        (NUM_TERMS // _TERMS_PER_CHUNK, _TERMS_PER_CHUNK * num_cols), dtype
    )
    for chunk_id, sums in (
        chunks_df.repartitionById(num_tasks, "slab")
        .mapInArrow(sum_chunks, _CHUNK_SCHEMA)
        .collect()
    ):
        matrix[chunk_id] = np.frombuffer(sums, dtype)
    return matrix.reshape(NUM_TERMS, num_cols)
