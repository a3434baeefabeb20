"""Search one bucket for similar sets within a task, without shuffling or storing its pairs."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from simmerpot.functions.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    slice_by_size,
    concat_ranges,
)

MATCH_SCHEMA = "id long, match_id long, similarity double"

_ARROW_MATCH_SCHEMA = pa.schema(
    {"id": pa.int64(), "match_id": pa.int64(), "similarity": pa.float64()}
)
_QUERIES_PER_STEP = 512
_INITIAL_CANDIDATES = 32
_CELLS_PER_STEP = 1 << 18


def search_bucket(members: pa.Table, depth: int, min_similarity: Fraction) -> pa.Table:
    """Find a match for each query set that has one whose first `depth` shared items key the bucket.

    `members` has the columns `id`, `seeks` (true for queries), `items`, `bits` (their bitmap
    signature) and `position` (where the bucket key's last item occurs in `items`). The search for
    a query stops at its first match. The result is independent of input row order.
    """
    sort_keys = [("position", "ascending"), ("id", "ascending")]
    bucket = _Bucket(members.sort_by(sort_keys), min_similarity)
    matches = [
        batch
        for pairing in bucket.pairings(depth)
        for batch in bucket.first_matches(*pairing)
    ]
    return pa.Table.from_batches(matches, _ARROW_MATCH_SCHEMA).combine_chunks()


class _Bucket:
    """Bucket members stored as arrays. Queries and candidates are identified by row index."""

    def __init__(self, members: pa.Table, min_similarity: Fraction) -> None:
        self._min_similarity = min_similarity
        self._ids = members["id"].to_numpy()
        self._seeks = members["seeks"].to_numpy()
        self._positions = members["position"].to_numpy()
        self._bits = members["bits"].to_numpy().view(np.uint64)
        items = members["items"].combine_chunks()
        self._sizes = items.value_lengths().to_numpy().astype(np.int64)
        self._starts = counts_to_offsets(self._sizes)
        self._codes = items.flatten().dictionary_encode().indices.to_numpy()
        self._held = np.sort(counts_to_segment_ids(self._sizes) << 32 | self._codes)

    def pairings(self, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-size queries with candidates that pass the positional filter."""
        numerator, denominator = self._min_similarity.as_integer_ratio()
        sizes = self._sizes
        queries = np.flatnonzero(self._seeks)
        max_overlap = sizes - self._positions + depth
        max_match_size = max_overlap * (numerator + denominator) // numerator - sizes
        group_keys = sizes[queries] << 32 | self._positions[queries]
        for group_key in np.unique(group_keys):
            group = queries[group_keys == group_key]
            is_eligible = (sizes <= max_match_size[group[0]]) & (
                sizes[group[0]] <= max_match_size
            )
            candidates = np.flatnonzero(is_eligible & ~self._seeks)
            for start in range(0, len(group), _QUERIES_PER_STEP):
                yield group[start : start + _QUERIES_PER_STEP], candidates

    def first_matches(
        self, unmatched: np.ndarray, remaining: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Compare the `unmatched` queries with growing batches of the `remaining` candidates."""
        batch_size = _INITIAL_CANDIDATES
        while len(unmatched) and len(remaining):
            queries, candidates = self._plausible_pairs(
                unmatched, remaining[:batch_size]
            )
            similarity = self._similarities(queries, candidates)
            matches = np.flatnonzero(similarity >= float(self._min_similarity))
            if len(matches):
                matches = matches[np.argsort(-similarity[matches], kind="stable")]
                best = matches[np.unique(queries[matches], return_index=True)[1]]
                ids = self._ids[queries[best]], self._ids[candidates[best]]
                yield pa.record_batch(
                    [*ids, similarity[best]], schema=_ARROW_MATCH_SCHEMA
                )
                unmatched = np.delete(
                    unmatched, np.searchsorted(unmatched, queries[best])
                )
            remaining = remaining[batch_size:]
            batch_size = min(2 * batch_size, _CELLS_PER_STEP // (1 + len(unmatched)))

    def _plausible_pairs(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        max_diff_ratio = (1 - self._min_similarity) / (1 + self._min_similarity)
        sizes = self._sizes[queries[0]] + self._sizes[candidates]
        max_distance = np.minimum(
            sizes * max_diff_ratio.numerator // max_diff_ratio.denominator, 64
        ).astype(np.uint8)
        hamming_distance = np.bitwise_count(
            self._bits[queries, None] ^ self._bits[candidates]
        )
        row, column = np.divmod(
            np.flatnonzero(hamming_distance <= max_distance), len(candidates)
        )
        return queries[row], candidates[column]

    def _similarities(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        overlap = np.zeros(len(candidates), np.int64)
        sizes = self._sizes[candidates]
        for chunk in slice_by_size(sizes, _CELLS_PER_STEP):
            item_codes = self._codes[
                concat_ranges(self._starts[candidates[chunk]], sizes[chunk])
            ]
            lookup_keys = np.repeat(queries[chunk], sizes[chunk]) << 32 | item_codes
            is_shared = (
                self._held.take(np.searchsorted(self._held, lookup_keys), mode="clip")
                == lookup_keys
            )
            overlap[chunk] = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[chunk])[:-1], dtype=np.int64
            )
        return overlap / (self._sizes[queries] + sizes - overlap)
