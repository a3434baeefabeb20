"""Sort one bucket of suffixes and find long matches using its suffix array."""

from collections.abc import Sequence

import numpy as np

from simmerpot.functions.arrays import counts_to_segment_ids, concat_ranges

_PAIRS_PER_BATCH = 2_048


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix (Bentley and Sedgewick, SODA 1997).

    Each range is partitioned three ways around a pivot on one column. Rows equal to the pivot
    advance to the next column, so no common prefix is compared twice. All active ranges are
    partitioned in one vectorised step.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        range_ids = counts_to_segment_ids(sizes)
        rows = order[positions]
        values = keys[rows, depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class ByteStrings:
    """Byte strings packed into rows of 64-bit words, preserving lexicographic order."""

    def __init__(self, strings: Sequence[bytes]) -> None:
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        n_columns = int(self.lengths.max(initial=0)) // 8 + 2
        padded = (
            np.array(strings, f"S{8 * n_columns}").view(">u8").reshape(-1, n_columns)
        )
        self._words = padded.astype(np.uint64)
        # Store the length in the last word to distinguish trailing zero bytes from padding.
        self._words[:, -1] = self.lengths

    def order(self) -> np.ndarray:
        """Return the indices that sort the strings in ascending order."""
        return multikey_quicksort(self._words)

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of string indices."""
        lcp = np.minimum(self.lengths[left], self.lengths[right])
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            chunk = slice(start, start + _PAIRS_PER_BATCH)
            diff = self._words[left[chunk]] ^ self._words[right[chunk]]
            diff[:, -1] = 1
            word_index = (diff != 0).argmax(axis=1)
            diff_bytes = (
                diff[np.arange(len(word_index)), word_index]
                .astype(">u8")
                .view(np.uint8)
            )
            byte_index = (diff_bytes.reshape(-1, 8) != 0).argmax(axis=1)
            lcp[chunk] = np.minimum(lcp[chunk], 8 * word_index + byte_index)
        return lcp


def match_extents(
    left_contexts: Sequence[bytes],
    suffixes: Sequence[bytes],
    min_lead: int,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches of at least `min_bytes` extend left and right of each suffix's start.

    A match between two suffixes is a common prefix of at least `min_lead` bytes, plus the common
    suffix of their left contexts (the preceding bytes). Suffixes that share a prefix form an LCP
    interval of the suffix array. Within an interval, each suffix is adjacent to its best match
    when sorted by reversed left context. Each interval is therefore sorted that way, then split
    into intervals with longer prefixes.
    """
    forward = ByteStrings(suffixes)
    backward = ByteStrings([context[::-1] for context in left_contexts])
    suffix_array = forward.order()
    context_ranks = np.argsort(backward.order())
    lcp = forward.common_prefix(suffix_array[:-1], suffix_array[1:])

    max_extents = np.zeros((2, len(suffixes)), np.int64)
    lcp_indices = np.flatnonzero(lcp >= min_lead)
    while len(lcp_indices):
        run_starts = np.flatnonzero(np.diff(lcp_indices, prepend=-2) > 1)
        counts = np.diff(run_starts, append=len(lcp_indices))
        depth = np.minimum.reduceat(lcp[lcp_indices], run_starts)
        members = suffix_array[concat_ranges(lcp_indices[run_starts], counts + 1)]
        interval_ids = counts_to_segment_ids(counts + 1)
        members = members[
            np.argsort(interval_ids * len(suffixes) + context_ranks[members])
        ]

        pairs = np.flatnonzero(interval_ids[:-1] == interval_ids[1:])
        left_extents = backward.common_prefix(members[pairs], members[pairs + 1])
        extents = np.stack([left_extents, depth[interval_ids[pairs]]])
        extents *= extents.sum(axis=0) >= min_bytes
        for indices in (members[pairs], members[pairs + 1]):
            max_extents[:, indices] = np.maximum(max_extents[:, indices], extents)
        lcp_indices = lcp_indices[lcp[lcp_indices] > np.repeat(depth, counts)]
    return max_extents[0], max_extents[1]
