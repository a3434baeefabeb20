"""Compute word shingle sets and MinHash LSH band keys for batches of texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from simmerpot.functions.arrays import counts_to_offsets, concat_ranges, mix64
from simmerpot.llm.words import split_on_whitespace, ngram_hashes

SIGNATURE_SCHEMA = "n_shingles long, digest binary, keys array<long>"


class ShingleSets(NamedTuple):
    """Sets of sorted, distinct 64-bit hashes. Set `i` is `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> Self:
        """Build sets of `width`-word shingles. Shorter texts have one shingle, empty texts none."""
        words = split_on_whitespace(texts)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        return cls.of_runs(ngram_hashes(words, width), words.first[:-1], counts)

    @classmethod
    def of_runs(
        cls, shingles: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Self:
        """Build a deduplicated set from each range of `shingles`. Ranges may overlap."""
        hashes = shingles[concat_ranges(starts, counts)]
        offsets = counts_to_offsets(counts)
        bounds = offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        duplicates_before = np.searchsorted(np.flatnonzero(~is_first), offsets)
        return cls(hashes[is_first[:-1]], offsets - duplicates_before)

    def as_arrow(self) -> pa.Array:
        """Return the sets as an Arrow array of int64 lists."""
        return pa.ListArray.from_arrays(self.offsets, self.hashes.view(np.int64))

    def signatures(self, num_bands: int, rows_per_band: int) -> dict[str, pa.Array]:
        """Return the `SIGNATURE_SCHEMA` columns: each set's size, 128-bit digest and LSH band keys.

        Two sets with Jaccard similarity `j` share a given band key with probability
        `j ** rows_per_band`. Keys from different bands never match.
        """
        sizes = np.diff(self.offsets)
        non_empty = sizes > 0
        starts = self.offsets[:-1][non_empty]

        digests = np.zeros((len(sizes), 2), np.uint64)
        digests[non_empty, 0] = np.add.reduceat(self.hashes, starts)
        digests[non_empty, 1] = np.add.reduceat(mix64(self.hashes), starts)

        # The hashes are already random, so an odd multiplier is a sufficient permutation.
        hashes32 = (self.hashes >> np.uint64(32)).astype(np.uint32)
        seeds = mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64))
        band_keys = np.zeros((len(sizes), num_bands), np.uint64)
        for band, band_seeds in enumerate(seeds.reshape(num_bands, -1)):
            key = np.full(len(starts), band_seeds[0])
            for multiplier in band_seeds.astype(np.uint32) | np.uint32(1):
                key = mix64(key + np.minimum.reduceat(hashes32 * multiplier, starts))
            band_keys[non_empty, band] = key

        digest = pa.Array.from_buffers(
            pa.binary(16), len(sizes), [None, pa.py_buffer(digests)]
        )
        key_offsets = np.arange(len(sizes) + 1) * num_bands
        return {
            "n_shingles": pa.array(sizes),
            "digest": digest.cast(pa.binary()),
            "keys": pa.ListArray.from_arrays(
                key_offsets, band_keys.view(np.int64).ravel()
            ),
        }
