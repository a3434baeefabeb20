"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) between words and landmarks.

The similarity of two words is based on their shared three-character subsequences, including the
start and end markers. Each skipped character multiplies a subsequence's weight by `DECAY`, and
subsequences that skip more than `MAX_SKIPPED` characters are excluded. As a result, `idxiot` is
similar to `idiot` even though they share few substrings.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from simmerpot.functions.arrays import counts_to_offsets

DECAY = 0.8
MAX_SKIPPED = 2

# An integer power of a kernel is still a valid kernel. It keeps small similarities between
# unrelated words from accumulating.
POWER = 3

_WORDS_PER_BATCH = 2_048
_WORDS_IN_CACHE = 8


class Landmarks:
    """Reference words against which the normalised kernel is evaluated."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = list(words)
        batches = list(_iter_subsequences(self.words))
        self._known = np.unique(
            np.concatenate([[-1], *(codes.ravel() for _, codes, _ in batches)])
        )
        self._table = np.zeros((len(self._known), len(self.words)), np.float32)
        for indices, codes, weights in batches:
            np.add.at(
                self._table,
                (np.searchsorted(self._known, codes), indices[:, None]),
                weights,
            )

    def kernel(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word indices and their kernel values against each landmark."""
        for indices, codes, weights in _iter_subsequences(words):
            rows = np.searchsorted(self._known, codes, "right") - 1
            rows *= self._known[rows] == codes
            cosines = np.empty((len(indices), 1, len(self.words)), np.float32)
            for start in range(0, len(indices), _WORDS_IN_CACHE):
                chunk = slice(start, start + _WORDS_IN_CACHE)
                np.matmul(
                    weights[chunk, None],
                    self._table.take(rows[chunk], axis=0),
                    cosines[chunk],
                )
            values = cosines[:, 0].copy()
            for _ in range(POWER - 1):
                values *= cosines[:, 0]
            yield indices, values

    def kernel_times(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix of `words` by `weights`, which has one row per landmark."""
        result = np.zeros((len(words), *weights.shape[1:]), np.float32)
        for indices, values in self.kernel(words):
            result[indices] = values @ weights.astype(np.float32)
        return result


def _iter_subsequences(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, subsequence codes and L2-normalised weights, batched by word length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        triples = combinations(range(length + 2), 3)
        first, second, third = np.array(
            [t for t in triples if t[2] - t[0] <= 2 + MAX_SKIPPED]
        ).T
        same_length = np.flatnonzero(lengths == length)
        for indices in np.split(
            same_length, range(_WORDS_PER_BATCH, len(same_length), _WORDS_PER_BATCH)
        ):
            delimited = "".join([f"\2{words[index]}\3" for index in indices.tolist()])
            chars = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
                np.int64
            )
            chars = chars.reshape(len(indices), -1) & 0xFFFFF
            codes = (
                chars[:, first] << 42 | chars[:, second] << 22 | chars[:, third] << 2
            )
            codes = np.sort(codes | third - first - 2, axis=1)
            weights = (DECAY ** np.arange(4, dtype=np.float32))[codes & 3]
            codes >>= 2

            is_new_code = np.diff(codes, axis=1, prepend=-1) != 0
            code_weights = np.add.reduceat(weights.ravel(), np.flatnonzero(is_new_code))
            squared_norms = np.add.reduceat(
                code_weights**2, counts_to_offsets(is_new_code.sum(axis=1))[:-1]
            )
            yield indices, codes, weights / np.sqrt(squared_norms)[:, None]
