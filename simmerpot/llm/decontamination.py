"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Every corpus passage is compared with the benchmark items in a latent semantic space. Similar
passages become candidates. Each candidate is verified by aligning the surrounding words with the
item using the longest common subsequence (LCS) and searching them for the item's answer.

When its answer is present, an item can leak at an overlap too low to detect in the latent space.
Passages near each occurrence of the answer are therefore candidates regardless of similarity.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    struct,
)

from simmerpot.functions.arrays import slice_by_size, concat_ranges
from simmerpot.functions.columns import with_column_no_pushdown
from simmerpot.llm.latent_space import Passages, fit_projection
from simmerpot.llm.rows import pack_row, unpack_row
from simmerpot.llm.words import (
    CHUNK_BYTES,
    Words,
    byte_lengths,
    tokenize_normalized,
    rolling_hashes,
)
from simmerpot.sources.scratch import Workspace, materialize

# Field order matters: structs compare field by field, so the greater match is the better one.
_MATCH_SCHEMA = "contaminated boolean, overlap double, answer_found boolean, cosine double, item_id long"
_ARROW_MATCH_TYPE = pa.struct(
    {
        "contaminated": pa.bool_(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
        "item_id": pa.int64(),
    }
)
_NO_MATCH = (False, 0.0, False, 0.0, None)
_TRAILING_WORDS = 5
_COSINES_PER_BATCH = 1 << 20
_PASSAGES_PER_BATCH = 1 << 8
# Floating-point rounding can push a dot product slightly above the product of the norms.
_ROUNDING_MARGIN = 1.001


@dataclass(frozen=True)
class ContaminationConfig:
    """Configuration for contamination detection.

    A passage of `passage_words` words is a candidate if its cosine similarity to an item is at
    least `min_cosine`, or if it is near the item's answer. A document is contaminated if it
    contains at least `min_overlap` of an item's words in order, or `min_overlap_with_answer` of
    them plus the answer. Either way, at least `min_common_words` words must match.

    Term frequencies are computed over the full corpus, and the full corpus is searched. The `rank`
    latent dimensions are fitted on all benchmark and corpus passages. Items are broadcast in
    blocks of about `block_chars` characters, and each block requires one pass over the corpus.
    """

    passage_words: int = 24
    min_cosine: float = 0.4
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_common_words: int = 8
    rank: int = 128
    block_chars: int = 4_000_000


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add `contaminated` and the best match's `item_id`, `overlap`, `answer_found` and `cosine`.

    `benchmark` has columns `item_id`, `text` and, optionally, `answer`. If an item has no answer,
    its trailing words are used instead. Documents are not shuffled.

    Documents with no candidate get a null `item_id` and an overlap of 0. This includes null and
    empty texts, and all documents if the benchmark has no text. Ties go to the highest item ID,
    and null IDs are treated as -1. Each input row, including duplicates, produces one output row.
    Other columns are preserved unless they share a name with an output column.
    """
    sc = docs.sparkSession.sparkContext
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.filter(F.length("text") > 0).select(
        coalesce(col("item_id").cast("long"), lit(-1)).alias("item_id"),
        "text",
        answer.cast("string").alias("answer"),
    )
    model_bc = sc.broadcast(_fit_latent_space(docs, items, config))

    no_match = struct(*map(lit, _NO_MATCH)).cast(f"struct<{_MATCH_SCHEMA}>")
    scored_df = docs.select(pack_row(docs), no_match.alias("match"))
    blocks = pairwise(chain(_iter_item_blocks(items, config.block_chars), [None]))
    with ExitStack() as cleanup_stack:
        for block_idx, (block, next_block) in enumerate(blocks):
            # Materialize between blocks so a task holds only one block in memory. Each copy is
            # released once the next is written; only the one backing the result is retained.
            with cleanup_stack.pop_all():
                if block_idx and next_block:
                    workspace = cleanup_stack.enter_context(
                        Workspace(docs.sparkSession, "searched")
                    )
                    scored_df = workspace.store(scored_df)
                elif block_idx:
                    scored_df = materialize(scored_df, "searched")
            match = _find_best_match(
                col("row.text"), sc.broadcast(block), model_bc, config
            )
            scored_df = with_column_no_pushdown(
                scored_df, "match", greatest("match", match)
            )
    output_cols = ("contaminated", "item_id", "overlap", "answer_found", "cosine")
    return unpack_row(scored_df, **{name: col("match")[name] for name in output_cols})


def common_subsequence_length(
    position_masks: dict[int, int], length: int, other: Sequence[int]
) -> int:
    """Return the LCS length using a bit-parallel algorithm (Hyyrö, AWOCA 2004).

    `position_masks` maps each symbol in a sequence of size `length` to a bitmask of its positions.
    """
    full_mask = unmatched = (1 << length) - 1
    for symbol_mask in filter(None, map(position_masks.get, other)):
        matched = unmatched & symbol_mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return length - unmatched.bit_count()


def _fit_latent_space(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> tuple:
    """Fit the IDF and projection, upweighting the items so the corpus does not dominate them."""
    total_bytes = F.sum(octet_length("text"))
    item_bytes, doc_bytes = (
        df.agg(total_bytes).first()[0] or 1 for df in (items, docs)
    )
    weight = lit(max(doc_bytes / item_bytes, 1.0))
    texts = items.select(
        "text", weight.alias("weight"), lit(False).alias("counted")
    ).union(docs.select("text", lit(1.0), lit(True)))
    return fit_projection(
        texts, item_bytes + doc_bytes, config.passage_words, config.rank
    )


def _iter_item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    block, num_chars = [], 0
    for item in items.toLocalIterator():
        block.append(tuple(item))
        num_chars += len(item.text) + len(item.answer or "")
        if num_chars >= block_chars:
            yield block
            block, num_chars = [], 0
    if block:
        yield block


def _find_best_match(
    text: Column, block_bc: Broadcast, model_bc: Broadcast, config: ContaminationConfig
) -> Column:
    @arrow_udf(_MATCH_SCHEMA)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _ItemIndex(block_bc.value, model_bc.value, config)
        for texts in batches:
            chunks = slice_by_size(byte_lengths(texts), CHUNK_BYTES)
            matches = [
                best for chunk in chunks for best in index.best_matches(texts[chunk])
            ]
            yield pa.array(matches, _ARROW_MATCH_TYPE)

    return match(text)


class _ItemIndex:
    """Executor-side search index over one block of benchmark items."""

    def __init__(
        self, items: list[tuple], model: tuple, config: ContaminationConfig
    ) -> None:
        self._ids, texts, answers = zip(*items)
        self._words = tokenize_normalized(pa.array(texts, pa.string()))
        self._answers = tokenize_normalized(pa.array(answers, pa.string()))
        self._space = [arr.astype(np.float32) for arr in model]
        self._search = config
        passages = Passages.of(self._words, config.passage_words)
        vectors = passages.latent(*self._space)
        # The projection retains only part of each item vector. Dividing by the squared norm makes
        # a latent dot product an estimate of the cosine similarity of the full vectors.
        squared_norms = np.maximum(np.square(vectors).sum(axis=1, keepdims=True), 1e-6)
        vectors /= squared_norms
        order, self._lengths = _sort_by_norm_desc(vectors)
        self._item_of = passages.text[order]
        self._vectors = vectors[order]
        ends = np.searchsorted(passages.text, np.arange(1, len(items)))
        self._vectors_of = np.split(np.argsort(order), ends)
        self._step = min(
            1 + _COSINES_PER_BATCH // (1 + len(vectors)), _PASSAGES_PER_BATCH
        )
        self._strides = (self._words.counts // 2 + 1).tolist()
        self._known_places = {}
        self._by_answer = self._index_answers()
        # Prefilter on the low 16 bits of the hash to rule out most n-grams that match no answer.
        self._answer_endings = np.zeros(1 << 16, bool)
        for hashes, _ in self._by_answer.values():
            self._answer_endings[hashes.astype(np.uint16)] = True

    def best_matches(self, texts: pa.Array) -> list[tuple]:
        words = tokenize_normalized(texts)
        # A long item matches many consecutive passages, so align once per window of passages.
        window_cosines = defaultdict(float)
        for text_idx, first_word, item_idx, cosine in self._candidates(words):
            window = (
                text_idx,
                item_idx,
                first_word - first_word % self._strides[item_idx],
            )
            window_cosines[window] = max(
                window_cosines[window], round(min(cosine, 1), 3)
            )

        best = [_NO_MATCH] * len(texts)
        for (text_idx, item_idx, start), cosine in window_cosines.items():
            scores = (
                *self._verify(item_idx, _get_word_hashes(words, text_idx), start),
                cosine,
            )
            if any(scores):
                best[text_idx] = max(best[text_idx], (*scores, self._ids[item_idx]))
        return best

    def _answer(self, item_idx: int) -> np.ndarray:
        answer = _get_word_hashes(self._answers, item_idx)
        return (
            answer
            if len(answer)
            else _get_word_hashes(self._words, item_idx)[-_TRAILING_WORDS:]
        )

    def _index_answers(self) -> dict[int, tuple[np.ndarray, dict[int, list[int]]]]:
        """Map each answer length to its sorted answer hashes and a hash-to-items lookup."""
        by_length = defaultdict(lambda: defaultdict(list))
        has_min_words = self._words.counts >= max(self._search.min_common_words, 1)
        for item_idx in np.flatnonzero(has_min_words).tolist():
            answer = self._answer(item_idx)
            by_length[len(answer)][rolling_hashes(answer, len(answer)).item()].append(
                item_idx
            )
        return {
            n: (np.array(sorted(items), np.uint64), items)
            for n, items in by_length.items()
        }

    def _answers_in(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each item whose answer occurs, with every match's text index and word offset."""
        for length, (hashes, items_by_hash) in self._by_answer.items():
            ngrams = rolling_hashes(words.hashes, length)
            pos = np.flatnonzero(self._answer_endings.take(ngrams.astype(np.uint16)))
            pos = pos[
                hashes.take(np.searchsorted(hashes, ngrams[pos]), mode="clip")
                == ngrams[pos]
            ]
            text_idx = np.searchsorted(words.first, pos, "right") - 1
            in_bounds = pos + length <= words.first[text_idx + 1]
            for answer_hash in np.unique(ngrams[pos[in_bounds]]):
                mask = in_bounds & (ngrams[pos] == answer_hash)
                yield from (
                    (i, text_idx[mask], pos[mask])
                    for i in items_by_hash[answer_hash.item()]
                )

    def _near_answers(
        self, words: Words, passages: Passages
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item with the passages whose `_verify` window may contain its answer."""
        starts = words.first[passages.text] + passages.first_word
        for item_idx, text_idx, pos in self._answers_in(words):
            radius = (
                len(_get_word_hashes(self._words, item_idx)) + self._strides[item_idx]
            )
            lower = np.maximum(
                pos - radius - 2 * self._search.passage_words, words.first[text_idx]
            )
            upper = np.minimum(pos + radius, words.first[text_idx + 1])
            first, stop = np.searchsorted(starts, [lower, upper])
            # The ranges are sorted, so trimming overlaps yields each passage only once.
            first[1:] = np.maximum(first[1:], stop[:-1])
            yield item_idx, concat_ranges(first, stop - first)

    def _close_pairs(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield passage indices, item indices and cosines for pairs at or above `min_cosine`.

        A dot product is bounded by the product of the norms (Cauchy-Schwarz), and most passages
        have a small latent norm. Item vectors too small to reach the threshold are pruned.
        """
        order, norms = _sort_by_norm_desc(vectors)
        for start in range(0, len(order), self._step):
            upper_bounds = self._lengths * (norms[start] * _ROUNDING_MARGIN)
            if not (
                num_eligible := np.count_nonzero(
                    upper_bounds >= self._search.min_cosine
                )
            ):
                return
            rows = order[start : start + self._step]
            cosines = (
                vectors.take(rows, axis=0) @ self._vectors[:num_eligible].T
            ).ravel()
            hits = np.flatnonzero(cosines >= self._search.min_cosine)
            row_idx, col_idx = np.divmod(hits, num_eligible)
            yield rows[row_idx], self._item_of[col_idx], cosines[hits]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        passages = Passages.of(words, self._search.passage_words)
        vectors = passages.latent(*self._space)
        for rows, item_indices, cosines in self._close_pairs(vectors):
            columns = (
                passages.text[rows],
                passages.first_word[rows],
                item_indices,
                cosines,
            )
            yield from zip(*(column.tolist() for column in columns))

        for item_idx, nearby_rows in self._near_answers(words, passages):
            item_vectors = self._vectors[self._vectors_of[item_idx]]
            for start in range(0, len(nearby_rows), self._step):
                rows = nearby_rows[start : start + self._step]
                cosines = (vectors[rows] @ item_vectors.T).max(axis=1)
                text_idx = passages.text[rows]
                first_word = passages.first_word[rows]
                columns = text_idx, first_word, np.full(len(rows), item_idx), cosines
                yield from zip(*(column.tolist() for column in columns))

    def _verify(
        self, item_idx: int, text: np.ndarray, at: int
    ) -> tuple[bool, float, bool]:
        """Align an item with all words it could span while overlapping the window at `at`."""
        config = self._search
        words = _get_word_hashes(self._words, item_idx)
        start = max(at - len(words), 0)
        end = at + self._strides[item_idx] + config.passage_words + len(words)
        lcs_length = common_subsequence_length(
            self._places(item_idx), len(words), text[start:end].tolist()
        )

        answer = self._answer(item_idx)
        context = text[start : end + config.passage_words + len(answer)]
        answer_found = answer.tobytes() in context.tobytes()

        overlap = lcs_length / len(words)
        threshold = (
            config.min_overlap_with_answer if answer_found else config.min_overlap
        )
        return (
            lcs_length >= config.min_common_words and overlap >= threshold,
            overlap,
            answer_found,
        )

    def _places(self, item_idx: int) -> dict[int, int]:
        if item_idx not in self._known_places:
            position_masks = self._known_places[item_idx] = {}
            for pos, word in enumerate(
                _get_word_hashes(self._words, item_idx).tolist()
            ):
                position_masks[word] = position_masks.get(word, 0) | 1 << pos
        return self._known_places[item_idx]


def _sort_by_norm_desc(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort vectors by descending L2 norm, and the sorted norms."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    order = np.argsort(-norms)
    return order, norms[order]


def _get_word_hashes(words: Words, text: int) -> np.ndarray:
    return words.hashes[words.first[text] : words.first[text + 1]]
