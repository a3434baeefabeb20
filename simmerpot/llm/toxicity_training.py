"""Fit a `ToxicityModel` on a bounded sample of labelled texts.

The SVM trains on sentences, so document labels are propagated to the sentence level. Every sentence
of a clean text is clean. A sentence of a toxic text is toxic if it contains a cue: a word that
distinguishes toxic texts from clean ones. The cues and the clean words most similar to them are
used as landmarks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, octet_length, xxhash64

from simmerpot.functions.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from simmerpot.llm.rows import hash_sample_filter
from simmerpot.llm.sentences import Sentences
from simmerpot.llm.string_kernel import Landmarks
from simmerpot.llm.toxicity import ToxicityModel, logistic, pool_margins

SENTENCES_PER_KIND = 8_000

_CUES_PER_TEXT = 3
_VOTES_PER_OBFUSCATION = 4
_MAX_OBFUSCATIONS_PER_CUE = 20
_FEATURE_STEPS = 8
_SLACK_COST = 5.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    landmarks: int = 320,
    texts_per_class: int = 2_500,
    bytes_per_class: int = 8_000_000,
    sentences_per_kind: int | None = SENTENCES_PER_KIND,
) -> ToxicityModel:
    """Train on the `docs` (sentences or longer texts) that `labels` marks as `toxic` 1 or 0.

    Documents are sampled by a hash of `doc_id`. Each class is limited to `texts_per_class` whole
    texts and `bytes_per_class` bytes, which bounds the data broadcast and collected.

    The SVM trains on at most `sentences_per_kind` toxic sentences, the same number of hard
    negatives, and half as many random negatives. This bounds the feature matrix, which has one row
    per sentence. Pass `None` to train on all labelled sentences in the sample.

    Rows with a null id, label or text are ignored. An id with conflicting labels counts as toxic.
    If only one class is present, the model always predicts it; with no labels, it predicts clean.
    """
    if sentences_per_kind is not None and sentences_per_kind < 1:
        raise ValueError(
            "sentences_per_kind must be positive, or None for all sentences"
        )
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    sample = _collect_sample(
        docs, doc_labels, class_counts, texts_per_class, bytes_per_class
    )
    toxic = sample["toxic"].to_numpy()
    if toxic.all() or not toxic.any():
        constant_link = np.array([9.0 if toxic.any() else -9.0, 0, 0, 0])
        return ToxicityModel([], np.zeros(0), -1.0, constant_link)
    toxic_fraction = class_counts[True] / (class_counts[True] + class_counts[False])
    texts = sample["text"].combine_chunks()
    return fit_on_sample(texts, toxic, toxic_fraction, landmarks, sentences_per_kind)


def fit_on_sample(
    texts: pa.Array,
    toxic: np.ndarray,
    share: float,
    count: int,
    sentences_per_kind: int | None = SENTENCES_PER_KIND,
) -> ToxicityModel:
    """Fit `count` landmarks on a two-class sample. `share` is the corpus-wide toxic fraction."""
    sample = _Sample(texts, toxic)
    # Arrow's pool would otherwise retain the memory used for splitting, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    cues, votes = sample.cues(count // 2)
    cue_similarity = sample.nearness_to(cues)
    similar_words = _top_k_indices(
        cue_similarity * np.log1p(sample.clean_uses), count, without=cues
    )
    landmarks = Landmarks(
        sample.vocabulary[np.concatenate([cues, similar_words])[:count]]
    )

    identity = np.eye(len(landmarks.words))
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.kernel_times(landmarks.words, identity)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    positives, negatives = sample.labelled_sentences(
        cues, cue_similarity, sentences_per_kind
    )
    obfuscations = _generate_obfuscations(landmarks, votes)
    chunks = np.array_split(np.concatenate([positives, negatives]), _FEATURE_STEPS)
    sentence_features = (
        sample.features(chunk, landmarks, whitening) for chunk in chunks
    )
    features = np.vstack(
        [landmarks.kernel_times(obfuscations, whitening), *sentence_features]
    )
    is_toxic = np.arange(len(features)) < len(obfuscations) + len(positives)
    design_matrix = np.column_stack([np.ones(len(features), np.float32), features])
    svm_coefs = _minimize(
        design_matrix, is_toxic, np.full(len(features), _SLACK_COST), _squared_hinge
    )
    weights = whitening @ svm_coefs[1:]
    bias = float(svm_coefs[0])

    word_margins = landmarks.kernel_times(sample.vocabulary, weights)[sample.words]
    pooled = pool_margins(sample.sentences, word_margins, bias, len(texts))
    costs = _SLACK_COST * np.where(
        toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean())
    )
    return ToxicityModel(
        landmarks.words, weights, bias, _minimize(pooled, toxic, costs, _log_loss)
    )


def _collect_sample(
    docs: DataFrame,
    doc_labels: DataFrame,
    class_counts: dict[bool, int],
    count: int,
    max_bytes: int,
) -> pa.Table:
    def sample_class(toxic: bool) -> DataFrame:
        hashed = doc_labels.withColumn("draw", xxhash64("doc_id")).filter(
            col("toxic") == toxic
        )
        sampled = hashed.filter(
            hash_sample_filter(col("draw"), count, class_counts.get(toxic, 0))
        )
        return sampled.orderBy("draw").limit(count)

    byte_length = octet_length("text")
    texts = docs.select("doc_id", "text").filter(byte_length.between(1, max_bytes))
    sampled_docs = texts.join(
        broadcast(sample_class(True).union(sample_class(False))), "doc_id"
    ).distinct()
    class_window = Window.partitionBy("toxic").orderBy("draw", "text")
    cumulative = sampled_docs.withColumn("bytes", F.sum(byte_length).over(class_window))
    sample = (
        cumulative.filter(col("bytes") <= max_bytes)
        .select("toxic", "bytes", "text")
        .toArrow()
    )
    return sample.sort_by([("toxic", "ascending"), ("bytes", "ascending")])


class _Sample:
    """Sentences of the training sample, deduplicated across texts."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray) -> None:
        self.sentences = sentences = Sentences.of(texts)
        encoded = sentences.words.dictionary_encode()
        self.vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.words = encoded.indices.to_numpy()

        sentence_strings = pc.binary_join(
            pa.ListArray.from_arrays(sentences.first, sentences.words), " "
        )
        sentence_codes = sentence_strings.dictionary_encode().indices.to_numpy()
        first_indices = np.unique(sentence_codes, return_index=True)[1]
        in_clean_text = np.bincount(sentence_codes, ~toxic[sentences.text]) > 0
        self._clean = first_indices[in_clean_text]
        self._suspect = first_indices[~in_clean_text]

        self._toxic_texts, self._toxic_words = self._uses(self._suspect)
        self.clean_uses = np.bincount(
            self._uses(self._clean)[1], minlength=len(self.vocabulary)
        )

    def cues(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top cues and their votes. Toxic texts vote for their top words by log odds."""
        toxic_counts = np.bincount(self._toxic_words, minlength=len(self.vocabulary))
        prior_odds = (toxic_counts.sum() + 1) / (self.clean_uses.sum() + 1)
        log_odds = np.log((toxic_counts + 1) / (prior_odds * self.clean_uses + 1))
        ranked = self._toxic_words[
            np.lexsort([-log_odds[self._toxic_words], self._toxic_texts])
        ]
        top_words = ranked[
            concat_ranges(0, np.bincount(self._toxic_texts)) < _CUES_PER_TEXT
        ]
        votes = np.bincount(top_words, minlength=len(self.vocabulary))
        cues = _top_k_indices(votes * log_odds, count)
        return cues, votes[cues]

    def nearness_to(self, cues: np.ndarray) -> np.ndarray:
        """Return each word's maximum kernel similarity to any cue."""
        cue_similarity = np.zeros(len(self.vocabulary))
        for indices, values in Landmarks(self.vocabulary[cues]).kernel(self.vocabulary):
            cue_similarity[indices] = values.max(axis=1, initial=0)
        return cue_similarity

    def labelled_sentences(
        self, cues: np.ndarray, cue_similarity: np.ndarray, limit: int | None
    ) -> tuple:
        """Select positive sentences, and a mix of hard (most cue-like) and random negatives."""
        starts = self.sentences.first[:-1]
        permute = np.random.default_rng(0).permutation
        has_cue = np.maximum.reduceat(np.isin(self.words, cues), starts)
        positives = permute(self._suspect[has_cue[self._suspect]])
        if limit is None:
            return positives, self._clean
        max_similarity = np.maximum.reduceat(cue_similarity[self.words], starts)
        hard_negatives = self._clean[_top_k_indices(max_similarity[self._clean], limit)]
        return positives[:limit], np.union1d(
            hard_negatives, permute(self._clean)[: limit // 2]
        )

    def features(
        self, indices: np.ndarray, landmarks: Landmarks, projection: np.ndarray
    ) -> np.ndarray:
        """Compute Nyström features for the given sentences by summing their word features."""
        counts = self.sentences.counts[indices]
        word_ids, inverse = np.unique(self._words_of(indices), return_inverse=True)
        word_features = landmarks.kernel_times(self.vocabulary[word_ids], projection)
        starts = counts_to_offsets(counts)
        sums = np.zeros((len(indices), projection.shape[1]), np.float32)
        for position in range(counts.max(initial=0)):
            active = np.flatnonzero(counts > position)
            sums[active] += word_features[inverse[starts[active] + position]]
        return sums

    def _words_of(self, indices: np.ndarray) -> np.ndarray:
        return self.words[
            concat_ranges(self.sentences.first[indices], self.sentences.counts[indices])
        ]

    def _uses(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, word) pairs in the given sentences, sorted by text."""
        text_ids = self.sentences.text[indices][
            counts_to_segment_ids(self.sentences.counts[indices])
        ]
        pairs = np.sort(text_ids << 32 | self._words_of(indices))
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return pairs >> 32, pairs & 0xFFFFFFFF


def _top_k_indices(
    values: np.ndarray, count: int, without: np.ndarray | tuple = ()
) -> np.ndarray:
    """Return the indices of the `count` largest positive values, skipping indices in `without`."""
    order = np.argsort(-values, kind="stable")
    return order[(values[order] > 0) & ~np.isin(order, without)][:count]


def _generate_obfuscations(landmarks: Landmarks, votes: np.ndarray) -> list[str]:
    """Augment the toxic examples by inserting a random letter into cues with enough votes.

    A variant is dropped if a clean word is comparably similar to its cue, since a single letter
    can then change the meaning.
    """
    num_cues = len(votes)
    rng = np.random.default_rng(0)
    identity = np.eye(len(landmarks.words))[:, :num_cues]
    clean_similarity = landmarks.kernel_times(landmarks.words[num_cues:], identity).max(
        axis=0, initial=0
    )
    letters = sorted(set("".join(landmarks.words)))
    cue_indices = counts_to_segment_ids(
        np.minimum(votes // _VOTES_PER_OBFUSCATION, _MAX_OBFUSCATIONS_PER_CUE)
    )
    obfuscations = []
    for word in (landmarks.words[cue_index] for cue_index in cue_indices):
        position = rng.integers(1, max(len(word), 2))
        obfuscations.append(
            word[:position] + letters[rng.integers(len(letters))] + word[position:]
        )
    similarity = landmarks.kernel_times(obfuscations, identity)[
        np.arange(len(cue_indices)), cue_indices
    ]
    return [
        word
        for word, is_safe in zip(
            obfuscations, similarity > 2 * clean_similarity[cue_indices]
        )
        if is_safe
    ]


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def _log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = logistic(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _minimize(
    rows: np.ndarray, labels: np.ndarray, costs: np.ndarray, loss: Callable
) -> np.ndarray:
    """Minimize a weighted, L2-regularized loss with Newton's method.

    `loss` returns its value and first two derivatives. The penalty is half the squared norm of the
    weights. The first column of `rows` is the intercept, which is only weakly regularized.
    """
    signs = np.where(labels, 1.0, -1.0)
    penalty = np.concatenate([[1e-3], np.ones(rows.shape[1] - 1)])

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, slope, curvature = loss(signs * (rows @ weights.astype(rows.dtype)))
        return (
            costs @ value + penalty @ weights**2 / 2,
            costs * signs * slope,
            costs * curvature,
        )

    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        objective, slopes, curvatures = evaluate(weights)
        scaled_rows = rows[curvatures > 0] * np.sqrt(
            curvatures[curvatures > 0, None], dtype=rows.dtype
        )
        gradient = slopes.astype(rows.dtype) @ rows + penalty * weights
        step = np.linalg.solve(scaled_rows.T @ scaled_rows + np.diag(penalty), gradient)
        while evaluate(weights - step)[0] > objective and np.abs(step).max() > 1e-6:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights
