"""Score texts for toxicity with a support vector machine (SVM) on a subsequence string kernel.

The kernel of two sentences is the sum of the string kernels of their words. The SVM uses a
Nyström approximation built from a few landmark words (Williams and Seeger, NIPS 2000). A
sentence's margin is therefore a sum over its words, and each task evaluates the kernel once per
distinct word. A logistic link converts a text's sentence margins into its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from simmerpot.functions.arrays import slice_by_size
from simmerpot.functions.columns import with_column_no_pushdown
from simmerpot.llm.rows import pack_row, unpack_row
from simmerpot.llm.sentences import Sentences
from simmerpot.llm.string_kernel import Landmarks
from simmerpot.llm.words import byte_lengths

_MAX_CACHED_WORDS = 1_000_000
_TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: landmark words, SVM weights and bias, and logistic link coefficients."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    link: np.ndarray


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level `score` in [0, 1] and a `predicted` label (1 if `score` >= 0.5).

    Texts that are null or contain no words score 0. Each input row, including duplicates, produces
    one output row, with no shuffle. Other columns are preserved unless an output column has the
    same name.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for texts in batches:
            chunks = slice_by_size(byte_lengths(texts), _TEXT_BYTES_PER_BATCH)
            yield pa.array(
                np.concatenate([[], *(scorer.scores(texts[chunk]) for chunk in chunks)])
            )

    scored = with_column_no_pushdown(
        docs.select(pack_row(docs), "text"), "score", score("text")
    )
    return unpack_row(
        scored, score=col("score"), predicted=(col("score") >= 0.5).cast("int")
    )


def pool_margins(
    sentences: Sentences, word_margins: np.ndarray, bias: float, num_texts: int
) -> np.ndarray:
    """Build per-text link features: intercept, max margin, positive margin sum, sentence count.

    The last two are log-scaled. The sentence count lets the link discount the occasional false
    positives expected in a long text.
    """
    margins = np.add.reduceat(word_margins, sentences.first[:-1], dtype=float) + bias
    margins = margins.clip(-1, 1)
    max_margins = np.full(num_texts, -1.0)
    np.maximum.at(max_margins, sentences.text, margins)
    positive_sums = np.bincount(sentences.text, np.maximum(margins, 0), num_texts)
    sentence_counts = np.bincount(sentences.text, minlength=num_texts)
    return np.column_stack(
        [
            np.ones(num_texts),
            max_margins,
            np.log1p(positive_sums),
            np.log1p(sentence_counts),
        ]
    )


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (1 + np.tanh(values / 2)) / 2


class _Scorer:
    """Per-task scorer that caches word margins across batches."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._landmarks = Landmarks(model.landmarks)
        self._words = pa.array([], pa.string())
        self._margins = np.zeros(0, np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        model = self._model
        sentences = Sentences.of(texts)
        num_cached = min(len(self._words), _MAX_CACHED_WORDS)
        encoded = pa.concat_arrays(
            [self._words[:num_cached], sentences.words]
        ).dictionary_encode()
        self._words = encoded.dictionary
        new_words = self._words[num_cached:].to_numpy(zero_copy_only=False)
        new_margins = self._landmarks.kernel_times(new_words, model.weights)
        self._margins = np.concatenate([self._margins[:num_cached], new_margins])

        word_margins = self._margins[encoded.indices.to_numpy()[num_cached:]]
        scores = logistic(
            pool_margins(sentences, word_margins, model.bias, len(texts)) @ model.link
        )
        return scores.round(6) * (np.bincount(sentences.text, minlength=len(texts)) > 0)
