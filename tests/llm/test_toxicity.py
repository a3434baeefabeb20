"""Tests for the toxicity classifier. All insults and sentences are synthetic test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from simmerpot.llm import toxicity_training
from simmerpot.llm.sentences import Sentences
from simmerpot.llm.string_kernel import DECAY, MAX_SKIPPED, POWER, Landmarks
from simmerpot.llm.toxicity import score_toxicity
from simmerpot.llm.toxicity_training import fit_on_sample, fit_toxicity
from tests.llm.corpus import documents, edge_case_rows, get_executed_plan, random_text
from tests.support import make_df

INSULTS = ["nincompoop", "dunderhead", "blockhead"]


def subsequence_weights(word: str) -> Counter:
    padded, weights = f"^{word}$", Counter()
    for indices in combinations(range(len(padded)), 3):
        if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
            weights["".join(padded[i] for i in indices)] += DECAY**skipped
    return weights


def test_kernel_counts_gapped_subsequences():
    def dot_product(left: str, right: str) -> float:
        right_weights = subsequence_weights(right)
        return sum(
            weight * right_weights[key]
            for key, weight in subsequence_weights(left).items()
        )

    words = ["banana", "bxanana", "a", "aaaaaa", "näh漢", "nab"]
    gram_matrix = np.array(
        [[dot_product(left, right) for right in words] for left in words]
    )
    cosines = gram_matrix / np.sqrt(
        np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )
    actual = Landmarks(words[:4]).kernel_times(words, np.eye(4))
    assert actual == pytest.approx(cosines[:, :4] ** POWER, abs=1e-5)


def test_sentence_splitting_preserves_all_words():
    texts = ["A, b.c! D\u200be", None, "w " * 3 + "word " * 40, "x" * 30]
    sentences = Sentences.of(pa.array(texts))
    words = sentences.words.to_pylist()
    assert words == ["a", "bc", "de", *"www", *["word"] * 40, "x" * 24, "x" * 6]
    assert sentences.counts.tolist() == [2, 1, 32, 11, 2]
    assert sentences.text.tolist() == [0, 0, 2, 2, 3]


def test_detects_obfuscated_insults_anywhere_in_text(spark):
    clean = [random_text(n, 9) for n in range(400)]
    toxic = [
        f"{random_text(-n, 4)} {INSULTS[n % 3]} {random_text((n, 1), 4)}"
        for n in range(1, 121)
    ]
    labels = [(n, int(n >= 400)) for n in range(520)] + [
        (None, 1),
        (9000, 1),
        (9001, None),
    ]
    model = fit_toxicity(
        documents(spark, [*enumerate(clean + toxic), *edge_case_rows()]),
        make_df(spark, labels + labels[:5], "doc_id bigint, toxic int"),
    )
    obfuscated = [
        "NINCOMPOOP",
        "nincomxpoop",
        "dundeerhead",
        "b.l.o.c.k-head",
        "b l o c k h e a d",
    ]
    texts = [f"what a big {word} you are" for word in obfuscated]
    texts.append(f"{random_text('long', 20_000)}. You blockhead. You dunderhead")
    rows = [*enumerate(texts), (100, "a walk around the block"), *edge_case_rows()]
    result = score_toxicity(documents(spark, rows), model)
    assert "Exchange" not in get_executed_plan(result)

    scored_rows = result.collect()
    assert len(scored_rows) == len(rows)
    assert {row.doc_id for row in scored_rows if row.predicted} == set(
        range(len(texts))
    )
    assert all(0 <= row.score <= 1 and row.row == "extra" for row in scored_rows)
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0}


def test_sentence_limit_can_be_lowered_raised_or_disabled(spark, monkeypatch):
    minimize = toxicity_training._minimize
    class_counts = []

    def minimize_spy(rows, labels, *args):
        class_counts.append((labels.sum(), (~labels).sum()))
        return minimize(rows, labels, *args)

    monkeypatch.setattr(toxicity_training, "_minimize", minimize_spy)
    clean = [f"w{n // 120} v{n % 120}" for n in range(13_000)]
    toxic = [f"{sentence} blockhead" for sentence in clean[:9_000]]
    docs = documents(spark, [(0, "\n".join(clean)), (1, "\n".join(toxic))])
    labels = make_df(spark, [(0, 0), (1, 1)], "doc_id bigint, toxic int")
    for limit in (100, 26_000, None):
        fit_toxicity(docs, labels, landmarks=8, sentences_per_kind=limit)
    lowered, raised, unlimited = class_counts[::2]
    assert lowered[0] == 100 and 50 <= lowered[1] <= 150
    assert raised == unlimited == (9_000, 13_000)


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(1, 0)], 0), ([(1, 0), (1, 1)], 1)]
)
def test_single_class_training_data_gives_constant_prediction(spark, labels, predicted):
    docs = documents(spark, [(1, "some words")])
    model = fit_toxicity(docs, make_df(spark, labels, "doc_id bigint, toxic int"))
    assert score_toxicity(docs, model).first().predicted == predicted


@pytest.mark.parametrize(
    "texts", [["same", "same"], ["...", "word"], ["word", "..."], [".", "."]]
)
def test_fit_handles_degenerate_samples(texts):
    model = fit_on_sample(pa.array(texts), np.array([True, False]), 0.5, 8)
    assert np.isfinite(model.link).all()
