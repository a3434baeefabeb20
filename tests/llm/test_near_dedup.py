from collections import Counter

import pytest

from simmerpot.llm import similarity
from simmerpot.llm.near_dedup import (
    drop_near_duplicates,
    required_half_keys,
    cluster_near_duplicates,
)
from simmerpot.llm.similarity import Jaccard
from tests.llm.corpus import (
    documents,
    brute_force_components,
    edge_case_rows,
    random_text,
    mutate_text,
    shingles,
)
from tests.support import collect_rows

MEASURE = Jaccard(shingle_words=3, percent=85)


def brute_force(rows: list[tuple]) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(text, MEASURE.shingle_words) for _, text in rows]
    cluster_ids = (
        rows[index][0]
        for index in brute_force_components(shingle_sets, MEASURE.percent)
    )
    return Counter(
        (i, len(s), cluster_id, i == cluster_id)
        for (i, _), s, cluster_id in zip(rows, shingle_sets, cluster_ids)
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs in each verification call."""
    counts, original_verify = [], similarity._verified

    def spy_verify(pairs, *args):
        counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similarity, "_verified", spy_verify)
    return counts


def test_clusters_match_brute_force(spark, compared):
    base = random_text("base", 120)
    stream = random_text("stream", 400).split()
    texts = [mutate_text(base, 1 + n % 5, n) for n in range(60)]
    texts += [" ".join(stream[start : start + 100]) for start in range(0, 300, 7)]
    texts += ["One two", "ONE\ttwo", "one", "É", "é", "a b c", "a b c a b c a b"]
    # 17 of 20 shingles is exactly the 85% threshold, and 16 of 19 is just below it.
    for seed, total_words, prefix_words in (("at", 22, 19), ("below", 21, 18)):
        texts += [random_text(seed, total_words), random_text(seed, prefix_words)]
    rows = [
        (n * 37 % 211 - 50, text) for n, text in enumerate(texts)
    ] + edge_case_rows()
    assert collect_rows(
        cluster_near_duplicates(documents(spark, rows), MEASURE)
    ) == brute_force(rows)
    assert len(compared) == 3


def test_large_clusters_and_boilerplate_avoid_all_pairs_comparison(spark, compared):
    base = random_text("base", 150)
    boilerplate = random_text("boilerplate", 100)
    near_duplicates = [mutate_text(base, 1 + n % 4, n) for n in range(600)] + [base]
    distinct_texts = [f"{boilerplate} {random_text(n, 30)}" for n in range(600)]
    result = cluster_near_duplicates(
        documents(spark, list(enumerate(near_duplicates + distinct_texts))), MEASURE
    )
    retained_ids = {row.doc_id for row in result.filter("kept").collect()}
    assert retained_ids == {0, *range(601, 1201)}
    assert sum(compared) < 10 * 1201


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text("text", 200)
    rows = [
        (3, text),
        (2, mutate_text(text, 1, 0)),
        (2, mutate_text(text, 1, 0)),
        (5, ""),
        (6, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted((row.doc_id, row.kept) for row in deduplicated.collect()) == [
        (2, "extra"),
        (5, "extra"),
        (6, "extra"),
    ]


def test_required_half_keys_for_threshold():
    assert required_half_keys(0.85, 1e-5) == 16
    assert required_half_keys(1.0, 1e-5) == 2
