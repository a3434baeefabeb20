import random
import re
from bisect import bisect_right
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from simmerpot.llm import suffix_dedup
from simmerpot.llm.suffix_dedup import remove_repeated_strings
from simmerpot.llm.suffix_sort import ByteStrings
from tests.llm.corpus import documents, edge_case_rows, random_text, mutate_text
from tests.support import collect_rows


def brute_force(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        retained = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results[
            doc_id,
            len(text),
            sum(removed_mask),
            sum(key for key, _ in groupby(removed_mask)),
            retained,
        ] += 1
    return results


def brute_force_passages(rows: list[tuple], length: int) -> Counter:
    word_matches = [
        list(re.finditer(rb"\S+", (text or "").encode().lower())) for _, text in rows
    ]
    tokenized_docs = [tuple(word[0] for word in words) for words in word_matches]
    windows = [
        [tokens[i : i + length] for i in range(len(tokens) - length + 1)]
        for tokens in tokenized_docs
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = Counter()
    for (doc_id, _), words, doc_windows in zip(rows, word_matches, windows):
        is_repeated = [False] * len(words)
        for i, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                is_repeated[i : i + length] = [True] * length
        runs = [
            list(run)
            for key, run in groupby(range(len(words)), is_repeated.__getitem__)
            if key
        ]
        passages = tuple(
            (words[run[0]].start(), words[run[-1]].end(), len(run)) for run in runs
        )
        results[doc_id, sum(is_repeated), passages] += 1
    return results


@settings(deadline=None)
@given(st.lists(st.text("\0ab", max_size=20).map(str.encode), min_size=1))
def test_multikey_quicksort_matches_builtin_sort(strings):
    assert [strings[i] for i in ByteStrings(strings).order()] == sorted(strings)


def test_removed_bytes_match_brute_force(spark):
    shared = random_text("shared", 200)
    base = random_text("base", 500, "aäb漢")
    texts = [
        f"1{shared[:400]}1",
        f"2{shared[:400]}2",
        f"3{shared[500:899]}3",
        shared[500:899],
    ]
    texts += [shared[900:1100], shared[1100:1300], shared[900:1300]]
    texts += ["a" * 400, "b" * 401, "xyz" * 3_000, base, mutate_text(base, 4, 0)]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = remove_repeated_strings(documents(spark, rows), suffixes_per_bucket=800)
    assert collect_rows(result.drop("spans")) == brute_force(rows, 400)


def test_repeated_passages_match_brute_force(spark):
    words = random_text("shared", 300, "aäb漢c").split()
    base = random_text("base", 500)
    at_threshold, below_threshold, within_doc = (
        " ".join(part) for part in (words[:51], words[60:110], words[200:260])
    )
    texts = [
        f"é {at_threshold} 1",
        "2\t" + at_threshold.replace(" ", "\r\n").replace("a", "A"),
    ]
    texts += [
        f"3 {below_threshold} 3",
        below_threshold,
        f"{within_doc} between {within_doc}",
    ]
    texts += [
        " ".join(part) for part in (words[120:150], words[150:180], words[120:180])
    ]
    texts += ["a " * 51, "b " * 52, "x y z " * 1_000, base, mutate_text(base, 8, 0)]
    # Whether a match on the frequent passage extends to 51 words depends on the surrounding words.
    rng = random.Random(1)
    frequent_passage = random_text("crowded", 42)
    contexts = [" ".join(rng.choices("pq", k=12)) for _ in range(600)]
    texts += [
        f"{contexts[n]} {frequent_passage} {contexts[-n - 1]}" for n in range(300)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]

    docs = documents(spark, rows)
    result = remove_repeated_strings(
        docs, suffixes_per_bucket=150, passage_words=51
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_repeated_words, tuple(row.passages)) for row in result
    )
    assert actual == brute_force_passages(rows, 51)
    assert Counter((*row[:4], row.kept) for row in result) == brute_force(rows, 400)


def test_buckets_are_balanced_without_collecting_sample_to_driver(spark, monkeypatch):
    suffixes = [(random_text(n, 60).encode(), n) for n in range(4_000)]
    salted = spark.createDataFrame(suffixes, "suffix binary, salt long")
    collected = []
    original_collect = type(salted).collect

    def spy_collect(df):
        collected.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(type(salted), "collect", spy_collect)
    anchoring = suffix_dedup._Anchoring(400, 256)
    splitters, split_prefixes = suffix_dedup._draw_splitters(
        salted, len(suffixes), 20, anchoring
    )
    bucket_sizes = Counter(bisect_right(splitters, suffix) for suffix in suffixes)
    assert len(collected) == len(splitters) < 30 and not split_prefixes
    assert max(bucket_sizes.values()) < 2 * len(suffixes) / 20


@pytest.mark.parametrize(
    "length, shared, passes", [(40, 26, 2), (400, 386, 2), (400, 420, 3)]
)
def test_frequent_passage_is_compared_across_buckets(
    spark, monkeypatch, length, shared, passes
):
    split_prefix_counts = []
    original_draw_splitters = suffix_dedup._draw_splitters

    def spy_draw_splitters(*args):
        splitters, split_prefixes = original_draw_splitters(*args)
        split_prefix_counts.append(len(split_prefixes))
        return splitters, split_prefixes

    monkeypatch.setattr(suffix_dedup, "_draw_splitters", spy_draw_splitters)
    rng = random.Random(1)
    passage = random_text("passage", 100)[:shared]
    # The surrounding characters determine how far a match extends and whether it is long enough.
    contexts = ["".join(rng.choices("ab", k=16)) for _ in range(600)]
    rows = [(n, contexts[n] + passage + contexts[-n - 1]) for n in range(300)]
    expected = brute_force(rows, length)
    assert len({removed for _, _, removed, _, _ in expected}) >= 5

    result = remove_repeated_strings(
        documents(spark, rows), length, suffixes_per_bucket=150
    )
    assert collect_rows(result.drop("spans")) == expected
    assert len(split_prefix_counts) == passes and all(split_prefix_counts[:-1])
