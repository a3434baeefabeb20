import math
import random
import weakref
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from simmerpot.llm import decontamination
from simmerpot.llm.decontamination import (
    ContaminationConfig,
    common_subsequence_length,
    flag_contamination,
)
from simmerpot.llm.latent_space import NUM_TERMS, Passages
from simmerpot.llm.words import tokenize_normalized
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
    mutate_text,
)
from tests.support import make_df, read_table


def longest_common_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_symbol in left:
        previous = lengths[:]
        for i, right_symbol in enumerate(right):
            lengths[i + 1] = (
                previous[i] + 1
                if left_symbol == right_symbol
                else max(previous[i + 1], lengths[i])
            )
    return lengths[-1]


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 5)))
def test_bit_parallel_lcs_matches_reference(left, right):
    position_masks = {
        symbol: sum(1 << i for i, value in enumerate(left) if value == symbol)
        for symbol in left
    }
    assert common_subsequence_length(
        position_masks, len(left), right
    ) == longest_common_length(left, right)


@pytest.mark.parametrize(
    "texts", [[None, ""], ["a", None, random_text(1, 9_000, "ab"), "b c " * 700]]
)
def test_transposed_product_matches_reference(texts):
    passages = Passages.of(tokenize_normalized(pa.array(texts, pa.string())), 24)
    matrix = (
        np.random.default_rng(0)
        .integers(-9, 9, (len(passages.text), 3))
        .astype(np.float32)
    )
    expected = np.zeros((NUM_TERMS, 3))
    np.add.at(expected, passages.terms(), matrix[:, None])

    terms, sums = passages.transposed_times(matrix)
    assert np.array_equal(terms, np.unique(passages.terms()))
    assert np.array_equal(sums, expected[terms])


@pytest.mark.parametrize(
    "texts", [[None, ""], ["a", None, random_text(1, 9_000, "ab"), "b " * 700]]
)
def test_latent_vectors_match_reference(texts):
    passages = Passages.of(tokenize_normalized(pa.array(texts, pa.string())), 24)
    rng = np.random.default_rng(0)
    idf = rng.integers(1, 9, NUM_TERMS).astype(np.float32)
    projection = rng.integers(-9, 9, (NUM_TERMS, 3)).astype(np.float32)

    for vector, first_block in zip(
        passages.latent(idf, projection), passages.first_block, strict=True
    ):
        terms, counts = np.unique(
            passages.blocks[first_block : first_block + 2], return_counts=True
        )
        expected = counts @ projection[terms] / np.linalg.norm(counts * idf[terms])
        assert vector == pytest.approx(expected)


def test_fit_scans_corpus_once_for_size_and_once_for_tokens(spark):
    context = spark.sparkContext
    rows_read = context.accumulator(0)
    persisted_before = set(context._jsc.getPersistentRDDs())

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [(n, random_text(n, 100)) for n in range(30)])
    items = make_df(
        spark, [(1, random_text("item", 40))], "item_id bigint, text string"
    )
    decontamination._fit_latent_space(
        docs.mapInArrow(count_rows, docs.schema), items, ContaminationConfig()
    )
    assert rows_read.value == 2 * 30
    assert set(context._jsc.getPersistentRDDs()) <= persisted_before


@pytest.mark.parametrize(
    "texts", [[], [None, "?"], [None, "a a", random_text(1, 60_000, "abc"), "a b"]]
)
def test_idf_counts_all_corpus_passages_and_excludes_benchmark_items(spark, texts):
    items = make_df(
        spark, [(1, random_text("item", 40, "abcd"))], "item_id bigint, text string"
    )
    idf, _ = decontamination._fit_latent_space(
        documents(spark, [*enumerate(texts)]), items, ContaminationConfig()
    )

    passages = Passages.of(
        tokenize_normalized(pa.array(texts, pa.string())), 24
    ).terms()
    counts = np.zeros(NUM_TERMS)
    for terms in passages:
        counts[np.unique(terms)] += 1
    assert idf[0] == 0
    assert np.allclose(idf[1:], np.log1p((len(passages) + 1) / (counts[1:] + 1)))


@pytest.mark.parametrize(
    "min_cosine, most_computed", [(0.401, 0.4), (0.151, 0.9), (-1, 1)]
)
def test_prunes_only_pairs_below_cosine_threshold(min_cosine, most_computed):
    pair_counts = []

    class CountingArray(np.ndarray):
        def __rmatmul__(self, other):
            pair_counts.append(len(other) * self.shape[1])
            return other @ np.asarray(self)

    # Each text is one passage. The latent space captures a varying fraction of each item.
    items = [random_text(("item", n), 24) for n in range(40)]
    texts = [mutate_text(items[n % 40], n % 25, n) for n in range(200)]
    texts += [random_text(n, 24) for n in range(1_800)]
    space = np.ones(NUM_TERMS, np.float32), np.zeros(
        (NUM_TERMS, len(items)), np.float32
    )
    item_passages = Passages.of(tokenize_normalized(pa.array(items)), 24)
    for n, terms in enumerate(item_passages.terms()):
        space[1][terms[: 1 + n % 24], n] = (1 + n % 24) ** -0.5
    words = tokenize_normalized(pa.array(texts))
    item_vectors = item_passages.latent(*space)
    cosines = (
        Passages.of(words, 24).latent(*space)
        @ item_vectors.T
        / np.square(item_vectors).sum(axis=1)
    )

    block = [(n, item, "absent") for n, item in enumerate(items)]
    index = decontamination._ItemIndex(
        block, space, ContaminationConfig(min_cosine=min_cosine)
    )
    index._vectors = index._vectors.view(CountingArray)
    candidates = {
        (text, item): cosine for text, _, item, cosine in index._candidates(words)
    }

    similar_pairs = zip(*np.nonzero(cosines >= min_cosine))
    assert candidates and candidates == pytest.approx(
        {pair: cosines[pair] for pair in similar_pairs}, abs=1e-5
    )
    assert 0 < sum(pair_counts) <= most_computed * cosines.size


def test_latent_space_captures_every_document_of_large_corpus(spark):
    """Each document has 3,500 passages on a unique topic, and the rank is high enough for all topics."""
    topics = [f"{random_text(('topic', n), 12)} " for n in range(20)]
    config = ContaminationConfig()
    docs = documents(spark, [(n, topic * 3_501) for n, topic in enumerate(topics)])
    items = make_df(
        spark, [(1, random_text("item", 40))], "item_id bigint, text string"
    )

    idf, projection = decontamination._fit_latent_space(docs, items, config)

    passages = Passages.of(tokenize_normalized(pa.array(topics)), config.passage_words)
    norms = np.linalg.norm(passages.latent(idf, projection), axis=1)
    assert norms.tolist() == pytest.approx([1] * len(topics), abs=0.01)


@pytest.mark.parametrize("block_chars", [4_000_000, 500])
def test_copies_and_paraphrases_are_flagged(spark, block_chars):
    questions = [random_text(("item", n), 40) for n in range(4)]
    items = [(n, text, f"answer {n}") for n, text in enumerate(questions)]
    items += [
        (None, None, None),
        (8, "", "x"),
        (9, "?!", None),
        (0, questions[0], "answer 0"),
    ]
    partial_question = " ".join(
        word for n, word in enumerate(questions[2].split()) if n % 5 < 3
    )
    texts = [
        f"{random_text('long', 20_000)} “{questions[0].upper()}”",
        f"{random_text('a', 33)} {mutate_text(questions[1], 8, 0)} {random_text('b', 70)}",
        f"{random_text('c', 30)} {partial_question}. Answer: 2. {random_text('d', 30)}",
        f"{random_text('e', 30)} {partial_question}. Answer: 7. {random_text('f', 30)}",
        " ".join(reversed(questions[3].split())),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = flag_contamination(
        documents(spark, rows),
        make_df(spark, items, "item_id bigint, text string, answer string"),
        ContaminationConfig(block_chars=block_chars),
    )
    assert "Exchange" not in get_executed_plan(result)
    result_rows = result.collect()
    assert len(result_rows) == len(rows) and {row.match for row in result_rows} == {
        "extra"
    }
    flagged = {
        row.doc_id: (row.item_id, row.overlap)
        for row in result_rows
        if row.contaminated
    }
    assert flagged == {0: (0, 1.0), 1: (1, 0.8), 2: (2, 0.6)}
    assert {(row.item_id, row.overlap) for row in result_rows if not row.text} == {
        (None, 0)
    }


def test_multiple_blocks_leave_one_corpus_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"), "simmerpot")
    items = [(n, random_text(("item", n), 40)) for n in range(5)]
    paths_before = set(checkpoint_dir.glob("*"))
    result = flag_contamination(
        documents(spark, items),
        make_df(spark, items, "item_id bigint, text string"),
        ContaminationConfig(block_chars=1),
    )
    flagged = result.filter("contaminated").select("doc_id", "item_id")
    assert sorted(flagged.collect()) == [(n, n) for n in range(5)]
    assert len(set(checkpoint_dir.glob("*")) - paths_before) == 1


def test_item_index_is_freed_without_garbage_collection():
    item = random_text("item", 40)
    space = (np.ones(NUM_TERMS), np.ones((NUM_TERMS, 2)))
    index = decontamination._ItemIndex([(1, item, None)], space, ContaminationConfig())
    assert index.best_matches(pa.array([item]))[0][:2] == (True, 1.0)
    index_ref = weakref.ref(index)
    del index
    assert index_ref() is None


def test_latent_search_recall_is_close_to_exhaustive_alignment(spark, sample_dir):
    items = read_table(sample_dir.replace("sf0.01", "sf0.1"), "benchmark")
    tokenized_docs = [
        doc["text"].split() for doc in read_table(sample_dir, "documents")
    ]
    rows = []
    for item, doc_words in zip(items, tokenized_docs):
        mutated = mutate_text(
            item["text"], len(item["text"].split()) // 4, item["item_id"]
        )
        rows.append(
            (item["item_id"], " ".join([*doc_words[:29], mutated, *doc_words[29:90]]))
        )
    # Each row contains three quarters of an item in order, so exhaustive alignment would flag it.
    result = flag_contamination(
        documents(spark, rows), make_df(spark, items, "item_id bigint, text string")
    )
    assert len(items) > ContaminationConfig().rank
    assert result.filter("contaminated").count() >= 0.98 * len(rows)


@pytest.mark.parametrize("has_answers", [False, True])
def test_half_overlap_with_answer_is_always_flagged(spark, sample_dir, has_answers):
    benchmark = read_table(sample_dir.replace("sf0.01", "sf0.1"), "benchmark")
    tokenized_docs = [
        doc["text"].split() for doc in read_table(sample_dir, "documents")
    ]
    vocabulary = sorted(
        {word for doc_words in tokenized_docs for word in doc_words if word.isalpha()}
    )
    rng, items, rows = random.Random(0), [], []
    # The answers and paraphrases are synthetic.
    for n, (item, doc_words) in enumerate(zip(benchmark, tokenized_docs)):
        words = item["text"].split()
        answer = random_text(("answer", n % 50), 1 + n % 3)
        num_changes = len(words) - math.ceil(len(words) * (50 + 5 * (n % 4)) / 100)
        for position in rng.sample(range(len(words) - 5), num_changes):
            words[position] = rng.choice(vocabulary)
        solution = [random_text(n, n % 20), answer] if has_answers else []
        items.append((n, item["text"], answer if has_answers else None))
        rows.append(
            (n, " ".join([*doc_words[: n % 40], *words, *solution, *doc_words[40:90]]))
        )
    result = flag_contamination(
        documents(spark, rows),
        make_df(spark, items, "item_id bigint, text string, answer string"),
    )
    assert result.filter("contaminated and answer_found").count() == len(rows)


def test_answer_alone_is_not_flagged_and_never_matches_across_documents(spark):
    rows = [(n, f"two {random_text(n, 30)} forty") for n in range(40)]
    rows += [
        (n, f"{random_text(n, 60 + n)} forty two {random_text(-n, 99)}")
        for n in range(40, 80)
    ]
    item = (1, random_text("item", 40), "forty two")
    items = make_df(spark, [item], "item_id bigint, text string, answer string")
    result = flag_contamination(documents(spark, rows), items)
    matched = result.filter("item_id is not null").select(
        "doc_id", "answer_found", "contaminated"
    )
    assert sorted(matched.collect()) == [(n, True, False) for n in range(40, 80)]


def test_very_long_item_is_flagged(spark):
    item = random_text("book", 20_000)
    docs = documents(
        spark, [(1, f"{random_text('preface', 99)} {mutate_text(item, 2_000, 0)}")]
    )
    result = flag_contamination(
        docs, make_df(spark, [(None, item)], "item_id bigint, text string")
    )
    assert result.select("contaminated", "item_id", "overlap").first() == (
        True,
        -1,
        0.9,
    )


def test_empty_benchmark_flags_nothing(spark):
    empty_benchmark = make_df(spark, [], "item_id bigint, text string")
    assert (
        not flag_contamination(documents(spark, [(1, "text")]), empty_benchmark)
        .first()
        .contaminated
    )
