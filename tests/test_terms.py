"""Tests comparing term search and the operators built on it with brute-force results."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    lit,
    sequence,
)

from simmerpot.operators import similar_sets
from simmerpot.operators.enrich import filter_valid_durations
from simmerpot.operators.frequent_sets import frequent_term_sets
from simmerpot.operators.gram import gram_matrix
from simmerpot.operators.similar_sets import find_similar
from simmerpot.operators.term_reports import family_members
from simmerpot.operators.terms import with_term_ids
from simmerpot.plans.terms import easy_alternatives
from simmerpot.session import session_settings
from simmerpot.sources.scratch import Workspace
from simmerpot.sources.tables import read_recipes, read_terms
from tests.support import (
    assert_rows,
    make_df,
    read_table,
    make_recipes_df,
    make_table_df,
    make_terms_df,
    find_term_ids,
)

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
parametrize_sharding = pytest.mark.parametrize(
    "shard_chars", [1000, 1], ids=["whole", "in_shards"]
)


def jaccard(a: frozenset, b: frozenset) -> Fraction:
    return Fraction(len(a & b), len(a | b))


@parametrize_sharding
@pytest.mark.parametrize("whole_words", [False, True])
def test_term_search_matches_brute_force(spark, awkward_dir, shard_chars, whole_words):
    word_char = r"[\p{L}\p{M}\p{Nd}]" if whole_words else "(?!)"
    patterns = {
        row[
            "term_id"
        ]: f"(?<!{word_char}){regex.escape(row['term'].lower())}(?!{word_char})"
        for row in read_table(awkward_dir, "ingredient_terms")
        if row["term"] and "\n" not in row["term"]
    }
    expected = {
        row["recipe_id"]: sorted(
            term_id
            for term_id, pattern in patterns.items()
            if regex.search(pattern, (row["ingredients"] or "").lower())
        )
        for row in read_table(awkward_dir, "recipes")
    }

    recipes_df = read_recipes(spark, awkward_dir)
    terms_df = read_terms(spark, awkward_dir)
    with session_settings(spark, SMALL_BATCHES):
        tagged_df = with_term_ids(
            recipes_df, terms_df, whole_words=whole_words, shard_chars=shard_chars
        )
        assert dict(tagged_df.select("recipe_id", "term_ids").collect()) == expected


@parametrize_sharding
def test_empty_term_matches_all_non_null_text_when_enabled(spark, shard_chars):
    recipes_df = make_recipes_df(
        spark, *({"ingredients": text} for text in [None, "", "Salt"])
    )
    terms_df = make_terms_df(spark, "", "S", None)
    tagged_df = with_term_ids(
        recipes_df, terms_df, empty_matches_all=True, shard_chars=shard_chars
    )
    assert_rows(
        tagged_df.select("recipe_id", "term_ids"), (0, ()), (1, (0,)), (2, (0, 1))
    )


def test_long_terms_are_found_at_end_of_long_text(spark):
    recipes_df = make_recipes_df(
        spark, {"ingredients": "flour\n" * 5_000 + "x" * 500 + "y"}
    )
    tagged_df = with_term_ids(
        recipes_df, make_terms_df(spark, "x" * 400 + "y", "x" * 400 + "z", "xy")
    )
    assert_rows(tagged_df.select("term_ids"), ((0, 2),))
    assert "Exchange" not in tagged_df._jdf.queryExecution().executedPlan().toString()


def test_family_members_handles_deep_hierarchies_and_cycles(spark):
    depth = 130
    chain = [(i, None, i - 1) for i in range(depth)]
    cycle = [(-5, None, -6), (-6, None, -5), (-7, None, -5), (-8, None, -8)]
    members_df = family_members(make_table_df(spark, "ingredient_terms", chain + cycle))

    assert_rows(
        members_df.select("family_id", "term_id"),
        *(
            (ancestor, descendant)
            for ancestor in range(depth)
            for descendant in range(ancestor, depth)
        ),
        *(
            (ancestor, descendant)
            for ancestor in (-5, -6)
            for descendant in (-5, -6, -7)
        ),
        *[(-7, -7), (-8, -8)],
    )


@pytest.mark.parametrize("max_block_columns", [3, 1000])
def test_gram_matrix_matches_dense_product(spark, max_block_columns):
    matrix = np.random.default_rng(9).choice([0, 0, 0, 0, 1, 2], size=(90, 9))
    matrix[::10] = 0
    sparse_rows = [(np.flatnonzero(row) - 4, row[row > 0]) for row in matrix]
    df = make_df(spark, sparse_rows, "ids array<bigint>, values array<bigint>")

    expected = np.triu(matrix.T @ matrix)
    assert_rows(
        gram_matrix(df, "ids", "values", max_block_columns),
        *((i - 4, j - 4, expected[i, j]) for i, j in zip(*expected.nonzero())),
    )


@pytest.mark.parametrize("candidates_per_block", [20, 10_000])
def test_finds_frequent_itemsets_of_every_size(spark, candidates_per_block):
    rng, letters = Random(5), "abcdefgh"
    texts = ["".join(rng.sample(letters, rng.randint(0, 5))) for _ in range(150)]
    texts += ["abcdeh"] * 12 + [None] * 38
    support_counts = Counter(
        itemset
        for text in filter(None, texts)
        for size in range(1, len(text) + 1)
        for itemset in combinations(sorted(map(letters.index, text)), size)
    )

    recipes_df = make_recipes_df(spark, *({"ingredients": text} for text in texts))
    with session_settings(spark, SMALL_BATCHES):
        itemsets_df = frequent_term_sets(
            recipes_df,
            make_terms_df(spark, *letters),
            2,
            Fraction(6, 100),
            candidates_per_block,
        )
    assert_rows(
        itemsets_df, *(entry for entry in support_counts.items() if entry[1] >= 12)
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the candidate pair counts generated by a similarity search, before filtering."""
    pair_counts = []
    original_best_matches = similar_sets._best_matches

    def best_matches_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_best_matches(pairs_df, *args)

    monkeypatch.setattr(similar_sets, "_best_matches", best_matches_spy)
    return pair_counts


@pytest.mark.parametrize(
    ("threshold", "limit"),
    [(Fraction(3, 5), 0.6), (Fraction(1, 3), 1.5), (Fraction(1), 100)],
)
def test_every_query_set_with_similar_candidate_is_matched(spark, threshold, limit):
    rng, candidates, query_sets = Random(6), {}, {}
    for i in range(120):
        items = rng.sample(
            range(-150, 150), rng.choice([1, 2, 3, 4, 5, 8, 12, 22, 30, 45])
        )
        shared_items = rng.sample(items, rng.randint((len(items) + 1) // 2, len(items)))
        candidates[i] = frozenset(items)
        query_sets[-1 - i] = frozenset(
            shared_items + rng.sample(range(150), rng.randint(0, 3))
        )
    rows = [(i, list(items), i < 0) for i, items in (candidates | query_sets).items()]

    sets_df = make_df(spark, rows, "id bigint, items array<bigint>, seeks boolean")
    matches = find_similar(sets_df, threshold, limit).collect()

    assert sorted(row.id for row in matches) == sorted(
        i
        for i, query_set in query_sets.items()
        if any(
            jaccard(query_set, candidate) >= threshold
            for candidate in candidates.values()
        )
    )
    for i, match_id, similarity in matches:
        assert (
            similarity
            == float(jaccard(query_sets[i], candidates[match_id]))
            >= float(threshold)
        )


def test_near_duplicates_avoid_all_pairs_comparison(spark, compared):
    """The pair count stays bounded when all 20,000 query sets match all 20,000 candidates."""
    id_col = col("id")
    items = concat(sequence(lit(-10), lit(-1)), array(id_col % 199, id_col % 211 + 200))
    sets_df = spark.range(40_000).withColumns(
        {"items": items, "seeks": id_col < 20_000}
    )

    matches_df = find_similar(sets_df, Fraction(3, 5))
    assert_rows(matches_df.agg(count("*"), count_distinct("id")), (20_000, 20_000))
    assert sum(compared) < 10 * similar_sets.PAIRS_PER_MEMBER * 20_000


def test_sets_below_threshold_avoid_all_pairs_comparison(spark, compared):
    """All sets share 7 of their 10 items, but the similarity threshold requires 8."""
    unique_items = sequence(3 * col("id"), 3 * col("id") + 2)
    items = concat(sequence(lit(-7), lit(-1)), unique_items)
    sets_df = spark.range(40_000).withColumns(
        {"items": items, "seeks": col("id") < 20_000}
    )

    assert find_similar(sets_df, Fraction(3, 5)).isEmpty()
    assert sum(compared) <= 40_000


def assert_all_similar_found(
    spark, sets: list[frozenset], threshold: Fraction, **limits
) -> None:
    """Check matches against brute force. Even indices are query sets; odd indices are candidates."""
    data = [(i, list(items), i % 2 == 0) for i, items in enumerate(sets)]
    data = make_df(spark, data, "id bigint, items array<bigint>, seeks boolean")
    matches = find_similar(data.repartition(4), threshold, **limits).collect()

    numerator, denominator = threshold.as_integer_ratio()
    assert sorted(row.id for row in matches) == [
        2 * i
        for i, query_set in enumerate(sets[::2])
        if any(
            denominator * len(query_set & candidate)
            >= numerator * len(query_set | candidate)
            for candidate in sets[1::2]
        )
    ]
    for i, match_id, similarity in matches:
        assert match_id % 2 == 1
        assert similarity == float(jaccard(sets[i], sets[match_id])) >= float(threshold)


def test_large_buckets_do_not_inflate_materialized_row_count(spark, monkeypatch):
    """Each set is assigned to 3 buckets, which are large because item cardinality is low."""
    rng = Random(3)
    row_counts = []
    original_store = Workspace.store

    def store_spy(workspace, df):
        stored_df = original_store(workspace, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_spy)
    sets = [frozenset(rng.sample(range(30), 10)) for _ in range(4_000)]
    assert_all_similar_found(spark, sets, Fraction(3, 5))
    assert sum(row_counts) < 5 * len(sets)


@pytest.mark.parametrize(
    ("threshold", "items_per_task"),
    [
        (Fraction(3, 5), 0),
        (Fraction(3, 5), 300),
        (Fraction(1, 3), 300),
        (Fraction(1), 10_000),
    ],
)
def test_no_matches_are_lost_when_buckets_exceed_task_limit(
    spark, threshold, items_per_task
):
    rng = Random(4)
    sizes = rng.choices([1, 2, 3, 5, 8, 12, 20], k=400)
    sets = [frozenset(rng.sample(range(-25, 25), size)) for size in sizes]
    assert_all_similar_found(
        spark, sets, threshold, pairs_per_member=1.5, items_per_task=items_per_task
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_easy_alternatives_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    terms = read_table(data_dir, "ingredient_terms")
    sets_by_difficulty = {"easy": {}, "medium": {}, "hard": {}}
    for row in filter_valid_durations(read_recipes(spark, data_dir)).collect():
        if term_ids := find_term_ids(row.ingredients, terms):
            sets_by_difficulty[row.difficulty][row.recipe_id] = term_ids
    easy_sets = sets_by_difficulty["easy"]
    hard_sets = sets_by_difficulty["hard"]

    matches = easy_alternatives(spark, data_dir).collect()

    assert sorted(row.recipe_id for row in matches) == sorted(
        i
        for i, hard_set in hard_sets.items()
        if any(
            5 * len(hard_set & easy_set) >= 3 * len(hard_set | easy_set)
            for easy_set in easy_sets.values()
        )
    )
    for recipe_id, alternative_id, similarity in matches:
        assert (
            similarity
            == float(jaccard(hard_sets[recipe_id], easy_sets[alternative_id]))
            >= 0.6
        )
