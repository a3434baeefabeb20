"""Test models against held-out rows, closed-form solutions or synthetic data of known structure."""

from random import Random
from statistics import fmean, median, mode

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, lit, lower, pmod, xxhash64

from simmerpot.learning.dish_kinds import cluster_by_terms
from simmerpot.learning.food_names import extract_food_names, propose_terms
from simmerpot.learning.from_words import impute_cook_times, predict_difficulties
from simmerpot.learning.substitutes import learn_substitutes
from simmerpot.learning.time_effects import estimate_time_effects
from simmerpot.operators.enrich import filter_valid_durations
from simmerpot.plans import models
from simmerpot.sources.tables import read_recipes, read_terms
from tests.support import (
    assert_rows,
    read_table,
    make_recipes_df,
    collect_rows,
    make_table_df,
    make_terms_df,
    find_term_ids,
)


def split(rows, split_name: str) -> list:
    return [row for row in rows if row.data_split == split_name]


def term_matrix(texts: list, terms: list[dict], term_ids: list[int]) -> np.ndarray:
    term_sets = (find_term_ids(text, terms) for text in texts)
    return np.array(
        [[i in term_set for i in term_ids] for term_set in term_sets], float
    )


def make_recipe(name, cook, published=None, ingredients=None) -> dict:
    durations = {"cooktime": cook, "preptime": "PT"}
    return {
        "name": name,
        "ingredients": ingredients,
        "datepublished": published,
        **durations,
    }


def test_predicted_difficulty_beats_majority_class_baseline(spark, sample_dir):
    rows = models.predict_difficulty(spark, sample_dir).collect()
    majority_class = mode(row.difficulty for row in split(rows, "train"))
    test = split(rows, "test")

    assert len(rows) == len(read_table(sample_dir, "recipes"))
    assert {row.predicted_difficulty for row in rows} == {"easy", "medium", "hard"}
    accuracy = fmean(row.predicted_difficulty == row.difficulty for row in test)
    assert accuracy >= fmean(row.difficulty == majority_class for row in test) + 0.25


def test_logistic_regression_beats_default_classifier(spark, sample_dir):
    def count_correct(classifier) -> int:
        df = predict_difficulties(
            read_recipes(spark, sample_dir), classifier=classifier
        )
        return df.filter(
            "data_split = 'test' AND predicted_difficulty = difficulty"
        ).count()

    assert count_correct(LogisticRegression(maxIter=5, regParam=0.01)) > count_correct(
        None
    )


def test_imputed_cook_time_beats_median_baseline(spark, sample_dir):
    rows = models.impute_cook_time(spark, sample_dir).collect()
    baseline = median(row.cook_minutes for row in split(rows, "train"))
    test = split(rows, "test")

    for _, _, observed, predicted, imputed in rows:
        assert 0 <= predicted <= 1439
        assert imputed == (predicted if observed is None else observed)
    mae = fmean(abs(row.predicted_minutes - row.cook_minutes) for row in test)
    assert mae <= 0.8 * fmean(abs(baseline - row.cook_minutes) for row in test)


def test_models_learn_rare_word_in_one_of_2000_recipes(spark):
    common = [make_recipe("Toast", "PT5M")] * 3_997 + [
        make_recipe("Stew", "PT2H")
    ] * 2_000
    recipes = make_recipes_df(spark, *common, *[make_recipe("Cassoulet", "PT8H")] * 3)
    is_rare = col("recipe_id") == 5_999
    assert (
        predict_difficulties(recipes).filter(is_rare).first().predicted_difficulty
        == "hard"
    )
    assert impute_cook_times(recipes).filter(is_rare).first().predicted_minutes > 300


def test_models_fit_only_on_training_split(spark):
    recipes = make_recipes_df(
        spark,
        *[make_recipe("Stew", "PT3H", "2022-12-31"), make_recipe("Soup", "PT40M")] * 5,
        *[
            make_recipe("Stew", "PT1M", "2023"),
            make_recipe("stew", "PT1M", "2024-99", ingredients=""),
        ]
        * 20,
        make_recipe("Soup", "junk", "2023-01-01"),
    )

    assert_rows(
        predict_difficulties(recipes).drop("recipe_id").distinct(),
        ("train", "hard", "hard"),
        ("train", "medium", "medium"),
        ("test", "easy", "hard"),
        ("unlabelled", None, "medium"),
    )
    imputed = dict(
        impute_cook_times(recipes).select("cook_minutes", "predicted_minutes").collect()
    )
    assert imputed == pytest.approx({180: 180, 1: 180, 40: 40, None: 40}, rel=0.05)


@pytest.mark.parametrize(
    ("cook", "band", "minutes"),
    [("junk", "medium", 0), ("PT2H", "hard", 120)],
    ids=["none", "one"],
)
def test_models_handle_empty_training_set_or_single_row_without_text(
    spark, cook, band, minutes
):
    recipes = make_recipes_df(spark, make_recipe(None, cook))
    assert_rows(predict_difficulties(recipes).select("predicted_difficulty"), (band,))
    assert_rows(impute_cook_times(recipes).select("predicted_minutes"), (minutes,))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_time_effects_minimize_ridge_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = models.ingredient_time_effects(spark, data_dir).collect()
    recipes = filter_valid_durations(read_recipes(spark, data_dir)).collect()
    terms = read_table(data_dir, "ingredient_terms")
    texts = [row.ingredients for row in recipes]
    term_ids = [row.term_id for row in result]
    x = term_matrix(texts, terms, term_ids)
    y = np.array([row.total_cook_time for row in recipes])

    def ridge_loss(coefs, intercept) -> float:
        return np.mean((x @ coefs + intercept - y) ** 2) + 0.01 * coefs @ coefs

    centred = x - x.mean(axis=0)
    optimal_coefs = np.linalg.solve(
        centred.T @ centred + 0.01 * len(y) * np.eye(len(result)), centred.T @ y
    )
    (intercept,) = {row.base_minutes for row in result}
    fitted_loss = ridge_loss(
        np.array([row.effect_minutes for row in result]), intercept
    )

    assert set(term_ids) == set().union(
        *(find_term_ids(text, terms) for text in set(texts))
    )
    assert [row.recipe_count for row in result] == list(x.sum(axis=0))
    assert fitted_loss <= 1.00001 * ridge_loss(
        optimal_coefs, np.mean(y - x @ optimal_coefs)
    )


def test_term_present_in_every_recipe_has_no_effect(spark):
    recipes = make_recipes_df(
        spark,
        make_recipe("", "PT10M", ingredients="salt"),
        make_recipe("", "PT114M", ingredients="salt ox"),
    )
    result = estimate_time_effects(
        recipes, make_terms_df(spark, "salt", "ox", "unused")
    ).collect()

    effects = {row.term: row.effect_minutes for row in result}
    assert effects == pytest.approx({"salt": 0, "ox": 100}, abs=1e-3)
    assert result[0].base_minutes == pytest.approx(12, abs=1e-3)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clusters_explain_a_quarter_of_the_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    terms = read_table(data_dir, "ingredient_terms")
    texts = {
        row["recipe_id"]: row["ingredients"] for row in read_table(data_dir, "recipes")
    }
    ids, term_counts, clusters = np.array(
        models.cluster_recipes(spark, data_dir).collect()
    ).T
    x = term_matrix([texts[i] for i in ids], terms, [term["term_id"] for term in terms])

    def compute_sse(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert not any(find_term_ids(texts[i], terms) for i in set(texts) - set(ids))
    assert list(term_counts) == list(x.sum(axis=1)) and term_counts.min() > 0
    assert set(clusters) <= set(range(16))
    assert len(np.unique(np.column_stack([x, clusters]), axis=0)) == len(
        np.unique(x, axis=0)
    )
    assert sum(
        compute_sse(x[clusters == c]) for c in set(clusters)
    ) <= 0.75 * compute_sse(x)


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    recipes = read_recipes(spark, sample_dir)
    terms = read_terms(spark, sample_dir)
    expected, actual = (
        collect_rows(cluster_by_terms(recipes.repartition(n), terms)) for n in (1, 7)
    )
    assert expected == actual


def test_fewer_distinct_recipes_than_clusters(spark):
    recipes = make_recipes_df(
        spark, *({"ingredients": text} for text in ["a", "a", "b", "z", None])
    )
    result = (
        cluster_by_terms(recipes, make_terms_df(spark, "a", "b"))
        .orderBy("recipe_id")
        .collect()
    )
    first, second, third = (row.cluster_id for row in result)
    assert first == second != third


def test_substitutes_share_context_but_do_not_cooccur(spark):
    rng = Random(8)
    dishes = [
        [["cod", "haddock"], ["lemon"], ["dill"], ["capers"]],
        [["brisket", "oxtail"], ["carrot"], ["stout"], ["thyme"]],
        [["penne", "orzo"], ["basil"], ["garlic"], ["olives"]],
    ]
    foods = [food for dish in dishes for options in dish for food in options]
    texts = ["\n".join(map(rng.choice, rng.choice(dishes))) for _ in range(300)]
    recipes = make_recipes_df(
        spark, *({"ingredients": text} for text in [*texts, None, ""])
    )

    terms = make_terms_df(spark, *foods, "COD", None, "")
    result = learn_substitutes(recipes, terms).select("term", "substitute")
    pairs = [dish[0] for dish in dishes]
    assert_rows(result, *map(tuple, pairs), *(tuple(reversed(pair)) for pair in pairs))


def test_substitutes_with_equal_context_rank_by_taxonomy_proximity(spark):
    term_rows = [
        (1, "cod", 20),
        (2, "tofu", None),
        (3, "squid", 21),
        (4, "haddock", 20),
        (5, "tea", 99),
        *[(10, "lemon", None), (11, "dill", None), (20, "fish", 30)],
        *((term_id, None, term_id + 1) for term_id in range(21, 30)),
    ]
    texts = [f"{food}\nlemon\ndill" for _, food, _ in term_rows[:5]] + ["bread"] * 5
    recipes = make_recipes_df(spark, *({"ingredients": text} for text in texts * 10))

    result = learn_substitutes(
        recipes, make_table_df(spark, "ingredient_terms", term_rows)
    )
    assert_rows(
        result.filter("term = 'cod'").select(
            "substitute_rank", "substitute", "kinship"
        ),
        (1, "haddock", "sibling"),
        (2, "squid", "relative"),
        (3, "tofu", "none"),
    )


def test_substitutes_agree_with_held_out_taxonomy(spark, sample_dir):
    terms = read_terms(spark, sample_dir)
    parents = dict(terms.select("term_id", "parent_id").collect())

    def get_ancestors(term_id: int) -> set:
        ancestors = set()
        while (
            term_id := parents.get(term_id)
        ) is not None and term_id not in ancestors:
            ancestors.add(term_id)
        return ancestors

    flat_terms = terms.withColumn("parent_id", lit(None).cast("long"))
    result = learn_substitutes(
        read_recipes(spark, sample_dir), flat_terms, count=1
    ).collect()
    related_rate = fmean(
        bool(get_ancestors(row.term_id) & get_ancestors(row.substitute_id))
        for row in result
    )
    baseline_rate = fmean(
        bool(get_ancestors(a) & get_ancestors(b)) for a in parents for b in parents
    )
    assert len(result) > 100
    assert related_rate > 0.55 > 2 * baseline_rate


def test_food_name_extraction_strips_quantities_brands_and_notes(spark):
    known_foods = ["salt", "leg of lamb", "lamb", "rice", "oats", "milk", "Paprika"]
    lines = [
        f"{qty} {food}"
        for food in known_foods
        for qty in ("2 tbsp", "100g", "a bag of")
    ]
    # The brand names are made up for this test.
    expected = {
        "1 (14 oz) bag of zorbix leg of lamb, boned": ("leg of lamb", True),
        "2 tbsp quenlo sel fin (optional": ("sel fin", False),
        "0,5 g sel fin to taste": ("sel fin", False),
        "100g smoked paprika": ("smoked paprika", False),
        "2 tbsp 醤油 *": ("醤油", False),
    }
    lines += [
        *expected,
        *["100g sel fin", "2 tbsp smoked paprika"] * 5,
        "For the rub:",
        "12",
        "",
    ]
    recipes = make_recipes_df(
        spark, {"ingredients": "\n".join(lines)}, {"ingredients": None}
    )

    names_df = extract_food_names(recipes, make_terms_df(spark, *known_foods, None))
    actual = {
        row.ingredient_line: (row.food_name, row.is_listed)
        for row in names_df.collect()
    }
    assert {line: actual[line] for line in expected} == expected
    assert not {"for the rub:", "12", ""} & set(actual)
    assert_rows(
        propose_terms(names_df),
        ("sel fin", 7, 3, "100g sel fin"),
        ("smoked paprika", 6, 2, "2 tbsp smoked paprika"),
    )


def test_known_foods_match_at_any_length_and_across_connectives(spark):
    expected = {
        "1 can low fat cream of mushroom soup, warm": "low fat cream of mushroom soup",
        "1 cup (cold) half & half or milk": "half & half",
        "2 chipotle in adobo, chopped": "chipotle in adobo",
        "1 cup milk or half & half": "milk",
        "word " * 3_000 + "milk": "milk",
    }
    recipes = make_recipes_df(spark, {"ingredients": "\n".join(expected)})
    names_df = extract_food_names(
        recipes, make_terms_df(spark, *expected.values(), "soup")
    )
    assert_rows(names_df, *((line, 1, food, True) for line, food in expected.items()))


def test_held_out_terms_are_proposed(spark, sample_dir):
    recipes = read_recipes(spark, sample_dir)
    terms = read_terms(spark, sample_dir)
    is_held_out = pmod(xxhash64(lower("term")), 4) == 0
    corpus = "\n".join(
        row["ingredients"] or "" for row in read_table(sample_dir, "recipes")
    ).lower()
    held_out = {
        row.term.lower() for row in terms.filter(is_held_out).collect() if row.term
    }
    frequent_held_out = {term for term in held_out if corpus.count(f" {term}\n") >= 20}

    proposals = propose_terms(
        extract_food_names(recipes, terms.filter(~is_held_out))
    ).collect()
    proposed_terms = {row.food_name for row in proposals}
    baseline_proposals = models.propose_search_terms(spark, sample_dir).collect()
    baseline_terms = {row.food_name for row in baseline_proposals}

    assert len(frequent_held_out) > 40
    assert len(proposed_terms & frequent_held_out) >= 0.9 * len(frequent_held_out)
    assert len(proposed_terms & held_out) >= 0.9 * len(proposed_terms - baseline_terms)


@pytest.mark.parametrize(
    "query",
    [
        models.predict_difficulty,
        models.impute_cook_time,
        models.ingredient_time_effects,
        models.cluster_recipes,
        models.ingredient_substitutes,
        models.propose_search_terms,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
