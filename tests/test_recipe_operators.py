import pytest
from pyspark.sql.functions import array, col, length, struct

from simmerpot.functions.difficulty import DifficultyThresholds
from simmerpot.operators.enrich import DERIVED_COLUMNS, enrich
from simmerpot.operators.errors import error_records, numbered_preview
from simmerpot.operators.filters import search, where_above, where_any, where_any_python
from simmerpot.operators.reports import average_by_difficulty
from tests.support import assert_rows, make_df, make_recipes_df


@pytest.fixture(scope="module")
def recipes(spark):
    return make_recipes_df(
        spark,
        {
            "name": "Toast",
            "ingredients": "bread\n butter",
            "cooktime": "PT",
            "preptime": "PT15M",
        },
        {
            "name": "Salad",
            "ingredients": "Onion",
            "cooktime": "bla bla",
            "preptime": "PT6M",
        },
        {
            "name": "Soup",
            "ingredients": "onion\nmilk",
            "cooktime": "PT15M",
            "preptime": "PT15M",
        },
        {
            "name": "Roast",
            "ingredients": None,
            "cooktime": "PT1H15M",
            "preptime": "PT10M",
        },
    )


def test_enrich_preserves_input_columns_and_appends_derived_columns(recipes):
    enriched_df = enrich(recipes)

    assert enriched_df.columns == [*recipes.columns, *DERIVED_COLUMNS]
    assert (
        dict(enriched_df.dtypes)["cookTimeProcessed"]
        == "struct<transform_status:string,value:int>"
    )
    assert [tuple(row) for row in enriched_df.select(*DERIVED_COLUMNS).collect()] == [
        (["bread", " butter"], ("SUCCESS", 0), ("SUCCESS", 15), 15),
        (["Onion"], ("ERROR", 0), ("SUCCESS", 6), 6),
        (["onion", "milk"], ("SUCCESS", 15), ("SUCCESS", 15), 30),
        (None, ("SUCCESS", 75), ("SUCCESS", 10), 85),
    ]


def test_report_treats_invalid_duration_as_zero(recipes):
    assert_rows(
        average_by_difficulty(recipes), ("easy", 10.5), ("medium", 30.0), ("hard", 85.0)
    )


def test_report_uses_custom_difficulty_thresholds(recipes):
    assert_rows(
        average_by_difficulty(recipes, bands=DifficultyThresholds(31, 90)),
        ("easy", 17),
        ("medium", 85),
    )


def test_whole_days_are_dropped_unless_wrap_days_is_disabled(spark):
    multi_day_df = make_recipes_df(spark, {"cooktime": "P2D", "preptime": "PT10M"})

    assert_rows(average_by_difficulty(multi_day_df), ("easy", 10))
    assert_rows(average_by_difficulty(multi_day_df, wrap_days=False), ("hard", 2890))
    assert_rows(
        enrich(multi_day_df, wrap_days=False).select("total_cook_time"), (2890,)
    )


def test_each_duration_is_rounded_down_before_adding(spark):
    recipes_df = make_recipes_df(spark, {"cooktime": "PT90S", "preptime": "PT90S"})
    assert_rows(enrich(recipes_df).select("total_cook_time"), (2,))


def test_error_records_include_recipe_name_and_raw_value(recipes):
    assert error_records(enrich(recipes)).collect() == [
        ("Salad", "bla bla", ("ERROR", 0))
    ]
    assert error_records(enrich(recipes), "prepTime").isEmpty()


def test_error_preview_sorts_by_code_point_with_nulls_last(spark):
    errors_df = make_recipes_df(
        spark, *({"name": name} for name in [None, "😋", "ﬁ", "a", "B", "B"])
    )
    preview_df = numbered_preview(errors_df, 5).select("preview_rank", "recipe_id")
    assert_rows(preview_df, (1, 4), (2, 5), (3, 3), (4, 2), (5, 1))


def test_search_filters_by_ingredients_and_duration(recipes):
    def search_names(**filters) -> set[str]:
        return {row.name for row in search(recipes, **filters).collect()}

    assert search_names(required=["ONION"]) == {"Salad", "Soup"}
    assert search_names(required=["milk", "onion"]) == {"Soup"}
    assert search_names(forbidden=["milk"]) == {"Toast", "Salad"}
    assert search_names(max_minutes=15) == {"Toast", "Salad"}


def test_native_and_python_array_filters_match_and_handle_nulls(spark):
    word_lists = [["a", "bb"], None, [], [None], [None, "cc"], ["a"], ["bb", "bb"]]
    df = make_df(
        spark, list(enumerate(word_lists)), "id int, words array<string>"
    ).coalesce(1)

    native_df = where_any(df, "words", lambda word: length(word) > 1)
    python_df = where_any_python(df, "words", lambda word: word[1:])
    assert_rows(native_df.select("id"), (0,), (4,), (6,))
    assert_rows(python_df.select("id"), (0,), (4,), (6,))
    assert where_any_python(df.filter("id in (1, 2)"), "words", bool).isEmpty()


def test_python_filter_supports_arrays_of_structs(spark):
    df = spark.range(4).withColumn("items", array(struct(col("id").alias("grams"))))
    filtered_df = where_any_python(df, "items", lambda item: item["grams"] > 2)
    assert_rows(filtered_df.select("id"), (3,))


def test_threshold_is_exclusive_and_skips_non_numeric_values(spark):
    rows = [(20, "20"), (21, "Serves 30"), (None, "20.5"), (5, None)]
    df = make_df(spark, rows, "number int, text string")

    assert_rows(where_above(df, "number"), (21, "Serves 30"))
    assert_rows(where_above(df, "text"), (None, "20.5"))
    assert where_above(df, "number", 4).count() == 3
