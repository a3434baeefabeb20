"""Predict difficulty and cook time from the words in a recipe's title and ingredients.

Both models are fitted on the "train" split only. The newest recipes are held out as "test" so that
accuracy can be evaluated from the output. Recipes with unparseable durations are "unlabelled".
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    substring,
    upper,
    when,
)

from simmerpot.functions.difficulty import DIFFICULTIES, MEDIUM
from simmerpot.functions.durations import MINUTES_PER_DAY
from simmerpot.operators.enrich import with_times
from simmerpot.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_YEARS = ("2023", "2024")

# Every word, however rare, is hashed into one of these buckets, which keeps the model size fixed.
_NUM_FEATURES = 1 << 17
# Most features never occur, so use a pseudocount well below the usual Laplace value of one.
_SMOOTHING = 0.05
# Added before the log transform so that the shortest times do not dominate the fit.
_OFFSET_MINUTES = 10


def predict_difficulties(
    recipes: DataFrame,
    test_years: Sequence[str] = TEST_YEARS,
    classifier: Estimator | None = None,
) -> DataFrame:
    """Return each recipe's `data_split`, `difficulty` (if known) and `predicted_difficulty`.

    Defaults to naive Bayes, which trains in one pass. `LogisticRegression` is a few points more
    accurate but takes about a dozen passes. Predicts "medium" if there is no training data.
    """
    has_durations = isnotnull("cook_minutes") & isnotnull("prep_minutes")
    recipes_with_times = with_times(recipes).withColumn(
        "difficulty", when(has_durations, col("difficulty"))
    )
    examples = _build_examples(recipes_with_times, "difficulty", test_years)
    class_counts = dict(
        examples.filter(_is_train()).groupBy("difficulty").count().collect()
    )

    prediction = lit(MEDIUM)
    if class_counts:
        classes = lit([level for level in DIFFICULTIES if level in class_counts])
        label = array_position(classes, col("difficulty")) - 1
        naive_bayes = NaiveBayes(
            smoothing=_SMOOTHING, rawPredictionCol="", probabilityCol=""
        )
        examples = _fit_and_predict(classifier or naive_bayes, examples, label)
        prediction = classes[col("prediction").cast("int")]
    return examples.select(
        "recipe_id",
        "data_split",
        "difficulty",
        prediction.alias("predicted_difficulty"),
    )


def impute_cook_times(
    recipes: DataFrame, test_years: Sequence[str] = TEST_YEARS
) -> DataFrame:
    """Return each recipe's `data_split`, `cook_minutes`, `predicted_minutes` and `filled_minutes`.

    `filled_minutes` is the known time, falling back to the prediction. The model is a ridge
    regression on log time, which estimates a dish's typical time; a fit on raw minutes would be
    skewed upward by a few very long recipes. Predicts zero if there is no training data.
    """
    examples = _build_examples(with_times(recipes), "cook_minutes", test_years)

    prediction = lit(0.0)
    if not examples.filter(_is_train()).isEmpty():
        label = log(col("cook_minutes") + _OFFSET_MINUTES)
        estimator = LinearRegression(solver="l-bfgs", regParam=0.02, tol=1e-3)
        examples = _fit_and_predict(estimator, examples, label)
        minutes = F.round(exp("prediction") - _OFFSET_MINUTES, 2)
        prediction = least(greatest(minutes, lit(0)), lit(MINUTES_PER_DAY - 1))
    return examples.select(
        "recipe_id", "data_split", "cook_minutes", prediction.alias("predicted_minutes")
    ).withColumn("filled_minutes", coalesce("cook_minutes", "predicted_minutes"))


def _build_examples(
    recipes_with_times: DataFrame, target_column: str, test_years: Sequence[str]
) -> DataFrame:
    """Materialize each recipe's id, split, target and features so text is tokenized only once."""
    split = (
        when(isnull(target_column), UNLABELLED)
        .when(substring("datePublished", 1, 4).isin(*test_years), TEST)
        .otherwise(TRAIN)
    )
    # Uppercase the title so its tokens are distinct from the same words in the ingredients.
    text = concat_ws(" ", upper("name"), lower("ingredients"))
    words = regexp_extract_all(text, lit(r"\p{L}+"), 0).alias("words")
    examples = recipes_with_times.select(
        "recipe_id", split.alias("data_split"), target_column, words
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="words", outputCol="features"
    )
    return materialize(hashing_tf.transform(examples).drop("words"), "examples")


def _fit_and_predict(
    estimator: Estimator, examples: DataFrame, label: Column
) -> DataFrame:
    train = examples.filter(_is_train()).select("features", label.alias("label"))
    return estimator.fit(train).transform(examples)


def _is_train() -> Column:
    return col("data_split") == TRAIN
