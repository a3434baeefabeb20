"""Estimate how many minutes each ingredient adds to a recipe, controlling for the others."""

import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stddev_pop

from simmerpot.learning.vocabulary import Vocabulary
from simmerpot.operators.enrich import filter_valid_durations
from simmerpot.operators.terms import with_term_ids
from simmerpot.sources.scratch import materialize


def estimate_time_effects(
    recipes: DataFrame, terms: DataFrame, penalty: float = 0.01
) -> DataFrame:
    """Fit a ridge regression of total time on terms, using recipes with valid cook and prep times.

    Minimises the mean squared error plus `penalty` times the sum of squared `effect_minutes`. The
    intercept, `base_minutes`, is not regularised. Returns one row per term used in those recipes.
    """
    examples = with_term_ids(filter_valid_durations(recipes), terms).select(
        "term_ids", "total_cook_time"
    )
    examples = materialize(examples, "timed-baskets")
    vocabulary = Vocabulary.complete(examples, "term_ids")
    coefficients, intercept = (
        _fit_ridge(vocabulary.with_features(examples), penalty)
        if vocabulary.entries
        else ([], 0.0)
    )
    effects_table = pa.table(
        {
            "term_id": pa.array(vocabulary.entries, pa.int64()),
            "recipe_count": pa.array(vocabulary.row_counts, pa.int64()),
            "effect_minutes": pa.array(coefficients, pa.float64()),
        }
    )
    return (
        terms.join(recipes.sparkSession.createDataFrame(effects_table), "term_id")
        .select("term_id", "term", "recipe_count", "effect_minutes")
        .withColumn("base_minutes", lit(intercept))
    )


def _fit_ridge(examples: DataFrame, penalty: float) -> tuple[list[float], float]:
    # MLlib always standardises the label, which divides the penalty by its standard deviation.
    label_stddev = examples.agg(stddev_pop("total_cook_time")).first()[0]
    model = LinearRegression(
        labelCol="total_cook_time",
        regParam=penalty * label_stddev,
        standardization=False,
        maxIter=500,
        tol=1e-9,
    ).fit(examples)
    return model.coefficients.toArray().tolist(), model.intercept
