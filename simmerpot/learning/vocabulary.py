"""Encode an array column of distinct term ids as sparse binary vectors."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode

# Cap the vocabulary size: a model stores a few values per entry and is sent to every task.
MAX_ENTRIES = 250_000


@dataclass(frozen=True)
class Vocabulary:
    """The value at each feature index, and the number of rows that contain it."""

    column: str
    entries: list
    row_counts: list[int]

    @classmethod
    def complete(cls, df: DataFrame, column: str) -> Self:
        """Build a vocabulary from all values in the array `column`, most frequent first."""
        value_counts = (
            df.select(explode(column).alias("entry")).groupBy("entry").count()
        )
        top_entries = value_counts.orderBy(desc("count"), "entry").take(MAX_ENTRIES + 1)
        if len(top_entries) > MAX_ENTRIES:
            raise ValueError(
                f"{column} has more than {MAX_ENTRIES} values, too many for a model"
            )
        return cls(
            column,
            [entry for entry, _ in top_entries],
            [count for _, count in top_entries],
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the encoded column as a `features` vector, ignoring out-of-vocabulary values."""
        vectorizer = CountVectorizerModel.from_vocabulary(
            [str(entry) for entry in self.entries],
            inputCol="_names",
            outputCol="features",
        )
        with_tokens = df.withColumn("_names", col(self.column).cast("array<string>"))
        return vectorizer.transform(with_tokens).drop("_names")
