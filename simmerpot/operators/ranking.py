"""Select the top N rows per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from simmerpot.functions.columns import ColumnOrName


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per group, with their 1-based row number in `rank_col`.

    Spark applies the limit in each task before the shuffle, so even a heavily skewed group
    shuffles only `limit` rows per task. This optimization applies to limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `version_cols`. Null is the lowest version."""
    order_by = [desc_nulls_last(column) for column in version_cols]
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")
