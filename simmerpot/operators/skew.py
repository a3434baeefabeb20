"""Salted join that keeps partitions balanced when the join keys are skewed."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from simmerpot.functions.columns import ColumnOrName

ROWS_PER_SALT = 50_000

_NUM_BUCKETS = 8_192
_MAX_SALTS = 2_048


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    rows_per_slice: int = ROWS_PER_SALT,
    *,
    counted_in: str | None = None,
) -> DataFrame:
    """Perform a null-safe join on `keys`, salting the hot keys of `df`.

    A first pass over the key columns detects hot keys. Their rows are salted with a hash of
    `salt_by`, which should have high cardinality, and their `lookup` rows are replicated for each
    salt value. The result is the same as an unsalted join, provided both scans of `df` agree.

    The first pass is skipped if `counted_in` names a column of `lookup` with each key's row count.
    In that case, keys missing from `lookup` must be rare.
    """
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            "the keys must have the same types on both sides, or their hashes differ"
        )
    bucket = pmod(xxhash64(*keys), _NUM_BUCKETS)
    counts = (
        lookup.select(bucket, counted_in) if counted_in else df.select(bucket, lit(1))
    )
    hot_buckets = broadcast(
        _find_hot_buckets(counts.toDF("_bucket", "count"), rows_per_slice)
    )
    num_salts = coalesce("_slices", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        annotated = side.join(hot_buckets, bucket == col("_bucket"), "left")
        return annotated.withColumn("_slice", salt).drop("_bucket", "_slices")

    lookup_aliases = {key: f"_lookup_{key}" for key in (*keys, "_slice")}
    left = with_salt(df, pmod(xxhash64(salt_by), num_salts))
    right = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in lookup_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(lookup_aliases), join_conditions, how)
    return joined.drop("_slice", *lookup_aliases.values())


def _find_hot_buckets(counts: DataFrame, rows_per_slice: int) -> DataFrame:
    """Return the key buckets that need multiple salts: at most `_NUM_BUCKETS` rows of two longs."""
    bucket_sizes = counts.groupBy("_bucket").agg(F.sum("count").alias("count"))
    summary = bucket_sizes.agg(
        collect_list(struct("_bucket", "count")).alias("sizes"),
        greatest(F.sum("count") / _MAX_SALTS, lit(rows_per_slice)).alias("slice_size"),
    )
    return (
        summary.select(inline("sizes"), "slice_size")
        .select("_bucket", ceil(col("count") / col("slice_size")).alias("_slices"))
        .filter(col("_slices") > 1)
    )
