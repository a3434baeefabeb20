"""Compute prefix sums over a globally ordered table without moving it to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from simmerpot.functions.columns import ColumnOrName
from simmerpot.sources.scratch import Workspace, materialize


def exclusive_prefix_sum(column: ColumnOrName, window: WindowSpec) -> Column:
    """Sum `column` over the preceding rows of an ordered window."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding), lit(0))


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    *columns: str,
    keep_in: Workspace | None = None,
) -> DataFrame:
    """Add `<column>_before` for each column: its sum over all preceding rows in `order_by` order.

    Rows are summed within range partitions. Only the partition totals, one row per shuffle
    partition, are processed in a single task and broadcast. The partitioned data is stored in the
    `keep_in` workspace if given, and materialized as a persistent table otherwise.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to ensure both reads see the same partitions.
    partitioned = (
        keep_in.store(partitioned) if keep_in else materialize(partitioned, "ranges")
    )
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = struct(
        *(
            exclusive_prefix_sum(name, Window.orderBy("_range")).alias(name)
            for name in columns
        )
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    sums = {
        f"{name}_before": col("_base")[name] + exclusive_prefix_sum(name, window)
        for name in columns
    }
    joined = partitioned.join(
        broadcast(totals.select("_range", offsets.alias("_base"))), "_range"
    )
    return joined.withColumns(sums).drop("_range", "_base")
