"""Skew-resistant window operations over each key's time-ordered events.

A window partitioned only by key would send all events of a hot URL to one task. Events are instead
split into one-minute buckets that are processed in parallel. Only a summary of each bucket enters
the per-key window, so its size is bounded by the time range rather than the event count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_first,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from simmerpot.functions.dates import time_bucket

SLOT_SECONDS = 60


def min_over_later_events(
    events: DataFrame, key: str, time_col: str, value: Column, output: str
) -> DataFrame:
    """For each key and timestamp, return the minimum `value` over strictly later events, if any.

    Events with a null key or timestamp are ignored. Events with the same key and timestamp are
    aggregated first, so any number of ties is supported.
    """
    timestamp_mins = (
        events.filter(isnotnull(key) & isnotnull(time_col))
        .groupBy(key, time_col)
        .agg(F.min(value).alias("_least"))
        .withColumn("_slot", time_bucket(time_col, SLOT_SECONDS))
    )
    later_buckets_window = _preceding_rows(
        Window.partitionBy(key).orderBy(desc("_slot"))
    )
    later_bucket_mins = (
        timestamp_mins.groupBy(key, "_slot")
        .agg(F.min("_least").alias("_least"))
        .select(
            key, "_slot", F.min("_least").over(later_buckets_window).alias("_least")
        )
        .filter(isnotnull("_least"))
    )
    # Add the minimum over later buckets to each bucket as a null-timestamp row that sorts as latest.
    later_events_window = _preceding_rows(
        Window.partitionBy(key, "_slot").orderBy(desc_nulls_first(time_col))
    )
    return (
        timestamp_mins.unionByName(later_bucket_mins, allowMissingColumns=True)
        .select(key, time_col, F.min("_least").over(later_events_window).alias(output))
        .filter(isnotnull(time_col) & isnotnull(output))
    )


def state_periods(
    events: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Collapse each key's consecutive events with the same state into SCD Type 2 periods.

    A period spans from `valid_from` (its first event) to `valid_to` (the start of the next period,
    or null) and covers `event_count` events. Timestamps must be unique within a key.
    """
    event_periods = events.select(
        key,
        time_bucket(time_col, SLOT_SECONDS).alias("_slot"),
        col(time_col).alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        state_col,
        lit(1).alias("event_count"),
    )
    bucket_periods = _merge_periods(event_periods, [key, "_slot"], state_col)
    # Only the first and last period of a bucket can extend into another bucket. Interior periods
    # are final, so each gets its own window partition.
    is_interior = (col("_run") > 1) & isnotnull("valid_to")
    regrouped = bucket_periods.withColumn(
        "_alone", when(is_interior, col("valid_from"))
    )
    return _merge_periods(regrouped, [key, "_alone"], state_col).select(
        key, "valid_from", "valid_to", state_col, "event_count"
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _merge_periods(
    periods: DataFrame, partition_cols: Sequence[str], state_col: str
) -> DataFrame:
    """Close each open period at the next one in its partition, or merge them if their states match."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    previous_is_open = lag("valid_to").over(window).isNull()
    extends_previous = previous_is_open & lag(state_col).over(window).eqNullSafe(
        col(state_col)
    )
    flagged = periods.withColumns(
        {
            "_starts": ~extends_previous,
            "_ends_at": coalesce("valid_to", lead("valid_from").over(window)),
        }
    )
    return (
        flagged.withColumn("_run", count_if("_starts").over(window))
        .groupBy(*partition_cols, "_run", state_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("_ends_at", "valid_from").alias("valid_to"),
            F.sum("event_count").alias("event_count"),
        )
    )
