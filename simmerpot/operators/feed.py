"""Analyze the update feed for late arrivals, error bursts and error recovery."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
)

from simmerpot.functions.dates import seconds_between, to_utc_date
from simmerpot.operators.skew import salted_join
from simmerpot.operators.timelines import min_over_later_events
from simmerpot.sources.scratch import materialize


def lateness_by_day(updates: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Count deliveries and distinct, late and stale updates per UTC fetch date.

    An update is stale if a later fetch of the same URL was received before it.
    """
    fetch_keys = ["url", "fetched_at"]
    updates = updates.withColumn("url", nullif(col("url"), lit("")))
    deduped = updates.groupBy("update_id", *fetch_keys, "received_at")
    deduped = materialize(deduped.agg(count("*").alias("deliveries")), "deliveries")
    superseded = min_over_later_events(
        deduped, *fetch_keys, col("received_at"), "overtaken_at"
    )
    joined = salted_join(deduped, superseded, fetch_keys, "update_id", "left")
    delay = seconds_between("fetched_at", "received_at")
    return joined.groupBy(to_utc_date("fetched_at").alias("fetch_date")).agg(
        F.sum("deliveries").alias("delivery_count"),
        count("*").alias("update_count"),
        count_if(delay > late_after_seconds).alias("late_count"),
        count_if(col("overtaken_at") < col("received_at")).alias("stale_count"),
        floor(F.max(delay)).cast("long").alias("max_delay_seconds"),
    )


def match_fixes(fetches: DataFrame, within_seconds: int) -> DataFrame:
    """Match each failed fetch to its URL's next successful fetch within the time limit, if any.

    `fetches` has one row per `update_id`, with `url`, `fetched_at` and `is_error`. This avoids
    joining errors to all later fetches, which would be quadratic for frequently fetched URLs.
    """
    fetch_keys = ["url", "fetched_at"]
    succeeded_at = when(~col("is_error"), col("fetched_at"))
    fixes = min_over_later_events(
        fetches, *fetch_keys, succeeded_at, "fixed_at"
    ).filter(seconds_between("fetched_at", "fixed_at") <= within_seconds)
    errors = salted_join(
        fetches.filter("is_error"), fixes, fetch_keys, "update_id", "left"
    )
    return errors.select(
        "update_id", "url", col("fetched_at").alias("error_at"), "fixed_at"
    )


def merge_error_bursts(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each site's error bursts, merging those up to `gap_seconds` apart into incidents.

    Input and output have `site`, `first_error_at`, `last_error_at` and `error_count`. A site's
    bursts must not overlap. With one burst per time slot, the number of slots bounds the size of
    each window partition.
    """
    site_window = Window.partitionBy("site").orderBy("first_error_at")
    gap = seconds_between(lag("last_error_at").over(site_window), "first_error_at")
    return (
        bursts.withColumn("follows_gap", gap > gap_seconds)
        .withColumn("incident", count_if("follows_gap").over(site_window))
        .groupBy("site", "incident")
        .agg(
            F.min("first_error_at").alias("first_error_at"),
            F.max("last_error_at").alias("last_error_at"),
            F.sum("error_count").alias("error_count"),
        )
        .drop("incident")
    )


def split_by_arrival(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into at most `num_batches` ordered, equal-width `received_at` ranges."""
    arrival_us = unix_micros("received_at")
    min_us, max_us = updates.agg(F.min(arrival_us), F.max(arrival_us)).first()
    if min_us is None:
        return []
    bounds = sorted(
        {
            min_us + (max_us + 1 - min_us) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    received_at = col("received_at")
    return [
        updates.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(timestamp_micros(lit(bound)) for bound in bounds)
    ]
