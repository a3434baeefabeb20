"""Track fetch counts and average cook time per ingredient term over a 7-day sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, window
from pyspark.sql.streaming import StreamingQuery

from simmerpot.operators.catalog import filter_recipe_fetches
from simmerpot.operators.enrich import with_times
from simmerpot.operators.reports import (
    merge_total_aggs,
    average_from_totals,
    recipe_total_aggs,
)
from simmerpot.operators.terms import with_term_ids
from simmerpot.sources.batch_tables import KeyedTable
from simmerpot.sources.files import join_path
from simmerpot.streaming.runner import first_deliveries, start

_SCHEMA = "day timestamp, term_id bigint, recipe_count bigint, minute_sum bigint"


def start_trends(
    updates: DataFrame, terms: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `days` table: totals per term and UTC day.

    Windows are derived from these totals, so an update is counted once rather than once per window.
    The terms are read when the stream starts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            batch_df.withColumn("term_id", explode("term_ids"))
            .groupBy(window("fetched_at", "1 day").start.alias("day"), "term_id")
            .agg(*recipe_total_aggs())
        )
        _daily_totals_table(batch_df.sparkSession, folder).upsert(batch_id, totals)

    recipes = with_term_ids(with_times(filter_recipe_fetches(updates)), terms).select(
        "update_id", "fetched_at", "term_ids", "total_cook_time"
    )
    writer = first_deliveries(recipes).writeStream.foreachBatch(process_batch)
    return start(updates.sparkSession, writer, folder, every)


def read_trends(spark: SparkSession, folder: str, window_days: int = 7) -> DataFrame:
    """Return count and average per term for `window_days` windows starting at each UTC midnight."""
    window_start = window("day", f"{window_days} days", "1 day").start.alias(
        "window_start"
    )
    window_totals = (
        _daily_totals_table(spark, folder)
        .read()
        .groupBy(window_start, "term_id")
        .agg(*merge_total_aggs())
    )
    return window_totals.select(
        "window_start",
        "term_id",
        col("recipe_count").alias("update_count"),
        average_from_totals(),
    )


def _daily_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    def merge_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy("day", "term_id").agg(*merge_total_aggs())

    return KeyedTable(
        spark, join_path(folder, "days"), _SCHEMA, ["day", "term_id"], merge_totals
    )
