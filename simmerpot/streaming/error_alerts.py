"""Alert on hourly windows in which most of a site's recipe updates have invalid cook times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from simmerpot.functions.durations import is_duration
from simmerpot.operators.catalog import filter_recipe_fetches
from simmerpot.operators.ranking import latest_per_key
from simmerpot.sources.batch_tables import BatchTable, KeyedTable
from simmerpot.sources.files import join_path
from simmerpot.streaming.runner import first_deliveries, start

_SCHEMA = "site string, window_start timestamp, update_count bigint, error_count bigint, is_alert boolean"


def start_alerts(
    updates: DataFrame, folder: str, min_errors: int = 3, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains the `hours` (counts per site and UTC hour) and `alerts` tables.

    A window's alert is active while it has at least `min_errors` invalid cook times and its error
    rate exceeds 50%. Late-arriving updates can raise or clear the alert for any past window.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table = _alerts_table(batch_df.sparkSession, folder)
        upserted_df = _hourly_counts_table(batch_df.sparkSession, folder).upsert(
            batch_id, batch_df
        )
        latest_df = _get_latest_counts(
            alerts_table.read_version(before=batch_id).union(upserted_df)
        )
        alerts_table.write(batch_id, latest_df.filter("is_alert"))

    is_error = (~is_duration("cookTime")).alias("is_error")
    fetches_df = filter_recipe_fetches(updates).select(
        "update_id", "site", "fetched_at", is_error
    )
    error_count = col("error_count")
    update_count = col("update_count")
    hourly_counts_df = (
        first_deliveries(fetches_df)
        .groupBy("site", window("fetched_at", "1 hour"))
        .agg(
            count("*").alias("update_count"), count_if("is_error").alias("error_count")
        )
        .select(
            "site", col("window.start").alias("window_start"), update_count, error_count
        )
        .withColumn(
            "is_alert", (error_count >= min_errors) & (error_count * 2 > update_count)
        )
    )
    writer = hourly_counts_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(updates.sparkSession, writer, folder, every)


def read_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the update and error counts for each site and hour that has updates."""
    return _hourly_counts_table(spark, folder).read()


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active alerts, one row per site and hour."""
    return _alerts_table(spark, folder).read_version()


def _get_latest_counts(hours: DataFrame) -> DataFrame:
    """Return the latest counts for each site and hour.

    Counts never decrease, so the row with the highest `update_count` is the latest.
    """
    return latest_per_key(hours, ["site", "window_start"], ["update_count"])


def _hourly_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        join_path(folder, "hours"),
        _SCHEMA,
        ["site", "window_start"],
        _get_latest_counts,
    )


def _alerts_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, join_path(folder, "alerts"), _SCHEMA)
