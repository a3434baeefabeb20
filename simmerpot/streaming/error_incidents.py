"""Sessionize each site's cook time errors into incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from simmerpot.functions.durations import is_duration
from simmerpot.operators.catalog import filter_recipe_fetches
from simmerpot.operators.feed import merge_error_bursts
from simmerpot.operators.ranking import latest_per_key
from simmerpot.sources.batch_tables import KeyedTable
from simmerpot.sources.files import join_path
from simmerpot.streaming.runner import first_deliveries, start

SLOT_MINUTES = 30

_SCHEMA = (
    "site string, slot_start timestamp, first_error_at timestamp, last_error_at timestamp, "
    "error_count bigint"
)


def start_incidents(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `bursts` table: errors aggregated by site and 30-minute tumbling window.

    Errors in one window always belong to the same incident, so these aggregates are enough to
    derive incidents. A session window would shuffle all of a failing site's errors to one task.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _bursts_table(batch_df.sparkSession, folder).upsert(batch_id, batch_df)

    errors = filter_recipe_fetches(updates).filter(~is_duration("cookTime"))
    time_window = window("fetched_at", f"{SLOT_MINUTES} minutes")
    bursts = (
        first_deliveries(errors.select("update_id", "site", "fetched_at"))
        .groupBy("site", time_window.start.alias("slot_start"))
        .agg(
            F.min("fetched_at").alias("first_error_at"),
            F.max("fetched_at").alias("last_error_at"),
            count("*").alias("error_count"),
        )
    )
    writer = bursts.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(updates.sparkSession, writer, folder, every)


def read_incidents(
    spark: SparkSession, folder: str, gap_minutes: int = SLOT_MINUTES
) -> DataFrame:
    """Return all incidents. An incident ends after more than `gap_minutes` without an error."""
    if gap_minutes < SLOT_MINUTES:
        raise ValueError(f"gaps shorter than {SLOT_MINUTES} minutes are not recorded")
    return merge_error_bursts(_bursts_table(spark, folder).read(), gap_minutes * 60)


def _bursts_table(spark: SparkSession, folder: str) -> KeyedTable:
    def get_latest_bursts(bursts: DataFrame) -> DataFrame:
        return latest_per_key(bursts, ["site", "slot_start"], ["error_count"])

    return KeyedTable(
        spark,
        join_path(folder, "bursts"),
        _SCHEMA,
        ["site", "slot_start"],
        get_latest_bursts,
    )
