"""Match each invalid cook time with the later fetch that corrected it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from simmerpot.functions.durations import is_duration
from simmerpot.operators.catalog import is_live, filter_page_fetches
from simmerpot.operators.feed import match_fixes
from simmerpot.sources.batch_tables import KeyedTable
from simmerpot.sources.files import join_path
from simmerpot.streaming.runner import start

_FETCH_SCHEMA = "update_id bigint, url string, fetched_at timestamp, is_error boolean"
_FIX_SCHEMA = "update_id bigint, url string, error_at timestamp, fixed_at timestamp"


def start_fix_matching(
    updates: DataFrame, folder: str, within_hours: int = 168, every: str | None = None
) -> StreamingQuery:
    """Maintain the `fixes` table: each error and the next valid fetch within `within_hours` hours.

    An error and its fix may arrive out of order. Each batch is combined with stored fetches for the
    same URLs in the surrounding time range, so the pair is matched once both have arrived.
    """
    within_seconds = within_hours * 3600

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = join_path(folder, "fetches")
        fetch_log = KeyedTable(
            batch_df.sparkSession,
            path,
            _FETCH_SCHEMA,
            ["url"],
            lambda df: df.distinct(),
        )
        fetches = fetch_log.upsert(batch_id, batch_df.distinct())
        if batch_id > 0:
            fetches = _get_fetches_in_window(
                fetch_log, fetches, within_seconds
            ).distinct()
        _fixes_table(batch_df.sparkSession, folder).upsert(
            batch_id, match_fixes(fetches, within_seconds)
        )

    flagged_fetches = filter_page_fetches(updates.filter(is_live())).select(
        "update_id", "url", "fetched_at", (~is_duration("cookTime")).alias("is_error")
    )
    return start(
        updates.sparkSession,
        flagged_fetches.writeStream.foreachBatch(process_batch),
        folder,
        every,
    )


def read_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per error seen so far; `fixed_at` is null until a fix is found."""
    return _fixes_table(spark, folder).read()


def _get_fetches_in_window(
    fetch_log: KeyedTable, new_fetches: DataFrame, within_seconds: int
) -> DataFrame:
    """Look up stored fetches of the batch's URLs. Literal time bounds let Spark skip old files."""
    epoch_seconds = unix_seconds("fetched_at")
    bounds = new_fetches.agg(
        F.min(epoch_seconds) - within_seconds, F.max(epoch_seconds) + within_seconds + 1
    ).first()
    lower_bound, upper_bound = (
        timestamp_seconds(lit(bound).cast("long")) for bound in bounds
    )
    return fetch_log.look_up(new_fetches).filter(
        col("fetched_at").between(lower_bound, upper_bound)
    )


def _fixes_table(spark: SparkSession, folder: str) -> KeyedTable:
    def get_earliest_fixes(fixes: DataFrame) -> DataFrame:
        by_error = fixes.groupBy("update_id", "url", "error_at")
        return by_error.agg(F.min("fixed_at").alias("fixed_at"))

    return KeyedTable(
        spark,
        join_path(folder, "fixes"),
        _FIX_SCHEMA,
        ["update_id"],
        get_earliest_fixes,
    )
