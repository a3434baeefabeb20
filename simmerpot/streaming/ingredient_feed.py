"""Stream fetched recipes that contain a given ingredient to a subscriber's table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from simmerpot.operators.catalog import is_live
from simmerpot.operators.enrich import with_times
from simmerpot.operators.filters import filter_by_ingredient
from simmerpot.sources.files import join_path
from simmerpot.sources.settings import DEFAULT_TERM
from simmerpot.streaming.runner import first_deliveries, start

MATCHES_DIR = "matches"

_SCHEMA = (
    "update_id bigint, url string, fetched_at timestamp, name string, total_cook_time int, "
    "difficulty string"
)


def start_feed(
    updates: DataFrame, folder: str, term: str = DEFAULT_TERM, every: str | None = None
) -> StreamingQuery:
    """Append each matching update to the `matches` Parquet table exactly once.

    Filtering runs before deduplication, so the state store only holds the IDs of matching updates.
    """
    matches = with_times(filter_by_ingredient(updates.filter(is_live()), term)).select(
        "update_id", "url", "fetched_at", "name", "total_cook_time", "difficulty"
    )
    writer = first_deliveries(matches).writeStream.format("parquet")
    return start(
        updates.sparkSession,
        writer.option("path", join_path(folder, MATCHES_DIR)),
        folder,
        every,
    )


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching updates written so far."""
    return spark.read.schema(_SCHEMA).parquet(join_path(folder, MATCHES_DIR))
