"""Maintain the difficulty history of each page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from simmerpot.operators.catalog import is_live, filter_page_fetches
from simmerpot.operators.enrich import with_times
from simmerpot.operators.ranking import latest_per_key
from simmerpot.operators.skew import salted_join
from simmerpot.operators.timelines import state_periods
from simmerpot.sources.batch_tables import KeyedTable
from simmerpot.sources.files import join_path

DELETED = "deleted"

_OBSERVATIONS_SCHEMA = (
    "url string, fetched_at timestamp, update_id bigint, page_state string"
)
_PERIODS_SCHEMA = (
    "url string, valid_from timestamp, valid_to timestamp, page_state string, update_count bigint, "
    "revision bigint"
)


class DifficultyHistory:
    """SCD Type 2 history of the periods in which each page was easy, medium, hard or deleted.

    A late-arriving update can split or merge stored periods, so the state observed at every fetch
    is also stored. Each batch recomputes and writes only the periods of the affected pages, as a
    new revision of those pages. Batches may arrive out of order, overlap or be replayed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        observations_path = join_path(path, "sightings")
        periods_path = join_path(path, "periods")
        self._sightings = KeyedTable(
            spark,
            observations_path,
            _OBSERVATIONS_SCHEMA,
            ["url"],
            _deduplicate_observations,
        )
        self._periods = KeyedTable(
            spark, periods_path, _PERIODS_SCHEMA, ["url"], _get_latest_revisions
        )

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates and complete any previously interrupted batch."""
        batch_id = self._sightings.next_id()
        state = (
            when(is_live(), col("difficulty")).otherwise(DELETED).alias("page_state")
        )
        observations = with_times(filter_page_fetches(updates)).select(
            "url", "fetched_at", "update_id", state
        )
        self._sightings.upsert(batch_id, observations.distinct())

        pending_changes = self._sightings.changes.read(
            range(self._periods.next_id(), batch_id + 1)
        )
        periods = _build_periods(self._sightings.look_up(pending_changes))
        self._periods.upsert(
            batch_id, periods.withColumn("revision", lit(batch_id).cast("long"))
        )

    def read(self) -> DataFrame:
        """Return one row per page and period; `valid_to` is null for a page's current period."""
        return self._periods.read().drop("revision")


def _get_latest_revisions(periods: DataFrame) -> DataFrame:
    latest_revisions = periods.groupBy("url").agg(F.max("revision").alias("revision"))
    return salted_join(
        periods, latest_revisions, ["url", "revision"], "valid_from", "semi"
    )


def _deduplicate_observations(sightings: DataFrame) -> DataFrame:
    return latest_per_key(sightings, ["url", "fetched_at"], ["update_id"])


def _build_periods(sightings: DataFrame) -> DataFrame:
    periods = state_periods(
        _deduplicate_observations(sightings), "url", "fetched_at", "page_state"
    )
    return periods.withColumnRenamed("event_count", "update_count")
