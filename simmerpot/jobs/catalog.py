"""Persistent catalog of the latest recipe for each URL."""

from pyspark.sql import DataFrame, SparkSession

from simmerpot.operators.catalog import (
    VERSION_SCHEMA,
    exported_versions,
    fetched_versions,
    is_live,
    newest_versions,
)
from simmerpot.sources.batch_tables import KeyedTable


class Catalog:
    """A table of pages, initialised from an export and updated with batch upserts.

    The latest fetch of each URL is kept regardless of arrival order, and deletions are stored as
    tombstones, so batches may arrive out of order, overlap or be replayed. A merge writes only the
    pages in its batch and is atomic for readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._pages = KeyedTable(spark, path, VERSION_SCHEMA, ["url"], newest_versions)

    def create(self, recipes: DataFrame) -> None:
        """Initialise the catalog with the last exported record per URL. No-op if it exists."""
        if not self._is_created():
            self._pages.snapshots.write(0, newest_versions(exported_versions(recipes)))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates."""
        if not self._is_created():
            raise RuntimeError("create the catalog before merging updates into it")
        self._pages.upsert(
            self._pages.next_id(), newest_versions(fetched_versions(updates))
        )

    def compact(self) -> None:
        """Rewrite the catalog as one row per URL, for plain Parquet readers."""
        self._pages.compact()

    def read(self) -> DataFrame:
        """Return non-deleted pages, with `recipe_id` set if exported and `update_id` if fetched."""
        return self._pages.read().filter(is_live()).drop("is_deleted")

    def _is_created(self) -> bool:
        return self._pages.next_id() > 0
