"""Incrementally maintain the difficulty report over the latest version of every fetched page."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lag,
    lit,
    row_number,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from simmerpot.functions.difficulty import difficulty, rounded_mean
from simmerpot.operators.catalog import is_live, filter_page_fetches
from simmerpot.operators.enrich import with_times
from simmerpot.operators.ranking import latest_per_key
from simmerpot.operators.reports import AVERAGE_COLUMN, with_match_flag
from simmerpot.session import shuffle_partitions
from simmerpot.sources.batch_tables import BatchTable, KeyedTable
from simmerpot.sources.files import join_path
from simmerpot.sources.settings import DEFAULT_TERM
from simmerpot.streaming.runner import start

# Sort key for page versions, in order of precedence; the highest value is the latest version.
_VERSION_COLUMNS = ("fetched_at", "update_id", "total", "is_match")
_DELETED = -1
_PAGE_SCHEMA = "url string, fetched_at bigint, update_id bigint, total int, is_match int, batch_id bigint"
_REPORT_SCHEMA = (
    "difficulty string, page_count bigint, match_count bigint, minute_sum bigint"
)


def start_live_report(
    updates: DataFrame, folder: str, term: str = DEFAULT_TERM, every: str | None = None
) -> StreamingQuery:
    """Maintain the `report` table. The `pages` table holds the latest version of each URL.

    Each batch upserts only its own URLs and applies deltas to the report: the new version is added
    to its difficulty level and the superseded one is retracted. Finding superseded versions takes
    one scan of `pages`, so increase the `every` interval as the dataset grows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changelog = _replace(_pages(batch_df.sparkSession, folder), batch_df, batch_id)
        report_table = _report_table(batch_df.sparkSession, folder)
        sign = col("sign")
        deltas = changelog.where(col("total") != _DELETED).select(
            difficulty("total"), sign, sign * col("is_match"), sign * col("total")
        )
        sum_aggs = (
            F.sum(name).alias(name)
            for name in ("page_count", "match_count", "minute_sum")
        )
        merged_totals = (
            report_table.read_version(before=batch_id)
            .union(deltas)
            .groupBy("difficulty")
            .agg(*sum_aggs)
        )
        report_table.write(batch_id, merged_totals.where(col("page_count") > 0))

    versions = with_match_flag(with_times(filter_page_fetches(updates)), term).select(
        "url",
        unix_micros("fetched_at").alias("fetched_at"),
        "update_id",
        when(is_live(), col("total_cook_time")).otherwise(_DELETED).alias("total"),
        col("is_match").cast("int"),
    )
    locally_deduped = versions.mapInPandas(
        _deduplicate_versions_locally, versions.schema
    )
    return start(
        updates.sparkSession,
        locally_deduped.writeStream.foreachBatch(process_batch),
        folder,
        every,
    )


def read_live_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page count, match count and average cook time of all live pages by difficulty."""
    average = rounded_mean("minute_sum", "page_count").alias(AVERAGE_COLUMN)
    report = _report_table(spark, folder).read_version()
    return report.select("difficulty", "page_count", "match_count", average)


def _deduplicate_versions_locally(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep the latest version per URL in each pandas batch to reduce shuffle skew from hot URLs."""
    for batch in batches:
        yield batch.sort_values(["fetched_at", "update_id"]).drop_duplicates(
            "url", keep="last"
        )


def _replace(pages_table: KeyedTable, versions: DataFrame, batch_id: int) -> DataFrame:
    """Upsert a batch and return the newly current (`sign` 1) and superseded (-1) versions."""
    # Upserting a replayed batch could trigger a compaction that drops the versions it supersedes.
    if not pages_table.changes.has(batch_id):
        latest_versions = _get_latest_versions(_repartition_by_url(versions))
        pages_table.upsert(
            batch_id, latest_versions.withColumn("batch_id", lit(batch_id).cast("long"))
        )
    batch_versions = pages_table.changes.read([batch_id])
    if batch_id == 0:
        # The first batch has no earlier versions to supersede.
        return batch_versions.withColumn("sign", lit(1))

    version_window = Window.partitionBy("url").orderBy(*map(desc, _VERSION_COLUMNS))
    row_num = row_number().over(version_window)
    is_new = col("batch_id") == batch_id
    is_superseded = (row_num == 2) & lag(is_new).over(version_window)
    sign = when((row_num == 1) & is_new, 1).when(is_superseded, -1)
    return (
        _repartition_by_url(pages_table.look_up(batch_versions))
        .withColumn("sign", sign)
        .where(isnotnull("sign"))
    )


def _repartition_by_url(versions: DataFrame) -> DataFrame:
    """Repartition by URL across all shuffle partitions, so sorting only runs after the shuffle."""
    return versions.repartition(shuffle_partitions(versions.sparkSession), "url")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["url"], _VERSION_COLUMNS)


def _pages(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, join_path(folder, "pages"), _PAGE_SCHEMA, ["url"], _get_latest_versions
    )


def _report_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, join_path(folder, "report"), _REPORT_SCHEMA)
