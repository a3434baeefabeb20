"""Helpers for starting streaming queries and deduplicating redelivered updates."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from simmerpot.session import is_local_mode
from simmerpot.sources.files import join_path

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start `writer` with its checkpoint in `folder`.

    Runs a micro-batch every `trigger_interval`, such as "5 minutes". Without an interval, the query
    processes all available input and then stops, which suits scheduled runs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", join_path(folder, "checkpoint")
    )
    with _stream_defaults(spark):
        return writer.start()


def first_deliveries(updates: DataFrame) -> DataFrame:
    """Deduplicate the stream by `update_id`, no matter how late a redelivery arrives.

    Spark shuffles all rows with the same ID to one task. Duplicates are dropped map-side first,
    so that a burst of redeliveries does not cause skew.
    """
    locally_deduped = updates.mapInArrow(_deduplicate_within_batches, updates.schema)
    return locally_deduped.dropDuplicates(["update_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["update_id"], return_index=True)
        yield batch.take(first_indices)


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
