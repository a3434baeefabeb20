"""Parquet tables that are written in batches and are safe to read at any time.

Each batch is a `batch=<id>` directory, committed once Spark writes its `_SUCCESS` marker.
Committed batches are immutable, so an interrupted write leaves the table unchanged and batch
writes are idempotent. Each table must have only one writer at a time.

This module does not remove old batches. In a versioned table, only the latest two versions are
read, the older one when a stream replays a batch. Likewise, a keyed table needs only its latest
two snapshots, plus the deltas and changes after the older one. A retention job may remove the rest.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, xxhash64
from pyspark.sql.types import StructType

from simmerpot.sources.files import join_path, is_file, list_names, stored_bytes

_PREFIX = "batch="
_NO_BATCH = -1
# Number of hash buckets for keys. This bounds the size of any broadcast set of bucket IDs.
_CELLS = 1 << 22


@dataclass(frozen=True)
class BatchTable:
    """A table of numbered batches, used either as appended increments or as full versions."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: str | None = None

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write `df` as this batch unless it is already committed, and return the stored rows."""
        if self.has(batch_id):
            # A stateful stream commits its state only when the batch is fully consumed.
            df.write.save(format="noop", mode="append")
        else:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(
                self.folder(batch_id), mode="overwrite", partitionBy=self.partition_by
            )
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self.folder(i)
            for i in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_version(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, considering only IDs below `before` if given."""
        batch_id = self.last_id(before)
        return self.read([] if batch_id == _NO_BATCH else [batch_id])

    def batch_ids(self, after: int = _NO_BATCH) -> list[int]:
        """Return the committed batch IDs greater than `after`, in ascending order."""
        return [i for i in self._started() if i > after and self.has(i)]

    def last_id(self, before: int | None = None) -> int:
        """Return the latest committed batch ID (below `before`, if given), or -1 if none exists."""
        candidate_ids = (
            i for i in reversed(self._started()) if before is None or i < before
        )
        return next(filter(self.has, candidate_ids), _NO_BATCH)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return is_file(self.spark, join_path(self.folder(batch_id), "_SUCCESS"))

    def size(self, batch_ids: Iterable[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            stored_bytes(self.spark, self.folder(batch_id)) for batch_id in batch_ids
        )

    def folder(self, batch_id: int) -> str:
        """Return the path of the batch directory."""
        return join_path(self.path, f"{_PREFIX}{batch_id}")

    def _started(self) -> list[int]:
        suffixes = (
            name.removeprefix(_PREFIX) for name in list_names(self.spark, self.path)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def append_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append `df` to the table at `path`, once per batch ID, and return the stored rows."""
    return BatchTable(df.sparkSession, path, df.schema).write(batch_id, df)


class KeyedTable:
    """A keyed merge-on-read table, stored as a snapshot, a delta and subsequent change batches.

    An upsert writes only its own rows. Every `compact_every` batches, the changes are compacted
    into a new delta. The snapshot is rewritten only once the delta and changes reach
    `rewrite_share` of its size. Rewrites and reads shuffle only the snapshot rows that share a
    hash bucket with a changed key.

    `combine` must reduce any set of the table's rows to the current rows for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
        rewrite_share: float = 0.25,
    ) -> None:
        self.snapshots = BatchTable(spark, join_path(path, "snapshots"), schema)
        self.deltas = BatchTable(spark, join_path(path, "deltas"), schema)
        self.changes = BatchTable(spark, join_path(path, "changes"), schema)
        self._keys = keys
        self._combine = combine
        self._compact_every = compact_every
        self._rewrite_share = rewrite_share

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Apply a batch of changes and return its stored rows. New batch IDs must increase."""
        if batch_id < self.next_id() and not self.changes.has(batch_id):
            raise ValueError(
                f"batch {batch_id} is older than the table at {self.changes.path}"
            )
        snapshot, delta, changes = self._current()
        if len(changes) >= self._compact_every:
            pending_bytes = self.deltas.size(delta) + self.changes.size(changes)
            if pending_bytes >= self._rewrite_share * self.snapshots.size(snapshot):
                self.compact()
            else:
                self.deltas.write(
                    changes[-1], self._combine(self._read_pending(delta, changes))
                )
        return self.changes.write(batch_id, df)

    def read(self) -> DataFrame:
        """Return the current rows for each key."""
        snapshot, delta, changes = self._current()
        snapshot_df = self.snapshots.read(snapshot)
        pending_df = self._read_pending(delta, changes)
        if not snapshot:
            return self._combine(pending_df)
        if not (delta or changes):
            return snapshot_df
        merged_df = self._combine(
            self._by_cells(snapshot_df, pending_df, "semi").union(pending_df)
        )
        return self._by_cells(snapshot_df, pending_df, "anti").unionByName(merged_df)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the unmerged rows for `keys`, plus any hash collisions, without shuffling them."""
        snapshot, delta, changes = self._current()
        unmerged_df = self.snapshots.read(snapshot).union(
            self._read_pending(delta, changes)
        )
        return self._by_cells(unmerged_df, keys, "semi")

    def compact(self) -> None:
        """Compact all changes into a new snapshot that any Parquet reader can use directly."""
        last_change_id = self.changes.last_id()
        if last_change_id > self.snapshots.last_id():
            self.snapshots.write(last_change_id, self.read())

    def next_id(self) -> int:
        """Return the batch ID following the highest committed one."""
        return max(self.snapshots.last_id(), self.changes.last_id()) + 1

    def _current(self) -> tuple[list[int], list[int], list[int]]:
        """Return the snapshot, delta and change batch IDs that make up the current table."""
        snapshot_id = self.snapshots.last_id()
        delta_id = self.deltas.last_id()
        return (
            [snapshot_id] if snapshot_id != _NO_BATCH else [],
            [delta_id] if delta_id > snapshot_id else [],
            self.changes.batch_ids(after=max(snapshot_id, delta_id)),
        )

    def _read_pending(self, delta: list[int], changes: list[int]) -> DataFrame:
        return self.deltas.read(delta).union(self.changes.read(changes))

    def _by_cells(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        buckets = keys.select(self._cell().alias("_cell")).distinct()
        return df.join(broadcast(buckets), self._cell() == col("_cell"), how)

    def _cell(self) -> Column:
        return pmod(xxhash64(*self._keys), _CELLS)
