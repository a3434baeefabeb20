import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from simmerpot.sources.batch_tables import BatchTable, KeyedTable
from simmerpot.sources.scratch import Workspace, materialize, scratch_folder
from tests.support import assert_rows, make_df

SCHEMA = "key string, amount bigint"


def added(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={"spark.master": master}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "numbers")


def test_scratch_folder_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={"spark.master": "local[*]"}, sparkContext=context)

    first_dir = scratch_folder(session, "numbers")
    second_dir = scratch_folder(session, "numbers")
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(second_dir).parent
    assert Path(first_dir).is_relative_to(tmp_path)


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark, "steps") as workspace:
        intermediate_df = workspace.store(spark.range(3))
        result_df = materialize(intermediate_df, "result")
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3


def test_small_upserts_do_not_shuffle_or_rewrite_large_snapshot(spark, tmp_path):
    input_row_counts = []

    def aggregate_spy(rows):
        input_row_counts.append(rows.count())
        return added(rows)

    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], aggregate_spy, compact_every=2
    )
    table.snapshots.write(
        0, spark.range(50_000).selectExpr("string(id) AS key", "id AS amount")
    )
    for batch_id in range(1, 6):
        table.upsert(batch_id, make_df(spark, [("7", 1), ("new", 1)], SCHEMA))

    assert (table.snapshots.batch_ids(), table.deltas.batch_ids()) == ([0], [2, 4])
    amounts = dict(table.read().collect())
    assert (len(amounts), amounts["6"], amounts["7"], amounts["new"]) == (
        50_001,
        6,
        12,
        5,
    )
    assert max(input_row_counts) < 10


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    assert table.read_version().isEmpty()

    for batch_id, amount in [(2, 1), (10, 2), (10, 3)]:
        table.write(batch_id, make_df(spark, [("a", amount)], SCHEMA))

    assert_rows(table.read(), ("a", 1), ("a", 2))
    assert_rows(table.read_version(), ("a", 2))
    assert_rows(table.read_version(before=10), ("a", 1))


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.write(0, make_df(spark, [("a", 1)], SCHEMA))
    table.write(1, make_df(spark, [("half", 0)], SCHEMA))
    Path(table.folder(1), "_SUCCESS").unlink()
    assert_rows(table.read(), ("a", 1))

    table.write(1, make_df(spark, [("b", 2)], SCHEMA))
    assert_rows(table.read(), ("a", 1), ("b", 2))


def test_compaction_and_replays_do_not_change_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], added, compact_every=2)
    for batch_id in [0, 1, 1, 2, 4, 4, 5, 2]:
        table.upsert(batch_id, make_df(spark, [("a", 1)], SCHEMA))

    assert table.snapshots.batch_ids() == [1, 4]
    assert_rows(table.read(), ("a", 5))
    assert_rows(added(table.look_up(make_df(spark, [("a",)], "key string"))), ("a", 5))
    table.compact()
    assert_rows(spark.read.parquet(table.snapshots.folder(5)), ("a", 5))
    with pytest.raises(ValueError, match="older"):
        table.upsert(3, make_df(spark, [("a", 1)], SCHEMA))
