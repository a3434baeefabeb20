"""The catalog and history must not depend on how updates are batched, ordered or replayed."""

from random import Random

import pytest
from pyspark.sql.functions import raise_error

from simmerpot.jobs.catalog import Catalog
from simmerpot.jobs.history import DifficultyHistory
from simmerpot.plans import pages
from simmerpot.plans.cross_check import cross_check_sql
from tests.support import (
    assert_rows,
    at,
    read_table,
    make_recipes_df,
    collect_rows,
    run_sql,
    make_table_df,
)


def make_updates_df(spark, *rows):
    """Build updates from (url, fetch hour, cook time) tuples. A cook time of None marks a delete."""
    records = [
        {
            "update_id": hour,
            "url": url,
            "fetched_at": at(hours=hour),
            "cooktime": cook_time,
            "is_deleted": cook_time is None,
        }
        for url, hour, cook_time in rows
    ]
    return make_table_df(spark, "recipe_updates", records)


def read_cook_times(catalog):
    return catalog.read().select("url", "cookTime")


@pytest.fixture
def catalog(spark, tmp_path):
    seeded_catalog = Catalog(spark, str(tmp_path))
    seed_rows = [
        ("a", "PT1M"),
        ("a", "PT2M"),
        ("b", "PT3M"),
        ("", "PT4M"),
        (None, "PT5M"),
    ]
    seeded_catalog.create(
        make_recipes_df(
            spark,
            *({"url": url, "cooktime": cook_time} for url, cook_time in seed_rows)
        )
    )
    return seeded_catalog


def test_stale_updates_do_not_overwrite_rows_or_undo_deletes(spark, catalog):
    assert_rows(read_cook_times(catalog), ("a", "PT2M"), ("b", "PT3M"))
    catalog.merge(make_updates_df(spark, ("a", 5, "PT50M"), ("b", 6, None)))
    catalog.compact()
    late_updates_df = make_updates_df(
        spark, ("a", 1, "PT10M"), ("b", 2, "PT20M"), ("c", 3, "PT30M")
    )
    for _ in range(2):
        catalog.merge(late_updates_df)
        assert_rows(read_cook_times(catalog), ("a", "PT50M"), ("c", "PT30M"))

    catalog.merge(make_updates_df(spark, ("b", 7, "PT7M")))
    assert_rows(read_cook_times(catalog), ("a", "PT50M"), ("b", "PT7M"), ("c", "PT30M"))


def test_failed_merge_leaves_catalog_unchanged(spark, catalog, tmp_path):
    updates_df = make_updates_df(spark, ("a", 1, None), ("c", 2, "PT9M"))
    failing_df = updates_df.repartition(2).withColumn(
        "name", raise_error("url").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        catalog.merge(failing_df)

    reopened_catalog = Catalog(spark, str(tmp_path))
    assert_rows(read_cook_times(reopened_catalog), ("a", "PT2M"), ("b", "PT3M"))
    reopened_catalog.create(make_recipes_df(spark))
    reopened_catalog.merge(updates_df)
    assert_rows(read_cook_times(reopened_catalog), ("b", "PT3M"), ("c", "PT9M"))


def test_merge_requires_existing_catalog(spark, tmp_path):
    with pytest.raises(RuntimeError):
        Catalog(spark, str(tmp_path)).merge(make_updates_df(spark))


def test_late_update_splits_existing_validity_period(spark, tmp_path):
    history = DifficultyHistory(spark, str(tmp_path))
    history.apply(
        make_updates_df(spark, ("a", 1, "PT5M"), ("a", 3, "PT6M"), ("b", 4, None))
    )
    unaffected_row = ("b", at(hours=4), None, "deleted", 1)
    assert_rows(history.read(), ("a", at(hours=1), None, "easy", 2), unaffected_row)

    history.apply(make_updates_df(spark, ("a", 2, "PT2H")))
    assert_rows(
        history.read(),
        ("a", at(hours=1), at(hours=2), "easy", 1),
        ("a", at(hours=2), at(hours=3), "hard", 1),
        ("a", at(hours=3), None, "easy", 1),
        unaffected_row,
    )
    changes_df = spark.read.parquet(str(tmp_path / "periods" / "changes" / "batch=1"))
    assert_rows(changes_df.select("url").distinct(), ("a",))


def test_history_handles_out_of_order_updates_and_interrupted_write(
    spark, awkward_dir, tmp_path
):
    updates = read_table(awkward_dir, "recipe_updates")
    Random(1).shuffle(updates)
    history = DifficultyHistory(spark, str(tmp_path))
    history.apply(make_table_df(spark, "recipe_updates", updates[:300]))
    history.apply(make_table_df(spark, "recipe_updates", updates[250:-10]))
    (tmp_path / "periods" / "changes" / "batch=1" / "_SUCCESS").unlink()
    history.apply(make_table_df(spark, "recipe_updates", updates[-10:]))

    expected = run_sql(cross_check_sql(pages.difficulty_history), awkward_dir)
    assert collect_rows(history.read()) == collect_rows(expected)
