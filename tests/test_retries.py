"""Retrying a partially completed task, as after executor loss, must not change the results."""

import pytest
from pyspark import TaskContext

from simmerpot.jobs.publish import publish, summarise_published
from simmerpot.operators.distributions import unusually_long
from simmerpot.operators.links import link_groups
from simmerpot.operators.samples import sample_errors_by_site
from simmerpot.sources.scratch import scratch_folder
from simmerpot.sources.tables import read_recipes
from tests.support import collect_rows


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits half a batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the task was lost")
            yield batch[len(batch) // 2 :]

    return df.mapInArrow(inject_failure, df.schema)


def published(recipes):
    path = scratch_folder(recipes.sparkSession, "published")
    publish(recipes, path)
    return summarise_published(recipes.sparkSession, path)


@pytest.mark.parametrize(
    "job", [link_groups, unusually_long, sample_errors_by_site, published]
)
def test_task_retries_do_not_change_results(spark, awkward_dir, job):
    recipes = read_recipes(spark, awkward_dir)
    assert collect_rows(job(fail_first_attempt(recipes))) == collect_rows(job(recipes))
