"""Test the skew-handling operators against simple reference implementations."""

from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    when,
)

from simmerpot.operators.components import connected_components
from simmerpot.operators.links import link_groups
from simmerpot.operators.skew import salted_join
from simmerpot.operators.timelines import min_over_later_events, state_periods
from simmerpot.session import session_settings
from tests.support import assert_rows, at, make_df, make_recipes_df, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 100 + [None] * 50 + ["lonely"] * 30 + [f"k{i}" for i in range(120)]
    df = make_df(spark, list(enumerate(keys)), "id int, key string")
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("k7", 4), ("unused", 5)]
    lookup_df = make_df(spark, lookup_rows, "key string, value int")

    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    salted_df = salted_join(df, lookup_df, ["key"], "id", how, rows_per_slice=7)
    assert collect_rows(salted_df) == collect_rows(expected_df)


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        salted_join(spark.range(1), make_df(spark, [(0,)], "id int"), ["id"], "id")


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(30_000).withColumn("key", when(col("id") >= 10_000, col("id")))
    lookup_df = df.select("key").distinct()
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_join(df, lookup_df, ["key"], "id", rows_per_slice=100)
        row_counts = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]

    assert sum(row_counts) == 30_000
    assert max(row_counts) < 3_000


def test_min_over_later_events_matches_reference(spark):
    rng = Random(2)
    times = [None, *(at(seconds=second) for second in range(-100, 400, 7))]
    events = [
        (
            rng.choice(["hot", "hot", "a", None]),
            rng.choice(times),
            rng.choice([None, i]),
        )
        for i in range(300)
    ]
    valid_events = [event for event in events if event[0] and event[1]]
    expected = {
        (key, time, min(later))
        for key, time, _ in valid_events
        if (
            later := [
                v for k, t, v in valid_events if k == key and t > time and v is not None
            ]
        )
    }

    df = make_df(spark, events, "key string, time timestamp, value int")
    assert_rows(
        min_over_later_events(df, "key", "time", col("value"), "least"), *expected
    )


@pytest.mark.parametrize("states", ["xy", "xxxxxxxxxy"])
def test_state_periods_within_and_across_time_buckets(spark, states):
    rng = Random(3)
    event_counts = {"hot": 300, "sparse": 20, "single": 1}
    events = [
        (key, at(seconds=second), rng.choice(states))
        for key, count in event_counts.items()
        for second in sorted(rng.sample(range(-900, 1800), count))
    ]
    runs = [list(run) for _, run in groupby(events, lambda event: (event[0], event[2]))]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], None]):
        key, start, state = run[0]
        end = next_run[0][1] if next_run and next_run[0][0] == key else None
        expected.append((key, start, end, state, len(run)))

    df = make_df(spark, events, "key string, time timestamp, state string")
    assert_rows(state_periods(df, "key", "time", "state"), *expected)


@pytest.mark.parametrize("edges_per_batch", [3, 10_000])
def test_connected_components_of_chain_star_and_ring(spark, edges_per_batch):
    nodes = Random(4).sample(range(-(2**40), 2**40), 150)
    chain, star, ring, pair, loop = (
        nodes[i:j] for i, j in pairwise([0, 80, 140, 147, 149, 150])
    )
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *[tuple(pair), tuple(reversed(pair)), tuple(loop * 2)],
    ]

    batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)}
    with session_settings(spark, batch_conf):
        labels = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    result = (
        labels.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows(
        result, *((tuple(sorted(group)),) for group in (chain, star, ring, pair, loop))
    )


def test_image_is_placeholder_only_above_url_limit(spark):
    links = [
        *[
            ("a", "shared"),
            ("b", "shared"),
            ("b", "shared"),
            (None, "shared"),
            ("", "shared"),
        ],
        *[
            ("c", "stock"),
            ("d", "stock"),
            ("e", "stock"),
            (None, "stock"),
            (None, "stock"),
        ],
        *[("shared", None), ("c", "")],
    ]
    recipes = make_recipes_df(
        spark, *({"url": url, "image": image} for url, image in links)
    )

    groups = sorted(link_groups(recipes, max_urls_per_image=2).collect())
    assert [row.group_id for row in groups] == [0, 0, 0, 0, 0, 5, 6, 7, 8, 9, 10, 5]
    assert [row.group_size for row in groups] == [5, 5, 5, 5, 5, 2, 1, 1, 1, 1, 1, 2]
