"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

The graph is represented as groups of connected nodes, initially one per edge. In each iteration,
every task merges overlapping groups locally and picks a leader for each merged group. If different
tasks assign different leaders to a node, those leaders form a group in the next iteration.
Leaders are chosen by a hash that is reseeded every iteration, so even a long chain shrinks by a
constant fraction each time. The algorithm terminates when no groups remain.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, coalesce, collect_set, size

from simmerpot.functions.arrays import mix64
from simmerpot.sources.scratch import Workspace, materialize


def connected_components(
    edges: DataFrame, output_workspace: Workspace | None = None
) -> DataFrame:
    """Return the `component` of each `node` in `edges`, which has long columns `a` and `b`.

    A component is identified by one of its nodes. Each node contributes one shuffle row per Arrow
    batch, regardless of its degree. Labels are propagated back through plain shuffle joins, so
    adaptive query execution can split partitions skewed by a leader with many nodes.

    `edges` must come from materialized tables so that a retried task merges the same batches. The
    result is also materialized, in `output_workspace` if given or otherwise as a persistent table.
    """
    groups = edges.select(array("a", "b").cast("array<long>").alias("leaders"))
    with Workspace(edges.sparkSession, "contraction") as workspace:
        mappings = []
        while not mappings or not groups.isEmpty():
            assignments = groups.mapInArrow(
                partial(_union_roots, seed=len(mappings)), "node long, leader long"
            )
            node_leaders = workspace.store(
                assignments.groupBy("node").agg(collect_set("leader").alias("leaders"))
            )
            mappings.append(
                node_leaders.select("node", array_min("leaders").alias("leader"))
            )
            groups = node_leaders.filter(size("leaders") > 1).select("leaders")

        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = mapping.join(labels.toDF("leader", "top"), "leader", "left")
            labels = joined.select("node", coalesce("top", "leader"))
        labels = labels.toDF("node", "component")
        return (
            output_workspace.store(labels)
            if output_workspace
            else materialize(labels, "components")
        )


def _union_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on the groups in each batch, yielding every node with its root as leader."""
    for batch in batches:
        groups = batch.column(0)
        members = groups.flatten().to_numpy()
        ranks = mix64(mix64(members.view(np.uint64)) + np.uint64(seed))
        _, first_indices, src = np.unique(ranks, return_index=True, return_inverse=True)
        sizes = groups.value_lengths().to_numpy()
        dst = np.repeat(src[np.cumsum(sizes) - sizes], sizes)

        nodes = members[first_indices]
        root = np.arange(len(first_indices))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "leader": nodes[root]})
