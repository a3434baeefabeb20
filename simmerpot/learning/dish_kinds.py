"""Cluster recipes into dish types by their ingredient terms."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, size, xxhash64

from simmerpot.functions.arrays import counts_to_offsets
from simmerpot.learning.vocabulary import Vocabulary
from simmerpot.operators.terms import with_term_ids
from simmerpot.sources.scratch import materialize

_CLUSTERS_PER_KIND = 4


def cluster_by_terms(
    recipes: DataFrame,
    terms: DataFrame,
    num_clusters: int = 16,
    seed: int = 0,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return `term_count` and a `cluster_id` below `num_clusters` for each recipe with any terms.

    Standard k-means often converges to a local optimum that merges two dish types and splits
    another, and each restart would cost many passes over the data. Instead, it runs once with
    extra clusters until the relative decrease in squared error is within `tolerance`, and the
    resulting centres are then merged.

    Initial centres are sampled by a hash of the terms, and each iteration aggregates only integers.
    Unlike with MLlib, the result is therefore independent of the input partitioning.
    """
    recipe_terms = with_term_ids(recipes, terms).select(
        "recipe_id", "term_ids", size("term_ids").alias("term_count")
    )
    recipe_terms = materialize(recipe_terms.filter(col("term_count") > 0), "baskets")
    vocabulary = Vocabulary.complete(recipe_terms, "term_ids")
    if not vocabulary.entries:
        return recipe_terms.select(
            "recipe_id", "term_count", lit(0).alias("cluster_id")
        )

    baskets = recipe_terms.select("term_ids")
    term_ids = np.sort(vocabulary.entries)
    candidates = baskets.distinct().orderBy(xxhash64(lit(seed), "term_ids"))
    initial_centres = [
        np.isin(term_ids, row.term_ids)
        for row in candidates.take(num_clusters * _CLUSTERS_PER_KIND)
    ]
    centres, error = _Centres(term_ids, np.array(initial_centres, float)), np.inf
    while True:
        centres, sizes = centres.moved(baskets)
        previous_error = error
        error = sum(vocabulary.row_counts) - sizes @ np.square(centres.means).sum(
            axis=1
        )
        if previous_error - error <= tolerance * abs(error):
            break
    centre_to_cluster = np.array(
        merge_centres(centres.means, sizes.tolist(), num_clusters), np.int32
    )

    @arrow_udf("int")
    def assign_cluster(term_id_lists: pa.Array) -> pa.Array:
        return pa.array(centre_to_cluster[centres.nearest(term_id_lists)])

    return recipe_terms.select(
        "recipe_id", "term_count", assign_cluster("term_ids").alias("cluster_id")
    )


@dataclass(frozen=True)
class _Centres:
    """K-means centres: `means` has a row per cluster and a column per id in sorted `term_ids`."""

    term_ids: np.ndarray
    means: np.ndarray

    def nearest(self, baskets: pa.ListArray) -> np.ndarray:
        column_indices = self._columns(baskets)
        lengths = baskets.value_lengths().to_numpy()
        offsets = counts_to_offsets(lengths)
        means_by_term = self.means.T.copy()
        scores = np.tile(-np.square(self.means).sum(axis=1) / 2, (len(baskets), 1))
        for position in range(lengths.max(initial=0)):
            row_indices = np.flatnonzero(lengths > position)
            scores[row_indices] += means_by_term[
                column_indices[offsets[row_indices] + position]
            ]
        return scores.argmax(axis=1)

    def moved(self, baskets: DataFrame) -> tuple["_Centres", np.ndarray]:
        """Run one k-means iteration and return the centres and sizes of the non-empty clusters."""
        partial_counts = baskets.mapInArrow(self._count, "cell long, count long")
        flat_indices, counts = (
            partial_counts.groupBy("cell").sum("count").toArrow().columns
        )
        totals = np.zeros((len(self.means), len(self.term_ids) + 1))
        totals.flat[flat_indices.to_numpy()] = counts.to_numpy()
        totals = totals[totals[:, -1] > 0]
        return _Centres(self.term_ids, totals[:, :-1] / totals[:, -1:]), totals[:, -1]

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's sparse count matrix: each cluster's term counts, then its size."""
        width = len(self.term_ids) + 1
        counts = np.zeros(len(self.means) * width, np.int64)
        for (baskets,) in (batch.columns for batch in batches):
            row_offsets = self.nearest(baskets) * width
            np.add.at(
                counts,
                np.repeat(row_offsets, baskets.value_lengths())
                + self._columns(baskets),
                1,
            )
            np.add.at(counts, row_offsets + width - 1, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    def _columns(self, baskets: pa.ListArray) -> np.ndarray:
        return np.searchsorted(self.term_ids, baskets.flatten().to_numpy())


def merge_centres(
    centres: np.ndarray, sizes: list[int], num_clusters: int
) -> list[int]:
    """Merge centres using Ward linkage and return the zero-based cluster label of each."""
    centres = centres.astype(float)
    weights = np.array(sizes, float) + 1e-9
    labels = np.arange(len(centres))
    while len(active_ids := np.unique(labels)) > num_clusters:
        dot_products = centres[active_ids] @ centres[active_ids].T
        active_weights = weights[active_ids]
        squared_distances = (
            np.add.outer(dot_products.diagonal(), dot_products.diagonal())
            - 2 * dot_products
        )
        cost = (
            squared_distances
            * np.outer(active_weights, active_weights)
            / np.add.outer(active_weights, active_weights)
        )
        np.fill_diagonal(cost, np.inf)
        pair = active_ids[list(np.unravel_index(cost.argmin(), cost.shape))]
        centres[pair[0]] = np.average(centres[pair], axis=0, weights=weights[pair])
        weights[pair[0]] = weights[pair].sum()
        labels[labels == pair[1]] = pair[0]
    return np.searchsorted(active_ids, labels).tolist()
