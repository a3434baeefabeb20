"""Cluster the texts in LSH buckets into connected components of verified matches.

Comparing all pairs in a bucket would be quadratic in the number of duplicates, or of documents that
share boilerplate. Only the clusters are needed, so most comparisons can be skipped:

1. Identical shingle sets are deduplicated into one node.
2. Each node is compared with one pivot per bucket, and the matches form the initial clusters.
3. A bucket is resolved if its members are now all in one cluster, or if it has only two.
4. Members of the remaining buckets go through an exact similarity join, across clusters only, with
   the prefix and positional filters of PPJoin (Xiao et al., WWW 2008). These prune texts that share
   only common passages. Each node is compared with a representative first, then with all remaining
   candidates.

As a result, no bucket is capped and no match within a bucket is lost. Hot keys are pre-aggregated
and joined only to materialized tables, where adaptive query execution can split skewed partitions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    isnotnull,
    log2,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    struct,
)

from simmerpot.functions.columns import integer_divide
from simmerpot.llm.minhash import ShingleSets
from simmerpot.llm.rows import ROW_KEY
from simmerpot.llm.words import small_batches
from simmerpot.operators.components import connected_components
from simmerpot.sources.scratch import Workspace

SPAN_KEY = [*ROW_KEY, "start", "end"]


@dataclass(frozen=True)
class Jaccard:
    """A Jaccard similarity threshold: at least `percent`, over shingles of `shingle_words` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )


def cluster_by_similarity(
    work: Workspace,
    texts: DataFrame,
    items: DataFrame,
    build_buckets: Callable[[DataFrame], DataFrame],
    measure: Jaccard,
) -> DataFrame:
    """Map each `digest` in a multi-item cluster to `leader`, the span key of the first item in it.

    `items` is a materialized table of signatures, each with a unique `number` and a `SPAN_KEY`
    identifying a byte range in one of the keyed `texts`. `build_buckets` maps (`node`, `keys`) rows
    to (`node`, `bucket`) rows. The result is only readable while `work` is open.
    """
    nodes = work.store(_deduplicate_sets(items))
    buckets = build_buckets(nodes.select("node", "keys"))
    sizes = buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("held")
    )
    members = work.store(
        buckets.join(work.store(sizes.filter(col("held") > 1)), "bucket")
    )
    candidates = nodes.join(members.select("node").distinct(), "node")
    sets = work.store(_rebuild_shingle_sets(texts, candidates, measure.shingle_words))

    edges = work.store(
        _verified(members.select("pivot", "node"), sets, measure.percent)
    )
    components = connected_components(edges, work)
    unresolved = _find_unresolved_nodes(work, members, components)
    prefixes = work.store(
        _select_prefix_shingles(work, sets.join(unresolved, "node"), measure.percent)
    )
    for generate_pairs in (
        ()
        if prefixes.isEmpty()
        else (_pair_with_representatives, _pair_across_clusters)
    ):
        new_edges = work.store(
            _verified(generate_pairs(work, prefixes), sets, measure.percent)
        )
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = connected_components(edges, work)
            prefixes = _with_component(prefixes.drop("component"), components)

    labeled = nodes.drop("keys").join(components, "node", "left")
    clustered = labeled.filter(isnotnull("component") | (col("copies") > 1))
    clustered = work.store(
        clustered.withColumn("component", coalesce("component", "node"))
    )
    representatives = work.store(
        clustered.groupBy("component").agg(F.min("place").alias("leader"))
    )
    return clustered.join(representatives, "component").select("digest", "leader")


def with_item_numbers(items: DataFrame) -> DataFrame:
    """Add the unique `number` that `cluster_by_similarity` needs. Stable only once materialized."""
    return items.withColumn("number", monotonically_increasing_id())


def _deduplicate_sets(items: DataFrame) -> DataFrame:
    """Build one node per distinct set. Frequent sets get the lowest ids, as they make good pivots."""
    frequency_offset = shiftleft(floor(log2(count("*"))), 56)
    return (
        items.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            (F.min("number") - frequency_offset).alias("node"),
            count("*").alias("copies"),
            F.min(struct(*SPAN_KEY)).alias("place"),
            first("keys").alias("keys"),
        )
    )


def _rebuild_shingle_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Recompute the shingle sets of `nodes`. Sets are larger than texts, so aren't stored up front."""
    spans = collect_list(struct("node", "start", "end")).alias("spans")
    spans_by_doc = nodes.select("node", "place.*").groupBy(*ROW_KEY).agg(spans)
    return (
        texts.join(spans_by_doc, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .select("text", "spans")
        .mapInArrow(
            partial(_shingle_spans, width=width), "node long, shingles array<long>"
        )
    )


def _shingle_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
        )
        node_texts = {
            span["node"]: text[span["start"] : span["end"]]
            for text, spans in rows
            for span in spans
        }
        sets = ShingleSets.of_texts(pa.array(node_texts.values(), pa.string()), width)
        yield pa.record_batch(
            {"node": np.fromiter(node_texts, np.int64), "shingles": sets.as_arrow()}
        )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    The first node of a pair may be a hot key. It is joined last, when each row already holds a set,
    so that its partition's size reflects the workload and triggers skew splitting.
    """
    distinct = pairs.toDF("a", "b").filter(col("a") != col("b")).distinct()
    joined = distinct.join(sets.toDF("b", "of_b"), "b").join(
        sets.toDF("a", "of_a"), "a"
    )
    overlap = F.size(array_intersect("of_a", "of_b")).cast("long")
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    return joined.filter((100 + percent) * overlap >= percent * total_size).select(
        "a", "b"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("is_mixed")


def _find_unresolved_nodes(
    work: Workspace, members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the nodes, with their components, in buckets that may contain undetected matches."""
    candidates = members.filter(col("held") > 2).select("bucket", "node")
    candidates = _with_component(candidates, components)
    unresolved = work.store(
        candidates.groupBy("bucket").agg(_has_multiple_components()).filter("is_mixed")
    )
    return work.store(
        candidates.join(unresolved, "bucket").select("node", "component").distinct()
    )


def _select_prefix_shingles(
    work: Workspace, sets: DataFrame, percent: int
) -> DataFrame:
    """Select the shingles of each set that could be the rarest shared with a cross-cluster match.

    The overlap then includes at most that shingle and the more frequent ones, which gives an upper
    bound, `reach`, on the size of the matching set.
    """
    size = F.size("shingles").cast("long").alias("size")
    shingles = sets.select("node", "component", size, "shingles").select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    counts = shingles.groupBy("shingle").agg(
        count("*").alias("uses"), _has_multiple_components()
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("uses"), "shingle")
    max_match_size = integer_divide(col("overlap") * (100 + percent), percent) - col(
        "size"
    )
    return (
        shingles.join(work.store(counts.filter("is_mixed")), "shingle")
        .withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("overlap") >= percent * col("size"))
        .select("shingle", "node", "component", "size", max_match_size.alias("reach"))
    )


def _pair_with_representatives(work: Workspace, prefixes: DataFrame) -> DataFrame:
    """Pair each set with each prefix shingle's representative: the set with the least unique text."""
    ranking = struct(col("reach") / col("size"), "node", "component", "size", "reach")
    representatives = work.store(
        prefixes.groupBy("shingle").agg(F.max(ranking).alias("centre"))
    )
    return (
        prefixes.join(representatives, "shingle")
        .filter(col("component") != col("centre.component"))
        .filter(
            (col("reach") >= col("centre.size")) & (col("centre.reach") >= col("size"))
        )
        .select(col("centre.node").alias("typical"), "node")
    )


def _pair_across_clusters(work: Workspace, prefixes: DataFrame) -> DataFrame:
    """Return all cross-cluster candidate pairs that pass the prefix and positional filters.

    Clusters are joined before their members, so no intra-cluster pairs are generated. The smaller
    set of a pair must have a `reach` of at least its own size.
    """
    may_be_smaller = col("reach") >= col("size")
    clusters = work.store(
        prefixes.groupBy("shingle", "component").agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            bool_or(may_be_smaller).alias("has_smaller"),
        )
    )

    def rename_for_self_join(df: DataFrame) -> DataFrame:
        renames = {name: f"other_{name}" for name in df.columns if name != "shingle"}
        return df.withColumnsRenamed(renames)

    sizes_compatible = (col("reach") >= col("other_size")) & (
        col("other_reach") >= col("size")
    )
    cluster_pairs = (
        clusters.filter("has_smaller")
        .join(rename_for_self_join(clusters), "shingle")
        .filter((col("component") != col("other_component")) & sizes_compatible)
        .select("shingle", "component", "other_component", "other_size", "other_reach")
    )
    return (
        prefixes.filter(may_be_smaller)
        .join(cluster_pairs, ["shingle", "component"])
        .filter(sizes_compatible)
        .drop("other_size", "other_reach")
        .join(rename_for_self_join(prefixes), ["shingle", "other_component"])
        .filter(
            sizes_compatible
            & (array("size", "node") < array("other_size", "other_node"))
        )
        .select("other_node", "node")
    )
