"""Exact set similarity join that finds one match per query set without comparing all pairs.

Uses prefix filtering: with items sorted rarest first, two sets with enough overlap must share an
item in their prefixes, so both land in that item's bucket (Wang, Li and Feng, SIGMOD 2012).

A bucket is compared exhaustively if that takes at most `PAIRS_PER_MEMBER` pairs per member.
Otherwise it is a hot bucket, and each query is first checked against a single candidate. One match
is enough, so this check resolves clusters of near-duplicates. The remaining members are shuffled to
a task, once each, and searched in memory. Shuffle volume therefore scales with members, not pairs.

Splitting replicates each member several times, so only buckets with more than `ITEMS_PER_TASK`
items are split instead, on both sides, by the next item that a pair would have to share. Sets that
share frequent items but little else are pruned in the process: a set is dropped once its remaining
items cannot reach the required overlap with the smallest set on the other side.
"""

from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    call_function,
    col,
    count_if,
    element_at,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from simmerpot.functions.columns import integer_divide, with_column_no_pushdown
from simmerpot.operators.bucket_search import MATCH_SCHEMA, search_bucket
from simmerpot.sources.scratch import Workspace, materialize

PAIRS_PER_MEMBER = 100
ITEMS_PER_TASK = 6_000_000

_COUNT_BUCKETS = 8_192


def find_similar(
    sets: DataFrame,
    min_similarity: Fraction,
    pairs_per_member: float = PAIRS_PER_MEMBER,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Return `id`, `match_id` and Jaccard `similarity` for each query set with a similar candidate.

    `sets` must have `id` (a unique long), `items` (a non-empty array of distinct longs) and `seeks`
    (true for a query set, false for a candidate). It is scanned twice.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    numerator, denominator = min_similarity.as_integer_ratio()
    size = F.size("items").cast("long")
    prepared = _sort_items_by_frequency(sets).withColumns(
        {"bits": _bit_signature("items"), "size": size}
    )

    with Workspace(sets.sparkSession, "similar-sets") as workspace:
        prepared, match_dfs = workspace.store(prepared), []
        min_match_size = integer_divide(size * numerator + denominator - 1, denominator)
        pending = prepared.withColumns(
            {"bucket": lit(0), "position": lit(0), "smallest_partner": min_match_size}
        )
        fits_in_task = col("bucket_items") <= items_per_task
        for depth in count(1):
            members = _split_buckets(
                workspace, pending, depth, min_similarity, pairs_per_member
            )
            pairs = _generate_candidate_pairs(members)
            match_dfs.append(
                workspace.store(_best_matches(pairs, prepared, min_similarity))
            )
            members = members.filter("is_crowded").drop("seeks", "size", "bits")
            if members.isEmpty():
                break
            unmatched = prepared.join(match_dfs[-1], "id", "anti")
            searchable = members.filter(fits_in_task).join(unmatched, "id")
            match_dfs.append(
                workspace.store(_search_in_tasks(searchable, depth, min_similarity))
            )
            if members.filter(~fits_in_task).isEmpty():
                break
            pending = members.filter(~fits_in_task).join(
                unmatched.join(match_dfs[-1], "id", "anti"), "id"
            )
            pending = pending.withColumn(
                "smallest_partner", greatest("smallest_partner", min_match_size)
            )
        return materialize(reduce(DataFrame.union, match_dfs), "matches")


def _split_buckets(
    workspace: Workspace,
    pending: DataFrame,
    depth: int,
    min_similarity: Fraction,
    pairs_per_member: float,
) -> DataFrame:
    """Split buckets by their `depth`-th shared item, whose index in each set is `position`."""
    numerator, denominator = (min_similarity / (1 + min_similarity)).as_integer_ratio()
    combined_size = col("size") + col("smallest_partner")
    min_overlap = integer_divide(
        combined_size * numerator + denominator - 1, denominator
    )
    prefix_length = (col("size") - greatest(min_overlap - depth, lit(0))).cast("int")

    position = col("position")
    next_positions = when(
        position < prefix_length, sequence(position + 1, prefix_length)
    )
    bucket = xxhash64("bucket", element_at("items", position)).alias("bucket")
    exploded = pending.withColumn("position", explode(next_positions))
    exploded = exploded.select(bucket, "id", "seeks", "size", "bits", "position")

    is_query = col("seeks")
    bucket_stats = exploded.groupBy("bucket").agg(
        (
            count_if(is_query) / F.count("*") * count_if(~is_query) > pairs_per_member
        ).alias("is_crowded"),
        F.sum("size").alias("bucket_items"),
        F.min(when(is_query, col("size"))).alias("smallest_seeker"),
        F.min(when(~is_query, struct("size", "position", "id", "bits"))).alias(
            "first_try"
        ),
    )
    bucket_stats = workspace.store(
        bucket_stats.dropna(subset=["smallest_seeker", "first_try"])
    )
    min_match_size = when(is_query, col("first_try.size")).otherwise(
        col("smallest_seeker")
    )
    members = exploded.join(bucket_stats, "bucket").withColumn(
        "smallest_partner", min_match_size
    )
    return workspace.store(members.filter(position <= prefix_length))


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each query with every candidate in its bucket, or only the smallest in a hot bucket.

    If the items that define a bucket are enough to match any candidate, they are enough to match
    the smallest. A match that shares no further items is therefore not missed.
    """
    queries = members.filter("seeks")
    candidate = struct("size", "position", "id", "bits").alias("offer")
    candidates = members.filter("NOT seeks AND NOT is_crowded").select(
        "bucket", candidate
    )
    exhaustive_pairs = queries.filter("NOT is_crowded").join(candidates, "bucket")
    return exhaustive_pairs.unionByName(
        queries.filter("is_crowded").withColumn("offer", col("first_try"))
    )


def _best_matches(
    pairs: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    # The bit signatures prune most pairs during the join, before the item arrays are fetched.
    numerator, denominator = (
        (1 - min_similarity) / (1 + min_similarity)
    ).as_integer_ratio()
    hamming_distance = bit_count(col("bits").bitwiseXOR(col("offer.bits"))).cast("long")
    may_match = (
        hamming_distance * denominator <= (col("size") + col("offer.size")) * numerator
    )
    pair_ids = (
        pairs.filter(may_match)
        .select("id", col("offer.id").alias("match_id"))
        .distinct()
    )

    items = sets.select("id", "items")
    joined = pair_ids.join(items.toDF("match_id", "match_items"), "match_id").join(
        items, "id"
    )
    overlap = F.size(array_intersect("items", "match_items"))
    similarity = overlap / (F.size("items") + F.size("match_items") - overlap)
    scored = with_column_no_pushdown(joined, "similarity", similarity)
    return _select_best_matches(
        scored.filter(col("similarity") >= float(min_similarity))
    )


def _search_in_tasks(
    members: DataFrame, depth: int, min_similarity: Fraction
) -> DataFrame:
    buckets = members.select(
        "bucket", "id", "seeks", "items", "bits", "position"
    ).groupBy("bucket")
    matches = buckets.applyInArrow(
        lambda table: search_bucket(table, depth, min_similarity), MATCH_SCHEMA
    )
    return _select_best_matches(matches)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best = F.max(struct("similarity", "match_id")).alias("best")
    return (
        matches.groupBy("id").agg(best).select("id", "best.match_id", "best.similarity")
    )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort `items` in ascending order of the number of candidate pairs each would generate.

    Items are counted per hash bucket to bound the number of counters. Any consistent ordering gives
    the correct result, so hash collisions only affect performance.
    """

    def hash_bucket(item: Column) -> Column:
        return pmod(F.hash(item), _COUNT_BUCKETS)

    pair_count = count_if("seeks").cast("double") * count_if(~col("seeks"))
    items = sets.select(explode("items").alias("item"), "seeks")
    cost_by_bucket = dict(
        items.groupBy(hash_bucket(col("item"))).agg(pair_count).collect()
    )
    # A string literal needs a single JVM call, whereas a list needs one per element.
    serialized_costs = " ".join(
        str(cost_by_bucket.get(i, 0)) for i in range(_COUNT_BUCKETS)
    )
    costs = split(lit(serialized_costs), " ").cast("array<double>")
    items_with_cost = transform(
        "items", lambda item: struct(costs[hash_bucket(item)], item.alias("item"))
    )
    return sets.withColumn("items", sort_array(items_with_cost)["item"])


def _bit_signature(items: str) -> Column:
    """Build a 64-bit XOR signature. Hamming distance is a lower bound on the number of differing items."""

    def flip_bit(signature: Column, item: Column) -> Column:
        index = pmod(xxhash64(item), 64).cast("int")
        return signature.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), index)
        )

    return aggregate(items, lit(0).cast("long"), flip_bit)
