"""Find near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes new minhashes for every hash table. Here each document has only a few half
keys, and each pair of them forms the key of one table (Andoni and Indyk, SODA 2006; Christiani,
SISAP 2019). At a threshold of 85%, 48 minhashes give 120 tables that would otherwise need 720.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from simmerpot.llm.minhash import SIGNATURE_SCHEMA, ShingleSets
from simmerpot.llm.rows import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    pack_row,
    row_key,
)
from simmerpot.llm.similarity import Jaccard, with_item_numbers, cluster_by_similarity
from simmerpot.llm.words import byte_lengths, small_batches
from simmerpot.sources.scratch import Workspace, materialize

MINHASHES_PER_HALF = 3


def required_half_keys(similarity: float, miss_rate: float) -> int:
    """Return the fewest half keys for which two match with probability >= `1 - miss_rate`."""
    p_match = similarity**MINHASHES_PER_HALF
    return next(
        halves
        for halves in count(2)
        if (1 - p_match) ** halves + halves * p_match * (1 - p_match) ** (halves - 1)
        <= miss_rate
    )


def cluster_near_duplicates(
    docs: DataFrame, measure: Jaccard = Jaccard(), miss_rate: float = 1e-5
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and the document with that id is
    kept. Every match is verified on the full shingle sets. A pair exactly at the threshold is
    missed with probability at most `miss_rate`, and more similar pairs far less often.

    Null or blank texts have no shingles and match nothing. Each input row produces one output row,
    including duplicates. Null ids sort last. Other columns are ignored, and empty input produces
    empty output.
    """
    doc_id, component_id = (
        nullif(name, lit(NULL_ID_SENTINEL)) for name in ("row_id", "leader.row_id")
    )
    return _with_representatives(docs, measure, miss_rate).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, measure: Jaccard = Jaccard(), miss_rate: float = 1e-5
) -> DataFrame:
    """Keep the first document of each cluster found by `cluster_near_duplicates`.

    All columns are preserved. Rows with the same id and text are deduplicated.
    """
    clustered = _with_representatives(docs, measure, miss_rate)
    duplicates = (
        clustered.filter(struct(*ROW_KEY) != col("leader")).select(*ROW_KEY).distinct()
    )
    rows = docs.select(*row_key(), pack_row(docs)).dropDuplicates(ROW_KEY)
    return rows.join(duplicates, ROW_KEY, "anti").select("row.*")


def _with_representatives(
    docs: DataFrame, measure: Jaccard, miss_rate: float
) -> DataFrame:
    """Return each row's key, `n_shingles` and `leader`, the key of the first row in its cluster."""
    texts = select_keyed_texts(docs)
    halves = required_half_keys(measure.percent / 100, miss_rate)
    signatures = texts.mapInArrow(
        partial(_compute_signatures, width=measure.shingle_words, halves=halves),
        f"{ROW_KEY_SCHEMA}, start long, end long, {SIGNATURE_SCHEMA}",
    )
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        items = work.store(with_item_numbers(signatures))
        clusters = cluster_by_similarity(
            work, texts, items, partial(_build_half_key_buckets, work), measure
        )
        representative = struct(
            *(coalesce(f"leader.{name}", name).alias(name) for name in ROW_KEY)
        )
        clustered = items.join(clusters, "digest", "left")
        return materialize(
            clustered.select(*ROW_KEY, "n_shingles", representative.alias("leader")),
            "classes",
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, halves: int
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1 << 19):
        sets = ShingleSets.of_texts(batch["text"], width)
        yield pa.record_batch(
            {name: batch[name] for name in ROW_KEY}
            | {
                "start": np.zeros(len(batch), np.int64),
                "end": byte_lengths(batch["text"]),
            }
            | sets.signatures(halves, MINHASHES_PER_HALF)
        )


def _build_half_key_buckets(work: Workspace, nodes: DataFrame) -> DataFrame:
    """Assign each node to one LSH bucket per pair of its half keys.

    A half key unique to one node cannot produce a collision. Filtering these out first means most
    documents generate no table keys at all.
    """
    halves = nodes.select("node", explode("keys").alias("half"))
    shared = work.store(halves.groupBy("half").count().filter(col("count") > 1))
    candidates = halves.join(shared, "half").groupBy("node")
    candidates = work.store(
        candidates.agg(sort_array(collect_list("half")).alias("halves"))
    )

    def hash_with_preceding(half: Column, index: Column) -> Column:
        return transform(F.slice("halves", 1, index), lambda prev: xxhash64(prev, half))

    table_keys = flatten(transform("halves", hash_with_preceding))
    return candidates.select("node", explode(table_keys).alias("bucket"))
