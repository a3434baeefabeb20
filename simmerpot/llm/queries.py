"""Queries that take `(spark, data_dir)` and run the operators with their production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from simmerpot.llm.decontamination import flag_contamination
from simmerpot.llm.language_id import identify_language, train_dictionaries
from simmerpot.llm.mixing import assign_cyclic_weights, mix_sources
from simmerpot.llm.near_dedup import cluster_near_duplicates
from simmerpot.llm.paragraph_dedup import remove_repeated_paragraphs
from simmerpot.llm.similarity import Jaccard
from simmerpot.llm.suffix_dedup import remove_repeated_strings
from simmerpot.llm.tables import read_table
from simmerpot.llm.token_store import read_token_store, write_token_store
from simmerpot.llm.toxicity import score_toxicity
from simmerpot.llm.toxicity_training import fit_toxicity
from simmerpot.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"

# DuckDB reference query for `near_duplicates`. Compares all pairs that share a shingle.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', three[1], three[2], three[3])
        FOR three IN list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]
    ]) AS shingle
    FROM worded
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM overlapping JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    doc_id,
    coalesce(any_value(size), 0) AS n_shingles,
    min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    dictionaries = train_dictionaries(docs.filter(~col("held_out")))
    return identify_language(
        docs.select("doc_id", "held_out", "text"), dictionaries
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The 20% marked `held_out` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return score_toxicity(texts, model).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 85% over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, Jaccard(shingle_words=3, percent=85))


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping the first occurrence of each."""
    return remove_repeated_paragraphs(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing repeated substrings of at least 400 bytes.

    `n_repeated_words` counts the words in repeated passages of over 50 words, removed or not.
    """
    docs = read_table(spark, data_dir, "documents")
    cleaned = remove_repeated_strings(docs, min_bytes=400, passage_words=51)
    digest = sha2("kept", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", digest, "n_repeated_words"
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report each document's closest item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, capped at 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and summarize what is read back."""
    return store_and_verify(read_table(spark, data_dir, "documents"))


def store_and_verify(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read back each document's offset and checksum.

    `folder` defaults to a new scratch directory, and `tokenizer_dir` to the `TOKENIZER_DIR`
    environment variable.
    """
    folder = folder or scratch_folder(docs.sparkSession, "tokens")
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_store(docs, folder, str(tokenizer_file))
    return read_token_store(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
