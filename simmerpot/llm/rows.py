"""Helpers for keying documents and passing their columns through an operator unchanged."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, struct, xxhash64

from simmerpot.functions.columns import integer_divide

ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id long, row_hash long"
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> list[Column]:
    """Build the `ROW_KEY` columns, used to join results back to their documents.

    The key is non-null, deterministic, and sorts by id with nulls last. It distinguishes different
    texts with the same id or a null id. Rows with the same id and text share a key.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("row_id"),
        xxhash64("doc_id", "text").alias("row_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's row key, `doc_id` and `text`, treating null text as empty."""
    return docs.select(*row_key(), "doc_id", text_or_empty().alias("text"))


def take_row_keys(
    batch: pa.RecordBatch | pa.Table, indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the row keys at `indices` as columns for a new batch."""
    return {name: batch[name].to_numpy()[indices] for name in ROW_KEY}


def hash_sample_filter(
    hash_col: Column, sample_size: int, total: int | Column
) -> Column:
    """Build a hash-based filter that keeps about one to two times `sample_size` of `total` rows."""
    return (
        pmod(hash_col, greatest(integer_divide(lit(total), sample_size), lit(1))) == 0
    )


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct(docs["*"]).alias("row")


def unpack_row(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Unpack the `row` struct and append `new_cols`, replacing any columns with the same names."""
    names = df.schema["row"].dataType.names
    passthrough = [
        col("row")[name].alias(name) for name in names if name.lower() not in new_cols
    ]
    return df.select(
        *passthrough, *(column.alias(name) for name, column in new_cols.items())
    )
