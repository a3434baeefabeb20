"""Compute the Gram matrix (A^T A) of a tall, sparse matrix.

Each task computes partial products for its partition, and Spark sums them. Input rows are never
joined, shuffled or exploded into pairs, so long or heavily duplicated rows add no extra cost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simmerpot.functions.columns import ColumnOrName, as_column

MAX_BLOCK_COLUMNS = 1_000


def gram_matrix(
    df: DataFrame,
    ids: ColumnOrName,
    values: ColumnOrName,
    max_block_columns: int = MAX_BLOCK_COLUMNS,
) -> DataFrame:
    """Return the nonzero dot `product` of each pair of matrix columns `a` <= `b`.

    Each input row has two arrays of equal length: distinct column `ids` and their `values`.
    """

    def multiply_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        col_ids, col_indices = np.unique(block["ids"].flatten(), return_inverse=True)
        if len(col_ids) > max_block_columns and len(block) > 1:
            yield from multiply_block(block[: len(block) // 2])
            yield from multiply_block(block[len(block) // 2 :])
            return
        dense = np.zeros((len(block), len(col_ids)))
        row_indices = np.repeat(
            np.arange(len(block)), pc.list_value_length(block["ids"])
        )
        dense[row_indices, col_indices] = block["values"].flatten()
        products = np.triu(dense.T @ dense)
        a, b = products.nonzero()
        yield pa.record_batch(
            {"a": col_ids[a], "b": col_ids[b], "product": products[a, b]}
        )

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from multiply_block(batch)

    return (
        df.select(as_column(ids).alias("ids"), as_column(values).alias("values"))
        .mapInArrow(multiply_batches, "a bigint, b bigint, product double")
        .groupBy("a", "b")
        .agg(F.sum("product").alias("product"))
    )
