"""Remove byte ranges from texts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, size, when

from simmerpot.llm.rows import ROW_KEY

_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_spans(texts: DataFrame, spans_by_row: DataFrame) -> DataFrame:
    """Left join `texts` to `spans_by_row` on the row key and remove the byte ranges in `spans`.

    Each span has a `start` and an `end`. Overlapping or adjacent spans are merged. Adds `kept`
    (the remaining bytes), `n_bytes`, `n_removed` and `n_spans`.
    """
    remove_udf = arrow_udf(
        _remove_spans_batch, "kept binary, spans array<struct<start: long, end: long>>"
    )
    joined = texts.join(spans_by_row, ROW_KEY, "left")
    joined = joined.withColumn("whole", col("text").cast("binary"))
    # Most texts have no spans to remove, so avoid serializing them to Python.
    result = joined.withColumn(
        "cut", remove_udf(when(size("spans") > 0, col("whole")), "spans")
    )
    kept = coalesce("cut.kept", "whole")
    return result.withColumns(
        {
            "kept": kept,
            "spans": col("cut.spans"),
            "n_bytes": length("whole").cast("long"),
            "n_removed": (length("whole") - length(kept)).cast("long"),
            "n_spans": size("cut.spans").cast("long"),
        }
    ).drop(*ROW_KEY, "text", "whole", "cut")


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    kept_texts, merged_lists = [], []
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
        merged = []
        for span in sorted(spans or [], key=lambda span: span["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        gaps = zip(
            [0, *(span["end"] for span in merged)],
            [*(span["start"] for span in merged), None],
        )
        kept_texts.append(
            b"".join(text[start:end] for start, end in gaps) if merged else None
        )
        merged_lists.append(merged)
    columns = {
        "kept": pa.array(kept_texts, pa.binary()),
        "spans": pa.array(merged_lists, _ARROW_SPANS_TYPE),
    }
    return pa.record_batch(columns).to_struct_array()
