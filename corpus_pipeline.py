"""Pipeline that turns raw documents into token ids for training.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory of the corpus tables. Every stage except the last preserves the schema of `docs`
and passes extra columns through unchanged, regardless of their names. Texts of any length are
processed in full, and empty input produces empty output.

The stages share executors, so memory retained by one stage adds to the footprint of the next.
They therefore send texts to Python in small Arrow batches. Lazily evaluated stages leave the batch
size set on the session; `run` restores it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from simmerpot.llm.decontamination import flag_contamination
from simmerpot.llm.language_id import identify_language, train_dictionaries
from simmerpot.llm.mixing import assign_cyclic_weights, mix_sources, expand_epochs
from simmerpot.llm.near_dedup import drop_near_duplicates
from simmerpot.llm.queries import SOURCE_WEIGHTS, store_and_verify
from simmerpot.llm.rows import pack_row
from simmerpot.llm.similarity import Jaccard
from simmerpot.llm.tables import read_table
from simmerpot.session import keep_arrow_batches_small, small_arrow_batches
from simmerpot.sources.scratch import Workspace


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents for which compression-based language identification is inconclusive.

    This includes ties, null texts and texts without letters. Dictionaries are trained on rows with
    a `lang` label, but all rows are classified. Duplicate rows get the same result.
    """
    keep_arrow_batches_small(spark)
    classified_df = identify_language(
        _pack_original_row(docs), train_dictionaries(docs)
    )
    return classified_df.filter(~col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster.

    Duplicate rows are kept once, and null ids sort last. Null and blank texts are never treated
    as duplicates and are always kept.
    """
    with small_arrow_batches(spark):
        return drop_near_duplicates(docs, Jaccard(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    keep_arrow_batches_small(spark)
    flagged_df = flag_contamination(
        _pack_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, returning one row per document per epoch.

    A document that crosses a budget limit is truncated at that limit. Null is treated as its own
    source, duplicate rows are counted separately, and texts without words are dropped.
    """
    mixed_df = mix_sources(
        _pack_original_row(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    row, text = col("row"), col("text")
    truncated_row = row.withField("text", text).withField(
        "n_chars", length(text).cast("long")
    )
    output_row = when(text == row["text"], row).otherwise(truncated_row)
    return expand_epochs(mixed_df).select(output_row.alias("row")).select("row.*")


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write the token store, then read it back and return one row per document.

    Every row is stored, including duplicates. A null or empty text is encoded as just the
    end-of-document token.
    """
    return store_and_verify(docs, store)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materialising intermediate results as Parquet.

    The token store is written to the `store` directory, or to scratch storage by default.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with small_arrow_batches(spark), Workspace(spark, "pipeline") as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, store)


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all columns into `row` so none can be overwritten."""
    return docs.select("doc_id", "text", "source", pack_row(docs))
