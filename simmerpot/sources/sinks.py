"""Sinks for the two types of job output: Parquet tables and CSV reports.

Both overwrite previous output. They raise if the target directory contains anything else, so that
a mistyped path cannot delete unrelated data.
"""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from simmerpot.sources.files import list_names

REPORT_SCHEMA = "difficulty string, avg_total_cooking_time double"

# Matches the entries Spark leaves in an output directory after a completed or interrupted write.
_SPARK_OUTPUT_PATTERN = r"part-\d+-|_|\.spark-staging-|\..*\.crc$"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write all columns as Parquet without repartitioning."""
    _overwrite_writer(df, path, partition_by).parquet(str(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in `df`, committing after all rows are written."""
    writer = _overwrite_writer(df, path, partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(str(path))


def write_report(report: DataFrame, path: str) -> None:
    """Write a small report to a directory as a single CSV file with a header.

    Only the final aggregation stage runs as a single task; the upstream scan stays parallel.
    """
    _overwrite_writer(report.coalesce(1), path).csv(str(path), header=True)


def write_partitioned_reports(reports: DataFrame, path: str, partition_by: str) -> None:
    """Write one CSV file per `<partition_by>=<value>` directory, preserving text exactly."""
    num_partitions = reports.sparkSession.sparkContext.defaultParallelism
    _overwrite_writer(
        reports.repartition(num_partitions, partition_by), path, partition_by
    ).csv(
        str(path),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_report(
    spark: SparkSession, path: str, schema: str = REPORT_SCHEMA
) -> DataFrame:
    """Read a CSV report, using the difficulty report schema by default."""
    return spark.read.csv(str(path), schema=schema, header=True)


def _overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    for name in sorted(list_names(df.sparkSession, path)):
        if not (
            re.match(_SPARK_OUTPUT_PATTERN, name)
            or (partition_by and name.startswith(f"{partition_by}="))
        ):
            raise FileExistsError(f"{path} is not earlier output: it holds {name}")
    # "static" overwrites all partitions, even if the session is configured for dynamic overwrite.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition_by) if partition_by else writer
