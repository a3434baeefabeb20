"""Queries that run a streaming job until it has processed all data in the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from simmerpot.sources.json_lines import stream_lines
from simmerpot.sources.scratch import scratch_folder
from simmerpot.sources.settings import DEFAULT_TERM
from simmerpot.sources.tables import read_terms, restore_landing_folder, stream_updates
from simmerpot.streaming.error_alerts import read_hours, start_alerts
from simmerpot.streaming.error_fixes import read_fixes, start_fix_matching
from simmerpot.streaming.error_incidents import read_incidents, start_incidents
from simmerpot.streaming.etl import read_etl_reports, start_etl
from simmerpot.streaming.ingredient_feed import read_feed, start_feed
from simmerpot.streaming.live_report import read_live_report, start_live_report
from simmerpot.streaming.term_trends import read_trends, start_trends


def stream_etl_job(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Run the main ETL job as a stream over the landing files and return both reports."""
    output_dir = scratch_folder(spark, "stream-etl")
    lines = stream_lines(spark, restore_landing_folder(spark, data_dir))
    start_etl(lines, output_dir, term).awaitTermination()
    return read_etl_reports(spark, output_dir)


def stream_ingredient_feed(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Emit each fetched recipe that contains an ingredient, with exactly-once delivery."""
    output_dir = scratch_folder(spark, "feed")
    start_feed(stream_updates(spark, data_dir), output_dir, term).awaitTermination()
    return read_feed(spark, output_dir)


def stream_live_report(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the difficulty report for the latest version of each fetched page."""
    output_dir = scratch_folder(spark, "live-report")
    start_live_report(
        stream_updates(spark, data_dir), output_dir, term
    ).awaitTermination()
    return read_live_report(spark, output_dir)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid cook times per site and hour, flagging an alert when most are invalid."""
    output_dir = scratch_folder(spark, "alerts")
    start_alerts(stream_updates(spark, data_dir), output_dir).awaitTermination()
    return read_hours(spark, output_dir)


def stream_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's invalid cook times into incidents, for one notification per incident."""
    output_dir = scratch_folder(spark, "incidents")
    start_incidents(stream_updates(spark, data_dir), output_dir).awaitTermination()
    return read_incidents(spark, output_dir)


def stream_error_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each invalid cook time to the update that corrected it within a week, if any."""
    output_dir = scratch_folder(spark, "fixes")
    start_fix_matching(stream_updates(spark, data_dir), output_dir).awaitTermination()
    return read_fixes(spark, output_dir)


def stream_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's fetch count and cooking time over a one-week sliding window."""
    output_dir = scratch_folder(spark, "trends")
    terms = read_terms(spark, data_dir)
    start_trends(stream_updates(spark, data_dir), terms, output_dir).awaitTermination()
    return read_trends(spark, output_dir)
