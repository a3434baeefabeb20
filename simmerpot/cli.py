"""Command-line interface: `python -m simmerpot <job> ...`."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from simmerpot.jobs.analysis import run_analysis
from simmerpot.jobs.archive import run_archive
from simmerpot.jobs.etl import run_etl
from simmerpot.jobs.salvage import run_salvage
from simmerpot.jobs.validated import run_validated_etl
from simmerpot.session import build_session
from simmerpot.sources.json_lines import stream_lines
from simmerpot.sources.settings import DEFAULT_TERM, SettingsError, load_settings
from simmerpot.sources.sinks import write_table
from simmerpot.streaming.daily_load import start_load
from simmerpot.streaming.etl import start_etl


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job in the given session, or in one built from the launcher's configuration."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        _run(spark or build_session(f"simmerpot {args.job}"), args)
    except (SettingsError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    match args.job:
        case "etl":
            run_etl(spark, args.input, args.output, args.config)
        case "analysis":
            run_analysis(spark, args.input, args.output, args.term)
        case "validate":
            run_validated_etl(spark, args.input, args.output)
        case "archive":
            run_archive(spark, args.input, args.output, args.terms)
        case "salvage":
            run_salvage(spark.read.parquet(args.input), args.output)
        case "load":
            lines = stream_lines(spark, args.input, args.files_per_batch)
            start_load(lines, args.output).awaitTermination()
        case "watch":
            term = load_settings(spark, args.config).term
            lines = stream_lines(spark, args.input, args.files_per_batch)
            start_etl(lines, args.output, term, args.every).awaitTermination()
        case "query" if args.output:
            write_table(args.name(spark, args.input), args.output)
        case "query":
            args.name(spark, args.input).show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="simmerpot")
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job_parser(
        name: str, help_text: str, input_help: str = "the JSON Lines files"
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(name, help=help_text)
        job.add_argument("-i", "--input", required=True, help=input_help)
        job.add_argument(
            "-o", "--output", required=True, help="the folder for all outputs"
        )
        return job

    etl = add_job_parser(
        "etl", "write the ingredient extract and both difficulty reports"
    )
    analysis = add_job_parser(
        "analysis", "print errors and the match count, and write both reports"
    )
    add_job_parser("validate", "quarantine bad records and report on the rest")
    archive = add_job_parser(
        "archive", "store all recipes with inferred types, and cut extracts"
    )
    add_job_parser(
        "salvage",
        "recover the fields of cut-off lines",
        "another job's malformed lines",
    )
    load = add_job_parser(
        "load", "add the files that are new since the last run to a stored table"
    )
    watch = add_job_parser("watch", "run the etl job continuously on a landing folder")
    for job in (etl, watch):
        job.add_argument("-c", "--config", required=True, help="the settings file")
    for job in (load, watch):
        job.add_argument(
            "--files-per-batch", type=int, help="work off a backlog in steps"
        )
    analysis.add_argument(
        "-t", "--term", default=DEFAULT_TERM, help="the ingredient to look for"
    )
    archive.add_argument(
        "-t", "--terms", nargs="*", default=[], help="one extract for each"
    )
    watch.add_argument("--every", default="1 minute", help="the time between batches")

    query = subparsers.add_parser(
        "query", help="run a ready-made query on the stored tables"
    )
    query.add_argument(
        "name", type=_resolve_query, help="such as reports.ingredient_report"
    )
    query.add_argument("-i", "--input", required=True, help="the folder of the tables")
    query.add_argument(
        "-o", "--output", help="write Parquet here instead of printing some rows"
    )
    return parser


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            pkgutil.resolve_name(f"simmerpot.plans.{module_name}"), function_name
        )
    except (AttributeError, ImportError, ValueError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None
