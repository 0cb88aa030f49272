"""Command-line interface: list jobs, run a job, or generate the six reports from a CSV dataset."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapledger import scratch
from lapledger.catalog import discover_jobs, get_job_description
from lapledger.plans.reports.export import run_report_job
from lapledger.session import build_session
from lapledger.sources.csv_folders import write_csv
from lapledger.sources.dataset import CsvTables, profile_dataset, scan_csv_dataset
from lapledger.streaming.job import Pace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:<30}{get_job_description(job)}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(dict(options.conf))
    try:
        _output_result(options.compute(spark, options), options)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        print(f"lapledger: {error}", file=sys.stderr)
        return 1
    finally:
        scratch.remove_scratch_folders(spark)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    common.add_argument(
        "--save", help="folder to write the result to, instead of showing it"
    )
    common.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    common.add_argument(
        "--multiline", action="store_true", help="CSV values may span lines"
    )
    csv_parser = argparse.ArgumentParser(add_help=False, parents=[common])
    csv_parser.add_argument("input", help="folder that holds the five CSV datasets")
    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="day of the ages (default: today)"
    )

    parser = argparse.ArgumentParser(prog="lapledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser(
        "run", parents=[common, as_of_parser], help="run one job"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("source", help="folder that holds the Parquet tables")
    run.add_argument(
        "--csv", action="store_true", help="it holds the five CSV datasets instead"
    )
    run.add_argument(
        "--folder", help="where an export, a stored table or a stream keeps its files"
    )
    run.add_argument(
        "--files-per-batch", type=int, help="streams: limit on the files per batch"
    )
    run.add_argument(
        "--interval", help="streams: keep running, with a batch this often"
    )
    run.set_defaults(compute=_run)

    report = subparsers.add_parser(
        "report", parents=[csv_parser, as_of_parser], help="export the six reports"
    )
    report.add_argument("output", help="folder to write the six reports to")
    report.add_argument(
        "--resume", action="store_true", help="keep the finished reports"
    )
    report.set_defaults(compute=_run_report)

    profile = subparsers.add_parser(
        "profile", parents=[csv_parser], help="count unusable values"
    )
    profile.set_defaults(compute=_run_profile)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    job_kwargs = {
        name: value for name in ("folder", "as_of") if (value := getattr(options, name))
    }
    if options.files_per_batch or options.interval:
        job_kwargs["pace"] = Pace(options.files_per_batch, options.interval)
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    source = (
        CsvTables(spark, options.source, options.multiline)
        if options.csv
        else options.source
    )
    return job(spark, source, **job_kwargs)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_report_job(
        spark,
        options.input,
        options.output,
        options.as_of,
        resume=options.resume,
        multiline=options.multiline,
    )


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return profile_dataset(scan_csv_dataset(spark, options.input, options.multiline))


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if not options.save:
        df.show(truncate=40)
    elif options.format == "csv":
        write_csv(df, options.save)
    else:
        df.write.parquet(options.save)
