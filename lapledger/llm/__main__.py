"""Run one corpus operator with its production settings, and save the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lapledger import scratch
from lapledger.catalog import get_module_jobs, get_job_description
from lapledger.llm import queries
from lapledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="lapledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in get_module_jobs(queries).items():
        job_parser = subparsers.add_parser(name, help=get_job_description(job))
        job_parser.add_argument("source", help="folder that holds the corpus tables")
        job_parser.add_argument("output", help="new folder to write the result to")
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.job(spark, options.source).write.parquet(options.output)
    finally:
        scratch.remove_scratch_folders(spark)


if __name__ == "__main__":
    main()
