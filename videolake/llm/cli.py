"""Command-line interface for the training-data jobs."""

import argparse
import logging
from collections.abc import Mapping, Sequence

from videolake.catalog import Query
from videolake.session import build_session
from videolake.sources.files import write_result_parquet


def main(jobs: Mapping[str, Query], argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line against a data lake and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Spark jobs that prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--lake", required=True, help="folder with one NAME.parquet per table"
        )
        subparser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    write_result_parquet(
        jobs[args.job](build_session(f"videolake {args.job}"), args.lake), args.output
    )
