"""Run a job on a directory of corpus tables and write the full result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm import queries
from reelkin.session import cluster_session, local_session
from reelkin.sources.filesystem import Folder

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    queries.repeated_passages,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.document_languages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.packed_pieces,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run the job named on the command line, failing fast if the output path already exists."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            local_session(args.local) if args.local else cluster_session()
        ).getOrCreate()
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    args.job(spark, args.data_dir).write.parquet(args.output)


def _build_parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with a <table>.parquet for each input table"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    return parser
