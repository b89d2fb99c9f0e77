"""Run one corpus job over a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stayframe.llm import jobs
from stayframe.session import get_session, local_session

JOBS = (
    jobs.document_fingerprints,
    jobs.source_mix,
    jobs.near_duplicate_groups,
    jobs.language_model_scores,
    jobs.language_labels,
    jobs.quality_scores,
    jobs.secret_spans,
    jobs.nearest_vectors,
    jobs.token_round_trip,
    jobs.pii_spans,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    parser = argparse.ArgumentParser(prog="stayframe.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "--data", required=True, help="the folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--local", action="store_true", help="run on this machine's cores"
        )
        subparser.set_defaults(job=job)

    args = parser.parse_args(argv)
    spark = spark or (local_session() if args.local else get_session())
    result = args.job(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
