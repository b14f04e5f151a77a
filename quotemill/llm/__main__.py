"""Command-line entry point: ``python -m quotemill.llm --help``."""

import argparse
from collections.abc import Sequence
from inspect import getdoc

from pyspark.sql import SparkSession

from quotemill.llm.queries import QUERIES
from quotemill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotemill.llm")
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=getdoc(query))
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
