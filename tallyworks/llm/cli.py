"""Apply one corpus operator to the tables of a data folder, and store the result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyworks.llm import queries
from tallyworks.session import build_session
from tallyworks.sources.tables import write_table
from tallyworks.sources.workspace import scratch_scope


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder with the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="folder for the result table"
            )
            subparser.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query, write the result to a table named after it and show the first rows."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        write_table(
            args.query(spark, args.data), args.output, args.query.__name__
        ).show(25)
