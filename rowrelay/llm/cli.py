"""Command-line interface for running corpus operators on Parquet tables with production settings."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowrelay.llm import queries
from rowrelay.session import session_builder

COMMANDS = (
    queries.quality_verdicts,
    queries.main_texts,
    queries.near_duplicate_texts,
    queries.near_duplicate_vectors,
    queries.secret_findings,
    queries.license_matches,
    queries.source_mix,
    queries.packed_pieces,
    queries.shard_assignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    result = args.query(spark, args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m rowrelay.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument("source", help="the folder of the input tables")
        subparser.add_argument(
            "--output", help="a new folder for the result, else it is shown"
        )
    return parser
