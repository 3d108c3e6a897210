"""Run a corpus query on a data directory: ``python -m stratafold.llm near_duplicates --data d``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stratafold.cli import parse_settings
from stratafold.llm import queries
from stratafold.plans.catalog import get_topic_queries
from stratafold.sources.versions import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, write its result if ``--output`` is set, and show the first rows."""
    available_queries = get_topic_queries(queries)
    parser = argparse.ArgumentParser(prog="stratafold.llm", description=queries.__doc__)
    parser.add_argument("query", choices=available_queries)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", help="folder for the stored result")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)

    query = available_queries[args.query]
    options = parse_settings(query, args.set)
    result_df = query(SparkSession.builder.getOrCreate(), args.data, **options)
    if args.output:
        result_df = write_table(result_df, f"{args.output}/{args.query}")
    result_df.show(truncate=40)


if __name__ == "__main__":
    main()
