"""Command-line interface to list or run queries, load trips or zones, train, or start a stream."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from stratafold.models.learner import FittedModel
from stratafold.plans import catalog
from stratafold.plans.ingest import import_zones, ingest_monthly_files
from stratafold.plans.inputs import load_all_raw_trips
from stratafold.plans.training import train_tip_model
from stratafold.sources import versions
from stratafold.sources.month_store import MonthStore
from stratafold.sources.tables import read_input
from stratafold.streaming import jobs
from stratafold.streaming.feed import Feed
from stratafold.trips import inventory
from stratafold.trips.quality import STUDY_YEAR


def main(argv: Sequence[str] | None = None) -> None:
    """Run one CLI command. The master and all Spark settings come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stratafold").setLevel(logging.INFO)
    args.command(args)


def parse_settings(query: catalog.Query, settings: Sequence[str]) -> dict[str, Any]:
    """Parse settings such as ``months=[1,2]`` or ``forest.trees=100`` into keyword arguments."""
    parameters = inspect.signature(query).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    overrides: dict[str, Any] = {}
    for setting in settings:
        path, _, literal = setting.partition("=")
        name, _, field = path.partition(".")
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no setting {name!r}, only {sorted(defaults)}"
            )
        try:
            value = ast.literal_eval(literal)
            if field:
                value = dataclasses.replace(
                    overrides.get(name, defaults[name]), **{field: value}
                )
        except (SyntaxError, TypeError, ValueError) as error:
            raise SystemExit(f"cannot apply {setting!r}: {error}") from error
        overrides[name] = value
    return overrides


def _list(_args: argparse.Namespace) -> None:
    lines = []
    for topic in catalog.TOPICS:
        queries = catalog.get_topic_queries(topic)
        lines += [
            _get_docstring_summary(topic),
            *(
                f"  {name:27}{_get_docstring_summary(queries[name])}"
                for name in queries
            ),
        ]
    print("\n".join(lines))


def _run(args: argparse.Namespace) -> None:
    query = catalog.get_all_queries()[args.query]
    options = parse_settings(query, args.set)
    writes_own_output = "output_dir" in inspect.signature(query).parameters
    if writes_own_output:
        options["output_dir"] = args.output
    result = query(_get_spark_session(), args.data, **options)
    if args.output and not writes_own_output:
        result = versions.write_table(result, f"{args.output}/{args.query}")
    result.show(args.show, truncate=40)


def _ingest(args: argparse.Namespace) -> None:
    trips = ingest_monthly_files(
        _get_spark_session(), args.folders, args.output, args.year, args.months
    )
    inventory.by_delivery(trips).orderBy("source", "file_month").show(100)


def _zones(args: argparse.Namespace) -> None:
    import_zones(_get_spark_session(), args.csv, args.airports, args.output).orderBy(
        "locationid"
    ).show()


def _load(args: argparse.Namespace) -> None:
    store = MonthStore(_get_spark_session(), args.store)
    store.load(load_all_raw_trips(store.spark, args.data), args.months, args.load_id)
    inventory.by_load(store.read()).orderBy("file_month").show()


def _train(args: argparse.Namespace) -> None:
    train_tip_model(_get_spark_session(), args.data, args.model)


def _stream(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    job_kwargs: dict[str, Any] = {}
    if "data" in args:
        job_kwargs["zones"] = read_input(spark, args.data, "zones")
    if "model" in args:
        job_kwargs["model"] = FittedModel.load(spark, args.model)
    stream_config = Feed(
        args.inbox, args.checkpoint, args.files_per_batch, args.interval
    )
    args.start(spark, stream_config, args.table, **job_kwargs).awaitTermination()


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="folder with the input tables")
    model = argparse.ArgumentParser(add_help=False)
    model.add_argument("--model", required=True, help="folder of the saved forest")

    parser = argparse.ArgumentParser(prog="stratafold", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name and describe the queries").set_defaults(
        command=_list
    )

    run = commands.add_parser("run", parents=[data], help="run a query")
    run.add_argument("query", choices=catalog.get_all_queries(), metavar="query")
    run.add_argument("--output", help="folder for the stored tables")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.set_defaults(command=_run)

    ingest = commands.add_parser("ingest", help="store monthly files as one trip table")
    ingest.add_argument(
        "folders", nargs="+", help="where to look; the first with files is read"
    )
    ingest.add_argument(
        "--output", required=True, help="data folder that receives the table"
    )
    ingest.add_argument("--year", type=int, default=STUDY_YEAR)
    ingest.add_argument("--months", type=int, nargs="+")
    ingest.set_defaults(command=_ingest)

    zones = commands.add_parser(
        "zones", help="store a zone lookup CSV as the zone table"
    )
    zones.add_argument("csv", help="file with the columns LocationID, Borough and Zone")
    zones.add_argument(
        "--airports", type=int, nargs="+", default=[], help="ids of airport zones"
    )
    zones.add_argument(
        "--output", required=True, help="data folder that receives the table"
    )
    zones.set_defaults(command=_zones)

    load = commands.add_parser(
        "load", parents=[data], help="add missing months to a trip store"
    )
    load.add_argument("--store", required=True)
    load.add_argument(
        "--load-id", type=int, required=True, help="recorded with the rows added"
    )
    load.add_argument("--months", type=int, nargs="+", default=range(1, 13))
    load.set_defaults(command=_load)

    train = commands.add_parser(
        "train", parents=[data, model], help="train and save the forest"
    )
    train.set_defaults(command=_train)

    streams = commands.add_parser("stream", help="process arriving files")
    stream_commands = streams.add_subparsers(required=True)
    for name, start, parents in [
        ("silver", jobs.start_silver_ingest, []),
        ("daily-strata", jobs.start_daily_strata, [data]),
        ("fold-confusion", jobs.start_fold_confusion, []),
        ("scoring", jobs.start_trip_scoring, [data, model]),
    ]:
        stream = stream_commands.add_parser(
            name, parents=parents, help=_get_docstring_summary(start)
        )
        stream.add_argument(
            "--inbox", required=True, help="folder into which files arrive"
        )
        stream.add_argument("--table", required=True, help="table to fill")
        stream.add_argument(
            "--checkpoint", required=True, help="keep it to resume after a stop"
        )
        stream.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
        stream.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and stop"
        )
        stream.set_defaults(command=_stream, start=start)
    return parser
