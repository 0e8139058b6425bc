"""Command-line interface: `python -m adtrove <command> --help`.

Each command wraps a library function. Options are generated from its signature and help text from its docstring.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtrove.jobs import (
    archive,
    assets,
    daily,
    in_database,
    ingest,
    queue,
    setup,
    summaries,
    upkeep,
)
from adtrove.plans.registry import QUERIES
from adtrove.session import build_session
from adtrove.sources.database import Database
from adtrove.streaming import collection, monitors
from adtrove.streaming.running import Pace

JOBS = (
    setup.set_up_store,
    setup.load_store,
    setup.describe_store,
    setup.compact_store,
    setup.list_unused_folders,
    queue.refresh_queue,
    queue.select_batch,
    queue.write_work_lists,
    queue.write_batches,
    ingest.plan_downloads,
    ingest.ingest,
    ingest.acknowledge,
    assets.store_assets,
    assets.export_media_tree,
    daily.daily_cycle,
    daily.catch_up_days,
    in_database.refresh_queue_in_database,
    in_database.select_batch_in_database,
    in_database.ingest_in_database,
    in_database.load_store_from_database,
    upkeep.conform_inventory,
    upkeep.parse_log,
    upkeep.update_latest_media,
    upkeep.backfill_checksums,
    upkeep.recover_files,
    upkeep.restore_damaged_files,
    archive.load_snapshot_files,
    archive.index_media_tree,
    archive.pack_media_tree,
    archive.build_content_store,
    archive.restore_media_tree,
    summaries.sketch_media,
    summaries.publish_collected_filter,
    summaries.screen_catalog,
    summaries.predict_no_media,
    collection.stream_enqueue,
    collection.stream_ingest,
    collection.stream_match_downloads,
    monitors.stream_content_registry,
    monitors.stream_log_counts,
)

_ARGUMENT_PARSERS = {dt.date: dt.date.fromisoformat, int: int, str: str}


def _add_command(subparsers: argparse.Action, name: str, function: Callable) -> None:
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )
    parser.set_defaults(function=function)
    hints = typing.get_type_hints(function)
    for parameter in inspect.signature(function).parameters.values():
        hint = hints[parameter.name]
        if hint is Pace:
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that have arrived"
            )
            parser.add_argument(
                "--interval",
                help="keep running and look for input this often, e.g. '1 minute'",
            )
        elif hint is Database:
            parser.add_argument(
                "--database",
                type=Path,
                required=True,
                help="JSON file of connection settings",
            )
        elif hint is not SparkSession:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_ARGUMENT_PARSERS[(typing.get_args(hint) or [hint])[0]],
                nargs="+" if typing.get_origin(hint) is Sequence else None,
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )


def build_parser(
    description: str = "Build and maintain an inventory of ad media.",
    jobs: Sequence[Callable] = JOBS,
    named_queries: Mapping[str, Callable] = QUERIES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adtrove", description=description)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query. Its input is never changed."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in named_queries.items():
        _add_command(query_subparsers, name, function)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected command, then write or print its result, or wait for its streaming query to terminate."""
    options = {name: value for name, value in vars(args).items() if name != "conf"}
    function = options.pop("function")
    output_path = options.pop("output", None)
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    if "database" in options:
        options["database"] = Database(
            spark, **json.loads(options["database"].read_text())
        )
    else:
        options["spark"] = spark

    match function(**options):
        case StreamingQuery() as query:
            query.awaitTermination()
        case DataFrame() as df if output_path:
            df.write.parquet(output_path)
        case DataFrame() as df:
            df.show(truncate=60)
        case list() as lines:
            sys.stdout.writelines(f"{line}\n" for line in lines)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adtrove").setLevel(logging.INFO)
    with build_session(
        settings=dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        run(spark, args)
