"""Command-line interface for the end-to-end jobs and the built-in queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.covisitation import CovisitationModel
from shoptrail.plans import baselines, conversion, preparation, recommender
from shoptrail.queries.catalog import discover_queries
from shoptrail.runtime import build_session
from shoptrail.settings import Settings
from shoptrail.sources import session_files
from shoptrail.sources.submissions import read_submission_as_log
from shoptrail.sources.tables import read_events, write_output
from shoptrail.streaming.events import SessionIngest
from shoptrail.streaming.job import MAX_BYTES_PER_BATCH

Command = Callable[[SparkSession, argparse.Namespace, Settings], DataFrame]


def _convert(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Convert raw session files into Parquet shards."""
    if args.limit is not None:
        lines = session_files.read_leading_lines(spark, args.raw_sessions, args.limit)
    elif args.in_file_order:
        lines = session_files.read_numbered_lines(spark, args.raw_sessions)
    else:
        return conversion.convert_to_event_shards(
            spark, args.raw_sessions, args.output_dir, settings
        )
    return conversion.convert_to_session_shards(
        lines, args.output_dir, settings, args.limit
    )


def _ingest(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Ingest raw session files as they arrive, with exactly-once semantics."""
    job = SessionIngest(spark, args.output_dir, settings.ts_unit)
    lines = session_files.stream_lines(spark, args.raw_sessions, MAX_BYTES_PER_BATCH)
    job.start(lines, args.every).awaitTermination()
    return job.read()


def _prepare(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run conversion, time split, validation split and feature generation; resumes if interrupted."""
    return preparation.prepare(spark, args.raw_sessions, args.output_dir, settings)


def _baseline(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Write a submission for raw test sessions using the popularity or co-visitation baseline."""
    job = {
        "popularity": baselines.popularity_submission,
        "covisitation": baselines.covisitation_submission,
    }[args.model]
    sessions = session_files.read_sessions(spark, args.test_sessions, settings.ts_unit)
    return job(read_events(spark, args.events), sessions, args.output_dir, settings)


def _save_matrix(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Build and save the co-visitation matrix for an event log."""
    CovisitationModel.fit(read_events(spark, args.events)).save(args.model_dir)
    return CovisitationModel.load(spark, args.model_dir).strips


def _retrieve(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Write candidates for session histories using a saved co-visitation matrix."""
    candidates = baselines.serve_covisitation(
        args.model_dir, read_events(spark, args.histories), settings.candidates
    )
    return write_output(candidates, args.output_dir, "candidates")


def _train(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Train and validate the full recommender and write a submission; resumes if interrupted."""
    return recommender.train_and_submit(
        spark, args.events, args.histories, args.output_dir, settings
    )


def _evaluate(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Score submission files by Recall@k against held-out events."""
    rows = reduce(
        DataFrame.union,
        (
            read_submission_as_log(spark, path, run_name=path)
            for path in args.submissions
        ),
    )
    metrics = baselines.evaluate_submissions(
        rows, read_events(spark, args.truth), args.output_dir, settings.top_k
    )
    return metrics.orderBy("run_name", "objective")


def _query(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a built-in query against a data directory."""
    query = discover_queries()[args.name]
    if args.output_dir is None:
        return query(spark, args.data_dir)
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, args.data_dir, output_dir=args.output_dir)
    return write_output(query(spark, args.data_dir), args.output_dir, args.name)


def _parse_override(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    parser.set_defaults(settings=None, set=[])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Command, *path_args: str, configurable: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(path_arg)
        if configurable:
            command.add_argument(
                "--settings",
                metavar="FILE",
                help="TOML file that overrides the default settings",
            )
            command.add_argument(
                "--set",
                metavar="NAME=VALUE",
                type=_parse_override,
                action="append",
                default=[],
            )
        return command

    convert = add_command("convert", _convert, "raw_sessions", "output_dir")
    convert.add_argument(
        "--in-file-order",
        action="store_true",
        help="shard by record count and keep the locale",
    )
    convert.add_argument(
        "--limit", type=int, help="convert only this many records, in file order"
    )
    ingest = add_command("ingest", _ingest, "raw_sessions", "output_dir")
    ingest.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep looking for new files, e.g. every '1 minute'",
    )
    add_command("prepare", _prepare, "raw_sessions", "output_dir")
    baseline = add_command(
        "baseline", _baseline, "events", "test_sessions", "output_dir"
    )
    baseline.add_argument(
        "--model", choices=["popularity", "covisitation"], default="popularity"
    )
    add_command("save-matrix", _save_matrix, "events", "model_dir", configurable=False)
    add_command("retrieve", _retrieve, "model_dir", "histories", "output_dir")
    add_command("train", _train, "events", "histories", "output_dir")
    add_command("evaluate", _evaluate, "truth", "output_dir").add_argument(
        "submissions", nargs="+"
    )
    query = add_command("query", _query, configurable=False)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output-dir", help="where to keep the job's tables, or else its result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    try:
        settings = Settings.load(args.settings, **dict(args.set))
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    args.run(build_session(), args, settings).show(truncate=100)
