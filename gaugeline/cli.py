"""Command-line interface to run the jobs, validate their configuration, train the model or run a query."""

import argparse
import inspect
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from gaugeline.config import load_config
from gaugeline.functions.clock import date_to_epoch_seconds
from gaugeline.ml.shelf import ModelShelf
from gaugeline.ml.state_model import split_by_time
from gaugeline.model import ConfigError
from gaugeline.plans import alarms, health, jobs, joins, means, models, topics
from gaugeline.plans.saved_model import read_valid_inspections
from gaugeline.session import build_session
from gaugeline.streaming.application import Application
from gaugeline.streaming.housekeeping import find_superseded_folders

JOB_FAILED, INVALID_CONFIG = 1, 2


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in (jobs, topics, means, alarms, joins, health, models)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except ConfigError as error:
        print(f"nothing was started: {error}", file=sys.stderr)
        return INVALID_CONFIG
    except StreamingQueryException as error:
        print(f"a job failed, so all were stopped: {error}", file=sys.stderr)
        return JOB_FAILED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugeline", description="Plant sensor telemetry on Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="without spark-submit: how many cores to use instead of all",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run).add_argument("config", help="a TOML file")
    add_command("check", _check).add_argument("config", help="a TOML file")
    add_command("superseded", _superseded).add_argument("config", help="a TOML file")
    train_parser = add_command("train", _train)
    train_parser.add_argument("data_dir")
    train_parser.add_argument("model_path")
    train_parser.add_argument(
        "--held-out-from", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    add_command("list", _list)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result, of which otherwise the first rows are shown",
    )
    query_parser.add_argument(
        "--set",
        type=tomllib.loads,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, with its value written as in TOML",
    )
    return parser


def _run(arguments: argparse.Namespace) -> None:
    """Run all enabled streaming jobs."""
    config = load_config(arguments.config)
    application = Application(build_session(arguments.cores), config)
    application.run()
    if config.kafka is None:
        application.report().orderBy("out_topic").show(1000, truncate=False)


def _check(arguments: argparse.Namespace) -> None:
    """Validate the settings, schemas and model, and list the jobs that would run."""
    config = load_config(arguments.config)
    print(
        "jobs:",
        ", ".join(Application(build_session(arguments.cores), config).jobs) or "none",
    )


def _superseded(arguments: argparse.Namespace) -> None:
    """List state directories from earlier runs that are no longer needed by any job."""
    for folder in find_superseded_folders(
        build_session(arguments.cores), load_config(arguments.config).work_dir
    ):
        print(folder)


def _train(arguments: argparse.Namespace) -> None:
    """Train the state model and promote it if it is the first version or outperforms the current one."""
    spark = build_session(arguments.cores)
    split_date = arguments.held_out_from
    training, held_out = split_by_time(
        read_valid_inspections(spark, arguments.data_dir),
        date_to_epoch_seconds(split_date.year, split_date.month, split_date.day),
    )
    result = ModelShelf(spark, arguments.model_path).retrain(training, held_out)
    print(
        f"the new model's accuracy is {result.new_accuracy:.3f}; version {result.version} is in service"
    )


def _list(arguments: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in available_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    """Run one query over the tables in a folder."""
    parameters = {
        name: value
        for assignment in arguments.set
        for name, value in assignment.items()
    }
    result = available_queries()[arguments.name](
        build_session(arguments.cores), arguments.data_dir, **parameters
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)
