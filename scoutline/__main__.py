"""Run any job from the command line: ``python -m scoutline JOB DATA_DIR [options]``.

A job's options come from its function signature, and its help text from its docstring. Unlike a direct call,
the CLI computes ages as of the current date and deletes the job's intermediate results when it ends.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoutline.operators import (
    evaluation,
    explanation,
    features,
    preparation,
    profiling,
    scoring,
)
from scoutline.plans import (
    baskets,
    collection,
    promotion,
    refresh,
    registration,
    serving,
    stages,
    training,
)
from scoutline.sources import csv_tables, responses, rosters
from scoutline.storage import removing_intermediates
from scoutline.streaming import features as feature_stream
from scoutline.streaming import feeds

JOB_MODULES = [
    rosters,
    responses,
    csv_tables,
    collection,
    profiling,
    features,
    preparation,
    training,
    evaluation,
    scoring,
    explanation,
    promotion,
    stages,
    serving,
    baskets,
    registration,
    refresh,
    feeds,
    feature_stream,
]

SESSION_SETTINGS = {"spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC"}


def find_jobs() -> dict[str, Callable]:
    """Discover job functions: those that take ``spark`` followed by ``data_dir`` or, for streams, ``landing_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", "data_dir"], ["spark", "landing_dir"])
    }


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    option = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif name == "settings":
        for setting in inspect.signature(training.BoostingSettings).parameters.values():
            add_parameter(parser, setting)
    elif name == "trigger":
        parser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '1 minute'",
        )
    elif name == "as_of":
        today = datetime.now(UTC).replace(hour=0, minute=0, second=0, microsecond=0)
        parser.add_argument(
            option,
            type=utc_time,
            default=today,
            help="default: the start of today, in UTC",
        )
    elif isinstance(default, datetime):
        parser.add_argument(option, type=utc_time, required=True)
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            option, nargs="*", default=default, help="default: %(default)s"
        )
    else:
        arg_type = parameter.annotation if parameter.annotation in (int, float) else str
        parser.add_argument(
            option, type=arg_type, default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scoutline", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            add_parameter(subparser, parameter)
        if inspect.signature(job).return_annotation is not StreamingQuery:
            subparser.add_argument(
                "--save",
                help="write the result to this new Parquet folder instead of showing it",
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(arguments))
    job = options.pop("job")
    save_path = options.pop("save", None)
    interval = options.pop("every", None)
    if "settings" in inspect.signature(job).parameters:
        hyperparams = {
            field.name: options.pop(field.name)
            for field in dataclasses.fields(training.BoostingSettings)
        }
        options["settings"] = training.BoostingSettings(**hyperparams)
    if interval:
        options["trigger"] = {"processingTime": interval}

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoutline").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"scoutline {job.__name__}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )

    with removing_intermediates(spark):
        result = job(spark, **options)
        if isinstance(result, StreamingQuery):
            try:
                result.awaitTermination()
            finally:
                # Stop an interrupted query so it doesn't read intermediate data that is about to be deleted.
                result.stop()
        elif save_path:
            result.write.parquet(save_path)
        else:
            result.show(50, truncate=40)


if __name__ == "__main__":
    main()
