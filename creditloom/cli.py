"""Run any job from the command line: ``python -m creditloom JOB --data DIR --output DIR``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans import (
    benchmarks,
    evaluation,
    features,
    income,
    ingest,
    labels,
    limits,
    monthly,
    preparation,
    profiling,
    sampling,
    scoring,
    selection,
    training,
)
from creditloom.runtime import build_session
from creditloom.settings import Settings
from creditloom.sources.database import Connection
from creditloom.sources.outputs import Outputs
from creditloom.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    labels,
    income,
    features,
    profiling,
    preparation,
    sampling,
    selection,
    benchmarks,
    training,
    scoring,
    monthly,
    limits,
    evaluation,
    streams,
)


def _settings(text: str) -> Settings:
    return Settings(**json.loads(text))


# argparse settings for a job's keyword-only parameters, by type annotation. Other types are not exposed in the CLI.
_OPTIONS = {
    int: {"type": int, "help": "default: %(default)s"},
    str: {"help": "default: %(default)s"},
    str | None: {},
    bool: {"action": "store_true"},
    # Scheduled runs must specify their run date.
    date | None: {"type": date.fromisoformat, "required": True, "help": "YYYY-MM-DD"},
    DataFrame | None: {"help": "path of a Parquet table, such as another job's result"},
    Settings: {
        "type": _settings,
        "help": "JSON object that changes some of %(default)s",
    },
}


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose first parameter is ``spark``, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(job).parameters)) == "spark"
    }


def _connection(path: str) -> Connection:
    properties = json.loads(Path(path).read_text())
    return Connection(properties.pop("url"), properties)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    if "connection" in parameters:
        help_text = (
            "JSON file with the JDBC url and properties such as user and password"
        )
        parser.add_argument(
            "--connection", required=True, type=_connection, help=help_text
        )
    if "data_dir" in parameters:
        parser.add_argument(
            "--data", dest="data_dir", required=True, help="folder that holds the input"
        )
    parser.add_argument(
        "--output",
        dest="output_dir",
        required=True,
        help="folder for the result and the reports",
    )
    for name, param in parameters.items():
        if param.kind is param.KEYWORD_ONLY and param.annotation in _OPTIONS:
            parser.add_argument(
                "--" + name.replace("_", "-"),
                default=param.default,
                **_OPTIONS[param.annotation]
            )


def parse_arguments(argv: Sequence[str] | None = None) -> dict[str, object]:
    """Parse command-line arguments into the selected ``job`` and its options."""
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Credit decision jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return vars(parser.parse_args(argv))


def run(spark: SparkSession, job: Job, output_dir: str, **options: object) -> DataFrame:
    """Run a job and write its output as the ``result`` table in ``output_dir``."""
    parameters = inspect.signature(job).parameters
    for name, path in options.items():
        if path and parameters[name].annotation == DataFrame | None:
            options[name] = spark.read.parquet(path)
    if "output_dir" in parameters:
        options["output_dir"] = output_dir
    return Outputs(spark, output_dir).table("result", job(spark, **options))


def main() -> None:
    """Run the job named on the command line and show the first rows of its result."""
    options = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, **options).show()
