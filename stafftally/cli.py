"""Command-line interface: `python -m stafftally <job> --data-dir <folder> [options]`.

Each job's options are generated from its signature. Spark itself is configured as usual, through
spark-submit or spark-defaults.conf.
"""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from stafftally import streaming
from stafftally.period import ReportingPeriod
from stafftally.plans import (
    audits,
    drills,
    ingest,
    insights,
    network,
    nightly,
    publishing,
    reports,
    tenants,
)
from stafftally.session import build_session
from stafftally.sources.tables import InputTables

_JOB_MODULES = (
    publishing,
    tenants,
    ingest,
    reports,
    audits,
    insights,
    network,
    nightly,
    drills,
)

# Parameters whose defaults are fine for a trial run but would be misleading in production.
_ALWAYS_REQUIRED = ("out_dir", "export_date")

# Maps each parameter type to the function that parses its command-line value.
_CONVERTERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    ReportingPeriod: ReportingPeriod.of,
}


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs in `stafftally.plans`, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_stream_jobs() -> dict[str, type[streaming.StreamJob]]:
    """Return the streaming job classes in `stafftally.streaming`, keyed by command name."""
    return {
        "stream" + re.sub("(?=[A-Z])", "_", job.__name__).lower(): job
        for job in streaming.StreamJob.__subclasses__()
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    option = parser.add_argument(
        flag, type=_CONVERTERS[param_type], default=argparse.SUPPRESS
    )
    option.required = (
        parameter.default is parameter.empty or parameter.name in _ALWAYS_REQUIRED
    )
    default = date.today() if parameter.name == "run_date" else parameter.default
    if isinstance(default, param_type):
        option.default, option.help = default, "default: %(default)s"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stafftally", description="Staff activity reporting."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (get_batch_jobs() | get_stream_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "tables"):
                _add_option(subparser, parameter)
        if inspect.isclass(job):
            subparser.add_argument("--interval", help="keep running, e.g. '5 minutes'")
        subparser.add_argument(
            "--save-to", help="store the result in this new Parquet folder"
        )
    return parser


def _run_stream(
    job: type[streaming.StreamJob],
    spark: SparkSession,
    data_dir: str,
    interval: str | None,
    **kwargs
) -> DataFrame:
    stream = job(InputTables(spark, data_dir), **kwargs)
    if not interval:
        return stream.catch_up()
    stream.start(interval)
    spark.streams.awaitAnyTermination()
    return stream.result()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result to Parquet or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    spark = build_session()
    result_df = (
        _run_stream(job, spark, **options)
        if inspect.isclass(job)
        else job(spark, **options)
    )
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=40)
