"""Run any job from the command line. A job's options are its keyword parameters."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from tastemill.jobs import Job, all_jobs
from tastemill.sources.scratch import scratch_scope
from tastemill.sources.store import TableStore

# `add_argument` kwargs for each supported type. Other types can only be passed from Python.
_ARGUMENT_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    datetime: {"type": datetime.fromisoformat},
    tuple[int, ...]: {"type": int, "nargs": "*"},
    tuple[str, ...]: {"nargs": "*"},
}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the requested job, preview its result and list the stored output tables."""
    jobs = jobs or all_jobs()
    parser = _build_parser(jobs)
    args = vars(parser.parse_args(argv))
    name, output_dir = args["job"], args["output_dir"]
    try:
        job_kwargs = _keywords(jobs[name], args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tastemill {name}").getOrCreate()
    with scratch_scope(spark):
        result = jobs[name](spark, args["data_dir"], **job_kwargs)
        if output_dir and "output_dir" not in job_kwargs:
            result = TableStore(spark, output_dir).replace(name, result)
        result.show(truncate=120)

    if output_dir:
        store = TableStore(spark, output_dir)
        for table in store:
            print(f"{table}: {' '.join(store.folders(table))}")


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "output_dir", nargs="?", help="folder for the results to keep"
        )
        for option, option_type, default in _options(job):
            flag = "--" + option.replace("_", "-")
            kwargs = _ARGUMENT_KWARGS_BY_TYPE[option_type]
            subparser.add_argument(
                flag, default=default, help="default: %(default)s", **kwargs
            )
    return parser


def _options(job: Job) -> Iterator[tuple[str, Any, Any]]:
    """Yield `(name, type, default)` per option. A dataclass expands to one option per field."""
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                yield field.name, field.type, getattr(parameter.default, field.name)
        elif (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.annotation in _ARGUMENT_KWARGS_BY_TYPE
        ):
            yield name, parameter.annotation, parameter.default


def _keywords(job: Job, args: dict[str, Any]) -> dict[str, Any]:
    """Convert parsed command-line arguments to the job's keyword arguments."""

    def get_arg(name: str) -> Any:
        return tuple(args[name]) if isinstance(args[name], list) else args[name]

    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(default := parameter.default):
            fields = {
                field.name: get_arg(field.name) for field in dataclasses.fields(default)
            }
            job_kwargs[name] = dataclasses.replace(default, **fields)
        elif name in args and default is not parameter.empty:
            job_kwargs[name] = get_arg(name)
    return job_kwargs
