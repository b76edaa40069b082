"""Command-line interface. Each job is a subcommand, with its keyword arguments exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame

from fitloom import streaming
from fitloom.plans import agents, digits, flowers, timings
from fitloom.session import build_session
from fitloom.sources.scratch import cleaning_up

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (timings, flowers, digits, agents, streaming)
    for name in package.__all__
}


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Machine-learning jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--clean-up",
            action="store_true",
            help="remove the job's intermediate tables afterwards",
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    """Add a CLI option for a job parameter. Callables are skipped, as they can only be passed from Python."""
    if typing.get_origin(type_hint) is Callable:
        return
    option = f"--{parameter.name.replace('_', '-')}"
    if type_hint is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    parser.add_argument(
        option,
        type=(*typing.get_args(type_hint), type_hint)[0],
        nargs="+" if typing.get_origin(type_hint) is Sequence else None,
        default=parameter.default,
        help=None if parameter.default is None else "default: %(default)s",
    )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    master = options.pop("master")
    cleanup_context = cleaning_up if options.pop("clean_up") else nullcontext
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    with cleanup_context():
        result = job(build_session(master), **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=40)
