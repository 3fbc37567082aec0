"""Command-line interface: ``python -m evenkeel JOB FOLDER [options]``.

Each job is a subcommand, and its keyword arguments are that subcommand's options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from enum import Enum

from evenkeel.jobs import Job, find_jobs
from evenkeel.session import get_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, and show, explain or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, n_rows, save_path, explain = map(
        options.pop, ("job", "show", "save", "explain")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("evenkeel").setLevel(logging.INFO)
    result = job(get_session(f"evenkeel {job.__name__}"), **options)
    if explain:
        result.explain("formatted")
    elif save_path:
        result.write.parquet(save_path)
    else:
        result.show(n_rows, truncate=80)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to the sales jobs."""
    parser = argparse.ArgumentParser(
        prog="evenkeel", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    _, dir_param, *option_params = inspect.signature(job).parameters.values()
    parser.add_argument(dir_param.name)
    for param in option_params:
        # For ``Sequence[X]`` and ``X | None``, each value is parsed as X.
        value_type, *_ = typing.get_args(param.annotation) or [param.annotation]
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            type=date.fromisoformat if value_type is date else value_type,
            nargs="*" if typing.get_origin(param.annotation) is Sequence else None,
            choices=list(value_type) if issubclass(value_type, Enum) else None,
            default=param.default,
            help="default: %(default)s",
        )
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--show", type=int, default=20, metavar="N", help="print N rows (20)"
    )
    group.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    group.add_argument("--explain", action="store_true", help="print the result's plan")
