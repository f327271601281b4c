"""Command-line interface: ``python -m flowsift JOB --data-dir DIR [options]``.

Each job's options are generated from its function signature, and its help text from the function's docstring.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from flowsift import plans, streaming
from flowsift.session import build_session

Job = Callable[..., DataFrame]

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _discover_jobs() -> dict[str, Job]:
    """Collect the job functions that the batch and streaming modules export in ``__all__``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: getattr(module, name) for name in getattr(module, "__all__", ())
            }
    return jobs


JOBS = _discover_jobs()


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        arg_type = next(
            (member for member in get_args(hints[name]) if member is not NoneType),
            hints[name],
        )
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parse = _TYPE_PARSERS.get(arg_type, arg_type)
            parser.add_argument(
                flag, type=parse, default=parameter.default, help="default: %(default)s"
            )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowsift", description="Network-flow intrusion analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--result-dir",
            help="store the job's result in this new folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowsift").setLevel(logging.INFO)
    result_df = jobs[name](build_session(f"flowsift {name}"), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
