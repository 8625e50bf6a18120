"""Run one job from the command line."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from vialhouse import plans, streaming
from vialhouse.session import build_session

_JOB_PACKAGES = (plans, streaming)

# Keyword arguments for add_argument, keyed by job parameter type.
_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "default: %(default)s",
    },
    int: {"type": int, "help": "default: %(default)s"},
    str: {"help": "default: %(default)s"},
}


def find_jobs(
    packages: Sequence[ModuleType] = _JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that take ``(spark, data_dir, ...)``, excluding ``read_*``."""
    jobs = {}
    for package in packages:
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module.name
                    and not name.startswith(("_", "read_"))
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser(
    packages: Sequence[ModuleType] = _JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each additional job parameter."""
    parser = argparse.ArgumentParser(prog="vialhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of input tables, or a warehouse"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; otherwise it is previewed",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            parameter_type = (get_args(parameter.annotation) or [parameter.annotation])[
                0
            ]
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **_ARGPARSE_OPTIONS_BY_TYPE[parameter_type],
            )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = _JOB_PACKAGES
) -> None:
    """Run the selected job and either write its result to Parquet or show a preview."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vialhouse").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
