"""Command-line interface: ``tallyloom <area> <job> --data-dir ...`` runs a job, with its parameters as options."""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyloom.plans.cafes import book_queries as cafe_books
from tallyloom.plans.cafes import queries as cafes
from tallyloom.plans.cars import book_queries as car_books
from tallyloom.plans.cars import queries as cars
from tallyloom.plans.delivery import book_queries as delivery_books
from tallyloom.plans.delivery import queries as delivery
from tallyloom.plans.integrity import queries as integrity
from tallyloom.plans.payroll import book_queries as payroll_books
from tallyloom.plans.payroll import queries as payroll
from tallyloom.plans.rail import book_queries as rail_books
from tallyloom.plans.rail import queries as rail
from tallyloom.session import build_session
from tallyloom.streaming import queries as streams

AREAS = {
    "rail": rail,
    "rail-books": rail_books,
    "cars": cars,
    "car-books": car_books,
    "cafes": cafes,
    "cafe-books": cafe_books,
    "payroll": payroll,
    "payroll-books": payroll_books,
    "delivery": delivery,
    "delivery-books": delivery_books,
    "integrity": integrity,
    "streams": streams,
}

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None, areas: Mapping[str, types.ModuleType] = AREAS
) -> None:
    """Run the job specified in ``argv`` and either show its result or write it to Parquet."""
    options = vars(build_parser(areas).parse_args(argv))
    job, master, result_dir = (
        options.pop(name) for name in ("job", "master", "result_dir")
    )
    result_df = job(build_session(master), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)


def build_parser(
    areas: Mapping[str, types.ModuleType] = AREAS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, derived from the job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run a load, a report or a stream on Spark."
    )
    area_parsers = parser.add_subparsers(required=True, metavar="area")
    for area, module in areas.items():
        job_parsers = area_parsers.add_parser(
            area, help=_get_docstring_summary(module)
        ).add_subparsers(required=True, metavar="job")
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module.__name__ and not name.startswith("_"):
                _add_options(
                    job_parsers.add_parser(
                        _to_kebab_case(name),
                        help=_get_docstring_summary(job),
                        description=job.__doc__,
                    ),
                    job,
                )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type, _ = typing.get_args(param_type)
        if param_type is bool:
            type_kwargs = {"action": "store_true"}
        elif typing.get_origin(param_type) is Sequence:
            type_kwargs = {"nargs": "+", "type": typing.get_args(param_type)[0]}
        else:
            type_kwargs = {"type": _ARGUMENT_PARSERS.get(param_type, param_type)}
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        required_or_default = (
            {"required": True}
            if parameter.default is parameter.empty
            else default_kwargs
        )
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", **type_kwargs, **required_or_default
        )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--result-dir",
        help="a new folder for the whole result; without it the first rows are shown",
    )


def _get_docstring_summary(obj: object) -> str:
    return obj.__doc__.splitlines()[0].split(". ")[0].removesuffix(".")


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
