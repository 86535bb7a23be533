"""Run any job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from zvirka import plans, streaming
from zvirka.scratch import temporary_tables
from zvirka.session import build_session
from zvirka.sources.sinks import write_table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``plans`` and ``streaming`` that take a session and input path and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``module``, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function
        for name, function in functions
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_input = list(signature.parameters)[:2] in (
        ["spark", "data_dir"],
        ["spark", "path"],
    )
    return (
        takes_input
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )


def _option_value(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _build_parser(
    available: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zvirka", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in available.items():
        help_text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        subparser.set_defaults(job=job)
        _, source, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(
            source.name,
            help="the input file" if source.name == "path" else "the input folder",
        )
        subparser.add_argument("out_dir", help="the folder for the results")
        for option in options:
            if option.name != "out_dir":
                flag = "--" + option.name.replace("_", "-")
                required = option.default is option.empty
                help_text = (
                    "text or JSON" if required else "text or JSON; default %(default)s"
                )
                subparser.add_argument(
                    flag,
                    type=_option_value,
                    default=option.default,
                    required=required,
                    help=help_text,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job. If it has no ``out_dir`` parameter, write its result to ``<out_dir>/<job name>``."""
    options = vars(_build_parser(available or discover_jobs()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("zvirka").setLevel(logging.INFO)
    job = options.pop("job")
    spark = build_session(options.pop("master"))
    with temporary_tables(spark):
        if "out_dir" in inspect.signature(job).parameters:
            job(spark, **options)
        else:
            path = f"{options.pop('out_dir')}/{job.__name__}"
            write_table(job(spark, **options), path)
