"""Command-line interface: ``python -m fishplate JOB SOURCE OUTPUT [options]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from fishplate import plans
from fishplate.runtime.session import build_session
from fishplate.sources.outputs import Output, is_stored_table

Job = Callable[..., DataFrame]


def jobs(*modules: ModuleType) -> dict[str, Job]:
    """Discover public functions that require exactly ``spark`` and ``source``, by default in ``fishplate.plans``."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    jobs_by_name = {}
    for module in modules or [
        importlib.import_module(module_info.name) for module_info in plan_modules
    ]:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and required == ["spark", "source"]
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only job parameter."""
    parser = argparse.ArgumentParser(
        prog="fishplate", description="Run one Spark job and store its result."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source",
            help="a folder of Parquet tables, or the text files or workbooks to read",
        )
        subparser.add_argument(
            "output_dir", help="the folder for the job's tables and reports"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_argparse_kwargs(parameter.default),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run one job, write its result under the job's name unless it is already written, and show a few rows."""
    options = vars(build_parser(offered or jobs()).parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    output_dir = options.pop("output_dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fishplate").setLevel(logging.INFO)

    spark = build_session(f"fishplate {job.__name__}")
    output = Output(spark, output_dir)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    result_df = job(spark, source, **options)
    if not is_stored_table(result_df):
        result_df = output.table(job.__name__, result_df)
    result_df.show()


def _argparse_kwargs(default: object) -> dict:
    """Infer ``add_argument`` kwargs from an option's default value. List options are parsed as JSON."""
    kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return kwargs | {"type": json.loads}
    return kwargs | {"type": str if default is None else type(default)}
