"""Command-line interface with one subcommand per query in `spendscope.plans`."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from types import ModuleType

from pyspark.sql import SparkSession

from spendscope.periods import Period
from spendscope.plans import (
    classifiers,
    files,
    markets,
    portfolios,
    preparation,
    schedules,
    signatures,
    streams,
    vaccines,
)
from spendscope.session import create_spark_session

QUERY_MODULES = (
    files,
    preparation,
    portfolios,
    signatures,
    markets,
    schedules,
    vaccines,
    classifiers,
    streams,
)

# argparse options by type annotation. Query parameters of other types are not exposed in the CLI.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    Fraction: {"type": Fraction},
    Period: {"type": Period.parse},
    Iterable[str]: {"nargs": "+"},
}


def collect_queries(
    modules: Iterable[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable]:
    """Return the public query functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(
    modules: Iterable[ModuleType] = QUERY_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand generated from each query's signature."""
    parser = argparse.ArgumentParser(
        "spendscope",
        description="Run a ready-made query on Spark.",
        epilog="Write a period as FY2017, FY2014..FY2016 or 2013-10-01..2016-09-30.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in collect_queries(modules).items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(query=query)
        for parameter in _get_cli_parameters(query):
            options = _ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                help_text = (
                    None if parameter.default is None else "default: %(default)s"
                )
                subparser.add_argument(
                    flag, default=parameter.default, help=help_text, **options
                )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query and either save the result or show its first rows."""
    param_names = (parameter.name for parameter in _get_cli_parameters(args.query))
    result_df = args.query(spark, **{name: getattr(args, name) for name in param_names})
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=50)


def main(
    argv: Sequence[str] | None = None, modules: Iterable[ModuleType] = QUERY_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    with create_spark_session(args.master) as spark:
        run(spark, args)


def _get_cli_parameters(query: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation in _ARGPARSE_OPTIONS_BY_TYPE
    ]
