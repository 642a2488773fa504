"""Run any job from the command line: ``python -m tailmark JOB --option value ...``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from tailmark.plans import (
    attribution,
    commentary,
    factor_risk,
    filings,
    holdings,
    market_data,
    regime_analysis,
    regime_models,
    regime_statistics,
    replies,
    style_factors,
    tail_structure,
    var,
    what_if,
)
from tailmark.runtime import build_session
from tailmark.sources.files import write_table
from tailmark.sources.language_model import CallPolicy
from tailmark.streaming import bars, regimes, trades
from tailmark.streaming import filings as filing_stream
from tailmark.streaming.feed import Pace

_JOB_MODULES = (
    filings,
    holdings,
    market_data,
    var,
    attribution,
    tail_structure,
    what_if,
    factor_risk,
    style_factors,
    regime_statistics,
    regime_models,
    regime_analysis,
    replies,
    commentary,
    filing_stream,
    bars,
    trades,
    regimes,
)

_OPTIONS_HELP = "Text options are taken as given. Others are JSON, or module:name for a Python object such as a model."


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in ``modules`` that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _get_converter(annotation: object) -> Callable[[str], object]:
    if annotation in (str, str | None):
        return str

    def value(text: str) -> object:
        module_name, _, attr_name = text.partition(":")
        if attr_name.isidentifier():
            return getattr(import_module(module_name), attr_name)
        return (
            annotation(**json.loads(text))
            if annotation in (Pace, CallPolicy)
            else json.loads(text)
        )

    return value


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES, name: str = "tailmark"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(name, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in discover_jobs(modules).values():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description, epilog=_OPTIONS_HELP
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result",
            help="write the result here as Parquet instead of showing its first rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            show_default = isinstance(parameter.default, str | int | float | tuple)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_converter(parameter.annotation),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=(
                    f"default: {json.dumps(parameter.default)}"
                    if show_default
                    else None
                ),
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    name: str = "tailmark",
) -> None:
    options = vars(build_parser(modules, name).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    result = job(build_session(), **options)
    if result_path:
        write_table(result, result_path)
    else:
        result.show(truncate=60)
