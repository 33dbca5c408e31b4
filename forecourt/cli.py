"""Command-line interface: ``python -m forecourt <job> --data <folder> [options]``.

Each job function is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from forecourt.plans import (
    baselines,
    cleaning,
    collection,
    encoding,
    experiments,
    exploration,
    imputation,
    intake,
    preparation,
    pricing,
    searches,
    selection,
)
from forecourt.session import build_session
from forecourt.sources.files import require_path_absent
from forecourt.streaming import jobs as streams
from forecourt.validation import InvalidArgument
from forecourt.workspace import scratch, store

_MODULES = (
    intake,
    cleaning,
    collection,
    imputation,
    encoding,
    exploration,
    preparation,
    selection,
    baselines,
    experiments,
    searches,
    pricing,
    streams,
)

_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    dict | None: {"type": json.loads, "metavar": "JSON"},
    Sequence[str]: {"nargs": "+", "metavar": "NAME"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    positional = [
        param.name
        for param in signature.parameters.values()
        if param.kind is not param.KEYWORD_ONLY
    ]
    return (
        positional == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(function)
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "forecourt", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "`")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="where the input tables are"
        )
        subparser.add_argument(
            "--result", metavar="FOLDER", help="save the whole result here as Parquet"
        )
        subparser.add_argument(
            "--conf",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="a Spark setting",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            argparse_kwargs = _OPTION_TYPES.get(param.annotation, {})
            subparser.add_argument(
                flag,
                default=param.default,
                help="default: %(default)s",
                **argparse_kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one of the jobs in ``modules`` and print the first rows of its result.

    Intermediate tables are deleted when the job ends, unless it takes an ``output_dir`` and none was given, in which
    case its outputs are stored alongside them.
    """
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    data_dir = options.pop("data")
    result_dir = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = build_session(settings=dict(options.pop("conf")))
    output_dir_unset = "output_dir" in options and not options["output_dir"]
    try:
        if result_dir:
            require_path_absent(spark, result_dir)
        with nullcontext() if output_dir_unset else scratch(spark):
            result = job(spark, data_dir, **options)
            (store(result, result_dir) if result_dir else result).show(truncate=40)
    except (InvalidArgument, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"forecourt: {error}") from error
