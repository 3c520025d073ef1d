"""Command-line interface with one subcommand per job, exposing the job's keyword parameters as options."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from hypsomap import plans, streaming
from hypsomap.runtime.session import create_session
from hypsomap.sources.tables import SCHEMAS, MissingInput, get_table_path


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in the job modules whose first parameters are ``spark, source``."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
        if not module.name.startswith("_")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, then write or show its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data")
    result_path = options.pop("result")
    paths = {
        name: options.pop(name) or (data_dir and get_table_path(data_dir, name))
        for name in SCHEMAS
    }
    try:
        result_df = job(
            create_session(job.__name__),
            {name: path for name, path in paths.items() if path},
            **options,
        )
    except MissingInput as error:
        parser.error(str(error))
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.drop(
            *(name for name, dtype in result_df.dtypes if dtype == "binary")
        ).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hypsomap", description="Turn elevation rasters into map tiles."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            _to_kebab_case(name),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        input_group = subparser.add_argument_group(
            "inputs", "A path of its own takes the place of a table in --data."
        )
        input_group.add_argument(
            "--data",
            metavar="FOLDER",
            help="folder that holds each table as <table>.parquet",
        )
        for table in SCHEMAS:
            input_group.add_argument(f"--{_to_kebab_case(table)}", metavar="PATH")
        subparser.add_argument(
            "--result", metavar="PATH", help="new Parquet folder for the returned rows"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", **_argument_kwargs(parameter)
            )
    return parser


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.name == "output":
        return {
            "required": True,
            "metavar": "FOLDER",
            "help": "where the job keeps its tables",
        }
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if arg_type is bytes:
        return {
            **kwargs,
            "type": lambda path: Path(path).read_bytes(),
            "metavar": "FILE",
            "help": "read from a file",
        }
    return {
        **kwargs,
        "type": arg_type,
        "nargs": "+" if typing.get_origin(parameter.annotation) is Sequence else None,
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
