"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from gatepulse import jobs
from gatepulse.session import build_session
from gatepulse.sources.database import Database
from gatepulse.streaming.runner import StreamJob


def get_commands() -> dict[str, Callable]:
    """Return job functions keyed by command name, e.g. ``word-count`` for ``start_word_count``."""
    commands = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.name == "common":
            continue
        module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module.__name__ and not name.startswith("_"):
                commands[name.removeprefix("start_").replace("_", "-")] = job
    return dict(sorted(commands.items()))


def _database(path: str) -> Database:
    """Load connection settings from a ``key=value`` properties file, which must define ``url``.

    Using a file keeps passwords off the command line.
    """
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    properties = {key.strip(): value.strip() for key, _, value in pairs}
    if "url" not in properties:
        raise argparse.ArgumentTypeError(f"{path} has no url.")
    return Database(properties.pop("url"), properties)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "every":
        trigger_group = parser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            flag, type=float, metavar="SECONDS", help="run on, a batch this often"
        )
        catch_up_kwargs = {"dest": "every", "action": "store_const", "const": None}
        trigger_group.add_argument(
            "--catch-up", **catch_up_kwargs, help="process the input at hand, then stop"
        )
        parser.set_defaults(every=parameter.default)
    elif parameter.annotation == "bool":
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.annotation == "Database":
        parser.add_argument(
            flag, type=_database, required=True, metavar="PROPERTIES_FILE"
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    else:
        arg_type = int if parameter.annotation == "int" else str
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default %(default)r"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatepulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_commands().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result = job(spark or build_session(f"gatepulse {job.__name__}"), **options)
    if isinstance(result, StreamJob):
        result.wait()
