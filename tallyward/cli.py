"""Operate a registry of checks, or run a ready-made job on a metering lake."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from tallyward.commands import COMMANDS, InvalidDefinitions
from tallyward.functions.times import resolve_run_time
from tallyward.jobs import discover_jobs
from tallyward.session import build_session


def _time(text: str) -> datetime:
    return resolve_run_time(None if text == "now" else datetime.fromisoformat(text))


# How each parameter of a command or a job is read, and what it means.
_PARAMETERS = {
    "registry": {"help": "the folder of the definitions, tasks and results"},
    "definitions": {"help": "a file, folder or glob with one JSON definition per line"},
    "check_ids": {"nargs": "+", "help": "the ids of the checks"},
    "user": {"help": "the name to record in the audit columns"},
    "tables": {
        "help": "a folder of <table>.parquet tables to check; else the session's catalog"
    },
    "schema": {
        "help": "the schema under which definitions name the tables of that folder"
    },
    "data_dir": {"help": "the folder that holds the <table>.parquet tables"},
    "as_of": {
        "type": _time,
        "help": "the time to judge the data at: ISO 8601, or 'now'",
    },
    "store": {"help": "the folder in which the job keeps its tables between runs"},
    "days": {"type": int, "help": "how many days to look back"},
    "batches": {
        "type": int,
        "help": "the number of batches in which new changes are applied",
    },
}


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Offer each parameter after the session: as an option if it has a default."""
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(name, **_PARAMETERS.get(name, {}))
        else:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, **_PARAMETERS.get(name, {})
            )
    parser.add_argument(
        "--output", help="a new folder for the result; else a preview is shown"
    )


def _build_parser(functions: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyward", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, function in functions.items():
        description = inspect.getdoc(function)
        summary = description.partition("\n")[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(function=function)
        _add_arguments(command, function)
    return parser


def main(
    arguments: Sequence[str] | None = None,
    functions: Mapping[str, Callable] | None = None,
) -> None:
    """Run the function that ``arguments`` name, and write or preview its result.

    The ``functions`` on offer are by default the registry's commands and the lake's jobs.
    """
    options = vars(
        _build_parser(functions or COMMANDS | discover_jobs()).parse_args(arguments)
    )
    function = options.pop("function")
    output = options.pop("output")
    try:
        result = function(build_session(), **options)
    except InvalidDefinitions as faults:
        raise SystemExit(f"Nothing was declared: {faults}") from None
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
