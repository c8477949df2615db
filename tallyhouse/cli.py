"""Command-line interface generated from the function signatures in :mod:`tallyhouse.commands`."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Sequence
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallyhouse import commands
from tallyhouse.session import build_session
from tallyhouse.sources.store import StoreChanged

_MAX_DISPLAY_ROWS = 1000
_USER_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    StoreChanged,
    ValueError,
)

_OPTION_HELP = {
    "batch_size": "about the most messages or files that one micro-batch takes",
    "compression": "the codec of the JSON Lines files, or none; gzip unless given",
    "copy_of": "a store or Parquet table to copy",
    "country": "only this country, matched exactly",
    "every": "report at every so many attempts",
    "everything": "also merge the month folders of earlier compactions",
    "file_per_invoice": "write invoice_<number>.json files instead of JSON Lines",
    "follow": "keep running, with a batch every 10 seconds, instead of stopping when caught up",
    "limit": "try only the first so many files by name; 0 means all",
    "max_total": "highest total to include",
    "min_total": "lowest total to include; 0 unless given",
    "mirror_to": "also copy new invoices to this MongoDB database.collection",
    "no_line_breaks": "no field holds a line break, which saves a pass over large files",
    "output": "a new folder for the whole result",
    "resets": "the table that reset-counters writes",
    "retry": "try only the files that the last run tried and did not send",
    "send_size": "how many files are published, and recorded, at a time",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in the commands module."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Retail invoices on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in vars(commands).items():
        is_local_function = (
            inspect.isfunction(function) and function.__module__ == commands.__name__
        )
        if is_local_function and not name.startswith("_"):
            subcommand = subcommands.add_parser(
                name.replace("_", "-"),
                help=function.__doc__,
                description=function.__doc__,
            )
            subcommand.set_defaults(command=function)
            for parameter in list(inspect.signature(function).parameters.values())[1:]:
                _add_argument(subcommand, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(
        dict(pair.partition("=")[::2] for pair in arguments.pop("conf"))
    )
    try:
        _show(arguments.pop("command")(spark, **arguments))
    except _USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
        return
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _OPTION_HELP[parameter.name]
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        converter = _amount if arg_type is Decimal else arg_type
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not an amount") from None


def _show(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, list):
        for item in result:
            _show(item)
    elif isinstance(result, tuple):
        _show(result._asdict())
    elif isinstance(result, dict):
        print(json.dumps(result))
    elif result is not None:
        print(result)
