"""Reading the command line and running the command."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from tarmac.cli import commands
from tarmac.cli.catalog import MODELS, REPORTS, STREAMS
from tarmac.cli.inputs import Inputs, UsageError
from tarmac.plans.compaction import DEFAULT_FILE_BYTES
from tarmac.plans.nightly import DEFAULT_RETRY_DELAY, DEFAULT_RETRIES
from tarmac.plans.setup import SetupError
from tarmac.session import build_session
from tarmac.sources.object_store import Credentials
from tarmac.workspace import SHARED_FOLDER_SETTING

_LOCATION_OPTIONS = ("source", "warehouse", "landing", "model", "output")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a batch was refused or a task failed."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tarmac").setLevel(logging.INFO)
    try:
        return 0 if options.run(_build_inputs(options), options) else 1
    except (UsageError, SetupError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="tarmac", description="A flight delay warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[..., bool], *flags: str, needs: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for flag in (*needs, *flags, "--credentials", "--master", "--conf"):
            subparser.add_argument(flag, required=flag in needs, **_FLAGS[flag])
        return subparser

    def add_name(subparser: ArgumentParser, names: Sequence[str]) -> None:
        subparser.add_argument(
            "name", choices=names, metavar="NAME", help=", ".join(names)
        )

    both = ("--source", "--warehouse")
    stored = ("--warehouse",)
    reading = ("--run-date", "--csv-option", "--json-option")
    days = ("--since", "--before")
    result = ("--output", "--rows")

    command(commands.check, *reading, needs=both)
    for load in (commands.load, commands.airlines, commands.airports, commands.flights):
        command(load, *reading, needs=both)
    command(commands.nightly, *reading, "--retries", "--pause-seconds", needs=both)
    for load in (
        commands.reload,
        commands.merge,
        commands.quarantine,
        commands.edition,
    ):
        command(load, *reading, needs=both)
    for load in (commands.details, commands.register):
        command(load, *reading, needs=both)
    command(commands.files, needs=(*stored, "--landing"))
    command(commands.repair, needs=stored)
    command(commands.release, "--source", *reading, needs=stored)
    command(commands.compact, "--file-mb", needs=stored)
    command(commands.summary, "--source", *reading, needs=stored)
    command(commands.publish, needs=stored)
    add_name(
        command(commands.stream, "--format", "--every", needs=(*stored, "--landing")),
        STREAMS,
    )
    add_name(
        command(commands.report, *both, *reading, *days, "--set", *result), REPORTS
    )
    command(commands.sql, *result, needs=stored).add_argument("query")
    add_name(command(commands.train, *days, needs=(*stored, "--model")), MODELS)
    add_name(
        command(commands.predict, *both, *reading, *days, *result, needs=["--model"]),
        MODELS,
    )
    command(commands.explain, *both, *reading, *days, *result, needs=["--model"])
    return parser


def _build_inputs(options: Namespace) -> Inputs:
    given = vars(options)
    settings, credentials = dict(options.conf), None
    if options.credentials:
        credentials = Credentials.from_config(
            options.credentials.read_text(encoding="utf-8")
        )
        settings |= credentials.startup_settings(
            settings.get(SHARED_FOLDER_SETTING, "")
        )
    spark = build_session(options.master, settings)
    if credentials:
        credentials.grant(
            spark, *[given[name] for name in _LOCATION_OPTIONS if given.get(name)]
        )
    return Inputs(
        spark,
        run_date=given.get("run_date") or date.today(),
        delivery_root=given.get("source"),
        warehouse_root=given.get("warehouse"),
        csv_options=dict(given.get("csv_option", ())),
        json_options=dict(given.get("json_option", ())),
        since=given.get("since"),
        before=given.get("before"),
    )


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_KEY_VALUE_KWARGS = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_DATE_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAGS = {
    "--source": {"help": "folder or bucket with airlines/, airports/ and flights/"},
    "--warehouse": {"help": "folder or bucket of the tables"},
    "--run-date": {
        **_DATE_KWARGS,
        "help": "the batch of files outside batch folders; default: today",
    },
    "--csv-option": {**_KEY_VALUE_KWARGS, "help": "for Spark's CSV reader"},
    "--json-option": {
        **_KEY_VALUE_KWARGS,
        "help": "for Spark's JSON reader, such as multiLine=true",
    },
    "--retries": {
        "type": int,
        "default": DEFAULT_RETRIES,
        "help": "default: %(default)s",
    },
    "--pause-seconds": {
        "type": float,
        "default": DEFAULT_RETRY_DELAY.total_seconds(),
        "help": "between tries; default: %(default)s",
    },
    "--file-mb": {
        "type": int,
        "default": DEFAULT_FILE_BYTES // 2**20,
        "help": "the size of file to aim for; default: %(default)s",
    },
    "--landing": {"help": "folder in which flight files land"},
    "--format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "default: csv",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: run once"
    },
    "--since": {**_DATE_KWARGS, "help": "use only the flights from this day on"},
    "--before": {**_DATE_KWARGS, "help": "use only the flights before this day"},
    "--set": {
        **_KEY_VALUE_KWARGS,
        "help": "a parameter of the report, such as min_flights=100",
    },
    "--model": {"help": "folder of the saved model"},
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to show; default: %(default)s",
    },
    "--credentials": {
        "type": Path,
        "metavar": "FILE",
        "help": "INI file with a key for buckets",
    },
    "--master": {"help": "Spark master; default: that of spark-submit, or local"},
    "--conf": {**_KEY_VALUE_KWARGS, "help": "a Spark setting"},
}
