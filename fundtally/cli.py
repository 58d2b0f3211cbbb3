"""Command-line interface for running the daily job or any query by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtally.errors import ReconciliationError
from fundtally.plans.daily_run import current_report, run_daily_report
from fundtally.plans.ledger_history import carry_over_ledger
from fundtally.queries import (
    controls,
    files,
    ledger,
    measures,
    models,
    register,
    report,
    streams,
)
from fundtally.session import build_session
from fundtally.sinks.report_sheets import export_sheets
from fundtally.sinks.report_workbooks import write_advisor_workbooks, write_workbooks
from fundtally.sinks.superseded import find_superseded_folders
from fundtally.sources.book import DeskHabits


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            report,
            ledger,
            files,
            register,
            controls,
            measures,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _header_alias(text: str) -> tuple[str, str]:
    alias, _, standard = text.rpartition("=")
    if not alias or not standard:
        raise argparse.ArgumentTypeError("expected OWN=STANDARD")
    return alias, standard


def _add_format_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--header",
        type=_header_alias,
        action="append",
        default=[],
        metavar="OWN=STANDARD",
        help="a register header that the desks word differently; may be repeated",
    )
    parser.add_argument(
        "--dates-1904",
        action="store_true",
        help="count days from 1904 in workbooks that say so",
    )


def _get_format_options(arguments: argparse.Namespace) -> DeskHabits:
    return DeskHabits(dict(arguments.header), arguments.dates_1904)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundtally", description="Reconcile private-fund commitments on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one given to spark-submit, or local",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    daily = commands.add_parser(
        "daily", help="publish a day's report from the landed files, and deliver it"
    )
    daily.add_argument("input", help="the folder with the landed files")
    daily.add_argument(
        "output",
        help="the folder for the ledger history and the reports; the same every day",
    )
    daily.add_argument(
        "--day", type=date.fromisoformat, default=date.today(), help="by default today"
    )
    _add_format_arguments(daily)
    daily.add_argument(
        "--csv",
        action="store_true",
        help="also export the Open and Closed lists as CSV",
    )
    daily.add_argument(
        "--workbooks",
        choices=["advisor", "firm"],
        help="also write one per advisor, or one for all",
    )
    daily.set_defaults(command=_daily)

    superseded = commands.add_parser(
        "superseded", help="list the folders of an output that are no longer read"
    )
    superseded.add_argument("output", help="the output folder of any job")
    superseded.add_argument(
        "--past-reports",
        action="store_true",
        help="also the reports of all days but the latest",
    )
    superseded.set_defaults(command=_superseded)

    carry_over = commands.add_parser(
        "carry-over", help="start a new ledger folder from the current entries of one"
    )
    carry_over.add_argument(
        "ledger",
        help="the output of ledger_refresh, or the folder `ledger` in that of daily",
    )
    carry_over.add_argument("new_ledger", help="the folder that takes its place")
    carry_over.set_defaults(command=_carry_over)

    for name, query in get_query_catalog().items():
        doc = inspect.getdoc(query)
        params = inspect.signature(query).parameters
        subparser = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        subparser.add_argument("input", help="the folder with the tables")
        if "day" in params:
            default = (
                params["day"].default
                or "the last one of the tables, with the whole ledger"
            )
            subparser.add_argument(
                "--day", type=date.fromisoformat, help=f"by default {default}"
            )
        if "days" in params:
            subparser.add_argument(
                "--days",
                type=date.fromisoformat,
                nargs="+",
                help="the days to run, in order",
            )
        if "habits" in params:
            _add_format_arguments(subparser)
        if "strict" in params:
            subparser.set_defaults(strict=True)
        if "output" in params:
            subparser.add_argument(
                "--output",
                help="where the job keeps its tables; by default a new scratch folder",
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder instead of previewing it",
        )
        subparser.set_defaults(command=_query, query=query)
    return parser


def _daily(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    output = arguments.output
    publication = run_daily_report(
        spark, arguments.day, arguments.input, output, _get_format_options(arguments)
    )
    print(f"Report of {publication.day} {publication.action}: {publication.folder}")
    spark.read.parquet(f"{publication.folder}/row_counts").orderBy(
        "stage", "status", "open_reason"
    ).show()

    # Each export replaces the previous one, so always export the latest report, even after running an earlier day.
    latest_report = current_report(spark, output)
    if arguments.csv:
        export_sheets(latest_report, f"{output}/sheets")
        print(f"Lists exported under {output}/sheets")
    if arguments.workbooks == "advisor":
        print(
            f"Workbooks written: {write_advisor_workbooks(latest_report, f'{output}/workbooks')}"
        )
    elif arguments.workbooks == "firm":
        print(
            f"Workbook written: {write_workbooks(latest_report, f'{output}/workbooks', F.lit('firm'))}"
        )
    for folder, size in find_superseded_folders(
        spark, output, past_reports=True
    ).items():
        print(f"Superseded, {size} bytes: {folder}")


def _superseded(arguments: argparse.Namespace) -> None:
    for folder in find_superseded_folders(
        build_session(arguments.master), arguments.output, arguments.past_reports
    ):
        print(folder)


def _carry_over(arguments: argparse.Namespace) -> None:
    carry_over_ledger(
        build_session(arguments.master), arguments.ledger, arguments.new_ledger
    )


def _query(arguments: argparse.Namespace) -> None:
    options = {
        name: value
        for name in ("day", "days", "output", "strict")
        if (value := getattr(arguments, name, None))
    }
    if "header" in arguments:
        options["habits"] = _get_format_options(arguments)
    result = arguments.query(
        build_session(arguments.master), arguments.input, **options
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on a `ReconciliationError`, so a scheduler detects the failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except ReconciliationError as error:
        print(f"fundtally: {error}", file=sys.stderr)
        return 1
    return 0
