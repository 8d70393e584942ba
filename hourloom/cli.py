"""Command-line interface. Run with `python -m hourloom` or `spark-submit hourloom/__main__.py`."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from hourloom.catalog import discover_queries
from hourloom.errors import ConfigurationError, DataValidationError
from hourloom.plans.monthly_report import ReportSettings, publish, run_monthly_report
from hourloom.schema import ABSENT_MARKS, DEFAULT_YEAR, HOURS_PER_DAY
from hourloom.session import build_session
from hourloom.sources.text_tables import FORMATS

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 0 on success, or 2 for invalid configuration or input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourloom").setLevel(options.log_level)
    try:
        options.command(options)
    except (ConfigurationError, DataValidationError) as error:
        log.error("%s", error)
        return 2
    return 0


def _run_report(options: argparse.Namespace) -> None:
    kwargs = {
        field.name: getattr(options, field.name) for field in fields(ReportSettings)
    }
    settings = ReportSettings(**kwargs)
    run_monthly_report(build_session(), settings)


def _run_query(options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](build_session(), options.data_dir)
    if options.target:
        publish(result_df, options.target, options.target_format)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourloom", description="Attendance and time reporting."
    )
    levels = ["DEBUG", "INFO", "WARNING", "ERROR"]
    parser.add_argument("--log-level", choices=levels, default="INFO")
    subparsers = parser.add_subparsers(required=True)

    report = subparsers.add_parser(
        "report", help="publish the monthly breakdown and summary"
    )
    for name in (
        "attendance_source",
        "report_source",
        "breakdown_target",
        "summary_target",
    ):
        report.add_argument(f"--{name.partition('_')[0]}", dest=name, required=True)
    report.add_argument("--year", type=int, default=DEFAULT_YEAR)
    report.add_argument("--source-format", choices=FORMATS, default="parquet")
    report.add_argument("--target-format", choices=FORMATS, default="parquet")
    report.add_argument(
        "--member-header", help="use spreadsheet headers, with this member key"
    )
    report.add_argument(
        "--absent-marks", nargs="*", default=ABSENT_MARKS, metavar="MARK"
    )
    report.add_argument("--hours-per-day", type=int, default=HOURS_PER_DAY)
    report.set_defaults(command=_run_report)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--target", help="replace this table with the result instead of showing it"
    )
    query.add_argument("--target-format", choices=FORMATS, default="parquet")
    query.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser
