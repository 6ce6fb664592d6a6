"""Command line for the jobs. Spark's own options come from ``spark-submit`` or its defaults file."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from marginbook.functions.dates import Period
from marginbook.plans import pricing, reports, workbook_jobs
from marginbook.plans.backfill import backfill_snapshots, month_ends
from marginbook.plans.books import Books, Inputs
from marginbook.plans.portfolio_job import run_portfolio_job
from marginbook.plans.stored_books import SIDES, StoredBooks
from marginbook.queries.catalog import all_queries, describe_queries, query_options
from marginbook.session import start_session
from marginbook.settings import Settings
from marginbook.sources.database import Database
from marginbook.sources.history import History
from marginbook.sources.merged import MergedFiles
from marginbook.sources.sinks import write_table
from marginbook.sources.tables import read_table
from marginbook.sources.versions import new_version
from marginbook.streaming.ingest import EntryIngest, WorkbookIngest
from marginbook.streaming.portfolio import PortfolioRefresh
from marginbook.streaming.projects import BudgetMonitor, CostMonitor
from marginbook.streaming.snapshots import UploadSnapshots
from marginbook.streaming.totals import DepartmentSpend, WeeklyActivity, history_alerts

UPLOAD_MONITORS = (WorkbookIngest, PortfolioRefresh, UploadSnapshots)
MONITORS = (
    EntryIngest,
    *UPLOAD_MONITORS,
    CostMonitor,
    BudgetMonitor,
    WeeklyActivity,
    DepartmentSpend,
)
STREAMS = {job.name: job for job in MONITORS} | {"alerts": history_alerts}
SHARED_OPTIONS = {
    "input": {"required": True, "help": "folder with the input tables"},
    "output": {
        "required": True,
        "help": "folder for the results; each run adds a version",
    },
    "history": {"required": True, "help": "folder with the history tables"},
    "model": {"required": True, "help": "folder with the versions of the price model"},
    "settings": {
        "type": Path,
        "help": "JSON file with the settings that differ from the defaults",
    },
    "xlsx": {"help": "folder of xlsx files to take the timesheets and registers from"},
    "namespace": {
        "help": "catalog namespace in which SQL is to find the history tables from now on"
    },
    "date": {"type": date.fromisoformat, "help": "report date (default: today in UTC)"},
    "start": {
        "type": date.fromisoformat,
        "help": "first day of the range (default: the first of its last month)",
    },
    "end": {
        "type": date.fromisoformat,
        "help": "last day of the range (default: today in UTC)",
    },
}

# A command returns where its results are.
Command = Callable[[SparkSession, argparse.Namespace], str]


def _load_settings(options: argparse.Namespace) -> Settings:
    return (
        Settings.from_json(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else Settings()
    )


def _create_books(
    spark: SparkSession, options: argparse.Namespace, history_dir: str | None = None
) -> Books:
    return Books(spark, options.input, _load_settings(options), history_dir)


def _open_history(spark: SparkSession, options: argparse.Namespace) -> History:
    try:
        return History.open(spark, options.history)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def analyze(spark: SparkSession, options: argparse.Namespace) -> str:
    """Impute, measure and report on the whole portfolio."""
    books = _create_books(spark, options)
    uploads = books.uploads(options.xlsx) if options.xlsx else None
    history = (
        History(spark, options.history, options.namespace) if options.history else None
    )
    return run_portfolio_job(
        books, options.output, history, options.date, uploads, options.replace
    ).folder


def workbooks(spark: SparkSession, options: argparse.Namespace) -> str:
    """Load uploaded workbooks, merge them into the input tables, or analyse each by itself."""
    books = _create_books(spark, options)
    uploads = books.uploads(options.xlsx)
    with new_version(spark, options.output) as folder:
        if options.action == "ingest":
            workbook_jobs.ingest(uploads, folder)
            overview = uploads.verdicts
        elif options.action == "reload":
            overview = workbook_jobs.reload(
                uploads, books, MergedFiles(spark, options.output), folder
            )
        else:
            overview = workbook_jobs.analyze(
                uploads, books.salaries, folder, books.settings
            )
        write_table(overview, f"{folder}/tables/overview")
    return folder


def train(spark: SparkSession, options: argparse.Namespace) -> str:
    """Train the price model on the complete projects, and store it."""
    if folder := pricing.store_price_model(
        _create_books(spark, options), options.model
    ):
        return folder
    raise SystemExit("too few projects have both a price and a cost to learn from")


def price(spark: SparkSession, options: argparse.Namespace) -> str:
    """Estimate the prices that uploaded workbooks lack, with the stored model."""
    model = pricing.load_price_model(spark, options.model)
    books = _create_books(spark, options)
    uploads = books.uploads(options.xlsx)
    features = pricing.upload_features(uploads, books.settings)
    with new_version(spark, options.output) as folder:
        workbook_jobs.quarantine(uploads, folder)
        write_table(pricing.price_uploads(model, features), f"{folder}/tables/prices")
    return folder


def import_history(spark: SparkSession, options: argparse.Namespace) -> str:
    """Start a history with the snapshots and report log that an earlier system kept."""
    for table in History(spark, options.history, options.namespace).tables:
        table.import_rows(read_table(spark, options.input, table.name))
    return options.history


def daily_report(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write the month-to-date report from history, and record it in the report log."""
    history = _open_history(spark, options)
    period = Period.of(end=options.date)
    snapshots = history.projects.read(period)
    with new_version(spark, options.output) as folder:
        reports.write_daily_report(snapshots, period, folder)
    history.log.append(
        reports.daily_log_entry(snapshots, f"{folder}/reports/daily_report"), period.end
    )
    return folder


def period_report(spark: SparkSession, options: argparse.Namespace) -> str:
    """Report on a range of dates in history: totals, types, statuses, top departments and alerts."""
    history = _open_history(spark, options)
    period = Period.of(options.start, options.end)
    with new_version(spark, options.output) as folder:
        reports.write_period_report(
            history.projects.read(period), history.departments.read(period), folder
        )
    return folder


def backfill(spark: SparkSession, options: argparse.Namespace) -> str:
    """Rebuild month-end project snapshots from the entries that were known on each date."""
    dates = month_ends(Period.of(options.start, options.end))
    backfill_snapshots(
        _create_books(spark, options), History(spark, options.history).projects, dates
    )
    return options.history


def sync_database(spark: SparkSession, options: argparse.Namespace) -> str:
    """Copy to a SQL database the project and department snapshots of every new or changed date."""
    database = Database(**json.loads(options.connection.read_text(encoding="utf-8")))
    history = _open_history(spark, options)
    tables = (history.projects, history.departments)
    for table in tables:
        database.store(table.read(), table.name, options.verify)
    return ", ".join(table.name for table in tables)


def sql(spark: SparkSession, options: argparse.Namespace) -> str:
    """Run a SQL query on the history tables, and store its result as Parquet."""
    with new_version(spark, options.output) as folder:
        write_table(
            _open_history(spark, options).sql(options.statement), f"{folder}/result"
        )
    return folder


def store(spark: SparkSession, options: argparse.Namespace) -> str:
    """Keep the projects and the workload in matching buckets, from which financials follow without a shuffle."""
    sides = [options.only] if options.only else SIDES
    StoredBooks(spark, options.store).refresh(
        _create_books(spark, options), sides, options.buckets
    )
    return options.store


def stream(spark: SparkSession, options: argparse.Namespace) -> str:
    """Bring a streaming job's tables up to date with the files that have arrived."""
    if options.xlsx and STREAMS[options.job] not in UPLOAD_MONITORS:
        raise SystemExit(f"the job {options.job} does not read workbooks")
    watched = {"xlsx_dir": options.xlsx} if options.xlsx else {}
    job = STREAMS[options.job](
        _create_books(spark, options, options.history), options.state, **watched
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    return options.state


def query(spark: SparkSession, options: argparse.Namespace) -> str:
    """Run one of the ready-made queries, and store its result as Parquet beside whatever it writes."""
    run = all_queries()[options.name]
    arguments = dict(options.set)
    settings = (
        replace(_load_settings(options), imputed=True)
        if options.imputed
        else _load_settings(options)
    )
    source = Inputs(options.input, settings, options.history)
    with new_version(spark, options.output) as folder:
        if "output_dir" in query_options(run):
            arguments.setdefault("output_dir", f"{folder}/outputs")
        write_table(run(spark, source, **arguments), f"{folder}/{options.name}")
    return folder


def _assignment(text: str) -> tuple[str, object]:
    """Read ``name=value``, where the value is JSON, a date, a period as ``start..end``, or plain text."""
    name, value = text.split("=", 1)
    with suppress(ValueError):
        return name, json.loads(value)
    with suppress(ValueError):
        first, *last = map(date.fromisoformat, value.split("..", 1))
        return name, Period(first, *last) if last else first
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Its result has the chosen one as ``command``."""
    parser = argparse.ArgumentParser(
        prog="marginbook", description="Project costing and profitability on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Command, *shared: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name in shared:
            sub.add_argument(f"--{name}", **SHARED_OPTIONS[name])
        return sub

    sub = add(analyze, "input", "output", "settings", "xlsx", "date", "namespace")
    sub.add_argument(
        "--history",
        help="also append snapshots to the history in this folder, and report on it",
    )
    sub.add_argument(
        "--replace",
        action="store_true",
        help="let the snapshots replace those of the same date",
    )

    sub = add(workbooks, "input", "output", "settings", "xlsx")
    sub.add_argument("action", choices=["ingest", "reload", "analyze"])

    add(train, "input", "model", "settings")
    add(price, "input", "model", "output", "settings", "xlsx")
    add(import_history, "input", "history", "namespace")
    add(daily_report, "history", "output", "date")
    add(period_report, "history", "output", "start", "end")
    add(backfill, "input", "history", "settings", "start", "end")

    sub = add(sync_database, "history")
    sub.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="JSON file with the JDBC url and its properties",
    )
    sub.add_argument(
        "--verify",
        action="store_true",
        help="read the database's rows, and undo what was edited there",
    )

    sub = add(sql, "history", "output")
    sub.add_argument(
        "statement",
        help="a query on project_snapshots, department_snapshots and report_log",
    )

    sub = add(store, "input", "settings")
    sub.add_argument("--store", required=True, help="folder for the bucketed tables")
    sub.add_argument(
        "--only", choices=SIDES, help="refresh this side and leave the other as it is"
    )
    sub.add_argument(
        "--buckets",
        type=int,
        help="number of buckets (default: as before, or the shuffle partitions)",
    )

    sub = add(stream, "input", "settings", "xlsx")
    sub.add_argument("job", choices=list(STREAMS))
    sub.add_argument(
        "--state", required=True, help="folder for the job's checkpoint and tables"
    )
    sub.add_argument(
        "--history",
        help="folder with the history to add snapshots to, or whose alerts to keep",
    )
    sub.add_argument(
        "--every",
        help="keep running, and look for new files at this interval, such as '5 minutes'",
    )

    sub = add(query, "input", "output", "settings")
    sub.add_argument(
        "--history",
        help="folder with the history to use instead of the input's history tables",
    )
    sub.add_argument(
        "--imputed",
        action="store_true",
        help="estimate missing amounts first, as analyze does",
    )
    sub.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of the queries below",
    )
    sub.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="an option of the query, such as count=5, as_of=2024-08-31 or period=2024-07-01..2024-09-30",
    )
    sub.formatter_class, sub.epilog = (
        argparse.RawDescriptionHelpFormatter,
        describe_queries(),
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, log its progress, and print where its results are."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marginbook").setLevel(logging.INFO)
    print(options.command(SparkSession.getActiveSession() or start_session(), options))
