"""The firm's input tables and the derived DataFrames shared by most jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marginbook.functions.dates import Period
from marginbook.operators import costing, departments, imputation, registers, timesheet
from marginbook.session import run_concurrently
from marginbook.settings import PROJECT_TYPES, Settings
from marginbook.sources.history import History
from marginbook.sources.merged import MergedFiles
from marginbook.sources.scratch import Store, materialize, new_scratch_path
from marginbook.sources.tables import conform_to_schema, read_table
from marginbook.sources.workbooks import SHEET_TABLES, Uploads, open_uploads


@dataclass(frozen=True)
class Inputs:
    """A data folder, the firm's settings, and an optional directory that overrides the folder's history tables."""

    folder: str
    settings: Settings = Settings()
    history_dir: str | None = None


Source = str | Inputs


def open_books(spark: SparkSession, source: Source) -> "Books":
    """Open the books in a data folder, using the default settings unless ``Inputs`` overrides them."""
    inputs = source if isinstance(source, Inputs) else Inputs(source)
    return Books(spark, inputs.folder, inputs.settings, inputs.history_dir)


class Books:
    """A set of input tables, each opened on first access and read lazily.

    Tables are read from ``folder`` unless overridden by keyword, as in ``timesheet=df``. If
    uploads have been merged into that folder, the merged timesheet and registers are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = Settings(),
        history_dir: str | None = None,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.history_dir = history_dir
        self._tables = {
            name: conform_to_schema(df, name) for name, df in tables.items()
        }
        self._tallies: DataFrame | None = None

    def with_tables(self, **tables: DataFrame) -> "Books":
        """Return a copy with the given tables replaced."""
        return Books(
            self.spark,
            self.folder,
            self.settings,
            self.history_dir,
            **(self._tables | tables),
        )

    def table(self, name: str) -> DataFrame:
        """Return a raw input table."""
        if name not in self._tables:
            is_merged = name in SHEET_TABLES.values() and self._merged.exists()
            self._tables[name] = (
                self._merged.read(name) if is_merged else self.loaded(name)
            )
        return self._tables[name]

    def loaded(self, name: str, keep_others: bool = False) -> DataFrame:
        """Read the original table from the data folder, ignoring any merged uploads."""
        return read_table(
            self.spark, self.folder, name, keep_others, self.settings.single_line_csv
        )

    @cached_property
    def _merged(self) -> MergedFiles:
        return MergedFiles(self.spark, self.folder)

    @cached_property
    def history(self) -> History | None:
        """The history in ``history_dir`` (which must exist if set), otherwise the one in the data folder, if any."""
        if self.history_dir or History.exists(self.spark, self.folder):
            return History.open(self.spark, self.history_dir or self.folder)
        return None

    def working_history(
        self, folder: str | None, names: Sequence[str], namespace: str | None = None
    ) -> History:
        """Return a writable history in ``folder``, ``history_dir``, or else an application-scoped scratch directory.

        Any of the named tables that are still empty are seeded from the data folder.
        """
        history = History(
            self.spark,
            folder or self.history_dir or new_scratch_path(self.spark, "history"),
            namespace,
        )
        empty_tables = (
            table for table in map(history.table, names) if not table.batches()
        )
        run_concurrently(
            self.spark,
            [
                partial(table.import_rows, self.table(table.name))
                for table in empty_tables
            ],
        )
        return history

    def dated(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a history table, optionally filtered to a period. Fall back to the data folder without a ``history``."""
        if self.history:
            return self.history.table(name).read(period)
        return self.table(name).filter(period.holds()) if period else self.table(name)

    def uploads(self, xlsx_dir: str | None = None) -> Uploads:
        """Open the xlsx files in ``xlsx_dir`` if given, otherwise the ``workbooks`` table."""
        return open_uploads(self.spark, self.folder, xlsx_dir, self.settings.sheets)

    @cached_property
    def salaries(self) -> DataFrame:
        """The annual salary of each listed department, with the configured ``hours_per_year``."""
        return self.table("salaries").withColumn(
            "hours_per_year", lit(self.settings.hours_per_year)
        )

    @cached_property
    def entries(self) -> DataFrame:
        """Every time entry, with numeric hours, project code and week label."""
        return timesheet.clean_entries(
            self.table("timesheet"), self.settings.code_prefixes
        )

    @cached_property
    def bookings(self) -> DataFrame:
        """Time entries aggregated by project code and department."""
        return timesheet.bookings(self.entries)

    @cached_property
    def week_codes(self) -> DataFrame:
        """Time entries aggregated by project code and week label."""
        return timesheet.tally(self.entries, "project_code", "week")

    @cached_property
    def workload(self) -> DataFrame:
        """Hours, labor cost, departments and tasks for each project code in the timesheet."""
        return costing.project_workload(self.entries, self.salaries)

    def share_bookings(self) -> "Books":
        """Derive the workload from the bookings, so that a query using both scans the timesheet once.

        This also suits queries that count departments, which have to group by department anyway.
        """
        self.workload = costing.workload_from_bookings(self.bookings, self.salaries)
        return self

    def store_bookings(self) -> "Books":
        """Materialize the bookings in one timesheet scan, for jobs that derive several outputs from them."""
        self.bookings = materialize(self.bookings)
        return self.share_bookings()

    def store_tallies(
        self,
        standalone_keys: Sequence[str] = (),
        persist: Callable[..., DataFrame] = materialize,
    ) -> "Books":
        """Like ``store_bookings``, but the same scan also computes ``week_codes`` and ``tallies`` per standalone key."""
        self._tallies = persist(
            timesheet.aggregate_entries_by_code(
                self.entries, "department", "week", alone=standalone_keys
            ),
            "tallied_by",
        )
        self.bookings, self.week_codes = (
            self.tallies("project_code", key) for key in ("department", "week")
        )
        return self.share_bookings()

    def tallies(self, *keys: str) -> DataFrame:
        """Return the aggregates that ``store_tallies`` materialized for the given grouping keys."""
        return self._tallies.filter(col("tallied_by") == keys[-1]).select(
            *keys, "entries", "hours", "tasks"
        )

    def store_registers(self, persist: Store = materialize) -> DataFrame:
        """Materialize both registers and derive the projects from the result. Return all rows, including uncoded ones."""
        gs_register = registers.with_status(
            self.register("GS"), self.table("row_colors"), self.settings.status_by_color
        )
        combined = registers.combine_registers(
            gs_register, registers.with_unknown_status(self.register("ISS"))
        )
        materialized = persist(registers.parse_amounts(combined))
        projects = registers.drop_uncoded(materialized)
        self.gs_projects, self.iss_projects = (
            projects.filter(col("project_type") == project_type)
            for project_type in PROJECT_TYPES
        )
        return materialized

    def register(self, project_type: str) -> DataFrame:
        """Return the register for a project type, including uncoded rows, with cell values as unparsed strings."""
        raw_df = self.table(f"{project_type.lower()}_register")
        return registers.conform_register(
            raw_df, project_type, self.settings.register_lengths.get(project_type)
        )

    @cached_property
    def register_rows(self) -> DataFrame:
        """The union of both registers."""
        return registers.combine_registers(self.register("GS"), self.register("ISS"))

    @cached_property
    def gs_projects(self) -> DataFrame:
        """The GS projects, with status derived from row color."""
        projects = registers.clean_register(self.register("GS"))
        return registers.with_status(
            projects, self.table("row_colors"), self.settings.status_by_color
        )

    @cached_property
    def iss_projects(self) -> DataFrame:
        """The ISS projects, whose status is unknown."""
        return registers.with_unknown_status(
            registers.clean_register(self.register("ISS"))
        )

    def recorded_projects(self, status: bool = True) -> DataFrame:
        """Return the projects of both types. Passing ``status=False`` avoids a table read and a join."""
        if status:
            return registers.combine_registers(self.gs_projects, self.iss_projects)
        return registers.clean_register(self.register_rows)

    @cached_property
    def imputed_projects(self) -> DataFrame:
        """The projects with their workload, and with missing prices and costs imputed and flagged."""
        features = materialize(
            imputation.project_features(self.recorded_projects(), self.workload)
        )
        return imputation.impute_financials(features, self.settings)

    def projects(self, status: bool = True) -> DataFrame:
        """Return the ``recorded_projects``, with imputed amounts if enabled in the settings."""
        recorded = self.recorded_projects(status)
        return (
            self.imputed_projects.select(recorded.columns)
            if self.settings.imputed
            else recorded
        )

    def financials(self, status: bool = True) -> DataFrame:
        """Compute the financials of every project, using the same amounts as ``projects``."""
        if self.settings.imputed:
            return costing.compute_project_financials(self.imputed_projects)
        return costing.project_financials(self.recorded_projects(status), self.workload)

    def stored_financials(self, *columns: str) -> DataFrame:
        """Materialize the given columns of the financials, for jobs that read them several times."""
        return materialize(self.financials(status="status" in columns).select(*columns))

    def department_summary(self) -> DataFrame:
        """Return hours, projects, tasks, pay and labor cost for each department."""
        return departments.department_summary(self.bookings, self.salaries)
