"""Report data quality issues tolerated during ingestion and their impact on the totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
    xxhash64,
)

from marginbook.functions.arithmetic import total
from marginbook.functions.cells import (
    coerce_number,
    parse_number,
    project_code,
    week_label,
)
from marginbook.functions.dates import utc_day
from marginbook.operators.costing import with_labor_cost, with_pay_rates
from marginbook.operators.joins import lookup_join
from marginbook.operators.registers import is_complete, count_rows_per_code
from marginbook.operators.timesheet import with_pushdown_barrier
from marginbook.settings import PROJECT_TYPES, UNKNOWN
from marginbook.sources.schemas import TIMESHEET_CELLS
from marginbook.sources.scratch import materialize
from marginbook.sources.tables import create_local_dataframe

BUCKETS = ("uncoded", "unregistered", "registered_once", "registered_repeatedly")
IDLE_THRESHOLD_DAYS = 60


def with_registration(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Add a ``registered`` flag and a ``register_rows`` count for each row's project code."""
    with_counts = lookup_join(
        df, count_rows_per_code(projects), ["project_code"]
    ).fillna(0, ["register_rows"])
    return with_counts.withColumn("registered", col("register_rows") > 0)


def _unpivot_issue_counts(counts: DataFrame) -> DataFrame:
    return counts.unpivot("source_file", None, "fault", "row_count").filter(
        col("row_count") > 0
    )


def count_entry_issues(
    timesheet: DataFrame,
    projects: DataFrame,
    salaries: DataFrame,
    prefixes: Sequence[str] = PROJECT_TYPES,
) -> DataFrame:
    """Count the timesheet rows with each data quality issue, per workbook."""
    parsed = with_pay_rates(timesheet, salaries).withColumns(
        {
            "project_code": project_code("project_text", prefixes),
            "hours": parse_number("hours"),
        }
    )
    department = col("department")
    checks = {
        "bad_hours": col("hours").isNull(),
        "negative_hours": col("hours") < 0,
        "no_week": week_label("date_text").isNull(),
        "no_department": department.isNull(),
        "unlisted_department": department.isNotNull() & col("rate_is_fallback"),
    }
    counts_by_code = parsed.groupBy("source_file", "project_code").agg(
        count("*").alias("entries"),
        *(count_if(condition).alias(issue) for issue, condition in checks.items()),
    )
    has_code = col("project_code").isNotNull()
    entry_count = col("entries")
    return _unpivot_issue_counts(
        with_registration(counts_by_code, projects)
        .groupBy("source_file")
        .agg(
            F.sum(when(~has_code, entry_count)).alias("no_code"),
            F.sum(when(has_code & ~col("registered"), entry_count)).alias(
                "unregistered_code"
            ),
            *(F.sum(issue).alias(issue) for issue in checks),
        )
    )


def count_register_issues(
    register_rows: DataFrame,
    projects: DataFrame,
    prefixes: Sequence[str] = PROJECT_TYPES,
) -> DataFrame:
    """Count the register rows with each data quality issue, per workbook.

    A code is unreachable if it cannot be parsed from any timesheet text, so it never receives hours.
    """
    code = col("project_code")
    checks = {
        "missing_price": col("contract_price") <= 0,
        "missing_cost": col("purchase_cost") <= 0,
        "repeated_code": col("register_rows") > 1,
        "unreachable_code": ~project_code(code, prefixes).eqNullSafe(code),
        "unknown_status": (col("project_type") == "GS") & (col("status") == UNKNOWN),
    }
    uncoded_counts = (
        register_rows.filter(code.isNull())
        .groupBy("source_file")
        .agg(count("*").alias("uncoded_project"))
    )
    coded_counts = (
        with_registration(projects, register_rows)
        .groupBy("source_file")
        .agg(*(count_if(condition).alias(issue) for issue, condition in checks.items()))
    )
    return _unpivot_issue_counts(uncoded_counts).unionByName(
        _unpivot_issue_counts(coded_counts)
    )


def reconcile_hours(
    bookings: DataFrame, salaries: DataFrame, projects: DataFrame
) -> DataFrame:
    """Reconcile booked hours and labor cost with department and project totals, per registration bucket.

    Department totals exclude entries without a department. Project totals exclude uncoded and
    unregistered entries, and count entries with a duplicate code once per register row.
    """
    uncoded, unregistered, unique, duplicated = BUCKETS
    register_count = col("register_rows")
    bucket = when(col("project_code").isNull(), uncoded).when(
        register_count == 0, unregistered
    )
    bucket = bucket.when(register_count == 1, unique).otherwise(duplicated)
    bucketed = with_registration(
        with_labor_cost(bookings, salaries), projects
    ).withColumn("bucket", bucket)
    all_buckets = create_local_dataframe(
        bookings.sparkSession, [(name,) for name in BUCKETS], {"bucket": "string"}
    )
    weights = {
        "": lit(1),
        "department_": col("department").isNotNull().cast("int"),
        "project_": register_count,
    }
    return (
        bucketed.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            total("entries").alias("entries"),
            *(
                total(col(measure) * weight).alias(prefix + measure)
                for prefix, weight in weights.items()
                for measure in ("hours", "labor_cost")
            ),
        )
    )


def find_duplicate_codes(projects: DataFrame, workload: DataFrame) -> DataFrame:
    """Find duplicate register codes, flag conflicting amounts and report overcounted hours and labor cost."""
    price, cost = (
        when(col(amount) > 0, col(amount))
        for amount in ("contract_price", "purchase_cost")
    )
    has_conflict = ~F.min(price).eqNullSafe(F.max(price)) | ~F.min(cost).eqNullSafe(
        F.max(cost)
    )
    code_stats = projects.groupBy("project_code").agg(
        count("*").alias("register_rows"),
        count_distinct("source_file").alias("files"),
        count_if(~is_complete()).alias("incomplete_rows"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        has_conflict.alias("amounts_conflict"),
    )
    extra_rows = col("register_rows") - 1
    duplicates = (
        code_stats.filter(extra_rows > 0)
        .join(workload, "project_code", "left")
        .fillna(0, ["total_hours", "labor_cost"])
    )
    return duplicates.select(
        *code_stats.columns,
        (col("total_hours") * extra_rows).alias("extra_hours"),
        (col("labor_cost") * extra_rows).alias("extra_labor_cost"),
    )


def find_duplicate_entries(
    timesheet: DataFrame, prefixes: Sequence[str] = PROJECT_TYPES
) -> DataFrame:
    """Find groups of identical rows within a workbook and the extra hours the duplicates add.

    Duplicates at different row numbers were pasted; any others were redelivered. Rows are wide and
    duplicates are rare, so a first pass over 8-byte fingerprints selects the candidates.
    These are then grouped by all cell values, so a hash collision cannot merge two groups.
    """
    key_columns = ["source_file", *TIMESHEET_CELLS]
    hashed = timesheet.withColumn("fingerprint", xxhash64(*key_columns))
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    groups = (
        hashed.join(duplicate_hashes, "fingerprint", "left_semi")
        .groupBy(*key_columns)
        .agg(
            F.min("row_no").alias("first_row_no"),
            count("*").alias("copies"),
            count_distinct("row_no").alias("positions"),
        )
    )
    return groups.filter(col("copies") > 1).select(
        "source_file",
        "first_row_no",
        project_code("project_text", prefixes).alias("project_code"),
        "copies",
        "positions",
        (coerce_number("hours") * (col("copies") - 1)).alias("extra_hours"),
    )


def find_idle_projects(
    entries: DataFrame,
    projects: DataFrame,
    as_of: date,
    min_idle_days: int = IDLE_THRESHOLD_DAYS,
) -> DataFrame:
    """Find in-progress projects with no entries received in the ``min_idle_days`` up to ``as_of``.

    Status colors are maintained manually, so these projects have probably ended or stalled.
    ``last_entry_on`` and ``idle_days`` are null for a project with no entries by that date.
    """
    received_date = utc_day("received_at")
    last_entries = (
        entries.filter(received_date <= as_of)
        .groupBy("project_code")
        .agg(F.max(received_date).alias("last_entry_on"))
    )
    in_progress = lookup_join(
        projects.filter("status = 'In Progress'"),
        with_pushdown_barrier(last_entries, "project_code"),
        ["project_code"],
    )
    with_idle_days = in_progress.withColumn(
        "idle_days", datediff(lit(as_of), "last_entry_on")
    )
    return with_idle_days.filter(
        col("idle_days").isNull() | (col("idle_days") >= min_idle_days)
    )
