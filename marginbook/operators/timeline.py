"""Project history across snapshots, deduplicated across reruns.

A project's latest snapshot is the one with the greatest report date, with ties broken by the
greatest id. It is selected by partial aggregation, so window functions process at most one row per
project and day, regardless of how many times a code was stored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    percentile,
    row_number,
    struct,
    when,
)

from marginbook.functions.arithmetic import safe_percent, share, total
from marginbook.functions.dates import previous_month_value, month_start
from marginbook.settings import UNKNOWN

STATE_COLUMNS = (
    "project_name",
    "project_type",
    "status",
    "contract_price",
    "total_cost",
    "profit",
    "profit_margin",
    "total_hours",
)


def _snapshot_struct(*columns: str) -> Column:
    """Pack the columns into a struct ordered so that ``max`` selects the latest snapshot."""
    return struct("report_date", "snapshot_id", *columns)


def as_of(snapshots: DataFrame, as_of_date: date) -> DataFrame:
    """Return each project's latest snapshot as of a date, with its first report date and snapshot count."""
    projects = (
        snapshots.filter(col("report_date") <= as_of_date)
        .groupBy("project_code")
        .agg(
            F.max(_snapshot_struct(*STATE_COLUMNS)).alias("latest"),
            F.min("report_date").alias("first_report_date"),
            count("*").alias("snapshots"),
        )
    )
    latest_cols = (
        f"latest.{column}" for column in ("snapshot_id", "report_date", *STATE_COLUMNS)
    )
    return projects.select(
        "project_code", *latest_cols, "first_report_date", "snapshots"
    )


def changes(snapshots: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Return the projects that are ``new``, ``stale`` (not reported again) or ``changed`` between two dates."""
    tracked_cols = {"status": "status", "price": "contract_price", "profit": "profit"}
    state = _snapshot_struct(*tracked_cols.values())
    states = (
        snapshots.filter(col("report_date") <= new_date)
        .groupBy("project_code")
        .agg(
            F.max(when(col("report_date") <= old_date, state)).alias("old"),
            F.max(state).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    old_values, new_values = (
        version.dropFields("report_date", "snapshot_id") for version in (old, new)
    )
    change_kind = when(old.isNull(), "new").when(
        old["snapshot_id"] == new["snapshot_id"], "stale"
    )
    return states.select(
        "project_code",
        change_kind.when(~old_values.eqNullSafe(new_values), "changed").alias(
            "change_kind"
        ),
        *(
            col(version)[column].alias(f"{version}_{name}")
            for name, column in tracked_cols.items()
            for version in ("old", "new")
        ),
        coalesce((old["profit"] >= 0) & (new["profit"] < 0), lit(False)).alias(
            "turned_to_loss"
        ),
    ).filter(col("change_kind").isNotNull())


def monthly_trends(snapshots: DataFrame) -> DataFrame:
    """Aggregate revenue, profit and margin per month and type, using each project's latest snapshot of the month."""
    latest = snapshots.groupBy(
        month_start("report_date").alias("month_start"), "project_code"
    ).agg(
        F.max(_snapshot_struct("project_type", "contract_price", "profit")).alias(
            "latest"
        )
    )
    monthly_totals = (
        latest.select("month_start", "latest.*")
        .fillna(UNKNOWN, ["project_type"])
        .groupBy("month_start", "project_type")
        .agg(
            count("*").alias("projects"),
            count_if(col("profit") < 0).alias("loss_count"),
            total("contract_price").alias("total_revenue"),
            total("profit").alias("total_profit"),
        )
    )
    profit = col("total_profit")
    return monthly_totals.withColumns(
        {
            "weighted_margin": safe_percent(profit, "total_revenue"),
            "profit_change": (
                profit - previous_month_value("total_profit", "project_type")
            ).cast("decimal(25,2)"),
        }
    )


def _deduplicate_by_report_date(snapshots: DataFrame, column: str) -> DataFrame:
    """Keep the latest value per project and report date, adding a row number ``report_no`` and a count ``reports``."""
    daily = snapshots.groupBy("project_code", "report_date").agg(
        max_by(column, "snapshot_id").alias(column)
    )
    window = Window.partitionBy("project_code").orderBy("report_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily.withColumns(
        {
            "report_no": row_number().over(window),
            "reports": count("*").over(unbounded_window),
        }
    )


def status_spells(snapshots: DataFrame) -> DataFrame:
    """Build each GS project's status history (SCD Type 2). ``valid_to`` is exclusive, or null for the current status."""
    daily = _deduplicate_by_report_date(
        snapshots.filter("project_type = 'GS' AND status IS NOT NULL"), "status"
    )
    window = Window.partitionBy("project_code").orderBy("report_date")
    is_status_change = ~col("status").eqNullSafe(lag("status").over(window))
    status_changes = daily.withColumn("is_new", is_status_change).filter("is_new")
    next_start = coalesce(lead("report_no").over(window), col("reports") + 1)
    return status_changes.select(
        "project_code",
        row_number().over(window).alias("spell_no"),
        "status",
        col("report_date").alias("valid_from"),
        lead("report_date").over(window).alias("valid_to"),
        (next_start - col("report_no")).alias("report_dates"),
    )


def status_transitions(status_history: DataFrame) -> DataFrame:
    """Compute the frequency, distinct project count and days elapsed for each status transition.

    Transitions are pre-aggregated by duration in whole days, so the median runs over a bounded set of values.
    """
    window = Window.partitionBy("project_code").orderBy("valid_from")
    status_cols = ["from_status", "to_status"]
    transitions = status_history.select(
        "project_code",
        col("status").alias("from_status"),
        lead("status").over(window).alias("to_status"),
        datediff("valid_to", "valid_from").alias("days"),
    ).filter(col("to_status").isNotNull())
    is_first_for_project = (
        row_number().over(
            Window.partitionBy("project_code", *status_cols).orderBy("days")
        )
        == 1
    )
    duration_counts = (
        transitions.withColumn("is_first", is_first_for_project)
        .groupBy(*status_cols, "days")
        .agg(count("*").alias("moves"), count_if("is_first").alias("projects"))
    )
    transition_stats = duration_counts.groupBy(*status_cols).agg(
        F.sum("moves").alias("transitions"),
        F.sum("projects").alias("projects"),
        (F.sum(col("days") * col("moves")) / F.sum("moves")).alias("mean_days"),
        percentile("days", 0.5, col("moves")).alias("median_days"),
    )
    outgoing_count = F.sum("transitions").over(Window.partitionBy("from_status"))
    return transition_stats.select(
        *status_cols,
        "transitions",
        "projects",
        share("transitions", outgoing_count).alias("share"),
        "mean_days",
        "median_days",
    )


def loss_streaks(snapshots: DataFrame, min_reports: int = 3) -> DataFrame:
    """Find streaks of consecutive reports in which a project showed a loss, and flag those still ongoing."""
    losses = _deduplicate_by_report_date(snapshots, "profit").filter(col("profit") < 0)
    # Gaps and islands: the report number minus the running loss count is constant within a streak.
    streak_id = col("report_no") - row_number().over(
        Window.partitionBy("project_code").orderBy("report_date")
    )
    streaks = (
        losses.withColumn("streak", streak_id)
        .groupBy("project_code", "streak")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            count("*").alias("report_dates"),
            F.min("profit").alias("worst_profit"),
            max_by("profit", "report_date").alias("last_profit"),
            bool_or(col("report_no") == col("reports")).alias("ongoing"),
        )
    )
    return streaks.filter(col("report_dates") >= min_reports).drop("streak")
