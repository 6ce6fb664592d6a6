"""Cross-tabulations of hours: projects by department, department pairs, and subtotals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    grouping,
    grouping_id,
    least,
    posexplode,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from marginbook.functions.arithmetic import round_for_comparison, share
from marginbook.functions.formatting import text
from marginbook.operators.costing import sum_labor_cost, with_labor_cost, with_pay_rates
from marginbook.operators.ranking import with_position
from marginbook.operators.registers import deduplicate_by_code
from marginbook.sources.tables import create_local_dataframe

COLUMN_PREFIX = "department_"
UNASSIGNED = "Unassigned"
# At two sums per department, a block stays within Spark's field limit for whole-stage codegen.
DEPARTMENTS_PER_BLOCK = 32


def hours_matrix(bookings: DataFrame) -> DataFrame:
    """Pivot hours to one row per project code and one column per department, filling missing cells with 0.

    Department names may differ only in case or contain any character, so they cannot be column names.
    Columns are numbered in department order, and each stores the exact name under the metadata key
    ``department``. The bookings are scanned twice.
    """
    cells = bookings.dropna(subset=["project_code", "department"])
    departments = sorted(
        row.department for row in cells.select("department").distinct().collect()
    )
    if not departments:
        return cells.select("project_code")
    schema = StructType().add("project_code", "string")
    for number, name in enumerate(departments, start=1):
        schema.add(f"{COLUMN_PREFIX}{number}", "double", metadata={"department": name})
    # A pivot aggregates twice. Each code has one row per department, so one shuffle by code covers both aggregations.
    pivoted = (
        cells.repartition("project_code")
        .groupBy("project_code")
        .pivot("department", departments)
        .sum("hours")
    )
    return pivoted.toDF(*schema.names).fillna(0).to(schema)


def matrix_legend(matrix: DataFrame) -> DataFrame:
    """Return a lookup table from each hours ``column`` of a matrix to its ``department``."""
    fields = [field for field in matrix.schema if "department" in field.metadata]
    rows = [(field.name, field.metadata["department"]) for field in fields]
    return create_local_dataframe(
        matrix.sparkSession, rows, {"column": "string", "department": "string"}
    )


def matrix_cells(matrix: DataFrame) -> DataFrame:
    """Unpivot the nonzero cells of a matrix into rows of project code, department and hours."""
    hours = ", ".join(column for column in matrix.columns if column != "project_code")
    cells = matrix.selectExpr(
        "project_code",
        f"posexplode(CAST(array({hours}) AS array<double>)) AS (place, hours)",
    )
    nonzero_cells = cells.filter(
        (col("hours") != 0) & (round_for_comparison("hours") != 0)
    )
    # Safe to broadcast: the legend is no larger than the matrix schema, which every task already receives.
    legend = broadcast(matrix_legend(matrix))
    joined = nonzero_cells.withColumn(
        "column", text(COLUMN_PREFIX, col("place") + 1)
    ).join(legend, "column")
    return joined.select("project_code", "department", "hours")


def collaboration(bookings: DataFrame) -> DataFrame:
    """For each department pair that shares project codes, count them and sum each department's hours on them.

    Enumerating pairs within each project would be quadratic in its number of departments. Instead,
    departments are indexed and split into blocks, and project membership is one bitmask per block.
    Each booking joins to one mask per block and is aggregated for every set bit, so pairs are
    only generated after aggregation. The bookings are scanned several times.
    """
    valid_bookings = bookings.dropna(subset=["project_code", "department"])
    numbered = with_position(
        valid_bookings.groupBy("department").agg(count("*").alias("projects")),
        ["department"],
    )
    department_index = numbered.select(
        "department",
        "projects",
        floor((col("position") - 1) / DEPARTMENTS_PER_BLOCK).alias("block"),
        ((col("position") - 1) % DEPARTMENTS_PER_BLOCK).alias("bit"),
    )
    indexed_bookings = valid_bookings.join(department_index, "department")
    team_masks = indexed_bookings.groupBy("project_code", "block").agg(
        expr("bit_or(shiftleft(1L, bit)) AS team")
    )
    totals_per_bit = ", ".join(
        f"struct(sum(getbit(team, {bit})) AS shared, sum(if(getbit(team, {bit}) = 1, hours, 0)) AS hours)"
        for bit in range(DEPARTMENTS_PER_BLOCK)
    )
    partners = department_index.selectExpr(
        "block", "bit", "department AS partner", "projects AS partner_projects"
    )
    directed_pairs = (
        valid_bookings.join(team_masks, "project_code")
        .groupBy("department", "block")
        .agg(expr(f"array({totals_per_bit}) AS totals"))
        .select("department", "block", posexplode("totals").alias("bit", "totals"))
        .filter("totals.shared > 0")
        .join(partners, ["block", "bit"])
        .filter("department <> partner")
    )
    is_department_a = col("department") < col("partner")
    shared_count = F.max("totals.shared")
    return directed_pairs.groupBy(
        least("department", "partner").alias("department_a"),
        greatest("department", "partner").alias("department_b"),
    ).agg(
        shared_count.alias("shared_projects"),
        (shared_count / (F.sum("partner_projects") - shared_count)).alias("overlap"),
        F.max(when(is_department_a, col("totals.hours"))).alias("hours_a"),
        F.max(when(~is_department_a, col("totals.hours"))).alias("hours_b"),
    )


def labor_cost_cube(
    bookings: DataFrame, salaries: DataFrame, projects: DataFrame
) -> DataFrame:
    """Aggregate entries, hours, cost and distinct codes by type, status and department, with all subtotals.

    ``level`` is the grouping ID: it adds 4 when type is rolled up, 2 for status and 1 for department.
    A code takes the type and status of its first register row, so distinct counts are additive across
    those two dimensions. When departments are rolled up, each code is counted in only one of its
    bookings. All subtotals can therefore be derived from the few rows at the finest grain.
    """
    dimensions = ["project_type", "status", "department"]
    sums = [
        F.sum(column).alias(column) for column in ("entries", "hours", "labor_cost")
    ]
    is_first_booking = (
        row_number().over(Window.partitionBy("project_code").orderBy("department")) == 1
    )
    cells = (
        bookings.join(
            deduplicate_by_code(projects, "project_type", "status"),
            "project_code",
            "left",
        )
        .fillna(UNASSIGNED, ["project_type", "status"])
        .withColumn("counts_code", is_first_booking & col("project_code").isNotNull())
        .transform(with_labor_cost, salaries)
        .groupBy(*dimensions)
        .agg(
            *sums,
            count("project_code").alias("codes"),
            count_if("counts_code").alias("counted_codes"),
        )
    )
    code_count = when(grouping("department") == 1, F.sum("counted_codes")).otherwise(
        F.sum("codes")
    )
    cube = cells.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"), *sums, code_count.alias("projects")
    )
    return cube.selectExpr(
        "level",
        *dimensions,
        "entries",
        "hours AS total_hours",
        "labor_cost",
        "projects",
    )


def stage_costs(
    entries: DataFrame, salaries: DataFrame, projects: DataFrame
) -> DataFrame:
    """Aggregate hours, cost and distinct codes by project type and stage, with each stage's share of its type's cost.

    A code takes the type of its first register row. Entries with a null stage form their own group.
    """
    code_totals = (
        with_pay_rates(entries, salaries)
        .groupBy("project_code", "stage")
        .agg(F.sum("hours").alias("hours"), sum_labor_cost().alias("labor_cost"))
    )
    stage_totals = (
        code_totals.join(
            deduplicate_by_code(projects, "project_type"), "project_code", "left"
        )
        .fillna(UNASSIGNED, ["project_type"])
        .groupBy("project_type", "stage")
        .agg(
            count("project_code").alias("projects"),
            F.sum("hours").alias("total_hours"),
            F.sum("labor_cost").alias("labor_cost"),
        )
    )
    type_cost = F.sum("labor_cost").over(Window.partitionBy("project_type"))
    return stage_totals.withColumn("cost_share", share("labor_cost", type_cost))
