"""Tests for overhead allocation, salary sensitivity and imputation impact, using hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from marginbook.queries import assumptions, quality
from tests.builders import entry, make_project
from tests.compare import assert_same_rows, collect_sorted_rows


def test_overhead_is_allocated_within_department_unless_it_has_no_projects(
    spark, tables
):
    data_dir = tables(
        gs_register=[make_project(code, 1000, 0) for code in ("GS1", "GS2", "GS3")],
        timesheet=[
            entry("GS1", 3),
            entry("GS2", 1),
            entry("training", 2),
            entry("GS2", 4, "Site"),
            entry("GS404", 8, "Archive"),
            *(entry("GS3", hours, "Archive") for hours in (0.1, 0.2, -0.3)),
        ],
    )
    actual = collect_sorted_rows(
        assumptions.overhead_allocation(spark, data_dir),
        "project_code",
        "overhead_cost",
        "loaded_profit",
    )
    assert_same_rows(
        actual,
        [("GS1", 150.0 + 90, 460.0), ("GS2", 50.0 + 150, 500.0), ("GS3", 0.0, 1000.0)],
    )


def test_all_overhead_is_allocated(spark, sample):
    allocated_df = assumptions.overhead_allocation(spark, sample).dropDuplicates(
        ["project_code"]
    )
    unassigned_df = quality.hours_reconciliation(spark, sample).filter(
        "bucket IN ('uncoded', 'unregistered')"
    )
    assert allocated_df.agg(F.sum("overhead_cost")).first()[0] == pytest.approx(
        unassigned_df.agg(F.sum("labor_cost")).first()[0]
    )


def test_pay_increase_turns_low_margin_project_into_loss(spark, tables):
    data_dir = tables(
        gs_register=[make_project("GS1", 2000, 900)], timesheet=[entry("GS1", 10)]
    )
    scenarios_df = assumptions.salary_sensitivity(
        spark, data_dir, pay_changes=[25, 0, 25]
    )
    assert collect_sorted_rows(
        scenarios_df, "pay_change", "total_profit", "loss_making_count"
    ) == [(0, 100, 0), (25, -150, 1)]


def test_imputed_amounts_are_aggregated_separately(spark, tables, empty):
    data_dir = tables(
        iss_register=[
            make_project("A", 100, 60),
            make_project("B", None, 90),
            make_project("C", 200, None),
        ]
    )
    columns = (
        "price_imputed",
        "cost_imputed",
        "total_revenue",
        "total_profit",
        "revenue_share",
    )
    assert collect_sorted_rows(
        assumptions.imputation_impact(spark, data_dir), *columns
    ) == [
        (False, False, 100, 40, 25),
        (False, True, 200, 140, 50),
        (True, False, 100, 10, 25),
    ]
    assert assumptions.imputation_impact(spark, empty).isEmpty()
