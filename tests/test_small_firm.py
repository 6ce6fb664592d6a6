"""Test the single-step queries against hand-calculated results for a small example firm.

Hourly rates are 100 for Design, 50 for Site and 60 for departments with no salary data.
"""

import math
from datetime import date

import pytest

from marginbook.queries.catalog import all_queries
from tests.builders import entry, make_project, make_snapshot, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.test_worked_examples import make_department_snapshot

SOURCE_FILE = "book.xlsx"
SHOP, CAFE, HALL = (
    ("GS", SOURCE_FILE, row_no, code)
    for row_no, code in ((1, "GS1"), (4, "GS2"), (5, "GS3"))
)
DESK_PROJECT = ("ISS", SOURCE_FILE, 1, "ISS1")
CELLS = [
    (*SHOP, "Shop", "1000", "300"),
    (*CAFE, "Café", "500", "400"),
    (*HALL, None, "500", "500"),
]
CELLS += [(*DESK_PROJECT, "Desk", "400", "n/a")]
EFFICIENCY_RANKING = [
    ("ISS1", "Desk", 300, 300, 1),
    ("GS1", "Shop", 100, 400, 4),
    ("GS3", None, 0, 0, 0),
]
EFFICIENCY_RANKING += [("GS2", "Café", -40, -200, 5)]


def september(day: int) -> date:
    return date(2024, 9, day)


def figures(*values) -> dict:
    return dict(
        zip(
            ("status", "profit", "profit_margin", "total_hours", "efficiency_score"),
            values,
        )
    )


@pytest.fixture(scope="module")
def firm(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("firm"),
        timesheet=[
            entry("GS1 shop", 2),
            entry("see GS1", 2, "Site", "7/8-7/14", task=None),
            entry("GS2", 5, "Other"),
            entry("ISS1", 1),
            entry("lunch", 4, "Site", "7/8-7/14"),
        ],
        gs_register=[
            make_project("GS1", 1000, 300, "Shop"),
            make_project(None, None, None, "Leads"),
            make_project("GS2", 500, 400, "Café", row_no=4),
            make_project("GS3", 500, 500, row_no=5),
        ],
        iss_register=[make_project("ISS1", 400, "n/a", "Desk")],
        row_colors=[
            {"color": color}
            for color in ("Green", "Orange", "White", "Green", "Yellow")
        ],
        project_snapshots=[
            make_snapshot("GS1", "2024-08-31", **figures("Fail", -999, -1, 1, 1)),
            make_snapshot(
                "GS1", "2024-09-01", **figures("Success", -50, -10, 1234.5, 99.99)
            ),
            make_snapshot("GS1", "2024-09-30", **figures("Success", 1500, 30, 2, 100)),
            make_snapshot("GS2", "2024-09-30", **figures("Unknown", -0.5, None, 0, 0)),
            make_snapshot(
                "ISS1",
                "2024-09-30",
                project_type="ISS",
                **figures("Success", 0, 5, None, 1),
            ),
        ],
        department_snapshots=[
            make_department_snapshot(
                "Design", "2024-09-01", 5, total_labor_cost=500, num_projects=1
            ),
            make_department_snapshot(
                "Design", "2024-09-30", 5, total_labor_cost=500, num_projects=2
            ),
            make_department_snapshot("Site", "2024-09-10", 10, total_labor_cost=500),
            make_department_snapshot("Archive", "2024-09-10", None),
            make_department_snapshot("Site", "2024-10-01", 99),
        ],
    )


EXPECTED = {
    "extract_project_code": [
        (SOURCE_FILE, 1, "GS1 shop", "GS1"),
        (SOURCE_FILE, 2, "see GS1", "GS1"),
        (SOURCE_FILE, 3, "GS2", "GS2"),
        (SOURCE_FILE, 4, "ISS1", "ISS1"),
        (SOURCE_FILE, 5, "lunch", None),
    ],
    "conform_register": [*CELLS, ("GS", SOURCE_FILE, 2, None, "Leads", None, None)],
    "drop_uncoded_projects": CELLS,
    "register_row_number": [
        (SOURCE_FILE, 1, "GS1", 1),
        (SOURCE_FILE, 2, None, 2),
        (SOURCE_FILE, 4, "GS2", 3),
        (SOURCE_FILE, 5, "GS3", 4),
    ],
    "status_by_position": [
        (SOURCE_FILE, 1, "GS1", "Green", "Success"),
        (SOURCE_FILE, 2, None, "Orange", "Unknown"),
        (SOURCE_FILE, 4, "GS2", "Green", "Success"),
        (SOURCE_FILE, 5, "GS3", "Yellow", "Fail"),
    ],
    "completeness_split": [
        (*SHOP, 1000, 300, True),
        (*CAFE, 500, 400, True),
        (*HALL, 500, 500, True),
        (*DESK_PROJECT, 400, 0, False),
    ],
    "cost_ratio_by_type": [("GS", 0.7)],
    "hourly_rates": [
        ("Archive", 62_400, 30, 0, 0),
        ("Design", 208_000, 100, 2, 3),
        ("Site", 104_000, 50, 2, 6),
    ],
    "project_labor_cost": [("GS1", 300), ("GS2", 300), ("ISS1", 100)],
    "project_profit": [
        (*SHOP, 1000, 300, 300, 600, 400),
        (*CAFE, 500, 400, 300, 700, -200),
        (*HALL, 500, 500, 0, 500, 0),
        (*DESK_PROJECT, 400, 0, 100, 100, 300),
    ],
    "per_hour_metrics": [
        (*SHOP, 4, 100, 250, 150),
        (*CAFE, 5, -40, 100, 140),
        (*HALL, 0, 0, 0, 0),
        (*DESK_PROJECT, 1, 300, 400, 100),
    ],
    "department_pay": [
        ("Design", 208_000, False, 100),
        ("Other", 124_800, True, 60),
        ("Site", 104_000, False, 50),
    ],
    "department_ratios": [
        ("Design", 300, 1.5, 1.5),
        ("Other", 300, 5, 5),
        ("Site", 300, 6, 6),
    ],
    "rank_by_projects": [(1, "Design", 2), (2, "Other", 1), (3, "Site", 1)],
    "known_status_projects": [
        (*SHOP, "Success", 400, 40),
        (*CAFE, "Success", -200, -40),
        (*HALL, "Fail", 0, 0),
    ],
    "profit_class": [
        (*SHOP, 400, "profitable"),
        (*CAFE, -200, "loss_making"),
        (*HALL, 0, "break_even"),
        (*DESK_PROJECT, 300, "profitable"),
    ],
    "metric_by_type": [("GS", 20, 72.11, -40, 100, 3), ("ISS", 300, None, 300, 300, 1)],
    "metric_by_status": [
        ("Fail", 0, None, 0, 0, 1),
        ("Success", 30, 98.99, -40, 100, 2),
    ],
    "efficiency_distribution": [(90, 50, math.sqrt(69_200 / 3), -10, 50, 150, 240)],
    "status_totals": [
        ("Fail", 1, 500, 0, 0, 0, 0),
        ("Success", 2, 1500, 200, 9, 100, 0),
    ],
    "status_profit": [("Fail", 1, 0, 0, 0), ("Success", 2, 200, 100, 0)],
    "status_shares": [("Fail", 1, 100 / 3, 25), ("Success", 2, 200 / 3, 75)],
    "margin_by_status": [(1, "Fail", 0), (2, "Success", 0)],
    "top_projects": [(rank, *row) for rank, row in enumerate(EFFICIENCY_RANKING, 1)],
    "bottom_projects": [
        (rank, *row) for rank, row in enumerate(reversed(EFFICIENCY_RANKING), 1)
    ],
    "most_profitable": [
        (1, "GS1", "Shop", 400, 40, "Success"),
        (2, "ISS1", "Desk", 300, 75, "Unknown"),
    ],
    "weekly_active_projects": [("7/1", 3, 1), ("7/8", 1, 2)],
    "status_listing": [
        ("Success", SOURCE_FILE, 1, "GS1", "Shop", 1),
        ("Success", SOURCE_FILE, 4, "GS2", "Café", 2),
        ("Fail", SOURCE_FILE, 5, "GS3", None, 3),
    ],
    "text_export": [
        ("  - GS1: Shop",),
        ("  - GS2: Café",),
        ("  - GS3",),
        ("  - ISS1: Desk",),
    ],
    "json_export": [
        (*SHOP, "Shop", "Success", 1000, 4, 600, 400, 40, 100),
        (*CAFE, "Café", "Success", 500, 5, 700, -200, -40, -40),
        (*HALL, None, "Fail", 500, 0, 500, 0, 0, 0),
        (*DESK_PROJECT, "Desk", "Unknown", 400, 1, 100, 300, 75, 300),
    ],
    "summary_json": [
        (*SHOP[:3], '{"project_code":"GS1","project_name":"Shop","status":"Success"}'),
        (*CAFE[:3], '{"project_code":"GS2","project_name":"Café","status":"Success"}'),
        (*HALL[:3], '{"project_code":"GS3","project_name":null,"status":"Fail"}'),
        (
            *DESK_PROJECT[:3],
            '{"project_code":"ISS1","project_name":"Desk","status":"Unknown"}',
        ),
    ],
    "format_labels": [
        ("Fail", "FAIL PROJECTS (1 projects)"),
        ("Success", "SUCCESS PROJECTS (2 projects)"),
    ],
    "format_measures": [
        (1, "¥-999.00", "-1.00%", "1"),
        (2, "¥-50.00", "-10.00%", "1,234"),
        (3, "¥1,500.00", "30.00%", "2"),
        (4, "¥-0.50", "n/a", "0"),
        (5, "¥0.00", "5.00%", "n/a"),
    ],
    "period_bounds": [
        (date(2024, 8, 31), date(2024, 8, 1), "2024-08-01 to 2024-08-31"),
        (september(1), september(1), "2024-09-01 to 2024-09-01"),
        (september(30), september(1), "2024-09-01 to 2024-09-30"),
    ],
    "period_by_type": [("GS", 3, 1449.5, 10), ("ISS", 1, 0, 5)],
    "period_by_status": [("Success", 2, 10)],
    "period_top_departments": [
        ("Design", 10, 1000, 1.5, 1),
        ("Site", 10, 500, None, 2),
        ("Archive", *[None] * 3, 3),
    ],
    "loss_alert": [("loss_making_projects", "high", 2, 50.5)],
    "low_efficiency_alert": [("low_efficiency", "medium", 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, firm, name):
    assert_same_rows(
        collect_sorted_rows(all_queries()[name](spark, firm)), EXPECTED[name]
    )
