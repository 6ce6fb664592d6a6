"""Small test cases with hand-calculated results, covering ties, nulls and boundary values.

Hourly rates are 100 for Design, 50 for Site, 30 for Archive and 60 for any other department.
"""

from datetime import date
from decimal import Decimal

from marginbook.queries import (
    charts,
    costing,
    departments,
    history,
    imputation,
    portfolio,
    quality,
)
from tests.builders import entry, make_project, make_snapshot
from tests.compare import assert_same_rows, collect_sorted_rows

JUNE, JULY, AUGUST, SEPTEMBER = (date(2024, month, 1) for month in (6, 7, 8, 9))


def make_projects_with_margins(*margins: float) -> list[dict]:
    return [
        make_project(f"P{number}", 100, 100 - margin)
        for number, margin in enumerate(margins, 1)
    ]


def make_department_snapshot(
    department: str, report_date: str, hours: float | None, **fields
) -> dict:
    return {
        "department": department,
        "report_date": date.fromisoformat(report_date),
        "total_hours": hours,
        **fields,
    }


def test_project_workload(spark, tables):
    duplicate_entry = entry("GS1", 2, row_no=1)
    data_dir = tables(
        timesheet=[
            duplicate_entry,
            duplicate_entry,
            entry("GS1", -1, None, task=None),
            entry("GS1", 1, "design", task=""),
            entry("GS2", 1),
            entry("gs1", 9),
        ],
        gs_register=[
            make_project("GS1", 1, 1),
            make_project("GS1", 1, 1),
            make_project("GS2 ", 1, 1),
            make_project("GS3", 1, 1),
        ],
    )
    assert collect_sorted_rows(costing.project_workload(spark, data_dir)) == [
        ("GS1", 4, 4, 400, 2, 3, True),
        ("GS2", 1, 1, 100, 1, 1, False),
    ]


def test_department_productivity(spark, tables):
    entries = [
        entry("GS1", 1),
        entry("GS2", 1),
        entry("lunch", 4, "Site"),
        entry("GS1", 0, "Archive"),
        entry("GS1", 4, "Other"),
    ]
    assert collect_sorted_rows(
        departments.department_productivity(
            spark, tables(timesheet=[*entries, entry("GS1", 9, None)])
        )
    ) == [
        ("Archive", 0, 0, 0, 0, None, 0, None, 4),
        ("Design", 2, 200, 1, 20, 1000, 100, 100, 2),
        ("Other", 4, 240, 4, 40, 250, 240, 60, 1),
        ("Site", 4, 200, None, 40, 0, None, 50, 3),
    ]


def test_portfolio_slice(spark, tables):
    data_dir = tables(
        timesheet=[entry("GS1", 2)],
        gs_register=[make_project("GS1", 1000, 300), make_project("GS1", 500, 100)],
        iss_register=[make_project("GS1", 0, 100)],
        row_colors=[{"color": "White"}, {"color": "white"}],
    )
    assert collect_sorted_rows(
        portfolio.portfolio_slice(spark, data_dir),
        "slice",
        "row_no",
        "labor_cost",
        "profit",
        "profit_margin",
    ) == [
        ("status=In Progress", 1, 200, 500, 50),
        ("type=ISS", 1, 200, -300, 0),
    ]
    assert portfolio.portfolio_slice(spark, data_dir, ["iss"], ["Fail"]).isEmpty()


def test_status_breakdown(spark, tables):
    data_dir = tables(
        gs_register=[
            *make_projects_with_margins(10, 30, 20, 90),
            make_project("P5", 400, 2400),
        ],
        iss_register=make_projects_with_margins(50),
        row_colors=[
            {"color": color}
            for color in ("Green", "Green", "Dark Green", "Orange", "Yellow")
        ],
    )
    assert collect_sorted_rows(portfolio.status_breakdown(spark, data_dir)) == [
        ("Fail", 1, 400, -2000, 0, -2000, -200, 20, 50, 3),
        ("Negotiation", 1, 100, 20, 0, 20, 20, 20, 12.5, 1),
        ("Success", 2, 200, 40, 0, 20, 20, 40, 25, 2),
        ("Unknown", 1, 100, 90, 0, 90, 90, 20, 12.5, None),
    ]
    assert collect_sorted_rows(
        portfolio.status_breakdown(
            spark, tables(gs_register=[make_project("P", 0, 0)])
        ),
        "revenue_share",
    ) == [(None,)]


def test_margin_box_stats_and_margin_outliers(spark, tables):
    data_dir = tables(
        gs_register=make_projects_with_margins(-21, -20, 10, 15, 20, 25, 30, 60, 61),
        iss_register=make_projects_with_margins(0, 40),
    )
    assert collect_sorted_rows(charts.margin_box_stats(spark, data_dir)) == [
        ("GS", 9, 10, 20, 30, -20, 60, 2),
        ("ISS", 2, 10, 20, 30, 0, 40, 0),
    ]
    outliers = collect_sorted_rows(
        charts.margin_outliers(spark, data_dir),
        "project_code",
        "profit_margin",
        "side",
        "fence",
    )
    assert outliers == [("P1", -21, "low", -20), ("P9", 61, "high", 60)]


def test_revenue_vs_cost_and_efficiency_points(spark, tables):
    data_dir = tables(
        timesheet=[entry("GS1", 100)],
        gs_register=[make_project("GS1", 400_000, 190_000)],
        iss_register=[make_project("ISS1", -100_000, 500_000)],
    )
    assert [
        row[3:] for row in collect_sorted_rows(charts.revenue_vs_cost(spark, data_dir))
    ] == [
        ("GS1", 200_000, 400_000, 50, 500_000),
        ("ISS1", 500_000, -100_000, 0, 500_000),
    ]
    points = [
        row[3:]
        for row in collect_sorted_rows(charts.efficiency_points(spark, data_dir))
    ]
    assert points == [("GS1", 100, 2000, 50, 4, 0.005), ("ISS1", 0, 0, 0, -1, 0.005)]


def test_efficiency_trend(spark, tables):
    def fit_trend(*points: tuple[float, float]) -> list[tuple]:
        data_dir = tables(
            timesheet=[
                entry(f"GS{number}", hours) for number, (hours, _) in enumerate(points)
            ],
            gs_register=[
                make_project(f"GS{number}", hours * (score + 100), 0)
                for number, (hours, score) in enumerate(points)
            ],
        )
        return collect_sorted_rows(charts.efficiency_trend(spark, data_dir))

    assert_same_rows(
        fit_trend((1, 10), (2, 40), (3, 40), (0, 0), (-1, 7)),
        [(3, 15.0, 0.0, 1.0, 3.0, 15.0, 45.0)],
    )
    assert fit_trend((1, 10), (2, 40), (0, 0)) == []
    assert fit_trend((2, 10), (2, 20), (2, 30)) == [(3, None, None, 2, 2, None, None)]


def test_impute_median(spark, tables):
    data_dir = tables(
        gs_register=[
            make_project("A", 100, 10),
            make_project("A", 0, 999),
            make_project("B", 9000, -1),
        ],
        iss_register=[make_project("C", 300, 20)],
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(imputation.impute_median(spark, data_dir))
    ] == [
        ("A", 100, 10, False, False),
        ("A", 200, 999, True, False),
        ("B", 9000, 15, False, True),
        ("C", 300, 20, False, False),
    ]
    fallback_df = imputation.impute_median(
        spark, tables(gs_register=[make_project("A", None, "待定")])
    )
    assert collect_sorted_rows(fallback_df, "contract_price", "purchase_cost") == [
        (1_000_000, 800_000)
    ]


def test_imputed_writeback(spark, tables):
    data_dir = tables(
        gs_register=[
            make_project("X", 100, 70),
            make_project("Y", 100, 90),
            make_project("X", 0, 5),
            make_project("X", 200, 0),
        ]
    )
    writeback_df = imputation.imputed_writeback(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(
            writeback_df,
            "row_no",
            "contract_price",
            "purchase_cost",
            "donor_row_no",
            "overwritten",
        ),
        [
            (1, 200.0, 160.0, 4, True),
            (2, 100.0, 90.0, None, False),
            (3, 200.0, 160.0, 4, False),
            (4, 200.0, 160.0, 4, False),
        ],
    )


def test_input_quality_report(spark, tables):
    data_dir = tables(
        timesheet=[
            entry("GS1", 0),
            entry("lunch", "8h", None, "TBD"),
            entry("GS9", -1, "design"),
            entry(None, None),
        ],
        gs_register=[
            make_project("GS1", 5, 5, source_file="other"),
            make_project(None, None, None, source_file="other"),
        ],
        iss_register=[make_project("GS1", 0, 5), make_project("ISS2 ", 5, -5)],
    )
    issues_expected_once = [
        "missing_cost",
        "missing_price",
        "negative_hours",
        "no_department",
        "no_week",
        "repeated_code",
    ]
    issues_expected_once += [
        "unlisted_department",
        "unreachable_code",
        "unregistered_code",
    ]
    assert_same_rows(
        collect_sorted_rows(quality.input_quality_report(spark, data_dir)),
        [
            ("book.xlsx", "bad_hours", 2),
            ("book.xlsx", "no_code", 2),
            *(("book.xlsx", issue, 1) for issue in issues_expected_once),
            *(
                ("other", issue, 1)
                for issue in ("repeated_code", "uncoded_project", "unknown_status")
            ),
        ],
    )


def test_duplicate_register_codes(spark, tables):
    data_dir = tables(
        timesheet=[entry("GS1", 2)],
        gs_register=[
            make_project("GS1", "100", 5),
            make_project("GS1", "1e2", 0),
            make_project("B", 0, 1),
            make_project("b", 1, 1),
        ],
        iss_register=[
            make_project("GS1", None, 5, source_file="other"),
            make_project("B", -1, 2),
        ],
    )
    assert collect_sorted_rows(quality.duplicate_register_codes(spark, data_dir)) == [
        ("B", 2, 1, 2, None, None, True, 0, 0),
        ("GS1", 3, 2, 2, 100, 100, False, 4, 400),
    ]


def test_duplicate_entries(spark, tables):
    duplicates = [
        entry("GS1", "8", row_no=4),
        entry("GS1", "8", row_no=4),
        entry("GS1", "8", received="2024-08-01", row_no=2),
    ]
    distinct_entries = [
        entry("GS1", "8.0", row_no=1),
        entry("GS1", "8", source_file="other"),
        entry("GS1", "8", stage=""),
    ]
    data_dir = tables(
        timesheet=[
            *duplicates,
            *distinct_entries,
            entry(None, "half", None),
            entry(None, "half", None),
        ]
    )
    assert collect_sorted_rows(quality.duplicate_entries(spark, data_dir)) == [
        ("book.xlsx", 2, "GS1", 3, 2, 16),
        ("book.xlsx", 7, None, 2, 2, 0),
    ]


def test_late_entry_report(spark, tables):
    data_dir = tables(
        timesheet=[
            entry("GS1", 1, week="7/1", received="2024-07-14T23:59:59"),
            entry("GS1", 2, week="07/01", received="2024-07-15"),
            entry("GS1", 4, week="12/25", received="2024-01-24"),
            entry("GS1", 8, week="2/30"),
            entry("GS1", 8, "Site", week="TBD"),
            entry("GS1", 8, None),
        ]
    )
    assert collect_sorted_rows(quality.late_entry_report(spark, data_dir)) == [
        ("Design", 4, 1, 2, 6, 19, 30),
        ("Site", 1, 1, 0, 0, None, None),
    ]


def test_department_snapshot_append(spark, tables):
    data_dir = tables(
        timesheet=[entry("GS1", 1.005), entry("lunch", -0.125, "Site", task=None)],
        department_snapshots=[
            make_department_snapshot("Design", "2024-09-30", None),
            make_department_snapshot("Design", "2024-09-29", 7),
        ],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            history.department_snapshot_append(spark, data_dir)
        )
    ] == [
        ("Design", Decimal("1.01"), Decimal("100.50"), 1, 1, 100),
        ("Design", None, None, None, None, None),
        ("Site", Decimal("-0.13"), Decimal("-6.25"), 0, 0, 50),
    ]


def test_snapshot_as_of(spark, tables):
    rows = [
        make_snapshot("A", "2024-09-30", profit=1, status="Fail"),
        make_snapshot("A", "2024-09-30", profit=2),
        make_snapshot("A", "2024-08-01", profit=3, status="Success"),
        make_snapshot("A", "2024-10-01", profit=4),
        make_snapshot("a", "2024-10-01"),
    ]
    latest_df = history.snapshot_as_of(spark, tables(project_snapshots=rows))
    columns = (
        "project_code",
        "snapshot_id",
        "status",
        "profit",
        "first_report_date",
        "snapshots",
    )
    assert collect_sorted_rows(latest_df, *columns) == [("A", 2, None, 2, AUGUST, 3)]


def test_snapshot_changes(spark, tables):
    profits = {
        "same": (None, None),
        "to loss": (0, -1),
        "to null": (5, None),
        "deeper": (-1, -2),
    }
    rows = [
        make_snapshot(code, report_date, profit=profit)
        for code, profit_pair in profits.items()
        for report_date, profit in zip(("2024-08-31", "2024-09-30"), profit_pair)
    ]
    rows += [
        make_snapshot("new", "2024-09-01", profit=-1),
        make_snapshot("stale", "2024-08-31", profit=3),
        make_snapshot("later", "2024-10-01"),
    ]
    changes_df = history.snapshot_changes(spark, tables(project_snapshots=rows))
    assert collect_sorted_rows(
        changes_df,
        "project_code",
        "change_kind",
        "old_profit",
        "new_profit",
        "turned_to_loss",
    ) == [
        ("deeper", "changed", -1, -2, False),
        ("new", "new", None, -1, False),
        ("stale", "stale", 3, 3, False),
        ("to loss", "changed", 0, -1, True),
        ("to null", "changed", 5, None, False),
    ]


def test_snapshot_trends(spark, tables):
    rows = [
        make_snapshot("A", "2024-06-30", contract_price=999, profit=999),
        make_snapshot("A", "2024-06-30", contract_price=200, profit=50),
        make_snapshot(
            "A", "2024-06-01", contract_price=999, profit=999, project_type="ISS"
        ),
        make_snapshot("A", "2024-07-31", contract_price=100, profit=-10),
        make_snapshot("B", "2024-07-01"),
        make_snapshot("A", "2024-09-01", profit=5),
        make_snapshot("C", "2024-09-01", project_type=None),
    ]
    assert collect_sorted_rows(
        history.snapshot_trends(spark, tables(project_snapshots=rows))
    ) == [
        (JUNE, "GS", 1, 0, 200, 50, 25, None),
        (JULY, "GS", 2, 1, 100, -10, -10, -60),
        (SEPTEMBER, "GS", 1, 0, 0, 5, 0, None),
        (SEPTEMBER, "Unknown", 1, 0, 0, 0, 0, None),
    ]


def test_status_history_and_status_transitions(spark, tables):
    statuses_by_project = {
        "A": [
            (1, "Fail"),
            (1, "Open"),
            (2, None),
            (3, "Open"),
            (5, "Won"),
            (6, "Open"),
            (7, "Won"),
        ],
        "B": [(1, "Open"), (11, "Won")],
        "C": [(1, "Open"), (3, "Won")],
        "D": [(1, "Open"), (9, "Unknown")],
    }
    rows = [
        make_snapshot(code, f"2024-07-{day:02d}", status=status)
        for code, statuses in statuses_by_project.items()
        for day, status in statuses
    ]
    data_dir = tables(
        project_snapshots=[
            *rows,
            make_snapshot("A", "2024-07-04", status="Fail", project_type="ISS"),
        ]
    )
    intervals = collect_sorted_rows(
        history.status_history(spark, data_dir).filter("project_code = 'A'")
    )
    assert [
        (interval_no, status, start.day, end and end.day, date_count)
        for _, interval_no, status, start, end, date_count in intervals
    ] == [
        (1, "Open", 1, 5, 2),
        (2, "Won", 5, 6, 1),
        (3, "Open", 6, 7, 1),
        (4, "Won", 7, None, 1),
    ]
    assert collect_sorted_rows(history.status_transitions(spark, data_dir)) == [
        ("Open", "Unknown", 1, 1, 20, 8, 8),
        ("Open", "Won", 4, 3, 80, 4.25, 3),
        ("Won", "Open", 1, 1, 100, 1, 1),
    ]


def test_department_month_ranks(spark, tables):
    rows = [
        make_department_snapshot(
            "a", "2024-06-01", 2, num_projects=1, total_labor_cost=5
        ),
        make_department_snapshot("a", "2024-06-01", 2, num_projects=2),
        make_department_snapshot("B", "2024-06-30", 4),
        make_department_snapshot("B", "2024-07-01", None),
        make_department_snapshot("a", "2024-07-01", -1),
        make_department_snapshot("a", "2024-09-01", 1),
    ]
    assert collect_sorted_rows(
        history.department_month_ranks(spark, tables(department_snapshots=rows))
    ) == [
        (JUNE, "B", 4, None, None, 1, None),
        (JUNE, "a", 4, 5, 1.5, 2, None),
        (JULY, "B", None, None, None, 2, 1),
        (JULY, "a", -1, None, None, 1, 2),
        (SEPTEMBER, "a", 1, None, None, 1, None),
    ]


def test_report_log_summary(spark, tables):
    def make_log_row(
        day: int,
        summary: str | None,
        report_type: str | None = "daily",
        path: str | None = "a.txt",
    ) -> dict:
        return {
            "report_type": report_type,
            "report_date": date(2024, 7, day),
            "summary": summary,
            "file_path": path,
        }

    summaries_without_profit = [
        None,
        "{",
        "[1]",
        "{}",
        '{"total_profit": null}',
        '{"total_profit": "9"}',
        '{"more": {"total_profit": 9}}',
    ]
    rows = [
        make_log_row(day, f'{{"total_profit": {profit}}}')
        for day, profit in [(2, -1.5), (2, 3), (1, "1e2")]
    ]
    rows += [
        *(make_log_row(3, summary, path=None) for summary in summaries_without_profit),
        make_log_row(1, None, "Daily"),
        make_log_row(1, "{}", None),
    ]
    assert collect_sorted_rows(
        history.report_log_summary(spark, tables(report_log=rows))
    ) == [
        ("Daily", JULY, 1, 1, 1, None, None, None),
        ("daily", JULY, 10, 1, 7, -1.5, 100, 3),
    ]
