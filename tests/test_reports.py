"""Tests for the output files written by the reports, the dashboard and the main job."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marginbook.plans import analyses
from marginbook.queries import history, reports
from marginbook.settings import Thresholds
from marginbook.sources.history import History
from marginbook.sources.versions import get_current_version_path, list_finished_versions
from tests.builders import entry, make_project, read_text, make_snapshot
from tests.compare import (
    assert_matches_spec,
    assert_same_rows,
    collect_sorted_rows,
    run_spec,
)
from tests.stops import stopped_at

SEPARATOR_LINE = "-" * 60


@pytest.fixture
def firm(tables):
    return tables(
        timesheet=[entry("GS1", 1200), entry("GS2", 10, "Site")],
        gs_register=[
            make_project("GS1", 200_000, 30_000, "𠮷店\n改造"),
            make_project("GS2", 1000, 1734.5),
            make_project("GS3", 10, 5, "x" * 51),
        ],
        row_colors=[{"color": "White"}, {"color": "Green"}, {"color": "White"}],
        project_snapshots=[
            make_snapshot("GS1", "2024-09-30", contract_price=1, profit=1)
        ],
    )


def read_report_lines(spark, output_dir, name: str) -> list[str]:
    return read_text(
        f"{get_current_version_path(spark, str(output_dir))}/reports/{name}"
    )


def test_financial_report_text(spark, firm, tmp_path):
    metrics_df = reports.financial_report(spark, firm, str(tmp_path))
    lines = read_report_lines(spark, tmp_path, "financial_report")
    assert lines[0] == "Financial report" and lines[1].startswith("Generated: 20")
    assert [
        title
        for title, next_line in zip(lines, lines[1:])
        if next_line == SEPARATOR_LINE
    ] == [
        "Overview",
        "Highest profits",
        "Largest losses",
        "Profit per hour",
        "Departments by labor cost",
        "Project types",
        "GS projects by status",
    ]
    profit_lines, loss_lines = (
        lines[lines.index(title) + 2 :]
        for title in ("Highest profits", "Largest losses")
    )
    assert profit_lines[:5] == [
        "1. GS1",
        "    Profit: ¥50,000.00",
        "    Margin: 25.00%",
        "    Hours: 1,200",
        "2. GS3",
    ]
    assert loss_lines[:3] == [
        "1. GS2",
        "    Profit: ¥-1,234.50",
        "    Margin: -123.45%",
    ]
    assert sum(line.startswith("    ") for line in lines) == metrics_df.count()


def test_department_report_text(spark, firm, tmp_path):
    reports.department_report(spark, firm, str(tmp_path))
    assert [
        line
        for line in read_report_lines(spark, tmp_path, "department_report")[3:]
        if line not in ("", SEPARATOR_LINE)
    ] == [
        "By hours worked",
        "1. Design: 1,200 hours",
        "2. Site: 10 hours",
        "By number of projects",
        "1. Design: 1 projects",
        "2. Site: 1 projects",
        "By labor cost per hour, lowest first",
        "1. Site: ¥50.00 per hour",
        "2. Design: ¥100.00 per hour",
    ]


def test_status_report_preserves_order_across_part_files(
    spark, firm, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reports.status_report(spark, firm, str(tmp_path))
    assert [
        line
        for line in read_report_lines(spark, tmp_path, "status_report")[3:]
        if line not in ("", SEPARATOR_LINE)
    ] == [
        "SUCCESS PROJECTS (1 projects)",
        "Revenue: ¥1,000.00",
        "Profit: ¥-1,234.50",
        "Mean margin: -123.45%",
        "Hours: 10",
        "  - GS2",
        "IN PROGRESS PROJECTS (2 projects)",
        "Revenue: ¥200,010.00",
        "Profit: ¥50,005.00",
        "Mean margin: 37.50%",
        "Hours: 1,200",
        "  - GS1: 𠮷店 改造",
        f"  - GS3: {'x' * 50}...",
    ]


def test_rerun_without_gs_projects_clears_status_report(spark, firm, empty, tmp_path):
    for data_dir in (firm, empty):
        reports.status_report(spark, data_dir, str(tmp_path))
    assert read_report_lines(spark, tmp_path, "status_report") == []


def test_executive_summary_json(spark, firm, tmp_path):
    reports.executive_summary(spark, firm, str(tmp_path))
    (line,) = read_report_lines(spark, tmp_path, "executive_summary")
    summary = json.loads(line)
    assert list(summary) == [
        "generated_at",
        "overview",
        "key_findings",
        "financial_highlights",
    ]
    assert "𠮷店" in line
    expected_concern = {
        "project_code": "GS2",
        "project_name": None,
        "loss": -1234.5,
        "margin": -123.45,
    }
    assert summary["key_findings"]["biggest_concern"] == expected_concern


def test_recommendation_thresholds_are_exclusive(spark):
    metrics_df = spark.sql(
        "SELECT 0 project_count, 0 loss_making_count, 100D efficiency_deviation, 10D failure_rate, 0 overloaded_count,"
        " 15D weighted_margin, 40D labor_cost_percentage, string(NULL) costliest_department, string(NULL) best_type"
    )
    assert collect_sorted_rows(analyses.recommendations(metrics_df)) == []
    assert collect_sorted_rows(
        analyses.recommendations(metrics_df, Thresholds(margin=16))
    ) == [("low_margin", "finance", 15, None)]


def test_portfolio_job_outputs_are_consistent_and_reproducible(spark, sample, tmp_path):
    financials_df = reports.portfolio_analysis_job(spark, sample, str(tmp_path))
    version_dir = Path(
        get_current_version_path(spark, str(tmp_path)).removeprefix("file:")
    )
    assert {path.name for path in (version_dir / "reports").iterdir()} == {
        "financial_report",
        "department_report",
        "status_report",
        "recommendations",
        "executive_summary",
    }
    assert len(list(version_dir.glob("dashboard/*/*"))) == 13
    complete_df = financials_df.filter("contract_price > 0 AND purchase_cost > 0")
    assert complete_df.count() == len(run_spec("register_load", sample))

    def read_output(path: str):
        return spark.read.parquet(str(version_dir / path))

    assert_matches_spec(
        read_output("tables/department_summary"), "department_summary", sample
    )
    profit, best_score = financials_df.agg(
        F.sum("profit"), F.max("efficiency_score")
    ).first()
    assert [
        json.loads(read_report_lines(spark, tmp_path, "executive_summary")[0])[
            "overview"
        ]["total_profit"],
        read_output("tables/financial_report")
        .filter("item = 'all' AND measure = 'total_profit'")
        .first()
        .value,
        read_output("tables/profitability_analysis")
        .filter("measure = 'total_profit'")
        .first()
        .value,
        read_output("dashboard/profitability/type_comparison")
        .agg(F.sum("total_profit"))
        .first()[0],
    ] == pytest.approx([profit] * 4)
    scores_df = read_output("tables/efficiency_analysis").filter(
        "measure = 'efficiency_score'"
    )
    assert scores_df.agg(F.max("value")).first()[0] == best_score

    assert_same_rows(
        collect_sorted_rows(
            reports.portfolio_analysis_job(spark, sample, str(tmp_path))
        ),
        collect_sorted_rows(financials_df),
    )


def test_resumed_history_job_does_not_append_duplicates(spark, firm, tmp_path):
    output_dir = str(tmp_path / "output")
    history_dir = str(tmp_path / "history")

    def run_job():
        return history.portfolio_history_job(
            spark, firm, output_dir=output_dir, history_dir=history_dir
        ).first()

    for failure_point in ("department_snapshots/", ".analysis-"), ("output/",):
        with stopped_at(*failure_point):
            run_job()
    with pytest.raises(FileNotFoundError):
        get_current_version_path(spark, output_dir)

    assert run_job()[:7] == (3, 2, 3, 1210, 201_011, 152_239.5, 48_771.5)
    assert History(spark, history_dir).departments.read().count() == 2
    assert read_report_lines(spark, output_dir, "daily_report")[3:] == [
        "Period: 2024-09-01 to 2024-09-30",
        "Total Projects: 3",
        "Total Revenue: ¥201,011.00",
        "Total Profit: ¥48,771.50",
        "Avg Profit Margin: -16.15%",
        "[HIGH] 1 projects with total loss of ¥1,234.50",
        "[MEDIUM] 2 projects with low efficiency scores",
    ]
    assert run_job()[:5] == (3, 2, 3, 2420, 402_021)


def test_history_distinguishes_resumed_run_from_run_with_different_input(
    spark, firm, tables, tmp_path
):
    def run_and_count_snapshots(data_dir: str, **job_kwargs) -> int:
        history.portfolio_history_job(
            spark, data_dir, history_dir=str(tmp_path), **job_kwargs
        )
        return History(spark, str(tmp_path)).projects.read().count()

    with stopped_at("output/_finished"):
        run_and_count_snapshots(firm)
    assert (
        run_and_count_snapshots(tables(iss_register=[make_project("ISS1", 5, 4)]))
        == 1 + 3 + 1
    )
    with stopped_at("_runs/"):
        run_and_count_snapshots(firm, output_dir=str(tmp_path / "out"))
    assert run_and_count_snapshots(firm, output_dir=str(tmp_path / "out")) == 1 + 3 + 1
    assert len(list_finished_versions(spark, str(tmp_path / "out"))) == 1
