"""Tests for the input metrics recorded by the main job and the load warnings derived from them."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from marginbook.plans.run_record import read_load_counts, read_record
from marginbook.queries import history, reports, workbooks
from marginbook.sources.versions import get_current_version_path, list_finished_versions
from tests.builders import (
    entry,
    make_project,
    read_text,
    make_sheet_entry,
    make_upload,
    make_workbook,
)
from tests.compare import collect_sorted_rows
from tests.stops import stopped_at

MEASURES = (
    "entries",
    "gs_projects",
    "iss_projects",
    "uncoded_rows",
    "incomplete_projects",
)


@pytest.fixture
def offices(tables):
    north = {"source_file": "north"}
    south = {"source_file": "south"}
    return tables(
        timesheet=[
            *[entry("GS1", 2, row_no=1, **north)] * 3,
            entry("lunch", 1, None, **south),
        ],
        gs_register=[
            make_project("GS1", 500, 100, **north),
            make_project("GS1", None, 5, **north),
            make_project(None, 1, 1, **north),
        ],
        iss_register=[
            make_project("", 900, "-1", **south),
            make_project(None, None, None, source_file="headings"),
        ],
        workbooks=[
            make_upload(
                make_workbook(
                    [make_sheet_entry("GS1", 2)], iss=[["ISS2", "shop", 10, 5]]
                ),
                "north",
            ),
            make_upload(make_workbook(gs=[["GS3", "cafe", 10, 5]] * 2), "west"),
            make_upload(b"", "south"),
        ],
    )


def test_run_records_row_counts_without_extra_scan(
    spark, offices, tmp_path, monkeypatch
):
    scan_counts = Counter()
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        scan_counts.update(
            re.findall(
                rf"{offices}/(timesheet|\w+_register)\.parquet",
                " ".join(writer._df.inputFiles()),
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    history.portfolio_history_job(spark, offices, output_dir=str(tmp_path))
    assert scan_counts == {"timesheet": 1, "gs_register": 1, "iss_register": 1}
    assert read_record(spark, get_current_version_path(spark, str(tmp_path)))[
        "counts"
    ] == {
        **dict(zip(MEASURES, (4, 2, 1, 2, 2))),
        "uncoded_entries": 1,
        "imputed_prices": 1,
        "imputed_costs": 1,
        "departments": 1,
        "project_snapshots_added": 3,
        "department_snapshots_added": 1,
    }


def test_run_reuses_summaries_across_outputs(spark, offices, tmp_path, monkeypatch):
    input_files_by_output = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **kwargs):
        input_files_by_output[Path(path).name] = " ".join(writer._df.inputFiles())
        original_write(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    reports.portfolio_analysis_job(spark, offices, str(tmp_path))
    for output in (
        "financial_report",
        "top_profit",
        "largest_losses",
        "type_comparison",
        "status_breakdown",
    ):
        assert "tables/project_financials" not in input_files_by_output[output]


def test_audit_flags_row_count_drops_and_recovers_from_interruption(
    spark, offices, tmp_path
):
    with stopped_at(f"{tmp_path}/_finished/", ".run"):
        workbooks.portfolio_run_audit(spark, offices, output_dir=str(tmp_path))
    audit_df = workbooks.portfolio_run_audit(spark, offices, output_dir=str(tmp_path))
    expected_counts = {
        "headings": [(0, 0), (0, 0), (0, 0), (1, 1), (0, 0)],
        "north": [(3, 1), (2, 0), (0, 1), (1, 0), (1, 0)],
        "south": [(1, 1), (0, 0), (1, 1), (0, 0), (1, 1)],
        "west": [(0, 0), (0, 2), (0, 0), (0, 0), (0, 0)],
        None: [(4, 2), (2, 2), (1, 2), (2, 1), (2, 1)],
    }
    expected_drops = {("north", "entries"), ("north", "gs_projects"), (None, "entries")}
    assert Counter(collect_sorted_rows(audit_df)) == Counter(
        (source_file, measure, *count_pair, (source_file, measure) in expected_drops)
        for source_file, count_pairs in expected_counts.items()
        for measure, count_pair in zip(MEASURES, count_pairs)
    )
    first_run, second_run = list_finished_versions(spark, str(tmp_path))
    assert "load_warnings" not in read_record(spark, first_run.path)["counts"]
    assert read_text(f"{second_run.path}/reports/load_warnings") == [
        "All files: entries fell from 4 to 2",
        "north: entries fell from 3 to 1",
        "north: gs_projects fell from 2 to 0",
    ]
    assert read_text(f"{second_run.path}/reports/financial_report")


def test_run_record_is_written_for_empty_and_workbook_inputs(
    spark, empty, offices, tmp_path
):
    reports.portfolio_analysis_job(spark, empty, str(tmp_path))
    workbooks.portfolio_job(spark, offices, output_dir=str(tmp_path))
    empty_run_path, workbook_run_path = (
        run.path for run in list_finished_versions(spark, str(tmp_path))
    )
    assert set(read_record(spark, empty_run_path)["counts"].values()) == {0}
    assert collect_sorted_rows(read_load_counts(spark, empty_run_path)) == [
        (None, measure, 0) for measure in sorted(MEASURES)
    ]
    counts = read_record(spark, workbook_run_path)["counts"]
    assert [
        counts[name] for name in (*MEASURES, "rejected_uploads", "load_warnings")
    ] == [1, 2, 1, 0, 0, 1, 0]
    assert not Path(
        workbook_run_path.removeprefix("file:"), "reports/load_warnings"
    ).exists()
