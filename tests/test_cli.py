"""End-to-end tests for the CLI commands, from argument parsing to written output."""

import json
from pathlib import Path

import pytest

from marginbook.cli import main
from marginbook.plans.books import Books
from marginbook.sources.history import History
from marginbook.streaming.totals import WeeklyActivity
from tests.builders import (
    entry,
    make_project,
    read_text,
    make_sheet_entry,
    make_snapshot,
    make_upload,
    make_workbook,
)
from tests.compare import collect_sorted_rows

WORKBOOK = make_workbook([make_sheet_entry("GS7", 2)], [["GS7", "shop", 900, 100]])


@pytest.fixture
def command(spark, capsys):
    """Provide a helper that runs a CLI command and returns the output directory it prints."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def data(tables):
    return tables(
        timesheet=[entry("GS1", 3)],
        gs_register=[make_project("GS1", 500, 100)],
        workbooks=[make_upload(WORKBOOK)],
    )


def test_analyze_xlsx_files_with_history_then_report(spark, command, data, tmp_path):
    (tmp_path / "quarter.xlsx").write_bytes(WORKBOOK)
    # Truncate the workbook to simulate a failed upload.
    (tmp_path / "broken.xlsx").write_bytes(WORKBOOK[:100])
    history_args = ["--history", tmp_path / "history", "--date", "2024-07-31"]
    output_dir = command(
        "analyze",
        "--input",
        data,
        "--xlsx",
        tmp_path,
        "--output",
        tmp_path / "out",
        *history_args,
    )
    assert "    Profit: ¥600.00" in read_text(f"{output_dir}/reports/financial_report")
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "source_file"
    ) == [("broken.xlsx",)]
    assert (
        json.loads(Path(output_dir, "run.json").read_text())["report_date"]
        == "2024-07-31"
    )

    command("daily-report", "--output", tmp_path / "daily", *history_args)
    (log_entry,) = History(spark, str(tmp_path / "history")).log.read().collect()
    assert "Total Profit: ¥600.00" in read_text(log_entry.file_path)


def test_import_history_then_overwrite_date_partition(spark, command, tables, tmp_path):
    existing_snapshots = [
        make_snapshot("GS1", day, contract_price=7)
        for day in ("2024-07-30", "2024-07-31")
    ]
    data_dir = tables(
        gs_register=[make_project("GS1", 500, 100)],
        project_snapshots=existing_snapshots,
    )
    path_args = ["--input", data_dir, "--history", tmp_path]
    command("import-history", *path_args)
    command(
        "analyze",
        *path_args,
        "--output",
        tmp_path / "out",
        "--date",
        "2024-07-31",
        "--replace",
    )
    stored_rows = collect_sorted_rows(
        History(spark, str(tmp_path)).projects.read(), "report_date", "contract_price"
    )
    assert [(report_date.day, price) for report_date, price in stored_rows] == [
        (30, 7),
        (31, 500),
    ]


@pytest.mark.parametrize(
    "action, result",
    [
        ("ingest", "raw_rows"),
        ("reload", "../merged/timesheet"),
        ("analyze", "tables/overview"),
    ],
)
def test_workbook_actions_write_output_and_quarantine(
    command, data, tmp_path, action, result
):
    output_dir = Path(
        command("workbooks", action, "--input", data, "--output", tmp_path)
    )
    assert (output_dir / result).is_dir() and (output_dir / "quarantine").is_dir()


def test_daily_report_rejects_missing_history(command, tmp_path):
    with pytest.raises(SystemExit, match="no history"):
        command("daily-report", "--history", tmp_path / "absent", "--output", tmp_path)


def test_train_then_price(spark, command, tables, data, tmp_path):
    with pytest.raises(SystemExit, match="too few projects"):
        command("train", "--input", data, "--model", tmp_path / "model")

    unpriced_upload = make_upload(make_workbook(gs=[["GS7", "shop", None, 100]]))
    data = tables(
        gs_register=[make_project(f"GS{index}", 500, 100) for index in range(11)],
        workbooks=[unpriced_upload],
    )
    command("train", "--input", data, "--model", tmp_path / "model")
    output_dir = command(
        "price",
        "--input",
        data,
        "--model",
        tmp_path / "model",
        "--output",
        tmp_path / "out",
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/tables/prices"),
        "project_code",
        "predicted_price",
    ) == [("GS7", 500)]


def test_settings_file_is_validated_and_applied(spark, command, data, tmp_path):
    settings_path = tmp_path / "settings.json"
    args = [
        "stream",
        "weeks",
        "--input",
        data,
        "--state",
        tmp_path,
        "--settings",
        settings_path,
    ]
    for invalid_settings in (
        {"writeback": "all"},
        {"code_prefixes": "FM"},
        {"thresholds": {"margins": 5}},
    ):
        settings_path.write_text(json.dumps(invalid_settings))
        with pytest.raises((TypeError, ValueError)):
            command(*args)

    settings_path.write_text(
        json.dumps({"code_prefixes": ["FM"], "thresholds": {"margin": 5}})
    )
    command(*args)
    assert collect_sorted_rows(
        WeeklyActivity(Books(spark, data), str(tmp_path)).read(), "active_projects"
    ) == [(0,)]


def test_streams_can_share_state_directory(spark, command, data, tmp_path):
    for job in ("entries", "weeks"):
        command("stream", job, "--input", data, "--state", tmp_path)
    assert collect_sorted_rows(
        WeeklyActivity(Books(spark, data), str(tmp_path)).read()
    ) == [("7/1", 1, 3, 1)]


def test_query_writes_result(spark, command, data, tmp_path):
    output_dir = command(
        "query", "profit_by_type", "--input", data, "--output", tmp_path
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/profit_by_type")) == [
        ("GS", 100)
    ]


def test_query_options_and_outputs(spark, command, tables, tmp_path):
    data_dir = tables(
        project_snapshots=[
            make_snapshot("GS1", day, profit=-5) for day in ("2025-01-31", "2025-02-01")
        ]
    )
    path_args = ["--input", data_dir, "--output", tmp_path]
    output_dir = command(
        "query", "period_summary", *path_args, "--set", "period=2025-01-01..2025-12-31"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/period_summary"), "total_profit"
    ) == [(-10,)]
    output_dir = command(
        "query", "persistent_losses", *path_args, "--set", "min_reports=2"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/persistent_losses"), "report_dates"
    ) == [(2,)]
    output_dir = command(
        "query", "daily_report", *path_args, "--set", "as_of=2025-02-10"
    )
    assert "Total Profit: ¥-5.00" in read_text(
        f"{output_dir}/outputs/version=000001/reports/daily_report"
    )


def test_snapshots_streamed_from_directory_are_queryable_with_sql(
    spark, command, data, tmp_path
):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/quarter.xlsx").write_bytes(WORKBOOK)
    history_args = ["--history", tmp_path / "history"]
    path_args = ["--xlsx", tmp_path / "drop", "--state", tmp_path / "state"]
    command("import-history", "--input", data, *history_args, "--namespace", "watched")
    command("stream", "snapshots", "--input", data, *history_args, *path_args)
    output_dir = command(
        "sql",
        "SELECT project_code, profit FROM project_snapshots",
        *history_args,
        "--output",
        tmp_path,
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/result")) == [
        ("GS7", 600)
    ]
    assert spark.table("watched.department_snapshots").count() == 1
    with pytest.raises(SystemExit, match="does not read workbooks"):
        command("stream", "weeks", "--input", data, *path_args)
