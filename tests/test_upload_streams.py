"""Tests for watched xlsx directories and the upload-to-history stream. The corrupt files are synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from marginbook.operators.registers import with_status
from marginbook.plans.books import Books, Inputs
from marginbook.queries import streams, workbooks
from marginbook.settings import ForestSettings, Settings
from marginbook.sources.history import History
from marginbook.sources.versions import get_current_version_path
from marginbook.streaming.ingest import WorkbookIngest
from marginbook.streaming.snapshots import UploadSnapshots
from tests.builders import (
    to_arrow_table,
    parse_utc_timestamp,
    read_text,
    make_sheet_entry,
    make_snapshot,
    make_upload,
    make_workbook,
)
from tests.compare import collect_sorted_rows
from tests.stops import stopped_at
from tests.test_streaming import FileStreamSource


def shop(hours: float, price: float = 900) -> bytes:
    return make_workbook(
        [make_sheet_entry("GS1", hours), make_sheet_entry("lunch", 1, "Site")],
        [["GS1", "shop", price, 100]],
    )


@pytest.fixture
def drop(tmp_path):
    """Return a helper that writes a file to the watched directory with its mtime set to a day in October 2024."""

    def write_file(name: str, content: bytes, day: int = 1) -> str:
        path = tmp_path / "drop" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(
            path, (parse_utc_timestamp(f"2024-10-{day:02}T23:59:59").timestamp(),) * 2
        )
        return str(tmp_path / "drop")

    return write_file


def test_file_is_ingested_exactly_once_across_restarts(spark, empty, drop, tmp_path):
    def ingest_hours() -> list[tuple]:
        ingested_df = workbooks.workbook_ingest(
            spark, empty, watched_dir, str(tmp_path / "state"), watch=True
        )
        return collect_sorted_rows(
            ingested_df.filter("cell_2 = 'GS1'"), "source_file", "cell_6"
        )

    watched_dir = drop("分所 1/Q3+100%.xlsx", shop(2), day=20)
    drop("copying.xlsx.part", shop(9)[:50])
    assert ingest_hours() == ingest_hours() == [("分所 1/Q3+100%.xlsx", "2")]
    for name, content in {
        "late.xlsx": shop(3),
        "void.xlsx": b"",
        "cut.xlsx": shop(9)[:50],
    }.items():
        drop(name, content)
    with stopped_at("state/files/"):
        ingest_hours()
    assert ingest_hours() == [("late.xlsx", "3"), ("分所 1/Q3+100%.xlsx", "2")]

    job = WorkbookIngest(Books(spark, empty), str(tmp_path / "state"))
    assert collect_sorted_rows(
        job.quarantine.read(), "source_file", "received_at", "verdict"
    ) == [
        (name, parse_utc_timestamp("2024-10-01T23:59:59"), "unreadable")
        for name in ("cut.xlsx", "void.xlsx")
    ]
    assert collect_sorted_rows(job.all_rows()) == collect_sorted_rows(
        workbooks.workbook_ingest(spark, empty, watched_dir)
    )


def test_redelivered_file_replaces_existing_rows(spark, empty, drop, tmp_path):
    for day, hours in ((1, 2), (2, 5)):
        watched_dir = drop(f"delivery={day}/north/Q3.xlsx", shop(hours), day)
        financials_df = streams.stream_portfolio_refresh(
            spark, empty, str(tmp_path / "state"), watched_dir
        )
        assert collect_sorted_rows(financials_df, "source_file", "total_hours") == [
            ("north/Q3.xlsx", hours)
        ]


def test_each_upload_is_fully_written_to_history_exactly_once(
    spark, tables, drop, configure, tmp_path
):
    data_dir = tables(
        row_colors=[{"source_file": "north.xlsx", "color": "Green"}],
        project_snapshots=[
            make_snapshot("GS0", "2024-10-01", contract_price=1, profit=1)
        ],
    )
    history_dir = str(tmp_path / "history")
    checkpoint_dir = tmp_path / "scratch"
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(checkpoint_dir),
        }
    )
    watched_dir = drop("north.xlsx", shop(2))
    drop("delivery=2/north.xlsx", shop(2), day=2)
    drop("typo.xlsx", shop(0.5, price=1e9), day=3)
    drop("void.xlsx", b"", day=3)
    with stopped_at("department_snapshots/", "uploads-"):
        streams.stream_workbook_history_job(
            spark, data_dir, xlsx_dir=watched_dir, history_dir=history_dir
        )
    drop("blank.xlsx", make_workbook(), day=4)
    receipts_df = streams.stream_workbook_history_job(
        spark, data_dir, xlsx_dir=watched_dir, history_dir=history_dir
    )

    assert collect_sorted_rows(receipts_df.drop("upload_id")) == [
        ("blank.xlsx", date(2024, 10, 4), "accepted", *[0] * 8),
        ("north.xlsx", date(2024, 10, 1), "accepted", 1, 2, 2, 200, 900, 600, 3, 250),
        ("north.xlsx", date(2024, 10, 2), "accepted", 1, 2, 2, 200, 900, 600, 3, 250),
        ("typo.xlsx", date(2024, 10, 3), "too_large", *[0] * 8),
        ("void.xlsx", date(2024, 10, 3), "unreadable", *[0] * 8),
    ]
    snapshots_df = (
        History(spark, history_dir)
        .projects.read(traced=True)
        .join(receipts_df, ["upload_id", "report_date"], "left")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            snapshots_df, "snapshot_id", "source_file", "status"
        )
    ] == [
        (None, None),
        *[("north.xlsx", "Success")] * 2,
    ]
    (state_dir,) = Path(history_dir, "streams").iterdir()
    job = UploadSnapshots(
        Books(spark, data_dir, history_dir=history_dir), str(state_dir)
    )
    assert collect_sorted_rows(job.quarantine.read(), "verdict") == [
        ("too_large",),
        ("unreadable",),
    ]
    report = read_text(
        f"{get_current_version_path(spark, job.daily_reports)}/reports/daily_report"
    )
    assert {"Period: 2024-10-01 to 2024-10-02", "Total Profit: ¥1,201.00"} <= set(
        report
    )
    assert not list(checkpoint_dir.rglob("*.parquet"))


def test_streaming_estimates_match_batch_job_regardless_of_batching(
    spark, empty, tmp_path
):
    def make_office_workbook(num_projects: int) -> bytes:
        register_rows = [
            [
                f"GS{code}",
                "site",
                1_000 * code + num_projects if code % 7 else None,
                300,
            ]
            for code in range(num_projects)
        ]
        return make_workbook(
            [make_sheet_entry(f"GS{code}", code) for code in range(num_projects)],
            register_rows,
        )

    source = FileStreamSource(tmp_path, empty, "workbooks")
    inputs = Inputs(source.data_dir, Settings(forest=ForestSettings(trees=5, depth=1)))
    for project_counts in ([30], [5, 20]):
        source.deliver(
            to_arrow_table(
                "workbooks",
                [
                    make_upload(make_office_workbook(count), upload_id=count)
                    for count in project_counts
                ],
            )
        )
        receipts_df = streams.stream_workbook_history_job(
            spark, inputs, history_dir=str(tmp_path / "history")
        )
    batch_result_df = workbooks.workbook_analysis_job(spark, inputs)
    assert collect_sorted_rows(batch_result_df, "upload_id", "method") == [
        (5, "median"),
        (20, "forest"),
        (30, "forest"),
    ]
    columns = (
        "upload_id",
        *(
            col(name).cast("double")
            for name in ("labor_cost", "total_revenue", "total_profit")
        ),
    )
    for actual, expected in zip(
        collect_sorted_rows(receipts_df.select(*columns)),
        collect_sorted_rows(batch_result_df.select(*columns)),
        strict=True,
    ):
        assert actual == pytest.approx(expected, abs=0.05)


def test_intermediate_row_counts_do_not_scale_with_tree_count(
    spark, tables, interim_sizes
):
    register_rows = [
        [f"GS{code}", "shop", 900 if code else 0, 100] for code in range(15)
    ]
    content = make_workbook(
        [make_sheet_entry(f"GS{code}", code + 1) for code in range(15)], register_rows
    )
    receipts_df = streams.stream_workbook_history_job(
        spark, tables(workbooks=[make_upload(content), make_upload(content)])
    )
    assert (
        collect_sorted_rows(receipts_df, "verdict", "project_rows", "total_revenue")
        == [("accepted", 15, 13_500)] * 2
    )
    assert max(interim_sizes) < ForestSettings().trees


def test_row_colors_are_filtered_to_batch_files_before_join(
    spark, tables, monkeypatch, tmp_path
):
    joined_files = []

    def spy_with_status(projects_df, colors_df, statuses):
        joined_files.extend(collect_sorted_rows(colors_df, "source_file"))
        return with_status(projects_df, colors_df, statuses)

    monkeypatch.setattr("marginbook.streaming.snapshots.with_status", spy_with_status)
    data_dir = tables(
        workbooks=[
            make_upload(shop(hours), source_file="north.xlsx") for hours in (1, 2)
        ],
        row_colors=[
            {"source_file": name, "row_no": 1, "color": "Green"}
            for name in ("north.xlsx", "south.xlsx")
        ],
    )
    streams.stream_workbook_history_job(spark, data_dir, history_dir=str(tmp_path))
    assert joined_files == [("north.xlsx",)]
    assert (
        collect_sorted_rows(History(spark, str(tmp_path)).projects.read(), "status")
        == [("Success",)] * 2
    )
