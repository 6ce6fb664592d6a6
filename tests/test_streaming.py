"""Test that streaming results match batch results regardless of arrival order, batch size and restarts."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, regexp_extract

from marginbook.plans.books import Books
from marginbook.queries import streams, workbooks
from marginbook.sources.buckets import BucketedTable, KeyedTable
from marginbook.sources.schemas import TABLES
from marginbook.sources.workbooks import open_uploads
from marginbook.streaming.ingest import WorkbookIngest
from tests import plain
from tests.builders import (
    to_arrow_table,
    entry,
    make_project,
    make_sheet_entry,
    make_upload,
    make_workbook,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.stops import stopped_at


class FileStreamSource:
    """A data directory in which one table starts empty and receives files incrementally."""

    def __init__(self, root_dir: Path, data_dir: str, table_name: str):
        self.data_dir = str(root_dir)
        self.state_dir = str(root_dir / "state")
        self.files = root_dir / f"{table_name}.parquet"
        self.files.mkdir()
        for static_table in set(TABLES) - {table_name}:
            (root_dir / f"{static_table}.parquet").symlink_to(
                Path(data_dir, f"{static_table}.parquet")
            )

    def deliver(self, arrow_table) -> Path:
        path = self.files / f"delivery-{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(arrow_table, path)
        return path


def split_into_random_thirds(data_dir: str, table_name: str) -> list:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(9).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    return [arrow_table.take(shuffled_indices[start::3]) for start in range(3)]


def run_with_interruption(
    spark, query, source: FileStreamSource, batches: list, last_table: str
):
    """Run the query over three batches, interrupting the second before its last table is updated."""
    first_batch, second_batch, third_batch = batches
    source.deliver(first_batch)
    query(spark, source.data_dir, source.state_dir)
    source.deliver(second_batch)
    with stopped_at(f"state/{last_table}/"):
        query(spark, source.data_dir, source.state_dir)
    os.utime(source.deliver(third_batch), (1e9, 1e9))
    return query(spark, source.data_dir, source.state_dir)


def test_late_arriving_entries_update_or_retract_overrun_alert(spark, tables, tmp_path):
    source = FileStreamSource(
        tmp_path, tables(gs_register=[make_project("GS1", 1500, 500)]), "timesheet"
    )

    def process_entry(hours: float, day: int) -> list[tuple]:
        source.deliver(
            to_arrow_table(
                "timesheet", [entry("GS1", hours, received=f"2024-07-{day}")]
            )
        )
        alerts = collect_sorted_rows(
            streams.stream_budget_overruns(spark, source.data_dir, source.state_dir)
        )
        return [
            (overrun_date.day, cost_at_overrun, final_cost)
            for _, _, overrun_date, cost_at_overrun, final_cost in alerts
        ]

    assert process_entry(11, 20) == [(20, 1100, 1100)]
    assert process_entry(-5, 25) == [(20, 1100, 600)]
    assert process_entry(-1, 15) == []
    assert process_entry(12, 10) == [(10, 1200, 1700)]


def test_out_of_order_workbook_ingest_matches_batch_result(spark, sample, tmp_path):
    source = FileStreamSource(tmp_path, sample, "workbooks")
    files_df = run_with_interruption(
        spark,
        streams.stream_workbook_ingest,
        source,
        split_into_random_thirds(sample, "workbooks"),
        "files",
    )

    uploads = open_uploads(spark, sample)
    raw_rows = collect_sorted_rows(uploads.raw_rows())
    versions_by_file = defaultdict(list)
    for row in uploads.verdicts.collect():
        versions_by_file[row.source_file].append(row)
    expected = []
    for source_file, versions in versions_by_file.items():
        accepted = [
            (row.received_at, row.upload_id)
            for row in versions
            if row.verdict == "accepted"
        ]
        latest_summary = [None] * 4
        if accepted:
            latest_rows = [row for row in raw_rows if row[0] == max(accepted)[1]]
            hours = [
                plain.number(row[9]) for row in latest_rows if row[1] == "timesheet"
            ]
            latest_summary = [
                max(accepted)[1],
                len(hours),
                float(sum(hours)),
                sum(row[1] != "timesheet" and bool(row[4]) for row in latest_rows),
            ]
        expected.append(
            (source_file, len(versions), len(versions) - len(accepted), *latest_summary)
        )
    assert_same_rows(collect_sorted_rows(files_df), expected)

    job = WorkbookIngest(Books(spark, source.data_dir), source.state_dir)
    assert collect_sorted_rows(job.current_rows()) == [
        row for row in raw_rows if row[0] in {file_row[3] for file_row in expected}
    ]
    assert collect_sorted_rows(
        job.quarantine.read(), "upload_id", "verdict"
    ) == collect_sorted_rows(uploads.rejected(), "upload_id", "verdict")


def test_only_newer_valid_upload_replaces_current_version(spark, empty, tmp_path):
    source = FileStreamSource(tmp_path, empty, "workbooks")

    def process_uploads(*uploads: dict) -> tuple:
        source.deliver(to_arrow_table("workbooks", list(uploads)))
        return streams.stream_workbook_ingest(
            spark, source.data_dir, source.state_dir
        ).first()[1:]

    assert process_uploads(make_upload(b"", upload_id=1)) == (
        1,
        1,
        None,
        None,
        None,
        None,
    )
    assert process_uploads(
        make_upload(
            make_workbook([make_sheet_entry("GS1", 2)]),
            received="2024-10-05",
            upload_id=2,
        )
    ) == (2, 1, 2, 1, 2, 0)
    older_upload = make_upload(make_workbook(), received="2024-10-04", upload_id=3)
    corrupt_upload = make_upload(b"", received="2024-10-09", upload_id=4)
    assert process_uploads(older_upload, corrupt_upload) == (4, 2, 2, 1, 2, 0)
    assert process_uploads(
        make_upload(make_workbook(), received="2024-10-05", upload_id=5)
    ) == (5, 2, 5, 0, 0, 0)
    assert (
        WorkbookIngest(Books(spark, source.data_dir), source.state_dir)
        .current_rows()
        .isEmpty()
    )


@pytest.mark.parametrize(
    "name", ["stream_cost_monitor", "stream_budget_overruns", "stream_weekly_activity"]
)
def test_small_batch_reads_one_bucket_and_skips_register_scan(
    spark, tables, tmp_path, monkeypatch, name
):
    source = FileStreamSource(
        tmp_path,
        tables(gs_register=[make_project(f"GS{code}", 150, 100) for code in range(60)]),
        "timesheet",
    )
    source.deliver(
        to_arrow_table(
            "timesheet", [entry(f"GS{code}", 1, week=f"7/{code}") for code in range(60)]
        )
    )
    initial_rows = set(
        collect_sorted_rows(
            getattr(streams, name)(spark, source.data_dir, source.state_dir)
        )
    )

    bucket_counts = []

    def make_read_spy(original_read):
        def spy_read(table, *args):
            df = original_read(table, *args)
            buckets = collect_sorted_rows(
                df.select(
                    regexp_extract(input_file_name(), "bucket=[0-9]+", 0)
                ).distinct()
            )
            bucket_counts.append(len(buckets))
            return df

        return spy_read

    for method in ("read", "read_batch"):
        monkeypatch.setattr(
            BucketedTable, method, make_read_spy(getattr(BucketedTable, method))
        )
    monkeypatch.delattr(Books, "register")
    source.deliver(to_arrow_table("timesheet", [entry("GS1", 1, week="7/2")]))
    assert (
        len(
            set(
                collect_sorted_rows(
                    getattr(streams, name)(spark, source.data_dir, source.state_dir)
                )
            )
            - initial_rows
        )
        == 1
    )
    *batch_bucket_counts, _ = bucket_counts
    assert set(batch_bucket_counts) == {1}


def test_superseded_version_is_excluded_from_totals_across_files(
    spark, tables, tmp_path
):
    data_dir = tables(
        timesheet=[
            entry("GS1", 2, "Site", source_file="resent"),
            entry("GS1", 1),
            entry("GS3", 4),
        ],
        gs_register=[
            make_project("GS1", 900, 100),
            make_project("GS2", 900, 100, source_file="resent"),
        ],
    )
    source = FileStreamSource(tmp_path, data_dir, "workbooks")

    def process_uploads(*uploads: dict) -> list[tuple]:
        source.deliver(to_arrow_table("workbooks", list(uploads)))
        portfolio_df = streams.stream_portfolio_refresh(
            spark, source.data_dir, source.state_dir
        )
        return collect_sorted_rows(
            portfolio_df, "project_code", "upload_id", "total_hours", "num_departments"
        )

    assert process_uploads(make_upload(b"", "resent")) == [
        ("GS1", None, 3, 2),
        ("GS2", None, 0, 0),
    ]
    newer_upload = make_upload(
        make_workbook(gs=[["GS3", "shop", 900, 100]]),
        "resent",
        "2024-10-05",
        upload_id=2,
    )
    older_upload = make_upload(
        make_workbook([make_sheet_entry("GS1", 50)]),
        "resent",
        "2024-10-04",
        upload_id=3,
    )
    assert (
        process_uploads(newer_upload)
        == process_uploads(older_upload, newer_upload)
        == [("GS1", None, 1, 1), ("GS3", 2, 4, 1)]
    )


def test_batch_metrics_scan_stored_projects_once(spark, tables, monkeypatch, capsys):
    resent_file = {"source_file": "resent"}
    register_rows = [
        ["GS1", "shop", 700, 100],
        [None, "lead", 1, 1],
        ["GS1", None, None, None],
    ]
    data_dir = tables(
        timesheet=[
            *[entry("GS1", 2, None, row_no=1)] * 2,
            entry("GS1", 8, **resent_file),
            entry(None, 1, **resent_file),
        ],
        gs_register=[
            make_project("GS1", 900, 100, **resent_file),
            make_project("GS2", 900, 100, **resent_file),
            make_project("GS1", 5, 1),
        ],
        workbooks=[
            make_upload(
                make_workbook([make_sheet_entry("GS1", 1)], register_rows), "resent"
            )
        ],
    )
    original_upsert = KeyedTable.upsert

    def explain_and_upsert(table, df, batch):
        if batch == "batch-0":
            df.explain("formatted")
        original_upsert(table, df, batch)

    monkeypatch.setattr(KeyedTable, "upsert", explain_and_upsert)
    portfolio_df = streams.stream_portfolio_refresh(spark, data_dir)
    assert Counter(
        collect_sorted_rows(
            portfolio_df, "project_code", "upload_id", "contract_price", "total_hours"
        )
    ) == Counter([("GS1", None, 5, 5), ("GS1", 1, 700, 5), ("GS1", 1, 0, 5)])
    assert capsys.readouterr().out.count("/portfolio/projects/") == 1


def test_rows_read_per_batch_stay_constant_across_reuploads(
    spark, tables, tmp_path, monkeypatch
):
    other_projects = [
        make_project(f"GS{code}", 900, 100, source_file=f"office {code}")
        for code in range(10, 110)
    ]
    source = FileStreamSource(tmp_path, tables(gs_register=other_projects), "workbooks")
    rows_read = []
    original_read = BucketedTable.read

    def spy_read(table, buckets=None):
        if buckets is not None:
            rows_read[-1].append(original_read(table, buckets).count())
        return original_read(table, buckets)

    monkeypatch.setattr(BucketedTable, "read", spy_read)
    for version in range(1, 5):
        content = make_workbook(
            [make_sheet_entry("GS1", version)], [["GS1", "shop", 900, 100]]
        )
        source.deliver(
            to_arrow_table("workbooks", [make_upload(content, upload_id=version)])
        )
        rows_read.append([])
        portfolio_df = streams.stream_portfolio_refresh(
            spark, source.data_dir, source.state_dir
        )
    assert collect_sorted_rows(
        portfolio_df.filter("project_code = 'GS1'"), "upload_id", "total_hours"
    ) == [(4, 4)]
    _, second_count, third_count, fourth_count = map(sum, rows_read)
    assert second_count == third_count == fourth_count < len(other_projects) / 2
