"""Tests that the history catalog tables expose all committed writes and no uncommitted data."""

import json
import uuid
from datetime import date

import pytest

from marginbook.functions.dates import Period
from marginbook.plans.books import Books
from marginbook.queries import history
from marginbook.queries.common import CLOSING_DATE
from marginbook.sources import files
from marginbook.sources.catalog import CatalogTable
from marginbook.sources.history import History
from marginbook.sources.versions import new_version
from tests.builders import entry, make_project, read_text, make_snapshot
from tests.compare import collect_sorted_rows
from tests.stops import stopped_at

EXISTING_PRICES = [("2024-08-31", 7), ("2024-09-30", 7)]


@pytest.fixture
def data(tables):
    return tables(
        timesheet=[entry("GS1", 1)],
        gs_register=[make_project("GS1", 300, 100)],
        project_snapshots=[
            make_snapshot("GS1", day, contract_price=price)
            for day, price in EXISTING_PRICES
        ],
        report_log=[
            {"report_type": "undated"},
            {"report_type": "weekly", "report_date": CLOSING_DATE},
        ],
    )


@pytest.fixture
def namespace():
    return f"firm_{uuid.uuid4().hex}"


def read_prices(spark, namespace: str) -> list[tuple]:
    return collect_sorted_rows(
        spark.sql(
            f"SELECT string(report_date), contract_price FROM {namespace}.project_snapshots"
        )
    )


def test_sql_reads_new_commits_but_not_interrupted_or_replaced_writes(
    spark, data, namespace, tmp_path
):
    history_dir = str(tmp_path / "the firm's 100% $history")
    history.snapshot_tables(spark, data, history_dir, namespace.upper())
    assert {
        table.name: table.tableType for table in spark.catalog.listTables(namespace)
    } == dict.fromkeys(
        ("project_snapshots", "department_snapshots", "report_log"), "EXTERNAL"
    )
    assert collect_sorted_rows(
        spark.table(f"{namespace}.report_log"), "report_date"
    ) == [(CLOSING_DATE,), (None,)]

    for write in (history.project_snapshot_append, history.snapshot_rerun_replace):
        with stopped_at("project_snapshots/"):
            write(spark, data, history_dir=history_dir)
    assert read_prices(spark, namespace) == EXISTING_PRICES
    history.portfolio_history_job(spark, data, history_dir=history_dir)
    assert read_prices(spark, namespace) == [*EXISTING_PRICES, ("2024-09-30", 300)]
    history.snapshot_rerun_replace(spark, data, history_dir=history_dir)
    assert read_prices(spark, namespace) == [("2024-08-31", 7), ("2024-09-30", 300)]


def test_overwriting_with_empty_data_removes_date_partition(
    spark, data, empty, namespace, tmp_path
):
    history.snapshot_tables(spark, data, str(tmp_path), namespace)
    history.snapshot_rerun_replace(spark, empty, history_dir=str(tmp_path))
    assert read_prices(spark, namespace) == EXISTING_PRICES[:1]
    assert History(spark, str(tmp_path)).projects.dates() == {date(2024, 8, 31)}


def test_empty_or_stale_catalog_is_synced_from_storage(
    spark, data, namespace, tmp_path, monkeypatch
):
    history.snapshot_tables(spark, data, str(tmp_path), namespace)
    with monkeypatch.context() as other_session_patch:
        other_session_patch.setattr(CatalogTable, "publish", lambda *_: None)
        History(spark, str(tmp_path)).projects.replace(
            Books(spark, data).financials(), CLOSING_DATE
        )
    assert read_prices(spark, namespace) == EXISTING_PRICES
    for _ in range(2):
        History.open(spark.newSession(), str(tmp_path))
        assert read_prices(spark, namespace) == [("2024-08-31", 7), ("2024-09-30", 300)]
        spark.sql(f"DROP DATABASE {namespace} CASCADE")


def test_recreated_history_replaces_old_catalog_entries(
    spark, data, tables, namespace, tmp_path
):
    history.snapshot_tables(spark, data, str(tmp_path / "history"), namespace)
    (tmp_path / "history").rename(tmp_path / "archived")
    new_data_dir = tables(
        project_snapshots=[make_snapshot("GS2", "2023-01-31", contract_price=9)]
    )
    history.snapshot_tables(spark, new_data_dir, str(tmp_path / "history"), namespace)
    assert read_prices(spark, namespace) == [("2023-01-31", 9)]


def test_single_date_read_does_not_list_other_partitions(
    spark, tables, namespace, tmp_path, monkeypatch
):
    data_dir = tables(
        project_snapshots=[
            make_snapshot("GS1", f"2024-09-{day:02}") for day in range(1, 31)
        ]
    )
    history.snapshot_tables(spark, data_dir, str(tmp_path), namespace)
    listed_dirs = []
    original_children = files.children
    monkeypatch.setattr(
        files,
        "children",
        lambda spark, path: listed_dirs.append(path) or original_children(spark, path),
    )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )

    initial_count = files_discovered.getCount()
    assert (
        History(spark, str(tmp_path))
        .projects.read(Period(CLOSING_DATE, CLOSING_DATE))
        .count()
        == 1
    )
    assert (
        spark.sql(
            f"FROM {namespace}.project_snapshots SELECT * WHERE report_date = '2024-09-02'"
        ).count()
        == 1
    )
    assert files_discovered.getCount() - initial_count == 2
    assert not [path for path in listed_dirs if "version=" in path]


def test_rejects_conflicting_tables_invalid_namespaces_and_unsupported_layouts(
    spark, data, namespace, tmp_path
):
    history.snapshot_tables(spark, data, str(tmp_path / "first"), namespace)
    with pytest.raises(ValueError, match="other data"):
        History(spark, str(tmp_path / "second"), namespace)
    with pytest.raises(ValueError, match="letters, digits"):
        History(spark, str(tmp_path / "second"), "a`b")
    assert read_prices(spark, namespace) == EXISTING_PRICES

    with new_version(spark, str(tmp_path / "monthly/project_snapshots")) as version_dir:
        files.make_folder(spark, f"{version_dir}/report_month=2024-09-01")
    with pytest.raises(ValueError, match="not partitioned by date"):
        History(spark, str(tmp_path / "monthly")).projects.read()
