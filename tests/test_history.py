"""Tests for history tables: atomic batches, idempotent reruns, backfill, the report log and the database copy."""

import json
from datetime import date
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marginbook.functions.dates import Period
from marginbook.operators import timeline
from marginbook.plans.backfill import backfill_snapshots, month_ends
from marginbook.plans.books import Books, Inputs
from marginbook.queries import costing, history, streams
from marginbook.queries.common import CLOSING_DATE, CLOSING_MONTH
from marginbook.sources.buckets import BUCKETS_SETTING, KeyedTable, get_affected_buckets
from marginbook.sources.history import History
from marginbook.sources.tables import read_table
from marginbook.sources.versions import get_current_version_path
from tests.builders import entry, parse_utc_timestamp, make_project, make_snapshot
from tests.compare import assert_matches_spec, collect_sorted_rows, run_spec
from tests.stops import stopped_at


@pytest.fixture
def one_project(tables):
    return tables(
        timesheet=[entry("GS1", 1)],
        gs_register=[make_project("GS1", "299.996", 100)],
        project_snapshots=[
            make_snapshot("GS1", day, contract_price=7)
            for day in ("2024-08-31", "2024-09-01", "2024-09-30")
        ],
    )


def read_prices(spark, history_dir) -> list[tuple]:
    snapshots_df = History(spark, str(history_dir)).projects.read()
    return collect_sorted_rows(
        snapshots_df.select(col("report_date").cast("string"), "contract_price")
    )


def test_appending_twice_duplicates_rows(spark, one_project, tmp_path):
    for _ in range(2):
        result_df = history.project_snapshot_append(
            spark, one_project, history_dir=str(tmp_path)
        )
    existing_rows = [("2024-08-31", 7), ("2024-09-01", 7), ("2024-09-30", 7)]
    assert read_prices(spark, tmp_path) == existing_rows + [("2024-09-30", 300)] * 2
    assert collect_sorted_rows(
        result_df.dropna(subset="efficiency_score").distinct(), "efficiency_score"
    ) == [(Decimal("100.00"),)]


def test_replace_is_idempotent_and_atomic(spark, one_project, tmp_path):
    unchanged_rows = [("2024-08-31", 7), ("2024-09-01", 7)]
    with stopped_at("replace_"):
        history.snapshot_rerun_replace(spark, one_project, history_dir=str(tmp_path))
    assert read_prices(spark, tmp_path) == [*unchanged_rows, ("2024-09-30", 7)]
    for _ in range(2):
        history.snapshot_rerun_replace(spark, one_project, history_dir=str(tmp_path))
        assert read_prices(spark, tmp_path) == [*unchanged_rows, ("2024-09-30", 300)]
    history.project_snapshot_append(spark, one_project, history_dir=str(tmp_path))
    assert read_prices(spark, tmp_path) == [*unchanged_rows, *[("2024-09-30", 300)] * 2]


def test_decimal_overflow_appends_no_rows(spark, tables, tmp_path):
    data_dir = tables(
        timesheet=[entry("GS2", 0.5)],
        gs_register=[make_project("GS1", 5, 4), make_project("GS2", 1e9, 4)],
    )
    with pytest.raises(Exception, match="efficiency_score does not fit"):
        history.project_snapshot_append(spark, data_dir, history_dir=str(tmp_path))
    assert read_prices(spark, tmp_path) == []


def test_later_rows_get_higher_ids(spark, tables, tmp_path):
    data_dir = tables(
        project_snapshots=[make_snapshot("X", "2024-09-30", snapshot_id=2**60)],
        gs_register=[make_project("X", 1, 1), make_project("X", 2, 1)],
        iss_register=[make_project("X", 3, 1)],
    )
    history.project_snapshot_append(spark, data_dir, history_dir=str(tmp_path))
    snapshots_df = History(spark, str(tmp_path)).projects.read()
    assert [
        price
        for _, price in collect_sorted_rows(
            snapshots_df, "snapshot_id", "contract_price"
        )
    ] == [None, 1, 2, 3]
    assert timeline.as_of(snapshots_df, CLOSING_DATE).first().contract_price == 3


def test_ids_stay_unique_when_batch_count_exceeds_write_limit(
    spark, one_project, tmp_path
):
    books = Books(spark, one_project)
    snapshots = History(spark, str(tmp_path)).projects
    backfill_snapshots(
        books, snapshots, month_ends(Period(date(2023, 8, 1), CLOSING_DATE))
    )
    batch = snapshots.append(books.financials(), CLOSING_DATE)
    ids = collect_sorted_rows(snapshots.read(), "snapshot_id")
    assert len(set(ids)) == 15 and ids[-1:] == collect_sorted_rows(
        snapshots.read_batch(batch), "snapshot_id"
    )


def test_ids_increase_after_many_empty_batches(spark, one_project, empty, tmp_path):
    financials_df = Books(spark, one_project).financials()
    snapshots = History(spark, str(tmp_path)).projects
    snapshots.append(financials_df, CLOSING_DATE)
    backfill_snapshots(
        Books(spark, empty),
        snapshots,
        month_ends(Period(date(2023, 10, 1), CLOSING_DATE)),
    )
    snapshots.append(financials_df, CLOSING_DATE)
    assert collect_sorted_rows(snapshots.read(), "snapshot_id") == [(1,), (2,)]


def test_period_filter_prunes_date_partitions(spark, one_project, tmp_path):
    history.snapshot_tables(spark, one_project, str(tmp_path))
    (august_file,) = tmp_path.glob(
        "project_snapshots/*/report_date=2024-08-31/*.parquet"
    )
    august_file.write_bytes(b"made-up damage, which would fail any read of this file")
    assert History(spark, str(tmp_path)).projects.read(CLOSING_MONTH).count() == 2


def test_history_can_be_queried_in_sql(spark, one_project, tmp_path):
    history.project_snapshot_append(spark, one_project, history_dir=str(tmp_path))
    count_query = "SELECT (SELECT count(*) FROM project_snapshots), (SELECT count(*) FROM report_log);"
    assert History(spark, str(tmp_path)).sql(count_query).first() == (4, 0)


def test_interrupted_backfill_keeps_committed_dates(spark, awkward, tmp_path):
    snapshots = History(spark, str(tmp_path)).projects
    with stopped_at("backfill-2024-03-31"):
        history.snapshot_backfill(spark, awkward, history_dir=str(tmp_path))
    committed_rows = collect_sorted_rows(
        snapshots.read(), "report_date", "snapshot_id", "created_at"
    )
    assert committed_rows and date(2024, 3, 31) not in {
        row[0] for row in committed_rows
    }

    assert_matches_spec(
        history.snapshot_backfill(spark, awkward, history_dir=str(tmp_path)),
        "snapshot_backfill",
        awkward,
    )
    all_rows = collect_sorted_rows(
        snapshots.read(), "report_date", "snapshot_id", "created_at"
    )
    assert set(committed_rows) < set(all_rows) and len(
        {row[1] for row in all_rows}
    ) == len(all_rows)
    backfill_snapshots(Books(spark, awkward), snapshots, [CLOSING_DATE])
    assert snapshots.read().count() == len(all_rows)


def test_month_ends():
    assert month_ends(Period(date(2024, 1, 31), date(2024, 3, 30))) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_resumed_incremental_merge_counts_each_month_once(spark, awkward, tmp_path):
    with stopped_at("2024-09-01"):
        costing.workload_incremental_merge(spark, awkward, output_dir=str(tmp_path))
    for _ in range(2):
        merged_df = costing.workload_incremental_merge(
            spark, awkward, output_dir=str(tmp_path)
        )
        assert_matches_spec(merged_df, "workload_incremental_merge", awkward)
    with pytest.raises(ValueError, match="another cutoff"):
        costing.workload_incremental_merge(
            spark, awkward, date(2024, 8, 1), str(tmp_path)
        )


@pytest.mark.parametrize("first_run_ends", ["2024-09-15", "2024-05-10"])
def test_later_run_completes_partially_merged_month(
    spark, sample, tmp_path, first_run_ends
):
    entries = pq.read_table(f"{sample}/timesheet.parquet")
    (tmp_path / "salaries.parquet").symlink_to(f"{sample}/salaries.parquet")

    def write_and_merge(rows):
        pq.write_table(rows, tmp_path / "timesheet.parquet")
        return costing.workload_incremental_merge(
            spark, str(tmp_path), output_dir=str(tmp_path / "store")
        )

    write_and_merge(
        entries.filter(
            pc.less(entries["received_at"], parse_utc_timestamp(first_run_ends))
        )
    )
    assert_matches_spec(write_and_merge(entries), "workload_incremental_merge", sample)
    with pytest.raises(ValueError, match="but the input has"):
        write_and_merge(entries[1:])


def test_compaction_rewrites_only_updated_buckets(spark, configure, tmp_path):
    aggregations = [F.sum("value").alias("value")]
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"key": "bigint", "value": "bigint"},
        ["key"],
        aggregations,
        "key",
        rewrite_after=2,
    )
    increments_df = spark.range(200).selectExpr("id AS key", "1L AS value")
    for step, predicate in enumerate(
        ["true", "key = 5", "key = 5", "key = 5", "key = 6"]
    ):
        table.upsert(increments_df.filter(predicate), f"step {step}")
    assert dict(collect_sorted_rows(table.read())) == dict.fromkeys(range(200), 1) | {
        5: 4,
        6: 2,
    }
    (bucket,) = get_affected_buckets(increments_df.filter("key = 5"), "key")
    assert [path.name for path in tmp_path.glob("*/version=000006/bucket=*")] == [
        f"bucket={bucket}"
    ]
    assert (5, 4) in (bucket_rows := collect_sorted_rows(table.read([bucket]))) and len(
        bucket_rows
    ) < 25

    configure({BUCKETS_SETTING: "64"})
    with pytest.raises(ValueError, match="not written with 64 buckets"):
        KeyedTable(spark, str(tmp_path), {"key": "bigint"}, ["key"], bucket_by="key")


@pytest.mark.parametrize("stop", ["out/_finished", "output/_finished", "_runs/"])
def test_resumed_review_counts_new_rows_once_and_excludes_replaced_rows(
    spark, tables, tmp_path, stop
):
    loss_fields = {"status": "Fail", "contract_price": 10, "profit": -5}
    data_dir = tables(
        timesheet=[
            entry("GS1", 1, received="2024-09-30T23:59:59"),
            entry("GS1", 9, received="2024-10-01"),
        ],
        gs_register=[make_project("GS1", 500, 100)],
        project_snapshots=[
            *(
                make_snapshot("GS1", day, **loss_fields)
                for day in ("2024-08-01", "2024-08-31", "2024-09-29", "2024-09-30")
            ),
            make_snapshot("GS9", "2024-09-30", **loss_fields),
        ],
    )
    job_dirs = {
        "output_dir": str(tmp_path / "out"),
        "history_dir": str(tmp_path / "history"),
    }
    with stopped_at(stop):
        history.history_review_job(
            spark,
            data_dir,
            **job_dirs | ({} if "out/" in stop else {"output_dir": None}),
        )
    assert collect_sorted_rows(
        history.history_review_job(spark, data_dir, **job_dirs)
    ) == [
        (date(2024, 8, 1), 2, 1, 10, -5, 1, 0, 2, 0, 10),
        (date(2024, 9, 1), 2, 1, 500, 300, 1, 1, 1, 0, 5),
        (date(2024, 10, 1), 1, 1, 500, -600, 0, 0, 1, 1, 600),
    ]
    changes_df = spark.read.parquet(
        f"{get_current_version_path(spark, job_dirs['output_dir'])}/snapshot_changes"
    )
    assert collect_sorted_rows(changes_df, "project_code", "turned_to_loss") == [
        ("GS1", True)
    ]


def test_readers_raise_when_history_is_missing(spark, empty, tmp_path):
    for query in (
        history.snapshot_trends,
        history.period_report,
        streams.stream_history_alerts,
    ):
        with pytest.raises(FileNotFoundError, match="no history"):
            query(spark, Inputs(empty, history_dir=str(tmp_path)))
    with pytest.raises(FileNotFoundError, match="to watch"):
        streams.stream_history_alerts(spark, str(tmp_path))


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"key": "bigint", "value": "int"},
        ["key"],
        rewrite_after=2,
    )
    expected = {}
    for step in [0, 1, 2, 1, 3, 4, 0]:
        table.upsert(
            spark.range(step, step + 3).selectExpr(
                "nullif(id, 3) AS key", f"{step} AS value"
            ),
            f"step/{step}",
        )
        for key in range(step, step + 3):
            expected[key] = max(step, expected.get(key, 0))
        assert dict(collect_sorted_rows(table.read().fillna(3))) == expected
    assert (
        len({path.split("version=")[1][:6] for path in table.read().inputFiles()}) <= 2
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_report_log_appends_summary_row(spark, request, data):
    data_dir = request.getfixturevalue(data)
    log_df = history.report_log_append(spark, data_dir)
    existing_df = read_table(spark, data_dir, "report_log").drop("log_id", "created_at")
    assert collect_sorted_rows(
        log_df.filter("NOT appended").drop("appended")
    ) == collect_sorted_rows(existing_df)

    (appended_row,) = log_df.filter("appended").collect()
    assert appended_row[:3] == (
        "daily_summary",
        CLOSING_DATE,
        "reports/daily_summary.txt",
    )
    (summary,) = run_spec("period_summary", data_dir).to_pylist()
    summary["avg_profit_margin"] = summary.pop("mean_margin")
    assert json.loads(appended_row.summary) == pytest.approx(
        {name: float(value) for name, value in summary.items()}, rel=1e-12
    )


@pytest.mark.parametrize(
    "margins, printed",
    [([0.12, 0.13], "0.12%"), ([0.13, 0.14], "0.14%"), ([-0.12, -0.13], "-0.12%")],
)
def test_daily_margin_rounds_half_to_even(spark, tables, margins, printed):
    data_dir = tables(
        project_snapshots=[
            make_snapshot("GS1", "2024-09-01", profit_margin=margin)
            for margin in margins
        ]
    )
    assert collect_sorted_rows(history.daily_report(spark, data_dir))[4] == (
        5,
        f"Avg Profit Margin: {printed}",
    )
