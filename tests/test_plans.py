"""Tests for the query plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest

from marginbook.plans.books import Books
from marginbook.queries import charts, costing, departments, history, portfolio
from marginbook.sources.scratch import interim_tables, materialize, get_checkpoint_dir
from marginbook.sources.tables import read_table
from tests.builders import entry, make_project, make_snapshot
from tests.compare import assert_matches_spec, collect_sorted_rows

# Matches the initial (pre-execution) plan of a query or subquery in explain() output.
INITIAL_PLAN = re.compile(
    r"^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n)*", re.MULTILINE
)
# Makes a few thousand rows behave like a table that is too large to broadcast or to join in one task.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return INITIAL_PLAN.sub("", capsys.readouterr().out)

    return get_final_plan


@pytest.mark.parametrize(
    "query, unused",
    [
        (charts.weekly_hours, "project_text"),
        (departments.rank_by_hours, "project_text"),
        (departments.rank_by_hourly_cost, "project_text"),
        (departments.departments_by_labor_cost, "project_text"),
        (departments.department_hours_share, "project_text"),
        (portfolio.labor_cost_share, "row_no"),
        (portfolio.financial_highlights, "row_no"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_unused_code_and_color_columns_are_pruned(
    spark, awkward, final_plan, query, unused
):
    assert f"{unused}#" not in final_plan(query(spark, awkward))


def test_incremental_merge_pushes_down_received_at_filter(
    spark, awkward, capsys, monkeypatch, tmp_path
):
    for name in ("timesheet", "salaries"):
        read_table(spark, awkward, name).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    job_dirs = {"source": str(tmp_path), "output_dir": str(tmp_path / "store")}
    costing.workload_incremental_merge(spark, **job_dirs)
    monkeypatch.setattr(
        "marginbook.plans.incremental.materialize", lambda df, **_: df.explain() or df
    )
    costing.workload_incremental_merge(spark, **job_dirs)
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThan\(received_at", capsys.readouterr().out
    )


def test_top_n_limits_are_applied_before_shuffle(spark, awkward, final_plan):
    assert "TakeOrderedAndProject" in final_plan(
        portfolio.top_by_profit(spark, awkward)
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        final_plan(departments.department_top_projects(spark, awkward)),
    )


def test_period_filter_is_pushed_down_to_scan(spark, awkward, final_plan):
    plan = final_plan(history.period_summary(spark, awkward))
    assert (
        "GreaterThanOrEqual(report_date,2024-09-01)" in plan
        and "project_name" not in plan
    )


@pytest.mark.parametrize(
    "limit, join", [(1_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_salary_broadcast_depends_on_measured_size(
    spark, awkward, configure, final_plan, monkeypatch, limit, join
):
    configure(LARGE_DATA_CONF)
    monkeypatch.setattr("marginbook.operators.costing.BROADCAST_BYTES", limit)
    costed_df = costing.costed_timesheet(spark, awkward)
    assert join in final_plan(costed_df)
    assert_matches_spec(costed_df, "costed_timesheet", awkward)


@pytest.mark.parametrize(
    "limit, join", [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_color_broadcast_depends_on_row_count_not_file_size(
    spark, tables, final_plan, monkeypatch, limit, join
):
    data_dir = tables(
        gs_register=[make_project(f"GS{i}", 9, 1) for i in range(4)],
        row_colors=[{"color": color} for color in ("Green", "Yellow", "Orange")],
    )
    monkeypatch.setattr("marginbook.operators.joins.BROADCAST_ROWS", limit)
    projects_df = Books(spark, data_dir).gs_projects
    assert f"{join} [source_file" in final_plan(projects_df)
    assert collect_sorted_rows(projects_df, "row_no", "status") == [
        (1, "Success"),
        (2, "Fail"),
        (3, "Unknown"),
        (4, "Unknown"),
    ]


def test_history_import_limits_rows_per_task(spark, tables, monkeypatch, tmp_path):
    row_count = 50 * max(8, spark.sparkContext.defaultParallelism)
    data_dir = tables(
        project_snapshots=[
            make_snapshot(f"GS{i}", "2024-09-30") for i in range(row_count)
        ]
    )
    monkeypatch.setattr("marginbook.operators.joins.ROWS_PER_RANGE", 20)
    snapshots_df = (
        Books(spark, data_dir)
        .working_history(str(tmp_path), ["project_snapshots"])
        .projects.read()
    )
    rows_per_file_df = (
        snapshots_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(size for _, size in rows_per_file_df.collect()) <= 20
    assert collect_sorted_rows(snapshots_df) == collect_sorted_rows(
        read_table(spark, data_dir, "project_snapshots")
    )


def test_materialize_writes_to_session_checkpoint_dir(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_interim_tables_are_deleted_on_context_exit(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    with interim_tables(spark) as materialize_interim:
        result_df = materialize(materialize_interim(spark.range(0, 3, 1, 1)))
        assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert len(list(tmp_path.rglob("*.parquet"))) == 1 and result_df.count() == 3


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
