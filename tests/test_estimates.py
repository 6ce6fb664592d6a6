"""Tests that sketches, stratified sampling and robust regression stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from marginbook.functions.dates import Period
from marginbook.operators.charts import stratified_sample
from marginbook.operators.sketches import busiest_projects, estimate_distinct_projects
from marginbook.plans.books import Books
from marginbook.queries import charts, estimates
from marginbook.settings import REGISTER_ORDER
from marginbook.sources.versions import get_current_version_path
from tests.builders import entry, make_project, make_snapshot, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_spec
from tests.plain import position

DATASETS = ["sample", "awkward", "wide", "empty"]


@pytest.fixture(scope="module")
def wide(tmp_path_factory):
    """Build a dataset with a few heavy hitters and more distinct codes than any sketch can track exactly."""
    rng = np.random.default_rng(4)
    codes = rng.permutation(
        np.concatenate([np.arange(60_000), rng.zipf(1.3, 30_000) % 5_000])
    )
    report_dates = [
        str(date(2024, 1, 1) + timedelta(offset)) for offset in (0, 30, 31, 89, 90)
    ]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        timesheet=[
            entry(f"ISS{code}", 1 + code % 7, f"crew {code % 2}", f"7/{1 + code % 3}")
            for code in codes
        ],
        iss_register=[
            make_project(f"ISS{code}", round(price), 500)
            for code, price in enumerate(rng.lognormal(9, 1, 60_000))
        ],
        project_snapshots=[
            make_snapshot(f"ISS{code}", report_dates[index % 5])
            for index, code in enumerate(codes)
        ],
    )


def is_within_tolerance(estimate: int, codes: list[str]) -> bool:
    return abs(estimate - len(set(codes))) <= max(3, 0.05 * len(set(codes)))


@pytest.mark.parametrize("data", DATASETS)
def test_approx_active_projects(spark, request, data):
    data_dir = request.getfixturevalue(data)
    codes_by_group = defaultdict(list)
    for department, week, code in collect_sorted_rows(
        run_spec("timesheet_load", data_dir), "department", "week", "project_code"
    ):
        if None not in (department, week, code):
            codes_by_group["department_week", department, week].append(code)
            codes_by_group["department", department, None].append(code)
            codes_by_group["week", None, week].append(code)
            codes_by_group["all", None, None].append(code)
    result = collect_sorted_rows(estimates.approx_active_projects(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in result],
        [(*group, len(codes)) for group, codes in codes_by_group.items()],
    )
    assert all(is_within_tolerance(row[4], codes_by_group[row[:3]]) for row in result)


@pytest.mark.parametrize("data", DATASETS)
def test_approx_busiest_projects(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = Counter(
        run_spec("timesheet_load", data_dir)["project_code"].drop_null().to_pylist()
    )
    total = counts.total()
    result = collect_sorted_rows(estimates.approx_busiest_projects(spark, data_dir))
    assert {code for code, count in counts.items() if count > 0.001 * total} <= {
        row[0] for row in result
    }
    for code, estimate, coded_entries in result:
        assert (
            coded_entries == total
            and abs(estimate - counts[code]) <= 0.0005 * total <= counts[code]
        )


def test_busiest_projects_when_codes_and_partitions_exceed_sketch_capacity(spark):
    case_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 900 = 1 THEN 'warm' WHEN id % 2100 = 2 THEN 'cool'"
    entries_df = spark.range(0, 630_000, 1, 300).selectExpr(
        f"{case_expr} ELSE string(id) END AS project_code"
    )
    estimated_counts = dict(
        collect_sorted_rows(
            busiest_projects(entries_df), "project_code", "estimated_entries"
        )
    )
    assert estimated_counts == pytest.approx(
        {"hot": 210_000, "warm": 700}, abs=0.0005 * 630_000
    )


@pytest.mark.parametrize("data", DATASETS)
def test_approx_period_projects(spark, request, data):
    data_dir = request.getfixturevalue(data)
    snapshots = collect_sorted_rows(
        Books(spark, data_dir).table("project_snapshots"), "report_date", "project_code"
    )
    result = collect_sorted_rows(estimates.approx_period_projects(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        Counter(day for day, _ in snapshots).items()
    )
    for end, _, *estimated_counts in result:
        for estimate, start in zip(
            estimated_counts, (end, end.replace(day=1), end - timedelta(89))
        ):
            assert is_within_tolerance(
                estimate, [code for day, code in snapshots if start <= day <= end]
            )


def test_stored_sketches_estimate_distinct_projects_for_any_date_range(
    spark, sample, tmp_path
):
    estimates.approx_period_projects(spark, sample, str(tmp_path))
    sketches_df = spark.read.parquet(
        f"{get_current_version_path(spark, str(tmp_path))}/daily_sketches"
    )
    snapshots = collect_sorted_rows(
        Books(spark, sample).table("project_snapshots"), "report_date", "project_code"
    )
    for period in Period(date(2024, 4, 17), date(2024, 8, 3)), Period(
        date(2020, 1, 1), date(2020, 1, 2)
    ):
        (estimate,) = estimate_distinct_projects(sketches_df, period).first()
        assert is_within_tolerance(
            estimate,
            [code for day, code in snapshots if period.start <= day <= period.end],
        )


def group_by_stratum(projects) -> dict[tuple, dict]:
    strata = defaultdict(dict)
    for row in projects.to_pylist():
        strata[row["project_type"], row["status"]][position(row)] = row
    return strata


def test_stratified_sample_is_independent_of_input_order(spark, sample):
    projects_df = Books(spark, sample).projects()
    sample_df, repartitioned_sample_df = (
        stratified_sample(df, 20) for df in (projects_df, projects_df.repartition(11))
    )
    assert collect_sorted_rows(sample_df, *REGISTER_ORDER) == collect_sorted_rows(
        repartitioned_sample_df, *REGISTER_ORDER
    )


def huber_loss(residuals: np.ndarray, threshold: float) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= threshold,
        abs_residuals**2 / 2,
        threshold * (abs_residuals - threshold / 2),
    ).mean()


def minimize_convex(objective, low: float, high: float) -> float:
    for _ in range(80):
        left = low + 0.45 * (high - low)
        right = high - 0.45 * (high - low)
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Build a four-project dataset with one outlier in hours and another in profit."""
    price_by_hours = {1: 1e9, 2: 900, 3: 2_000, 5e6: 7e8}
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        timesheet=[
            entry(f"GS{index}", hours) for index, hours in enumerate(price_by_hours)
        ],
        gs_register=[
            make_project(f"GS{index}", price, 1)
            for index, price in enumerate(price_by_hours.values())
        ],
    )


@pytest.mark.parametrize(
    "hours, expected",
    [([1, 2], []), ([2, 2, 2], []), ([1, 2, 3], [(3, 0, 0, -100, 0)])],
)
def test_robust_regression_handles_degenerate_inputs(spark, tables, hours, expected):
    data_dir = tables(
        timesheet=[entry(f"GS{index}", value) for index, value in enumerate(hours)],
        gs_register=[make_project(f"GS{index}", 0, 0) for index in range(len(hours))],
    )
    assert (
        collect_sorted_rows(charts.robust_efficiency_trend(spark, data_dir)) == expected
    )
