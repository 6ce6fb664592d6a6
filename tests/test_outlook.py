"""Tests for peer benchmarks against pairwise comparison, and for cost forecasts against actuals."""

import math
import random
import re
from datetime import date, timedelta

import pytest

from marginbook.queries import outlook
from marginbook.sources.versions import get_current_version_path
from tests.builders import entry, make_project
from tests.compare import assert_same_rows, collect_sorted_rows, run_spec


def test_peer_benchmark_matches_hand_computed_values(spark, tables):
    hours = {
        "GS1": 10,
        "GS2": 8,
        "GS3": 12,
        "GS4": 12,
        "GS5": 50,
        "GS6": 10,
        "GS7": 1e-7,
        "ISS1": 10,
    }
    prices = [
        ("GS4", 1400),
        ("GS1", 3000),
        ("GS1", 9000),
        ("GS2", 1700),
        ("GS3", 9999),
        ("GS5", 1),
        ("GS6", None),
    ]
    data_dir = tables(
        timesheet=[entry(*code_and_hours) for code_and_hours in hours.items()],
        gs_register=[
            make_project(code, price, 100) for code, price in [*prices, ("GS7", 5)]
        ],
        iss_register=[make_project("ISS1", 500, 100)],
    )
    benchmark_df = outlook.project_peer_benchmark(spark, data_dir, peers=2)
    rows = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            benchmark_df, "project_code", "row_no", *benchmark_df.columns[8:]
        )
    }
    assert {code for code, _ in rows} == set(hours) - {"GS6", "GS7"}
    margin = (100 / 14 + 800 / 17) / 2
    efficiency = (100 / 12 + 100) / 2
    assert rows["GS1", 2] == pytest.approx(
        (2, 2, 1550, margin, efficiency, 1900 - 10 * efficiency)
    )
    assert rows["ISS1", 1] == (0, *[None] * 5)


def test_project_pairs_are_not_shuffled(spark, awkward, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    outlook.project_peer_benchmark(spark, awkward).explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(Input .*)", capsys.readouterr().out, re.MULTILINE
    )
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if "distance#" in columns
    ]


def test_forecast_beats_both_baselines_and_saves_error_metrics(spark, sample, tmp_path):
    forecasts = collect_sorted_rows(
        outlook.project_cost_forecast(spark, sample, output_dir=str(tmp_path))
    )
    costs_by_code = {}
    for code, day, cost in collect_sorted_rows(
        run_spec("costed_entries", sample), "project_code", "received_on", "labor_cost"
    ):
        costs_by_code.setdefault(code, []).append((str(day), cost))
    budgets = dict(collect_sorted_rows(run_spec("labor_budgets", sample)))
    registered_codes = set(
        run_spec("register_load", sample)["project_code"].to_pylist()
    )
    date_ranges = (
        ("2000", "2024-06-30"),
        ("2024-04-01", "2024-06-30"),
        ("2024-07-01", "2024-09-30"),
    )
    expected = [
        (
            code,
            *(
                math.fsum(cost for day, cost in dated_costs if start <= day <= end)
                for start, end in date_ranges
            ),
        )
        for code, dated_costs in costs_by_code.items()
        if code in registered_codes and min(dated_costs)[0] <= "2024-06-30"
    ]
    assert_same_rows([row[:4] for row in forecasts], expected)
    for code, cost_to_date, _, _, forecast, profit in forecasts:
        assert 0 <= forecast < math.inf
        assert profit == (
            pytest.approx(budgets[code] - cost_to_date - forecast)
            if code in budgets
            else None
        )

    version_dir = get_current_version_path(spark, str(tmp_path / "as_of=2024-06-30"))
    errors = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{version_dir}/tables/forecast_errors"),
            "predictor",
            "mean_absolute_error",
        )
    )
    assert errors["forecast"] == pytest.approx(
        sum(abs(row[3] - row[4]) for row in forecasts) / len(forecasts)
    )
    assert errors["forecast"] < min(errors["zero"], errors["recent_cost"])


def test_forecast_distinguishes_ongoing_from_short_projects_without_data_leakage(
    spark, tables
):
    def make_weekly_entries(code: str, weeks: range, hours: float) -> list[dict]:
        return [
            entry(code, hours, received=str(date(2023, 1, 1) + timedelta(weeks=week)))
            for week in weeks
        ]

    past_entries = [
        row
        for code in range(4)
        for row in make_weekly_entries(f"GS{code}", range(53), 10)
    ]
    past_entries += [
        row
        for start in range(51)
        for row in make_weekly_entries(f"ISS{start}", range(start, start + 2), 30)
    ]
    register = [
        make_project(code, 1e6, 1)
        for code in sorted({row["project_text"] for row in past_entries})
    ]
    future_outliers = [
        entry("GS0", "1e300", received="2024-01-01"),
        *make_weekly_entries("ISS50", range(53, 70), 99),
    ]
    past_only_df, with_future_df = (
        outlook.project_cost_forecast(
            spark, tables(timesheet=entries, gs_register=register), date(2023, 12, 31)
        )
        for entries in (past_entries, past_entries + future_outliers)
    )
    forecasts = dict(collect_sorted_rows(past_only_df, "project_code", "forecast_cost"))
    assert forecasts == dict(
        collect_sorted_rows(with_future_df, "project_code", "forecast_cost")
    )
    assert (
        forecasts["GS0"] == pytest.approx(13_000, rel=0.1)
        and forecasts["ISS50"] == forecasts["ISS3"] == 0
    )


def test_forecast_falls_back_to_recent_cost_without_training_data(spark, tables, empty):
    data_dir = tables(
        timesheet=[
            entry("GS1", 2, received="2024-06-30T23:59:59"),
            entry("GS2", -2, received="2024-06-30"),
        ],
        gs_register=[
            make_project("GS1", None, 1),
            make_project("GS1", 900, 100),
            make_project("GS2", 5, None),
        ],
    )
    assert collect_sorted_rows(outlook.project_cost_forecast(spark, data_dir)) == [
        ("GS1", 200, 200, 0, 200, 400),
        ("GS2", -200, -200, 0, 0, None),
    ]
    assert outlook.project_cost_forecast(spark, empty).isEmpty()
