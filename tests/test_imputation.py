"""Tests for imputation against a row-by-row reference, and for the price models on held-out projects."""

from statistics import mean, median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit, rand

from marginbook.operators.group_forests import predict_within_groups
from marginbook.operators.imputation import impute_financials
from marginbook.operators.price_model import FEATURES, fit_price_model, predict_prices
from marginbook.queries import imputation
from marginbook.settings import ForestSettings, Settings
from marginbook.sources.versions import get_current_version_path
from tests.builders import (
    entry,
    make_project,
    make_sheet_entry,
    make_upload,
    make_workbook,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def make_complete_projects(count: int) -> list[dict]:
    return [make_project(f"ISS{i}", 1000 + i, 0.8 * (1000 + i)) for i in range(count)]


@pytest.mark.parametrize(
    "complete, missing, method",
    [(0, 1, "median"), (10, 1, "median"), (11, 1, "forest"), (11, 0, "none")],
)
def test_imputation_method_depends_on_complete_project_count(
    spark, tables, complete, missing, method
):
    data_dir = tables(
        iss_register=make_complete_projects(complete),
        gs_register=[make_project("GS1", None, "n/a")] * missing,
    )
    imputed_rows = imputation.impute_financials(spark, data_dir).collect()
    assert {row.method for row in imputed_rows} == {method}
    assert all(row.contract_price > 0 and row.purchase_cost > 0 for row in imputed_rows)
    assert imputation.impute_price_forest(spark, data_dir).count() == (
        method == "forest"
    )
    if not complete:
        assert (imputed_rows[0].contract_price, imputed_rows[0].purchase_cost) == (
            1_000_000,
            800_000,
        )


@pytest.mark.parametrize(
    "writeback, first", [("code", (200, 160, True)), ("row", (100, 70, False))]
)
def test_writeback_by_code_overwrites_recorded_amounts(spark, tables, writeback, first):
    data_dir = tables(
        iss_register=make_complete_projects(11),
        gs_register=[
            make_project("X", 100, 70),
            make_project("Y", 100, 90),
            make_project("X", 200, 0),
        ],
    )
    imputed_df = impute_financials(
        imputation.project_features(spark, data_dir), Settings(writeback=writeback)
    )
    amounts = collect_sorted_rows(
        imputed_df.filter("project_code = 'X'"),
        "row_no",
        "contract_price",
        "purchase_cost",
        "cost_imputed",
    )
    assert_same_rows(amounts, [(1, *first), (3, 200, 160, True)])


def test_cost_ratio_increases_with_team_size_up_to_cap(spark, tables):
    data_dir = tables(
        iss_register=make_complete_projects(1),
        gs_register=[make_project("GS2", 1000, 0), make_project("GS20", 1000, 0)],
        timesheet=[
            entry(f"GS{size}", 1, f"crew {i}") for size in (2, 20) for i in range(size)
        ],
    )
    assert_same_rows(
        collect_sorted_rows(
            imputation.impute_purchase_cost(spark, data_dir), "estimated_cost"
        ),
        [(832.0,), (950.0,)],
    )


def test_forest_is_independent_of_partitioning_and_row_order(spark, sample):
    features_df = imputation.project_features(spark, sample)
    repartitioned_dfs = [
        features_df.repartition(1),
        features_df.repartition(13).sortWithinPartitions(rand(1)),
    ]
    first_model, second_model = (
        fit_price_model(df.filter("is_complete"), rows_per_task=400)
        for df in repartitioned_dfs
    )
    assert collect_sorted_rows(
        predict_prices(first_model, features_df)
    ) == collect_sorted_rows(predict_prices(second_model, features_df))


def test_forest_distinguishes_similar_workloads(spark, tables):
    prices = {1010: 100_000, 1050: 900_000}
    projects = [(f"ISS{hours}-{i}", hours, i) for hours in prices for i in range(101)]
    data_dir = tables(
        timesheet=[entry(code, hours) for code, hours, _ in projects],
        iss_register=[
            make_project(code, prices[hours] if i else None, 1)
            for code, hours, i in projects
        ],
    )
    assert_same_rows(
        collect_sorted_rows(
            imputation.impute_price_forest(spark, data_dir),
            "total_hours",
            "predicted_price",
        ),
        prices.items(),
    )


def test_skips_folds_with_too_few_training_rows(spark, tables, empty):
    data_dir = tables(iss_register=make_complete_projects(13))
    assert collect_sorted_rows(
        imputation.price_model_evaluation(spark, data_dir), "fold", "train_rows"
    ) == [(0, 11), (4, 11)]
    assert imputation.price_model_evaluation(spark, empty).isEmpty()


def test_saved_and_in_memory_models_score_uploads_identically(spark, tables, tmp_path):
    uploads = [
        make_upload(
            make_workbook(
                [make_sheet_entry("ISS1", hours)],
                iss=[["ISS1", "a", 0, 1], ["ISS2", "b", 5, 1], [None, "c", 0, 1]],
            )
        )
        for hours in (2, 38)
    ]
    training_tables = {
        "iss_register": [make_project(f"ISS{i}", 100 * i, 1) for i in range(1, 40)],
        "timesheet": [entry(f"ISS{i}", i) for i in range(1, 40)],
    }
    data_dir = tables(workbooks=uploads, **training_tables)
    scored_df = imputation.price_model_scoring(spark, data_dir, str(tmp_path))

    (*small_project, low_price), (*large_project, high_price) = collect_sorted_rows(
        scored_df
    )
    assert (small_project, large_project) == (
        [1, "ISS", 1, "ISS1", 2, 1, 1],
        [2, "ISS", 1, "ISS1", 38, 1, 1],
    )
    assert 100 <= low_price < 500 and 3500 < high_price <= 3900
    unscored_df = scored_df.drop("predicted_price").withColumn("is_gs", lit(0))
    saved_model = PipelineModel.load(
        f"{get_current_version_path(spark, str(tmp_path))}/price_model"
    )
    for model in (
        saved_model,
        fit_price_model(imputation.project_features(spark, data_dir)),
    ):
        assert collect_sorted_rows(
            model.transform(unscored_df).drop("is_gs")
        ) == collect_sorted_rows(scored_df)
    assert imputation.price_model_scoring(spark, tables(workbooks=uploads)).isEmpty()


def make_group_features(
    group: int, hours: np.ndarray, is_gs: np.ndarray, prices: np.ndarray
) -> pa.Table:
    constant_columns = {
        "group": group,
        "project_type": "GS",
        "source_file": "book.xlsx",
        "num_departments": 1,
    }
    return pa.table(
        {name: [value] * len(hours) for name, value in constant_columns.items()}
        | {
            "row_no": np.arange(len(hours)),
            "total_hours": hours,
            "num_tasks": (hours * 1e6).astype(int) % 7,
        }
        | {"is_gs": is_gs, "contract_price": prices, "is_complete": prices > 0}
    )


def test_each_forest_trains_only_on_its_own_group(spark):
    rng = np.random.default_rng(1)
    hours = rng.uniform(0, 100, 900)
    is_gs = rng.integers(0, 2, 900)
    prices = 1000 + 50 * hours * (1 + is_gs) + rng.normal(0, 100, 900)
    signal_group = make_group_features(1, hours, is_gs, prices * (np.arange(900) < 700))
    constant_feature_group = make_group_features(
        2,
        np.r_[np.zeros(21), 9],
        np.zeros(22, int),
        np.r_[np.arange(100.0, 300.0, 10), 0, 0],
    )
    extreme_price_group = make_group_features(
        3, hours[:12], is_gs[:12], np.r_[np.full(11, 1e308), 0]
    )

    def predict(*groups: pa.Table) -> list[tuple]:
        features_df = spark.createDataFrame(pa.concat_tables(groups))
        return collect_sorted_rows(
            predict_within_groups(features_df, ["group"], ForestSettings()),
            "group",
            "row_no",
            "predicted_price",
        )

    *signal_rows, in_range_row, out_of_range_row, extreme_row = predict(
        signal_group, constant_feature_group, extreme_price_group
    )
    errors = np.array([price for _, _, price in signal_rows]) - prices[700:]
    assert (
        np.abs(errors).mean()
        < 0.08 * np.abs(np.median(prices[:700]) - prices[700:]).mean()
    )
    assert (
        in_range_row[2] == out_of_range_row[2] == pytest.approx(195, rel=0.03)
        and extreme_row[2] == 1e308
    )
    assert_same_rows(predict(signal_group.take(rng.permutation(900))), signal_rows)


def random_groups(*sizes: int) -> pa.Table:
    """Generate groups with many tied feature values and a missing price for every fifth project."""
    randint = np.random.default_rng(4).integers
    return pa.concat_tables(
        make_group_features(
            group,
            randint(0, 30, size) / 2,
            randint(0, 2, size),
            randint(1, 10**6, size) * (np.arange(size) % 5.0),
        )
        for group, size in enumerate(sizes)
    )


def test_small_groups_do_not_materialize_per_tree_rows_or_per_level_tables(
    spark, interim_sizes
):
    predictions_df = predict_within_groups(
        spark.createDataFrame(random_groups(15, 20, 25)), ["group"], ForestSettings()
    )
    assert predictions_df.filter("predicted_price > 0").count() == 12
    assert interim_sizes == [60, 12]


def test_single_task_and_distributed_forests_match(spark, monkeypatch):
    features_df = spark.createDataFrame(random_groups(2, 15, 40, 1500))

    def predict(small_group_rows: int) -> list[tuple]:
        monkeypatch.setattr(
            "marginbook.operators.group_forests.SMALL_GROUP_ROWS", small_group_rows
        )
        predictions_df = predict_within_groups(features_df, ["group"], ForestSettings())
        return collect_sorted_rows(predictions_df, "group", "row_no", "predicted_price")

    distributed_predictions = predict(0)
    assert len(distributed_predictions) == 312
    assert_same_rows(predict(1500), distributed_predictions)
    assert_same_rows(predict(15), distributed_predictions)
