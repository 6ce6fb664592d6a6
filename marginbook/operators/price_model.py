"""Train and cross-validate a random forest that predicts a project's price from its workload."""

import math
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
)

from marginbook.operators.joins import lookup_join
from marginbook.operators.percentiles import exact_percentiles_by
from marginbook.operators.registers import deduplicate_by_code
from marginbook.session import run_concurrently
from marginbook.settings import REGISTER_ORDER, ForestSettings
from marginbook.sources.scratch import materialize
from marginbook.sources.tables import create_local_dataframe

FEATURES = ("total_hours", "num_departments", "num_tasks", "is_gs")
MIN_TRAINING_ROWS = 11
# Each task sends a full set of split statistics, so use large partitions to amortize that overhead.
ROWS_PER_TASK = 100_000

FOLD_ERRORS = {
    "fold": "int",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "baseline_mae": "double",
    "model_mae": "double",
    "model_rmse": "double",
}


def fit_price_model(
    training: DataFrame,
    settings: ForestSettings = ForestSettings(),
    rows_per_task: int = ROWS_PER_TASK,
) -> PipelineModel | None:
    """Fit a model that adds ``predicted_price`` using all rows, or return None if there are too few.

    Predictions are clamped to the range of the training prices, and training is deterministic
    for a given set of rows. The input is scanned twice.
    """
    row_count, min_price, max_price = training.selectExpr(
        "count(*)", "min(contract_price)", "max(contract_price)"
    ).first()
    if row_count < MIN_TRAINING_ROWS:
        return None

    # Bootstrap sampling depends on partitioning and row order, so derive both from the data, not the cluster.
    examples = training.select(
        *REGISTER_ORDER, *FEATURES, col("contract_price").alias("label")
    )
    partitioned = examples.repartition(
        math.ceil(row_count / rows_per_task), *REGISTER_ORDER
    )
    partitioned = partitioned.sortWithinPartitions(*REGISTER_ORDER)

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regressor = RandomForestRegressor(
        numTrees=settings.trees,
        seed=settings.seed,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        featureSubsetStrategy="all",
    )
    clamp_stage = SQLTransformer(
        statement="SELECT * EXCEPT (features, prediction), "
        f"least(greatest(prediction, {min_price!r}D), {max_price!r}D) AS predicted_price FROM __THIS__"
    )
    return PipelineModel(
        [assembler, regressor.fit(assembler.transform(partitioned)), clamp_stage]
    )


def predict_prices(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Return the unpriced rows with their ``predicted_price``, or no rows if ``model`` is None."""
    unpriced = features.filter(col("contract_price") <= 0)
    if model is None:
        return unpriced.filter(lit(False)).withColumn(
            "predicted_price", lit(None).cast("double")
        )
    return model.transform(unpriced)


def cross_validate(
    features: DataFrame, num_folds: int = 5, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return per-fold test errors of the random forest and a median-price baseline on complete projects.

    Rows with the same code have identical features, so they share a fold to prevent data leakage.
    Folds that leave too few training rows are skipped.
    """
    spark = features.sparkSession
    complete = features.filter("is_complete")
    fold_by_code = deduplicate_by_code(
        complete.withColumn("fold", pmod("row_no", lit(num_folds)).cast("int")), "fold"
    )
    dataset = materialize(
        lookup_join(complete, fold_by_code, ["project_code"]).select(
            "fold", *REGISTER_ORDER, *FEATURES, "contract_price"
        )
    )
    fold_sizes = dict(dataset.groupBy("fold").count().collect())
    training_sizes = {
        fold: sum(fold_sizes.values()) - size
        for fold, size in sorted(fold_sizes.items())
    }
    other_folds = explode(
        array_remove(sequence(lit(0), lit(num_folds - 1)), col("fold"))
    )
    medians = exact_percentiles_by(
        dataset.withColumn("held_out", other_folds), "held_out", "contract_price", [0.5]
    )

    def evaluate_fold(fold: int) -> tuple:
        is_held_out = col("fold") == fold
        predictions = fit_price_model(dataset.filter(~is_held_out), settings).transform(
            dataset.filter(is_held_out)
        )
        error = col("predicted_price") - col("contract_price")
        baseline_error = col("contract_price") - medians[fold][0]
        metrics = predictions.agg(
            avg(F.abs(baseline_error)), avg(F.abs(error)), sqrt(avg(error * error))
        )
        return fold, training_sizes[fold], fold_sizes[fold], *metrics.first()

    valid_folds = [
        fold for fold, size in training_sizes.items() if size >= MIN_TRAINING_ROWS
    ]
    return create_local_dataframe(
        spark,
        run_concurrently(spark, [partial(evaluate_fold, fold) for fold in valid_folds]),
        FOLD_ERRORS,
    )
