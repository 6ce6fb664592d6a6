"""Imputation of missing contract prices and purchase costs in the project registers."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from marginbook.functions import arithmetic
from marginbook.operators import costing, imputation, price_model
from marginbook.operators.imputation import COST_RATIO_LIMITS, IMPUTATION_FLAGS
from marginbook.operators.registers import AMOUNT_COLUMNS, is_complete
from marginbook.plans import pricing
from marginbook.plans.books import Source, open_books
from marginbook.plans.portfolio_job import imputed_financials
from marginbook.queries.common import PROJECT_ID_COLUMNS
from marginbook.session import run_concurrently
from marginbook.sources.scratch import materialize, new_scratch_path


def _load_amounts(spark: SparkSession, source: Source) -> DataFrame:
    return (
        open_books(spark, source)
        .recorded_projects(status=False)
        .select(*PROJECT_ID_COLUMNS, *AMOUNT_COLUMNS)
    )


def completeness_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's recorded price and purchase cost, flagging whether both are present."""
    return _load_amounts(spark, source).withColumn("is_complete", is_complete())


def guarded_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's ratio of purchase cost to price, or 0 if it has no price."""
    ratio = arithmetic.safe_divide("purchase_cost", "contract_price")
    return (
        open_books(spark, source)
        .recorded_projects(status=False)
        .select(*PROJECT_ID_COLUMNS, ratio.alias("cost_ratio"))
    )


def clip(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's cost ratio before and after clipping to the imputation bounds."""
    clipped_ratio = arithmetic.clip("cost_ratio", *COST_RATIO_LIMITS)
    return guarded_ratio(spark, source).withColumn("plausible_ratio", clipped_ratio)


def cost_ratio_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the typical ratio of purchase cost to price for each project type."""
    return imputation.cost_ratio_by_type(_load_amounts(spark, source))


def project_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build the price model input: amounts, workload features and a completeness flag for each project."""
    books = open_books(spark, source)
    workload = costing.project_workload(books.entries)
    features = imputation.project_features(
        books.recorded_projects(status=False), workload
    )
    return features.select(
        *PROJECT_ID_COLUMNS, *AMOUNT_COLUMNS, *price_model.FEATURES, "is_complete"
    )


def _load_cost_features(spark: SparkSession, source: Source) -> DataFrame:
    """Materialize the features, pruning those used only by the random forest to avoid reading task data."""
    return materialize(project_features(spark, source).drop("total_hours", "num_tasks"))


def impute_median(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's amounts, imputing missing values with the medians of complete projects."""
    return imputation.impute_median(_load_amounts(spark, source))


def impute_price_forest(spark: SparkSession, source: Source) -> DataFrame:
    """Predict missing prices with a random forest trained on complete projects."""
    features = materialize(project_features(spark, source))
    model = price_model.fit_price_model(
        features.filter("is_complete"), open_books(spark, source).settings.forest
    )
    predictions = price_model.predict_prices(model, features)
    return predictions.select(
        *PROJECT_ID_COLUMNS, *price_model.FEATURES, "predicted_price"
    )


def impute_purchase_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate missing purchase costs and return them with the cost ratios used."""
    estimates = imputation.estimate_costs(_load_cost_features(spark, source))
    return estimates.select(
        *PROJECT_ID_COLUMNS,
        "num_departments",
        "type_ratio",
        "adjusted_ratio",
        "estimated_cost",
    )


def imputed_writeback(spark: SparkSession, source: Source) -> DataFrame:
    """Impute amounts using median prices, returning each row's donor and flagging overwritten complete rows."""
    features = _load_cost_features(spark, source)
    imputed = imputation.fill_incomplete(
        features, imputation.predict_median_prices(features)
    )
    return imputation.propagate_imputed_amounts(features, imputed).selectExpr(
        *PROJECT_ID_COLUMNS,
        *AMOUNT_COLUMNS,
        "donor.project_type AS donor_type",
        "donor.source_file AS donor_file",
        "donor.row_no AS donor_row_no",
        "is_complete AND donor IS NOT NULL AS overwritten",
    )


def impute_financials(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's amounts with all missing values imputed, along with the imputation method."""
    features = materialize(project_features(spark, source))
    imputed = imputation.impute_financials(features, open_books(spark, source).settings)
    return imputed.select(
        *PROJECT_ID_COLUMNS, *AMOUNT_COLUMNS, *IMPUTATION_FLAGS, "method"
    )


def all_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's financials after imputation, without writing reports."""
    return imputed_financials(open_books(spark, source))


def price_model_evaluation(
    spark: SparkSession, source: Source, num_folds: int = 5
) -> DataFrame:
    """Cross-validate the random forest against the median baseline and return the errors for each fold."""
    return price_model.cross_validate(
        project_features(spark, source),
        num_folds,
        open_books(spark, source).settings.forest,
    )


def price_model_scoring(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest on the loaded projects, then reload it to score uploaded projects."""
    books = open_books(spark, source)
    model_dir = output_dir or new_scratch_path(spark, "model")

    def train_and_reload_model() -> PipelineModel | None:
        is_trained = pricing.store_price_model(books, model_dir)
        return pricing.load_price_model(spark, model_dir) if is_trained else None

    build_upload_features = partial(
        pricing.upload_features, books.uploads(), books.settings
    )
    return pricing.price_uploads(
        *run_concurrently(spark, [train_and_reload_model, build_upload_features])
    )
