"""Train and persist the price model, and use the saved model to score later uploads."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from marginbook.operators.costing import WORKLOAD_COLUMNS, project_workload
from marginbook.operators.imputation import project_features
from marginbook.operators.price_model import FEATURES, fit_price_model, predict_prices
from marginbook.operators.upload_imputation import UPLOAD_KEYS
from marginbook.plans.books import Books
from marginbook.plans.workbook_jobs import upload_entries, upload_projects
from marginbook.settings import REGISTER_ORDER, Settings
from marginbook.sources.scratch import materialize
from marginbook.sources.versions import get_current_version_path, new_version
from marginbook.sources.workbooks import Uploads


def store_price_model(books: Books, model_dir: str) -> str | None:
    """Train and save a model on complete projects. Return its version path, or None if there are too few projects."""
    features = project_features(
        books.recorded_projects(status=False), project_workload(books.entries)
    )
    training_df = features.filter("is_complete").select(
        *REGISTER_ORDER, *FEATURES, "contract_price"
    )
    model = fit_price_model(materialize(training_df), books.settings.forest)
    if model is None:
        return None
    with new_version(books.spark, model_dir) as version_path:
        model.save(f"{version_path}/price_model")
    return version_path


def load_price_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest saved model from ``model_dir``."""
    return PipelineModel.load(
        f"{get_current_version_path(spark, model_dir)}/price_model"
    )


def upload_features(uploads: Uploads, settings: Settings = Settings()) -> DataFrame:
    """Build project features for all accepted uploads, using the workload from each upload's own timesheet."""
    raw_rows = uploads.raw_rows()
    workload = project_workload(upload_entries(raw_rows, settings), scope=UPLOAD_KEYS)
    return project_features(upload_projects(raw_rows, settings), workload, UPLOAD_KEYS)


def price_uploads(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Predict a price for each project in ``upload_features`` whose price is missing."""
    predictions = predict_prices(model, features)
    return predictions.select(
        *UPLOAD_KEYS,
        "project_type",
        "row_no",
        "project_code",
        *WORKLOAD_COLUMNS,
        "predicted_price",
    )
