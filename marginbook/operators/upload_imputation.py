"""Batch imputation for uploaded workbooks, fitted separately on each upload's own projects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, median, struct

from marginbook.operators.group_forests import predict_within_groups
from marginbook.operators.imputation import (
    DEFAULT_AMOUNTS,
    fill_missing,
    imputation_profile,
    impute_from_prices,
)
from marginbook.operators.joins import lookup_join
from marginbook.operators.registers import AMOUNT_COLUMNS
from marginbook.settings import Settings
from marginbook.sources.scratch import materialize

UPLOAD_KEYS = ("upload_id",)


def impute_uploads(features: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Impute missing amounts as ``impute_financials`` does, but independently for each ``upload_id``."""
    profile = imputation_profile(features, UPLOAD_KEYS).select(
        *UPLOAD_KEYS, "method", "unpriced"
    )
    profiled = materialize(lookup_join(features, profile, UPLOAD_KEYS))
    uses_forest = col("method") == "forest"

    predictions = predict_within_groups(
        profiled.filter(uses_forest & (col("unpriced") > 0)),
        UPLOAD_KEYS,
        settings.forest,
    )
    forest_imputed = impute_from_prices(
        profiled.filter(uses_forest), predictions, settings, UPLOAD_KEYS
    )
    return forest_imputed.unionByName(
        _impute_medians(profiled.filter(~uses_forest))
    ).drop("unpriced")


def _impute_medians(features: DataFrame) -> DataFrame:
    """Fill missing amounts with per-upload medians, falling back to the defaults.

    Medians are only computed for uploads with at most ten complete projects, so groups are small.
    """
    complete_rows = features.filter(col("is_complete") & (col("method") == "median"))
    medians = complete_rows.groupBy(*UPLOAD_KEYS).agg(
        struct(*(median(name).alias(name) for name in AMOUNT_COLUMNS)).alias("median")
    )
    estimates = (
        coalesce(f"median.{name}", lit(DEFAULT_AMOUNTS[name]))
        for name in AMOUNT_COLUMNS
    )
    return fill_missing(lookup_join(features, medians, UPLOAD_KEYS), *estimates).drop(
        "median"
    )
