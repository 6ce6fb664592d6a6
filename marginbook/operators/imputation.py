"""Impute missing prices and purchase costs.

With enough complete projects, a model predicts the price and the cost is derived from a typical
cost ratio. Otherwise, both fall back to the median. ``price_imputed`` and ``cost_imputed`` flag
the imputed amounts. These operators read their input several times, so pass a materialized DataFrame.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    map_from_arrays,
    struct,
    when,
)

from marginbook.functions.arithmetic import clip
from marginbook.operators.costing import with_workload
from marginbook.operators.joins import lookup_join, as_scalar_subquery
from marginbook.operators.percentiles import exact_percentiles_by
from marginbook.operators.price_model import (
    MIN_TRAINING_ROWS,
    fit_price_model,
    predict_prices,
)
from marginbook.operators.registers import AMOUNT_COLUMNS, is_complete
from marginbook.settings import PROJECT_TYPES, REGISTER_ORDER, Settings

logger = logging.getLogger(__name__)

# Fallback values for when there are no complete projects to estimate from.
DEFAULT_AMOUNTS = {"contract_price": 1_000_000.0, "purchase_cost": 800_000.0}
DEFAULT_COST_RATIO = 0.8
# Each department above the mean count raises the cost ratio by this fraction, clipped to the limits.
RATIO_PER_DEPARTMENT = 0.02
COST_RATIO_LIMITS = (0.6, 0.95)

IMPUTATION_FLAGS = ("price_imputed", "cost_imputed")


def project_features(
    projects: DataFrame, workload: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add each project's workload, a 0/1 ``is_gs`` indicator and ``is_complete`` (both amounts are recorded)."""
    return with_workload(projects, workload, scope).withColumns(
        {
            "is_gs": (col("project_type") == "GS").cast("int"),
            "is_complete": is_complete(),
        }
    )


def _recorded_cost_ratio() -> Column:
    return when(is_complete(), col("purchase_cost") / col("contract_price"))


def cost_ratio_by_type(projects: DataFrame) -> DataFrame:
    """Compute the unweighted mean cost-to-price ratio of complete projects for each project type."""
    return (
        projects.filter(is_complete())
        .groupBy("project_type")
        .agg(avg(_recorded_cost_ratio()).alias("cost_ratio"))
    )


def imputation_profile(features: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per scope with missing-value counts, complete-project statistics and the imputation ``method``."""
    complete = col("is_complete")
    type_ratios = (
        avg(when(col("project_type") == project_type, _recorded_cost_ratio()))
        for project_type in PROJECT_TYPES
    )
    profile = features.groupBy(*scope).agg(
        count_if(complete).alias("complete"),
        count_if(~complete).alias("incomplete"),
        count_if(col("contract_price") <= 0).alias("unpriced"),
        avg(when(complete, col("num_departments"))).alias("mean_departments"),
        map_from_arrays(lit(list(PROJECT_TYPES)), array(*type_ratios)).alias(
            "type_ratios"
        ),
    )
    can_train = col("complete") >= MIN_TRAINING_ROWS
    method = (
        when(col("incomplete") == 0, "none")
        .when(can_train, "forest")
        .otherwise("median")
    )
    return profile.withColumn("method", method)


def with_cost_ratio(
    df: DataFrame, features: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the cost-to-price ``type_ratio`` from ``features``, and the ``adjusted_ratio`` for a row's department count."""
    profile = imputation_profile(features, scope).select(
        *scope, "type_ratios", "mean_departments"
    )
    if scope:
        with_profile = lookup_join(
            df, profile.select(*scope, struct("*").alias("profile")), scope
        )
    else:
        with_profile = df.withColumn("profile", as_scalar_subquery(profile))
    type_ratio = coalesce(
        col("profile.type_ratios")[col("project_type")], lit(DEFAULT_COST_RATIO)
    )
    extra_departments = coalesce(
        col("num_departments") - col("profile.mean_departments"), lit(0.0)
    )
    adjusted_ratio = clip(
        type_ratio * (extra_departments * RATIO_PER_DEPARTMENT + 1), *COST_RATIO_LIMITS
    )
    return with_profile.withColumns(
        {"type_ratio": type_ratio, "adjusted_ratio": adjusted_ratio}
    ).drop("profile")


def estimate_costs(features: DataFrame) -> DataFrame:
    """Return the projects missing a cost, with an ``estimated_cost`` where their price is recorded."""
    price = col("contract_price")
    missing_cost = with_cost_ratio(features.filter("purchase_cost <= 0"), features)
    return missing_cost.withColumn(
        "estimated_cost", when(price > 0, price * col("adjusted_ratio"))
    )


def fill_missing(projects: DataFrame, price: Column, cost: Column) -> DataFrame:
    """Impute and flag missing amounts. The price is imputed first, so ``cost`` can reference it."""
    for column, flag, estimate in zip(AMOUNT_COLUMNS, IMPUTATION_FLAGS, (price, cost)):
        is_missing = col(column) <= 0
        projects = projects.withColumns(
            {
                flag: is_missing,
                column: when(is_missing, estimate).otherwise(col(column)),
            }
        )
    return projects


def median_amounts(projects: DataFrame) -> dict[str, float]:
    """Return the exact median price and cost of the complete projects, or the defaults if there are none."""
    amounts = projects.filter(is_complete()).unpivot(
        [], list(AMOUNT_COLUMNS), "amount", "value"
    )
    medians = exact_percentiles_by(amounts, "amount", "value", [0.5])
    return {
        **DEFAULT_AMOUNTS,
        **{column: values[0] for column, values in medians.items()},
    }


def impute_median(projects: DataFrame) -> DataFrame:
    """Replace each missing amount with its median, row by row."""
    medians = median_amounts(projects)
    return fill_missing(projects, *(lit(medians[column]) for column in AMOUNT_COLUMNS))


def predict_median_prices(features: DataFrame) -> DataFrame:
    """Return the rows missing a price, with the median as a baseline ``predicted_price``."""
    median = median_amounts(features)["contract_price"]
    return features.filter(col("contract_price") <= 0).withColumn(
        "predicted_price", lit(median)
    )


def fill_incomplete(
    features: DataFrame, predictions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the incomplete projects, imputing missing prices from a model and then missing costs from the cost ratio.

    ``predictions`` holds the rows of ``features`` that are missing a price, with their ``predicted_price``.
    """
    missing_cost_only = features.filter("contract_price > 0 AND NOT is_complete")
    incomplete = with_cost_ratio(
        missing_cost_only.unionByName(predictions, allowMissingColumns=True),
        features,
        scope,
    )
    imputed = fill_missing(
        incomplete,
        col("predicted_price"),
        col("contract_price") * col("adjusted_ratio"),
    )
    return imputed.select(*features.columns, *IMPUTATION_FLAGS)


def mark_not_imputed(projects: DataFrame) -> DataFrame:
    """Add the imputation flags, all set to false."""
    return projects.withColumns(dict.fromkeys(IMPUTATION_FLAGS, lit(False)))


def propagate_imputed_amounts(
    features: DataFrame, imputed: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Copy the amounts and flags of each code's last ``imputed`` row (the ``donor``) to all rows with that code.

    This keeps the rows of a code consistent, but overwrites recorded amounts when a complete row
    shares its code with an incomplete one.
    """
    join_keys = [*scope, "project_code"]
    donor_columns = [*AMOUNT_COLUMNS, *IMPUTATION_FLAGS]
    donors = imputed.groupBy(*join_keys).agg(
        F.max(struct(*REGISTER_ORDER, *donor_columns)).alias("donor")
    )
    with_donor = lookup_join(mark_not_imputed(features), donors, join_keys)
    return with_donor.withColumns(
        {name: coalesce(f"donor.{name}", name) for name in donor_columns}
    )


def impute_from_prices(
    features: DataFrame,
    predictions: DataFrame,
    settings: Settings = Settings(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return all projects, with the amounts from ``fill_incomplete`` written back by code or by row."""
    imputed = fill_incomplete(features, predictions, scope)
    if settings.writeback == "code":
        return propagate_imputed_amounts(features, imputed, scope).drop("donor")
    return mark_not_imputed(features.filter("is_complete")).unionByName(imputed)


def impute_financials(
    features: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Impute all missing amounts in a portfolio and record the ``method`` used."""
    profile = imputation_profile(features).first()
    logger.info(
        "imputation: %s, for %d projects, from %d",
        profile.method,
        profile.incomplete,
        profile.complete,
    )
    if profile.method == "forest":
        model = (
            fit_price_model(features.filter("is_complete"), settings.forest)
            if profile.unpriced
            else None
        )
        imputed = impute_from_prices(
            features, predict_prices(model, features), settings
        )
    elif profile.method == "median":
        imputed = impute_median(features)
    else:
        imputed = mark_not_imputed(features)
    return imputed.withColumn("method", lit(profile.method))
