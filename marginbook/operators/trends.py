"""Linear regression of profit per hour on project size in hours."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regr_intercept, regr_slope, when

from marginbook.operators.percentiles import exact_percentiles
from marginbook.sources.tables import create_local_dataframe

MIN_POINTS = 3

ROBUST_FIT_SCHEMA = {
    "points": "bigint",
    "threshold": "double",
    "slope": "double",
    "intercept": "double",
    "mean_loss": "double",
}
# Weight of outliers in the Hessian of a step. 1 gives iteratively reweighted least squares, which always
# improves but converges slowly; near 0 gives Newton's method, which is exact once the outlier set is correct.
OUTLIER_DAMPINGS = (1.0, 0.2, 0.02, 1e-4, 1e-9)
RELATIVE_TOLERANCE = 1e-12
MAX_STEPS = 200


def _regression_points(financials: DataFrame) -> DataFrame:
    return financials.filter(col("total_hours") > 0).selectExpr(
        "total_hours AS x", "efficiency_score AS y"
    )


def efficiency_trend(financials: DataFrame) -> DataFrame:
    """Fit an ordinary least squares (OLS) line to projects with positive hours and compute its endpoints.

    Returns no rows for fewer than three points, and null coefficients if all points have the same hours.
    """
    has_variance = F.min("x") < F.max("x")
    fit = _regression_points(financials).agg(
        count("*").alias("points"),
        when(has_variance, regr_slope("y", "x")).alias("slope"),
        when(has_variance, regr_intercept("y", "x")).alias("intercept"),
        F.min("x").alias("min_hours"),
        F.max("x").alias("max_hours"),
    )
    endpoints = {
        f"score_at_{end}": col("intercept") + col("slope") * col(f"{end}_hours")
        for end in ("min", "max")
    }
    return fit.filter(col("points") >= MIN_POINTS).withColumns(endpoints)


def robust_efficiency_trend(financials: DataFrame) -> DataFrame:
    """Fit a line that minimizes the Huber loss, which is robust to outliers.

    Residuals above ``threshold``, the median absolute OLS residual, are penalized linearly rather than
    quadratically. Returns no rows if there is no OLS fit. ``financials`` must be materialized.
    """
    spark = financials.sparkSession
    ols_fit = efficiency_trend(financials).first()
    if ols_fit is None or ols_fit.slope is None:
        return create_local_dataframe(spark, [], ROBUST_FIT_SCHEMA)
    if not np.isfinite([ols_fit.slope, ols_fit.intercept]).all():
        raise OverflowError("hours or scores are too large to fit a line to")
    points = _regression_points(financials)
    (threshold,) = exact_percentiles(
        points, F.abs(points.y - ols_fit.intercept - ols_fit.slope * points.x), [0.5]
    )
    if threshold == 0:
        return create_local_dataframe(
            spark,
            [(ols_fit.points, 0.0, ols_fit.slope, ols_fit.intercept, 0.0)],
            ROBUST_FIT_SCHEMA,
        )
    fit = _minimize_huber_loss(
        points, threshold, start=(ols_fit.intercept, ols_fit.slope)
    )
    return create_local_dataframe(
        spark,
        [(ols_fit.points, threshold, fit.slope, fit.intercept, fit.loss)],
        ROBUST_FIT_SCHEMA,
    )


def _minimize_huber_loss(
    points: DataFrame, threshold: float, start: tuple[float, float]
) -> Row:
    """Iterate from ``start`` until no step reduces the loss. The loss is convex, so this is the global minimum."""
    fit = _select_best_fit(points, threshold, [start])
    for _ in range(MAX_STEPS):
        next_fit = _select_best_fit(
            points,
            threshold,
            [_newton_step(fit, damping) for damping in OUTLIER_DAMPINGS],
        )
        if not next_fit.loss < fit.loss * (1 - RELATIVE_TOLERANCE):
            return fit
        fit = next_fit
    raise RuntimeError(f"the robust trend did not settle in {MAX_STEPS} steps")


def _select_best_fit(
    points: DataFrame, threshold: float, candidates: Sequence[tuple[float, float]]
) -> Row:
    """Return the candidate line with the lowest loss, with its gradient and Hessian terms, in a single scan.

    ``pull`` is a point's residual clipped to the threshold, which is the derivative of its loss.
    """
    candidates_sql = ", ".join(
        f"struct({a!r}D AS intercept, {b!r}D AS slope, {threshold!r}D AS t)"
        for a, b in candidates
    )
    weighted = (
        points.selectExpr("x", "y", f"inline(array({candidates_sql}))")
        .selectExpr(
            "*", "y - intercept - slope * x AS r", "greatest(-t, least(t, r)) AS pull"
        )
        .selectExpr(
            "*",
            "if(pull = r, 1D, 0D) AS inside",
            "if(pull = r, 0D, pull / r) AS outside",
        )
    )
    fits = weighted.groupBy("intercept", "slope").agg(
        expr("avg(pull * (r - pull / 2)) AS loss"),
        expr("array(avg(pull), avg(pull * x)) AS descent"),
        expr("array(avg(inside), avg(inside * x), avg(inside * x * x)) AS inside"),
        expr("array(avg(outside), avg(outside * x), avg(outside * x * x)) AS outside"),
    )
    return fits.orderBy("loss").first()


def _newton_step(fit: Row, damping: float) -> tuple[float, float]:
    weight, first_moment, second_moment = np.add(
        fit.inside, np.multiply(fit.outside, damping)
    )
    delta = np.linalg.lstsq(
        [[weight, first_moment], [first_moment, second_moment]], fit.descent, rcond=0
    )[0]
    return fit.intercept + float(delta[0]), fit.slope + float(delta[1])
