"""Chart datasets for project financials. Rendering is left to the dashboard tool.

Each function compares projects with a portfolio-level statistic and therefore scans the financials
more than once, so pass a materialized table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from marginbook.functions.arithmetic import clip
from marginbook.operators.percentiles import exact_percentiles_by
from marginbook.operators.ranking import top_rows_per_group
from marginbook.settings import REGISTER_ORDER
from marginbook.sources.tables import create_local_dataframe

IQR_MULTIPLIER = 1.5
# A point's size is its price in these units, scaled so that the largest is this many pixels wide.
PRICE_PER_SIZE_UNIT = 100_000
MAX_POINT_PIXELS = 40


def profit_histogram(financials: DataFrame, bins: int = 30) -> DataFrame:
    """Count projects in equal-width bins from minimum to maximum profit, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. Identical profits give one bin.
    """
    low, high = financials.agg(F.min("profit"), F.max("profit")).first()
    if low is None:
        low, width, bins = 0.0, 0.0, 0
    else:
        bins = 1 if low == high else bins
        width = (high - low) / bins

    profit = col("profit")
    raw_bin = floor((profit - low) / (width or 1.0))
    # Floating-point division can round across a bin edge, so correct the index against the reported edges.
    index = (
        raw_bin
        - (profit < raw_bin * width + low).cast("int")
        + (profit >= (raw_bin + 1) * width + low).cast("int")
    )
    binned = financials.select(
        clip(index + 1, 1, bins).alias("bin"), lit(1).alias("projects")
    )
    all_bins = financials.sparkSession.range(1, bins + 1, 1, 1).selectExpr(
        "id AS bin", "0 AS projects"
    )
    counts = (
        binned.unionByName(all_bins)
        .groupBy("bin")
        .agg(F.sum("projects").alias("project_count"))
    )
    return counts.select(
        col("bin").cast("int"),
        ((col("bin") - 1) * width + low).alias("lower_edge"),
        (col("bin") * width + low).alias("upper_edge"),
        "project_count",
    )


def with_fences(financials: DataFrame) -> DataFrame:
    """Add the margin quartiles of each project's type and, for outliers, the Tukey fence that was crossed."""
    quartiles_by_type = exact_percentiles_by(
        financials, "project_type", "profit_margin", [0.25, 0.5, 0.75]
    )
    quartiles = create_local_dataframe(
        financials.sparkSession,
        [(project_type, *values) for project_type, values in quartiles_by_type.items()],
        {"project_type": "string", "q1": "double", "median": "double", "q3": "double"},
    )
    margin = col("profit_margin")
    fence_distance = (col("q3") - col("q1")) * IQR_MULTIPLIER
    lower = col("q1") - fence_distance
    upper = col("q3") + fence_distance
    # Safe to broadcast: the quartiles have one row per project type.
    return financials.join(broadcast(quartiles), "project_type").withColumns(
        {
            "side": when(margin < lower, "low").when(margin > upper, "high"),
            "fence": when(margin < lower, lower).when(margin > upper, upper),
        }
    )


def margin_box_stats(financials: DataFrame) -> DataFrame:
    """Compute margin quartiles, whiskers and outlier counts per project type from ``with_fences`` output."""
    inlier_margin = when(col("side").isNull(), col("profit_margin"))
    return financials.groupBy("project_type").agg(
        count("*").alias("project_count"),
        *(F.max(quartile).alias(quartile) for quartile in ("q1", "median", "q3")),
        F.min(inlier_margin).alias("lower_whisker"),
        F.max(inlier_margin).alias("upper_whisker"),
        count("side").alias("outlier_count"),
    )


def margin_outliers(financials: DataFrame) -> DataFrame:
    """Filter ``with_fences`` output to projects with margins more than 1.5 IQR outside their type's quartiles."""
    return financials.filter("side IS NOT NULL").select(
        *REGISTER_ORDER, "project_code", "profit_margin", "side", "fence"
    )


def revenue_vs_cost(financials: DataFrame) -> DataFrame:
    """Return each project's cost and price, plus the endpoint of a break-even line that spans all points."""
    break_even_end = financials.agg(
        F.max(greatest("total_cost", "contract_price"))
    ).scalar()
    points = financials.select(
        *REGISTER_ORDER, "project_code", "total_cost", "contract_price", "profit_margin"
    )
    return points.withColumn("break_even_end", break_even_end)


def efficiency_points(financials: DataFrame) -> DataFrame:
    """Return each project's hours and profit per hour, with a point size proportional to its price."""
    size = col("contract_price") / PRICE_PER_SIZE_UNIT
    scale = financials.agg(F.max(size) * 2 / MAX_POINT_PIXELS**2).scalar()
    return financials.select(
        *REGISTER_ORDER,
        "project_code",
        "total_hours",
        "efficiency_score",
        "profit_margin",
        size.alias("point_size"),
        scale.alias("size_scale"),
    )


def stratified_sample(
    financials: DataFrame, size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` projects per type and status, and add each row's sampling ``weight``.

    Projects are selected by the hash of their register position, so the sample is deterministic
    across reruns and independent of input order.
    """
    stratum_keys = ["project_type", "status"]
    row_hash = xxhash64(lit(seed), *REGISTER_ORDER)
    sampled = top_rows_per_group(
        financials, stratum_keys, [row_hash, "source_file", "row_no"], size
    ).drop("position")
    stratum_counts = financials.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_rows")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return sampled.join(stratum_counts, stratum_keys).withColumn("weight", weight)
