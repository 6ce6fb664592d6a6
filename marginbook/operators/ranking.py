"""Row numbering for small summaries, top-N queries and DataFrames of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from marginbook.operators.joins import lookup_join
from marginbook.sources.scratch import materialize

Order = Sequence[Column | str]


def with_position(
    summary: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number to a small summary DataFrame.

    This sorts in a single partition, so use it only for tables with one row per type, status, department
    or week, which do not grow with the number of entries or projects. Otherwise use ``number_rows``.
    """
    return summary.withColumn(output_col, row_number().over(Window.orderBy(*order_by)))


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    return with_position(df.orderBy(*order_by).limit(n), order_by)


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    The limit is first applied per partition, so a skewed group is not shuffled to one task in full.
    Spark does this automatically up to ``windowGroupLimitThreshold``; above that, it is done explicitly.
    """

    def filter_top_n(candidates: DataFrame, *extra_keys: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*group_cols, *extra_keys).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(col("position") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_n(df.withColumn("origin", spark_partition_id()), "origin").drop(
            "origin"
        )
    return filter_top_n(df)


def with_serial(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally and add a monotonically increasing ``serial``, which may have gaps.

    ``order_by`` must have no ties, so that serials are deterministic across task retries.
    """
    return df.orderBy(*order_by).withColumn("serial", monotonically_increasing_id())


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add consecutive 1-based row numbers without shuffling the data to a single partition.

    Serials are consecutive within each range partition, so each partition only needs an offset based
    on the number of preceding rows. The offset table has one row per Spark partition.
    """
    sorted_df = materialize(
        with_serial(df, order_by).withColumn("range_no", spark_partition_id())
    )
    partition_stats = sorted_df.groupBy("range_no").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("range_no")) - col("last")
    with_offsets = sorted_df.join(
        broadcast(partition_stats.select("range_no", offset.alias("shift"))), "range_no"
    )
    return with_offsets.select(
        *df.columns, (col("serial") + col("shift")).alias(output_col)
    )


def number_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group. Scales to groups of any size."""
    numbered = number_rows(df, [*group_cols, *order_by], output_col)
    group_starts = numbered.groupBy(*group_cols).agg(
        F.min(output_col).alias("group_start")
    )
    group_row_number = col(output_col) - col("group_start") + 1
    return lookup_join(numbered, group_starts, group_cols).select(
        *df.columns, group_row_number.alias(output_col)
    )
