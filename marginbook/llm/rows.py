"""Row-level DataFrame utilities that work with any input schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

# Maximum number of copies of one row that a single task generates at a time.
COPIES_PER_BLOCK = 10_000
# Maximum number of 64-bit cells in the broadcast bitmap of excluded rows.
BITMAP_CELLS = 1 << 20


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column, ignoring case."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def wrap_rows_in_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``extra_columns`` cannot collide with them."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def row_digest(df: DataFrame) -> Column:
    """Return a non-null 128-bit hash of all columns. Identical rows have the same digest."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        hashable = (
            column(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else column(name)
        )
        hash_inputs += [column(name).isNull(), hashable]
    return struct(
        xxhash64(lit(0), *hash_inputs).alias("high"),
        xxhash64(lit(1), *hash_inputs).alias("low"),
    )


def exclude_rows_by_digest(df: DataFrame, excluded_digests: DataFrame) -> DataFrame:
    """Drop rows whose ``row_digest`` matches a ``digest`` in the materialized ``excluded_digests`` table.

    A broadcast bitmap prefilters the rows, so only true matches and a few false positives are
    shuffled for the anti join. The false positive rate rises as the digests exceed tens of millions.
    """
    cell = pmod("digest.high", lit(BITMAP_CELLS)).alias("cell")
    bit = expr("shiftleft(1L, int(digest.low & 63))")
    bitmap = excluded_digests.groupBy(cell).agg(bit_or(bit).alias("bits"))
    rows = (
        wrap_rows_in_struct(df, digest=row_digest(df))
        .select("*", cell)
        .join(broadcast(bitmap), "cell", "left")
    )
    is_candidate = zeroifnull("bits").bitwiseAND(bit) != 0
    false_positives = rows.filter(is_candidate).join(
        excluded_digests, "digest", "left_anti"
    )
    return (
        rows.filter(~is_candidate)
        .select("row.*")
        .union(false_positives.select("row.*"))
    )


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom value strictly between 0 and 1, determined only by the seed and the keys."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(1 << 52)


def bounded_sample(
    df: DataFrame, key: str, n_keys: int, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hashing a key with ``n_keys`` distinct values.

    Rows with a negligible chance of selection are filtered out first, so the total task output
    does not grow with the number of tasks.
    """
    sort_key = uniform(seed, key)
    return (
        df.filter(sort_key * n_keys <= 2 * max_rows + 100)
        .distinct()
        .orderBy(sort_key)
        .limit(max_rows)
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by the value of its ``count_column``, numbering the copies from 0 in ``copy_no``.

    Copies are generated in blocks rebalanced across the cluster, so a count can be arbitrarily large.
    """
    last_index = col(count_column) - 1
    block_start = explode(sequence(lit(0), last_index, lit(COPIES_PER_BLOCK)))
    blocks = (
        df.filter(last_index >= 0).withColumn("copy_no", block_start).hint("rebalance")
    )
    copy_indices = sequence(
        "copy_no", least(last_index, col("copy_no") + COPIES_PER_BLOCK - 1)
    )
    return blocks.withColumn("copy_no", explode(copy_indices))
