"""Tables hash-partitioned on one column, so updates access only the affected buckets."""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from marginbook.sources import files
from marginbook.sources.schemas import Schema
from marginbook.sources.versions import BatchTable, Version

BUCKETS_SETTING = "spark.marginbook.buckets"
DEFAULT_BUCKETS = 16
# A rewrite label encodes its buckets as a hexadecimal bitmask, which must fit in a file name.
MAX_BUCKETS = 512
REWRITE_LABEL = re.compile(r"rewrite-(?P<buckets>[0-9a-f]+)-(?P<batch>.*)")


def get_all_buckets(spark: SparkSession) -> range:
    """Return the session's configured bucket IDs. More buckets make small updates to large tables cheaper."""
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    if not 1 <= num_buckets <= MAX_BUCKETS:
        raise ValueError(f"{BUCKETS_SETTING} must be between 1 and {MAX_BUCKETS}")
    return range(num_buckets)


def get_affected_buckets(df: DataFrame, column: str) -> list[int]:
    """Return the sorted bucket IDs that the values of ``column`` hash to."""
    return sorted(
        bucket for (bucket,) in df.select(_bucket_id(df, column)).distinct().collect()
    )


class BucketedTable:
    """A table where each batch either appends rows or rewrites buckets, superseding their earlier rows.

    Writes are idempotent per batch name. Without a ``column`` to hash, the table has a single bucket.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, column: str | None
    ):
        self.spark = spark
        self.schema = schema
        self.column = column
        self.buckets = get_all_buckets(spark) if column else range(1)
        self._stored = BatchTable(
            spark,
            f"{path}/buckets-{len(self.buckets)}",
            {**schema, "bucket": "int"},
            "bucket",
        )
        if any(
            not subdir.endswith(f"/buckets-{len(self.buckets)}")
            for subdir in files.children(spark, path)
        ):
            raise ValueError(
                f"{path} was not written with {len(self.buckets)} buckets; check {BUCKETS_SETTING}"
            )

    def batches(self) -> set[str]:
        """Return the names of all committed batches."""
        label_matches = (
            (label, REWRITE_LABEL.fullmatch(label)) for label in self._stored.batches()
        )
        return {match["batch"] if match else label for label, match in label_matches}

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` as a named batch."""
        if self.column:
            # Rebalance to prevent every task from writing a small file to every bucket.
            bucketed_df = df.withColumn("bucket", _bucket_id(df, self.column)).hint(
                "rebalance", "bucket"
            )
        else:
            bucketed_df = df.withColumn("bucket", lit(0))
        self._stored.append(bucketed_df, batch)

    def rewrite(self, buckets: Collection[int], df: DataFrame, batch: str) -> None:
        """Replace the contents of the given buckets with ``df``."""
        self.append(df, f"rewrite-{sum(1 << bucket for bucket in buckets):x}-{batch}")

    def additions(self) -> list[Version]:
        """Return the versions appended since the last rewrite, latest first."""
        return list(
            takewhile(
                lambda version: not self._rewritten(version),
                reversed(self._stored.versions()),
            )
        )

    def buckets_in(self, versions: Sequence[Version]) -> list[int]:
        """Return the IDs of the buckets that contain rows from the given versions."""
        paths = (
            path
            for version in versions
            for path in files.children(self.spark, version.path)
        )
        return sorted(
            {
                int(match[1])
                for path in paths
                if (match := re.search(r"/bucket=(\d+)$", path))
            }
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the live rows of the given buckets (all by default), including the ``version`` column."""
        pending_buckets = frozenset(self.buckets if buckets is None else buckets)
        versions = []
        version_nums_by_buckets = defaultdict(list)
        for version in reversed(self._stored.versions()):
            rewritten_buckets = self._rewritten(version)
            if live_buckets := (
                pending_buckets & rewritten_buckets
                if rewritten_buckets
                else pending_buckets
            ):
                versions.append(version)
                version_nums_by_buckets[live_buckets].append(version.number)
            pending_buckets -= rewritten_buckets
        predicates = (
            f"bucket IN ({', '.join(map(str, sorted(live_buckets)))}) AND version BETWEEN {min(nums)} AND {max(nums)}"
            for live_buckets, nums in version_nums_by_buckets.items()
        )
        return (
            self._stored.read(versions)
            .filter(" OR ".join(predicates) or "false")
            .drop("bucket")
        )

    def read_batch(
        self, batch: str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows appended by one batch, optionally filtered to the given buckets."""
        df = self._stored.read_batch(batch)
        return (
            df if buckets is None else df.filter(col("bucket").isin(*buckets))
        ).drop("bucket")

    def _rewritten(self, version: Version) -> frozenset[int]:
        match = REWRITE_LABEL.fullmatch(version.label)
        return frozenset(
            bucket
            for bucket in self.buckets
            if match and int(match["buckets"], 16) >> bucket & 1
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, where an upsert writes only the incoming rows.

    By default, the latest row for a key replaces earlier ones. If ``merge`` provides one aggregate
    per non-key column, rows are combined instead, e.g. into running totals. To keep reads cheap,
    the affected buckets are compacted after ``rewrite_after`` upserts.
    ``bucket_by`` is the key column used to assign rows to buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        merge: Sequence[Column] = (),
        bucket_by: str | None = None,
        rewrite_after: int = 20,
    ):
        self.changes = BucketedTable(spark, path, schema, bucket_by)
        self.key = key
        self.merge = merge or [
            expr(f"max_by({name}, version) AS {name}")
            for name in schema
            if name not in key
        ]
        self.rewrite_after = rewrite_after

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Insert or update one row per key, unless a batch with this name was already committed."""
        self.changes.append(df, batch)
        if len(uncompacted_versions := self.changes.additions()) >= self.rewrite_after:
            if buckets := self.changes.buckets_in(uncompacted_versions):
                self.changes.rewrite(buckets, self.read(buckets), batch)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current row for each key, optionally filtered to the given buckets."""
        df = self.changes.read(buckets)
        if len(self.changes.batches()) > 1 and self.changes.additions():
            df = df.groupBy(*self.key).agg(*self.merge)
        return df.select(*self.changes.schema)


def _bucket_id(df: DataFrame, column: str) -> Column:
    return pmod(xxhash64(column), lit(len(get_all_buckets(df.sparkSession)))).cast(
        "int"
    )
