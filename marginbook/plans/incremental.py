"""Update project workload incrementally by merging batches of entries, avoiding a full recompute."""

import re
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from marginbook.functions.arithmetic import sum_hours
from marginbook.functions.dates import month_start, utc_day
from marginbook.operators.costing import with_labor_cost
from marginbook.operators.timesheet import with_pushdown_barrier
from marginbook.sources.buckets import KeyedTable
from marginbook.sources.scratch import materialize
from marginbook.sources.versions import BatchTable

MERGE_KEYS = ("project_code", "department")
TOTALS_SCHEMA = {
    "project_code": "string",
    "department": "string",
    "entries": "bigint",
    "total_hours": "double",
    "labor_cost": "double",
    "num_tasks": "bigint",
    "first_received_at": "timestamp",
    "last_received_at": "timestamp",
}
OPENING, BACKDATED = "before-", "backdated-"
# A batch name encodes its period, entry count and high-water mark (the latest received_at, in epoch microseconds).
BATCH_NAME_PATTERN = re.compile(
    r"(?P<period>.+)_(?P<entries>\d+)-entries_until_(?P<until>-?\d+)"
)


def _merged() -> list[Column]:
    return [
        F.sum("entries").alias("entries"),
        sum_hours("total_hours").alias("total_hours"),
        F.sum("labor_cost").alias("labor_cost"),
        F.sum("num_tasks").alias("num_tasks"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    ]


def aggregate_received_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate entries by ``group_cols``, project code and department, with the min and max ``received_at``."""
    return entries.groupBy(*group_cols, *MERGE_KEYS).agg(
        F.count("*").alias("entries"),
        F.sum("hours").alias("hours"),
        F.count("task").alias("num_tasks"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def batch_totals(aggregates: DataFrame, salaries: DataFrame) -> DataFrame:
    """Prepare ``aggregate_received_entries`` output for ``WorkloadStore.merge``: drop uncoded rows, add labor cost."""
    coded = with_pushdown_barrier(aggregates, "project_code").filter(
        col("project_code").isNotNull()
    )
    return with_labor_cost(coded, salaries).withColumnRenamed("hours", "total_hours")


class WorkloadStore:
    """Persisted totals for each project code, with a manifest of the processed input files.

    Totals are stored per department, because distinct department counts cannot be merged across batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = KeyedTable(
            spark,
            f"{folder}/workload",
            TOTALS_SCHEMA,
            MERGE_KEYS,
            _merged(),
            "project_code",
        )
        self._files = BatchTable(spark, f"{folder}/files", {"path": "string"})

    def batches(self) -> set[str]:
        """Return the names of the batches merged so far."""
        return self._totals.changes.batches()

    def merge(self, totals: DataFrame, batch: str) -> None:
        """Add a batch's totals to the stored totals with an idempotent upsert, writing only the affected codes."""
        self._totals.upsert(totals, batch)

    def note_files(self, files: DataFrame, batch: str) -> None:
        """Mark each ``path`` as processed. If ``batch`` names a totals batch, this takes effect once it is merged."""
        self._files.append(files, batch)

    def files(self) -> DataFrame:
        """Return the ``path`` of every input file that is fully merged up to the store's high-water mark."""
        merged = self.batches()
        manifests = [
            version
            for version in self._files.versions()
            if version.label in merged
            or not BATCH_NAME_PATTERN.fullmatch(version.label)
        ]
        return self._files.read(manifests).select("path")

    def read(self) -> DataFrame:
        """Return the current totals, one row per project code."""
        num_departments = F.count("department").alias("num_departments")
        return (
            self._totals.read().groupBy("project_code").agg(*_merged(), num_departments)
        )


def merge_by_month(
    entries: DataFrame, salaries: DataFrame, store: WorkloadStore, cutoff: date
) -> DataFrame:
    """Load the entries received before ``cutoff`` as the initial batch, then merge later ones in monthly batches.

    Subsequent calls merge entries past the high-water mark, including the rest of a partial month, and read
    only the timestamps of earlier entries. New input files are merged in full, including late-arriving entries.
    Raises ``ValueError`` if merged entries are missing or a processed file has gained backdated ones. Returns
    the totals, with an ``action`` column marking each row as ``kept``, ``updated`` or ``inserted``.
    """
    initial_period = f"{OPENING}{cutoff}"
    committed = list(filter(None, map(BATCH_NAME_PATTERN.fullmatch, store.batches())))
    if any(
        batch["period"].startswith(OPENING) and batch["period"] != initial_period
        for batch in committed
    ):
        raise ValueError(
            "the store was opened with another cutoff, so some entries would count twice or not at all"
        )
    watermark = max(
        (int(batch["until"]) for batch in committed if int(batch["entries"])),
        default=None,
    )
    _backfill_new_files(
        entries,
        salaries,
        store,
        sum(int(batch["entries"]) for batch in committed),
        watermark,
    )
    entries = entries.filter(_received_after(watermark))

    received_date = utc_day("received_at")
    period = when(received_date < cutoff, initial_period).otherwise(
        month_start(received_date).cast("string")
    )
    aggregates = materialize(
        aggregate_received_entries(entries.withColumn("period", period), "period"),
        partition_by="period",
    )
    period_stats = (
        aggregates.groupBy("period")
        .agg(F.sum("entries"), unix_micros(F.max("last_received_at")))
        .collect()
    )
    if not committed and initial_period not in (name for name, _, _ in period_stats):
        period_stats.append((initial_period, 0, 0))
    totals = batch_totals(aggregates, salaries)
    for name, count, watermark in sorted(
        period_stats, key=lambda row: (row[0] != initial_period, row[0])
    ):
        store.merge(
            totals.filter(col("period") == name), _batch_name(name, count, watermark)
        )

    action = when(utc_day("last_received_at") < cutoff, "kept").when(
        utc_day("first_received_at") < cutoff, "updated"
    )
    return store.read().withColumn("action", action.otherwise("inserted"))


def _backfill_new_files(
    entries: DataFrame,
    salaries: DataFrame,
    store: WorkloadStore,
    merged_count: int,
    watermark: int | None,
) -> None:
    """Backfill new files up to ``watermark``, reconciling the input with the ``merged_count`` entries already merged.

    New files that contain only previously merged entries, as after a compaction, leave the totals unchanged.
    """
    path = _input_file_path(entries)
    is_old = ~_received_after(watermark)
    counts_by_file = materialize(
        entries.groupBy(path.alias("path")).agg(count_if(is_old).alias("old"))
    )
    new_files = counts_by_file.join(store.files(), "path", "left_anti")
    old_count = counts_by_file.agg(F.sum("old")).first()[0] or 0
    backdated_count, digest = new_files.agg(
        F.sum("old"), F.hex(bit_xor(xxhash64("path")))
    ).first()
    if old_count - merged_count not in (0, backdated_count):
        raise ValueError(
            f"the store has merged {merged_count} entries, but the input has {old_count} up to the same time"
        )
    if old_count > merged_count:
        batch = _batch_name(f"{BACKDATED}{digest}", backdated_count, watermark)
        store.note_files(new_files, batch)
        # Safe to collect: these paths are already in the driver's file listing. As literals, they enable file pruning.
        late_files = [row.path for row in new_files.filter("old > 0").collect()]
        store.merge(
            batch_totals(
                aggregate_received_entries(
                    entries.filter(path.isin(late_files) & is_old)
                ),
                salaries,
            ),
            batch,
        )
    elif digest:
        store.note_files(new_files, digest)


def _input_file_path(entries: DataFrame) -> Column:
    """Return each entry's source file path. Entries not read directly from files are treated as a single file."""
    try:
        return entries.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return lit("")


def _received_after(watermark: int | None) -> Column:
    return (
        lit(True)
        if watermark is None
        else col("received_at") > timestamp_micros(lit(watermark))
    )


def _batch_name(period: str, entry_count: int, watermark: int) -> str:
    return f"{period}_{entry_count}-entries_until_{watermark}"
