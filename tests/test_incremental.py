"""Tests for incremental merges of late-arriving timesheet files."""

import pyarrow.parquet as pq
import pytest

from marginbook.queries import costing
from tests.compare import assert_matches_spec
from tests.stops import stopped_at


class IncrementalSource:
    """A source directory that receives the sample entries in four shards, each spanning the whole year."""

    def __init__(self, spark, sample, source_dir, store):
        self.spark = spark
        self.folder = source_dir
        self.store = str(store)
        self.entries = pq.read_table(f"{sample}/timesheet.parquet")
        (source_dir / "timesheet.parquet").mkdir(parents=True)
        (source_dir / "salaries.parquet").symlink_to(f"{sample}/salaries.parquet")

    def deliver(self, name, *shards):
        rows = self.entries.take(
            [i for i in range(len(self.entries)) if i % 4 in shards]
        )
        pq.write_table(rows, self.folder / "timesheet.parquet" / f"{name}.parquet")

    def merge(self):
        return costing.workload_incremental_merge(
            self.spark, str(self.folder), output_dir=self.store
        )


@pytest.fixture
def inbox(spark, sample, tmp_path):
    source = IncrementalSource(spark, sample, tmp_path / "inbox", tmp_path / "store")
    source.deliver("first", 0)
    source.merge()
    return source


def test_late_arriving_files_are_merged_once(inbox, sample):
    inbox.deliver("north office 北区", 1)
    inbox.merge()
    inbox.deliver("south", 2)
    inbox.deliver("west", 3)
    for _ in range(2):
        assert_matches_spec(inbox.merge(), "workload_incremental_merge", sample)


@pytest.mark.parametrize("table", ["/files/", "/workload/"])
def test_resumed_merge_includes_files_added_after_interruption(inbox, sample, table):
    inbox.deliver("second", 1)
    with stopped_at(table, "backdated-"):
        inbox.merge()
    inbox.deliver("third", 2, 3)
    assert_matches_spec(inbox.merge(), "workload_incremental_merge", sample)


def test_rewritten_files_are_not_double_counted(spark, inbox, sample, tmp_path):
    moved_source = IncrementalSource(spark, sample, tmp_path / "moved", inbox.store)
    moved_source.deliver("compacted", 0, 1)
    with pytest.raises(ValueError, match="but the input has"):
        moved_source.merge()

    moved_source.deliver("compacted", 0)
    moved_source.merge()
    moved_source.deliver("rest", 1, 2, 3)
    assert_matches_spec(moved_source.merge(), "workload_incremental_merge", sample)
