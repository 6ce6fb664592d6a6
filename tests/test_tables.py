"""Tests for reading input tables: single files and directories, Parquet and CSV, and missing columns."""

import csv
import re

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from marginbook.plans.books import Books, Inputs
from marginbook.queries import departments, history, loading, streams
from marginbook.settings import Settings
from marginbook.sources import footers
from marginbook.sources.footers import MissingColumnsError
from marginbook.sources.schemas import TABLES
from marginbook.sources.tables import list_batch_files, read_table, stream_table
from tests.builders import to_arrow_table, entry, make_project
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def folders(awkward, tmp_path_factory):
    """Write each edge-case table from `awkward` as a directory of three part files."""
    root_dir = tmp_path_factory.mktemp("folders")
    for name in TABLES:
        arrow_table = pq.read_table(f"{awkward}/{name}.parquet")
        (root_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = arrow_table.take(
                pa.array(range(part, len(arrow_table), 3), pa.int64())
            )
            pq.write_table(
                part_table, root_dir / f"{name}.parquet/part {part}+100%.parquet"
            )
    return str(root_dir)


def test_numeric_cells_and_extra_columns_are_accepted(spark, tables):
    data_dir = tables()
    register = to_arrow_table(
        "iss_register", [make_project("A", None, 1)]
    ).drop_columns("contract_price")
    register = register.append_column("contract_price", pa.array([12_500_000.5]))
    pq.write_table(
        register.append_column("remark", pa.array(["x"])),
        f"{data_dir}/iss_register.parquet",
    )
    assert collect_sorted_rows(
        loading.iss_register_scan(spark, data_dir), "contract_price"
    ) == [(12_500_000.5,)]


def test_csv_input(spark, tmp_path):
    row = to_arrow_table(
        "timesheet", [entry("GS1 店", " 2 ", task='say "hi",\nthen leave')]
    ).to_pylist()[0]
    with open(tmp_path / "timesheet.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([row, row.values()])
    entries_df = loading.timesheet_scan(spark, str(tmp_path)).select(
        "project_code", "hours", "task", "received_at"
    )
    assert collect_sorted_rows(entries_df) == [
        ("GS1", 2, row["task"], row["received_at"])
    ]


def test_empty_csv_field_is_empty_string_if_quoted_and_null_otherwise(spark, tmp_path):
    (tmp_path / "timesheet.csv").mkdir()
    header = "source_file,row_no,date_text,project_text,stage,department,task,hours,received_at\n"
    (tmp_path / "timesheet.csv/first.csv").write_text(
        header + 'a,1,,GS1,,"",,2,""\na,2,,GS1,,,"",3,\n'
    )
    entries_df = loading.timesheet_scan(spark, str(tmp_path))
    assert collect_sorted_rows(
        entries_df, "row_no", "department", "task", "received_at"
    ) == [(1, "", None, None), (2, None, "", None)]

    (tmp_path / "timesheet.csv/second.csv").write_text(
        header.replace("hours", "notes") + "b,1,,GS1,,,,x,\n"
    )
    with pytest.raises(Exception, match="header does not conform|lacks the column"):
        loading.timesheet_load(spark, str(tmp_path))


@pytest.mark.parametrize("column", ["hours", "row_no", "received_at"])
def test_load_fails_when_later_file_is_missing_column(spark, tmp_path, column):
    arrow_table = to_arrow_table(
        "timesheet", [entry("GS1", 2), entry(None, None, None)]
    )
    (tmp_path / "timesheet.parquet").mkdir()
    pq.write_table(arrow_table, tmp_path / "timesheet.parquet/part-0.parquet")
    assert collect_sorted_rows(
        loading.timesheet_load(spark, str(tmp_path)), "hours"
    ) == [(0,), (2,)]
    pq.write_table(
        arrow_table.drop_columns(column), tmp_path / "timesheet.parquet/part-1.parquet"
    )
    with pytest.raises(Exception, match=f"part-1.parquet lacks the column {column}"):
        loading.timesheet_load(spark, str(tmp_path))


def test_stream_fails_on_missing_column_and_resumes_after_fix(spark, empty, tmp_path):
    (tmp_path / "salaries.parquet").symlink_to(f"{empty}/salaries.parquet")
    (tmp_path / "timesheet.parquet").mkdir()
    arrow_table = to_arrow_table("timesheet", [entry("GS1", 2)])
    stream_dirs = (str(tmp_path), str(tmp_path / "state"))
    pq.write_table(
        arrow_table.drop_columns("hours"), tmp_path / "timesheet.parquet/part-0.parquet"
    )
    with pytest.raises(Exception, match="lacks the column hours"):
        streams.stream_timesheet_ingest(spark, *stream_dirs)
    pq.write_table(arrow_table, tmp_path / "timesheet.parquet/part-0.parquet")
    assert collect_sorted_rows(
        streams.stream_timesheet_ingest(spark, *stream_dirs), "hours"
    ) == [(2,)]


def test_lists_input_files_for_each_micro_batch(spark, tmp_path):
    (tmp_path / "salaries.parquet").mkdir()
    paths = [tmp_path / f"salaries.parquet/{index} +%.parquet" for index in range(23)]
    for path in paths:
        pq.write_table(to_arrow_table("salaries", []), path)
    batches = []
    checkpoint_dir = str(tmp_path / "checkpoint")
    writer = stream_table(
        spark, str(tmp_path), "salaries", files_per_batch=2
    ).writeStream
    writer = writer.foreachBatch(
        lambda _, batch_id: batches.append(
            list_batch_files(spark, checkpoint_dir, batch_id).collect()
        )
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert list(map(len, batches)) == [2] * 11 + [1]
    assert {file.path for batch in batches for file in batch} == {
        f"file://{path}" for path in paths
    }


@pytest.mark.parametrize("name", TABLES)
def test_directory_read_matches_single_file_and_validates_footers_on_executors(
    spark, awkward, folders, monkeypatch, name
):
    monkeypatch.delattr(footers, "_require_in_file")
    assert collect_sorted_rows(read_table(spark, folders, name)) == collect_sorted_rows(
        read_table(spark, awkward, name)
    )


@pytest.mark.parametrize(
    "query, condition, pushed",
    [
        (loading.timesheet_scan, "department = 'Site'", "EqualTo(department,Site)"),
        (loading.gs_register_scan, "true", "IsNotNull(project_code)"),
        (loading.iss_register_scan, "row_no < 9", "LessThan(row_no,9)"),
        (departments.rank_by_hours, "true", "IsNotNull(department)"),
        (history.period_by_status, "true", "Not(EqualTo(status,Unknown))"),
        (history.status_history, "true", "EqualTo(project_type,GS)"),
        (history.status_transitions, "true", "EqualTo(project_type,GS)"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_predicate_pushdown_matches_for_directory_and_single_file(
    spark, awkward, folders, capsys, query, condition, pushed
):
    def get_pushed_filters(data_dir: str) -> list[str]:
        query(spark, data_dir).filter(condition).explain("formatted")
        return re.findall("PushedFilters: .*", capsys.readouterr().out)

    assert get_pushed_filters(awkward) == (
        directory_filters := get_pushed_filters(folders)
    ) and pushed in "".join(directory_filters)


def test_all_null_and_partition_columns_pass_schema_validation(spark, tmp_path):
    arrow_table = to_arrow_table("timesheet", [entry("GS1", None)]).drop_columns(
        "source_file"
    )
    for name in ("north", "south"):
        (tmp_path / f"timesheet.parquet/source_file={name}").mkdir(parents=True)
        pq.write_table(
            arrow_table,
            tmp_path / f"timesheet.parquet/source_file={name}/part-0.parquet",
        )
    assert collect_sorted_rows(
        loading.timesheet_scan(spark, str(tmp_path)), "source_file", "hours"
    ) == [("north", 0), ("south", 0)]


def test_schema_is_validated_on_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.books.link./data", tmp_path.as_uri()
    )
    monkeypatch.setattr(footers, "DOUBTS_AT_ONCE", 2)
    arrow_table = to_arrow_table("iss_register", [make_project("A", 1, 1)])
    (tmp_path / "iss_register.parquet").mkdir()
    for part in range(4):
        pq.write_table(
            arrow_table, tmp_path / f"iss_register.parquet/part[{part}].parquet"
        )
    assert loading.iss_register_scan(spark, "viewfs://books/data").count() == 4
    pq.write_table(
        arrow_table.drop_columns("project_name"),
        tmp_path / "iss_register.parquet/part[4].parquet",
    )
    with pytest.raises(
        MissingColumnsError, match=r"part\[4\].parquet lacks the column project_name"
    ):
        loading.iss_register_scan(spark, "viewfs://books/data")


def test_single_line_csv_is_split_into_multiple_partitions(
    spark, sample, configure, tmp_path
):
    entries = pq.read_table(f"{sample}/timesheet.parquet")[:3_000].to_pylist()
    arrow_table = to_arrow_table(
        "timesheet", [row for row in entries if not re.search(r"\\[rn]", repr(row))]
    )
    pyarrow.csv.write_csv(arrow_table, tmp_path / "timesheet.csv")
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    multiline_df = Books(spark, str(tmp_path)).table("timesheet")
    single_line_df = Books(spark, str(tmp_path), Settings(single_line_csv=True)).table(
        "timesheet"
    )
    assert (
        multiline_df.rdd.getNumPartitions() == 1
        and single_line_df.rdd.getNumPartitions() > 10
    )
    assert (
        collect_sorted_rows(multiline_df)
        == collect_sorted_rows(single_line_df)
        == collect_sorted_rows(arrow_table)
    )


def test_embedded_newline_fails_in_single_line_csv_mode(spark, tmp_path):
    pyarrow.csv.write_csv(
        to_arrow_table("timesheet", [entry("GS1", 2, task="one\ntwo")]),
        tmp_path / "timesheet.csv",
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        loading.coerce_number(
            spark, Inputs(str(tmp_path), Settings(single_line_csv=True))
        ).collect()
