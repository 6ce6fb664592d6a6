"""Tests for custom reports with firm-specific settings and for profit restatement after data corrections."""

from dataclasses import replace

from marginbook.plans.books import Books, Inputs
from marginbook.plans.restatement import correct_entries
from marginbook.queries import quality, reports
from marginbook.settings import SheetNames
from marginbook.sources.versions import get_current_version_path
from tests.builders import (
    entry,
    make_project,
    make_sheet_entry,
    make_upload,
    make_workbook_sheets,
    make_xlsx_parts,
    zip_parts,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def test_custom_report_groups_by_type_status_and_department(
    spark, tables, empty, tmp_path
):
    special_char_name = "R&D / 设计 "
    data_dir = tables(
        timesheet=[
            entry("FM1", 2),
            entry("FM1", 1),
            entry("GS2", 0, special_char_name),
            entry("GS2", 5, None),
            entry("GS9", 1, "Site"),
        ],
        gs_register=[make_project("FM1", 1000, 100), make_project("GS2", None, 100)],
        iss_register=[make_project("FM1", 3000, None)],
        row_colors=[{"color": "Orange"}, {"color": "green"}],
    )
    assert_same_rows(
        collect_sorted_rows(
            reports.custom_report_job(spark, data_dir, output_dir=str(tmp_path))
        ),
        [
            ("project_type", "GS", 2, 1, 8.0, 624.0, 2000.0, 1176.0, 1000.0, 588.0),
            ("project_type", "ISS", 1, 1, 3.0, 312.0, 3000.0, 2588.0, 3000.0, 2588.0),
            ("status", "Negotiation", 1, 0, 3.0, 312.0, 1000.0, 588.0, 1000.0, 588.0),
            ("status", "Success", 1, 1, 5.0, 312.0, 1000.0, 588.0, 0.0, 0.0),
            ("status", "Unknown", 1, 1, 3.0, 312.0, 3000.0, 2588.0, 3000.0, 2588.0),
            ("department", "Design", 2, 1, 6.0, 624.0, 4000.0, 3176.0, 4000.0, 3176.0),
            (
                "department",
                special_char_name,
                1,
                1,
                5.0,
                312.0,
                1000.0,
                588.0,
                0.0,
                0.0,
            ),
        ],
    )
    reports.custom_report_job(
        spark, data_dir, "department", special_char_name, output_dir=str(tmp_path)
    )
    written_df = spark.read.parquet(
        f"{get_current_version_path(spark, str(tmp_path))}/projects"
    )
    assert collect_sorted_rows(
        written_df, "subject", "project_code", "contract_price"
    ) == [(special_char_name, "GS2", 1000)]
    assert reports.custom_report_job(spark, empty).isEmpty()


def test_reports_from_workbooks_with_custom_sheet_names(spark, tables):
    sheets = make_workbook_sheets(
        [make_sheet_entry("FM1", 2)], [["FM1", "shop", 1000, 100]]
    )
    data_dir = tables(
        workbooks=[
            make_upload(
                zip_parts(
                    make_xlsx_parts(
                        dict(zip(["服务", "第三季度 工时", "工程"], sheets.values()))
                    )
                )
            )
        ]
    )
    settings = replace(
        reports.CUSTOM_SETTINGS, sheets=SheetNames("工时", "工程", "服务")
    )
    totals_df = reports.custom_report_job(
        spark, Inputs(data_dir, settings), "project_type", from_uploads=True
    )
    assert collect_sorted_rows(totals_df, "subject", "total_profit") == [("GS", 692)]


def test_restatement_corrects_entries_and_writes_audit_trail(spark, tables, tmp_path):
    duplicate_entry = entry("GS100", 1, row_no=1)
    data_dir = tables(
        timesheet=[
            *[duplicate_entry] * 3,
            entry("GS100", 1),
            entry("GS100店", 2, "design "),
            entry("corner SHOP", 4, "Site"),
            entry("lunch", 8, None),
            entry("ISS7", 1),
        ],
        gs_register=[make_project("GS100", 2000, 100, "Corner shop")],
        iss_register=[make_project("ISS7", 500, 100)],
    )
    assert collect_sorted_rows(
        quality.portfolio_restatement_job(spark, data_dir, str(tmp_path))
    ) == [
        ("GS", "book.xlsx", 1, "GS100", 4, 400, 1500, 8, 600, 1300, 2, 2, 1),
        ("ISS", "book.xlsx", 1, "ISS7", 1, 100, 300, 1, 100, 300, 0, 0, 0),
    ]
    version_dir = get_current_version_path(spark, str(tmp_path))
    assert spark.read.parquet(f"{version_dir}/corrected_entries").count() == 6
    assert collect_sorted_rows(
        spark.read.parquet(f"{version_dir}/audit").drop("source_file")
    ) == [
        (1, "dropped_copy", "GS100", None),
        (1, "dropped_copy", "GS100", None),
        (5, "code", "GS100店", "GS100"),
        (5, "department", "design ", "Design"),
        (6, "code", None, "GS100"),
    ]


def count_shuffled_rows(plan, column: str) -> int:
    """Count the shuffle records written by an executed plan's exchanges that include the given column."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan(), column)
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan(), column)
    child_row_count = sum(
        count_shuffled_rows(plan.children().apply(index), column)
        for index in range(plan.children().size())
    )
    shuffles_column = plan.nodeName() == "Exchange" and column in list(
        plan.schema().fieldNames()
    )
    return child_row_count + (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )


def test_valid_entries_are_not_shuffled_when_corrections_cannot_be_broadcast(
    spark, tables, configure
):
    invalid_entries = [
        entry("GS100", 1, row_no=1),
        entry("GS100店", 2),
        entry("corner SHOP", 4),
        entry("GS100", 8, "design "),
    ]
    data_dir = tables(
        timesheet=[entry("GS100", 1)] * 500 + invalid_entries,
        gs_register=[make_project("GS100", 9, 1, "Corner shop")],
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    corrected_df = correct_entries(Books(spark, data_dir))
    actual = sorted(
        (row.project_code, row.department, row.deliveries)
        for row in corrected_df.collect()
    )
    assert actual == [("GS100", "Design", 1)] * 502 + [("GS100", "Design", 2)]
    assert (
        0
        < count_shuffled_rows(corrected_df._jdf.queryExecution().executedPlan(), "task")
        < 50
    )


def test_saturated_bloom_filter_does_not_change_corrected_entries(
    spark, awkward, monkeypatch
):
    expected = collect_sorted_rows(correct_entries(Books(spark, awkward)))
    monkeypatch.setattr("marginbook.operators.joins.SIEVE_WORDS", 1)
    assert collect_sorted_rows(correct_entries(Books(spark, awkward))) == expected
