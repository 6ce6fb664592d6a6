"""Tests for uploaded workbooks: xlsx round trips, validation, merging and analysis.

The corrupt files used here are synthetic.
"""

import tracemalloc
from collections import Counter, defaultdict
from dataclasses import asdict
from statistics import mean

import pyarrow.parquet as pq
import pytest

from marginbook.queries import costing, reports, workbooks
from marginbook.settings import REGISTER_ORDER, SheetNames
from marginbook.sources import xlsx
from marginbook.sources.buckets import BucketedTable
from marginbook.sources.merged import MergedFiles
from marginbook.sources.schemas import REGISTER_CELLS, TIMESHEET_CELLS
from marginbook.sources.tables import read_table
from marginbook.sources.versions import get_current_version_path
from marginbook.sources.workbooks import SHEET_TABLES, Uploads, open_uploads
from tests import plain
from tests.awkward import make_edge_case_tables
from tests.builders import (
    SPREADSHEET_NS,
    REGISTER_HEADER,
    TIMESHEET_HEADER,
    RawCell,
    to_arrow_table,
    entry,
    make_project,
    make_sheet_entry,
    make_upload,
    make_workbook,
    make_workbook_sheets,
    make_xlsx_parts,
    zip_parts,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.stops import stopped_at

IMPUTED_COLUMNS = (
    *REGISTER_ORDER,
    "contract_price",
    "purchase_cost",
    "price_imputed",
    "cost_imputed",
    "method",
)


def as_workbooks(data_dir: str) -> list[dict]:
    """Convert the loaded tables in a data directory back into one workbook upload per source file."""
    sheets_by_file = defaultdict(lambda: defaultdict(dict))
    for sheet, table in SHEET_TABLES.items():
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
            columns = TIMESHEET_CELLS if sheet == "timesheet" else REGISTER_CELLS
            sheets_by_file[row["source_file"]][sheet][row["row_no"]] = [
                row[column] for column in columns
            ]

    def pad_missing_rows(rows: dict[int, list]) -> list[list]:
        return [rows.get(row_no, []) for row_no in range(1, max(rows) + 1)]

    return [
        make_upload(
            make_workbook(
                **{sheet: pad_missing_rows(rows) for sheet, rows in sheets.items()}
            ),
            source_file,
        )
        for source_file, sheets in sheets_by_file.items()
    ]


def stored(spark, output_dir, name: str):
    return spark.read.parquet(
        f"{get_current_version_path(spark, str(output_dir))}/{name}"
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_xlsx_round_trip_preserves_tables(spark, request, tables, data):
    data_dir = request.getfixturevalue(data)
    for name, df in (
        open_uploads(spark, tables(workbooks=as_workbooks(data_dir)))
        .newest_tables()
        .items()
    ):
        df = df.drop("received_at")
        original = collect_sorted_rows(
            pq.read_table(f"{data_dir}/{name}.parquet"), *df.columns
        )
        assert_same_rows(
            collect_sorted_rows(df),
            {tuple(cell or None for cell in row) for row in original if any(row[2:])},
        )


def test_ingest_parses_all_cell_types(spark, tables, tmp_path):
    rich_text = '<r><rPr><b/></rPr><t xml:space="preserve">bold </t></r><r><t>&amp; plain</t></r><rPh><t>hint</t></rPh>'
    cells = [
        RawCell(f't="inlineStr"><is>{rich_text}</is>'),
        RawCell('t="str"><f>A1</f><v> text </v>'),
        RawCell('t="e"><f>NA()</f><v>#N/A</v>'),
        RawCell('t="b"><v>1</v>'),
        RawCell("><f>1+1</f>"),
        RawCell("><f>1+1</f><v>2.50</v>"),
    ]
    register = [
        [None, None, None, None, "only a remark"],
        [],
        ["", ""],
        ["GS1", None, 5, None, "remark"],
    ]
    raw_df = workbooks.workbook_ingest(
        spark,
        tables(workbooks=[make_upload(make_workbook([cells], register))]),
        output_dir=str(tmp_path),
    )
    assert collect_sorted_rows(raw_df) == [
        (1, "gs", 4, "new.xlsx", "GS1", None, "5", None, None, None),
        (
            1,
            "timesheet",
            1,
            "new.xlsx",
            "bold & plain",
            " text ",
            None,
            "1",
            None,
            "2.50",
        ),
    ]
    assert stored(spark, tmp_path, "raw_rows/sheet=gs").count() == 1


def test_rows_and_cells_without_references_are_numbered_sequentially(spark, tables):
    row_xml = "<x:row>" + "<x:c><x:v>7</x:v></x:c>" * 4 + "</x:row>"
    sheet_xml = f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData>{row_xml * 2}</x:sheetData></x:worksheet>'
    content = zip_parts(
        {**make_xlsx_parts(make_workbook_sheets()), "xl/tab0.xml": sheet_xml}
    )
    raw_df = workbooks.workbook_ingest(spark, tables(workbooks=[make_upload(content)]))
    assert collect_sorted_rows(raw_df) == [
        (1, "iss", 1, "new.xlsx", "7", "7", "7", "7", None, None)
    ]


def test_sheet_larger_than_buffers_is_not_truncated(spark, tables):
    rows = [
        [f"GS{number}", f"名称 {number}", number, None] for number in range(1, 25_001)
    ]
    raw_df = workbooks.workbook_ingest(
        spark, tables(workbooks=[make_upload(make_workbook(gs=rows))])
    )
    assert collect_sorted_rows(raw_df, "row_no", "cell_1", "cell_2") == [
        (number, code, name) for code, name, number, _ in rows
    ]


@pytest.mark.parametrize("held_bytes", [0, 600])
def test_uncached_shared_strings_are_resolved_by_join(
    spark, sample, tables, held_bytes
):
    edge_cases = [
        make_workbook([[*make_sheet_entry("GS1", 2), extra_cell], ["", ""]])
        for extra_cell in ("", "a seventh cell")
    ]
    sample_contents = pq.read_table(f"{sample}/workbooks.parquet")[
        "content"
    ].to_pylist()
    uploads_df = read_table(
        spark,
        tables(
            workbooks=[make_upload(content) for content in edge_cases + sample_contents]
        ),
        "workbooks",
    )
    cached = Uploads(uploads_df)
    joined = Uploads(uploads_df, held_string_bytes=held_bytes)
    assert collect_sorted_rows(joined.verdicts, "upload_id", "verdict")[:2] == [
        (1, "accepted"),
        (2, "timesheet_width"),
    ]
    assert collect_sorted_rows(joined.verdicts) == collect_sorted_rows(cached.verdicts)
    assert collect_sorted_rows(joined.raw_rows()) == collect_sorted_rows(
        cached.raw_rows()
    )


def test_shared_string_memory_usage_is_bounded():
    parts = make_xlsx_parts(make_workbook_sheets([make_sheet_entry("GS1", 2)]))
    parts["xl/texts.xml"] = parts["xl/texts.xml"].replace(
        "</sst>", f"<si><t>{'x' * 20_000}</t></si>" * 6_000 + "</sst>"
    )
    batches = (
        to_arrow_table("workbooks", [make_upload(zip_parts(parts))])
        .drop_columns("received_at")
        .to_batches()
    )
    tracemalloc.start()
    row_counts = Counter(
        sheet
        for batch in xlsx.unpack_uploads(batches, asdict(SheetNames()))
        for sheet in batch["sheet"].to_pylist()
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (row_counts["timesheet"], row_counts[xlsx.END_OF_FILE]) == (
        3,
        1,
    ) and peak_bytes < 2 * xlsx.SHARED_STRING_CACHE_BYTES


def test_validation_classifies_uploads_and_quarantines_invalid_files(
    spark, tables, tmp_path
):
    sheets = make_workbook_sheets(
        [make_sheet_entry("GS1", 2)], [["GS1", "shop", 5, 4]] * 2
    )
    parts = make_xlsx_parts(sheets)
    valid_xlsx = zip_parts(parts)

    def make_variant(overrides: dict) -> bytes:
        return zip_parts(
            make_xlsx_parts(
                {
                    name: rows
                    for name, rows in {**sheets, **overrides}.items()
                    if rows is not None
                }
            )
        )

    cases = [
        ("accepted", valid_xlsx),
        (
            "accepted",
            make_variant({"Notes": [["x"]], "Later Work Hour": [["too narrow"]]}),
        ),
        (
            "accepted",
            make_variant(
                {
                    "2024Q3 Work Hour": [
                        [],
                        [
                            *make_sheet_entry("GS1", 2),
                            "",
                            RawCell('t="e"><v>#REF!</v>'),
                        ],
                    ]
                }
            ),
        ),
        ("unreadable", b""),
        ("unreadable", b"week,project,hours"),
        ("unreadable", valid_xlsx[: len(valid_xlsx) // 2]),
        ("unreadable", valid_xlsx[:60] + bytes(20) + valid_xlsx[80:]),
        ("unreadable", zip_parts({"letter.txt": "hello"})),
        ("unreadable", zip_parts({**parts, "xl/tab2.xml": parts["xl/tab2.xml"][:-20]})),
        (
            "unreadable",
            zip_parts(
                {path: text for path, text in parts.items() if path != "xl/tab0.xml"}
            ),
        ),
        (
            "unreadable",
            make_variant(
                {"GS Project": [REGISTER_HEADER, [RawCell('t="s"><v>999</v>')]]}
            ),
        ),
        (
            "missing_sheet",
            make_variant({"GS Project": None, "gs project": [REGISTER_HEADER]}),
        ),
        (
            "missing_sheet",
            make_variant({"ISS Project": None, "2024Q3 Work Hour": [["narrow"]]}),
        ),
        ("missing_sheet", zip_parts(make_xlsx_parts({"Sheet1": []}))),
        (
            "timesheet_width",
            make_variant(
                {"2024Q3 Work Hour": [TIMESHEET_HEADER, [None] * 6 + ["seventh"]]}
            ),
        ),
        ("timesheet_width", make_variant({"2024Q3 Work Hour": [], "GS Project": []})),
        ("register_width", make_variant({"ISS Project": [REGISTER_HEADER[:3]]})),
    ]
    data_dir = tables(workbooks=[make_upload(content) for _, content in cases])
    validation_df = workbooks.workbook_validation(
        spark, data_dir, output_dir=str(tmp_path)
    )

    numbered_cases = list(enumerate(cases, start=1))
    assert collect_sorted_rows(validation_df) == [
        (
            upload_id,
            "new.xlsx",
            verdict,
            *((1, 2, 0) if verdict == "accepted" else [None] * 3),
        )
        for upload_id, (verdict, _) in numbered_cases
    ]
    quarantined = collect_sorted_rows(
        stored(spark, tmp_path, "quarantine"), "upload_id", "verdict", "content"
    )
    assert quarantined == [
        (upload_id, *case)
        for upload_id, case in numbered_cases
        if case[0] != "accepted"
    ]
    assert Counter(
        collect_sorted_rows(workbooks.workbook_ingest(spark, data_dir), "upload_id")
    ) == {(1,): 3, (2,): 3, (3,): 3}


def test_reads_workbooks_from_directory(spark, empty, tmp_path):
    files = {
        "分所 1/Q3 100%.xlsx": make_workbook([make_sheet_entry("GS1", 2)]),
        "bad.xlsx": b"junk",
        "void.xlsx": b"",
        "notes.txt": b"x",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    verdicts = collect_sorted_rows(
        workbooks.workbook_validation(spark, empty, str(tmp_path)),
        "source_file",
        "verdict",
    )
    assert verdicts == [
        ("bad.xlsx", "unreadable"),
        ("void.xlsx", "unreadable"),
        ("分所 1/Q3 100%.xlsx", "accepted"),
    ]
    assert collect_sorted_rows(
        workbooks.workbook_ingest(spark, empty, str(tmp_path)), "cell_2", "cell_6"
    ) == [("GS1", "2")]


def test_reload_replaces_whole_files_and_is_idempotent(spark, tables, tmp_path):
    data_dir = tables(
        timesheet=[entry("GS1", 1, source_file="kept", row_no=1)] * 2
        + [entry("GS1", 5, source_file="old")] * 3,
        gs_register=[make_project("GS1", 70, 1, source_file="old")],
        iss_register=[make_project("ISS1", 9, 1, source_file="emptied")],
        workbooks=[
            make_upload(
                make_workbook([make_sheet_entry("GS1", 100)]), "old", "2024-10-02"
            ),
            make_upload(
                make_workbook(
                    [make_sheet_entry("GS1", 7)], iss=[[None, "lead", 30, 1]]
                ),
                "old",
                "2024-10-02",
            ),
            make_upload(
                make_workbook([make_sheet_entry("GS1", 200)]), "old", "2024-10-01"
            ),
            make_upload(b"junk", "old", "2024-10-03"),
            make_upload(b"junk", "kept"),
            make_upload(make_workbook(), "emptied"),
            make_upload(make_workbook(gs=[["GS2", "shop", "n/a", 1]]), "fresh"),
        ],
    )
    assert collect_sorted_rows(
        workbooks.workbook_reload_merge(spark, data_dir, output_dir=str(tmp_path))
    ) == [
        ("fresh", "gs", 7, "added", 1, 0),
        ("kept", "timesheet", None, "kept", 2, 2),
        ("old", "iss", 2, "replaced", 1, 30),
        ("old", "timesheet", 2, "replaced", 1, 7),
    ]
    assert collect_sorted_rows(stored(spark, tmp_path, "quarantine"), "upload_id") == [
        (4,),
        (5,),
    ]

    merged = MergedFiles(spark, str(tmp_path))
    initial_overview = collect_sorted_rows(merged.overview())
    initial_files = set(tmp_path.glob("merged/**/*.parquet"))
    assert (
        collect_sorted_rows(
            workbooks.workbook_reload_merge(spark, data_dir, output_dir=str(tmp_path))
        )
        == initial_overview
    )
    assert set(tmp_path.glob("merged/**/*.parquet")) == initial_files
    assert collect_sorted_rows(merged.read("timesheet"), "source_file", "hours") == [
        ("kept", "1"),
        ("kept", "1"),
        ("old", "7"),
    ]


def test_incremental_reload_rewrites_only_affected_buckets_and_is_visible_downstream(
    spark, tables
):
    data_dir = tables(
        timesheet=[
            entry("GS1", 1, source_file=f"file {number}") for number in range(100)
        ]
    )
    workbooks.workbook_reload_merge(spark, data_dir, output_dir=data_dir)

    def reload_and_get_workload(hours: int, received_at: str) -> list[tuple]:
        upload = make_upload(
            make_workbook([make_sheet_entry("GS1", hours)]), "file 7", received_at
        )
        pq.write_table(
            to_arrow_table("workbooks", [upload]), f"{data_dir}/workbooks.parquet"
        )
        workbooks.workbook_reload_merge(spark, data_dir, output_dir=data_dir)
        return collect_sorted_rows(
            costing.project_workload(spark, data_dir), "entries", "total_hours"
        )

    with stopped_at("merged/files/"):
        reload_and_get_workload(501, "2024-10-05")
    assert (
        reload_and_get_workload(501, "2024-10-05")
        == reload_and_get_workload(9, "2024-10-04")
        == [(100, 600)]
    )
    current_files = MergedFiles(spark, data_dir).read("timesheet").inputFiles()
    assert (
        len(
            {
                path.split("bucket=")[1].split("/")[0]
                for path in current_files
                if "version=000001" not in path
            }
        )
        == 1
    )


def test_initial_reload_lists_files_without_rescanning_merged_tables(
    spark, tables, tmp_path, monkeypatch
):
    data_dir = tables(
        timesheet=[
            *[entry("GS1", 2, source_file="kept", row_no=1)] * 2,
            entry(None, None, source_file="kept"),
        ],
        gs_register=[
            make_project(None, None, None, source_file="old"),
            make_project("GS1", 5, 1, source_file=None),
        ],
        workbooks=[
            make_upload(
                make_workbook(
                    [make_sheet_entry("GS1", 7)], [["GS1", "shop", 9, 1]] * 2
                ),
                "old",
            )
        ],
    )
    scanned_files = []
    original_rewrite = BucketedTable.rewrite

    def rewrite_spy(table, buckets, rows, batch):
        scanned_files.extend(rows.inputFiles())
        original_rewrite(table, buckets, rows, batch)

    monkeypatch.setattr(BucketedTable, "rewrite", rewrite_spy)
    assert collect_sorted_rows(
        workbooks.workbook_reload_merge(spark, data_dir, output_dir=str(tmp_path))
    ) == [
        ("kept", "timesheet", None, "kept", 3, 4),
        ("old", "gs", 1, "replaced", 2, 18),
        ("old", "timesheet", 1, "replaced", 1, 7),
    ]
    assert scanned_files and not [path for path in scanned_files if "/merged/" in path]


def test_version_changes_diffs_each_upload_against_previous_version(spark, tables):
    def make_existing_entry(hours: str, **overrides) -> dict:
        return entry("GS1", hours, source_file="old", stage="design", **overrides)

    blank_entry = entry("", None, None, None, source_file="old", task=None)
    data_dir = tables(
        timesheet=[
            make_existing_entry("8", row_no=1),
            make_existing_entry("8", row_no=1),
            make_existing_entry("2"),
            make_existing_entry("2"),
            blank_entry,
        ],
        gs_register=[make_project("GS1", 70, 1, "", source_file="old")],
        workbooks=[
            make_upload(
                make_workbook(
                    [make_sheet_entry("GS1", "8.0")], iss=[["GS1", None, 70, 1]]
                ),
                "old",
                "2024-10-03",
            ),
            make_upload(
                make_workbook(
                    [make_sheet_entry("GS1", 2), [], make_sheet_entry("GS1", 8)],
                    [["GS1", None, 70, 1]],
                ),
                "old",
            ),
            make_upload(b"junk", "old", "2024-10-02"),
            make_upload(make_workbook([make_sheet_entry("GS1", 1)] * 2), "fresh"),
            make_upload(make_workbook([make_sheet_entry("GS1", 1)] * 3), "fresh"),
        ],
    )
    changes_df = workbooks.workbook_version_changes(spark, data_dir)
    assert collect_sorted_rows(
        changes_df,
        "upload_id",
        "previous_upload_id",
        "sheet",
        "cell_6",
        "old_count",
        "new_count",
    ) == [
        (1, 2, "gs", None, 1, 0),
        (1, 2, "iss", None, 0, 1),
        (1, 2, "timesheet", "2", 1, 0),
        (1, 2, "timesheet", "8", 1, 0),
        (1, 2, "timesheet", "8.0", 0, 1),
        (2, None, "timesheet", "2", 2, 1),
        (5, 4, "timesheet", "1", 2, 3),
    ]


def test_reload_preserves_extra_columns(spark, tables, tmp_path):
    data_dir = tables(
        gs_register=[make_project("GS1", 70, 1)],
        workbooks=[make_upload(make_workbook(gs=[["GS2", "shop", 5, 1]]))],
    )
    register_path = f"{data_dir}/gs_register.parquet"
    pq.write_table(
        pq.read_table(register_path).append_column("remark", [["signed"]]),
        register_path,
    )
    workbooks.workbook_reload_merge(spark, data_dir, output_dir=str(tmp_path))
    merged_df = MergedFiles(spark, str(tmp_path)).read(
        "gs_register", {"project_code": "string", "remark": "string"}
    )
    assert collect_sorted_rows(merged_df, "project_code", "remark") == [
        ("GS1", "signed"),
        ("GS2", None),
    ]


def upload_features(rows: list[dict], salaries: dict[str, float]) -> list[dict]:
    features = []
    for row in rows:
        if row["sheet"] != "timesheet" and row["cell_1"] is not None:
            project_entries = [
                entry_row
                for entry_row in rows
                if entry_row["sheet"] == "timesheet"
                and plain.find_project_code(entry_row["cell_2"]) == row["cell_1"]
            ]
            hours_and_salaries = [
                (
                    plain.number(entry_row["cell_6"]),
                    salaries.get(entry_row["cell_4"], mean(salaries.values())),
                )
                for entry_row in project_entries
            ]
            features.append(
                {
                    **row,
                    "project_type": row["sheet"].upper(),
                    "project_code": row["cell_1"],
                    "contract_price": plain.number(row["cell_3"]),
                    "purchase_cost": plain.number(row["cell_4"]),
                    "num_departments": len(
                        {entry_row["cell_4"] for entry_row in project_entries} - {None}
                    ),
                    "total_hours": sum(hours for hours, _ in hours_and_salaries),
                    "labor_cost": sum(
                        hours * salary / 2080 for hours, salary in hours_and_salaries
                    ),
                }
            )
    return features


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_each_upload_is_analysed_independently(spark, request, tables, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    if data == "awkward":
        data_dir = tables(
            workbooks=as_workbooks(data_dir) * 2 + make_edge_case_tables()["workbooks"]
        )
    overview_df = workbooks.workbook_analysis_job(
        spark, data_dir, output_dir=str(tmp_path)
    )
    financials = (
        stored(spark, tmp_path, "tables/project_financials").toArrow().to_pylist()
    )
    uploads = open_uploads(spark, data_dir)
    raw_rows = uploads.raw_rows().toArrow().to_pylist()
    salaries = dict(collect_sorted_rows(pq.read_table(f"{data_dir}/salaries.parquet")))

    expected = []
    for upload_id, source_file, entry_count in collect_sorted_rows(
        uploads.accepted(), "upload_id", "source_file", "timesheet_rows"
    ):
        features = upload_features(
            [row for row in raw_rows if row["upload_id"] == upload_id], salaries
        )
        output_rows = [row for row in financials if row["upload_id"] == upload_id]
        imputed_rows = plain.impute(
            features,
            {plain.position(row): row["contract_price"] for row in output_rows},
        )
        assert_same_rows(
            [[row[column] for column in IMPUTED_COLUMNS] for row in output_rows],
            imputed_rows,
        )

        known_prices = [
            row["contract_price"]
            for row in features
            if row["contract_price"] > 0 and row["purchase_cost"] > 0
        ]
        assert all(
            min(known_prices) <= row["contract_price"] <= max(known_prices)
            for row in output_rows
            if row["price_imputed"] and known_prices
        )
        hours, labor_cost = (
            float(sum(row[column] for row in features))
            for column in ("total_hours", "labor_cost")
        )
        revenue = float(sum(row[3] for row in imputed_rows))
        cost = labor_cost + sum(row[4] for row in imputed_rows)
        summary = (
            entry_count,
            len(features),
            len(features) - len(known_prices),
            imputed_rows[0][-1] if imputed_rows else "none",
        )
        margin = 100 * (revenue - cost) / revenue if revenue else 0.0
        expected.append(
            (
                upload_id,
                source_file,
                *summary,
                hours,
                labor_cost,
                revenue,
                cost,
                revenue - cost,
                margin,
            )
        )

    assert_same_rows(collect_sorted_rows(overview_df), expected)
    assert {row[5] for row in expected} >= {"forest", "median"}
    expected_departments = {
        (row["upload_id"], row["cell_4"])
        for row in raw_rows
        if row["sheet"] == "timesheet" and row["cell_4"]
    }
    assert_same_rows(
        collect_sorted_rows(
            stored(spark, tmp_path, "tables/department_summary"),
            "upload_id",
            "department",
        ),
        expected_departments,
    )
    assert stored(
        spark, tmp_path, "quarantine"
    ).count() == uploads.verdicts.count() - len(expected)


def test_portfolio_results_match_for_workbook_and_table_inputs(spark, tables):
    colors = [{"color": "Green"}]
    tables_dir = tables(
        timesheet=[entry("GS1", 2), entry("ISS1", 3, "Site")],
        gs_register=[make_project("GS1", 900, 100, "shop")],
        iss_register=[make_project("ISS1", None, 40)],
        row_colors=colors,
    )
    uploads_dir = tables(workbooks=as_workbooks(tables_dir), row_colors=colors)
    assert collect_sorted_rows(
        workbooks.portfolio_job(spark, uploads_dir)
    ) == collect_sorted_rows(reports.portfolio_analysis_job(spark, tables_dir))


def test_scorecard_includes_workbook_with_only_headings(spark, tables):
    data_dir = tables(
        timesheet=[entry("GS1", 2), entry("GS1", 5, source_file="hours.xlsx")],
        gs_register=[
            make_project("GS1", 500, 100),
            make_project(None, None, None, "Subtotal", source_file="headings.xlsx"),
        ],
    )
    scorecards = collect_sorted_rows(
        workbooks.workbook_scorecard(spark, data_dir),
        "profit_rank",
        "source_file",
        "entries",
        "total_profit",
    )
    assert scorecards == [
        (1, "book.xlsx", 1, 200),
        (2, "headings.xlsx", 0, 0),
        (3, "hours.xlsx", 1, 0),
    ]
