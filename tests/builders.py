"""Test builders for input rows, data directories and xlsx files."""

import io
import re
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from marginbook.sources.schemas import TABLES

# Hourly rates of 100, 50 and 30, so that the fallback rate is 60.
SALARIES = [
    {"department": "Design", "annual_salary": 208_000.0},
    {"department": "Site", "annual_salary": 104_000.0},
    {"department": "Archive", "annual_salary": 62_400.0},
]
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def entry(
    text, hours, department="Design", week="7/1-7/7", received="2024-07-08", **cells
) -> dict:
    row = {
        "project_text": text,
        "hours": hours,
        "department": department,
        "date_text": week,
        "task": "drawing",
    }
    return {**row, "received_at": parse_utc_timestamp(received), **cells}


def make_project(code, price, cost, name=None, **cells) -> dict:
    return {
        "project_code": code,
        "project_name": name,
        "contract_price": price,
        "purchase_cost": cost,
        **cells,
    }


def make_snapshot(code, day, **overrides) -> dict:
    return {
        "project_code": code,
        "report_date": date.fromisoformat(day),
        "project_type": "GS",
        **overrides,
    }


def make_upload(
    content, source_file="new.xlsx", received="2024-10-01", **overrides
) -> dict:
    return {
        "content": content,
        "source_file": source_file,
        "received_at": parse_utc_timestamp(received),
        **overrides,
    }


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. ``row_no`` and IDs default to the row number, most others to null."""
    columns = {}
    for column, data_type in TABLES[name].items():
        auto_increment = column == "row_no" or column.endswith("_id")
        default = "book.xlsx" if column == "source_file" else None
        values = [
            row.get(column, row_no if auto_increment else default)
            for row_no, row in enumerate(rows, start=1)
        ]
        if data_type.startswith("decimal"):
            arrow_type = pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        else:
            arrow_type = ARROW_TYPES[data_type]
            values = [
                str(value) if data_type == "string" and value is not None else value
                for value in values
            ]
        columns[column] = pa.array(values, arrow_type)
    return pa.table(columns)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except salaries, which defaults to ``SALARIES``."""
    tables.setdefault("salaries", SALARIES)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_text(output_dir: str) -> list[str]:
    """Read the lines of a Spark output directory in part-file order."""
    part_files = sorted(Path(output_dir.removeprefix("file:")).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


class RawCell(str):
    """The attributes and content of a cell as XML, for cells that are not plain text or numbers."""


SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
CARRIAGE_RETURN = {"\r": "&#13;"}
TIMESHEET_HEADER = ["Week", "Project", "Stage", "Team", "Task", "Hours"]
REGISTER_HEADER = ["Code", "Name", "Price", "Cost"]


def make_xlsx_parts(sheets: dict[str, list[list]]) -> dict[str, str]:
    """Build the XML parts of an xlsx archive from the given sheets. None omits a cell and ``[]`` omits a row."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        cells = "".join(
            render_cell(f"{chr(ord('A') + column)}{row_no}", value)
            for column, value in enumerate(values)
        )
        return f'<row r="{row_no}">{cells}</row>' if values else ""

    def render_relationships(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="link{i}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{path}"/>'
            for i, (rel_type, path) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'

    parts = {}
    for i, rows in enumerate(sheets.values()):
        rows_xml = "".join(
            render_row(*numbered_row) for numbered_row in enumerate(rows, start=1)
        )
        parts[f"xl/tab{i}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="link{i}"/>'
        for i, name in enumerate(sheets)
    )
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text, CARRIAGE_RETURN)}</t></si>'
        for text in shared_strings
    )
    return {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            *(("worksheet", f"/{path}") for path in parts),
            ("sharedStrings", "texts.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/texts.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
        **parts,
    }


def zip_parts(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def make_workbook_sheets(timesheet=(), gs=(), iss=()) -> dict[str, list[list]]:
    return {
        "ISS Project": [REGISTER_HEADER, *iss],
        "2024Q3 Work Hour": [TIMESHEET_HEADER, *timesheet],
        "GS Project": [REGISTER_HEADER, *gs],
    }


def make_workbook(timesheet=(), gs=(), iss=()) -> bytes:
    """Build a valid workbook from the given data rows."""
    return zip_parts(make_xlsx_parts(make_workbook_sheets(timesheet, gs, iss)))


def make_sheet_entry(text, hours, department="Design") -> list:
    return ["7/1-7/7", text, "design", department, "drawing", hours]
