"""Parse xlsx files into rows of raw cell values inside Spark tasks.

Parsing uses only the standard library and streams every part, so task memory does not grow with a
file's uncompressed size. Row interpretation and workbook validation happen in Spark; see
``workbooks``.
"""

import io
import posixpath
import string
import sys
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS = tuple(f"cell_{number}" for number in range(1, 7))
ROW_SCHEMA = pa.schema(
    [
        ("upload_id", pa.int64()),
        ("source_file", pa.string()),
        ("sheet", pa.string()),
        ("row_no", pa.int64()),
        ("width", pa.int32()),
        *((cell, pa.string()) for cell in CELLS),
        ("references", pa.map_(pa.int32(), pa.int64())),
    ]
)
# Sentinel in the sheet column of a file's last row, emitted only if the whole file was read.
END_OF_FILE = "end"
# Sentinel in the sheet column for an uncached shared string: row_no is its index and cell_1 its text.
SHARED_STRING = "shared"
COLUMN_NUMBER_BY_LETTER = {
    letter: number for number, letter in enumerate(string.ascii_uppercase, start=1)
}
SHARED_STRING_CACHE_BYTES = 16 * 2**20
BYTES_PER_BATCH = 2**21
BYTES_PER_ROW = 200
BYTES_PER_READ = 2**18

# (sheet, row offset from the header, values by column number,
# unresolved shared string indexes by column number)
Row = tuple[str, int, dict[int, str], dict[int, int]]


def unpack_uploads(
    uploads: Iterator[pa.RecordBatch],
    sheet_names: Mapping[str, str],
    held_bytes: int = SHARED_STRING_CACHE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Convert batches of ``upload_id``, ``source_file`` and ``content`` into batches of sheet rows."""
    columns = range(1, len(CELLS) + 1)
    rows = []
    batch_bytes = 0
    for upload_id, source_file, content in (
        upload for batch in uploads for upload in zip(*batch.columns)
    ):
        upload_key = (upload_id.as_py(), source_file.as_py())
        for sheet, row_no, cells, references in _iter_readable_rows(
            content.as_py(), sheet_names, held_bytes
        ):
            rows.append(
                (
                    *upload_key,
                    sheet,
                    row_no,
                    max(cells, default=0),
                    *map(cells.get, columns),
                    references or None,
                )
            )
            batch_bytes += BYTES_PER_ROW + sum(map(len, cells.values()))
            if batch_bytes >= BYTES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=ROW_SCHEMA)
                rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=ROW_SCHEMA)


def _iter_readable_rows(
    content: bytes, sheet_names: Mapping[str, str], held_bytes: int
) -> Iterator[Row]:
    try:
        yield from read_workbook(content, sheet_names, held_bytes)
    except Exception:
        # Corrupt archives and XML raise many exception types, all of which mean this file is unreadable.
        # That includes MemoryError, which only occurs for a cell far larger than the format allows.
        return
    yield END_OF_FILE, 0, {}, {}


def read_workbook(
    content: bytes, sheet_names: Mapping[str, str], held_bytes: int
) -> Iterator[Row]:
    """Yield the rows of the required sheets, starting each with an empty row so blank sheets are detectable.

    The first ``held_bytes`` of shared strings are cached and resolved here. The rest are emitted
    as rows for Spark to join to the cells that reference them.
    """
    registers = {sheet_names[sheet]: sheet for sheet in ("gs", "iss")}
    with ZipFile(io.BytesIO(content)) as archive:
        (workbook_path,) = (
            path
            for rel_type, path in _links(archive, "").values()
            if rel_type == "officeDocument"
        )
        relationships = _links(archive, workbook_path)
        sheet_paths = {}
        for sheet_element in _iter_children(archive, workbook_path, "*/{*}sheets"):
            name = sheet_element.get("name", "")
            (rel_id,) = (
                value
                for attribute, value in sheet_element.items()
                if attribute.endswith("}id")
            )
            part = archive.getinfo(relationships[rel_id][1])
            if sheet := (
                "timesheet"
                if name.endswith(sheet_names["timesheet_suffix"])
                else registers.get(name)
            ):
                sheet_paths.setdefault(sheet, part.filename)

        string_paths = [
            path
            for rel_type, path in relationships.values()
            if rel_type == "sharedStrings"
        ]
        cached_strings, string_count = [], 0
        for text in (
            _text(item)
            for path in string_paths
            for item in _iter_children(archive, path, "{*}sst")
        ):
            held_bytes -= sys.getsizeof(text)
            if held_bytes >= 0:
                cached_strings.append(text)
            elif text:
                yield SHARED_STRING, string_count, {1: text}, {}
            string_count += 1

        for sheet, path in sheet_paths.items():
            yield sheet, 0, {}, {}
            row_number = 0
            for row in _iter_children(archive, path, "*/{*}sheetData"):
                row_number = int(row.get("r", row_number + 1))
                if not 0 < row_number < 2**32:
                    raise ValueError(f"row number {row_number}")
                yield sheet, row_number - 1, *_parse_cells(
                    row, cached_strings, string_count
                )

        # Read the remaining members to EOF to verify their CRCs. Parsed members are already verified.
        for path in set(archive.namelist()) - {
            workbook_path,
            *string_paths,
            *sheet_paths.values(),
        }:
            with archive.open(path) as member:
                while member.read(BYTES_PER_READ):
                    pass


def _links(archive: ZipFile, part_path: str) -> dict[str, tuple[str, str]]:
    """Return the type and archive path of each of a part's relationships, keyed by relationship ID."""
    folder, name = posixpath.split(part_path)
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in _iter_children(
            archive, posixpath.join(folder, "_rels", f"{name}.rels"), "{*}Relationships"
        )
    }


def _iter_children(archive: ZipFile, path: str, parent_path: str) -> Iterator[Element]:
    """Stream the children of an element in an XML part, releasing them from memory once yielded."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(path) as part:
        while chunk := part.read(BYTES_PER_READ):
            parser.feed(chunk)
            for parent in document.iterfind(parent_path):
                # The last child may continue in the next chunk.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _parse_cells(
    row: Element, cached_strings: list[str], string_count: int
) -> tuple[dict[int, str], dict[int, int]]:
    """Return a row's values and its references to uncached shared strings, skipping error and empty cells."""
    namespace = _get_namespace(row)
    values, references, column = {}, {}, 0
    for cell in row.findall(namespace + "c"):
        address, cell_type = cell.get("r"), cell.get("t")
        if address:
            letters = address.rstrip("0123456789")
            column = COLUMN_NUMBER_BY_LETTER.get(letters) or _column_number(letters)
        else:
            column += 1
        if cell_type == "inlineStr":
            value = "".join(map(_text, cell.findall(namespace + "is")))
        else:
            value = cell.findtext(namespace + "v")
            if cell_type == "s" and value:
                if not 0 <= (index := int(value)) < string_count:
                    raise ValueError(f"shared string {index}")
                if index >= len(cached_strings):
                    references[column] = index
                    continue
                value = cached_strings[index]
        if value and cell_type != "e":
            values[column] = value
    return values, references


def _text(item: Element) -> str:
    """Concatenate an item's plain text and rich text runs, excluding phonetic hints."""
    namespace = _get_namespace(item)
    return "".join(
        [
            part.findtext(namespace + "t", "")
            for part in (item, *item.findall(namespace + "r"))
        ]
    )


def _column_number(letters: str) -> int:
    if not (letters.isalpha() and len(letters) <= 3):
        raise ValueError(f"column {letters}")
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number
