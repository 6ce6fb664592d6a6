"""Serialize WARC records (ISO 28500) and recover them from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = zlib.MAX_WBITS | 16
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
CANDIDATE_START_PATTERN = re.compile(
    re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern
)
FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
STEP_BYTES = 16 << 10
# Consecutive search chunks overlap by more than the longest pattern, so no match is lost at a boundary.
OVERLAP_BYTES = 16
WINDOW_BYTES = 8 << 20
# Initial and maximum header read sizes. A header that exceeds the maximum is treated as corrupt.
USUAL_HEADER_BYTES = 1 << 10
LONGEST_HEADER_BYTES = 16 << 20
# Two fields hold URIs, which may end like a version line. More matches mean the header overran into other records.
VERSION_LIKE_FIELDS = 2


class Record(NamedTuple):
    """A WARC record with fields keyed by lowercase name. ``offset`` locates the record or its gzip member.

    ``rescued`` marks a record recovered from a corrupt member: its block digest is verified, but no
    checksum covers its fields. Its length is 0, because the member's bytes are reported as a gap.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes
    rescued: bool = False

    def http_head_and_payload(self) -> tuple[bytes, bytes]:
        """Split an HTTP message into head and payload. A non-HTTP block is returned entirely as payload."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        head, _, payload = self.block.partition(BLANK_LINE)
        return head, payload


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    offset: int
    length: int
    problem: str


class CorruptDataError(ValueError):
    """Raised when a gzip member or record fails validation."""


class BufferBytes:
    """A buffer view that supports bytes-style slicing without copying the whole file."""

    def __init__(self, buffer: bytes | memoryview | pa.Buffer):
        self._view = memoryview(buffer)

    def __len__(self) -> int:
        return len(self._view)

    def __getitem__(self, span: slice) -> bytes:
        return self._view[span].tobytes()

    def until(self, end: int) -> "BufferBytes":
        """Return a view truncated at ``end``."""
        return BufferBytes(self._view[:end])


class MemberBytes:
    """A sliceable view of a large gzip member's content that keeps only a few windows in memory.

    Each window after ``head`` is decompressed on demand from a checkpoint, which holds the archive
    position and decompressor state at the start of that window.
    """

    def __init__(
        self, archive: "Archive", head: bytes, checkpoints: list[tuple], size: int
    ):
        self._archive = archive
        self._head = head
        self._marks = checkpoints
        self._size = size
        self._recent: dict[int, bytes] = {}

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        width = len(self._head)
        window_starts = (
            range(start - start % width, stop, width) if start < stop else ()
        )
        return b"".join(
            self._window(base // width)[max(start - base, 0) : stop - base]
            for base in window_starts
        )

    def _window(self, index: int) -> bytes:
        if index and index not in self._recent:
            position, decompressor = self._marks[index - 1]
            self._recent = {
                i: window for i, window in self._recent.items() if abs(i - index) == 1
            }
            self._recent[index], _ = _inflate_window(
                self._archive, position, decompressor.copy()
            )
        return self._recent[index] if index else self._head


Archive = bytes | BufferBytes | MemberBytes


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC field format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record_member(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Serialize one record as its own gzip member, omitting fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return build_gzip_member(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE, level
    )


def build_gzip_member(content: bytes, level: int) -> bytes:
    """Gzip the content without a timestamp, so that a retried task writes identical bytes."""
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def recover_records(archive: bytes | pa.Buffer) -> Iterator[Record | Gap]:
    """Yield the valid records of a gzipped or plain archive, and the gaps between them, in order.

    After a validation failure, the scan tries each subsequent gzip magic number or version line
    until one passes validation, and reports the skipped bytes as one gap. Corrupt content inside a
    valid member is skipped the same way and reported once, at that member's offset. Records in a
    truncated or corrupt member are recovered if their block digests match.
    """
    return _scan_entries(BufferBytes(archive), inflating=True)


def _scan_entries(data: Archive, inflating: bool) -> Iterator[Record | Gap]:
    position, gap, recovered_ends = 0, None, {}
    while position < len(data):
        is_member = (
            inflating and data[position : position + len(GZIP_MAGIC)] == GZIP_MAGIC
        )
        is_member = is_member and (not gap or _is_plausible_gzip_start(data, position))
        try:
            if is_member:
                content, end, is_complete = _inflate_member(data, position)
                if not is_complete:
                    raise CorruptDataError("gzip member is cut off")
                entries = _scan_member(content, position, end - position)
            else:
                entries = [record := _parse_record(data, position)]
                end = position + record.length
                # Records in an uncompressed member also match the raw byte scan, so skip duplicates.
                if position < recovered_ends.get(record.fields["warc-record-id"], 0):
                    raise CorruptDataError("record was rescued already")
        except CorruptDataError as error:
            for record, decodable_end in (
                _recover_corrupt_member(data, position) if is_member else ()
            ):
                if gap:
                    yield gap._replace(length=position - gap.offset)
                gap, recovered_ends[record.fields["warc-record-id"]] = (
                    None,
                    decodable_end,
                )
                yield record
            gap = gap or Gap(position, 0, str(error))
            position = _find_next_match(
                CANDIDATE_START_PATTERN if inflating else VERSION_LINE,
                data,
                position + 1,
            )
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from entries
        position, gap = end, None
    if gap:
        yield gap._replace(length=position - gap.offset)


def _is_plausible_gzip_start(data: Archive, position: int) -> bool:
    """Cheaply reject false gzip matches, each of which could make zlib read a filename field until EOF."""
    try:
        return bool(
            zlib.decompressobj(GZIP_WBITS).decompress(
                data[position : position + 2 * USUAL_HEADER_BYTES], 1
            )
        )
    except zlib.error:
        return False


def _recover_corrupt_member(
    data: BufferBytes, position: int
) -> Iterator[tuple[Record, int]]:
    """Yield each digest-verified record in a corrupt member's decodable prefix, with that prefix's end offset."""
    decodable_end = _find_last_decodable_byte(data, position)
    content, _, _ = _inflate_member(data.until(decodable_end), position)
    for entry in _scan_entries(content, inflating=False):
        if isinstance(entry, Record) and _digest_algorithm(entry.fields):
            yield entry._replace(offset=position, length=0, rescued=True), decodable_end


def _find_last_decodable_byte(data: Archive, position: int) -> int:
    """Find where the decodable prefix ends. zlib discards a failing chunk's output, so retry at half the size."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    chunk_size = STEP_BYTES
    while chunk_size and position < len(data):
        trial = decompressor.copy()
        try:
            trial.decompress(data[position : position + chunk_size])
        except zlib.error:
            chunk_size //= 2
        else:
            decompressor, position = trial, position + chunk_size
    return min(position, len(data))


def _scan_member(content: Archive, offset: int, length: int) -> Iterator[Record | Gap]:
    gap_reported = False
    for entry in _scan_entries(content, inflating=False):
        if isinstance(entry, Record) or not gap_reported:
            yield entry._replace(offset=offset, length=length)
        gap_reported |= isinstance(entry, Gap)


def _find_next_match(pattern: re.Pattern, data: Archive, position: int) -> int:
    """Return the offset of the next match, or ``len(data)`` if there is none."""
    for start in range(position, len(data), STEP_BYTES):
        if (
            match := pattern.search(data[start : start + STEP_BYTES + OVERLAP_BYTES])
        ) and match.start() < STEP_BYTES:
            return start + match.start()
    return len(data)


def _inflate_member(data: Archive, position: int) -> tuple[Archive, int, bool]:
    """Return a member's decompressed content, its end offset, and whether its CRC and size were verified.

    An archive gzipped as a whole is a single member, so its content may not fit in memory.
    """
    decompressor = zlib.decompressobj(GZIP_WBITS)
    head, position = _inflate_window(data, position, decompressor)
    checkpoints, size = [], len(head)
    while not decompressor.eof and size == (len(checkpoints) + 1) * WINDOW_BYTES:
        checkpoints.append((position, decompressor.copy()))
        window, position = _inflate_window(data, position, decompressor)
        size += len(window)
    return (
        MemberBytes(data, head, checkpoints, size) if checkpoints else head,
        position,
        decompressor.eof,
    )


def _inflate_window(data: Archive, position: int, decompressor) -> tuple[bytes, int]:
    """Return up to ``WINDOW_BYTES`` of decompressed content and the position to resume from."""
    parts, remaining = [], WINDOW_BYTES
    while remaining and not decompressor.eof:
        chunk = data[position : position + STEP_BYTES]
        try:
            parts.append(decompressor.decompress(chunk, remaining))
        except zlib.error as error:
            raise CorruptDataError("gzip member is corrupt") from error
        if not (chunk or parts[-1]):
            break
        position += len(chunk) - len(
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
        remaining -= len(parts[-1])
    return b"".join(parts), position


def _parse_record(data: Archive, start: int) -> Record:
    if not (version_match := VERSION_LINE.match(data[start : start + OVERLAP_BYTES])):
        raise CorruptDataError("no version line")
    fields, block_start = _read_header(data, start + version_match.end())
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptDataError("content length is not a number")
    end = block_start + int(fields["content-length"])
    if data[end : end + len(BLANK_LINE)] != BLANK_LINE:
        raise CorruptDataError("block does not end at its stated length")
    block = data[block_start:end]
    if not _digest_matches(fields, block):
        raise CorruptDataError("block digest differs")
    return Record(start, end + len(BLANK_LINE) - start, fields, block)


def _read_header(data: Archive, start: int) -> tuple[dict[str, str], int]:
    """Return the header fields at ``start`` and the block's offset. Parsing stops at the first non-field line."""
    size = USUAL_HEADER_BYTES
    while True:
        fields, end = _parse_fields(window := data[start : start + size])
        if window.startswith(b"\r\n", end) and all(
            name in fields for name in MANDATORY_FIELDS
        ):
            return fields, start + end + 2
        if (
            window.find(b"\n", end) >= 0
            or len(window) < size
            or size >= LONGEST_HEADER_BYTES
        ):
            raise CorruptDataError("header is malformed")
        size *= 4


def _parse_fields(header: bytes) -> tuple[dict[str, str], int]:
    fields, position, version_line_count = {}, 0, 0
    while line := FIELD.match(header, position):
        version_line_count += line[2].endswith((b"WARC/1.0", b"WARC/1.1"))
        # A repeated mandatory field means a truncated header has run into the next record's header.
        is_duplicate = (
            name := line[1].decode().lower()
        ) in fields and name in MANDATORY_FIELDS
        if is_duplicate or version_line_count > VERSION_LIKE_FIELDS:
            break
        value = re.sub(rb"\r\n[ \t]+", b" ", line[2]) if b"\n" in line[2] else line[2]
        fields[name], position = value.strip().decode(errors="replace"), line.end()
    return fields, position


def _digest_algorithm(fields: Mapping[str, str]) -> str | None:
    algorithm = fields.get("warc-block-digest", "").lower().partition(":")[0]
    return algorithm if algorithm in DIGEST_ALGORITHMS else None


def _digest_matches(fields: Mapping[str, str], block: bytes) -> bool:
    """Check the block against its base32 or hex digest. A missing digest or unknown algorithm passes."""
    if not (algorithm := _digest_algorithm(fields)):
        return True
    expected = fields["warc-block-digest"].lower().partition(":")[2]
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
