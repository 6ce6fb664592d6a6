"""Write WARC files with duplicate payloads stored as revisit records, and recover records from corrupt files."""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    md5,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marginbook.llm.rows import column, repeat_rows
from marginbook.llm.warc_records import (
    Gap,
    Record,
    build_gzip_member,
    build_record_member,
    recover_records,
    format_sha1_digest,
)
from marginbook.operators.joins import lookup_join
from marginbook.sources.scratch import interim_tables
from marginbook.sources.sinks import write_table

ARCHIVE_BYTES = 16 << 20
COMPRESSION_LEVEL = 4
BATCH_BYTES = 4 << 20
ENTRY_OVERHEAD_BYTES = 1024
PAGE_ID_FIELD = "WARC-Page-ID"
ARCHIVE_INFO = b"software: marginbook\r\nformat: WARC File Format 1.1\r\n"
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_OPTIONS = {
    "recursiveFileLookup": "true",
    # Bypass Hadoop's default checksum verification, which rejects an entire local file over one corrupt byte.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "rescued": pa.bool_(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


class RecoveryResult(NamedTuple):
    """The records that passed validation and the log of quarantined byte ranges."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to a new directory of gzipped WARC 1.1 files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ID becomes
    a response record and the others become revisit records that refer to it. Each file starts with a
    warcinfo record and rolls over on reaching ``archive_bytes``. Spark commits and names the files,
    so task retries leave no orphan files.

    Null HTML is written as an empty payload, and a null URL as ``UNKNOWN_URL``. A null ID sorts last
    and is omitted from its record. Duplicate rows each get a unique record ID, and only one of them
    can be the response that revisits refer to. Large payloads are never split or truncated, so a file
    can exceed the target size. Other columns are not read. Empty input produces no records.
    """
    payload = coalesce(column(html_column).cast("binary"), lit(b""))
    df = pages.select(
        column(id_column).alias("id"),
        column(url_column).alias("url"),
        payload.alias("payload"),
    )
    capture = struct(
        col("id").isNull().alias("nameless"),
        "id",
        coalesce("url", lit(UNKNOWN_URL)).alias("url"),
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    content = expr(
        "struct(sha2(payload, 256) AS key, sha1(payload) AS sha1, length(payload) AS size)"
    )
    df = df.select(capture.alias("capture"), content.alias("content"), "payload")
    is_dedup_eligible = col("content.size") >= min_revisit_bytes

    with interim_tables(pages.sparkSession) as store:
        captures = store(
            df.groupBy(
                "capture",
                "content",
                when(~is_dedup_eligible, col("payload")).alias("payload"),
            ).count()
        )
        originals = (
            captures.where(is_dedup_eligible)
            .groupBy("content")
            .agg(F.min("capture").alias("original"))
        )
        remaining_captures = lookup_join(
            repeat_rows(captures, "count").drop("count"), originals, ["content"]
        ).where(~col("capture").eqNullSafe(col("original")) | (col("copy_no") > 0))
        response_aggs = F.min("capture").alias("capture"), any_value("payload").alias(
            "payload"
        )
        responses = df.where(is_dedup_eligible).groupBy("content").agg(*response_aggs)
        records = responses.withColumn("copy_no", lit(0)).unionByName(
            remaining_captures, allowMissingColumns=True
        )
        records = records.select(
            _record_id("capture", col("copy_no")).alias("record_id"),
            col("capture.id").cast("string").alias("page_id"),
            "capture.url",
            "content.sha1",
            "content.size",
            "payload",
            when(col("original").isNotNull(), _record_id("original", lit(0))).alias(
                "original_id"
            ),
            col("original.url").alias("original_url"),
        )
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        archives = records.mapInArrow(
            partial(_build_archives, date=date, archive_bytes=archive_bytes),
            "archive binary",
        )
        # Spark has no binary sink, but the text sink writes bytes unchanged and appends the line separator to each row.
        archives.select(col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(path, lineSep="\0")


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records and gaps from the plain or gzipped WARC files at ``path`` as ``ENTRY_SCHEMA`` rows.

    ``problem`` is null for a record. For a gap (a corrupt byte range), it names the failed check and
    ``payload`` holds the quarantined bytes; large gaps span multiple rows. ``payload_digest`` is the
    Base32 SHA-1 of the payload as read. A ``rescued`` record comes from a corrupt gzip member: its
    content block is verified, but its header fields are not. Corruption never fails the job, and
    empty files produce no rows.

    Files can be on any storage that Spark supports, and each is loaded in full by a single task.
    Spark rejects files of 2 GB or more. Gzip members are decompressed in chunks, so the decompressed
    file does not need to fit in memory.
    """
    archives = (
        spark.read.format("binaryFile")
        .options(**READ_OPTIONS)
        .load(path)
        .select("path", "content")
    )
    return archives.mapInArrow(_parse_archive_batches, from_arrow_schema(ENTRY_SCHEMA))


def recover_archives(
    spark: SparkSession, path: str, output_path: str, keep_payloads: bool = True
) -> RecoveryResult:
    """Scan the archives once and write their records and gaps to separate Parquet partitions.

    If ``keep_payloads`` is false, record payloads are dropped, leaving only an index. Gaps always retain their bytes.
    """
    is_corrupt = col("problem").isNotNull()
    entries = scan_archives(spark, path).withColumn(
        "part", when(is_corrupt, "quarantine").otherwise("records")
    )
    if not keep_payloads:
        entries = entries.withColumn("payload", when(is_corrupt, col("payload")))
    written_entries = write_table(entries, output_path, "part")
    return RecoveryResult(
        written_entries.where("part = 'records'").drop("part", "problem"),
        written_entries.where("part = 'quarantine'").selectExpr(
            "archive", "offset", "length", "problem", "payload AS content"
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return response and revisit records as pages, joining each revisit to its original response's payload.

    ``page_id`` and ``refers_to`` (the page ID of a revisit's response) are strings. A revisit whose
    response is missing keeps its declared digest and has a null payload, size and ``refers_to``.
    """
    fields = col("fields")
    is_revisit = col("record_type") == "revisit"
    page_id = fields[PAGE_ID_FIELD.lower()]
    captures = records.where(col("record_type").isin("response", "revisit")).select(
        page_id.alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        "record_type",
        when(is_revisit, fields["warc-refers-to"])
        .otherwise(col("record_id"))
        .alias("record_id"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("stated_digest"),
    )
    responses = records.where("record_type = 'response'").select(
        "record_id",
        page_id.alias("response_id"),
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    return lookup_join(
        captures, responses.dropDuplicates(["record_id"]), ["record_id"]
    ).select(
        "page_id",
        "url",
        "record_type",
        when(is_revisit, col("response_id")).alias("refers_to"),
        "payload",
        "payload_bytes",
        coalesce("payload_digest", "stated_digest").alias("payload_digest"),
    )


def _record_id(capture_column: str, copy_no: Column) -> Column:
    return md5(concat_ws(" ", to_json(capture_column), "content.key", copy_no))


def _format_urn(hex_digits: str | None) -> str | None:
    return hex_digits and f"<{uuid.UUID(hex_digits, version=3).urn}>"


def _escape_field_value(value: str | None) -> str | None:
    """Percent-encode spaces and control characters to prevent header injection."""
    return value and re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", value
    )


def _serialize_record(record: dict, date: str) -> bytes:
    is_revisit = record["original_id"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_urn(record["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_field_value(record["url"]),
        PAGE_ID_FIELD: _escape_field_value(record["page_id"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_urn(record["original_id"]),
            "WARC-Refers-To-Target-URI": _escape_field_value(record["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['size']}\r\n\r\n"
    return build_record_member(
        fields, http_head.encode() + (record["payload"] or b""), COMPRESSION_LEVEL
    )


def _build_archives(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield serialized archives without their trailing zero byte, which the sink appends as the line separator."""

    def start_archive(first_record_id: str) -> bytearray:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _format_urn(
                uuid.uuid3(uuid.UUID(first_record_id), "warcinfo").hex
            ),
            "WARC-Date": date,
            "Content-Type": "application/warc-fields",
        }
        return bytearray(build_record_member(fields, ARCHIVE_INFO, COMPRESSION_LEVEL))

    def finalize_archive(archive: bytearray) -> pa.RecordBatch:
        # A gzip member ends with the high byte of its uncompressed size, which is nonzero at 16 MB or more.
        # In that case, append an empty member so the archive still ends with a zero byte.
        if archive[-1]:
            archive += build_gzip_member(b"", COMPRESSION_LEVEL)
        return pa.record_batch(
            {"archive": pa.array([memoryview(archive)[:-1]], pa.binary())}
        )

    archive = None
    for batch in batches:
        for record in (
            record
            for start in range(0, len(batch), 256)
            for record in batch.slice(start, 256).to_pylist()
        ):
            archive = archive or start_archive(record["record_id"])
            archive += _serialize_record(record, date)
            if len(archive) >= archive_bytes:
                yield finalize_archive(archive)
                archive = None
    if archive:
        yield finalize_archive(archive)


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, archive in _files(batches):
        for entry in recover_records(archive):
            for row in (
                _gap_to_rows(entry, archive)
                if isinstance(entry, Gap)
                else [_record_to_row(entry)]
            ):
                rows.append(row | {"archive": path})
                buffered_bytes += len(row["payload"]) + ENTRY_OVERHEAD_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        yield from zip(
            batch["path"].to_pylist(),
            (content.as_buffer() for content in batch["content"]),
        )


def _gap_to_rows(gap: Gap, archive: pa.Buffer) -> Iterator[dict]:
    end = gap.offset + gap.length
    for offset in range(gap.offset, end, BATCH_BYTES):
        chunk = archive[offset : min(offset + BATCH_BYTES, end)].to_pybytes()
        yield {
            "offset": offset,
            "length": len(chunk),
            "problem": gap.problem,
            "payload": chunk,
        }


def _record_to_row(record: Record) -> dict:
    http_head, payload = record.http_head_and_payload()
    return {
        "offset": record.offset,
        "length": record.length,
        "rescued": record.rescued,
        "record_type": record.fields["warc-type"],
        "record_id": record.fields["warc-record-id"],
        "fields": record.fields,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": format_sha1_digest(payload).removeprefix("sha1:"),
    }
