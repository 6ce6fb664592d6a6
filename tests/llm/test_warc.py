"""Tests for WARC round trips and record recovery. All corruption is injected deliberately by the tests."""

import base64
import gzip
import hashlib
import random
import time
import tracemalloc
import zlib

import pytest

from marginbook.llm import queries, warc, warc_records
from marginbook.llm.warc_records import (
    STEP_BYTES,
    Gap,
    Record,
    build_gzip_member,
    build_record_member,
    recover_records,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    prose,
    table,
    with_conflicting_columns,
)

BLOCKS = [prose(60, i).encode() for i in range(6)]
GZIP_MEMBERS = [
    build_record_member(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:test:{i}>",
            "WARC-Date": "2024",
        },
        block,
        6,
    )
    for i, block in enumerate(BLOCKS)
]
UNCOMPRESSED_RECORDS = [gzip.decompress(member) for member in GZIP_MEMBERS]


def salvaged(archive: bytes) -> tuple[list[bytes], list[Gap]]:
    """Return intact record blocks and gaps, asserting that the recovered entries cover every byte exactly once."""
    entries = list(recover_records(archive))
    assert all(
        entry.block in BLOCKS
        for entry in entries
        if isinstance(entry, Record) and entry.rescued
    )
    assert [0, *(entry.offset + entry.length for entry in entries)] == [
        *(entry.offset for entry in entries),
        len(archive),
    ]
    gaps = [entry for entry in entries if isinstance(entry, Gap)]
    return [
        entry.block
        for entry in entries
        if isinstance(entry, Record) and not entry.rescued
    ], gaps


@pytest.mark.parametrize(
    "parts", [GZIP_MEMBERS, UNCOMPRESSED_RECORDS], ids=["gzip", "plain"]
)
def test_corruption_at_any_offset_does_not_affect_other_records(parts):
    before = b"".join(parts[:2])
    middle = parts[2]
    after = b"".join(parts[3:])
    assert salvaged(before + middle + after) == (BLOCKS, [])
    for offset in range(1, len(middle)):
        blocks, gaps = salvaged(before + middle[:offset] + after)
        assert blocks == BLOCKS[:2] + BLOCKS[3:] and [gap[:2] for gap in gaps] == [
            (len(before), offset)
        ]

        blocks, gaps = salvaged(
            before
            + middle[:offset]
            + bytes([middle[offset] ^ 0x55])
            + middle[offset + 1 :]
            + after
        )
        assert blocks == (BLOCKS[:2] + BLOCKS[3:] if gaps else BLOCKS)
        assert [gap[:2] for gap in gaps] in ([], [(len(before), len(middle))])


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (b"noise \x1f\x8b\x08 and WARC/1.0\r\n as false starts", "no version line"),
        (GZIP_MEMBERS[1][:-8] + bytes(8), "gzip member is corrupt"),
        (build_gzip_member(b"a sound member without a record", 6), "no version line"),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"WARC-Date", b"Other"),
            "header is malformed",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: -"),
            "content length is not a number",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: 99"),
            "block does not end at its stated length",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(BLOCKS[1], BLOCKS[1].upper()),
            "block digest differs",
        ),
    ],
    ids=range(7),
)
def test_gap_reports_validation_failure_reason(damaged, problem):
    blocks, gaps = salvaged(
        GZIP_MEMBERS[0] + damaged + UNCOMPRESSED_RECORDS[2] + GZIP_MEMBERS[3][:-3]
    )
    assert blocks == [BLOCKS[0], BLOCKS[2]]
    assert (
        gaps[0] == (len(GZIP_MEMBERS[0]), len(damaged), problem)
        and gaps[1].problem == "gzip member is cut off"
    )


def test_finds_record_after_garbage_across_scan_boundaries():
    for length in range(2 * STEP_BYTES - 12, 2 * STEP_BYTES + 4):
        for record_bytes in (UNCOMPRESSED_RECORDS[0], GZIP_MEMBERS[0]):
            assert salvaged(bytes(length) + record_bytes) == (
                BLOCKS[:1],
                [(0, length, "no version line")],
            )


def test_reads_archives_from_hadoop_only_filesystem(spark, tmp_path):
    garbage = bytes(warc.BATCH_BYTES + 5)
    (tmp_path / "crawl 100%.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + garbage + b"".join(GZIP_MEMBERS[1:])
    )
    (tmp_path / "empty.warc").touch()
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./data", tmp_path.as_uri()
    )
    entries = warc.scan_archives(spark, "viewfs://crawl/data").collect()
    assert [row.payload for row in entries if not row.problem] == BLOCKS
    assert [row.length for row in entries if row.problem] == [warc.BATCH_BYTES, 5]


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_member_yields_each_complete_record_once(level):
    member = build_gzip_member(b"".join(UNCOMPRESSED_RECORDS[:5]), level)
    for end in range(20, len(member), 7):
        inflated_size = len(zlib.decompressobj(31).decompress(member[:end]))
        expected = [
            block
            for i, block in enumerate(BLOCKS, 1)
            if len(b"".join(UNCOMPRESSED_RECORDS[:i])) <= inflated_size
        ]
        assert [
            entry.block
            for entry in recover_records(member[:end])
            if isinstance(entry, Record)
        ] == expected
        with_next_member = [
            entry.block
            for entry in recover_records(member[:end] + GZIP_MEMBERS[5])
            if isinstance(entry, Record)
        ]
        assert with_next_member == [*expected, BLOCKS[5]]


def test_record_without_digest_is_not_recovered_from_truncated_member():
    without_digest = UNCOMPRESSED_RECORDS[0].replace(b"WARC-Block-Digest", b"Comment")
    record, gap = recover_records(
        build_gzip_member(without_digest + UNCOMPRESSED_RECORDS[1], 6)[:-4]
    )
    assert (record.block, record.rescued, gap.problem) == (
        BLOCKS[1],
        True,
        "gzip member is cut off",
    )


@pytest.mark.parametrize(
    "line", [b"WARC/1.1\r\n", b"Note: WARC/1.1\r\n", b"Note: none\r\n", b"\x1f\x8b\x08"]
)
def test_spurious_record_markers_are_scanned_in_linear_time(line):
    garbage = b"WARC/1.1\r\n" + line * (1_000_000 // len(line))
    start_time = time.process_time()
    assert salvaged(garbage + b"\r\n\r\n" + UNCOMPRESSED_RECORDS[0]) == (
        BLOCKS[:1],
        [(0, len(garbage) + 4, "header is malformed")],
    )
    assert time.process_time() - start_time < 10


def test_long_header_is_not_truncated():
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:0>",
        "WARC-Date": "2024",
    }
    for length in (*range(800, 1_000), 300_000):
        target_uri = f"http://a.example/{'x' * length}/WARC/1.1"
        (record,) = recover_records(
            build_record_member(fields | {"WARC-Target-URI": target_uri}, b"block", 1)
        )
        assert record.fields["warc-target-uri"] == target_uri


def test_archive_nested_in_payload_is_not_parsed_as_records():
    nested = build_record_member(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": "<urn:test:9>",
            "WARC-Date": "2024",
        },
        UNCOMPRESSED_RECORDS[0],
        0,
    )
    assert salvaged(nested + gzip.decompress(nested)) == (
        [UNCOMPRESSED_RECORDS[0]] * 2,
        [],
    )
    assert [
        entry.block
        for entry in recover_records(
            build_gzip_member(b"".join(UNCOMPRESSED_RECORDS), 6)
        )
    ] == BLOCKS


@pytest.mark.parametrize(
    "window_bytes",
    [97, len(UNCOMPRESSED_RECORDS[0]), len(b"".join(UNCOMPRESSED_RECORDS)) + 10],
)
def test_single_member_archive_is_recovered_and_quarantined_once(
    monkeypatch, window_bytes
):
    monkeypatch.setattr(warc_records, "WINDOW_BYTES", window_bytes)
    member = build_gzip_member(
        b"".join(
            [
                UNCOMPRESSED_RECORDS[0],
                b"noise",
                UNCOMPRESSED_RECORDS[1],
                b"noise",
                *UNCOMPRESSED_RECORDS[2:],
            ]
        ),
        6,
    )
    entries = list(
        recover_records(member + member[:-1] + b"\x07" + GZIP_MEMBERS[0] + member[:-8])
    )
    assert [entry.block for entry in entries if isinstance(entry, Record)] == [
        *BLOCKS * 2,
        BLOCKS[0],
        *BLOCKS,
    ]
    assert [entry for entry in entries if isinstance(entry, Gap)] == [
        (0, len(member), "no version line"),
        (len(member), len(member), "gzip member is corrupt"),
        (
            2 * len(member) + len(GZIP_MEMBERS[0]),
            len(member) - 8,
            "gzip member is cut off",
        ),
    ]


def test_peak_memory_is_bounded_regardless_of_decompressed_size():
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:0>",
        "WARC-Date": "2024",
    }
    archive = build_gzip_member(
        gzip.decompress(build_record_member(fields, bytes(1 << 20), 1)) * 128, 1
    )
    tracemalloc.start()
    try:
        sizes = [len(entry.block) for entry in recover_records(archive)]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == [1 << 20] * 128 and peak < 6 * warc_records.WINDOW_BYTES


def test_recovers_intact_pages_and_quarantines_corrupt_record(spark, tmp_path):
    htmls = [prose(300, page_id % 40) for page_id in range(60)]
    pages_df = table(
        spark,
        "pages",
        [
            (page_id, f"https://a.example/{page_id}", html)
            for page_id, html in enumerate(htmls)
        ],
    )
    warc.write_archives(pages_df, str(tmp_path / "archives"), archive_bytes=8_000)
    archives = sorted((tmp_path / "archives").glob("part-*"))
    assert len(archives) > 3
    assert all(
        gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
        for path in archives
    )

    path, target = next(
        (path, record)
        for path in archives
        for record in recover_records(path.read_bytes())
        if record.fields.get("warc-page-id") == "7"
    )
    content = bytearray(path.read_bytes())
    content[target.offset + 50] ^= 0xFF
    path.write_bytes(content)

    records_df, gaps_df = warc.recover_archives(
        spark, str(tmp_path / "archives"), str(tmp_path / "salvaged")
    )
    (gap,) = gaps_df.collect()
    assert (
        gap.archive.endswith(path.name)
        and gap.content == content[target.offset : target.offset + target.length]
    )
    actual = {
        int(row.page_id): row.payload and row.payload.decode()
        for row in warc.resolve_revisits(records_df).collect()
    }
    assert actual == {
        page_id: None if page_id == 47 else html
        for page_id, html in enumerate(htmls)
        if page_id != 7
    }


def test_smallest_id_among_duplicate_payloads_is_the_response_record(spark, corpus):
    large_html = base64.b64encode(random.Random(1).randbytes(3_000)).decode() * 4_300
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        *EDGE_CASE_TEXTS[::-1],
        large_html,
    ]
    payloads = [(html or "").encode() for html in htmls]
    expected = []
    for i, payload in enumerate(payloads):
        type_and_ref = (
            ("response", None)
            if payloads.index(payload) == i
            else ("revisit", payloads.index(payload) - 3)
        )
        expected.append(
            (
                i - 3,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    urls = [
        None,
        "",
        "https://a.example/a b\r\nWARC-Type: forged",
        "https://例.example/ü",
    ]
    pages = [(i - 3, urls[i % 4], html) for i, html in enumerate(htmls)]
    assert sort_rows(
        queries.archived_pages(spark, corpus(pages=pages[::-1]))
    ) == sort_rows(expected)
    assert queries.archived_pages(spark, corpus()).isEmpty()


def test_handles_duplicate_rows_null_ids_and_small_payloads(spark, tmp_path):
    rows = [(2, "u", "long enough"), (None, "u", "long enough"), (3, "u", "tiny")] * 2
    warc.write_archives(
        with_conflicting_columns(table(spark, "pages", rows)),
        str(tmp_path / "archives"),
        min_revisit_bytes=5,
    )
    records_df, _ = warc.recover_archives(
        spark, str(tmp_path / "archives"), str(tmp_path / "salvaged")
    )
    assert records_df.select("record_id").distinct().count() == records_df.count()
    pages_df = warc.resolve_revisits(records_df).select(
        "page_id", "record_type", "refers_to", "payload_bytes"
    )
    duplicate_rows = [(None, "revisit", "2", 11), ("3", "response", None, 4)] * 2
    assert sort_rows(pages_df) == sort_rows(
        [("2", "response", None, 11), ("2", "revisit", "2", 11), *duplicate_rows]
    )
