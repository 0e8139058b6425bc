"""Tests for the WARC file format and write/read round trips."""

import hashlib
import struct

import pytest
import zstandard

from adtrove.llm import warc
from tests.llm.corpus import generate_text
from tests.support.tables import to_row_multiset

HTML_TEMPLATE = (
    "<!DOCTYPE html><html><head><style>"
    + generate_text(0, 100)
    + "</style></head><body>{}</body></html>"
)
SHARED, SMALL = "é" * 50, "x" * 99
URL = "https://example.org/"

# (page_id, url, html, expected refers_to). refers_to is the original page's ID for revisit records, else None.
EDGE_CASE_PAGES = [
    (5, URL, SHARED, -3),
    (-3, URL, SHARED, None),
    (-3, URL, SHARED, None),
    (None, URL, SHARED, -3),
    (6, URL, SMALL, None),
    (7, URL, SMALL, None),
    (8, None, None, None),
    (9, "https://example.org/a b\r\nWARC-Type: é", "", None),
    (10, URL, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0😀", None),
    (11, URL, generate_text(1, 300_000), None),
]


def pages(spark, rows):
    df = spark.createDataFrame(
        [row[:3] for row in rows], "page_id bigint, url string, html string"
    )
    return df.selectExpr("*", "1 AS payload", "2 AS digest", "3 AS refers_to")


def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path):
    archive_dir = str(tmp_path / "an archive")
    index_df = warc.write_archives(
        pages(spark, EDGE_CASE_PAGES), archive_dir, file_bytes=1
    )
    records_df = warc.read_archives(spark, archive_dir)

    def build_expected_record(page_id, _, html, refers_to):
        payload = (html or "").encode()
        record_type = "response" if refers_to is None else "revisit"
        stored_payload = payload if refers_to is None else None
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            stored_payload,
        )

    assert to_row_multiset(records_df.drop("url")) == to_row_multiset(
        build_expected_record(*page) for page in EDGE_CASE_PAGES
    )
    assert index_df.select("file").distinct().count() == len(EDGE_CASE_PAGES)
    escaped_url = "https://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    assert {row.url for row in records_df.select("url").collect()} == {
        URL,
        "about:blank",
        escaped_url,
    }


def test_file_contains_zstd_dictionary_then_one_frame_per_record(spark, tmp_path):
    rows = [
        (page_id, f"{URL}{page_id}", HTML_TEMPLATE.format(generate_text(page_id, 20)))
        for page_id in range(200)
    ]
    index_df = warc.write_archives(
        pages(spark, rows).coalesce(1), str(tmp_path / "archive")
    )
    (content,) = (file.read_bytes() for file in tmp_path.glob("archive/*"))
    magic, dict_size = struct.unpack("<II", content[:8])
    assert magic == 0x184D2A5D

    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    remaining = content[8 + dict_size :]
    records = []
    while remaining:
        frame = zstandard.get_frame_parameters(remaining)
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        assert frame.has_checksum and (frame.dict_id, frame.content_size) == (
            dictionary.dict_id(),
            len(records[-1]),
        )
        remaining = decompressor.unused_data
    assert [record.split(b"\r\n\r\n")[2].decode() for record in records] == [
        html for *_, html in rows
    ]
    assert 2 * (len(content) - dict_size) < sum(
        len(zstandard.compress(record, 6)) for record in records
    )

    fetched_df = warc.fetch_records(
        index_df.filter("page_id IN (7, 150)"), str(tmp_path / "archive")
    )
    assert to_row_multiset(
        fetched_df.selectExpr("page_id", "url", "string(payload)")
    ) == to_row_multiset([rows[7], rows[150]])


def test_uncommitted_files_from_discarded_attempt_are_not_read(
    spark, tmp_path, monkeypatch
):
    original_settle = warc.settle

    def settle_twice(df):
        original_settle(df)
        return original_settle(df)

    monkeypatch.setattr(warc, "settle", settle_twice)
    warc.write_archives(pages(spark, EDGE_CASE_PAGES[:6]), str(tmp_path / "archive"))
    assert list(tmp_path.glob("archive/.*.open"))
    assert warc.read_archives(spark, str(tmp_path / "archive")).count() == 6


def test_truncated_record_raises(spark, tmp_path):
    # Deliberately truncated: the body is shorter than its Content-Length.
    (tmp_path / "cut.warc.zst").write_bytes(
        zstandard.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nHTTP")
    )
    with pytest.raises(Exception, match="damaged record"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_creates_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    assert (
        warc.write_archives(pages(spark, []), archive_dir).isEmpty()
        and warc.read_archives(spark, archive_dir).isEmpty()
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, []), archive_dir)
