"""Test that archives are valid WARC files, deduplicate payloads and round-trip every page."""

from __future__ import annotations

import gzip
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, data_dir
from wreckoner.errors import InputError
from wreckoner.llm import warc
from wreckoner.llm.queries import archived_pages

# Synthetic pages. One payload mimics an embedded WARC record.
FORGED_RECORD_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n"
    + random_text(1, 30)
)
PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", FORGED_RECORD_PAYLOAD)
        for page_id in range(60, 10, -1)
    ),
    (1, "http://example.com/é", "é" * 50),
    (2, None, "é" * 50),
    (3, "http://example.com/short", "x" * 99),
    (4, "http://example.com/short", "x" * 99),
    (5, "http://example.com/null", None),
    (6, "http://example.com/empty", ""),
    (7, "http://example.com/twice", random_text(2, 30)),
    (7, "http://example.com/twice", random_text(2, 30)),
    (None, "http://example.com/unnumbered", random_text(2, 30)),
    (8, "http://example.com/huge", "long " * 3_500_000),
]


def write(spark, pages, output_dir, **options):
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = warc.pages_to_captures(with_conflicting_columns(pages_df))
    return warc.write_deduplicated(captures, str(output_dir), **options)


def test_round_trip_with_edge_case_pages_and_payload_skew(spark, tmp_path, as_if_large):
    write(spark, PAGES, tmp_path / "out")
    refers_to = {2: 1, None: 7, **dict.fromkeys(range(12, 61), 11)}
    records = warc.read_archives(spark, str(tmp_path / "out"))
    assert records.filter("record_type = 'revisit' AND payload IS NULL").count() == len(
        refers_to
    )
    assert_rows(
        warc.resolve_revisits(records).select("page_id", "url", "payload", "refers_to"),
        [
            (page_id, url, (html or "").encode(), refers_to.get(page_id))
            for page_id, url, html in PAGES
        ],
    )


def test_each_record_is_a_gzip_member_with_valid_headers(spark, tmp_path):
    pages = [
        (1, "http://example.com/a b\r\nWARC-Type: x", FORGED_RECORD_PAYLOAD),
        (2, None, FORGED_RECORD_PAYLOAD),
    ]
    paths = write(spark, pages, tmp_path / "out")
    headers_by_type = {}
    for path in paths:
        assert path.endswith(".warc.gz")
        content = Path(path.removeprefix("file:")).read_bytes()
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            raw_headers, _, body = decompressor.decompress(content).partition(
                b"\r\n\r\n"
            )
            version, *lines = raw_headers.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            assert decompressor.eof and version == "WARC/1.1"
            assert body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            headers_by_type[headers["WARC-Type"]], content = (
                headers,
                decompressor.unused_data,
            )
    response = headers_by_type["response"]
    revisit = headers_by_type["revisit"]
    assert response["WARC-Target-URI"] == "http://example.com/a%20b%0D%0AWARC-Type:%20x"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")


def test_existing_archives_can_be_deduplicated(spark, tmp_path):
    write(spark, PAGES[:5], tmp_path / "raw", min_bytes=10**9)
    captures = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "raw")))
    warc.write_deduplicated(captures, str(tmp_path / "small"))
    records = warc.read_archives(spark, str(tmp_path / "small"))
    assert_rows(
        records.groupBy("record_type").count(), [("response", 1), ("revisit", 4)]
    )


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately truncated record.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record))
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    write(spark, [], tmp_path / "out")
    assert (
        warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "out"))).count()
        == 0
    )


def test_supplied_pages_match_reference_sql(spark):
    dataset_dir = data_dir("sf0.01")
    assert_matches_sql(
        archived_pages(spark, dataset_dir), dataset_dir, "archived_pages"
    )


def make_third_party_record(page_id, record_type, digest, payload=b""):
    """Build a synthetic record in the style of other crawlers, with a SHA-1 digest and no WARC-Refers-To."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    headers = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:test:{page_id}>\r\n"
        f"Page-ID: {page_id}\r\nWARC-Date: 2024-01-0{page_id}T00:00:00Z\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return headers.encode() + block + b"\r\n\r\n"


def test_digest_only_revisits_are_resolved_and_rewritten(spark, as_if_large, tmp_path):
    payload_a, payload_b = (random_text(seed, 40).encode() for seed in (1, 2))
    crawl = [
        (3, "response", "AAAA", payload_a),
        (2, "response", "AAAA", payload_a),
        (4, "revisit", "aaaa"),
    ]
    crawl += [(5, "response", "BBBB", payload_b), (6, "revisit", "BBBB")]
    for record in crawl:
        (tmp_path / f"{record[0]}.warc").write_bytes(make_third_party_record(*record))

    def read_resolved(archive_dir):
        records = warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))
        return {row.page_id: (row.refers_to, row.payload) for row in records.collect()}

    expected = {
        2: (None, payload_a),
        3: (None, payload_a),
        4: (2, payload_a),
        5: (None, payload_b),
        6: (5, payload_b),
    }
    assert read_resolved(tmp_path) == expected
    warc.write_deduplicated(
        warc.read_captures(spark, str(tmp_path)), str(tmp_path / "again")
    )
    assert read_resolved(tmp_path / "again") == expected | {3: (2, payload_a)}


def test_revisit_without_response_raises_input_error(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(make_third_party_record(1, "revisit", "AAAA"))
    with pytest.raises(InputError, match="no response for <urn:test:1>"):
        warc.read_captures(spark, str(tmp_path))
