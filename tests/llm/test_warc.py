"""Test that WARC records round-trip byte for byte through the content store and WARC files."""

import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit, substring

from tests.compare import assert_same_rows, collect_rows
from tilewright.llm import content_store, queries
from tilewright.llm.content_store import ContentStore
from tilewright.llm.corpus import TABLES
from tilewright.llm.warc import build_page_records, read_warc_files, write_warc_files
from tilewright.runtime import create_small_table

RECORDS_SCHEMA = "header binary, payload binary"


def make_warc_record(fields, block):
    return b"WARC/1.0\r\n%b\r\ncontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


# Synthetic crawl with unusual header formatting and a payload that looks like a WARC record.
HTTP = b"WARC-Type: response\r\nContent-Type: application/http;msgtype=response"
CRAWL_RECORDS = [
    make_warc_record(
        b"WARC-Type: warcinfo\r\nX-Folded: one\r\n two", b"software: none\r\n\r\nmore"
    ),
    make_warc_record(
        HTTP, b"HTTP/1.1 200 OK\r\nX: \xff\r\n\r\n" + make_warc_record(HTTP, b"\0\1")
    ),
    make_warc_record(
        HTTP, b"HTTP/1.1 404 Gone\r\n\r\n" + make_warc_record(HTTP, b"\0\1")
    ),
    make_warc_record(b"WARC-Type: metadata", b""),
    make_warc_record(b"WARC-Type: resource", bytes(range(256)) * 12_000),
]


def files(spark, *paths):
    return create_small_table(spark, [(str(path),) for path in paths], "path string")


def test_archived_pages_returns_metadata_for_every_page(spark, corpus):
    pages = [
        (page_id, html.encode())
        for page_id, html in corpus.rows("pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response", None)
        for page_id, payload in pages
    ]
    assert_same_rows(queries.archived_pages(spark, corpus.folder), expected)


@pytest.mark.parametrize("huge", [False, True])
def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, limits, huge
):
    if huge:
        limits(broadcastBytes=0, rowsPerSlice=2)
    large_html, small_html = "é" * 500, "x" * 999
    pages = [(page_id, large_html) for page_id in (3, 9, 9, 1, 2, None)]
    pages += [(4, small_html), (5, small_html), (6, None), (7, "")]
    rows = [
        (page_id, page_id and "http://a.example/ b\r\nWARC-Type: x", html)
        for page_id, html in pages
    ]
    create_small_table(spark, rows, TABLES["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("revisit", 9)
            if html == large_html and page_id != 9
            else ("response", None)
        )
        for page_id, html in pages
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_handles_multi_megabyte_header_and_payload(spark, tmp_path):
    page = (1, "http://a.example/" + "x" * 3_000_000, "é" * 3_000_000)
    create_small_table(spark, [page], TABLES["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert (
        queries.archived_pages(spark, str(tmp_path)).first().payload_bytes == 6_000_000
    )


def test_page_record_conforms_to_warc_spec(spark):
    page_df = create_small_table(
        spark, [(1, "http://a.example/", "é")], TABLES["pages"]
    )
    [(header, payload)] = collect_rows(
        build_page_records(page_df.withColumn("digest", lit(0)))
    )
    warc_header, http_header, remainder = header.split(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, remainder, payload) == ("WARC/1.1", b"", "é".encode())
    assert int(fields["Content-Length"]) == len(http_header) + 4 + len(payload)
    assert {
        "WARC-Type",
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
    } <= fields.keys()


def test_external_files_round_trip_with_deduplicated_payloads(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(CRAWL_RECORDS))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, CRAWL_RECORDS)))
    store = ContentStore(spark, str(tmp_path / "store"))
    for filename, batch_id in (("a.warc", 0), ("b.warc.gz", 1), ("b.warc.gz", 1)):
        store.add(read_warc_files(files(spark, tmp_path / filename)), batch_id)
    assert store.payloads.read().count() == len(CRAWL_RECORDS) - 1
    output_files_df = write_warc_files(
        store.records(), str(tmp_path / "out"), file_bytes=1
    )
    contents = [
        open(path.removeprefix("file:"), "rb").read()
        for path, _ in collect_rows(output_files_df)
    ]
    assert Counter(map(gzip.decompress, contents)) == Counter(CRAWL_RECORDS * 2)


def test_corrupt_payload_and_digest_collision_raise(spark, tmp_path, monkeypatch):
    records_df = create_small_table(
        spark, [(b"a", b"one"), (b"b", b"two")], RECORDS_SCHEMA
    )
    store = ContentStore(spark, str(tmp_path / "changed"))
    store.add(records_df)
    store.payloads.replace(store.payloads.read().withColumn("payload", lit(b"one")))
    with pytest.raises(Exception, match="missing or damaged payload"):
        store.records().collect()
    monkeypatch.setattr(
        content_store, "_address_of", lambda payload: substring(payload, 9, 1)
    )
    with pytest.raises(Exception, match="different payloads have the digest"):
        ContentStore(spark, str(tmp_path / "clash")).add(records_df)


@pytest.mark.parametrize(
    "content", [CRAWL_RECORDS[0][:-9], CRAWL_RECORDS[0] + b"junk"], ids=["cut", "junk"]
)
def test_malformed_file_raises(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match="broken.warc"):
        read_warc_files(files(spark, tmp_path / "broken.warc")).collect()


def test_empty_table(spark, tmp_path):
    create_small_table(spark, [], TABLES["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_rows(queries.archived_pages(spark, str(tmp_path))) == []
