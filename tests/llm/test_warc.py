import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from seqfeed.llm import queries
from seqfeed.llm.corpus import SCHEMAS, read_table
from seqfeed.llm.warc import read_warc, write_warc
from seqfeed.llm.warc_records import Crawl, read_pages
from seqfeed.operators import joins
from seqfeed.sources.storage import Storage
from tests.llm.support import collect_by_id, read_column, add_dirty_data


def test_every_page_round_trips_as_response_or_revisit(spark, text_dir):
    pages = {
        i: (html or "").encode()
        for i, html in read_column(text_dir, "pages", "html").items()
    }
    response_ids = {payload: i for i, payload in sorted(pages.items())}
    assert collect_by_id(queries.warc_round_trip(spark, text_dir), "page_id") == {
        i: {
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "response" if response_ids[payload] == i else "revisit",
            "refers_to": None if response_ids[payload] == i else response_ids[payload],
        }
        for i, payload in pages.items()
    }


def test_files_start_with_zstd_dictionary_that_improves_compression(
    spark, data_dir, tmp_path
):
    pages = read_table(spark, data_dir, "pages")
    crawl_time = datetime(2020, 1, 2, 12, tzinfo=UTC)
    index = write_warc(
        pages, str(tmp_path), crawl_time, dictionary_records=50, max_file_bytes=90_000
    )
    entries = index.collect()
    bytes_with_dict = 0
    bytes_without_dict = 0
    assert (
        len({entry.file for entry in entries}) > spark.sparkContext.defaultParallelism
    )
    for entry in entries:
        content = (tmp_path / "data" / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8 : 8 + size])
        )
        record = decompressor.decompress(
            content[entry.offset : entry.offset + entry.n_bytes]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert b"WARC-Date: 2020-01-02T12:00:00Z" in header
        bytes_with_dict += entry.n_bytes
        bytes_without_dict += len(zstandard.compress(record))
    assert bytes_with_dict < 0.85 * bytes_without_dict

    (tmp_path / "data" / entry.file).write_bytes(content[: entry.offset])
    with pytest.raises(Exception, match="of its .* records"):
        read_warc(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


def test_edge_case_pages_and_lookup_by_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    # Synthetic URL and HTML that simulate WARC header and record injection.
    url = "http://é.example/\r\nWARC-Type: x"
    html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1"
    rows = [
        (1, url, html),
        (2, None, html),
        (3, "", None),
        (4, "a", ""),
        (-5, "b", html),
    ]
    pages = add_dirty_data(
        spark.createDataFrame(rows, SCHEMAS["pages"]), "page_id", "html"
    )
    write_warc(pages, str(tmp_path), min_revisit_bytes=1)
    records = collect_by_id(read_warc(spark, str(tmp_path)), "page_id")
    assert {
        i: (r["url"], r["refers_to"], r["payload"]) for i, r in records.items()
    } == {
        1: ("http://%C3%A9.example/%0D%0AWARC-Type:%20x", 2, None),
        2: ("about:blank", None, html.encode()),
        3: ("about:blank", None, b""),
        4: ("a", None, b""),
        -5: ("b", 2, None),
    }
    lookup_df = spark.createDataFrame([(2,), (-5,), (99,)], ["page_id"])
    fetched = collect_by_id(read_warc(spark, str(tmp_path), lookup_df), "page_id")
    assert fetched == {i: records[i] for i in (2, -5)}


def test_orphan_files_from_failed_write_are_ignored(
    spark, odd_text_dir, tmp_path, monkeypatch
):
    def interrupt_write(*_):
        raise InterruptedError

    pages = read_table(spark, odd_text_dir, "pages")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "write_json", interrupt_write)
        write_warc(pages, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    n_files = write_warc(pages, str(tmp_path)).select("file").distinct().count()
    assert len(list((tmp_path / "data").iterdir())) == 2 * n_files
    assert (
        len(collect_by_id(read_warc(spark, str(tmp_path)), "page_id")) == pages.count()
    )


def test_empty_archive_round_trips(spark, tmp_path):
    write_warc(spark.createDataFrame([], SCHEMAS["pages"]), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_corrupt_records_are_rejected():
    record = Crawl("test", "2020-01-02T12:00:00Z").page_record(1, b"u", b"payload")
    # Deliberately corrupt the record by truncating either end or altering the payload.
    for corrupt_record in (
        record[:-1],
        record[1:],
        record.replace(b"\npayload", b"\npaYload"),
    ):
        with pytest.raises(ValueError):
            list(read_pages(io.BytesIO(corrupt_record)))
