"""Serialize and parse WARC 1.1 (ISO 28500) records for pages with numeric ids."""

import base64
import hashlib
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Crawl:
    """Metadata shared by an archive's records: a unique record id namespace and a capture time."""

    name: str
    date: str

    def info_record(self, file_name: str) -> bytes:
        """Build the ``warcinfo`` record written at the start of a file."""
        fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
        block = _encode_header_fields(
            {"software": "seqfeed", "format": "WARC File Format 1.1"}
        )
        return self._record("warcinfo", file_name, fields, block)

    def page_record(
        self,
        page_id: int,
        url: bytes | None,
        payload: bytes,
        refers_to: int | None = None,
        refers_to_url: bytes | None = None,
    ) -> bytes:
        """Build a response record, or a revisit record with no payload if ``refers_to`` is set."""
        fields = {
            "WARC-Target-URI": _encode_uri(url),
            "WARC-Payload-Digest": _digest(payload),
            "Content-Type": "application/http; msgtype=response",
        }
        http_fields = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        http_header = (
            b"HTTP/1.1 200 OK\r\n" + _encode_header_fields(http_fields) + b"\r\n"
        )
        if refers_to is None:
            return self._record("response", page_id, fields, http_header + payload)
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(refers_to),
            "WARC-Refers-To-Target-URI": _encode_uri(refers_to_url),
            "WARC-Refers-To-Date": self.date,
        }
        return self._record("revisit", page_id, fields, http_header)

    def _record(
        self, record_type: str, key: int | str, fields: Mapping, block: bytes
    ) -> bytes:
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(key),
            "WARC-Date": self.date,
        }
        lines = _encode_header_fields(
            {**header, **fields, "Content-Length": len(block)}
        )
        return b"".join([_VERSION, lines, b"\r\n", block, _END])

    def _record_id(self, key: int | str) -> str:
        return f"<urn:seqfeed:{self.name}:{key}>"


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records in a stream, validating lengths and digests."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(
                f"Expected the start of a WARC record, not {version[:40]!r}"
            )
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(len(_END)) != _END:
            raise ValueError(f"Record {fields.get('WARC-Record-ID')} is cut short")
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"Record {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": None if is_response else _parse_page_id(fields["WARC-Refers-To"]),
        "payload": payload if is_response else None,
    }


def _encode_header_fields(fields: Mapping) -> bytes:
    return "".join([f"{name}: {value}\r\n" for name, value in fields.items()]).encode()


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_uri(url: bytes | None) -> str:
    """Percent-encode characters that are unsafe in a header line, such as line breaks."""
    return quote(url or b"about:blank", safe=string.punctuation)


def _parse_page_id(record_id: str) -> int:
    return int(record_id.rpartition(":")[2].rstrip(">"))
