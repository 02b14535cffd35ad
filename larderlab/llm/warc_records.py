"""Executor-side helpers to build WARC 1.1 (ISO 28500) records from ARC records and parse them."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from larderlab.llm import arc

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_timestamp(date: datetime) -> str:
    """Format a UTC datetime for a WARC header."""
    return f"{date.isoformat()}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (including the trailing blank line) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


class Conversion(NamedTuple):
    """A WARC record converted from an ARC record."""

    fields: dict[str, str]
    http_headers: bytes
    payload: bytes

    @classmethod
    def of(cls, path: str, record: arc.Record) -> "Conversion":
        """Convert an ARC record, deriving a deterministic id from its path and offset."""
        record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{record.offset}")
        fields = {
            "WARC-Record-ID": f"<{record_uuid.urn}>",
            "WARC-Date": format_timestamp(record.date),
        }
        if record.url.startswith(arc.FILEDESC_PREFIX):
            lines = [
                b"format: WARC File Format 1.1",
                b"arc-header-line: " + record.header_line,
            ]
            lines += [
                b"arc-description: " + line
                for line in record.block.splitlines()
                if line
            ]
            fields |= {
                "WARC-Type": "warcinfo",
                "Content-Type": "application/warc-fields",
            }
            return cls(fields, b"", b"\r\n".join([*lines, b""]))
        scheme = record.url.partition(b":")[0].lower()
        is_http = scheme in (b"http", b"https")
        headers, payload = split_http(record.block) if is_http else (b"", record.block)
        content_type = quote(record.content_type, _URL_SAFE_CHARS + ' "')
        fields |= {
            "WARC-Type": "response" if headers or scheme == b"dns" else "resource",
            "WARC-Target-URI": quote(record.url, _URL_SAFE_CHARS),
            "WARC-Payload-Digest": digest(payload),
            "Content-Type": (
                content_type if "/" in content_type else "application/octet-stream"
            ),
        }
        if headers:
            fields["Content-Type"] = _HTTP_RESPONSE
        if record.ip not in (b"-", b"0", b"0.0.0.0"):
            fields["WARC-IP-Address"] = quote(record.ip, ":")
        return cls(fields, headers, payload)

    def as_revisit(self, record_id: str, target_uri: str, date: str) -> "Conversion":
        """Return a revisit record that omits the payload and references the given original."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Truncated": "length",
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": target_uri,
            "WARC-Refers-To-Date": date,
        }
        return Conversion(self.fields | revisit_fields, self.http_headers, b"")

    def serialise(self) -> bytes:
        """Return the complete WARC record as bytes."""
        block = self.http_headers + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), block)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (keyed by lowercase name) and block; raise on malformed framing."""
    stream = arc.open_archive(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"No WARC record starts before byte {stream.tell()}")
        fields, name = {}, ""
        while (header_line := stream.readline().decode(errors="replace")).strip():
            if header_line[0] in " \t" and name:
                fields[name] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(
                f"The record before byte {stream.tell()} lacks its declared length"
            )
        yield fields, block
