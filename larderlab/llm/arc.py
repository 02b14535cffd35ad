"""Executor-side reader for the legacy ARC web archive format (Burner and Kahle, 1996).

A file starts with a ``filedesc://`` record that declares its version. Each record consists of a
version-dependent header line, a payload of the declared length and a line break.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

_COMMON_FIELDS = (
    rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<type>.*?) "
)
_V2_FIELDS = rb"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ (?P<file>\S+) "
_LENGTH = rb"(?P<length>\d{1,9})\r?\n"

# Header line pattern by ARC version. Some crawlers leave spaces in URLs and content types.
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH),
    2: re.compile(_COMMON_FIELDS + _V2_FIELDS + _LENGTH),
}

FILEDESC_PREFIX = b"filedesc://"

_MAX_LINE_BYTES = 1 << 16


class Record(NamedTuple):
    """An ARC record and its byte ``offset`` in the uncompressed file."""

    offset: int
    header_line: bytes
    url: bytes
    ip: bytes
    date: datetime
    content_type: bytes
    block: bytes


class CorruptSpan(NamedTuple):
    """An unreadable byte range from ``offset`` to the next record or the end of the file."""

    offset: int
    problem: str


def open_archive(content: bytes) -> BinaryIO:
    """Open file content as a stream, decompressing whole-file or per-record gzip if present."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def _read_record(
    stream: BinaryIO, offset: int, line: bytes, version: int | None
) -> Record:
    is_filedesc = line.startswith(FILEDESC_PREFIX)
    if not (is_filedesc or version):
        raise ValueError("no file description of a known version")
    candidates = (2, 1) if is_filedesc else (version,)
    header = next(
        filter(None, (_HEADER_PATTERNS[v].fullmatch(line) for v in candidates)), None
    )
    if not header:
        raise ValueError("malformed header line")
    digits = header["date"].ljust(14, b"0")
    date = datetime(int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2)))
    block = stream.read(int(header["length"]))
    # Writers disagree on whether a filedesc record's length includes the trailing line break.
    is_terminated = is_filedesc or stream.readline(2) in (b"\n", b"\r\n", b"")
    if len(block) < int(header["length"]) or not is_terminated:
        stream.seek(offset + len(line))
        raise ValueError("wrong declared length")
    return Record(
        offset, line.rstrip(), header["url"], header["ip"], date, header["type"], block
    )


def read_arc(content: bytes) -> Iterator[Record | CorruptSpan]:
    """Yield the records of an ARC file, or of several concatenated files.

    Corrupt data yields a ``CorruptSpan``, and parsing resumes at the next valid record.
    """
    stream = open_archive(content)
    version = None
    offset = 0
    in_corrupt_span = False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.strip():
                try:
                    record = _read_record(stream, offset, line, version)
                except ValueError as error:
                    if not in_corrupt_span:
                        yield CorruptSpan(offset, str(error))
                    in_corrupt_span = True
                else:
                    if line.startswith(FILEDESC_PREFIX):
                        version = {b"1 ": 1, b"2 ": 2}.get(record.block[:2])
                    in_corrupt_span = False
                    yield record
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield CorruptSpan(offset, "broken compression")
