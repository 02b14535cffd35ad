"""Round-trip tests for ARC to WARC conversion. All captures, including corrupt ones, are synthetic."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest

from larderlab.llm import arc, warc
from larderlab.llm.warc_records import Conversion, read_records
from larderlab.sources.literals import literal_table
from tests.support import assert_same_rows

HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"

# Payload that mimics a record terminator followed by ARC and WARC record headers.
ADVERSARIAL_PAYLOAD = b"\xff\0\r\n\r\nhttp://fake.example/ 1.2.3.4 19990101000000 text/html 0\n\nWARC/1.1\r\n"


def record(version, url, block, date="20010203040506", length=None):
    v2_fields = "200 - - 0 made-up.arc " if version == 2 else ""
    declared_length = len(block) if length is None else length
    return (
        f"{url} 192.0.2.1 {date} text/plain {v2_fields}{declared_length}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version):
    return record(
        version, "filedesc://made-up.arc", b"%d 0 tests\nURL IP-address\n" % version
    )


def make_files_df(spark, rows):
    df = literal_table(spark, rows, "path string, content binary")
    return df.selectExpr("*", "1 AS revisits", "2 AS offset")


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_filedesc_sets_version_for_subsequent_records(pack):
    raw_records = [
        *(
            make_filedesc_record(1),
            record(1, "http://a.example/a b", ADVERSARIAL_PAYLOAD, date="200102030405"),
        ),
        *(make_filedesc_record(2), record(2, "http://b.example/", b"")),
    ]
    _, first, _, second = arc.read_arc(b"".join(map(pack, raw_records)))
    assert (first.url, first.block) == (b"http://a.example/a b", ADVERSARIAL_PAYLOAD)
    assert first.offset == len(raw_records[0])
    assert first.date == datetime(2001, 2, 3, 4, 5)
    assert (second.content_type, second.block) == (b"text/plain", b"")


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (record(2, "http://a.example/", b"abcdef", length=3), "wrong declared length"),
        (
            record(2, "http://a.example/", b"abcdef", length=9999),
            "wrong declared length",
        ),
        (record(1, "http://a.example/", b"abcdef"), "malformed header line"),
        (record(2, "http://a.example/", b"abcdef", date="20011399000000"), "month"),
    ],
)
def test_reader_recovers_after_corrupt_record(damaged, problem):
    content = (
        make_filedesc_record(2) + damaged + record(2, "http://b.example/", b"whole")
    )
    _, corrupt_record, next_record = arc.read_arc(gzip.compress(content))
    assert problem in corrupt_record.problem and corrupt_record.offset == len(
        make_filedesc_record(2)
    )
    assert next_record.block == b"whole"


def test_converted_record_has_standard_warc_fields():
    _, capture = arc.read_arc(
        make_filedesc_record(1) + record(1, "http://a.example/é x", HEADERS)
    )
    ((fields, block),) = read_records(Conversion.of("a.arc", capture).serialise())
    assert block == HEADERS and fields.pop("warc-record-id").startswith("<urn:uuid:")
    assert fields.pop("warc-block-digest").startswith("sha1:")
    assert fields == {
        "warc-type": "response",
        "warc-date": "2001-02-03T04:05:06Z",
        "warc-target-uri": "http://a.example/%C3%A9%20x",
        "warc-ip-address": "192.0.2.1",
        "warc-payload-digest": "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        "content-type": "application/http; msgtype=response",
        "content-length": str(len(HEADERS)),
    }


def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path, as_if_large):
    duplicates = [
        record(1, f"http://copy.example/{i}", HEADERS + ADVERSARIAL_PAYLOAD)
        for i in range(100)
    ]
    small_records = [
        record(1, f"http://small.example/{i}", HEADERS + b"x") for i in range(2)
    ]
    v2_records = [
        record(
            2,
            "http://first.example/",
            HEADERS + ADVERSARIAL_PAYLOAD,
            date="19990101000000",
        ),
        record(2, "dns:a.example", b"192.0.2.1"),
        record(2, "ftp://a.example/file", ADVERSARIAL_PAYLOAD),
    ]
    v1_arc = b"".join([make_filedesc_record(1), *duplicates, *small_records])
    v2_arc = b"".join([make_filedesc_record(2), *v2_records])
    rows = [
        ("a", v1_arc),
        ("a", v1_arc),
        (None, gzip.compress(v2_arc)),
        ("b", None),
        ("c", b"no archive"),
    ]
    rows.append(("d", gzip.compress(make_filedesc_record(1))[:20]))
    converted = warc.convert_arc(
        make_files_df(spark, rows), str(tmp_path), least_bytes=2
    )
    assert sorted(row.path for row in converted.damage.collect()) == ["c", "d"]
    warc_contents = [
        gzip.decompress(p.read_bytes())
        for p in Path(converted.folder).glob("*.warc.gz")
    ]
    assert (
        len(warc_contents) == 2
        and sum(content.count(ADVERSARIAL_PAYLOAD) for content in warc_contents) == 2
    )

    records_df = warc.read_warc(
        warc.read_archive_files(spark, converted.folder, "*.warc.gz")
    )
    actual = warc.resolve_revisits(records_df, ["target_uri", "payload"]).collect()
    assert all(row.intact for row in actual) and len(
        {row.record_id for row in actual}
    ) == len(actual)
    original = "http://first.example/", ADVERSARIAL_PAYLOAD
    expected = [
        *((f"http://copy.example/{i}", "revisit", b"", *original) for i in range(100)),
        *((f"http://small.example/{i}", "response", b"x") for i in range(2)),
        ("http://first.example/", "response", ADVERSARIAL_PAYLOAD),
        ("dns:a.example", "response", b"192.0.2.1"),
        ("ftp://a.example/file", "resource", ADVERSARIAL_PAYLOAD),
    ]
    captures = [row for row in actual if row.record_type != "warcinfo"]
    assert_same_rows(
        [
            (r.target_uri, r.record_type, r.payload, *(r.original or ()))
            for r in captures
        ],
        expected,
    )


def test_flags_modified_record_and_rejects_truncated_record(spark):
    _, capture = arc.read_arc(
        make_filedesc_record(1) + record(1, "http://a.example/", HEADERS + b"abc")
    )
    content = Conversion.of("a.arc", capture).serialise()
    assert (
        not warc.read_warc(make_files_df(spark, [("a", content[:-5] + b"d\r\n\r\n")]))
        .first()
        .intact
    )
    with pytest.raises(ValueError, match="declared length"):
        list(read_records(content[:-6]))


def test_empty_input_returns_no_records(spark, tmp_path):
    converted = warc.convert_arc(make_files_df(spark, []), str(tmp_path))
    assert warc.read_warc(warc.read_archive_files(spark, converted.folder)).isEmpty()
